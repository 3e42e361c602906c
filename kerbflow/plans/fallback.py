"""Select the data source for reports, falling back to ride files if the store is unavailable."""

import logging
from collections.abc import Sequence
from typing import Literal, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators.dimensions import derive_drivers, derive_riders
from kerbflow.operators.ride_keys import deduplicate_lines
from kerbflow.operators.ride_lines import LINE_KEY, validate_lines, get_valid_rides
from kerbflow.schemas import RIDES
from kerbflow.sources.database import RideDatabase
from kerbflow.sources.dataset import create_empty_df
from kerbflow.sources.ride_files import read_lines
from kerbflow.sources.store import RideStore
from kerbflow.support import files

log = logging.getLogger(__name__)


class RideSource(NamedTuple):
    """The input tables for reports and the name of their source."""

    name: Literal["database", "store", "csv", "none"]
    rides: DataFrame
    drivers: DataFrame
    riders: DataFrame


def _build_source_from_rides(
    name: str, rides: DataFrame, order_by: Sequence[str] = ("ride_id",)
) -> RideSource:
    """Build a source from rides alone, deriving the dimension tables as a load would."""
    return RideSource(
        name, rides.to(RIDES), derive_drivers(rides, order_by), derive_riders(rides)
    )


def _is_reachable(spark: SparkSession, path: str) -> bool:
    try:
        return files.exists(spark, path)
    except Py4JJavaError as error:
        log.warning("Cannot reach %s: %s", path, error.java_exception)
        return False


def resolve_ride_source(
    spark: SparkSession,
    store_path: str | None = None,
    files_path: str | None = None,
    database: RideDatabase | None = None,
) -> RideSource:
    """Return the first available source: the database, the store, the files, or empty tables.

    A source is skipped only if it is missing or unreachable. Any other failure is raised, so that
    corrupt data is never masked by results from a fallback source. Sources are never mixed.
    """
    if database is not None:
        if database.is_available():
            tables = (database.rides, database.drivers, database.riders)
            return RideSource("database", *(table.read() for table in tables))
        log.warning("The database is unavailable")
    if store_path is not None:
        store = RideStore(spark, store_path)
        if _is_reachable(spark, store_path) and store.rides.exists():
            tables = (store.rides, store.drivers, store.riders)
            return RideSource("store", *(table.read() for table in tables))
        log.warning("The store at %s is unavailable", store_path)
    if files_path is not None:
        if _is_reachable(spark, files_path):
            lines = read_lines(spark, files_path)
            return _build_source_from_rides(
                "csv",
                deduplicate_lines(get_valid_rides(validate_lines(lines))),
                LINE_KEY,
            )
        log.warning("There are no ride files at %s", files_path)
    return _build_source_from_rides("none", create_empty_df(spark, RIDES))
