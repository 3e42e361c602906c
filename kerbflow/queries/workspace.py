"""Temporary stores for the built-in queries."""

from functools import partial

from pyspark.sql import SparkSession

from kerbflow.sources.dataset import read_table
from kerbflow.sources.store import RideStore
from kerbflow.support.scratch import create_scratch_folder
from kerbflow.support.session import run_concurrently


def create_temp_store(
    spark: SparkSession, data_dir: str, *table_names: str
) -> RideStore:
    """Create a temporary store seeded with copies of the named tables from ``data_dir``."""
    store = RideStore(spark, create_scratch_folder(spark, "store"))

    def copy_table(name: str) -> None:
        store.tables[name].create(read_table(spark, data_dir, name))

    run_concurrently(spark, *(partial(copy_table, name) for name in table_names))
    return store
