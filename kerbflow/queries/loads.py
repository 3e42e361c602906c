"""Batch jobs that load ride files into a store."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators.ride_keys import get_new_lines
from kerbflow.operators.ride_lines import LINE_KEY, validate_lines, get_valid_rides
from kerbflow.plans import load
from kerbflow.plans.fresh_ids import issued_ids, with_issued_ids
from kerbflow.plans.rollup import rebuild_hourly_demand
from kerbflow.queries import fragments as sql
from kerbflow.queries.ride_files import (
    FILE_COLUMNS,
    DEDUPLICATED_LINES_SQL,
    LINES_PER_FILE_SQL,
    NEW_LINES_SQL,
    RIDE_CSV_TYPED_SQL,
)
from kerbflow.queries.workspace import create_temp_store
from kerbflow.schemas import HOURLY_DEMAND, RIDE_FILE
from kerbflow.sources.dataset import read_table, get_table_path
from kerbflow.sources.ride_files import unpack_archive
from kerbflow.sources.store import RideStore
from kerbflow.support.scratch import (
    create_scratch_folder,
    staging,
    materialize_to_parquet,
)

# The file name prefix identifies the file's day, e.g. ``rides_2026-04-06``.
FILE_DAY = "left(file_name, 16)"


def etl_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ride files into an empty store and return its hourly rollup."""
    store = create_temp_store(spark, data_dir)
    load.load_ride_files(spark, get_table_path(data_dir, "ride_csv_lines"), store.path)
    return store.hourly_demand.read().select(*HOURLY_DEMAND.names)


FIRST_LOAD_ROLLUP_SQL = sql.hourly_rollup(f"({DEDUPLICATED_LINES_SQL})")


def etl_csv_folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the ride files into a folder, load it into an empty store, and return the rides.

    ``upstream_id`` is the source ride ID, or null if the loader generated the ID.
    """
    landing_dir = create_scratch_folder(spark, "inbox")
    store = create_temp_store(spark, data_dir)
    unpack_archive(read_table(spark, data_dir, "ride_csv_lines"), landing_dir)
    load.load_ride_files(spark, landing_dir, store.path)
    rides = store.rides.read().join(issued_ids(store), "ride_id", "left")
    upstream_id_expr = "if(line_no IS NULL, ride_id, NULL) AS upstream_id"
    return rides.selectExpr(upstream_id_expr, *RIDE_FILE.names[1:])


FIRST_LOAD_RIDES_SQL = f"""
SELECT ride_id AS upstream_id, {", ".join(RIDE_FILE.names[1:])} FROM ({DEDUPLICATED_LINES_SQL})
"""


def etl_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ride files into a store with historical data and report rows added per table."""
    store = create_temp_store(spark, data_dir, "rides", "drivers", "riders")
    rebuild_hourly_demand(store)
    initial_folders = store.folders()
    load.load_ride_files(spark, get_table_path(data_dir, "ride_csv_lines"), store.path)
    return store.growth_since(initial_folders)


DAILY_LOAD_GROWTH_SQL = f"""
WITH new AS ({NEW_LINES_SQL}), hours AS (SELECT DISTINCT city, {sql.HOUR} FROM rides)
SELECT *, rows_before + rows_added AS rows_after
FROM (
    SELECT 'rides' AS table_name, (SELECT count(*) FROM rides) AS rows_before,
        count(*) AS rows_added
    FROM new
    UNION ALL
    SELECT 'riders', (SELECT count(*) FROM riders), count(DISTINCT rider_id)
    FROM new ANTI JOIN riders USING (rider_id)
    UNION ALL
    SELECT 'drivers', (SELECT count(*) FROM drivers), count(DISTINCT driver_id)
    FROM new ANTI JOIN drivers USING (driver_id)
    UNION ALL
    SELECT 'hourly_demand', (SELECT count(*) FROM hours), count(*)
    FROM (SELECT city, {sql.HOUR} FROM new EXCEPT SELECT * FROM hours)
)
"""


def etl_next_day_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files in two runs: all earlier days first, then the last day.

    Returns each appended ride with its run number, source line and final ID. The second run
    reopens the store and keeps incoming rides whose IDs collide with IDs generated by the first.
    """
    store = create_temp_store(spark, data_dir, "rides", "drivers", "riders")
    lines = read_table(spark, data_dir, "ride_csv_lines")
    (last_day,) = lines.selectExpr(f"max({FILE_DAY})").first()

    def run_load(run_number: int, predicate: Column) -> DataFrame:
        validated_lines = materialize_to_parquet(
            validate_lines(lines.filter(predicate))
        )
        new_rides = load.load_validated_lines(
            RideStore(spark, store.path), validated_lines
        )
        upstream_id_expr = "if(line_hash IS NULL, ride_id, NULL) AS upstream_id"
        return new_rides.selectExpr(
            f"{run_number} AS run", *LINE_KEY, upstream_id_expr, "line_hash"
        )

    appended = run_load(1, F.expr(FILE_DAY) < last_day).union(
        run_load(2, F.expr(FILE_DAY) == last_day)
    )
    appended = with_issued_ids(
        store, appended.withColumn("ride_id", F.col("upstream_id"))
    )
    return appended.join(store.rides.read(), "ride_id").select(
        "run", *LINE_KEY, "upstream_id", "ride_id", "city", "request_ts", "final_fare"
    )


# Omits the final ``ride_id``, because the loader generates it for lines that have none.
RIDES_BY_RUN_SQL = f"""
SELECT if({FILE_DAY} = (SELECT max({FILE_DAY}) FROM ride_csv_lines), 2, 1) AS run,
    file_name, line_no, ride_id AS upstream_id, city, request_ts, final_fare
FROM ({NEW_LINES_SQL})
"""


def etl_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a daily load after the dimensions and rides steps, then rerun it to completion.

    Each attempt reopens the store and relies only on persisted state. Returns the hourly rollup.
    """
    store = create_temp_store(spark, data_dir, "rides", "drivers", "riders")
    for stop_after in ("dimensions", "rides", "rollup"):
        lines = read_table(spark, data_dir, "ride_csv_lines")
        load.load_lines(RideStore(spark, store.path), lines, stop_after)
    return store.hourly_demand.read().select(*HOURLY_DEMAND.names)


DAILY_LOAD_ROLLUP_SQL = sql.hourly_rollup(
    f"(SELECT {FILE_COLUMNS} FROM rides UNION ALL SELECT {FILE_COLUMNS} FROM ({NEW_LINES_SQL}))"
)


def etl_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load or reject each ride file as a whole and return the outcome per file."""
    store = create_temp_store(spark, data_dir, "rides")
    return load.load_whole_files(store, read_table(spark, data_dir, "ride_csv_lines"))


WHOLE_FILE_OUTCOMES_SQL = f"""
WITH RECURSIVE files AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY file_name) AS turn, file_name, data_lines, invalid_lines,
        coalesce(ids, []) AS ids, coalesce(clashes, false) AS clashes
    FROM ({LINES_PER_FILE_SQL}) LEFT JOIN (
        SELECT file_name, list(ride_id) AS ids,
            count(*) > count(DISTINCT ride_id) OR count(rides.city) > 0 AS clashes
        FROM ({RIDE_CSV_TYPED_SQL}) LEFT JOIN rides USING (ride_id)
        WHERE ride_id IS NOT NULL GROUP BY file_name
    ) USING (file_name)
), offers (turn, outcome, taken) AS (
    SELECT 0::BIGINT, '', []::BIGINT[]
    UNION ALL
    SELECT turn, outcome, CASE WHEN outcome = 'loaded' THEN taken || ids ELSE taken END
    FROM (
        SELECT f.turn, ids, taken, CASE
            WHEN invalid_lines > 0 THEN 'invalid'
            WHEN clashes OR list_has_any(ids, taken) THEN 'repeated_key'
            ELSE 'loaded'
        END AS outcome
        FROM offers o JOIN files f ON f.turn = o.turn + 1
    )
)
SELECT file_name, data_lines, invalid_lines, outcome,
    if(outcome = 'loaded', data_lines, 0) AS rides_loaded
FROM files JOIN offers USING (turn)
"""


def driver_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new drivers from the ride files and return the dimension with an ``is_new`` flag."""
    store = create_temp_store(spark, data_dir, "drivers")
    existing_drivers = store.drivers.read()
    rides = get_valid_rides(
        validate_lines(read_table(spark, data_dir, "ride_csv_lines"))
    )
    with staging(spark) as stage:
        rides = stage(
            rides.select(*LINE_KEY, "ride_id", "driver_id", "city", "vehicle_type")
        )
        new_rides = get_new_lines(rides, read_table(spark, data_dir, "rides"))
        new_drivers = load.append_drivers(store, new_rides)
    return existing_drivers.withColumn("is_new", F.lit(False)).union(
        new_drivers.withColumn("is_new", F.lit(True))
    )


MERGED_DRIVERS_SQL = f"""
SELECT *, false AS is_new FROM drivers
UNION ALL
SELECT driver_id, 'Driver_' || driver_id, city, vehicle_type, 4.5, DATE '2025-01-01', true, true
FROM ({NEW_LINES_SQL}) ANTI JOIN drivers USING (driver_id)
WHERE driver_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY file_name, line_no) = 1
"""
