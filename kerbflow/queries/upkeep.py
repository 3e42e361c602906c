"""Queries that build, refresh and upsert into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators.corrections import split_valid_invalid
from kerbflow.operators.demand import hourly_demand
from kerbflow.operators.dimensions import derive_drivers, derive_riders
from kerbflow.operators.filters import filter_by_city, filter_recent
from kerbflow.plans.rollup import rebuild_hourly_demand, refresh_hourly_demand
from kerbflow.plans.upkeep import apply_corrections, refresh_driver_ratings
from kerbflow.queries import REPORT_TIME
from kerbflow.queries import fragments as sql
from kerbflow.queries.workspace import create_temp_store
from kerbflow.schemas import HOURLY_DEMAND, RIDES
from kerbflow.sources.dataset import read_table
from kerbflow.sources.store import RideStore
from kerbflow.support.joins import broadcast_if_small

LOOKBACK_CITY = "Kelvorra"


def rider_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the rider dimension from the rides and store it."""
    riders = create_temp_store(spark, data_dir).riders
    riders.replace(derive_riders(read_table(spark, data_dir, "rides")))
    return riders.read()


RIDER_DIMENSION_SQL = """
SELECT DISTINCT rider_id, 'Rider_' || rider_id AS rider_name, 'Delhi' AS city,
    DATE '2025-01-01' AS signup_date
FROM rides WHERE rider_id IS NOT NULL
"""


def driver_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the driver dimension from each driver's first ride and store it."""
    drivers = create_temp_store(spark, data_dir).drivers
    drivers.replace(derive_drivers(read_table(spark, data_dir, "rides")))
    return drivers.read()


DRIVER_DIMENSION_SQL = """
SELECT driver_id, 'Driver_' || driver_id AS driver_name, city, vehicle_type, 4.5 AS rating,
    DATE '2025-01-01' AS joined_date, true AS is_active
FROM rides
WHERE ride_id IN (SELECT min(ride_id) FROM rides WHERE driver_id IS NOT NULL GROUP BY driver_id)
"""


def driver_rating_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each stored driver's rating and active flag from their rides."""
    drivers = create_temp_store(spark, data_dir, "drivers").drivers
    return refresh_driver_ratings(
        drivers, read_table(spark, data_dir, "rides"), as_of=REPORT_TIME
    )


REFRESHED_DRIVERS_SQL = f"""
SELECT driver_id, driver_name, city, vehicle_type, new_rating AS rating, joined_date,
    now_active AS is_active,
    new_rating IS DISTINCT FROM d.rating OR now_active IS DISTINCT FROM d.is_active AS changed
FROM (
    SELECT *, coalesce(earned, rating) AS new_rating, coalesce(lately, false) AS now_active
    FROM drivers LEFT JOIN (
        SELECT driver_id, {sql.rounded_mean("driver_rating", 2, 1)} AS earned,
            bool_or(request_ts >= {sql.days_before_report(30)}) AS lately
        FROM rides GROUP BY driver_id
    ) USING (driver_id)
) d
"""


def ride_store_lookback(
    spark: SparkSession, data_dir: str, city: str = LOOKBACK_CITY
) -> DataFrame:
    """Store all rides partitioned by request date, then read one city's last seven days."""
    table = create_temp_store(spark, data_dir, "rides").rides
    return filter_recent(filter_by_city(table.read(), city), 7, REPORT_TIME).select(
        "ride_id",
        "request_date",
        "request_ts",
        "city",
        "driver_id",
        "ride_status",
        "final_fare",
    )


RECENT_CITY_RIDES_SQL = f"""
SELECT ride_id, request_ts::DATE AS request_date, request_ts, city, driver_id, ride_status,
    final_fare
FROM rides WHERE city = '{LOOKBACK_CITY}' AND request_ts >= {sql.days_before_report(7)}
"""


def ride_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections into a stored copy of the rides and return each ride with its outcome."""
    store = create_temp_store(spark, data_dir, "rides")
    applied = apply_corrections(store, read_table(spark, data_dir, "ride_updates"))
    merged = store.rides.read().select(*RIDES.names)
    return merged.join(broadcast_if_small(applied), "ride_id", "left").fillna(
        "kept", "outcome"
    )


MERGED_RIDES_SQL = f"""
SELECT {sql.RIDE_COLUMNS}, update_id,
    if(ride_id IN (SELECT ride_id FROM rides), 'updated', 'inserted') AS outcome
FROM {sql.LATEST_VALID_UPDATES}
UNION ALL
SELECT {sql.RIDE_COLUMNS}, NULL, 'kept' FROM rides ANTI JOIN {sql.LATEST_VALID_UPDATES} USING (ride_id)
"""


def ride_upsert_in_two_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the corrections in two runs: odd update IDs first, then even ones.

    Returns all rides with their latest applied update and the outcome of each run. An update older
    than one already applied is marked ``stale`` and ignored.
    """
    store = create_temp_store(spark, data_dir, "rides")
    updates = read_table(spark, data_dir, "ride_updates")

    def apply_batch(name: str, batch: DataFrame) -> DataFrame:
        applied = apply_corrections(RideStore(spark, store.path), batch)
        valid_ids = split_valid_invalid(batch)[0].select("ride_id").distinct()
        return valid_ids.join(applied, "ride_id", "left").selectExpr(
            "ride_id",
            f"update_id AS {name}_id",
            f"coalesce(outcome, 'stale') AS {name}_outcome",
        )

    first_run = apply_batch("first", updates.filter("update_id % 2 != 0"))
    second_run = apply_batch("second", updates.filter("update_id % 2 = 0"))
    outcome_cols = ["first_outcome", "second_outcome"]
    runs = first_run.join(second_run, "ride_id", "full")
    runs = runs.selectExpr(
        "ride_id", "coalesce(second_id, first_id) AS update_id", *outcome_cols
    )
    merged = store.rides.read().select(*RIDES.names)
    return merged.join(broadcast_if_small(runs), "ride_id", "left").fillna(
        "none", outcome_cols
    )


TWICE_MERGED_RIDES_SQL = f"""
SELECT * EXCLUDE (outcome, in_first, in_second),
    if(in_first, outcome, 'none') AS first_outcome,
    CASE
        WHEN in_second IS NOT TRUE THEN 'none'
        WHEN update_id % 2 <> 0 THEN 'stale'
        WHEN in_first THEN 'updated'
        ELSE outcome
    END AS second_outcome
FROM ({MERGED_RIDES_SQL}) LEFT JOIN (
    SELECT ride_id, bool_or(update_id % 2 <> 0) AS in_first, bool_or(update_id % 2 = 0) AS in_second
    FROM ride_updates WHERE {sql.WITHIN_LIMITS} GROUP BY ride_id
) USING (ride_id)
"""


def hourly_demand_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and store the hourly rollup of all rides."""
    rollup = create_temp_store(spark, data_dir).hourly_demand
    rollup.replace(hourly_demand(read_table(spark, data_dir, "rides")))
    return rollup.read().select(*HOURLY_DEMAND.names)


HOURLY_DEMAND_SQL = sql.hourly_rollup("rides")


def hourly_demand_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the hourly rollup, apply the corrections, and recompute only the affected days."""
    store = create_temp_store(spark, data_dir, "rides")
    rebuild_hourly_demand(store)
    apply_corrections(store, read_table(spark, data_dir, "ride_updates"))
    refresh_hourly_demand(store)
    return store.hourly_demand.read().select(*HOURLY_DEMAND.names)


CORRECTED_HOURLY_DEMAND_SQL = sql.hourly_rollup(sql.CORRECTED_RIDES)
