"""Data quality and pricing audits of the stored rides."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators import audits
from kerbflow.queries import fragments as sql
from kerbflow.sources.dataset import read_table, read_tables


def orphan_ride_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rider and driver ids referenced by rides but missing from the dimension tables."""
    return audits.orphan_ride_keys(
        *read_tables(spark, data_dir, "rides", "drivers", "riders")
    )


ORPHAN_RIDE_KEYS_SQL = f"""
SELECT role, person_id, count(*) AS total_rides, min(request_ts) AS first_request_ts,
    max(request_ts) AS last_request_ts, {sql.REVENUE} AS revenue
FROM (
    SELECT 'driver' AS role, driver_id AS person_id, *
    FROM rides ANTI JOIN drivers USING (driver_id)
    UNION ALL
    SELECT 'rider', rider_id, * FROM rides ANTI JOIN riders USING (rider_id)
)
WHERE person_id IS NOT NULL GROUP BY 1, 2
"""


def double_loaded_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate rides stored under a different id, with their double-counted revenue."""
    return audits.double_loaded_rides(read_table(spark, data_dir, "rides"))


DUPLICATE_RIDES_SQL = f"""
SELECT ride_id, min(ride_id) OVER same AS original_ride_id, count(*) OVER same AS copies, city,
    request_ts, CAST(if(ride_status = 'completed', final_fare, 0) AS DECIMAL(8,2)) AS excess_revenue
FROM rides
WINDOW same AS (PARTITION BY {sql.RIDE_COLUMNS.removeprefix("ride_id, ")})
QUALIFY ride_id > original_ride_id
"""


def service_area_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and drop-offs outside each city's service area, and flag unknown cities."""
    return audits.service_area_audit(*read_tables(spark, data_dir, "rides", "cities"))


SERVICE_AREA_AUDIT_SQL = """
SELECT r.city, c.city IS NOT NULL AS known_city, count(*) AS total_rides,
    sum((abs(pickup_lat - centre_lat) > 0.08 OR abs(pickup_lng - centre_lng) > 0.08)::INT)::BIGINT
        AS pickups_outside,
    sum((abs(drop_lat - centre_lat) > 0.12 OR abs(drop_lng - centre_lng) > 0.12)::INT)::BIGINT
        AS drops_outside,
    count(*) FILTER (pickup_lat = 0 AND pickup_lng = 0) AS zero_pickups
FROM rides r LEFT JOIN cities c ON c.city = r.city GROUP BY 1, 2
"""

RIDE_MULTIPLIERS_SQL = """
SELECT *, CASE
    WHEN isodow(request_ts) <= 5 AND hour(request_ts) IN (8, 9, 10, 18, 19, 20, 21) THEN 2.2
    WHEN isodow(request_ts) <= 5 THEN if(hour(request_ts) <= 5, 0.2, 1.0)
    WHEN hour(request_ts) >= 20 THEN 2.0
    ELSE if(hour(request_ts) BETWEEN 11 AND 14, 1.4, 0.7)
END AS demand_multiplier
FROM rides
"""


def demand_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate observed demand and surge by city and pricing-rule demand multiplier."""
    return audits.demand_bands(read_table(spark, data_dir, "rides"))


DEMAND_BANDS_SQL = f"""
SELECT city, demand_multiplier, count(*) AS total_rides, count(DISTINCT {sql.HOUR}) AS active_hours,
    total_rides / active_hours AS rides_per_hour, avg(surge_multiplier) AS avg_surge
FROM ({RIDE_MULTIPLIERS_SQL}) GROUP BY 1, 2
"""


def surge_band_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each ride's surge against the band allowed for its hour and weekday."""
    return audits.surge_band_audit(read_table(spark, data_dir, "rides"))


SURGE_BAND_AUDIT_SQL = f"""
SELECT ride_id, city, surge_multiplier, band_low, band_high, CASE
    WHEN surge_multiplier BETWEEN band_low AND band_high THEN 'inside'
    WHEN surge_multiplier < band_low THEN 'below'
    WHEN surge_multiplier > band_high THEN 'above'
    ELSE 'missing'
END AS verdict
FROM ({RIDE_MULTIPLIERS_SQL})
JOIN (
    VALUES (0.2, 1.00, 1.10), (0.7, 1.00, 1.10), (1.0, 1.00, 1.10),
        (1.4, 1.10, 1.60), (2.0, 1.50, 2.80), (2.2, 1.50, 2.80)
) bands (demand_multiplier, band_low, band_high) USING (demand_multiplier)
"""


def fare_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each ride's fare from the fare formula and flag mismatches with the stored fare."""
    return audits.fare_audit(read_table(spark, data_dir, "rides"))


FARE_AUDIT_SQL = """
SELECT ride_id, CAST(35 + 11 * distance_km AS DECIMAL(10,2)) AS expected_base,
    CAST(round(expected_base * surge_multiplier, 2) AS DECIMAL(10,2)) AS expected_final,
    CAST(base_fare - expected_base AS DECIMAL(10,2)) AS base_diff,
    CAST(final_fare - expected_final AS DECIMAL(10,2)) AS final_diff,
    CASE
        WHEN abs(base_diff) > 0.01 OR abs(final_diff) > 0.01 THEN 'mispriced'
        ELSE if(surge_multiplier IS NULL, 'no_surge', 'ok')
    END AS verdict
FROM rides
"""
