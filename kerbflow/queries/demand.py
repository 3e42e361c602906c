"""Demand reports."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators import demand
from kerbflow.queries import REPORT_TIME
from kerbflow.queries import fragments as sql
from kerbflow.sources.dataset import read_table


def operating_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's ride count and its first and last request timestamps."""
    return demand.operating_cities(read_table(spark, data_dir, "rides"))


OPERATING_CITIES_SQL = """
SELECT city, count(*) AS total_rides, min(request_ts) AS first_request_ts,
    max(request_ts) AS last_request_ts
FROM rides GROUP BY city ORDER BY city
"""


def demand_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, completed and cancelled rides per city and hour of day, over all history."""
    return demand.demand_patterns(read_table(spark, data_dir, "rides"))


DEMAND_PATTERNS_SQL = f"""
SELECT city, CAST(hour(request_ts) AS INT) AS hour_of_day, count(*) AS total_rides,
    {sql.COMPLETED} AS completed_rides, {sql.CANCELLED} AS cancelled_rides
FROM rides GROUP BY 1, 2 ORDER BY 1, 2
"""


def demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests in the last 30 days per city, weekday (Sunday = 0) and hour."""
    return demand.demand_by_hour(
        read_table(spark, data_dir, "rides"), as_of=REPORT_TIME
    )


DEMAND_BY_HOUR_SQL = f"""
SELECT city, CAST(hour(request_ts) AS INT) AS hour_of_day,
    CAST(dayofweek(request_ts) AS INT) AS day_of_week, count(*) AS total_requests
FROM rides WHERE request_ts >= {sql.days_before_report(30)} GROUP BY 1, 2, 3 ORDER BY 1, 3, 2
"""


def demand_by_hour_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests over all history per city, weekday (Monday = 0) and hour."""
    rides = read_table(spark, data_dir, "rides")
    return demand.demand_by_hour(rides, days=None, week_start="monday")


DEMAND_BY_HOUR_ALL_TIME_SQL = """
SELECT city, CAST(hour(request_ts) AS INT) AS hour_of_day,
    CAST(isodow(request_ts) - 1 AS INT) AS day_of_week, count(*) AS total_requests
FROM rides GROUP BY 1, 2, 3 ORDER BY 1, 3, 2
"""


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides by status for each city and day, and include the day's peak hour."""
    return demand.daily_demand(read_table(spark, data_dir, "rides"))


DAILY_DEMAND_SQL = f"""
WITH days AS (
    SELECT city, {sql.DAY} AS day, count(*) AS total_rides, {sql.COMPLETED} AS completed_rides,
        {sql.CANCELLED} AS cancelled_rides, {sql.NO_DRIVER} AS no_driver_rides,
        count(*) FILTER (ride_status NOT IN ('completed', 'cancelled', 'no_driver')) AS other_rides
    FROM rides GROUP BY 1, 2
), peaks AS (
    SELECT city, {sql.DAY} AS day, CAST(hour(request_ts) AS INT) AS peak_hour,
        count(*) AS peak_rides
    FROM rides GROUP BY 1, 2, 3
)
SELECT * FROM days JOIN peaks USING (city, day)
QUALIFY row_number() OVER (PARTITION BY city, day ORDER BY peak_rides DESC, peak_hour) = 1
"""


def rush_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the load factor per city and hour of day, flagging hours over 1.3x the average."""
    return demand.rush_hours(read_table(spark, data_dir, "rides"))


RUSH_HOURS_SQL = """
SELECT city, hour_of_day, total_rides, total_rides * 24 / city_rides AS load_factor,
    total_rides * 240 > city_rides * 13 AS is_rush
FROM (
    SELECT city, CAST(hour(request_ts) AS INT) AS hour_of_day, count(*) AS total_rides
    FROM rides GROUP BY 1, 2
)
JOIN (SELECT city, count(*) AS city_rides FROM rides GROUP BY 1) USING (city)
"""


def hourly_demand_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's hourly demand, filling missing hours with zero counts."""
    return demand.fill_gaps(demand.hourly_demand(read_table(spark, data_dir, "rides")))


HOURLY_DEMAND_FILLED_SQL = f"""
WITH observed AS ({sql.hourly_rollup("rides")}), clock AS (
    SELECT city,
        unnest(generate_series(min(hour_bucket), max(hour_bucket), INTERVAL 1 HOUR)) AS hour_bucket
    FROM observed GROUP BY city
)
SELECT city, hour_bucket, coalesce(o.ride_requests, 0) AS ride_requests,
    coalesce(completed_rides, 0) AS completed_rides, avg_surge, revenue,
    o.ride_requests IS NULL AS is_gap
FROM clock LEFT JOIN observed o USING (city, hour_bucket)
"""
