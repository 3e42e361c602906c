"""Revenue reports."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators import revenue
from kerbflow.queries import fragments as sql
from kerbflow.sources.dataset import read_table


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ride counts and revenue by day and city."""
    return revenue.aggregate_daily_revenue(read_table(spark, data_dir, "rides"))


DAILY_REVENUE_SQL = f"""
SELECT {sql.DAY} AS day, city, count(*) AS total_rides, {sql.REVENUE} AS revenue
FROM rides GROUP BY 1, 2
"""


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per city with day-over-day growth."""
    return revenue.revenue_trend(read_table(spark, data_dir, "rides"))


REVENUE_TREND_SQL = sql.revenue_trend("rides")


def completed_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and unrounded growth, excluding days with no completed rides."""
    return revenue.completed_revenue_trend(read_table(spark, data_dir, "rides"))


COMPLETED_REVENUE_TREND_SQL = f"""
SELECT *, 100 * (revenue - lag(revenue) OVER days) / nullif(lag(revenue) OVER days, 0)
    AS pct_growth_dod
FROM (
    SELECT {sql.DAY} AS day, city, {sql.REVENUE} AS revenue
    FROM rides WHERE ride_status = 'completed' GROUP BY 1, 2
)
WINDOW days AS (PARTITION BY city ORDER BY day)
ORDER BY city, day
"""


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cities ranked by revenue, with mean fare and driver rating."""
    return revenue.revenue_by_city(read_table(spark, data_dir, "rides"))


REVENUE_BY_CITY_SQL = f"""
SELECT city, {sql.REVENUE} AS total_revenue, avg(final_fare) AS avg_fare,
    avg(driver_rating) AS avg_driver_rating
FROM rides WHERE ride_status = 'completed' GROUP BY city ORDER BY total_revenue DESC, city
"""


def revenue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up total, base and above-base revenue by city, vehicle type and payment type."""
    return revenue.revenue_breakdown(read_table(spark, data_dir, "rides"))


REVENUE_BREAKDOWN_SQL = f"""
SELECT CAST(3 - grouping(city) - grouping(vehicle_type) - grouping(payment_type) AS INT) AS level,
    city, vehicle_type, payment_type, count(*) AS completed_rides, {sql.REVENUE} AS revenue,
    CAST(sum(base_fare) AS DECIMAL(18,2)) AS base_revenue,
    CAST(sum(final_fare - base_fare) AS DECIMAL(18,2)) AS above_base
FROM rides WHERE ride_status = 'completed'
GROUP BY ROLLUP (city, vehicle_type, payment_type) HAVING count(*) > 0
"""


def platform_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return platform-wide KPIs: active cities, ride counts and total revenue."""
    return revenue.platform_kpis(read_table(spark, data_dir, "rides"))


PLATFORM_KPIS_SQL = f"""
SELECT count(DISTINCT city) AS active_cities, count(*) AS total_rides,
    {sql.COMPLETED} AS completed_rides, coalesce({sql.REVENUE}, 0) AS total_revenue,
    max(request_ts) AS last_request_ts
FROM rides
"""
