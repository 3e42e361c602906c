"""Surge and cancellation reports."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators import cancellation, surge
from kerbflow.queries import fragments as sql
from kerbflow.sources.dataset import read_table

HOURLY_SURGE_SQL = f"""
SELECT city, {sql.HOUR} AS hour_bucket, {sql.rounded_mean("surge_multiplier")} AS avg_surge,
    {sql.rounded_divide(f"100 * {sql.CANCELLED}", "count(*)", 5, 2)} AS cancel_rate_pct
FROM rides GROUP BY 1, 2
"""


def surge_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean surge and cancellation rate for the latest 500 city-hours, to two decimals."""
    return surge.surge_analysis(read_table(spark, data_dir, "rides"))


SURGE_ANALYSIS_SQL = f"{HOURLY_SURGE_SQL} ORDER BY hour_bucket DESC, city LIMIT 500"


def surge_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrounded surge metrics and ride counts for the latest 500 city-hours."""
    return surge.surge_detail(read_table(spark, data_dir, "rides"))


SURGE_DETAIL_SQL = f"""
SELECT city, {sql.HOUR} AS hour_bucket, avg(surge_multiplier) AS avg_surge,
    count(*) AS total_rides, {sql.CANCELLED} AS cancelled_rides,
    100 * {sql.CANCELLED} / count(*) AS cancel_rate_pct
FROM rides GROUP BY 1, 2 ORDER BY hour_bucket DESC, city LIMIT 500
"""


def high_surge_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every city-hour whose mean surge exceeds 1.2, with its cancellation rate."""
    return surge.high_surge_hours(read_table(spark, data_dir, "rides"))


HIGH_SURGE_HOURS_SQL = f"""
SELECT city, {sql.HOUR} AS hour_bucket, {sql.rounded_mean("surge_multiplier")} AS avg_surge,
    100 * {sql.CANCELLED} / count(*) AS cancel_rate_pct
FROM rides GROUP BY 1, 2 HAVING {sql.IS_HIGH_SURGE} ORDER BY avg_surge DESC, city, hour_bucket
"""


def surge_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive high-surge hours with peak surge, cancellations and revenue."""
    return surge.surge_episodes(read_table(spark, data_dir, "rides"))


SURGE_EPISODES_SQL = f"""
WITH high AS (
    SELECT city, {sql.HOUR} AS hour_bucket, avg(surge_multiplier) AS surge, count(*) AS rides,
        {sql.CANCELLED} AS cancelled, {sql.REVENUE} AS revenue
    FROM rides GROUP BY 1, 2 HAVING {sql.IS_HIGH_SURGE}
), starts AS (
    SELECT city, hour_bucket AS first_hour FROM high
    EXCEPT SELECT city, hour_bucket + INTERVAL 1 HOUR FROM high
)
SELECT h.city, first_hour, max(hour_bucket) AS last_hour, count(*) AS hours,
    max(surge) AS peak_surge, CAST(sum(rides) AS BIGINT) AS total_rides,
    CAST(sum(cancelled) AS BIGINT) AS cancelled_rides,
    CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
FROM high h ASOF JOIN starts s ON h.city = s.city AND hour_bucket >= first_hour
GROUP BY 1, 2
"""


def surge_cancel_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between hourly surge and cancellation rate per city."""
    return surge.surge_cancel_correlation(read_table(spark, data_dir, "rides"))


SURGE_CANCEL_CORRELATION_SQL = f"""
SELECT city, count(surge) AS hours,
    CASE WHEN count(DISTINCT surge) > 1 AND count(DISTINCT rate) FILTER (surge IS NOT NULL) > 1
        THEN corr(surge, rate) END AS correlation
FROM (
    SELECT city, {sql.HOUR}, {sql.CANCELLED} / count(*) AS rate,
        CAST(sum(surge_multiplier) * 100 AS BIGINT) / count(surge_multiplier) AS surge
    FROM rides GROUP BY 1, 2
)
GROUP BY city
"""


def cancel_rate_by_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cancellations and lost fares by city and surge level."""
    return surge.cancel_rate_by_surge(read_table(spark, data_dir, "rides"))


CANCEL_RATE_BY_SURGE_SQL = f"""
SELECT city, CAST(floor(surge_multiplier * 10) * 0.1 AS DECIMAL(3,1)) AS surge_level,
    count(*) AS total_rides, {sql.CANCELLED} AS cancelled_rides, {sql.NO_DRIVER} AS no_driver_rides,
    {sql.CANCELLED} / count(*) AS cancellation_rate,
    CAST(sum(if(ride_status = 'cancelled', final_fare, 0)) AS DECIMAL(18,2)) AS cancelled_fares
FROM rides WHERE surge_multiplier IS NOT NULL GROUP BY 1, 2
"""


def cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression per city that predicts cancellation probability from surge."""
    return cancellation.cancellation_model(read_table(spark, data_dir, "rides"))
