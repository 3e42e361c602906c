"""Driver reports."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators import drivers, shifts
from kerbflow.queries import fragments as sql
from kerbflow.sources.dataset import read_table, read_tables


def driver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rides, rating, earnings and completion rate per driver, including idle drivers."""
    return drivers.driver_performance(
        *read_tables(spark, data_dir, "drivers", "rides"), top_n=None
    )


DRIVER_SCORECARD_SQL = sql.driver_scorecards("rides")


def driver_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecards of the top 50 drivers by earnings."""
    return drivers.driver_performance(*read_tables(spark, data_dir, "drivers", "rides"))


DRIVER_PERFORMANCE_SQL = f"{DRIVER_SCORECARD_SQL} LIMIT 50"


def driver_city_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 (driver, ride city) pairs by earnings, using only the rides table."""
    return drivers.driver_city_performance(read_table(spark, data_dir, "rides"))


DRIVER_CITY_PERFORMANCE_SQL = f"""
SELECT driver_id, city, count(*) AS total_rides, avg(driver_rating) AS avg_rating,
    coalesce({sql.REVENUE}, 0) AS total_earnings, {sql.COMPLETED} AS completed_rides,
    100 * {sql.COMPLETED} / count(*) AS completion_rate_pct
FROM rides WHERE driver_id IS NOT NULL GROUP BY 1, 2
ORDER BY total_earnings DESC, driver_id, city LIMIT 50
"""


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drivers by mean rating in eight equal-width bins."""
    return drivers.rating_histogram(*read_tables(spark, data_dir, "drivers", "rides"))


RATING_HISTOGRAM_SQL = f"""
WITH ratings AS (
    SELECT avg_rating AS rating FROM ({DRIVER_SCORECARD_SQL}) WHERE avg_rating IS NOT NULL
), bins AS (
    SELECT bin, lowest + (highest - lowest) * (bin - 1) * 0.125 AS low,
        lowest + (highest - lowest) * bin * 0.125 AS high
    FROM (
        SELECT min(rating) AS lowest, max(rating) AS highest, unnest(range(1, 9)) AS bin
        FROM ratings HAVING count(*) > 0
    )
)
SELECT CAST(bin AS INT) AS bin, CAST(low AS DOUBLE) AS bin_low, CAST(high AS DOUBLE) AS bin_high, (
    SELECT count(*) FROM ratings
    WHERE if(low = high, bin = 1, rating >= low AND (rating < high OR bin = 8))
) AS driver_count
FROM bins
"""


def earnings_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of driver earnings per home city."""
    return drivers.earnings_spread(*read_tables(spark, data_dir, "drivers", "rides"))


EARNINGS_SPREAD_SQL = f"""
WITH earners AS (
    SELECT city, total_earnings AS earnings, CAST(total_earnings * 100 AS BIGINT) AS cents
    FROM ({DRIVER_SCORECARD_SQL}) WHERE total_earnings IS NOT NULL
), boxes AS (
    SELECT city, quantile_cont(cents, [0.25, 0.5, 0.75]) AS box FROM earners GROUP BY city
), judged AS (
    SELECT *, cents BETWEEN 2.5 * box[1] - 1.5 * box[3] AND 2.5 * box[3] - 1.5 * box[1] AS inside
    FROM earners JOIN boxes USING (city)
)
SELECT city, count(*) AS driver_count,
    box[1] / 100 AS q1, box[2] / 100 AS median, box[3] / 100 AS q3,
    min(earnings) FILTER (inside) AS whisker_low, max(earnings) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers, max(earnings) AS max_earnings
FROM judged GROUP BY city, box
"""


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each driver's stored rides into shifts, splitting on gaps of over two hours."""
    return shifts.driver_shifts(read_table(spark, data_dir, "rides"))


DRIVER_SHIFTS_SQL = sql.shifts("rides")
