"""Pickup and drop-off location reports."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators import clusters, hotspots, zones
from kerbflow.queries import REPORT_TIME
from kerbflow.queries import fragments as sql
from kerbflow.sources.dataset import read_table, read_tables

RECENT_CELLS_SQL = f"""
SELECT city, {sql.CELL}, count(*) AS demand_count
FROM rides WHERE request_ts >= {sql.days_before_report(7)} GROUP BY 1, 2, 3
"""


def demand_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 busiest pickup cells of the last seven days."""
    return hotspots.demand_hotspots(
        read_table(spark, data_dir, "rides"), as_of=REPORT_TIME
    )


DEMAND_HOTSPOTS_SQL = f"{RECENT_CELLS_SQL} ORDER BY 4 DESC, 1, 2, 3 LIMIT 200"


def hotspots_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 busiest pickup cells of all time, using floating-point half-even rounding."""
    return hotspots.demand_hotspots(
        read_table(spark, data_dir, "rides"), days=None, half_even=True
    )


HOTSPOTS_ALL_TIME_SQL = """
SELECT city,
    CAST(round_even(pickup_lat::VARCHAR::DOUBLE * 1000, 0) / 1000 AS DECIMAL(7,3)) AS lat_bucket,
    CAST(round_even(pickup_lng::VARCHAR::DOUBLE * 1000, 0) / 1000 AS DECIMAL(7,3)) AS lng_bucket,
    count(*) AS demand_count
FROM rides GROUP BY 1, 2, 3 ORDER BY 4 DESC, 1, 2, 3 LIMIT 200
"""


def hotspot_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top 20 pickup cells by week-over-week demand growth."""
    return hotspots.hotspot_weekly_change(
        read_table(spark, data_dir, "rides"), REPORT_TIME
    )


HOTSPOT_WEEKLY_CHANGE_SQL = f"""
SELECT * FROM (
    SELECT city, {sql.CELL}, count(*) FILTER (is_recent) AS recent_count,
        count(*) FILTER (NOT is_recent) AS previous_count, recent_count - previous_count AS growth,
        count(*) FILTER (is_recent AND ride_status = 'no_driver') AS recent_no_driver
    FROM (SELECT *, request_ts >= {sql.days_before_report(7)} AS is_recent FROM rides)
    WHERE request_ts >= {sql.days_before_report(14)} GROUP BY 1, 2, 3
)
WHERE growth > 0
QUALIFY row_number() OVER (PARTITION BY city ORDER BY growth DESC, lat_bucket, lng_bucket) <= 20
"""


def trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed trips, distance and revenue by city and origin-destination pair."""
    return hotspots.trip_flows(read_table(spark, data_dir, "rides"))


TRIP_FLOWS_SQL = f"""
SELECT city,
    CAST(round(pickup_lat, 2) AS DECIMAL(6,2)) AS from_lat,
    CAST(round(pickup_lng, 2) AS DECIMAL(6,2)) AS from_lng,
    CAST(round(drop_lat, 2) AS DECIMAL(6,2)) AS to_lat,
    CAST(round(drop_lng, 2) AS DECIMAL(6,2)) AS to_lng,
    count(*) AS trips, CAST(sum(distance_km) AS DECIMAL(18,2)) AS total_km,
    {sql.REVENUE} AS revenue,
    avg(epoch_us(drop_ts) - epoch_us(pickup_ts)) FILTER (drop_ts >= pickup_ts) / 6e7 AS avg_minutes
FROM rides WHERE ride_status = 'completed' GROUP BY 1, 2, 3, 4, 5
"""


def pickup_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent pickup cells that each contain at least 0.05% of the city's rides."""
    return clusters.pickup_clusters(read_table(spark, data_dir, "rides"))


PICKUP_CLUSTERS_SQL = f"""
WITH RECURSIVE busy AS (
    SELECT *, row_number() OVER (ORDER BY city, lat_bucket, lng_bucket) AS cell
    FROM (
        SELECT city, {sql.CELL}, count(*) AS rides FROM rides GROUP BY 1, 2, 3
        QUALIFY count(*) >= 2 AND count(*) * 2000 >= sum(count(*)) OVER (PARTITION BY city)
    )
), touching AS (
    SELECT a.cell, b.cell AS neighbour FROM busy a JOIN busy b USING (city)
    WHERE abs(a.lat_bucket - b.lat_bucket) <= 0.001 AND abs(a.lng_bucket - b.lng_bucket) <= 0.001
), linked (cell, other) AS (
    SELECT cell, cell FROM busy
    UNION
    SELECT l.cell, t.neighbour FROM linked l JOIN touching t ON t.cell = l.other
)
SELECT b.city, a.lat_bucket AS anchor_lat, a.lng_bucket AS anchor_lng, count(*) AS cells,
    CAST(sum(b.rides) AS BIGINT) AS demand_count,
    sum(b.lat_bucket * b.rides) / sum(b.rides) AS centre_lat,
    sum(b.lng_bucket * b.rides) / sum(b.rides) AS centre_lng
FROM (SELECT cell, min(other) AS anchor FROM linked GROUP BY cell) c
JOIN busy b ON b.cell = c.cell JOIN busy a ON a.cell = c.anchor
GROUP BY 1, 2, 3
"""


def pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each city's pickups into twelve compact zones."""
    return zones.pickup_zones(*read_tables(spark, data_dir, "rides", "cities"))
