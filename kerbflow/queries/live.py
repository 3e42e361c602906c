"""Streaming jobs, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.queries import fragments as sql
from kerbflow.queries.ride_files import LINES_PER_FILE_SQL, NEW_LINES_SQL
from kerbflow.queries.workspace import create_temp_store
from kerbflow.schemas import RIDES
from kerbflow.sources.dataset import read_table, get_table_path, read_table_stream
from kerbflow.sources.ride_files import read_lines_stream
from kerbflow.streaming import monitors
from kerbflow.streaming.ingest import feed_ingest, file_ingest
from kerbflow.streaming.revenue import live_revenue_trend
from kerbflow.streaming.shifts import live_shifts
from kerbflow.support.scratch import create_scratch_folder

FEED_RIDES_SQL = "SELECT DISTINCT * FROM ride_feed"
FEED_RIDES_WITH_CITY_AND_TIME_SQL = (
    f"{FEED_RIDES_SQL} WHERE city IS NOT NULL AND request_ts IS NOT NULL"
)


def stream_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each incoming ride file exactly once and return the load log."""
    lines = read_lines_stream(spark, get_table_path(data_dir, "ride_csv_lines"))
    return file_ingest(lines, create_temp_store(spark, data_dir, "rides")).catch_up()


LOAD_LOG_SQL = f"""
SELECT file_name, data_lines, invalid_lines,
    data_lines - invalid_lines - coalesce(loaded, 0) AS repeated_lines,
    coalesce(loaded, 0) AS rides_loaded
FROM ({LINES_PER_FILE_SQL})
LEFT JOIN (SELECT file_name, count(*) AS loaded FROM ({NEW_LINES_SQL}) GROUP BY 1) USING (file_name)
"""


def stream_ride_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the live feed to the rides table exactly once and return the new rides."""
    store = create_temp_store(spark, data_dir, "rides")
    initial_folders = store.folders()
    feed_ingest(
        read_table_stream(spark, data_dir, "ride_feed"), store
    ).start().awaitTermination()
    return store.rides_added_since(initial_folders).select(*RIDES.names)


NEW_FEED_RIDES_SQL = f"""
SELECT {sql.RIDE_COLUMNS} FROM ({FEED_RIDES_SQL}) ANTI JOIN rides USING (ride_id)
WHERE {sql.WITHIN_LIMITS}
"""


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the hourly demand rollup from the live feed."""
    feed = read_table_stream(spark, data_dir, "ride_feed")
    return monitors.live_hourly_demand(
        feed, create_scratch_folder(spark, "live")
    ).catch_up()


FEED_HOURLY_DEMAND_SQL = sql.hourly_rollup(f"({FEED_RIDES_WITH_CITY_AND_TIME_SQL})")


def stream_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily revenue and growth from a stream of ride corrections."""
    updates = read_table_stream(spark, data_dir, "ride_updates")
    rides = read_table(spark, data_dir, "rides")
    trend = live_revenue_trend(
        updates, rides, create_scratch_folder(spark, "live")
    ).catch_up()
    return trend.drop("total_rides", "completed_rides")


CORRECTED_REVENUE_TREND_SQL = sql.revenue_trend(sql.CORRECTED_RIDES)


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each 15-minute window in which a city's mean surge exceeds 1.2."""
    feed = read_table_stream(spark, data_dir, "ride_feed")
    return monitors.surge_alerts(feed, create_scratch_folder(spark, "live")).catch_up()


SURGE_ALERTS_SQL = f"""
SELECT city, time_bucket(INTERVAL 15 MINUTE, request_ts) AS window_start,
    avg(surge_multiplier) AS avg_surge, max(surge_multiplier) AS max_surge,
    count(*) AS total_rides, 100 * {sql.CANCELLED} / count(*) AS cancel_rate_pct
FROM ({FEED_RIDES_WITH_CITY_AND_TIME_SQL}) GROUP BY 1, 2 HAVING {sql.IS_HIGH_SURGE}
"""


def stream_live_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's five busiest pickup cells per one-hour sliding window."""
    feed = read_table_stream(spark, data_dir, "ride_feed")
    return monitors.live_hotspots(feed, create_scratch_folder(spark, "live")).catch_up()


SLIDING_HOTSPOTS_SQL = f"""
SELECT city, window_start, (row_number() OVER busiest)::INT AS position, lat_bucket, lng_bucket,
    demand_count
FROM (
    SELECT city, time_bucket(INTERVAL 15 MINUTE, request_ts) - to_minutes(back) AS window_start,
        {sql.CELL}, count(*) AS demand_count
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM ({FEED_RIDES_WITH_CITY_AND_TIME_SQL}))
    WHERE pickup_lat IS NOT NULL AND pickup_lng IS NOT NULL GROUP BY 1, 2, 3, 4
)
WINDOW busiest AS (
    PARTITION BY city, window_start ORDER BY demand_count DESC, lat_bucket, lng_bucket
)
QUALIFY position <= 5
"""


def stream_driver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running scorecard for every registered driver from the live feed."""
    feed = read_table_stream(spark, data_dir, "ride_feed")
    drivers = read_table(spark, data_dir, "drivers")
    return monitors.live_scorecard(
        feed, drivers, create_scratch_folder(spark, "live")
    ).catch_up()


FEED_SCORECARD_SQL = sql.driver_scorecards(f"({FEED_RIDES_SQL})")


def stream_driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each driver's live rides into shifts, splitting on gaps of over two hours."""
    feed = read_table_stream(spark, data_dir, "ride_feed")
    return live_shifts(feed, create_scratch_folder(spark, "live")).catch_up()


FEED_SHIFTS_SQL = sql.shifts(f"({FEED_RIDES_SQL})")


def stream_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the live feed's duplicate, late and incomplete records per hour."""
    feed = read_table_stream(spark, data_dir, "ride_feed")
    return monitors.feed_health(feed, create_scratch_folder(spark, "live")).catch_up()


FEED_HEALTH_SQL = """
SELECT date_trunc('hour', sent_ts) AS sent_hour, count(*) AS deliveries,
    count(DISTINCT ride_id) AS total_rides,
    count(DISTINCT ride_id) FILTER (sent_ts > request_ts + INTERVAL 2 HOUR) AS late_rides,
    count(DISTINCT ride_id) FILTER (sent_ts < request_ts) AS early_rides,
    floor(max(epoch_us(sent_ts) - epoch_us(request_ts)) / 1e6)::BIGINT AS max_delay_seconds,
    count(DISTINCT ride_id) FILTER (city IS NULL OR request_ts IS NULL) AS incomplete_rides
FROM ride_feed GROUP BY 1
"""


def stream_demand_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare live hourly demand with each city's historical baseline and flag spikes."""
    feed = read_table_stream(spark, data_dir, "ride_feed")
    rides = read_table(spark, data_dir, "rides")
    return monitors.demand_monitor(
        feed, rides, create_scratch_folder(spark, "live")
    ).catch_up()


DEMAND_SPIKES_SQL = f"""
SELECT city, hour_bucket, ride_requests, past_rides / past_dates AS expected_requests,
    coalesce(2 * ride_requests * past_dates > 3 * past_rides, false) AS is_spike
FROM (
    SELECT live.*, nullif(count(DISTINCT past.hour_bucket::DATE), 0) AS past_dates,
        sum(if(hour(past.hour_bucket) = hour(live.hour_bucket), past.ride_requests, 0))
            AS past_rides
    FROM (
        SELECT city, {sql.HOUR} AS hour_bucket, count(*) AS ride_requests
        FROM ({FEED_RIDES_WITH_CITY_AND_TIME_SQL}) ANTI JOIN rides USING (ride_id) GROUP BY 1, 2
    ) live
    LEFT JOIN ({sql.hourly_rollup("rides")}) past
        ON past.city = live.city AND isodow(past.hour_bucket) = isodow(live.hour_bucket)
    GROUP BY 1, 2, 3
)
"""
