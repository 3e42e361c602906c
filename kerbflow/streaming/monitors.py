"""Streaming metrics over the ride feed, each maintained in a table at ``path``.

The feed has at-least-once delivery. Spark's state store tracks ride IDs and running aggregates, and
only the rows updated by a micro-batch are emitted and merged into their partitions.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.grid import CELL_COLUMNS, pickup_cell
from kerbflow.functions.measures import ride_count
from kerbflow.functions.times import (
    hour_of_day,
    tumbling_window_start,
    request_hour,
    seconds_between,
)
from kerbflow.operators.demand import hourly_demand, compute_baseline_demand
from kerbflow.operators.drivers import driver_totals, scorecard_rows
from kerbflow.operators.hotspots import cell_ranking_order
from kerbflow.operators.surge import HIGH_SURGE_THRESHOLD, surge_by_period
from kerbflow.schemas import (
    BIGINT,
    DOUBLE,
    BOOLEAN,
    HOURLY_DEMAND,
    INT,
    TEXT,
    TIMESTAMP_NTZ,
    record,
)
from kerbflow.sources.table import Table, partition_by_bucket, partition_by_day
from kerbflow.streaming.feed import deduplicate_feed
from kerbflow.streaming.job import StreamingJob, create_streaming_job
from kerbflow.support.joins import get_existing_keys
from kerbflow.support.ranking import top_n_per_group

LATENESS_THRESHOLD_SECONDS = 2 * 3600

CITY_AND_TIME_COLUMNS = ("city", "request_ts")
OUTCOME_COLUMNS = ("surge_multiplier", "final_fare", "ride_status")

HOUR_BUCKET_PARTITIONING = partition_by_day("hour_bucket", small=True)
WINDOW_START_PARTITIONING = partition_by_day("window_start", small=True)


def live_hourly_demand(feed: DataFrame, path: str) -> StreamingJob:
    """Maintain the hourly demand rollup. Late rides update the hour they were requested in."""
    table = Table(feed.sparkSession, path, HOURLY_DEMAND, HOUR_BUCKET_PARTITIONING)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_df, ["city", "hour_bucket"], batch=batch_id)

    rides = deduplicate_feed(feed, CITY_AND_TIME_COLUMNS, OUTCOME_COLUMNS)
    return create_streaming_job(table, hourly_demand(rides), process_batch)


def surge_alerts(
    feed: DataFrame, path: str, threshold: Decimal = HIGH_SURGE_THRESHOLD
) -> StreamingJob:
    """Maintain alerts for 15-minute windows in which a city's average surge exceeds ``threshold``.

    An alert is deleted if later rides bring the average down to the threshold or below.
    """
    rides = deduplicate_feed(feed, CITY_AND_TIME_COLUMNS, OUTCOME_COLUMNS)
    surge_windows = surge_by_period(
        rides, tumbling_window_start("15 minutes").alias("window_start")
    )

    def select_alerts(df: DataFrame) -> DataFrame:
        return df.filter(F.col("avg_surge") > threshold).selectExpr(
            "city",
            "window_start",
            "double(avg_surge) AS avg_surge",
            "max_surge",
            "total_rides",
            "double(cancel_rate_pct) AS cancel_rate_pct",
        )

    table = Table(
        feed.sparkSession,
        path,
        select_alerts(surge_windows).schema,
        WINDOW_START_PARTITIONING,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            select_alerts(batch_df),
            ["city", "window_start"],
            stale=batch_df,
            batch=batch_id,
        )

    return create_streaming_job(table, surge_windows.drop("revenue"), process_batch)


def live_hotspots(feed: DataFrame, path: str, limit: int = 5) -> StreamingJob:
    """Maintain each city's top pickup cells over a 60-minute window sliding every 15 minutes."""
    window_keys = ["city", "window_start"]
    window_start = F.window("request_ts", "60 minutes", "15 minutes")["start"].alias(
        "window_start"
    )
    cell_counts = (
        deduplicate_feed(feed, [*CITY_AND_TIME_COLUMNS, "pickup_lat", "pickup_lng"])
        .groupBy("city", window_start, *pickup_cell())
        .agg(ride_count("demand_count"))
    )
    schema = record(
        record(city=TEXT, window_start=TIMESTAMP_NTZ, position=INT),
        cell_counts.drop(*window_keys).schema,
    )
    table = Table(feed.sparkSession, path, schema, WINDOW_START_PARTITIONING)

    def get_top_cells(cells: DataFrame) -> DataFrame:
        latest_counts = cells.groupBy(*window_keys, *CELL_COLUMNS).agg(
            F.max("demand_count").alias("demand_count")
        )
        return top_n_per_group(latest_counts, window_keys, cell_ranking_order(), limit)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Counts only increase, so the new top N is among the previous top N and the updated cells.
        affected_partitions = table.partitions_of(batch_df)
        candidates = (
            table.read(affected_partitions).select(*batch_df.columns).union(batch_df)
        )
        table.replace(get_top_cells(candidates), affected_partitions, batch=batch_id)

    return create_streaming_job(table, cell_counts, process_batch)


def live_scorecard(
    feed: DataFrame, drivers: DataFrame, path: str, buckets: int = 16
) -> StreamingJob:
    """Maintain a scorecard for every registered driver, including drivers with no rides.

    Drivers are hash-partitioned into ``buckets`` buckets, and each batch rewrites only the affected
    ones. The bucket count must not change after the first run. Totals are also tracked for
    unregistered drivers. The first batch of each run picks up changes to ``drivers``, so a newly
    registered driver's scorecard includes their earlier rides.
    """
    rides = deduplicate_feed(
        feed, ["driver_id"], ["driver_rating", "final_fare", "ride_status"]
    )
    running_totals = driver_totals(rides)
    partitioning = partition_by_bucket("driver_id", buckets)
    totals_table = Table(
        feed.sparkSession, f"{path}/_totals", running_totals.schema, partitioning
    )
    table = Table(
        feed.sparkSession,
        path,
        scorecard_rows(drivers, totals_table.read()).schema,
        partitioning,
    )
    batch_id_at_startup = table.progress("batch", -1)

    def find_changed_drivers() -> list[DataFrame]:
        dfs = drivers, table.read()
        current_df, stored_df = (
            df.select("driver_id", "driver_name", "city") for df in dfs
        )
        return [current_df.subtract(stored_df), stored_df.subtract(current_df)]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_table.merge(batch_df, ["driver_id"])
        is_first_batch = table.progress("batch", -1) == batch_id_at_startup
        affected_buckets = table.partitions_of(
            batch_df, *find_changed_drivers() if is_first_batch else []
        )
        affected_drivers = drivers.filter(
            F.expr(partitioning.value).isin(*map(int, affected_buckets))
        )
        table.replace(
            scorecard_rows(affected_drivers, totals_table.read(affected_buckets)),
            affected_buckets,
            batch=batch_id,
        )

    return create_streaming_job(table, running_totals, process_batch)


def feed_health(feed: DataFrame, path: str) -> StreamingJob:
    """Maintain counts of deliveries and of late, early and incomplete rides per ``sent_hour``."""
    records = feed.select(
        "ride_id",
        "sent_ts",
        seconds_between(F.col("request_ts"), F.col("sent_ts")).alias("delay"),
        F.expr("city IS NULL OR request_ts IS NULL AS incomplete"),
    )
    # After the union, delivery rows are identified by a null ride_id. Their other per-ride columns
    # are null too, so they do not affect the ride metrics.
    deliveries = records.select("sent_ts")
    metrics = (
        deduplicate_feed(records, ["sent_ts"], ["delay", "incomplete"])
        .unionByName(deliveries, allowMissingColumns=True)
        .groupBy(tumbling_window_start("1 hour", "sent_ts").alias("sent_hour"))
        .agg(
            F.expr("count_if(ride_id IS NULL) AS deliveries"),
            F.expr("count(ride_id) AS total_rides"),
            F.expr(f"count_if(delay > {LATENESS_THRESHOLD_SECONDS}) AS late_rides"),
            F.expr("count_if(delay < 0) AS early_rides"),
            F.expr("bigint(floor(max(delay))) AS max_delay_seconds"),
            F.expr("count_if(incomplete) AS incomplete_rides"),
        )
    )
    table = Table(feed.sparkSession, path, metrics.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_df, ["sent_hour"], batch=batch_id)

    return create_streaming_job(table, metrics, process_batch)


def demand_monitor(
    feed: DataFrame, history: DataFrame, path: str, factor: Decimal = Decimal("1.5")
) -> StreamingJob:
    """Compare hourly counts of rides not in ``history`` with the historical baseline.

    An hour is a spike if its requests exceed ``factor`` times the baseline for its city, weekday
    and hour. The baseline is computed once, on the first batch, and stored alongside the table.
    """
    spark = feed.sparkSession
    hour_keys = ["city", "hour_bucket"]
    schema = record(
        city=TEXT,
        hour_bucket=TIMESTAMP_NTZ,
        ride_requests=BIGINT,
        expected_requests=DOUBLE,
        is_spike=BOOLEAN,
    )
    table = Table(spark, path, schema, HOUR_BUCKET_PARTITIONING)
    baseline_df = compute_baseline_demand(history)
    baseline_table = Table(spark, f"{path}/_usual_demand", baseline_df.schema)

    def compare_to_baseline(counts: DataFrame) -> DataFrame:
        keyed_counts = counts.select(
            "*",
            F.weekday("hour_bucket").alias("day_of_week"),
            hour_of_day("hour_bucket"),
        )
        exceeds_threshold = F.expr("ride_requests * past_dates") > F.col(
            "past_rides"
        ) * F.lit(factor)
        return keyed_counts.join(
            baseline_table.read(), ["city", "day_of_week", "hour_of_day"], "left"
        ).withColumns(
            {
                "expected_requests": F.expr("past_rides / past_dates"),
                "is_spike": F.coalesce(exceeds_threshold, F.lit(False)),
            }
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not baseline_table.exists():
            baseline_table.append(baseline_df)
        affected_partitions = table.partitions_of(batch_df)
        new_rides = batch_df.join(
            get_existing_keys(history, batch_df, "ride_id"), "ride_id", "left_anti"
        )
        new_rides = new_rides.selectExpr(*hour_keys, "1L AS ride_requests")
        counts = (
            table.read(affected_partitions).select(*new_rides.columns).union(new_rides)
        )
        counts = counts.groupBy(*hour_keys).agg(
            F.sum("ride_requests").alias("ride_requests")
        )
        table.replace(compare_to_baseline(counts), affected_partitions, batch=batch_id)

    rides = deduplicate_feed(feed, CITY_AND_TIME_COLUMNS).select(
        "ride_id", "city", request_hour()
    )
    return create_streaming_job(table, rides, process_batch)
