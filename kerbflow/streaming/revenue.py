"""Daily revenue and growth, updated incrementally from a stream of ride corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from kerbflow.functions.measures import COMPLETED, has_status
from kerbflow.functions.times import truncate_to_day
from kerbflow.operators.corrections import get_latest_updates, split_valid_invalid
from kerbflow.operators.revenue import with_daily_growth
from kerbflow.schemas import BIGINT, FARE, MONEY, TEXT, TIMESTAMP_NTZ, record
from kerbflow.sources.table import Table
from kerbflow.streaming.job import StreamingJob, create_streaming_job
from kerbflow.support.joins import semi_join_stored

# One ride version's contribution to the trend. ``fare`` is null unless the ride was completed.
# ``updated_ts``, ``update_id`` and ``batch`` are null for the original, uncorrected version.
RIDE_VERSIONS_SCHEMA = record(
    ride_id=BIGINT,
    day=TIMESTAMP_NTZ,
    city=TEXT,
    fare=FARE,
    updated_ts=TIMESTAMP_NTZ,
    update_id=BIGINT,
    batch=BIGINT,
)
# The counts are used to detect when corrections leave a day with no rides or no completed rides.
REVENUE_TREND_SCHEMA = record(
    day=TIMESTAMP_NTZ,
    city=TEXT,
    revenue=MONEY,
    pct_growth_dod=DecimalType(22, 2),
    total_rides=BIGINT,
    completed_rides=BIGINT,
)


def _to_ride_versions(df: DataFrame) -> DataFrame:
    fare = F.when(has_status(COMPLETED), F.col("final_fare")).alias("fare")
    return df.select("*", truncate_to_day(), fare).to(RIDE_VERSIONS_SCHEMA)


def _to_revenue_deltas(versions: DataFrame, sign: int) -> DataFrame:
    return versions.selectExpr(
        "day",
        "city",
        f"{'-' if sign < 0 else ''}fare AS revenue",
        f"{sign}L AS total_rides",
        f"if(fare IS NULL, 0, {sign}L) AS completed_rides",
    )


def _compute_trend(df: DataFrame) -> DataFrame:
    daily_totals = df.groupBy("day", "city").agg(
        F.when(F.sum("completed_rides") > 0, F.sum("revenue").cast(MONEY)).alias(
            "revenue"
        ),
        F.sum("total_rides").alias("total_rides"),
        F.sum("completed_rides").alias("completed_rides"),
    )
    return with_daily_growth(daily_totals.filter("total_rides > 0"))


def live_revenue_trend(
    updates: DataFrame, history: DataFrame, path: str
) -> StreamingJob:
    """Maintain the revenue trend of ``history`` with each ride's latest valid update applied.

    The history is aggregated once. Each batch then retracts the previous versions of its rides and
    adds their latest versions, so it processes only those rides and the daily totals.
    """
    trend_table = Table(updates.sparkSession, path, REVENUE_TREND_SCHEMA)
    update_log = Table(updates.sparkSession, f"{path}/_received", RIDE_VERSIONS_SCHEMA)
    if not trend_table.exists():
        trend_table.append(
            _compute_trend(_to_revenue_deltas(_to_ride_versions(history), 1))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > update_log.progress("batch", -1):
            update_log.append(
                batch_df.withColumn("batch", F.lit(batch_id)), batch=batch_id
            )
        version_history = _to_ride_versions(history).union(
            update_log.read().filter(F.col("batch") < batch_id)
        )
        previous_versions = get_latest_updates(
            semi_join_stored(version_history, batch_df, "ride_id")
        )
        latest_versions = get_latest_updates(previous_versions.unionByName(batch_df))
        deltas = _to_revenue_deltas(previous_versions, -1).union(
            _to_revenue_deltas(latest_versions, 1)
        )
        trend_table.replace(
            _compute_trend(trend_table.read().select(*deltas.columns).union(deltas)),
            batch=batch_id,
        )

    valid_df, _ = split_valid_invalid(updates)
    return create_streaming_job(trend_table, _to_ride_versions(valid_df), process_batch)
