"""Daily job: load new files, then retrain each city's model on the refreshed rollup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.forecasting.registry import LagMode
from kerbflow.functions.measures import ride_count
from kerbflow.plans.load import load_ride_files
from kerbflow.plans.rollup import refresh_hourly_demand
from kerbflow.plans.training import train_from_store
from kerbflow.sources.store import RideStore


def load_and_retrain(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    models_path: str,
    lags: LagMode = "rows",
) -> DataFrame:
    """Load new files and retrain; return post-load ride counts and holdout errors per trained city."""
    store = RideStore(spark, store_path)
    folders_before_load = store.folders()
    load_ride_files(spark, input_path, store_path)
    # Refresh even without new files, since streams and corrections may have changed the rides.
    refresh_hourly_demand(store)
    training_runs = train_from_store(spark, store_path, models_path, lags)

    latest_hours = (
        store.hourly_demand.read()
        .groupBy("city")
        .agg(F.max("hour_bucket").alias("last_hour"))
    )
    new_ride_counts = (
        store.rides_added_since(folders_before_load)
        .groupBy("city")
        .agg(ride_count("new_rides"))
    )
    report = (
        training_runs.join(latest_hours, "city")
        .join(new_ride_counts, "city", "left")
        .fillna(0, "new_rides")
    )
    return report.select(
        "city",
        "stored_rides",
        "new_rides",
        "last_hour",
        "train_hours",
        "test_hours",
        "mae",
        "mape",
    )
