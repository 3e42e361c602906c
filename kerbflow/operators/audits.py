"""Data quality checks of stored rides against dimensions, service areas and pricing rules."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions import pricing
from kerbflow.functions.grid import MAX_DROP_OFFSET, MAX_PICKUP_OFFSET, is_near_centre
from kerbflow.functions.measures import COMPLETED, sum_fares, has_status, ride_count
from kerbflow.functions.times import request_hour
from kerbflow.schemas import FARE, RIDES
from kerbflow.support.joins import (
    join_lookup,
    apply_bloom_filter,
    with_group_aggregates,
)
from kerbflow.support.scratch import checkpoint_df

# Upstream systems price in floating point and may be off by a cent.
FARE_TOLERANCE = Decimal("0.01")


def orphan_ride_keys(
    rides: DataFrame, drivers: DataFrame, riders: DataFrame
) -> DataFrame:
    """Find driver and rider ids that are missing from the dimensions, with the affected revenue."""

    def find_orphans(role: str, dimension: DataFrame) -> DataFrame:
        key = f"{role}_id"
        totals_df = (
            rides.filter(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("person_id"))
            .agg(
                ride_count(),
                F.min("request_ts").alias("first_request_ts"),
                F.max("request_ts").alias("last_request_ts"),
                sum_fares().alias("revenue"),
            )
        )
        dim_keys = dimension.select(F.col(key).alias("person_id"))
        return totals_df.join(dim_keys, "person_id", "left_anti").select(
            F.lit(role).alias("role"), "*"
        )

    return find_orphans("driver", drivers).unionByName(find_orphans("rider", riders))


def double_loaded_rides(rides: DataFrame) -> DataFrame:
    """Find duplicate rides: those that match a ride with a lower id on every other column.

    Only an 8-byte hash per ride is shuffled to identify candidates, which a second scan selects
    with a Bloom filter. Candidates are compared in full, so collisions cause no false positives.
    """
    content_cols = [name for name in RIDES.names if name != "ride_id"]
    hashed_df = rides.withColumn("fingerprint", F.xxhash64(*content_cols))
    duplicate_hashes = (
        hashed_df.groupBy("fingerprint")
        .count()
        .filter(F.col("count") > 1)
        .select("fingerprint")
    )
    candidates = apply_bloom_filter(hashed_df, duplicate_hashes, "fingerprint")
    candidates = checkpoint_df(
        candidates.select("ride_id", F.struct(*content_cols).alias("ride"))
    )
    aggregates = {"original_ride_id": F.min("ride_id"), "copies": F.count("*")}
    excess_revenue = (
        F.when(has_status(COMPLETED), F.col("final_fare")).otherwise(0).cast(FARE)
    )
    return (
        with_group_aggregates(candidates, ["ride"], aggregates, spread_by=["ride_id"])
        .filter(F.col("ride_id") > F.col("original_ride_id"))
        .select("ride_id", "original_ride_id", "copies", "ride.*")
        .withColumn("excess_revenue", excess_revenue)
        .select(
            "ride_id",
            "original_ride_id",
            "copies",
            "city",
            "request_ts",
            "excess_revenue",
        )
    )


def service_area_audit(rides: DataFrame, cities: DataFrame) -> DataFrame:
    """Count pickups and drops outside each city's service area, and pickups recorded as (0, 0)."""
    is_known_city = F.count("centre_lat") > 0

    def count_outside(point: str, max_offset: Decimal) -> Column:
        return F.when(is_known_city, F.count_if(~is_near_centre(point, max_offset)))

    is_zero_pickup = (F.col("pickup_lat") == 0) & (F.col("pickup_lng") == 0)
    return (
        join_lookup(rides, cities, ["city"], "left")
        .groupBy("city")
        .agg(
            is_known_city.alias("known_city"),
            ride_count(),
            count_outside("pickup", MAX_PICKUP_OFFSET).alias("pickups_outside"),
            count_outside("drop", MAX_DROP_OFFSET).alias("drops_outside"),
            F.count_if(is_zero_pickup).alias("zero_pickups"),
        )
    )


def demand_bands(rides: DataFrame) -> DataFrame:
    """Aggregate observed demand and surge by city and the pricing rules' demand multiplier."""
    hourly = rides.groupBy("city", request_hour()).agg(
        ride_count(),
        F.sum("surge_multiplier").alias("surge_sum"),
        F.count("surge_multiplier").alias("surge_count"),
    )
    multiplier = pricing.demand_multiplier("hour_bucket").alias("demand_multiplier")
    return hourly.groupBy("city", multiplier).agg(
        F.sum("total_rides").alias("total_rides"),
        F.count("hour_bucket").alias("active_hours"),
        F.avg("total_rides").alias("rides_per_hour"),
        F.try_divide(F.sum("surge_sum").cast("double"), F.sum("surge_count")).alias(
            "avg_surge"
        ),
    )


def surge_band_audit(rides: DataFrame) -> DataFrame:
    """Check each ride's surge against the band allowed for its hour and weekday."""
    surge = F.col("surge_multiplier")
    verdict = (
        F.when(surge.isNull(), "missing")
        .when(surge < F.col("band_low"), "below")
        .when(surge > F.col("band_high"), "above")
        .otherwise("inside")
    )
    return (
        rides.withColumn("multiplier", pricing.demand_multiplier())
        .withColumn("band", pricing.surge_band(F.col("multiplier")))
        .select("ride_id", "city", "surge_multiplier", "band.*")
        .withColumn("verdict", verdict)
    )


def fare_audit(rides: DataFrame) -> DataFrame:
    """Recompute each ride's fare from the pricing formula and flag stored fares that differ."""
    amount_type = "decimal(10,2)"
    expected_base = F.col("expected_base")
    expected_final = F.col("expected_final")
    verdict = (
        F.when(
            F.greatest(F.abs("base_diff"), F.abs("final_diff")) > FARE_TOLERANCE,
            "mispriced",
        )
        .when(expected_final.isNull(), "no_surge")
        .otherwise("ok")
    )
    return (
        rides.withColumn(
            "expected_base", pricing.base_fare(F.col("distance_km")).cast(amount_type)
        )
        .withColumn(
            "expected_final",
            pricing.apply_surge(expected_base, F.col("surge_multiplier")).cast(
                amount_type
            ),
        )
        .select(
            "ride_id",
            expected_base,
            expected_final,
            (F.col("base_fare") - expected_base).cast(amount_type).alias("base_diff"),
            (F.col("final_fare") - expected_final)
            .cast(amount_type)
            .alias("final_diff"),
        )
        .withColumn("verdict", verdict)
    )
