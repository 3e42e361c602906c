"""Cluster each city's pickups into compact demand zones with k-means, for all cities at once.

Most iterations run on a coarse grid whose size is bounded by the service area. Spark then runs
exact iterations over all pickups until every centroid is close to the mean of its assigned rides,
which usually takes one iteration. Centroids stay in a DataFrame throughout.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.grid import MAX_PICKUP_OFFSET, is_near_centre, pickup_cell
from kerbflow.functions.measures import ride_count
from kerbflow.support.joins import join_lookup
from kerbflow.support.scratch import checkpoint_df
from kerbflow.support.spread import group_by_key_ranges

SEED = 42
AXES = ("lat", "lng")

# Makes microdegree coordinates positive so that a lat/lng pair can be packed into one bigint.
_COORDINATE_OFFSET = 2**30


def _get_service_area_pickups(rides: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the pickups inside the service areas, in degrees and in integer microdegrees."""
    in_area_rides = join_lookup(rides, cities, ["city"]).where(
        is_near_centre("pickup", MAX_PICKUP_OFFSET)
    )
    degree_columns = [
        F.col(f"pickup_{axis}").cast("double").alias(axis) for axis in AXES
    ]
    return in_area_rides.select("city", *pickup_cell(), *degree_columns).selectExpr(
        "*", *[f"bigint(rint({axis} * 1e6)) AS micro_{axis}" for axis in AXES]
    )


def _count_and_mean_aggs() -> list[Column]:
    # Integer sums are order-independent, which keeps the zones deterministic.
    return [
        ride_count("rides"),
        *[F.expr(f"avg(micro_{axis}) / 1e6 AS {axis}") for axis in AXES],
    ]


def _fit_grid_centroids(cells: pd.DataFrame, zones: int) -> pd.DataFrame:
    """Fit weighted k-means to one city's grid cells, with k-means++ initialisation."""
    cells = cells.sort_values(list(AXES))
    points = (cells["lat"] + 1j * cells["lng"]).to_numpy()
    weights = cells["rides"].to_numpy(float)
    rng = np.random.default_rng(SEED)
    centroids = np.empty(0, complex)
    sampling_weights = weights
    while len(centroids) < zones and sampling_weights.any():
        centroids = np.append(
            centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = (
            weights * np.abs(points[:, None] - centroids).min(axis=1) ** 2
        )
    inertia = np.inf
    while True:
        nearest = np.abs(points[:, None] - centroids).argmin(axis=1)
        previous_inertia = inertia
        inertia = weights @ np.abs(points - centroids[nearest]) ** 2
        if inertia >= previous_inertia * (1 - 1e-6):
            break
        _, labels = np.unique(nearest, return_inverse=True)
        lat_sum, lng_sum = (
            np.bincount(labels, weights * coords)
            for coords in (points.real, points.imag)
        )
        centroids = (lat_sum + 1j * lng_sum) / np.bincount(labels, weights)
    return pd.DataFrame(
        {"city": cells["city"].iloc[0], "lat": centroids.real, "lng": centroids.imag}
    )


def _assign_to_centroids(
    pickups: DataFrame, centroids: DataFrame, zones: int
) -> DataFrame:
    """Run one exact k-means iteration; return each cluster's count, mean and extreme points."""
    zone_indices = range(zones)
    city_centroids = (
        centroids.groupBy("city")
        .agg(F.array_sort(F.collect_set(F.struct(*AXES))).alias("sorted"))
        .selectExpr(
            "city",
            *[f"get(sorted, {i}).{a} AS {a}_{i}" for i in zone_indices for a in AXES],
        )
    )
    distance_exprs = [
        f"pow(lat - lat_{i}, 2) + pow(lng - lng_{i}, 2) AS distance_{i}"
        for i in zone_indices
    ]
    min_distance_sql = (
        f"least({', '.join(f'distance_{i}' for i in zone_indices)}, NULL) AS shortest"
    )

    def nearest_centroid_sql(axis: str) -> str:
        cases = " ".join(f"WHEN distance_{i} THEN {axis}_{i}" for i in zone_indices)
        return f"CASE shortest {cases} END AS centre_{axis}"

    packed_point = F.expr(
        f"shiftleft(micro_lat + {_COORDINATE_OFFSET}, 31) + micro_lng + {_COORDINATE_OFFSET}"
    )
    return (
        join_lookup(pickups, city_centroids, ["city"])
        .selectExpr(
            "*", *distance_exprs, min_distance_sql, *map(nearest_centroid_sql, AXES)
        )
        .groupBy("city", "centre_lat", "centre_lng")
        .agg(
            *_count_and_mean_aggs(),
            F.min(packed_point).alias("lowest"),
            F.max(packed_point).alias("highest"),
        )
    )


def _unpack_point_sql(packed_point: str) -> str:
    """Return SQL for a struct of a packed point's distance to its zone mean and its coordinates."""
    lat = f"(shiftright({packed_point}, 31) - {_COORDINATE_OFFSET}) / 1e6"
    lng = f"({packed_point} % {2**31} - {_COORDINATE_OFFSET}) / 1e6"
    return f"struct(hypot({lat} - lat, {lng} - lng) AS distance, {lat} AS lat, {lng} AS lng)"


def _find_extra_centroids(clusters: DataFrame, zones: int) -> DataFrame:
    """Return additional centroids for cities with too few zones.

    Each is an extreme point of one of the largest clusters that have multiple distinct points.
    """
    city_window = Window.partitionBy("city")
    is_splittable = F.col("lowest") < F.col("highest")
    split_rank = F.row_number().over(
        city_window.orderBy(~is_splittable, F.desc("rides"), "highest")
    )
    should_split = is_splittable & (
        split_rank + F.count("rides").over(city_window) <= zones
    )
    farther_point_sql = f"greatest({_unpack_point_sql('lowest')}, {_unpack_point_sql('highest')}) AS point"
    clusters_to_split = clusters.withColumn("wanted", should_split).where("wanted")
    return clusters_to_split.selectExpr("city", farther_point_sql).select(
        "city", "point.lat", "point.lng"
    )


def pickup_zones(
    rides: DataFrame, cities: DataFrame, zones: int = 12, tolerance: float = 0.0004
) -> DataFrame:
    """Cluster the pickups inside each city's service area into ``zones`` non-empty zones.

    A city with fewer distinct pickup points gets one zone per point. Each ride is assigned to the
    nearest centroid, with ties going to the lower zone, and each centroid is within ``tolerance``
    degrees of the mean of its rides. Zones are numbered by latitude, then longitude.
    """
    if zones < 1 or tolerance <= 0:
        raise ValueError("zones and tolerance must be positive")
    pickups = _get_service_area_pickups(rides, cities)
    cells = pickups.groupBy("city", "lat_bucket", "lng_bucket").agg(
        *_count_and_mean_aggs()
    )
    centroids = group_by_key_ranges(
        cells.select("city", *AXES, "rides"), "city"
    ).applyInPandas(
        lambda city_cells: _fit_grid_centroids(city_cells, zones),
        "city string, lat double, lng double",
    )
    # Every iteration reduces the sum of squared distances, so the loop terminates.
    while True:
        clusters = checkpoint_df(_assign_to_centroids(pickups, centroids, zones))
        extra_centroids = _find_extra_centroids(clusters, zones)
        unconverged = clusters.where(
            f"hypot(lat - centre_lat, lng - centre_lng) > {tolerance}"
        )
        if unconverged.select("city").union(extra_centroids.select("city")).isEmpty():
            break
        centroids = clusters.select("city", *AXES).union(extra_centroids)
    city_window = Window.partitionBy("city")
    return clusters.select(
        "city",
        F.row_number()
        .over(city_window.orderBy("centre_lat", "centre_lng"))
        .alias("zone"),
        "centre_lat",
        "centre_lng",
        F.col("rides").alias("demand_count"),
        F.sum("rides").over(city_window).alias("city_rides"),
    )
