"""Tests for the invariants of pickup clusters, pickup zones and the cancellation model."""

from decimal import Decimal

import numpy as np
import pytest

from kerbflow.operators.cancellation import cancellation_model
from kerbflow.operators.clusters import pickup_clusters
from kerbflow.operators.zones import pickup_zones
from kerbflow.queries import places, surge
from kerbflow.schemas import CITIES
from tests.builders import make_df, make_ride, to_sorted_tuples
from tests.compare import connect_duckdb

GRID_CELL_SIZE = Decimal("0.001")


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def make_pickup_ride(city: str, lat: Decimal, lng: Decimal) -> dict:
    return make_ride(1, city=city, pickup_lat=lat, pickup_lng=lng)


def test_diagonal_chain_forms_one_cluster_and_sparse_cell_does_not_merge_clusters(
    spark,
):
    zigzag = [
        make_pickup_ride("Avon", -step * GRID_CELL_SIZE, step % 2 * GRID_CELL_SIZE)
        for step in range(900)
    ]
    isolated = [
        make_pickup_ride("Avon", 2 * GRID_CELL_SIZE, 0 * GRID_CELL_SIZE),
        make_pickup_ride("Bree", GRID_CELL_SIZE, 0 * GRID_CELL_SIZE),
    ]
    rides_df = make_df(
        spark,
        2 * (zigzag + isolated)
        + [make_pickup_ride("Avon", GRID_CELL_SIZE, 0 * GRID_CELL_SIZE)],
    )
    assert to_sorted_tuples(
        pickup_clusters(rides_df), "city", "anchor_lat", "anchor_lng", "cells"
    ) == [
        ("Avon", "-0.899", "0.001", 900),
        ("Avon", "0.002", "0.000", 1),
        ("Bree", "0.001", "0.000", 1),
    ]


def assert_zones_converged(zones_pdf, points: np.ndarray) -> None:
    """Assert that each zone holds exactly its nearest points and its centroid is near their mean."""
    zones_pdf = zones_pdf.sort_values("zone")
    centroids = zones_pdf[["centre_lat", "centre_lng"]].to_numpy()
    assert list(zones_pdf["zone"]) == list(
        range(1, 1 + min(12, len(np.unique(points, axis=0))))
    )
    assert centroids.tolist() == sorted(centroids.tolist())
    assignments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert list(zones_pdf["demand_count"]) == list(np.bincount(assignments))
    assert (zones_pdf["city_rides"] == len(points)).all()
    for zone, centroid in enumerate(centroids):
        assert (
            np.hypot(*(points[assignments == zone].mean(axis=0) - centroid)) <= 0.0005
        )


def test_zones_converge_in_every_city(spark, data_dir):
    zones_pdf = places.pickup_zones(spark, data_dir).toPandas()
    service_area_sql = """SELECT city, pickup_lat::DOUBLE AS lat, pickup_lng::DOUBLE AS lng
        FROM rides JOIN cities USING (city)
        WHERE abs(pickup_lat - centre_lat) <= 0.08 AND abs(pickup_lng - centre_lng) <= 0.08"""
    pickups_pdf = connect_duckdb(data_dir).execute(service_area_sql).df()
    assert set(zones_pdf["city"]) == set(pickups_pdf["city"])
    for city, points in pickups_pdf.groupby("city"):
        assert_zones_converged(
            zones_pdf[zones_pdf["city"] == city], points[["lat", "lng"]].to_numpy()
        )


def test_pickups_within_one_grid_cell_produce_full_zone_count(spark):
    points = {
        str(size): [
            (Decimal(n % 6) / 10**6, Decimal(n // 6) / -(10**5)) for n in range(size)
        ]
        * 2
        for size in (1, 5, 12, 40)
    }
    rides_df = make_df(
        spark,
        [make_pickup_ride(city, *point) for city in points for point in points[city]],
    )
    cities_df = make_df(
        spark, [{"city": c, "centre_lat": 0, "centre_lng": 0} for c in points], CITIES
    )
    zones_pdf = pickup_zones(rides_df, cities_df).toPandas()
    for city in points:
        assert_zones_converged(
            zones_pdf[zones_pdf["city"] == city], np.array(points[city], float)
        )


def test_cancellation_model_converges_to_zero_gradient(spark, data_dir):
    surge_sql = """SELECT city, surge_multiplier::DOUBLE AS surge,
        ride_status = 'cancelled' AS cancelled FROM rides WHERE surge_multiplier IS NOT NULL"""
    rides_pdf = connect_duckdb(data_dir).execute(surge_sql).df()
    fits = {
        fit.city: fit for fit in surge.cancellation_model(spark, data_dir).collect()
    }
    for city, city_pdf in rides_pdf.groupby("city"):
        cancelled = city_pdf["surge"][city_pdf["cancelled"]]
        not_cancelled = city_pdf["surge"][~city_pdf["cancelled"]]
        assert (city in fits) == (
            cancelled.min() < not_cancelled.max()
            and cancelled.max() > not_cancelled.min()
        )
        if fit := fits.get(city):
            residuals = city_pdf["cancelled"] - 1 / (
                1 + np.exp(-fit.intercept - fit.slope * city_pdf["surge"])
            )
            assert [residuals.sum(), residuals @ city_pdf["surge"]] == pytest.approx(
                [0, 0], abs=1e-7
            )
            assert (fit.total_rides, fit.cancelled_rides) == (
                len(city_pdf),
                len(cancelled),
            )


def test_cancellation_model_fits_steep_slope_exactly(spark):
    outcomes = {
        "9.98": ["cancelled"] + ["completed"] * 99,
        "9.99": ["cancelled"] * 99 + ["x"],
    }
    rows = [
        make_ride(1, surge_multiplier=s, ride_status=status)
        for s in outcomes
        for status in outcomes[s]
    ]
    (fit,) = cancellation_model(make_df(spark, rows)).collect()
    assert fit.slope == pytest.approx(200 * np.log(99))
    assert (fit.p_at_1, fit.p_at_2) == (0, 0)
