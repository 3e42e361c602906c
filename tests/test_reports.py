"""Tests for reports on small ride datasets with manually calculated expected results."""

from datetime import datetime, timedelta

import pytest

from kerbflow.operators import audits, dashboard, demand, hotspots, revenue, surge
from kerbflow.operators.filters import filter_by_city, filter_recent
from kerbflow.operators.shifts import driver_shifts
from kerbflow.schemas import DRIVERS
from tests.builders import driver, make_df, make_ride, to_sorted_tuples, to_tuples

COLUMNS = (
    "driver_id",
    "city",
    "request_ts",
    "surge_multiplier",
    "final_fare",
    "ride_status",
)
RIDES = [
    (1, "Avon", "2024-01-05 08:10:00", "1.20", 100, "completed", "4.0"),
    (1, "Avon", "2024-01-05 08:50:00", "1.21", 80, "cancelled", "5.0"),
    (1, "Avon", "2024-01-06 09:00:00", "1.20", 90, "no_driver", None),
    (1, "Avon", "2024-01-07 10:00:00", "1.00", 150, "completed", "4.5"),
    (None, "Avon", "2024-01-09 10:00:00", "1.00", 75, "completed", "4.0"),
    (2, "Bree", "2024-01-05 08:00:00", "2.00", 60, "cancelled", "3.8"),
    (1, "Bree", "2024-01-05 23:59:00", "1.00", 0, "completed", "4.5"),
    (1, "Bree", "2024-01-06 00:00:00", "1.00", 50, "completed", "4.5"),
]


@pytest.fixture(scope="module")
def rides(spark):
    rows = [dict(zip((*COLUMNS, "driver_rating"), values)) for values in RIDES]
    return make_df(
        spark, [make_ride(ride_id, **row) for ride_id, row in enumerate(rows, 1)]
    )


@pytest.fixture(scope="module")
def registered(spark):
    return make_df(
        spark, [driver(1), driver(2, city="Bree"), driver(3, city="Cole")], DRIVERS
    )


def test_hours_without_completed_rides_have_null_revenue(rides):
    hourly_df = demand.hourly_demand(rides)
    assert hourly_df.count() == 7
    assert to_sorted_tuples(
        hourly_df.filter("revenue IS NULL"), "city", "hour_bucket"
    ) == [
        ("Avon", "2024-01-06 09:00:00"),
        ("Bree", "2024-01-05 08:00:00"),
    ]


def test_dst_transition_in_session_timezone_does_not_shift_hour_buckets(spark):
    timestamps = ["2026-03-08 00:59:59", "2026-03-08 02:30:00", "2026-03-08 04:00:00"]
    hourly_df = demand.hourly_demand(
        make_df(spark, [make_ride(1, request_ts=ts) for ts in timestamps])
    )
    assert to_sorted_tuples(
        demand.fill_gaps(hourly_df), "hour_bucket", "ride_requests", "is_gap"
    ) == [
        (f"2026-03-08 0{hour}:00:00", 1 - hour % 2, hour % 2 == 1) for hour in range(5)
    ]


@pytest.mark.parametrize("week_start, sunday", [("sunday", 0), ("monday", 6)])
def test_day_of_week_respects_week_start(rides, week_start, sunday):
    report_df = demand.demand_by_hour(
        rides.filter("ride_id = 4"), days=None, week_start=week_start
    )
    assert to_tuples(report_df) == [("Avon", 10, sunday, 1)]


@pytest.mark.parametrize(
    "city, count",
    [(None, 8), ("", 8), ("All", 8), ("Bree", 3), ("bree", 0), ("Bree ", 0)],
)
def test_city_filter_matches_exactly_or_is_disabled(rides, city, count):
    assert filter_by_city(rides, city).count() == count


def test_lookback_has_inclusive_lower_bound_and_no_upper_bound(spark):
    timestamps = ["2026-01-03 11:59:59", "2026-01-03 12:00:00", "2027-01-01 00:00:00"]
    rides_df = make_df(
        spark,
        [make_ride(ride_id, request_ts=ts) for ride_id, ts in enumerate(timestamps)],
    )
    assert to_sorted_tuples(
        filter_recent(rides_df, 7, datetime(2026, 1, 10, 12)), "ride_id"
    ) == [(1,), (2,)]


def test_lookback_is_relative_to_current_time_by_default(spark):
    rows = [
        make_ride(days, request_ts=datetime.now() - timedelta(days=days))
        for days in (6, 8)
    ]
    assert to_tuples(filter_recent(make_df(spark, rows), 7), "ride_id") == [(6,)]


def test_surge_is_rounded_once_from_exact_mean(rides):
    report_df = surge.surge_analysis(rides, "Avon")
    assert to_tuples(report_df)[-1] == ("Avon", "2024-01-05 08:00:00", "1.21", "50.00")


def test_high_surge_threshold_is_exclusive(rides):
    report_df = surge.high_surge_hours(rides)
    assert to_tuples(report_df, "city", "avg_surge") == [
        ("Bree", "2.00"),
        ("Avon", "1.21"),
    ]


def test_surge_episode_spans_midnight_but_ends_at_hour_without_rides(spark):
    timestamps = ["2026-01-01 23:10:00", "2026-01-02 00:10:00", "2026-01-02 02:10:00"]
    episodes_df = surge.surge_episodes(
        make_df(spark, [make_ride(1, request_ts=ts) for ts in timestamps])
    )
    assert to_sorted_tuples(episodes_df, "first_hour", "hours") == [
        ("2026-01-01 23:00:00", 2),
        ("2026-01-02 02:00:00", 1),
    ]


def test_correlation_is_null_for_constant_series(spark):
    hour_statuses = [
        (1, "cancelled"),
        (2, "completed"),
        (2, "completed"),
        (2, "cancelled"),
    ]
    rows = [
        make_ride(
            1,
            request_ts=f"2026-01-01 0{hour}:00:00",
            ride_status=status,
            surge_multiplier="1.10",
        )
        for hour, status in hour_statuses
    ]
    assert to_tuples(surge.surge_cancel_correlation(make_df(spark, rows))) == [
        ("Avon", 2, None)
    ]


def test_growth_is_null_when_either_revenue_is_null_or_previous_is_zero(rides):
    assert to_tuples(
        revenue.revenue_trend(rides), "city", "revenue", "pct_growth_dod"
    ) == [
        ("Avon", "100.00", None),
        ("Avon", None, None),
        ("Avon", "150.00", None),
        ("Avon", "75.00", "-50.00"),
        ("Bree", "0.00", None),
        ("Bree", "50.00", None),
    ]


def test_completed_revenue_growth_skips_days_without_completed_rides(rides):
    trend_df = revenue.completed_revenue_trend(rides, "Avon")
    assert to_tuples(trend_df, "pct_growth_dod") == [(None,), (50.0,), (-50.0,)]


def test_revenue_is_consistent_across_reports(rides):
    expected_by_city = [("Avon", "325.00"), ("Bree", "50.00")]
    assert (
        to_tuples(revenue.revenue_by_city(rides), "city", "total_revenue")
        == expected_by_city
    )
    subtotals_df = revenue.revenue_breakdown(rides).filter("level = 1")
    assert to_sorted_tuples(subtotals_df, "city", "revenue") == expected_by_city
    assert to_tuples(revenue.platform_kpis(rides)) == [
        (2, 8, 5, "375.00", "2024-01-09 10:00:00")
    ]


def test_points_on_cell_boundary_respect_rounding_mode(spark):
    rides_df = make_df(
        spark, [make_ride(1, pickup_lat="-12.972500", pickup_lng="0.062500")]
    )
    for half_even, expected_cell in (
        (False, ("-12.973", "0.063")),
        (True, ("-12.972", "0.062")),
    ):
        cells_df = hotspots.demand_hotspots(rides_df, days=None, half_even=half_even)
        assert to_tuples(cells_df, "lat_bucket", "lng_bucket") == [expected_cell]


def test_fare_audit_allows_one_cent_tolerance(spark):
    rows = [
        make_ride(1, final_fare="135.01"),
        make_ride(2, final_fare="134.98"),
        make_ride(3, surge_multiplier=None),
        make_ride(4, surge_multiplier=None, base_fare="90.02"),
    ]
    audit_results = to_sorted_tuples(
        audits.fare_audit(make_df(spark, rows)), "ride_id", "verdict"
    )
    assert audit_results == [
        (1, "ok"),
        (2, "mispriced"),
        (3, "no_surge"),
        (4, "mispriced"),
    ]


def test_hash_collisions_are_not_reported_as_duplicates(spark):
    # Spark's hash functions skip nulls, so the first two rides collide.
    rows = [
        make_ride(1, rider_id=None),
        make_ride(2, driver_id=None),
        make_ride(3, rider_id=None),
    ]
    duplicates_df = audits.double_loaded_rides(make_df(spark, rows))
    assert to_tuples(duplicates_df, "ride_id", "original_ride_id", "copies") == [
        (3, 1, 2)
    ]


def test_gap_of_exactly_two_hours_does_not_end_shift(spark):
    timestamps = [
        "2026-01-01 08:00:00",
        "2026-01-01 10:00:00",
        "2026-01-01 12:00:00.000001",
    ]
    shifts_df = driver_shifts(
        make_df(spark, [make_ride(1, request_ts=ts) for ts in timestamps])
    )
    assert to_sorted_tuples(shifts_df, "shift_start", "total_rides") == [
        (timestamps[0], 2),
        (timestamps[2], 1),
    ]


@pytest.mark.parametrize(
    "report",
    [
        demand.demand_by_hour,
        demand.rush_hours,
        surge.surge_episodes,
        revenue.revenue_trend,
        revenue.revenue_breakdown,
        hotspots.demand_hotspots,
        dashboard.surge_points,
        audits.double_loaded_rides,
    ],
)
def test_empty_input_returns_empty_result_with_same_schema(spark, rides, report):
    empty_df = report(make_df(spark, []))
    assert empty_df.collect() == []
    assert empty_df.dtypes == report(rides).dtypes


def test_empty_input_returns_zero_kpis(spark):
    assert to_tuples(revenue.platform_kpis(make_df(spark, []))) == [
        (0, 0, 0, "0.00", None)
    ]
