"""Boundary tests for audits and reports, with hand-computed expected results."""

from datetime import datetime

from kerbflow.operators import audits, demand, hotspots, surge
from kerbflow.schemas import CITIES, DRIVERS, RIDERS
from tests.builders import driver, make_df, make_ride, to_sorted_tuples

FRIDAY, SATURDAY = "2026-01-09", "2026-01-10"


def make_rides_df(spark, columns: str, *rows: tuple):
    """Build default rides with IDs starting at 1, overriding the space-separated `columns`."""
    overrides = [dict(zip(columns.split(), values, strict=True)) for values in rows]
    return make_df(
        spark, [make_ride(ride_id, **row) for ride_id, row in enumerate(overrides, 1)]
    )


def test_demand_bands_include_their_last_hour(spark):
    rides_df = make_rides_df(
        spark,
        "request_ts surge_multiplier",
        (f"{FRIDAY} 05:59:59", None),
        (f"{FRIDAY} 07:59:59", "1.00"),
        (f"{FRIDAY} 08:00:00", "2.00"),
        (f"{FRIDAY} 08:30:00", "3.00"),
        (f"{FRIDAY} 21:59:59", "1.00"),
        (f"{FRIDAY} 22:00:00", None),
        (f"{SATURDAY} 00:00:00", "1.00"),
        (f"{SATURDAY} 14:59:59", "1.50"),
        (f"{SATURDAY} 20:00:00", "2.50"),
    )
    assert to_sorted_tuples(audits.demand_bands(rides_df).drop("city")) == [
        ("0.2", 1, 1, 1.0, None),
        ("0.7", 1, 1, 1.0, 1.0),
        ("1.0", 2, 2, 1.0, 1.0),
        ("1.4", 1, 1, 1.0, 1.5),
        ("2.0", 1, 1, 1.0, 2.5),
        ("2.2", 3, 2, 1.5, 2.0),
    ]


def test_surge_band_bounds_are_inclusive(spark):
    peak_rows = [
        (f"{FRIDAY} 10:59:59", value)
        for value in ("1.49", "1.50", "2.80", "2.81", None)
    ]
    other_rows = (f"{FRIDAY} 11:00:00", "1.11"), (f"{SATURDAY} 11:00:00", "1.11")
    rides_df = make_rides_df(
        spark, "request_ts surge_multiplier", *peak_rows, *other_rows
    )
    audit_df = audits.surge_band_audit(rides_df)
    assert to_sorted_tuples(
        audit_df, "ride_id", "band_low", "band_high", "verdict"
    ) == [
        (1, "1.50", "2.80", "below"),
        (2, "1.50", "2.80", "inside"),
        (3, "1.50", "2.80", "inside"),
        (4, "1.50", "2.80", "above"),
        (5, "1.50", "2.80", "missing"),
        (6, "1.00", "1.10", "above"),
        (7, "1.10", "1.60", "inside"),
    ]


def test_service_area_includes_boundary_and_is_undefined_for_unknown_city(spark):
    rides_df = make_rides_df(
        spark,
        "city pickup_lat pickup_lng drop_lng",
        ("Avon", "10.08", "19.92", "20.12"),
        ("Avon", "10.080001", 20, "19.879999"),
        ("Avon", 0, 0, 20),
        ("Avon", 0, 20, 20),
        ("avon", 0, 0, 0),
    )
    cities_df = make_df(
        spark, [{"city": "Avon", "centre_lat": 10, "centre_lng": 20}], CITIES
    )
    assert to_sorted_tuples(audits.service_area_audit(rides_df, cities_df)) == [
        ("Avon", True, 4, 3, 1, 1),
        ("avon", False, 1, None, None, 1),
    ]


def test_orphan_keys_are_checked_per_role_and_ignore_nulls(spark):
    rides_df = make_rides_df(
        spark,
        "driver_id rider_id request_ts ride_status",
        (2, 2, f"{FRIDAY} 08:00:00", "completed"),
        (2, None, f"{SATURDAY} 08:00:00", "cancelled"),
        (None, 1, f"{SATURDAY} 09:00:00", "no_driver"),
        (1, 2, f"{SATURDAY} 10:00:00", "completed"),
    )
    dimension_dfs = make_df(spark, [driver(1)], DRIVERS), make_df(
        spark, [{"rider_id": 2}], RIDERS
    )
    assert to_sorted_tuples(audits.orphan_ride_keys(rides_df, *dimension_dfs)) == [
        ("driver", 2, 2, f"{FRIDAY} 08:00:00", f"{SATURDAY} 08:00:00", "135.00"),
        ("rider", 1, 1, f"{SATURDAY} 09:00:00", f"{SATURDAY} 09:00:00", None),
    ]


def test_daily_demand_splits_at_midnight_and_breaks_peak_ties_by_earliest_hour(spark):
    rides_df = make_rides_df(
        spark,
        "request_ts ride_status",
        (f"{FRIDAY} 01:00:00", "completed"),
        (f"{FRIDAY} 23:00:00", "completed"),
        (f"{FRIDAY} 23:59:59.999999", "Completed"),
        (f"{FRIDAY} 07:00:00", "cancelled"),
        (f"{FRIDAY} 07:59:59", "no_driver"),
        (f"{SATURDAY} 00:00:00", "cancelled"),
    )
    assert to_sorted_tuples(demand.daily_demand(rides_df)) == [
        ("Avon", f"{FRIDAY} 00:00:00", 5, 2, 1, 1, 1, 7, 2),
        ("Avon", f"{SATURDAY} 00:00:00", 1, 0, 1, 0, 0, 0, 1),
    ]


def test_rush_hour_threshold_is_exclusive_and_counts_empty_hours(spark):
    # 240 rides average 10 per hour over 24 hours, so 13 is exactly at the threshold.
    hours = [7] * 13 + [8] * 14 + [9] * 213
    rides_df = make_rides_df(
        spark, "request_ts", *[(f"{FRIDAY} 0{hour}:00:00",) for hour in hours]
    )
    assert to_sorted_tuples(demand.rush_hours(rides_df).drop("city")) == [
        (7, 13, 1.3, False),
        (8, 14, 1.4, True),
        (9, 213, 21.3, True),
    ]


def test_surge_levels_round_down(spark):
    rides_df = make_rides_df(
        spark,
        "surge_multiplier ride_status",
        ("-0.01", "completed"),
        ("1.10", "no_driver"),
        ("1.19", "cancelled"),
        ("1.20", "completed"),
        (None, "cancelled"),
    )
    assert to_sorted_tuples(surge.cancel_rate_by_surge(rides_df).drop("city")) == [
        ("-0.1", 1, 0, 0, 0.0, "0.00"),
        ("1.1", 2, 1, 1, 0.5, "135.00"),
        ("1.2", 1, 0, 0, 0.0, "0.00"),
    ]


def test_weekly_change_includes_window_starts_and_lists_only_growing_cells(spark):
    rides_df = make_rides_df(
        spark,
        "pickup_lat request_ts ride_status",
        (10, "2025-12-31 23:59:59", "completed"),
        (10, "2026-01-01 00:00:00", "no_driver"),
        (10, "2026-01-08 00:00:00", "no_driver"),
        ("10.000499", "2026-01-20 00:00:00", "completed"),
        ("10.0005", "2026-01-07 23:59:59", "completed"),
        ("10.001", "2026-01-08 00:00:00", "completed"),
    )
    change_df = hotspots.hotspot_weekly_change(rides_df, as_of=datetime(2026, 1, 15))
    assert to_sorted_tuples(change_df) == [("Avon", "10.000", "20.000", 2, 1, 1, 1)]


def test_trip_flows_are_directional_and_ignore_invalid_durations(spark):
    start = f"{FRIDAY} 08:00:00"
    rides_df = make_rides_df(
        spark,
        "pickup_lat drop_lat pickup_ts drop_ts ride_status",
        ("-0.005", 1, start, f"{FRIDAY} 08:15:00", "completed"),
        ("-0.01", "1.004999", start, start, "completed"),
        ("-0.01", 1, start, f"{FRIDAY} 07:59:59", "completed"),
        ("-0.01", 1, start, f"{FRIDAY} 09:00:00", "cancelled"),
        (1, "-0.01", start, None, "completed"),
    )
    assert to_sorted_tuples(
        hotspots.trip_flows(rides_df).drop("city", "from_lng", "to_lng")
    ) == [
        ("-0.01", "1.00", 3, "15.00", "405.00", 7.5),
        ("1.00", "-0.01", 1, "5.00", "135.00", None),
    ]
