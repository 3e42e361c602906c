"""Test queries spanning two runs and the single-city report on small, hand-verifiable tables."""

import pytest

from kerbflow.queries import loads, publishing, upkeep
from kerbflow.schemas import MIN_ISSUED_ID
from kerbflow.sources.dataset import TABLE_SCHEMAS
from tests.builders import (
    make_csv_lines,
    make_csv_lines_without_ids,
    driver,
    make_line_rows,
    make_ride,
    to_sorted_tuples,
    update,
    write_parquet,
)
from tests.compare import assert_matches_sql

EARLY = "2026-04-07 10:00:00"
LATE = "2026-04-07 11:00:00"
FIRST_GENERATED_ID = MIN_ISSUED_ID + 1
FILES = {
    "rides_2026-04-06_a.csv": make_csv_lines_without_ids(
        [make_ride(None, city="Cole")]
    ),
    "rides_2026-04-06_b.csv": make_csv_lines([make_ride(1), make_ride(5)]),
    "rides_2026-04-07_a.csv": make_csv_lines(
        [make_ride(5, city="Dale"), make_ride(FIRST_GENERATED_ID, city="Elm")]
    ),
}
ROWS = {
    "rides": [
        make_ride(1, request_ts="2026-04-05 08:10:00"),
        make_ride(2, request_ts="2026-04-05 09:10:00", city="Bree", final_fare=50),
        make_ride(3, request_ts="2026-04-05 09:20:00", city="Bree", driver_id=2),
    ],
    "drivers": [driver(1), driver(2, city="Bree"), driver(3)],
    "riders": [],
    "ride_csv_lines": make_line_rows(FILES),
    "ride_updates": [
        update(-1, LATE, 1, final_fare=11),
        update(2, EARLY, 1, final_fare=12),
        update(3, LATE, 2, final_fare=None),
        update(4, EARLY, 2, final_fare=24),
        update(5, LATE, 9, final_fare=95),
        update(6, LATE, 9, final_fare=96),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("by-hand")
    for table_name, rows in ROWS.items():
        write_parquet(
            base_dir / f"{table_name}.parquet", rows, TABLE_SCHEMAS[table_name]
        )
    return str(base_dir)


def test_next_day_load_keeps_both_rides_on_generated_id_collision(spark, data_dir):
    appended_df = loads.etl_next_day_load(spark, data_dir)
    assert to_sorted_tuples(appended_df.drop("request_ts", "final_fare")) == [
        (1, "rides_2026-04-06_a.csv", 2, None, FIRST_GENERATED_ID + 1, "Cole"),
        (1, "rides_2026-04-06_b.csv", 3, 5, 5, "Avon"),
        (2, "rides_2026-04-07_a.csv", 3, FIRST_GENERATED_ID, FIRST_GENERATED_ID, "Elm"),
    ]


def test_two_daily_loads_match_single_load(spark, sample_dir):
    appended_df = loads.etl_next_day_load(spark, sample_dir)
    assert_matches_sql(appended_df.drop("ride_id"), loads.RIDES_BY_RUN_SQL, sample_dir)


def test_older_correction_in_second_run_is_marked_stale(spark, data_dir):
    merged_df = upkeep.ride_upsert_in_two_runs(spark, data_dir)
    columns = "ride_id", "final_fare", "update_id", "first_outcome", "second_outcome"
    assert to_sorted_tuples(merged_df, *columns) == [
        (1, "11.00", -1, "updated", "stale"),
        (2, "24.00", 4, "none", "updated"),
        (3, "135.00", None, "none", "none"),
        (9, "96.00", 6, "inserted", "updated"),
    ]


def test_city_report_covers_local_rides_and_all_rides_by_local_drivers(spark, data_dir):
    rows = to_sorted_tuples(publishing.city_report_request(spark, data_dir, "Avon"))
    assert [tuple(value for value in row if value is not None) for row in rows] == [
        ("demand_by_hour", "Avon", 8, 0, 1),
        ("demand_hotspots", "Avon", "10.000", "20.000", 1),
        ("driver_performance", "Avon", 1, "D1", 2, "4.00", "185.00", "100.00"),
        ("driver_performance", "Avon", 3, "D3", 0, "0.00"),
        ("revenue_trend", "Avon", "2026-04-05 00:00:00", "135.00"),
        ("surge_analysis", "Avon", "2026-04-05 08:00:00", "1.50", "0.00"),
    ]
    # A SQL injection payload is treated as a literal city name and matches no rows.
    assert (
        publishing.city_report_request(spark, data_dir, "x' OR '1'='1").collect() == []
    )
