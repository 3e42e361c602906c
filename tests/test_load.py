"""Tests that loads are complete, idempotent, and restartable after any write."""

import pytest

from kerbflow.plans.load import load_lines, load_ride_files, load_whole_files
from kerbflow.queries.loads import etl_first_load
from kerbflow.queries.ride_files import ride_validation
from kerbflow.schemas import CSV_LINES, DRIVERS, MIN_ISSUED_ID
from kerbflow.sources.store import RideStore
from tests.builders import (
    make_csv_lines,
    make_csv_lines_without_ids,
    driver,
    make_line_rows,
    make_lines_df,
    make_ride,
    to_sorted_tuples,
    write_files,
    write_parquet,
)
from tests.failures import Crash, crash_before_commit

# The line without a city is synthetic and intentionally invalid.
FILES = {
    "1.csv": make_csv_lines(
        [
            make_ride(1, final_fare=999, driver_id=50),
            make_ride(9, driver_id=2, city="Bree", request_ts="2026-01-06 10:00:00"),
            make_ride(3, city=None),
        ]
    ),
    "2.csv": make_csv_lines(
        [
            make_ride(9, final_fare=999, rider_id=50),
            make_ride(2, driver_id=2, rider_id=None),
        ]
    ),
    "3.csv": make_csv_lines_without_ids([make_ride(None), make_ride(None)]),
}


def create_store(spark, base_dir) -> RideStore:
    return RideStore(spark, str(base_dir / "store")).create(
        rides=write_parquet(base_dir / "rides.parquet", [make_ride(1)]),
        drivers=write_parquet(base_dir / "drivers.parquet", [driver(1)], DRIVERS),
    )


def snapshot_tables(store: RideStore) -> dict[str, list]:
    return {
        name: to_sorted_tuples(table.read()) for name, table in store.tables.items()
    }


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Load FILES once without failures and return the store, input directory and load report."""
    base_dir = tmp_path_factory.mktemp("load")
    store = create_store(spark, base_dir)
    input_dir = write_files(base_dir / "inbox", FILES)
    folders_before = store.folders()
    load_ride_files(spark, input_dir, store.path)
    return store, input_dir, to_sorted_tuples(store.growth_since(folders_before))


def test_load_reports_rows_added_per_table(loaded):
    _, _, report = loaded
    assert report == [
        ("drivers", 1, 1, 2),
        ("hourly_demand", 0, 2, 2),
        ("riders", 0, 1, 1),
        ("rides", 1, 4, 5),
    ]


def test_deduplication_keeps_existing_ride_or_first_occurrence(loaded):
    store, _, _ = loaded
    expected_ids = [1, 2, 9, MIN_ISSUED_ID + 1, MIN_ISSUED_ID + 2]
    fares = to_sorted_tuples(store.rides.read(), "ride_id", "final_fare")
    assert fares == [(ride_id, "135.00") for ride_id in expected_ids]


def test_new_driver_is_derived_from_first_loaded_line(loaded):
    store, _, _ = loaded
    assert to_sorted_tuples(store.drivers.read()) == [
        (1, "D1", "Avon", "van", None, "2025-06-01", None),
        (2, "Driver_2", "Bree", "compact", "4.5", "2025-01-01", True),
    ]


def test_invalid_line_is_quarantined_unchanged(loaded):
    store, _, _ = loaded
    expected = ("1.csv", 4, FILES["1.csv"][3], [("city", "missing", None)])
    assert to_sorted_tuples(store.bad_lines.read()) == [expected]


def test_load_is_idempotent(spark, loaded, caplog):
    store, input_dir, _ = loaded
    snapshot_before = snapshot_tables(store)
    load_ride_files(spark, input_dir, store.path)
    assert caplog.text.count("rows_added=0") == 4
    assert snapshot_tables(store) == snapshot_before


def test_load_recovers_from_crash_at_each_write(spark, tmp_path, loaded):
    store_path = create_store(spark, tmp_path).path
    lines_df = make_lines_df(spark, FILES)
    for table in ("issued_ids", "drivers", "rides", "hourly_demand"):
        with crash_before_commit(f"{store_path}/{table}"), pytest.raises(Crash):
            load_lines(RideStore(spark, store_path), lines_df)
    load_lines(RideStore(spark, store_path), lines_df)
    assert snapshot_tables(RideStore(spark, store_path)) == snapshot_tables(loaded[0])


def test_issued_ids_do_not_block_later_rides(spark, tmp_path):
    store = RideStore(spark, str(tmp_path))
    load_lines(
        store,
        make_lines_df(
            spark, {"rides.csv": make_csv_lines_without_ids([make_ride(None)])}
        ),
    )
    next_day_files = {
        "rides.csv": make_csv_lines_without_ids([make_ride(None, city="Bree")]),
        "other.csv": make_csv_lines([make_ride(1, city="Cole")]),
    }
    load_lines(store, make_lines_df(spark, next_day_files))
    requests = to_sorted_tuples(store.hourly_demand.read(), "city", "ride_requests")
    assert requests == [("Avon", 1), ("Bree", 1), ("Cole", 1)]


@pytest.mark.parametrize("load", [load_lines, load_whole_files])
def test_int64_boundary_ids_load_alongside_files_without_ids(spark, tmp_path, load):
    store = RideStore(spark, str(tmp_path))
    lines_without_ids = make_csv_lines_without_ids([make_ride(None)])
    load(
        store,
        make_lines_df(
            spark, {"a": make_csv_lines([make_ride(2**63 - 1)]), "b": lines_without_ids}
        ),
    )
    load(
        store,
        make_lines_df(
            spark, {"c": lines_without_ids, "d": make_csv_lines([make_ride(-(2**63))])}
        ),
    )
    expected_ids = [-(2**63), MIN_ISSUED_ID + 1, MIN_ISSUED_ID + 2, 2**63 - 1]
    assert to_sorted_tuples(store.rides.read(), "ride_id") == [
        (ride_id,) for ride_id in expected_ids
    ]


ID_COLLISION_FILES = {
    "a": make_csv_lines_without_ids([make_ride(None, city="Avon")]),
    "b": make_csv_lines([make_ride(MIN_ISSUED_ID + 1, city="Bree")]),
    "c": make_csv_lines([make_ride(MIN_ISSUED_ID + 2, city="Cole")]),
}
EXPECTED_RIDES_AFTER_COLLISIONS = list(
    enumerate(["Bree", "Cole", "Avon"], MIN_ISSUED_ID + 1)
)


def make_collision_lines_df(spark, file_names: str):
    return make_lines_df(spark, {name: ID_COLLISION_FILES[name] for name in file_names})


@pytest.mark.parametrize(
    "load, runs",
    [(load_lines, ["abc"]), (load_lines, ["a", "bc"]), (load_whole_files, ["a", "bc"])],
)
def test_collision_between_upstream_and_issued_ids_preserves_all_rides(
    spark, tmp_path, load, runs
):
    for file_names in runs:
        load(
            RideStore(spark, str(tmp_path)), make_collision_lines_df(spark, file_names)
        )
    rides_df = RideStore(spark, str(tmp_path)).rides.read()
    assert (
        to_sorted_tuples(rides_df, "ride_id", "city") == EXPECTED_RIDES_AFTER_COLLISIONS
    )


def test_ride_rekeyed_twice_across_crash_is_not_duplicated_on_reload(spark, tmp_path):
    store = RideStore(spark, str(tmp_path))
    load_lines(store, make_collision_lines_df(spark, "a"))
    with crash_before_commit(store.rides.path), pytest.raises(Crash):
        load_lines(store, make_collision_lines_df(spark, "b"))
    load_lines(store, make_collision_lines_df(spark, "abc"))
    assert (
        to_sorted_tuples(store.rides.read(), "ride_id", "city")
        == EXPECTED_RIDES_AFTER_COLLISIONS
    )


def test_row_and_violation_counts_are_logged_at_default_level(spark, tmp_path, caplog):
    write_parquet(tmp_path / "ride_csv_lines.parquet", make_line_rows(FILES), CSV_LINES)
    etl_first_load(spark, str(tmp_path))
    ride_validation(spark, str(tmp_path))
    assert sorted(caplog.messages) == [
        "Faults per rule: rule='missing', count=1",
        "Rows loaded: table_name='drivers', rows_added=3",
        "Rows loaded: table_name='hourly_demand', rows_added=2",
        "Rows loaded: table_name='riders', rows_added=1",
        "Rows loaded: table_name='rides', rows_added=5",
    ]


def test_missing_input_logs_warning_and_writes_nothing(spark, tmp_path, caplog):
    load_ride_files(spark, str(tmp_path / "absent"), str(tmp_path / "store"))
    assert "nothing was loaded" in caplog.text
    assert list(tmp_path.iterdir()) == []


def test_strict_load_is_all_or_nothing_per_file_and_idempotent(spark, tmp_path):
    store = create_store(spark, tmp_path)
    lines_df = make_lines_df(spark, FILES)
    for outcome, rides_loaded in (("loaded", 2), ("repeated_key", 0)):
        outcomes_df = load_whole_files(store, lines_df)
        assert to_sorted_tuples(
            outcomes_df, "file_name", "outcome", "rides_loaded"
        ) == [
            ("1.csv", "invalid", 0),
            ("2.csv", outcome, rides_loaded),
            ("3.csv", outcome, rides_loaded),
        ]
        assert store.rides.read().count() == 5
