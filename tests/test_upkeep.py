"""Test ride corrections, the incremental rollup and the driver rating refresh."""

from datetime import datetime

import pytest

from kerbflow.operators.demand import hourly_demand
from kerbflow.plans.rollup import refresh_hourly_demand
from kerbflow.plans.upkeep import apply_corrections, refresh_driver_ratings
from kerbflow.schemas import DRIVERS, HOURLY_DEMAND, RIDE_UPDATES
from kerbflow.sources.store import RideStore
from tests.builders import driver, make_df, make_ride, to_sorted_tuples, update
from tests.failures import Crash, crash_before_commit

EARLY = "2026-02-01 10:00:00"
LATE = "2026-02-01 11:00:00"


@pytest.fixture
def store(spark, tmp_path):
    """Create a store with rides 1-3 dated January 1-3."""
    store = RideStore(spark, str(tmp_path))
    rides = [make_ride(i, request_ts=f"2026-01-0{i} 08:00:00") for i in (1, 2, 3)]
    store.rides.append(make_df(spark, rides))
    return store


def apply_and_collect_corrections(store: RideStore, *updates: dict) -> list[tuple]:
    return to_sorted_tuples(
        apply_corrections(store, make_df(store.spark, updates, RIDE_UPDATES))
    )


def test_upsert_keeps_latest_valid_update_across_runs(store):
    updates = [
        update(1, LATE, 1, final_fare=1),
        update(2, LATE, 1, final_fare=2),
        update(3, EARLY, 1, final_fare=3),
        update(4, LATE, 1, final_fare=None),
        update(5, EARLY, 8, final_fare=5),
    ]
    assert apply_and_collect_corrections(store, *updates) == [
        (1, 2, "updated"),
        (8, 5, "inserted"),
    ]
    assert (
        apply_and_collect_corrections(
            store, *updates, update(6, EARLY, 1, final_fare=6)
        )
        == []
    )
    fares = to_sorted_tuples(store.rides.read(), "ride_id", "final_fare")
    assert fares == [(1, "2.00"), (2, "135.00"), (3, "135.00"), (8, "5.00")]
    assert to_sorted_tuples(store.bad_updates.read(), "update_id", "faults.rule") == [
        (4, ["missing"])
    ]


def test_next_run_applies_pending_corrections_after_crash(store):
    with crash_before_commit(store.rides.path), pytest.raises(Crash):
        apply_and_collect_corrections(store, update(1, LATE, 1))
    assert apply_and_collect_corrections(store, update(2, LATE, 2)) == [
        (1, 1, "updated"),
        (2, 2, "updated"),
    ]


def test_rollup_refreshes_only_affected_partitions_when_ride_date_changes(store):
    refresh_hourly_demand(store)
    unaffected_files = store.hourly_demand.read(["2026-01-02"]).inputFiles()
    apply_and_collect_corrections(
        store, update(1, LATE, 1, city="Bree", request_ts="2026-01-03 09:00:00")
    )
    refresh_hourly_demand(store)
    rollup_rows = to_sorted_tuples(store.hourly_demand.read(), *HOURLY_DEMAND.names)
    assert rollup_rows == to_sorted_tuples(hourly_demand(store.rides.read()))
    assert store.hourly_demand.read(["2026-01-01"]).count() == 0
    assert store.hourly_demand.read(["2026-01-02"]).inputFiles() == unaffected_files

    dirs_before_refresh = store.hourly_demand.folders()
    refresh_hourly_demand(store)
    assert store.hourly_demand.folders() == dirs_before_refresh


def test_driver_rating_refresh_is_idempotent(spark, store):
    store.drivers.append(
        make_df(spark, [driver(1), driver(2, is_active=False)], DRIVERS)
    )
    for expected_changed in (True, False):
        rides_df = store.rides.read()
        as_of = datetime(2026, 2, 2, 8)
        result_df = refresh_driver_ratings(store.drivers, rides_df, as_of=as_of)
        assert to_sorted_tuples(
            result_df, "driver_id", "rating", "is_active", "changed"
        ) == [
            (1, "4.0", True, expected_changed),
            (2, None, False, False),
        ]
