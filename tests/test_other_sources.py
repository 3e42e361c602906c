"""Tests for the JDBC ride table and fallback between ride sources."""

from datetime import datetime
from itertools import chain, repeat
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from kerbflow.plans.fallback import resolve_ride_source
from kerbflow.plans.load import load_tables
from kerbflow.schemas import DRIVERS, RIDERS, RIDES
from kerbflow.sources.database import DatabaseTable, RideDatabase, session_database
from kerbflow.sources.pointer import write_manifest
from kerbflow.sources.store import RideStore
from tests.builders import (
    make_csv_lines,
    driver,
    make_df,
    make_ride,
    to_sorted_tuples,
    write_files,
)

# The last entry is a synthetic SQL injection attempt.
CITIES = ["Avon", "Avon ", "avon", "O'Hare", "x' OR '1'='1"]


@pytest.fixture
def database(spark):
    with session_database(spark) as database:
        yield database


def test_repeated_append_inserts_only_new_rides(spark, database):
    rows = [
        make_ride(1, payment_type=None),
        make_ride(2, drop_ts="2026-03-08 02:30:00.000001"),
    ]
    for batch in (rows[:1], [make_ride(1, city="Changed"), rows[1]]):
        database.rides.create()
        database.rides.append(make_df(spark, batch))
    assert to_sorted_tuples(database.read_rides()) == to_sorted_tuples(
        make_df(spark, rows)
    )


def test_append_retries_on_conflict_with_already_committed_rows(
    spark, database, caplog
):
    database.rides.create()
    database.rides.append(make_df(spark, [make_ride(1)]))
    # The first attempt treats the table as empty, simulating a task retried after it has committed.
    key_ranges = chain([None], repeat((1, 1)))
    with mock.patch.object(DatabaseTable, "_key_range", side_effect=key_ranges):
        database.rides.append(make_df(spark, [make_ride(1), make_ride(2)]).coalesce(1))
    assert "starting over" in caplog.text
    assert to_sorted_tuples(database.read_rides(), "ride_id") == [(1,), (2,)]


def test_filters_match_literal_values_exactly(spark, database):
    rows = [
        make_ride(n, city=city, request_ts="2026-01-05 12:00:00")
        for n, city in enumerate(CITIES)
    ]
    database.rides.create()
    database.rides.append(
        make_df(spark, [*rows, make_ride(9, request_ts="2026-01-05 11:59:59.999999")])
    )
    for ride_id, city in enumerate(CITIES):
        result_df = database.read_rides(city, days=2, as_of=datetime(2026, 1, 7, 12))
        assert to_sorted_tuples(result_df, "ride_id") == [(ride_id,)]


def test_load_tables_imports_only_rides_missing_from_store(spark, tmp_path, database):
    store = RideStore(spark, str(tmp_path))
    store.rides.append(make_df(spark, [make_ride(1)]))
    rides_df = make_df(
        spark, [make_ride(1, city="X"), make_ride(3), make_ride(2, city="Bree")]
    )
    database.write(
        make_df(spark, [], RIDERS), make_df(spark, [driver(7)], DRIVERS), rides_df
    )
    load_tables(store, *(table.read() for table in database.tables))
    requests = to_sorted_tuples(store.hourly_demand.read(), "city", "ride_requests")
    assert requests == [("Avon", 2), ("Bree", 1)]
    assert to_sorted_tuples(store.drivers.read(), "driver_id", "city") == [
        (1, "Bree"),
        (7, "Avon"),
    ]


def test_missing_database_is_unavailable_but_login_failure_raises(spark, database):
    assert not RideDatabase(spark, f"{database.url}-absent").is_available()
    # The username is fake and also syntactically invalid.
    invalid_login_db = RideDatabase(
        spark, database.url, properties={"user": "no such user!"}
    )
    with pytest.raises(Py4JJavaError):
        resolve_ride_source(spark, database=invalid_login_db)
    with pytest.raises(Py4JJavaError, match="No suitable"):
        resolve_ride_source(spark, database=RideDatabase(spark, "jdbc:none"))


def test_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError, match="not a table name"):
        RideDatabase(spark, "jdbc:none", prefix="rides; SELECT 1 FROM ")


def test_sources_resolve_in_priority_order_and_return_same_rides(
    spark, tmp_path, database
):
    store = RideStore(spark, str(tmp_path / "store"))
    input_dir = tmp_path / "inbox"
    rides_df = make_df(spark, [make_ride(1), make_ride(2, driver_id=None)])

    def resolve_and_collect() -> tuple[str, list]:
        source = resolve_ride_source(spark, store.path, str(input_dir), database)
        return source.name, to_sorted_tuples(source.rides, *RIDES.names)

    assert resolve_and_collect() == ("none", [])
    write_files(
        input_dir,
        {
            "a.csv": make_csv_lines(
                [make_ride(1), make_ride(2, driver_id=None), make_ride(1, city="X")]
            )
        },
    )
    assert resolve_and_collect() == ("csv", to_sorted_tuples(rides_df))
    store.create()
    assert resolve_and_collect() == ("store", [])
    database.write(make_df(spark, [], RIDERS), make_df(spark, [], DRIVERS), rides_df)
    assert resolve_and_collect() == ("database", to_sorted_tuples(rides_df))


def test_unreachable_store_is_skipped(spark, caplog):
    assert resolve_ride_source(spark, "unmounted://host/store").name == "none"
    assert "Cannot reach" in caplog.text


def test_corrupt_store_raises_instead_of_falling_back(spark, tmp_path):
    store = RideStore(spark, str(tmp_path / "store"))
    write_manifest(spark, store.rides.path, ["write=lost"])
    with pytest.raises(Exception, match="write=lost"):
        resolve_ride_source(
            spark,
            store.path,
            write_files(tmp_path / "inbox", {"a.csv": make_csv_lines([])}),
        )
