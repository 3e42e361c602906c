"""Test that table writes are atomic, operate on whole partitions and never modify existing files."""

import pytest
from pyspark.sql import functions as F

from kerbflow.schemas import RIDES
from kerbflow.sources.table import Table, partition_by_day
from tests.builders import make_df, make_ride, to_sorted_tuples


def make_ride_on_day(ride_id: int, day: int) -> dict:
    return make_ride(ride_id, request_ts=f"2026-01-0{day} 23:59:59")


def ids(df) -> list[int]:
    return [ride_id for (ride_id,) in to_sorted_tuples(df, "ride_id")]


@pytest.fixture(params=["disk", "mounted"])
def table(request, spark, tmp_path):
    """Create a table with rides 1-3 dated January 1-3, on local disk or a Hadoop ViewFs mount."""
    base_path = str(tmp_path)
    if request.param == "mounted":
        mount_table = f"m{abs(hash(base_path))}"
        link_key = f"fs.viewfs.mounttable.{mount_table}.link./data"
        spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
        base_path = f"viewfs://{mount_table}/data"
    table = Table(spark, f"{base_path}/rides", RIDES, partition_by_day("request_ts"))
    table.create(make_df(spark, [make_ride_on_day(i, i) for i in (1, 2, 3)]))
    return table


def test_missing_table_reads_as_empty(spark, tmp_path):
    table = Table(spark, str(tmp_path / "none"), RIDES)
    assert not table.exists()
    assert (table.read().schema, table.read().count()) == (RIDES, 0)


def test_create_is_noop_if_table_exists(spark, table):
    table.create(make_df(spark, [make_ride_on_day(4, 1)]))
    assert ids(table.read()) == [1, 2, 3]


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            table.read().withColumn("city", F.raise_error("disk full").cast("string"))
        )
    assert ids(table.read()) == [1, 2, 3]


def test_read_snapshot_is_isolated_from_later_writes(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("ride_id = 2"))
    assert (ids(snapshot_df), ids(table.read())) == ([1, 2, 3], [2])


def test_merge_rewrites_only_affected_partitions(spark, table):
    unaffected_files = table.read(["2026-01-02"]).inputFiles()
    table.merge(
        make_df(spark, [make_ride_on_day(1, 3)]),
        ["ride_id"],
        stale=make_df(spark, [make_ride_on_day(1, 1)]),
    )
    assert to_sorted_tuples(table.read(), "ride_id", "request_date") == [
        (1, "2026-01-03"),
        (2, "2026-01-02"),
        (3, "2026-01-03"),
    ]
    assert ids(table.read(["2026-01-01", "2026-01-02"])) == [2]
    assert table.read(["2026-01-02"]).inputFiles() == unaffected_files


def test_appended_rows_and_progress_are_visible_to_other_instances(spark, table):
    other_table = Table(spark, table.path, RIDES, partition_by_day("request_ts"))
    assert other_table.progress("batch", -1) == -1
    written_dirs = table.append(make_df(spark, [make_ride_on_day(4, 1)]), batch=7)
    table.append(make_df(spark, []))
    assert (
        other_table.progress("batch"),
        ids(other_table.read_folders(written_dirs)),
    ) == (7, [4])
    assert ids(other_table.read()) == [1, 2, 3, 4]
