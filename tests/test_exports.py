"""Tests that CSV and JSON exports are lossless and overwrite previous exports atomically."""

import json
from datetime import datetime
from hashlib import md5
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kerbflow.operators.ride_lines import validate_lines, get_valid_rides
from kerbflow.plans.publish import export_dashboard, export_reports
from kerbflow.schemas import DRIVERS, RIDE_FILE
from kerbflow.sources import exports
from kerbflow.sources.ride_files import read_lines
from tests.builders import driver, make_df, make_ride, to_sorted_tuples
from tests.failures import Crash, crash_before_commit

AS_OF = datetime(2026, 1, 6)
EDGE_CASE_STRINGS = [
    " a ",
    'say "hi"',
    '"',
    "a,b",
    "a\\",
    "#a",
    "é",
    "e\u0301",
    "\U0001f695",
    "A/B",
    "a/b",
]


def read_exported_records(export_dir: Path, suffix: str = "") -> list[dict]:
    """Read JSON records as a client would, from the manifest's folders that end with `suffix`."""
    folders = json.loads((export_dir / "_current.json").read_text())["folders"]
    part_files = [
        path
        for f in folders
        if f.endswith(suffix)
        for path in (export_dir / f).glob("*.json")
    ]
    texts = [path.read_text(encoding="utf-8") for path in part_files]
    return [json.loads(line) for text in texts for line in text.splitlines()]


def test_csv_round_trip_preserves_all_strings_except_empty(spark, tmp_path):
    texts = [*EDGE_CASE_STRINGS, "a\nb", "a\r\nb", "a\r", "NA", None]
    rows = [make_ride(n, payment_type=text) for n, text in enumerate(texts)]
    path = exports.write_ride_csv(
        make_df(spark, [*rows, make_ride(99, payment_type="")]), str(tmp_path)
    )
    expected_df = make_df(spark, [*rows, make_ride(99, payment_type=None)], RIDE_FILE)
    assert to_sorted_tuples(exports.read_ride_csv(spark, path)) == to_sorted_tuples(
        expected_df
    )


def test_loader_reads_exported_csv(spark, tmp_path):
    edge_values = {
        "pickup_lat": "-0.000001",
        "drop_lat": 0,
        "request_ts": "2026-03-08 02:30:00.000001",
    }
    rides_df = make_df(
        spark,
        [
            make_ride(n, city=text, **edge_values)
            for n, text in enumerate(EDGE_CASE_STRINGS)
        ],
        RIDE_FILE,
    )
    lines_df = read_lines(spark, exports.write_ride_csv(rides_df, str(tmp_path)))
    assert to_sorted_tuples(
        get_valid_rides(validate_lines(lines_df)), *RIDE_FILE.names
    ) == to_sorted_tuples(rides_df)


def test_export_overwrites_previous_export_only_on_success(spark, tmp_path):
    for ride_id in (1, 2):
        path = exports.write_ride_csv(
            make_df(spark, [make_ride(ride_id)]), str(tmp_path)
        )
    failing_df = exports.read_ride_csv(spark, path).filter(
        F.raise_error("disk full").isNull()
    )
    with pytest.raises(Exception, match="disk full"):
        exports.write_ride_csv(failing_df, str(tmp_path))
    with crash_before_commit(path), pytest.raises(Crash):
        exports.write_ride_csv(make_df(spark, [make_ride(3)]), str(tmp_path))
    assert to_sorted_tuples(exports.read_ride_csv(spark, path), "ride_id") == [(2,)]


def test_does_not_overwrite_non_export_directory(spark, tmp_path):
    (tmp_path / "rides").mkdir()
    with pytest.raises(FileExistsError, match="not an earlier export"):
        exports.write_ride_csv(make_df(spark, [make_ride(1)]), str(tmp_path))
    assert list(tmp_path.rglob("*")) == [tmp_path / "rides"]


def test_reports_export_as_json_with_nulls_and_naive_timestamps(spark, tmp_path):
    rides_df = make_df(spark, [make_ride(1), make_ride(2, city="Bree")])
    drivers_df = make_df(spark, [driver(1)], DRIVERS)
    exported_reports = export_reports(
        rides_df, drivers_df, str(tmp_path), "Bree", AS_OF
    )
    midnight = "2026-01-05T00:00:00.000000"
    assert read_exported_records(tmp_path / "revenue_trend") == [
        {"day": midnight, "city": "Bree", "revenue": 135, "pct_growth_dod": None}
    ]
    assert [report.count() for report in exported_reports.values()] == [1, 1, 0, 1, 1]


def test_dashboard_export_is_partitioned_by_city_name_hash(spark, tmp_path):
    cities = [*EDGE_CASE_STRINGS, ""]
    rides_df = make_df(spark, [make_ride(1, city=city) for city in cities])
    revenue_df = export_dashboard(
        rides_df, make_df(spark, [], DRIVERS), str(tmp_path), AS_OF
    )["revenue"]
    for city in cities:
        partition_dir = f"city_key={md5(city.encode()).hexdigest()}"
        assert [
            record["city"]
            for record in read_exported_records(tmp_path / "revenue", partition_dir)
        ] == [city]
    city_df = exports.read_json_by_city(
        spark, str(tmp_path / "revenue"), revenue_df.schema, "A/B"
    )
    assert to_sorted_tuples(city_df, "city", "total_revenue") == [("A/B", 135.0)]
