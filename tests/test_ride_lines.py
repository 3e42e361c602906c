"""Tests for reading, parsing, casting and validating ride files. All corrupt lines are synthetic."""

import csv
import gzip
from itertools import product

import pytest

from kerbflow.functions.csv_fields import split_fields
from kerbflow.operators import ride_lines
from kerbflow.schemas import RIDE_FILE
from kerbflow.sources.dataset import read_table
from kerbflow.sources.ride_files import read_lines
from kerbflow.support.joins import BROADCAST_ROWS_CONF
from tests.builders import (
    HEADER,
    make_csv_lines,
    make_lines_df,
    make_ride,
    to_sorted_tuples,
    to_tuples,
    write_files,
)

# (column, raw field text, expected parsed value or violated rule)
FIELD_PARSING_CASES = [
    ("ride_id", "7.0", 7),
    ("ride_id", " +007 ", 7),
    ("ride_id", "9223372036854775807.00", 2**63 - 1),
    ("ride_id", "9223372036854775808", "out_of_range"),
    ("ride_id", "7.5", "bad_format"),
    ("ride_id", "", "missing"),
    ("rider_id", '"NaN"', None),
    ("rider_id", "1e3", "bad_format"),
    ("rider_id", "\u0667", "bad_format"),
    ("rider_id", "7\t", "bad_format"),
    ("rider_id", "7\u2028", "bad_format"),
    ("surge_multiplier", "", None),
    ("surge_multiplier", "1.205", "1.21"),
    ("surge_multiplier", "-1.205", "-1.21"),
    ("surge_multiplier", "1.204" + "9" * 60, "1.20"),
    ("surge_multiplier", "0" * 60 + "1.5", "1.50"),
    ("surge_multiplier", "9.995", "out_of_range"),
    ("surge_multiplier", "1.", "bad_format"),
    ("surge_multiplier", ".5", "bad_format"),
    ("final_fare", "9" * 60, "out_of_range"),
    ("final_fare", "NULL", "missing"),
    ("request_ts", "2026-03-08T02:30:00.5", "2026-03-08 02:30:00.500000"),
    ("request_ts", "2026-02-29 10:00:00", "bad_format"),
    ("request_ts", "2026-03-01 23:59:60", "bad_format"),
    ("request_ts", "2026-03-01 10:00:00Z", "bad_format"),
    ("request_ts", "0000-01-01 00:00:00", "bad_format"),
    ("city", '" Avon, ""Upper"" "', ' Avon, "Upper" '),
    ("city", '""""', '"'),
    ("city", "\U0001f695" * 50, "\U0001f695" * 50),
    ("city", "x" * 51, "too_long"),
    ("city", "NA", "missing"),
    ("payment_type", "x" * 21, "too_long"),
    ("city", 'A"von', "malformed"),
    ("city", '"Avon', "malformed"),
    ("city", '"Avon" ', "malformed"),
    ("city", "Avon,surplus", "malformed"),
]


@pytest.fixture(scope="module")
def judged_fields(spark):
    lines = make_csv_lines(
        make_ride(1) | {column: text} for column, text, _ in FIELD_PARSING_CASES
    )
    validated_df = ride_lines.validate_lines(
        make_lines_df(spark, {"a": lines})
    ).orderBy("line_no")
    return dict(
        zip(
            FIELD_PARSING_CASES,
            (dict(zip(validated_df.columns, row)) for row in to_tuples(validated_df)),
        )
    )


@pytest.mark.parametrize("column, text, expected", FIELD_PARSING_CASES)
def test_field_is_parsed_or_rejected(judged_fields, column, text, expected):
    row = judged_fields[column, text, expected]
    assert ([violation.rule for violation in row["faults"]] or [row[column]]) == [
        expected
    ]


def parse_with_csv_reader(line: str) -> list[str] | None:
    """Parse a line with csv.reader, returning None if the fields cannot round-trip to that line."""
    (fields,) = csv.reader([line])

    def get_valid_encodings(field: str) -> list[str]:
        quoted = '"' + field.replace('"', '""') + '"'
        return [quoted] if '"' in field or "," in field else [quoted, field]

    return (
        fields
        if line in map(",".join, product(*map(get_valid_encodings, fields)))
        else None
    )


def test_split_fields_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 9)
        for chars in product('a",', repeat=length)
    ]
    result_df = make_lines_df(spark, {"a": lines}).selectExpr(
        "line_text", split_fields("line_text")
    )
    assert dict(result_df.collect()) == {
        line: parse_with_csv_reader(line) for line in lines
    }


def test_parsing_ignores_column_order_extra_columns_and_bom(spark):
    note = '"' + 'long, ""quoted"" note ' * 3000 + '"'
    files = {
        "plain": make_csv_lines([make_ride(1)]),
        "shuffled": make_csv_lines(
            [make_ride(1, notes=note)], ["notes", *reversed(RIDE_FILE.names)]
        ),
        "marked": [f"\ufeff{HEADER}", "", make_csv_lines([make_ride(1)])[1]],
    }
    rides_df = ride_lines.get_valid_rides(
        ride_lines.validate_lines(make_lines_df(spark, files))
    )
    first, *others = to_tuples(rides_df, *RIDE_FILE.names)
    assert others == [first, first]


def test_absent_columns_use_default_or_are_flagged_missing(spark):
    files = {
        name: make_csv_lines(
            [make_ride(1)], [column for column in RIDE_FILE.names if column != name]
        )
        for name in ("city", "ride_id", "surge_multiplier")
    }
    validated_df = ride_lines.validate_lines(make_lines_df(spark, files))
    assert to_sorted_tuples(
        validated_df, "file_name", "ride_id", "surge_multiplier", "faults.rule"
    ) == [
        ("city", 1, "1.50", ["missing"]),
        ("ride_id", None, "1.50", []),
        ("surge_multiplier", 1, "1.00", []),
    ]
    assert to_tuples(
        ride_lines.count_violations_per_rule(ride_lines.invalid_lines(validated_df))
    ) == [("missing", 1)]


def test_schema_drift_is_reported_per_file(spark):
    drifted_header = HEADER.replace(
        "ride_id,rider_id,driver_id", "driver_id,x,ride_id,x,driver_id"
    )
    files = {"a": [HEADER], "b": [drifted_header, "", "1"], "c": ['"open', "1"]}
    assert to_sorted_tuples(
        ride_lines.detect_schema_drift(make_lines_df(spark, files))
    ) == [
        ("a", 0, "", "", False, True),
        ("b", 1, "rider_id", "x,x", True, True),
        ("c", 1, HEADER, "", False, False),
    ]


def test_parse_result_is_unchanged_when_headers_exceed_broadcast_limit(
    spark, awkward_dir, setting
):
    lines_df = read_table(spark, awkward_dir, "ride_csv_lines")
    expected = to_sorted_tuples(ride_lines.parse_lines(lines_df))
    setting(BROADCAST_ROWS_CONF, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert to_sorted_tuples(ride_lines.parse_lines(lines_df)) == expected


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 500)
    files = {
        "big.csv": ["" if i % 7 == 3 else f"line {i}" for i in range(400)],
        "a b+c%20é.csv": ["header", "x" * 2000, "last"],
    }
    input_dir = write_files(tmp_path / "in box", files)
    (tmp_path / "in box" / "notes.txt").write_text("not a ride file")
    (tmp_path / "in box" / "old").mkdir()
    (tmp_path / "in box" / "old" / "big.csv.gz").write_bytes(
        gzip.compress(b"header\r\nrow")
    )
    files["old/big.csv.gz"] = ["header", "row"]
    assert to_sorted_tuples(read_lines(spark, input_dir)) == to_sorted_tuples(
        make_lines_df(spark, files)
    )


def test_reading_single_file_uses_basename_as_file_name(spark, tmp_path):
    input_dir = write_files(tmp_path, {"rides.dat": ["header"]})
    assert to_tuples(read_lines(spark, f"{input_dir}/rides.dat")) == [
        ("rides.dat", 1, "header")
    ]
