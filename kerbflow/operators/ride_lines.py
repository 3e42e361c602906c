"""Parse and validate raw ride file lines into typed rides, using each file's own header.

Headers are joined to the lines, so a file of any size is parsed in parallel across the partitions
that hold its lines, and the lines themselves are not shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from kerbflow.functions import csv_fields
from kerbflow.functions.limits import (
    ColumnRules,
    violation_sql,
    violations_array_sql,
    is_valid,
    build_column_rules,
)
from kerbflow.schemas import OPTIONAL_COLUMNS, RIDE_FILE, TEXT, TIMESTAMP_NTZ
from kerbflow.support.joins import join_lookup
from kerbflow.support.spread import repartition_small_scan

# Uniquely identifies a line and defines the load order.
LINE_KEY = ["file_name", "line_no"]

# Default values for columns missing from a file's header. An empty field stays null.
DEFAULTS = {"surge_multiplier": "1.00"}

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its header line number, column ``names`` and data line count.

    ``names`` is null if the header's quoting is malformed. To avoid sorting text, only line numbers
    are aggregated, and only lines up to the highest header line number are joined back.
    """
    file_stats = lines.groupBy("file_name").agg(
        F.min("line_no").alias("line_no"),
        F.expr("count_if(line_text != '') AS filled_lines"),
    )
    header_candidates = lines.filter(
        F.col("line_no") <= file_stats.agg(F.max("line_no")).scalar()
    )
    return (
        header_candidates.join(file_stats, LINE_KEY)
        .withColumn("header", F.regexp_replace("line_text", f"^{BYTE_ORDER_MARK}", ""))
        .selectExpr(
            "file_name",
            "line_no AS header_line_no",
            "filled_lines - bigint(line_text != '') AS data_lines",
            f"{csv_fields.split_fields('header')} AS names",
        )
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Report each file's missing, unknown and reordered columns, and whether it can be loaded."""
    expected_columns = F.lit(RIDE_FILE.names)
    header_columns = F.col("names")
    missing_columns = F.array_except(expected_columns, header_columns)
    optional_columns = F.lit(["ride_id", *OPTIONAL_COLUMNS])
    unknown_columns = F.filter(
        header_columns, lambda name: ~F.array_contains(expected_columns, name)
    )
    return (
        parse_file_headers(lines)
        .withColumn("names", F.coalesce(header_columns, F.array()))
        .select(
            "file_name",
            "data_lines",
            F.concat_ws(",", missing_columns).alias("missing_columns"),
            F.concat_ws(",", unknown_columns).alias("unknown_columns"),
            # array_intersect preserves the order of its first argument.
            (
                F.array_intersect(header_columns, expected_columns)
                != F.array_intersect(expected_columns, header_columns)
            ).alias("reordered"),
            (
                F.array_size(F.array_except(missing_columns, optional_columns)) == 0
            ).alias("loadable"),
        )
    )


def _raw_field_sql(column: str) -> str:
    return f"texts[{RIDE_FILE.names.index(column)}]"


def _in_header_sql(column: str) -> str:
    return f"places[{RIDE_FILE.names.index(column)}] >= 0"


def _extract_raw_fields(lines: DataFrame) -> DataFrame:
    """Return data lines with each column's header index (``places``) and raw value (``texts``).

    ``texts`` is null for a malformed line.
    """
    positions_sql = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in RIDE_FILE.names
    )
    header_layouts = parse_file_headers(lines).selectExpr(
        "file_name",
        "header_line_no",
        "array_size(names) AS width",
        f"array({positions_sql}) AS places",
    )
    raw_values_sql = (
        f"transform(places, place -> {csv_fields.field_or_null('get(fields, place)')})"
    )
    return (
        join_lookup(repartition_small_scan(lines), header_layouts, ["file_name"])
        .filter("line_no > header_line_no AND line_text != ''")
        .selectExpr("*", f"{csv_fields.split_fields('line_text')} AS fields")
        .selectExpr(
            "* EXCEPT (fields)",
            f"if(array_size(fields) <= width, {raw_values_sql}, NULL) AS texts",
        )
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split each data line into string columns according to its file's header.

    Unknown columns are dropped and missing ones are null. A line is ``malformed``, with all fields
    null, if it or its header has invalid quoting or if it has more fields than the header.
    """
    field_exprs = [f"{_raw_field_sql(name)} AS {name}" for name in RIDE_FILE.names]
    return _extract_raw_fields(lines).selectExpr(
        *LINE_KEY, "texts IS NULL AS malformed", *field_exprs
    )


def _typed_value_sql(column: StructField) -> str:
    value_sql = csv_fields.try_cast(_raw_field_sql(column.name), column.dataType)
    if column.name in DEFAULTS:
        value_sql = (
            f"if({_in_header_sql(column.name)}, {value_sql}, {DEFAULTS[column.name]})"
        )
    return f"{value_sql} AS {column.name}"


def _build_field_rules(column: StructField) -> ColumnRules:
    """Build the column's validation rules: its value constraints plus checks for failed casts."""
    name = column.name
    raw_sql = _raw_field_sql(column.name)
    rules = build_column_rules(name, raw_sql)
    if name == "ride_id":
        # A file may omit the column entirely, in which case the loader assigns ids.
        rules.broken["missing"] += f" AND {_in_header_sql(name)}"
    cast_failed = f"{name} IS NULL AND {raw_sql} IS NOT NULL"
    if column.dataType not in (TEXT, TIMESTAMP_NTZ):
        parseable = csv_fields.is_parseable(raw_sql, column.dataType)
        rules.broken["out_of_range"] = f"{cast_failed} AND {parseable}"
    if column.dataType != TEXT:
        rules.broken["bad_format"] = cast_failed
    return rules


def validate_lines(lines: DataFrame) -> DataFrame:
    """Cast each data line to the file schema and list its rule violations, if any, in ``faults``.

    An invalid line keeps its ``line_text``. A valid line without an id gets a ``line_hash`` so
    that it can be identified later.
    """
    field_violations_sql = violations_array_sql(
        [_build_field_rules(column) for column in RIDE_FILE]
    )
    line_violations_sql = f"if(texts IS NULL, array({violation_sql('*', 'malformed', 'line_text')}), {field_violations_sql})"
    validated_lines = (
        _extract_raw_fields(lines)
        .selectExpr("*", *map(_typed_value_sql, RIDE_FILE))
        .selectExpr(
            *LINE_KEY,
            *RIDE_FILE.names,
            f"{line_violations_sql} AS faults",
            "if(array_size(faults) > 0, line_text, NULL) AS line_text",
            "if(ride_id IS NULL, xxhash64(line_text), NULL) AS line_hash",
        )
    )
    # The generator blocks predicate pushdown. Without it, a filter on ``faults`` would be rewritten
    # in terms of the raw text and would split the line again for every check.
    return validated_lines.selectExpr("inline(array(struct(*)))")


def get_valid_rides(validated_lines: DataFrame) -> DataFrame:
    """Return valid lines from :func:`validate_lines`. ``ride_id`` is null for files without ids."""
    return validated_lines.filter(is_valid()).drop("faults", "line_text")


def invalid_lines(validated_lines: DataFrame) -> DataFrame:
    """Return invalid lines from :func:`validate_lines` with their raw text and violations."""
    return validated_lines.filter(~is_valid()).select(*LINE_KEY, "line_text", "faults")


def explode_violations(invalid_df: DataFrame) -> DataFrame:
    """Return one row per invalid line and failing column, with the violated rule."""
    return invalid_df.select(*LINE_KEY, F.inline("faults"))


def count_violations_per_rule(invalid_df: DataFrame) -> DataFrame:
    """Count violations per rule in quarantined lines or records."""
    return invalid_df.select(F.inline("faults")).groupBy("rule").count().orderBy("rule")


def count_lines_per_file(lines: DataFrame, validated_lines: DataFrame) -> DataFrame:
    """Count ``data_lines`` and ``invalid_lines`` per file, including header-only files."""
    counts = validated_lines.groupBy("file_name").agg(
        F.count("line_no").alias("data_lines"),
        F.count_if(~is_valid()).alias("invalid_lines"),
    )
    return (
        lines.select("file_name").distinct().join(counts, "file_name", "left").fillna(0)
    )
