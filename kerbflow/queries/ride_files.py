"""Parsing and validation of incoming ride files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from kerbflow.operators import ride_keys, ride_lines
from kerbflow.plans.load import quarantine_lines
from kerbflow.queries.workspace import create_temp_store
from kerbflow.schemas import (
    BIGINT,
    OPTIONAL_COLUMNS,
    RIDE_FILE,
    TEXT,
    MAX_TEXT_LENGTHS,
    TIMESTAMP_NTZ,
)
from kerbflow.sources.dataset import read_table
from kerbflow.support.reporting import report
from kerbflow.support.scratch import checkpoint_df

FILE_COLUMNS = ", ".join(RIDE_FILE.names)

SPLIT_LINES_SQL = """
SELECT file_name, line_no, line_text, is_header, CASE
    WHEN regexp_full_match(body || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
        regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
    )
END AS fields
FROM (
    SELECT *, if(is_header AND starts_with(line_text, chr(65279)), line_text[2:], line_text) AS body
    FROM (
        SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
        FROM ride_csv_lines
    )
)
"""

_SCANNED_FIELDS = ", ".join(
    f"""CASE WHEN NOT malformed
        AND fields[list_position(names, '{name}')] NOT IN ('', 'NA', 'NULL', 'NaN')
        THEN fields[list_position(names, '{name}')] END AS {name}"""
    for name in RIDE_FILE.names
)

SCANNED_LINES_SQL = f"""
WITH split AS ({SPLIT_LINES_SQL})
SELECT file_name, line_no, line_text, names,
    coalesce(len(fields) > len(names), true) AS malformed, {_SCANNED_FIELDS}
FROM split JOIN (SELECT file_name, fields AS names FROM split WHERE is_header) USING (file_name)
WHERE NOT is_header AND line_text <> ''
"""


def _typed_value_sql(column: StructField) -> str:
    name, data_type = column.name, column.dataType
    if data_type == TEXT:
        return name
    if data_type == TIMESTAMP_NTZ:
        return f"TRY_CAST({name} AS TIMESTAMP)"
    cast_sql = f"TRY_CAST(trim({name}, ' ') AS {data_type.simpleString()})"
    return (
        f"if('{name}' IN names, {cast_sql}, 1.00)"
        if name == "surge_multiplier"
        else cast_sql
    )


def _validation_rule_sql(column: StructField) -> str:
    name, data_type = column.name, column.dataType
    required = (
        "'ride_id' IN names" if name == "ride_id" else name not in OPTIONAL_COLUMNS
    )
    if data_type == TEXT:
        checks = f"WHEN length({name}) > {MAX_TEXT_LENGTHS[name]} THEN 'too_long'"
    elif data_type == TIMESTAMP_NTZ:
        timestamp_pattern = (
            r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
        )
        checks = f"""WHEN NOT regexp_full_match({name}, '{timestamp_pattern}') OR starts_with({name}, '0000')
            OR {_typed_value_sql(column)} IS NULL THEN 'bad_format'"""
    else:
        number_pattern = rf" *[+-]?\d+(\.[0-{0 if data_type == BIGINT else 9}]+)? *"
        checks = f"""WHEN NOT regexp_full_match({name}, '{number_pattern}') THEN 'bad_format'
            WHEN {_typed_value_sql(column)} IS NULL THEN 'out_of_range'"""
    rule = f"CASE WHEN {name} IS NULL THEN if({required}, 'missing', NULL) {checks} END"
    return f"struct_pack(column_name := '{name}', rule := {rule}, field_text := {name})"


VALIDATED_LINES_SQL = f"""
SELECT *, CASE
    WHEN malformed
    THEN [struct_pack(column_name := '*', rule := 'malformed', field_text := line_text)]
    ELSE list_filter([{", ".join(map(_validation_rule_sql, RIDE_FILE))}], lambda fault: fault.rule IS NOT NULL)
END AS faults
FROM ({SCANNED_LINES_SQL})
"""


def _read_validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ride_lines.validate_lines(read_table(spark, data_dir, "ride_csv_lines"))


def ride_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data line into string columns using its file's header."""
    return ride_lines.parse_lines(read_table(spark, data_dir, "ride_csv_lines"))


RIDE_CSV_SCAN_SQL = f"SELECT * EXCLUDE (line_text, names) FROM ({SCANNED_LINES_SQL})"


def ride_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid lines cast to the fact table's types, with its defaults applied."""
    return ride_lines.get_valid_rides(_read_validated_lines(spark, data_dir)).drop(
        "line_hash"
    )


RIDE_CSV_TYPED_SQL = f"""
SELECT file_name, line_no, {", ".join(f"{_typed_value_sql(c)} AS {c.name}" for c in RIDE_FILE)}
FROM ({VALIDATED_LINES_SQL}) WHERE len(faults) = 0
"""


def ride_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid lines and return one row per rule violation."""
    store = create_temp_store(spark, data_dir)
    quarantine_lines(store, _read_validated_lines(spark, data_dir))
    quarantined_lines = store.bad_lines.read()
    report("Faults per rule", ride_lines.count_violations_per_rule(quarantined_lines))
    return ride_lines.explode_violations(quarantined_lines)


RIDE_VALIDATION_SQL = f"""
SELECT file_name, line_no, unnest(faults, recursive := true) FROM ({VALIDATED_LINES_SQL})
"""


def ride_csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per file: missing, unknown and reordered columns."""
    return ride_lines.detect_schema_drift(read_table(spark, data_dir, "ride_csv_lines"))


RIDE_CSV_HEADER_CHECK_SQL = f"""
SELECT file_name, data_lines,
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    coalesce(array_to_string(list_filter(names, lambda n: n NOT IN known), ','), '')
        AS unknown_columns,
    places <> list_sort(places) AS reordered,
    list_has_all({["ride_id", *OPTIONAL_COLUMNS]}, missing) AS loadable
FROM (
    SELECT *, list_filter(known, lambda k: k NOT IN names) AS missing,
        [list_position(names, k) FOR k IN known IF list_contains(names, k)] AS places
    FROM (
        SELECT file_name, count(*) FILTER (NOT is_header AND line_text <> '') AS data_lines,
            coalesce(any_value(fields) FILTER (is_header), []) AS names, {RIDE_FILE.names} AS known
        FROM ({SPLIT_LINES_SQL}) GROUP BY file_name
    )
)
"""


def ride_id_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential IDs to rides without one, starting above all stored and incoming IDs."""
    rides = ride_lines.get_valid_rides(_read_validated_lines(spark, data_dir))
    rides = rides.select(
        *ride_lines.LINE_KEY, "ride_id", "city", "request_ts", "final_fare"
    )
    return ride_keys.assign_ids(
        checkpoint_df(rides), read_table(spark, data_dir, "rides")
    )


RIDE_ID_ASSIGNMENT_SQL = f"""
WITH valid AS ({RIDE_CSV_TYPED_SQL})
SELECT file_name, line_no,
    greatest(0, (SELECT max(ride_id) FROM rides), (SELECT max(ride_id) FROM valid))
        + row_number() OVER (ORDER BY file_name, line_no) AS ride_id,
    city, request_ts, final_fare
FROM valid WHERE valid.ride_id IS NULL
"""


def ride_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming IDs that would violate the primary key.

    The ``versions`` column distinguishes exact duplicates from conflicting records.
    """
    rides = checkpoint_df(
        ride_lines.get_valid_rides(_read_validated_lines(spark, data_dir))
    )
    return ride_keys.find_key_conflicts(rides, read_table(spark, data_dir, "rides"))


RIDE_KEY_CONFLICTS_SQL = f"""
WITH valid AS ({RIDE_CSV_TYPED_SQL}), versions AS (
    SELECT ride_id, count(*) AS versions
    FROM (SELECT {FILE_COLUMNS} FROM valid UNION SELECT {FILE_COLUMNS} FROM rides) GROUP BY ride_id
)
SELECT ride_id, count(*) OVER (PARTITION BY ride_id) AS file_lines,
    ride_id IN (SELECT ride_id FROM rides) AS stored, versions,
    file_name AS first_file, line_no AS first_line_no
FROM valid JOIN versions USING (ride_id)
QUALIFY (stored OR file_lines > 1)
    AND row_number() OVER (PARTITION BY ride_id ORDER BY file_name, line_no) = 1
"""

# Keep the first valid line per ride ID, plus all valid lines without an ID.
DEDUPLICATED_LINES_SQL = f"""
SELECT * FROM ({RIDE_CSV_TYPED_SQL})
QUALIFY ride_id IS NULL OR row_number() OVER (PARTITION BY ride_id ORDER BY file_name, line_no) = 1
"""

NEW_LINES_SQL = (
    f"SELECT * FROM ({DEDUPLICATED_LINES_SQL}) ANTI JOIN rides USING (ride_id)"
)

LINES_PER_FILE_SQL = f"""
SELECT file_name, count(line_no) AS data_lines, count(*) FILTER (len(faults) > 0) AS invalid_lines
FROM (SELECT DISTINCT file_name FROM ride_csv_lines)
LEFT JOIN ({VALIDATED_LINES_SQL}) USING (file_name)
GROUP BY file_name
"""
