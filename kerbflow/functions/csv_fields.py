"""Spark SQL expressions for splitting CSV lines and casting their fields.

They are built as SQL strings because each is repeated for all eighteen file columns.
"""

from pyspark.sql.types import DataType

from kerbflow.schemas import BIGINT, TEXT, TIMESTAMP_NTZ

# Field values treated as null, whether quoted or not.
NULL_TOKENS = ("", "NA", "NULL", "NaN")

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive
# quantifiers keep the regex engine from recursing on long fields.
FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
NUMBER_PATTERN = r"\A *+[+-]?[0-9]++(?:\.[0-9]++)? *+\z"
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++(?:\.0++)? *+\z"
TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\z"


def split_fields(line: str) -> str:
    """Build SQL that splits a line into unquoted fields, or is null if the quoting is malformed."""
    return rf"""
        CASE
            WHEN NOT contains({line}, '"') THEN split({line}, ',')
            WHEN {line} RLIKE r'\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z' THEN transform(
                regexp_extract_all({line} || ',', r'({FIELD_PATTERN}),', 1),
                field -> if(
                    startswith(field, '"'),
                    replace(substr(field, 2, length(field) - 2), '""', '"'),
                    field
                )
            )
        END"""


def field_or_null(field: str) -> str:
    """Build SQL that returns the field, or null if it is one of ``NULL_TOKENS``."""
    tokens = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    return f"CASE WHEN {field} NOT IN ({tokens}) THEN {field} END"


def is_parseable(field: str, data_type: DataType) -> str:
    """Build SQL that checks a field's numeric or timestamp format, without checking its range."""
    pattern = {BIGINT: INTEGER_PATTERN, TIMESTAMP_NTZ: TIMESTAMP_PATTERN}.get(
        data_type, NUMBER_PATTERN
    )
    return f"{field} RLIKE r'{pattern}'"


def try_cast(field: str, data_type: DataType) -> str:
    """Build SQL that casts a field to ``data_type``, or is null if unparseable or out of range.

    Decimals are rounded to the type's scale, half away from zero. IDs may end in ``.0``, which
    is how pandas writes an integer column that contains nulls.
    """
    if data_type == TEXT:
        return field
    cast_input = f"substring_index({field}, '.', 1)" if data_type == BIGINT else field
    return f"if({is_parseable(field, data_type)}, try_cast({cast_input} AS {data_type.simpleString()}), NULL)"
