"""Validation rules that rides must pass to be stored, and SQL for reporting violations."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbflow.schemas import OPTIONAL_COLUMNS, RIDES, MAX_TEXT_LENGTHS


class ColumnRules(NamedTuple):
    """A column's name, the SQL for its raw value, and the SQL violation condition for each rule."""

    column: str
    received: str
    broken: dict[str, str]


def build_column_rules(column: str, raw_sql: str) -> ColumnRules:
    """Build the not-null and maximum length rules that apply to a column from any source."""
    conditions = {}
    if column not in OPTIONAL_COLUMNS:
        conditions["missing"] = f"{raw_sql} IS NULL"
    if column in MAX_TEXT_LENGTHS:
        conditions["too_long"] = f"length({raw_sql}) > {MAX_TEXT_LENGTHS[column]}"
    return ColumnRules(column, raw_sql, conditions)


RECORD_RULES = [build_column_rules(name, name) for name in RIDES.names]


def violation_sql(column: str, rule: str, raw_sql: str) -> str:
    """Build SQL for one entry of a ``faults`` array."""
    return f"struct('{column}' AS column_name, '{rule}' AS rule, string({raw_sql}) AS field_text)"


def has_violation_sql(rules: Sequence[ColumnRules]) -> str:
    """Build SQL that checks whether a row violates any of the rules."""
    conditions = [
        condition
        for column_rules in rules
        for condition in column_rules.broken.values()
    ]
    return f"({' OR '.join(conditions)}) IS TRUE"


def violations_array_sql(rules: Sequence[ColumnRules]) -> str:
    """Build SQL for a row's ``faults`` array, which holds the first violation for each column."""

    def first_violation_sql(
        column: str, raw_sql: str, conditions: dict[str, str]
    ) -> str:
        cases = [
            f"WHEN {conditions[rule]} THEN {violation_sql(column, rule, raw_sql)}"
            for rule in conditions
        ]
        return f"CASE {' '.join(cases)} END"

    entries = [
        first_violation_sql(*column_rules)
        for column_rules in rules
        if column_rules.broken
    ]
    # Most rows are valid, so short-circuit to avoid building the entries for them.
    return f"if({has_violation_sql(rules)}, array_compact(array({', '.join(entries)})), array())"


def is_valid() -> Column:
    """Check whether a row's ``faults`` array is empty."""
    return F.expr("array_size(faults) = 0")
