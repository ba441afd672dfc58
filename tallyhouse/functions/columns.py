"""Turning SQL text into columns, and Python values into SQL text."""

import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

Value = str | int | float | Decimal | date


def named_columns(**expressions: str) -> list[Column]:
    """One column per keyword, for `select` and `agg`: ``agg(*named(orders="count(*)"))``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def sum_columns(*names: str) -> list[Column]:
    """The sums of these columns under their own names, for `agg`."""
    return named_columns(**{name: f"sum({name})" for name in names})


def literal(value: Value) -> str:
    """A SQL literal. Times have no zone, and a float such as 0.3 becomes that exact decimal."""
    if isinstance(value, str):
        # An unescaped "${name}" would be replaced by that setting of the session.
        return "'" + re.sub(r"['\\]|(?<=\$){", r"\\\g<0>", value) + "'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value}'"
    if isinstance(value, date):
        return f"DATE '{value}'"
    if isinstance(value, bool):
        return str(value).upper()
    return f"({Decimal(str(value)):f})"


def array_literal(values: Iterable[Value]) -> str:
    """An array literal."""
    return f"array({', '.join(map(literal, values))})"


def double_array_literal(values: Iterable[float]) -> str:
    """An array literal of binary floating-point numbers, for fitted parameters."""
    return f"array({', '.join(f'{value}D' for value in values)})"


def is_in(sql: str, values: Iterable[Value]) -> str:
    """Whether the expression equals one of the values exactly."""
    return f"{sql} IN ({', '.join(map(literal, values))})"


def first_label(conditions: Mapping[str, str], otherwise: str | None = None) -> str:
    """The label of the first condition that holds, from a mapping of label to condition."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise) if otherwise else 'NULL'} END"


def all_labels(conditions: Mapping[str, str]) -> str:
    """The labels of all conditions that hold, sorted and joined by commas; empty if none does."""
    labels = ", ".join(
        f"if({conditions[label]}, {literal(label)}, NULL)"
        for label in sorted(conditions)
    )
    return f"concat_ws(',', {labels})"
