"""Conform landed values to their declared types and maximum lengths."""

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.functions.columns import named_columns
from tallyhouse.functions.text import strict_date, strict_flag
from tallyhouse.schema import CUSTOMERS, FLAG, TEXT_DATE, Field, Table
from tallyhouse.sources.shop import Source, open_shop, with_declared_columns


def _conform_expr(field: Field) -> str:
    if field.kind == TEXT_DATE:
        return strict_date(field.name)
    if field.kind == FLAG:
        return strict_flag(field.name)
    cast_expr = f"try_cast({field.name} AS {field.landed_type})"
    return f"left({cast_expr}, {field.max_length})" if field.max_length else cast_expr


def conformed_columns(table: Table) -> list[Column]:
    """Return expressions that cast the table's columns to their target types.

    Strings are truncated to their maximum length in code points and are otherwise unchanged.
    Unparseable values become null.
    """
    return named_columns(**{field.name: _conform_expr(field) for field in table.fields})


def conform_table(df: DataFrame, table: Table) -> DataFrame:
    """Conform every row to the schema, flagging truncation (`was_cut`) and parse failures (`was_unreadable`)."""
    truncation_checks = [
        f"length({f.name}) > {f.max_length}" for f in table.fields if f.max_length
    ]
    parse_failure_checks = [
        f"({f.name} IS NOT NULL AND {_conform_expr(f)} IS NULL)"
        for f in table.fields
        if f.kind.loaded
    ]
    flags = named_columns(
        was_cut=_any_true_expr(truncation_checks),
        was_unreadable=_any_true_expr(parse_failure_checks),
    )
    return with_declared_columns(df, table).select(*conformed_columns(table), *flags)


def conform_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Parse dates and flags and truncate overlong strings in the landed customers, without dropping rows."""
    return conform_table(open_shop(spark, source)["customers"], CUSTOMERS)


def _any_true_expr(conditions: list[str]) -> str:
    return f"({' OR '.join(conditions) or 'FALSE'}) IS TRUE"
