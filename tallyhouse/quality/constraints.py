"""Count violations of each declared constraint in the stored tables. Duplicate rows are counted separately.

The four count reports share the columns `table_name`, `rule` and `violations`, and have one row per
constraint, including those with no violations.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.columns import first_label, literal, named_columns, is_in
from tallyhouse.functions.text import match_key
from tallyhouse.operators.rows import union_by_name
from tallyhouse.schema import DATABASE, Field, Table
from tallyhouse.sources.shop import Shop, Source, open_shop


def _count_violations(
    df: DataFrame, table: Table, count_exprs: Mapping[str, str]
) -> DataFrame:
    """Evaluate all count expressions in a single aggregation and return one row per rule."""
    map_entries = ", ".join(
        f"{literal(rule)}, coalesce({expr}, 0)" for rule, expr in count_exprs.items()
    )
    return df.agg(*named_columns(counts=f"map({map_entries})")).selectExpr(
        f"{literal(table.name)} AS table_name", "explode(counts) AS (rule, violations)"
    )


def count_unmatched_keys(
    shop: Shop, table: Table, field: Field, keep_matched: bool = False
) -> DataFrame:
    """Return the row `count` for each foreign key value with no matching parent, including null.

    Aggregating before the join reduces each hot key to one row, avoiding skew. With `keep_matched`, all
    values are returned with a `matched` flag, so the counts sum to the table's row count.
    """
    key_counts = shop[table.name].groupBy(field.name).count()
    parent_df = shop[field.parent]
    if not keep_matched:
        return key_counts.join(parent_df, field.name, "left_anti")
    matches = parent_df.alias("parent").filter(
        col(f"parent.{field.name}") == col(f"child.{field.name}").outer()
    )
    return key_counts.alias("child").withColumn("matched", matches.exists())


def not_null_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls in every required column. Blank or unparseable strings do not count as null."""
    shop = open_shop(spark, source)
    return union_by_name(
        _count_violations(
            shop[table.name],
            table,
            {f.name: f"count(*) - count({f.name})" for f in table.fields if f.required},
        )
        for table in DATABASE
    )


def check_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Count negative amounts and quantities below 1 in every range-checked column. Nulls pass the check."""
    shop = open_shop(spark, source)
    return union_by_name(
        _count_violations(shop[table.name], table, count_exprs)
        for table in DATABASE
        if (
            count_exprs := {
                f.name: f"count_if({f.out_of_range})"
                for f in table.fields
                if f.out_of_range
            }
        )
    )


def unique_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicates beyond the first row for every primary and unique key. Keys containing a null are ignored."""
    shop = open_shop(spark, source)

    def count_duplicates(table: Table, key: str) -> DataFrame:
        return _count_violations(
            shop[table.name], table, {key: f"count({key}) - count(DISTINCT {key})"}
        )

    return union_by_name(
        count_duplicates(table, ",".join(key))
        for table in DATABASE
        for key in table.keys
    )


def foreign_key_violations(spark: SparkSession, source: Source) -> DataFrame:
    """For every foreign key, count the rows with a non-null value that has no match in the parent table."""
    shop = open_shop(spark, source)

    def count_orphans(table: Table, field: Field) -> DataFrame:
        unmatched = count_unmatched_keys(shop, table, field).filter(
            f"{field.name} IS NOT NULL"
        )
        return _count_violations(unmatched, table, {field.name: "sum(count)"})

    return union_by_name(
        count_orphans(table, field)
        for table in DATABASE
        for field in table.foreign_keys
    )


def vocabulary_violations(spark: SparkSession, source: Source) -> DataFrame:
    """List status and type values outside the allowed set, which reports would silently misinterpret.

    `suggestion` is the allowed value that matches when case and surrounding spaces are ignored, if any.
    """
    shop = open_shop(spark, source)

    def build_violation_expr(field: Field) -> str:
        suggestion = first_label(
            {
                value: f"{match_key(field.name)} = '{value.lower()}'"
                for value in field.vocabulary
            }
        )
        violation = f"struct('{field.name}' AS column_name, {field.name} AS stray_value, {suggestion} AS suggestion)"
        return f"if({_is_out_of_vocabulary(field)}, {violation}, NULL)"

    def find_invalid_values(table: Table, fields: list[Field]) -> DataFrame:
        return (
            shop[table.name]
            .filter(" OR ".join(map(_is_out_of_vocabulary, fields)))
            .selectExpr(
                f"'{table.name}' AS table_name",
                f"inline(array({', '.join(map(build_violation_expr, fields))}))",
            )
        )

    fields_by_table = {
        table: [field for field in table.fields if field.vocabulary]
        for table in DATABASE
    }
    return (
        union_by_name(
            find_invalid_values(table, fields)
            for table, fields in fields_by_table.items()
            if fields
        )
        .filter("stray_value IS NOT NULL")
        .groupBy("table_name", "column_name", "stray_value", "suggestion")
        .agg(*named_columns(row_count="count(*)"))
        .select("table_name", "column_name", "stray_value", "row_count", "suggestion")
    )


def _is_out_of_vocabulary(field: Field) -> str:
    return f"NOT {is_in(field.name, field.vocabulary)}"
