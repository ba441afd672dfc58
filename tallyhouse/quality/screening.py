"""Row-level validation that tags each invalid row with its rejection reasons."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr

from tallyhouse.functions.columns import all_labels, named_columns
from tallyhouse.operators.groups import Groups
from tallyhouse.quality.conform import conformed_columns
from tallyhouse.schema import Table
from tallyhouse.sources.shop import Shop, with_declared_columns

VALID = "reasons = ''"


class TableValidator:
    """Validates a landed table against its declared constraints.

    Violations are listed in `reasons`, e.g. 'null:product_id,orphan:order_id,range:quantity', or '' for a
    valid row. Each parent table's primary key must be unique. All profiling that does not depend on the
    parent tables runs in the constructor, so a load can prepare its tables in parallel. With `count_ids`,
    this includes checking for duplicate primary keys (`ids_repeat`); otherwise duplicates are assumed.
    """

    def __init__(self, landed: DataFrame, table: Table, count_ids: bool = False):
        self.table = table
        self.landed = with_declared_columns(landed, table)
        conformed = self.landed.select(conformed_columns(table))
        keys = [*table.keys, *((field.name,) for field in table.foreign_keys)]
        self._groups = Groups.of_each(
            conformed, keys, table.primary_key if count_ids else None
        )
        self.ids_repeat = not self._groups[table.primary_key,].is_unique

    def as_stored(self, parents: Shop) -> DataFrame:
        """Return every row unchanged, with its not-null, range and foreign key violations in `reasons`."""
        return self._with_reasons(self.landed, parents, {})

    def for_loading(
        self,
        parents: Shop,
        has_duplicate_ids: bool = True,
        existing_keys: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Return deduplicated, conformed rows with a `copies` count and, for invalid rows, a `rejection` struct.

        `rejection` holds the raw row and its reasons. When distinct rows share a primary key, the first in
        sort order is kept. When valid rows share the secondary unique key, the one with the lowest primary
        key is kept. `existing_keys` holds the stored values of each of the table's keys; rows that match one
        are rejected. Set `has_duplicate_ids` to False to avoid a shuffle when primary keys are known to be unique.
        """
        table = self.table
        primary_key = self.table.primary_key
        if has_duplicate_ids:
            id_groups = self._groups[primary_key,]
            deduplicated = (
                id_groups.gather(self.landed)
                .groupBy(table.columns)
                .agg(*named_columns(copies="count(*)"))
            )
            df = id_groups.ranked(
                deduplicated, list(map(asc_nulls_last, table.columns))
            )
        else:
            df = self.landed.selectExpr("*", "1L AS copies", "1 AS position")
        raw_aliases = {
            f.name: f"landed_{f.name}"
            for f in table.fields
            if f.kind.loaded or f.max_length
        }
        raw_columns = (col(name).alias(alias) for name, alias in raw_aliases.items())
        df = df.select(*conformed_columns(table), *raw_columns, "copies", "position")

        key_exists = dict.fromkeys(table.keys, "FALSE")
        for index, (key, key_values) in enumerate(
            zip(table.keys, existing_keys, strict=False)
        ):
            df = self._groups[key].lookup(
                df,
                key_values.selectExpr(*key, f"TRUE AS taken_{index}"),
                primary_key,
                "left",
            )
            key_exists[key] = f"taken_{index} IS NOT NULL"
        validated = self._with_reasons(
            df,
            parents,
            {f"duplicate:{primary_key}": f"position > 1 OR {key_exists[primary_key,]}"},
        )
        if table.unique:
            validated = self._groups[table.unique].with_totals(
                validated, first_valid=f"min(if({VALID}, {primary_key}, NULL))"
            )
            is_duplicate = f"{VALID} AND ({primary_key} > first_valid OR {key_exists[table.unique]})"
            reasons_expr = (
                f"if({is_duplicate}, 'duplicate:{'+'.join(table.unique)}', reasons)"
            )
            validated = validated.withColumn("reasons", expr(reasons_expr))
        raw_fields = ", ".join(
            f"{raw_aliases.get(name, name)} AS {name}" for name in table.columns
        )
        rejection_expr = (
            f"if({VALID}, NULL, struct({raw_fields}, reasons)) AS rejection"
        )
        return validated.selectExpr(*table.columns, "copies", rejection_expr)

    def _with_reasons(
        self, df: DataFrame, parents: Shop, extra_checks: Mapping[str, str]
    ) -> DataFrame:
        fields = self.table.fields
        checks = dict(extra_checks)
        checks |= {
            f"null:{field.name}": f"{field.name} IS NULL"
            for field in fields
            if field.required
        }
        checks |= {
            f"range:{field.name}": field.out_of_range
            for field in fields
            if field.out_of_range
        }
        joined = df
        for field in self.table.foreign_keys:
            parent_keys = parents[field.parent].selectExpr(
                field.name, f"TRUE AS found_{field.name}"
            )
            joined = self._groups[field.name,].lookup(
                joined, parent_keys, self.table.primary_key, "left"
            )
            checks[f"orphan:{field.name}"] = (
                f"{field.name} IS NOT NULL AND found_{field.name} IS NULL"
            )
        return joined.selectExpr(*df.columns, f"{all_labels(checks)} AS reasons")
