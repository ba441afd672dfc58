"""General-purpose DataFrame utilities."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import named_columns

MAX_ID_RANGES = 32
SIEVE_WORDS = 2**20

IdSpans = Mapping[str, Sequence[tuple[int, int]]]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cast_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    return rows.select(
        *named_columns(
            **{f.name: f"CAST({f.name} AS {f.dataType.simpleString()})" for f in schema}
        )
    )


def update_by_key(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Update matching rows of `target` with the columns of `changes`, which must have one row per key.

    Other rows and columns are unchanged, column types are preserved, and an update may set a value to null.
    """
    changed_fields = [
        field
        for field in target.schema
        if field.name != key and field.name in changes.columns
    ]
    change_structs = changes.select(
        key,
        *named_columns(
            _change=f"struct({', '.join(field.name for field in changed_fields)})"
        ),
    )
    updates = {
        field.name: expr(
            f"if(_change IS NULL, {field.name}, _change.{field.name})"
        ).cast(field.dataType)
        for field in changed_fields
    }
    return (
        target.join(change_structs, key, "left")
        .withColumns(updates)
        .select(target.columns)
    )


def get_max_ids(*tables: DataFrame) -> dict[str, int]:
    """Return the maximum of each table's first column (0 if empty), keyed by column name.

    Tables whose first columns have the same name are aggregated together.
    """
    keys = [table.columns[0] for table in tables]
    ids = union_by_name(
        table.select(key) for table, key in zip(tables, keys, strict=True)
    )
    return (
        ids.agg(*named_columns(**{key: f"coalesce(max({key}), 0)" for key in keys}))
        .first()
        .asDict()
    )


def prefilter_by_bitmap(rows: DataFrame, ids_df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose id occurs in `ids_df`, plus some false positives, without shuffling `rows`.

    The ids are hashed into a broadcast bitmap of at most `SIEVE_WORDS` words. The false-positive rate
    grows with the number of ids, so use this only to reduce a large table before an exact join.
    """
    hash_expr = f"xxhash64(BIGINT({column}))"
    word_index = f"pmod(shiftright({hash_expr}, 6), {SIEVE_WORDS})"
    bit_mask = f"shiftleft(1L, INT({hash_expr} & 63))"
    bitmap = ids_df.groupBy(*named_columns(_word=word_index)).agg(
        *named_columns(_bits=f"bit_or({bit_mask})")
    )
    return rows.join(
        broadcast(bitmap),
        expr(f"_word = {word_index} AND (_bits & {bit_mask}) <> 0"),
        "left_semi",
    )


def compute_id_spans(rows: DataFrame, columns: Sequence[str]) -> IdSpans:
    """Compute sorted (min, max) ranges of nearby ids for each column in a single pass."""
    ids = rows.selectExpr(
        f"posexplode(array({', '.join(columns)})) AS (column_no, id)"
    ).filter("id IS NOT NULL")
    # Log-scale bins (1,000 per power of two) bound the rows collected to the driver for any id distribution.
    bin_expr = "signum(id) * floor(1000 * log2(abs(DOUBLE(id)) + 1))"
    bin_bounds = (
        ids.groupBy("column_no", expr(bin_expr)).agg(F.min("id"), F.max("id")).collect()
    )
    return {
        column: sorted(
            (low, high) for column_no, _, low, high in bin_bounds if column_no == index
        )
        for index, column in enumerate(columns)
    }


def build_id_range_predicate(
    rows: DataFrame, column: str, precomputed_spans: IdSpans | None = None
) -> str:
    """Build a SQL predicate that tightly covers all values of an id column with a few ranges.

    Ids increase over time, so a batch's ids are clustered apart from late arrivals and outliers. The
    largest gaps between them are excluded. Applying the predicate to a large table before joining it
    to the batch lets Parquet predicate pushdown skip most of that table. Pass the result of
    `compute_id_spans` as `precomputed_spans` to avoid rescanning `rows`.
    """
    spans = (precomputed_spans or compute_id_spans(rows, [column]))[column]
    if not spans:
        return "FALSE"
    gaps = [
        (prev_span[1], next_span[0])
        for prev_span, next_span in pairwise(spans)
        if next_span[0] - prev_span[1] > 1
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_ID_RANGES - 1]
    bounds = [
        spans[0][0],
        *(bound for gap in sorted(largest_gaps) for bound in gap),
        spans[-1][1],
    ]
    ranges = (
        f"{column} >= {low}L AND {column} <= {high}L"
        for low, high in zip(bounds[::2], bounds[1::2], strict=True)
    )
    return f"({' OR '.join(ranges)})"
