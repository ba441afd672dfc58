"""Split the database into an archive of closed stores and a working database."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import first_label, literal, named_columns
from tallyhouse.operators.parallel import map_in_parallel
from tallyhouse.operators.rows import union_by_name
from tallyhouse.schema import DATABASE, TABLES, Table
from tallyhouse.sources.outputs import Location, OutputFolder
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.shop import TABLES_LABEL, Shop, Source, open_shop

MANIFEST = "manifest"

# The foreign key that links each table to its store, directly or indirectly. Rows are retired with their store.
OWNER_KEYS = {
    "products": "store_id",
    "promotions": "store_id",
    "store_orders": "store_id",
    "order_items": "order_id",
    "payments": "order_id",
    "order_promotions": "order_id",
    "order_returns": "order_id",
    "return_items": "return_id",
}


def closed_store_archive(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Move closed stores and their dependent rows to the `archive` database, and all other rows to `working`.

    Both are written under `output` and can be the source of any job. To preserve referential integrity, each
    also includes every row it references, directly or transitively. Duplicates are dropped; values are unchanged.
    The archive is published first. It replaces any earlier archive, so use a separate folder for each year.

    Returns each archived row's `disposition`: 'moved', 'pinned' if it is retired but still referenced by
    working rows, or 'copied' if it is a working row referenced by archived rows.
    """
    output_path = OutputFolder.at(spark, output, "store-archive").path
    disposition = first_label({"moved": "NOT working", "pinned": "retired"}, "copied")
    with scratch_scope():
        classified_dfs = _classify_rows(spark, open_shop(spark, source))

        def filter_tables(flag_col: str) -> dict[str, DataFrame]:
            return {
                table.name: df.filter(flag_col).select(table.columns)
                for table, df in classified_dfs.items()
            }

        manifest = union_by_name(
            df.filter("archived").select(
                *named_columns(
                    table_name=literal(table.name),
                    row_id=table.primary_key,
                    disposition=disposition,
                )
            )
            for table, df in classified_dfs.items()
        )
        with OutputFolder(spark, f"{output_path}/archive").publish(
            TABLES_LABEL
        ) as version:
            written_tables = version.write_all(
                {**filter_tables("archived"), MANIFEST: manifest}
            )
        with OutputFolder(spark, f"{output_path}/working").publish(
            TABLES_LABEL
        ) as version:
            version.write_all(filter_tables("working"))
    return written_tables[MANIFEST]


def _classify_rows(spark: SparkSession, shop: Shop) -> dict[Table, DataFrame]:
    """Deduplicate each table and add `retired`, `archived` and `working` flags. The last two propagate to parents."""
    classified_dfs: dict[Table, DataFrame] = {}

    def classify_table(table: Table) -> None:
        key = table.primary_key
        df = _with_retired_flag(shop, table)
        flag_exprs = {"archived": "retired", "working": "NOT retired"}
        if table.children:
            child_refs = union_by_name(
                classified_dfs[child].select(key, *flag_exprs)
                for child in table.children
            )
            flag_aggs = named_columns(
                **{f"needed_{name}": f"bool_or({name})" for name in flag_exprs}
            )
            df = df.join(child_refs.groupBy(key).agg(*flag_aggs), key, "left")
            flag_exprs = {
                name: f"{expr} OR needed_{name} IS TRUE"
                for name, expr in flag_exprs.items()
            }
        classified_dfs[table] = materialize(
            df.select(
                *table.columns, "retired", *named_columns(**flag_exprs)
            ).distinct()
        )

    map_in_parallel(
        spark, classify_table, DATABASE[::-1], after=lambda table: table.children
    )
    return classified_dfs


def _with_retired_flag(shop: Shop, table: Table) -> DataFrame:
    df = shop[table.name]
    if table.name not in OWNER_KEYS:
        return df.select(
            "*",
            *named_columns(
                retired=(
                    "store_status <=> 'closed'" if table.name == "stores" else "FALSE"
                )
            ),
        )
    foreign_key = table.field(OWNER_KEYS[table.name])
    retired_parents = (
        _with_retired_flag(shop, TABLES[foreign_key.parent])
        .filter("retired")
        .select(foreign_key.name, "retired")
    )
    return df.join(retired_parents, foreign_key.name, "left").fillna({"retired": False})
