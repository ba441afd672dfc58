"""Load raw tables into a database, enforcing all declared constraints."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import struct

from tallyhouse.functions.columns import literal, named_columns
from tallyhouse.operators.parallel import map_in_parallel, run_in_parallel
from tallyhouse.operators.rows import build_id_range_predicate, compute_id_spans
from tallyhouse.quality.screening import VALID, TableValidator
from tallyhouse.schema import DATABASE, ID, ORDER_ITEMS, Table
from tallyhouse.sources import files
from tallyhouse.sources.outputs import Location, OutputFolder, Version
from tallyhouse.sources.shop import DATABASE_LABEL, Shop, Source, open_shop

LOAD_REPORT = "load_report"

_COUNTS = {
    "rows_read": "coalesce(sum(copies), 0)",
    "repeated_rows": "coalesce(sum(copies - 1), 0)",
    "rejected_rows": "count_if(rejection IS NOT NULL)",
    "loaded_rows": "count_if(rejection IS NULL)",
}


def database_load(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Rebuild the eleven tables with their declared types, parents first, and quarantine invalid rows.

    Identical rows are deduplicated. A row is rejected for a missing required value, an out-of-range value,
    or a foreign key without a *loaded* parent, so rejections cascade. Of the remaining rows that
    share a unique key, the one with the lowest primary key is loaded.

    The tables, `quarantine/<table>` with the rejected rows in raw form, and `load_report` are
    published together and replace the previous load; `output` can then be the source of any other job.
    Returns the load report with the read, duplicate, rejected and loaded row counts per table.
    """
    shop = open_shop(spark, source)
    raw_tables = {table.name: shop[table.name] for table in DATABASE}
    with OutputFolder.at(spark, output, "database").publish(DATABASE_LABEL) as version:
        return load_tables(version, raw_tables).select("table_name", *_COUNTS)


def quarantine_order_items(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Split the order lines into `order_items` and `quarantine/order_items`, against their stored parents.

    Every line lands unchanged in exactly one of the two. Returns each rejected line with all its reasons.
    """
    shop = open_shop(spark, source)
    validator = TableValidator(shop["order_items"], ORDER_ITEMS)
    row_struct = struct(*ORDER_ITEMS.columns).alias("line")
    with OutputFolder.at(spark, output, "order-items").publish("screening") as version:
        rejected_df = version.write(
            "quarantine/order_items", validator.as_stored(shop).filter(f"NOT {VALID}")
        )
        valid_df = validator.landed.select(row_struct).join(
            rejected_df.select(row_struct), "line", "left_anti"
        )
        version.write("order_items", valid_df.select("line.*"))
    return rejected_df.select("order_item_id", "order_id", "reasons")


def load_tables(
    version: Version, raw_tables: Shop, stored_tables: Shop | None = None, **tags: str
) -> DataFrame:
    """Write the eleven raw tables to a version, as a full load or as an append to `stored_tables`.

    Each table is validated, counted and written in one pass. Only key columns are read from the stored tables,
    with ids filtered to the incoming id ranges. `tags` are added to the quarantine tables as string
    columns. Returns the written report, which also includes each table's `loaded_id_sum` and `stored_rows`.
    """
    spark = version.folder.spark
    validators, previous_row_counts = run_in_parallel(
        spark,
        lambda: map_in_parallel(
            spark,
            lambda table: TableValidator(raw_tables[table.name], table, count_ids=True),
            DATABASE,
        ),
        lambda: (
            dict(
                version.folder.read(LOAD_REPORT)
                .select("table_name", "stored_rows")
                .collect()
            )
            if stored_tables
            else {}
        ),
    )
    tables_with_duplicates = _tables_with_duplicate_ids(validators)
    loaded_tables = {}
    quarantine_tables = {}
    metrics = {}

    def load_table(table: Table) -> None:
        raw_df = validators[table].landed
        id_cols = [field.name for field in table.fields if field.kind == ID]
        id_ranges = compute_id_spans(raw_df, id_cols) if stored_tables else {}

        def read_stored_keys(name: str, key: tuple[str, ...]) -> DataFrame:
            range_predicate = (
                build_id_range_predicate(raw_df, key[0], id_ranges)
                if key[0] in id_cols
                else "TRUE"
            )
            return stored_tables[name].select(*key).filter(range_predicate)

        parents, stored_keys = loaded_tables, []
        if stored_tables:
            stored_keys = [read_stored_keys(table.name, key) for key in table.keys]
            parents = {
                field.parent: loaded_tables[field.parent]
                .select(field.name)
                .union(read_stored_keys(field.parent, (field.name,)))
                for field in table.foreign_keys
            }
        validated_df = validators[table].for_loading(
            parents, table.name in tables_with_duplicates, stored_keys
        )
        observed_df = validated_df.observe(
            observation := Observation(), *_load_metrics(table)
        ).drop("copies")
        loaded_tables[table.name], rejected_df = _write_by_validity(
            version, table, observed_df
        )
        tag_cols = named_columns(
            **{name: literal(value) for name, value in tags.items()}
        )
        quarantine_tables[f"quarantine/{table.name}"] = rejected_df.select(
            "rejection.*", *tag_cols
        )
        metrics[table.name] = observation.get

    map_in_parallel(spark, load_table, DATABASE, after=lambda table: table.parents)
    return version.write_all(
        {
            **quarantine_tables,
            LOAD_REPORT: _build_load_report(spark, metrics, previous_row_counts),
        }
    )[LOAD_REPORT]


def _load_metrics(table: Table) -> list[Column]:
    id_sum = f"coalesce(sum(if(rejection IS NULL, CAST({table.primary_key} AS DECIMAL(20)), NULL)), 0)"
    return named_columns(**_COUNTS, loaded_id_sum=id_sum)


def _tables_with_duplicate_ids(validators: Mapping[Table, TableValidator]) -> set[str]:
    """Return the names of tables with duplicate ids. Only these need their full rows shuffled by primary key."""
    return {
        table.name for table, validator in validators.items() if validator.ids_repeat
    }


def _write_by_validity(
    version: Version, table: Table, validated_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write once, partitioned by validity, and move the valid partition to the table path. Returns (valid, rejected).

    The partitions share a schema, so the table's files have an all-null `rejection` column, which `open_shop` drops.
    """
    spark = version.folder.spark
    staging_path = f"{version.path}/_screened/{table.name}"
    validated_df.selectExpr("*", "rejection IS NULL AS valid").write.partitionBy(
        "valid"
    ).parquet(staging_path)
    reader = spark.read.schema(validated_df.schema)
    empty_df = version.folder.read_versions(table.name, [], validated_df.schema)
    if files.exists(spark, f"{staging_path}/valid=true"):
        files.move(spark, f"{staging_path}/valid=true", version.table_path(table.name))
    else:
        version.write(table.name, empty_df)
    rejected_df = (
        reader.parquet(f"{staging_path}/valid=false")
        if files.exists(spark, f"{staging_path}/valid=false")
        else empty_df
    )
    return reader.parquet(version.table_path(table.name)), rejected_df


def _build_load_report(
    spark: SparkSession,
    metrics: Mapping[str, Mapping],
    previous_row_counts: Mapping[str, int],
) -> DataFrame:
    def format_row(name: str) -> str:
        table_metrics = metrics[name]
        totals = (
            f"CAST('{table_metrics['loaded_id_sum']}' AS DECIMAL(38))",
            f"{previous_row_counts.get(name, 0) + table_metrics['loaded_rows']}L",
        )
        return f"({', '.join([literal(name), *(f'{table_metrics[metric]}L' for metric in _COUNTS), *totals])})"

    report = spark.sql(
        f"VALUES {', '.join(format_row(table.name) for table in DATABASE)}"
    )
    return report.toDF("table_name", *_COUNTS, "loaded_id_sum", "stored_rows").coalesce(
        1
    )
