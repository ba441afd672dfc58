"""Incrementally append deliveries (batches of raw rows) to a loaded database without a full reload."""

import logging
import os
from collections.abc import Sequence
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import literal, named_columns
from tallyhouse.functions.text import strict_date
from tallyhouse.functions.times import day_of
from tallyhouse.operators.parallel import map_in_parallel
from tallyhouse.operators.rows import union_by_name
from tallyhouse.plans.load import LOAD_REPORT, load_tables
from tallyhouse.schema import DATABASE, TABLES, TEXT_DATE, Table
from tallyhouse.sources.outputs import Location, OutputFolder
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.shop import (
    DELIVERY_LABEL,
    Shop,
    Source,
    loaded_versions,
    open_shop,
    with_declared_columns,
)

# Each table's creation date column. Order items and return items inherit their parent's date via the foreign key.
DATE_COLUMNS = {
    "stores": "signup_date",
    "customers": "signup_date",
    "products": "created_date",
    "promotions": "start_date",
    "store_orders": "order_datetime",
    "order_items": "order_id",
    "payments": "payment_datetime",
    "order_promotions": "applied_datetime",
    "order_returns": "return_request_date",
    "return_items": "return_id",
}

log = logging.getLogger(__name__)


def append_delivery(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    delivery: str | None = None,
) -> DataFrame:
    """Append one delivery of raw rows, which may omit tables, to the loaded database in `output`.

    Applies the validation rules of `database_load`. A foreign key may also match a stored parent, and a row
    that duplicates a stored key is rejected. Stored rows never change, and rejections are final. Accepted
    rows are published atomically across all tables, so an interrupted run publishes nothing.

    `delivery` defaults to the source folder name. A delivery whose name is already in the database is
    skipped. Returns the delivery's load report, including each table's row count after the append.
    """
    if delivery is None and not isinstance(source, Location):
        raise ValueError("a delivery that is not a folder needs a name")
    name = delivery or os.path.basename(os.fspath(source).rstrip("/"))
    folder = OutputFolder.at(spark, output, "database")
    label = DELIVERY_LABEL + quote(name, safe="").replace("%", "+")
    if applied_versions := [
        version for version in loaded_versions(folder) if version.label == label
    ]:
        log.warning("delivery '%s' is already in %s", name, folder.path)
        report = folder.read_versions(LOAD_REPORT, applied_versions)
    else:
        shop = open_shop(spark, source)
        if not any(table.name in shop for table in DATABASE):
            raise FileNotFoundError(f"delivery '{name}' holds no table")
        raw_tables = {
            table.name: (
                shop[table.name]
                if table.name in shop
                else folder.read_versions("", [], table.landed_schema)
            )
            for table in DATABASE
        }
        stored_tables = open_shop(spark, folder.path) if folder.versions() else None
        with scratch_scope(), folder.publish(label) as version:
            if stored_tables and not isinstance(source, Location):
                raw_tables |= _materialize_delivery(spark, shop)
            report = load_tables(version, raw_tables, stored_tables, delivery=name)
    return report.withColumnsRenamed(
        {"loaded_rows": "appended_rows", "loaded_id_sum": "appended_id_sum"}
    )


def incremental_load(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    cut_at: Sequence[date] = (date(2025, 11, 1), date(2025, 12, 1)),
) -> DataFrame:
    """Backfill a database from raw historical data, appending each period as a separate delivery.

    A new delivery starts on each date in `cut_at`; rows without a parseable date go into the first. A row
    whose parent only arrives in a later period is therefore rejected. An interrupted run resumes from the
    first missing delivery. Returns the `append_delivery` report for each numbered delivery.
    """
    shop = open_shop(spark, source)
    database_path = OutputFolder.at(spark, output, "database").path
    reports = []
    with scratch_scope():
        numbered_dfs = map_in_parallel(
            spark, lambda table: _with_delivery_number(shop, table, cut_at), DATABASE
        )
        for number in range(1, len(cut_at) + 2):
            batch = {
                table.name: df.filter(f"delivery = {number}").drop("delivery")
                for table, df in numbered_dfs.items()
            }
            report = append_delivery(spark, batch, database_path, delivery=str(number))
            reports.append(report.select(*named_columns(delivery=str(number)), "*"))
    return union_by_name(reports)


def _materialize_delivery(spark: SparkSession, delivery: Shop) -> dict[str, DataFrame]:
    """Materialize the delivery as scratch tables to avoid recomputing it on each pass of the load.

    A delivery passed as DataFrames may be a small result of an expensive plan, such as a filter over all history.
    """
    tables = {table.name: table for table in DATABASE if table.name in delivery}
    return map_in_parallel(
        spark,
        lambda name: materialize(with_declared_columns(delivery[name], tables[name])),
        tables,
    )


def _with_delivery_number(
    shop: Shop, table: Table, cutoff_dates: Sequence[date]
) -> DataFrame:
    df = shop[table.name]
    if table.name not in DATE_COLUMNS:
        return df.select("*", *named_columns(delivery="1"))
    field = table.field(DATE_COLUMNS[table.name])
    if field.parent:
        later_parents = _with_delivery_number(
            shop, TABLES[field.parent], cutoff_dates
        ).filter("delivery > 1")
        parent_deliveries = materialize(
            later_parents.groupBy(field.name).agg(
                *named_columns(delivery="min(delivery)")
            )
        )
        return materialize(
            df.join(parent_deliveries, field.name, "left").fillna({"delivery": 1})
        )
    date_expr = (
        strict_date(field.name) if field.kind == TEXT_DATE else day_of(field.name)
    )
    cutoff_indicators = (
        f"if({date_expr} >= {literal(cutoff)}, 1, 0)" for cutoff in cutoff_dates
    )
    return df.select(
        "*", *named_columns(delivery=" + ".join(["1", *cutoff_indicators]))
    )
