"""Bucketed storage for the order tables, for workloads where reports run far more often than loads."""

from collections import ChainMap

from pyspark.sql import SparkSession

from tallyhouse.operators.parallel import map_in_parallel
from tallyhouse.schema import DATABASE
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.shop import Shop, Source, open_shop

ORDER_KEYED_TABLES = tuple(
    table.name for table in DATABASE if "order_id" in table.columns
)


def bucket_by_order(
    spark: SparkSession, source: Source, schema: str, buckets: int | None = None
) -> Shop:
    """Save the orders and their child tables in a catalog schema, all bucketed and sorted by `order_id`.

    On the returned shop, joins and aggregations by order need no shuffle. The tables must not exist yet.
    All rows of an order go to one bucket, so this is unsuitable for data heavily skewed on `order_id`.
    """
    shop = open_shop(spark, source)
    buckets = buckets or get_shuffle_partitions(spark)

    def write_bucketed_table(name: str) -> None:
        writer = shop[name].repartition(buckets, "order_id").write.format("parquet")
        writer.bucketBy(buckets, "order_id").sortBy("order_id").saveAsTable(
            f"{schema}.{name}"
        )

    map_in_parallel(spark, write_bucketed_table, ORDER_KEYED_TABLES)
    return open_bucketed(spark, shop, schema)


def open_bucketed(spark: SparkSession, source: Source, schema: str) -> Shop:
    """Return the shop with its order tables read from a catalog schema populated by `bucket_by_order`."""
    return ChainMap(
        {name: spark.table(f"{schema}.{name}") for name in ORDER_KEYED_TABLES},
        open_shop(spark, source),
    )
