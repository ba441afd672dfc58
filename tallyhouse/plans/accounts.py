"""Deduplicate customer accounts by email address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from tallyhouse.functions.columns import named_columns
from tallyhouse.functions.text import match_key
from tallyhouse.operators.groups import Groups
from tallyhouse.operators.rows import union_by_name
from tallyhouse.sources.outputs import Location, OutputFolder
from tallyhouse.sources.shop import Source, open_shop

MERGED_ACCOUNTS = "merged_accounts"
TRANSACTION_TABLES = {"orders": "store_orders", "returns": "order_returns"}


def customer_merge(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Merge accounts that share an email into the oldest one, and reassign their orders and returns to it.

    Emails are compared after trimming spaces and lowercasing A to Z; missing emails never match.
    The surviving `customers`, the updated `store_orders` and `order_returns`, and `merged_accounts` (the
    mapping from removed to surviving ids) are published together. All other values are unchanged.

    Returns every account with its `surviving_id` and its order and return counts before and after the merge.
    """
    shop = open_shop(spark, source)
    emails = (
        shop["customers"]
        .select("customer_id", *named_columns(email_key=match_key("email")))
        .filter("email_key <> ''")
    )
    surviving_ids = Groups.of(emails, "email_key").with_totals(
        emails, surviving_id="min(customer_id)"
    )

    with OutputFolder.at(spark, output, "customer-merge").publish("merge") as version:
        id_mapping = version.write(
            MERGED_ACCOUNTS,
            surviving_ids.filter("customer_id <> surviving_id").drop("email_key"),
        )

        def remap_customer_ids(df: DataFrame) -> DataFrame:
            resolved_id = coalesce("surviving_id", "customer_id")
            return (
                df.join(id_mapping, "customer_id", "left")
                .withColumn("customer_id", resolved_id)
                .select(df.columns)
            )

        surviving_customers = shop["customers"].join(
            id_mapping, "customer_id", "left_anti"
        )
        remapped_tables = {
            name: remap_customer_ids(shop[name]) for name in TRANSACTION_TABLES.values()
        }
        written_tables = version.write_all(
            {"customers": surviving_customers, **remapped_tables}
        )

    metric_dfs = {
        f"{transaction_type}_{stage}": tables[name]
        for stage, tables in (("before", shop), ("after", written_tables))
        for transaction_type, name in TRANSACTION_TABLES.items()
    }
    counts = (
        union_by_name(
            df.select("customer_id", *named_columns(**{metric: "TRUE"}))
            for metric, df in metric_dfs.items()
        )
        .groupBy("customer_id")
        .agg(*named_columns(**{metric: f"count({metric})" for metric in metric_dfs}))
    )
    accounts = (
        shop["customers"].select("customer_id").join(id_mapping, "customer_id", "left")
    )
    accounts = accounts.withColumn(
        "surviving_id", coalesce("surviving_id", "customer_id")
    )
    return accounts.join(counts, "customer_id", "left").fillna(0, list(metric_dfs))
