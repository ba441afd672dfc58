"""Data quality checks for the shop's tables, and queries that list the failing rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.functions.columns import (
    array_literal,
    first_label,
    literal,
    named_columns,
    is_in,
    sum_columns,
)
from tallyhouse.functions.money import ONE_CENT
from tallyhouse.functions.text import match_key
from tallyhouse.operators.groups import Groups
from tallyhouse.operators.rows import union_by_name
from tallyhouse.quality.constraints import count_unmatched_keys
from tallyhouse.schema import DATABASE, ORDER_ITEMS, PRODUCTS, STORE_ORDERS, Table
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.shop import Shop, Source, open_shop

# Foreign keys that the sales reports depend on, keyed by check name.
ORPHAN_CHECKS = {
    "orphan_products_stores": (PRODUCTS, "store_id"),
    "orphan_orders_customers": (STORE_ORDERS, "customer_id"),
    "orphan_orders_stores": (STORE_ORDERS, "store_id"),
    "orphan_orderitems_orders": (ORDER_ITEMS, "order_id"),
    "orphan_orderitems_products": (ORDER_ITEMS, "product_id"),
}
CHECK_ORDER = (
    *(f"rows_{table.name}" for table in DATABASE),
    *ORPHAN_CHECKS,
    "orders_without_payment",
    "duplicate_payment_order_ids",
    "refund_total_mismatches",
    "refunds_exceeding_amount_paid",
    "duplicate_customer_emails",
)
# Tables whose row count comes from a check that already scans the full table.
TABLES_COUNTED_BY_CHECKS = (
    "customers",
    "store_orders",
    "order_items",
    "payments",
    "order_returns",
)


def _run_check(
    name: str, df: DataFrame, count_expr: str, **extra_checks: str
) -> DataFrame:
    """Return one report row for the check and one for each of `extra_checks`, aggregated in a single pass."""
    totals = df.agg(
        *named_columns(
            totals=f"array({', '.join([count_expr, *extra_checks.values()])})"
        )
    )
    check_name = first_label(
        {check: f"place = {index}" for index, check in enumerate([name, *extra_checks])}
    )
    return totals.selectExpr("posexplode(totals) AS (place, total)").select(
        *named_columns(check_name=check_name, result="coalesce(total, 0)")
    )


def table_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stored row count of each database table."""
    shop = open_shop(spark, source)
    return union_by_name(
        shop[table.name].selectExpr(
            f"{literal(table.name)} AS table_name", "count(*) AS row_count"
        )
        for table in DATABASE
    )


def validation_report(spark: SparkSession, source: Source) -> DataFrame:
    """Run every validation check: row counts, orphans, one payment per order, refunds and emails.

    Returns one count per check, over the rows as stored. Violations never fail the job. A null
    foreign key counts as an orphan, and a null email as a duplicate. To run a subset of the checks,
    filter the result by `check_name` with = or LIKE; Spark then prunes the scans that are not needed.
    """
    shop = open_shop(spark, source)
    other_row_counts = table_row_counts(spark, shop).filter(
        f"NOT {is_in('table_name', TABLES_COUNTED_BY_CHECKS)}"
    )
    item_refunds = (
        shop["return_items"]
        .groupBy("return_id")
        .agg(*named_columns(items_total="sum(refund_amount)"))
    )
    returns = shop["order_returns"].join(item_refunds, "return_id", "left")
    mismatch_count = (
        f"count_if(abs(refund_total - coalesce(items_total, 0)) > {ONE_CENT})"
    )
    over_refund_count = "sum(refunds * (running_payments - payments))"
    duplicate_email_count = "count(*) - count(DISTINCT email)"
    results = union_by_name(
        [
            other_row_counts.selectExpr(
                "'rows_' || table_name AS check_name", "row_count AS result"
            ),
            *(
                _check_orphans(shop, name, table, column)
                for name, (table, column) in ORPHAN_CHECKS.items()
            ),
            _run_check(
                "orders_without_payment",
                _count_orders_and_payments(shop),
                "sum(if(order_id IS NULL OR payments = 0, orders, 0))",
                duplicate_payment_order_ids="sum(payments) - count_if(order_id IS NOT NULL AND payments > 0)",
                rows_store_orders="sum(orders)",
                rows_payments="sum(payments)",
            ),
            _run_check(
                "refund_total_mismatches",
                returns,
                mismatch_count,
                rows_order_returns="count(*)",
            ),
            _run_check(
                "refunds_exceeding_amount_paid",
                _cumulative_counts_by_amount(shop),
                over_refund_count,
            ),
            _run_check(
                "duplicate_customer_emails",
                shop["customers"],
                duplicate_email_count,
                rows_customers="count(*)",
            ),
        ]
    )
    return results.coalesce(1).sortWithinPartitions(
        expr(f"array_position({array_literal(CHECK_ORDER)}, check_name)")
    )


def _check_orphans(shop: Shop, name: str, table: Table, column: str) -> DataFrame:
    """Count the orphan rows of a foreign key. The `order_items.order_id` check also reports the table's row count.

    The other checks do not, because with a small parent table Spark can drop matched rows before aggregating.
    """
    if (table, column) != (ORDER_ITEMS, "order_id"):
        return _run_check(
            name, count_unmatched_keys(shop, table, table.field(column)), "sum(count)"
        )
    key_counts = count_unmatched_keys(
        shop, table, table.field(column), keep_matched=True
    )
    return _run_check(
        name, key_counts, "sum(if(matched, 0, count))", rows_order_items="sum(count)"
    )


def _count_orders_and_payments(shop: Shop) -> DataFrame:
    """Count `orders` and `payments` per order id, including the null id."""
    orders = shop["store_orders"].selectExpr("order_id", "TRUE AS is_order")
    payments = shop["payments"].selectExpr("order_id", "FALSE AS is_order")
    counts = named_columns(
        orders="count_if(is_order)", payments="count_if(NOT is_order)"
    )
    return orders.unionByName(payments).groupBy("order_id").agg(*counts)


def _cumulative_counts_by_amount(shop: Shop) -> DataFrame:
    """Count `refunds` and `payments` per order and amount, with the cumulative count in `running_payments`.

    This allows counting the pairs in which a refund exceeds a payment without a many-to-many join.
    """
    refunds = shop["order_returns"].selectExpr(
        "order_id", "refund_total AS value", "1 AS refunds", "0 AS payments"
    )
    payments = shop["payments"].selectExpr(
        "order_id", "amount_paid AS value", "0 AS refunds", "1 AS payments"
    )
    payments = payments.join(refunds.select("order_id"), "order_id", "left_semi")
    amounts = materialize(
        refunds.unionByName(payments).filter(
            "order_id IS NOT NULL AND value IS NOT NULL"
        )
    )
    order_groups = Groups.of(amounts, "order_id")
    counts = (
        order_groups.gather(amounts)
        .groupBy("order_id", "value")
        .agg(*sum_columns("refunds", "payments"))
    )
    return order_groups.ranked(counts, ["value"], sums=["payments"])


def orphan_rows(spark: SparkSession, source: Source) -> DataFrame:
    """List the rows that fail the orphan checks, once per null or unmatched foreign key, for repair."""
    shop = open_shop(spark, source)

    def find_orphans(table: Table, column: str) -> DataFrame:
        orphans = shop[table.name].join(
            shop[table.field(column).parent].select(column), column, "left_anti"
        )
        label_columns = named_columns(
            table_name=literal(table.name), column_name=literal(column)
        )
        return orphans.select(
            *label_columns, *named_columns(row_id=table.primary_key, missing_id=column)
        )

    return union_by_name(
        find_orphans(table, column) for table, column in ORPHAN_CHECKS.values()
    )


def duplicate_email_groups(spark: SparkSession, source: Source) -> DataFrame:
    """List the email addresses shared by multiple accounts, ignoring case and surrounding spaces."""
    return (
        open_shop(spark, source)["customers"]
        .filter("trim(email) <> ''")
        .groupBy(*named_columns(email_key=match_key("email")))
        .agg(
            *named_columns(
                accounts="count(*)",
                spellings="count(DISTINCT email)",
                first_customer_id="min(customer_id)",
            )
        )
        .filter("accounts > 1")
    )
