"""Transform raw checkouts into finalized orders and split them into the four order tables.

Each order remains a single nested row, with its lines and discounts in arrays, until ids are assigned.
Pricing is therefore computed once, regardless of how many tables use it.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyhouse.functions.columns import literal, named_columns
from tallyhouse.functions.money import amount
from tallyhouse.functions.rules import CURRENCY, ORDER_TOTAL, amount_due
from tallyhouse.operators.ranking import ranked, with_running_counts
from tallyhouse.operators.rows import cast_to_schema, get_max_ids
from tallyhouse.orders.offers import with_discounts, with_first_offers
from tallyhouse.orders.pricing import distinct_checkouts, with_charges
from tallyhouse.schema import ORDER_ITEMS, ORDER_PROMOTIONS, PAYMENTS, STORE_ORDERS
from tallyhouse.sources.shop import Shop, Source, open_shop

ORDER_TABLES = (STORE_ORDERS, ORDER_ITEMS, PAYMENTS, ORDER_PROMOTIONS)
ARRIVAL_ORDER = ("received_at", "checkout_id")
BOOKABLE = "rejection IS NULL"
# Maps each order table's primary key to (column holding an order's max id, expression for the number of ids it uses).
ID_COLUMNS = {
    "order_id": ("order_id", "1"),
    "order_item_id": ("last_item_id", "line_count"),
    "payment_id": ("payment_id", "1"),
    "order_promo_id": ("last_promo_id", "promos_applied"),
}


def with_payment(orders: DataFrame) -> DataFrame:
    """Add `order_total` and the order's single payment, marked as failed if a cancellation voided it."""
    status_expr = "if(order_status = 'cancelled' AND voided, 'failed', gateway_status)"
    return orders.select(
        "*", *named_columns(order_total=ORDER_TOTAL, payment_status=status_expr)
    ).select(
        "*",
        *named_columns(
            payment_datetime="timestampadd(MINUTE, payment_delay_minutes, order_datetime)",
            amount_paid=amount(amount_due("payment_status = 'failed'")),
            currency=literal(CURRENCY),
        ),
    )


def quote_checkouts(checkouts: DataFrame, shop: Shop) -> DataFrame:
    """Add prices, promotions and payment to deduplicated checkouts, returning one nested row per checkout.

    Rows that are not `BOOKABLE` are retained with their `rejection`, but their amounts are not valid.
    The raw `basket` is kept only for those rows; the priced `lines` replace it in all others.
    """
    priced_df = with_charges(checkouts, shop["products"]).withColumn(
        "basket", expr(f"if({BOOKABLE}, NULL, basket)")
    )
    return with_payment(
        with_discounts(
            with_first_offers(priced_df, shop["promotions"], shop["checkouts"])
        )
    )


def number_orders(
    quotes: DataFrame, arrival_partition_id: Column, last_ids: Mapping[str, int]
) -> tuple[DataFrame, dict[str, int]]:
    """Assign consecutive ids after `last_ids` in arrival order, and return the quotes and the updated last ids.

    A single pass covers all four tables, because an order's last line id is a running sum of line counts,
    and likewise for its promotions. Rejected quotes are retained but consume no ids. The result is a scratch table.
    """
    quotes_with_sizes = quotes.select(
        "*", *named_columns(line_count="size(lines)", promos_applied="size(discounts)")
    )
    count_exprs = {
        column: f"if({BOOKABLE}, {id_count}, 0)"
        for column, id_count in ID_COLUMNS.values()
    }
    counted_df, totals = with_running_counts(
        quotes_with_sizes, ARRIVAL_ORDER, arrival_partition_id, count_exprs
    )
    ids = {
        column: col(column) + last_ids[key] for key, (column, _) in ID_COLUMNS.items()
    }
    return counted_df.withColumns(ids), {
        key: last_ids[key] + totals[column] for key, (column, _) in ID_COLUMNS.items()
    }


def split_orders(orders: DataFrame) -> dict[str, DataFrame]:
    """Split nested orders with assigned ids into one DataFrame per table in `ORDER_TABLES`, keyed by table name."""
    lines = orders.selectExpr(
        "order_id", "last_item_id - line_count AS items_before", "inline(lines)"
    )
    discounts = orders.selectExpr(
        "*",
        "last_promo_id - promos_applied AS promos_before",
        "posexplode(discounts) AS (slot, applied)",
    )
    table_dfs = {
        STORE_ORDERS: orders,
        ORDER_ITEMS: lines.selectExpr("*", "items_before + line_no AS order_item_id"),
        PAYMENTS: orders,
        ORDER_PROMOTIONS: discounts.selectExpr(
            "promos_before + slot + 1 AS order_promo_id",
            "order_id",
            "applied.*",
            "order_datetime AS applied_datetime",
        ),
    }
    return {
        table.name: cast_to_schema(table_dfs[table], table.booked_schema)
        for table in ORDER_TABLES
    }


def capped_promo_discounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the discount per bookable checkout and promotion, before and after the discount cap."""
    shop = open_shop(spark, source)
    orders = quote_checkouts(distinct_checkouts(shop), shop).filter(BOOKABLE)
    return orders.selectExpr(
        "checkout_id", "inline(discounts)", "order_datetime AS applied_datetime"
    )


def settle_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return one payment per bookable checkout, for the full order total or 0 if the payment failed."""
    shop = open_shop(spark, source)
    orders = quote_checkouts(distinct_checkouts(shop), shop).filter(BOOKABLE)
    return orders.select(
        "checkout_id",
        "payment_datetime",
        "payment_method",
        "payment_status",
        "amount_paid",
        "currency",
    )


def assign_order_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Reserve an order id and a range of line ids for every checkout, valid or not, in arrival order.

    Ids are consecutive and start after the highest booked ids.
    """
    shop = open_shop(spark, source)
    max_ids = get_max_ids(
        shop["store_orders"].select("order_id"),
        shop["order_items"].select("order_item_id"),
    )
    checkouts = (
        shop["checkouts"]
        .select(*ARRIVAL_ORDER, *named_columns(items="greatest(size(basket), 0)"))
        .distinct()
    )
    last_item_id_expr = (
        f"if(items > 0, {max_ids['order_item_id']} + running_items, NULL)"
    )
    return ranked(checkouts, ARRIVAL_ORDER, sums=["items"]).select(
        "checkout_id",
        *named_columns(
            order_id=f"{max_ids['order_id']} + position",
            first_item_id=f"{last_item_id_expr} - items + 1",
            last_item_id=last_item_id_expr,
        ),
    )
