"""Allocation of order-level promotional discounts to categories and order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tallyhouse.analytics import facts
from tallyhouse.functions.columns import named_columns
from tallyhouse.functions.money import amount, to_cents, from_cents
from tallyhouse.operators.groups import Groups
from tallyhouse.sources.shop import Shop, Source, open_shop


def order_category_sales(shop: Shop) -> DataFrame:
    """Return `revenue` and `cost` per live order and existing category, with order-level totals.

    `order_revenue` and `order_discount` are used to compute each category's share of the discount. All
    four amounts are in cents.
    """
    sales = facts.order_sales_by_category(shop).filter("is_category")
    return sales.select(
        "order_id", "category_id", "revenue", "cost", "order_revenue", "order_discount"
    )


def _with_discount(orders: DataFrame, shop: Shop) -> DataFrame:
    discount = named_columns(order_discount=to_cents("total_discount"))
    return facts.with_promotion_use(orders, shop).select(*orders.columns, *discount)


def allocate_discounts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute revenue and cost per order and category, and allocate the order discount pro rata by revenue.

    Allocations are not rounded. They are null when the order has no revenue to allocate by.
    """
    shop = open_shop(spark, source)
    metrics = named_columns(
        cat_revenue=from_cents("revenue"),
        cat_cost=from_cents("cost"),
        # A negative line with no discount yields -0.0; adding 0 normalizes it to 0.0.
        allocated_promo_discount="try_divide(DOUBLE(order_discount) * revenue, 100 * order_revenue) + 0",
    )
    sales = order_category_sales(shop).join(shop["categories"], "category_id")
    return sales.select("order_id", "category_id", "category_name", *metrics)


def line_discount_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each live order's discount across its lines so that the allocations reconcile to the cent.

    Uses the largest remainder method: each line gets its pro rata share by `line_total`, rounded down, and
    leftover cents go to the lines with the largest remainders. Negative amounts are treated as 0.
    """
    shop = open_shop(spark, source)
    lines = shop["order_items"].select("order_item_id", "order_id", "line_total")
    allocated = with_line_discounts(
        lines, facts.live_orders(shop).select("order_id"), shop
    )
    net_total = named_columns(net_line_total=amount("line_total - allocated_discount"))
    return allocated.select(
        "order_item_id", "order_id", "allocated_discount", *net_total
    )


def with_line_discounts(lines: DataFrame, headers: DataFrame, shop: Shop) -> DataFrame:
    """The lines of some orders with the columns of their `headers` and their `allocated_discount`."""
    order_groups = Groups.of(lines, "order_id")
    output_columns = list(dict.fromkeys([*lines.columns, *headers.columns]))
    lines = lines.select(
        "*", *named_columns(weight=f"greatest({facts.LINE_REVENUE}, 0)")
    )
    lines = order_groups.lookup(lines, _with_discount(headers, shop), "order_item_id")

    # Use decimals because the product of two amounts in cents can overflow 64 bits.
    numerator = "CAST(order_discount AS DECIMAL(19)) * CAST(weight AS DECIMAL(18))"
    is_eligible = "order_discount > 0 AND weight > 0"
    shares = order_groups.with_totals(lines, order_weight="sum(weight)").select(
        "*",
        *named_columns(
            share=f"if({is_eligible}, {numerator} DIV order_weight, 0)",
            remainder=f"if({is_eligible}, BIGINT({numerator} % order_weight), 0)",
        ),
    )
    allocated = from_cents(
        "share + if(remainder > 0 AND position <= order_discount - total_share, 1, 0)"
    )
    ranked_shares = order_groups.ranked(
        shares, [desc("remainder"), "order_item_id"], sums=["share"]
    )
    return ranked_shares.select(
        *output_columns, *named_columns(allocated_discount=allocated)
    )
