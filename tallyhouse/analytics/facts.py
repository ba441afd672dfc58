"""The relations that most reports start from.

Lines, promotions and refunds are always summed separately before they meet: joining the raw child
tables of an order to each other would multiply their amounts.
"""

from collections import ChainMap
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import named_columns, sum_columns
from tallyhouse.functions.money import amount_or_zero, to_cents, total
from tallyhouse.functions.rules import ACCEPTED_RETURN, LIVE_ORDER
from tallyhouse.operators.groups import Groups
from tallyhouse.operators.parallel import map_in_parallel
from tallyhouse.operators.rows import prefilter_by_bitmap, union_by_name
from tallyhouse.orders.refunds import distinct_return_items
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.shop import Shop

# What an order line earns and what it costs at the product's current cost, in cents. A cost can exceed 64 bits.
LINE_REVENUE = to_cents("line_total")
LINE_COST = f"quantity * CAST({to_cents('unit_cost')} AS DECIMAL(18))"
LINE_MARGIN = f"{LINE_REVENUE} - {LINE_COST}"
LINE_SUMS = {
    "revenue": f"sum({LINE_REVENUE})",
    "cost": f"sum({LINE_COST})",
    "margin": f"sum({LINE_MARGIN})",
}

CONTRIBUTION_PARTS = ("revenue", "cost", "discounts", "refunds")

Relation = Callable[[Shop], DataFrame]


def with_shared_relations(
    spark: SparkSession, shop: Shop, *relations: Relation
) -> Shop:
    """The shop with some `shareable` relations worked out once, for all the reports that are then run on it."""
    computed = map_in_parallel(
        spark, lambda relation: materialize(relation(shop)), relations
    )
    return ChainMap(
        {relation.__name__: rows for relation, rows in computed.items()}, shop
    )


def shareable(relation: Relation) -> Relation:
    """Take a relation from the shop where `sharing` has put it there."""

    @wraps(relation)
    def shared_or_new(shop: Shop) -> DataFrame:
        return shop[relation.__name__] if relation.__name__ in shop else relation(shop)

    return shared_or_new


def live_orders(shop: Shop) -> DataFrame:
    """The orders that count as trade."""
    return shop["store_orders"].filter(LIVE_ORDER)


def customer_orders(shop: Shop) -> DataFrame:
    """The live orders that were not placed by guests."""
    return live_orders(shop).filter("customer_id IS NOT NULL")


def live_lines(shop: Shop) -> DataFrame:
    """The lines of live orders, each with its order's store, customer and time."""
    orders = live_orders(shop).select(
        "order_id", "store_id", "customer_id", "order_datetime"
    )
    return shop["order_items"].join(orders, "order_id")


def categorised_products(shop: Shop) -> DataFrame:
    """The products whose category exists, with their cost and category."""
    products = shop["products"].select("product_id", "category_id", "unit_cost")
    return products.join(shop["categories"], "category_id", "left_semi")


def lines_with_cost(shop: Shop) -> DataFrame:
    """The lines of any order whose product exists, with its `unit_cost` and `category_id`."""
    lines = shop["order_items"].join(shop["products"], "product_id")
    return lines.select(
        "order_id", "category_id", "quantity", "line_total", "unit_cost"
    )


@shareable
def order_sales(shop: Shop) -> DataFrame:
    """The `revenue`, `cost` and `margin` in cents of live orders with costed lines; `orders` sums to their number."""
    orders = live_orders(shop).selectExpr("order_id", "store_id", "1 AS orders")
    return (
        lines_with_cost(shop)
        .groupBy("order_id")
        .agg(*named_columns(**LINE_SUMS))
        .join(orders, "order_id")
    )


@shareable
def order_sales_by_category(shop: Shop) -> DataFrame:
    """`order_sales` split by `category_id`, with whether that `is_category` and with the order's own totals.

    These are its `order_revenue` in existing categories and its `order_discount`, in cents. The window
    sees an order's sums, so never more rows than there are category ids.
    """
    categories = (
        shop["categories"].selectExpr("category_id", "TRUE AS is_category").distinct()
    )
    orders = with_promotion_use(live_orders(shop).select("order_id", "store_id"), shop)
    of_order = named_columns(
        order_revenue="sum(if(is_category, revenue, NULL)) OVER (PARTITION BY order_id)",
        orders="INT(category_id <=> min(category_id) OVER (PARTITION BY order_id))",
    )
    by_order = Groups.of(shop["order_items"], "order_id")
    return (
        by_order.gather(
            lines_with_cost(shop).join(categories, "category_id", "left"),
            by_order.rough_count,
        )
        .groupBy("order_id", "category_id", "is_category")
        .agg(*named_columns(**LINE_SUMS))
        .select("*", *of_order)
        .join(
            orders.select(
                "order_id",
                "store_id",
                *named_columns(order_discount=to_cents("total_discount")),
            ),
            "order_id",
        )
    )


def promotion_totals(applied: DataFrame, **more: str) -> DataFrame:
    """`promos_used`, `total_discount` and further aggregates for each order among some applied promotions."""
    totals = named_columns(
        promos_used="count(*)", total_discount=total("discount_amount_applied"), **more
    )
    return applied.groupBy("order_id").agg(*totals)


@shareable
def promotions_per_order(shop: Shop) -> DataFrame:
    """`promos_used` and `total_discount` for each order with applied promotions."""
    return promotion_totals(shop["order_promotions"])


def with_promotion_use(orders: DataFrame, shop: Shop) -> DataFrame:
    """Add `promos_used`, `used_any_promo` and `total_discount` to orders, all 0 without promotions."""
    return orders.join(promotions_per_order(shop), "order_id", "left").select(
        *orders.columns,
        *named_columns(
            promos_used="coalesce(promos_used, 0)",
            used_any_promo="CAST(promos_used IS NOT NULL AS INT)",
            total_discount=amount_or_zero("total_discount"),
        ),
    )


@shareable
def accepted_return_items(shop: Shop) -> DataFrame:
    """Each item of an accepted return once, with the order and product of the line that it names."""
    accepted = (
        shop["order_returns"]
        .filter(ACCEPTED_RETURN)
        .select("return_id", "return_reason_group")
    )
    lines = shop["order_items"].select("order_item_id", "order_id", "product_id")
    lines = prefilter_by_bitmap(lines, shop["return_items"], "order_item_id")
    return (
        distinct_return_items(shop)
        .join(accepted, "return_id")
        .join(lines, "order_item_id")
    )


def order_contributions(shop: Shop, with_deductions: bool = True) -> DataFrame:
    """Every live order with its `CONTRIBUTION_PARTS` in cents, or with only its `revenue` and `cost`.

    The child tables are stacked as postings and summed in a single shuffle. Unknown costs count as 0.
    """
    lines = shop["order_items"].join(
        shop["products"].select("product_id", "unit_cost"), "product_id", "left"
    )
    postings = [
        lines.select("order_id", *named_columns(revenue=LINE_REVENUE, cost=LINE_COST))
    ]
    if with_deductions:
        postings += [
            shop["order_promotions"].select(
                "order_id",
                *named_columns(discounts=to_cents("discount_amount_applied")),
            ),
            accepted_return_items(shop).select(
                "order_id", *named_columns(refunds=to_cents("refund_amount"))
            ),
        ]
    ledger = union_by_name(postings)
    parts = ledger.columns[1:]
    return (
        live_orders(shop)
        .select("order_id", "store_id", "customer_id", "order_datetime")
        .join(ledger.groupBy("order_id").agg(*sum_columns(*parts)), "order_id", "left")
        .fillna(0, parts)
    )
