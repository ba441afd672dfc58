"""Store revenue and profitability reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tallyhouse.analytics import facts
from tallyhouse.functions.columns import named_columns, sum_columns
from tallyhouse.functions.money import amount, average, from_cents, percent, total
from tallyhouse.functions.times import month_of
from tallyhouse.operators.groups import Groups
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.sources.shop import Source, open_shop


def store_margin(
    spark: SparkSession, source: Source, *, min_orders: int = 20, top: int = 20
) -> DataFrame:
    """Rank profitable stores by gross margin per order.

    Stores with fewer than `min_orders` live orders are excluded as too low-volume to rank. Margin is before
    promotions and refunds. Lines with unknown cost contribute to revenue but not to margin.
    """
    shop = open_shop(spark, source)
    return (
        facts.order_sales(shop)
        .groupBy("store_id")
        .agg(*sum_columns("orders", "revenue", "cost", "margin"))
        .filter(f"orders >= {min_orders:d} AND margin > 0")
        .join(shop["stores"], "store_id")
        .select(
            "store_id",
            "store_name",
            "orders",
            *named_columns(
                total_revenue=from_cents("revenue"),
                total_cost=from_cents("cost"),
                total_gross_margin=from_cents("margin"),
                gross_margin_per_order=average(from_cents("margin"), "orders"),
                margin_pct=percent("margin", "revenue"),
            ),
        )
        .orderBy(desc("gross_margin_per_order"), "store_id")
        .limit(top)
    )


def store_monthly_contribution(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly store revenue net of cost, discounts and refunds, with the month-over-month change.

    Refunds are attributed to the order month, regardless of when they were requested. The change is null
    if the store had no live orders in the previous calendar month.
    """
    sum_exprs = {
        column: from_cents(f"sum({column})") for column in facts.CONTRIBUTION_PARTS
    }
    window = "OVER (PARTITION BY store_id ORDER BY order_month)"
    is_consecutive = f"lag(order_month) {window} = add_months(order_month, -1)"
    monthly_change = (
        f"if({is_consecutive}, net_contribution - lag(net_contribution) {window}, NULL)"
    )
    return (
        facts.order_contributions(open_shop(spark, source))
        .groupBy("store_id", *named_columns(order_month=month_of("order_datetime")))
        .agg(*named_columns(orders="count(*)", **sum_exprs))
        .select(
            "*",
            *named_columns(
                net_contribution=amount("revenue - cost - discounts - refunds")
            ),
        )
        .select("*", *named_columns(change_on_previous=amount(monthly_change)))
    )


def top_products_per_store(
    spark: SparkSession, source: Source, *, top: int = 3
) -> DataFrame:
    """Return each store's top products by gross margin, with their share of the store's total margin.

    Products with unknown cost are excluded. The share is null unless the store's margin is positive.
    """
    shop = open_shop(spark, source)
    costs = (
        shop["products"]
        .filter("unit_cost IS NOT NULL")
        .select("product_id", "unit_cost")
    )
    margins = (
        facts.live_lines(shop)
        .groupBy("store_id", "product_id")
        .agg(*named_columns(units_sold="sum(quantity)", revenue=total("line_total")))
        .join(costs, "product_id")
        .select(
            "store_id",
            "product_id",
            "units_sold",
            *named_columns(gross_margin=amount("revenue - units_sold * unit_cost")),
        )
    )
    store_totals = margins.groupBy("store_id").agg(
        *named_columns(store_total="sum(gross_margin)")
    )
    share = f"if(store_total > 0, {percent('gross_margin', 'store_total')}, NULL)"
    return (
        top_per_group(margins, ["store_id"], [desc("gross_margin"), "product_id"], top)
        .join(store_totals, "store_id")
        .select(
            "store_id",
            "position",
            "product_id",
            "units_sold",
            "gross_margin",
            *named_columns(margin_share_pct=share),
        )
    )


def margin_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate orders, units, revenue and gross margin by store plan, category and quarter, with subtotals.

    A rolled-up dimension shows '(all)' and sets a bit in `rollup_level`: 4 for the plan,
    2 for the category and 1 for the quarter.

    An order has one plan and one quarter, so order counts are additive across both. Category rollups count
    each order only in its first category. This avoids a distinct count over the cube's eight grouping sets.
    """
    shop = open_shop(spark, source)
    dimensions = ("plan_type", "category_name", "order_quarter")
    sum_exprs = sum_columns("units", "revenue", "margin")
    metrics = named_columns(
        units="quantity", revenue=facts.LINE_REVENUE, margin=facts.LINE_MARGIN
    )
    lines = facts.lines_with_cost(shop).join(shop["categories"], "category_id")
    quarter = named_columns(
        order_quarter="concat(year(order_datetime), '-Q', quarter(order_datetime))"
    )
    orders = (
        facts.live_orders(shop)
        .join(shop["stores"], "store_id")
        .select("order_id", "plan_type", *quarter)
    )
    base_aggregates = (
        Groups.of(shop["order_items"], "order_id")
        .gather(lines.select("order_id", "category_name", *metrics))
        .groupBy("order_id", "category_name")
        .agg(*sum_exprs)
        .select(
            "*",
            *named_columns(
                place="row_number() OVER (PARTITION BY order_id ORDER BY category_name)"
            ),
        )
        .join(orders, "order_id")
        .groupBy(*dimensions)
        .agg(
            *named_columns(orders_with="count(*)", orders_led="count_if(place = 1)"),
            *sum_exprs,
        )
    )
    return (
        base_aggregates.cube(*dimensions)
        .agg(
            *named_columns(rollup_level="INT(grouping_id())"),
            *sum_columns("orders_with", "orders_led"),
            *sum_exprs,
        )
        .filter("orders_with > 0")
        .select(
            "rollup_level",
            *named_columns(
                **{
                    dimension: f"coalesce({dimension}, '(all)')"
                    for dimension in dimensions
                },
                orders="if(rollup_level & 2 = 0, orders_with, orders_led)",
                units="units",
                revenue=from_cents("revenue"),
                gross_margin=from_cents("margin"),
            ),
        )
    )
