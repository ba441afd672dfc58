"""Audits that reconcile booked orders, payments, promotions and returns.

If a row fails multiple checks, only the first failure in declaration order is reported.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.facts import promotions_per_order
from tallyhouse.functions.columns import first_label, named_columns
from tallyhouse.functions.money import ONE_CENT, amount, amount_or_zero, total
from tallyhouse.functions.rules import (
    ACCEPTED_RETURN,
    MEETS_MIN_SPEND,
    ORDER_TOTAL,
    STACK_LIMIT,
    amount_due,
    promotion_valid_at,
)
from tallyhouse.operators.groups import Groups
from tallyhouse.orders.refunds import distinct_return_items, returnable_orders
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.shop import Source, open_shop


def payment_exceptions(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile orders with payments and list the order IDs that do not have exactly one valid payment.

    Duplicate payment records are counted once.
    """
    shop = open_shop(spark, source)
    payments_by_order = (
        shop["payments"]
        .select(
            "payment_id",
            "order_id",
            "amount_paid",
            "payment_datetime",
            *named_columns(failed="payment_status = 'failed'"),
        )
        .distinct()
        .groupBy("order_id")
        .agg(
            *named_columns(
                payments="count(*)",
                paid=total("amount_paid"),
                failed="max(failed)",
                paid_at="min(payment_datetime)",
            )
        )
    )
    checks = {
        "no_order": "booked IS NULL",
        "no_payment": "payments IS NULL",
        "several_payments": "payments > 1",
        "wrong_amount": f"paid <> {amount_due('failed')}",
        "paid_before_order": "paid_at < order_datetime",
    }
    return (
        shop["store_orders"]
        .select("*", *named_columns(booked="TRUE"))
        .join(payments_by_order, "order_id", "full")
        .select(
            "order_id",
            *named_columns(
                problem=first_label(checks),
                payment_count="coalesce(payments, 0)",
                amount_paid=amount_or_zero("paid"),
                order_total=amount("order_total"),
            ),
        )
        .filter("problem IS NOT NULL")
    )


def order_total_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Recompute each order's subtotal, discount and total, and list discrepancies of more than one cent.

    The subtotal is checked against the lines and the discount against the applied promotions. The
    total is checked against the order's own stored amounts, so one error is not reported twice.
    """
    shop = open_shop(spark, source)
    subtotals = (
        shop["order_items"]
        .groupBy("order_id")
        .agg(*named_columns(line_sum=total("line_subtotal")))
    )
    expected = {
        "order_subtotal": "line_sum",
        "discount_total": "total_discount",
        "order_total": ORDER_TOTAL,
    }
    comparisons = ", ".join(
        f"'{column}', {amount(column)}, {amount_or_zero(expr)}"
        for column, expr in expected.items()
    )
    return (
        shop["store_orders"]
        .join(subtotals, "order_id", "left")
        .join(promotions_per_order(shop), "order_id", "left")
        .selectExpr(
            "order_id",
            f"stack({len(expected)}, {comparisons}) AS (column_name, stored_amount, expected_amount)",
        )
        .select("*", *named_columns(gap=amount("stored_amount - expected_amount")))
        .filter(f"abs(gap) > {ONE_CENT}")
    )


def order_line_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find order lines that are duplicates, reference another store's product or have inconsistent amounts.

    A line is 'entered_twice' if an earlier line of its order has the same product, quantity and price.
    `line_total` is the revenue that the reports attribute to the line.
    """
    shop = open_shop(spark, source)
    sellers = shop["products"].selectExpr("product_id", "store_id AS seller")
    order_groups = Groups.of(shop["order_items"], "order_id")
    lines = shop["order_items"].join(sellers, "product_id", "left")
    lines = order_groups.lookup(
        lines,
        shop["store_orders"].select("order_id", "store_id"),
        "order_item_id",
        "left",
    )
    duplicate_groups = order_groups.split_by(
        shop["order_items"], "product_id", "quantity", "unit_price_at_purchase"
    )
    checks = {
        "entered_twice": "product_id IS NOT NULL AND order_item_id > first_entry",
        "other_store": "seller <> store_id",
        "wrong_subtotal": "line_subtotal <> quantity * unit_price_at_purchase",
        "wrong_total": "line_total <> line_subtotal - coalesce(line_discount, 0)",
    }
    return (
        duplicate_groups.with_totals(lines, first_entry="min(order_item_id)")
        .select(
            "order_item_id",
            "order_id",
            *named_columns(
                problem=first_label(checks), line_total=amount("line_total")
            ),
        )
        .filter("problem IS NOT NULL")
    )


def mismatched_refunds(spark: SparkSession, source: Source) -> DataFrame:
    """List returns whose total differs from the sum of their items by more than one cent.

    Totals are capped at the amount paid but item refunds are not, so a total that is below the item sum
    and equals one of the order's payments is flagged as `explained_by_cap` and needs no correction.
    """
    shop = open_shop(spark, source)
    item_totals = (
        distinct_return_items(shop)
        .groupBy("return_id")
        .agg(*named_columns(items_total="sum(refund_amount)"))
    )
    refund_caps = (
        shop["payments"]
        .select(
            "order_id",
            *named_columns(refund_total="amount_paid", equals_payment="TRUE"),
        )
        .distinct()
    )
    return (
        shop["order_returns"]
        .join(item_totals, "return_id", "left")
        .select(
            "*", *named_columns(gap=amount("refund_total - coalesce(items_total, 0)"))
        )
        .filter(f"abs(gap) > {ONE_CENT}")
        .join(refund_caps, ["order_id", "refund_total"], "left")
        .select(
            "return_id",
            "order_id",
            *named_columns(
                refund_total=amount("refund_total"),
                item_refund_total=amount_or_zero("items_total"),
            ),
            "gap",
            *named_columns(explained_by_cap="gap < 0 AND equals_payment IS NOT NULL"),
        )
    )


def over_refunded_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders whose accepted refunds exceed the amount paid, and the first return to cross that limit."""
    shop = open_shop(spark, source)
    returns = shop["order_returns"].filter(ACCEPTED_RETURN)
    returns = returns.select(
        "return_id", "order_id", "return_request_date", "refund_total"
    )
    payments = (
        shop["payments"].select("payment_id", "order_id", "amount_paid").distinct()
    )
    payments_by_order = payments.groupBy("order_id").agg(
        *named_columns(paid=total("amount_paid"))
    )
    order_groups = Groups.of(returns, "order_id")
    ranked_returns = order_groups.ranked(
        order_groups.lookup(returns, payments_by_order, "return_id", "left"),
        ["return_request_date", "return_id"],
        sums=["refund_total"],
    )
    return (
        ranked_returns.filter(
            "least(running_refund_total, total_refund_total) > coalesce(paid, 0)"
        )
        .groupBy(
            "order_id",
            *named_columns(
                return_count="row_count",
                refunded=amount("total_refund_total"),
                paid=amount_or_zero("paid"),
            ),
            *named_columns(excess=amount("total_refund_total - coalesce(paid, 0)")),
        )
        .agg(*named_columns(first_excess_return_id="min_by(return_id, position)"))
    )


def applied_promotion_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find applied promotions that violate the eligibility rules, with the discount amount of each."""
    shop = open_shop(spark, source)
    applied_promos = shop["order_promotions"].select(
        "order_promo_id", "order_id", "promo_id", "discount_amount_applied"
    )
    order_groups = Groups.of(applied_promos, "order_id")
    order_promo_groups = order_groups.split_by(applied_promos, "promo_id")
    ranked_promos = order_promo_groups.with_totals(
        order_groups.ranked(applied_promos, ["order_promo_id"]),
        first_use="min(order_promo_id)",
    )

    orders = shop["store_orders"].selectExpr(
        "order_id",
        "order_datetime",
        "order_subtotal",
        "store_id AS order_store",
        "TRUE AS order_found",
    )
    promotions = shop["promotions"].selectExpr("*", "TRUE AS offer_found")
    checks = {
        "unknown_order": "order_found IS NULL",
        "unknown_promotion": "offer_found IS NULL",
        "applied_twice": "order_promo_id > first_use",
        "other_store": "order_store <> store_id",
        "outside_dates": f"NOT {promotion_valid_at('order_datetime')}",
        "below_min_spend": f"NOT {MEETS_MIN_SPEND}",
        "over_stack_limit": f"position > {STACK_LIMIT}",
    }
    return (
        order_groups.lookup(ranked_promos, orders, "order_promo_id", "left")
        .join(promotions, "promo_id", "left")
        .select(
            "order_promo_id",
            "order_id",
            "promo_id",
            *named_columns(
                problem=first_label(checks),
                discount_amount_applied=amount("discount_amount_applied"),
            ),
        )
        .filter("problem IS NOT NULL")
    )


def return_item_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find returned items that violate the return rules. Items of rejected returns are ignored.

    An item is 'over_returned' if the running total of units returned on its order line exceeds the
    quantity purchased.
    """
    shop = open_shop(spark, source)
    returns = shop["order_returns"].selectExpr(
        "return_id",
        "order_id",
        "return_status",
        "return_request_date",
        "customer_id AS claimant",
        "TRUE AS return_found",
    )
    items = distinct_return_items(shop).join(returns, "return_id", "left")
    items = materialize(items.filter("NOT return_status <=> 'rejected'"))
    lines = shop["order_items"].selectExpr(
        "order_item_id", "quantity", "order_id AS line_order", "TRUE AS line_found"
    )
    line_groups = Groups.of(items, "order_item_id")
    ranked_items = line_groups.ranked(
        items, ["return_item_id"], sums=["return_quantity"]
    )
    ranked_items = line_groups.lookup(ranked_items, lines, "return_item_id", "left")
    checks = {
        "unknown_return": "return_found IS NULL",
        "unknown_line": "line_found IS NULL",
        "other_order": "line_order <> order_id",
        "not_returnable": "payment_id IS NULL",
        "other_customer": "NOT claimant <=> customer_id",
        "before_order": "return_request_date < order_datetime",
        "over_returned": "running_return_quantity > quantity",
    }
    return (
        Groups.of(items, "order_id")
        .lookup(ranked_items, returnable_orders(spark, shop), "return_item_id", "left")
        .select(
            "return_item_id",
            "return_id",
            "order_item_id",
            *named_columns(problem=first_label(checks)),
        )
        .filter("problem IS NOT NULL")
    )
