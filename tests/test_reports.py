"""Test reports against hand-calculated results, including boundary conditions."""

from datetime import datetime

from tallyhouse.analytics.allocation import line_discount_allocation
from tallyhouse.analytics.categories import category_net_margin
from tallyhouse.analytics.customers import customer_segments, segment_aov
from tallyhouse.analytics.products import product_return_rates
from tallyhouse.analytics.promotions import (
    promo_discount_ratio,
    promo_stacking_risk,
    promo_vs_nonpromo_aov,
)
from tallyhouse.analytics.stores import store_margin, store_monthly_contribution
from tallyhouse.orders.offers import eligible_promotions
from tallyhouse.quality.audits import mismatched_refunds
from tests.support import collect_rows, table, write_shop


def test_store_margin(spark, tea_shop):
    assert collect_rows(store_margin(spark, tea_shop, min_orders=1)) == [
        (1, "Alder", 2, 150, 75, 75, 37.5, 50),
        (2, "Birch", 1, 10, 4, 6, 6, 60),
    ]


def test_segment_aov(spark, tea_shop):
    assert collect_rows(segment_aov(spark, tea_shop)) == [
        ("One-Time", 1, 1, 1, 1, 100),
        ("Occasional", 1, 2, 69.75, 1, 50),
    ]


def test_promotion_reports(spark, tea_shop):
    ratios_df = promo_discount_ratio(spark, tea_shop).drop("promo_code", "promo_type")
    assert collect_rows(ratios_df) == [
        (3, 1, 11, 10, 110),
        (1, 1, 17.5, 70, 25),
        (2, 1, 10, 70, 14.29),
    ]
    assert collect_rows(promo_stacking_risk(spark, tea_shop)) == [(1, 27.5, 39.29)]
    assert sorted(collect_rows(promo_vs_nonpromo_aov(spark, tea_shop))) == [
        (0, 1, 88),
        (1, 2, 26.25),
    ]


def test_product_return_rates(spark, tea_shop):
    rates_df = product_return_rates(spark, tea_shop, min_units=2).drop("product_name")
    assert collect_rows(rates_df) == [(3, 2, 1, 50, 6, 5, 1), (1, 10, 0, 0, 60, 0, 60)]


def test_category_net_margin(spark, tea_shop):
    assert collect_rows(category_net_margin(spark, tea_shop)) == [
        (2, "Audio", 50, 35, 19.64, 0, -4.64, -9.29, "At Risk"),
        (1, "Tea", 110, 44, 18.86, 5, 42.14, 38.31, "Healthy"),
    ]


def test_promotion_is_expired_by_morning_of_end_date(spark, tea_shop):
    pairs = collect_rows(eligible_promotions(spark, tea_shop), "order_id promo_id")
    assert sorted(pairs) == [(1, 1), (1, 2), (3, 3), (4, 1), (4, 2)]


def test_mismatched_refunds_flags_refund_capped_at_payment(spark, tea_shop):
    assert collect_rows(mismatched_refunds(spark, tea_shop)) == [(2, 3, 1, 5, -4, True)]


def test_store_margin_requires_twenty_orders_and_positive_margin_and_breaks_ties_by_id(
    spark, tmp_path
):
    orders_and_price = {1: (19, 9), 2: (20, 4), 3: (20, 5), 4: (21, 5), 5: (20, 5)}
    sales = [
        (store * 100 + n, store, price)
        for store, (order_count, price) in orders_and_price.items()
        for n in range(order_count)
    ]
    shop = write_shop(
        tmp_path,
        stores=[
            {"store_id": store, "store_name": "Same"} for store in orders_and_price
        ],
        products=table("product_id unit_cost", (1, 4)),
        store_orders=[
            {"order_id": order, "store_id": store} for order, store, _ in sales
        ],
        order_items=[
            {"order_item_id": order, "order_id": order, "line_total": price}
            for order, _, price in sales
        ],
    )
    assert collect_rows(store_margin(spark, shop), "store_id") == [(3,), (4,), (5,)]
    assert collect_rows(store_margin(spark, shop, top=2), "store_id") == [(3,), (4,)]


def test_repeat_segment_starts_at_six_orders(spark, tmp_path):
    orders = [
        {"order_id": count * 10 + n, "customer_id": count}
        for count in (1, 2, 5, 6)
        for n in range(count)
    ]
    segments = collect_rows(
        customer_segments(spark, write_shop(tmp_path, store_orders=orders)),
        "orders customer_segment",
    )
    assert sorted(segments) == [
        (1, "One-Time"),
        (2, "Occasional"),
        (5, "Occasional"),
        (6, "Repeat"),
    ]


def test_stacked_discount_of_exactly_thirty_percent_is_not_flagged(spark, tmp_path):
    shop = write_shop(
        tmp_path,
        store_orders=table("order_id order_subtotal", (1, "1.00")),
        order_promotions=table(
            "order_promo_id discount_amount_applied", (1, "0.10"), (2, "0.20")
        ),
    )
    assert collect_rows(promo_stacking_risk(spark, shop)) == [(0, None, None)]


def test_margin_rounded_up_to_thirty_percent_is_still_at_risk(spark, tmp_path):
    shop = write_shop(
        tmp_path,
        categories=table("category_id", (1,), (2,), (3,)),
        products=table(
            "product_id category_id unit_cost", (1, 1, "700.04"), (2, 2, 700), (3, 3, 1)
        ),
        store_orders=table("order_id", (1,), (2,)),
        order_items=table(
            "order_item_id order_id product_id line_total",
            (1, 1, 1, 1000),
            (2, 1, 2, 1000),
            (3, 2, 3, 0),
        ),
    )
    statuses = collect_rows(
        category_net_margin(spark, shop), "category_id net_margin_pct margin_status"
    )
    assert statuses == [(3, None, "Healthy"), (1, 30, "At Risk"), (2, 30, "Healthy")]


def test_residual_cents_are_allocated_by_largest_remainder_then_lowest_id(
    spark, tmp_path
):
    shop = write_shop(
        tmp_path,
        store_orders=table("order_id", (1,)),
        order_items=table(
            "order_item_id line_total", (1, 1), (2, 1), (3, 1), (4, 3), (5, -2)
        ),
        order_promotions=table("discount_amount_applied", ("0.10",)),
    )
    allocations = collect_rows(
        line_discount_allocation(spark, shop), "order_item_id allocated_discount"
    )
    assert sorted(allocations) == [(1, 0.02), (2, 0.02), (3, 0.01), (4, 0.05), (5, 0)]


def test_month_over_month_change_is_null_after_month_without_sales(spark, tmp_path):
    order_dates = {
        1: datetime(2023, 12, 31, 23),
        2: datetime(2024, 1, 1),
        3: datetime(2024, 3, 1),
    }
    shop = write_shop(
        tmp_path,
        store_orders=table("order_id order_datetime", *order_dates.items()),
        order_items=[
            {"order_item_id": order, "order_id": order, "line_total": 10 * order}
            for order in order_dates
        ],
    )
    changes = collect_rows(
        store_monthly_contribution(spark, shop), "revenue change_on_previous"
    )
    assert sorted(changes) == [(10, None), (20, 10), (30, None)]
