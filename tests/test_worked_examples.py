"""Check jobs against hand-calculated results to catch bugs shared by a job and its reference SQL."""

from datetime import date, datetime

import pytest

from tallyhouse.jobs import all_jobs
from tests.support import assert_same_rows, collect_rows, table, write_shop

JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)
NOON = datetime(2024, 3, 5, 12)

CUBE_CELLS = {
    "Tea": (3, 12, 110, 66),
    "Audio": (1, 1, 50, 15),
    "(all)": (3, 13, 160, 81),
}
TEA_SHOP_EXPECTED = {
    "stacked_promo_orders": [(1, 1, 70, 2, 27.5, 39.29, "1,2")],
    "product_sales": [(1, 10, 100, 40, 60), (2, 1, 50, 35, 15), (3, 2, 10, 4, 6)],
    "product_returns": [(3, 1, 5)],
    "allocate_discounts": [
        (1, 1, "Tea", 20, 8, 27.5 * 2 / 7),
        (1, 2, "Audio", 50, 35, 27.5 * 5 / 7),
        (2, 1, "Tea", 80, 32, 0),
        (3, 1, "Tea", 10, 4, 11),
    ],
    "category_refunds": [(1, "damaged", "Tea", 1, 1, 5, 5, 100)],
    "margin_cube": [
        (
            4 * (plan == "(all)") + 2 * (category == "(all)") + (quarter == "(all)"),
            plan,
            category,
            quarter,
            *measures,
        )
        for plan in ("Basic", "(all)")
        for category, measures in CUBE_CELLS.items()
        for quarter in ("2024-Q1", "(all)")
    ],
    "customer_lifetime_value": [
        (1, 2, datetime(2024, 1, 10, 12), datetime(2024, 1, 31, 9), 150, 47.5, 1, 1),
        (2, 1, datetime(2024, 1, 15, 12), datetime(2024, 1, 15, 12), 10, -10, 2, 6),
    ],
    "overlapping_promotions": [(1, 2, 1, JANUARY, date(2024, 1, 31), 1, 1)],
    "product_revenue_classes": [
        (1, 100, 1, 100, "A"),
        (2, 50, 2, 150, "A"),
        (3, 10, 3, 160, "B"),
    ],
    "sales_mart": [
        (1, 1, date(2024, 1, 10), 1, 1, 1, 1, 2, 20, 8, 7.86, 0, 0, 4.14),
        (2, 1, date(2024, 1, 10), 1, 1, 2, 2, 1, 50, 35, 19.64, 0, 0, -4.64),
        (3, 2, date(2024, 1, 31), 1, 1, 1, 1, 8, 80, 32, 0, 0, 0, 48),
        (4, 3, date(2024, 1, 15), 2, 2, 3, 1, 2, 10, 4, 11, 1, 5, -10),
    ],
}
MARKET_EXPECTED = {
    "orphan_rows": [
        ("products", "store_id", 3, 9),
        ("store_orders", "customer_id", 5, None),
        ("order_items", "order_id", 40, 77),
        ("order_items", "product_id", 40, None),
    ],
    "duplicate_email_groups": [("ann@shop.test", 3, 2, 1)],
    "active_catalog": [(1, 1, 10, 1, 1, False), (3, 9, 2.5, 1, 1, False)],
    "cohort_retention": [
        (JANUARY, False, 0, 2, 2, 1),
        (JANUARY, False, 2, 2, 1, 0.5),
        (MARCH, True, 0, 1, 1, 1),
    ],
    "promo_before_during": [(1, 1, 2, 3, 40, 70, 75), (2, 1, 0, 3, 0, 70, None)],
    "promo_redemption": [(1, 1, 3, 0, 0), (2, 1, 2, 1, 50)],
    "product_price_history": [
        (1, JANUARY, 3, 8, 12, 9.33, None, -0.67),
        (1, MARCH, 1, 11, 11, 11, 9.33, 1),
    ],
    "item_refunds": [(1, 1, 10, 2, 8, 16), (3, 1, 99, 1, None, None)],
    "assign_order_ids": [(7, 8, 43, 43), (8, 6, 41, 42), (9, 7, None, None)],
    "order_charges": [
        (7, None, 10, 2),
        (8, None, 22.52, 4.5),
        (9, "empty_basket", None, None),
    ],
    "capped_promo_discounts": [
        (7, 1, 5, 5, NOON),
        (8, 1, 11.26, 8.47, NOON),
        (8, 2, 20, 15.05, NOON),
    ],
    "settle_payments": [
        (7, datetime(2024, 3, 5, 12, 5), "card", "failed", 0, "GBP"),
        (8, datetime(2024, 3, 5, 13, 30), "card", "succeeded", 4.5, "GBP"),
    ],
    "customer_merge": [
        (1, 1, 2, 0, 4, 1),
        (2, 1, 1, 1, 0, 0),
        (3, 1, 1, 0, 0, 0),
        (4, 4, 0, 0, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    """Write one store's January and March sales, including a few invalid rows. Email addresses are synthetic."""
    next_day = datetime(2024, 3, 6)
    return write_shop(
        tmp_path_factory.mktemp("market"),
        stores=table("store_id", (1,)),
        customers=table(
            "customer_id email",
            *enumerate(["ann@shop.test", " Ann@shop.test", "ann@shop.test", " "], 1)
        ),
        products=table(
            "product_id store_id unit_price is_active",
            (1, 1, 10, 1),
            (2, 1, 7, 0),
            (3, 9, 2.5, 1),
        ),
        promotions=table(
            "promo_id promo_type promo_value min_spend start_date end_date",
            (1, "percent", 50, 0, MARCH, date(2024, 5, 1)),
            (2, "fixed", 20, 20, MARCH, date(2024, 3, 10)),
        ),
        store_orders=table(
            "order_id customer_id order_datetime order_subtotal",
            (1, 1, datetime(2024, 1, 3), 16),
            (2, 2, datetime(2024, 1, 9), 24),
            (3, 1, NOON, 11),
            (4, 3, NOON, 20),
            (5, None, NOON, 39),
        ),
        order_items=table(
            "order_item_id order_id product_id quantity unit_price_at_purchase",
            (10, 1, 1, 2, 8),
            (20, 2, 1, 1, 12),
            (30, 3, 1, 1, 11),
            (40, 77, None, 1, 1),
        ),
        order_promotions=table("order_id promo_id", (4, 2)),
        order_returns=table("customer_id", (2,)),
        return_items=table(
            "return_item_id order_item_id return_quantity refund_amount",
            (1, 10, 2, None),
            (2, 20, 1, 12),
            (3, 99, 1, None),
        ),
        checkouts=table(
            "checkout_id order_datetime received_at order_status voided shipping_fee tax_rate promo_slots"
            " payment_delay_minutes basket",
            (7, NOON, next_day, "cancelled", True, 0, 0.2, 3, 5, [(1, 1, 1)]),
            (8, NOON, NOON, "paid", False, 1, 0.2, 3, 90, [(1, 2, 1), (3, 1, "1.006")]),
            (9, NOON, NOON, "paid", False, 0, 0.2, 0, 0, []),
        ),
    )


@pytest.mark.parametrize("name", TEA_SHOP_EXPECTED)
def test_job_returns_expected_rows_for_tea_shop(spark, tea_shop, name):
    assert_same_rows(
        collect_rows(all_jobs()[name](spark, tea_shop)), TEA_SHOP_EXPECTED[name]
    )


@pytest.mark.parametrize("name", MARKET_EXPECTED)
def test_job_returns_expected_rows_for_market(spark, market, name):
    assert_same_rows(
        collect_rows(all_jobs()[name](spark, market)), MARKET_EXPECTED[name]
    )


def test_similar_stores_threshold_is_inclusive(spark, tmp_path):
    customers_by_store = {
        1: range(23),
        2: range(17, 40),
        3: range(35, 58),
        4: range(19),
    }
    pairs = [
        (store, customer)
        for store, customers in customers_by_store.items()
        for customer in customers
    ]
    orders = table(
        "order_id store_id customer_id",
        *((order_id, *pair) for order_id, pair in enumerate(pairs))
    )
    assert collect_rows(
        all_jobs()["similar_stores"](spark, write_shop(tmp_path, store_orders=orders))
    ) == [(1, 2, 23, 23, 6 / 40)]


@pytest.mark.parametrize(
    "name",
    [
        "store_margin",
        "category_net_margin",
        "margin_cube",
        "store_monthly_contribution",
    ],
)
def test_extreme_line_item_in_cancelled_order_is_ignored(spark, tmp_path, name):
    shop = write_shop(
        tmp_path,
        stores=table("store_id", (1,)),
        categories=table("category_id", (1,)),
        products=table("unit_cost", ("9999999999.99",)),
        store_orders=table("order_id order_status", (1, "cancelled"), (2, "paid")),
        order_items=table("quantity", (2**31 - 1,)),
    )
    expected_rows = (
        [(1, JANUARY, 1, 0, 0, 0, 0, 0, None)]
        if name == "store_monthly_contribution"
        else []
    )
    assert collect_rows(all_jobs()[name](spark, shop)) == expected_rows
