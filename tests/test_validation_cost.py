"""Test that validation checks on the same rows share a table scan."""

import pytest

from tallyhouse.quality.validation import validation_report
from tests.support import (
    get_physical_plan,
    collect_rows,
    table,
    task_metrics,
    write_shop,
)

ROWS = 10_000


@pytest.mark.parametrize(
    ("name", "passes"), [("order_items", 2), ("payments", 2), ("store_orders", 4)]
)
def test_large_table_is_not_rescanned_for_each_check(at_scale, tmp_path, name, passes):
    large_table = {name: [{"order_id": n} for n in range(ROWS)]}
    shop = write_shop(
        tmp_path / "landed", order_returns=[{"return_id": 1}], **large_table
    )
    with task_metrics(at_scale, tmp_path) as tasks:
        assert (
            dict(collect_rows(validation_report(at_scale, shop)))[f"rows_{name}"]
            == ROWS
        )
    assert (
        sum(metrics["Input Metrics"]["Records Read"] for _, metrics in tasks)
        < (passes + 0.5) * ROWS
    )


@pytest.mark.parametrize("session", ["spark", "at_scale"])
def test_null_keys_never_match_and_duplicate_rows_are_counted(
    request, tmp_path, session
):
    shop = write_shop(
        tmp_path,
        customers=table("customer_id email", (1, None), (1, "a"), (2, "a")),
        store_orders=table("order_id", (1,), (1,), (2,), (2,), (None,)),
        order_items=table("order_id", (1,), (1,), (9,), (9,), (None,), (2,)),
        payments=table(
            "order_id amount_paid",
            (1, 5),
            (1, 5),
            (1, None),
            (9, 1),
            (None, 1),
            (None, 1),
        ),
        order_returns=table(
            "return_id order_id refund_total",
            (1, 1, 6),
            (1, 1, 6),
            (None, None, 2),
            (3, 9, None),
        ),
        return_items=table("return_id refund_amount", (1, 3), (1, 3), (None, 2)),
    )
    results = collect_rows(validation_report(request.getfixturevalue(session), shop))
    assert len(results) == 21
    assert [row for row in results if row[1] != 0] == [
        ("rows_customers", 3),
        ("rows_store_orders", 5),
        ("rows_order_items", 6),
        ("rows_payments", 6),
        ("rows_order_returns", 4),
        ("rows_return_items", 3),
        ("orphan_orders_stores", 5),
        ("orphan_orderitems_orders", 3),
        ("orphan_orderitems_products", 6),
        ("orders_without_payment", 3),
        ("duplicate_payment_order_ids", 4),
        ("refund_total_mismatches", 1),
        ("refunds_exceeding_amount_paid", 4),
        ("duplicate_customer_emails", 2),
    ]


@pytest.mark.parametrize("wanted", ["= 'rows_customers'", "LIKE 'duplicate%emails'"])
def test_check_name_filter_prunes_unneeded_scans(at_scale, tea_shop, wanted):
    assert (
        get_physical_plan(
            validation_report(at_scale, tea_shop).filter(f"check_name {wanted}")
        ).count("FileScan")
        == 1
    )
