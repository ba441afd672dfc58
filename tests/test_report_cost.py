"""Test that settlement and reports minimize shuffles of the order lines, the largest table."""

import pytest

from tallyhouse.operators import rows
from tallyhouse.plans.reports import analysis_report_pack
from tallyhouse.plans.settlement import refund_settlement
from tests.support import collect_rows, task_metrics, write_shop

LINES = 10_000


@pytest.mark.parametrize(
    ("job", "passes"), [(refund_settlement, 0), (analysis_report_pack, 4)]
)
def test_few_returns_do_not_add_full_shuffle_of_order_lines(
    at_scale, tmp_path, job, passes
):
    shop = write_shop(
        tmp_path / "landed",
        categories=[{"category_id": 1}],
        products=[{"product_id": n} for n in range(10)],
        store_orders=[{"order_id": n} for n in range(100)],
        order_items=[
            {"order_item_id": n, "order_id": n // 100, "product_id": n % 10}
            for n in range(LINES)
        ],
        order_returns=[{"return_id": 1, "return_status": "refunded"}],
        return_items=[
            {"return_item_id": n, "order_item_id": 100 + n, "refund_amount": None}
            for n in range(5)
        ],
    )
    with task_metrics(at_scale, tmp_path) as tasks:
        assert collect_rows(job(at_scale, shop))
    shuffled_records = sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for _, metrics in tasks
    )
    assert shuffled_records < (passes + 0.5) * LINES


@pytest.mark.parametrize("words", [8, rows.SIEVE_WORDS])
def test_bitmap_prefilter_keeps_each_matching_row_once_and_drops_most_others(
    spark, monkeypatch, words
):
    monkeypatch.setattr(rows, "SIEVE_WORDS", words)
    keys_df = spark.range(-5000, 5000, 100).selectExpr(
        "explode(array(INT(id), INT(id), NULL)) AS id"
    )
    retained_ids = [
        row_id
        for (row_id,) in collect_rows(
            rows.prefilter_by_bitmap(spark.range(-5000, 5000), keys_df, "id")
        )
    ]
    assert (
        set(retained_ids) >= set(range(-5000, 5000, 100))
        and len(set(retained_ids)) == len(retained_ids) < 2500
    )
