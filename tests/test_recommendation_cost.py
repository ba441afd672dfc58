"""Recommendation candidates outnumber the order lines, so partitioning must scale with the candidate count."""

from tallyhouse import open_shop, session
from tallyhouse.models.recommendations import product_recommendations
from tests.support import collect_rows, task_metrics


def test_candidates_per_task_do_not_exceed_order_line_count(
    spark, medium_shop, tmp_path, monkeypatch
):
    expected = sorted(collect_rows(product_recommendations(spark, medium_shop)))
    monkeypatch.setattr(session, "ROWS_PER_TASK", 4000, raising=False)
    with task_metrics(spark, tmp_path) as tasks:
        assert (
            sorted(collect_rows(product_recommendations(spark, medium_shop)))
            == expected
        )
    max_records_written = max(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for _, metrics in tasks
    )
    max_records_read = max(
        metrics["Shuffle Read Metrics"]["Total Records Read"] for _, metrics in tasks
    )
    assert (
        max(max_records_written, max_records_read)
        <= open_shop(spark, medium_shop)["order_items"].count()
    )
