"""Test that one scan of a table's keys finds hot keys, estimates the row count and detects duplicate IDs."""

import pytest

from tallyhouse import open_shop
from tallyhouse.analytics.facts import order_sales_by_category
from tallyhouse.operators.groups import Groups
from tallyhouse.plans.load import database_load
from tests.support import collect_rows, task_metrics, write_shop

LINES = 10_000


@pytest.fixture(scope="module")
def many_lines(tmp_path_factory):
    return write_shop(
        tmp_path_factory.mktemp("lines"),
        stores=[{"store_id": 1}],
        customers=[{"customer_id": 1}],
        categories=[{"category_id": 1}],
        products=[{"product_id": 1}],
        store_orders=[{"order_id": n} for n in range(100)],
        order_items=[{"order_item_id": n, "order_id": n // 100} for n in range(LINES)],
    )


def test_load_scans_source_table_once_for_keys_and_once_in_full(
    spark, many_lines, tmp_path
):
    with task_metrics(spark, tmp_path) as tasks:
        report_df = database_load(spark, many_lines)
    assert (
        dict(collect_rows(report_df, "table_name loaded_rows"))["order_items"] == LINES
    )
    # The third scan reads the loaded order_items as the parent table of return_items.
    assert (
        sum(metrics["Input Metrics"]["Records Read"] for _, metrics in tasks)
        < 3.5 * LINES
    )


def test_order_items_are_counted_without_extra_scan(spark, many_lines, tmp_path):
    with task_metrics(spark, tmp_path) as tasks:
        assert (
            len(collect_rows(order_sales_by_category(open_shop(spark, many_lines))))
            == 100
        )
    assert (
        sum(metrics["Input Metrics"]["Records Read"] for _, metrics in tasks)
        < 2.5 * LINES
    )


@pytest.mark.parametrize(
    ("size", "more", "is_unique"),
    [
        (0, [], True),
        (0, [7, 7], False),
        (50_000, [None], True),
        (50_000, [None, None], False),
        (50_000, [49_999], False),
        (50_000, [5] * 20_000, False),
    ],
    ids=["empty", "too few to sample", "one null", "two nulls", "one repeat", "hot id"],
)
def test_detects_duplicate_ids_even_outside_sample(spark, size, more, is_unique):
    df = spark.range(size).union(
        spark.createDataFrame([(extra_id,) for extra_id in more], "id long")
    )
    assert Groups.of_each(df, [("id",)], "id")["id",].is_unique == is_unique


@pytest.mark.parametrize("row_id", ["id", None])
def test_duplicate_ids_do_not_affect_hot_keys_or_row_count_estimate(spark, row_id):
    df = spark.range(200_000).selectExpr(
        "id % 50 AS id", "if(id % 3 = 0, NULL, id) AS key"
    )
    by_id, by_key = Groups.of_each(df, [("id",), ("key",)], row_id).values()
    assert not by_id.hot and not by_id.is_unique
    assert by_key.hot == tuple(spark.sql("SELECT xxhash64(BIGINT(NULL))").first())
    assert by_key.rough_count == pytest.approx(200_000, rel=0.1)
