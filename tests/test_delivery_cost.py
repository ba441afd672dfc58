"""Test that appending a delivery takes a small, fixed number of scans, regardless of how many keys its tables have."""

import pytest

from tallyhouse import open_shop
from tallyhouse.operators.rows import build_id_range_predicate, compute_id_spans
from tallyhouse.plans.deliveries import append_delivery
from tallyhouse.plans.load import database_load
from tallyhouse.sources.outputs import OutputFolder
from tests.support import (
    assert_same_rows,
    write_landing_file,
    collect_rows,
    table,
    task_metrics,
)

LINES = 10_000


@pytest.fixture
def database(spark, tea_shop, tmp_path):
    database_load(spark, tea_shop, tmp_path / "database")
    return tmp_path / "database"


@pytest.mark.parametrize(
    ("as_folder", "appended", "passes"), [(True, LINES, 4), (False, LINES // 100, 1)]
)
def test_delivery_is_not_rescanned_per_key(
    spark, database, tmp_path, as_folder, appended, passes
):
    landing_dir = tmp_path / "landed"
    write_landing_file(
        landing_dir, "order_items", [{"order_item_id": 100 + n} for n in range(LINES)]
    )
    filtered_delivery = {
        "order_items": open_shop(spark, landing_dir)["order_items"].filter(
            "order_item_id % 100 = 0"
        )
    }
    with task_metrics(spark, tmp_path) as tasks:
        report_df = append_delivery(
            spark,
            landing_dir if as_folder else filtered_delivery,
            database,
            delivery="new",
        )
    assert (
        dict(collect_rows(report_df, "table_name appended_rows"))["order_items"]
        == appended
    )
    assert (
        sum(metrics["Input Metrics"]["Records Read"] for _, metrics in tasks)
        < (passes + 0.5) * LINES
    )


def test_dataframe_delivery_handles_null_keys_duplicates_and_schema_drift(
    spark, database, tmp_path
):
    landing_dir = tmp_path / "landed"
    orders = [(None, 1), (1, 1), (5, 1), (5, 1), (6, 1), (6, 2), (7, None), (8, 99)]
    write_landing_file(
        landing_dir, "store_orders", table("order_id customer_id", *orders)
    )
    write_landing_file(landing_dir, "stores", table("store_id", (4,)))
    write_landing_file(landing_dir, "payments", [])
    shop = open_shop(spark, landing_dir)
    delivery = {
        "store_orders": shop["store_orders"]
        .drop("shipping_fee")
        .selectExpr("*", "make_interval(1) AS undeclared"),
        "stores": shop["stores"]
        .drop("store_country")
        .selectExpr("*", "NULL AS store_country"),
        "payments": shop["payments"],
    }
    counts = {
        name: row_counts
        for name, *row_counts in collect_rows(
            append_delivery(spark, delivery, database, delivery="odd")
        )
    }
    assert counts["store_orders"] == [8, 1, 5, 2, 11, 6]
    assert counts["stores"] == [1, 0, 0, 1, 4, 4] and counts["payments"] == [
        0,
        0,
        0,
        0,
        0,
        4,
    ]
    assert_same_rows(
        collect_rows(
            OutputFolder(spark, database).read("quarantine/store_orders"),
            "order_id reasons",
        ),
        [
            (None, "null:order_id"),
            (1, "duplicate:order_id"),
            (6, "duplicate:order_id"),
            (7, "null:customer_id"),
            (8, "orphan:customer_id"),
        ],
    )


def test_id_spans_are_computed_independently_per_column(spark):
    df = spark.createDataFrame(
        [(1, -7, None), (2, None, None), (2, 2**62, None)], "a long, b long, c long"
    )
    spans = compute_id_spans(df, df.columns)
    assert spans == {"a": [(1, 1), (2, 2)], "b": [(-7, -7), (2**62, 2**62)], "c": []}
    assert all(
        build_id_range_predicate(df, column, spans)
        == build_id_range_predicate(df, column)
        for column in df.columns
    )
