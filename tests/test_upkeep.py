"""Tests for database maintenance jobs: incremental loads, trading workflows, account merges and archiving."""

from datetime import date, datetime

import pytest

from tallyhouse import open_shop
from tallyhouse.analytics.categories import category_net_margin
from tallyhouse.analytics.stores import store_margin
from tallyhouse.plans import workflow
from tallyhouse.plans.accounts import customer_merge
from tallyhouse.plans.archive import closed_store_archive
from tallyhouse.plans.deliveries import append_delivery
from tallyhouse.plans.load import database_load
from tallyhouse.plans.mart import sales_mart
from tallyhouse.quality.constraints import foreign_key_violations
from tallyhouse.quality.validation import table_row_counts, validation_report
from tallyhouse.sources.outputs import OutputFolder
from tests.support import (
    assert_same_rows,
    write_landing_file,
    collect_rows,
    stopped_before_publishing,
    table,
    write_shop,
)


def test_append_delivery_validates_against_existing_rows_and_is_idempotent(
    spark, tea_shop, tmp_path
):
    database = tmp_path / "database"
    delivery = tmp_path / "2024-02-01"
    database_load(spark, tea_shop, database)
    original_mtimes = {
        path: path.stat().st_mtime_ns
        for path in database.rglob("*.parquet")
        if path.is_file()
    }
    write_landing_file(
        delivery,
        "customers",
        table(
            "customer_id email", (0, "email 1"), (3, "other"), (8, "new"), (8, "new")
        ),
    )
    write_landing_file(
        delivery, "store_orders", table("order_id customer_id", (5, 1), (6, 8), (7, 0))
    )
    write_landing_file(
        delivery, "payments", table("payment_id order_id", (0, 1), (9, 6))
    )

    with stopped_before_publishing():
        append_delivery(spark, delivery, database)
    assert open_shop(spark, database)["store_orders"].count() == 4
    report = collect_rows(append_delivery(spark, delivery, database))
    assert_same_rows(collect_rows(append_delivery(spark, delivery, database)), report)

    counts = {name: table_counts for name, *table_counts in report}
    assert counts["customers"] == [4, 1, 2, 1, 8, 4] and counts["store_orders"] == [
        3,
        0,
        1,
        2,
        11,
        6,
    ]
    assert counts["payments"] == [2, 0, 1, 1, 9, 5] and counts["stores"] == [
        0,
        0,
        0,
        0,
        0,
        3,
    ]
    quarantine_df = OutputFolder(spark, database).read("quarantine/customers")
    assert sorted(collect_rows(quarantine_df, "customer_id reasons delivery")) == [
        (0, "duplicate:email", "2024-02-01"),
        (3, "duplicate:customer_id", "2024-02-01"),
    ]
    checks = dict(collect_rows(validation_report(spark, database)))
    assert checks["rows_store_orders"] == 6
    assert {
        result
        for name, result in checks.items()
        if name.startswith(("orphan", "duplicate"))
    } == {0}
    assert original_mtimes == {
        path: path.stat().st_mtime_ns for path in original_mtimes
    }


def test_append_delivery_rejects_directory_without_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="holds no table"):
        append_delivery(spark, tmp_path / "mistyped", tmp_path / "database")


def test_resumed_workflow_reports_booked_checkout_and_settled_refund(
    spark, tea_shop, tmp_path, monkeypatch
):
    """Book three units of tea (unit price 10, unit cost 4) and refund two units purchased at 10 each."""
    ordered_at = datetime(2024, 2, 5)
    increment_path = write_shop(
        tmp_path / "new",
        checkouts=table(
            "checkout_id order_datetime basket",
            (1, ordered_at, [(1, 3, 1)]),
            (2, ordered_at, []),
        ),
        order_returns=table("return_id order_id return_status", (3, 1, "approved")),
        return_items=table(
            "return_item_id return_id order_item_id return_quantity refund_amount",
            (3, 3, 1, 2, None),
        ),
    )
    shop = {
        name: df.union(open_shop(spark, increment_path)[name])
        for name, df in open_shop(spark, tea_shop).items()
    }

    def inject_failure(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(workflow, "validation_report", inject_failure)
        workflow.book_settle_analyse(spark, shop, tmp_path / "run")
    monkeypatch.setattr(workflow, "checkout_booking", inject_failure)
    monkeypatch.setattr(workflow, "refund_settlement", inject_failure)
    results_df = workflow.book_settle_analyse(spark, shop, tmp_path / "run")

    metrics = {
        (name, subject): result
        for name, subject, result in collect_rows(results_df, "name subject result")
    }
    count_names = (
        "booked",
        "rejected",
        "settled",
        "held",
        "untouched",
        "rows_store_orders",
        "orders_without_payment",
    )
    assert [metrics[name, None] for name in count_names] == [1, 1, 1, 0, 2, 5, 0]
    assert metrics["category_net_margin", "1"] == 28.67
    database = tmp_path / "run" / "database"
    assert collect_rows(store_margin(spark, database, min_orders=3)) == [
        (1, "Alder", 3, 180, 87, 93, 31, 51.67)
    ]
    tea_margin_df = category_net_margin(spark, database).filter("category_id = 1")
    assert collect_rows(tea_margin_df, "gross_revenue refunds margin_status") == [
        (140, 25, "At Risk")
    ]


def test_customer_merge_preserves_orders_and_is_idempotent(spark, small_shop, tmp_path):
    customer_merge(spark, small_shop, tmp_path)
    shop = open_shop(spark, small_shop)
    output = OutputFolder(spark, tmp_path)
    merged = {
        name: output.read(name)
        for name in ("customers", "store_orders", "order_returns")
    }
    assert all(df.dtypes == shop[name].dtypes for name, df in merged.items())
    assert (
        shop["customers"].count() - merged["customers"].count()
        == output.read("merged_accounts").count()
        > 0
    )
    assert_same_rows(
        *(
            collect_rows(tables["store_orders"].drop("customer_id"))
            for tables in (merged, shop)
        )
    )
    assert (
        customer_merge(spark, merged)
        .filter("customer_id <> surviving_id OR orders_before <> orders_after")
        .isEmpty()
    )


def test_archive_and_working_databases_preserve_referential_integrity(spark, tmp_path):
    shop = write_shop(
        tmp_path / "landed",
        stores=table(
            "store_id store_status", (1, "active"), (2, "closed"), (3, "closed")
        ),
        customers=table("customer_id", (1,), (2,)),
        categories=table("category_id", (1,)),
        products=table("product_id store_id", (1, 2), (2, 3)),
        store_orders=table("order_id store_id", (1, 1), (2, 3)),
        order_items=table("order_item_id order_id product_id", (1, 1, 1), (2, 2, 2)),
        payments=table("order_id", (2,), (2,)),
    )
    moved_rows = [
        ("stores", 3),
        ("products", 2),
        ("store_orders", 2),
        ("order_items", 2),
        ("payments", 1),
    ]
    retained_rows = [("stores", 2, "pinned"), ("products", 1, "pinned")]
    retained_rows += [("customers", 1, "copied"), ("categories", 1, "copied")]
    manifest_df = closed_store_archive(spark, shop, tmp_path / "split")
    assert_same_rows(
        collect_rows(manifest_df),
        [*((*row, "moved") for row in moved_rows), *retained_rows],
    )
    for db_name, num_rows in (("archive", 9), ("working", 8)):
        assert (
            sum(
                count
                for _, count in collect_rows(
                    table_row_counts(spark, tmp_path / "split" / db_name)
                )
            )
            == num_rows
        )
        assert not any(
            row[-1]
            for row in collect_rows(
                foreign_key_violations(spark, tmp_path / "split" / db_name)
            )
        )


def test_sales_mart_replaces_fact_and_dimension_tables_atomically(
    spark, tea_shop, empty_shop, tmp_path
):
    sales_mart(spark, tea_shop, tmp_path)
    with stopped_before_publishing():
        sales_mart(spark, empty_shop, tmp_path)
    read = OutputFolder(spark, tmp_path).read
    joined_df = (
        read("fact_sales")
        .join(read("dim_store"), "store_id")
        .join(read("dim_customer"), "customer_id")
    )
    enriched_df = joined_df.join(read("dim_product"), "product_id").filter(
        "order_item_id = 4"
    )
    assert collect_rows(enriched_df, "order_date store_name category_name") == [
        (date(2024, 1, 15), "Birch", "Tea")
    ]
