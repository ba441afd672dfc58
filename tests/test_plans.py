"""Test batch job outputs, recovery after interruption and idempotency."""

from datetime import date, datetime

import pytest

from tallyhouse import open_shop
from tallyhouse.analytics.categories import category_net_margin
from tallyhouse.plans import workflow
from tallyhouse.plans.booking import OrderBook, checkout_booking
from tallyhouse.plans.load import database_load, quarantine_order_items
from tallyhouse.plans.reports import REPORTS, analysis_report_pack
from tallyhouse.plans.segments import customer_segment_upsert
from tallyhouse.plans.settlement import refund_settlement
from tallyhouse.quality.audits import order_total_reconciliation, payment_exceptions
from tallyhouse.schema import TABLES
from tallyhouse.sources.outputs import OutputFolder
from tallyhouse.statements import load_statement
from tests.support import (
    query_duckdb,
    assert_same_rows,
    write_landing_file,
    collect_rows,
    stopped_before_publishing,
    table,
    write_shop,
)


def test_load_casts_types_cascades_rejections_and_publishes_atomically(
    spark, tmp_path, empty_shop
):
    long_email = "a" * 120
    landing_dir = write_shop(
        tmp_path / "landed",
        stores=table("store_id signup_date", (1, "2023-01-31"), (2, "2023-02-30")),
        customers=table(
            "customer_id email first_name",
            (1, long_email, None),
            (2, long_email + "x", "Ann"),
            (3, long_email + "y", "Bo"),
            *[(4, "repeated", "Cy")] * 3,
        ),
        categories=table("category_id category_name", (1, "Tea"), (1, "Also tea")),
        products=table(
            "product_id store_id unit_price is_active", (1, 1, 5, 0), (2, 2, -5, 7)
        ),
    )
    write_landing_file(
        landing_dir,
        "store_orders",
        table("order_id customer_id", (1, 2), (2, 3)),
        omit=["shipping_fee"],
    )
    output = OutputFolder(spark, tmp_path / "database")

    report = {
        name: counts
        for name, *counts in collect_rows(
            database_load(spark, landing_dir, output.path)
        )
    }
    with stopped_before_publishing():
        database_load(spark, empty_shop, output.path)

    assert (report["customers"], report["categories"], report["payments"]) == (
        [6, 2, 2, 2],
        [2, 0, 1, 1],
        [0, 0, 0, 0],
    )
    database = open_shop(spark, output.path)
    assert collect_rows(database["stores"], "store_id signup_date") == [
        (1, date(2023, 1, 31))
    ]
    assert collect_rows(database["products"], "product_id is_active") == [(1, False)]
    assert collect_rows(database["store_orders"], "order_id shipping_fee") == [(1, 0)]
    for name, reasons in {
        "customers": [(1, "null:first_name"), (3, "duplicate:email")],
        "categories": [(1, "duplicate:category_id")],
        "products": [(2, "null:is_active,orphan:store_id,range:unit_price")],
        "store_orders": [(2, "orphan:customer_id")],
    }.items():
        assert (
            sorted(
                collect_rows(
                    output.read(f"quarantine/{name}"),
                    f"{TABLES[name].primary_key} reasons",
                )
            )
            == reasons
        )
    assert collect_rows(output.read("quarantine/stores"), "signup_date reasons") == [
        ("2023-02-30", "null:signup_date")
    ]
    assert collect_rows(output.read("quarantine/products"), "is_active") == [(7,)]
    assert max(collect_rows(output.read("quarantine/customers"), "email")) == (
        long_email + "y",
    )


def test_load_reports_missing_table_before_writing(spark, tmp_path):
    write_landing_file(tmp_path / "landed", "stores", [])
    with pytest.raises(FileNotFoundError, match="customers"):
        database_load(spark, tmp_path / "landed", tmp_path / "database")
    assert not (tmp_path / "database").exists()


def test_union_of_valid_and_quarantined_lines_equals_input(spark, rough_shop, tmp_path):
    quarantine_order_items(spark, rough_shop, tmp_path)
    output = OutputFolder(spark, tmp_path)
    output_rows = collect_rows(output.read("order_items")) + collect_rows(
        output.read("quarantine/order_items").drop("reasons")
    )
    assert_same_rows(output_rows, query_duckdb(rough_shop, "FROM order_items"))


def test_incremental_booking_is_exactly_once_after_interruption(
    spark, small_shop, tmp_path
):
    shop = open_shop(spark, small_shop)
    checkout_booking(
        spark,
        {**shop, "checkouts": shop["checkouts"].filter("day(received_at) < 12")},
        tmp_path,
    )
    with stopped_before_publishing():
        checkout_booking(spark, shop, tmp_path)
    booked_rows = collect_rows(checkout_booking(spark, shop, tmp_path))
    assert_same_rows(
        booked_rows, query_duckdb(small_shop, load_statement("checkout_booking"))
    )

    order_book = OrderBook(OutputFolder(spark, tmp_path))
    for name, df in order_book.tables().items():
        key = TABLES[name].primary_key
        [(max_id,)] = query_duckdb(small_shop, f"SELECT max({key}) FROM {name}")
        ids = sorted(row_id for (row_id,) in collect_rows(df, key))
        assert ids and ids == list(range(max_id + 1, max_id + 1 + len(ids)))
    assert (
        order_total_reconciliation(spark, order_book.tables()).isEmpty()
        and payment_exceptions(spark, order_book.tables()).isEmpty()
    )
    assert order_book.added_to(shop)["store_orders"].count() == shop[
        "store_orders"
    ].count() + len(booked_rows)


def test_booking_caps_stacked_discounts_handles_large_amounts_and_quarantines_with_reasons(
    spark, tmp_path
):
    promo_period = date(2024, 1, 1), date(2024, 1, 10)
    shop = write_shop(
        tmp_path / "landed",
        products=table(
            "product_id unit_price is_active", (1, "1.00", 1), (2, 1, 0), (9, 50, 1)
        ),
        promotions=table(
            "promo_id promo_type promo_value start_date end_date",
            *[(n, "fixed", 9, *promo_period) for n in range(4)],
        ),
        checkouts=table(
            "checkout_id order_datetime promo_slots basket",
            (1, datetime(2024, 1, 10), 9, [(1, 2, "1.005")]),
            (2, datetime(2024, 1, 10, 0, 0, 1), 9, [(1, 2, "1.005")]),
            (3, datetime(2024, 1, 5), 0, [(1, 1, 1), (2, 1, 1), (3, 1, 1)]),
            (4, datetime(2024, 1, 5), 0, None),
            (5, datetime(2024, 1, 5), 0, [(9, 2**31 - 1, 1)]),
        ),
    )
    booked_rows = collect_rows(checkout_booking(spark, shop, tmp_path / "book"))
    large_total = 107_374_182_350
    output = OutputFolder(spark, tmp_path / "book")
    assert sorted(booked_rows) == [
        (1, 2.02, 0, 3, 2.01, 0.01, 0.01),
        (2, 2.02, 0, 0, 0, 2.02, 2.02),
        (5, large_total, 0, 0, 0, large_total, large_total),
    ]
    assert max(collect_rows(output.read_appended("order_items"), "line_total")) == (
        large_total,
    )
    quarantined = collect_rows(
        output.read_appended("quarantine/checkouts"),
        "checkout_id reason basket.product_id",
    )
    assert sorted(quarantined) == [
        (3, "inactive_product", [1, 2, 3]),
        (4, "empty_basket", None),
    ]


def test_high_volume_booking_with_many_min_spend_thresholds_preserves_arrival_order(
    at_scale, tmp_path
):
    # Older promotions have higher minimum spends, so each one is the first eligible promotion for some checkout.
    promotions = [(n, "fixed", 0, 1000 - n, date(2024, 1, 31)) for n in range(1000)]
    checkouts = [
        (n, datetime(2024, 1, 11, 23 - n % 3), n % 5, [(1, n % 1100 + 1, 1)])
        for n in range(9000)
    ]
    shop = write_shop(
        tmp_path / "landed",
        products=table("product_id unit_price", (1, 1)),
        promotions=table(
            "promo_id promo_type promo_value min_spend end_date", *promotions
        ),
        checkouts=table("checkout_id received_at promo_slots basket", *checkouts),
    )
    checkout_booking(at_scale, shop, tmp_path / "book")
    expected = [
        (order_id, promo_id)
        for order_id, (_, _, slots, [(_, subtotal, _)]) in enumerate(
            sorted(checkouts, key=lambda row: row[1]), 1
        )
        for promo_id in range(max(1000 - subtotal, 0), 1000)[: min(slots, 3)]
    ]
    order_promotions_df = OutputFolder(at_scale, tmp_path / "book").read_appended(
        "order_promotions"
    )
    assert_same_rows(collect_rows(order_promotions_df, "order_id promo_id"), expected)


def test_settlement_updates_only_amounts_and_is_idempotent(
    spark, medium_shop, tmp_path
):
    shop = open_shop(spark, medium_shop)
    output = OutputFolder(spark, tmp_path)
    first_df = refund_settlement(spark, shop, tmp_path)
    updated = {name: output.read(name) for name in ("order_returns", "return_items")}
    for name, amount_col in (
        ("order_returns", "refund_total"),
        ("return_items", "refund_amount"),
    ):
        assert updated[name].schema == TABLES[name].booked_schema
        assert_same_rows(
            collect_rows(updated[name].drop(amount_col)),
            query_duckdb(
                medium_shop, f"SELECT DISTINCT * EXCLUDE {amount_col} FROM {name}"
            ),
        )
    assert_same_rows(
        *(
            collect_rows(df, "return_id refund_total")
            for df in (updated["order_returns"], first_df)
        )
    )

    second_df = refund_settlement(spark, {**shop, **updated}, tmp_path)
    assert second_df.filter("outcome = 'settled'").isEmpty()
    assert_same_rows(
        *(
            collect_rows(df, "return_id item_refund_total refund_total")
            for df in (second_df, first_df)
        )
    )


def test_refund_is_capped_at_amount_paid_regardless_of_item_total(spark, tmp_path):
    shop = write_shop(
        tmp_path,
        store_orders=table("order_status", ("delivered",)),
        order_items=table("unit_price_at_purchase", (50,)),
        payments=table("amount_paid", (70,)),
        order_returns=table("return_id", (1,), (2,)),
        return_items=table(
            "return_item_id return_id return_quantity refund_amount",
            (1, 1, 2, None),
            (2, 2, 10**9, None),
        ),
    )
    outcomes = collect_rows(refund_settlement(spark, shop, tmp_path / "refunds"))
    assert sorted(outcomes) == [
        (1, "settled", 1, 100, 70),
        (2, "settled", 1, 50 * 10**9, 70),
    ]
    items_df = OutputFolder(spark, tmp_path / "refunds").read("return_items")
    assert sorted(collect_rows(items_df, "refund_amount")) == [(100,), (50 * 10**9,)]


def test_report_pack_preserves_row_order_and_replaces_previous_reports(
    spark, small_shop, tea_shop, tmp_path
):
    output = OutputFolder(spark, tmp_path)
    analysis_report_pack(spark, small_shop, tmp_path)
    assert collect_rows(
        output.read("category_net_margin").drop("position")
    ) == collect_rows(category_net_margin(spark, small_shop))
    analysis_report_pack(spark, tea_shop, tmp_path)
    assert [output.read(name).count() for name in REPORTS] == [0, 2, 3, 1, 0, 2]


def test_interrupted_workflow_resumes_without_rerunning_completed_stages(
    spark, small_shop, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(workflow, "analysis_report_pack", interrupt)
        workflow.load_validate_analyse(spark, small_shop, tmp_path)
    monkeypatch.setattr(workflow, "database_load", interrupt)
    monkeypatch.setattr(workflow, "validation_report", interrupt)
    results = collect_rows(workflow.load_validate_analyse(spark, small_shop, tmp_path))
    assert_same_rows(
        results, query_duckdb(small_shop, load_statement("load_validate_analyse"))
    )
    assert {
        result
        for _, name, _, _, result in results
        if name.startswith(("orphan", "duplicate"))
    } == {0}


def test_segment_upsert_is_idempotent_and_does_not_reread_history(
    spark, small_shop, tmp_path
):
    merged_rows = collect_rows(
        customer_segment_upsert(spark, small_shop, tmp_path / "segments")
    )
    only_checkouts = {"checkouts": open_shop(spark, small_shop)["checkouts"]}
    next_batch = write_shop(
        tmp_path / "later",
        checkouts=table("checkout_id customer_id", (-1, -1), (-2, -1)),
    )
    with stopped_before_publishing():
        customer_segment_upsert(spark, next_batch, tmp_path / "segments")
    assert_same_rows(
        collect_rows(
            customer_segment_upsert(spark, only_checkouts, tmp_path / "segments")
        ),
        merged_rows,
    )

    new_customer = (-1, 2, datetime(2024, 1, 10, 12), "Occasional", None, "inserted")
    assert_same_rows(
        collect_rows(customer_segment_upsert(spark, next_batch, tmp_path / "segments")),
        [*merged_rows, new_customer],
    )
    write_landing_file(
        next_batch, "checkouts", table("checkout_id customer_id", (-3, -1))
    )
    rerun_df = customer_segment_upsert(spark, next_batch, tmp_path / "segments").filter(
        "customer_id = -1"
    )
    assert collect_rows(rerun_df, "orders previous_segment merge_action") == [
        (3, None, "inserted")
    ]
