"""Test that streaming results are independent of micro-batch boundaries and failure points."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.jobs import all_jobs
from tallyhouse.sources import files, keyed
from tallyhouse.sources.outputs import OutputFolder
from tallyhouse.statements import load_statement
from tallyhouse.streaming.checkouts import stream_checkout_booking
from tallyhouse.streaming.payments import stream_payment_intake
from tallyhouse.streaming.runner import BATCH_BYTES_SETTING
from tallyhouse.streaming.totals import (
    CUSTOMER_SEGMENTS,
    stream_customer_segments,
    stream_refund_totals,
    stream_stacking_alerts,
)
from tests.rough_shop import generate_dirty_tables
from tests.support import (
    query_duckdb,
    assert_same_rows,
    write_landing_file,
    collect_rows,
    table,
    write_shop,
)

STREAMED_TABLES = {
    "stream_checkout_booking": ["checkouts"],
    "stream_store_hourly_checkouts": ["checkouts"],
    "stream_payment_intake": ["payments"],
    "stream_order_payment_match": ["store_orders", "payments"],
    "stream_stacking_alerts": ["order_promotions"],
    "stream_customer_segments": ["store_orders"],
    "stream_refund_totals": ["return_items"],
}
FAILURE_POINTS = (None, "before publishing", "after publishing")


@pytest.fixture(scope="module")
def troubled_runs(spark, tmp_path_factory):
    """Run each job on three deliveries of shuffled rows, injecting a failure into two of them.

    Return a mapping of job name to a future of (input path, output path, result rows).
    """
    tables = generate_dirty_tables(seed=2)
    create_marker = files.create_marker
    pending_failures = {}

    def create_marker_with_failure(session, path):
        failure_point = pending_failures.pop(path.partition("/_published/")[0], None)
        if failure_point != "before publishing":
            create_marker(session, path)
        if failure_point:
            raise InterruptedError(failure_point)

    def run_job(name, base_dir):
        job = all_jobs()[name]
        streamed = STREAMED_TABLES[name]
        output = str(base_dir / "output")
        shop = write_shop(
            base_dir / "landed",
            **{key: rows for key, rows in tables.items() if key not in streamed},
        )
        for delivery_index, failure_point in enumerate(FAILURE_POINTS):
            for key in streamed:
                write_landing_file(
                    shop, key, tables[key][delivery_index :: len(FAILURE_POINTS)]
                )
            if failure_point:
                pending_failures[output] = failure_point
                with pytest.raises(StreamingQueryException, match=failure_point):
                    job(spark, shop, output)
            result_df = job(spark, shop, output)
        return shop, output, collect_rows(result_df)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(STREAMED_TABLES)
    ) as pool:
        patch.setattr(files, "create_marker", create_marker_with_failure)
        patch.setattr(keyed, "MERGE_EVERY", 2)
        return {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in STREAMED_TABLES
        }


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_incremental_results_match_reference_sql_after_failures(troubled_runs, name):
    shop, _, actual_rows = troubled_runs[name].result()
    assert_same_rows(actual_rows, query_duckdb(shop, load_statement(name)))


def test_late_checkouts_are_quarantined_exactly_once(spark, troubled_runs):
    shop, output, _ = troubled_runs["stream_store_hourly_checkouts"].result()
    late_sql = "SELECT DISTINCT checkout_id FROM checkouts WHERE received_at > order_datetime + INTERVAL 72 HOUR"
    late_df = OutputFolder(spark, f"{output}/too_late").read_appended("checkouts")
    assert_same_rows(collect_rows(late_df, "checkout_id"), query_duckdb(shop, late_sql))


def test_stacking_alert_is_raised_and_retracted_as_rows_arrive(spark, tmp_path):
    shop = write_shop(
        tmp_path / "landed", store_orders=table("order_id order_subtotal", (1, 100))
    )
    for row_id, (discount, alerts) in enumerate([(40, []), (5, [(1, 45)]), (-15, [])]):
        write_landing_file(
            shop,
            "order_promotions",
            table("order_promo_id discount_amount_applied", (row_id, discount)),
        )
        assert (
            collect_rows(
                stream_stacking_alerts(spark, shop, tmp_path / "output"),
                "order_id total_discount",
            )
            == alerts
        )


def test_quarantined_payment_is_accepted_when_redelivered_after_its_order(
    spark, tmp_path
):
    payment = table("payment_id order_id", (5, 1))
    shop = write_shop(tmp_path / "landed", payments=payment)
    assert collect_rows(
        stream_payment_intake(spark, shop, tmp_path / "output"), "outcome"
    ) == [("unknown_order",)]
    write_landing_file(shop, "store_orders", table("order_id", (1,)))
    write_landing_file(shop, "payments", payment)
    assert collect_rows(
        stream_payment_intake(spark, shop, tmp_path / "output"), "outcome"
    ) == [("accepted",)]


def test_refund_totals_include_item_arriving_before_its_return(spark, tmp_path):
    items = table("return_item_id refund_amount", (1, 10), (2, 20))
    shop = write_shop(
        tmp_path / "landed",
        payments=table("amount_paid", (25,)),
        return_items=items[:1],
    )
    assert collect_rows(stream_refund_totals(spark, shop, tmp_path / "output")) == []
    write_landing_file(shop, "order_returns", table("return_id", (1,)))
    assert collect_rows(stream_refund_totals(spark, shop, tmp_path / "output")) == [
        (1, 1, 10, 10)
    ]
    write_landing_file(shop, "return_items", items[1:])
    assert collect_rows(stream_refund_totals(spark, shop, tmp_path / "output")) == [
        (1, 2, 30, 25)
    ]


def test_stream_books_basket_exceeding_source_decimal_precision(spark, tmp_path):
    shop = write_shop(
        tmp_path,
        products=table("unit_price", (50,)),
        checkouts=table("basket", ([(1, 2**31 - 1, 1)],)),
    )
    assert collect_rows(
        stream_checkout_booking(spark, shop), "outcome amount_paid"
    ) == [("booked", 107_374_182_350)]


def test_stream_limits_batch_size_and_output_is_readable_while_running(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "1")
    shop = tmp_path / "landed"
    output = OutputFolder(spark, tmp_path / "output")
    for order_id in (1, 2):
        write_landing_file(shop, "store_orders", table("order_id", (order_id,)))

    def wait_for_order_counts(num_batches):
        deadline = time.monotonic() + 300
        while (
            len(output.versions()) < num_batches
            and not future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        assert len(output.versions()) == num_batches
        return collect_rows(CUSTOMER_SEGMENTS.read(output), "orders")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_customer_segments,
            session,
            shop,
            output.path,
            every="100 milliseconds",
        )
        try:
            assert wait_for_order_counts(num_batches=2) == [(2,)]
            write_landing_file(shop, "store_orders", table("order_id", (3,)))
            assert wait_for_order_counts(num_batches=3) == [(3,)]
        finally:
            for query in session.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_rows(future.result(), "orders") == [(3,)]
