"""Test that micro-batch cost depends on batch size, not on how long the stream has run."""

import json
import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.jobs import all_jobs
from tallyhouse.sources import keyed
from tallyhouse.streaming.runner import BATCH_BYTES_SETTING, STATE_SETTINGS
from tests.support import write_landing_file, table, task_metrics

BATCHES = 40
BATCH_ROWS = 100
STATIC_TABLES = {
    "store_orders",
    "order_items",
    "payments",
    "order_returns",
    "products",
    "promotions",
}

# Maps each job to its streaming source table and a row factory that takes a sequential ID and the job's state key.
STREAMS = {
    "stream_customer_segments": (
        "store_orders",
        lambda row_id, key: {"order_id": row_id, "customer_id": key},
    ),
    "stream_payment_intake": (
        "payments",
        lambda row_id, key: {"payment_id": row_id, "order_id": key},
    ),
    "stream_order_payment_match": (
        "payments",
        lambda row_id, key: {"payment_id": row_id, "order_id": key},
    ),
    "stream_refund_totals": (
        "return_items",
        lambda row_id, key: {"return_item_id": row_id, "return_id": key},
    ),
    "stream_checkout_booking": (
        "checkouts",
        lambda _, key: {"checkout_id": key, "basket": [(1, 1, 1)]},
    ),
}


@pytest.fixture(scope="module")
def rows_read(spark, tmp_path_factory):
    """Return each job's input row count per batch. Each batch has new keys plus one key from the first batch."""
    session = spark.newSession()
    for name, value in {
        **STATE_SETTINGS,
        BATCH_BYTES_SETTING: "1",
        "spark.sql.shuffle.partitions": "1",
    }.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.codegen.wholeStage", "false")

    def run_stream(name, folder):
        source_table, make_row = STREAMS[name]
        for static_table in STATIC_TABLES - {source_table}:
            write_landing_file(folder, static_table, table("", ()))
        for batch in range(BATCHES):
            keys = [*range(batch * BATCH_ROWS, (batch + 1) * BATCH_ROWS - 1), batch]
            landing_file = write_landing_file(
                folder,
                source_table,
                [make_row(*pair) for pair in enumerate(keys, batch * BATCH_ROWS)],
            )
            os.utime(landing_file, (batch, batch))
        all_jobs()[name](session, folder, folder / "output")
        return json.loads((folder / "output" / "_stream" / "metadata").read_text())[
            "id"
        ]

    with (
        task_metrics(spark, tmp_path_factory.mktemp("events")) as tasks,
        pytest.MonkeyPatch.context() as patch,
        ThreadPoolExecutor(len(STREAMS)) as pool,
    ):
        # These batches simulate 50,000-row batches, so scale the page size down proportionally.
        patch.setattr(keyed, "PAGE_ROWS", keyed.PAGE_ROWS * BATCH_ROWS // 50_000)
        query_ids = dict(
            zip(
                STREAMS,
                pool.map(run_stream, STREAMS, map(tmp_path_factory.mktemp, STREAMS)),
                strict=True,
            )
        )
    row_counts = Counter()
    for job_properties, metrics in tasks:
        batch = job_properties.get("sql.streaming.queryId"), int(
            job_properties.get("streaming.sql.batchId", -1)
        )
        row_counts[batch] += metrics["Input Metrics"]["Records Read"]
    return {
        name: [row_counts[query_id, batch] for batch in range(BATCHES)]
        for name, query_id in query_ids.items()
    }


@pytest.mark.parametrize("name", STREAMS)
def test_rows_read_per_batch_do_not_grow_with_history(rows_read, name):
    early_counts = rows_read[name][8:16]
    late_counts = rows_read[name][-8:]
    assert min(late_counts) >= BATCH_ROWS
    assert sum(late_counts) <= 1.05 * sum(early_counts)
