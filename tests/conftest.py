"""Shared fixtures for Spark sessions and shop datasets."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest

from tallyhouse import build_session
from tests.rough_shop import write_dirty_shop
from tests.support import table, write_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        # The tests run many short queries, which the optimising JIT compiler only slows down.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
        "spark.sql.ui.explainMode": "simple",
        # Use a time zone with daylight saving to catch jobs that apply it to the shop's timezone-naive timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def at_scale(spark):
    """Return a session that plans small tables like large ones: broadcasts and coalescing off, skew splitting on."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    return session


@pytest.fixture(scope="session")
def small_shop():
    return Path(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_shop():
    return Path(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_shop():
    return Path(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def rough_shop(tmp_path_factory):
    return write_dirty_shop(tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def tea_shop(tmp_path_factory):
    """Write a four-order dataset that is small enough to verify every report by hand."""
    january = date(2024, 1, 1), date(2024, 1, 31)
    return write_shop(
        tmp_path_factory.mktemp("tea"),
        stores=table("store_id store_name", (1, "Alder"), (2, "Birch"), (3, "Cedar")),
        customers=table("customer_id", (1,), (2,), (3,)),
        categories=table("category_id category_name", (1, "Tea"), (2, "Audio")),
        products=table(
            "product_id store_id category_id unit_price unit_cost",
            (1, 1, 1, 10, 4),
            (2, 1, 2, 50, 35),
            (3, 2, 1, 5, 2),
        ),
        promotions=table(
            "promo_id store_id promo_type promo_value min_spend start_date end_date",
            (1, 1, "percent", 25, 0, *january),
            (2, 1, "fixed", 10, 50, *january),
            (3, 2, "fixed", 15, 0, *january),
        ),
        store_orders=table(
            "order_id store_id customer_id order_datetime order_status"
            " shipping_fee tax_amount order_subtotal discount_total order_total",
            (1, 1, 1, datetime(2024, 1, 10, 12), "delivered", 2, 7, 70, 27.5, 51.5),
            (2, 1, 1, datetime(2024, 1, 31, 9), "shipped", 0, 8, 80, 0, 88),
            (3, 2, 2, datetime(2024, 1, 15, 12), "delivered", 1, 1, 10, 11, 1),
            (4, 1, 3, datetime(2024, 1, 20, 12), "cancelled", 0, 5, 50, 10, 45),
        ),
        order_items=table(
            "order_item_id order_id product_id quantity unit_price_at_purchase line_subtotal line_total",
            (1, 1, 1, 2, 10, 20, 20),
            (2, 1, 2, 1, 50, 50, 50),
            (3, 2, 1, 8, 10, 80, 80),
            (4, 3, 3, 2, 5, 10, 10),
            (5, 4, 2, 1, 50, 50, 50),
        ),
        payments=table(
            "payment_id order_id payment_status amount_paid",
            (1, 1, "succeeded", 51.5),
            (2, 2, "failed", 0),
            (3, 3, "succeeded", 1),
            (4, 4, "failed", 0),
        ),
        order_promotions=table(
            "order_promo_id order_id promo_id discount_amount_applied",
            (1, 1, 1, 17.5),
            (2, 1, 2, 10),
            (3, 3, 3, 11),
            (4, 4, 2, 10),
        ),
        order_returns=table(
            "return_id order_id customer_id return_status refund_total",
            (1, 1, 1, "requested", 10),
            (2, 3, 2, "refunded", 1),
        ),
        return_items=table(
            "return_item_id return_id order_item_id refund_amount",
            (1, 1, 1, 10),
            (2, 2, 4, 5),
        ),
    )
