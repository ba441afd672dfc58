"""Streaming jobs for payments.

The number of payments per order is unbounded, so these jobs store their state in tables, which can be
aggregated in parallel, instead of in one state store entry per order. The tables are sorted by id, and
each micro-batch reads only the id ranges that contain its keys.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import first_label, named_columns
from tallyhouse.operators.groups import Groups
from tallyhouse.operators.rows import build_id_range_predicate, union_by_name
from tallyhouse.schema import PAYMENTS, STORE_ORDERS
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.outputs import Location, OutputFolder, Version
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.shop import open_shop
from tallyhouse.streaming.runner import await_all, read_stream, start

INTAKE_SCHEMA = (
    "payment_id bigint, order_id bigint, payment_datetime timestamp_ntz, payment_method string,"
    " payment_status string, amount_paid decimal(18, 2), currency string, outcome string"
)
ACCEPTED_PAYMENTS = KeyedTable("payments", ("order_id",), INTAKE_SCHEMA)
QUARANTINED_PAYMENTS = KeyedTable("quarantine/payments", ("payment_id",), INTAKE_SCHEMA)

ATTEMPTS = KeyedTable(
    "attempts",
    ("order_id", "payment_id"),
    "order_id bigint, payment_id bigint, payment_datetime timestamp_ntz, failed boolean",
)
ORDER_OUTCOMES = KeyedTable(
    "order_outcomes",
    ("order_id",),
    "order_id bigint, order_datetime timestamp_ntz, attempts bigint, outcome string, payment_id bigint,"
    " paid_at timestamp_ntz",
)


def stream_payment_intake(
    spark: SparkSession,
    source: Location,
    output: Location | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Accept one payment per order and quarantine the rest, recording each payment's outcome.

    A payment is 'invalid' if its amount is negative or its currency is null, and 'unknown_order' if it
    has no matching order. Of the others, the lowest id per order is 'accepted' and the rest are 'surplus';
    a late-arriving lower id replaces the accepted payment. Returns all payments processed so far.
    """
    folder = OutputFolder.at(spark, output, "payment-intake")
    is_invalid = "amount_paid < 0 OR currency IS NULL"
    outcomes = {
        "invalid": is_invalid,
        "unknown_order": "booked IS NULL",
        "surplus": "payment_id > first_valid_id",
    }

    def write_batch(version: Version, batch: DataFrame) -> None:
        by_order = Groups.of(batch, "order_id")
        orders = open_shop(spark, source)["store_orders"].filter(
            build_id_range_predicate(batch, "order_id")
        )
        candidates = by_order.gather(
            batch.unionByName(ACCEPTED_PAYMENTS.read(folder, batch).drop("outcome"))
        ).distinct()
        candidates = by_order.lookup(
            candidates,
            orders.selectExpr("order_id", "TRUE AS booked"),
            "payment_id",
            "left",
        )
        candidates = by_order.with_totals(
            candidates, first_valid_id=f"min(if({is_invalid}, NULL, payment_id))"
        )
        labelled = materialize(
            candidates.select(
                "*", *named_columns(outcome=first_label(outcomes, "accepted"))
            )
        )
        accepted = labelled.filter("outcome = 'accepted'")
        ACCEPTED_PAYMENTS.upsert(version, accepted)
        # A payment that is redelivered after its order has arrived is removed from quarantine.
        released = accepted.join(
            QUARANTINED_PAYMENTS.read(folder, batch), "payment_id", "left_semi"
        )
        quarantine_updates = labelled.filter("outcome <> 'accepted'").unionByName(
            released
        )
        QUARANTINED_PAYMENTS.upsert(
            version, quarantine_updates, withdraw_if="outcome = 'accepted'"
        )

    await_all(start(read_stream(spark, source, PAYMENTS), folder, write_batch, every))
    payments = ACCEPTED_PAYMENTS.read(folder).unionByName(
        QUARANTINED_PAYMENTS.read(folder)
    )
    return payments.select("payment_id", "order_id", "amount_paid", "outcome")


def stream_order_payment_match(
    spark: SparkSession,
    source: Location,
    output: Location | None = None,
    *,
    within_minutes: int = 120,
    every: str | None = None,
) -> DataFrame:
    """Match the order stream to the payment stream and flag orders that were not paid in time.

    Only attempts made within `within_minutes` after the order time count. An order is 'paid' by its
    earliest non-failed attempt, 'failed' if all attempts failed, and 'timed_out' while it has none.
    New rows on either stream, however late, cause the affected orders to be matched again.
    """
    folder = OutputFolder.at(spark, output, "payment-match")
    orders = read_stream(spark, source, STORE_ORDERS).select(
        "order_id", "order_datetime"
    )
    payments = read_stream(spark, source, PAYMENTS).selectExpr(
        "order_id",
        "payment_id",
        "payment_datetime",
        "payment_status = 'failed' AS failed",
    )

    def write_batch(version: Version, batch: DataFrame) -> None:
        existing = ATTEMPTS.read(folder, batch)
        incoming = batch.filter("payment_id IS NOT NULL").select(payments.columns)
        ATTEMPTS.upsert(version, incoming.distinct())
        affected_orders = union_by_name(
            [batch.filter("payment_id IS NULL"), ORDER_OUTCOMES.read(folder, batch)]
        )
        unique_orders = affected_orders.select(orders.columns).dropDuplicates(
            ["order_id"]
        )
        ORDER_OUTCOMES.upsert(
            version,
            _match_payment_attempts(
                unique_orders, incoming.unionByName(existing), within_minutes
            ),
        )

    await_all(start(union_by_name([orders, payments]), folder, write_batch, every))
    return ORDER_OUTCOMES.read(folder).drop("order_datetime")


def _match_payment_attempts(
    orders: DataFrame, attempts: DataFrame, within_minutes: int
) -> DataFrame:
    deadline = f"timestampadd(MINUTE, {within_minutes:d}, order_datetime)"
    attempt_summary = (
        Groups.of(attempts, "order_id")
        .lookup(attempts, orders, "payment_id")
        .filter(f"payment_datetime BETWEEN order_datetime AND {deadline}")
        .distinct()
        .groupBy("order_id")
        .agg(
            *named_columns(
                tries="count(*)",
                success="min(struct(payment_datetime, payment_id)) FILTER (WHERE NOT failed)",
            )
        )
    )
    return orders.join(attempt_summary, "order_id", "left").select(
        *orders.columns,
        *named_columns(
            attempts="coalesce(tries, 0)",
            outcome=first_label(
                {"timed_out": "tries IS NULL", "failed": "success IS NULL"}, "paid"
            ),
            payment_id="success.payment_id",
            paid_at="success.payment_datetime",
        ),
    )
