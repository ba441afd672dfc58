"""Book checkouts into the order tables with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import named_columns
from tallyhouse.operators.parallel import run_in_parallel
from tallyhouse.operators.ranking import range_partition_id
from tallyhouse.operators.rows import get_max_ids, union_by_name
from tallyhouse.orders.checkout import (
    ARRIVAL_ORDER,
    BOOKABLE,
    ID_COLUMNS,
    ORDER_TABLES,
    number_orders,
    quote_checkouts,
    split_orders,
)
from tallyhouse.orders.pricing import distinct_checkouts
from tallyhouse.schema import CHECKOUTS, STORE_ORDERS
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.outputs import Location, OutputFolder, Version
from tallyhouse.sources.shop import Shop, Source, open_shop

JOURNAL = KeyedTable(
    "checkout_journal",
    ("checkout_id",),
    "checkout_id bigint, outcome string, order_id bigint, line_count int, order_subtotal decimal(18, 2),"
    " tax_amount decimal(18, 2), promos_applied int, discount_total decimal(18, 2), order_total decimal(18, 2),"
    " amount_paid decimal(18, 2)",
)
LAST_IDS = "last_ids"


class OrderBook:
    """An output folder to which bookings are appended.

    Each version contains the new rows of the four order tables, the rejected checkouts with their reason
    (`quarantine/checkouts`), the last assigned ids, and a journal of every checkout it processed.
    The journal is published atomically with the rows, which prevents a checkout from being booked twice.
    """

    def __init__(self, folder: OutputFolder):
        self.folder = folder
        self._highest_in_shop: dict[str, int] | None = None

    def journal(self) -> DataFrame:
        """Return one row per processed checkout: 'booked', with its order id and amounts, or 'rejected'."""
        return JOURNAL.read(self.folder)

    def tables(self) -> dict[str, DataFrame]:
        """Return all booked rows, keyed by table name."""
        return {
            table.name: self.folder.read_appended(table.name, table.booked_schema)
            for table in ORDER_TABLES
        }

    def added_to(self, shop: Shop) -> Shop:
        """Return the shop with the booked rows appended to its order tables, for use as a report source."""
        return {
            **shop,
            **{name: shop[name].unionByName(df) for name, df in self.tables().items()},
        }

    def book(self, version: Version, shop: Shop) -> None:
        """Book the shop's checkouts that are not yet in the journal, writing the results to `version`."""
        spark, pending_df = self.folder.spark, distinct_checkouts(shop)
        if version.number > 0:
            pending_df = pending_df.join(
                JOURNAL.read(self.folder, shop["checkouts"]), "checkout_id", "left_anti"
            )
        numbering_args = run_in_parallel(
            spark,
            lambda: quote_checkouts(pending_df, shop),
            lambda: range_partition_id(shop["checkouts"].select(*ARRIVAL_ORDER)),
            lambda: self._last_ids(shop),
        )
        quotes, last_ids = number_orders(*numbering_args)
        orders = quotes.filter(BOOKABLE)
        rejected_df = quotes.filter(f"NOT {BOOKABLE}").selectExpr(
            *CHECKOUTS.columns, "rejection AS reason"
        )
        outcomes = [
            orders.selectExpr("*", "'booked' AS outcome"),
            rejected_df.selectExpr("checkout_id", "'rejected' AS outcome"),
        ]
        last_ids_df = spark.range(1, numPartitions=1).select(
            *named_columns(**{key: f"{n}L" for key, n in last_ids.items()})
        )

        tables = split_orders(orders)
        first_batch = {STORE_ORDERS.name: tables.pop(STORE_ORDERS.name)}
        run_in_parallel(
            spark,
            lambda: version.write_all(first_batch),
            lambda: JOURNAL.upsert(version, union_by_name(outcomes)),
        )
        version.write_all(
            {**tables, "quarantine/checkouts": rejected_df, LAST_IDS: last_ids_df}
        )

    def _last_ids(self, shop: Shop) -> dict[str, int]:
        """Return each order table's max id in this folder or the shop, which is scanned once and may have no orders."""
        if self._highest_in_shop is None:
            stored_ids = [
                shop[table.name].select(table.primary_key)
                for table in ORDER_TABLES
                if table.name in shop
            ]
            self._highest_in_shop = dict.fromkeys(ID_COLUMNS, 0) | (
                get_max_ids(*stored_ids) if stored_ids else {}
            )
        last_assigned_ids = (
            self.folder.read(LAST_IDS).first()
            if self.folder.versions()
            else self._highest_in_shop
        )
        return {
            key: max(shop_max_id, last_assigned_ids[key])
            for key, shop_max_id in self._highest_in_shop.items()
        }


def checkout_booking(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Convert raw checkouts into orders with their lines, promotions and payment, and append them to `output`.

    New ids are consecutive and start after the highest existing ids. A rerun books only unprocessed
    checkouts. Returns the amounts of every checkout booked into `output`, including by earlier runs.
    """
    order_book = OrderBook(OutputFolder.at(spark, output, "bookings"))
    with order_book.folder.publish("booking") as version:
        order_book.book(version, open_shop(spark, source))
    return (
        order_book.journal()
        .filter("outcome = 'booked'")
        .drop("outcome", "order_id", "line_count")
    )
