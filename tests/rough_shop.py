"""Generate a synthetic shop dataset with the data quality issues that landing data may contain.

Values are drawn from small ranges, so ties, zero sums, boundary values and half cents are common. Every
nullable column has nulls. Every foreign key has orphans and is skewed, with one value accounting for a
third of the rows. In the large tables, this skew is enough to trigger the jobs' hot-key handling.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tallyhouse import schema
from tests.support import write_landing_file

ROW_COUNTS = {
    "stores": 40,
    "customers": 1500,
    "categories": 12,
    "products": 700,
    "promotions": 90,
    "store_orders": 4000,
    "order_items": 15000,
    "payments": 15000,
    "order_promotions": 15000,
    "order_returns": 2500,
    "return_items": 15000,
    "checkouts": 1500,
}
FILES_PER_TABLE = 4
PARENTS = {table.primary_key: table.name for table in schema.DATABASE}
NULLABLE = {
    "stores": "store_name signup_date store_city store_country",
    "customers": "first_name last_name email signup_date customer_city customer_country marketing_opt_in",
    "categories": "category_desc",
    "products": "category_id product_name unit_cost is_active created_date",
    "store_orders": "customer_id order_status",
    "order_items": "product_id line_discount",
    "payments": "currency",
    "order_returns": "customer_id return_reason_group",
    "checkouts": "customer_id basket",
}
NULL_FRACTIONS = {
    name: dict.fromkeys(NULLABLE.get(name, "").split(), 0.03) for name in ROW_COUNTS
}
NULL_FRACTIONS["return_items"] = {"refund_amount": 0.25, "item_reason_detail": 0.7}

AMOUNTS = (
    "0",
    "0",
    "0.01",
    "0.05",
    "1",
    "3",
    "3.33",
    "5",
    "10",
    "10",
    "10.01",
    "25",
    "50",
    "99.99",
)
TEXT_CARDINALITY = {"email": 2500, "promo_code": 400}
EDGE_CASE_DATE_STRINGS = (
    "2023-02-30",
    "2023-7-4",
    "",
    "0000-01-01",
    "0001-01-01",
    "2024-02-29",
    " 2023-01-01",
    "2023-01-01\n",
)
# The generated timestamps cover the hour skipped by the March daylight saving transition.
FIRST_DAY = datetime(2024, 3, 1)
MINUTES_OF_DAY = (0, 0, 120, 121, 150, 720, 840)


class _RandomDataGenerator(random.Random):
    def mostly(self, default, *alternatives, share=0.08):
        return self.choice(alternatives) if self.random() < share else default

    def row(self, table, row_id):
        row = {table.primary_key: row_id}
        for field in table.fields[1:]:
            row[field.name] = self.mostly(
                self.value(field, row),
                None,
                share=NULL_FRACTIONS[table.name].get(field.name, 0),
            )
        return row

    def value(self, field, row):
        if parent_table := PARENTS.get(field.name):
            return self.key(parent_table)
        if field.vocabulary:
            word = self.choice(field.vocabulary)
            return self.mostly(
                word, word.upper(), f" {word} ", f"{word}\t", "(all)", "unknown"
            )
        if field.name == "end_date":
            return self.mostly(
                row["start_date"] + timedelta(self.choice((-3, 0, 1, 9, 30, 90))),
                date(9999, 12, 31),
            )
        if field.name == "received_at":
            return row["order_datetime"] + timedelta(
                hours=self.choice((0, 1, 72, 73)), microseconds=self.randint(0, 1)
            )
        return self.of_kind(field)

    def of_kind(self, field):
        match field.kind:
            case schema.MONEY:
                return self.mostly(self.choice(AMOUNTS), "-5", "-0.01", share=0.03)
            case schema.QUANTITY:
                return self.mostly(self.randint(1, 4), 0, -1)
            case schema.NUMBER:
                return self.mostly(self.randint(-1, 5), 200)
            case schema.FRACTION:
                return self.choice(("0", "0.05", "0.125", "-0.1"))
            case schema.BOOLEAN:
                return self.random() < 0.5
            case schema.FLAG:
                return self.mostly(1, 0, 0, 2)
            case schema.DATE:
                return self.day().date()
            case schema.TIME:
                return self.day() + timedelta(
                    minutes=self.choice(MINUTES_OF_DAY), microseconds=self.mostly(0, 1)
                )
            case schema.TEXT_DATE:
                return self.mostly(
                    f"2023-{self.randint(1, 12):02d}-15", *EDGE_CASE_DATE_STRINGS
                )
            case schema.BASKET:
                return self.mostly(
                    [self.basket_line() for _ in range(self.randint(1, 3))], [], [None]
                )
        text = f"text{self.randint(1, TEXT_CARDINALITY.get(field.name, 15))}"
        return self.mostly(
            text,
            text.upper(),
            f" {text} ",
            f"É{text}",
            f"é{text}",
            "",
            " ",
            "𝔞" * 300 + text,
            share=0.15,
        )

    def key(self, parent_table):
        return self.mostly(
            1 if self.random() < 1 / 3 else self.randint(1, ROW_COUNTS[parent_table]),
            -7,
            10**12,
            share=0.03,
        )

    def day(self):
        return FIRST_DAY + timedelta(
            self.choice((0, 9, 30, 31, 45, 120, 305, 306, 480)) + self.randint(0, 12)
        )

    def basket_line(self):
        product_id = self.mostly(self.key("products"), None, share=0.02)
        return (
            product_id,
            self.mostly(self.randint(1, 3), 0, -1, None),
            self.mostly("1.005", "0.5", "-1", None),
        )


def generate_dirty_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all twelve tables, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    tables = {
        name: [rng.row(schema.TABLES[name], n + 1) for n in range(size)]
        for name, size in ROW_COUNTS.items()
    }
    _correlate_tables(tables, rng)
    for name in ("payments", "return_items", "checkouts"):
        tables[name] += rng.choices(tables[name], k=200)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _correlate_tables(tables: dict[str, list[dict]], rng: _RandomDataGenerator) -> None:
    """Make some stores share customers, most products profitable, and most payments and returns match their orders."""
    orders_by_id = {order["order_id"]: order for order in tables["store_orders"]}
    orders_by_id[1].update(order_status="delivered", customer_id=1, store_id=1)
    for order in orders_by_id.values():
        if 2 <= order["store_id"] <= 9:
            order["customer_id"] = rng.randint(1, 200)
    for product in tables["products"]:
        product["unit_cost"] = rng.mostly(product["unit_cost"], *AMOUNTS[:7], share=0.8)
    tables["products"][0].update(is_active=1, unit_price="5", unit_cost="1")
    item_ids_by_order: dict[int, list[int]] = {}
    for order_item in tables["order_items"]:
        item_ids_by_order.setdefault(order_item["order_id"], []).append(
            order_item["order_item_id"]
        )
    for payment in tables["payments"]:
        if (order := orders_by_id.get(payment["order_id"])) and rng.random() < 0.7:
            delay = timedelta(minutes=rng.choice((-1, 0, 60, 120, 121)))
            payment.update(
                payment_datetime=order["order_datetime"] + delay,
                amount_paid=order["order_total"],
            )
    for order_return in tables["order_returns"]:
        if (order := orders_by_id.get(order_return["order_id"])) and rng.random() < 0.8:
            order_return["customer_id"] = order["customer_id"]
    order_id_by_return = {
        order_return["return_id"]: order_return["order_id"]
        for order_return in tables["order_returns"]
    }
    for return_item in tables["return_items"]:
        if (
            return_item["order_item_id"] != 1
            and (
                order_item_ids := item_ids_by_order.get(
                    order_id_by_return.get(return_item["return_id"])
                )
            )
            and rng.random() < 0.8
        ):
            return_item["order_item_id"] = rng.choice(order_item_ids)


def write_dirty_shop(folder: Path, seed: int = 1) -> Path:
    """Write the dirty dataset to a landing folder, splitting each table across several files."""
    for table_name, rows in generate_dirty_tables(seed).items():
        for part in range(FILES_PER_TABLE):
            write_landing_file(folder, table_name, rows[part::FILES_PER_TABLE])
    return folder
