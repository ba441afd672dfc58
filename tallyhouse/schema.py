"""Schemas and constraints for the shop's tables.

Readers, the loader and the quality checks are all derived from these declarations. A table has two
forms: *landed* (raw input, with some dates as strings and flags as integers) and *loaded* (fully typed).
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class ColumnType:
    """A column's landed data type, its loaded data type if different, and an optional range constraint."""

    landed: DataType
    loaded: DataType | None = None
    allowed: str | None = None


# Computed amounts, such as quantity times price, need higher precision than landed amounts.
COMPUTED_MONEY = DecimalType(18, 2)

ID = ColumnType(LongType())
TEXT = ColumnType(StringType())
MONEY = ColumnType(DecimalType(12, 2), allowed=">= 0")
QUANTITY = ColumnType(IntegerType(), allowed="> 0")
NUMBER = ColumnType(IntegerType())
FRACTION = ColumnType(DecimalType(5, 4))
DATE = ColumnType(DateType())
TIME = ColumnType(TimestampNTZType())
BOOLEAN = ColumnType(BooleanType())
TEXT_DATE = ColumnType(StringType(), loaded=DateType())
FLAG = ColumnType(IntegerType(), loaded=BooleanType())


def _array_of_structs(**fields: ColumnType) -> ColumnType:
    return ColumnType(
        ArrayType(
            StructType(
                [StructField(name, kind.landed) for name, kind in fields.items()]
            )
        )
    )


BASKET = _array_of_structs(product_id=ID, quantity=NUMBER, price_factor=FRACTION)
LINES = _array_of_structs(product_id=ID, quantity=NUMBER, line_total=MONEY)
OFFERS = _array_of_structs(promo_id=ID, discount_amount_applied=MONEY)


@dataclass(frozen=True)
class Field:
    """A column definition. `default` is a SQL literal for files that omit it; `parent` makes it a foreign key."""

    name: str
    kind: ColumnType
    required: bool = True
    max_length: int | None = None
    default: str | None = None
    parent: str | None = None
    vocabulary: tuple[str, ...] = ()

    @property
    def landed_type(self) -> str:
        return self.kind.landed.simpleString()

    @property
    def out_of_range(self) -> str | None:
        """The SQL predicate matching values that violate the column's range constraint, if it has one."""
        return f"NOT ({self.name} {self.kind.allowed})" if self.kind.allowed else None


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the primary key; foreign keys share the name of the key they reference."""

    name: str
    fields: tuple[Field, ...]
    unique: tuple[str, ...] = ()

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    @property
    def primary_key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def keys(self) -> list[tuple[str, ...]]:
        """The primary key, followed by the other unique key if there is one."""
        return [key for key in ((self.primary_key,), self.unique) if key]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def parents(self) -> list["Table"]:
        return [TABLES[field.parent] for field in self.foreign_keys]

    @property
    def children(self) -> list["Table"]:
        return [table for table in DATABASE if self in table.parents]

    @property
    def landed_schema(self) -> StructType:
        """The schema of landed files. Spark applies a column's default to each file that lacks the column."""
        schema = StructType()
        for field in self.fields:
            metadata = {"EXISTS_DEFAULT": field.default} if field.default else None
            schema.add(field.name, field.kind.landed, metadata=metadata)
        return schema

    @property
    def booked_schema(self) -> StructType:
        """The schema of computed rows: the landed schema with money columns widened to `COMPUTED_MONEY`."""
        data_types = {
            f.name: COMPUTED_MONEY if f.kind == MONEY else f.kind.landed
            for f in self.fields
        }
        return StructType(
            [StructField(name, data_type) for name, data_type in data_types.items()]
        )

    @property
    def loaded_schema(self) -> StructType:
        return StructType(
            [StructField(f.name, f.kind.loaded or f.kind.landed) for f in self.fields]
        )


# The documented values of the status and type columns.
PLAN_TYPES = ("Basic", "Growth", "Pro")
STORE_STATUSES = ("active", "suspended", "closed")
ORDER_STATUSES = ("paid", "shipped", "delivered", "cancelled")
PAYMENT_METHODS = ("card", "wallet", "bank_transfer")
PAYMENT_STATUSES = ("succeeded", "failed", "refunded", "partial_refund")
PROMO_TYPES = ("percent", "fixed", "free_shipping")
PROMO_STATUSES = ("active", "expired", "paused")
RETURN_STATUSES = ("requested", "approved", "rejected", "received", "refunded")
RETURN_REASONS = ("damaged", "late", "not_as_described", "changed_mind")

STORES = Table(
    "stores",
    (
        Field("store_id", ID),
        Field("store_name", TEXT, max_length=120),
        Field("plan_type", TEXT, vocabulary=PLAN_TYPES),
        Field("signup_date", TEXT_DATE),
        Field("store_city", TEXT, required=False, max_length=80),
        Field("store_country", TEXT, required=False),
        Field("store_status", TEXT, vocabulary=STORE_STATUSES),
    ),
)
CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", ID),
        Field("first_name", TEXT, max_length=60),
        Field("last_name", TEXT, max_length=60),
        Field("email", TEXT, max_length=120),
        Field("signup_date", TEXT_DATE),
        Field("customer_city", TEXT, required=False, max_length=80),
        Field("customer_country", TEXT, required=False),
        Field("marketing_opt_in", FLAG, default="0"),
    ),
    unique=("email",),
)
CATEGORIES = Table(
    "categories",
    (
        Field("category_id", ID),
        Field("category_name", TEXT),
        Field("category_desc", TEXT, required=False),
    ),
    unique=("category_name",),
)
PRODUCTS = Table(
    "products",
    (
        Field("product_id", ID),
        Field("store_id", ID, parent="stores"),
        Field("category_id", ID, parent="categories"),
        Field("product_name", TEXT, max_length=140),
        Field("unit_price", MONEY),
        Field("unit_cost", MONEY),
        Field("is_active", FLAG, default="1"),
        Field("created_date", TEXT_DATE),
    ),
)
PROMOTIONS = Table(
    "promotions",
    (
        Field("promo_id", ID),
        Field("store_id", ID, parent="stores"),
        Field("promo_code", TEXT),
        Field("promo_type", TEXT, vocabulary=PROMO_TYPES),
        Field("promo_value", MONEY),
        Field("min_spend", MONEY, default="0"),
        Field("start_date", DATE),
        Field("end_date", DATE),
        Field("promo_status", TEXT, vocabulary=PROMO_STATUSES),
    ),
    unique=("promo_code",),
)
STORE_ORDERS = Table(
    "store_orders",
    (
        Field("order_id", ID),
        Field("store_id", ID, parent="stores"),
        Field("customer_id", ID, parent="customers"),
        Field("order_datetime", TIME),
        Field("order_status", TEXT, vocabulary=ORDER_STATUSES),
        Field("shipping_fee", MONEY, default="0"),
        Field("tax_amount", MONEY, default="0"),
        Field("order_subtotal", MONEY),
        Field("discount_total", MONEY, default="0"),
        Field("order_total", MONEY),
    ),
)
ORDER_ITEMS = Table(
    "order_items",
    (
        Field("order_item_id", ID),
        Field("order_id", ID, parent="store_orders"),
        Field("product_id", ID, parent="products"),
        Field("quantity", QUANTITY),
        Field("unit_price_at_purchase", MONEY),
        Field("line_subtotal", MONEY),
        Field("line_discount", MONEY, default="0"),
        Field("line_total", MONEY),
    ),
)
PAYMENTS = Table(
    "payments",
    (
        Field("payment_id", ID),
        Field("order_id", ID, parent="store_orders"),
        Field("payment_datetime", TIME),
        Field("payment_method", TEXT, vocabulary=PAYMENT_METHODS),
        Field("payment_status", TEXT, vocabulary=PAYMENT_STATUSES),
        Field("amount_paid", MONEY),
        Field("currency", TEXT, default="'GBP'"),
    ),
    unique=("order_id",),
)
ORDER_PROMOTIONS = Table(
    "order_promotions",
    (
        Field("order_promo_id", ID),
        Field("order_id", ID, parent="store_orders"),
        Field("promo_id", ID, parent="promotions"),
        Field("discount_amount_applied", MONEY),
        Field("applied_datetime", TIME),
    ),
    unique=("order_id", "promo_id"),
)
ORDER_RETURNS = Table(
    "order_returns",
    (
        Field("return_id", ID),
        Field("order_id", ID, parent="store_orders"),
        Field("customer_id", ID, parent="customers"),
        Field("return_request_date", TIME),
        Field("return_status", TEXT, vocabulary=RETURN_STATUSES),
        Field("return_reason_group", TEXT, vocabulary=RETURN_REASONS),
        Field("refund_total", MONEY, default="0"),
    ),
)
RETURN_ITEMS = Table(
    "return_items",
    (
        Field("return_item_id", ID),
        Field("return_id", ID, parent="order_returns"),
        Field("order_item_id", ID, parent="order_items"),
        Field("return_quantity", QUANTITY),
        Field("refund_amount", MONEY),
        Field("item_reason_detail", TEXT, required=False, max_length=255),
    ),
)

# New orders that are not yet priced or booked. They feed the database but are not part of it.
CHECKOUTS = Table(
    "checkouts",
    (
        Field("checkout_id", ID),
        Field("store_id", ID),
        Field("customer_id", ID, required=False),
        Field("order_datetime", TIME),
        Field("received_at", TIME),
        Field("order_status", TEXT, vocabulary=ORDER_STATUSES),
        Field("shipping_fee", MONEY),
        Field("tax_rate", FRACTION),
        Field("promo_slots", NUMBER),
        Field("payment_method", TEXT, vocabulary=PAYMENT_METHODS),
        Field("gateway_status", TEXT, vocabulary=PAYMENT_STATUSES),
        Field("payment_delay_minutes", NUMBER),
        Field("voided", BOOLEAN),
        Field("basket", BASKET, required=False),
    ),
)

# Booked orders from a second sales channel, the platform's app. Only the app-specific jobs include them.
APP_ORDERS = Table(
    "app_orders",
    (
        Field("app_order_id", ID),
        Field("store_id", ID),
        Field("customer_id", ID, required=False),
        Field("order_datetime", TIME),
        Field("order_status", TEXT, vocabulary=ORDER_STATUSES),
        Field("lines", LINES, required=False),
        Field("offers", OFFERS, required=False),
    ),
)

# The database tables in dependency order, parents first.
DATABASE = (
    STORES,
    CUSTOMERS,
    CATEGORIES,
    PRODUCTS,
    PROMOTIONS,
    STORE_ORDERS,
    ORDER_ITEMS,
    PAYMENTS,
    ORDER_PROMOTIONS,
    ORDER_RETURNS,
    RETURN_ITEMS,
)
TABLES = {table.name: table for table in (*DATABASE, CHECKOUTS, APP_ORDERS)}
