"""Price checkout baskets from the product catalogue."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import first_label, named_columns
from tallyhouse.functions.money import amount, chargeable_amount
from tallyhouse.functions.rules import ACTIVE_PRODUCT
from tallyhouse.sources.shop import Shop, Source, open_shop

LINE_REJECTION_RULES = {
    "unknown_product": "unit_price IS NULL",
    "inactive_product": f"NOT {ACTIVE_PRODUCT}",
    "bad_quantity": "quantity IS NULL OR quantity < 1",
    "no_factor": "price_factor IS NULL",
}


def distinct_checkouts(shop: Shop) -> DataFrame:
    """Return the checkouts deduplicated by `checkout_id`."""
    return shop["checkouts"].dropDuplicates(["checkout_id"])


def priced_lines(checkouts: DataFrame, products: DataFrame) -> DataFrame:
    """Explode deduplicated checkouts into one row per basket item, with its price or its validation `problem`.

    The unit price is rounded to cents before it is multiplied by the quantity.
    """
    unit_price = chargeable_amount("unit_price * price_factor")
    return (
        checkouts.selectExpr("checkout_id", "posexplode(basket) AS (slot, line)")
        .selectExpr("checkout_id", "slot + 1 AS line_no", "line.*")
        .join(
            products.select("product_id", "unit_price", "is_active"),
            "product_id",
            "left",
        )
        .select("*", *named_columns(problem=first_label(LINE_REJECTION_RULES)))
        .select(
            "*",
            *named_columns(
                unit_price_at_purchase=f"if(problem IS NULL, {unit_price}, NULL)"
            ),
        )
        .select(
            "*",
            *named_columns(line_subtotal=amount("quantity * unit_price_at_purchase")),
        )
        .selectExpr(
            "checkout_id",
            "line_no",
            "product_id",
            "quantity",
            "problem",
            "unit_price_at_purchase",
            "line_subtotal",
            f"if(problem IS NULL, {amount('0')}, NULL) AS line_discount",
            "line_subtotal AS line_total",
        )
    )


def with_charges(checkouts: DataFrame, products: DataFrame) -> DataFrame:
    """Add the priced `lines`, `order_subtotal` and `tax_amount` to deduplicated checkouts.

    Booking is all-or-nothing: `rejection` is 'empty_basket', the problem of the first invalid line, or
    null if the checkout is bookable. Each collected array is bounded by the basket of a single input row.
    """
    line_struct = "struct(line_no, product_id, quantity, unit_price_at_purchase, line_subtotal, line_discount, line_total)"
    baskets = (
        priced_lines(checkouts, products)
        .groupBy("checkout_id")
        .agg(
            *named_columns(
                lines=f"collect_list({line_struct})",
                order_subtotal=amount("sum(line_subtotal)"),
                first_problem="min_by(problem, line_no) FILTER (WHERE problem IS NOT NULL)",
            )
        )
    )
    charge_cols = named_columns(
        tax_amount=chargeable_amount("order_subtotal * tax_rate"),
        rejection="if(lines IS NULL, 'empty_basket', first_problem)",
    )
    return (
        checkouts.join(baskets, "checkout_id", "left")
        .select("*", *charge_cols)
        .drop("first_problem")
    )


def price_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten the checkouts into order lines at catalogue prices, flagging lines that cannot be sold."""
    shop = open_shop(spark, source)
    return priced_lines(distinct_checkouts(shop), shop["products"])


def order_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Return each checkout's subtotal and tax before promotions, or its rejection reason."""
    shop = open_shop(spark, source)
    charge_exprs = {
        name: f"if(rejection IS NULL, {name}, NULL)"
        for name in ("order_subtotal", "tax_amount")
    }
    return with_charges(distinct_checkouts(shop), shop["products"]).select(
        "checkout_id", "rejection", *named_columns(**charge_exprs)
    )
