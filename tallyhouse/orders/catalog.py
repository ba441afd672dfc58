"""Per-store product catalogs and promotion lifecycles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import literal, named_columns
from tallyhouse.functions.money import amount
from tallyhouse.functions.rules import ACTIVE_PRODUCT, MIN_CATALOG_SIZE
from tallyhouse.operators.groups import Groups
from tallyhouse.sources.shop import Source, open_shop


def active_catalog(
    spark: SparkSession, source: Source, *, min_products: int = MIN_CATALOG_SIZE
) -> DataFrame:
    """Number each store's active products and flag whether the store has enough to accept orders."""
    active = open_shop(spark, source)["products"].filter(ACTIVE_PRODUCT)
    active = active.select(
        "product_id", "store_id", *named_columns(unit_price=amount("unit_price"))
    )
    size_columns = named_columns(
        catalog_size="row_count", meets_minimum=f"row_count >= {min_products:d}"
    )
    return (
        Groups.of(active, "store_id")
        .ranked(active, ["product_id"])
        .select(*active.columns, "position", *size_columns)
    )


def with_lifecycle(promotions: DataFrame, horizon: date, as_of: date) -> DataFrame:
    """Add `effective_end` (the end date capped at `horizon`) and the `new_status` derived from it."""
    end_expr = f"least(end_date, {literal(horizon)})"
    status_expr = f"if({end_expr} > {literal(as_of)}, 'active', 'expired')"
    return promotions.select(
        "*", *named_columns(effective_end=end_expr, new_status=status_expr)
    )


def promo_lifecycle(
    spark: SparkSession,
    source: Source,
    *,
    horizon: date = date(2025, 12, 31),
    as_of: date = date(2025, 12, 1),
) -> DataFrame:
    """Cap promotion end dates at the planning `horizon` and recompute their status on the `as_of` date.

    A promotion is active if it ends after `as_of`. The system clock is never read, so reruns are deterministic.
    """
    return with_lifecycle(
        open_shop(spark, source)["promotions"], horizon, as_of
    ).selectExpr(
        "promo_id",
        "effective_end",
        "datediff(effective_end, start_date) AS duration_days",
        "new_status",
        "NOT new_status <=> promo_status AS status_changed",
    )
