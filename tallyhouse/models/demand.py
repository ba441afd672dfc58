"""Demand forecasting by product category."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import facts
from tallyhouse.functions.columns import double_array_literal, literal, named_columns
from tallyhouse.functions.times import day_of
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.shop import Source, open_shop

# Weekly exponential decay factors for sales volume and for the sales mix, which changes more slowly.
VOLUME_DECAY = 0.7
MIX_DECAY = 0.975

# Decay by whole weeks so that weekdays closer to the forecast start are not overweighted.
WEEKS_AGO = "(-1 - day) DIV 7"
DECAYED_UNITS = f"sum(units * pow({MIX_DECAY}, {WEEKS_AGO}))"


def category_demand_forecast(
    spark: SparkSession,
    source: Source,
    *,
    start: date = date(2025, 10, 1),
    days: int = 28,
) -> DataFrame:
    """Forecast daily units per category for `days` from `start`, alongside actual sales.

    Daily sales per category are noisy, so the forecast is top-down, using exponential smoothing: the
    platform's recent weekly volume, times the weekday's share of a week, times the category's share
    of units. The forecast uses only sales before `start`.
    """
    shop = open_shop(spark, source)
    daily_sales = materialize(
        facts.live_lines(shop)
        .select(
            "product_id",
            "quantity",
            *named_columns(
                day=f"datediff({day_of('order_datetime')}, {literal(start)})"
            ),
        )
        .filter(f"quantity > 0 AND day < {days:d}")
        .join(facts.categorised_products(shop), "product_id")
        .groupBy("category_id", "day")
        .agg(*named_columns(units="sum(quantity)"))
    )
    history = daily_sales.filter("day < 0")
    total_weight = (
        f"(1 - pow({VOLUME_DECAY}, max({WEEKS_AGO}) + 1)) / (1 - {VOLUME_DECAY})"
    )
    weekly_volume, all_units, *weekday_units = history.selectExpr(
        f"sum(units * pow({VOLUME_DECAY}, {WEEKS_AGO})) / ({total_weight})",
        DECAYED_UNITS,
        *(
            f"{DECAYED_UNITS} FILTER (WHERE pmod(day, 7) = {weekday})"
            for weekday in range(7)
        ),
    ).first()
    platform_forecast = double_array_literal(
        weekly_volume * units / all_units if units else 0 for units in weekday_units
    )
    return (
        shop["categories"]
        .select(
            "category_id", *named_columns(day=f"explode(sequence(0, {days - 1:d}))")
        )
        .join(
            history.groupBy("category_id").agg(
                *named_columns(share=f"{DECAYED_UNITS} / {all_units or 1}D")
            ),
            "category_id",
            "left",
        )
        .join(daily_sales, ["category_id", "day"], "left")
        .select(
            "category_id",
            *named_columns(
                forecast_date=f"date_add({literal(start)}, day)",
                actual_units="coalesce(units, 0)",
                forecast_units=f"round(coalesce(share, 0) * {platform_forecast}[day % 7], 4)",
            ),
        )
    )
