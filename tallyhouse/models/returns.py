"""Return risk prediction for order lines."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import literal, named_columns
from tallyhouse.functions.rules import DELIVERED_ORDER
from tallyhouse.models.logistic import fit_probability
from tallyhouse.operators.parallel import map_in_parallel
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.shop import Source, open_shop

# Columns to target-encode, each with its smoothing weight: a pseudo-count of lines at the global return rate.
PRIOR_LINES = {"category_id": 100, "product_id": 100, "customer_id": 30}
# Training lines are hashed into folds 0 to 4 by order id. Lines to be scored use fold 5.
FOLDS = 5


def return_risk_model(
    spark: SparkSession, source: Source, *, cutoff: datetime = datetime(2025, 7, 1)
) -> DataFrame:
    """Train on delivered lines ordered before `cutoff` and predict the return probability of later ones.

    Fits a logistic regression on price and the historical return rates of the line's category, product
    and customer. Training lines use out-of-fold rates to prevent target leakage. `was_returned` is
    included only for evaluating the predictions.
    """
    shop = open_shop(spark, source)
    returned_items = (
        shop["return_items"].selectExpr("order_item_id", "TRUE AS returned").distinct()
    )
    fold = f"if(order_datetime < {literal(cutoff)}, pmod(hash(order_id), {FOLDS}), {FOLDS})"
    orders = (
        shop["store_orders"]
        .filter(DELIVERED_ORDER)
        .select("order_id", "customer_id", *named_columns(fold=fold))
    )
    lines = materialize(
        shop["order_items"]
        .join(orders.hint("merge"), "order_id")
        .join(returned_items, "order_item_id", "left")
        .select(
            "product_id",
            "customer_id",
            "unit_price_at_purchase",
            "fold",
            # Keep the id only for scored lines, since it is the most expensive column to shuffle.
            *named_columns(
                order_item_id=f"if(fold = {FOLDS}, order_item_id, NULL)",
                was_returned="returned IS NOT NULL",
            ),
        )
        .join(
            shop["products"].select("product_id", "category_id").hint("merge"),
            "product_id",
            "left",
        )
    )
    is_training = f"fold < {FOLDS}"
    training_data = lines.filter(is_training)
    (global_rate,) = training_data.selectExpr(
        "(count_if(was_returned) + 1) / (count(*) + 2)"
    ).first()
    encodings = map_in_parallel(
        spark,
        lambda key: materialize(_target_encode(training_data, key, global_rate)),
        PRIOR_LINES,
    )
    # Keep only the rate for each line's fold. Join the small category table last, after the shuffle joins.
    for key, encoding in reversed(encodings.items()):
        lines = lines.join(
            encoding if key == "category_id" else encoding.hint("merge"), key, "left"
        )
        lines = lines.selectExpr(
            "*", f"coalesce({key}_record[fold], 0) AS {key}_rate"
        ).drop(key, f"{key}_record")

    features = [
        "log1p(greatest(unit_price_at_purchase, 0))",
        *(f"{key}_rate" for key in encodings),
    ]
    prediction = named_columns(
        return_probability=fit_probability(
            lines.filter(is_training), features, "was_returned"
        )
    )
    return lines.filter(f"NOT {is_training}").select(
        "order_item_id", "was_returned", *prediction
    )


def _target_encode(lines: DataFrame, key: str, global_rate: float) -> DataFrame:
    """Compute log(smoothed return rate / global rate) per key: once excluding each fold, then over all folds."""
    prior = PRIOR_LINES[key]
    log_ratios = ", ".join(
        f"ln((count_if(was_returned AND fold <> {fold}) / {global_rate}D + {prior}) / (count_if(fold <> {fold}) + {prior}))"
        for fold in range(FOLDS + 1)
    )
    return (
        lines.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(*named_columns(**{f"{key}_record": f"array({log_ratios})"}))
    )
