"""Repeat purchase prediction and customer segmentation."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.analytics import facts
from tallyhouse.functions.columns import literal, named_columns
from tallyhouse.functions.draws import DEFAULT_SEED
from tallyhouse.functions.money import total
from tallyhouse.functions.times import day_of
from tallyhouse.models.convergence import MOST_PASSES, require_convergence
from tallyhouse.models.logistic import fit_probability
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.shop import Source, open_shop

HABIT_FEATURES = (
    "ln(past_orders)",
    "ln(days_since_last)",
    "ln(days_since_first)",
    "log1p(recent_orders)",
)
BEHAVIOUR_FEATURES = (
    "ln(orders)",
    "log1p(greatest(spend, 0))",
    "recency_days",
    "promo_share",
)


def repeat_purchase_model(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = date(2025, 7, 1),
    horizon_days: int = 90,
) -> DataFrame:
    """Predict the probability of reordering within `horizon_days` for each customer who ordered before `cutoff`.

    The model is trained on a snapshot from one horizon earlier, whose labels are fully observed by the
    cutoff. Later orders only populate `ordered_again`, for evaluating the predictions.
    """
    orders = facts.customer_orders(open_shop(spark, source))
    training_data = _habit_features(
        orders, cutoff - timedelta(horizon_days), horizon_days
    )
    probability = fit_probability(training_data, HABIT_FEATURES, "ordered_again")
    return _habit_features(orders, cutoff, horizon_days).select(
        "customer_id",
        "past_orders",
        "ordered_again",
        *named_columns(repeat_probability=probability),
    )


def _habit_features(orders: DataFrame, as_of: date, horizon_days: int) -> DataFrame:
    """Build customer features from orders before `as_of`, and the label from the horizon starting on that date."""
    return (
        orders.select(
            "customer_id",
            *named_columns(
                age=f"datediff({literal(as_of)}, {day_of('order_datetime')})"
            ),
        )
        .filter(f"age > -{horizon_days:d}")
        .groupBy("customer_id")
        .agg(
            *named_columns(
                past_orders="count_if(age > 0)",
                recent_orders=f"count_if(age BETWEEN 1 AND {horizon_days:d})",
                days_since_last="min(age) FILTER (WHERE age > 0)",
                days_since_first="max(age)",
                ordered_again="min(age) <= 0",
            )
        )
        .filter("past_orders > 0")
    )


def customer_behaviour_clusters(
    spark: SparkSession,
    source: Source,
    *,
    clusters: int = 5,
    as_of: date = date(2026, 1, 1),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Segment customers with k-means on standardised frequency, spend, recency and promotion use."""
    shop = open_shop(spark, source)
    customers = materialize(
        facts.with_promotion_use(facts.customer_orders(shop), shop)
        .groupBy("customer_id")
        .agg(
            *named_columns(
                orders="count(*)",
                spend=total("order_total"),
                recency_days=f"datediff({literal(as_of)}, {day_of('max(order_datetime)')})",
                promo_share="avg(used_any_promo)",
            )
        )
    )
    feature_stats = customers.selectExpr(
        *(f"array(avg({x}), stddev_pop({x}))" for x in BEHAVIOUR_FEATURES)
    ).first()
    scaled_features = [
        f"({feature} - ({mean}D)) / {stddev}D"
        for feature, (mean, stddev) in zip(
            BEHAVIOUR_FEATURES, feature_stats, strict=True
        )
        if stddev
    ]
    if not scaled_features:
        return customers.select("*", *named_columns(cluster_no="0"))
    training_data = customers.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(scaled_features)})"))
    )
    model = KMeans(
        k=clusters, seed=seed, maxIter=MOST_PASSES, tol=0.02, predictionCol="cluster_no"
    ).fit(training_data)
    require_convergence("k-means", model.summary.numIter)
    return model.transform(training_data).drop("features")
