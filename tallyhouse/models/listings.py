"""Category classification for product listings."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import literal, named_columns
from tallyhouse.functions.text import ascii_lower
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.shop import Source, open_shop

WORD_PATTERN = r"[\p{L}\p{M}]+"
# Features that predict the category barely better than chance, such as colours, are excluded from voting.
MIN_RELIABILITY = 0.02


def product_category_model(
    spark: SparkSession, source: Source, *, learn_before: str = "2023-10"
) -> DataFrame:
    """Predict a category for listings that lack one or were not created before `learn_before`.

    A listing's features are its name tokens, store and price bucket. Each feature votes for the
    categories of the training listings that share it, weighted by its reliability: how much more
    often than chance two such listings have the same category. Listings with no reliable feature
    fall back to the most common category.
    """
    shop = open_shop(spark, source)
    categories = shop["categories"].selectExpr(
        "category_id", "category_id AS stored_category_id"
    )
    products = shop["products"].join(categories, "category_id", "left")
    is_training = f"stored_category_id IS NOT NULL AND (CAST(created_date AS STRING) < {literal(learn_before)}) IS TRUE"
    training_data = products.filter(is_training)
    scoring_data = products.filter(f"NOT ({is_training})")

    category_counts = training_data.groupBy("category_id").count()
    most_common, chance_agreement = category_counts.selectExpr(
        "max_by(category_id, struct(count, -category_id))",
        "coalesce(sum(pow(count, 2)) / pow(sum(count), 2), 0)",
    ).first()
    votes = materialize(_feature_votes(training_data, chance_agreement))
    top_categories = (
        _extract_features(scoring_data, "product_id")
        .join(votes, "clue")
        .groupBy("product_id", "category_id")
        .agg(*named_columns(votes="sum(vote)"))
        .groupBy("product_id")
        .agg(*named_columns(winner="max_by(category_id, struct(votes, -category_id))"))
    )
    prediction = "winner" if most_common is None else f"coalesce(winner, {most_common})"
    return scoring_data.join(top_categories, "product_id", "left").select(
        "product_id",
        "stored_category_id",
        *named_columns(predicted_category_id=prediction),
    )


def _feature_votes(training_data: DataFrame, chance_agreement: float) -> DataFrame:
    """Compute each reliable feature's `vote` per category, as a decimal so that sums are order-independent.

    Rows are pre-aggregated, so each window partition has one row per category however common the feature is.
    """
    window = "OVER (PARTITION BY clue)"
    return (
        _extract_features(training_data, "category_id")
        .groupBy("clue", "category_id")
        .count()
        .select(
            "*",
            *named_columns(
                uses=f"sum(count) {window}",
                agreeing_pairs=f"sum(count * (count - 1D)) {window}",
            ),
        )
        .select(
            "*",
            *named_columns(
                reliability=f"(agreeing_pairs + 1) / (uses * (uses - 1D) + 2) - {chance_agreement}D"
            ),
        )
        .filter(f"reliability > {MIN_RELIABILITY}")
        .select(
            "clue",
            "category_id",
            *named_columns(vote="CAST(reliability * count / uses AS DECIMAL(8, 7))"),
        )
    )


def _extract_features(products: DataFrame, id_column: str) -> DataFrame:
    name = ascii_lower("coalesce(product_name, '')")
    tokens = f"array_distinct(regexp_extract_all({name}, {literal(WORD_PATTERN)}, 0))"
    context_features = "array('store ' || store_id, 'price ' || floor(2 * log1p(greatest(unit_price, 0))))"
    return products.select(
        id_column, *named_columns(clue=f"explode(concat({tokens}, {context_features}))")
    )
