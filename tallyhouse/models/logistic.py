"""Logistic regression that is fitted by MLlib and then scored as a plain SQL expression."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.models.convergence import MOST_PASSES, require_convergence
from tallyhouse.sources.scratch import materialize

REGULARISATION = 1e-3
# Round weights for reproducibility: further digits depend on the order in which partitions are summed.
WEIGHT_DIGITS = 4


def fit_probability(examples: DataFrame, features: Sequence[str], label: str) -> str:
    """Fit the boolean `label` on non-null feature expressions and return its probability as a SQL expression.

    If the examples do not contain both classes, no classifier can be fitted and the smoothed positive
    rate is returned instead.
    """
    features_expr = f"CAST(array({', '.join(features)}) AS ARRAY<DOUBLE>) AS features"
    training_data = materialize(
        examples.selectExpr(features_expr, f"CAST({label} AS DOUBLE) AS label")
    )
    row_count, positive_count = training_data.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if positive_count in (0, row_count):
        return f"{(positive_count + 1) / (row_count + 2)}D"
    model = LogisticRegression(
        regParam=REGULARISATION, maxIter=MOST_PASSES, tol=1e-4
    ).fit(training_data.withColumn("features", array_to_vector(col("features"))))
    require_convergence("the logistic regression", model.summary.totalIterations)
    *weights, intercept = np.round(
        [*model.coefficients.toArray(), model.intercept], WEIGHT_DIGITS
    )
    terms = [
        f"({weight}D) * ({feature})"
        for weight, feature in zip(weights, features, strict=True)
    ]
    return f"1 / (1 + exp(-({intercept}D + {' + '.join(terms)})))"
