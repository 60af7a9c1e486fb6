"""Logistic regression helpers for the binary classification models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit, log

from kinlake.runtime import checkpoint

# Partial gradients are summed in task completion order. Rounding each weight to this many decimals
# hides the floating-point noise, so the same examples give the same probabilities.
WEIGHT_DECIMALS = 6

# Solvers normally stop at their convergence tolerance. This limit only guards against non-convergence.
MAX_ITERATIONS = 1000


def require_convergence(iterations: int) -> None:
    """Raise if a solver reached the iteration limit instead of converging."""
    if iterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"The solver did not converge in {MAX_ITERATIONS} iterations."
        )


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def logit(probability: Column) -> Column:
    """Convert a probability strictly between 0 and 1 to log-odds."""
    return log(probability / (1 - probability))


def fit_probability(
    examples: DataFrame, features: Sequence[Column], label_column: str
) -> Column:
    """Fit a model of the boolean ``label_column`` and return its probability as an expression over the features.

    If the training data is empty or has only one class, return the smoothed positive rate instead.
    """
    feature_vector = array_to_vector(
        array(*(feature.cast("double") for feature in features))
    )
    train_df = checkpoint(
        examples.select(
            feature_vector.alias("features"),
            col(label_column).cast("double").alias("label"),
        )
    )
    num_examples, num_positive = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if num_positive in (0, num_examples):
        return lit((num_positive + 1) / (num_examples + 2))

    model = LogisticRegression(regParam=0.001, maxIter=MAX_ITERATIONS, tol=1e-4).fit(
        train_df
    )
    require_convergence(model.summary.totalIterations)
    weights = [
        round(float(weight), WEIGHT_DECIMALS)
        for weight in (model.intercept, *model.coefficients)
    ]
    return sigmoid(
        sum(
            feature * weight
            for feature, weight in zip([lit(1.0), *features], weights, strict=True)
        )
    )
