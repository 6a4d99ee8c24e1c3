"""Binary classifier shared by the risk models."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RIDGE_PENALTY = 1e-3


def fit_logistic_regression(
    examples: DataFrame, features: list[Column], label: Column
) -> Column:
    """Fit a logistic regression and return its prediction as an expression over ``features``.

    Features must be finite and non-null. If the training data does not contain both classes, no
    model can be fitted, so every row gets the Laplace-smoothed base rate.
    """
    total, positives = examples.agg(F.count("*"), F.count_if(label)).first()
    if not 0 < positives < total:
        return F.lit((positives + 1) / (total + 2))
    training = examples.select(
        array_to_vector(F.array(*features)).alias("features"),
        label.cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=RIDGE_PENALTY, maxIter=50, tol=1e-4).fit(
        training
    )
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
