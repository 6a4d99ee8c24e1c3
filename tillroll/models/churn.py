"""Buyer churn prediction."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.models.classification import fit_logistic_regression
from tillroll.workspace import materialize

LOOKBACK_DAYS = (90, 365)


def churn_risk(
    orders: DataFrame, cutoff: date, horizon_days: int = 90, training_snapshots: int = 4
) -> DataFrame:
    """Predict each existing buyer's probability of not ordering in the horizon from ``cutoff``.

    The model trains on ``training_snapshots`` earlier snapshots of all buyers, one horizon apart,
    whose label windows all end by the cutoff. This caps the labelled rows per buyer, and four
    quarters average out seasonality. ``churned`` is the ground truth, for evaluation only.
    """
    as_of_dates = [
        cutoff - timedelta(horizon_days * lag) for lag in range(training_snapshots + 1)
    ]
    snapshots = materialize(build_buyer_snapshots(orders, as_of_dates, horizon_days))
    recency = F.col("recency_days")
    tenure = F.col("tenure_days")
    frequency = F.col("order_days")
    features = [
        F.log1p(recency),
        F.log1p(tenure),
        F.log(frequency),
        # Expected number of orders since the last one, at the buyer's historical order rate.
        F.log1p(recency * frequency / (tenure - recency + horizon_days)),
        *(F.log1p(f"order_days_in_{days}") for days in LOOKBACK_DAYS),
    ]
    is_current = F.col("moment") == cutoff
    probability = fit_logistic_regression(
        snapshots.where(~is_current), features, F.col("churned")
    )
    return snapshots.where(is_current).select(
        "customer_id", "recency_days", "churned", probability.alias("churn_probability")
    )


def build_buyer_snapshots(
    orders: DataFrame, as_of_dates: list[date], horizon_days: int
) -> DataFrame:
    """Build point-in-time features and the ``churned`` label per buyer and as-of date."""
    age_days = F.datediff("moment", "order_date")
    past_age = F.when(age_days > 0, age_days)
    return (
        orders.select("customer_id", "order_date")
        .distinct()
        .withColumn("moment", F.explode(F.lit(as_of_dates)))
        .where(age_days > -horizon_days)
        .groupBy("customer_id", "moment")
        .agg(
            F.min(past_age).alias("recency_days"),
            F.max(past_age).alias("tenure_days"),
            F.count(past_age).alias("order_days"),
            *(
                F.count_if(past_age <= days).alias(f"order_days_in_{days}")
                for days in LOOKBACK_DAYS
            ),
            F.bool_and(age_days > 0).alias("churned"),
        )
        .where(F.col("order_days") > 0)
    )
