"""Return risk prediction for new orders."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import finite_or_null
from tillroll.functions.parsing import folded
from tillroll.models.classification import fit_logistic_regression
from tillroll.operators.joins import lookup_join
from tillroll.workspace import materialize, materialize_as_table

# Prior weights, in orders, for smoothing group and buyer return rates towards the global rate.
GROUP_PRIOR_ORDERS = 50
BUYER_PRIOR_ORDERS = 10
NUM_FOLDS = 5


def return_risk(
    orders: DataFrame,
    items: DataFrame,
    returns: DataFrame,
    cutoff: date,
    maturity_days: int = 45,
) -> DataFrame:
    """Train on orders and returns before ``cutoff``, and score the orders on or after it.

    The logistic regression uses the discount, the amount, and target encodings of the order's
    categories, status and buyer. ``was_returned`` is the ground truth, for evaluation only.

    Orders in the last ``maturity_days`` before the cutoff are excluded from training. Their labels
    are immature: most would be negative only because it is too early for a return.
    """
    facts = materialize(_build_order_facts(orders, returns, cutoff, maturity_days))
    labelled, returned = facts.agg(F.count("outcome"), F.count_if("outcome")).first()
    base_rate = (returned + 1) / (labelled + 2)
    encoded = materialize(
        lookup_join(
            lookup_join(
                facts,
                _compute_group_effects(facts, "status", base_rate),
                "status",
                "left",
            ),
            _compute_buyer_effects(facts, base_rate),
            ["customer_id", "fold"],
        )
        .join(_compute_basket_effects(facts, items, base_rate), "order_id", "left")
        .drop("status", "customer_id", "fold")
        .fillna(0.0)
    )
    features = [
        F.col("status_effect"),
        F.col("buyer_effect"),
        F.col("category_effect"),
        F.least(F.greatest("discount_pct", F.lit(0)), F.lit(50)),
        F.log1p(F.abs("total_amount")),
    ]
    probability = fit_logistic_regression(
        encoded.dropna(subset="outcome"), features, F.col("outcome")
    )
    return encoded.where(F.col("order_date") >= cutoff).select(
        "order_id",
        "order_date",
        "was_returned",
        probability.alias("return_probability"),
    )


def _build_order_facts(
    orders: DataFrame, returns: DataFrame, cutoff: date, maturity_days: int
) -> DataFrame:
    """Build one row per dated order. ``outcome`` is the label at the cutoff, null if immature."""
    per_order = orders.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"),
        F.min("customer_id").alias("customer_id"),
        F.min(folded("status")).alias("status"),
        F.max(finite_or_null("total_amount")).alias("total_amount"),
        F.max(finite_or_null("discount_pct")).alias("discount_pct"),
    )
    returned_orders = returns.groupBy("order_id").agg(
        (F.count_if(F.col("return_date") < cutoff) > 0).alias("known_at_cutoff")
    )
    is_mature = F.col("order_date") < cutoff - timedelta(maturity_days)
    return (
        per_order.where(F.col("order_date").isNotNull())
        .join(returned_orders, "order_id", "left")
        .select(
            *per_order.columns,
            F.col("known_at_cutoff").isNotNull().alias("was_returned"),
            F.when(is_mature, F.col("known_at_cutoff").eqNullSafe(True)).alias(
                "outcome"
            ),
            F.when(is_mature, F.pmod(F.hash("order_id"), NUM_FOLDS))
            .otherwise(NUM_FOLDS)
            .alias("fold"),
        )
    )


def _effect(
    returned: Column, labelled: Column, base_rate: float, prior_orders: int
) -> Column:
    """Return the log odds ratio of a group's smoothed return rate to the base rate."""
    rate = (returned + prior_orders * base_rate) / (labelled + prior_orders)
    return F.log(rate / (1 - rate) * ((1 - base_rate) / base_rate))


def _compute_group_effects(
    df: DataFrame, group_col: str, base_rate: float
) -> DataFrame:
    effect = _effect(
        F.count_if("outcome"), F.count("outcome"), base_rate, GROUP_PRIOR_ORDERS
    )
    return materialize_as_table(
        df.groupBy(group_col).agg(effect.alias(f"{group_col}_effect"))
    )


def _compute_buyer_effects(facts: DataFrame, base_rate: float) -> DataFrame:
    """Compute each buyer's effect out of fold to prevent target leakage."""
    fold_counts = facts.groupBy("customer_id", "fold").agg(
        F.count_if("outcome").alias("returned"), F.count("outcome").alias("settled")
    )
    returned, labelled = (
        F.sum(name).over(Window.partitionBy("customer_id")) - F.col(name)
        for name in ("returned", "settled")
    )
    effect = _effect(returned, labelled, base_rate, BUYER_PRIOR_ORDERS)
    return fold_counts.select("customer_id", "fold", effect.alias("buyer_effect"))


def _compute_basket_effects(
    facts: DataFrame, items: DataFrame, base_rate: float
) -> DataFrame:
    """Compute the mean category effect across each order's lines."""
    lines = materialize(
        lookup_join(items, facts, "order_id").select("order_id", "category", "outcome")
    )
    return (
        lookup_join(
            lines, _compute_group_effects(lines, "category", base_rate), "category"
        )
        .groupBy("order_id")
        .agg(F.avg("category_effect").alias("category_effect"))
    )
