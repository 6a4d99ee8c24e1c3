"""Peer-group anomaly detection for customer returns and refunds.

High order volume, or a category such as shoes, produces many legitimate returns. Each order is
therefore compared with its peer group: same main category, buyer tier and order volume bucket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import exact_sum, finite_or_null, line_revenue, net_amount
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import OrderedGroups
from tillroll.workspace import materialize, materialize_as_table

SIGNALS = ("returned_orders", "over_refunded_orders", "repeatedly_refunded_orders")
# Prior weight, in orders, for smoothing a peer group's rate towards the global rate.
PRIOR_ORDERS = 20
# Refunds are rounded to cents, so exceeding the net amount by up to this is not an over-refund.
REFUND_TOLERANCE = 0.01
# Logarithm base for bucketing buyers by order count.
VOLUME_STEP = 4.0


def abuse_scores(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    returns: DataFrame,
    flag_threshold: float = 4.0,
) -> DataFrame:
    """Score all buyers and rank them into a review queue, most anomalous first.

    For each signal, the excess of a buyer's observed count over the peer-group expectation is
    measured as a Poisson deviance. ``abuse_score`` is the square root of the summed deviances. It
    reads roughly as a z-score, and is zero if no signal exceeds its expected count.
    """
    order_counts = materialize(
        _count_orders_by_peer_group(customers, orders, items, returns)
    )
    buyers = (
        _with_expected_counts(order_counts)
        .groupBy("customer_id")
        .agg(
            F.sum("orders").alias("order_count"),
            exact_sum("net").alias("net_spend"),
            exact_sum("refund").alias("refund_total"),
            *(F.sum(name).alias(name) for name in SIGNALS),
            *(
                exact_sum(f"expected_{name}").alias(f"expected_{name}")
                for name in SIGNALS
            ),
        )
    )
    deviances = {
        name: _excess_deviance(F.col(name), F.col(f"expected_{name}"))
        for name in SIGNALS
    }
    top_signal = F.greatest(
        *(
            F.struct(dev.alias("size"), F.lit(name).alias("name"))
            for name, dev in deviances.items()
        )
    )
    scored = buyers.withColumns(
        {
            "abuse_score": F.sqrt(sum(deviances.values())),
            "main_signal": F.when(top_signal["size"] > 0, top_signal["name"]),
        }
    )
    ranked = OrderedGroups.of(scored, [], [F.desc("abuse_score"), "customer_id"])
    return ranked.with_running_totals(buyers=F.lit(1)).rows.select(
        *scored.columns,
        (F.col("abuse_score") >= flag_threshold).alias("flagged"),
        (F.col("buyers_before") + 1).alias("queue_place"),
    )


def _count_orders_by_peer_group(
    customers: DataFrame, orders: DataFrame, items: DataFrame, returns: DataFrame
) -> DataFrame:
    """Count orders and signals per buyer and ``peers`` key (category, tier and volume bucket)."""
    amounts = orders.groupBy("order_id", "customer_id").agg(
        F.max(finite_or_null(net_amount())).alias("net")
    )
    main_categories = items.groupBy("order_id").agg(
        F.max_by(
            "category", F.struct(finite_or_null(line_revenue()), "category")
        ).alias("category")
    )
    refunds = (
        returns.distinct()
        .groupBy("order_id")
        .agg(
            F.count("*").alias("returns"),
            exact_sum(finite_or_null("refund_amount")).alias("refund"),
        )
    )
    conditions = (
        F.col("returns") >= 1,
        F.col("refund") > F.abs("net") + REFUND_TOLERANCE,
        F.col("returns") >= 2,
    )
    order_counts = materialize(
        lookup_join(
            amounts,
            main_categories.join(refunds, "order_id", "full"),
            "order_id",
            "left",
        )
        .groupBy("customer_id", "category")
        .agg(
            F.count("*").alias("orders"),
            *(
                exact_sum(F.coalesce(name, F.lit(0.0))).alias(name)
                for name in ("net", "refund")
            ),
            *(
                F.count_if(condition).alias(name)
                for name, condition in zip(SIGNALS, conditions)
            ),
        )
    )
    tiers = customers.groupBy("customer_id").agg(
        F.min(F.trim("customer_tier")).alias("tier")
    )
    profiles = (
        order_counts.groupBy("customer_id")
        .agg(F.floor(F.log(VOLUME_STEP, F.sum("orders"))).alias("volume"))
        .join(tiers, "customer_id", "left")
    )
    return lookup_join(order_counts, profiles, "customer_id").select(
        *order_counts.columns, F.struct("category", "tier", "volume").alias("peers")
    )


def _with_expected_counts(order_counts: DataFrame) -> DataFrame:
    """Add each signal's expected count, using smoothed leave-one-out peer-group rates.

    A buyer's own orders are excluded so that high-volume buyers do not set their own baseline.
    """
    count_cols = ("orders", *SIGNALS)
    peer_totals = materialize_as_table(
        order_counts.groupBy("peers").agg(
            *(F.sum(name).alias(f"all_{name}") for name in count_cols)
        )
    )
    global_totals = peer_totals.agg(
        *(F.zeroifnull(F.sum(f"all_{n}")).alias(n) for n in count_cols)
    ).first()

    def expected_count(signal: str) -> Column:
        prior = (
            PRIOR_ORDERS * (global_totals[signal] + 1) / (global_totals["orders"] + 2)
        )
        peer_orders = F.col("all_orders") - F.col("orders") + PRIOR_ORDERS
        return (
            F.col("orders")
            * (F.col(f"all_{signal}") - F.col(signal) + prior)
            / peer_orders
        )

    return lookup_join(order_counts, peer_totals, "peers").withColumns(
        {f"expected_{n}": expected_count(n) for n in SIGNALS}
    )


def _excess_deviance(observed: Column, expected: Column) -> Column:
    expected = F.greatest(expected, F.lit(1e-6))
    deviance = 2 * (observed * F.log(observed / expected) - (observed - expected))
    return F.when(observed > expected, F.greatest(deviance, F.lit(0.0))).otherwise(0.0)
