"""Approximate aggregations using bounded-size sketches, built per task and merged by Spark."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_label, month_start
from tillroll.functions.money import finite_or_null
from tillroll.operators.ordering import OrderedGroups

# Sketches of 2**14 entries estimate distinct counts with a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# A frequent-items sketch with this many counters has an error below 0.03% of the row count.
HEAVY_KEY_COUNTERS = 10_000
# Per-task sketches are first merged into this many buckets to avoid a single-task bottleneck.
MERGE_LANES = 64


def monthly_buyer_sketches(enriched_orders: DataFrame) -> DataFrame:
    """Return the order row count and a HyperLogLog sketch of buyers per country and month."""
    monthly_sketches = (
        enriched_orders.where(F.col("order_date").isNotNull())
        .groupBy("country", month_start("order_date").alias("month"))
        .agg(
            F.count("*").alias("order_rows"),
            F.hll_sketch_agg(F.xxhash64("customer_id"), DISTINCT_SKETCH_BITS).alias(
                "buyers"
            ),
        )
    )
    return monthly_sketches.withColumn("month", month_label("month"))


def buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct buyers per country by month, year and overall."""
    periods = F.array(F.col("month"), F.col("month").substr(1, 4), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("country", "period")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers_estimate"),
        )
    )


def order_value_quantiles(enriched_orders: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of finite net order values per country and tier."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = (
        enriched_orders.where(finite_or_null("net_amount").isNotNull())
        .groupBy("country", "customer_tier")
        .agg(
            F.count("*").alias("order_rows"),
            F.percentile_approx(
                "net_amount", list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("at"),
        )
    )
    quantile_cols = {name: F.col("at")[index] for index, name in enumerate(quantiles)}
    return estimates.withColumns(quantile_cols).drop("at")


def find_heavy_hitters(
    df: DataFrame, columns: list[str], min_share: float = 0.0045
) -> DataFrame:
    """Find values with an estimated frequency of at least ``min_share``, without shuffling by key.

    The default differs from both 0.4% and 0.5% by more than the sketch's error bound, so every
    value above 0.5% of its column is reported and none below 0.4%.
    """
    key_values = df.unpivot([], columns, "key_column", "key_value").dropna()
    num_counters = F.lit(HEAVY_KEY_COUNTERS)
    partial_sketches = (
        key_values.withColumn("lane", F.spark_partition_id() % MERGE_LANES)
        .groupBy("key_column", "lane")
        .agg(
            F.count("*").alias("rows"),
            F.call_function("approx_top_k_accumulate", "key_value", num_counters).alias(
                "sketch"
            ),
        )
    )
    merged_sketches = partial_sketches.groupBy("key_column").agg(
        F.sum("rows").alias("total_rows"),
        F.call_function("approx_top_k_combine", "sketch", num_counters).alias("sketch"),
    )
    # Upper bound on how many values can reach ``min_share``, even if all are overestimated.
    max_candidates = F.lit(min(math.ceil(2 / min_share), HEAVY_KEY_COUNTERS))
    top_k = F.inline(F.call_function("approx_top_k_estimate", "sketch", max_candidates))
    return merged_sketches.select(
        "key_column", top_k.alias("key_value", "rows_estimate"), "total_rows"
    ).where(F.col("rows_estimate") >= min_share * F.col("total_rows"))


def category_buyer_overlap(lines: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of buyers for each pair of categories.

    Buyers are aggregated into one theta sketch per category. Only the sketches are joined, with
    one pair per output row.
    """
    sketches = (
        lines.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.theta_sketch_agg(F.xxhash64("customer_id"), DISTINCT_SKETCH_BITS).alias(
                "buyers"
            )
        )
    )
    indexed = (
        OrderedGroups.of(sketches, [], ["category"])
        .with_running_totals(place=F.lit(1))
        .rows
    )
    index = F.col("place_before")
    last_index = F.col("place_total") - 1
    left = indexed.where(index < last_index).select(
        F.explode(F.sequence(index + 1, last_index)).alias("partner"),
        F.col("category").alias("category_a"),
        F.col("buyers").alias("buyers_a"),
    )
    right = indexed.select(
        index.alias("partner"),
        F.col("category").alias("category_b"),
        F.col("buyers").alias("buyers_b"),
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("buyers_a", "buyers_b", DISTINCT_SKETCH_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("buyers_a", "buyers_b")
    )
    return (
        left.join(right, "partner")
        .select(
            "category_a",
            "category_b",
            union_size.alias("either_estimate"),
            intersection_size.alias("both"),
        )
        .withColumn("both_estimate", F.least("both", "either_estimate"))
        .drop("both")
    )
