"""History derived from change feeds: account versions, as-of tiers and status transitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.parsing import folded
from tillroll.operators.changes import (
    latest,
    usable_customer_updates,
    usable_order_updates,
    version,
)
from tillroll.operators.ordering import OrderedGroups
from tillroll.operators.returns import with_return_flag

TRACKED_ATTRIBUTES = ("country", "customer_tier", "email")
HOUR_SECONDS = 3600


def account_versions(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with one row per version of an account's tracked attributes.

    ``valid_to`` is exclusive, and null on the current version. If an account has several updates
    with the same timestamp, only the last is used.
    """
    changes = usable_customer_updates(updates).select(
        "customer_id",
        "changed_at",
        "update_id",
        F.struct(*TRACKED_ATTRIBUTES).alias("state"),
    )
    deduplicated = latest(changes, "customer_id", "changed_at").drop("update_id")
    versions = (
        OrderedGroups.of(deduplicated, ["customer_id"], ["changed_at"])
        .with_previous(F.col("state"), "previous_state")
        .where(~F.col("state").eqNullSafe(F.col("previous_state")))
        .with_running_totals(versions=F.lit(1))
        .with_next(F.col("changed_at"), "valid_to")
    )
    return versions.rows.select(
        "customer_id",
        (F.col("versions_before") + 1).cast("int").alias("version"),
        "state.*",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )


def return_rates_by_tier_at_order(
    enriched_orders: DataFrame, updates: DataFrame, returns: DataFrame
) -> DataFrame:
    """Compute return rates by the buyer's tier as of the start of the order date.

    Orders that are undated or predate the account's first update fall back to the exported tier.

    A range join on validity periods would pair each of a buyer's orders with each of their
    updates. Instead, both are aggregated by day and unioned into one timeline per buyer, and the
    tier is forward-filled.
    """
    change_date = F.col("changed_at").cast("date")
    after_midnight = F.col("changed_at") > change_date.cast("timestamp_ntz")
    tier_changes = (
        usable_customer_updates(updates)
        .groupBy(
            "customer_id",
            F.date_add(change_date, after_midnight.cast("int")).alias("day"),
        )
        .agg(F.max_by(F.struct("customer_tier"), version()).alias("edit"))
    )
    daily_orders = (
        with_return_flag(enriched_orders, returns)
        .groupBy("customer_id", F.col("order_date").alias("day"), "customer_tier")
        .agg(F.count("*").alias("orders"), F.count_if("was_returned").alias("returned"))
    )
    # Nulls sort first: undated orders precede all updates, and updates precede same-day orders.
    running_window = (
        Window.partitionBy("customer_id")
        .orderBy("day", "orders")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    as_of_tier = F.coalesce(
        F.last("edit", ignorenulls=True).over(running_window), F.struct("customer_tier")
    )
    same_tier = F.col("tier_at_order").eqNullSafe(F.col("customer_tier"))
    return (
        daily_orders.unionByName(tier_changes, allowMissingColumns=True)
        .withColumn("tier_at_order", as_of_tier["customer_tier"])
        .where(F.col("orders").isNotNull())
        .groupBy("tier_at_order")
        .agg(
            F.sum("orders").alias("total_orders"),
            F.sum("returned").alias("returned_orders"),
            (F.sum("returned") / F.sum("orders")).alias("return_rate"),
            F.sum(F.when(same_tier, 0).otherwise(F.col("orders"))).alias(
                "retiered_orders"
            ),
        )
    )


def status_transitions(updates: DataFrame) -> DataFrame:
    """Count order status transitions and measure the time spent in the previous status.

    Statuses are trimmed and lowercased, and deletes map to the status ``(deleted)``. Updates with
    a missing or unchanged status are ignored.
    """
    status = F.when(F.col("is_deleted"), "(deleted)").otherwise(folded("status"))
    status_updates = (
        usable_order_updates(updates)
        .select("order_id", "changed_at", "update_id", status.alias("status"))
        .where(F.col("status") != "")
        .distinct()
    )
    transitions = (
        OrderedGroups.of(status_updates, ["order_id"], ["changed_at", "update_id"])
        .with_previous(F.col("status"), "from_status")
        .where(~F.col("status").eqNullSafe(F.col("from_status")))
        .with_previous(F.col("changed_at"), "since")
    )
    duration_seconds = (F.col("changed_at") - F.col("since")).cast("long")
    return (
        transitions.rows.where(F.col("from_status").isNotNull())
        .groupBy("from_status", F.col("status").alias("to_status"))
        .agg(
            F.count("*").alias("transitions"),
            (F.sum(duration_seconds) / F.count("*") / HOUR_SECONDS).alias("mean_hours"),
            (F.max(duration_seconds) / HOUR_SECONDS).alias("longest_hours"),
        )
    )
