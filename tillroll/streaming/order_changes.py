"""Streaming jobs for the order CDC feed, which contains duplicate and out-of-order updates."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.money import net_amount
from tillroll.operators.changes import usable_order_updates, version
from tillroll.sources.schemas import ORDER_UPDATES_SCHEMA
from tillroll.streaming.job import BatchTable, StreamJob, Writes

LATENESS_THRESHOLD = timedelta(hours=24)


class OrderState(StreamJob):
    """Maintains the current state of every order, including deleted orders."""

    @property
    def _changes(self) -> BatchTable:
        schema = (
            "order_id string, update_count long, first_changed_at timestamp_ntz,"
            " last_update_id long, last_changed_at timestamp_ntz, is_deleted boolean,"
            " customer_id string, status string, net_amount double"
        )
        return self._table("order_state", schema)

    def current(self) -> DataFrame:
        return self._changes.latest_rows("order_id")

    def start(self, updates: DataFrame) -> StreamingQuery:
        state = F.struct(
            F.col("update_id").alias("last_update_id"),
            F.col("changed_at").alias("last_changed_at"),
            "is_deleted",
            "customer_id",
            "status",
            net_amount().alias("net_amount"),
        )
        orders = (
            usable_order_updates(updates)
            .dropDuplicates(["update_id"])
            .groupBy("order_id")
            .agg(
                F.count("*").alias("update_count"),
                F.min("changed_at").alias("first_changed_at"),
                F.max_by(state, version()).alias("state"),
            )
        )
        return self._start(changed=orders.select("*", "state.*").drop("state"))

    def _writes(self, batch_id: int, changed: DataFrame) -> Writes:
        return {self._changes: changed}


class HourlyActivity(StreamJob):
    """Counts order changes per event-time hour and writes late updates to a separate table.

    Lateness is derived from each update's ``changed_at`` and ``received_at``. A watermark would
    make it depend on which other updates had already arrived.
    """

    @property
    def _changes(self) -> BatchTable:
        schema = (
            "hour_start timestamp_ntz, on_time_updates long, late_updates long, deletions long,"
            " orders_changed long"
        )
        return self._table("hourly_activity", schema)

    @property
    def late_updates(self) -> BatchTable:
        return self._table("late_updates", ORDER_UPDATES_SCHEMA.toDDL())

    def hours(self) -> DataFrame:
        return self._changes.latest_rows("hour_start")

    def start(self, updates: DataFrame) -> StreamingQuery:
        is_late = F.col("received_at") > F.col("changed_at") + F.lit(LATENESS_THRESHOLD)
        midnight = F.col("changed_at").cast("date").cast("timestamp_ntz")
        hour_start = midnight + F.make_dt_interval(hours=F.hour("changed_at"))

        # Each update emits up to two events: one for the update and one for its order in that hour.
        # A single deduplication then turns the update counts and distinct order count into sums.
        def build_event(kind, identifier):
            return F.struct(
                kind.alias("kind"), identifier.cast("string").alias("identifier")
            )

        kind = (
            F.when(is_late, "late")
            .when(F.col("is_deleted"), "deletion")
            .otherwise("change")
        )
        events = F.array(
            build_event(kind, F.col("update_id")),
            build_event(F.lit("order"), F.when(~is_late, F.col("order_id"))),
        )
        hourly_counts = (
            updates.select(hour_start.alias("hour_start"), F.inline(events))
            .where(F.col("identifier").isNotNull())
            .dropDuplicates()
            .groupBy("hour_start")
            .agg(
                F.count_if(F.col("kind").isin("change", "deletion")).alias(
                    "on_time_updates"
                ),
                F.count_if(F.col("kind") == "late").alias("late_updates"),
                F.count_if(F.col("kind") == "deletion").alias("deletions"),
                F.count_if(F.col("kind") == "order").alias("orders_changed"),
            )
        )
        return self._start(
            hours=hourly_counts,
            late=updates.where(is_late).dropDuplicates(["update_id"]),
        )

    def _writes(self, batch_id: int, hours: DataFrame, late: DataFrame) -> Writes:
        return {self._changes: hours, self.late_updates: late}
