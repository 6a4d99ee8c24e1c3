"""Streaming jobs that process raw orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.calendar import DAYS_PER_WEEK
from tillroll.operators.enrichment import (
    ORDER_PARTITION_COLUMNS,
    enrich_orders,
    with_order_partitions,
)
from tillroll.operators.ingest import rejected_rows
from tillroll.sources.schemas import ORDERS
from tillroll.streaming.arrivals import first_arrivals
from tillroll.streaming.history import clustered, concerning
from tillroll.streaming.job import BatchTable, StreamJob, Writes
from tillroll.workspace import materialize_as_table

_ORDER_VALUES_SCHEMA = (
    "order_date date, status string, total_amount double, discount_pct double,"
    " is_negative_amount boolean"
)
_REJECTED_SCHEMA = (
    "source_table string, record_id string, raw_values array<string>, failed_columns string,"
    " file_name string"
)


class OrderIngest(StreamJob):
    """Routes incoming orders to a cleaned table and a quarantine table."""

    @property
    def cleaned(self) -> BatchTable:
        return self._table(
            "orders", f"order_id string, customer_id string, {_ORDER_VALUES_SCHEMA}"
        )

    @property
    def quarantine(self) -> BatchTable:
        return self._table("quarantine", _REJECTED_SCHEMA)

    def start(self, raw_orders: DataFrame) -> StreamingQuery:
        return self._start(
            orders=first_arrivals(raw_orders, ORDERS),
            rejected=rejected_rows(raw_orders, ORDERS),
        )

    def _writes(self, batch_id: int, orders: DataFrame, rejected: DataFrame) -> Writes:
        return {self.cleaned: orders, self.quarantine: rejected}


class OrderEnrichment(StreamJob):
    """Cleans, enriches and appends incoming orders to a dataset partitioned by year and month."""

    @property
    def dataset(self) -> BatchTable:
        schema = (
            f"customer_id string, order_id string, {_ORDER_VALUES_SCHEMA}, signup_date date,"
            " country string, customer_tier string, email string, net_amount double,"
            " order_year int, order_month int"
        )
        return self._table("orders_enriched", schema, *ORDER_PARTITION_COLUMNS)

    @property
    def quarantine(self) -> BatchTable:
        return self._table("quarantine", _REJECTED_SCHEMA)

    def start(self, raw_orders: DataFrame, customers: DataFrame) -> StreamingQuery:
        """Start the query, materializing the static, cleaned ``customers`` once for all batches."""
        self._customers = materialize_as_table(clustered(customers, "customer_id"))
        return self._start(
            orders=first_arrivals(raw_orders, ORDERS),
            rejected=rejected_rows(raw_orders, ORDERS),
        )

    def _writes(self, batch_id: int, orders: DataFrame, rejected: DataFrame) -> Writes:
        customers = concerning(orders, self._customers, "customer_id")
        enriched = with_order_partitions(enrich_orders(orders, customers))
        return {self.dataset: enriched, self.quarantine: rejected}


class TrailingOrderCounts(StreamJob):
    """Maintains a rolling seven-day order count for each customer and order date.

    State holds one row per customer and week, with daily counts for that week and the six
    preceding days. An order updates at most two rows, however late it arrives, and high-volume
    customers such as resellers are split across weeks to limit skew.
    """

    @property
    def _changes(self) -> BatchTable:
        schema = "customer_id string, order_date date, day_order_count long, rolling_7d_order_count long"
        return self._table("order_counts", schema)

    def counts(self) -> DataFrame:
        return self._changes.latest_rows("customer_id", "order_date")

    def start(self, raw_orders: DataFrame) -> StreamingQuery:
        lookback_days = DAYS_PER_WEEK - 1
        epoch_day = F.unix_date("order_date")
        affected_weeks = F.sequence(
            F.floor(epoch_day / DAYS_PER_WEEK),
            F.floor((epoch_day + lookback_days) / DAYS_PER_WEEK),
        )
        week_start = (F.col("week") * DAYS_PER_WEEK).cast("int")
        daily_counts = {
            offset: F.count_if(epoch_day - week_start == offset)
            for offset in range(-lookback_days, DAYS_PER_WEEK)
        }
        daily_structs = [
            F.struct(
                F.date_from_unix_date(week_start + offset).alias("order_date"),
                daily_counts[offset].alias("day_order_count"),
                sum(daily_counts[offset - lag] for lag in range(DAYS_PER_WEEK)).alias(
                    "rolling_7d_order_count"
                ),
            )
            for offset in range(DAYS_PER_WEEK)
        ]
        changed = (
            first_arrivals(raw_orders, ORDERS)
            .withColumn("week", F.explode(affected_weeks))
            .groupBy("customer_id", "week")
            .agg(F.array(*daily_structs).alias("days"))
            .select("customer_id", F.inline("days"))
            .where(F.col("day_order_count") > 0)
        )
        return self._start(changed=changed)

    def _writes(self, batch_id: int, changed: DataFrame) -> Writes:
        return {self._changes: changed}
