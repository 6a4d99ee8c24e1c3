"""Generate refund alerts by joining the returns and orders streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.money import net_amount
from tillroll.operators.joins import lookup_join
from tillroll.sources.schemas import ORDERS, RETURNS
from tillroll.streaming.arrivals import first_arrivals
from tillroll.streaming.history import concerning
from tillroll.streaming.job import BatchTable, StreamJob, Writes

_REFUND_SCHEMA = (
    "order_id string, return_id string, return_date date, refund_amount double"
)
_PAYMENT_SCHEMA = "customer_id string, net_amount double"


class RefundAlerts(StreamJob):
    """Emits an alert when a refund exceeds its order's net amount, whichever arrives first.

    Both sides are stored as narrow tables, and each pair is joined in the micro-batch where its
    later record arrives. Unlike a stateful stream-stream join, this can split a skewed order ID.
    """

    @property
    def alerts(self) -> BatchTable:
        return self._table("alerts", f"{_REFUND_SCHEMA}, {_PAYMENT_SCHEMA}")

    def start(self, raw_returns: DataFrame, raw_orders: DataFrame) -> StreamingQuery:
        refunds = first_arrivals(raw_returns, RETURNS).drop("reason")
        payments = first_arrivals(raw_orders, ORDERS).select(
            "order_id", "customer_id", net_amount().alias("net_amount")
        )
        return self._start(
            refunds=refunds.where("order_id IS NOT NULL AND refund_amount IS NOT NULL"),
            payments=payments.where("net_amount IS NOT NULL"),
        )

    def _writes(self, batch_id: int, refunds: DataFrame, payments: DataFrame) -> Writes:
        refunds_table = self._table("refunds", _REFUND_SCHEMA, cluster_by="order_id")
        payments_table = self._table(
            "payments", f"order_id string, {_PAYMENT_SCHEMA}", cluster_by="order_id"
        )
        earlier_payments = concerning(
            refunds, payments_table.read(before=batch_id), "order_id"
        )
        earlier_refunds = concerning(
            payments, refunds_table.read(before=batch_id), "order_id"
        )
        new_matches = lookup_join(
            refunds, earlier_payments.unionByName(payments), "order_id"
        ).unionByName(lookup_join(earlier_refunds, payments, "order_id"))
        return {
            refunds_table: refunds,
            payments_table: payments,
            self.alerts: new_matches.where(
                F.col("refund_amount") > F.col("net_amount")
            ),
        }
