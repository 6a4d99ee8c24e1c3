"""Monetary amounts and deterministic sums that are independent of row order.

A plain sum of doubles varies in its last digits between runs, which makes tie-breaking in rankings
nondeterministic. Decimals are slow and cannot represent NaN or infinity, both of which occur in
the exports.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

MICROS_PER_UNIT = 1e6
EXACT_INTEGER_LIMIT = 2.0**53


@dataclass(frozen=True, eq=False)
class Money:
    """A fixed-point amount with six decimal places, stored as whole units and millionths.

    Both parts are integer-valued, so sums are exact and partial sums can be merged. The units are
    stored as a double, which is exact up to 9e15, never overflows, and propagates NaN and infinity.
    """

    whole: Column
    millionths: Column

    @classmethod
    def of(cls, amount: Column | str) -> Money:
        """Convert a double, rounding to the nearest millionth with ties away from zero."""
        amount = F.col(amount) if isinstance(amount, str) else amount
        fraction = F.nanvl(amount % 1, F.lit(0.0))
        return cls(
            amount - fraction,
            (fraction * MICROS_PER_UNIT + F.signum(fraction) * 0.5).cast("long"),
        )

    @classmethod
    def unpack(cls, column: str) -> Money:
        """Read an amount from a struct column created by ``pack``."""
        return cls(F.col(f"{column}.whole"), F.col(f"{column}.millionths"))

    def pack(self) -> Column:
        """Combine both parts into a struct column for storage or further aggregation."""
        return F.struct(self.whole.alias("whole"), self.millionths.alias("millionths"))

    def sum(self, over: WindowSpec | None = None) -> Money:
        """Sum over a group or window, ignoring nulls. Return null if there are no values."""
        return self._summed(over).carried()

    def _summed(self, over: WindowSpec | None) -> Money:
        whole = F.sum(self.whole)
        millionths = F.sum(self.millionths)
        if over is None:
            return Money(whole, millionths)
        return Money(whole.over(over), millionths.over(over))

    def carried(self) -> Money:
        """Carry full units from ``millionths`` into ``whole`` to avoid overflow in later steps."""
        micros_per_unit = F.lit(int(MICROS_PER_UNIT))
        carry = F.call_function("div", self.millionths.cast("long"), micros_per_unit)
        return Money(self.whole + carry, self.millionths % micros_per_unit)

    def __add__(self, other: Money) -> Money:
        return Money(self.whole + other.whole, self.millionths + other.millionths)

    def __sub__(self, other: Money) -> Money:
        return Money(self.whole - other.whole, self.millionths - other.millionths)

    def __mul__(self, factor: Column | int) -> Money:
        amount = self.carried()
        return Money(amount.whole * factor, amount.millionths * factor)

    def double(self) -> Column:
        """Convert the amount to a double."""
        amount = (self.whole * MICROS_PER_UNIT + self.millionths) / MICROS_PER_UNIT
        return F.when(F.abs(self.whole) < EXACT_INTEGER_LIMIT, amount).otherwise(
            self.whole
        )


def exact_sum(amount: Column | str, over: WindowSpec | None = None) -> Column:
    """Round each amount to six decimal places and return the exact sum as a double."""
    return Money.of(amount)._summed(over).double()


def finite_or_null(amount: Column | str) -> Column:
    """Replace NaN and infinite amounts with null."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.when(F.abs(amount) < float("inf"), amount)


def net_amount() -> Column:
    """Return the order total after discount. A null discount yields null, not the full total."""
    return F.col("total_amount") * (1 - F.col("discount_pct") / 100)


def line_revenue() -> Column:
    """Return order line revenue before the order-level discount."""
    return F.col("quantity") * F.col("unit_price")
