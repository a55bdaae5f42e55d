"""Deterministic monetary sums that don't depend on row order.

Amounts are summed as integer cents. Doubles represent integers exactly up to 2**53, so this
matches decimal arithmetic for any realistic total while keeping floating-point performance.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint

from parcelstar.functions.columns import as_column


def to_cents(amount: Column | str) -> Column:
    """Convert an amount with at most two decimal places to integer cents, stored as a double."""
    return rint(as_column(amount) * 100)


def money_sum(amount: Column | str) -> Column:
    """Sum amounts to the exact cent, ignoring nulls. Return null if there are no values."""
    return F.sum(to_cents(amount)) / 100
