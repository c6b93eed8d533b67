"""Business rules over the ``payment_status``, ``policy_status`` and ``premium_amount`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.schemas import (
    HIGH,
    LAPSED,
    LOW,
    MEDIUM,
    MONEY_TOTAL,
    OVERDUE,
    PAID,
    PENDING,
    PRIORITIES,
)


def is_paid() -> Column:
    """Whether the payment was collected; false for a null status."""
    return F.col("payment_status").eqNullSafe(PAID)


def is_pending() -> Column:
    """Whether the payment is outstanding but not yet overdue; false for a null status."""
    return F.col("payment_status").eqNullSafe(PENDING)


def is_overdue() -> Column:
    """Whether the payment is overdue; false for a null status."""
    return F.col("payment_status").eqNullSafe(OVERDUE)


def is_lapsed() -> Column:
    """Whether the policy has lapsed; false for a null status."""
    return F.col("policy_status").eqNullSafe(LAPSED)


def payment_priority() -> Column:
    """Return the collection priority.

    HIGH if overdue on a lapsed policy, MEDIUM if otherwise overdue or pending, else LOW.
    """
    return (
        F.when(is_overdue() & is_lapsed(), HIGH)
        .when(is_overdue() | is_pending(), MEDIUM)
        .otherwise(LOW)
    )


def priority_rank(priority: Column) -> Column:
    """Return a sort key that puts the highest priority first."""
    return F.array_position(F.lit(list(PRIORITIES)), priority)


def sum_premium_where(condition: Column) -> Column:
    """Sum the premiums of matching rows as an exact decimal; 0 if no rows match."""
    return F.coalesce(
        F.sum(F.when(condition, F.col("premium_amount"))), F.lit(0).cast(MONEY_TOTAL)
    )
