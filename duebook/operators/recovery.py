"""Measure how much unpaid premium is recovered and how quickly.

Offices report a late payment by resending the transaction as paid. Cleaning keeps only the first
record per id, so these corrections never reach the warehouse and must be read from the raw feed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.dates import utc_day
from duebook.functions.payments import (
    is_overdue,
    is_paid,
    is_pending,
    sum_premium_where,
)
from duebook.operators.cleaning import FEED_ORDER, coerce_id, is_complete, parse_fields
from duebook.operators.ordered import first_per_key
from duebook.schemas import PAYMENT_STATUSES
from duebook.sources.scratch import materialize

_INSTALMENT_KEYS = ["transaction_id", "policy_id", "transaction_date"]


def unpaid_items(raw: DataFrame) -> DataFrame:
    """Return the cleaned overdue and pending transactions with their ``days_to_pay``.

    An item is recovered by the first valid paid record with the same id, policy and date. Days are
    counted from that date to the UTC date the record was received, clamped at zero, and null if no
    such record exists. Join keys are unique on both sides, so a retry storm cannot skew the join.
    """
    status = F.col("payment_status")
    records = parse_fields(coerce_id(raw)).select(
        *FEED_ORDER,
        *_INSTALMENT_KEYS,
        "premium_amount",
        utc_day(F.col("received_at")).alias("received_day"),
        # Invalid records still take part in deduplication, but count as neither unpaid nor paid.
        F.when(is_complete() & status.isin(*PAYMENT_STATUSES), status).alias(
            "payment_status"
        ),
    )
    records = materialize(records, "payment-reports")

    first_records = first_per_key(records, ["transaction_id"], FEED_ORDER)
    unpaid = first_records.where(is_overdue() | is_pending())
    # An unpaid item is the first record for its id, so any payment for that id comes after it.
    paid_on = F.min_by("received_day", "feed_seq").alias("paid_on")
    payments = records.where(is_paid()).groupBy(*_INSTALMENT_KEYS).agg(paid_on)
    days_to_pay = F.datediff("paid_on", "transaction_date")
    return unpaid.join(payments, _INSTALMENT_KEYS, "left").select(
        *_INSTALMENT_KEYS,
        "premium_amount",
        "payment_status",
        F.when(days_to_pay < 0, 0).otherwise(days_to_pay).alias("days_to_pay"),
    )


def recovery_by_month(
    raw: DataFrame, horizons: Sequence[int] = (30, 60, 90)
) -> DataFrame:
    """Aggregate ``unpaid_items`` into unpaid and recovered totals by billing month and status.

    ``recovered_<n>_days`` is the premium paid within each of the ``horizons``. Amounts always come
    from the original transaction, even if the correction reports a different amount.
    """
    days_to_pay = F.col("days_to_pay")
    month = F.trunc("transaction_date", "month").alias("transaction_month")
    return (
        unpaid_items(raw)
        .groupBy(month, "payment_status")
        .agg(
            F.count("*").alias("unpaid_transactions"),
            F.sum("premium_amount").alias("unpaid_amount"),
            F.count(days_to_pay).alias("recovered_transactions"),
            sum_premium_where(days_to_pay.isNotNull()).alias("recovered_amount"),
            *(
                sum_premium_where(days_to_pay <= horizon).alias(
                    f"recovered_{horizon}_days"
                )
                for horizon in horizons
            ),
            F.avg(days_to_pay).alias("average_days_to_pay"),
        )
    )
