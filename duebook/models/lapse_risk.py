"""Predict from payment history the probability that an active policy lapses within a horizon.

The model is trained on earlier portfolio snapshots, whose outcomes were all known by the cutoff,
and is then applied to the snapshot at the cutoff.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.payments import is_lapsed, is_overdue
from duebook.models.logistic import LogisticModel, fit_logistic, smoothed_log_odds
from duebook.models.overdue_risk import PRIOR_BILLED, PRIOR_OVERDUE
from duebook.schemas import ACTIVE, BILLING_ORDER

HORIZON_MONTHS = 6
TRAINING_SNAPSHOTS = 2
RECENT_DAYS = 92


def fit(
    staged: DataFrame,
    cutoff: date,
    horizon_months: int = HORIZON_MONTHS,
    training_snapshots: int = TRAINING_SNAPSHOTS,
) -> LogisticModel:
    """Fit the lapse model on transactions dated before the cutoff.

    Args:
        training_snapshots: maximum number of labelled rows per policy, spaced one horizon apart
            going back from the cutoff. Each snapshot's features cover all earlier history.
    """
    history_df = staged.where(F.col("transaction_date") < cutoff)
    offsets = [-lag * horizon_months for lag in range(1, training_snapshots + 1)]
    train_df = _build_snapshots(history_df, cutoff, offsets, horizon_months)
    lapsed = F.col("lapsed")
    return fit_logistic(
        train_df, list(_features()), lapsed.cast("long"), (~lapsed).cast("long")
    )


def score(
    model: LogisticModel,
    staged: DataFrame,
    cutoff: date,
    horizon_months: int = HORIZON_MONTHS,
) -> DataFrame:
    """Return the lapse label and predicted probability for each policy active at the cutoff."""
    return _build_snapshots(staged, cutoff, [0], horizon_months).select(
        "policy_id", "lapsed", model.probability().alias("lapse_probability")
    )


def _build_snapshots(
    staged: DataFrame, cutoff: date, offsets: Sequence[int], horizon_months: int
) -> DataFrame:
    """Snapshot the active policies at each month offset from the cutoff, in a single pass."""

    def shift_cutoff(months: int) -> Column:
        return F.add_months(F.lit(cutoff), months)

    snapshots = [
        _aggregate_policy_history(
            shift_cutoff(offset), shift_cutoff(offset + horizon_months)
        )
        for offset in offsets
    ]
    return (
        staged.where(
            F.col("transaction_date") < shift_cutoff(max(offsets) + horizon_months)
        )
        .groupBy("policy_id")
        .agg(F.array(*snapshots).alias("records"))
        .select("policy_id", F.inline("records"))
        .where("latest.active")
        .withColumns(
            {name: feature.cast("double") for name, feature in _features().items()}
        )
    )


def _aggregate_policy_history(as_of: Column, horizon_end: Column) -> Column:
    """Aggregate a policy's history before ``as_of`` and flag lapses in ``[as_of, horizon_end)``."""
    transaction_date = F.col("transaction_date")
    is_past = transaction_date < as_of
    is_recent = is_past & (F.datediff(as_of, transaction_date) <= RECENT_DAYS)
    state = F.struct(
        *BILLING_ORDER,
        F.col("policy_status").eqNullSafe(ACTIVE).alias("active"),
        F.col("payment_frequency").eqNullSafe("Monthly").alias("monthly"),
        is_overdue().alias("overdue"),
    )
    return F.struct(
        F.max(F.when(is_past, state)).alias("latest"),
        F.count_if(is_past).alias("billed"),
        F.count_if(is_past & is_overdue()).alias("overdue"),
        F.count_if(is_recent).alias("recently_billed"),
        F.count_if(is_recent & is_overdue()).alias("recently_overdue"),
        F.bool_or(~is_past & (transaction_date < horizon_end) & is_lapsed()).alias(
            "lapsed"
        ),
    )


def _features() -> dict[str, Column]:
    overdue = F.col("overdue")
    billed = F.col("billed")
    return {
        "overdue_log_odds": smoothed_log_odds(
            overdue, billed, PRIOR_OVERDUE, PRIOR_BILLED
        ),
        "recent_overdue": F.col("recently_overdue") / (F.col("recently_billed") + 1),
        "last_overdue": F.col("latest.overdue"),
        "monthly": F.col("latest.monthly"),
        "silent": F.col("recently_billed") == 0,
    }
