"""Predict the probability that an instalment goes overdue from its fields and policy history."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.payments import is_lapsed, is_overdue
from duebook.models.logistic import LogisticModel, fit_logistic, smoothed_log_odds
from duebook.operators.skew import join_lookup
from duebook.sources.scratch import materialize

# Smoothing prior: a policy with no history has an overdue rate of one in seven.
PRIOR_OVERDUE, PRIOR_BILLED = 1, 7

_HISTORY_FEATURES = (
    "past_log_odds",
    "overdue_last_time",
    "overdue_time_before",
    "first_instalment",
)


def fit_and_score(staged: DataFrame, cutoff: date) -> DataFrame:
    """Run ``fit`` and ``score``, materializing the daily policy aggregates once for both."""
    daily_df = materialize(policy_days(staged), "policy-days")
    return score(fit(daily_df, cutoff), staged, daily_df, cutoff)


def fit(daily_df: DataFrame, cutoff: date) -> LogisticModel:
    """Fit on the ``policy_days`` rows before the cutoff. Their features leak no future data."""
    train_df = daily_df.where(F.col("transaction_date") < cutoff)
    feature_cols = [*_transaction_features(), *_HISTORY_FEATURES]
    return fit_logistic(
        train_df, feature_cols, F.col("overdue"), F.col("billed") - F.col("overdue")
    )


def score(
    model: LogisticModel, staged: DataFrame, daily_df: DataFrame, cutoff: date
) -> DataFrame:
    """Return the label and predicted probability for each transaction on or after the cutoff.

    Scores use only payment statuses from strictly earlier days, so are available at billing time.
    """
    in_period = F.col("transaction_date") >= cutoff
    join_keys = ["policy_id", "transaction_date"]
    history_df = daily_df.where(in_period).select(*join_keys, *_HISTORY_FEATURES)
    return (
        join_lookup(
            staged.where(in_period), history_df, join_keys, spread_by=["transaction_id"]
        )
        .withColumns(_transaction_features())
        .select(
            "transaction_id",
            is_overdue().alias("is_overdue"),
            model.probability().alias("overdue_probability"),
        )
    )


def policy_days(staged: DataFrame) -> DataFrame:
    """Compute outcome counts, mean features and history features per policy and billing day.

    Aggregating by day first limits each window partition to one row per date, even for hot keys.
    """
    policy_window = Window.partitionBy("policy_id").orderBy("transaction_date")

    def sum_previous_days(column: str) -> Column:
        cumulative_window = policy_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(column).over(cumulative_window) - F.col(column)

    overdue_rate = F.col("overdue") / F.col("billed")
    past_overdue = sum_previous_days("overdue")
    past_billed = sum_previous_days("billed")
    history_exprs = (
        smoothed_log_odds(past_overdue, past_billed, PRIOR_OVERDUE, PRIOR_BILLED),
        F.lag(overdue_rate, 1, 0.0).over(policy_window),
        F.lag(overdue_rate, 2, 0.0).over(policy_window),
        (past_billed == 0).cast("double"),
    )
    return (
        staged.groupBy("policy_id", "transaction_date")
        .agg(
            F.count("*").alias("billed"),
            F.count_if(is_overdue()).alias("overdue"),
            *(
                F.avg(feature).alias(name)
                for name, feature in _transaction_features().items()
            ),
        )
        .withColumns(dict(zip(_HISTORY_FEATURES, history_exprs)))
    )


def _transaction_features() -> dict[str, Column]:
    month_angle = F.month("transaction_date") * (2 * math.pi / 12)
    return {
        "lapsed": is_lapsed().cast("double"),
        "annuity": F.col("product_type").eqNullSafe("Annuity").cast("double"),
        "premium_digits": F.log10(
            F.greatest(F.col("premium_amount").cast("double"), F.lit(1.0))
        ),
        "season_sine": F.sin(month_angle),
        "season_cosine": F.cos(month_angle),
    }
