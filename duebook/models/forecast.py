"""Forecast premium collections by province and product.

Most series are too sparse to estimate their own trend and seasonality, so both are fitted once on
portfolio-wide payment counts, which are unaffected by outlier amounts. Each series' forecast is the
projected count times its typical amount per portfolio payment. The *typical* amount averages the
central quantiles of the series' monthly values, so a one-off outlier such as a misplaced decimal
point is not projected forward, while large payments that recur every month are.

All historical months are used, weighted by payment count with exponential time decay.
"""

from collections.abc import Mapping, Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.dates import month_number
from duebook.functions.payments import is_paid, sum_premium_where
from duebook.schemas import MONEY_TOTAL
from duebook.sources.scratch import materialize

SERIES = ("province", "product_type")

BASELINE_MONTHS = 3
TREND_HALF_LIFE_MONTHS = 24
LEVEL_HALF_LIFE_MONTHS = 6
MIDDLE_QUANTILES = (0.3, 0.4, 0.5, 0.6, 0.7)

# Ridge penalty on trend and seasonality for one month of history. It decays as history grows.
RIDGE = 100.0

_WEIGHT_UNITS = 2**40


def forecast_collections(
    staged: DataFrame, start: date, horizon_months: int = 3
) -> DataFrame:
    """Return monthly actual, forecast and baseline collections per series from ``start``'s month.

    The forecast and baseline use only earlier months. The baseline is the mean of the last three.
    """
    first_day = F.lit(start.replace(day=1))
    offset = F.col("offset")
    monthly_df = materialize(
        staged.where(
            F.col("transaction_date") < F.add_months(first_day, horizon_months)
        )
        .withColumn(
            "offset", month_number(F.col("transaction_date")) - month_number(first_day)
        )
        .groupBy(*SERIES, offset)
        .agg(
            sum_premium_where(is_paid()).alias("paid"),
            F.count_if(is_paid()).alias("payments"),
        ),
        "monthly-collections",
    )

    # Safe to collect to the driver: there is only one row per month.
    counts_df = (
        monthly_df.where((offset < 0) & (F.col("payments") > 0))
        .groupBy(offset)
        .sum("payments")
    )
    payment_counts = dict(counts_df.collect())
    projected_counts = project_payments(payment_counts, range(horizon_months))

    baseline_total = sum(
        _paid_in_month(F.lit(-lag)) for lag in range(1, BASELINE_MONTHS + 1)
    )
    forecasts = [
        F.struct(
            F.add_months(first_day, month).alias("month_start"),
            _paid_in_month(F.lit(month)).alias("actual_paid"),
            (F.col("usual") * projected_counts[month]).alias("forecast_paid"),
            (baseline_total.cast("double") / BASELINE_MONTHS).alias("baseline_paid"),
        )
        for month in range(horizon_months)
    ]
    series_df = monthly_df.groupBy(*SERIES).agg(
        F.min(offset).alias("first_seen"),
        F.map_from_entries(F.collect_list(F.struct(offset, "paid"))).alias(
            "paid_by_month"
        ),
    )
    existing_df = series_df.where(F.col("first_seen") < 0)
    return _with_typical_amount(existing_df, payment_counts).select(
        *SERIES, F.inline(F.array(*forecasts))
    )


def forecast_errors(forecast_df: DataFrame) -> DataFrame:
    """Return one row with the total absolute errors of the forecast and the baseline."""
    return forecast_df.agg(
        *(
            F.sum(F.abs(F.col(f"{name}_paid") - F.col("actual_paid"))).alias(
                f"{name}_error"
            )
            for name in ("forecast", "baseline")
        )
    )


def project_payments(
    history: Mapping[int, float], months: Sequence[int]
) -> list[float]:
    """Extrapolate positive monthly counts using level, trend and yearly seasonality, clipped at 0.

    The same ridge regression handles any length of history; short histories give a near-flat
    forecast.
    """
    if not history:
        return [0.0] * len(months)

    def build_design_matrix(offsets: Sequence[int]) -> np.ndarray:
        years = np.array(offsets) / 12
        angle = 2 * np.pi * years
        return np.column_stack(
            [np.ones(len(years)), years, np.sin(angle), np.cos(angle)]
        )

    weights = _month_weights(history, TREND_HALF_LIFE_MONTHS)
    design = build_design_matrix(list(weights))
    weighted_design = design.T * list(weights.values())
    penalty = np.diag([0, 1, 1, 1]) * RIDGE / sum(weights.values()) ** 3
    counts = [history[month] for month in weights]
    coefficients = np.linalg.solve(
        weighted_design @ design + penalty, weighted_design @ counts
    )
    return np.maximum(build_design_matrix(months) @ coefficients, 0.0).tolist()


def _with_typical_amount(
    series_df: DataFrame, payment_counts: Mapping[int, int]
) -> DataFrame:
    """Add ``usual``: each series' typical amount per portfolio payment since its first month."""
    weights = _month_weights(payment_counts, LEVEL_HALF_LIFE_MONTHS)
    calendar = {
        "offset": list(weights),
        "book_payments": [payment_counts[month] for month in weights],
        "weight": [int(weight * _WEIGHT_UNITS) + 1 for weight in weights.values()],
    }
    columns = (
        F.lit(values).cast("array<long>").alias(name)
        for name, values in calendar.items()
    )
    offset = F.col("offset")
    rate = _paid_in_month(offset).cast("double") / F.col("book_payments")
    quantiles = F.percentile(
        F.when(offset >= F.col("first_seen"), rate),
        list(MIDDLE_QUANTILES),
        F.col("weight"),
    )
    mean = sum(quantiles[i] for i in range(len(MIDDLE_QUANTILES))) / len(
        MIDDLE_QUANTILES
    )
    return (
        series_df.select("*", F.inline_outer(F.arrays_zip(*columns)))
        .groupBy(*SERIES)
        .agg(
            F.greatest(mean, F.lit(0.0)).alias("usual"),
            F.first("paid_by_month").alias("paid_by_month"),
        )
    )


def _paid_in_month(offset: Column) -> Column:
    return F.coalesce(F.try_element_at("paid_by_month", offset), F.lit(0)).cast(
        MONEY_TOTAL
    )


def _month_weights(counts: Mapping[int, float], half_life: float) -> dict[int, float]:
    """Return exponentially decayed counts as weights, in month order and scaled to a max of 1."""
    latest = max(counts, default=0)
    decayed = {
        month: counts[month] * 2 ** ((month - latest) / half_life)
        for month in sorted(counts)
    }
    max_weight = max(decayed.values(), default=1)
    return {month: weight / max_weight for month, weight in decayed.items()}
