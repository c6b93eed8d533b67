"""Partial aggregates (subtotals) of the payment mart, used to compute all grouped reports.

Each subtotal row represents one or more mart rows and has grouping columns plus five measures:
``mart_rows``, ``priced_rows`` (non-null premium count), ``premium``, ``smallest`` and ``largest``.
Subtotals can be rolled up, so one scan of a stored mart serves any number of reports, and reports
on a star schema never need to materialize the full join.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from duebook.functions.payments import payment_priority
from duebook.operators.skew import join_lookup
from duebook.operators.star import Mart, StarSchema
from duebook.sources.sizes import (
    coalesce_if_tiny,
    is_small,
    with_reliable_size_estimate,
)

_ADDITIVE_MEASURES = ("mart_rows", "priced_rows", "premium")
_MEASURES = (*_ADDITIVE_MEASURES, "smallest", "largest")

# Policies are billed about monthly, so pre-aggregating at this grain barely reduces the row count.
_FACT_GRAIN_COLUMNS = frozenset(
    {"month", "date_key", "transaction_date", "transaction_id"}
)


def compute_subtotals(mart: Mart, *columns: str) -> DataFrame:
    """Return partial aggregates by the given mart columns; a group may have multiple rows.

    ``mart`` may also be a ``summarize`` result that includes those columns.
    """
    if isinstance(mart, StarSchema):
        mart = _compute_star_subtotals(mart, columns)
    elif "mart_rows" not in mart.columns:
        mart = _with_row_measures(mart)
    return mart.select(*columns, *_MEASURES)


def summarize(mart: Mart, *columns: str) -> DataFrame:
    """Return exactly one subtotal row per distinct combination of ``columns``."""
    return _merge_subtotals(compute_subtotals(mart, *columns), columns)


def compute_joined_subtotals(
    facts: DataFrame, lookups: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Compute subtotals by ``columns`` for the facts left-joined to each lookup on its key.

    Lookup rows with the same key and attributes collapse into one weighted row, so duplicates scale
    the measures instead of causing fan-out. Before a shuffle join, the facts are pre-aggregated by
    the remaining keys when that is expected to reduce the row count.
    """
    subtotals = _with_row_measures(facts)
    grain = [name for name in columns if name in facts.columns] + list(lookups)
    for key, lookup in lookups.items():
        attributes = [name for name in columns if name in lookup.columns]
        weighted_lookup = _build_weighted_lookup(lookup, key, attributes)
        if not is_small(weighted_lookup) and _FACT_GRAIN_COLUMNS.isdisjoint(grain):
            subtotals = _merge_subtotals(subtotals, grain)
        subtotals = _apply_weights(
            join_lookup(
                subtotals, weighted_lookup, key, keys_from=facts, spread_by=grain
            )
        )
        grain = [name for name in grain if name != key] + attributes
    return subtotals


def group_mart(mart: Mart, *keys: str, using: Sequence[str] = ()) -> GroupedData:
    """Group the mart by ``keys``, retaining the ``using`` columns for conditional aggregates."""
    return compute_subtotals(mart, *keys, *using).groupBy(*keys)


def row_count(condition: Column | None = None) -> Column:
    """Return an aggregate that counts mart rows, optionally only those matching ``condition``."""
    return _sum("mart_rows", condition)


def premium_sum(condition: Column | None = None) -> Column:
    """Return an aggregate for the exact total premium; rows not matching ``condition`` add 0."""
    return _sum("premium", condition)


def premium_count() -> Column:
    """Return an aggregate that counts non-null premiums, the denominator of the mean."""
    return F.sum("priced_rows")


def _sum(measure: str, condition: Column | None) -> Column:
    return F.sum(
        measure if condition is None else F.when(condition, F.col(measure)).otherwise(0)
    )


def _with_row_measures(df: DataFrame) -> DataFrame:
    amount = F.col("premium_amount")
    return df.withColumns(
        {
            "mart_rows": F.lit(1).cast("long"),
            "priced_rows": amount.isNotNull().cast("long"),
            "premium": amount,
            "smallest": amount,
            "largest": amount,
        }
    )


def _build_weighted_lookup(
    lookup: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Deduplicate the lookup by key and attributes, adding each group's row count as ``weight``.

    With no attributes, only duplicate keys affect the result, so only those are kept. A valid
    warehouse has none, which avoids shuffling the facts regardless of the lookup's size.
    """
    projected_df = coalesce_if_tiny(lookup.select(key, *attributes))
    weighted_lookup = projected_df.groupBy(*projected_df.columns).agg(
        F.count("*").alias("weight")
    )
    return (
        weighted_lookup
        if attributes
        else with_reliable_size_estimate(
            weighted_lookup.where(F.col("weight") > 1), "repeated-keys"
        )
    )


def _apply_weights(subtotals: DataFrame) -> DataFrame:
    weight = F.col("weight")
    weighted_measures = {
        name: F.when(weight > 1, F.col(name) * weight).otherwise(F.col(name))
        for name in _ADDITIVE_MEASURES
    }
    return subtotals.withColumns(weighted_measures).drop("weight")


def _merge_subtotals(subtotals: DataFrame, columns: Sequence[str]) -> DataFrame:
    return subtotals.groupBy(*columns).agg(
        *(F.sum(name).alias(name) for name in _ADDITIVE_MEASURES),
        F.min("smallest").alias("smallest"),
        F.max("largest").alias("largest"),
    )


def _compute_star_subtotals(star: StarSchema, columns: Sequence[str]) -> DataFrame:
    if "payment_priority" in columns:
        input_columns = {*columns, "payment_status", "policy_status"} - {
            "payment_priority"
        }
        subtotals = _compute_star_subtotals(star, sorted(input_columns))
        return subtotals.withColumn("payment_priority", payment_priority())

    lookups = star.lookups()
    # Date keys are unique, so the date join can be skipped unless one of its columns is needed.
    if set(columns).isdisjoint(lookups["date_key"].columns):
        del lookups["date_key"]
    return compute_joined_subtotals(star.keyed_facts(), lookups, columns)
