"""Reconciliation checks between the warehouse layers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.operators.skew import join_lookup
from duebook.operators.star import Mart, fact_transaction
from duebook.operators.subtotals import (
    group_mart,
    compute_joined_subtotals,
    premium_sum,
    row_count,
)
from duebook.schemas import FACT, MONEY_TOTAL
from duebook.sources.scratch import materialize
from duebook.sources.warehouse import FACT_TRANSACTION, PAYMENT_MART, STAGING

_COMPARED_COLUMNS = tuple(name for name in FACT.names if name != "transaction_id")


def layer_reconciliation(staged: DataFrame, facts: DataFrame, mart: Mart) -> DataFrame:
    """Return one row with the staging, fact and mart row counts, which should all be equal."""
    counts = (
        group_mart(mart)
        .agg(F.coalesce(row_count(), F.lit(0)).alias("mart_rows"))
        .select(
            _row_count_subquery(staged).alias("staging_rows"),
            _row_count_subquery(facts).alias("fact_rows"),
            "mart_rows",
        )
    )
    return counts.withColumn(
        "staging_vs_fact_diff", F.col("staging_rows") - F.col("fact_rows")
    )


def layer_row_counts(staged: DataFrame, facts: DataFrame, mart: Mart) -> DataFrame:
    """Return the staging, fact and mart row counts as one row per warehouse ``table_name``."""
    count_columns = [
        F.col("staging_rows").alias(str(STAGING)),
        F.col("fact_rows").alias(str(FACT_TRANSACTION)),
        F.col("mart_rows").alias(str(PAYMENT_MART)),
    ]
    return layer_reconciliation(staged, facts, mart).unpivot(
        [], count_columns, "table_name", "row_count"
    )


def source_reconciliation(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Return one row with the staging and fact row counts and their difference."""
    return (
        staged.agg(F.count("*").alias("staging_count"))
        .withColumn("fact_count", _row_count_subquery(facts))
        .withColumn("difference", F.col("staging_count") - F.col("fact_count"))
    )


def fanout_audit(
    facts: DataFrame, customers: DataFrame, policies: DataFrame
) -> DataFrame:
    """Measure the mart's join fan-out from duplicate dimension keys, grouped by matches per fact."""
    match_columns = ["customer_matches", "policy_matches"]
    lookups = {
        "policy_id": policies.groupBy("policy_id").agg(
            F.count("*").alias("policy_matches")
        ),
        "customer_id": customers.groupBy("customer_id").agg(
            F.count("*").alias("customer_matches")
        ),
    }
    fanout = F.greatest("customer_matches", F.lit(1)) * F.greatest(
        "policy_matches", F.lit(1)
    )
    premium = F.coalesce(premium_sum(), F.lit(0))
    return group_mart(
        compute_joined_subtotals(facts, lookups, match_columns).fillna(
            0, match_columns
        ),
        *match_columns,
    ).agg(
        row_count().alias("fact_rows"),
        (row_count() * fanout).alias("mart_rows"),
        premium.cast(MONEY_TOTAL).alias("fact_premium"),
        (premium * fanout).cast(MONEY_TOTAL).alias("mart_premium"),
        (premium * (fanout - 1)).cast(MONEY_TOTAL).alias("excess_premium"),
    )


def staging_fact_differences(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Find transactions that differ between staging and the fact table in their overlapping period.

    The period runs from the earliest staged date to the latest fact date. An id is compared if any
    of its rows, on either side, falls in the period. Full rows are shuffled only for those ids.
    """
    differing_columns = F.concat_ws(
        ",",
        *(
            F.when(~F.col(f"staged.{name}").eqNullSafe(F.col(f"stored.{name}")), name)
            for name in _COMPARED_COLUMNS
        ),
    )
    issue = (
        F.when(F.col("staged").isNull(), "missing_in_staging")
        .when(F.col("stored").isNull(), "missing_in_fact")
        .when(F.col("fact_rows") > 1, "repeated_in_fact")
        .when(F.col("staged") != F.col("stored"), "changed")
    )
    return (
        _build_comparison_pairs(staged, facts)
        .withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select(
            "transaction_id",
            "issue",
            F.when(F.col("issue") == "changed", differing_columns).alias(
                "differing_columns"
            ),
            "fact_rows",
        )
    )


def _build_comparison_pairs(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the ``staged`` row, one ``stored`` row and the ``fact_rows`` count per compared id."""
    key = "transaction_id"
    (start_date,) = staged.agg(F.min("transaction_date")).first()
    (end_date,) = facts.agg(F.max("date_key")).first()
    in_period = F.col("date_key").between(start_date, end_date)
    sides = {"staged": fact_transaction(staged), "stored": facts}
    staged_rows, stored_rows = (
        df.dropna(subset=key).select(
            key, "date_key", F.struct(*_COMPARED_COLUMNS).alias(side)
        )
        for side, df in sides.items()
    )
    combined = staged_rows.unionByName(stored_rows, allowMissingColumns=True)
    in_range = combined.where(in_period)
    out_of_range = combined.where(~in_period.eqNullSafe(True))

    # Few ids have rows both inside and outside the period. Find them using only the key column.
    in_range_ids, out_of_range_ids = (
        df.select(key).distinct() for df in (in_range, out_of_range)
    )
    cross_period_ids = materialize(
        in_range_ids.join(out_of_range_ids, key), "stray-ids"
    )
    rows_to_compare = in_range.union(
        join_lookup(out_of_range, cross_period_ids, key, "left_semi")
    )
    return rows_to_compare.groupBy(key).agg(
        F.count("stored").alias("fact_rows"),
        *(F.first(side, ignorenulls=True).alias(side) for side in sides),
    )


def _row_count_subquery(df: DataFrame) -> Column:
    return df.agg(F.count("*")).scalar()
