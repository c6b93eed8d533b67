"""Billing errors that pass row-level checks: double charges, misplaced decimals and gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.dates import month_number
from duebook.operators.history import policy_timelines
from duebook.operators.ordered import OrderedGroups
from duebook.operators.skew import join_lookup
from duebook.schemas import BILLING_ORDER, BILLING_PERIOD_MONTHS
from duebook.sources.sizes import with_reliable_size_estimate


def suspected_double_charges(staged_df: DataFrame, within_days: int = 3) -> DataFrame:
    """Find charges with the same policy and amount as one at most ``within_days`` days earlier.

    Each charge is compared with its immediate predecessor, so three equal charges give two rows.
    """
    charges_df = staged_df.where(F.col("premium_amount") > 0)
    days_apart = F.datediff("next_transaction_date", "transaction_date").cast("long")
    return (
        OrderedGroups.of(charges_df, ["policy_id", "premium_amount"], BILLING_ORDER)
        .with_next(*BILLING_ORDER)
        .rows()
        .where(days_apart <= within_days)
        .select(
            F.col("next_transaction_id").alias("transaction_id"),
            "policy_id",
            F.col("next_transaction_date").alias("transaction_date"),
            "premium_amount",
            F.col("transaction_id").alias("previous_transaction_id"),
            days_apart.alias("days_apart"),
        )
    )


def missed_instalments(staged_df: DataFrame) -> DataFrame:
    """Find gaps between a policy's consecutive transactions that exceed its billing period."""
    frequency = F.col("payment_frequency")
    period_months = F.coalesce(
        *(
            F.when(frequency == name, months)
            for name, months in BILLING_PERIOD_MONTHS.items()
        )
    )
    gap = month_number(F.col("next_transaction_date")) - month_number(
        F.col("transaction_date")
    )
    return (
        policy_timelines(staged_df)
        .with_next("transaction_date")
        .rows()
        .where(gap > period_months)
        .select(
            F.col("transaction_id").alias("previous_transaction_id"),
            "policy_id",
            "payment_frequency",
            F.col("transaction_date").alias("previous_date"),
            F.col("next_transaction_date").alias("next_date"),
            F.floor((gap - 1) / period_months).alias("missed_instalments"),
        )
    )


def premium_profiles(staged_df: DataFrame) -> DataFrame:
    """Compute each policy's transaction count and minimum, median and maximum premium.

    The output columns are ``transactions``, ``smallest``, ``median`` and ``largest``. The median
    is derived from cumulative counts of each policy's distinct amounts, so no task has to hold all
    of a policy's amounts in memory.
    """
    amount = F.col("premium_amount")
    occurrences = F.col("copies")
    counts_df = staged_df.groupBy("policy_id", amount).agg(F.count("*").alias("copies"))
    counts_df = with_reliable_size_estimate(counts_df, "premium-counts")
    totals_df = counts_df.groupBy("policy_id").agg(
        F.sum(occurrences).alias("transactions")
    )

    # A sentinel row with a null amount sorts first and starts the running total at minus the
    # policy's transaction count. Each amount adds twice its count, so the total crosses zero at
    # the median.
    steps_df = counts_df.withColumn("step", 2 * occurrences).unionByName(
        totals_df.withColumn("step", -F.col("transactions")), allowMissingColumns=True
    )
    is_median_row = F.col("balance").between(0, F.col("step"))
    return (
        OrderedGroups.of(steps_df, ["policy_id"], ["premium_amount"])
        .with_running_totals(balance=F.col("step"))
        .rows()
        .groupBy("policy_id")
        .agg(
            F.sum(occurrences).alias("transactions"),
            F.min(amount).alias("smallest"),
            F.avg(F.when(is_median_row, amount)).alias("median"),
            F.max(amount).alias("largest"),
        )
    )


def premium_outliers(
    staged_df: DataFrame, factor: int = 10, min_transactions: int = 5
) -> DataFrame:
    """Find premiums more than ``factor`` times above or below their policy's median."""
    median = F.col("median")

    def is_too_high(column: str) -> Column:
        return F.col(column) > median * factor

    def is_too_low(column: str) -> Column:
        return F.col(column) * factor < median

    outlier_policies_df = (
        premium_profiles(staged_df)
        .where((F.col("transactions") >= min_transactions) & (median > 0))
        .where(is_too_high("largest") | is_too_low("smallest"))
        .select("policy_id", median)
    )
    premiums_df = staged_df.select("transaction_id", "policy_id", "premium_amount")
    return (
        join_lookup(
            premiums_df,
            with_reliable_size_estimate(outlier_policies_df, "outlier-policies"),
            "policy_id",
            "inner",
        )
        .where(is_too_high("premium_amount") | is_too_low("premium_amount"))
        .select(
            *premiums_df.columns,
            median.cast("double").alias("median_premium"),
            F.when(is_too_high("premium_amount"), "high")
            .otherwise("low")
            .alias("direction"),
        )
    )
