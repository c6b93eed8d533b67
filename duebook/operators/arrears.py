"""Arrears reports: overdue aging, collections worklists, streaks, cases and customer groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.payments import (
    is_overdue,
    is_pending,
    payment_priority,
    sum_premium_where,
)
from duebook.operators.components import connected_components
from duebook.operators.history import policy_timelines
from duebook.operators.skew import join_lookup
from duebook.schemas import BILLING_ORDER, HIGH, MEDIUM, MONEY_TOTAL
from duebook.sources.sizes import with_reliable_size_estimate

AGE_BUCKET_LIMITS = {"0-30": 30, "31-60": 60, "61-90": 90}
OLDEST_AGE_BUCKET = "91+"

CASE_GAP_DAYS = 45


def overdue_aging(staged_df: DataFrame) -> DataFrame:
    """Aggregate overdue premium by province, product and age as of the latest transaction date."""
    age_days = F.datediff(
        staged_df.agg(F.max("transaction_date")).scalar(), "transaction_date"
    )
    age_bucket = F.coalesce(
        *(
            F.when(F.col("age") <= days, name)
            for name, days in AGE_BUCKET_LIMITS.items()
        ),
        F.lit(OLDEST_AGE_BUCKET),
    )
    return (
        staged_df.where(is_overdue())
        .withColumn("age", age_days)
        .groupBy("province", "product_type", age_bucket.alias("age_bucket"))
        .agg(
            F.count("*").alias("overdue_transactions"),
            F.count_distinct("policy_id").alias("overdue_policies"),
            F.sum("premium_amount").alias("overdue_amount"),
        )
    )


def collections_worklist(
    staged_df: DataFrame, calls_per_province: int = 25
) -> DataFrame:
    """Return the top customers to call per province, by high- then medium-priority amount owed."""
    priority_window = Window.partitionBy("province").orderBy(
        F.desc("high_amount"), F.desc("medium_amount"), "customer_id"
    )
    balances_df = (
        staged_df.where(is_overdue() | is_pending())
        .groupBy("province", "customer_id")
        .agg(
            sum_premium_where(payment_priority() == HIGH).alias("high_amount"),
            sum_premium_where(payment_priority() == MEDIUM).alias("medium_amount"),
            F.count("*").alias("open_transactions"),
            F.min("transaction_date").alias("oldest_open_date"),
        )
    )
    # Spark also applies the rank limit within each task, avoiding a full sort of a large province.
    return (
        balances_df.withColumn("call_rank", F.row_number().over(priority_window))
        .where(F.col("call_rank") <= calls_per_province)
        .select(
            "province",
            F.col("call_rank").cast("long"),
            *balances_df.drop("province").columns,
        )
    )


def overdue_streaks(staged_df: DataFrame, min_length: int = 2) -> DataFrame:
    """Find runs of consecutive overdue instalments per policy and the policy status after each."""
    timelines = policy_timelines(staged_df.withColumn("overdue", is_overdue()))
    status_after_run = F.when(F.col("ends_run"), F.col("next_policy_status"))
    streaks_df = (
        timelines.with_next("policy_status")
        .with_runs("overdue")
        .rows()
        .where("overdue")
        .groupBy("policy_id", "run")
        .agg(
            F.min_by("transaction_id", F.struct(*BILLING_ORDER)).alias(
                "first_transaction_id"
            ),
            F.min("transaction_date").alias("start_date"),
            F.max("transaction_date").alias("end_date"),
            F.count("*").alias("streak_length"),
            F.sum("premium_amount").alias("overdue_amount"),
            F.max(status_after_run).alias("next_policy_status"),
        )
    )
    return streaks_df.where(F.col("streak_length") >= min_length).select(
        "first_transaction_id", *streaks_df.drop("run", "first_transaction_id").columns
    )


def overdue_spans(staged_df: DataFrame, gap_days: int = CASE_GAP_DAYS) -> DataFrame:
    """Bucket each customer's overdue payments into date spans too short to contain two cases.

    This pre-aggregation leaves only a few rows per year to merge, even for the largest customer.
    """
    period = F.floor(F.unix_date("transaction_date") / (gap_days + 1))
    return (
        staged_df.where(is_overdue())
        .groupBy("customer_id", period.alias("period"))
        .agg(
            F.min("transaction_date").alias("opened_on"),
            F.max("transaction_date").alias("last_overdue_on"),
            F.count("*").alias("overdue_transactions"),
            F.sum("premium_amount").alias("overdue_amount"),
        )
        .drop("period")
    )


def merge_cases(spans_df: DataFrame, gap_days: int = CASE_GAP_DAYS) -> DataFrame:
    """Merge each customer's spans or existing cases that overlap or are within ``gap_days``."""
    window = Window.partitionBy("customer_id").orderBy("opened_on", "last_overdue_on")
    max_prev_end = F.max("last_overdue_on").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn(
            "after_gap", F.datediff("opened_on", max_prev_end) > gap_days
        )
        .withColumn("case_no", F.count_if("after_gap").over(window))
        .groupBy("customer_id", "case_no")
        .agg(
            F.min("opened_on").alias("opened_on"),
            F.max("last_overdue_on").alias("last_overdue_on"),
            F.sum("overdue_transactions").alias("overdue_transactions"),
            F.sum("overdue_amount").cast(MONEY_TOTAL).alias("overdue_amount"),
        )
        .drop("case_no")
    )


def linked_customer_groups(staged_df: DataFrame) -> DataFrame:
    """Assign each customer to a group connected by shared or transferred policies.

    The group id is its smallest customer id. Each row includes the group's customer count, policy
    count and total overdue amount, so collections can treat the group as a single account.
    """
    holdings_df = staged_df.groupBy("policy_id", "customer_id").agg(
        sum_premium_where(is_overdue()).alias("overdue")
    )
    holdings_df = with_reliable_size_estimate(holdings_df, "holdings")

    # Linking each policyholder to one representative gives the same components as linking all pairs.
    shared_df = (
        holdings_df.groupBy("policy_id")
        .agg(F.min("customer_id").alias("first_holder"), F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    linked_df = join_lookup(
        holdings_df,
        with_reliable_size_estimate(shared_df, "shared-policies"),
        "policy_id",
    )
    is_edge = F.coalesce(F.col("customer_id") != F.col("first_holder"), F.lit(False))
    components_df = connected_components(
        linked_df.where(is_edge).select("customer_id", "first_holder")
    )

    members_df = (
        linked_df.groupBy("customer_id")
        .agg(F.count_if(~is_edge).alias("policies"), F.sum("overdue").alias("overdue"))
        .join(
            components_df.withColumnRenamed("node", "customer_id"),
            "customer_id",
            "left",
        )
        .withColumn("component", F.coalesce("component", "customer_id"))
    )
    members_df = with_reliable_size_estimate(members_df, "group-members")
    groups_df = members_df.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        F.count("*").alias("group_customers"),
        F.sum("policies").alias("group_policies"),
        F.sum("overdue").cast(MONEY_TOTAL).alias("group_overdue_amount"),
    )
    customers_df = members_df.select("customer_id", "component")
    return join_lookup(customers_df, groups_df, "component").drop("component")
