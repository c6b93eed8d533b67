"""Portfolio trends and revenue concentration.

Window functions run over monthly or daily aggregates, so the date range bounds partition size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.dates import calendar_parts, month_number
from duebook.functions.payments import is_lapsed, is_overdue, is_paid, sum_premium_where
from duebook.functions.rounding import percent, ratio
from duebook.operators.ordered import OrderedGroups
from duebook.schemas import MONEY_TOTAL
from duebook.sources.scratch import materialize


def premium_growth_by_month(staged: DataFrame) -> DataFrame:
    """Return monthly premium by product, with year-to-date totals and MoM and YoY growth."""
    total_premium = F.col("total_premium")
    monthly_window = Window.partitionBy("product_type").orderBy(
        F.col("year") * 12 + F.col("month")
    )
    ytd_window = Window.partitionBy("product_type", "year").orderBy("month")

    def compute_growth_percent(lag_months: int) -> Column:
        prior_premium = F.sum(total_premium).over(
            monthly_window.rangeBetween(-lag_months, -lag_months)
        )
        return percent(
            total_premium - prior_premium.cast(MONEY_TOTAL), prior_premium, places=1
        )

    return (
        staged.withColumns(calendar_parts(F.col("transaction_date")))
        .groupBy("product_type", "year", "month")
        .agg(F.sum("premium_amount").alias("total_premium"))
        .withColumns(
            {
                "year_to_date_premium": F.sum(total_premium)
                .over(ytd_window)
                .cast(MONEY_TOTAL),
                "month_growth_percent": compute_growth_percent(1),
                "year_growth_percent": compute_growth_percent(12),
            }
        )
    )


def rolling_collection_rate(staged: DataFrame, days: int = 30) -> DataFrame:
    """Return collection metrics by province and date over a trailing window of calendar days."""
    rolling_window = (
        Window.partitionBy("province")
        .orderBy(F.unix_date("transaction_date"))
        .rangeBetween(1 - days, Window.currentRow)
    )
    transaction_count = F.col("transaction_count")
    paid_count = F.col("paid_transactions")
    return (
        staged.groupBy("province", "transaction_date")
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_if(is_paid()).alias("paid_transactions"),
            sum_premium_where(is_overdue()).alias("overdue_amount"),
        )
        .withColumns(
            {
                "transaction_count": F.sum(transaction_count).over(rolling_window),
                "paid_transactions": F.sum(paid_count).over(rolling_window),
                "overdue_amount": F.sum("overdue_amount")
                .over(rolling_window)
                .cast(MONEY_TOTAL),
            }
        )
        .withColumn(
            "paid_rate_percent", percent(paid_count, transaction_count, places=2)
        )
    )


def lapse_cohorts(staged: DataFrame) -> DataFrame:
    """Return monthly persistency (percent not yet lapsed) for policy cohorts by first-seen month.

    A policy counts as lapsed from its first transaction in that status, even if later reinstated.
    """
    transaction_date = F.col("transaction_date")
    cohort_month = F.col("cohort_month")
    lapse_counts_df = (
        staged.groupBy("policy_id")
        .agg(
            F.trunc(F.min(transaction_date), "month").alias("cohort_month"),
            F.min(F.when(is_lapsed(), transaction_date)).alias("lapsed_on"),
        )
        .withColumn(
            "months_since",
            month_number(F.col("lapsed_on")) - month_number(cohort_month),
        )
        .groupBy(cohort_month, "months_since")
        .agg(F.count("*").alias("policies"))
    )
    lapse_entry = F.when(
        F.col("months_since").isNotNull(), F.struct("months_since", "policies")
    )
    cohorts_df = lapse_counts_df.groupBy(cohort_month).agg(
        F.sum("policies").alias("cohort_policies"),
        F.map_from_entries(F.collect_list(lapse_entry)).alias("lapses_per_month"),
    )

    latest_month = staged.agg(month_number(F.max(transaction_date))).scalar()
    newly_lapsed = F.coalesce(
        F.try_element_at("lapses_per_month", "months_since"), F.lit(0)
    )
    cumulative_window = Window.partitionBy(cohort_month).orderBy("months_since")
    cohort_size = F.col("cohort_policies")
    return (
        cohorts_df.withColumn("age", latest_month - month_number(cohort_month))
        .withColumn("months_since", F.explode(F.sequence(F.lit(0), "age")))
        .withColumn("lapsed_policies", F.sum(newly_lapsed).over(cumulative_window))
        .select(cohort_month, "months_since", cohort_size, "lapsed_policies")
        .withColumn(
            "persistency_percent",
            percent(cohort_size - F.col("lapsed_policies"), cohort_size, places=1),
        )
    )


def revenue_concentration(staged: DataFrame) -> DataFrame:
    """Rank customers by revenue, with cumulative revenue and cumulative share of the total."""
    revenue = F.col("total_revenue")
    cumulative_revenue = F.col("cumulative_revenue")
    customers_df = materialize(
        staged.groupBy("customer_id").agg(
            F.count_distinct("policy_id").alias("policies"),
            F.sum("premium_amount").alias("total_revenue"),
        ),
        "customer-revenue",
    )
    return (
        OrderedGroups.of(
            customers_df.withColumn("richest", -revenue), [], ["richest", "customer_id"]
        )
        .with_running_totals(revenue_rank=F.lit(1), cumulative_revenue=revenue)
        .rows()
        .select(
            *customers_df.columns,
            "revenue_rank",
            cumulative_revenue.cast(MONEY_TOTAL),
            ratio(cumulative_revenue, customers_df.agg(F.sum(revenue)).scalar()).alias(
                "cumulative_share"
            ),
        )
    )
