"""Business reports on the payment mart.

Each report accepts a mart DataFrame, a star schema or a summary from ``report_summary``. Null keys
form their own group, premium measures ignore null amounts, and ties are broken by the grouping keys
for deterministic ordering. Values are rounded to one decimal place, except in post-build reports.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.payments import is_overdue, is_paid, is_pending, priority_rank
from duebook.functions.rounding import percent, ratio, round_half_up, rounded_ratio
from duebook.operators.star import Mart, high_priority_rows
from duebook.operators.subtotals import (
    group_mart,
    premium_sum,
    premium_count,
    row_count,
    summarize,
)
from duebook.schemas import HIGH, MONEY_TOTAL
from duebook.sources.sizes import coalesce_if_tiny, with_reliable_size_estimate

DECIMAL_PLACES = 1


def report_summary(mart: Mart) -> DataFrame:
    """Pre-aggregate the mart into a small summary that any aggregate report can use as input."""
    return summarize(
        mart,
        "province",
        "product_type",
        "policy_status",
        "payment_frequency",
        "year",
        "month",
        "payment_status",
        "payment_priority",
    )


def portfolio_summary(mart: Mart) -> DataFrame:
    """Return one row with the transaction count and the total, mean, min and max premium."""
    return group_mart(mart).agg(
        _total_transactions(), _total_premium(), _average_premium(), *_min_max_premium()
    )


def executive_kpis(mart: Mart) -> DataFrame:
    """Return one row with volume, premium by payment status, high-priority count and paid rate."""
    return group_mart(mart, using=["payment_status", "payment_priority"]).agg(
        _total_transactions(),
        _total_premium(),
        _average_premium(),
        round_half_up(premium_sum(is_paid()), DECIMAL_PLACES).alias("paid_premium"),
        round_half_up(premium_sum(is_overdue()), DECIMAL_PLACES).alias(
            "overdue_premium"
        ),
        round_half_up(premium_sum(is_pending()), DECIMAL_PLACES).alias(
            "pending_premium"
        ),
        row_count(F.col("payment_priority") == HIGH).alias(
            "high_priority_transactions"
        ),
        percent(row_count(is_paid()), row_count(), DECIMAL_PLACES).alias(
            "paid_transaction_rate_percent"
        ),
    )


def premium_by_province(mart: Mart) -> DataFrame:
    """Aggregate transactions and premium by province, highest premium first."""
    return sort_by_measure_desc(
        _premium_volume(mart, "province"), "total_premium", "province"
    )


def product_performance(mart: Mart) -> DataFrame:
    """Return transaction count and total, mean, min and max premium by product, highest total first."""
    report = group_mart(mart, "product_type").agg(
        _transaction_count(), _total_premium(), _average_premium(), *_min_max_premium()
    )
    return sort_by_measure_desc(report, "total_premium", "product_type")


def province_product_performance(mart: Mart) -> DataFrame:
    """Aggregate transactions and premium by province and product, highest premium first."""
    keys = ("province", "product_type")
    return sort_by_measure_desc(_premium_volume(mart, *keys), "total_premium", *keys)


def policy_status_summary(mart: Mart) -> DataFrame:
    """Aggregate transactions and premium by policy status, highest transaction count first."""
    return sort_by_measure_desc(
        _premium_volume(mart, "policy_status"), "transaction_count", "policy_status"
    )


def payment_frequency_summary(mart: Mart) -> DataFrame:
    """Aggregate transactions and premium by payment frequency, highest premium first."""
    return sort_by_measure_desc(
        _premium_volume(mart, "payment_frequency"), "total_premium", "payment_frequency"
    )


def payment_priority_summary(mart: Mart) -> DataFrame:
    """Aggregate transactions and premium by collection priority, highest priority first."""
    return _premium_volume(mart, "payment_priority").orderBy(
        priority_rank(F.col("payment_priority"))
    )


def premium_by_month(mart: Mart) -> DataFrame:
    """Aggregate transactions and premium by calendar month, oldest first."""
    return _premium_volume(mart, "year", "month").orderBy(*_ascending("year", "month"))


def payment_status_summary(mart: Mart) -> DataFrame:
    """Return transaction count, premium and percentage of all transactions by payment status."""
    report = group_mart(mart, "payment_status").agg(
        _transaction_count(), _total_premium()
    )
    report = with_shares(
        report, DECIMAL_PLACES, percentage_of_transactions="transaction_count"
    )
    return sort_by_measure_desc(report, "total_premium", "payment_status")


def payment_status_by_product(mart: Mart) -> DataFrame:
    """Aggregate transactions and premium by product and payment status."""
    report = group_mart(mart, "product_type", "payment_status").agg(
        _transaction_count(), _total_premium()
    )
    return report.orderBy(
        F.asc_nulls_last("product_type"),
        F.desc_nulls_last("total_premium"),
        F.asc_nulls_last("payment_status"),
    )


def payment_status_by_month(mart: Mart) -> DataFrame:
    """Aggregate transactions and premium by calendar month and payment status, oldest first."""
    keys = ("year", "month", "payment_status")
    return (
        group_mart(mart, *keys)
        .agg(_transaction_count(), _total_premium())
        .orderBy(*_ascending(*keys))
    )


def overdue_share_by_province(mart: Mart) -> DataFrame:
    """Return provinces with overdue payments and their share of the overdue total, largest first."""
    report = with_shares(
        _overdue_by_province(mart),
        DECIMAL_PLACES,
        percent_of_overdue_amount="overdue_amount",
    ).withColumn(
        "overdue_amount", round_half_up(F.col("overdue_amount"), DECIMAL_PLACES)
    )
    return sort_by_measure_desc(report, "overdue_amount", "province")


def overdue_rate_by_province(mart: Mart) -> DataFrame:
    """Return the percentage of each province's transactions that are overdue, highest first."""
    return _overdue_rate(mart, "province")


def overdue_rate_by_product(mart: Mart) -> DataFrame:
    """Return the percentage of each product's transactions that are overdue, highest first."""
    return _overdue_rate(mart, "product_type")


def high_priority_transactions(mart: Mart) -> DataFrame:
    """Return overdue payments on lapsed policies, largest first. Does not accept a summary."""
    high_priority_df = high_priority_rows(mart).select(
        "transaction_id",
        "customer_id",
        "policy_id",
        "province",
        "product_type",
        "policy_status",
        "payment_status",
        round_half_up(F.col("premium_amount"), DECIMAL_PLACES).alias("premium_amount"),
        "payment_priority",
    )
    # Rows with equal sort keys land in one task, so spread duplicates by their input partition ID.
    return high_priority_df.orderBy(
        F.desc_nulls_last("premium_amount"),
        *_ascending("transaction_id"),
        F.spark_partition_id()
    )


def mart_premium_by_province(mart: Mart) -> DataFrame:
    """Return the unrounded total premium by province, highest first."""
    return sort_by_measure_desc(
        group_mart(mart, "province").agg(_exact_total_premium()),
        "total_premium",
        "province",
    )


def mart_overdue_by_province(mart: Mart) -> DataFrame:
    """Return the overdue transaction count and unrounded amount by province, highest amount first."""
    return sort_by_measure_desc(
        _overdue_by_province(mart), "overdue_amount", "province"
    )


def mart_product_performance(mart: Mart) -> DataFrame:
    """Return transaction count and unrounded total and mean premium by product, highest total first."""
    report = group_mart(mart, "product_type").agg(
        _transaction_count(), _exact_total_premium(), _exact_average_premium()
    )
    return sort_by_measure_desc(report, "total_premium", "product_type")


def mart_priority_cases(mart: Mart) -> DataFrame:
    """Return transaction count and unrounded premium by collection priority, most urgent first."""
    report = group_mart(mart, "payment_priority").agg(
        _transaction_count(), _exact_total_premium()
    )
    return report.orderBy(priority_rank(F.col("payment_priority")))


def combine_build_reports(mart: Mart) -> DataFrame:
    """Compute the four post-build reports as one table in a single pass over the mart."""
    report_specs = {
        "premium_by_province": ("province", F.lit(True)),
        "overdue_by_province": ("province", is_overdue()),
        "product_performance": ("product_type", F.lit(True)),
        "priority_cases": ("payment_priority", F.lit(True)),
    }
    report_structs = [
        F.struct(
            F.lit(name).alias("report"),
            F.col(key).alias("group_value"),
            condition.alias("covers"),
        )
        for name, (key, condition) in report_specs.items()
    ]
    report_name = F.col("report")
    group_value = F.col("group_value")
    return (
        summarize(
            mart, "province", "product_type", "payment_status", "payment_priority"
        )
        .select("*", F.inline(F.array(*report_structs)))
        .where("covers")
        .groupBy(report_name, group_value)
        .agg(_transaction_count(), _exact_total_premium(), _exact_average_premium())
        .orderBy(
            F.array_position(F.lit(list(report_specs)), report_name),
            F.when(report_name == "priority_cases", priority_rank(group_value)),
            F.desc_nulls_last("total_premium"),
            group_value.asc_nulls_last(),
        )
    )


def sort_by_measure_desc(report: DataFrame, measure: str, *keys: str) -> DataFrame:
    """Sort a report by a measure, descending with nulls last, and then by its keys."""
    return report.orderBy(F.desc_nulls_last(measure), *_ascending(*keys))


def with_shares(report: DataFrame, places: int, **shares: str) -> DataFrame:
    """Add percent-of-total columns, where ``shares`` maps each output name to its source column.

    Uses a scalar subquery because an unpartitioned window would send every group to a single task.
    """
    groups_df = coalesce_if_tiny(with_reliable_size_estimate(report, "report-groups"))
    return groups_df.withColumns(
        {
            name: percent(F.col(column), groups_df.agg(F.sum(column)).scalar(), places)
            for name, column in shares.items()
        }
    )


def _ascending(*keys: str) -> list[Column]:
    return [F.asc_nulls_last(key) for key in keys]


def _premium_volume(mart: Mart, *keys: str) -> DataFrame:
    return group_mart(mart, *keys).agg(
        _transaction_count(), _total_premium(), _average_premium()
    )


def _overdue_by_province(mart: Mart) -> DataFrame:
    return group_mart(mart.where(is_overdue()), "province").agg(
        row_count().alias("overdue_transactions"),
        premium_sum().cast(MONEY_TOTAL).alias("overdue_amount"),
    )


def _overdue_rate(mart: Mart, key: str) -> DataFrame:
    report = group_mart(mart, key, using=["payment_status"]).agg(
        row_count().alias("total_transactions"),
        row_count(is_overdue()).alias("overdue_transactions"),
        percent(row_count(is_overdue()), row_count(), DECIMAL_PLACES).alias(
            "overdue_rate_percent"
        ),
    )
    return sort_by_measure_desc(report, "overdue_rate_percent", key)


def _transaction_count() -> Column:
    return row_count().alias("transaction_count")


def _total_transactions() -> Column:
    return F.coalesce(row_count(), F.lit(0)).alias("total_transactions")


def _total_premium() -> Column:
    return round_half_up(premium_sum(), DECIMAL_PLACES).alias("total_premium")


def _exact_total_premium() -> Column:
    return premium_sum().cast(MONEY_TOTAL).alias("total_premium")


def _average_premium() -> Column:
    return rounded_ratio(premium_sum(), premium_count(), DECIMAL_PLACES).alias(
        "average_premium"
    )


def _exact_average_premium() -> Column:
    return ratio(premium_sum(), premium_count()).alias("average_premium")


def _min_max_premium() -> tuple[Column, Column]:
    return (
        round_half_up(F.min("smallest"), DECIMAL_PLACES).alias("minimum_premium"),
        round_half_up(F.max("largest"), DECIMAL_PLACES).alias("maximum_premium"),
    )
