"""Dashboard measures. Revenue is all billed premium, paid or not; rates are based on row counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.payments import is_paid
from duebook.functions.rounding import percent, round_half_up
from duebook.operators.reports import sort_by_measure_desc, with_shares
from duebook.operators.star import Mart
from duebook.operators.subtotals import group_mart, premium_sum, row_count

PLACES = 2

# Maps each dashboard filter column to the flag that is true when no filter is applied to it.
SELECTORS = {
    "province": "all_provinces",
    "product_type": "all_products",
    "payment_frequency": "all_frequencies",
}


def dashboard_kpis(mart: Mart) -> DataFrame:
    """Return one row with the collection paid rate, total revenue and policy count."""
    return _aggregate_by_policy(mart).agg(
        _paid_rate(), _revenue(), F.count("policy_id").alias("total_policies")
    )


def dashboard_extract(mart: Mart) -> DataFrame:
    """Compute the KPIs for every filter combination of province, product and payment frequency.

    Most policies fall in a single cube cell, so their counts are additive. Only those spanning
    multiple cells go through the distinct count, which shuffles each policy eight times.
    """
    policy_id = F.col("policy_id")
    spans_multiple_cells = F.count("*").over(Window.partitionBy(policy_id)) > 1
    policy_count = F.count(F.when(~F.col("spread"), policy_id)) + F.count_distinct(
        F.when(F.col("spread"), policy_id)
    )
    measures = {
        "transaction_count": row_count(),
        "total_revenue": _revenue(),
        "total_policies": policy_count,
        "collection_paid_rate_percent": _paid_rate(),
    }
    return (
        _aggregate_by_policy(mart, *SELECTORS)
        .withColumn("spread", spans_multiple_cells)
        .cube(*SELECTORS)
        .agg(
            *(
                (F.grouping(column) == 1).alias(flag)
                for column, flag in SELECTORS.items()
            ),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select(*SELECTORS.values(), *SELECTORS, *measures)
    )


def payment_frequency_distribution(mart: Mart) -> DataFrame:
    """Return the count and share of all transactions and paid ones by payment frequency."""
    counts_df = group_mart(mart, "payment_frequency", using=["payment_status"]).agg(
        row_count().alias("transaction_count"),
        row_count(is_paid()).alias("paid_transactions"),
    )
    report_df = with_shares(
        counts_df,
        PLACES,
        percent_of_transactions="transaction_count",
        percent_of_paid_transactions="paid_transactions",
    ).select(
        "payment_frequency",
        "transaction_count",
        "percent_of_transactions",
        "paid_transactions",
        "percent_of_paid_transactions",
    )
    return sort_by_measure_desc(report_df, "transaction_count", "payment_frequency")


def province_revenue_share(mart: Mart) -> DataFrame:
    """Return each province's revenue and share of the total, largest first."""
    return _revenue_share(mart, "province")


def product_revenue_share(mart: Mart) -> DataFrame:
    """Return each product's revenue and share of the total, largest first."""
    return _revenue_share(mart, "product_type")


def _revenue_share(mart: Mart, key: str) -> DataFrame:
    revenue_df = group_mart(mart, key).agg(_revenue(), premium_sum().alias("exact"))
    report_df = with_shares(revenue_df, PLACES, percent_of_revenue="exact").drop(
        "exact"
    )
    return sort_by_measure_desc(report_df, "total_revenue", key)


def _aggregate_by_policy(mart: Mart, *keys: str) -> DataFrame:
    return group_mart(mart, "policy_id", *keys, using=["payment_status"]).agg(
        row_count().alias("mart_rows"),
        row_count(is_paid()).alias("paid_rows"),
        premium_sum().alias("premium"),
    )


def _revenue() -> Column:
    return round_half_up(premium_sum(), PLACES).alias("total_revenue")


def _paid_rate() -> Column:
    return percent(F.sum("paid_rows"), row_count(), PLACES).alias(
        "collection_paid_rate_percent"
    )
