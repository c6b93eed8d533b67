"""Business reports and dashboard measures on the payment mart of the stored star schema."""

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import checks, dashboard, reports
from duebook.plans import analysis, build
from duebook.queries.outputs import output_folder, own_warehouse, results_folder
from duebook.sources.tables import STAGED, read_star_schema


def mart_analysis_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the mart and all twenty analyses, and return the row count of each analysis."""
    staged_df = STAGED.read(spark, data_dir)
    star = read_star_schema(spark, data_dir)
    with own_warehouse(spark, output) as warehouse:
        mart_df = build.write_mart(warehouse, star)
        results = analysis.run_analyses(
            staged_df, star.facts, mart_df, results_folder(warehouse)
        )
    return checks.row_counts(results, name_as="analysis")


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the KPIs for every combination of dashboard filters."""
    return analysis.refresh_dashboard(
        read_star_schema(spark, data_dir), output_folder(spark, output)
    )


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolio's transaction count and total, average, minimum and maximum premium."""
    return reports.portfolio_summary(read_star_schema(spark, data_dir))


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs for volume, premium by payment status, high-priority count and paid rate."""
    return reports.executive_kpis(read_star_schema(spark, data_dir))


def premium_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction count and premium by province."""
    return reports.premium_by_province(read_star_schema(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count and total, average, minimum and maximum premium by product."""
    return reports.product_performance(read_star_schema(spark, data_dir))


def province_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction count and premium by province and product."""
    return reports.province_product_performance(read_star_schema(spark, data_dir))


def policy_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction count and premium by policy status."""
    return reports.policy_status_summary(read_star_schema(spark, data_dir))


def payment_frequency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction count and premium by payment frequency."""
    return reports.payment_frequency_summary(read_star_schema(spark, data_dir))


def payment_priority_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction count and premium by collection priority."""
    return reports.payment_priority_summary(read_star_schema(spark, data_dir))


def premium_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction count and premium by month."""
    return reports.premium_by_month(read_star_schema(spark, data_dir))


def payment_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count, premium and share of all transactions by payment status."""
    return reports.payment_status_summary(read_star_schema(spark, data_dir))


def payment_status_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction count and premium by product and payment status."""
    return reports.payment_status_by_product(read_star_schema(spark, data_dir))


def payment_status_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction count and premium by month and payment status."""
    return reports.payment_status_by_month(read_star_schema(spark, data_dir))


def overdue_share_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each province's overdue amount and its share of the overdue total."""
    return reports.overdue_share_by_province(read_star_schema(spark, data_dir))


def overdue_rate_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of transactions that are overdue in each province."""
    return reports.overdue_rate_by_province(read_star_schema(spark, data_dir))


def overdue_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of transactions that are overdue for each product."""
    return reports.overdue_rate_by_product(read_star_schema(spark, data_dir))


def high_priority_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all overdue payments on lapsed policies, sorted by premium descending."""
    return reports.high_priority_transactions(read_star_schema(spark, data_dir))


def mart_premium_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post-build report of unrounded premium by province."""
    return reports.mart_premium_by_province(read_star_schema(spark, data_dir))


def mart_overdue_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post-build report of overdue count and unrounded overdue amount by province."""
    return reports.mart_overdue_by_province(read_star_schema(spark, data_dir))


def mart_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post-build report of count and unrounded total and average premium by product."""
    return reports.mart_product_performance(read_star_schema(spark, data_dir))


def mart_priority_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post-build report of count and unrounded premium by collection priority."""
    return reports.mart_priority_cases(read_star_schema(spark, data_dir))


def mart_build_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four unrounded post-build reports as one DataFrame."""
    return reports.combine_build_reports(read_star_schema(spark, data_dir))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs: paid rate, total revenue and distinct policy count."""
    return dashboard.dashboard_kpis(read_star_schema(spark, data_dir))


def payment_frequency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of all transactions and paid transactions by payment frequency."""
    return dashboard.payment_frequency_distribution(read_star_schema(spark, data_dir))


def province_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each province's revenue and its share of total revenue."""
    return dashboard.province_revenue_share(read_star_schema(spark, data_dir))


def product_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's revenue and its share of total revenue."""
    return dashboard.product_revenue_share(read_star_schema(spark, data_dir))
