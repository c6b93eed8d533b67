"""Queries on staged transactions for billing errors, arrears, trends and estimates."""

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import arrears, billing, estimates, history, in_force, trends
from duebook.sources.tables import STAGED


def suspected_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instalments billed again under a different transaction id within three days."""
    return billing.suspected_double_charges(STAGED.read(spark, data_dir))


def premium_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find premiums over ten times, or under a tenth of, their policy's median."""
    return billing.premium_outliers(STAGED.read(spark, data_dir))


def missed_instalments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each policy's billing schedule, based on its payment frequency."""
    return billing.missed_instalments(STAGED.read(spark, data_dir))


def overdue_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate overdue premium by province, product and aging bucket."""
    return arrears.overdue_aging(STAGED.read(spark, data_dir))


def collections_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 customers per province by collection priority."""
    return arrears.collections_worklist(STAGED.read(spark, data_dir))


def overdue_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of two or more overdue instalments per policy, with the policy's next status."""
    return arrears.overdue_streaks(STAGED.read(spark, data_dir))


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers connected by shared policies, with each group's overdue amount."""
    return arrears.linked_customer_groups(STAGED.read(spark, data_dir))


def policy_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute policy status transition frequencies by payment status."""
    return history.status_transitions(STAGED.read(spark, data_dir))


def premium_growth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly premium per product, with year-to-date totals and MoM and YoY growth."""
    return trends.premium_growth_by_month(STAGED.read(spark, data_dir))


def rolling_collection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each province's paid rate and overdue amount over the trailing 30 days."""
    return trends.rolling_collection_rate(STAGED.read(spark, data_dir))


def lapse_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute persistency (share not lapsed) for each monthly policy cohort by months elapsed."""
    return trends.lapse_cohorts(STAGED.read(spark, data_dir))


def in_force_premium_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll in-force premium forward by month: opening, new, revived, changed, ended, closing."""
    return in_force.premium_movement(STAGED.read(spark, data_dir))


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue, with the cumulative share of total revenue."""
    return trends.revenue_concentration(STAGED.read(spark, data_dir))


def approx_distinct_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct policies and customers by province and month, by province, and overall."""
    return estimates.distinct_policies(STAGED.read(spark, data_dir))


def approx_premium_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate premium percentiles per province and product."""
    return estimates.premium_percentiles(STAGED.read(spark, data_dir))
