"""Data quality checks and reconciliations for the stored star schema and its mart."""

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import quality, reconciliation, spelling
from duebook.plans import analysis
from duebook.queries.outputs import output_folder
from duebook.sources.tables import (
    CUSTOMERS,
    DATES,
    FACTS,
    POLICIES,
    STAGED,
    read_star_schema,
)


def warehouse_quality_checks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the ten warehouse quality checks, write their results and return the scorecard."""
    staged = STAGED.read(spark, data_dir)
    star = read_star_schema(spark, data_dir)
    results = analysis.run_quality_checks(
        staged, star, star, output_folder(spark, output)
    )
    return results["scorecard"]


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer ids in the customer dimension."""
    return quality.duplicate_customers(CUSTOMERS.read(spark, data_dir))


def duplicate_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate policy ids in the policy dimension."""
    return quality.duplicate_policies(POLICIES.read(spark, data_dir))


def duplicate_fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction ids in the fact table."""
    return quality.duplicate_fact_transactions(FACTS.read(spark, data_dir))


def fact_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the fact table."""
    return quality.fact_missing_values(FACTS.read(spark, data_dir))


def orphan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows with no match in the customer dimension."""
    return quality.orphan_customers(
        FACTS.read(spark, data_dir), CUSTOMERS.read(spark, data_dir)
    )


def orphan_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows with no match in the policy dimension."""
    return quality.orphan_policies(
        FACTS.read(spark, data_dir), POLICIES.read(spark, data_dir)
    )


def orphan_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows with no match in the date dimension."""
    return quality.orphan_dates(
        FACTS.read(spark, data_dir), DATES.read(spark, data_dir)
    )


def policy_holder_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows billed to a customer who is not the policyholder."""
    facts = FACTS.read(spark, data_dir)
    policies = POLICIES.read(spark, data_dir)
    return quality.policy_holder_mismatches(facts, policies)


def nonpositive_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows with a zero or negative premium."""
    return quality.nonpositive_premiums(FACTS.read(spark, data_dir))


def unexpected_payment_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payment statuses in the fact table other than Paid, Pending and Overdue."""
    return quality.unexpected_payment_statuses(FACTS.read(spark, data_dir))


def unknown_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged products, statuses and frequencies that are not among the accepted values."""
    return spelling.unknown_category_values(STAGED.read(spark, data_dir))


def id_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find padded or lowercase staged ids, which split a customer or policy across keys."""
    return spelling.id_spelling_variants(STAGED.read(spark, data_dir))


def duplicate_mart_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions in the mart."""
    return quality.duplicate_mart_transactions(read_star_schema(spark, data_dir))


def mart_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the mart's required columns, including those from unmatched dimensions."""
    return quality.mart_missing_values(read_star_schema(spark, data_dir))


def negative_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full mart rows that have a negative premium."""
    return quality.negative_premiums(read_star_schema(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the row counts of staging, the fact table and the mart side by side."""
    star = read_star_schema(spark, data_dir)
    return reconciliation.layer_reconciliation(
        STAGED.read(spark, data_dir), star.facts, star
    )


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of staging, the fact table and the mart, as reported after a build."""
    star = read_star_schema(spark, data_dir)
    return reconciliation.layer_row_counts(
        STAGED.read(spark, data_dir), star.facts, star
    )


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of staging and the fact table, and their difference."""
    staged = STAGED.read(spark, data_dir)
    facts = FACTS.read(spark, data_dir)
    return reconciliation.source_reconciliation(staged, facts)


def mart_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how join fan-out on duplicate dimension keys inflates mart rows and premium."""
    tables = (table.read(spark, data_dir) for table in (FACTS, CUSTOMERS, POLICIES))
    return reconciliation.fanout_audit(*tables)


def staging_fact_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row-level differences between staging and the fact table, which row counts can miss."""
    staged = STAGED.read(spark, data_dir)
    facts = FACTS.read(spark, data_dir)
    return reconciliation.staging_fact_differences(staged, facts)
