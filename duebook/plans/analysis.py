"""Jobs that read the warehouse and write quality checks, analyses and the dashboard extract."""

from pyspark.sql import DataFrame

from duebook.operators import dashboard, quality, reconciliation, reports
from duebook.operators.star import Mart, StarSchema
from duebook.sources.results import write_result, write_results
from duebook.sources.scratch import freeing_scratch, materialize
from duebook.sources.sizes import coalesce_if_tiny

# These analyses only aggregate, so they can share one pre-aggregated mart summary.
SUMMARY_ANALYSES = (
    reports.portfolio_summary,
    reports.payment_status_summary,
    reports.premium_by_province,
    reports.overdue_share_by_province,
    reports.product_performance,
    reports.payment_status_by_product,
    reports.policy_status_summary,
    reports.payment_priority_summary,
    reports.premium_by_month,
    reports.payment_status_by_month,
    reports.province_product_performance,
    reports.payment_frequency_summary,
    reports.overdue_rate_by_province,
    reports.overdue_rate_by_product,
    reports.executive_kpis,
)

ROW_ANALYSES = (
    reports.high_priority_transactions,
    quality.duplicate_mart_transactions,
    quality.mart_missing_values,
    quality.negative_premiums,
)


def materialize_summary(mart: DataFrame) -> DataFrame:
    """Scan the mart once and materialize the summary shared by all grouped reports."""
    return coalesce_if_tiny(materialize(reports.report_summary(mart), "mart-summary"))


@freeing_scratch()
def run_quality_checks(
    staged: DataFrame, star: StarSchema, mart: Mart, output: str
) -> dict[str, DataFrame]:
    """Write and return the results of all ten quality checks and their ``scorecard``."""
    check_results = write_results(
        quality.run_warehouse_checks(staged, star, mart), output
    )
    return check_results | write_results(
        {"scorecard": quality.scorecard(check_results)}, output
    )


@freeing_scratch()
def run_analyses(
    staged: DataFrame, facts: DataFrame, mart: DataFrame, output: str
) -> dict[str, DataFrame]:
    """Write and return all twenty business and data quality results for a stored mart."""
    summary = materialize_summary(mart)
    results = {
        **{analysis.__name__: analysis(mart) for analysis in ROW_ANALYSES},
        **{analysis.__name__: analysis(summary) for analysis in SUMMARY_ANALYSES},
        "source_reconciliation": reconciliation.source_reconciliation(staged, facts),
    }
    return write_results(results, output)


@freeing_scratch()
def refresh_dashboard(mart: Mart, output: str) -> DataFrame:
    """Overwrite ``dashboard_extract`` in ``output`` and return it."""
    return write_result(
        dashboard.dashboard_extract(mart), f"{output}/dashboard_extract"
    )
