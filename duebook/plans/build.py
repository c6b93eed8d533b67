"""Full refresh of the warehouse. Each layer is written, then read back to build the next."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators import checks, cleaning, reports, star
from duebook.plans import analysis, feed
from duebook.schemas import MONEY
from duebook.session import run_concurrently
from duebook.sources import csv_files
from duebook.sources.results import write_results
from duebook.sources.warehouse import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_POLICY,
    FACT_TRANSACTION,
    PAYMENT_MART,
    STAGING,
    Table,
    Warehouse,
)

DIMENSIONS = (
    (DIM_CUSTOMER, star.dim_customer),
    (DIM_POLICY, star.dim_policy),
    (DIM_DATE, star.dim_date),
)

BUILD_REPORTS = (
    reports.mart_premium_by_province,
    reports.mart_overdue_by_province,
    reports.mart_product_performance,
    reports.mart_priority_cases,
)
MART_SUMMARY = "mart_summary"


def write_staging(warehouse: Warehouse, extract: DataFrame) -> DataFrame:
    """Create any missing namespaces and overwrite the staging table with a cleaned extract."""
    warehouse.create_layers()
    return warehouse.replace(STAGING, star.staging(extract))


def load_staging(warehouse: Warehouse, csv_path: str) -> DataFrame:
    """Overwrite the staging table from a clean CSV. An invalid header or value fails the load."""
    return write_staging(warehouse, csv_files.read_clean_csv(warehouse.spark, csv_path))


def store_dimensions(warehouse: Warehouse) -> None:
    """Rebuild the three dimension tables from staging."""
    staged = warehouse.read(STAGING)
    writes = [
        partial(warehouse.replace, table, build_dimension(staged))
        for table, build_dimension in DIMENSIONS
    ]
    run_concurrently(warehouse.spark, writes)


def store_facts(warehouse: Warehouse) -> DataFrame:
    """Rebuild the fact table from staging."""
    return warehouse.replace(
        FACT_TRANSACTION, star.fact_transaction(warehouse.read(STAGING))
    )


def write_mart(warehouse: Warehouse, star_schema: star.StarSchema) -> DataFrame:
    """Rebuild the payment mart from a star schema."""
    return warehouse.replace(PAYMENT_MART, star.payment_mart(star_schema))


def build_tables(warehouse: Warehouse, extract: DataFrame) -> None:
    """Rebuild all six tables. Idempotent, so an interrupted run can be retried without cleanup."""
    write_staging(warehouse, extract)
    steps = (store_dimensions, store_facts)
    run_concurrently(warehouse.spark, [partial(step, warehouse) for step in steps])
    write_mart(warehouse, warehouse.star())


def table_row_counts(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table, read from storage."""
    return checks.row_counts({str(table): warehouse.read(table) for table in tables})


def table_control_totals(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Compute control totals for each table as currently registered in the catalog.

    Returns ``table_name``, ``row_count`` and ``total_premium`` (null if the table has no premiums).
    """

    def compute_totals(table: Table) -> DataFrame:
        df = warehouse.spark.table(warehouse.catalog_name(table))
        premium = (
            "premium_amount"
            if "premium_amount" in df.columns
            else F.lit(None).cast(MONEY)
        )
        return df.agg(
            F.lit(str(table)).alias("table_name"),
            F.count("*").alias("row_count"),
            F.sum(premium).alias("total_premium"),
        )

    return reduce(DataFrame.unionByName, map(compute_totals, tables))


def build_warehouse(
    warehouse: Warehouse, extract: DataFrame, output: str
) -> dict[str, DataFrame]:
    """Refresh the warehouse from a cleaned extract, then run reports and quality checks.

    Writes and returns the four post-build reports, ``layer_row_counts``, the ten check results and
    their ``scorecard``. A failed check does not stop the build. Also returns ``mart_summary``, from
    which other grouped reports can be computed without rescanning the mart.
    """
    build_tables(warehouse, extract)
    summary = analysis.materialize_summary(warehouse.read(PAYMENT_MART))
    results = {report.__name__: report(summary) for report in BUILD_REPORTS}
    layers = (STAGING, FACT_TRANSACTION, PAYMENT_MART)
    results["layer_row_counts"] = table_row_counts(warehouse, layers)
    staged = warehouse.read(STAGING)
    star_schema = warehouse.star()
    written_reports, check_results = run_concurrently(
        warehouse.spark,
        [
            lambda: write_results(results, output),
            lambda: analysis.run_quality_checks(staged, star_schema, summary, output),
        ],
    )
    return written_reports | check_results | {MART_SUMMARY: summary}


def feed_to_reports(
    warehouse: Warehouse,
    raw: DataFrame,
    output: str,
    order: Sequence[str] = cleaning.FEED_ORDER,
) -> dict[str, DataFrame]:
    """Clean a raw feed, write it as CSV and build the warehouse from that extract.

    Returns the results of ``build_warehouse`` and the feed's two quality reports.
    """
    cleaned_feed = feed.clean_feed(raw, output, order)
    return cleaned_feed.reports | build_warehouse(
        warehouse, cleaned_feed.extract, output
    )
