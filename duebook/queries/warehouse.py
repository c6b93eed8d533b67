"""Full, single-table and incremental warehouse builds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.operators import history, reports, star
from duebook.operators.skew import join_lookup
from duebook.plans import build, incremental
from duebook.queries.outputs import own_warehouse, results_folder
from duebook.schemas import HIGH
from duebook.session import run_concurrently
from duebook.sources import csv_files
from duebook.sources.tables import (
    CUSTOMERS,
    FACTS,
    POLICIES,
    RAW_FEED,
    STAGED,
    read_star_schema,
)
from duebook.sources.warehouse import (
    CORE_TABLES,
    CURRENT_STATE_MART,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_POLICY,
    FACT_TRANSACTION,
    PAYMENT_MART,
    POLICY_HISTORY,
    Table,
)


def feed_to_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the raw feed, build and check the warehouse, and return overdue share by province."""
    with own_warehouse(spark, output) as warehouse:
        raw_df = RAW_FEED.read(spark, data_dir)
        results = build.feed_to_reports(warehouse, raw_df, results_folder(warehouse))
        return reports.overdue_share_by_province(results[build.MART_SUMMARY])


def load_staging(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the staged extract to CSV, load it into staging, and return the staging table."""
    with own_warehouse(spark, output) as warehouse:
        csv_path = f"{results_folder(warehouse)}/clean_csv"
        csv_files.write_clean_csv(STAGED.read(spark, data_dir), csv_path)
        return build.load_staging(warehouse, csv_path)


def build_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the warehouse from the staged extract, run reports and checks, and return the mart."""
    with own_warehouse(spark, output) as warehouse:
        build.build_warehouse(
            warehouse, STAGED.read(spark, data_dir), results_folder(warehouse)
        )
        return warehouse.read(PAYMENT_MART)


def rebuild_after_stop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate a build interrupted after the dimensions, resume it, and return table row counts.

    The build ID is derived from the input files, so a later call resumes the same build unless
    they have changed.
    """
    staged_df = STAGED.read(spark, data_dir)
    with own_warehouse(
        spark, output, build_id=STAGED.version(spark, data_dir)
    ) as warehouse:
        build.write_staging(warehouse, staged_df)
        build.store_dimensions(warehouse)

        build.build_warehouse(warehouse, staged_df, results_folder(warehouse))
        return build.table_row_counts(warehouse, CORE_TABLES)


def build_dim_customer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the customer dimension built from the staged transactions."""
    return _write_table(
        DIM_CUSTOMER, star.dim_customer(STAGED.read(spark, data_dir)), output
    )


def build_dim_policy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the policy dimension built from the staged transactions."""
    return _write_table(
        DIM_POLICY, star.dim_policy(STAGED.read(spark, data_dir)), output
    )


def build_dim_date(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the date dimension built from the staged transactions."""
    return _write_table(DIM_DATE, star.dim_date(STAGED.read(spark, data_dir)), output)


def build_fact_transaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the fact table built from the staged transactions."""
    return _write_table(
        FACT_TRANSACTION, star.fact_transaction(STAGED.read(spark, data_dir)), output
    )


def build_payment_mart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the payment mart built from the stored star schema."""
    return _write_table(
        PAYMENT_MART, star.payment_mart(read_star_schema(spark, data_dir)), output
    )


def policy_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each policy."""
    return _write_table(
        POLICY_HISTORY, history.policy_history(STAGED.read(spark, data_dir)), output
    )


def current_state_mart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a mart with one row per transaction and the latest dimension attributes."""
    mart_df = history.current_state_mart(STAGED.read(spark, data_dir))
    return _write_table(CURRENT_STATE_MART, mart_df, output)


def upsert_fact_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the staged extract into a working copy of the fact table and return the result."""
    with own_warehouse(spark, output, by_month=True) as warehouse:
        warehouse.replace(FACT_TRANSACTION, FACTS.read(spark, data_dir))
        incremental.upsert_facts(warehouse, STAGED.read(spark, data_dir))
        return warehouse.read(FACT_TRANSACTION)


def upsert_dimensions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest staged attributes into copies of the customer and policy dimensions.

    Returns the upserted policies, each joined to its policyholder's province.
    """
    with own_warehouse(spark, output) as warehouse:
        copy_actions = [
            partial(warehouse.replace, DIM_CUSTOMER, CUSTOMERS.read(spark, data_dir)),
            partial(warehouse.replace, DIM_POLICY, POLICIES.read(spark, data_dir)),
        ]
        run_concurrently(spark, copy_actions)
        incremental.upsert_dimensions(warehouse, STAGED.read(spark, data_dir))
        policy_df = warehouse.read(DIM_POLICY)
        customer_df = warehouse.read(DIM_CUSTOMER)
    return join_lookup(policy_df, customer_df, "customer_id").select(
        *policy_df.columns, "province"
    )


def refresh_mart_months(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the mart, refresh the months in the staged extract, and return monthly totals."""
    with own_warehouse(spark, output, by_month=True) as warehouse:
        build.write_mart(warehouse, read_star_schema(spark, data_dir))
        refreshed_months = incremental.refresh_mart_months(
            warehouse, STAGED.read(spark, data_dir)
        )
        mart_df = warehouse.read(PAYMENT_MART)
    is_refreshed = PAYMENT_MART.month().isin(refreshed_months).alias("refreshed")
    return mart_df.groupBy("year", "month", is_refreshed).agg(
        F.count("*").alias("transaction_count"),
        F.sum("premium_amount").alias("total_premium"),
        F.count_if(F.col("payment_priority") == HIGH).alias(
            "high_priority_transactions"
        ),
    )


def _write_table(table: Table, df: DataFrame, output: str | None) -> DataFrame:
    with own_warehouse(df.sparkSession, output) as warehouse:
        return warehouse.replace(table, df)
