"""Backfills that replay a stored table through each streaming job in micro-batches.

To resume an interrupted backfill, pass the same ``output`` folder.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from duebook.queries.outputs import output_folder
from duebook.sources.tables import FACTS, POLICIES, RAW_FEED, STAGED, InputTable
from duebook.streaming import jobs
from duebook.streaming.sources import replay_table


def stream_clean_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the raw feed as a stream and return the cleaned transactions."""
    return _backfill(spark, jobs.clean_feed, RAW_FEED, data_dir, output)


def stream_feed_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the raw feed and return row counts and data quality metrics by ingestion date."""
    return _backfill(spark, jobs.feed_quality, RAW_FEED, data_dir, output)


def stream_monthly_payment_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the monthly payment status report from the transaction stream and return it."""
    return _backfill(spark, jobs.monthly_payment_status, STAGED, data_dir, output)


def stream_high_priority_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the facts and return deduplicated alerts for overdue payments on lapsed policies."""

    def high_priority_alerts(facts_df: DataFrame, path: str) -> jobs.StreamJob:
        return jobs.high_priority_alerts(facts_df, POLICIES.read(spark, data_dir), path)

    return _backfill(spark, high_priority_alerts, FACTS, data_dir, output)


def stream_policy_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each policy's latest status and overdue total, and return the policy state table."""
    return _backfill(spark, jobs.policy_state, STAGED, data_dir, output)


def stream_overdue_cases(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each customer's overdue payments into collection cases and return the cases."""
    return _backfill(spark, jobs.overdue_cases, STAGED, data_dir, output)


def _backfill(
    spark: SparkSession,
    define: Callable[[DataFrame, str], jobs.StreamJob],
    source: InputTable,
    data_dir: str,
    output: str | None,
) -> DataFrame:
    job_dir = f"{output_folder(spark, output)}/{define.__name__}"
    stream_df = replay_table(
        spark, source.path(data_dir), source.schema, f"{job_dir}/replay"
    )
    return define(stream_df, job_dir).catch_up()
