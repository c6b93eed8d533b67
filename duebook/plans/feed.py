"""Jobs that turn a raw feed or source files into a clean CSV and two data quality reports."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from duebook.operators import cleaning, deliveries, feed_audit, feed_profile
from duebook.session import run_concurrently
from duebook.sources import csv_files
from duebook.sources.results import write_result, write_results
from duebook.sources.scratch import freeing_scratch

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleanedFeed:
    """The outputs of a cleaning job.

    Attributes:
        extract: the clean CSV read back from storage, with empty strings read as null.
        reports: the stored ``raw_quality_report`` and ``clean_quality_report``.
    """

    extract: DataFrame
    reports: dict[str, DataFrame]

    def transactions(self) -> DataFrame:
        """Return the clean rows with empty strings restored. Safe because no nulls were written."""
        return self.extract.fillna("")


def clean_feed(
    raw: DataFrame,
    output: str,
    order: Sequence[str] = cleaning.FEED_ORDER,
    compression: str | None = None,
) -> CleanedFeed:
    """Profile and clean raw records, using the ``order`` columns as the arrival order.

    Overwrites ``raw_quality_report``, ``clean_csv`` and ``clean_quality_report`` in ``output``. Raw
    metrics are observed during the CSV write, where Spark counts each task once even if retried.
    Clean row and ID counts come from the stored extract. Nulls are counted at write time because
    the CSV does not distinguish them from empty strings.

    Args:
        compression: a codec for the CSV part files, such as ``gzip``; uncompressed by default.
    """
    spark = raw.sparkSession
    csv_path = f"{output}/clean_csv"
    raw_observation = Observation()
    clean_observation = Observation()
    deduplicated_df = feed_profile.deduplicate_with_profile(raw, order)
    profiled_df = deduplicated_df.observe(
        raw_observation, *feed_profile.raw_quality_measures()
    )
    null_count = feed_profile.missing_value_count().alias("remaining_missing_values")
    clean_df = cleaning.drop_incomplete(profiled_df).observe(
        clean_observation, null_count
    )
    csv_files.write_clean_csv(clean_df, csv_path, compression)

    extract = csv_files.read_clean_csv(spark, csv_path)
    deduplicated_count = (
        raw_observation.get["rows_received"]
        - raw_observation.get["duplicate_transaction_ids"]
    )
    clean_report = feed_profile.clean_quality_report(
        extract, deduplicated_count
    ).withColumns(_observed_count_columns(clean_observation))
    raw_report = (
        spark.range(1, numPartitions=1)
        .withColumns(_observed_count_columns(raw_observation))
        .drop("id")
    )
    reports = {"raw_quality_report": raw_report, "clean_quality_report": clean_report}
    return CleanedFeed(extract, write_results(reports, output))


def ingest_lines(lines: DataFrame, output: str) -> DataFrame:
    """Parse source file lines into records. Overwrites ``rejected_lines`` in ``output``."""
    parsed_df, rejected_df = deliveries.parse_lines(lines)
    _quarantine_lines(rejected_df, output)
    return parsed_df


def ingest_files(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Parse the CSV files at ``source`` into records. Overwrites ``rejected_lines``."""
    parsed_df, rejected_df = csv_files.read_raw_csv(spark, source)
    _quarantine_lines(rejected_df, output)
    return parsed_df


@freeing_scratch()
def clean_deliveries(spark: SparkSession, source: str, output: str) -> CleanedFeed:
    """Clean the CSV files at ``source``, handling varying columns, quoting and line endings."""
    return clean_feed(
        ingest_files(spark, source, output), output, deliveries.LINE_ORDER
    )


@freeing_scratch()
def clean_delivered_lines(lines: DataFrame, output: str) -> CleanedFeed:
    """Parse and clean file lines, writing ``rejected_lines`` and the ``clean_feed`` outputs."""
    parsed_df, rejected_df = deliveries.parse_lines(lines)
    cleaned_feed, _ = run_concurrently(
        lines.sparkSession,
        [
            lambda: clean_feed(parsed_df, output, deliveries.LINE_ORDER),
            lambda: _quarantine_lines(rejected_df, output),
        ],
    )
    return cleaned_feed


@freeing_scratch()
def quarantine(
    raw: DataFrame, output: str, order: Sequence[str] = cleaning.FEED_ORDER
) -> DataFrame:
    """Overwrite ``quarantine`` in ``output`` with the records cleaning rejects and the reasons."""
    return write_result(feed_audit.rejected_records(raw, order), f"{output}/quarantine")


def _quarantine_lines(rejected_lines: DataFrame, output: str) -> None:
    observation = Observation()
    path = f"{output}/rejected_lines"
    write_result(rejected_lines.observe(observation, F.count("*").alias("lines")), path)
    if rejected_count := observation.get["lines"]:
        log.warning(
            "%d lines could not be read; they are in %s with the reasons",
            rejected_count,
            path,
        )


def _observed_count_columns(observation: Observation) -> dict[str, Column]:
    return {name: F.lit(count).cast("long") for name, count in observation.get.items()}
