"""Queries that clean and audit the offices' raw feed and the broker CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions import parsing
from duebook.operators import (
    arrivals,
    cleaning,
    deliveries,
    feed_audit,
    feed_profile,
    recovery,
)
from duebook.plans import feed
from duebook.queries.outputs import output_folder
from duebook.schemas import CATEGORY_FIELDS, TRANSACTION_FIELDS
from duebook.sources.tables import FEED_LINES, RAW_FEED


def clean_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned feed to CSV, profiling it before and after; return the clean rows."""
    cleaned = feed.clean_feed(
        RAW_FEED.read(spark, data_dir), output_folder(spark, output)
    )
    return cleaned.transactions()


def clean_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the broker files, write the result to CSV and return the rows read back from it."""
    lines = FEED_LINES.read(spark, data_dir)
    return feed.clean_delivered_lines(lines, output_folder(spark, output)).extract


def read_raw_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the broker files into raw fields, quarantining unparseable lines."""
    return feed.ingest_lines(
        FEED_LINES.read(spark, data_dir), output_folder(spark, output)
    )


def rejected_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparseable lines in the broker files with their rejection reasons."""
    _, rejected = deliveries.parse_lines(FEED_LINES.read(spark, data_dir))
    return rejected


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by transaction id, keeping the first record received."""
    deduplicated = cleaning.dedup_keep_first(RAW_FEED.read(spark, data_dir))
    return deduplicated.select("feed_seq", *TRANSACTION_FIELDS)


def standardize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and title-case the five category fields of every record."""
    standardized = cleaning.standardize_text(RAW_FEED.read(spark, data_dir))
    return standardized.select("feed_seq", *CATEGORY_FIELDS)


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's parsed date, its ``yyyy-MM-dd`` string and the parse status."""
    raw_date = F.col("transaction_date")
    return RAW_FEED.read(spark, data_dir).select(
        "feed_seq",
        parsing.parse_date(raw_date).alias("transaction_date"),
        parsing.format_date(parsing.parse_date(raw_date)).alias("date_text"),
        parsing.date_parse_status(raw_date).alias("outcome"),
    )


def coerce_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's premium as a decimal, with the parse status."""
    raw_premium = F.col("premium_amount")
    return RAW_FEED.read(spark, data_dir).select(
        "feed_seq",
        parsing.parse_premium(raw_premium).alias("premium_amount"),
        parsing.premium_outcome(raw_premium).alias("outcome"),
    )


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw feed: row count, duplicate ids and missing values per field."""
    return feed_profile.raw_quality_report(RAW_FEED.read(spark, data_dir))


def clean_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cleaned feed: rows written, rows removed and remaining quality issues."""
    raw = RAW_FEED.read(spark, data_dir)
    clean = cleaning.clean_transactions(raw)
    return feed_profile.clean_quality_report(clean, feed_profile.distinct_id_count(raw))


def quarantine_rejected_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the records rejected by cleaning; return their reasons and invalid fields."""
    quarantined = feed.quarantine(
        RAW_FEED.read(spark, data_dir), output_folder(spark, output)
    )
    return quarantined.select(
        "feed_seq", "source_file", "transaction_id", "reason", "bad_fields"
    )


def cleaning_funnel_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate, removed and written records per source file."""
    return feed_audit.funnel_by_file(RAW_FEED.read(spark, data_dir))


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit duplicate ids for exact duplicates, conflicting versions and dropped valid records."""
    return feed_audit.find_id_conflicts(RAW_FEED.read(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with exactly the same records as an earlier file, paired with the original."""
    return arrivals.find_duplicate_files(RAW_FEED.read(spark, data_dir))


def implausible_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records dated over a month after, or over a year before, the day they were received."""
    return arrivals.find_implausible_dates(RAW_FEED.read(spark, data_dir))


def reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative share of each month's premium received, by lag in months."""
    return arrivals.reporting_lag(RAW_FEED.read(spark, data_dir))


def unpaid_premium_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recovered amounts and days to pay for each month's overdue and pending premium."""
    return recovery.recovery_by_month(RAW_FEED.read(spark, data_dir))
