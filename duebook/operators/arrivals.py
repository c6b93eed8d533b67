"""Feed delivery checks: duplicate files, implausible dates and late-arriving records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions import parsing
from duebook.functions.dates import month_number, utc_day
from duebook.functions.rounding import percent
from duebook.operators.feed_audit import validate_first_records
from duebook.operators.skew import join_lookup
from duebook.schemas import TRANSACTION_FIELDS
from duebook.sources.scratch import materialize


def find_duplicate_files(raw_df: DataFrame) -> DataFrame:
    """Map each file that duplicates an earlier file to the original, ignoring record order.

    Files are fingerprinted by record count and two sums of 64-bit record hashes. The sums are
    partially aggregated within each task, so no records are shuffled.
    """
    # xxhash64 skips nulls, so include null flags to capture their positions.
    hash_cols = [*TRANSACTION_FIELDS, *map(F.isnull, TRANSACTION_FIELDS)]
    fingerprint_aggs = {
        "records": F.count("*"),
        "forward_hash": F.sum(F.xxhash64(*hash_cols).cast("decimal(19)")),
        "backward_hash": F.sum(F.xxhash64(*reversed(hash_cols)).cast("decimal(19)")),
    }
    fingerprints_df = raw_df.groupBy("source_file").agg(
        F.min("feed_seq").alias("first_feed_seq"),
        *(expr.alias(name) for name, expr in fingerprint_aggs.items()),
    )
    fingerprints_df = materialize(fingerprints_df, "file-fingerprints")
    originals_df = fingerprints_df.groupBy(*fingerprint_aggs).agg(
        F.min_by("source_file", "first_feed_seq").alias("original_file")
    )
    return (
        join_lookup(fingerprints_df, originals_df, list(fingerprint_aggs), "inner")
        .where(F.col("source_file") != F.col("original_file"))
        .select("source_file", "original_file", "records")
    )


def find_implausible_dates(
    raw_df: DataFrame, days_ahead: int = 31, days_back: int = 366
) -> DataFrame:
    """Find records dated too far from their delivery date, such as placeholders in 1970 or 2099.

    These are valid calendar dates, so they pass cleaning and end up in the monthly reports.
    """
    txn_date = parsing.parse_date(F.col("transaction_date"))
    received_date = utc_day(F.col("received_at"))
    return raw_df.select(
        "feed_seq",
        "source_file",
        "transaction_id",
        txn_date.alias("transaction_date"),
        received_date.alias("received_day"),
        F.datediff(received_date, txn_date).cast("long").alias("days_late"),
    ).where(~F.col("days_late").between(-days_ahead, days_back))


def reporting_lag(raw_df: DataFrame) -> DataFrame:
    """Report the cumulative share of each billing month's clean premium by lag in calendar months.

    This shows when a month can be closed and what lookback a mart refresh needs. Records received
    before their billing month count as 0 months late.
    """
    txn_date = F.col("transaction_date")
    premium = F.col("total_premium")
    lag = F.greatest(
        month_number(utc_day(F.col("received_at"))) - month_number(txn_date), F.lit(0)
    )
    month_window = Window.partitionBy("billing_month")
    running_total = F.sum(premium).over(month_window.orderBy("months_late"))
    return (
        validate_first_records(raw_df)
        .where("usable")
        .groupBy(
            F.trunc(txn_date, "month").alias("billing_month"), lag.alias("months_late")
        )
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("premium_amount").alias("total_premium"),
        )
        .withColumn(
            "arrived_percent",
            percent(running_total, F.sum(premium).over(month_window), places=1),
        )
    )
