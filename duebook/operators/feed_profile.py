"""Data-quality profiles of the feed: before cleaning, after cleaning and per delivery date."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions import parsing
from duebook.functions.dates import utc_day
from duebook.operators.cleaning import FEED_ORDER, coerce_id, parse_fields
from duebook.operators.repeats import split_unique_rows
from duebook.schemas import DETAIL_FIELDS, TRANSACTION_FIELDS
from duebook.sources.sizes import is_plain_scan, is_small

LATE_AFTER_DAYS = 30


def raw_quality_report(raw_df: DataFrame) -> DataFrame:
    """Return one row counting received records, duplicate ids and missing values per field.

    A date or premium that is present but unparseable does not count as missing at this stage.
    """
    counts_df = coerce_id(raw_df).agg(*_completeness_counts())
    # Count distinct ids separately to avoid shuffling a dozen counters with each id.
    dup_count = (F.col("rows_received") - distinct_id_count(raw_df)).alias(
        "duplicate_transaction_ids"
    )
    return counts_df.select(
        "rows_received", dup_count, *counts_df.drop("rows_received").columns
    )


def clean_quality_report(clean_df: DataFrame, first_records: Column | int) -> DataFrame:
    """Return one row counting records written, incomplete records removed and remaining defects.

    Args:
        clean_df: the output of cleaning. It is not assumed to be unique or complete.
        first_records: the record count after deduplication.
    """
    per_id_df = clean_df.groupBy("transaction_id").agg(
        F.count("*").alias("copies"), missing_value_count().alias("null_cells")
    )
    return per_id_df.agg(
        _sum_or_zero("copies").alias("rows_written"),
        _sum_or_zero(F.col("copies") - 1).alias("remaining_duplicate_ids"),
        _sum_or_zero("null_cells").alias("remaining_missing_values"),
    ).select(
        "rows_written",
        (F.lit(first_records) - F.col("rows_written")).alias("rows_removed"),
        "remaining_duplicate_ids",
        "remaining_missing_values",
    )


def distinct_id_count(raw_df: DataFrame) -> Column:
    """Count the distinct ids in the feed, treating all unparseable ids as one."""
    return (
        coerce_id(raw_df).select("transaction_id").distinct().agg(F.count("*")).scalar()
    )


def missing_value_count() -> Column:
    """Return an aggregate that counts nulls across all fields of parsed transactions."""
    return _sum_or_zero(
        sum(F.col(name).isNull().cast("long") for name in TRANSACTION_FIELDS)
    )


def deduplicate_with_profile(
    raw_df: DataFrame, order_by: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Return the result of ``cleaning.deduplicate_and_parse`` plus per-id raw quality counts.

    Each retained record's counts include its dropped duplicates, so cleaning and profiling share
    one scan and one shuffle. A large feed that is cheap to rescan is first checked for potentially
    duplicated ids, and only those records are sorted and shuffled.
    """
    records_df, unique_df = coerce_id(raw_df), None
    if not is_small(raw_df) and is_plain_scan(raw_df):
        unique_df, records_df = split_unique_rows(records_df, "transaction_id")
    first_record = F.min_by(F.struct(*DETAIL_FIELDS), F.struct(*order_by)).alias(
        "first"
    )
    per_id_df = records_df.groupBy("transaction_id").agg(
        first_record, *_completeness_counts()
    )
    deduped_df = per_id_df.select("*", "first.*").drop("first")
    if unique_df is not None:
        per_row_counts = _completeness_counts(lambda condition: condition.cast("long"))
        deduped_df = deduped_df.unionByName(
            unique_df.select(*TRANSACTION_FIELDS, *per_row_counts)
        )
    return parse_fields(deduped_df)


def raw_quality_measures() -> list[Column]:
    """Return the ``raw_quality_report`` columns as aggregates over ``deduplicate_with_profile``."""
    return [
        _sum_or_zero("rows_received").alias("rows_received"),
        _sum_or_zero(F.col("rows_received") - 1).alias("duplicate_transaction_ids"),
        *(
            _sum_or_zero(f"missing_{name}").alias(f"missing_{name}")
            for name in TRANSACTION_FIELDS
        ),
    ]


def daily_feed_quality(
    raw_df: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Count records and defects per UTC delivery date. Supports batch and streaming input."""
    txn_date = F.col("transaction_date")
    premium = F.col("premium_amount")
    is_incomplete = reduce(
        operator.or_, (parsing.is_missing(F.col(c)) for c in TRANSACTION_FIELDS)
    )
    is_bad_premium = parsing.premium_outcome(premium).isin(
        parsing.INVALID, parsing.NEGATIVE
    )
    is_late = F.datediff("received_day", parsing.parse_date(txn_date)) > late_after_days
    return (
        raw_df.withColumn("received_day", utc_day(F.col("received_at")))
        .groupBy("received_day")
        .agg(
            F.count("*").alias("rows_received"),
            F.count_if(is_incomplete).alias("rows_with_missing"),
            F.count_if(parsing.date_parse_status(txn_date) == parsing.INVALID).alias(
                "invalid_dates"
            ),
            F.count_if(is_bad_premium).alias("bad_premiums"),
            F.count_if(is_late).alias("late_rows"),
        )
    )


def _completeness_counts(
    count_if: Callable[[Column], Column] = F.count_if,
) -> list[Column]:
    """Build the row count and per-field missing-value counts for records with parsed ids."""
    missing_flags = {name: parsing.is_missing(F.col(name)) for name in DETAIL_FIELDS}
    missing_flags["transaction_id"] = F.col("transaction_id").isNull()
    return [
        count_if(F.lit(True)).alias("rows_received"),
        *(
            count_if(missing_flags[name]).alias(f"missing_{name}")
            for name in TRANSACTION_FIELDS
        ),
    ]


def _sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))
