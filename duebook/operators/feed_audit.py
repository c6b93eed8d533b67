"""Audit reports on the records dropped by cleaning, per record, per file and per id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions import parsing
from duebook.functions.payments import sum_premium_where
from duebook.operators.cleaning import (
    FEED_ORDER,
    coerce_date,
    coerce_id,
    coerce_premium,
    is_complete,
    is_unusable,
    is_valid_record,
    null_missing,
)
from duebook.operators.ordered import first_per_key
from duebook.operators.skew import join_lookup
from duebook.schemas import DETAIL_FIELDS, MONEY_TOTAL, TEXT_FIELDS, TRANSACTION_FIELDS
from duebook.sources.scratch import materialize


def rejected_records(
    raw_df: DataFrame, order_by: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Return every raw record dropped by cleaning, with its ``reason`` and ``bad_fields``."""
    keyed_df = _with_parsed_id(raw_df)
    duplicate_ids_df = _find_duplicate_ids(keyed_df, order_by)
    # Null join keys never match, but records without a parseable id are deduplicated as one id.
    is_null_id = F.col("id").isNull()
    first_null_position = (
        duplicate_ids_df.where(is_null_id).agg(F.min("first_position")).scalar()
    )
    first_position = F.when(is_null_id, first_null_position).otherwise(
        F.col("first_position")
    )
    is_duplicate = _position(order_by) > first_position
    bad_fields = F.concat_ws(
        ",", *(F.when(is_unusable(name), name) for name in TRANSACTION_FIELDS)
    )
    return (
        join_lookup(keyed_df, duplicate_ids_df, "id")
        .withColumn("bad_fields", bad_fields)
        .where(is_duplicate | (F.col("bad_fields") != ""))
        .withColumn(
            "reason", F.when(is_duplicate, "duplicate_id").otherwise("incomplete")
        )
        .select(*raw_df.columns, "reason", "bad_fields")
    )


def validate_first_records(raw_df: DataFrame) -> DataFrame:
    """Return the delivery metadata, date, premium and ``usable`` flag of each id's first record.

    Records are validated before deduplication to keep their text fields out of the shuffle.
    """
    typed_df = (
        raw_df.transform(coerce_id).transform(coerce_date).transform(coerce_premium)
    )
    validated_df = null_missing(typed_df, TEXT_FIELDS).select(
        "feed_seq",
        "source_file",
        "received_at",
        "transaction_id",
        "transaction_date",
        "premium_amount",
        is_complete().alias("usable"),
    )
    return first_per_key(validated_df, ["transaction_id"], FEED_ORDER)


def funnel_by_file(raw_df: DataFrame) -> DataFrame:
    """Count the received, duplicate, removed and written records for each source file."""
    is_usable = F.col("usable")
    clean_counts_df = (
        validate_first_records(raw_df)
        .groupBy("source_file")
        .agg(
            F.count_if(~is_usable).alias("rows_removed"),
            F.count_if(is_usable).alias("rows_written"),
            sum_premium_where(is_usable).alias("premium_written"),
        )
    )
    raw_counts_df = raw_df.groupBy("source_file").agg(
        F.count("*").alias("rows_received")
    )
    duplicate_count = (
        F.col("rows_received") - F.col("rows_removed") - F.col("rows_written")
    )
    return (
        raw_counts_df.join(clean_counts_df, "source_file", "left")
        .fillna(0)
        .select(
            "source_file",
            "rows_received",
            duplicate_count.alias("duplicate_rows"),
            "rows_removed",
            "rows_written",
            F.col("premium_written").cast(MONEY_TOTAL),
        )
    )


def find_id_conflicts(raw_df: DataFrame) -> DataFrame:
    """Count the distinct record versions of each duplicated id.

    ``lost_valid_row`` flags ids whose first record is invalid but which have a later valid one.
    """
    keyed_df = _with_parsed_id(raw_df)
    duplicate_ids_df = _find_duplicate_ids(keyed_df).select("id")
    versions_df = (
        join_lookup(keyed_df, duplicate_ids_df, "id", "left_semi", spread_by=FEED_ORDER)
        .groupBy("id", *DETAIL_FIELDS)
        .agg(
            F.count("*").alias("copies"),
            F.min("feed_seq").alias("arrived"),
            F.bool_or(is_valid_record()).alias("usable"),
        )
    )
    return versions_df.groupBy(F.col("id").alias("transaction_id")).agg(
        F.sum("copies").alias("occurrences"),
        F.min("arrived").alias("first_feed_seq"),
        F.count("*").alias("versions"),
        (F.bool_or("usable") & ~F.min_by("usable", "arrived")).alias("lost_valid_row"),
    )


def _with_parsed_id(raw_df: DataFrame) -> DataFrame:
    """Add the transaction id as the integer column ``id``, keeping the original string."""
    return raw_df.withColumn("id", parsing.parse_id(F.col("transaction_id")))


def _position(order_by: Sequence[str]) -> Column:
    """Return a record's position in the feed.

    A single column is not wrapped in a struct, which would force a sort-based aggregation.
    """
    return F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)


def _find_duplicate_ids(
    keyed_df: DataFrame, order_by: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Return the duplicated ids, including null, with the position of their first record."""
    duplicate_ids_df = (
        keyed_df.groupBy("id")
        .agg(
            F.min(_position(order_by)).alias("first_position"),
            F.count("*").alias("records"),
        )
        .where(F.col("records") > 1)
        .drop("records")
    )
    return materialize(duplicate_ids_df, "repeated-ids")
