"""Clean raw feed records into typed, complete and deduplicated transactions."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions import parsing, text
from duebook.operators.ordered import first_per_key
from duebook.schemas import CATEGORY_FIELDS, KNOWN_VALUES, TRANSACTION_FIELDS

FEED_ORDER = ("feed_seq",)

_TYPED_FIELDS = {
    "transaction_id": parsing.parse_id,
    "transaction_date": parsing.parse_date,
    "premium_amount": parsing.parse_premium,
}


def null_missing(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace empty strings and missing-value markers with null."""
    return rows.withColumns(
        {name: parsing.null_if_missing(F.col(name)) for name in columns}
    )


def standardize_text(
    rows: DataFrame, columns: Sequence[str] = CATEGORY_FIELDS
) -> DataFrame:
    """Trim and title-case the columns.

    Missing values become null, and whitespace-only values become empty strings.
    """
    return rows.withColumns({name: _standardize_field(name) for name in columns})


def coerce_id(rows: DataFrame, column: str = "transaction_id") -> DataFrame:
    """Parse a string column as a 64-bit integer. Invalid values become null."""
    return rows.withColumn(column, parsing.parse_id(F.col(column)))


def normalize_dates(
    rows: DataFrame, date_formats: Sequence[str], column: str = "transaction_date"
) -> DataFrame:
    """Convert date strings in other formats, such as ``dd/MM/yyyy``, to one that cleaning accepts.

    The first matching format is used. Values that match no format are left unchanged.
    """
    reformatted = (
        parsing.format_date(F.try_to_date(column, fmt)) for fmt in date_formats
    )
    return rows.withColumn(column, F.coalesce(*reformatted, column))


def coerce_date(rows: DataFrame, column: str = "transaction_date") -> DataFrame:
    """Parse a string column as a date. Invalid values become null."""
    return rows.withColumn(column, parsing.parse_date(F.col(column)))


def coerce_premium(rows: DataFrame, column: str = "premium_amount") -> DataFrame:
    """Parse a string column as money. Invalid or negative amounts become null; zero is kept."""
    return rows.withColumn(column, parsing.parse_premium(F.col(column)))


def drop_incomplete(
    rows: DataFrame, required: Sequence[str] = TRANSACTION_FIELDS
) -> DataFrame:
    """Drop rows with a null in any required column."""
    return rows.dropna(subset=list(required))


def dedup_keep_first(
    raw_df: DataFrame, order_by: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Keep the first delivered record per transaction id, leaving its other fields unchanged.

    Ids are compared as integers, and all records without a parseable id share one null key.
    """
    return first_per_key(coerce_id(raw_df), ["transaction_id"], order_by)


def parse_fields(records: DataFrame) -> DataFrame:
    """Standardise and parse every field except the id. Missing or invalid values become null."""
    return (
        records.transform(null_missing, ["customer_id", "policy_id"])
        .transform(standardize_text)
        .transform(coerce_date)
        .transform(coerce_premium)
    )


def deduplicate_and_parse(
    raw_df: DataFrame, order_by: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Keep the first record per id and parse it, setting missing or invalid fields to null."""
    return parse_fields(dedup_keep_first(raw_df, order_by)).select(*TRANSACTION_FIELDS)


def clean_transactions(
    raw_df: DataFrame, order_by: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Return one typed, complete row per transaction id.

    Deduplication runs before validation, so an id whose first record is invalid is dropped even if
    a valid record follows. ``feed_audit.find_id_conflicts`` lists such ids.
    """
    return drop_incomplete(deduplicate_and_parse(raw_df, order_by))


def is_complete() -> Column:
    """Check whether every field of a parsed record is non-null."""
    return reduce(operator.and_, map(F.isnotnull, TRANSACTION_FIELDS))


def is_valid_record() -> Column:
    """Check whether a raw record is complete and valid, so cleaning keeps it unless duplicated."""
    return ~reduce(operator.or_, map(is_unusable, TRANSACTION_FIELDS))


def is_unusable(field: str) -> Column:
    """Check whether a raw field is missing or invalid, which makes cleaning drop the record."""
    if field in _TYPED_FIELDS:
        return _TYPED_FIELDS[field](F.col(field)).isNull()
    return parsing.is_missing(F.col(field))


def _standardize_field(field: str) -> Column:
    """Standardise a field, skipping pattern matching in the common case of a known value."""
    value = F.col(field)
    is_known = value.isin(*KNOWN_VALUES.get(field, ()))
    return F.when(is_known, value).when(
        ~parsing.is_missing(value), text.standardize(value)
    )
