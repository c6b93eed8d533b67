"""Parse broker CSV files, each with its own column order, from a DataFrame of lines.

The input has one row per line: ``file_id``, ``line_no`` and ``line_text``. Each file's header is
parsed into a small layout and joined to the lines, so a file of any length is read in parallel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.csv_fields import (
    field_count,
    is_malformed,
    strip_bom_and_cr,
    split_fields,
    unquote,
)
from duebook.operators.cleaning import null_missing
from duebook.operators.ordered import OrderedGroups
from duebook.operators.skew import join_lookup
from duebook.schemas import TRANSACTION_FIELDS
from duebook.sources.sizes import with_reliable_size_estimate

LINE_ORDER = ("file_id", "line_no")


def file_layouts(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``header_line``, ``width``, field positions and any ``header_fault``.

    The header is the first non-empty line. It must contain each field name exactly once.
    """
    # A valid header must contain the first field name, so blank out the text of all other lines.
    # Aggregating a string requires a sort, so first reduce each file to a few candidate lines.
    content = F.col("content")
    candidate = F.when(content.contains(TRANSACTION_FIELDS[0]), content).otherwise("")
    headers_df = (
        _non_empty_lines(lines_df)
        .groupBy("file_id", candidate.alias("content"))
        .agg(F.min("line_no").alias("line_no"))
        .groupBy("file_id")
        .agg(
            F.min("line_no").alias("header_line"),
            F.min_by(content, "line_no").alias("content"),
        )
        .withColumn("names", F.transform(split_fields(content), unquote))
    )

    header = F.col("names")
    fields = F.lit(list(TRANSACTION_FIELDS))
    matched_fields = F.filter(header, lambda name: F.array_contains(fields, name))
    has_missing = header.isNull() | (F.size(F.array_except(fields, header)) > 0)
    has_duplicates = F.size(matched_fields) > len(TRANSACTION_FIELDS)
    error = F.when(has_missing, "header_lacks_field").when(
        has_duplicates, "header_repeats_field"
    )
    positions = F.transform(
        fields, lambda field: (F.array_position(header, field) - 1).cast("int")
    )
    return headers_df.select(
        "file_id",
        "header_line",
        F.size(header).alias("width"),
        positions.alias("positions"),
        error.alias("header_fault"),
    )


def parse_lines(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the lines into parsed records and rejected lines.

    A record has ``file_id``, ``line_no`` and the ten fields as untrimmed strings, null where absent
    or marked missing. A rejected line has its ``line_text`` and a ``reason``; an invalid header
    rejects the entire file. Empty lines and valid headers are excluded from both results.
    """
    layouts_df = with_reliable_size_estimate(file_layouts(lines_df), "file-layouts")
    joined_df = join_lookup(
        _non_empty_lines(lines_df),
        layouts_df,
        "file_id",
        "inner",
        keys_from=lines_df,
        spread_by=["line_no"],
    )
    is_data_line = F.col("line_no") > F.col("header_line")
    validated_df = (
        joined_df.where(is_data_line | F.col("header_fault").isNotNull())
        .withColumn("cells", split_fields(F.col("content")))
        .withColumn("reason", _rejection_reason())
    )

    cells = F.col("cells")
    positions = F.col("positions")
    accepted_df = validated_df.where(F.col("reason").isNull()).select(
        *LINE_ORDER,
        *(
            F.get(cells, positions[i]).alias(name)
            for i, name in enumerate(TRANSACTION_FIELDS)
        ),
    )
    records_df = accepted_df.withColumns(
        {name: unquote(F.col(name)) for name in TRANSACTION_FIELDS}
    )
    rejected_df = validated_df.where(F.col("reason").isNotNull()).select(
        *LINE_ORDER, "line_text", "reason"
    )
    return null_missing(records_df, TRANSACTION_FIELDS), rejected_df


def number_records(records_df: DataFrame) -> DataFrame:
    """Add a 1-based ``record_no`` within each file. Large files are split across tasks."""
    file_groups = OrderedGroups.of(
        with_reliable_size_estimate(records_df, "records"), ["file_id"], ["line_no"]
    )
    return file_groups.with_running_totals(record_no=F.lit(1)).rows()


def _non_empty_lines(lines_df: DataFrame) -> DataFrame:
    stripped_df = lines_df.withColumn("content", strip_bom_and_cr(F.col("line_text")))
    return stripped_df.where(F.col("content") != "")


def _rejection_reason() -> Column:
    content = F.col("content")
    line_error = F.when(is_malformed(content), "malformed_line").when(
        field_count(content) > F.col("width"), "too_many_fields"
    )
    return F.coalesce("header_fault", line_error)
