"""Read text files of any size in parallel while preserving line order."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.csv_fields import (
    closes_quoted_field,
    has_odd_quotes,
    strip_bom_and_cr,
    opens_quoted_field,
)
from duebook.sources.scratch import (
    materialize,
    materialize_with_count,
    release_materialized,
    create_scratch_folder,
)
from duebook.sources.sizes import estimated_bytes, is_small, split_bytes

_SPLIT_KEYS = ["source_file", "split_start"]
_MIN_TASKS_PER_CORE = 2


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into columns ``file_id`` (the file path), ``line_no`` and ``line_text``.

    Line numbers are derived from the line counts of preceding splits, which avoids sorting a file.
    Small files are coalesced, so the task count scales with input size rather than file count.
    """
    text_df = _read_text(spark, path)
    num_partitions = max(
        _MIN_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        estimated_bytes(text_df) // split_bytes(spark) + 1,
    )
    lines = materialize(_with_line_positions(text_df).coalesce(num_partitions), "lines")
    file_window = Window.partitionBy("source_file").orderBy("split_start")
    running_count = F.sum(F.count("*")).over(file_window)
    offsets = lines.groupBy(*_SPLIT_KEYS).agg(
        (running_count - F.max("position")).alias("offset")
    )
    offsets = materialize(offsets, "line-offsets")
    numbered_lines = lines.join(offsets, _SPLIT_KEYS).select(
        F.col("source_file").alias("file_id"),
        (F.col("position") + F.col("offset")).alias("line_no"),
        "line_text",
    )
    if is_small(offsets):
        return numbered_lines
    # Materialize to avoid repeating the join's shuffle on every later pass over the lines.
    numbered_lines = materialize(numbered_lines, "numbered-lines")
    release_materialized(lines, offsets)
    return numbered_lines


def split_on_record_boundaries(
    spark: SparkSession, path: str, file_filter: Column
) -> str:
    """Copy well-formed CSV files into split-sized part files and return the output folder.

    Every part starts with its source file's header. A split starts mid-record if the preceding
    splits leave a quoted field open. The remaining lines of that record go to the previous part.

    Args:
        file_filter: a predicate on ``_metadata`` that selects the files to split.
    """
    folder = create_scratch_folder(spark, "csv-parts")
    text_df = _read_text(spark, path).where(file_filter)
    lines, line_count = materialize_with_count(_with_line_positions(text_df), "lines")
    if line_count:
        splits = materialize(_assign_parts_to_splits(lines), "splits")
        in_current_part = F.col("position") > F.col("starts_after")
        part = (
            F.when(in_current_part, F.col("part"))
            .otherwise(F.col("part_before"))
            .alias("part")
        )
        body = lines.join(splits, _SPLIT_KEYS).select(
            part, "split_start", "position", "line_text"
        )
        headers = splits.dropna(subset=["part", "header_before"]).select(
            "part", "split_start", F.lit(-1), "header_before"
        )
        ordered = (
            body.union(headers)
            .repartition("part")
            .sortWithinPartitions(*body.columns[:3])
        )
        ordered.select("part", "line_text").write.mode("append").partitionBy(
            "part"
        ).text(folder)
        release_materialized(splits)
    release_materialized(lines)
    return folder


def _assign_parts_to_splits(lines: DataFrame) -> DataFrame:
    """Return each split's new ``part`` (if any) and its start, the previous part and the header."""
    text = F.col("line_text")
    position = F.col("position")
    prior_splits = (
        Window.partitionBy("source_file")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    openings = F.col("openings_before")
    openings_baseline = F.last(
        F.when(F.col("certain"), openings), ignorenulls=True
    ).over(prior_splits)
    starts_in_quotes = (openings - F.coalesce(openings_baseline, F.lit(0))) % 2 == 1
    return (
        lines.groupBy(*_SPLIT_KEYS)
        .agg(
            F.min_by(text, F.when(strip_bom_and_cr(text) != "", position)).alias(
                "first_text"
            )
        )
        .join(_quote_state_by_split(lines), _SPLIT_KEYS, "left")
        .withColumn(
            "openings_before",
            F.coalesce(F.sum("openings").over(prior_splits), F.lit(0)),
        )
        .withColumn(
            "starts_after", F.when(starts_in_quotes, F.col("first_close")).otherwise(-1)
        )
        .withColumn(
            "part", F.when(F.col("starts_after").isNotNull(), F.xxhash64(*_SPLIT_KEYS))
        )
        .withColumn("part_before", F.last("part", ignorenulls=True).over(prior_splits))
        .withColumn(
            "header_before", F.first("first_text", ignorenulls=True).over(prior_splits)
        )
        .select(*_SPLIT_KEYS, "starts_after", "part", "part_before", "header_before")
    )


def _quote_state_by_split(lines: DataFrame) -> DataFrame:
    """Summarise the quote state of each split that has lines with an unpaired quote.

    A line that can only open or only close a quoted field is unambiguous. It resets the state and
    marks the split as ``certain``, so a stray quote does not affect later splits. A line that could
    do either toggles the state. ``openings`` counts the lines that can open a field, starting at
    the split's last unambiguous line.
    """
    text, position, opens, closes = map(
        F.col, ("line_text", "position", "opens", "closes")
    )
    last_reset = F.max(F.when(opens != closes, position)).over(
        Window.partitionBy(*_SPLIT_KEYS)
    )
    return (
        lines.where(has_odd_quotes(text))
        .withColumns(
            {"opens": opens_quoted_field(text), "closes": closes_quoted_field(text)}
        )
        .withColumn("since", F.coalesce(last_reset, F.lit(-1)))
        .groupBy(*_SPLIT_KEYS)
        .agg(
            (F.max("since") >= 0).alias("certain"),
            F.count_if(opens & (position >= F.col("since"))).alias("openings"),
            F.min(F.when(closes, position)).alias("first_close"),
        )
    )


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n")


def _with_line_positions(text_df: DataFrame) -> DataFrame:
    """Add each line's file, split and position.

    Positions are stable across task retries, because a retried task reads the same splits.
    """
    return text_df.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
