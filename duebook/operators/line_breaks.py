"""Reassemble multiline CSV records that contain quoted line breaks.

A multiline record spans from one line with an odd quote count to the next. A line truncated inside
a quoted field looks the same but must not be merged with the records after it, so lines are merged
only if they form one well-formed record with the header's field count. All other lines are left
unchanged and validated individually. The result matches that of parsing the file sequentially.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.csv_fields import (
    closes_quoted_field,
    has_odd_quotes,
    strip_bom_and_cr,
    opens_quoted_field,
    split_fields,
)
from duebook.operators.deliveries import LINE_ORDER, file_layouts
from duebook.operators.ordered import OrderedGroups
from duebook.operators.skew import join_lookup
from duebook.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_cleanup,
    release_materialized,
)
from duebook.sources.sizes import is_small, with_reliable_size_estimate

_SPAN_KEYS = ["file_id", "first_line"]
_LINE_NUMBER_CHUNK_SIZE = 4096


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each multiline record into one row at its first line number, keeping other lines."""
    text = F.col("line_text")
    odd_quote_lines, odd_line_count = materialize_with_count(
        lines.where(has_odd_quotes(text)).select(
            *LINE_ORDER,
            opens_quoted_field(text).alias("opens"),
            closes_quoted_field(text).alias("closes")
        ),
        "odd-lines",
    )
    if not odd_line_count:
        release_materialized(odd_quote_lines)
        return lines

    lines_to_merge = materialize_with_cleanup(
        lambda: _find_lines_to_merge(lines, odd_quote_lines), "joined-lines"
    )
    release_materialized(odd_quote_lines)
    sorted_texts = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    records = lines_to_merge.groupBy(*_SPAN_KEYS).agg(F.array_join(sorted_texts, "\n"))
    merged_line_keys = lines_to_merge.select(*LINE_ORDER)
    single_lines = join_lookup(lines, merged_line_keys, LINE_ORDER, "left_anti")
    if not is_small(merged_line_keys):
        # Materialize to avoid repeating the shuffle on every downstream pass over the lines.
        single_lines = materialize(single_lines, "single-lines")
    return single_lines.unionByName(records.toDF(*LINE_ORDER, "line_text"))


def _find_lines_to_merge(lines: DataFrame, odd_quote_lines: DataFrame) -> DataFrame:
    line_numbers = materialize(
        _explode_line_numbers(_find_candidate_spans(odd_quote_lines)), "span-numbers"
    )
    matched_lines = join_lookup(
        lines, line_numbers, LINE_ORDER, "inner", spread_by=["line_no"]
    )
    span_lines = materialize(matched_lines, "span-lines")
    valid_spans = materialize(
        _filter_valid_spans(span_lines, file_layouts(lines)), "sound-spans"
    )
    return join_lookup(
        span_lines, _drop_overlapping_spans(valid_spans), _SPAN_KEYS, "left_semi"
    )


def _find_candidate_spans(odd_quote_lines: DataFrame) -> DataFrame:
    """Pair each line that opens a quoted field with the next odd-quote line, if it closes one."""
    with_next_line = OrderedGroups.of(
        odd_quote_lines, ["file_id"], ["line_no"]
    ).with_next("line_no", "closes")
    return (
        with_next_line.rows()
        .where(F.col("opens") & F.col("next_closes"))
        .select("file_id", "line_no", "next_line_no")
        .toDF(*_SPAN_KEYS, "last_line")
    )


def _explode_line_numbers(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per line number, chunking first to avoid large arrays."""
    chunk_starts = F.sequence("first_line", "last_line", F.lit(_LINE_NUMBER_CHUNK_SIZE))
    chunk_end = F.least(
        F.col("line_no") + _LINE_NUMBER_CHUNK_SIZE - 1, F.col("last_line")
    )
    chunks = spans.withColumn("line_no", F.explode(chunk_starts))
    return chunks.withColumn("line_no", F.explode(F.sequence("line_no", chunk_end)))


def _filter_valid_spans(span_lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Keep well-formed spans that match the field count of the (possibly multiline) file header."""
    spans = materialize(_filter_well_formed_spans(span_lines), "well-formed-spans")
    headers = layouts.select("file_id", "header_line", "width").toDF(
        *_SPAN_KEYS, "line_width"
    )
    widths = headers.join(spans, _SPAN_KEYS, "left").select(
        "file_id", F.coalesce("width", "line_width").alias("width")
    )
    valid_spans = join_lookup(
        spans,
        with_reliable_size_estimate(widths, "file-widths"),
        ["file_id", "width"],
        "left_semi",
    )
    return valid_spans.select(*_SPAN_KEYS, "last_line")


def _filter_well_formed_spans(span_lines: DataFrame) -> DataFrame:
    """Keep well-formed spans, using per-line counts to avoid collecting long, invalid spans."""
    line_no = F.col("line_no")
    balanced_line = F.concat(
        F.when(line_no > F.col("first_line"), '"').otherwise(""),
        F.col("line_text"),
        F.when(line_no < F.col("last_line"), '"').otherwise(""),
    )
    return (
        span_lines.withColumn(
            "commas", F.array_size(split_fields(strip_bom_and_cr(balanced_line))) - 1
        )
        .groupBy(*_SPAN_KEYS, "last_line")
        .agg(
            F.every(F.isnotnull("commas")).alias("fits"),
            (F.sum("commas") + 1).alias("width"),
        )
        .where("fits")
        .drop("fits")
    )


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Resolve overlaps by keeping the earlier span, since a line cannot belong to two records.

    In a chain where each span starts on the previous span's last line, every other span is kept.
    """
    ends_chain = (~F.col("last_line").eqNullSafe(F.col("next_first_line"))).cast("long")
    chains = (
        OrderedGroups.of(spans, ["file_id"], ["first_line"])
        .with_next("first_line")
        .with_running_totals(chains_ended=ends_chain)
        .rows()
        .select(*_SPAN_KEYS, (F.col("chains_ended") - ends_chain).alias("chain"))
    )
    return (
        OrderedGroups.of(
            with_reliable_size_estimate(chains, "span-chains"),
            ["file_id", "chain"],
            ["first_line"],
        )
        .with_running_totals(place=F.lit(1))
        .rows()
        .where(F.col("place") % 2 == 1)
        .select(*_SPAN_KEYS)
    )
