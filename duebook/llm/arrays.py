"""Array and regex column expressions that run in near-linear time on very long texts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum, doubling the stride at each step."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(
                combine(F.get(acc, i - stride), x)
            ),
        )

    def scan(array: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), array, scan_step)

    return bind(values, scan)


def array_sum(values: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Sum an array's elements as doubles, optionally applying ``func`` to each first."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + func(x.cast("double")))


def split_characters(text: Column) -> Column:
    """Split text into one string per code point. Empty text yields an empty array."""
    return F.array_remove(F.split(text, ""), "")


def value_counts(values: Column) -> Column:
    """Count the occurrences of each distinct element in an array."""

    def run_ends(sorted_values: Column) -> Column:
        positions = F.transform(sorted_values, lambda _, i: i + 1)
        return F.filter(
            positions,
            lambda end: ~F.get(sorted_values, end).eqNullSafe(sorted_values[end - 1]),
        )

    def run_lengths(ends: Column) -> Column:
        return F.transform(
            ends, lambda end, i: end - F.coalesce(F.get(ends, i - 1), F.lit(0))
        )

    return bind(bind(F.sort_array(values), run_ends), run_lengths)


def matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping regex matches. The pattern must not match an empty string.

    Each match is a struct of ``start``, exclusive ``end`` and ``value``. Offsets are in code points.
    """

    def to_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def compute_spans(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        offset_deltas = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(
            values, prefix_scan(offset_deltas, lambda a, b: a + b), to_span
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), compute_spans)
