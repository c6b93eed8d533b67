"""Secret detection and redaction using only built-in Spark functions.

Secrets with known formats are matched by regex. Others are detected by running randomness tests on
every long token. The minimum p-value is calibrated per encoding and length bucket to control the
false discovery rate. This matters most for short tokens, where the tests have low statistical
power. If a token fails, its parts are tested separately, which detects a key after a prefix or
inside a path.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm import randomness
from duebook.llm.arrays import bind, matches, prefix_scan

# Patterns for a credential assignment, a cloud access key id, and a long hexadecimal string.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 12
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEXADECIMAL = r"[0-9a-f]{16,}"
# Tokens to test for randomness, and their parts between separators. Every access key and hex string
# is contained in one. The lookbehind avoids retrying the match at each letter of a short word.
LONG_TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"
TOKEN_PART = r"[A-Za-z0-9]{16,}"

# Cheap prefilter for assignments: any long value after ":" or "=". Most texts have none.
_LONG_VALUE = rf"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{{{MIN_ASSIGNED_LENGTH}}}"""

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM = "random"
KINDS = (*PATTERN_KINDS, RANDOM)

# Candidate p-value thresholds. The lowest misses 0.1% of random tokens.
THRESHOLDS = (0.3, 0.1, 0.03, 0.01, 0.003, 0.001)
CHUNK_CHARACTERS = 1024


def calibrate_thresholds(
    docs: DataFrame, false_discovery_rate: float = 0.05
) -> dict[str, float]:
    """Compute a threshold per encoding and length bucket from the distinct tokens in ``text``.

    Tokens and token parts are deduplicated before counting. Only a histogram is collected to the
    driver, with at most one row per encoding, power-of-two length bucket and threshold.
    """
    token = F.col("token")
    encoding = F.col("encoding")
    parts = F.regexp_extract_all(token, F.lit(TOKEN_PART), 0)
    tokens = (
        docs.select(F.explode_outer(F.regexp_extract_all("text", F.lit(LONG_TOKEN), 0)))
        .toDF("token")
        .select(F.explode(F.array_union(F.array(token), parts)).alias("token"))
        .withColumn("encoding", randomness.infer_encoding(token))
        .where(encoding.isNotNull())
        .distinct()
    )
    num_missed = bind(
        randomness.combined_p_value(token, encoding),
        lambda p_value: F.size(
            F.filter(F.lit(list(THRESHOLDS)), lambda level: p_value < level)
        ),
    )
    histograms = defaultdict(lambda: [0] * (len(THRESHOLDS) + 1))
    binned = tokens.select(
        _stratum(token, encoding).alias("stratum"), num_missed.alias("missed")
    )
    for stratum, bin_index, count in (
        binned.groupBy("stratum", "missed").count().collect()
    ):
        histograms[stratum][bin_index] = count
    return {
        stratum: select_fdr_threshold(counts, false_discovery_rate)
        for stratum, counts in histograms.items()
    }


def select_fdr_threshold(counts: Sequence[int], false_discovery_rate: float) -> float:
    """Return the lowest of the ``THRESHOLDS`` that stays within the false discovery rate.

    ``counts`` bins tokens by the highest threshold they pass. Of m random tokens, m (1 - t) pass
    threshold t, so each cumulative count bounds m, up to sampling error (Storey, "A direct approach
    to false discovery rates", 2002). Any excess over that estimate counts as false positives.
    """
    pass_counts = dict(zip(THRESHOLDS, accumulate(counts)))
    estimated_random = min(
        (count + 1 + 2 * math.sqrt(count + 1)) / (1 - level)
        for level, count in pass_counts.items()
    )
    valid_thresholds = (
        level
        for level, count in pass_counts.items()
        if count - estimated_random * (1 - level) <= false_discovery_rate * count
    )
    return min(valid_thresholds, default=THRESHOLDS[0])


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = 0.05,
    *,
    whole_assignments: bool = False,
) -> DataFrame:
    """Add a ``secrets`` array of the spans found in ``text``, sorted by start, then by ``KINDS``.

    Each span is a struct of ``kind``, ``start`` and exclusive ``end``, in code points. Spans of
    different kinds may overlap, and by default an assignment's span covers only its value. Null or
    empty text has no spans, and long text is scanned in full. Duplicate rows get the same result,
    and empty input returns no rows. An existing ``secrets`` column is replaced. Texts are read
    twice and never shuffled.

    Args:
        whole_assignments: start an assignment's span at the key name, covering the full match.
    """
    thresholds = calibrate_thresholds(docs, false_discovery_rate)
    spans = secret_spans("text", thresholds, whole_assignments=whole_assignments)
    return docs.withColumn("secrets", spans)


def redact_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.05, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace the spans of ``text`` detected by ``find_secrets`` with ``placeholder``.

    All rows and other columns are preserved. Text that is null or has no secrets is unchanged.
    """
    spans = secret_spans("text", calibrate_thresholds(docs, false_discovery_rate))
    return docs.withColumn("text", redact_spans(F.col("text"), spans, placeholder))


def secret_spans(
    text: Column | str,
    thresholds: Mapping[str, float],
    *,
    whole_assignments: bool = False,
) -> Column:
    """Build the span array for ``find_secrets`` using thresholds from ``calibrate_thresholds``."""
    text = F.coalesce(text, F.lit(""))

    def value_length(assignment: Column) -> Column:
        return F.length(F.regexp_extract(assignment["value"], ASSIGNMENT, 2))

    def trim_to_value(assignment: Column) -> Column:
        return assignment.withField("start", assignment.end - value_length(assignment))

    def tag_spans(kind: str, spans: Column) -> Column:
        kind_index = F.lit(KINDS.index(kind))
        sortable = F.transform(
            spans, lambda span: F.struct(span.start, kind_index, span.end)
        )
        return sortable.cast("array<struct<start: int, place: int, end: int>>")

    def resolve_kind(span: Column) -> Column:
        kind = F.get(F.lit(list(KINDS)), span["place"])
        return F.struct(
            kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
        )

    def scan_token(token: Column) -> Column:
        return F.concat(
            tag_spans("access", _matches_within(token, ACCESS_KEY)),
            tag_spans("hex", _matches_within(token, HEXADECIMAL)),
            tag_spans(RANDOM, _random_spans(token, thresholds)),
        )

    assignments = F.when(text.rlike(_LONG_VALUE), matches(text, ASSIGNMENT)).otherwise(
        F.array()
    )
    assignment_spans = F.filter(
        assignments, lambda match: value_length(match) >= MIN_ASSIGNED_LENGTH
    )
    if not whole_assignments:
        assignment_spans = F.transform(assignment_spans, trim_to_value)
    token_spans = F.flatten(F.transform(matches(text, LONG_TOKEN), scan_token))
    return F.transform(
        F.sort_array(F.concat(tag_spans("assign", assignment_spans), token_spans)),
        resolve_kind,
    )


def redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each run of overlapping or adjacent spans (sorted by start) with one placeholder."""

    def find_gaps(bound_spans: Column) -> Column:
        running_max_end = prefix_scan(bound_spans["end"], lambda a, b: F.greatest(a, b))
        gaps = F.zip_with(
            F.array_prepend(running_max_end, 0),
            F.array_append(bound_spans["start"], F.length(text)),
            lambda start, end: F.struct(
                start.alias("start"), (end - start).alias("length")
            ),
        )
        return F.filter(
            gaps, lambda gap, i: (gap["length"] > 0) | (i % F.size(bound_spans) == 0)
        )

    # substring scans from the start of the string, so apply it to short chunks instead.
    def extract_gap(chunks: Column, gap: Column) -> Column:
        first_chunk, num_chunks = (
            (gap[field] / CHUNK_CHARACTERS).cast("int") for field in ("start", "length")
        )
        chunk_text = F.array_join(F.slice(chunks, first_chunk + 1, num_chunks + 2), "")
        return F.substring(
            chunk_text, gap["start"] % CHUNK_CHARACTERS + 1, gap["length"]
        )

    def redact(bound_spans: Column) -> Column:
        segments = bind(
            F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK_CHARACTERS}}}"), 0),
            lambda chunks: F.transform(
                find_gaps(bound_spans), lambda gap: extract_gap(chunks, gap)
            ),
        )
        return F.when(
            F.size(bound_spans) > 0, F.array_join(segments, placeholder)
        ).otherwise(text)

    return bind(spans, redact)


def _matches_within(token: Column, pattern: str) -> Column:
    """Return the ``matches`` of a pattern in a token, with offsets relative to the full text."""

    def to_text_offsets(part: Column) -> Column:
        start = token.start + part.start
        end = token.start + part.end
        return part.withField("start", start).withField("end", end)

    return F.transform(matches(token.value, pattern), to_text_offsets)


def _random_spans(token: Column, thresholds: Mapping[str, float]) -> Column:
    """Return the token's span if it tests as random, otherwise the spans of any parts that do."""

    def keep_first_passing(acc: Column, candidates: Column) -> Column:
        passing = F.filter(
            candidates, lambda span: _looks_random(span.value, thresholds)
        )
        return F.when(F.size(acc) > 0, acc).otherwise(passing)

    full_token = F.array(token)
    parts = F.filter(
        _matches_within(token, TOKEN_PART), lambda part: part.value != token.value
    )
    return F.aggregate(
        F.array(full_token, parts), F.slice(full_token, 1, 0), keep_first_passing
    )


def _looks_random(token: Column, thresholds: Mapping[str, float]) -> Column:
    overrides = {
        stratum: level
        for stratum, level in thresholds.items()
        if level > THRESHOLDS[-1]
    }

    def meets_threshold(encoding: Column) -> Column:
        cases = [
            F.when(_stratum(token, encoding) == name, level)
            for name, level in overrides.items()
        ]
        p_value = randomness.combined_p_value(token, encoding)
        return F.when(
            encoding.isNotNull(), p_value >= F.coalesce(*cases, F.lit(THRESHOLDS[-1]))
        )

    return bind(randomness.infer_encoding(token), meets_threshold)


def _stratum(token: Column, encoding: Column) -> Column:
    """Return the encoding and the length rounded down to a power of two, e.g. ``base64/32``."""
    length_bucket = F.call_function(
        "shiftleft", F.lit(1), F.length(F.bin(F.length(token))) - 1
    )
    return F.concat_ws("/", encoding, length_bucket)
