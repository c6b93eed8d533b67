"""Separate rows with unique keys so that only potential duplicates need to be shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.checks import find_duplicate_keys
from duebook.sources.scratch import materialize

# Cap the Bloom filter at this many 64-bit words so it can be broadcast regardless of table size.
FILTER_WORDS = 2**19

_WORD, _BITS = "_word", "_bits"


def split_unique_rows(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows by ``key`` into guaranteed unique rows and potential duplicates. Nulls are equal.

    Only the keys are shuffled. Each duplicate key sets a bit in a single-hash Bloom filter, so the
    second DataFrame contains every row with a duplicate key, plus a few false positives.
    The input is scanned three times and must be deterministic.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bloom_filter = (
        find_duplicate_keys(df, key)
        .groupBy(word_index.alias(_WORD))
        .agg(F.bit_or(bit_mask).alias(_BITS))
    )
    joined = df.join(
        F.broadcast(materialize(bloom_filter, "repeats")),
        word_index == F.col(_WORD),
        "left",
    )
    is_unique = F.coalesce(F.col(_BITS).bitwiseAND(bit_mask), F.lit(0)) == 0
    return joined.where(is_unique).drop(_WORD, _BITS), joined.where(~is_unique).drop(
        _WORD, _BITS
    )
