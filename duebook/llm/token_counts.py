"""Token counting with a persistent cache that avoids re-encoding texts within or across runs."""

from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.tokenizer import Tokenizer
from duebook.llm.word_memo import ID_BYTES
from duebook.llm.workers import map_arrow_batches, to_utf8
from duebook.operators.skew import join_lookup
from duebook.sources import files
from duebook.sources.scratch import (
    materialize,
    materialize_with_count,
    release_materialized,
)
from duebook.sources.sizes import is_small

CACHE_SCHEMA = "content_digest binary, n_tokens long, tokenizer_digest string"
_CACHE_KEY = ["content_digest", "tokenizer_digest"]


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for the full ``text`` of each row.

    Counts are cached as Parquet in ``cache_dir``, keyed by the digests of the normalised text and
    the tokenizer version. Each distinct cache miss is encoded once and appended. Each run writes
    its own subdirectory, so concurrent runs are safe; duplicate cache entries are harmless.

    Null text counts as empty. Rows with duplicate or null ids each get a result, and empty input
    returns no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    content = to_utf8(tokenizer.normalised("text"))
    keyed = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        content.alias("content"),
        F.unhex(F.sha2(content, 256)).alias("content_digest"),
        F.lit(tokenizer.version_digest).alias("tokenizer_digest"),
    )
    digests = materialize(keyed.drop("content"), "digests")
    lookup_keys = materialize(
        digests.select(*_CACHE_KEY).distinct(), "distinct-digests"
    )

    # Predicate pushdown skips the Parquet files written for other tokenizers.
    cached = read_cache(spark, cache_dir).where(
        F.col("tokenizer_digest") == tokenizer.version_digest
    )
    counts = materialize(
        join_lookup(cached, lookup_keys, _CACHE_KEY, "inner").dropDuplicates(
            _CACHE_KEY
        ),
        "cache-hits",
    )

    missing_keys = lookup_keys.join(counts, _CACHE_KEY, "left_anti").select(
        "content_digest"
    )
    misses, miss_count = materialize_with_count(missing_keys, "cache-misses")
    if miss_count:
        texts = _deduplicate_cache_misses(keyed.select(*_CACHE_KEY, "content"), misses)
        counted = texts.select(
            *_CACHE_KEY, _token_count(spark, tokenizer).alias("n_tokens")
        )
        new_counts = materialize(counted, "new-counts")
        new_counts.write.parquet(f"{cache_dir}/{uuid4().hex}")
        counts = counts.unionByName(new_counts)
    release_materialized(lookup_keys, misses)
    return join_lookup(digests, counts, _CACHE_KEY).select(
        "doc_id", "n_bytes", "n_tokens"
    )


def read_cache(spark: SparkSession, cache_dir: str) -> DataFrame:
    """Read all cached counts, or return an empty DataFrame if the directory does not exist."""
    paths = [cache_dir] if files.exists(spark, cache_dir) else []
    return spark.read.schema(CACHE_SCHEMA).parquet(*paths, recursiveFileLookup=True)


def _deduplicate_cache_misses(texts: DataFrame, misses: DataFrame) -> DataFrame:
    """Return one row per missing digest. Texts are deduplicated map-side and shuffled only once."""
    join_key = ["content_digest"]
    if is_small(misses):
        return texts.join(F.broadcast(misses), join_key, "left_semi").dropDuplicates(
            join_key
        )
    return texts.dropDuplicates(join_key).join(misses, join_key)


def _token_count(spark: SparkSession, tokenizer: Tokenizer) -> Column:
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def count_batch(texts: pa.Array) -> pa.Array:
        return pc.divide(
            pc.binary_length(broadcast_tokenizer.value.encode(texts)).cast(pa.int64()),
            ID_BYTES,
        )

    return map_arrow_batches(spark, count_batch, F.col("content"), "long")
