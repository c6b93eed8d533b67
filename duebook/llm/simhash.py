"""Near-duplicate document grouping and deduplication with SimHash (Charikar, 2002).

Exact duplicates share a fingerprint and are merged before the search, so any number of them
becomes a single node in the similarity graph.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.byte_index import find_spanning_edges
from duebook.llm.workers import map_arrow_batches, to_utf8
from duebook.operators.components import connected_components
from duebook.operators.ordered import first_per_key
from duebook.operators.skew import join_lookup
from duebook.sources.scratch import materialize, materialize_with_cleanup

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 2**15


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the bits set in more than half of the XXH64 shingle hashes, counting duplicates.

    Text is lowercased (A-Z only) and split on ASCII whitespace. Text shorter than ``shingle_words``
    words forms a single shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``doc_id``, the ``fingerprint`` of the full ``text``, and ``component_id`` per row.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``. A component's id is its minimum document id, or null if all its ids are null.
    Null, empty and blank texts have fingerprint 0 and are connected like any other. Duplicate rows
    each get a result, and empty input returns no rows. Other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words, F.col("doc_id"))
    return _with_component_key(fingerprints, max_distance).select(
        F.col("key").alias("doc_id"),
        "fingerprint",
        F.col("least_key").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Keep only the row with the minimum id, unchanged, from each of the ``near_duplicate_groups``.

    Null ids sort last. Ties are broken by text hash, then by the remaining columns, regardless of
    their names. Null and blank texts are deduplicated to a single row. Texts are shuffled once.
    """
    key = F.struct(
        F.col("doc_id").isNull().alias("lacks_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )

    def find_keys_to_drop() -> DataFrame:
        grouped = _with_component_key(
            _compute_fingerprints(docs, shingle_words, key), max_distance
        )
        return grouped.where(F.col("key") != F.col("least_key")).select("key")

    # Each key to drop acts as a tombstone: its null row sorts first, removing all rows for the key.
    # Spark also keeps only the first row per key before the shuffle, so duplicates cause no skew.
    keys_to_drop = materialize_with_cleanup(find_keys_to_drop, "near-duplicates")
    keyed = docs.select(F.struct("*").alias("row"), key.alias("key"))
    tiebreaker = F.to_json(F.col("row").dropFields("text")).asc_nulls_first()
    candidates = keyed.unionByName(keys_to_drop, allowMissingColumns=True)
    return (
        first_per_key(candidates, ["key"], [tiebreaker])
        .dropna(subset="row")
        .select("row.*")
    )


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, key: Column
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    hash_batch = partial(_fingerprint_batch, shingle_words)
    fingerprint = map_arrow_batches(
        docs.sparkSession, hash_batch, to_utf8("text"), "long"
    )
    return materialize(
        docs.select(key.alias("key"), fingerprint.alias("fingerprint")), "simhashes"
    )


def _fingerprint_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [compute_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
    )


def _with_component_key(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``least_key``, the minimum key in the connected component of each row's fingerprint."""
    component_keys = materialize_with_cleanup(
        lambda: _compute_component_keys(fingerprints, max_distance), "component-names"
    )
    return join_lookup(fingerprints, component_keys, "fingerprint")


def _compute_component_keys(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("least_key")),
        "distinct-simhashes",
    )
    components = connected_components(find_spanning_edges(nodes, max_distance))
    labels = materialize(
        components.toDF("fingerprint", "component"), "linked-simhashes"
    )
    members = materialize(
        join_lookup(nodes, labels, "fingerprint", "inner"), "component-members"
    )
    min_keys = members.groupBy("component").agg(
        F.min("least_key").alias("least_linked")
    )
    member_keys = join_lookup(members, min_keys, "component").select(
        "fingerprint", "least_linked"
    )
    return nodes.join(member_keys, "fingerprint", "left").select(
        "fingerprint", F.coalesce("least_linked", "least_key").alias("least_key")
    )
