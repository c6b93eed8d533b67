"""Tests that shards are contiguous, balanced, gapless and independent of input partitioning."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from duebook.llm import queries, sharding
from tests.helpers import frame, collect_in_order, rows, session_settings, sort_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def assert_balanced_and_gapless(assignments, num_shards):
    """Assert that (shard, slot, size) rows form balanced shards with consecutive slots."""
    totals, counts = Counter(), Counter()
    for shard, slot, size in sorted(assignments):
        assert 0 <= shard < num_shards and slot == counts[shard]
        counts[shard] += 1
        totals[shard] += size
    max_row_size = max(size for *_, size in assignments)
    mean = totals.total() / num_shards
    assert all(abs(totals[shard] - mean) <= max_row_size for shard in range(num_shards))


def test_row_is_assigned_to_shard_containing_its_byte_midpoint(spark):
    sizes_df = frame(
        spark, "name string, bytes int", zip("ebadcf", [4, 8, 4, None, 2, 2])
    )
    with session_settings(spark, NO_COALESCE_SETTINGS):
        sharded_df = sharding.assign_shards(sizes_df, 2, F.col("bytes"), ["name"])
    expected = list(zip("abcdef", [0, 0, 1, 1, 1, 1], [0, 1, 0, 1, 2, 3]))
    assert rows(sharded_df, "name", "shard", "slot") == expected


def test_shard_boundary_does_not_split_small_group(spark):
    sizes_df = frame(spark, "name string, bytes int", zip("abbbc", [10, 2, 2, 2, 8]))
    sharded_df = sharding.assign_shards(sizes_df, 2, F.col("bytes"), ["name"])
    assert rows(sharded_df, "name", "shard") == list(zip("abbbc", [0, 1, 1, 1, 1]))


def test_large_group_of_duplicates_is_split_across_shards(spark):
    docs = documents(
        spark, [(0, "copy")] * 200 + [(n, "x" * (n % 9)) for n in range(1, 200)], 8
    )
    size = sharding.text_size("text")
    sort_keys = [sharding.text_digest("text"), "doc_id"]
    with session_settings(spark, NO_COALESCE_SETTINGS):
        sharded_df = sharding.assign_shards(docs, 7, size, sort_keys)
    assert_balanced_and_gapless(
        collect_in_order(sharded_df.select("shard", "slot", size)), 7
    )
    assert rows(sharded_df) == rows(
        sharding.assign_shards(docs.coalesce(1), 7, size, sort_keys)
    )


def test_writes_all_edge_case_rows_in_slot_order(spark, odd_docs, tmp_path):
    size = sharding.text_size("text")
    sharded_df = sharding.assign_shards(odd_docs, 4, size, ["doc_id"])
    assert sharded_df.columns == odd_docs.columns
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))

    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(written_df, "doc_id", "text") == sort_rows(EDGE_CASE_ROWS)
    assert_balanced_and_gapless(
        collect_in_order(written_df.select("shard", "slot", size)), 4
    )
    ids = [
        doc_id
        for (doc_id,) in collect_in_order(written_df.orderBy("shard", "slot"), "doc_id")
    ]
    assert ids[:2] == [None, None] and ids[2:] == sorted(ids[2:])
    for part_file in tmp_path.glob("shards/*/*.parquet"):
        slots = pq.ParquetFile(part_file).read(["slot"])["slot"].to_pylist()
        assert slots == sorted(slots)


def test_empty_table_has_no_shards(no_docs):
    assert (
        sharding.assign_shards(no_docs, 4, F.col("n_chars"), ["doc_id"]).collect() == []
    )


def test_query_assigns_every_sample_document_to_a_shard(spark, data_dir, sample_texts):
    manifest = queries.shard_manifest(spark, data_dir)
    assert rows(manifest, "doc_id", "size", "text_crc32", "law", "grown_shard") == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in sorted(sample_texts.items())
    ]
    assert_balanced_and_gapless(collect_in_order(manifest, "shard", "slot", "size"), 16)
