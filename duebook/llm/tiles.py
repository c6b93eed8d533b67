"""Top-k search of query vectors against a corpus, using tiles of bounded size.

The corpus is partitioned into blocks, each indexed once, and queries are partitioned into batches.
A tile pairs a few blocks with one batch, so task memory is independent of both table sizes and
nothing is broadcast. Tiles are as large as the bound allows, since both sides are replicated across
tiles. Rows are partitioned by position rather than content, so duplicate vectors cause no skew.
"""

from collections.abc import Callable
from functools import reduce
from io import BytesIO
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from duebook.llm.workers import positions_in_runs, prepare_workers
from duebook.sources.scratch import materialize

BLOCK_ROWS = 8192
# Blocks of high-dimensional vectors get fewer rows, to stay near this many components.
BLOCK_COMPONENTS = 2**21
# Maximum number of corpus rows and of queries per tile, measured in blocks.
TILE_BLOCKS, BATCH_BLOCKS = 8, 4


class VectorBlock(NamedTuple):
    """Vectors sorted by id. ``serials`` distinguish rows with duplicate ids."""

    ids: np.ndarray
    serials: np.ndarray
    values: np.ndarray


class Matches(NamedTuple):
    """Top matches in a block for a query batch; ``queries`` holds indices into the batch."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def merged_with(self, other: "Matches", k: int, highest_first: bool) -> "Matches":
        """Merge two results, keeping the top ``k`` per query and breaking ties by smaller id."""
        queries, ids, scores = map(np.concatenate, zip(self, other))
        order = np.lexsort((ids, -scores if highest_first else scores, queries))
        top_k = order[positions_in_runs(np.bincount(queries)) < k]
        return Matches(queries[top_k], ids[top_k], scores[top_k])


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null and all its components are finite."""
    return F.forall(vector, lambda component: F.abs(component) < float("inf"))


def search_in_tiles(
    corpus: DataFrame,
    queries: DataFrame,
    build_index: Callable[[VectorBlock], tuple],
    search: Callable[[tuple, VectorBlock], Matches],
    *,
    k: int,
    score_type: str,
    highest_first: bool,
    block_rows: int,
) -> DataFrame:
    """Return each query's top ``k`` matches across all blocks: ``query_id, rank, vec_id, score``.

    Args:
        corpus, queries: DataFrames with ``vec_id`` and ``embedding``. Rows without an id or a
            finite vector are skipped, and shorter vectors are zero-padded.
        build_index: builds the index arrays for one block.
        search: finds each query's top ``k`` in a block index, breaking ties by smaller id.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("k and block_rows must be positive")
    spark = corpus.sparkSession
    prepare_workers(spark)
    corpus, corpus_count, corpus_dim = _assign_row_ids(corpus)
    queries, query_count, query_dim = _assign_row_ids(queries)
    dim = max(corpus_dim, query_dim, 1)
    block_rows = min(block_rows, max(BLOCK_COMPONENTS // dim, 1))
    num_blocks = _num_partitions(corpus_count, block_rows)
    num_batches = _num_partitions(query_count, BATCH_BLOCKS * block_rows)
    bands_for_parallelism = _num_partitions(
        spark.sparkContext.defaultParallelism, num_batches
    )
    num_bands = min(
        num_blocks, max(_num_partitions(num_blocks, TILE_BLOCKS), bands_for_parallelism)
    )

    def search_tile(band: pa.Table, batch: pa.Table) -> pa.Table:
        if not (len(band) and len(batch)):
            return pa.table({})
        query_block = VectorBlock(*_deserialize_arrays(batch["arrays"][0].as_py()))
        block_matches = (
            search(_deserialize_arrays(block.as_py()), query_block)
            for block in band["arrays"]
        )
        top_k = reduce(
            lambda acc, x: acc.merged_with(x, k, highest_first), block_matches
        )
        columns = [
            query_block.ids[top_k.queries],
            query_block.serials[top_k.queries],
            top_k.ids,
            top_k.scores,
        ]
        return pa.table(columns, ["query_id", "serial", "vec_id", "score"])

    index = _partition_vectors(corpus, num_blocks, dim, build_index).select(
        (F.col("part") % num_bands).alias("band"),
        _explode_partition_ids(num_batches).alias("batch"),
        "arrays",
    )
    probes = _partition_vectors(queries, num_batches, dim, tuple).select(
        _explode_partition_ids(num_bands).alias("band"),
        F.col("part").alias("batch"),
        "arrays",
    )
    matches = (
        index.groupBy("band", "batch")
        .cogroup(probes.groupBy("band", "batch"))
        .applyInArrow(
            search_tile, f"query_id long, serial long, vec_id long, score {score_type}"
        )
    )
    score_order = F.desc("score") if highest_first else F.asc("score")
    rank = F.row_number().over(
        Window.partitionBy("serial").orderBy(score_order, "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k)


def _assign_row_ids(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the valid rows with a unique ``serial``, their count, and the maximum dimension.

    The rows are materialized so that serials stay stable across task retries.
    """
    metrics = Observation()
    valid_vectors = (
        vectors.where(F.col("vec_id").isNotNull() & is_finite("embedding"))
        .select(F.col("vec_id").cast("long"), "embedding")
        .withColumn("serial", F.monotonically_increasing_id())
        .observe(
            metrics,
            F.count("*").alias("rows"),
            F.max(F.size("embedding")).alias("width"),
        )
    )
    return (
        materialize(valid_vectors, "vectors"),
        metrics.get["rows"],
        metrics.get["width"] or 0,
    )


def _partition_vectors(
    vectors: DataFrame,
    num_partitions: int,
    dim: int,
    build_arrays: Callable[[VectorBlock], tuple],
) -> DataFrame:
    """Hash-partition the vectors and return one row per ``part`` with its serialized ``arrays``."""

    def serialize_partition(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("vec_id", "ascending"), ("serial", "ascending")])
        embeddings = table["embedding"].combine_chunks()
        components = embeddings.flatten().to_numpy()
        values = np.zeros((len(table), dim), components.dtype)
        values[np.arange(dim) < embeddings.value_lengths().to_numpy()[:, None]] = (
            components
        )
        block = VectorBlock(
            table["vec_id"].to_numpy(), table["serial"].to_numpy(), values
        )
        buffer = BytesIO()
        np.savez(buffer, *build_arrays(block))
        return pa.table({"part": [key[0].as_py()], "arrays": [buffer.getvalue()]})

    partitioned = vectors.withColumn(
        "part", F.pmod(F.xxhash64("serial"), F.lit(num_partitions))
    )
    return partitioned.groupBy("part").applyInArrow(
        serialize_partition, "part long, arrays binary"
    )


def _deserialize_arrays(content: bytes) -> tuple:
    return tuple(np.load(BytesIO(content)).values())


def _num_partitions(count: int, partition_size: int) -> int:
    return max(-(-count // partition_size), 1)


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_partitions - 1)))
