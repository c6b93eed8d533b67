"""Two-pass global prefix sums, without shuffling the rows or moving them to a single partition.

The first pass computes prefix sums within each partition and materializes them with the rows. The
second adds the total of all preceding partitions. Because the first pass is materialized, executor
loss or a different split of the stored files cannot change a row's offset.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from duebook.llm.workers import prepare_workers
from duebook.sources.scratch import materialize

_ADDED_COLUMNS = ("part", "offset", "rank")


@dataclass(frozen=True)
class OffsetResult:
    """Rows with their global offsets, plus the total and maximum row size."""

    rows: DataFrame
    total: int
    largest: int


def assign_offsets(
    df: DataFrame,
    size_fn: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
    sized_schema: StructType | None = None,
) -> OffsetResult:
    """Add ``offset``, the total ``size`` of all preceding rows, and ``rank``, their count.

    Rows are ordered by partition, then by position within the partition.

    Args:
        size_fn: maps each batch to a batch with ``sized_schema``, for sizes that must be computed
            in Python. Runs as part of the first pass.
    """
    spark = df.sparkSession

    def add_local_offsets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        rank = 0
        for batch in map(size_fn, batches) if size_fn else batches:
            sizes = batch["size"].to_numpy().astype(np.int64)
            ranks = rank + np.arange(len(sizes))
            new_columns = (
                np.full_like(ranks, partition_id),
                offset + _exclusive_cumsum(sizes),
                ranks,
            )
            yield pa.record_batch(
                [*batch.columns, *new_columns], [*batch.schema.names, *_ADDED_COLUMNS]
            )
            offset = offset + sizes.sum()
            rank = rank + len(sizes)

    prepare_workers(spark)
    new_fields = [StructField(name, LongType()) for name in _ADDED_COLUMNS]
    schema = StructType([*(sized_schema or df.schema), *new_fields])
    local_offsets = materialize(df.mapInArrow(add_local_offsets, schema), "local-sums")

    # One row per first-pass task, which bounds the data collected and broadcast.
    partition_stats = (
        local_offsets.groupBy("part")
        .agg(
            F.sum("size").alias("total"),
            F.count("*").alias("rows"),
            F.max("size").alias("most"),
        )
        .toArrow()
        .sort_by("part")
    )
    partition_ids, totals, counts, max_sizes = (
        column.to_numpy() for column in partition_stats.columns
    )
    base_offsets = pa.table(
        {
            "part": partition_ids,
            "size_before": _exclusive_cumsum(totals),
            "rows_before": _exclusive_cumsum(counts),
        }
    )
    global_offsets = (
        local_offsets.join(F.broadcast(spark.createDataFrame(base_offsets)), "part")
        .withColumn("offset", F.col("offset") + F.col("size_before"))
        .withColumn("rank", F.col("rank") + F.col("rows_before"))
        .drop(*base_offsets.column_names)
    )
    return OffsetResult(
        global_offsets, int(totals.sum()), int(max_sizes.max(initial=0))
    )


def _exclusive_cumsum(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes
