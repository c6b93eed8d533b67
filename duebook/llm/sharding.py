"""Split an ordered table into contiguous shards of nearly equal byte size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.offsets import OffsetResult, assign_offsets


def text_size(text: Column | str) -> Column:
    """Return the UTF-8 byte length of the text (0 for null), plus one byte for a separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def text_digest(text: Column | str) -> Column:
    """Hash text into a uniform sort key that keeps duplicates adjacent. Null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort the rows and add a zero-based ``shard`` and ``slot`` (position within the shard).

    Each row is assigned to the shard containing its middle byte, so no shard's size differs from
    the mean by more than the largest row. Rows with the same first sort key form a group, which is
    split only if it exceeds the largest row. Large groups are thus spread across tasks and shards.

    A null size counts as 0 and null keys sort first. Duplicate rows each get a slot. Some shards
    stay empty if there are too few rows, or one row is too large, to fill them all. Existing
    ``shard`` and ``slot`` columns are replaced; all other columns are preserved.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    keys = [F.col(key) if isinstance(key, str) else key for key in order_by]
    keyed = df.select(
        F.struct("*").alias("row"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        F.struct(keys[0].alias("key")).alias("group"),
        *(key.alias(f"key_{i}") for i, key in enumerate(keys[1:])),
        # Lets range partitioning split identical rows. Unlike a random salt, it is stable on retry.
        F.spark_partition_id().alias("origin"),
    )
    sort_cols = keyed.columns[2:]
    ordered = keyed.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    sharded = _with_shard_id(
        assign_offsets(ordered.select("row", "size", "group")), num_shards
    )

    first_ranks = sharded.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    slot = F.col("rank") - F.col("first_rank")
    row = F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    return (
        sharded.join(F.broadcast(first_ranks), "shard")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to the new directory ``path``, partitioned by shard.

    Rows in each file are sorted by slot. A large shard is written by multiple tasks.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _with_shard_id(offsets: OffsetResult, num_shards: int) -> DataFrame:
    """Add the ``shard`` column. Each broadcast table has at most one row per shard."""

    def compute_shard(offset: Column, size: Column) -> Column:
        scaled_midpoint = (offset * 2 + size).cast("decimal(20,0)") * num_shards
        shard = F.call_function(
            "div", scaled_midpoint, F.lit(2 * max(offsets.total, 1))
        )
        return F.least(shard, F.lit(num_shards - 1)).cast("int")

    midpoint_shard = compute_shard(F.col("offset"), F.col("size"))
    boundary_groups = (
        offsets.rows.groupBy(midpoint_shard)
        .agg(F.min("group").alias("group"))
        .select("group")
    )
    unsplit_groups = (
        offsets.rows.join(F.broadcast(boundary_groups), "group", "left_semi")
        .groupBy("group")
        .agg(F.min("offset").alias("offset"), F.sum("size").alias("size"))
        .where(F.col("size") <= offsets.largest)
        .select("group", midpoint_shard.alias("shard"))
    )
    return offsets.rows.join(F.broadcast(unsplit_groups), "group", "left").withColumn(
        "shard", F.coalesce("shard", midpoint_shard)
    )
