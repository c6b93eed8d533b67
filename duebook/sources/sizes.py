"""Size estimates for broadcast joins and other small-table optimisations."""

from pyspark.sql import DataFrame, SparkSession

from duebook.sources.scratch import materialize

# Below this size, the overhead of scheduling a shuffle outweighs the gain in parallelism.
TINY_BYTES = 2**20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, which is based on file sizes and triggers no job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``, and so fit any task."""
    return estimated_bytes(df) <= _broadcast_limit(df)


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a plain file scan, which can be reread without recomputation."""
    return df._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"


def with_reliable_size_estimate(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` unless it is already estimated as small, so ``is_small`` is reliable.

    Spark estimates an aggregate to be as large as its input. Materializing it reveals its actual
    size, which often avoids shuffling the other side of a join.
    """
    return df if is_small(df) else materialize(df, label)


def coalesce_if_tiny(df: DataFrame) -> DataFrame:
    """A tiny table in one partition, where it is grouped and sorted without any shuffle."""
    is_tiny = estimated_bytes(df) <= min(TINY_BYTES, _broadcast_limit(df))
    return df.coalesce(1) if is_tiny else df


def split_bytes(spark: SparkSession) -> int:
    """How much of a file one task should read: ``spark.sql.files.maxPartitionBytes``."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def _broadcast_limit(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
