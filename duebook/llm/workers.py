"""Helpers for running NumPy and Arrow code on batches of whole texts in Spark's Python workers."""

from collections.abc import Callable, Iterator
from io import BytesIO
from pathlib import Path
from uuid import uuid4
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import duebook
from duebook.sources import files
from duebook.sources.scratch import create_scratch_folder
from duebook.sources.sizes import estimated_bytes, split_bytes

# Splitting and encoding a batch takes roughly ten times its size in worker memory.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "8m"
# Smaller inputs do not justify the startup cost of another worker.
MIN_TASK_BYTES = 2**20

_applications_with_library: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    package_dir = Path(duebook.__file__).parent
    app_id = spark.sparkContext.applicationId
    if app_id in _applications_with_library or not package_dir.is_dir():
        return
    zip_buffer = BytesIO()
    with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    path = f"{create_scratch_folder(spark, 'library')}/duebook-{uuid4().hex}.zip"
    files.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _applications_with_library.add(app_id)


def repartition_small_table(stored: DataFrame) -> DataFrame:
    """Repartition a stored table across cores if it fits one split and has too few files for them.

    Such a table is often a single row group, which would be read and processed by a single task.
    """
    spark = stored.sparkSession
    size_bytes = estimated_bytes(stored)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES
    )
    if size_bytes <= split_bytes(spark) and len(stored.inputFiles()) < num_partitions:
        return stored.repartition(num_partitions)
    return stored


def to_utf8(text: Column | str) -> Column:
    """Convert text to UTF-8. Null becomes empty; invalid bytes become replacement characters."""
    return F.coalesce(F.make_valid_utf8(text), F.lit("")).cast("binary")


def map_arrow_batches(
    spark: SparkSession,
    compute: Callable[[pa.Array], pa.Array],
    values: Column,
    returns: str,
) -> Column:
    """Apply ``compute`` to each Arrow batch of ``values`` and return the resulting column."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(compute, batches)

    prepare_workers(spark)
    # Mark the UDF nondeterministic, or the optimiser would copy it into every filter on its result.
    return F.arrow_udf(process_batches, returns).asNondeterministic()(values)


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's contiguous bytes and the n + 1 offsets that delimit its values."""
    values = values.cast(pa.binary())
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``content``. This is the inverse of ``flatten``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_runs(values: pa.Array, boundaries: np.ndarray) -> pa.Array:
    """Concatenate the binary values between each pair of consecutive boundaries."""
    content, offsets = flatten(values)
    return unflatten(content, offsets[boundaries])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
