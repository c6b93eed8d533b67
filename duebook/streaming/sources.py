"""Parquet streaming sources that read a landing directory or replay an existing table."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duebook.sources import files

MAX_FILES_PER_BATCH = 10_000

# By default Spark silently skips files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a landing directory, oldest first, regardless of file age."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.schema(schema).parquet(landing_dir)


def replay_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    staging_dir: str,
    min_batches: int = 3,
) -> DataFrame:
    """Replay a table in at least ``min_batches`` micro-batches to backfill a streaming job.

    Spark never splits a file across batches, so a table with too few files is first rewritten as
    smaller files in ``staging_dir``. This happens only once, so a resumed backfill sees the same
    files. Tables with enough files are streamed in place.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < min_batches:
        _split_into_files_once(df, staging_dir, min_batches)
        path = staging_dir
        df = spark.read.schema(schema).parquet(staging_dir)
    files_per_batch = min(
        max(len(df.inputFiles()) // min_batches, 1), MAX_FILES_PER_BATCH
    )
    return read_landing_stream(spark, path, schema, files_per_batch)


def _split_into_files_once(df: DataFrame, output_dir: str, num_files: int) -> None:
    spark = df.sparkSession
    marker = f"{output_dir}/_complete"
    if not files.exists(spark, marker):
        rows_per_file = math.ceil(df.count() / num_files)
        df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(
            output_dir
        )
        files.write_text(spark, marker, "")
