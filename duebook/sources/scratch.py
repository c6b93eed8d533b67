"""Materialize intermediate results in the shared checkpoint folder to survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from duebook.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_pending_cleanup: ContextVar[list[DataFrame]] = ContextVar("to_free")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is deleted when the application exits, and return its path."""
    folder = f"{get_shared_folder(spark)}/duebook-{label}-{uuid4().hex}"
    files.make_temporary_folder(spark, folder)
    return folder


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch folder and read it back, so it is computed only once.

    This truncates the lineage, gives the optimiser an accurate size and allows column pruning.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, label)
    df.write.mode("append").parquet(folder)
    materialized = spark.read.schema(df.schema).parquet(folder)
    _scratch_folders[materialized] = folder
    _pending_cleanup.get([]).append(materialized)
    return materialized


def materialize_with_cleanup(
    build_df: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_df`` and release any intermediates it materialized."""
    with freeing_scratch():
        materialized = materialize(build_df(), label)
        _pending_cleanup.get().remove(materialized)
    _pending_cleanup.get([]).append(materialized)
    return materialized


def materialize_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with the row count observed during the write."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, F.count("*").alias("rows")), label
    )
    return materialized, observation.get["rows"]


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files of ``materialize`` results no longer needed. Ignore other DataFrames."""
    for df in dfs:
        if folder := _scratch_folders.pop(df, None):
            files.remove_temporary_folder(df.sparkSession, folder)


@contextmanager
def freeing_scratch() -> Iterator[None]:
    """On exit, release every DataFrame materialized within this context.

    Intended for jobs that write out their results. Can also be used as a decorator.
    """
    token = _pending_cleanup.set(materialized_dfs := [])
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        release_materialized(*materialized_dfs)
