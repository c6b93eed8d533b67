"""Helpers for creating a SparkSession and running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from duebook.sources.scratch import get_shared_folder

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

# These settings only tune performance; they do not affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Use a shuffled hash join when every dimension partition is small, to avoid sorting the facts.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Above 2,000 partitions Spark averages shuffle block sizes, which hides skew from the planner.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse compiled code across the many small queries and streaming micro-batches.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a SparkSession with the recommended settings.

    ``master`` defaults to the spark-submit value. Fails fast if a cluster has no shared folder,
    rather than hours into a job.
    """
    builder = SparkSession.builder.appName("duebook").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    get_shared_folder(spark)
    return spark


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle.

    Every action runs to completion even if another fails; the first exception in submission order
    is then raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
