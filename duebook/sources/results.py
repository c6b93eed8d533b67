"""Write reports and findings as Parquet folders."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from duebook.session import run_concurrently

log = logging.getLogger(__name__)


def write_result(result: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``result`` and read it back. An empty result keeps its schema."""
    result.write.mode("overwrite").parquet(path)
    log.info("wrote %s", path)
    return result.sparkSession.read.schema(result.schema).parquet(path)


def write_results(
    results: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write the results concurrently to ``<output_dir>/<name>`` and read them back."""
    spark = next(iter(results.values())).sparkSession
    writes = [
        partial(write_result, df, f"{output_dir}/{name}")
        for name, df in results.items()
    ]
    return dict(zip(results, run_concurrently(spark, writes)))
