"""Output locations for the tables and results written by named queries."""

from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import sha256

from pyspark.sql import SparkSession

from duebook.sources import files
from duebook.sources.scratch import create_scratch_folder
from duebook.sources.warehouse import Warehouse


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new scratch folder."""
    return output or create_scratch_folder(spark, "output")


@contextmanager
def own_warehouse(
    spark: SparkSession,
    output: str | None,
    *,
    by_month: bool = False,
    build_id: str | None = None,
) -> Iterator[Warehouse]:
    """Yield a warehouse in the output folder with namespaces isolated from production.

    Namespace names include a hash of the folder path, so runs with the same folder reuse them. If
    this call creates a scratch folder, they are dropped on exit; the tables stay readable by path.
    """
    root = output_folder(spark, output)
    path_hash = sha256(files.qualify_path(spark, root).encode()).hexdigest()[:12]
    warehouse = Warehouse(spark, root, f"query_{path_hash}_", by_month, build_id)
    warehouse.create_layers()
    try:
        yield warehouse
    finally:
        if not output:
            for namespace in warehouse.namespaces().values():
                spark.sql(f"DROP SCHEMA {namespace} CASCADE")


def results_folder(warehouse: Warehouse) -> str:
    """Return the folder for a query's reports, under its warehouse root."""
    return f"{warehouse.root}/results"
