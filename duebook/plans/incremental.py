"""Incremental merge of a new extract into the warehouse without a full rebuild.

Every job here is idempotent: it is safe to rerun after an interrupted or completed run.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators import history, star
from duebook.operators.skew import join_lookup
from duebook.plans import build
from duebook.session import run_concurrently
from duebook.sources.scratch import freeing_scratch, materialize
from duebook.sources.sizes import with_reliable_size_estimate
from duebook.sources.warehouse import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_POLICY,
    FACT_TRANSACTION,
    PAYMENT_MART,
    Table,
    Warehouse,
)


@freeing_scratch()
def upsert_facts(warehouse: Warehouse, staged: DataFrame) -> None:
    """Upsert staged transactions into the fact table, replacing all rows with a matching id.

    Only the months that contain a staged row or a matched existing row are rewritten.
    """
    warehouse.recover(FACT_TRANSACTION)
    key = "transaction_id"
    incoming = star.fact_transaction(staged)

    # Ids increase over time, so a range filter lets Parquet skip most of the table's history.
    min_id, max_id = incoming.agg(F.min(key), F.max(key)).first()
    in_range = warehouse.read(FACT_TRANSACTION).where(
        F.col(key).between(min_id, max_id)
    )
    matched = join_lookup(
        in_range.select(key, "date_key"), incoming.select(key), key, "left_semi"
    )
    # Most staged ids are new, so the matched set is often small enough to avoid a second shuffle.
    matched = materialize(matched, "matched-facts")
    months = _affected_months(
        FACT_TRANSACTION, matched.unionByName(incoming.select(key, "date_key"))
    )

    retained = _drop_replaced_rows(
        warehouse.read(FACT_TRANSACTION, months), matched, key
    )
    warehouse.rewrite(FACT_TRANSACTION, retained.unionByName(incoming), months)


@freeing_scratch()
def upsert_dimensions(warehouse: Warehouse, staged: DataFrame) -> None:
    """Upsert one row per staged customer and policy with its latest attributes."""
    customers, policies = history.latest_dimensions(staged)
    merges = [
        partial(_upsert_dimension, warehouse, DIM_CUSTOMER, customers),
        partial(_upsert_dimension, warehouse, DIM_POLICY, policies),
    ]
    run_concurrently(warehouse.spark, merges)


@freeing_scratch()
def upsert_dates(warehouse: Warehouse, staged: DataFrame) -> None:
    """Add the staged dates that are missing from the date dimension."""
    _upsert_dimension(
        warehouse,
        DIM_DATE,
        with_reliable_size_estimate(star.dim_date(staged), "staged-days"),
    )


def merge_extract(warehouse: Warehouse, extract: DataFrame) -> None:
    """Stage a cleaned extract and merge it into all four tables of the star schema."""
    staged = build.write_staging(warehouse, extract)
    merges = (upsert_facts, upsert_dimensions, upsert_dates)
    run_concurrently(
        warehouse.spark, [partial(merge, warehouse, staged) for merge in merges]
    )


@freeing_scratch()
def refresh_mart_months(warehouse: Warehouse, extract: DataFrame) -> list[int]:
    """Rebuild the mart months an extract covers using only that extract; return the months."""
    source = star.StarSchema.from_staging(star.staging(extract))
    months = _affected_months(FACT_TRANSACTION, source.dates)
    warehouse.rewrite(PAYMENT_MART, star.payment_mart(source), months)
    return months


def _upsert_dimension(
    warehouse: Warehouse, dimension: Table, incoming: DataFrame
) -> None:
    """Upsert rows into a dimension, using its first column as the merge key."""
    warehouse.recover(dimension)
    key = dimension.schema.names[0]
    retained = _drop_replaced_rows(warehouse.read(dimension), incoming, key)
    warehouse.rewrite(dimension, retained.unionByName(incoming))


def _drop_replaced_rows(
    existing: DataFrame, replaced: DataFrame, key: str
) -> DataFrame:
    return join_lookup(existing, replaced.select(key), key, "left_anti")


def _affected_months(table: Table, df: DataFrame) -> list[int]:
    """Return the table's months that the rows fall in; there are few enough to collect safely."""
    return sorted(month for (month,) in df.select(table.month()).distinct().collect())
