"""Helpers for building small test inputs and comparing results."""

import importlib
import math
import os
from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timezone
from decimal import Decimal
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duebook import schemas
from duebook.operators.skew import SLICE_ROWS_SETTING
from duebook.sources.tables import INPUT_TABLES

# Disable auto-broadcast joins and treat any key with more than two rows as a hot key.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    SLICE_ROWS_SETTING: 2,
}

# All people, places and amounts in the tests are synthetic.
VALID_RECORD = {
    "customer_id": "C1",
    "policy_id": "P1",
    "transaction_date": "2023-01-15",
    "product_type": "Life",
    "policy_status": "Active",
    "premium_amount": "100.00",
    "province": "Northmark",
    "payment_frequency": "Monthly",
    "payment_status": "Paid",
}


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, object]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_arrow_table(schema: StructType, records: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Dates and decimals may be given as strings."""
    parsers = {"date": date.fromisoformat, "decimal": Decimal}

    def parse_value(field, value):
        parser = parsers.get(field.dataType.typeName())
        return parser(value) if parser and isinstance(value, str) else value

    row_dicts = (
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in records
    )
    values = [
        {field.name: parse_value(field, row[field.name]) for field in schema}
        for row in row_dicts
    ]
    return pa.Table.from_pylist(values, to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: StructType | str, records: Iterable
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, records))


def make_raw_records(*overrides: dict) -> list[dict]:
    """Build one raw record per override from valid defaults, with sequential IDs and feed_seq."""
    received_at = datetime(2023, 2, 1, tzinfo=timezone.utc)
    ingest_metadata = {"source_file": "office.csv", "received_at": received_at}
    return [
        {
            "feed_seq": seq,
            "transaction_id": str(seq),
            **ingest_metadata,
            **VALID_RECORD,
            **override,
        }
        for seq, override in enumerate(overrides, start=1)
    ]


def make_staged_records(*overrides: dict) -> list[dict]:
    """Build one transaction per override from valid defaults, with sequential IDs."""
    return [
        {"transaction_id": seq, **VALID_RECORD, **override}
        for seq, override in enumerate(overrides, start=1)
    ]


def make_raw_feed(spark: SparkSession, *overrides: dict) -> DataFrame:
    return frame(spark, schemas.RAW_FEED, make_raw_records(*overrides))


def staged(spark: SparkSession, *overrides: dict) -> DataFrame:
    return frame(spark, schemas.TRANSACTION, make_staged_records(*overrides))


def collect_in_order(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving the DataFrame's order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls last."""
    return sort_rows(collect_in_order(df, *columns))


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    return sorted(
        records, key=lambda record: [(value is None, value) for value in record]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans():
    """Capture the physical plan of every DataFrame written within the context, from any thread."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        # Plan a copy to avoid affecting the observations that the write will populate.
        plans.append(get_physical_plan(df.select("*")))
        original_init(writer, df)

    with mock.patch.object(DataFrameWriter, "__init__", capture_plan):
        yield plans


def get_reference_sql(query: Callable) -> str | None:
    """Return a named query's reference SQL, or None if it has no single correct result."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            path = table.path(data_dir)
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            conn.read_parquet(files).create_view(table.name)
        return conn.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [(name, "ascending") for name in expected.column_names]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in expected.column_names:
        if actual[name].equals(expected[name]):
            continue
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
        for index, (actual_value, expected_value) in enumerate(pairs):
            both_doubles = isinstance(actual_value, float) and isinstance(
                expected_value, float
            )
            is_match = (
                math.isclose(actual_value, expected_value, rel_tol=1e-12)
                if both_doubles
                else actual_value == expected_value
            )
            assert (
                is_match
            ), f"{name} is {actual_value!r}; expected {expected.slice(index, 1).to_pylist()}"
