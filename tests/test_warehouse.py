"""Tests for warehouse builds, upserts and crash recovery."""

from dataclasses import replace
from pathlib import Path
from unittest import mock
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from duebook.operators import star
from duebook.plans import build, incremental
from duebook.queries import warehouse as queries
from duebook.sources import files
from duebook.sources.warehouse import (
    CORE_TABLES,
    DIM_CUSTOMER,
    DIM_POLICY,
    FACT_TRANSACTION,
    PAYMENT_MART,
    STAGING,
    UnfinishedTableError,
    Warehouse,
)
from tests.helpers import collect_in_order, rows, staged
from tests.test_csv_files import HEADER, SPARK_FAILURES, line, write_file

JANUARY, FEBRUARY, MARCH = (
    {"transaction_date": f"2023-0{month}-10"} for month in (1, 2, 3)
)


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path), prefix=f"test_{uuid4().hex}_", by_month=True
    )
    warehouse.create_layers()
    return warehouse


def list_part_files(warehouse, table, pattern="**"):
    return set(
        Path(warehouse.path(table).removeprefix("file:")).glob(f"{pattern}/*.parquet")
    )


def crash_during_delete(patch, warehouse, table, pattern="**"):
    """Simulate a worst-case crash: some old files are deleted before the new ones are in place."""
    original_empty = Warehouse._empty

    def empty_or_crash(self, target_table, *layout):
        if target_table != table:
            return original_empty(self, target_table, *layout)
        for part_file in list_part_files(warehouse, table, pattern):
            part_file.unlink()
        raise SimulatedCrash

    patch.setattr(Warehouse, "_empty", empty_or_crash)


def crash_during_state_write(patch, state_file, written=False):
    """Simulate a crash that leaves a state file empty, or complete if ``written`` is true."""
    original_write_text = files.write_text

    def write_or_crash(spark, path, text):
        if not path.endswith(state_file):
            return original_write_text(spark, path, text)
        original_write_text(spark, path, text if written else "")
        raise SimulatedCrash

    patch.setattr(files, "write_text", write_or_crash)


@pytest.mark.parametrize("by_month", [False, True])
def test_rebuild_replaces_tables_and_updates_catalog(spark, warehouse, by_month):
    build.build_tables(warehouse, staged(spark, JANUARY, FEBRUARY, MARCH))
    warehouse = replace(warehouse, by_month=by_month)
    build.build_tables(warehouse, staged(spark, {"province": ""}))

    other_catalog = replace(warehouse, prefix=f"other_{warehouse.prefix}")
    other_catalog.register()
    for catalog in (warehouse, other_catalog):
        counts = [
            spark.table(catalog.catalog_name(table)).count() for table in CORE_TABLES
        ]
        assert counts == [1] * 6
    assert rows(warehouse.read(PAYMENT_MART), "province") == [(None,)]


def test_registers_empty_warehouse_with_special_characters_in_path(spark, warehouse):
    warehouse = replace(warehouse, root=f"{warehouse.root}/broker's book")
    build.build_tables(warehouse, staged(spark))
    other_catalog = replace(warehouse, prefix=f"other_{warehouse.prefix}")
    other_catalog.register()
    assert spark.table(other_catalog.catalog_name(PAYMENT_MART)).isEmpty()


def test_reregistering_does_not_drop_tables_that_may_be_in_use(spark, warehouse):
    warehouse = replace(warehouse, root=f"{warehouse.root}/broker's book")
    warehouse.replace(FACT_TRANSACTION, star.fact_transaction(staged(spark, JANUARY)))
    with mock.patch.object(spark, "sql", wraps=spark.sql) as sql_spy:
        warehouse.register()
    assert not [
        call for call in sql_spy.call_args_list if call.args[0].startswith("DROP")
    ]


def test_interrupted_build_resumes_and_rebuilds_partially_written_table(
    spark, warehouse
):
    warehouse = replace(warehouse, build_id="night-1")
    extract = staged(spark, JANUARY, {**FEBRUARY, "province": "Southmark"})
    build.write_staging(warehouse, extract)
    build.store_dimensions(warehouse)
    fail_on_second_row = F.assert_true(F.col("transaction_id") < 2).isNull()
    failing_df = star.fact_transaction(extract).where(fail_on_second_row)
    with pytest.raises(SPARK_FAILURES):
        warehouse.replace(FACT_TRANSACTION, failing_df)
    with pytest.raises(UnfinishedTableError):
        warehouse.read(FACT_TRANSACTION)

    staging_files = list_part_files(warehouse, STAGING)
    build.build_tables(warehouse, extract)
    assert list_part_files(warehouse, STAGING) == staging_files
    expected = star.payment_mart(star.StarSchema.from_staging(extract))
    assert rows(warehouse.read(PAYMENT_MART)) == rows(expected)

    build.write_staging(replace(warehouse, build_id="night-2"), extract)
    assert list_part_files(warehouse, STAGING).isdisjoint(staging_files)


def test_upsert_rewrites_only_affected_month_partitions(spark, warehouse, any_size):
    existing_df = staged(spark, JANUARY, FEBRUARY, {**JANUARY, "transaction_id": 1})
    warehouse.replace(FACT_TRANSACTION, star.fact_transaction(existing_df))
    february_files = list_part_files(warehouse, FACT_TRANSACTION, "*202302")
    expected = rows(star.fact_transaction(staged(spark, MARCH, FEBRUARY)))

    for _ in range(2):
        incremental.upsert_facts(warehouse, staged(spark, MARCH))
        assert rows(warehouse.read(FACT_TRANSACTION)) == expected
    assert (
        february_files
        and list_part_files(warehouse, FACT_TRANSACTION, "*202302") == february_files
    )
    assert spark.table(warehouse.catalog_name(FACT_TRANSACTION)).count() == 2


def test_interrupted_fact_upsert_recovers_without_data_loss_or_duplicates(
    spark, warehouse, monkeypatch
):
    null_id_record = {**JANUARY, "transaction_id": None}
    correction = {**JANUARY, "payment_status": None}
    existing_df = staged(spark, JANUARY, null_id_record, MARCH)
    warehouse.replace(FACT_TRANSACTION, star.fact_transaction(existing_df))

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_during_delete(patch, warehouse, FACT_TRANSACTION, "*202301")
        incremental.upsert_facts(warehouse, staged(spark, correction))
    assert not warehouse.is_finished(FACT_TRANSACTION)

    incremental.upsert_facts(warehouse, staged(spark, correction))
    expected = star.fact_transaction(staged(spark, correction, null_id_record, MARCH))
    assert rows(warehouse.read(FACT_TRANSACTION)) == rows(expected)


def test_interrupted_dimension_upsert_preserves_keys_missing_from_staging(
    spark, warehouse, monkeypatch
):
    existing_df = staged(
        spark, {}, {"province": "Southmark"}, {"customer_id": "C2", "policy_id": "P2"}
    )
    warehouse.replace(DIM_CUSTOMER, star.dim_customer(existing_df))
    warehouse.replace(DIM_POLICY, star.dim_policy(existing_df))
    extract = staged(spark, {**MARCH, "province": None}, JANUARY)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_during_state_write(patch, f"{DIM_CUSTOMER}.b")
        incremental.upsert_dimensions(warehouse, extract)

    incremental.upsert_dimensions(warehouse, extract)
    assert rows(warehouse.read(DIM_CUSTOMER)) == [("C1", None), ("C2", "Northmark")]


def test_mart_refresh_rewrites_only_affected_month_partitions(spark, warehouse):
    existing_df = staged(spark, JANUARY, FEBRUARY, FEBRUARY)
    build.write_mart(warehouse, star.StarSchema.from_staging(existing_df))
    january_files = list_part_files(warehouse, PAYMENT_MART, "*202301")

    extract = staged(
        spark, {**FEBRUARY, "transaction_id": 8}, {**MARCH, "transaction_id": 9}
    )
    assert incremental.refresh_mart_months(warehouse, extract) == [202302, 202303]
    assert rows(warehouse.read(PAYMENT_MART), "transaction_id", "month") == [
        (1, 1),
        (8, 2),
        (9, 3),
    ]
    assert (
        january_files
        and list_part_files(warehouse, PAYMENT_MART, "*202301") == january_files
    )


def test_mart_refresh_interrupted_between_partitions_is_unfinished_until_recovered(
    spark, warehouse, monkeypatch
):
    original_move = files.move_matching

    def move_january_and_crash(spark, source, pattern, target):
        original_move(spark, source, pattern.replace("=*", "=202301"), target)
        raise SimulatedCrash

    build.write_mart(
        warehouse, star.StarSchema.from_staging(staged(spark, JANUARY, FEBRUARY))
    )
    extract = staged(
        spark, {**JANUARY, "transaction_id": 7}, {**FEBRUARY, "transaction_id": 8}
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "move_matching", move_january_and_crash)
        incremental.refresh_mart_months(warehouse, extract)
    assert not warehouse.is_finished(PAYMENT_MART)

    incremental.refresh_mart_months(
        warehouse, staged(spark, {**MARCH, "transaction_id": 9})
    )
    assert rows(warehouse.read(PAYMENT_MART), "transaction_id") == [(7,), (8,), (9,)]


@pytest.mark.parametrize(
    "lines", [[HEADER.upper() + "X", line(2)], [HEADER, line(2), line("bad")]]
)
def test_failed_load_preserves_existing_staging_table(
    spark, warehouse, tmp_path, lines
):
    build.load_staging(warehouse, write_file(tmp_path / "sound.csv", HEADER, line(1)))
    with pytest.raises(SPARK_FAILURES):
        build.load_staging(warehouse, write_file(tmp_path / "unfit.csv", *lines))
    for table in (
        warehouse.read(STAGING),
        spark.table(warehouse.catalog_name(STAGING)),
    ):
        assert rows(table, "transaction_id") == [(1,)]


def test_failed_write_preserves_existing_mart(spark, warehouse):
    mart = star.payment_mart(
        star.StarSchema.from_staging(staged(spark, JANUARY, FEBRUARY))
    )
    warehouse.replace(PAYMENT_MART, mart)
    failing_df = mart.where(F.assert_true(F.col("transaction_id") < 2).isNull())
    with pytest.raises(SPARK_FAILURES):
        warehouse.replace(PAYMENT_MART, failing_df)
    with pytest.raises(SPARK_FAILURES):
        warehouse.rewrite(PAYMENT_MART, failing_df, [202301, 202302])
    assert rows(warehouse.read(PAYMENT_MART)) == rows(mart)


@pytest.mark.parametrize("by_month", [False, True])
def test_interrupted_replace_never_exposes_partial_table(
    spark, warehouse, monkeypatch, by_month
):
    warehouse = replace(warehouse, by_month=by_month)

    def replace_facts(transaction_id):
        extract = staged(spark, {"transaction_id": transaction_id})
        return warehouse.replace(FACT_TRANSACTION, star.fact_transaction(extract))

    def read_ids_by_path_and_name():
        by_path = warehouse.read(FACT_TRANSACTION)
        by_name = spark.table(warehouse.catalog_name(FACT_TRANSACTION))
        return [rows(table, "transaction_id") for table in (by_path, by_name)]

    original_df = replace_facts(1)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_during_state_write(patch, f"{FACT_TRANSACTION}.b")
        replace_facts(2)
    assert read_ids_by_path_and_name() == [[(1,)], [(1,)]]

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_during_state_write(patch, f"{FACT_TRANSACTION}.b", written=True)
        replace_facts(3)
    assert read_ids_by_path_and_name() == [[(3,)], [(1,)]]
    assert rows(original_df, "transaction_id") == [(1,)]

    failing_df = warehouse.read(FACT_TRANSACTION).where(
        F.raise_error("stopped").isNull()
    )
    with pytest.raises(SPARK_FAILURES):
        warehouse.replace(FACT_TRANSACTION, failing_df)
    assert read_ids_by_path_and_name() == [[(3,)], [(3,)]]
    replace_facts(4)
    assert read_ids_by_path_and_name() == [[(4,)], [(4,)]]


def test_control_totals_include_duplicates_and_have_null_premium_for_dimensions(
    spark, warehouse
):
    build.build_tables(
        warehouse, staged(spark, JANUARY, {**MARCH, "province": "Southmark"})
    )
    totals = build.table_control_totals(
        warehouse, [STAGING, DIM_CUSTOMER, PAYMENT_MART]
    )
    assert collect_in_order(totals, "row_count", "total_premium") == [
        (2, 200),
        (2, None),
        (4, 400),
    ]


def test_month_partition_from_many_tasks_is_written_once_as_single_file(
    spark, warehouse, monkeypatch
):
    extract = staged(spark, *[JANUARY, FEBRUARY] * 40).repartition(16)
    warehouse.replace(FACT_TRANSACTION, star.fact_transaction(extract))
    assert len(list_part_files(warehouse, FACT_TRANSACTION)) == 2

    original_save = DataFrameWriter.save
    written_files = []

    def save_and_record_files(writer, path):
        original_save(writer, path)
        written_files.extend(Path(path.removeprefix("file:")).glob("*=*/*.parquet"))

    monkeypatch.setattr(DataFrameWriter, "save", save_and_record_files)
    incremental.upsert_facts(warehouse, extract)
    file_names_df = warehouse.read(FACT_TRANSACTION).select("_metadata.file_name")
    assert len(written_files) == 2 and set(rows(file_names_df)) == {
        (file.name,) for file in written_files
    }


def test_named_queries_keep_namespaces_only_when_folder_is_specified(
    spark, data_root, tmp_path
):
    def list_namespaces():
        return {database.name for database in spark.catalog.listDatabases("query_*")}

    data_dir = f"{data_root}/sf0.001"
    before = list_namespaces()
    assert queries.build_dim_date(spark, data_dir).count() > 0
    assert list_namespaces() == before

    queries.rebuild_after_stop(spark, data_dir, str(tmp_path))
    mart_files = set(tmp_path.glob("mart/**/*.parquet"))
    queries.rebuild_after_stop(spark, data_dir, str(tmp_path))
    assert len(list_namespaces() - before) == 3
    assert mart_files and set(tmp_path.glob("mart/**/*.parquet")) == mart_files


def test_row_counts_are_ordered_by_layer(spark, warehouse):
    build.build_tables(warehouse, staged(spark, JANUARY))
    counts = build.table_row_counts(warehouse, CORE_TABLES)
    assert collect_in_order(counts) == [(str(table), 1) for table in CORE_TABLES]


def test_fact_upsert_requires_table_partitioned_by_month(spark, warehouse):
    warehouse = replace(warehouse, by_month=False)
    warehouse.replace(FACT_TRANSACTION, star.fact_transaction(staged(spark, JANUARY)))
    with pytest.raises(ValueError, match="month by month"):
        incremental.upsert_facts(warehouse, staged(spark, MARCH))
