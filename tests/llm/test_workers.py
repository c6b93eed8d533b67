"""Tests for repartitioning small file-backed tables across cores."""

import pytest

from duebook.llm import workers
from tests.helpers import get_physical_plan, rows, session_settings, sort_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents


@pytest.fixture
def one_file(spark, tmp_path):
    documents(spark, EDGE_CASE_ROWS, partitions=1).write.parquet(
        f"{tmp_path}/documents"
    )
    return spark.read.parquet(f"{tmp_path}/documents")


def test_single_row_group_is_repartitioned_to_default_parallelism(
    spark, one_file, monkeypatch
):
    monkeypatch.setattr(workers, "MIN_TASK_BYTES", 1)
    repartitioned_df = workers.repartition_small_table(one_file)
    assert (
        repartitioned_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    )
    assert rows(repartitioned_df, "doc_id", "text") == sort_rows(EDGE_CASE_ROWS)


def test_table_with_multiple_splits_is_not_shuffled(spark, one_file, monkeypatch):
    monkeypatch.setattr(workers, "MIN_TASK_BYTES", 1)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert "Exchange" not in get_physical_plan(
            workers.repartition_small_table(one_file)
        )


def test_table_below_min_task_size_is_not_shuffled(one_file):
    assert "Exchange" not in get_physical_plan(
        workers.repartition_small_table(one_file)
    )
