"""Tests for streaming jobs with out-of-order input and a restart after each micro-batch."""

import os
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from duebook import schemas
from duebook.operators import star
from duebook.queries import streams, streams_sql
from duebook.streaming import jobs
from duebook.streaming.sinks import AppendTable, UpsertTable
from duebook.streaming.sources import read_landing_stream, replay_table
from tests.helpers import (
    make_arrow_table,
    assert_same_table,
    frame,
    make_raw_records,
    rows,
    run_sql,
    session_settings,
    sort_rows,
    staged,
    make_staged_records,
)

OVERDUE = {"payment_status": "Overdue"}


def run_with_restarts(spark, base_dir, create_job, schema, batches):
    """Run the job one batch at a time and return a snapshot of its table after each.

    For every batch after the first, the job crashes once after writing the batch but before Spark
    commits it to the checkpoint, so every restart replays that batch.
    """
    landing = base_dir / "landing"
    landing.mkdir()
    snapshots = []
    for index, records in enumerate(batches):
        pq.write_table(make_arrow_table(schema, records), landing / f"{index}.parquet")
        job = create_job(
            read_landing_stream(spark, str(landing), schema), str(base_dir / "table")
        )
        if index:
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                with_crash_after_batch(job).catch_up()
        snapshots.append(job.catch_up().toArrow())
    return [spark.createDataFrame(snapshot) for snapshot in snapshots]


def read_stored_section(spark, base_dir, section):
    return spark.read.parquet(f"{base_dir}/table/batches/*/section={section}")


def with_crash_after_batch(job):
    def write_and_crash(batch, batch_id):
        job.write_batch(batch, batch_id)
        raise RuntimeError("stopped for the test")

    return replace(job, write_batch=write_and_crash)


def test_clean_feed_deduplicates_by_feed_order_not_arrival_order(spark, tmp_path):
    invalid_1, invalid_2, valid_3, duplicate_1, duplicate_2, duplicate_3 = (
        make_raw_records(
            {"province": None},
            {"premium_amount": "-1"},
            {},
            {"transaction_id": "1"},
            {"transaction_id": "2"},
            {"transaction_id": "3", "customer_id": "later"},
        )
    )
    batches = [[invalid_1, duplicate_2, valid_3], [duplicate_1, invalid_2, duplicate_3]]
    before, after = run_with_restarts(
        spark, tmp_path, jobs.clean_feed, schemas.RAW_FEED, batches
    )
    assert rows(before, "transaction_id") == [(2,), (3,)]
    assert rows(after, "transaction_id", "customer_id") == [(3, "C1")]
    assert rows(jobs.read_clean_feed(spark, f"{tmp_path}/table")) == rows(after)
    assert rows(read_stored_section(spark, tmp_path, 0), "feed_seq") == [(3,), (5,)]
    assert rows(read_stored_section(spark, tmp_path, 1), "feed_seq", "customer_id") == [
        (2, None)
    ]


def test_clean_feed_skips_later_duplicates_and_keeps_earliest_record(spark, tmp_path):
    first, second, third, fourth = make_raw_records(
        *({"transaction_id": "1", "customer_id": f"C{seq}"} for seq in range(1, 5))
    )
    batches = [[third], [second, fourth], [first]]
    snapshots = run_with_restarts(
        spark, tmp_path, jobs.clean_feed, schemas.RAW_FEED, batches
    )
    assert [rows(df, "customer_id") for df in snapshots] == [
        [("C3",)],
        [("C2",)],
        [("C1",)],
    ]
    assert rows(read_stored_section(spark, tmp_path, 0), "feed_seq") == [
        (1,),
        (2,),
        (3,),
    ]


def test_feed_quality_counts_each_record_once(spark, tmp_path):
    batches = [
        make_raw_records({"transaction_date": "2023-01-02"}, {"premium_amount": "NA"}),
        make_raw_records(
            {"transaction_date": "2023-01-01"},
            {"transaction_date": "?", "premium_amount": "-1"},
        ),
    ]
    *_, counts = run_with_restarts(
        spark, tmp_path, jobs.feed_quality, schemas.RAW_FEED, batches
    )
    assert rows(counts) == [(date(2023, 2, 1), 4, 1, 1, 1, 1)]


def test_late_row_updates_monthly_total_from_unrounded_sum(spark, tmp_path):
    small_premium = {"premium_amount": "0.04"}
    batches = [
        make_staged_records(small_premium, {"transaction_date": "2030-06-01"}),
        make_staged_records(small_premium),
    ]
    job = jobs.monthly_payment_status
    *_, report = run_with_restarts(spark, tmp_path, job, schemas.TRANSACTION, batches)
    assert rows(report) == [(2023, 1, "Paid", 2, 0.1), (2030, 6, "Paid", 1, 100.0)]


def test_files_are_processed_regardless_of_modification_time(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    stream_df = read_landing_stream(spark, str(landing), schemas.TRANSACTION)
    job = jobs.monthly_payment_status(stream_df, str(tmp_path / "table"))
    for name in ("recent", "mislaid"):
        pq.write_table(
            make_arrow_table(schemas.TRANSACTION, make_staged_records({})),
            tmp_path / name,
        )
    os.utime(tmp_path / "mislaid", (1e9, 1e9))

    for count, name in enumerate(("recent", "mislaid"), start=1):
        (tmp_path / name).rename(landing / name)
        assert rows(job.catch_up(), "transaction_count") == [(count,)]


def test_late_row_updates_policy_totals_without_overwriting_latest_state(
    spark, tmp_path
):
    older, newer = make_staged_records(
        {**OVERDUE, "policy_status": "Lapsed"}, {"policy_status": None}
    )
    batches = [[newer], [older]]
    *_, state = run_with_restarts(
        spark, tmp_path, jobs.policy_state, schemas.TRANSACTION, batches
    )
    assert rows(state) == [
        ("P1", 2, date(2023, 1, 15), "C1", None, "Paid", "LOW", 2, Decimal(100))
    ]


def test_alerts_are_deduplicated_and_state_store_holds_only_alerts(
    spark, tmp_path, any_size
):
    lapsed = {"policy_status": "Lapsed"}
    versions = staged(
        spark, lapsed, {**lapsed, "customer_id": "C2"}, {"policy_id": "P2"}
    )
    policies = star.dim_policy(versions)

    def make_fact(policy_id, amount):
        return (1, None, policy_id, "2023-01-15", amount, "Overdue")

    def create_job(facts, path):
        return jobs.high_priority_alerts(facts, policies, path)

    batches = [
        [make_fact("P1", "5")] * 2 + [make_fact("P2", "5")],
        [make_fact("P1", "5"), make_fact("P1", "6")],
    ]
    *_, alerts = run_with_restarts(spark, tmp_path, create_job, schemas.FACT, batches)
    assert rows(alerts, "policy_id", "premium_amount") == [("P1", 5), ("P1", 6)]
    assert (
        spark.read.format("statestore").load(f"{tmp_path}/table/checkpoint").count()
        == 2
    )


def test_late_payment_merges_adjacent_overdue_cases(spark, tmp_path):
    dates = [date(2023, 1, 1) + timedelta(days) for days in (0, 45, 90, 136)]
    first, late, third, isolated = make_staged_records(
        *({**OVERDUE, "transaction_date": d} for d in dates)
    )
    batches = [[first, third, isolated], [late]]
    job = jobs.overdue_cases
    before, after = run_with_restarts(
        spark, tmp_path, job, schemas.TRANSACTION, batches
    )
    assert before.count() == 3
    assert rows(after) == [
        ("C1", dates[0], dates[2], 3, 300),
        ("C1", dates[3], dates[3], 1, 100),
    ]


def test_overdue_case_lookup_reads_only_matching_customer_bucket(spark, tmp_path):
    payments = make_staged_records(
        *({**OVERDUE, "customer_id": f"C{n}"} for n in range(100))
    )
    run_with_restarts(
        spark, tmp_path, jobs.overdue_cases, schemas.TRANSACTION, [payments]
    )
    stream_df = read_landing_stream(spark, f"{tmp_path}/landing", schemas.TRANSACTION)
    with session_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        table = jobs.overdue_cases(stream_df, f"{tmp_path}/table").table
    matched_df = table.read_matching(staged(spark, {"customer_id": "C7"}))
    assert rows(matched_df, "customer_id") == [("C7",)]
    assert (len(matched_df.inputFiles()), len(table.read().inputFiles())) == (1, 8)


def test_append_table_compaction_preserves_rows_and_bounds_folder_count(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), spark.range(0).schema, fan_in=4)
    for batch_id in range(50):
        table.write_batch(
            spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )
    assert rows(table.read()) == [(row_id,) for row_id in range(50)]
    folders_per_span = Counter(
        folder.name.partition("-")[0] for folder in (tmp_path / "batches").iterdir()
    )
    assert folders_per_span == {"1": 6, "4": 6, "16": 3}


def test_upsert_table_compaction_keeps_latest_values_and_bounds_folder_count(
    spark, tmp_path
):
    schema = frame(spark, "key string, value long", []).schema
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], fan_in=2)
    expected = {}
    assert table.read().isEmpty()
    batches = [["a", "b"], *[["b", None], [], ["c"], [None], ["c"], ["b"]] * 3]
    for batch_id, keys in enumerate(batches):
        changes = dict.fromkeys(keys, batch_id)
        table.write_batch(frame(spark, schema, changes.items()), batch_id)
        expected |= changes
        assert rows(table.read()) == sort_rows(expected.items())

    # Compaction leaves at most two folders for each span of 1, 2, 4, 8 and 16 batches.
    folders_per_span = Counter(
        folder.name.partition("-")[0] for folder in (tmp_path / "batches").iterdir()
    )
    assert folders_per_span == {"1": 2, "2": 2, "4": 2, "8": 1, "16": 1}


def test_interrupted_backfill_resumes_from_checkpoint(
    spark, data_root, tmp_path, monkeypatch
):
    data_dir = f"{data_root}/sf0.001"
    write_batch = UpsertTable.write_batch
    attempted_ids = []

    def crash_on_second_write(table, batch, batch_id):
        attempted_ids.append(batch_id)
        if len(attempted_ids) == 2:
            raise RuntimeError("stopped for the test")
        write_batch(table, batch, batch_id)

    monkeypatch.setattr(UpsertTable, "write_batch", crash_on_second_write)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        streams.stream_policy_state(spark, data_dir, str(tmp_path))
    state = streams.stream_policy_state(spark, data_dir, str(tmp_path))
    assert attempted_ids == [0, 1, 1, 2]
    assert_same_table(
        state.toArrow(), run_sql(streams_sql.STREAM_POLICY_STATE, data_dir)
    )


@pytest.mark.parametrize("files", [1, 7])
def test_replay_table_emits_all_rows_in_multiple_batches(spark, tmp_path, files):
    path, batch_sizes = str(tmp_path / "table"), []
    spark.range(100, numPartitions=files).write.parquet(path)
    (
        replay_table(spark, path, spark.range(0).schema, str(tmp_path / "parts"))
        .writeStream.option("checkpointLocation", str(tmp_path / "checkpoint"))
        .foreachBatch(lambda batch, _: batch_sizes.append(batch.count()))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    assert len(batch_sizes) >= 3 and sum(batch_sizes) == 100
