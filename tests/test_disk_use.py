"""Tests for shuffle volume and storage use during a refresh."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from duebook.operators import feed_profile, repeats
from duebook.plans import build, feed
from duebook.queries.outputs import own_warehouse
from duebook.sources.scratch import materialize
from duebook.sources.warehouse import (
    CORE_TABLES,
    FACT_TRANSACTION,
    PAYMENT_MART,
    STAGING,
)
from tests.helpers import (
    LARGE_TABLE_SETTINGS,
    frame,
    get_physical_plan,
    make_raw_feed,
    rows,
    session_settings,
    staged,
)


@pytest.mark.parametrize("words, most_shuffled", [(1, 30), (repeats.FILTER_WORDS, 7)])
def test_duplicate_keys_are_never_classified_as_unique(
    spark, monkeypatch, words, most_shuffled
):
    monkeypatch.setattr(repeats, "FILTER_WORDS", words)
    df = frame(spark, "key long", zip([*range(-100, 100), 7, 7, -3, None, None]))
    unique_df, possible_duplicates_df = repeats.split_unique_rows(df, "key")
    assert rows(unique_df.union(possible_duplicates_df)) == rows(df)
    assert not {(7,), (-3,), (None,)} & set(rows(unique_df))
    assert possible_duplicates_df.count() <= most_shuffled


@pytest.mark.parametrize(
    "ids", [[], ["1", "2", "x"], ["1", "+1", "2", None, "x", "3", " 3", "4"]]
)
def test_large_materialized_feed_has_same_output_without_shuffling_unique_ids(
    spark, tmp_path, ids
):
    provinces = ["N/A", "one", "two"] * 3
    records = (
        {"transaction_id": raw_id, "province": name}
        for raw_id, name in zip(ids, provinces)
    )
    raw_df = materialize(make_raw_feed(spark, *records), "feed")

    def clean_and_collect():
        cleaned = feed.clean_feed(raw_df, str(tmp_path))
        return [rows(df) for df in (cleaned.extract, *cleaned.reports.values())]

    expected = clean_and_collect()
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        assert clean_and_collect() == expected
        plan = get_physical_plan(feed_profile.deduplicate_with_profile(raw_df))
        derived_plan = get_physical_plan(
            feed_profile.deduplicate_with_profile(raw_df.sample(0.5))
        )
    assert (plan.count("FileScan parquet [_word"), plan.count("Exchange hash")) == (
        2,
        1,
    )
    assert derived_plan.count("FileScan") == 1


def test_transaction_grain_tables_use_zstd_compression(spark):
    def get_codec(table_path):
        part_file = next(Path(table_path.removeprefix("file:")).glob("*.parquet"))
        return pq.read_metadata(part_file).row_group(0).column(0).compression

    with own_warehouse(spark, None) as warehouse:
        build.build_tables(warehouse, staged(spark, {}))
        zstd_tables = [
            table for table in CORE_TABLES if get_codec(warehouse.path(table)) == "ZSTD"
        ]
    assert zstd_tables == [STAGING, FACT_TRANSACTION, PAYMENT_MART]
