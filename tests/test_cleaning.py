"""Tests for cleaning rules and the reports on rejected records."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from duebook.operators import cleaning, feed_audit, feed_profile
from duebook.plans import feed
from duebook.sources.tables import RAW_FEED
from tests.awkward_tables import make_edge_case_records
from tests.helpers import frame, make_raw_feed, rows, staged


def build_clean_quality_report(raw):
    clean = cleaning.clean_transactions(raw)
    return feed_profile.clean_quality_report(clean, feed_profile.distinct_id_count(raw))


def test_casts_fields_and_preserves_customer_and_policy_ids(spark):
    record = {
        "transaction_id": " +012 ",
        "customer_id": " c1",
        "transaction_date": "2023-01-15T23:59:59.999999999",
        "province": "\tval-doréne ",
        "premium_amount": "0",
        "payment_frequency": "   ",
    }
    assert rows(cleaning.clean_transactions(make_raw_feed(spark, record))) == [
        (
            12,
            " c1",
            "P1",
            date(2023, 1, 15),
            "Life",
            "Active",
            Decimal(0),
            "Val-Doréne",
            "",
            "Paid",
        )
    ]


def test_rejects_both_invalid_first_record_and_its_valid_duplicate(spark, any_size):
    invalid = {"payment_status": None, "premium_amount": "-1"}
    raw = make_raw_feed(spark, invalid, {"transaction_id": "01"})
    assert cleaning.clean_transactions(raw).isEmpty()
    assert rows(build_clean_quality_report(raw)) == [(0, 1, 0, 0)]
    assert rows(feed_audit.find_id_conflicts(raw)) == [(1, 2, 1, 2, True)]
    assert rows(
        feed_audit.rejected_records(raw), "feed_seq", "reason", "bad_fields"
    ) == [
        (1, "incomplete", "premium_amount,payment_status"),
        (2, "duplicate_id", ""),
    ]


def test_deduplication_keeps_lowest_feed_seq_regardless_of_storage_order(spark):
    raw = make_raw_feed(
        spark, {"feed_seq": 9}, {"transaction_id": "1", "customer_id": "earlier"}
    )
    assert rows(cleaning.clean_transactions(raw), "customer_id") == [("earlier",)]


def test_null_and_unparseable_ids_count_as_one_id(spark, any_size):
    raw = make_raw_feed(
        spark, *({"transaction_id": raw_id} for raw_id in (None, "7.0", "N/A"))
    )
    report = feed_profile.raw_quality_report(raw)
    assert rows(report, "duplicate_transaction_ids", "missing_transaction_id") == [
        (2, 3)
    ]
    assert rows(feed_audit.funnel_by_file(raw)) == [
        ("office.csv", 3, 2, 1, 0, Decimal(0))
    ]
    assert feed_audit.find_id_conflicts(raw).isEmpty()


def test_raw_report_does_not_count_invalid_values_as_missing(spark):
    raw = make_raw_feed(
        spark, {"transaction_date": "soon", "premium_amount": "-1", "province": " "}
    )
    assert rows(feed_profile.raw_quality_report(raw)) == [(1,) + (0,) * 11]


@pytest.mark.parametrize(
    "records", [make_edge_case_records()[RAW_FEED], []], ids=["awkward", "empty"]
)
def test_observed_reports_match_separately_computed_reports(spark, tmp_path, records):
    raw = frame(spark, RAW_FEED.schema, records)
    observed = feed.clean_feed(raw, str(tmp_path)).reports
    expected = {
        "raw_quality_report": feed_profile.raw_quality_report(raw),
        "clean_quality_report": build_clean_quality_report(raw),
    }
    for name, report in expected.items():
        assert observed[name].dtypes == report.dtypes
        assert rows(observed[name]) == rows(report)


def test_clean_report_detects_duplicates_and_nulls(spark):
    invalid_df = staged(
        spark, {}, {"transaction_id": 1}, {"province": None, "premium_amount": None}
    )
    assert rows(feed_profile.clean_quality_report(invalid_df, first_records=5)) == [
        (3, 2, 1, 2)
    ]


def test_clean_report_reflects_rows_actually_written(spark, tmp_path, monkeypatch):
    def duplicate_rows(df):
        return df.withColumn("copy", F.explode(F.lit([1, 2])))

    monkeypatch.setattr(cleaning, "drop_incomplete", duplicate_rows)
    raw = make_raw_feed(spark, {"province": " "}, {"province": None})
    reports = feed.clean_feed(raw, str(tmp_path)).reports
    assert rows(reports["clean_quality_report"]) == [(4, -2, 2, 2)]


def test_every_record_is_either_clean_or_quarantined(spark, data_root):
    raw = RAW_FEED.read(spark, f"{data_root}/sf0.001")
    clean = cleaning.clean_transactions(raw)
    rejected = feed_audit.rejected_records(raw)
    assert clean.count() + rejected.count() == raw.count()


def test_output_is_unchanged_by_feed_replay_and_repartitioning(spark, data_root):
    raw = RAW_FEED.read(spark, f"{data_root}/sf0.001")
    replayed = (
        raw.withColumn("feed_seq", F.col("feed_seq") + 10**12).union(raw).repartition(7)
    )
    assert rows(cleaning.clean_transactions(replayed)) == rows(
        cleaning.clean_transactions(raw)
    )
