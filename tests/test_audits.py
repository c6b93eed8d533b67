"""Example-based tests for audits of data issues that cleaning and warehouse checks do not catch."""

from datetime import date, datetime, timezone

from duebook.operators import arrivals, quality, spelling, star
from tests.helpers import make_raw_feed, rows, staged


def test_duplicate_files_match_on_records_and_counts_ignoring_order(spark, any_size):
    txn1 = {"transaction_id": "1"}
    txn2 = {"transaction_id": "2"}
    files = {
        "original": [txn1, txn2],
        "reordered": [txn2, txn1],
        "again": [txn1, txn2],
        "one twice": [txn1, txn1],
        "two twice": [txn2, txn2],
        "no customer": [{**txn1, "customer_id": None, "policy_id": "X"}],
        "no policy": [{**txn1, "customer_id": "X", "policy_id": None}],
    }
    records = (
        {**txn, "source_file": name} for name, txns in files.items() for txn in txns
    )
    assert rows(arrivals.find_duplicate_files(make_raw_feed(spark, *records))) == [
        ("again", "original", 2),
        ("reordered", "original", 2),
    ]


def test_dates_just_outside_delivery_window_are_implausible(spark):
    days = ["2022-01-30", "2022-01-31", "2023-03-04", "2023-03-05", "2099-02-30"]
    raw = make_raw_feed(spark, *({"transaction_date": day} for day in days))
    assert rows(arrivals.find_implausible_dates(raw), "feed_seq", "days_late") == [
        (1, 367),
        (4, -32),
    ]


def test_reporting_lag_counts_each_clean_transaction_at_first_arrival(spark):
    def received_in(year, month):
        return {"received_at": datetime(year, month, 1, tzinfo=timezone.utc)}

    duplicate = {**received_in(2023, 9), "transaction_id": "1"}
    invalid = {**received_in(2023, 2), "province": None}
    raw = make_raw_feed(
        spark,
        received_in(2022, 12),
        received_in(2023, 1),
        received_in(2023, 4),
        duplicate,
        invalid,
    )
    assert rows(arrivals.reporting_lag(raw)) == [
        (date(2023, 1, 1), 0, 2, 200, 66.7),
        (date(2023, 1, 1), 3, 1, 100, 100.0),
    ]


def test_id_variants_map_to_canonical_form(spark):
    lower_case = {"customer_id": "c1"}
    transactions = staged(spark, {}, lower_case, {**lower_case, "policy_id": "P1\t"})
    assert rows(spelling.id_spelling_variants(transactions)) == [
        ("customer_id", "c1", 2, 200, "C1"),
        ("policy_id", "P1\t", 1, 100, "P1"),
    ]


def test_category_values_are_validated_per_column(spark):
    transactions = staged(spark, {"policy_status": "Paid", "product_type": None})
    assert rows(spelling.unknown_category_values(transactions)) == [
        ("policy_status", "Paid", 1, 100)
    ]


def test_policy_holder_check_accepts_customer_from_any_policy_version(spark, any_size):
    policies = star.dim_policy(staged(spark, {}, {"customer_id": "C2"}))
    records = [{"customer_id": customer} for customer in ("C1", "C2", "C3", None)]
    facts = star.fact_transaction(staged(spark, *records, {"policy_id": "unknown"}))
    assert rows(quality.policy_holder_mismatches(facts, policies), "customer_id") == [
        ("C3",)
    ]
