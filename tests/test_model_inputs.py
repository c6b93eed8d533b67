"""Tests comparing model inputs with a row-by-row Python reference on edge-case transactions."""

import math
from collections import defaultdict
from datetime import date

import pytest

from duebook.models import forecast, lapse_risk, overdue_risk, segments
from duebook.models.logistic import LogisticModel
from duebook.queries.models import FORECAST_START, RISK_CUTOFF
from duebook.sources.tables import STAGED
from tests.awkward_tables import make_edge_case_records
from tests.helpers import frame, rows, sort_rows


@pytest.fixture
def transactions(spark, any_size):
    return frame(spark, STAGED.schema, make_edge_case_records()[STAGED])


def group_transactions(transactions, *keys):
    """Group transactions by the given keys, ordering each group by date and transaction ID."""
    groups = defaultdict(list)
    for row in transactions.orderBy("transaction_date", "transaction_id").collect():
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def filter_before_date(cutoff_date, records):
    return [row for row in records if row.transaction_date < cutoff_date]


def filter_by_status(status, records):
    return [row for row in records if row.payment_status == status]


def smoothed_overdue_rate(records):
    overdue_count = len(filter_by_status("Overdue", records))
    return (overdue_count + overdue_risk.PRIOR_OVERDUE) / (
        len(records) + overdue_risk.PRIOR_BILLED
    )


def test_overdue_risk_uses_policy_history_from_strictly_earlier_dates(transactions):
    expected = {
        (row.transaction_id, row.payment_status == "Overdue"): smoothed_overdue_rate(
            filter_before_date(row.transaction_date, records)
        )
        for records in group_transactions(transactions, "policy_id").values()
        for row in records
        if row.transaction_date >= RISK_CUTOFF
    }
    history_only_model = LogisticModel(0.0, {"past_log_odds": 1.0})
    policy_days_df = overdue_risk.policy_days(transactions)
    scored = rows(
        overdue_risk.score(
            history_only_model, transactions, policy_days_df, RISK_CUTOFF
        )
    )
    assert len(scored) == len(expected)
    assert {row[:2]: row[2] for row in scored} == pytest.approx(expected)


def test_lapse_risk_scores_policies_active_at_cutoff(transactions):
    expected = {}
    for (policy_id,), records in group_transactions(transactions, "policy_id").items():
        history = filter_before_date(RISK_CUTOFF, records)
        if history and history[-1].policy_status == "Active":
            label_window_rows = filter_before_date(
                date(2024, 1, 1), records[len(history) :]
            )
            lapsed = any(row.policy_status == "Lapsed" for row in label_window_rows)
            expected[policy_id, lapsed] = smoothed_overdue_rate(history)

    history_only_model = LogisticModel(0.0, {"overdue_log_odds": 1.0})
    scored = rows(lapse_risk.score(history_only_model, transactions, RISK_CUTOFF))
    assert {lapsed for _, lapsed in expected} == {True, False}
    assert {row[:2]: row[2] for row in scored} == pytest.approx(expected)


def test_segment_features_are_aggregated_per_customer(transactions):
    rows_by_customer = group_transactions(transactions, "customer_id")
    segmented = rows(segments.segment_customers(transactions))
    assert [(customer_id,) for customer_id, *_ in segmented] == sorted(rows_by_customer)
    for customer_id, *features, segment in segmented:
        records = rows_by_customer[(customer_id,)]
        total_premium = max(sum(row.premium_amount for row in records), 0)
        shares = [
            len(filter_by_status(s, records)) / len(records)
            for s in ("Overdue", "Pending")
        ]
        assert features == pytest.approx([math.log1p(total_premium), *shares])
        assert segment in range(5)


def test_forecast_includes_every_series_observed_before_start_date(transactions):
    expected = []
    for series_key, records in group_transactions(
        transactions, *forecast.SERIES
    ).items():
        paid_by_month = defaultdict(int)
        for row in filter_by_status("Paid", records):
            paid_by_month[row.transaction_date.replace(day=1)] += row.premium_amount
        if filter_before_date(FORECAST_START, records):
            months = (date(2023, month, 1) for month in (10, 11, 12))
            expected += [(*series_key, month, paid_by_month[month]) for month in months]

    predictions = rows(forecast.forecast_collections(transactions, FORECAST_START))
    assert [row[:4] for row in predictions] == sort_rows(expected)
    assert all(0 <= amount < math.inf for *_, amount, _ in predictions)
