"""Tests for reports and checks: sort order, arithmetic and consistency across mart sources."""

from dataclasses import replace
from decimal import Decimal

import pytest

from duebook.operators import dashboard, quality, reports
from duebook.operators.star import StarSchema, payment_mart
from duebook.plans import analysis, build
from duebook.schemas import PRIORITIES
from duebook.sources.scratch import materialize
from duebook.sources.tables import read_star_schema
from tests.helpers import collect_in_order, rows, staged


def descending_key(column):
    return lambda row: (row[column] is None, -(row[column] or 0))


def ascending(column):
    return lambda row: (row[column] is None, row[column])


def most_urgent(row):
    return PRIORITIES.index(row["payment_priority"])


EXPECTED_SORT_KEYS = {
    reports.payment_status_summary: [descending_key("total_premium")],
    reports.premium_by_province: [descending_key("total_premium")],
    reports.overdue_share_by_province: [descending_key("overdue_amount")],
    reports.product_performance: [descending_key("total_premium")],
    reports.payment_status_by_product: [
        ascending("product_type"),
        descending_key("total_premium"),
    ],
    reports.policy_status_summary: [descending_key("transaction_count")],
    reports.payment_priority_summary: [most_urgent],
    reports.high_priority_transactions: [descending_key("premium_amount")],
    reports.premium_by_month: [ascending("year"), ascending("month")],
    reports.payment_status_by_month: [
        *map(ascending, ["year", "month", "payment_status"])
    ],
    reports.province_product_performance: [descending_key("total_premium")],
    reports.payment_frequency_summary: [descending_key("total_premium")],
    reports.overdue_rate_by_province: [descending_key("overdue_rate_percent")],
    reports.overdue_rate_by_product: [descending_key("overdue_rate_percent")],
    reports.mart_premium_by_province: [descending_key("total_premium")],
    reports.mart_overdue_by_province: [descending_key("overdue_amount")],
    reports.mart_product_performance: [descending_key("total_premium")],
    reports.mart_priority_cases: [most_urgent],
    dashboard.province_revenue_share: [descending_key("total_revenue")],
    dashboard.product_revenue_share: [descending_key("total_revenue")],
}


@pytest.fixture(scope="module")
def star(spark, data_root):
    return read_star_schema(spark, f"{data_root}/sf0.001")


@pytest.fixture(scope="module")
def mart(star):
    return materialize(payment_mart(star), "mart")


@pytest.fixture(scope="module")
def summary(mart):
    return materialize(reports.report_summary(mart), "summary")


@pytest.mark.parametrize("report", EXPECTED_SORT_KEYS)
def test_report_sort_order(mart, report):
    result = report(mart).collect()
    assert len(result) > 1
    assert result == sorted(
        result, key=lambda row: [key(row) for key in EXPECTED_SORT_KEYS[report]]
    )


def test_combined_reports_preserve_sort_order(mart):
    combined_rows = reports.combine_build_reports(mart).collect()
    for name in {row.report for row in combined_rows}:
        report_rows = [row for row in combined_rows if row.report == name]
        if name == "priority_cases":
            assert tuple(row.group_value for row in report_rows) == PRIORITIES
        else:
            assert report_rows == sorted(
                report_rows, key=descending_key("total_premium")
            )


@pytest.mark.parametrize("report", [*analysis.SUMMARY_ANALYSES, *build.BUILD_REPORTS])
def test_reports_from_mart_summary_match_star_schema(star, summary, report):
    assert collect_in_order(report(summary)) == collect_in_order(report(star))


@pytest.mark.parametrize(
    "report",
    [*analysis.ROW_ANALYSES, dashboard.dashboard_kpis, dashboard.dashboard_extract],
)
def test_reports_from_materialized_mart_match_star_schema(star, mart, report):
    assert rows(report(mart)) == rows(report(star))


def test_rounds_half_up_without_floating_point_error(spark):
    transactions = staged(spark, {"premium_amount": "0.10"}, {"premium_amount": "0.35"})
    star = StarSchema.from_staging(transactions)
    assert rows(reports.portfolio_summary(star)) == [(2, 0.5, 0.2, 0.1, 0.4)]


def test_customer_province_change_duplicates_mart_rows_and_fails_checks(spark):
    extract = staged(spark, {}, {"province": "Southmark"})
    star = StarSchema.from_staging(extract)
    assert (
        rows(reports.mart_premium_by_province(star), "total_premium")
        == [(Decimal(200),)] * 2
    )
    assert rows(quality.duplicate_mart_transactions(star)) == [(1, 2), (2, 2)]

    scorecard = quality.scorecard(quality.run_warehouse_checks(extract, star, star))
    failed = [
        (name, violations) for name, violations, passed in rows(scorecard) if not passed
    ]
    assert failed == [("duplicate_customers", 1), ("layer_reconciliation", 2)]


def test_unmatched_fact_has_null_key_in_mart(spark):
    transactions = staged(
        spark, {"payment_status": "Overdue", "policy_status": "Lapsed"}
    )
    star = StarSchema.from_staging(transactions)
    mart = payment_mart(replace(star, policies=star.policies.limit(0)))
    assert rows(mart, "customer_id", "policy_id", "payment_priority") == [
        ("C1", None, "MEDIUM")
    ]


def test_zero_premium_is_nonpositive_but_not_negative(spark):
    star = StarSchema.from_staging(staged(spark, {"premium_amount": "0"}))
    assert quality.nonpositive_premiums(star.facts).count() == 1
    assert quality.negative_premiums(star).isEmpty()
