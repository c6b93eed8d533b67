"""Tests that evaluate models on post-cutoff holdout data and check for data leakage."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from duebook.models import (
    forecast,
    lapse_risk,
    overdue_risk,
    segments,
    status_projection,
)
from duebook.queries import models
from duebook.queries.models import FORECAST_START, RISK_CUTOFF
from duebook.sources.tables import STAGED
from tests.helpers import assert_same_table, rows, staged


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def history(spark, data_dir):
    transactions = STAGED.read(spark, data_dir).toArrow().to_pandas()
    return transactions.assign(overdue=transactions.payment_status == "Overdue")


@pytest.fixture
def book(spark, data_root):
    return STAGED.read(spark, f"{data_root}/sf0.001")


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    concordant_pairs = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return concordant_pairs / (positives * negatives)


def override_values_from_date(df, start_date, **overrides):
    in_range = F.col("transaction_date") >= start_date
    return df.withColumns(
        {
            name: F.when(in_range, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )


def test_overdue_risk_outperforms_policy_rate_baseline_and_is_calibrated(
    spark, data_dir, history
):
    daily = history.groupby(["policy_id", "transaction_date"]).overdue.agg(
        ["sum", "count"]
    )
    prior_totals = daily.groupby("policy_id").cumsum() - daily
    baseline = ((prior_totals["sum"] + 1) / (prior_totals["count"] + 7)).rename(
        "baseline"
    )
    holdout = history[history.transaction_date >= RISK_CUTOFF].join(
        baseline, on=daily.index.names
    )

    scores = models.overdue_risk_model(spark, data_dir).toPandas()
    scored = holdout.merge(scores, on="transaction_id", validate="1:1")
    assert len(scored) == len(holdout) == len(scores)
    assert scored.is_overdue.equals(scored.overdue)
    assert scored.overdue_probability.between(0, 1).all()
    assert area_under_roc(scored.overdue, scored.overdue_probability) > area_under_roc(
        scored.overdue, scored.baseline
    )
    assert scored.overdue_probability.mean() == pytest.approx(
        scored.overdue.mean(), abs=0.02
    )


def test_overdue_risk_ignores_same_day_and_future_payments(book):
    as_of_date = date(2023, 8, 1)
    ids_to_date_df = book.where(F.col("transaction_date") <= as_of_date).select(
        "transaction_id"
    )

    def get_scores(transactions):
        scored_df = overdue_risk.fit_and_score(transactions, RISK_CUTOFF)
        scored_to_date_df = scored_df.join(ids_to_date_df, "transaction_id")
        return dict(rows(scored_to_date_df, "transaction_id", "overdue_probability"))

    assert get_scores(
        override_values_from_date(book, as_of_date, payment_status="Overdue")
    ) == pytest.approx(get_scores(book))


def test_lapse_risk_matches_overdue_rate_baseline_and_is_calibrated(
    spark, data_dir, history
):
    is_pre_cutoff = history.transaction_date < RISK_CUTOFF
    pre_cutoff_history = history[is_pre_cutoff].sort_values(
        ["transaction_date", "transaction_id"]
    )
    latest = pre_cutoff_history.drop_duplicates("policy_id", keep="last")
    lapsed_policy_ids = history[
        ~is_pre_cutoff & (history.policy_status == "Lapsed")
    ].policy_id

    scored = models.lapse_risk_model(spark, data_dir).toPandas()
    baseline = scored.policy_id.map(
        pre_cutoff_history.groupby("policy_id").overdue.mean()
    )
    assert sorted(scored.policy_id) == sorted(
        latest[latest.policy_status == "Active"].policy_id
    )
    assert scored.lapsed.equals(scored.policy_id.isin(lapsed_policy_ids))
    assert scored.lapse_probability.between(0, 1).all()
    assert area_under_roc(scored.lapsed, scored.lapse_probability) > (
        area_under_roc(scored.lapsed, baseline) - 0.02
    )
    assert scored.lapse_probability.mean() == pytest.approx(
        scored.lapsed.mean(), abs=0.02
    )


def test_lapse_risk_ignores_data_on_or_after_cutoff(book):
    def get_scores(transactions):
        model = lapse_risk.fit(transactions, RISK_CUTOFF)
        scored_df = lapse_risk.score(model, transactions, RISK_CUTOFF)
        return dict(rows(scored_df, "policy_id", "lapse_probability"))

    modified_df = override_values_from_date(
        book, RISK_CUTOFF, payment_status="Overdue", policy_status="Lapsed"
    )
    assert get_scores(modified_df) == pytest.approx(get_scores(book))


def test_overdue_risk_handles_missing_history_and_null_categories(spark):
    null_categories = dict.fromkeys(
        ["product_type", "policy_status", "payment_status", "payment_frequency"]
    )
    record = {
        **null_categories,
        "transaction_date": RISK_CUTOFF,
        "premium_amount": "-5",
    }
    transactions = staged(spark, record)
    assert rows(overdue_risk.fit_and_score(transactions, RISK_CUTOFF)) == [
        (1, False, 0.5)
    ]


def test_segments_are_compact_and_profiles_are_written(
    spark, data_dir, history, tmp_path
):
    customers = models.customer_payment_segments(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    customers = customers.set_index("customer_id").sort_index()
    by_customer = history.assign(pending=history.payment_status == "Pending").groupby(
        "customer_id"
    )
    total_premium = by_customer.premium_amount.sum().astype(float)
    assert np.allclose(customers.log_premium, np.log1p(total_premium))
    assert np.allclose(customers.overdue_share, by_customer.overdue.mean())
    assert np.allclose(customers.pending_share, by_customer.pending.mean())

    features = customers[list(segments.FEATURES)]
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(customers.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.97
    assert distances[range(len(points)), customers.segment].sum() <= 0.45 * points.size

    profiles_df = spark.read.parquet(str(tmp_path / "segment_profiles"))
    segment_sizes = customers.segment.value_counts().to_dict()
    assert dict(rows(profiles_df, "segment", "customers")) == segment_sizes


@pytest.mark.parametrize(("other_amount", "expected"), [("100.00", 1), ("-3.00", 2)])
def test_segment_count_is_limited_by_distinct_feature_vectors(
    spark, other_amount, expected
):
    transactions = staged(
        spark, {}, {"customer_id": "C2", "premium_amount": other_amount}
    )
    assert (
        len(set(rows(segments.segment_customers(transactions), "segment"))) == expected
    )


def test_forecast_is_evaluated_against_baseline(spark, data_dir, history, tmp_path):
    paid = history[history.payment_status == "Paid"]
    paid_totals = {}
    for row in paid.itertuples():
        key = (row.province, row.product_type, row.transaction_date.replace(day=1))
        paid_totals[key] = paid_totals.get(key, 0) + row.premium_amount
    training_data = history[history.transaction_date < FORECAST_START]

    predictions = rows(models.collections_forecast(spark, data_dir, str(tmp_path)))
    assert len(predictions) == 3 * len(
        set(zip(training_data.province, training_data.product_type))
    )
    error = baseline_error = 0.0
    for *series_key, month, actual, predicted in predictions:
        assert (
            actual == paid_totals.get((*series_key, month), 0)
            and 0 <= predicted < math.inf
        )
        baseline = sum(
            paid_totals.get((*series_key, date(2023, m, 1)), 0) for m in (7, 8, 9)
        )
        error += abs(predicted - float(actual))
        baseline_error += abs(float(baseline) / 3 - float(actual))

    (reported_errors,) = rows(spark.read.parquet(str(tmp_path / "forecast_errors")))
    assert reported_errors == pytest.approx((error, baseline_error))
    assert error < baseline_error * (1 if len(history) >= 100_000 else 1.5)


def test_forecast_ignores_data_in_forecast_horizon(book):
    def get_predictions(transactions):
        return rows(
            forecast.forecast_collections(transactions, FORECAST_START).drop(
                "actual_paid"
            )
        )

    modified_df = override_values_from_date(
        book, FORECAST_START, premium_amount=10**9, province="Elsewhere"
    )
    assert get_predictions(modified_df) == get_predictions(book)


MONTHLY_MILLION_PREMIUMS = [
    {
        "transaction_date": date(year, month, 15),
        "province": "Giant",
        "premium_amount": "1000000",
    }
    for year in (2022, 2023)
    for month in range(1, 13)
]


@pytest.mark.parametrize(
    "added",
    [[{"transaction_date": "2020-10-15"}], MONTHLY_MILLION_PREMIUMS],
    ids=["stray", "giant"],
)
def test_forecast_outperforms_baseline_with_outliers(spark, data_root, added):
    transactions = STAGED.read(spark, f"{data_root}/sf0.1").union(staged(spark, *added))
    forecast_df = forecast.forecast_collections(transactions, FORECAST_START)
    ((error, baseline_error),) = rows(forecast.forecast_errors(forecast_df))
    assert error < baseline_error
    for (amount,) in rows(forecast_df.where("province = 'Giant'"), "forecast_paid"):
        assert amount == pytest.approx(1_000_000, rel=0.15)


def test_forecast_is_robust_to_misplaced_decimal_point(spark):
    payments = [{"transaction_date": date(2023, month, 1)} for month in range(1, 10)]
    payments[-1]["premium_amount"] = "10000.00"
    forecast_df = forecast.forecast_collections(
        staged(spark, *payments), FORECAST_START
    )
    assert [
        amount for (amount,) in rows(forecast_df, "forecast_paid")
    ] == pytest.approx([100] * 3)


def test_project_payments_fits_trend_and_seasonality_given_sufficient_history():
    def get_payment_count(month):
        return 1000 + 5 * month + 80 * math.cos(month * math.pi / 6)

    def project(history_months):
        history = {
            month: get_payment_count(month) for month in range(-history_months, 0)
        }
        return forecast.project_payments(history, range(3))

    assert project(20) == pytest.approx(
        [get_payment_count(month) for month in range(3)], rel=0.002
    )
    assert project(60) != pytest.approx(project(48), rel=1e-9)
    assert forecast.project_payments({-2: 30}, range(1)) == pytest.approx([30])


def test_single_row_and_join_based_status_projections_match(spark, monkeypatch):
    statuses = ["Active", "Active", None, "Lapsed"]
    transactions = staged(
        spark, *({"policy_status": s} for s in statuses), {"policy_id": "P2"}
    )
    single_row_projection_df = status_projection.project_statuses(transactions, steps=2)
    assert rows(
        single_row_projection_df.where("policy_status = 'Lapsed'"), "expected_policies"
    ) == [
        (1.0,),
        (1.5,),
        (1.75,),
    ]

    monkeypatch.setattr(status_projection, "MAX_MOVES_IN_ONE_ROW", 0)
    join_projection_df = status_projection.project_statuses(transactions, steps=2)
    assert_same_table(join_projection_df.toArrow(), single_row_projection_df.toArrow())
