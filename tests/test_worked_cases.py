"""Test insights and audits against hand-calculated boundary cases."""

from datetime import date, datetime
from decimal import Decimal

from duebook import schemas
from duebook.operators import (
    arrears,
    billing,
    history,
    in_force,
    reconciliation,
    recovery,
    star,
    trends,
)
from tests.helpers import frame, make_raw_feed, rows, session_settings, staged

OVERDUE = {"payment_status": "Overdue"}
PENDING = {"payment_status": "Pending"}
LAPSED = {"policy_status": "Lapsed"}


def make_transaction(day, amount="100", **overrides):
    """Build a transaction record; `day` is YYYY-MM-DD, or MM-DD for a date in 2023."""
    full_date = day if len(day) > 5 else f"2023-{day}"
    return {"transaction_date": full_date, "premium_amount": amount, **overrides}


def test_double_charges_flag_duplicates_within_three_days(spark):
    matching_charges = [
        make_transaction("01-01"),
        make_transaction("01-04"),
        make_transaction("01-08"),
        make_transaction("01-08"),
        make_transaction("01-08"),
    ]
    other_charges = [
        make_transaction("01-08", "100.01"),
        make_transaction("01-08", policy_id="P2"),
        *[make_transaction("01-09", "0")] * 2,
    ]
    result_df = billing.suspected_double_charges(
        staged(spark, *matching_charges, *other_charges)
    )
    columns = "transaction_id", "previous_transaction_id", "days_apart"
    assert rows(result_df, *columns) == [(2, 1, 3), (4, 3, 0), (5, 4, 0)]


def test_outliers_are_strictly_above_ten_times_or_below_a_tenth_of_median(spark):
    amounts_by_policy = {
        "P1": ["9.99", "10", "90", "110", "1000", "1000.01"],
        "too short": ["1", "1", "1", "500"],
        "median of zero": ["0", "0", "0", "0", "500"],
    }
    records = [
        make_transaction("01-01", amount, policy_id=policy)
        for policy, amounts in amounts_by_policy.items()
        for amount in amounts
    ]
    result_df = billing.premium_outliers(staged(spark, *records))
    columns = "transaction_id", "median_premium", "direction"
    assert rows(result_df, *columns) == [(1, 100.0, "low"), (6, 100.0, "high")]


def test_missed_instalments_use_calendar_months_and_previous_frequency(spark):
    quarterly, semi_annual = (
        {"payment_frequency": frequency} for frequency in ("Quarterly", "Semi-Annual")
    )
    schedule = [
        make_transaction("01-31"),
        make_transaction("03-01", **quarterly),
        make_transaction("06-30", **quarterly),
    ]
    schedule += [
        make_transaction("10-01", **semi_annual),
        make_transaction("2025-01-01"),
    ]
    result_df = billing.missed_instalments(staged(spark, *schedule))
    assert rows(
        result_df, "previous_transaction_id", "next_date", "missed_instalments"
    ) == [
        (1, date(2023, 3, 1), 1),
        (3, date(2023, 10, 1), 1),
    ]


def test_aging_uses_latest_date_of_any_status_and_inclusive_bucket_bounds(spark):
    dates_aged_30_31_60_61_90_91 = [
        "12-01",
        "11-30",
        "11-01",
        "10-31",
        "10-02",
        "10-01",
    ]
    records = [
        make_transaction("12-31"),
        *(make_transaction(day, **OVERDUE) for day in dates_aged_30_31_60_61_90_91),
    ]
    aging_df = arrears.overdue_aging(staged(spark, *records))
    assert rows(aging_df.drop("province", "product_type")) == [
        ("0-30", 1, 1, 100),
        ("31-60", 2, 1, 200),
        ("61-90", 2, 1, 200),
        ("91+", 1, 1, 100),
    ]


def test_worklist_ranks_high_priority_above_larger_medium_priority_amounts(spark):
    records = [
        make_transaction("02-01", "1", customer_id="urgent", **OVERDUE, **LAPSED),
        make_transaction("01-01", "2", customer_id="urgent", **PENDING, **LAPSED),
        make_transaction("01-01", "900", customer_id="large", **OVERDUE),
        make_transaction("01-01", "9999", customer_id="paid", **LAPSED),
        *(
            make_transaction("03-01", customer_id=f"C{number:02}", **PENDING)
            for number in range(30)
        ),
    ]
    worklist = rows(
        arrears.collections_worklist(staged(spark, *records)).drop("province")
    )
    assert worklist[0] == (1, "urgent", 1, 2, 2, date(2023, 1, 1))
    assert [row[1] for row in worklist[1:]] == [
        "large",
        *(f"C{number:02}" for number in range(23)),
    ]


def test_overdue_streak_ends_on_null_status_but_not_on_date_gap(spark):
    records = [
        make_transaction("01-01", **OVERDUE),
        make_transaction("09-01", **OVERDUE),
    ]
    records += [
        make_transaction("09-01", payment_status=None, **LAPSED),
        make_transaction("10-01", **OVERDUE),
        make_transaction("11-01"),
    ]
    records += [make_transaction("12-01", **OVERDUE)] * 3
    assert rows(arrears.overdue_streaks(staged(spark, *records))) == [
        (1, "P1", date(2023, 1, 1), date(2023, 9, 1), 2, 200, "Lapsed"),
        (6, "P1", date(2023, 12, 1), date(2023, 12, 1), 3, 300, None),
    ]


def test_policy_history_keeps_zero_day_versions_and_adds_version_on_revert(spark):
    records = [
        make_transaction("01-01"),
        make_transaction("02-01"),
        make_transaction("03-01", policy_status=None),
        make_transaction("03-01"),
    ]
    versions_df = history.policy_history(staged(spark, *records))
    january = date(2023, 1, 1)
    march = date(2023, 3, 1)
    columns = "version", "policy_status", "valid_from", "valid_to", "transaction_count"
    assert rows(versions_df, *columns) == [
        (1, "Active", january, march, 2),
        (2, None, march, march, 1),
        (3, "Active", march, None, 1),
    ]


def test_transitions_include_unchanged_and_null_statuses_but_none_from_last_instalment(
    spark,
):
    statuses = ["Active", "Active", "Active", "Active", None, "Lapsed"]
    records = [*({"policy_status": status} for status in statuses), {"policy_id": "P2"}]
    assert rows(history.status_transitions(staged(spark, *records))) == [
        ("Active", "Paid", "Active", 3, 0.75),
        ("Active", "Paid", None, 1, 0.25),
        (None, "Paid", "Lapsed", 1, 1.0),
    ]


def test_growth_requires_previous_calendar_month_and_rounds_half_away_from_zero(spark):
    records = [
        make_transaction("2022-04-01", "4"),
        make_transaction("2022-12-01", "2000"),
        make_transaction("01-01", "1999"),
    ]
    records += [make_transaction("03-01", "0"), make_transaction("04-01", "5")]
    assert rows(
        trends.premium_growth_by_month(staged(spark, *records)).drop("product_type")
    ) == [
        (2022, 4, 4, 4, None, None),
        (2022, 12, 2000, 2004, None, None),
        (2023, 1, 1999, 1999, -0.1, None),
        (2023, 3, 0, 1999, None, None),
        (2023, 4, 5, 2004, None, 25.0),
    ]


def test_rolling_collection_rate_uses_trailing_30_day_window(spark):
    records = [
        make_transaction("01-01", **OVERDUE),
        make_transaction("01-02"),
        make_transaction("01-30", payment_status=None),
        make_transaction("01-31"),
    ]
    assert rows(
        trends.rolling_collection_rate(staged(spark, *records)).drop("province")
    )[2:] == [
        (date(2023, 1, 30), 3, 1, 100, 33.33),
        (date(2023, 1, 31), 3, 2, 0, 66.67),
    ]


def test_lapse_cohorts_ignore_revivals_and_do_not_count_inactivity_as_lapse(spark):
    revived = [
        make_transaction("01-31"),
        make_transaction("02-01", **LAPSED),
        make_transaction("03-01"),
    ]
    never_lapsed = [
        make_transaction("01-01", policy_id="P2"),
        make_transaction("01-01", policy_id="P3"),
    ]
    records = [
        *revived,
        *never_lapsed,
        make_transaction("03-31", policy_id="P4", **LAPSED),
    ]
    assert rows(trends.lapse_cohorts(staged(spark, *records))) == [
        (date(2023, 1, 1), 0, 3, 0, 100.0),
        (date(2023, 1, 1), 1, 3, 1, 66.7),
        (date(2023, 1, 1), 2, 3, 1, 66.7),
        (date(2023, 3, 1), 0, 1, 1, 0.0),
    ]


def test_revenue_ties_are_broken_by_customer_id_in_code_point_order(spark):
    records = [
        make_transaction("01-01", "25", customer_id=customer_id)
        for customer_id in ("a", "B", "z")
    ]
    records.append(make_transaction("01-01", "25", customer_id="z", policy_id="P2"))
    assert rows(trends.revenue_concentration(staged(spark, *records))) == [
        ("B", 1, 25, 2, 75, 0.75),
        ("a", 1, 25, 3, 100, 1.0),
        ("z", 2, 50, 1, 50, 0.5),
    ]


def test_current_state_uses_latest_record_including_nulls(spark):
    records = [
        make_transaction("02-01"),
        make_transaction("02-01", province=None, **LAPSED),
        make_transaction("01-01", **OVERDUE),
    ]
    mart_df = history.current_state_mart(staged(spark, *records))
    assert rows(
        mart_df, "transaction_id", "province", "policy_status", "payment_priority"
    ) == [
        (1, None, "Lapsed", "LOW"),
        (2, None, "Lapsed", "LOW"),
        (3, None, "Lapsed", "HIGH"),
    ]


def test_fanout_multiplies_matches_and_counts_an_orphan_once(spark):
    records = [
        make_transaction("01-01", "10.01"),
        make_transaction("01-01", None),
        make_transaction("01-01", customer_id=None),
    ]
    facts_df = star.fact_transaction(staged(spark, *records))
    customers_df = frame(spark, schemas.CUSTOMER, [("C1", "Northmark"), ("C1", None)])
    policies_df = star.dim_policy(staged(spark, {}, LAPSED, {"policy_status": None}))
    assert rows(reconciliation.fanout_audit(facts_df, customers_df, policies_df)) == [
        (0, 3, 1, 3, 100, 300, 200),
        (2, 3, 2, 12, Decimal("10.01"), Decimal("60.06"), Decimal("50.05")),
    ]


def test_reconciliation_compares_all_rows_of_ids_in_overlapping_date_range(
    spark, any_size
):
    def stage_with_ids(*keyed_records):
        return staged(
            spark, *({**record, "transaction_id": key} for key, record in keyed_records)
        )

    unchanged = [
        (1, make_transaction("02-01")),
        (2, make_transaction("03-01", payment_status=None)),
    ]
    staging_df = stage_with_ids(
        *unchanged,
        (3, make_transaction("03-02")),
        (4, make_transaction("03-01")),
        (5, make_transaction("04-01")),
        (6, make_transaction("02-02")),
    )
    fact_records = [
        (5, make_transaction("02-01", "7")),
        (6, make_transaction("02-02")),
        (6, make_transaction("01-01")),
        (7, make_transaction("01-31")),
    ]
    facts_df = star.fact_transaction(
        stage_with_ids(
            *unchanged,
            *fact_records,
            (8, make_transaction("02-01")),
            (None, make_transaction("02-01")),
        )
    )
    assert rows(reconciliation.staging_fact_differences(staging_df, facts_df)) == [
        (4, "missing_in_fact", None, 0),
        (5, "changed", "date_key,premium_amount", 1),
        (6, "repeated_in_fact", None, 2),
        (8, "missing_in_staging", None, 1),
    ]


def test_customers_are_linked_transitively_by_exact_policy_id_match(spark):
    holdings = [
        ("c", "P1"),
        ("b", "P1"),
        ("b", "P2"),
        ("Z", "P2"),
        ("Z", "P3"),
        ("a", "p1"),
    ]
    records = [
        {"customer_id": customer_id, "policy_id": policy_id, **OVERDUE}
        for customer_id, policy_id in holdings
    ]
    records[-1] |= PENDING
    assert rows(arrears.linked_customer_groups(staged(spark, *records))) == [
        ("Z", "Z", 3, 3, 500),
        ("a", "a", 1, 1, 0),
        ("b", "Z", 3, 3, 500),
        ("c", "Z", 3, 3, 500),
    ]


def test_premium_movement_rolls_forward_latest_record_per_policy_and_month(spark):
    quarterly, null_frequency = (
        {"payment_frequency": frequency} for frequency in ("Quarterly", None)
    )
    p1_records = [
        make_transaction("01-31", **LAPSED),
        make_transaction("01-31", "10"),
        make_transaction("02-01", "30", **quarterly),
    ]
    p1_records += [
        make_transaction("04-01", **LAPSED),
        make_transaction("05-01", "7", **null_frequency),
    ]
    p2_records = [
        make_transaction("01-05", **LAPSED),
        make_transaction("02-05", "0", **OVERDUE),
        make_transaction("05-05", "1"),
    ]
    staging_df = staged(
        spark, *p1_records, *({**record, "policy_id": "P2"} for record in p2_records)
    )
    movements = rows(in_force.premium_movement(staging_df))
    assert len(movements) == 5 * 6
    assert {
        (day.month, movement): (count, amount)
        for day, movement, count, amount in movements
        if count or amount
    } == {
        (1, "new"): (1, 120),
        (1, "closing"): (1, 120),
        (2, "opening"): (1, 120),
        (2, "new"): (1, 0),
        (2, "closing"): (2, 120),
        (3, "opening"): (2, 120),
        (3, "closing"): (2, 120),
        (4, "opening"): (2, 120),
        (4, "ended"): (1, -120),
        (4, "closing"): (1, 0),
        (5, "opening"): (1, 0),
        (5, "revived"): (1, 7),
        (5, "changed"): (1, 12),
        (5, "closing"): (2, 19),
    }


def test_recovery_counts_only_first_valid_payment_of_matching_instalment(spark):
    def make_payment(transaction_id, received, **overrides):
        received_at = datetime.fromisoformat(f"2023-{received}+00:00")
        return {
            "transaction_id": transaction_id,
            "received_at": received_at,
            **overrides,
        }

    unpaid_records = [
        OVERDUE,
        OVERDUE,
        OVERDUE,
        OVERDUE,
        PENDING,
        {**OVERDUE, "province": None},
    ]
    corrections = [
        make_payment("1", "01-16T00:00", province="N/A"),
        make_payment(" 01", "02-14T23:59", payment_status=" PAID", premium_amount="5"),
        make_payment("1", "01-20T00:00"),
        make_payment("2", "02-15T00:00"),
        make_payment("3", "01-01T00:00"),
        make_payment("4", "01-20T00:00", policy_id="p1"),
        make_payment("5", "01-20T00:00", transaction_date="2023-01-16"),
        make_payment("6", "01-20T00:00"),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert rows(
            recovery.recovery_by_month(
                make_raw_feed(spark, *unpaid_records, *corrections)
            )
        ) == [
            (
                date(2023, 1, 1),
                "Overdue",
                4,
                400,
                3,
                300,
                200,
                300,
                300,
                (30 + 31 + 0) / 3,
            ),
            (date(2023, 1, 1), "Pending", 1, 100, 0, 0, 0, 0, 0, None),
        ]
