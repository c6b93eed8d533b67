"""Tests comparing column expressions with known values and Python arithmetic and string methods."""

import csv
import io
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from duebook.functions import csv_fields, dates, parsing, payments, rounding, text
from tests.helpers import frame, collect_in_order, session_settings

# Limit the number of examples because each one is a list of values that triggers a Spark job.
few_examples = settings(max_examples=15, deadline=None, derandomize=True, database=None)


def value_lists(element_strategy):
    return st.lists(element_strategy, min_size=30, max_size=60)


def evaluate(spark, column_fn, values, data_type="string"):
    df = frame(spark, f"value {data_type}", [(value,) for value in values])
    return df.select(column_fn(F.col("value"))).toArrow()[0].to_pylist()


def assert_maps(spark, column_fn, cases):
    assert dict(zip(cases, evaluate(spark, column_fn, cases))) == cases


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def either_cast_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_is_missing_requires_exact_marker_match(spark):
    missing = dict.fromkeys([None, "", *parsing.MISSING_MARKERS], True)
    present = dict.fromkeys([" ", " NA", "na", "NONE", "N/A."], False)
    assert_maps(spark, parsing.is_missing, missing | present)


def test_parse_id_accepts_only_64_bit_integers(spark, either_cast_mode):
    valid = {
        "7": 7,
        "007": 7,
        "+7": 7,
        " -7 ": -7,
        "0" * 40 + "7": 7,
        str(-(2**63)): -(2**63),
    }
    invalid = [None, "", "7.0", "7e0", "7 7", "+", "7\n", "\t7", "٧", "7L", str(2**63)]
    assert_maps(spark, parsing.parse_id, valid | dict.fromkeys(invalid))


def test_parse_date_ignores_session_time_zone(spark, either_cast_mode):
    valid = {
        "2024-02-29": "2024-02-29",
        "2030-05-06T23:59:59.999999999": "2030-05-06",
        "2011-12-30T00:00:00.000000000": "2011-12-30",
        "1582-10-10": "1582-10-10",
        "0001-01-01": "0001-01-01",
    }
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2030",
        "2030-5-6",
        "2030-05-06 junk",
        " 2030-05-06",
        "2030-05-06\n",
        "2030-05-06T24:00:00.000000000",
        "2030-05-06T10:00:60.000000000",
        "2030-05-06T10:00:00.000",
        "2030-05-06T10:00:00.000000000Z",
    ]
    # Samoa skipped 30 December 2011.
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        cases = valid | dict.fromkeys(invalid)
        assert_maps(
            spark, lambda value: parsing.format_date(parsing.parse_date(value)), cases
        )


def test_parse_premium_rounds_exactly_and_rejects_negative_amounts(
    spark, either_cast_mode
):
    amounts = {
        "8.345": "8.35",
        "8.344" + "9" * 60: "8.34",
        " +1.2e3 ": "1200",
        "5.": "5",
        ".5": "0.5",
        "5E-3": "0.01",
        "-0.0": "0",
        "0e99": "0",
        "1e-999999999": "0",
        "1e-99999999999": "0",
        "0" * 60 + "1": "1",
        "9999999999999999.994": "9999999999999999.99",
    }
    parsed = {raw: Decimal(value) for raw, value in amounts.items()}
    assert_maps(spark, parsing.parse_premium, parsed)

    outcomes = {
        "missing": [None, "", "NaN"],
        "negative": ["-0.004", " -5", "-1e-400"],
        "invalid": [
            " ",
            ".",
            "1,000",
            "$5",
            "inf",
            "1d",
            "1e",
            "9e30",
            "-1e16",
            "9" * 16 + ".995",
        ],
    }
    rejected = {raw: outcome for outcome, values in outcomes.items() for raw in values}
    assert_maps(spark, parsing.premium_outcome, rejected | dict.fromkeys(amounts, "ok"))
    assert_maps(spark, parsing.parse_premium, dict.fromkeys(rejected))


@few_examples
@given(
    value_lists(st.decimals(min_value=0, max_value=10**15, places=4)),
    st.sampled_from("fe"),
)
def test_parse_premium_matches_decimal_arithmetic(spark, amounts, notation):
    expected = [amount.quantize(Decimal("0.01"), ROUND_HALF_UP) for amount in amounts]
    formatted_amounts = [format(amount, notation) for amount in amounts]
    assert evaluate(spark, parsing.parse_premium, formatted_amounts) == expected


def test_standardize_trims_and_title_cases_text(spark):
    cases = {
        "semi-annual": "Semi-Annual",
        "st. john's": "St. John'S",
        "\tPAYÉ\N{NO-BREAK SPACE}\N{EM SPACE}\x1f": "Payé",
        "12x  yearly": "12X  Yearly",
        "中a": "中A",
        "x ŉ ~0": "X ʼN ~0",
        "ŉa": "ʼNa",
        " \n ": "",
        "Word " * 20_000 + "End": "Word " * 20_000 + "End",
        None: None,
    }
    assert_maps(spark, text.standardize, cases)


@few_examples
@given(
    value_lists(
        st.text(
            "aAbZéÉßǆǄŉİıжЖ中ª~012 -'_.\t\n\x1c\x85\xa0\N{IDEOGRAPHIC SPACE}",
            max_size=8,
        )
    )
)
def test_standardize_matches_python_strip_and_title(spark, values):
    assert evaluate(spark, text.standardize, values) == [
        value.strip().title() for value in values
    ]


def fields_of(line):
    return F.transform(csv_fields.split_fields(line), csv_fields.unquote)


@few_examples
@given(
    value_lists(st.lists(st.text('a ,"\\\r', max_size=4), min_size=1, max_size=4)),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_fields_round_trip_through_csv_writer(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(records)
    assert evaluate(spark, fields_of, buffer.getvalue().split("\n")[:-1]) == records


def test_stray_quotes_make_a_line_malformed(spark):
    malformed = ['a"b,c', '"a"b,c', ' "a",b', 'a,"b', '"a""', '"']
    long_field = {'"' + 'a,""' * 50_000 + '"': ['a,"' * 50_000]}
    assert_maps(spark, fields_of, dict.fromkeys(malformed) | long_field)


@few_examples
@given(
    value_lists(
        st.tuples(st.integers(-(10**24), 10**24), st.integers(-(10**13), 10**13))
    )
)
def test_ratios_are_rounded_exactly(spark, generated_pairs):
    pairs = [*generated_pairs, (1, 20), (-1, 20), (5, 0), (10**12 - 1, 2 * 10**13)]

    def compute_expected(num, denom):
        tenths = int(abs(Fraction(num, denom)) * 10 + Fraction(1, 2))
        return float(Fraction(tenths if num * denom > 0 else -tenths, 10))

    records = [(str(num), denom) for num, denom in pairs]
    df = frame(spark, "top decimal(38,2), bottom long", records)
    result = collect_in_order(
        df.select(rounding.rounded_ratio(F.col("top"), F.col("bottom"), 1))
    )
    assert result == [
        (compute_expected(num, denom) if denom else None,) for num, denom in pairs
    ]


def test_payment_priority(spark):
    cases = [
        ("Overdue", "Lapsed", "HIGH"),
        ("Overdue", "Active", "MEDIUM"),
        ("Overdue", None, "MEDIUM"),
        ("Pending", "Lapsed", "MEDIUM"),
        ("Paid", "Pending", "LOW"),
        ("overdue", "Lapsed", "LOW"),
        (None, "Lapsed", "LOW"),
    ]
    statuses = [case[:2] for case in cases]
    df = frame(spark, "payment_status string, policy_status string", statuses)
    assert (
        collect_in_order(df.withColumn("priority", payments.payment_priority()))
        == cases
    )


def test_utc_day_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2024, 3, 1, 23, 59, 59, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=timezone.utc),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        utc_dates = evaluate(spark, dates.utc_day, timestamps, "timestamp")
    assert utc_dates == [date(2024, 3, 1), date(1969, 12, 31)]
