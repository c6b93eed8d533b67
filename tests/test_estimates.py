"""Tests comparing sketch-based estimates with exact counts and ranks."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import pytest

from duebook.operators import estimates
from duebook.sources.tables import STAGED
from tests.awkward_tables import make_edge_case_records
from tests.helpers import frame, rows, staged


@pytest.fixture(scope="module", params=["sample", "awkward"])
def transactions(request, spark, data_root):
    if request.param == "sample":
        return STAGED.read(spark, f"{data_root}/sf0.1")
    return frame(spark, STAGED.schema, make_edge_case_records()[STAGED])


def test_distinct_counts_are_within_tolerance_at_every_rollup_level(transactions):
    groups = defaultdict(list)
    for record in transactions.toArrow().to_pylist():
        province = record["province"]
        month = record["transaction_date"].replace(day=1)
        groups["province_month", province, month].append(record)
        groups["province", province, None].append(record)
        groups["total", None, None].append(record)

    estimated = rows(estimates.distinct_policies(transactions))
    assert len(estimated) == len(groups)
    for *group_key, count, policies, customers in estimated:
        group_rows = groups[tuple(group_key)]
        assert count == len(group_rows)
        for estimate, column in ((policies, "policy_id"), (customers, "customer_id")):
            exact_count = len({row[column] for row in group_rows})
            assert estimate == pytest.approx(exact_count, rel=0.04, abs=2)


def test_percentiles_are_observed_amounts_within_rank_tolerance(transactions):
    groups = defaultdict(list)
    for record in transactions.toArrow().sort_by("premium_amount").to_pylist():
        groups[record["province"], record["product_type"]].append(
            record["premium_amount"]
        )

    estimated = rows(estimates.premium_percentiles(transactions))
    assert len(estimated) == len(groups)
    for province, product, count, *percentiles in estimated:
        amounts = groups[province, product]
        assert count == len(amounts) and percentiles == sorted(percentiles)
        for estimate, quantile in zip(percentiles, estimates.PERCENTILES.values()):
            lower_rank = bisect_left(amounts, estimate)
            upper_rank = bisect_right(amounts, estimate)
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.001) * count + 1
            assert upper_rank >= (quantile - 0.001) * count - 1


@pytest.mark.parametrize(
    "amount", ["9999999999999999.99", "-1234567890123456.78", "9999999999999.99"]
)
def test_percentiles_preserve_decimal_precision_for_large_amounts(spark, amount):
    transactions = staged(spark, {"premium_amount": amount, "province": None})
    assert rows(estimates.premium_percentiles(transactions), "p50") == [
        (Decimal(amount),)
    ]
