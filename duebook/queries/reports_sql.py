"""SQL equivalents of the report and dashboard queries."""

from duebook.queries import quality_sql
from duebook.queries.shared_sql import (
    EXACT_PREMIUM,
    OVERDUE,
    PAID,
    STORED_MART,
    percent,
    rounded,
    rounded_ratio,
    count_where,
)

_ROWS = "count(*)"
_PREMIUM = "sum(premium_amount)"

_MEASURES = {
    "transaction_count": _ROWS,
    "total_transactions": _ROWS,
    "total_premium": rounded(_PREMIUM, 1),
    "average_premium": rounded_ratio(_PREMIUM, "count(premium_amount)", 1),
    "minimum_premium": rounded("min(premium_amount)", 1),
    "maximum_premium": rounded("max(premium_amount)", 1),
    "percentage_of_transactions": percent(_ROWS, f"sum({_ROWS}) OVER ()", 1),
    "overdue_transactions": count_where(OVERDUE),
    "overdue_amount": rounded(_PREMIUM, 1),
    "percent_of_overdue_amount": percent(_PREMIUM, f"sum({_PREMIUM}) OVER ()", 1),
    "overdue_rate_percent": percent(count_where(OVERDUE), _ROWS, 1),
    **{
        f"{status.lower()}_premium": rounded(
            f"sum(if(payment_status = '{status}', premium_amount, 0))", 1
        )
        for status in ("Paid", "Overdue", "Pending")
    },
    "high_priority_transactions": "sum((payment_priority = 'HIGH')::INTEGER)::BIGINT",
    "paid_transaction_rate_percent": percent(count_where(PAID), _ROWS, 1),
    "collection_paid_rate_percent": percent(count_where(PAID), _ROWS, 2),
    "total_revenue": rounded(_PREMIUM, 2),
    "total_policies": "count(DISTINCT policy_id)",
    "percent_of_revenue": percent(_PREMIUM, f"sum({_PREMIUM}) OVER ()", 2),
    "percent_of_transactions": percent(_ROWS, f"sum({_ROWS}) OVER ()", 2),
    "paid_transactions": count_where(PAID),
    "percent_of_paid_transactions": percent(
        count_where(PAID), f"sum({count_where(PAID)}) OVER ()", 2
    ),
}

_EXACT_MEASURES = {
    **_MEASURES,
    "total_premium": EXACT_PREMIUM,
    "overdue_amount": EXACT_PREMIUM,
    "average_premium": "avg(premium_amount)",
}


def _select_measures(measures: str, exact: bool = False) -> list[str]:
    expressions = _EXACT_MEASURES if exact else _MEASURES
    return [f"{expressions[name]} AS {name}" for name in measures.split()]


def _build_report_sql(
    keys: str,
    measures: str,
    where: str = "true",
    mart: str = STORED_MART,
    exact: bool = False,
) -> str:
    """Build a query aggregating ``measures`` by ``keys``, both given as space-separated names."""
    columns = ", ".join([*keys.split(), *_select_measures(measures, exact)])
    return f"SELECT {columns} FROM {mart} WHERE {where} GROUP BY ({', '.join(keys.split())})"


def overdue_share_query(mart: str) -> str:
    """Build a query for each province's share of the total overdue amount in ``mart``."""
    measures = "overdue_transactions overdue_amount percent_of_overdue_amount"
    return _build_report_sql("province", measures, OVERDUE, mart)


_TOTAL_MEASURES = "transaction_count total_premium"
_VOLUME_MEASURES = f"{_TOTAL_MEASURES} average_premium"
_RANGE_MEASURES = "minimum_premium maximum_premium"
_OVERDUE_RATE_MEASURES = "total_transactions overdue_transactions overdue_rate_percent"

PORTFOLIO_SUMMARY = _build_report_sql(
    "", f"total_transactions total_premium average_premium {_RANGE_MEASURES}"
)
EXECUTIVE_KPIS = _build_report_sql(
    "",
    "total_transactions total_premium average_premium paid_premium overdue_premium "
    "pending_premium high_priority_transactions paid_transaction_rate_percent",
)
PREMIUM_BY_PROVINCE = _build_report_sql("province", _VOLUME_MEASURES)
PRODUCT_PERFORMANCE = _build_report_sql(
    "product_type", f"{_VOLUME_MEASURES} {_RANGE_MEASURES}"
)
PROVINCE_PRODUCT_PERFORMANCE = _build_report_sql(
    "province product_type", _VOLUME_MEASURES
)
POLICY_STATUS_SUMMARY = _build_report_sql("policy_status", _VOLUME_MEASURES)
PAYMENT_FREQUENCY_SUMMARY = _build_report_sql("payment_frequency", _VOLUME_MEASURES)
PAYMENT_PRIORITY_SUMMARY = _build_report_sql("payment_priority", _VOLUME_MEASURES)
PREMIUM_BY_MONTH = _build_report_sql("year month", _VOLUME_MEASURES)
PAYMENT_STATUS_SUMMARY = _build_report_sql(
    "payment_status", f"{_TOTAL_MEASURES} percentage_of_transactions"
)
PAYMENT_STATUS_BY_PRODUCT = _build_report_sql(
    "product_type payment_status", _TOTAL_MEASURES
)
PAYMENT_STATUS_BY_MONTH = _build_report_sql(
    "year month payment_status", _TOTAL_MEASURES
)
OVERDUE_SHARE_BY_PROVINCE = overdue_share_query(STORED_MART)
OVERDUE_RATE_BY_PROVINCE = _build_report_sql("province", _OVERDUE_RATE_MEASURES)
OVERDUE_RATE_BY_PRODUCT = _build_report_sql("product_type", _OVERDUE_RATE_MEASURES)

HIGH_PRIORITY_TRANSACTIONS = f"""
    SELECT transaction_id, customer_id, policy_id, province, product_type, policy_status,
           payment_status, {rounded("premium_amount", 1)} AS premium_amount, payment_priority
    FROM {STORED_MART} WHERE {OVERDUE} AND policy_status = 'Lapsed'"""

MART_PREMIUM_BY_PROVINCE = _build_report_sql("province", "total_premium", exact=True)
MART_OVERDUE_BY_PROVINCE = _build_report_sql(
    "province", "overdue_transactions overdue_amount", OVERDUE, exact=True
)
MART_PRODUCT_PERFORMANCE = _build_report_sql(
    "product_type", _VOLUME_MEASURES, exact=True
)
MART_PRIORITY_CASES = _build_report_sql("payment_priority", _TOTAL_MEASURES, exact=True)

MART_BUILD_REPORTS = " UNION ALL ".join(
    f"SELECT '{name}' AS report, * FROM ({_build_report_sql(key, _VOLUME_MEASURES, where, exact=True)}) t(group_value)"
    for name, key, where in (
        ("premium_by_province", "province", "true"),
        ("overdue_by_province", "province", OVERDUE),
        ("product_performance", "product_type", "true"),
        ("priority_cases", "payment_priority", "true"),
    )
)

DASHBOARD_KPIS = _build_report_sql(
    "", "collection_paid_rate_percent total_revenue total_policies"
)
PAYMENT_FREQUENCY_DISTRIBUTION = _build_report_sql(
    "payment_frequency",
    "transaction_count percent_of_transactions paid_transactions percent_of_paid_transactions",
)
PROVINCE_REVENUE_SHARE = _build_report_sql(
    "province", "total_revenue percent_of_revenue"
)
PRODUCT_REVENUE_SHARE = _build_report_sql(
    "product_type", "total_revenue percent_of_revenue"
)

_DASHBOARD_MEASURES = _select_measures(
    "transaction_count total_revenue total_policies collection_paid_rate_percent"
)

DASHBOARD_REFRESH = f"""
    SELECT grouping(province) = 1 AS all_provinces, grouping(product_type) = 1 AS all_products,
           grouping(payment_frequency) = 1 AS all_frequencies,
           province, product_type, payment_frequency, {", ".join(_DASHBOARD_MEASURES)}
    FROM {STORED_MART} GROUP BY CUBE (province, product_type, payment_frequency)
    HAVING count(*) > 0"""

MART_ANALYSIS_RUN = " UNION ALL ".join(
    f"SELECT '{name}' AS analysis, count(*) AS row_count FROM ({statement})"
    for name, statement in {
        "portfolio_summary": PORTFOLIO_SUMMARY,
        "executive_kpis": EXECUTIVE_KPIS,
        "premium_by_province": PREMIUM_BY_PROVINCE,
        "product_performance": PRODUCT_PERFORMANCE,
        "province_product_performance": PROVINCE_PRODUCT_PERFORMANCE,
        "policy_status_summary": POLICY_STATUS_SUMMARY,
        "payment_frequency_summary": PAYMENT_FREQUENCY_SUMMARY,
        "payment_priority_summary": PAYMENT_PRIORITY_SUMMARY,
        "premium_by_month": PREMIUM_BY_MONTH,
        "payment_status_summary": PAYMENT_STATUS_SUMMARY,
        "payment_status_by_product": PAYMENT_STATUS_BY_PRODUCT,
        "payment_status_by_month": PAYMENT_STATUS_BY_MONTH,
        "overdue_share_by_province": OVERDUE_SHARE_BY_PROVINCE,
        "overdue_rate_by_province": OVERDUE_RATE_BY_PROVINCE,
        "overdue_rate_by_product": OVERDUE_RATE_BY_PRODUCT,
        "high_priority_transactions": HIGH_PRIORITY_TRANSACTIONS,
        "duplicate_mart_transactions": quality_sql.DUPLICATE_MART_TRANSACTIONS,
        "mart_missing_values": quality_sql.MART_MISSING_VALUES,
        "negative_premiums": quality_sql.NEGATIVE_PREMIUMS,
        "source_reconciliation": quality_sql.SOURCE_RECONCILIATION,
    }.items()
)
