"""SQL equivalents of the data quality and reconciliation queries."""

from duebook.queries.shared_sql import EXACT_PREMIUM, STORED_MART, strip_whitespace
from duebook.schemas import FACT, KNOWN_VALUES


def _duplicate_keys(table: str, key: str, count_alias: str = "dup_count") -> str:
    return f"""
        SELECT * FROM (SELECT {key}, count(*) AS {count_alias} FROM {table} GROUP BY ALL)
        WHERE {count_alias} > 1"""


def _null_count(column: str) -> str:
    return f"nullif(count(*), 0) - count({column})"


def _orphans(dimension: str, key: str) -> str:
    return f"SELECT transaction_id, {key} FROM fact_transaction ANTI JOIN {dimension} USING ({key})"


def _row_count(table: str) -> str:
    return f"(SELECT count(*) FROM {table})"


def _summarize_field_values(conditions: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{field}' AS field, {field} AS value, count(*) AS transaction_count,
                   {EXACT_PREMIUM} AS total_premium
            FROM staged_transactions WHERE {condition} GROUP BY ALL"""
        for field, condition in conditions.items()
    )


DUPLICATE_CUSTOMERS = _duplicate_keys("dim_customer", "customer_id")
DUPLICATE_POLICIES = _duplicate_keys("dim_policy", "policy_id")
DUPLICATE_FACT_TRANSACTIONS = _duplicate_keys("fact_transaction", "transaction_id")
DUPLICATE_MART_TRANSACTIONS = _duplicate_keys(
    STORED_MART, "transaction_id", "duplicate_count"
)

ORPHAN_CUSTOMERS = _orphans("dim_customer", "customer_id")
ORPHAN_POLICIES = _orphans("dim_policy", "policy_id")
ORPHAN_DATES = _orphans("dim_date", "date_key")

POLICY_HOLDER_MISMATCHES = """
    SELECT * FROM fact_transaction
    SEMI JOIN dim_policy AS known USING (policy_id)
    ANTI JOIN dim_policy AS held USING (policy_id, customer_id)
    WHERE customer_id IS NOT NULL"""

NONPOSITIVE_PREMIUMS = "SELECT * FROM fact_transaction WHERE premium_amount <= 0"
NEGATIVE_PREMIUMS = f"SELECT * FROM {STORED_MART} WHERE premium_amount < 0"

UNEXPECTED_PAYMENT_STATUSES = """
    SELECT payment_status FROM fact_transaction
    EXCEPT SELECT unnest(['Paid', 'Pending', 'Overdue', NULL])"""

UNKNOWN_CATEGORY_VALUES = _summarize_field_values(
    {field: f"{field} NOT IN {allowed}" for field, allowed in KNOWN_VALUES.items()}
)

_VARIANT_IDS = _summarize_field_values(
    {
        field: f"{field} <> upper({strip_whitespace(field)})"
        for field in ("customer_id", "policy_id")
    }
)

ID_SPELLING_VARIANTS = f"""
    SELECT *, upper({strip_whitespace("value")}) AS standard_value FROM ({_VARIANT_IDS})"""

FACT_MISSING_VALUES = f"""
    SELECT {", ".join(f"{_null_count(column)} AS missing_{column}" for column in FACT.names)}
    FROM fact_transaction"""

MART_MISSING_VALUES = f"""
    SELECT {_null_count("transaction_id")} AS missing_transaction_id,
           {_null_count("customer_id")} AS missing_customer_id,
           {_null_count("policy_id")} AS missing_policy_id,
           {_null_count("transaction_date")} AS missing_transaction_date,
           {_null_count("province")} AS missing_province,
           {_null_count("premium_amount")} AS missing_premium,
           {_null_count("payment_status")} AS missing_payment_status
    FROM {STORED_MART}"""

LAYER_RECONCILIATION = f"""
    SELECT *, staging_rows - fact_rows AS staging_vs_fact_diff
    FROM (SELECT {_row_count("staged_transactions")} AS staging_rows,
                 {_row_count("fact_transaction")} AS fact_rows, {_row_count(STORED_MART)} AS mart_rows)"""

LAYER_ROW_COUNTS = f"""
    SELECT * FROM (VALUES
        ('staging.transactions', {_row_count("staged_transactions")}),
        ('dw.fact_transaction', {_row_count("fact_transaction")}),
        ('mart.operations_payment_mart', {_row_count(STORED_MART)})
    ) AS layers(table_name, row_count)"""

SOURCE_RECONCILIATION = f"""
    SELECT *, staging_count - fact_count AS difference
    FROM (SELECT {_row_count("staged_transactions")} AS staging_count,
                 {_row_count("fact_transaction")} AS fact_count)"""

WAREHOUSE_QUALITY_CHECKS = f"""
    SELECT check_name, coalesce(found, 0) AS violations, violations = 0 AS passed
    FROM (VALUES
        ('duplicate_customers', {_row_count(f"({DUPLICATE_CUSTOMERS})")}),
        ('duplicate_policies', {_row_count(f"({DUPLICATE_POLICIES})")}),
        ('duplicate_fact_transactions', {_row_count(f"({DUPLICATE_FACT_TRANSACTIONS})")}),
        ('fact_missing_values',
            (SELECT {" + ".join(map(_null_count, FACT.names))} FROM fact_transaction)),
        ('orphan_customers', {_row_count(f"({ORPHAN_CUSTOMERS})")}),
        ('orphan_policies', {_row_count(f"({ORPHAN_POLICIES})")}),
        ('orphan_dates', {_row_count(f"({ORPHAN_DATES})")}),
        ('nonpositive_premiums', {_row_count(f"({NONPOSITIVE_PREMIUMS})")}),
        ('unexpected_payment_statuses', {_row_count(f"({UNEXPECTED_PAYMENT_STATUSES})")}),
        ('layer_reconciliation',
            (SELECT abs(staging_vs_fact_diff) + mart_rows - fact_rows
             FROM ({LAYER_RECONCILIATION})))
    ) AS checks(check_name, found)"""

MART_FANOUT_AUDIT = """
    WITH matched AS (
        SELECT coalesce(premium_amount, 0)::DECIMAL(28, 2) AS amount,
               (SELECT count(*) FROM dim_customer WHERE customer_id = fact.customer_id)
                   AS customer_matches,
               (SELECT count(*) FROM dim_policy WHERE policy_id = fact.policy_id) AS policy_matches
        FROM fact_transaction AS fact),
    weighted AS (
        SELECT *, greatest(customer_matches, 1) * greatest(policy_matches, 1) AS weight
        FROM matched)
    SELECT customer_matches, policy_matches, count(*) AS fact_rows,
           sum(weight)::BIGINT AS mart_rows,
           sum(amount)::DECIMAL(28, 2) AS fact_premium,
           sum(amount * weight)::DECIMAL(28, 2) AS mart_premium,
           (mart_premium - fact_premium)::DECIMAL(28, 2) AS excess_premium
    FROM weighted GROUP BY customer_matches, policy_matches"""

STAGING_FACT_DIFFERENCES = """
    WITH examined AS (
        SELECT DISTINCT transaction_id
        FROM (SELECT transaction_id, date_key FROM fact_transaction
              UNION ALL SELECT transaction_id, transaction_date FROM staged_transactions)
        WHERE transaction_id IS NOT NULL
          AND date_key BETWEEN (SELECT min(transaction_date) FROM staged_transactions)
                           AND (SELECT max(date_key) FROM fact_transaction)),
    compared AS (
        SELECT examined.transaction_id, count(fact.transaction_id) AS fact_rows,
               count(staged.transaction_id) > 0 AS is_staged,
               any_value(concat_ws(',',
                   if(fact.customer_id IS DISTINCT FROM staged.customer_id, 'customer_id', NULL),
                   if(fact.policy_id IS DISTINCT FROM staged.policy_id, 'policy_id', NULL),
                   if(fact.date_key IS DISTINCT FROM staged.transaction_date, 'date_key', NULL),
                   if(fact.premium_amount IS DISTINCT FROM staged.premium_amount,
                      'premium_amount', NULL),
                   if(fact.payment_status IS DISTINCT FROM staged.payment_status,
                      'payment_status', NULL))) AS differing
        FROM examined
        LEFT JOIN staged_transactions AS staged USING (transaction_id)
        LEFT JOIN fact_transaction AS fact USING (transaction_id)
        GROUP BY examined.transaction_id)
    SELECT transaction_id,
           CASE WHEN NOT is_staged THEN 'missing_in_staging'
                WHEN fact_rows = 0 THEN 'missing_in_fact'
                WHEN fact_rows > 1 THEN 'repeated_in_fact'
                WHEN differing <> '' THEN 'changed' END AS issue,
           if(issue = 'changed', differing, NULL) AS differing_columns, fact_rows
    FROM compared WHERE issue IS NOT NULL"""
