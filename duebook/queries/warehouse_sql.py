"""SQL equivalents of the warehouse queries."""

from duebook.queries import feed_sql, reports_sql
from duebook.queries.shared_sql import (
    EXACT_PREMIUM,
    POLICY_WINDOW,
    PRIORITY,
    STORED_MART,
    latest_per_key,
    mart_subquery,
    count_where,
    staging_subquery,
)
from duebook.schemas import CUSTOMER, POLICY, POLICY_ATTRIBUTES

_CUSTOMER_COLUMNS = ", ".join(CUSTOMER.names)
_POLICY_COLUMNS = ", ".join(POLICY.names)
_ATTRIBUTES = ", ".join(POLICY_ATTRIBUTES)
_BUILT_MART = mart_subquery("staged_transactions")

LOAD_STAGING = f"SELECT * FROM {staging_subquery('staged_transactions')}"
BUILD_WAREHOUSE = f"SELECT * FROM {_BUILT_MART}"
BUILD_PAYMENT_MART = f"SELECT * FROM {STORED_MART}"
BUILD_DIM_CUSTOMER = f"SELECT DISTINCT {_CUSTOMER_COLUMNS} FROM staged_transactions"
BUILD_DIM_POLICY = f"SELECT DISTINCT {_POLICY_COLUMNS} FROM staged_transactions"
FEED_TO_REPORTS = reports_sql.overdue_share_query(
    mart_subquery(f"({feed_sql.CLEAN_TRANSACTIONS})")
)

BUILD_DIM_DATE = """
    SELECT date_key, unnest(date_part(['year', 'month', 'quarter', 'day'], date_key))
    FROM (SELECT DISTINCT transaction_date AS date_key FROM staged_transactions)"""

BUILD_FACT_TRANSACTION = """
    SELECT * EXCLUDE (product_type, policy_status, province, payment_frequency)
             RENAME (transaction_date AS date_key)
    FROM staged_transactions"""

REBUILD_AFTER_STOP = f"""
    WITH staged AS ({LOAD_STAGING})
    SELECT 'staging.transactions' AS table_name, count(*) AS row_count FROM staged
    UNION ALL SELECT 'dw.dim_customer', count(DISTINCT [{_CUSTOMER_COLUMNS}]) FROM staged
    UNION ALL SELECT 'dw.dim_policy', count(DISTINCT [{_POLICY_COLUMNS}]) FROM staged
    UNION ALL SELECT 'dw.dim_date', count(DISTINCT transaction_date) FROM staged
    UNION ALL SELECT 'dw.fact_transaction', count(*) FROM staged
    UNION ALL SELECT 'mart.operations_payment_mart', count(*) FROM {_BUILT_MART}"""

POLICY_HISTORY = f"""
    WITH compared AS (
        SELECT *, row_number() OVER timeline AS place,
               count(*) OVER (PARTITION BY policy_id) AS transactions,
               lag([{_ATTRIBUTES}]) OVER timeline IS DISTINCT FROM [{_ATTRIBUTES}] AS changed
        FROM staged_transactions WINDOW timeline AS {POLICY_WINDOW})
    SELECT policy_id, row_number() OVER timeline AS version, {_ATTRIBUTES},
           transaction_date AS valid_from, lead(transaction_date) OVER timeline AS valid_to,
           coalesce(lead(place) OVER timeline, transactions + 1) - place AS transaction_count
    FROM compared WHERE changed WINDOW timeline AS {POLICY_WINDOW}"""

CURRENT_STATE_MART = f"""
    SELECT *, {PRIORITY} AS payment_priority
    FROM (
        SELECT own.transaction_id, own.customer_id, customer.province, own.policy_id,
               policy.product_type, policy.policy_status, policy.payment_frequency,
               own.transaction_date,
               unnest(date_part(['year', 'month', 'quarter'], own.transaction_date)),
               own.premium_amount, own.payment_status
        FROM staged_transactions AS own
        JOIN {latest_per_key("customer_id")} AS customer ON customer.customer_id = own.customer_id
        JOIN {latest_per_key("policy_id")} AS policy ON policy.policy_id = own.policy_id)"""

UPSERT_FACT_TRANSACTIONS = f"""
    SELECT * FROM fact_transaction ANTI JOIN staged_transactions USING (transaction_id)
    UNION ALL {BUILD_FACT_TRANSACTION}"""


def _upserted_dimension(dimension: str, key: str, columns: str) -> str:
    return f"""(
        SELECT {columns} FROM {dimension} ANTI JOIN staged_transactions USING ({key})
        UNION ALL SELECT {columns} FROM {latest_per_key(key)})"""


UPSERT_DIMENSIONS = f"""
    SELECT {_POLICY_COLUMNS}, province
    FROM {_upserted_dimension("dim_policy", "policy_id", _POLICY_COLUMNS)}
    LEFT JOIN {_upserted_dimension("dim_customer", "customer_id", _CUSTOMER_COLUMNS)} USING (customer_id)"""

REFRESH_MART_MONTHS = f"""
    WITH fresh AS {_BUILT_MART}
    SELECT year, month, refreshed, count(*) AS transaction_count, {EXACT_PREMIUM} AS total_premium,
           {count_where("payment_priority = 'HIGH'")} AS high_priority_transactions
    FROM (SELECT *, true AS refreshed FROM fresh
          UNION ALL SELECT *, false FROM {STORED_MART} ANTI JOIN fresh USING (year, month))
    GROUP BY ALL"""
