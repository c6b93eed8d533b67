"""SQL equivalents of the streaming jobs' output tables after all input has been processed."""

from duebook.queries import feed_sql
from duebook.queries.shared_sql import (
    EXACT_PREMIUM,
    OVERDUE,
    PRIORITY,
    latest_per_key,
    sum_premium_where,
    rounded,
    count_where,
)

STREAM_CLEAN_FEED = feed_sql.CLEAN_TRANSACTIONS

STREAM_FEED_QUALITY = f"""
    WITH deliveries AS (
        SELECT feed_seq, make_timestamp(epoch_us(received_at))::DATE AS received_day,
               {feed_sql.ANY_FIELD_MISSING} AS incomplete
        FROM raw_transactions)
    SELECT received_day, count(*) AS rows_received, {count_where("incomplete")} AS rows_with_missing,
           {count_where("dates.outcome = 'invalid'")} AS invalid_dates,
           {count_where("premiums.outcome IN ('invalid', 'negative')")} AS bad_premiums,
           {count_where("received_day - transaction_date > 30")} AS late_rows
    FROM deliveries
    JOIN ({feed_sql.COERCE_DATES}) AS dates USING (feed_seq)
    JOIN ({feed_sql.COERCE_PREMIUMS}) AS premiums USING (feed_seq)
    GROUP BY received_day"""

STREAM_MONTHLY_PAYMENT_STATUS = f"""
    SELECT year(transaction_date) AS year, month(transaction_date) AS month, payment_status,
           count(*) AS transaction_count, {rounded("sum(premium_amount)", 1)} AS total_premium
    FROM staged_transactions GROUP BY ALL"""

STREAM_HIGH_PRIORITY_ALERTS = f"""
    SELECT DISTINCT * EXCLUDE (payment_status) FROM fact_transaction
    WHERE {OVERDUE}
      AND policy_id IN (SELECT policy_id FROM dim_policy WHERE policy_status = 'Lapsed')"""

STREAM_POLICY_STATE = f"""
    SELECT policy_id, transaction_id AS last_transaction_id,
           transaction_date AS last_transaction_date, customer_id, policy_status, payment_status,
           {PRIORITY} AS payment_priority, transaction_count, overdue_amount
    FROM {latest_per_key("policy_id")}
    JOIN (SELECT policy_id, count(*) AS transaction_count,
                 {sum_premium_where(OVERDUE)} AS overdue_amount
          FROM staged_transactions GROUP BY ALL) USING (policy_id)"""

STREAM_OVERDUE_CASES = f"""
    WITH gaps AS (
        SELECT *, transaction_date - lag(transaction_date) OVER (
            PARTITION BY customer_id ORDER BY transaction_date) AS gap
        FROM staged_transactions WHERE {OVERDUE}),
    numbered AS (
        SELECT *, {count_where("gap > 45")} OVER (
            PARTITION BY customer_id ORDER BY transaction_date) AS case_no
        FROM gaps)
    SELECT customer_id, min(transaction_date) AS opened_on,
           max(transaction_date) AS last_overdue_on,
           count(*) AS overdue_transactions, {EXACT_PREMIUM} AS overdue_amount
    FROM numbered GROUP BY customer_id, case_no"""
