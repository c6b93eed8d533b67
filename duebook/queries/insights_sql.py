"""Reference SQL for the exact (non-approximate) billing, arrears and trend queries."""

from duebook.queries.shared_sql import (
    EXACT_PREMIUM,
    OVERDUE,
    PAID,
    POLICY_WINDOW,
    PRIORITY,
    percent,
    sum_premium_where,
    count_where,
)

SUSPECTED_DOUBLE_CHARGES = """
    SELECT transaction_id, policy_id, transaction_date, premium_amount,
           lag(transaction_id) OVER charges AS previous_transaction_id,
           transaction_date - lag(transaction_date) OVER charges AS days_apart
    FROM staged_transactions WHERE premium_amount > 0
    WINDOW charges AS (
        PARTITION BY policy_id, premium_amount ORDER BY transaction_date, transaction_id)
    QUALIFY days_apart <= 3"""

PREMIUM_OUTLIERS = """
    WITH amounts AS (
        SELECT policy_id, count(*) AS n,
               list(premium_amount::DECIMAL(28, 2) ORDER BY premium_amount) AS sorted
        FROM staged_transactions GROUP BY policy_id),
    medians AS (
        SELECT policy_id, (sorted[(n + 1) // 2] + sorted[n // 2 + 1]) * 0.5 AS middle
        FROM amounts WHERE n >= 5)
    SELECT transaction_id, policy_id, premium_amount, middle::DOUBLE AS median_premium,
           if(premium_amount > middle, 'high', 'low') AS direction
    FROM staged_transactions JOIN medians USING (policy_id)
    WHERE middle > 0 AND premium_amount NOT BETWEEN middle * 0.1 AND middle * 10"""

MISSED_INSTALMENTS = f"""
    SELECT *, (date_diff('month', previous_date, next_date) - 1)
              // if(payment_frequency = 'Monthly', 1, 3) AS missed_instalments
    FROM (SELECT transaction_id AS previous_transaction_id, policy_id, payment_frequency,
                 transaction_date AS previous_date,
                 lead(transaction_date) OVER {POLICY_WINDOW} AS next_date
          FROM staged_transactions)
    WHERE payment_frequency IN ('Monthly', 'Quarterly') AND missed_instalments >= 1"""

OVERDUE_AGING = f"""
    SELECT province, product_type,
           CASE WHEN age > 90 THEN '91+' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60'
                ELSE '0-30' END AS age_bucket,
           count(*) AS overdue_transactions, count(DISTINCT policy_id) AS overdue_policies,
           {EXACT_PREMIUM} AS overdue_amount
    FROM (SELECT *, max(transaction_date) OVER () - transaction_date AS age
          FROM staged_transactions)
    WHERE {OVERDUE} GROUP BY ALL"""

COLLECTIONS_WORKLIST = f"""
    WITH owing AS (
        SELECT province, customer_id, {sum_premium_where("priority = 'HIGH'")} AS high_amount,
               {sum_premium_where("priority = 'MEDIUM'")} AS medium_amount,
               count(*) AS open_transactions, min(transaction_date) AS oldest_open_date
        FROM (SELECT *, {PRIORITY} AS priority FROM staged_transactions)
        WHERE priority <> 'LOW' GROUP BY ALL)
    SELECT province,
           row_number() OVER (
               PARTITION BY province ORDER BY high_amount DESC, medium_amount DESC, customer_id
           ) AS call_rank,
           * EXCLUDE (province)
    FROM owing QUALIFY call_rank <= 25"""

OVERDUE_STREAKS = f"""
    WITH placed AS (
        SELECT *, lead(policy_status) OVER timeline AS next_status,
               {count_where("payment_status IS DISTINCT FROM 'Overdue'")} OVER timeline AS breaks,
               row_number() OVER timeline AS place
        FROM staged_transactions WINDOW timeline AS {POLICY_WINDOW})
    SELECT first(transaction_id ORDER BY place) AS first_transaction_id, policy_id,
           min(transaction_date) AS start_date, max(transaction_date) AS end_date,
           count(*) AS streak_length, {EXACT_PREMIUM} AS overdue_amount,
           last(next_status ORDER BY place) AS next_policy_status
    FROM placed WHERE {OVERDUE} GROUP BY policy_id, breaks HAVING count(*) >= 2"""

LINKED_CUSTOMER_GROUPS = f"""
    WITH RECURSIVE holdings AS (SELECT DISTINCT policy_id, customer_id FROM staged_transactions),
    reachable(customer_id, other) AS (
        SELECT customer_id, customer_id FROM holdings
        UNION
        SELECT reachable.customer_id, partner.customer_id
        FROM reachable
        JOIN holdings AS own ON own.customer_id = reachable.other
        JOIN holdings AS partner USING (policy_id)),
    members AS (SELECT customer_id, min(other) AS group_id FROM reachable GROUP BY ALL),
    totals AS (
        SELECT group_id, count(DISTINCT customer_id) AS group_customers,
               count(DISTINCT policy_id) AS group_policies,
               {sum_premium_where(OVERDUE)} AS group_overdue_amount
        FROM staged_transactions JOIN members USING (customer_id) GROUP BY ALL)
    SELECT * FROM members JOIN totals USING (group_id)"""

POLICY_STATUS_TRANSITIONS = f"""
    WITH pairs AS (
        SELECT policy_status AS from_status, payment_status,
               lead(policy_status) OVER timeline AS to_status
        FROM staged_transactions WINDOW timeline AS {POLICY_WINDOW}
        QUALIFY lead(transaction_id) OVER timeline IS NOT NULL)
    SELECT from_status, payment_status, to_status, count(*) AS transitions,
           count(*) / sum(count(*)) OVER (PARTITION BY from_status, payment_status) AS share
    FROM pairs GROUP BY from_status, payment_status, to_status"""


def _prior_period_total(interval: str) -> str:
    return f"""(
        SELECT total FROM monthly AS base
        WHERE base.product_type IS NOT DISTINCT FROM this.product_type
          AND base.start = this.start - INTERVAL {interval})"""


PREMIUM_GROWTH_BY_MONTH = f"""
    WITH monthly AS (
        SELECT product_type, date_trunc('month', transaction_date) AS start,
               {EXACT_PREMIUM} AS total
        FROM staged_transactions GROUP BY ALL),
    compared AS (
        SELECT *, {_prior_period_total("1 MONTH")} AS last_month, {_prior_period_total("1 YEAR")} AS last_year
        FROM monthly AS this)
    SELECT product_type, year(start) AS year, month(start) AS month, total AS total_premium,
           (sum(total) OVER (PARTITION BY product_type, year(start) ORDER BY start))::DECIMAL(28, 2)
               AS year_to_date_premium,
           {percent("total - last_month", "last_month", 1)} AS month_growth_percent,
           {percent("total - last_year", "last_year", 1)} AS year_growth_percent
    FROM compared"""

ROLLING_COLLECTION_RATE = f"""
    SELECT *, {percent("paid_transactions", "transaction_count", 2)} AS paid_rate_percent
    FROM (
        SELECT DISTINCT province, transaction_date, count(*) OVER recent AS transaction_count,
               {count_where(PAID)} OVER recent AS paid_transactions,
               (sum(if({OVERDUE}, premium_amount, 0)) OVER recent)::DECIMAL(28, 2) AS overdue_amount
        FROM staged_transactions
        WINDOW recent AS (
            PARTITION BY province ORDER BY transaction_date RANGE INTERVAL 29 DAYS PRECEDING))"""

LAPSE_COHORTS = f"""
    WITH policies AS (
        SELECT date_trunc('month', min(transaction_date))::DATE AS cohort_month,
               min(transaction_date) FILTER (policy_status = 'Lapsed') AS lapsed_on,
               max(max(transaction_date)) OVER () AS last_day
        FROM staged_transactions GROUP BY policy_id),
    counted AS (
        SELECT cohort_month, months_since, count(*) AS cohort_policies,
               {count_where("date_diff('month', cohort_month, lapsed_on) <= months_since")}
                   AS lapsed_policies
        FROM (SELECT *,
                     unnest(range(date_diff('month', cohort_month, last_day) + 1)) AS months_since
              FROM policies)
        GROUP BY ALL)
    SELECT *, {percent("cohort_policies - lapsed_policies", "cohort_policies", 1)}
                  AS persistency_percent
    FROM counted"""

CUSTOMER_REVENUE_CONCENTRATION = f"""
    SELECT *, row_number() OVER ranking AS revenue_rank,
           (sum(total_revenue) OVER ranking)::DECIMAL(28, 2) AS cumulative_revenue,
           sum(total_revenue) OVER ranking / nullif(sum(total_revenue) OVER (), 0)
               AS cumulative_share
    FROM (SELECT customer_id, count(DISTINCT policy_id) AS policies,
                 {EXACT_PREMIUM} AS total_revenue
          FROM staged_transactions GROUP BY ALL)
    WINDOW ranking AS (ORDER BY total_revenue DESC, customer_id)"""

IN_FORCE_PREMIUM_MOVEMENT = """
    WITH months AS (
        SELECT unnest(generate_series(date_trunc('month', min(transaction_date)),
                                      max(transaction_date), INTERVAL 1 MONTH))::DATE AS month_start
        FROM staged_transactions),
    standings AS (
        SELECT policy_id, month_start, if(policy_status = 'Active',
            premium_amount::DECIMAL(28, 2) * CASE payment_frequency
                WHEN 'Monthly' THEN 12 WHEN 'Quarterly' THEN 4 WHEN 'Semi-Annual' THEN 2 ELSE 1 END,
            NULL) AS premium
        FROM months JOIN staged_transactions ON transaction_date <= last_day(month_start)
        QUALIFY row_number() OVER (PARTITION BY policy_id, month_start
                                   ORDER BY transaction_date DESC, transaction_id DESC) = 1),
    compared AS (
        SELECT *, lag(premium) OVER life AS previous, count(premium) OVER life AS months_in_force
        FROM standings WINDOW life AS (PARTITION BY policy_id ORDER BY month_start)),
    amounts AS (
        SELECT month_start,
               unnest(['opening', 'new', 'revived', 'changed', 'ended', 'closing']) AS movement,
               unnest([previous, if(months_in_force = 1, premium, NULL),
                       if(months_in_force > 1 AND previous IS NULL, premium, NULL),
                       nullif(premium - previous, 0), if(premium IS NULL, -previous, NULL),
                       premium]) AS amount
        FROM compared)
    SELECT month_start, movement, count(amount) AS policy_count,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS annual_premium
    FROM amounts GROUP BY ALL"""
