"""SQL fragments shared by the SQL equivalents of the named queries."""


def rounded(expr: str, places: int) -> str:
    """Return SQL that rounds a decimal expression half away from zero and casts it to double."""
    return f"round({expr}, {places})::DOUBLE"


def rounded_ratio(numerator: str, denominator: str, places: int) -> str:
    """Return SQL for an exactly rounded ratio.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    num, denom = (f"(({term}) * 100)::HUGEINT" for term in (numerator, denominator))
    scaled_ratio = (
        f"(2 * abs({num}) * {10**places} + abs({denom})) // nullif(2 * abs({denom}), 0)"
    )
    return f"(sign({num}) * sign({denom}) * ({scaled_ratio}))::DOUBLE / {10**places}"


def percent(numerator: str, denominator: str, places: int) -> str:
    """Return SQL for an exactly rounded percentage."""
    return rounded_ratio(f"100 * ({numerator})", denominator, places)


def strip_whitespace(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    whitespace = r"[\t-\r\x1c-\x1f\x85\pZ]"
    return f"regexp_replace({expr}, '^{whitespace}+|{whitespace}+$', '', 'g')"


def count_where(condition: str) -> str:
    """Return a SQL aggregate that counts the rows matching ``condition``."""
    return f"count(*) FILTER ({condition})"


def sum_premium_where(condition: str) -> str:
    """Return a SQL aggregate for the exact premium total of matching rows, or 0 if none match."""
    return f"coalesce(sum(premium_amount) FILTER ({condition}), 0)::DECIMAL(28, 2)"


PAID = "payment_status = 'Paid'"
OVERDUE = "payment_status = 'Overdue'"
EXACT_PREMIUM = "sum(premium_amount)::DECIMAL(28, 2)"

PRIORITY = f"""
    if(payment_status IN ('Overdue', 'Pending'),
       if({OVERDUE} AND policy_status = 'Lapsed', 'HIGH', 'MEDIUM'), 'LOW')"""

POLICY_WINDOW = "(PARTITION BY policy_id ORDER BY transaction_date, transaction_id)"


def latest_per_key(key: str) -> str:
    """Return a subquery that selects the latest staged transaction for each ``key`` value."""
    return f"""(
        SELECT * FROM staged_transactions
        QUALIFY row_number() OVER (
            PARTITION BY {key} ORDER BY transaction_date DESC, transaction_id DESC) = 1)"""


# The payment mart derived from the stored star schema.
STORED_MART = f"""(
    SELECT transaction_id, dim_customer.*, dim_policy.* EXCLUDE (customer_id),
           dim_date.date_key AS transaction_date, year, month, quarter,
           premium_amount, payment_status, {PRIORITY} AS payment_priority
    FROM fact_transaction
    LEFT JOIN dim_customer USING (customer_id)
    LEFT JOIN dim_policy USING (policy_id)
    LEFT JOIN dim_date USING (date_key))"""


def staging_subquery(extract: str) -> str:
    """Return a subquery that converts empty strings in a cleaned extract to null."""
    return f"""(
        SELECT * REPLACE (
            nullif(customer_id, '') AS customer_id, nullif(policy_id, '') AS policy_id,
            nullif(product_type, '') AS product_type, nullif(policy_status, '') AS policy_status,
            nullif(province, '') AS province, nullif(payment_frequency, '') AS payment_frequency,
            nullif(payment_status, '') AS payment_status)
        FROM {extract})"""


def mart_subquery(extract: str) -> str:
    """Return a subquery for the mart that a full build produces from a cleaned extract."""
    return f"""(
        WITH staged AS {staging_subquery(extract)},
        customers AS (SELECT DISTINCT customer_id, province FROM staged),
        policies AS (
            SELECT DISTINCT policy_id, customer_id AS holder, product_type, policy_status,
                            payment_frequency
            FROM staged),
        facts AS (
            SELECT * EXCLUDE (province, product_type, policy_status, payment_frequency) FROM staged)
        SELECT transaction_id, customers.*, policies.* EXCLUDE (holder), transaction_date,
               year(transaction_date) AS year, month(transaction_date) AS month,
               quarter(transaction_date) AS quarter, premium_amount, payment_status,
               {PRIORITY} AS payment_priority
        FROM facts LEFT JOIN customers USING (customer_id) LEFT JOIN policies USING (policy_id))"""
