"""Reference SQL for the feed queries."""

from duebook.functions.parsing import MISSING_MARKERS
from duebook.queries.shared_sql import (
    percent,
    sum_premium_where,
    count_where,
    staging_subquery,
    strip_whitespace,
)
from duebook.schemas import CATEGORY_FIELDS, DETAIL_FIELDS, TRANSACTION_FIELDS

_FIELDS = ", ".join(TRANSACTION_FIELDS)
_NULL_MARKERS = ", ".join(f"'{marker}'" for marker in ("", *MISSING_MARKERS))


def _null_if_missing(expr: str) -> str:
    return f"if({expr} IN ({_NULL_MARKERS}), NULL, {expr})"


def _standardize_text(field: str) -> str:
    trimmed = strip_whitespace(_null_if_missing(field))
    cased_letters = r"\p{Lu}\p{Ll}\p{Lt}"
    tokens = f"regexp_extract_all({trimmed}, '[{cased_letters}]+|[^{cased_letters}]+')"
    title_cased = (
        f"list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:]))"
    )
    return f"if({trimmed} = '', '', array_to_string({title_cased}, ''))"


_PARSED_ID = """if(regexp_full_match(transaction_id, ' *[+-]?[0-9]+ *'),
            try_cast(trim(transaction_id) AS BIGINT), NULL)"""

_PARSED_DATE = r"""if(regexp_full_match(transaction_date,
                  '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{9})?')
              AND transaction_date >= '0001', try_cast(transaction_date[:10] AS DATE), NULL)"""

_PARSED_AMOUNT = r"""if(regexp_full_match(premium_amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
                 try_cast(trim(premium_amount) AS DECIMAL(18, 2)), NULL)"""

_PARSED_PREMIUM = f"if(try_cast(premium_amount AS DOUBLE) < 0, NULL, {_PARSED_AMOUNT})"

_CLEANED_FIELD_EXPRS = {
    "transaction_id": _PARSED_ID,
    "customer_id": _null_if_missing("customer_id"),
    "policy_id": _null_if_missing("policy_id"),
    "transaction_date": _PARSED_DATE,
    "premium_amount": _PARSED_PREMIUM,
    **{field: _standardize_text(field) for field in CATEGORY_FIELDS},
}


def _validate_feed(feed: str, order_by: str) -> str:
    """Build a subquery of cleaned records with ``raw``, ``is_first`` and ``bad_fields`` columns."""
    cleaned = ", ".join(
        f"{_CLEANED_FIELD_EXPRS[field]} AS {field}" for field in TRANSACTION_FIELDS
    )
    null_checks = ", ".join(
        f"if({field} IS NULL, '{field}', NULL)" for field in TRANSACTION_FIELDS
    )
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {order_by}) = 1 AS is_first,
               concat_ws(',', {null_checks}) AS bad_fields
        FROM (SELECT {order_by}, record AS raw, {cleaned} FROM {feed} AS record))"""


def _clean_feed(feed: str, order_by: str) -> str:
    return f"SELECT {_FIELDS} FROM {_validate_feed(feed, order_by)} WHERE is_first AND bad_fields = ''"


_VALIDATED_FEED = _validate_feed("raw_transactions", "feed_seq")

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_FIELD_NAMES = str(list(TRANSACTION_FIELDS))
_VALIDATED_LINES = rf"""(
    WITH trimmed AS (
        SELECT *, regexp_replace(line_text, '^\x{{FEFF}}|\r$', '', 'g') AS content FROM feed_lines),
    split AS (
        SELECT *, if(regexp_full_match(content || ',', '({_CSV_FIELD_PATTERN},)+'), list_transform(
            regexp_extract_all(content || ',', '{_CSV_FIELD_PATTERN},', 1),
            lambda cell: if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)), NULL) AS cells
        FROM trimmed WHERE content <> ''),
    headed AS (
        SELECT *, first_value(cells) OVER file AS header, row_number() OVER file AS place
        FROM split WINDOW file AS (PARTITION BY file_id ORDER BY line_no))
    SELECT *, CASE
        WHEN header IS NULL OR NOT list_has_all(header, {_FIELD_NAMES}) THEN 'header_lacks_field'
        WHEN len(list_filter(header, lambda name: name IN {_FIELD_NAMES})) > 10
            THEN 'header_repeats_field'
        WHEN cells IS NULL THEN 'malformed_line'
        WHEN len(cells) > len(header) THEN 'too_many_fields' END AS reason
    FROM headed)"""

_EXTRACTED_FIELDS = ", ".join(
    _null_if_missing(f"cells[list_position(header, '{field}')]") + f" AS {field}"
    for field in TRANSACTION_FIELDS
)

READ_RAW_CSV = f"""
    SELECT file_id, line_no, {_EXTRACTED_FIELDS} FROM {_VALIDATED_LINES}
    WHERE place > 1 AND reason IS NULL"""

REJECTED_CSV_LINES = f"""
    SELECT file_id, line_no, line_text, reason FROM {_VALIDATED_LINES} WHERE reason IS NOT NULL"""

CLEAN_TRANSACTIONS = _clean_feed("raw_transactions", "feed_seq")

_CLEAN_DELIVERIES = _clean_feed(f"({READ_RAW_CSV})", "file_id, line_no")

CLEAN_CSV_FILES = f"SELECT * FROM {staging_subquery(f'({_CLEAN_DELIVERIES})')}"

DEDUP_KEEP_FIRST = f"""
    SELECT feed_seq, transaction_id, {", ".join(f"raw.{field}" for field in DETAIL_FIELDS)}
    FROM {_VALIDATED_FEED} WHERE is_first"""

STANDARDIZE_TEXT = (
    f"SELECT feed_seq, {', '.join(CATEGORY_FIELDS)} FROM {_VALIDATED_FEED}"
)

COERCE_DATES = f"""
    SELECT feed_seq, transaction_date, transaction_date::VARCHAR AS date_text,
           CASE WHEN {_null_if_missing("raw.transaction_date")} IS NULL THEN 'missing'
                WHEN transaction_date IS NULL THEN 'invalid' ELSE 'ok' END AS outcome
    FROM {_VALIDATED_FEED}"""

COERCE_PREMIUMS = f"""
    SELECT feed_seq, {_PARSED_PREMIUM} AS premium_amount,
           CASE WHEN {_null_if_missing("premium_amount")} IS NULL THEN 'missing'
                WHEN {_PARSED_AMOUNT} IS NULL THEN 'invalid'
                WHEN {_PARSED_PREMIUM} IS NULL THEN 'negative' ELSE 'ok' END AS outcome
    FROM raw_transactions"""

_MISSING_COUNTS = ", ".join(
    f"count(*) - count({_null_if_missing(field)}) AS missing_{field}"
    for field in DETAIL_FIELDS
)

RAW_QUALITY_REPORT = f"""
    SELECT count(*) AS rows_received,
           count(*) - count(DISTINCT [{_PARSED_ID}]) AS duplicate_transaction_ids,
           count(*) - count({_PARSED_ID}) AS missing_transaction_id, {_MISSING_COUNTS}
    FROM raw_transactions"""

CLEAN_QUALITY_REPORT = f"""
    SELECT count(*) AS rows_written,
           (SELECT count(*) FROM {_VALIDATED_FEED} WHERE is_first) - count(*) AS rows_removed,
           count(*) - count(DISTINCT transaction_id) AS remaining_duplicate_ids,
           {" + ".join(f"count(*) - count({field})" for field in TRANSACTION_FIELDS)}
               AS remaining_missing_values
    FROM ({CLEAN_TRANSACTIONS})"""

QUARANTINE_REJECTED_ROWS = f"""
    SELECT feed_seq, raw.source_file, raw.transaction_id,
           if(is_first, 'incomplete', 'duplicate_id') AS reason, bad_fields
    FROM {_VALIDATED_FEED} WHERE NOT is_first OR bad_fields <> ''"""

_IS_WRITTEN = "is_first AND bad_fields = ''"

CLEANING_FUNNEL_BY_FILE = f"""
    SELECT raw.source_file, count(*) AS rows_received,
           {count_where("NOT is_first")} AS duplicate_rows,
           {count_where(f"is_first AND NOT ({_IS_WRITTEN})")} AS rows_removed,
           {count_where(_IS_WRITTEN)} AS rows_written, {sum_premium_where(_IS_WRITTEN)} AS premium_written
    FROM {_VALIDATED_FEED} GROUP BY ALL"""

DUPLICATE_ID_CONFLICTS = f"""
    SELECT transaction_id, count(*) AS occurrences, min(feed_seq) AS first_feed_seq,
           count(DISTINCT [{", ".join(f"raw.{field}" for field in DETAIL_FIELDS)}]) AS versions,
           bool_or(bad_fields = '') AND NOT bool_or({_IS_WRITTEN}) AS lost_valid_row
    FROM {_VALIDATED_FEED} WHERE transaction_id IS NOT NULL
    GROUP BY transaction_id HAVING count(*) > 1"""

RESENT_FILES = f"""
    SELECT source_file,
           first_value(source_file) OVER (PARTITION BY content ORDER BY arrived) AS original_file,
           len(content) AS records
    FROM (SELECT source_file, min(feed_seq) AS arrived, list_sort(list([{_FIELDS}])) AS content
          FROM raw_transactions GROUP BY source_file)
    QUALIFY source_file <> original_file"""

_RECEIVED_DAY = "make_timestamp(epoch_us(raw.received_at))::DATE"

IMPLAUSIBLE_DATES = f"""
    SELECT feed_seq, raw.source_file, raw.transaction_id, transaction_date,
           {_RECEIVED_DAY} AS received_day, received_day - transaction_date AS days_late
    FROM {_VALIDATED_FEED} WHERE days_late NOT BETWEEN -31 AND 366"""

REPORTING_LAG = f"""
    SELECT * EXCLUDE (arrived, whole), {percent("arrived", "whole", 1)} AS arrived_percent
    FROM (
        SELECT *, sum(total_premium) OVER (PARTITION BY billing_month) AS whole,
               sum(total_premium) OVER (PARTITION BY billing_month ORDER BY months_late) AS arrived
        FROM (
            SELECT date_trunc('month', transaction_date)::DATE AS billing_month,
                   greatest(datediff('month', transaction_date, {_RECEIVED_DAY}), 0) AS months_late,
                   count(*) AS transaction_count, {sum_premium_where("true")} AS total_premium
            FROM {_VALIDATED_FEED} WHERE {_IS_WRITTEN} GROUP BY ALL))"""

UNPAID_PREMIUM_RECOVERY = f"""
    WITH sound AS (
        SELECT *, {_RECEIVED_DAY} AS received_day FROM {_VALIDATED_FEED} WHERE bad_fields = ''),
    items AS (
        SELECT *, (
            SELECT arg_min(greatest(paid.received_day - paid.transaction_date, 0), paid.feed_seq)
            FROM sound AS paid
            WHERE paid.payment_status = 'Paid' AND paid.feed_seq > item.feed_seq
              AND paid.transaction_id = item.transaction_id AND paid.policy_id = item.policy_id
              AND paid.transaction_date = item.transaction_date) AS days_to_pay
        FROM sound AS item WHERE is_first AND payment_status IN ('Overdue', 'Pending'))
    SELECT date_trunc('month', transaction_date)::DATE AS transaction_month, payment_status,
           count(*) AS unpaid_transactions, {sum_premium_where("true")} AS unpaid_amount,
           count(days_to_pay) AS recovered_transactions,
           {sum_premium_where("days_to_pay IS NOT NULL")} AS recovered_amount,
           {sum_premium_where("days_to_pay <= 30")} AS recovered_30_days,
           {sum_premium_where("days_to_pay <= 60")} AS recovered_60_days,
           {sum_premium_where("days_to_pay <= 90")} AS recovered_90_days,
           avg(days_to_pay) AS average_days_to_pay
    FROM items GROUP BY ALL"""

ANY_FIELD_MISSING = " OR ".join(
    f"{_null_if_missing(field)} IS NULL" for field in TRANSACTION_FIELDS
)
