"""Data quality checks for the star schema and mart. Checks that list violations pass when empty."""

import operator
from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook import schemas
from duebook.operators import checks
from duebook.operators.reconciliation import layer_reconciliation
from duebook.operators.skew import join_lookup
from duebook.operators.star import Mart, StarSchema, mart_rows
from duebook.operators.subtotals import group_mart, row_count
from duebook.sources.scratch import materialize

_REQUIRED_MART_COLUMNS = {
    "transaction_id": "missing_transaction_id",
    "customer_id": "missing_customer_id",
    "policy_id": "missing_policy_id",
    "transaction_date": "missing_transaction_date",
    "province": "missing_province",
    "premium_amount": "missing_premium",
    "payment_status": "missing_payment_status",
}


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Find duplicate customer ids in the customer dimension."""
    return checks.find_duplicate_keys(customers, "customer_id")


def duplicate_policies(policies: DataFrame) -> DataFrame:
    """Find duplicate policy ids in the policy dimension."""
    return checks.find_duplicate_keys(policies, "policy_id")


def duplicate_fact_transactions(facts: DataFrame) -> DataFrame:
    """Find duplicate transaction ids in the fact table."""
    return checks.find_duplicate_keys(facts, "transaction_id")


def fact_missing_values(facts: DataFrame) -> DataFrame:
    """Return one row with the null count of each fact column."""
    return checks.null_counts(
        facts, {name: f"missing_{name}" for name in schemas.FACT.names}
    )


def orphan_customers(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Find facts with no match in the customer dimension."""
    return checks.find_orphans(
        facts.select("transaction_id", "customer_id"), customers, "customer_id"
    )


def orphan_policies(facts: DataFrame, policies: DataFrame) -> DataFrame:
    """Find facts with no match in the policy dimension."""
    return checks.find_orphans(
        facts.select("transaction_id", "policy_id"), policies, "policy_id"
    )


def orphan_dates(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Find facts with no match in the date dimension."""
    return checks.find_orphans(
        facts.select("transaction_id", "date_key"), dates, "date_key"
    )


def policy_holder_mismatches(facts: DataFrame, policies: DataFrame) -> DataFrame:
    """Find facts billed to a customer who is not the policyholder in any version of the policy.

    The mart joins on policy id only, so it never exposes these mismatches. Facts with a null
    customer or an unknown policy are left to the orphan checks.
    """
    join_keys = ["policy_id", "customer_id"]
    unmatched = join_lookup(
        facts.dropna(subset=join_keys),
        policies.select(*join_keys),
        join_keys,
        "left_anti",
    )
    mismatches = join_lookup(
        unmatched,
        policies.select("policy_id"),
        "policy_id",
        "left_semi",
        keys_from=facts,
    )
    return mismatches.select(*facts.columns)


def nonpositive_premiums(facts: DataFrame) -> DataFrame:
    """Find facts with a zero or negative premium. Cleaning keeps zeros so they are reported here."""
    return facts.where(_is_nonpositive_premium())


def unexpected_payment_statuses(facts: DataFrame) -> DataFrame:
    """Find payment statuses other than Paid, Pending and Overdue."""
    return checks.find_unexpected_values(
        facts, "payment_status", schemas.PAYMENT_STATUSES
    )


def suspect_facts(star: StarSchema) -> DataFrame:
    """Return the facts that fail any row-level check, with flags for ``checks.is_orphan``."""
    dimensions = {
        "customer_id": star.customers,
        "policy_id": star.policies,
        "date_key": star.dates,
    }
    failure_conditions = (
        *map(F.isnull, schemas.FACT.names),
        *map(checks.is_orphan, dimensions),
        _is_nonpositive_premium(),
        ~F.col("payment_status").isin(*schemas.PAYMENT_STATUSES),
    )
    return checks.flag_orphans(star.facts, dimensions).where(
        reduce(operator.or_, failure_conditions)
    )


def run_warehouse_checks(
    staged: DataFrame, star: StarSchema, mart: Mart
) -> dict[str, DataFrame]:
    """Run the ten warehouse checks and return their results keyed by check name.

    The six row-level checks share a single fact table scan that materializes the failing rows.
    """
    flagged_facts = materialize(suspect_facts(star), "suspect-facts")
    invalid_facts = flagged_facts.select(*schemas.FACT.names)
    null_counts = fact_missing_values(invalid_facts)

    def select_orphans(key: str) -> DataFrame:
        return flagged_facts.where(checks.is_orphan(key)).select("transaction_id", key)

    return {
        "duplicate_customers": duplicate_customers(star.customers),
        "duplicate_policies": duplicate_policies(star.policies),
        "duplicate_fact_transactions": duplicate_fact_transactions(star.facts),
        "fact_missing_values": (
            null_counts if star.facts.isEmpty() else null_counts.fillna(0)
        ),
        "orphan_customers": select_orphans("customer_id"),
        "orphan_policies": select_orphans("policy_id"),
        "orphan_dates": select_orphans("date_key"),
        "nonpositive_premiums": nonpositive_premiums(invalid_facts),
        "unexpected_payment_statuses": unexpected_payment_statuses(invalid_facts),
        "layer_reconciliation": layer_reconciliation(staged, star.facts, mart),
    }


def scorecard(results: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize ``run_warehouse_checks`` results as ``violations`` and ``passed`` per check."""
    counts = {
        name: result.select(_violation_count(name, result))
        for name, result in results.items()
    }
    totals = checks.compute_totals(counts).toDF("check_name", "violations")
    return totals.withColumn("passed", F.col("violations") == 0)


def duplicate_mart_transactions(mart: Mart) -> DataFrame:
    """Find duplicate transactions in the mart, caused by duplicate facts or dimension keys."""
    counts = group_mart(mart, "transaction_id").agg(
        row_count().alias("duplicate_count")
    )
    return counts.where(F.col("duplicate_count") > 1)


def mart_missing_values(mart: Mart) -> DataFrame:
    """Return one row of null counts for required mart columns, including unmatched dimensions."""
    if not isinstance(mart, StarSchema):
        return checks.null_counts(mart, _REQUIRED_MART_COLUMNS)

    # Reduce each column to a not-null flag in its source table to keep the subtotal count low.
    def add_not_null_flags(df: DataFrame, **source_columns: str) -> DataFrame:
        return df.withColumns(
            {
                f"has_{column}": F.col(source).isNotNull()
                for column, source in source_columns.items()
            }
        )

    star = replace(
        mart,
        facts=add_not_null_flags(
            mart.facts,
            transaction_id="transaction_id",
            premium_amount="premium_amount",
            payment_status="payment_status",
        ),
        customers=add_not_null_flags(
            mart.customers, customer_id="customer_id", province="province"
        ),
        policies=add_not_null_flags(mart.policies, policy_id="policy_id"),
        dates=add_not_null_flags(mart.dates, transaction_date="date_key"),
    )
    flags = {f"has_{column}": name for column, name in _REQUIRED_MART_COLUMNS.items()}
    return group_mart(star, using=list(flags)).agg(
        *(
            row_count(~F.col(flag).eqNullSafe(True)).alias(name)
            for flag, name in flags.items()
        )
    )


def negative_premiums(mart: Mart) -> DataFrame:
    """Return the full mart rows that have a negative premium."""
    return mart_rows(mart.where(F.col("premium_amount") < 0))


def _is_nonpositive_premium() -> Column:
    return F.col("premium_amount") <= 0


def _violation_count(check_name: str, result: DataFrame) -> Column:
    """Return the number of violations represented by each row of a check's result."""
    if check_name == "fact_missing_values":
        return sum(F.col(name) for name in result.columns)
    if check_name == "layer_reconciliation":
        return F.abs("staging_vs_fact_diff") + F.abs(
            F.col("mart_rows") - F.col("fact_rows")
        )
    return F.lit(1)
