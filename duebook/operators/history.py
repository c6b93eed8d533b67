"""Derive customer and policy history from staged transactions in billing order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook import schemas
from duebook.functions.dates import calendar_parts
from duebook.functions.payments import payment_priority
from duebook.functions.rounding import ratio
from duebook.operators.ordered import OrderedGroups, first_per_key
from duebook.operators.skew import join_lookup
from duebook.schemas import BILLING_ORDER, POLICY_ATTRIBUTES
from duebook.sources.scratch import materialize
from duebook.sources.sizes import with_reliable_size_estimate


def policy_timelines(staged: DataFrame) -> OrderedGroups:
    """Group transactions by policy, in billing order."""
    return OrderedGroups.of(staged, ["policy_id"], BILLING_ORDER)


def latest_dimensions(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the customer and policy dimensions from the latest transaction for each key.

    Both are derived from the latest transaction per (policy, customer), so staging is scanned once.
    """
    attributes = staged.drop("premium_amount", "payment_status")
    holdings = materialize(
        _latest_per_key(attributes, "policy_id", "customer_id"), "latest-holdings"
    )
    customers = _latest_per_key(holdings, "customer_id").select(*schemas.CUSTOMER.names)
    policies = _latest_per_key(holdings, "policy_id").select(*schemas.POLICY.names)
    return with_reliable_size_estimate(
        customers, "latest-customers"
    ), with_reliable_size_estimate(policies, "latest-policies")


def policy_history(staged: DataFrame) -> DataFrame:
    """Build the SCD Type 2 policy history, starting a new version whenever an attribute changes.

    ``valid_to`` is exclusive: it is the next version's start date, or null for the current version.
    """
    timelines = (
        policy_timelines(staged)
        .with_next("transaction_date")
        .with_runs(*POLICY_ATTRIBUTES)
    )
    return (
        timelines.rows()
        .groupBy("policy_id", F.col("run").alias("version"), *POLICY_ATTRIBUTES)
        .agg(
            F.min("transaction_date").alias("valid_from"),
            F.max(F.when(F.col("ends_run"), F.col("next_transaction_date"))).alias(
                "valid_to"
            ),
            F.count("*").alias("transaction_count"),
        )
    )


def current_state_mart(staged: DataFrame) -> DataFrame:
    """Build a mart with one row per transaction and the latest customer and policy attributes."""
    customers, policies = latest_dimensions(staged)
    transactions = staged.drop(
        "province", "product_type", "policy_status", "payment_frequency"
    )
    with_customers = join_lookup(transactions, customers, "customer_id")
    return (
        join_lookup(
            with_customers,
            policies.drop("customer_id"),
            "policy_id",
            keys_from=transactions,
        )
        .withColumns(calendar_parts(F.col("transaction_date")))
        .withColumn("payment_priority", payment_priority())
        .select(*schemas.MART.names)
    )


def status_transitions(staged: DataFrame) -> DataFrame:
    """Compute policy status transition counts and shares by the earlier payment's status."""
    from_state_window = Window.partitionBy("from_status", "payment_status")
    return (
        policy_timelines(staged)
        .with_next("policy_status")
        .rows()
        .where("has_next")
        .groupBy(
            F.col("policy_status").alias("from_status"),
            "payment_status",
            F.col("next_policy_status").alias("to_status"),
        )
        .agg(F.count("*").alias("transitions"))
        .withColumn(
            "share",
            ratio(F.col("transitions"), F.sum("transitions").over(from_state_window)),
        )
    )


def _latest_per_key(staged: DataFrame, *keys: str) -> DataFrame:
    return first_per_key(staged, keys, [F.desc(name) for name in BILLING_ORDER])
