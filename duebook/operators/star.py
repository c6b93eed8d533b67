"""Build the star schema from staging and join its tables into the payment mart.

Dimensions hold every distinct attribute combination in staging, so their keys may not be unique. A
customer who moved has two rows, and the join fan-out double-counts their transactions in the mart.
The quality checks report this; use ``history.current_state_mart`` to avoid it.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook import schemas
from duebook.functions.dates import calendar_parts
from duebook.functions.payments import is_lapsed, is_overdue, payment_priority
from duebook.operators.skew import KeySample, join_lookup
from duebook.sources.sizes import is_small, with_reliable_size_estimate

_FACT_VALUE_COLUMNS = ("transaction_id", "date_key", "premium_amount")
_DATE_COLUMNS = ("transaction_date", *schemas.DATE.names)
_NON_DATE_COLUMNS = [name for name in schemas.MART.names if name not in _DATE_COLUMNS]


def staging(extract: DataFrame) -> DataFrame:
    """Select the staging columns from a cleaned extract, converting empty strings to null."""
    empty_to_null = {
        name: F.nullif(F.col(name), F.lit("")) for name in schemas.TEXT_FIELDS
    }
    return extract.withColumns(empty_to_null).select(*schemas.TRANSACTION_FIELDS)


def dim_customer(staged: DataFrame) -> DataFrame:
    """Return one row per distinct customer and province."""
    return staged.select(*schemas.CUSTOMER.names).distinct()


def dim_policy(staged: DataFrame) -> DataFrame:
    """Return one row per distinct policy, customer, product, status and payment frequency."""
    return staged.select(*schemas.POLICY.names).distinct()


def dim_date(staged: DataFrame) -> DataFrame:
    """Return the distinct transaction dates with their calendar attributes."""
    date_key = F.col("date_key")
    dates_df = staged.select(F.col("transaction_date").alias("date_key")).distinct()
    return dates_df.withColumns(
        {**calendar_parts(date_key), "day": F.dayofmonth(date_key).cast("long")}
    )


def fact_transaction(staged: DataFrame) -> DataFrame:
    """Return one fact row per staged transaction."""
    return staged.withColumnRenamed("transaction_date", "date_key").select(
        *schemas.FACT.names
    )


@dataclass(frozen=True)
class StarSchema:
    """The fact table and its three dimensions. Only the date dimension's key must be unique."""

    facts: DataFrame
    customers: DataFrame
    policies: DataFrame
    dates: DataFrame

    @classmethod
    def from_staging(cls, staged: DataFrame) -> "StarSchema":
        """Build a star schema from staged transactions without writing to a warehouse."""
        return cls(
            fact_transaction(staged),
            with_reliable_size_estimate(dim_customer(staged), "customers"),
            with_reliable_size_estimate(dim_policy(staged), "policies"),
            with_reliable_size_estimate(dim_date(staged), "dates"),
        )

    def where(self, condition: Column) -> "StarSchema":
        """Return a copy with the fact table filtered by ``condition``."""
        return replace(self, facts=self.facts.where(condition))

    def keyed_facts(self) -> DataFrame:
        """Return the facts with their foreign keys renamed to match ``lookups``."""
        return self.facts.withColumnsRenamed(
            {"customer_id": "customer_key", "policy_id": "policy_key"}
        )

    def lookups(self) -> dict[str, DataFrame]:
        """Map each join key to its dimension, projected to that key and its mart columns.

        The mart's customer ID, policy ID and date come from the dimensions, so they are null for
        unmatched facts.
        """
        return {
            "date_key": self.dates.withColumn(
                "transaction_date", F.col("date_key")
            ).drop("day"),
            "policy_key": self.policies.withColumn(
                "policy_key", F.col("policy_id")
            ).drop("customer_id"),
            "customer_key": self.customers.withColumn(
                "customer_key", F.col("customer_id")
            ),
        }


# Either the denormalized mart DataFrame or its underlying star schema.
Mart = DataFrame | StarSchema


def payment_mart(star: StarSchema) -> DataFrame:
    """Left-join the facts to all matching dimension rows and add the collection priority."""
    df, lookups = star.keyed_facts(), star.lookups()
    key_sample = KeySample(df.select(*lookups))
    # Each join widens the rows, so run shuffle joins first, starting with the narrowest dimension.
    for key in sorted(
        lookups, key=lambda key: (is_small(lookups[key]), len(lookups[key].columns))
    ):
        df = join_lookup(
            df, lookups[key], key, keys_from=key_sample, spread_by=_FACT_VALUE_COLUMNS
        )
    return df.withColumn("payment_priority", payment_priority()).select(
        *schemas.MART.names
    )


def mart_rows(mart: Mart) -> DataFrame:
    """Return the mart as a DataFrame, joining the tables if given a star schema."""
    return payment_mart(mart) if isinstance(mart, StarSchema) else mart


def high_priority_rows(mart: Mart) -> DataFrame:
    """Return the HIGH priority mart rows, excluding date columns.

    For a star schema, lapsed policies are joined first to reduce the input to the customer join.
    """
    if isinstance(mart, StarSchema):
        lookups = mart.lookups()
        lapsed_policies_df = with_reliable_size_estimate(
            lookups["policy_key"].where(is_lapsed()), "lapsed-policies"
        )
        overdue_df = mart.where(is_overdue()).keyed_facts().drop("date_key")
        high_priority_df = join_lookup(
            overdue_df, lapsed_policies_df, "policy_key", "inner"
        )
        joined_df = join_lookup(
            high_priority_df,
            lookups["customer_key"],
            "customer_key",
            keys_from=overdue_df,
        )
        return joined_df.withColumn("payment_priority", payment_priority()).select(
            *_NON_DATE_COLUMNS
        )
    return mart.where(F.col("payment_priority") == schemas.HIGH).select(
        *_NON_DATE_COLUMNS
    )
