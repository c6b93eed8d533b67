"""Detect spelling variants left after cleaning that split a customer, policy or category."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.text import strip
from duebook.schemas import KNOWN_VALUES

ID_FIELDS = ("customer_id", "policy_id")


def id_spelling_variants(staged: DataFrame) -> DataFrame:
    """Return padded or non-uppercase IDs with their normalized form, transaction count and premium.

    Cleaning does not normalize IDs, so each variant becomes a separate customer or policy in the
    warehouse.
    """
    is_variant = {name: F.col(name) != _normalize_id(F.col(name)) for name in ID_FIELDS}
    return _summarize_field_values(staged, is_variant).withColumn(
        "standard_value", _normalize_id(F.col("value"))
    )


def unknown_category_values(staged: DataFrame) -> DataFrame:
    """Return non-null values not in ``KNOWN_VALUES``, with their transaction count and premium."""
    is_unknown = {
        name: ~F.col(name).isin(*known_values)
        for name, known_values in KNOWN_VALUES.items()
    }
    return _summarize_field_values(staged, is_unknown)


def _normalize_id(id_col: Column) -> Column:
    return F.upper(strip(id_col))


def _summarize_field_values(
    staged: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Aggregate transactions and premium by ``field`` and ``value`` where the field's condition holds."""
    fields = list(conditions)
    return (
        staged.withColumns(
            {
                name: F.when(condition, F.col(name))
                for name, condition in conditions.items()
            }
        )
        .dropna(how="all", subset=fields)
        .unpivot("premium_amount", fields, "field", "value")
        .where(F.col("value").isNotNull())
        .groupBy("field", "value")
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("premium_amount").alias("total_premium"),
        )
    )
