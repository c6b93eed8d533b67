"""Data-quality checks that work on any table."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.operators.skew import join_lookup
from duebook.sources.scratch import materialize
from duebook.sources.sizes import coalesce_if_tiny, is_small


def find_duplicate_keys(
    df: DataFrame, key: str, count_as: str = "dup_count"
) -> DataFrame:
    """Return the duplicated values of ``key``, including null, with their row counts."""
    return df.groupBy(key).agg(F.count("*").alias(count_as)).where(F.col(count_as) > 1)


def null_counts(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Return one row with each column's null count under its alias; all null for empty input."""
    counts = (
        F.sum(F.isnull(column).cast("long")).alias(name)
        for column, name in aliases.items()
    )
    return df.agg(*counts)


def find_orphans(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is null or missing from the parent table."""
    return flag_orphans(df, {key: parent_df}).where(is_orphan(key)).select(*df.columns)


def flag_orphans(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add the flag column read by ``is_orphan`` for each foreign key and its parent table.

    For a large parent, only the distinct keys are shuffled. There are usually few unmatched keys,
    so the rows can then be joined to them without a shuffle.
    """
    flagged_df = df
    for key, parent_df in parents.items():
        flag = f"unknown_{key}"
        parent_keys_df = coalesce_if_tiny(parent_df.select(key)).distinct()
        if is_small(parent_keys_df):
            lookup_df = parent_keys_df.withColumn(flag, F.lit(False))
            default = True
        else:
            unmatched_df = (
                df.select(key).distinct().join(parent_keys_df, key, "left_anti")
            )
            unmatched_df = materialize(unmatched_df, "unknown-keys")
            lookup_df = unmatched_df.withColumn(flag, F.lit(True))
            default = False
        flagged_df = join_lookup(flagged_df, lookup_df, key, keys_from=df).fillna(
            {flag: default}
        )
    return flagged_df


def is_orphan(key: str) -> Column:
    """Check whether ``key`` is null or missing from its parent table, after ``flag_orphans``."""
    return F.col(key).isNull() | F.col(f"unknown_{key}")


def find_unexpected_values(
    df: DataFrame, column: str, allowed: Sequence[str]
) -> DataFrame:
    """Return the distinct non-null values of a column that are not in ``allowed``."""
    return df.select(column).where(~F.col(column).isin(*allowed)).distinct()


def row_counts(
    tables: Mapping[str, DataFrame], name_as: str = "table_name"
) -> DataFrame:
    """Return one row per table with its name and ``row_count``."""
    count_dfs = {name: df.select(F.lit(1)) for name, df in tables.items()}
    return compute_totals(count_dfs).toDF(name_as, "row_count")


def compute_totals(count_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``name`` and ``total`` (0 if empty) of each single-column table, in input order.

    All tables are aggregated in one stage, leaving only one row per table to sort.
    """
    spark = next(iter(count_dfs.values())).sparkSession
    names = F.lit(list(count_dfs))
    zeros_df = spark.range(1, numPartitions=1).select(F.explode(names), F.lit(0))
    named_dfs = (df.select(F.lit(name), "*") for name, df in count_dfs.items())
    return (
        reduce(DataFrame.union, named_dfs, zeros_df)
        .toDF("name", "count")
        .groupBy("name")
        .agg(F.sum("count").alias("total"))
        .coalesce(1)
        .sortWithinPartitions(F.array_position(names, F.col("name")))
    )
