"""Approximate aggregates using mergeable sketches, which shuffle only kilobytes per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.schemas import MONEY

# 2^14 registers give a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14

PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}

# This sketch size gives a rank error below 0.02% with 99% confidence.
PERCENTILE_SKETCH_SIZE = 16_384


def distinct_policies(staged_df: DataFrame) -> DataFrame:
    """Estimate distinct policies and customers per province and month, per province, and overall.

    HyperLogLog sketches are built once at the finest grain and merged for the rollup levels.
    """
    level = (
        F.when(F.grouping("province") == 1, "total")
        .when(F.grouping("month_start") == 1, "province")
        .otherwise("province_month")
    )
    estimates_df = (
        staged_df.groupBy(
            "province", F.trunc("transaction_date", "month").alias("month_start")
        )
        .agg(
            F.count("*").alias("transactions"),
            F.hll_sketch_agg("policy_id", DISTINCT_SKETCH_BITS).alias("policies"),
            F.hll_sketch_agg("customer_id", DISTINCT_SKETCH_BITS).alias("customers"),
        )
        .rollup("province", "month_start")
        .agg(
            level.alias("level"),
            F.sum("transactions").alias("transaction_count"),
            F.hll_sketch_estimate(F.hll_union_agg("policies")).alias("approx_policies"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )
    return estimates_df.select("level", *estimates_df.drop("level").columns)


def premium_percentiles(staged_df: DataFrame) -> DataFrame:
    """Estimate premium percentiles per province and product. Each is an actual billed amount.

    The KLL sketch stores integer cents; ``percentile_approx`` would round large amounts to doubles.
    """
    cents = (F.col("premium_amount") * 100).cast("long")
    sketch = F.kll_sketch_agg_bigint(cents, PERCENTILE_SKETCH_SIZE)
    quantiles = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit(list(PERCENTILES.values()))
    )
    percentile_cols = {
        name: (F.col("cents")[index].cast("decimal(18)") / 100).cast(MONEY)
        for index, name in enumerate(PERCENTILES)
    }
    return (
        staged_df.groupBy("province", "product_type")
        .agg(F.count("*").alias("transaction_count"), quantiles.alias("cents"))
        .withColumns(percentile_cols)
        .drop("cents")
    )
