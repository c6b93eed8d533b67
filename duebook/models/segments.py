"""K-means customer segmentation by premium volume and payment behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.payments import is_overdue, is_pending
from duebook.sources.scratch import materialize

FEATURES = ("log_premium", "overdue_share", "pending_share")


def payment_behaviour(staged: DataFrame) -> DataFrame:
    """Compute each customer's log total premium and shares of overdue and pending transactions."""
    total_premium = F.greatest(F.sum("premium_amount").cast("double"), F.lit(0.0))
    return staged.groupBy("customer_id").agg(
        F.log1p(total_premium).alias("log_premium"),
        (F.count_if(is_overdue()) / F.count("*")).alias("overdue_share"),
        (F.count_if(is_pending()) / F.count("*")).alias("pending_share"),
    )


def segment_customers(
    staged: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's features and ``segment``.

    Features are standardised for clustering so that they carry equal weight.
    """
    customers_df = materialize(payment_behaviour(staged), "payment-behaviour")
    moments = (F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    feature_stats = customers_df.agg(*moments).first()
    standardised = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
        if stddev
    ]
    if not standardised:
        return customers_df.withColumn("segment", F.lit(0).cast("long"))

    features_df = customers_df.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).select(
        *customers_df.columns, F.col("segment").cast("long")
    )


def segment_profiles(segmented_df: DataFrame) -> DataFrame:
    """Return the customer count and mean feature values for each segment."""
    return segmented_df.groupBy("segment").agg(
        F.count("*").alias("customers"), *(F.avg(name).alias(name) for name in FEATURES)
    )
