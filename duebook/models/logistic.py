"""Logistic regression that reads its examples once, however many there are.

Features are rounded to a grid and equal examples are counted. The optimiser then iterates over the
weighted grid cells, whose number is bounded by the grid and not by the size of the data.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.sources.scratch import materialize, release_materialized

GRID_STEP = 0.25


@dataclass(frozen=True)
class LogisticModel:
    """Learned weights by feature column."""

    intercept: float
    weights: Mapping[str, float]

    def probability(self) -> Column:
        """The predicted probability, as a plain expression over the feature columns."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def smoothed_log_odds(
    hits: Column, trials: Column, prior_hits: float, prior_trials: float
) -> Column:
    """The log odds of a rate, pulled towards a prior so that short histories say little."""
    return F.log((hits + prior_hits) / (trials - hits + (prior_trials - prior_hits)))


def fit_logistic(
    examples: DataFrame, features: Sequence[str], positives: Column, negatives: Column
) -> LogisticModel:
    """Fit to examples that each stand for some positive and some negative outcomes.

    The features must not be null and should vary on a scale of about one. A unit normal prior on
    each weight, and one imagined outcome of either kind, keep the fit finite on scant data.
    """
    on_grid = [
        (F.round(F.col(name) / GRID_STEP) * GRID_STEP).alias(name) for name in features
    ]
    observed = examples.groupBy(*on_grid).agg(
        F.sum(negatives).alias("negatives"), F.sum(positives).alias("positives")
    )
    imagined = examples.sparkSession.range(1, numPartitions=1).select(
        *(F.lit(0.0) for _ in features), F.lit(1), F.lit(1)
    )
    cells = materialize(observed.union(imagined), "training-cells")
    weighted = cells.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.posexplode(F.array("negatives", "positives")).alias("label", "weight"),
    ).where(F.col("weight") > 0)

    (outcomes,) = weighted.agg(F.sum("weight")).first()
    regression = LogisticRegression(
        weightCol="weight", regParam=1 / outcomes, standardization=False
    )
    fitted = regression.fit(weighted)
    release_materialized(cells)
    weights = fitted.coefficients.toArray().tolist()
    return LogisticModel(fitted.intercept, dict(zip(features, weights)))
