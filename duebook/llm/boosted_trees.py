"""Gradient-boosted decision trees for binary classification, trained and scored in pure Spark SQL.

Features are bucketed into quantile bins, and rows with identical bins are pre-aggregated. Each tree
level takes one aggregation of gradients by node, feature and bin, which covers all rows and returns
a fixed-size histogram. The trained model is a sum of CASE expressions (Friedman, 2001; with the
second-order gains of Chen and Guestrin, 2016).
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.sources.scratch import materialize, release_materialized
from duebook.sources.sizes import coalesce_if_tiny

ROOT = 1


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. A split must reduce twice the log loss by at least ``min_gain``."""

    trees: int = 12
    depth: int = 3
    learning_rate: float = 0.5
    bins: int = 32
    ridge: float = 1.0
    min_gain: float = 1.0
    max_step: float = 4.0


@dataclass
class Tree:
    """Decision tree. Node n routes values <= its threshold to 2n, and others or nulls to 2n + 1."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def as_sql(self, leaf_values: Mapping[int, float], node: int = ROOT) -> str:
        """Build a SQL expression that returns the ``leaf_values`` entry for each row's leaf."""
        if node not in self.splits:
            return f"{leaf_values[node]!r}D"
        feature, threshold = self.splits[node]
        left, right = (
            self.as_sql(leaf_values, child) for child in (2 * node, 2 * node + 1)
        )
        return f"CASE WHEN `{feature}` <= {threshold!r}D THEN {left} ELSE {right} END"


@dataclass
class TreeEnsemble:
    """Boosted model: the prior log-odds of the positive class plus additive trees."""

    prior: float
    trees: list[Tree] = field(default_factory=list)

    def probability(self) -> Column:
        """Predict the positive-class probability. Feature column names must match training."""
        terms = [f"{self.prior!r}D", *(tree.as_sql(tree.values) for tree in self.trees)]
        return 1 / (1 + F.exp(-F.expr(" + ".join(terms))))


class _GradientStats(NamedTuple):
    gradient: float
    curvature: float


class _Split(NamedTuple):
    gain: float
    feature: str
    threshold: float
    low: _GradientStats
    high: _GradientStats


def fit(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, params: BoostingParams
) -> TreeEnsemble:
    """Train a classifier on numeric features and a boolean label.

    The input is scanned twice, so materialize it if it is expensive to compute. Rows with a null
    label are ignored. With no training rows, the model always predicts 0.5.
    """
    df = df.where(F.col(label_col).isNotNull())
    quantile_levels = [i / params.bins for i in range(params.bins)]
    num_rows, num_positives, *quantiles = df.agg(
        F.count("*"),
        F.count_if(label_col),
        *(
            F.percentile_approx(F.col(name).cast("double"), quantile_levels, 1000)
            for name in feature_cols
        ),
    ).first()
    model = TreeEnsemble(
        math.log((num_positives + 0.5) / (num_rows - num_positives + 0.5))
    )
    if num_positives in (0, num_rows):
        return model

    bin_cols = [
        _bin_upper_edge(name, edges or []).alias(name)
        for name, edges in zip(feature_cols, quantiles)
    ]
    binned_df = materialize(
        df.groupBy(*bin_cols).agg(
            F.count("*").alias("_rows"), F.count_if(label_col).alias("_positives")
        ),
        "feature-cells",
    )
    for _ in range(params.trees):
        tree = _grow_tree(coalesce_if_tiny(binned_df), feature_cols, model, params)
        if not tree.splits:
            break
        model.trees.append(tree)
    release_materialized(binned_df)
    return model


def _bin_upper_edge(feature: str, edges: Sequence[float]) -> Column:
    """Round a value up to its bin's upper edge, which follows the same branches as the value."""
    sorted_edges = F.lit(sorted(set(edges))).cast("array<double>")
    upper_edge = F.get(F.filter(sorted_edges, lambda edge: F.col(feature) <= edge), 0)
    return F.coalesce(upper_edge, F.lit(math.inf))


def _grow_tree(
    binned_df: DataFrame,
    feature_cols: Sequence[str],
    model: TreeEnsemble,
    params: BoostingParams,
) -> Tree:
    probability = F.col("_chance")
    count = F.col("_rows")
    scored_df = binned_df.withColumn("_chance", model.probability())
    tree, frontier = Tree(values={ROOT: 0.0}), [ROOT]
    for _ in range(params.depth):
        histogram = (
            scored_df.select(
                F.expr(tree.as_sql({node: node for node in tree.values}))
                .cast("int")
                .alias("node"),
                (count * probability - F.col("_positives")).alias("gradient"),
                (count * probability * (1 - probability)).alias("curvature"),
                F.array(*feature_cols).alias("edges"),
            )
            .where(F.col("node").isin(frontier))
            .select("*", F.posexplode("edges").alias("feature", "edge"))
            .groupBy("node", "feature", "edge")
            .sum("gradient", "curvature")
            .collect()
        )
        bin_stats = defaultdict(dict)
        for node, feature, edge, *stats in sorted(histogram):
            bin_stats[node, feature_cols[feature]][edge] = _GradientStats(*stats)
        candidates = defaultdict(list)
        for (node, feature), stats_by_edge in bin_stats.items():
            candidates[node] += _find_candidate_splits(feature, stats_by_edge, params)

        frontier = []
        for node in filter(candidates.get, candidates):
            best_split = max(candidates[node], key=lambda split: round(split.gain, 6))
            tree.splits[node] = best_split.feature, best_split.threshold
            for child, stats in (
                (2 * node, best_split.low),
                (2 * node + 1, best_split.high),
            ):
                tree.values[child] = _leaf_value(stats, params)
                frontier.append(child)
        if not frontier:
            break
    return tree


def _find_candidate_splits(
    feature: str, stats_by_edge: Mapping[float, _GradientStats], params: BoostingParams
) -> list[_Split]:
    def score(stats: _GradientStats) -> float:
        return stats.gradient**2 / (stats.curvature + params.ridge)

    parent = _GradientStats(*map(sum, zip(*stats_by_edge.values())))
    left, splits = _GradientStats(0.0, 0.0), []
    for edge, stats in list(stats_by_edge.items())[:-1]:
        left = _GradientStats(
            left.gradient + stats.gradient, left.curvature + stats.curvature
        )
        right = _GradientStats(
            parent.gradient - left.gradient, parent.curvature - left.curvature
        )
        splits.append(
            _Split(
                score(left) + score(right) - score(parent), feature, edge, left, right
            )
        )
    return [split for split in splits if split.gain >= params.min_gain]


def _leaf_value(stats: _GradientStats, params: BoostingParams) -> float:
    """Return a scaled Newton step, clipped because class imbalance can make the Hessian tiny."""
    step = -stats.gradient / (stats.curvature + params.ridge)
    return params.learning_rate * max(-params.max_step, min(step, params.max_step))
