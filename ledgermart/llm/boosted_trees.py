"""Gradient-boosted decision trees for binary classification, trained and applied using only Spark SQL.

Features are binned by rounding up to a quantile, and identical rows are aggregated. Each tree level then takes one
aggregation of the logistic loss gradients by node, feature and value (Chen and Guestrin, "XGBoost", 2016). Only that
histogram, whose size is bounded by the hyperparameters, is collected to the driver.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field
from itertools import groupby
from sys import float_info

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    bit_count,
    col,
    count,
    exp,
    expr,
    from_json,
    get,
    lit,
    percentile_approx,
    posexplode,
    size,
    transform,
    zip_with,
)

from ledgermart.sources.scratch import scratch_space

_TREES_TYPE = "array<struct<features: array<int>, thresholds: array<double>, values: array<double>>>"
_L2_REGULARIZATION = 1.0
# Clip Newton steps: they are unstable when the Hessian is near zero, as in early iterations with imbalanced classes.
_MAX_DELTA_STEP = 4.0
_MIN_SPLIT_GAIN = 1e-6


@dataclass
class Tree:
    """An array-backed tree. Node n routes a row to 2n + 2 if its feature exceeds the threshold, else to 2n + 1."""

    features: list[int] = field(default_factory=list)
    thresholds: list[float] = field(default_factory=list)
    values: list[float] = field(default_factory=lambda: [0.0])


@dataclass
class BoostedTrees:
    """A fitted ensemble: the initial log odds and the trees whose outputs are added to it."""

    base_margin: float = 0.0
    trees: list[Tree] = field(default_factory=list)

    def probability(self, features: Column) -> Column:
        """Return the predicted probability of label 1."""

        def compute_margin(feature_values: Column) -> Column:
            return aggregate(
                _trees_to_literal(self.trees),
                lit(self.base_margin),
                lambda acc, tree: acc
                + get(tree["values"], _find_leaf(tree, feature_values)),
            )

        # Bind the features to a lambda variable so they are evaluated once instead of at every visited node.
        return 1 / (1 + exp(-transform(array(features), compute_margin)[0]))


def fit_boosted_trees(
    train_df: DataFrame,
    trees: int = 10,
    depth: int = 3,
    learning_rate: float = 0.5,
    num_bins: int = 32,
) -> BoostedTrees:
    """Fit a model on ``features`` (array of doubles) and ``label`` (0 or 1). With empty input, it predicts 0.5."""
    with scratch_space(train_df.sparkSession) as save:
        bin_edges = _quantile_cuts(train_df, num_bins)
        binned = zip_with(
            "features",
            bin_edges,
            lambda x, edges: get(F.filter(edges, lambda edge: edge >= x), 0),
        )
        binned_df = save(
            train_df.select(binned.alias("features"), "label")
            .groupBy("features")
            .agg(count("*").alias("rows"), F.sum("label").alias("positives"))
        )
        num_rows, num_positives = (
            total or 0
            for total in binned_df.agg(F.sum("rows"), F.sum("positives")).first()
        )
        model = BoostedTrees(
            math.log((num_positives + 0.5) / (num_rows - num_positives + 0.5))
        )
        for _ in range(trees):
            tree, num_levels = Tree(), 0
            while num_levels < depth and _add_level(
                tree, _build_histogram(binned_df, model, tree), learning_rate
            ):
                num_levels += 1
            if not num_levels:
                break
            model.trees.append(tree)
        return model


def _quantile_cuts(train_df: DataFrame, num_bins: int) -> Column:
    """Return each feature's bin edges: its distinct quantiles in ascending order, ending with its maximum."""
    percentiles = [i / num_bins for i in range(1, num_bins)]
    stats_df = (
        train_df.select(posexplode("features").alias("feature", "value"))
        .groupBy("feature")
        .agg(
            percentile_approx("value", percentiles).alias("inner"),
            F.min("value"),
            F.max("value"),
        )
    )
    bin_edges = [
        sorted({*quantiles, minimum, maximum})
        for _, quantiles, minimum, maximum in sorted(stats_df.collect())
    ]
    return from_json(lit(json.dumps(bin_edges)), "array<array<double>>")


def _build_histogram(
    binned_df: DataFrame, model: BoostedTrees, tree: Tree
) -> list[Row]:
    """Sum gradients (``slope``) and Hessians (``curvature``), grouped and sorted by node, feature and value."""
    gradients_df = binned_df.withColumn(
        "predicted", model.probability(col("features"))
    ).select(
        "features",
        _find_leaf(_trees_to_literal([tree])[0], col("features")).alias("node"),
        expr("rows * predicted - positives AS slope"),
        expr("rows * predicted * (1 - predicted) AS curvature"),
    )
    histogram_df = (
        gradients_df.select("*", posexplode("features").alias("feature", "value"))
        .groupBy("node", "feature", "value")
        .agg(F.sum("slope").alias("slope"), F.sum("curvature").alias("curvature"))
    )
    return sorted(histogram_df.coalesce(1).collect())


def _add_level(tree: Tree, histogram: Sequence[Row], learning_rate: float) -> bool:
    """Apply each leaf's highest-gain split in place. If no split has enough gain, change nothing and return False."""
    best_splits: dict[int, tuple] = {}
    for (node, feature), bins in groupby(
        histogram, key=lambda row: (row.node, row.feature)
    ):
        for gain, threshold, steps in _evaluate_splits(list(bins)):
            # The tolerance prevents floating-point summation order from breaking ties between splits.
            if gain > (
                best_splits[node][0] * (1 + 1e-9)
                if node in best_splits
                else _MIN_SPLIT_GAIN
            ):
                best_splits[node] = (
                    gain,
                    feature,
                    threshold,
                    [learning_rate * step for step in steps],
                )
    for leaf in range(len(tree.features), len(tree.values)) if best_splits else ():
        _, feature, threshold, values = best_splits.get(
            leaf, (0.0, 0, float_info.max, [tree.values[leaf]] * 2)
        )
        tree.features.append(feature)
        tree.thresholds.append(threshold)
        tree.values.extend(values)
    return bool(best_splits)


def _evaluate_splits(bins: Sequence[Row]) -> Iterator[tuple[float, float, list[float]]]:
    """Yield the gain, threshold and left/right Newton steps for each candidate split of one feature in one node."""
    total_grad = sum(row.slope for row in bins)
    total_hess = sum(row.curvature for row in bins)
    left_grad = left_hess = 0.0
    for row in bins[:-1]:
        left_grad = left_grad + row.slope
        left_hess = left_hess + row.curvature
        children = (left_grad, left_hess + _L2_REGULARIZATION), (
            total_grad - left_grad,
            total_hess - left_hess + _L2_REGULARIZATION,
        )
        gain = sum(
            grad * grad / hess for grad, hess in children
        ) - total_grad * total_grad / (total_hess + _L2_REGULARIZATION)
        yield gain, row.value, [
            max(-_MAX_DELTA_STEP, min(_MAX_DELTA_STEP, -grad / hess))
            for grad, hess in children
        ]


def _find_leaf(tree: Column, features: Column) -> Column:
    def select_child(node: Column, _: Column) -> Column:
        goes_right = get(features, get(tree["features"], node)) > get(
            tree["thresholds"], node
        )
        return 2 * node + 1 + goes_right.cast("int")

    # A perfect binary tree of depth d has 2^d - 1 internal nodes, so the bit count gives the depth.
    return aggregate(
        array_repeat(lit(0), bit_count(size(tree["features"]))), lit(0), select_child
    )


def _trees_to_literal(trees: Sequence[Tree]) -> Column:
    """Encode the trees as a literal instead of expressions, so Spark generates the same code for every level."""
    return from_json(lit(json.dumps([asdict(tree) for tree in trees])), _TREES_TYPE)
