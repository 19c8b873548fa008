"""Gradient-boosted trees for binary classification, trained by aggregation and scored in SQL.

Features are discretized into quantile bins. One aggregation sums the logistic loss gradients by
node, feature and bin, and these small histograms determine all splits of a tree level (Chen and
Guestrin, 2016). A fitted model is a sum of CASE expressions, which Spark compiles with the scan.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.scratch import Workspace

# Fixed-point scale: gradients are summed as integers so the result is independent of row order.
_UNIT = 1e-9


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for model size and regularization."""

    n_trees: int = 10
    depth: int = 3
    n_bins: int = 32
    learning_rate: float = 0.5
    l2: float = 1.0
    min_gain: float = 1.0


@dataclass
class _Node:
    """A tree node with its gradient and Hessian sums. Leaves have no split condition (`test`)."""

    gradient: float = 0.0
    curvature: float = 0.0
    test: str | None = None
    children: tuple["_Node", ...] = ()

    def sql(self, leaf_sql) -> str:
        if not self.test:
            return leaf_sql(self)
        left_sql, right_sql = (child.sql(leaf_sql) for child in self.children)
        return f"CASE WHEN {self.test} THEN {left_sql} ELSE {right_sql} END"

    def strength(self, l2: float) -> float:
        return self.gradient**2 / (self.curvature + l2)


def probability_sql(log_odds_sql: str) -> str:
    """Return SQL that converts a log-odds expression to a probability."""
    return f"1 / (1 + exp(-({log_odds_sql})))"


def _find_best_split(
    node: _Node, histograms: dict[str, list], params: BoostingParams
) -> None:
    """Set a node's sums and best split from per-feature (edge, gradient, Hessian) histograms."""
    best_gain = params.min_gain
    for feature, bins in sorted(histograms.items()):
        edges, *bin_sums = zip(*sorted(bins))
        gradients, hessians = (
            [total * _UNIT for total in accumulate(sums)] for sums in bin_sums
        )
        node.gradient, node.curvature = gradients[-1], hessians[-1]
        for edge, gradient, hessian in zip(edges[:-1], gradients, hessians):
            left = _Node(gradient, hessian)
            right = _Node(node.gradient - gradient, node.curvature - hessian)
            gain = sum(child.strength(params.l2) for child in (left, right))
            gain -= node.strength(params.l2)
            if gain > best_gain:
                best_gain, node.test, node.children = (
                    gain,
                    f"{feature} <= {edge!r}D",
                    (left, right),
                )


def _grow_tree(
    binned_df: DataFrame,
    features: Sequence[str],
    model_sql: str,
    params: BoostingParams,
) -> _Node:
    """Fit a tree to the residuals of `model_sql`, with one pass over the data per level."""
    root = _Node()
    level = [root]
    for _ in range(params.depth):
        node_indices = {id(node): str(node_idx) for node_idx, node in enumerate(level)}
        histogram_df = (
            binned_df.selectExpr(
                f"{root.sql(lambda leaf: node_indices.get(id(leaf), '-1'))} AS node",
                f"{probability_sql(model_sql)} AS p",
                "label",
                "edges",
            )
            .filter("node >= 0")
            .selectExpr(
                "node",
                f"bigint((p - int(label)) / {_UNIT}) AS gradient",
                f"bigint(p * (1 - p) / {_UNIT}) AS curvature",
                "edges",
            )
            .select("*", F.posexplode("edges").alias("feature", "edge"))
            .groupBy("node", "feature", "edge")
            .sum("gradient", "curvature")
        )
        histograms = [defaultdict(list) for _ in level]
        for node_idx, feature_idx, *bin_stats in histogram_df.collect():
            histograms[node_idx][features[feature_idx]].append(bin_stats)
        for node, node_histograms in zip(level, histograms):
            _find_best_split(node, node_histograms, params)
        level = [child for node in level for child in node.children]
        if not level:
            break
    return root


def fit_boosted_trees(
    df: DataFrame, features: Sequence[str], params: BoostingParams = BoostingParams()
) -> str:
    """Fit a model for the boolean `label` and return its log odds as a SQL expression.

    `features` must be numeric and non-null. Boosting stops early when a tree finds no split.
    Empty input yields log odds of 0.
    """
    with Workspace(df.sparkSession) as workspace:
        df = workspace.store(df.select("label", *features))
        quantile_probs = [i / params.n_bins for i in range(params.n_bins)]
        n_positive, n_negative, *quantiles = df.agg(
            F.count_if("label"),
            F.count_if(~F.col("label")),
            *(F.percentile(feature, quantile_probs) for feature in features),
        ).first()
        terms = [f"{math.log((n_positive + 1) / (n_negative + 1))!r}D"]
        if not (n_positive and n_negative):
            return terms[0]

        upper_edges = [
            "CASE "
            + " ".join(
                f"WHEN {feature} <= {edge!r}D THEN {edge!r}D"
                for edge in sorted(set(edges))
            )
            + " ELSE double('Infinity') END"
            for feature, edges in zip(features, quantiles)
        ]
        binned_df = workspace.store(
            df.selectExpr("*", f"array({', '.join(upper_edges)}) AS edges")
        )

        def leaf_weight_sql(leaf: _Node) -> str:
            return f"{-params.learning_rate * leaf.gradient / (leaf.curvature + params.l2)!r}D"

        for _ in range(params.n_trees):
            tree = _grow_tree(binned_df, features, " + ".join(terms), params)
            if not tree.test:
                break
            terms.append(tree.sql(leaf_weight_sql))
    return " + ".join(terms)
