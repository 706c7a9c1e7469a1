"""Trained decision trees as plain arrays, to apply inside tasks or to turn into rules."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel


@dataclass
class Tree:
    """Node 0 is the root.  A node with a feature sends values up to ``threshold`` to ``left``;
    leaves have feature -1 and the ``share`` of label 1 among their training rows."""

    feature: list[int] = field(default_factory=list)
    threshold: list[float] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    share: list[float] = field(default_factory=list)

    def add(self, node) -> int:
        """Take over a node of Spark's model and all below it."""
        at, counts = len(self.feature), list(node.impurityStats().stats())
        inner = node.subtreeDepth() > 0
        for values, value in ((self.feature, node.split().featureIndex() if inner else -1),
                              (self.threshold, node.split().threshold() if inner else 0.0),
                              (self.left, at), (self.right, at),
                              (self.share, counts[1] / max(sum(counts), 1e-9))):
            values.append(value)
        if inner:
            self.left[at], self.right[at] = self.add(node.leftChild()), self.add(node.rightChild())
        return at

    def paths(self, at: int = 0, above: tuple = ()) -> Iterator[tuple]:
        """Conditions ``(feature, is_above, threshold)`` on the way to each node but the root."""
        if above:
            yield above
        if self.feature[at] >= 0:
            step = self.feature[at], self.threshold[at]
            yield from self.paths(self.left[at], (*above, (step[0], False, step[1])))
            yield from self.paths(self.right[at], (*above, (step[0], True, step[1])))


def read_trees(model: RandomForestClassificationModel) -> list[Tree]:
    trees = []
    for each in model.trees:
        trees.append(Tree())
        trees[-1].add(each._java_obj.rootNode())
    return trees


def forest_share(trees: list[Tree], rows: np.ndarray) -> np.ndarray:
    """Mean share of label 1 over the trees, for a matrix of features."""
    total = np.zeros(len(rows))
    for tree in trees:
        feature, threshold, left, right = map(np.array, (tree.feature, tree.threshold, tree.left, tree.right))
        at = np.zeros(len(rows), np.int64)
        while (feature[at] >= 0).any():
            value = rows[np.arange(len(rows)), np.maximum(feature[at], 0)]
            at = np.where(value <= threshold[at], left[at], right[at])
        total += np.array(tree.share)[at]
    return total / max(len(trees), 1)
