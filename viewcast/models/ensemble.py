"""Boosted trees as flat node lists, the format the registry uses to store and serve all models."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit


class Node(NamedTuple):
    """Either a leaf, or a split that goes to ``yes_node`` if the feature is below the threshold."""

    tree: int
    node: int
    feature: str | None = None
    threshold: float | None = None
    yes_node: int | None = None
    no_node: int | None = None
    leaf: float | None = None


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble of trees, each rooted at node 0, whose leaf values are added to a base score."""

    base_score: float
    nodes: tuple[Node, ...]

    @property
    def features(self) -> list[str]:
        """Sorted names of the features used in at least one split."""
        return sorted({node.feature for node in self.nodes if node.leaf is None})

    def output(self, feature_columns: Mapping[str, Column]) -> Column:
        """Return the prediction in log views. A null or NaN feature goes to ``no_node``.

        Nested ``CASE`` expressions would exceed the JVM's method size limit at a few dozen trees.
        Instead, each tree is traversed level by level, vectorised over an Arrow batch. Tasks
        receive four flat arrays whose size depends only on the number and depth of the trees.
        """
        features = self.features
        base_score = self.base_score
        if not features:
            return lit(
                base_score + sum(node.leaf for node in self.nodes if node.node == 0)
            )
        slots, thresholds, children, leaves = self._arrays(features)
        roots = [index for index, node in enumerate(self.nodes) if node.node == 0]
        depths = {root: _max_depth(root, children) for root in roots}

        # The closure captures only plain values, so executors need not import this package.
        @arrow_udf("double")
        def boosted_trees(*columns: pa.Array) -> pa.Array:
            n_rows = len(columns[0])
            inputs = np.concatenate(
                [column.to_numpy(zero_copy_only=False) for column in columns]
            )
            rows = np.arange(n_rows)
            predictions = np.full(n_rows, base_score)
            for index, depth in depths.items():
                for _ in range(depth):
                    is_below = inputs.take(
                        slots.take(index) * n_rows + rows
                    ) < thresholds.take(index)
                    index = children.take(2 * index + is_below)
                predictions += leaves.take(index)
            return pa.array(predictions)

        return boosted_trees(
            *[feature_columns[name].cast("double") for name in features]
        )

    def _arrays(self, features: list[str]) -> list[np.ndarray]:
        """Return per-node arrays of feature slots, thresholds, (no, yes) children and leaf values.

        A leaf's children point back to the leaf itself.
        """
        slot_by_name = {name: slot for slot, name in enumerate(features)}
        index_by_id = {
            (node.tree, node.node): index for index, node in enumerate(self.nodes)
        }

        def flatten_node(index: int, node: Node) -> tuple:
            if node.leaf is not None:
                return 0, 0.0, (index, index), node.leaf
            children = (
                index_by_id[node.tree, node.no_node],
                index_by_id[node.tree, node.yes_node],
            )
            return slot_by_name[node.feature], node.threshold, children, 0.0

        return [
            np.array(column)
            for column in zip(*starmap(flatten_node, enumerate(self.nodes)))
        ]


def _max_depth(root: int, children: np.ndarray) -> int:
    """Return the length of the longest path from ``root`` to a leaf."""
    frontier, depth = np.array([root]), 0
    while (children[frontier, 0] != frontier).any():
        frontier = np.unique(children[frontier])
        depth = depth + 1
    return depth
