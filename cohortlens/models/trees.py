"""Random forest and gradient-boosted tree models, trained here or loaded from a node table.

Rows are encoded in the JVM and passed to NumPy on the executors as Arrow batches. The trees are
broadcast once; their size depends on the hyperparameters, not on the data, and is validated.

Nested ``CASE`` expressions would keep scoring in the JVM, but a few thousand nodes already exceed
the codegen size limit, and they could not compute Shapley values.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct, transform

from cohortlens.errors import SchemaError, TooLargeError
from cohortlens.functions.numeric import sigmoid
from cohortlens.models import scoring_math, split_math, sweep_math, tree_math
from cohortlens.models.base import RiskModel
from cohortlens.models.encoding import Encoding
from cohortlens.models.scoring_math import (
    UnrolledForest,
    sum_tree_predictions,
    unroll_trees,
)
from cohortlens.models.sweep_math import best_changes
from cohortlens.models.tree_math import (
    Tree,
    add_shapley_values,
    as_columns,
    coalesce_batches,
    predict,
)

cloudpickle.register_pickle_by_value(scoring_math)
cloudpickle.register_pickle_by_value(split_math)
cloudpickle.register_pickle_by_value(sweep_math)
cloudpickle.register_pickle_by_value(tree_math)

# About 220 MB as arrays. A forest of 200 trees of depth 12 has at most 1.64 million nodes.
MAX_NODES = 4_000_000


class TreeModel(RiskModel):
    """A tree ensemble: forests average leaf values into a risk, boosted trees sum them to log odds.

    Both support exact Shapley values for each input.
    """

    def __init__(
        self, encoding: Encoding, trees: Sequence[Tree], boosted: bool = False
    ):
        super().__init__()
        self.encoding = encoding
        self.trees = list(trees)
        self.boosted = boosted

    @property
    def input_columns(self) -> list[str]:
        return self.encoding.source_columns

    @property
    def _divisor(self) -> int:
        return 1 if self.boosted else len(self.trees)

    @cached_property
    def _shared_trees(self) -> Broadcast:
        return SparkSession.active().sparkContext.broadcast(
            [tuple(tree) for tree in self.trees]
        )

    @cached_property
    def _shared_unrolled(self) -> Broadcast | None:
        forest = unroll_trees(self.trees)
        return (
            SparkSession.active().sparkContext.broadcast(tuple(forest))
            if forest
            else None
        )

    @property
    def base_value(self) -> float:
        """The expected value of ``output``, used as the baseline for Shapley values."""
        return sum(map(tree_math.expected_value, self.trees)) / self._divisor

    def _inputs_from(self, column: str) -> list[int]:
        return [
            i
            for i, spec in enumerate(self.encoding.inputs)
            if spec.source_column == column
        ]

    def thresholds(self, column: str) -> np.ndarray:
        """Return the distinct split thresholds for a numeric feature column."""
        inputs = self._inputs_from(column)
        splits = [
            t.threshold[(t.left != t.right) & np.isin(t.feature, inputs)]
            for t in self.trees
        ]
        return np.unique(np.concatenate(splits))

    def output(self) -> Column:
        """Return the raw output that Shapley values explain: risk, or log odds if boosted."""
        forest = self._shared_unrolled
        divisor = self._divisor
        trees = None if forest else self._shared_trees

        @arrow_udf("double")
        def tree_output(batch: pa.Array) -> pa.Array:
            columns = as_columns(batch)
            if forest:
                return pa.array(
                    sum_tree_predictions(UnrolledForest(*forest.value), columns)
                    / divisor
                )
            return pa.array(
                sum(predict(Tree(*tree), columns) for tree in trees.value) / divisor
            )

        return tree_output(self.encoding.values())

    def _as_risk(self, output: Column) -> Column:
        return sigmoid(output) if self.boosted else output

    def risk(self) -> Column:
        return self._as_risk(self.output())

    def best_changes(
        self, intervals: Mapping[str, np.ndarray], risk_limit: float
    ) -> Column:
        """Return the best single-feature counterfactual for each column, as an array of structs.

        Each struct holds the nearest ``value`` with a ``risk`` below the limit, if any, and the
        ``lowest`` achievable risk. ``intervals`` maps each column to the first and last allowed
        value between each pair of consecutive ``thresholds``.
        """
        trees, divisor = self._shared_trees, self._divisor
        limit = np.log(risk_limit / (1 - risk_limit)) if self.boosted else risk_limit
        sweeps = [
            (self._inputs_from(column), bounds) for column, bounds in intervals.items()
        ]

        @arrow_udf("array<array<double>>")
        def tree_best_changes(batch: pa.Array) -> pa.Array:
            columns = as_columns(batch)
            ensemble = [Tree(*tree) for tree in trees.value]
            changes = np.hstack(
                [
                    best_changes(ensemble, divisor, columns, *sweep, limit)
                    for sweep in sweeps
                ]
            )
            triples = pa.ListArray.from_arrays(
                np.arange(0, changes.size + 1, 3), changes.ravel()
            )
            return pa.ListArray.from_arrays(
                np.arange(0, len(triples) + 1, len(sweeps)), triples
            )

        def to_struct(change: Column) -> Column:
            risk = self._as_risk(change[1])
            min_risk = self._as_risk(change[2])
            return struct(
                change[0].alias("value"), risk.alias("risk"), min_risk.alias("lowest")
            )

        return transform(tree_best_changes(self.encoding.values()), to_struct)

    def shapley_values(self) -> Column:
        """Return one Shapley value per encoded input. Their sum plus ``base_value`` is ``output``."""
        trees, divisor = self._shared_trees, self._divisor

        @arrow_udf("array<double>")
        def tree_shapley_values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for columns in coalesce_batches(map(as_columns, batches)):
                contributions = np.zeros_like(columns)
                for tree in trees.value:
                    add_shapley_values(Tree(*tree), columns, contributions)
                offsets = np.arange(columns.shape[1] + 1, dtype=np.int32) * len(columns)
                yield pa.ListArray.from_arrays(
                    offsets, contributions.T.ravel() / divisor
                )

        return tree_shapley_values(self.encoding.values())


def collect_nodes(nodes_df: DataFrame) -> pd.DataFrame:
    """Collect tree nodes to the driver, raising if there are too many to broadcast."""
    arrow_table = nodes_df.limit(MAX_NODES + 1).toArrow()
    if arrow_table.num_rows > MAX_NODES:
        raise TooLargeError(
            f"expected at most {MAX_NODES:,} tree nodes, but there are more"
        )
    return arrow_table.to_pandas()


def compute_node_depths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the depth of each node, raising if the tree is too deep for Shapley values."""
    depths = np.zeros(len(left), np.int32)
    frontier = np.zeros(1, np.intp)
    for depth in range(1, tree_math.MAX_DEPTH + 2):
        internal_nodes = frontier[left[frontier] != frontier]
        if not len(internal_nodes):
            return depths
        frontier = np.union1d(left[internal_nodes], right[internal_nodes])
        depths[frontier] = depth
    raise TooLargeError(
        f"a tree is more than {tree_math.MAX_DEPTH} deep, or has a cycle"
    )


def _tree_from_nodes(nodes: pd.DataFrame, features: pd.Index) -> Tree:
    is_leaf = nodes.is_leaf.to_numpy()
    ids = pd.Index(nodes.node_id)
    indices = np.arange(len(nodes))
    feature = np.where(is_leaf, 0, features.get_indexer(nodes.feature))
    left = np.where(is_leaf, indices, ids.get_indexer(nodes.left_id))
    right = np.where(is_leaf, indices, ids.get_indexer(nodes.right_id))
    if (feature < 0).any():
        unknown = ", ".join(sorted(set(nodes.feature[feature < 0])))
        raise SchemaError(f"the model splits on inputs that are not listed: {unknown}")
    if (left < 0).any() or (right < 0).any():
        raise SchemaError(
            f"tree {nodes.tree_no.iloc[0]} points to nodes that it does not have"
        )
    threshold, cover, value = (
        nodes[["threshold", "cover", "leaf_value"]].to_numpy(float).T.copy()
    )
    return Tree(
        feature, threshold, left, right, cover, value, compute_node_depths(left, right)
    )


def trees_from_nodes(nodes: pd.DataFrame, encoding: Encoding) -> list[Tree]:
    """Build one model's trees from rows with the ``model_nodes`` schema."""
    internal_nodes = nodes[~nodes.is_leaf]
    is_child = nodes.node_id.isin(
        pd.concat([internal_nodes.left_id, internal_nodes.right_id])
    )
    roots_first = nodes.assign(is_child=is_child).sort_values(["is_child", "node_id"])
    features = pd.Index(encoding.names)
    return [
        _tree_from_nodes(rows, features) for _, rows in roots_first.groupby("tree_no")
    ]


def nodes_from_trees(model: TreeModel, name: str, first_id: int = 0) -> pd.DataFrame:
    """Serialize a model's trees to rows with the ``model_nodes`` schema."""
    feature_names = np.array(model.encoding.names, object)
    tables = []
    for tree_no, tree in enumerate(model.trees):
        is_leaf = tree.left == tree.right
        columns = {
            "node_id": first_id + np.arange(len(is_leaf)),
            "model_name": name,
            "tree_no": np.int32(tree_no),
            "node_depth": tree.depth,
            "is_leaf": is_leaf,
            "feature": np.where(is_leaf, "", feature_names[tree.feature]),
            "threshold": tree.threshold,
            "left_id": first_id + tree.left,
            "right_id": first_id + tree.right,
            "cover": tree.cover,
            "leaf_value": tree.value,
        }
        tables.append(pd.DataFrame(columns))
        first_id += len(is_leaf)
    return pd.concat(tables, ignore_index=True)
