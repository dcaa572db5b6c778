"""Scoring for a random forest regressor stored as a table with one row per node."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from spokeline.operators.features import has_features
from spokeline.schemas import FEATURES

# Equivalent to 100 full trees of depth 8. Larger query plans take too long to compile.
MAX_NODES = 100 * 511

# Whole-stage codegen would emit the forest as one method, too large for the JVM to compile.
# A lambda disables it for the expression, so Spark splits the code into many small methods.
_ZERO_WITH_LAMBDA = "transform(array(0D), zero -> zero)[0]"


class NodeForest:
    """Random forest that predicts by averaging the leaf ``node_value`` across its trees.

    A ride takes the left branch when ``feature`` / ``feature_std`` <= ``threshold``. Trees compile
    to nested SQL conditionals, so scoring needs no shuffle or Python UDF. Forests with more than
    ``max_nodes`` nodes are rejected; save those as a Spark ML pipeline instead.
    """

    def __init__(self, nodes: DataFrame, max_nodes: int = MAX_NODES) -> None:
        self._nodes = nodes.take(max_nodes + 1)
        if not self._nodes:
            raise ValueError("The saved forest has no nodes.")
        if len(self._nodes) > max_nodes:
            raise ValueError(f"The saved forest has more than {max_nodes} nodes.")
        if unknown := {node.feature for node in self._nodes if not node.is_leaf} - set(
            FEATURES
        ):
            raise ValueError(
                f"The saved forest splits on unknown features: {sorted(unknown)}"
            )

    def predict(
        self, rides: DataFrame, output_col: str = "predicted_duration"
    ) -> DataFrame:
        """Return rides that have all four features, with predicted minutes in ``output_col``."""
        return _evaluate(self._nodes, rides.filter(has_features()), output_col)


def _evaluate(nodes: Sequence[Row], rides: DataFrame, output_col: str) -> DataFrame:
    nodes_by_id = {node.node_id: node for node in nodes}
    scalings = sorted(
        {(node.feature, node.feature_std) for node in nodes if not node.is_leaf}
    )

    def build_sql(node: Row) -> str:
        if node.is_leaf:
            return f"{node.node_value!r}D"
        scaled_col = f"_scaled_{scalings.index((node.feature, node.feature_std))}"
        left = build_sql(nodes_by_id[node.left_id])
        right = build_sql(nodes_by_id[node.right_id])
        return f"IF({scaled_col} <= {node.threshold!r}D, {left}, {right})"

    tree_exprs = [build_sql(node) for node in sorted(nodes) if node.node_depth == 0]
    # Features are never null here; coalesce marks them non-nullable to skip per-node null checks.
    scaled_cols = {
        f"_scaled_{i}": expr(f"coalesce({feature} / {std!r}D, 0D)")
        for i, (feature, std) in enumerate(scalings)
    }
    prediction = expr(_balanced_sum_sql([*tree_exprs, _ZERO_WITH_LAMBDA])) / len(
        tree_exprs
    )
    return rides.withColumns(scaled_cols).select(
        *rides.columns, prediction.alias(output_col)
    )


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum of ``terms`` as a balanced binary tree to limit expression depth."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )
