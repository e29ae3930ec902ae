"""Compile a Spark ML random forest into a plain SQL expression."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, when

from starworks.sources.folders import literal_path
from starworks.sources.scratch import new_scratch_path


class RandomForestScorer:
    """SQL scorer for a random forest fitted on numeric features and binary (0/1) labels.

    Unlike the model itself, the generated expression can also be applied to array elements.
    """

    def __init__(
        self,
        spark: SparkSession,
        model: RandomForestClassificationModel,
        features: Sequence[str],
    ):
        # The Python API does not expose tree nodes, so read them from the saved model.
        model_path = new_scratch_path(spark)
        model.save(model_path)
        nodes = spark.read.parquet(literal_path(f"{model_path}/data")).collect()
        self._nodes = {(tree_id, node.id): node for tree_id, node in nodes}
        self._trees = model.getNumTrees
        self._features = features

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 for a feature struct, averaged over all trees."""
        values = [features[name] for name in self._features]
        votes = (self._vote(values, tree_id, 0) for tree_id in range(self._trees))
        return reduce(operator.add, votes) / self._trees

    def _vote(self, values: Sequence[Column], tree_id: int, node_id: int) -> Column:
        node = self._nodes[tree_id, node_id]
        if node.leftChild < 0:
            return lit(sum(node.impurityStats[1:]) / max(sum(node.impurityStats), 1))
        goes_left = (
            values[node.split.featureIndex] <= node.split.leftCategoriesOrThreshold[0]
        )
        left_vote = self._vote(values, tree_id, node.leftChild)
        return when(goes_left, left_vote).otherwise(
            self._vote(values, tree_id, node.rightChild)
        )
