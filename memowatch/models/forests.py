"""Convert trained random forests to leaf tables so that their scores can be explained."""

import math
from collections.abc import Iterator

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from memowatch.errors import ModelError
from memowatch.models.classifiers import (
    Classifier,
    Leaf,
    TreeEnsemble,
    collect_model_rows,
)
from memowatch.models.training import TrainedClassifier
from memowatch.sources.storage import TempDirectory


def is_tree_based(classifier: Classifier) -> bool:
    """Return whether :func:`to_tree_ensemble` supports ``classifier``."""
    if isinstance(classifier, TrainedClassifier):
        return isinstance(
            classifier.pipeline.stages[-1], RandomForestClassificationModel
        )
    return isinstance(classifier, TreeEnsemble)


def to_tree_ensemble(spark: SparkSession, classifier: Classifier) -> TreeEnsemble:
    """Convert a trained random forest to an equivalent :class:`TreeEnsemble`. An existing ensemble is returned as is."""
    if isinstance(classifier, TreeEnsemble):
        return classifier
    if not is_tree_based(classifier):
        raise ModelError(
            "only a table of leaves or a trained random forest has paths to explain a score by"
        )

    # MLlib exposes tree nodes only through the saved model's Parquet data.
    temp_dir = TempDirectory(spark, "forest")
    try:
        classifier.pipeline.stages[-1].save(temp_dir.path)
        rows = collect_model_rows(
            spark.read.parquet(f"{temp_dir.path}/data").select("treeID", "nodeData.*")
        )
    finally:
        temp_dir.remove()
    nodes = {(row["treeID"], row["id"]): row for row in rows}
    tree_ids = sorted({row["treeID"] for row in rows})

    def iter_leaves(tree_id: int, node_id: int, conditions: tuple) -> Iterator[Leaf]:
        node = nodes[tree_id, node_id]
        if node["leftChild"] < 0:
            yield Leaf(
                conditions,
                node["impurityStats"][1] / sum(node["impurityStats"]) / len(tree_ids),
                tree_id,
            )
            return
        # MLlib branches left on value <= threshold. Leaf uses a strict <, so take the next larger float.
        threshold = math.nextafter(
            node["split"]["leftCategoriesOrThreshold"][0], math.inf
        )
        feature = classifier.inputs[node["split"]["featureIndex"]]
        for child, below in (("leftChild", True), ("rightChild", False)):
            yield from iter_leaves(
                tree_id, node[child], (*conditions, (feature, threshold, below))
            )

    leaves = [leaf for tree_id in tree_ids for leaf in iter_leaves(tree_id, 0, ())]
    return TreeEnsemble(list(classifier.inputs), leaves, log_odds=False)
