"""Load a classifier from a path, detecting its format."""

from pyspark.sql import SparkSession

from memowatch.errors import ModelError
from memowatch.models.classifiers import Classifier, LogisticModel, TreeEnsemble
from memowatch.models.onnx_models import OnnxClassifier
from memowatch.models.training import TrainedClassifier
from memowatch.sources.storage import Output


def load_classifier(
    spark: SparkSession, path: str, name: str | None = None
) -> Classifier:
    """Load an ONNX file, a saved :class:`TrainedClassifier`, or a table of weights or of tree leaves.

    ``name`` selects the model when a weights table contains more than one.
    """
    if path.endswith(".onnx"):
        return OnnxClassifier(spark, path)
    artifact = Output(spark, path)
    if artifact.exists() and "inputs" in artifact.details():
        return TrainedClassifier.load(artifact)
    table = artifact.read() if artifact.exists() else spark.read.parquet(path)
    if {"conditions", "leaf_value"} <= set(table.columns):
        return TreeEnsemble.from_table(table)
    if {"model_name", "feature", "weight"} <= set(table.columns):
        return LogisticModel.from_table(table, name)
    raise ModelError(f"{path} holds neither model weights nor tree leaves")
