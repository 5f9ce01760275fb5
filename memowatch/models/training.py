"""Train abuse classifiers on labelled pair-months. Examples are feature rows with a 0/1 ``label``."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from memowatch.columns import PAIR_MONTH_KEYS
from memowatch.errors import ModelError
from memowatch.models.classifiers import Classifier, LogisticModel
from memowatch.models.linear_algebra import build_input_array, sum_batch_statistic
from memowatch.operators.scaling import Scale
from memowatch.session import checkpoint, run_concurrently
from memowatch.sources.storage import Output

log = logging.getLogger(__name__)

NEWTON_TOLERANCE = 1e-8


def create_default_estimator() -> Estimator:
    """Return a random forest, which trains all its trees in a few passes over the data. Boosting needs hundreds."""
    return RandomForestClassifier(
        numTrees=60, maxDepth=6, minInstancesPerNode=5, seed=1
    )


@dataclass(frozen=True)
class TrainedClassifier:
    """A fitted MLlib classifier, with its input column names and the feature scaling used in training."""

    pipeline: PipelineModel
    inputs: Sequence[str]
    scale: Scale

    def predict(self, features: DataFrame) -> DataFrame:
        predictions = _with_probability(
            self.pipeline,
            _assemble_feature_vectors(features, self.inputs, features.columns),
        )
        return predictions.selectExpr(*features.columns, "probability_abuse")

    def save(self, output: Output) -> None:
        with output.new_edition(
            inputs=list(self.inputs), **asdict(self.scale)
        ) as model_dir:
            self.pipeline.save(f"{model_dir}/pipeline")

    @classmethod
    def load(cls, output: Output) -> "TrainedClassifier":
        metadata = output.details()
        scale = Scale(
            {name: tuple(bounds) for name, bounds in metadata["bounds"].items()},
            metadata["fitted_rows"],
        )
        return cls(
            PipelineModel.load(f"{output.current()}/pipeline"),
            metadata["inputs"],
            scale,
        )


def scale_of(classifier: Classifier) -> Scale | None:
    """Return the feature scaling used to train ``classifier``, or None if it was not trained with this library."""
    return classifier.scale if isinstance(classifier, TrainedClassifier) else None


def train_classifier(
    examples: DataFrame,
    inputs: Sequence[str],
    scale: Scale,
    estimator: Estimator | None = None,
) -> TrainedClassifier:
    """Fit ``estimator``, which can be any probabilistic MLlib classifier, on the ``inputs`` columns."""
    vectors = checkpoint(_assemble_feature_vectors(examples, inputs, ["label"]))
    return TrainedClassifier(
        _fit(estimator or create_default_estimator(), vectors), inputs, scale
    )


def out_of_fold_scores(
    examples: DataFrame,
    inputs: Sequence[str],
    folds: int = 5,
    estimator: Estimator | None = None,
) -> DataFrame:
    """Score each example by k-fold cross-validation, grouped by sender so that no sender leaks across folds."""
    fold_expr = expr(f"int(pmod(xxhash64(sender_id), {folds}))")
    vectors = checkpoint(
        _assemble_feature_vectors(
            examples.withColumn("fold", fold_expr),
            inputs,
            [*PAIR_MONTH_KEYS, "label", "fold"],
        )
    )

    def score_fold(fold: int) -> DataFrame:
        model = _fit(
            estimator.copy() if estimator else create_default_estimator(),
            vectors.where(f"fold <> {fold}"),
        )
        return _with_probability(model, vectors.where(f"fold = {fold}"))

    fold_scores = run_concurrently(
        examples.sparkSession, *(partial(score_fold, fold) for fold in range(folds))
    )
    return reduce(DataFrame.union, fold_scores).select(
        *PAIR_MONTH_KEYS, "label", "fold", "probability_abuse"
    )


@dataclass(frozen=True)
class LogisticFit:
    model: LogisticModel
    examples: int
    objective: float


def fit_logistic(
    examples: DataFrame, inputs: Sequence[str], penalty: float = 0.005
) -> LogisticFit:
    """Fit an L2-regularised logistic regression.

    The objective is the mean log loss plus ``penalty`` times the sum of squared weights, excluding the bias.
    Newton's method converges in about six passes. MLlib's solver takes hundreds on this objective,
    because it optimises over standardised features while the penalty applies to the unstandardised ones.
    """
    training_df = checkpoint(examples.selectExpr(*inputs, "label"))
    num_examples = _count_examples(training_df)
    ridge = np.array([0.0, *[2 * penalty] * len(inputs)])

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray, float]:
        """Return the objective, the Newton step and the estimated optimality gap."""
        loss_stats = (
            sum_batch_statistic(
                training_df,
                [*inputs, "label"],
                partial(_compute_loss_and_derivatives, weights),
            )
            / num_examples
        )
        gradient = loss_stats[-1, :-1] + ridge * weights
        step = np.linalg.solve(loss_stats[:-1, :-1] + np.diag(ridge), gradient)
        return (
            float(loss_stats[-1, -1] + ridge @ weights**2 / 2),
            step,
            gradient @ step / 2,
        )

    weights = np.zeros(len(ridge))
    objective, step, gap = evaluate(weights)
    while gap > NEWTON_TOLERANCE * objective:
        trial = evaluate(weights - step)
        if trial[0] <= objective:
            weights = weights - step
            objective, step, gap = trial
        else:
            step, gap = step / 2, gap / 2
    bias, *coefficients = weights.tolist()
    return LogisticFit(
        LogisticModel(dict(zip(inputs, coefficients, strict=True)), bias),
        num_examples,
        objective,
    )


def _compute_loss_and_derivatives(
    weights: np.ndarray, examples: np.ndarray
) -> np.ndarray:
    """Return the log loss and its derivatives as the block matrix ``[[hessian, gradient], [gradient, loss]]``.

    The last column of ``examples`` holds the labels.
    """
    features = examples[:, :-1]
    labels = examples[:, -1]
    logits = features @ weights
    probabilities = np.exp(-np.logaddexp(0, -logits))
    gradient = (probabilities - labels) @ features
    loss = np.sum(np.logaddexp(0, logits) - labels * logits)
    return np.block(
        [
            [
                features.T * (probabilities * (1 - probabilities)) @ features,
                gradient[:, None],
            ],
            [gradient, loss],
        ]
    )


def _assemble_feature_vectors(
    features: DataFrame, inputs: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    return features.withColumn(
        "features", array_to_vector(build_input_array(inputs))
    ).selectExpr(*keep_cols, "features")


def _count_examples(examples: DataFrame) -> int:
    num_positive, num_negative = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not (num_positive and num_negative):
        raise ModelError(
            f"training needs both labels, but has {num_positive} confirmed and {num_negative} cleared examples"
        )
    return num_positive + num_negative


def _fit(estimator: Estimator, vectors: DataFrame) -> PipelineModel:
    num_examples = _count_examples(vectors)
    log.info(f"training on {num_examples} examples")
    return Pipeline(stages=[estimator]).fit(vectors)


def _with_probability(model: PipelineModel, vectors: DataFrame) -> DataFrame:
    return model.transform(vectors).withColumn(
        "probability_abuse", vector_to_array("probability")[1]
    )
