"""Linear toxicity and emotion models with one weight per token and class."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from memowatch.columns import BIAS_TERM, EMOTIONS, TOXICITY_CLASSES
from memowatch.errors import require_columns
from memowatch.functions.fragments import (
    aggregate,
    double_literal,
    argmax_label,
    sigmoid,
)
from memowatch.functions.text import extract_terms
from memowatch.models.signal import Signal
from memowatch.operators.skew import broadcast_if_small
from memowatch.session import ThreadSafeCachedProperty

CLASSES = [*TOXICITY_CLASSES, *EMOTIONS]


class TokenWeightModel:
    """Scores a text for each class as a bias plus the sum of its term weights.

    ``weights`` has the columns ``token``, ``class_name`` and ``weight``. A class's bias is the
    weight of the token ``<bias>``, and missing weights default to 0.
    """

    def __init__(self, weights: DataFrame):
        require_columns(
            weights.columns, ["token", "class_name", "weight"], "the token weights"
        )
        self.weights = weights.where(col("class_name").isin(CLASSES))
        # Column names are unique per instance to avoid collisions when two models are joined to the same tokens.
        self._weight_of = {name: f"{name}_weight_{id(self)}" for name in CLASSES}

    def toxicity(self, text: Column) -> Signal:
        return self._signal(
            text,
            TOXICITY_CLASSES,
            {name: sigmoid(self._logit(name)) for name in TOXICITY_CLASSES},
        )

    def emotion(self, text: Column) -> Signal:
        """Build the emotion signal. Ties are broken alphabetically; a text with no positive logit is neutral."""
        logits = f"array({', '.join(map(self._logit, EMOTIONS))})"
        top_emotion = argmax_label(logits, EMOTIONS)
        return self._signal(
            text,
            EMOTIONS,
            {"emotion": f"IF(array_max({logits}) > 0, {top_emotion}, 'neutral')"},
        )

    def term_weight(self, text: Column, class_name: str) -> Signal:
        """Build the ``term_weight`` signal: the logit without the bias, which is additive over concatenated texts."""
        return self._signal(text, [class_name], {"term_weight": f"{class_name}_total"})

    def bias(self, class_name: str) -> float:
        return self._biases.get(class_name, 0.0)

    def _logit(self, class_name: str) -> str:
        return f"{double_literal(self.bias(class_name))} + {class_name}_total"

    def _signal(
        self, text: Column, classes: list[str], results: dict[str, str]
    ) -> Signal:
        return Signal(
            tokens={"terms": extract_terms(text)},
            per_token={"term": "get(terms, token_no)"},
            look_up=self._look_up,
            sums={f"{name}_total": self._weight_of[name] for name in classes},
            results=results,
        )

    @ThreadSafeCachedProperty
    def _look_up(self) -> Callable[[DataFrame], DataFrame]:
        """A single left join, shared by all signals, to the weights pivoted to a row per term and a column per class."""
        pivot_exprs = {
            self._weight_of[name]: f"sum(IF(class_name = '{name}', weight, 0D))"
            for name in CLASSES
        }
        lookup_df = broadcast_if_small(
            aggregate(
                self.weights.withColumnRenamed("token", "term"), ["term"], pivot_exprs
            )
        )
        return lambda tokens_df: tokens_df.join(lookup_df, "term", "left")

    @ThreadSafeCachedProperty
    def _biases(self) -> dict[str, float]:
        return dict(
            self.weights.where(col("token") == BIAS_TERM)
            .select("class_name", "weight")
            .collect()
        )
