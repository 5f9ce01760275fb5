"""Softmax regression on bags of tokens, with the weights stored in a DataFrame to support any vocabulary size.

Each pass joins the examples' tokens to their weights, sums the logits per example, and sums the gradients per token.
Each weight then takes a coordinate-wise Newton step with momentum. All weights of an example are updated at once, so
its curvature is scaled by its token count, as in parallel coordinate descent (Richtarik and Takac, 2016).
Rare and common tokens thus converge at a similar rate, in about ten passes. Weights are never collected to the driver.

Two options suit human-annotated labels. ``slips`` models label noise, which down-weights a label that all other
examples contradict. ``sparsity`` applies L1 soft-thresholding at each step, so only informative tokens are stored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count_if, explode, sort_array

from memowatch.errors import ModelError
from memowatch.functions.fragments import aggregate, double_literal
from memowatch.operators.skew import is_broadcastable, join_skewed
from memowatch.session import checkpoint

STEP_SIZE, MOMENTUM = 1.5, 0.6
# A confident misprediction has near-zero curvature, which would cause a huge step. Use half of its error instead.
CURVATURE_SQL = """size(tokens) * (seen_{k} * (1 - chance_{k}) * greatest(chance_{k}, 0.5D)
    + (copies - seen_{k}) * chance_{k} * greatest(1 - chance_{k}, 0.5D)) AS curvature_{k}"""


def fit_softmax_regression(
    examples_df: DataFrame,
    classes: Sequence[str],
    passes: int = 12,
    penalty: float = 1.0,
    sparsity: float = 0.0,
    slips: float = 0.0,
) -> DataFrame:
    """Fit the model and return one row per ``token`` with a weight column per class. Omitted tokens have weight 0.

    ``examples_df`` has a ``tokens`` array without duplicates and a ``label``. Identical examples are aggregated into
    counts, and those whose label is not in ``classes`` are ignored. The objective is the summed cross-entropy,
    plus ``penalty`` / 2 times the squared L2 norm of the weights, plus ``sparsity`` times their L1 norm.
    ``slips`` is the label noise rate: the fraction of labels assumed to be drawn at random.
    """
    if penalty <= 0 or sparsity < 0 or not 0 <= slips < 1:
        raise ModelError(
            "penalty must be positive, sparsity not negative, and slips at least 0 and below 1"
        )

    def per_class(template: str) -> list[str]:
        return [template.format(k=k) for k in range(len(classes))]

    def build_sum_exprs(*prefixes: str) -> dict[str, str]:
        return {
            column: f"sum({column})"
            for prefix in prefixes
            for column in per_class(prefix + "_{k}")
        }

    label_counts = [
        count_if(col("label") == name).alias(f"seen_{k}")
        for k, name in enumerate(classes)
    ]
    bags_df = examples_df.groupBy(sort_array("tokens").alias("tokens")).agg(
        *label_counts
    )
    example_struct = f"struct(monotonically_increasing_id() AS number, {', '.join(per_class('seen_{k}'))}) AS example"
    tokens_df = checkpoint(bags_df.selectExpr(example_struct, "tokens")).selectExpr(
        "example", "explode(tokens) AS token"
    )
    vocabulary_df = tokens_df.select("token").distinct()
    model_df = checkpoint(
        vocabulary_df.selectExpr(
            "token", *per_class("0D AS weight_{k}"), *per_class("0D AS step_{k}")
        )
    )
    can_broadcast = is_broadcastable(model_df)
    # Posterior probability that a label is not noise, given the current model.
    clean_label_prob = (
        f"chance_{{k}} / (chance_{{k}} + {double_literal(slips / (1 - slips) / len(classes))})"
        if slips
        else "1D"
    )

    for _ in range(passes):
        weights_df = model_df.select("token", *per_class("weight_{k}"))
        joined_df = (
            tokens_df.join(broadcast(weights_df), "token")
            if can_broadcast
            else join_skewed(tokens_df, weights_df, ["token"])
        )
        logits_df = aggregate(
            joined_df,
            ["example"],
            build_sum_exprs("weight") | {"tokens": "collect_list(token)"},
        )
        gradients_df = (
            logits_df.selectExpr(
                "*",
                "example.*",
                f"greatest({', '.join(per_class('weight_{k}'))}) AS highest",
            )
            .selectExpr("*", *per_class("exp(weight_{k} - highest) AS odds_{k}"))
            .selectExpr("*", f"{' + '.join(per_class('odds_{k}'))} AS all_odds")
            .selectExpr("*", *per_class("odds_{k} / all_odds AS chance_{k}"))
            .selectExpr(
                "tokens",
                *per_class("chance_{k}"),
                *per_class(f"seen_{{k}} * {clean_label_prob} AS seen_{{k}}"),
            )
            .selectExpr("*", f"{' + '.join(per_class('seen_{k}'))} AS copies")
            .selectExpr(
                "tokens",
                *per_class("copies * chance_{k} - seen_{k} AS slope_{k}"),
                *per_class(CURVATURE_SQL),
            )
        )
        token_gradients_df = aggregate(
            gradients_df.withColumn("token", explode("tokens")),
            ["token"],
            build_sum_exprs("slope", "curvature"),
        )
        learning_rate = f"{STEP_SIZE}D / (curvature_{{k}} + {double_literal(penalty)})"
        step = f"{MOMENTUM}D * step_{{k}} - {learning_rate} * (slope_{{k}} + {double_literal(penalty)} * weight_{{k}})"
        soft_thresholded = f"sign(moved_{{k}}) * greatest(abs(moved_{{k}}) - {learning_rate} * {double_literal(sparsity)}, 0D)"
        model_df = checkpoint(
            model_df.join(token_gradients_df, "token")
            .selectExpr("*", *per_class(f"weight_{{k}} + {step} AS moved_{{k}}"))
            .selectExpr(
                "token",
                *per_class("weight_{k} AS earlier_{k}"),
                *per_class(f"{soft_thresholded} AS weight_{{k}}"),
            )
            .selectExpr(
                "token",
                *per_class("weight_{k}"),
                *per_class("weight_{k} - earlier_{k} AS step_{k}"),
            )
        )
    nonzero_df = model_df.where(" OR ".join(per_class("weight_{k} <> 0")))
    return nonzero_df.select("token", *per_class("weight_{k}")).toDF("token", *classes)
