"""Model-agnostic feature attribution using sampled Shapley values (Strumbelj and Kononenko, 2010).

Each permutation starts from a baseline, the mean of all rows, and substitutes a row's actual values one feature at
a time. A feature's contribution is the change in probability at its step, averaged over the permutations. For every
permutation the changes sum to the row's probability minus the baseline's, so their averages do too, however few
permutations are sampled.

Only the model's predictions are needed, so imported models work too. Each step is scored as a regular row. The
steps are generated, scored and aggregated within one task, and are never materialized or shuffled.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lit, row_number

from memowatch.columns import PAIR_KEYS
from memowatch.errors import ModelError
from memowatch.functions.fragments import (
    aggregate,
    truncate_score,
    double_literal,
    string_array,
)
from memowatch.models.classifiers import Classifier
from memowatch.models.linear_algebra import build_input_array
from memowatch.operators.scoring import NEGLIGIBLE_CONTRIBUTION, select_model_inputs
from memowatch.session import checkpoint

NUM_PERMUTATIONS = 4

Permutation = Sequence[int]


def sample_permutations(
    feature_names: Sequence[str], draws: int = NUM_PERMUTATIONS, seed: int = 0
) -> list[Permutation]:
    """Return ``draws`` random permutations of the feature indices, each followed by its reverse.

    The ordering depends on feature names, not positions. A permutation and its reverse together give exact
    values when features have at most pairwise interactions (Mitchell et al., 2022).
    """

    def sample_permutation(draw: int) -> Permutation:
        sort_keys = [
            hashlib.sha256(f"{seed} {draw} {name}".encode()).digest()
            for name in feature_names
        ]
        return sorted(range(len(feature_names)), key=sort_keys.__getitem__)

    return [
        permutation[::direction]
        for permutation in map(sample_permutation, range(draws))
        for direction in (1, -1)
    ]


def compute_shapley_contributions(
    features: DataFrame,
    classifier: Classifier,
    permutations: Sequence[Permutation],
    min_score: float = 0.0,
    key_columns: Sequence[str] = tuple(PAIR_KEYS),
) -> DataFrame:
    """Return one row per input row and model ``feature``. ``key_columns`` must uniquely identify an input row.

    The output includes ``feature_value``, ``contribution``, the row's ``probability_abuse``, and ``base``, the
    probability predicted for the mean of all ``features``. Only rows that score at least ``min_score`` are
    explained, each at the cost of one prediction per permutation and feature. Null and NaN are treated as 0.
    The values are exact if all permutations are given.
    """
    feature_names = list(classifier.inputs)
    if not permutations or any(
        sorted(permutation) != list(range(len(feature_names)))
        for permutation in permutations
    ):
        raise ModelError(
            "at least one order is needed, and each must hold every input's number once"
        )
    scored_df = checkpoint(
        classifier.predict(select_model_inputs(features, classifier, key_columns))
    )
    _, *means = scored_df.selectExpr(
        "count(*)", *(f"coalesce(avg(`{name}`), 0D)" for name in feature_names)
    ).first()
    baseline_df = features.sparkSession.range(1, numPartitions=1).select(
        "id",
        *(
            lit(mean).alias(name)
            for name, mean in zip(feature_names, means, strict=True)
        ),
    )
    base_probability = double_literal(
        classifier.predict(baseline_df).first().probability_abuse
    )

    # Rows are small but expensive to explain, so fix the partition count instead of letting Spark coalesce by size.
    num_partitions = int(features.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    selected_df = scored_df.where(
        col("probability_abuse") >= min_score
    ).withColumnRenamed("probability_abuse", "score")
    selected_df = selected_df.select(
        *key_columns, "score", build_input_array(feature_names).alias("own")
    ).repartition(num_partitions, *key_columns)
    steps_df = classifier.predict(
        _expand_permutation_steps(
            selected_df, dict(zip(feature_names, means, strict=True)), permutations
        )
    )
    # Add each step's probability to the feature just substituted, and subtract it from the next feature.
    marginals_sql = f"""stack(2, input_no, feature_value, probability_abuse - IF(step_no = 0, {base_probability}, 0D),
        next_no, double(NULL), -probability_abuse) AS (input_no, feature_value, credit)"""
    marginals_df = steps_df.selectExpr(*key_columns, "score", marginals_sql).where(
        "input_no IS NOT NULL"
    )
    aggregations = {
        "feature_value": "max(feature_value)",
        "contribution": f"sum(credit) / {len(permutations)}",
    }
    return aggregate(
        marginals_df, [*key_columns, "score", "input_no"], aggregations
    ).selectExpr(
        *key_columns,
        f"{string_array(feature_names)}[input_no] AS feature",
        *aggregations,
        f"{base_probability} AS base",
        "score AS probability_abuse",
    )


def explain_shapley_scores(
    features: DataFrame, classifier: Classifier, max_reasons: int = 3
) -> DataFrame:
    """Return each pair's top positive contributions from :func:`compute_shapley_contributions`, breaking ties by name."""
    rank_window = Window.partitionBy(*PAIR_KEYS).orderBy(
        expr(truncate_score("contribution")).desc(), "feature"
    )
    return (
        compute_shapley_contributions(
            features, classifier, sample_permutations(classifier.inputs)
        )
        .where(col("contribution") > NEGLIGIBLE_CONTRIBUTION)
        .withColumn("reason_no", row_number().over(rank_window))
        .where(col("reason_no") <= max_reasons)
        .select(
            *PAIR_KEYS,
            "reason_no",
            "feature",
            "feature_value",
            "contribution",
            "probability_abuse",
        )
    )


def _expand_permutation_steps(
    df: DataFrame, means: dict[str, float], permutations: Sequence[Permutation]
) -> DataFrame:
    """Explode each row by permutation and step. A feature holds its mean until its step, then its value from ``own``."""

    def int_array_sql(indices: Permutation) -> str:
        return f"CAST(array({', '.join(map(str, indices))}) AS array<int>)"

    def permutation_struct_sql(permutation: Permutation) -> str:
        return f"({int_array_sql(permutation)} AS walk, {int_array_sql(sorted(permutation, key=permutation.__getitem__))} AS turns)"

    feature_exprs = (
        f"IF(turns[{index}] <= step_no, own[{index}], {double_literal(mean)}) AS `{name}`"
        for index, (name, mean) in enumerate(means.items())
    )
    step_exprs = [
        "step_no",
        "input_no",
        "get(walk, step_no + 1) AS next_no",
        "own[input_no] AS feature_value",
    ]
    return (
        df.selectExpr(
            "*",
            f"inline(array({', '.join(map(permutation_struct_sql, permutations))}))",
        )
        .selectExpr("*", "posexplode(walk) AS (step_no, input_no)")
        .selectExpr(*df.drop("own").columns, *step_exprs, *feature_exprs)
    )
