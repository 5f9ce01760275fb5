"""Apply a classifier to a feature table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from memowatch.columns import BIAS_TERM, PAIR_KEYS, PAIR_MONTH_KEYS, feature_names
from memowatch.errors import require_columns
from memowatch.functions.fragments import (
    truncate_score,
    double_literal,
    double_array,
    string_array,
)
from memowatch.models.classifiers import Classifier, LogisticModel
from memowatch.session import checkpoint

NEGLIGIBLE_CONTRIBUTION = 1e-9


def require_inputs(classifier: Classifier, columns: Sequence[str]) -> None:
    """Raise an error listing any model inputs that are missing from ``columns``."""
    features = set(columns) - set(PAIR_MONTH_KEYS)
    require_columns(
        features,
        classifier.inputs,
        "the features (was the model trained with a longer lag?)",
    )


def select_model_inputs(
    features: DataFrame, classifier: Classifier, keep_columns: Sequence[str]
) -> DataFrame:
    """Select ``keep_columns`` and the model inputs, filling null and NaN inputs with 0."""
    require_inputs(classifier, features.columns)
    return features.selectExpr(
        *keep_columns,
        *(
            f"coalesce(nanvl(`{name}`, 0D), 0D) AS `{name}`"
            for name in classifier.inputs
        ),
    )


def probabilities(
    features: DataFrame,
    classifier: Classifier,
    keep_columns: Sequence[str] = tuple(PAIR_KEYS),
) -> DataFrame:
    """Return ``keep_columns`` and both class probabilities, in no particular row order.

    The narrow result is checkpointed. Otherwise a sort would run the model twice, and predicate pushdown
    would rewrite a filter on the score in terms of all its inputs, which can take Spark exponential time.
    """
    predictions = classifier.predict(
        select_model_inputs(features, classifier, keep_columns)
    )
    checkpointed = checkpoint(
        predictions.selectExpr(*keep_columns, "probability_abuse")
    )
    return checkpointed.selectExpr(
        *keep_columns,
        "1 - probability_abuse AS probability_non_abuse",
        "probability_abuse",
    )


def sort_by_score(scores: DataFrame) -> DataFrame:
    """Sort by descending abuse probability, breaking ties by sender and receiver id."""
    return scores.orderBy(desc("probability_abuse"), *PAIR_KEYS)


def explain_scores(
    features: DataFrame, model: LogisticModel, top_k: int = 3
) -> DataFrame:
    """Return up to ``top_k`` features per pair with the largest positive contribution (value times weight)."""
    scored = model.predict(select_model_inputs(features, model, PAIR_KEYS))
    values_sql = double_array(f"`{name}`" for name in model.inputs)
    contributions_sql = double_array(
        f"{double_literal(weight)} * `{name}`" for name, weight in model.weights.items()
    )
    # Rounding is slow, so only round and rank contributions that could tie with or exceed the k-th largest.
    kth_largest_sql = f"coalesce(get(sort_array(products, false), {top_k - 1}), 0)"
    cutoff_sql = f"greatest({NEGLIGIBLE_CONTRIBUTION}, {kth_largest_sql} - 2 * {NEGLIGIBLE_CONTRIBUTION}) AS floor"
    candidates_sql = (
        "filter(sequence(0, size(products)), index -> get(products, index) > floor)"
    )
    sort_keys_sql = f"transform({candidates_sql}, index -> (-{truncate_score('products[index]')} AS rank, index AS index))"
    return (
        scored.selectExpr(
            *PAIR_KEYS,
            "probability_abuse",
            f"{values_sql} AS values",
            f"{contributions_sql} AS products",
        )
        .selectExpr("*", cutoff_sql)
        .selectExpr(
            "*",
            f"posexplode(slice(sort_array({sort_keys_sql}).index, 1, {top_k})) AS (place, index)",
        )
        .selectExpr(
            *PAIR_KEYS,
            "place + 1 AS reason_no",
            f"{string_array(model.inputs)}[index] AS feature",
            "values[index] AS feature_value",
            "products[index] AS contribution",
            "probability_abuse",
        )
    )


def check_model_inputs(
    model_weights: DataFrame, lags: Sequence[int] = (0, 2)
) -> DataFrame:
    """Report the inputs missing from the feature table for each stored logistic model and lag."""
    features_by_lag_sql = ", ".join(
        f"({lag} AS lag, {string_array(feature_names(lag))} AS offered)" for lag in lags
    )
    return (
        model_weights.selectExpr(
            "model_name",
            f"nullif(feature, '{BIAS_TERM}') AS feature",
            f"inline(array({features_by_lag_sql}))",
        )
        .selectExpr("*", "array_contains(offered, feature) AS is_offered")
        .groupBy("model_name", "lag")
        .agg(
            expr("count(feature) AS inputs"),
            expr(
                "sort_array(collect_list(IF(is_offered, NULL, feature))) AS missing_features"
            ),
            expr("max(size(offered)) - count_if(is_offered) AS unused_features"),
        )
        .selectExpr("*", "size(missing_features) = 0 AS usable")
    )
