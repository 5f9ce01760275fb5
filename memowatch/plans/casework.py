"""Case review jobs based on the latest month's scores.

Scores match ``abuse_scores_long`` unless a classifier is specified. When ranking pairs or messages,
scores are compared to nine decimal places and ties are broken by ascending id.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from memowatch.columns import PAIR_KEYS, PROBABILITY_COLUMNS
from memowatch.models.classifiers import Classifier, LogisticModel, TreeEnsemble
from memowatch.models.forests import to_tree_ensemble, is_tree_based
from memowatch.operators import casework, follow_up, respelling, shapley
from memowatch.operators.attribution import (
    explain_tree_scores,
    compute_tree_contributions,
)
from memowatch.operators.prepare import filter_by_month_range
from memowatch.operators.scoring import explain_scores
from memowatch.operators.signals import ALERT_THRESHOLD
from memowatch.plans.shared import (
    build_latest_features,
    latest_scores,
    score_latest_month_by_model,
)
from memowatch.session import run_concurrently
from memowatch.sources.storage import Output
from memowatch.sources.tables import Source, Tables


def top_relationships(spark: SparkSession, folder: Source, count: int = 5) -> DataFrame:
    """Return the pairs with the highest abuse probability under each stored model.

    Returns ``count`` rows for each of the 'long' and 'short' models, with the rank in ``position``.
    """
    long_top_pairs, short_top_pairs = (
        casework.get_top_pairs(scores, count)
        for scores in score_latest_month_by_model(Tables.at(spark, folder))
    )
    return long_top_pairs.union(short_top_pairs).select(
        "model_name", "position", *PAIR_KEYS, *PROBABILITY_COLUMNS
    )


def model_disagreements(spark: SparkSession, folder: Source) -> DataFrame:
    """Find pairs flagged by exactly one of the two stored models, to show what each misses on its own.

    ``flagged_by`` is 'short' if the latest month looks abusive in isolation, and 'long' if detection
    requires the earlier months. Both probabilities are included.
    """
    return casework.find_model_disagreements(
        *score_latest_month_by_model(Tables.at(spark, folder))
    )


def evasive_relationships(
    spark: SparkSession, folder: Source, classifier: Classifier | str = "long"
) -> DataFrame:
    """Find pairs whose sender obfuscates toxic words by respelling them, and measure the effect on the score.

    Returns one row per pair in the latest month with ``respelt_payments`` in the three-month scoring window.
    ``probability_abuse`` is the original score, and ``repaired_probability`` is the score from a full run with
    ``repair_respellings`` enabled. ``newly_flagged`` marks pairs flagged only by the second run.
    """
    tables = Tables.at(spark, folder)
    scoring_tasks = (
        partial(latest_scores, tables.repairing(repair_enabled), classifier)
        for repair_enabled in (False, True)
    )
    (original_scores, period), (repaired_scores, _) = run_concurrently(
        spark, *scoring_tasks
    )
    period_payments = filter_by_month_range(
        tables.deliveries, period.first_month, period.year_month
    )
    respelt_counts = respelling.count_respelt_payments_by_pair(
        period_payments, tables.read("splitter_words"), tables.read("token_weights")
    )
    return respelling.with_original_and_repaired_scores(
        respelt_counts, original_scores, repaired_scores
    )


def review_queue_evidence(
    spark: SparkSession,
    folder: Source,
    output: str | None = None,
    pairs: int = 100,
    messages: int = 3,
    classifier: Classifier | str = "long",
) -> DataFrame:
    """Write a ranked review queue of the highest-scoring pairs and their most toxic messages.

    Each row is a payment from the scoring month with its raw text. ``position`` ranks the top
    ``pairs`` pairs, and ``evidence_no`` ranks up to ``messages`` payments within each pair.
    """
    tables = Tables.at(spark, folder)
    scores, period = latest_scores(tables, classifier)
    month_payments = filter_by_month_range(
        tables.deliveries, period.year_month, period.year_month
    )
    queue = casework.build_review_queue(
        scores, month_payments, tables.text_models, pairs, messages
    )
    return Output.at(spark, output, "queue").write(
        queue.orderBy("position", "evidence_no")
    )


def score_explanations(
    spark: SparkSession,
    folder: Source,
    reasons: int = 3,
    classifier: Classifier | str = "long",
) -> DataFrame:
    """Return the features with the largest positive contributions to each pair's score.

    For a logistic model, ``contribution`` is the scaled feature value times its weight. For a leaf table or a
    random forest, it is computed as in ``tree_score_contributions``. Other classifiers fall back to
    ``shapley_contributions``, which is much more expensive. ``reason_no`` ranks contributions in descending
    order. Only positive ones are included, so a pair may have fewer than ``reasons`` rows.
    """
    tables = Tables.at(spark, folder)
    model = tables.classifier(classifier)
    if isinstance(model, LogisticModel):
        return explain_scores(
            build_latest_features(tables, model).table, model, reasons
        )
    if not is_tree_based(model):
        return shapley.explain_shapley_scores(
            build_latest_features(tables, model).table, model, reasons
        )
    ensemble = to_tree_ensemble(spark, model)
    return explain_tree_scores(
        build_latest_features(tables, model).table, ensemble, reasons
    )


def tree_score_contributions(
    spark: SparkSession, folder: Source, classifier: Classifier | str | None = None
) -> DataFrame:
    """Attribute each pair's tree ensemble score to the features on its decision paths.

    Returns one row per pair and split feature. ``base`` is the mean prediction over the month's pairs, and each
    split's ``contribution`` is the change it makes to that mean. The base and contributions sum to the pair's
    log-odds of abuse for ``model_leaves`` (the default), or to its probability for a trained random forest.
    """
    tables = Tables.at(spark, folder)
    model = tables.classifier(
        classifier or TreeEnsemble.from_table(tables.read("model_leaves"))
    )
    ensemble = to_tree_ensemble(spark, model)
    return compute_tree_contributions(
        build_latest_features(tables, model).table, ensemble
    )


def shapley_contributions(
    spark: SparkSession,
    folder: Source,
    classifier: Classifier | str = "long",
    min_score: float = ALERT_THRESHOLD,
    draws: int = shapley.NUM_PERMUTATIONS,
    seed: int = 0,
) -> DataFrame:
    """Estimate Shapley values for each flagged pair. Supports any classifier, including imported models.

    Returns one row per model input for each pair scoring at least ``min_score``. ``base`` is the abuse probability
    at the month's mean feature values; the base and contributions sum exactly to the pair's probability.
    Contributions are in probability units, so they are comparable across models. More ``draws`` reduce sampling error.
    """
    tables = Tables.at(spark, folder)
    model = tables.classifier(classifier)
    permutations = shapley.sample_permutations(model.inputs, draws, seed)
    return shapley.compute_shapley_contributions(
        build_latest_features(tables, model).table, model, permutations, min_score
    )


def case_transcripts(
    spark: SparkSession,
    folder: Source,
    output: str | None = None,
    classifier: Classifier | str = "long",
) -> DataFrame:
    """Write the two-way message history of each flagged pair over the scoring window, ordered by case.

    ``sender_id`` and ``receiver_id`` identify the case, and ``line_no`` orders its payments chronologically.
    ``direction`` is 'sent' for payments from the flagged sender and 'reply' for payments from the receiver.
    """
    tables = Tables.at(spark, folder)
    scores, period = latest_scores(tables, classifier)
    period_payments = filter_by_month_range(
        tables.deliveries, period.first_month, period.year_month
    )
    transcripts = casework.build_transcripts(
        casework.filter_flagged(scores), period_payments, tables.text_models
    )
    return Output.at(spark, output, "transcripts").write(
        transcripts.orderBy(*PAIR_KEYS, "line_no")
    )


def sender_risk_rollup(
    spark: SparkSession, folder: Source, classifier: Classifier | str = "long"
) -> DataFrame:
    """Aggregate pair scores by sender to identify senders who target multiple receivers.

    Returns one row per sender with the number of other accounts paid, the number of those pairs that
    are flagged, and the maximum score with its corresponding receiver.
    """
    scores, _ = latest_scores(Tables.at(spark, folder), classifier)
    return casework.aggregate_by_sender(scores)


def review_audit_sample(
    spark: SparkSession,
    folder: Source,
    per_band: int = 20,
    seed: int = 0,
    classifier: Classifier | str = "long",
) -> DataFrame:
    """Draw a random sample of pairs, stratified by score band, to estimate the model's false negatives.

    The score range is split into ten equal-width bands. Each sampled pair represents ``weight`` pairs
    in its band. Sampling is deterministic for a given ``seed``.
    """
    scores, _ = latest_scores(Tables.at(spark, folder), classifier)
    return casework.draw_audit_sample(scores, per_band, seed=seed)


def contact_after_verdict(spark: SparkSession, folder: Source) -> DataFrame:
    """Report whether the sender in each confirmed case kept contacting the receiver or targeted others.

    Returns one row per confirmed pair-month with post-verdict counts of all payments to the receiver,
    hostile payments to the receiver, and other accounts that were sent a hostile payment (``other_targets``).
    """
    tables = Tables.at(spark, folder)
    return follow_up.summarize_post_verdict_contact(
        tables.deliveries, tables.verdicts, tables.text_models
    )


def proxy_contacts(spark: SparkSession, folder: Source) -> DataFrame:
    """Find intermediary accounts that a confirmed sender may be using to contact the receiver.

    A payment from ``via_id`` to the receiver counts as relayed if the sender paid ``via_id`` in the
    preceding week. Returns one row per confirmed pair and intermediary with a relayed payment.
    """
    tables = Tables.at(spark, folder)
    return follow_up.find_relay_accounts(
        tables.deliveries, tables.verdicts, tables.text_models
    )
