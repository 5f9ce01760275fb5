"""Jobs that compute per-description text signals and corpus-level vocabulary statistics."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from memowatch.models.phrase_splitter import (
    PhraseSplitter,
    count_bigrams,
    extract_phrases,
)
from memowatch.models.signal import EmotionModel, ToxicityModel
from memowatch.models.splitter import WordSplitter
from memowatch.operators import respelling, vocabulary
from memowatch.operators.cleaning import (
    normalize_text,
    with_clean_description,
    with_decoded_description,
)
from memowatch.operators.lexicon import find_lexicon_candidates
from memowatch.operators.prepare import select_descriptions
from memowatch.operators.signals import SignalFamily, with_signals
from memowatch.operators.splitter_check import split_train_test, evaluate_splitter
from memowatch.session import checkpoint
from memowatch.sources.storage import Output
from memowatch.sources.tables import Source, Tables
from memowatch.stores.enriched import EnrichedPayments


def text_features(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute ten statistics per description, covering length, words, letter case, punctuation and digits.

    Returns one row per payment. Uses the raw text and treats null as empty. Lengths are in code points,
    and words are separated by any Unicode whitespace.
    """
    tables = Tables.at(spark, folder)
    return with_signals(
        select_descriptions(tables.payments),
        tables.text_models,
        [SignalFamily.STATISTICS],
    )


def decode_escapes(spark: SparkSession, folder: Source) -> DataFrame:
    """Decode the backslash escapes in each description, leaving it unchanged if decoding fails.

    Both gateways and senders write characters as escapes, which would hide words from the models. If
    any escape in a text is malformed, none are decoded and ``decode_failed`` is true.
    """
    return with_decoded_description(
        select_descriptions(Tables.at(spark, folder).payments).distinct()
    ).drop("tx_description")


def segment_words(spark: SparkSession, folder: Source) -> DataFrame:
    """Segment each distinct long token into dictionary words.

    Text is split on spaces after decoding escapes and removing digits; a long token has at least six
    characters. ``segmented`` is the most likely segmentation by word frequency, with letters that cannot
    be segmented left together. ``uses`` is the token's occurrence count.
    """
    tables = Tables.at(spark, folder)
    tokens = vocabulary.count_long_tokens(tables.payments)
    return tables.text_models.splitter.split(tokens, "token", into="segmented").select(
        "token", "segmented", "uses"
    )


def clean_descriptions(spark: SparkSession, folder: Source) -> DataFrame:
    """Return each payment's cleaned text, the input to the toxicity and emotion models.

    Decodes escapes, removes digits and segments long tokens into words, in that order. Letter case,
    punctuation and whitespace are preserved.
    """
    tables = Tables.at(spark, folder)
    texts = select_descriptions(tables.payments).distinct()
    models = tables.text_models
    return with_clean_description(
        texts, models.splitter, repairer=models.repairer
    ).drop("tx_description")


def toxicity_scores(
    spark: SparkSession, folder: Source, model: ToxicityModel | None = None
) -> DataFrame:
    """Compute seven independent toxicity scores per payment, using ``model`` or the stored token weights.

    Each score is between 0 and 1. The stored model computes the log-odds as the sum of the weights of
    all words in the cleaned text plus the class's bias.
    """
    tables = Tables.at(spark, folder)
    models = (
        replace(tables.text_models, toxicity=model) if model else tables.text_models
    )
    return with_signals(
        select_descriptions(tables.payments), models, [SignalFamily.TOXICITY]
    )


def emotion_labels(
    spark: SparkSession, folder: Source, model: EmotionModel | None = None
) -> DataFrame:
    """Predict each payment's emotion, with one-hot columns, using ``model`` or the stored token weights.

    The stored model selects the emotion with the highest total word weight in the cleaned text, or
    'neutral' if no total is above 0.
    """
    tables = Tables.at(spark, folder)
    models = replace(tables.text_models, emotion=model) if model else tables.text_models
    return with_signals(
        select_descriptions(tables.payments), models, [SignalFamily.EMOTION]
    )


def sentiment_scores(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute lexicon-based sentiment scores for each raw description.

    ``neg``, ``neu`` and ``pos`` are proportions of the text, and ``compound`` ranges from -1 to 1. Capitals,
    degree modifiers, negation, 'but' and exclamation marks all affect the scores. Texts with no words score zero.
    """
    tables = Tables.at(spark, folder)
    return with_signals(
        select_descriptions(tables.payments),
        tables.text_models,
        [SignalFamily.SENTIMENT],
    )


def neural_toxicity_scores(
    spark: SparkSession, folder: Source, checkpoint: str = "toxicity"
) -> DataFrame:
    """Compute toxicity scores per payment with the user's ONNX checkpoint, running it once per distinct text.

    ``checkpoint`` is a name in ``text_checkpoints`` or a directory path, and must support all seven
    classes. Long texts are split into consecutive windows, and each class uses its maximum logit.
    """
    return toxicity_scores(
        spark, Tables.at(spark, folder, toxicity_checkpoint=checkpoint)
    )


def neural_emotion_labels(
    spark: SparkSession, folder: Source, checkpoint: str = "emotion"
) -> DataFrame:
    """Predict each payment's emotion with the user's ONNX checkpoint; unsupported emotions get all-zero columns.

    ``checkpoint`` is a name in ``text_checkpoints`` or a directory path. Selects the class with the highest
    logit in any window of the text, breaking ties by the checkpoint's class order.
    """
    return emotion_labels(
        spark, Tables.at(spark, folder, emotion_checkpoint=checkpoint)
    )


def enrich_payments(
    spark: SparkSession,
    folder: Source,
    output: str | None = None,
    precomputed: dict[SignalFamily, DataFrame] | None = None,
) -> DataFrame:
    """Write every valid payment with its 26 signals, partitioned by month.

    Signal families in ``precomputed`` are joined on ``txn_id`` instead of being computed. Reruns with
    the same ``output`` are incremental: they keep existing rows and process only new payments. A rerun
    fails if the input folder or a text model has changed.
    """
    tables = Tables.at(spark, folder)
    store = EnrichedPayments(Output.at(spark, output, "enriched"), tables.text_models)
    if not store.origin.exists():
        store.origin.note(origin=tables.origin)
    tables.require_origin(store.origin)
    store.merge(tables.deliveries, precomputed)
    return store.read()


def disguised_hostility(spark: SparkSession, folder: Source) -> DataFrame:
    """Find messages that score as hostile only after cleaning, and the cleaning step that reveals them.

    Returns one row per hostile payment whose raw text scores below 0.5. ``revealed_by`` is 'escapes',
    'digits' or 'splitting', and shows how senders try to evade filters.
    """
    tables = Tables.at(spark, folder)
    return vocabulary.find_obfuscated_hostility(tables.payments, tables.text_models)


def respelt_insults(spark: SparkSession, folder: Source) -> DataFrame:
    """Find payments with obfuscated spellings of toxic words, and rescore them with the spellings corrected.

    ``words`` lists a description's obfuscated words in order and ``repairs`` lists their corrections; see
    ``respelt_words`` for the matching rules. ``toxicity`` is the standard score, and ``repaired_toxicity`` is
    the score with corrections applied before digit removal and word segmentation.
    """
    tables = Tables.at(spark, folder)
    return respelling.rescore_repaired(
        respelling.repair_texts(*_get_texts_and_repairs(tables)), tables.text_models
    )


def respelt_words(spark: SparkSession, folder: Source) -> DataFrame:
    """Find obfuscated spellings of toxic words, such as 'w0rthl3ss', as blocklist candidates.

    Returns one row per out-of-vocabulary sequence of at least four letters, digits or asterisks within edit
    distance 2 of a word with a toxicity weight of 2.5 or more (distance 1 if that word has under five letters).
    """
    return respelling.count_respellings(
        *_get_texts_and_repairs(Tables.at(spark, folder))
    )


def _get_texts_and_repairs(tables: Tables) -> tuple[DataFrame, DataFrame]:
    texts = respelling.decode_payment_texts(tables.payments)
    return texts, respelling.find_repairs(
        texts, tables.read("splitter_words"), tables.read("token_weights")
    )


def word_pair_counts(
    spark: SparkSession, folder: Source, output: str | None = None
) -> DataFrame:
    """Count bigrams in descriptions that contain spaces, and save the counts for the phrase splitter.

    Returns one row per (``previous``, ``word``) bigram; ``previous`` is empty at the start of a phrase. Each
    distinct word sequence counts once. Pass ``output`` to any job as ``Tables(word_pairs=...)``.
    """
    return Output.at(spark, output, "word-pairs").write(
        count_bigrams(_extract_payment_phrases(Tables.at(spark, folder)))
    )


def segment_phrases(spark: SparkSession, folder: Source) -> DataFrame:
    """Segment each distinct long token with both the phrase (bigram) and word (unigram) splitters.

    Shows the effect of switching splitters. Uses the bigram counts at ``tables.word_pairs``, or computes them if unset.
    """
    tables = Tables.at(spark, folder)
    bigrams = (
        Output(spark, tables.word_pairs).read()
        if tables.word_pairs
        else word_pair_counts(spark, tables)
    )
    dictionary = tables.read("splitter_words")
    tokens = WordSplitter(dictionary).split(
        vocabulary.count_long_tokens(tables.payments), "token", into="by_words"
    )
    segmented = PhraseSplitter(dictionary, bigrams).split(
        tokens, "token", into="by_phrases"
    )
    return segmented.select("token", "by_words", "by_phrases", "uses")


def splitter_check(spark: SparkSession, folder: Source, folds: int = 10) -> DataFrame:
    """Evaluate how well each splitter restores the spaces removed from held-out descriptions.

    Returns one row for the 'words' splitter and one for the 'phrases' splitter, which is trained on the other ``folds``.
    ``exact_share`` is the exact-match rate per phrase; ``precision`` and ``recall`` are measured on word boundaries.
    """
    tables = Tables.at(spark, folder)
    (train_df, test_df), dictionary = split_train_test(
        _extract_payment_phrases(tables), folds
    ), tables.read("splitter_words")
    word_metrics = evaluate_splitter(test_df, WordSplitter(dictionary))
    phrase_metrics = evaluate_splitter(
        test_df, PhraseSplitter(dictionary, checkpoint(count_bigrams(train_df)))
    )
    return word_metrics.selectExpr("'words' AS splitter", "*").union(
        phrase_metrics.selectExpr("'phrases'", "*")
    )


def _extract_payment_phrases(tables: Tables) -> DataFrame:
    return extract_phrases(
        select_descriptions(tables.payments).select(
            normalize_text(col("tx_description")).alias("text")
        ),
        "text",
    )


def word_frequencies(
    spark: SparkSession, folder: Source, output: str | None = None
) -> DataFrame:
    """Count the words in payment descriptions, and save them as a dictionary that the splitter can load.

    Returns one row per lowercased sequence of letters, extracted after decoding and digit removal but before
    segmentation, with its ``occurrences``, ``payments`` and ``senders`` counts. Frequent words where
    ``in_dictionary`` is false are candidates to add.
    """
    tables = Tables.at(spark, folder)
    counts = vocabulary.count_words(tables.payments, tables.read("splitter_words"))
    return Output.at(spark, output, "words").write(counts)


def refit_splitter_words(
    spark: SparkSession, folder: Source, output: str | None = None
) -> DataFrame:
    """Adapt the splitter's dictionary to the payment descriptions, and save it.

    Each of three iterations segments the long tokens and adds the resulting word counts to the original counts.
    ``uses`` is the count added to a word in the last iteration. No words are added or removed.
    """
    tables = Tables.at(spark, folder)
    adapted_dictionary = vocabulary.adapt_dictionary(
        tables.payments, tables.read("splitter_words")
    )
    return Output.at(spark, output, "splitter-words").write(adapted_dictionary)


def abuse_terms(spark: SparkSession, folder: Source) -> DataFrame:
    """Find the words that distinguish confirmed cases from cleared ones, along with their model weights.

    Returns one row per word in the cleaned texts of labeled pair-months, counting each pair-month once per
    word. A high ``log_odds`` with a null ``toxicity_weight`` indicates a word that the model misses.
    """
    tables = Tables.at(spark, folder)
    splitter = tables.text_models.splitter
    weights = tables.read("token_weights")
    return vocabulary.compute_term_log_odds(
        tables.deliveries, tables.verdicts, splitter, weights
    )


def approx_frequent_phrases(spark: SparkSession, folder: Source) -> DataFrame:
    """Find the most frequent bigrams in hostile messages, as blocklist candidates.

    Returns one row per phrase that accounts for at least 0.5% of ``total_phrases``. Counts are
    pre-aggregated before the shuffle, which makes exact counting cheap enough.
    """
    tables = Tables.at(spark, folder)
    return vocabulary.find_frequent_hostile_phrases(tables.payments, tables.text_models)


def expand_lexicon(
    spark: SparkSession, folder: Source, min_uses: int = 1, min_evidence: float = 0.0
) -> DataFrame:
    """Suggest words for the toxicity model that are used similarly to known insults and threats.

    Returns one row per unweighted word and class with any ``evidence``, along with a ``proposed_weight``;
    see :func:`find_lexicon_candidates`. All candidates are returned by default; ``min_uses=3`` and
    ``min_evidence=0.25`` give a list short enough for manual review. The model is not modified.
    """
    tables = Tables.at(spark, folder)
    dictionary = tables.read("splitter_words")
    weights = tables.read("token_weights")
    return find_lexicon_candidates(
        tables.payments,
        dictionary,
        weights,
        min_uses=min_uses,
        min_evidence=min_evidence,
    )
