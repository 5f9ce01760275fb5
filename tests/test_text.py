"""Test text functions against Python string methods and brute-force references. All texts are synthetic."""

import math
import random
import re
import string
from collections import Counter
from dataclasses import replace
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc

from memowatch import Output, Tables, TextModels
from memowatch.columns import TEXT_STATISTICS, TOXICITY_CLASSES
from memowatch.functions.escapes import unescape
from memowatch.functions.segmentation import segment_by_unigrams
from memowatch.models.signal import Signal
from memowatch.models.splitter import WordSplitter
from memowatch.operators.cleaning import with_clean_description
from memowatch.operators.lexicon import find_lexicon_candidates
from memowatch.operators.signals import SignalFamily, enrich, with_signals
from memowatch.operators.vocabulary import adapt_dictionary
from memowatch.plans import text as text_jobs
from memowatch.session import create_local_dataframe
from tests.support import MEDIUM, assert_tables_equal


def make_texts_df(spark, texts):
    return create_local_dataframe(
        spark, enumerate(texts), "txn_id long, tx_description string"
    )


def collect_signals(spark, models, family, texts):
    return (
        with_signals(make_texts_df(spark, texts), models, [family])
        .orderBy("txn_id")
        .collect()
    )


@pytest.fixture(scope="module")
def tiny_models(spark):
    words = [("you", 50), ("are", 40), ("bad", 10), ("unused", 0)]
    weights = [
        ("<bias>", "toxicity", -1.0),
        ("bad", "toxicity", 2.0),
        ("bad", "sadness", 1.0),
        ("bad", "anger", 1.0),
        ("ugh", "fear", -1.0),
    ]
    lexicon = [
        ("good", "word", 2.0),
        ("bad", "word", -2.0),
        ("very", "booster", 0.25),
        ("not", "negator", 0.0),
    ]
    return TextModels.from_tables(
        create_local_dataframe(spark, words, "word string, occurrences long"),
        create_local_dataframe(
            spark, weights, "token string, class_name string, weight double"
        ),
        create_local_dataframe(
            spark, lexicon, "token string, kind string, valence double"
        ),
    )


def test_statistics_match_python_string_methods(spark, models):
    rng = random.Random(7)
    alphabet = "aZ9 !,'\\\t\n\x1c\x85\xa0\u2003\u200bªÉßǅⅧⓐ٣²¿日\U0001f600"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(4000)]
    for text, row in zip(
        texts,
        collect_signals(spark, models, SignalFamily.STATISTICS, texts),
        strict=True,
    ):
        assert [row[name] for name in TEXT_STATISTICS] == [
            len(text),
            not text.isupper() and not text[1:].islower(),
            text.islower(),
            text.isupper(),
            len(text.split()),
            any(char in string.punctuation for char in text),
            text != ""
            and all(char in string.punctuation or char.isdecimal() for char in text),
            any(map(str.isdecimal, text)),
            max(map(len, text.split()), default=0),
            len(text.split()) / max(len(text), 1),
        ], repr(text)


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        (r"a\tb\\n\'", "a\tb\\n'"),
        ("joined\\\nline", "joinedline"),
        (r"\101\7\777\8", "A\aǿ\\8"),
        (r"é é \U0001F382 😀", "é é \U0001f382 \U0001f600"),
        (r"\N{BULLET}", "•"),
        (r"w\ friends", r"w\ friends"),
        *[
            (malformed, None)
            for malformed in [
                "end\\",
                r"\x4",
                r"\u12",
                r"\U00110000",
                r"\N{NO SUCH}",
                r"\New",
            ]
        ],
        *[
            (lone_surrogate, None)
            for lone_surrogate in [r"\ud83d", r"\ude00\ud83d", r"\ud83d \ude00"]
        ],
    ],
)
def test_unescape(written, meant):
    assert unescape(written) == meant


@pytest.mark.filterwarnings("ignore::DeprecationWarning")
@given(st.text("\\\\xuUN{}0147afnt'\" \n", max_size=12))
def test_unescape_matches_python_codec_on_ascii_text(text):
    try:
        expected_text = text.encode().decode("unicode_escape")
    except UnicodeDecodeError:
        expected_text = None
    assert unescape(text) == expected_text


def segment_brute_force(text, costs):
    segmentations = [
        "".join(
            separator + letter
            for separator, letter in zip(("", *separators), text, strict=True)
        ).split()
        for separators in product(["", " "], repeat=len(text) - 1)
    ]
    valid = [
        words for words in segmentations if all(word.lower() in costs for word in words)
    ]
    return min(
        valid,
        key=lambda words: (
            sum(costs[word.lower()] for word in words),
            [len(word) for word in words[::-1]],
        ),
        default=[text],
    )


@given(
    st.text("abA", min_size=1, max_size=9),
    st.dictionaries(st.text("ab", min_size=1, max_size=3), st.integers(0, 3)),
)
def test_segmentation_matches_brute_force(text, costs):
    assert segment_by_unigrams(text, costs, 3).split() == segment_brute_force(
        text, costs
    )


def test_cleaning_only_unescapes_strips_digits_and_segments_words(spark, tiny_models):
    cases = {
        "": "",
        " YouAreBad!  youare\tyouare ": " You Are Bad!  you are\tyou are ",
        "y0ouar3e \\x62adyou ٣": "you are bad you ",
        "youarezzz unusedyou": "youarezzz unusedyou",
        "é youare\\": "é you are\\",
    }
    cleaned = with_clean_description(make_texts_df(spark, cases), tiny_models.splitter)
    assert dict(cleaned.drop("txn_id").collect()) == cases


def test_compat_cleaning_garbles_only_literal_characters_of_decodable_texts(
    spark, tiny_models
):
    cases = {"é \\u00e9": "Ã© é", "é \\": "é \\"}
    cleaned = with_clean_description(
        make_texts_df(spark, cases), tiny_models.splitter, compat=True
    )
    assert dict(cleaned.drop("txn_id").collect()) == cases


def test_toxicity_counts_every_occurrence_and_adds_bias_once(spark, tiny_models):
    rows = collect_signals(
        spark,
        tiny_models,
        SignalFamily.TOXICITY,
        ["", "BAD, bad", "ok " * 50_000 + "bad"],
    )
    assert [row.toxicity for row in rows] == pytest.approx(
        [1 / (1 + math.exp(-z)) for z in (-1, 3, 1)]
    )
    assert {row.threat for row in rows} == {0.5}


def test_emotion_breaks_ties_by_name_and_defaults_to_neutral(spark, tiny_models):
    rows = collect_signals(spark, tiny_models, SignalFamily.EMOTION, ["bad", "ugh", ""])
    assert [(row.emotion, row.anger, row.neutral) for row in rows] == [
        ("anger", 1, 0),
        *[("neutral", 0, 1)] * 2,
    ]


def test_sentiment_rules(spark, tiny_models):
    valence_sums = {
        "good": 2,
        "GOOD": 2,
        "so (GOOD)": 2.733,
        "very very - bad": -2 - 0.25 * (0.95 + 0.9),
        "not not good": 2 * 0.74**2,
        "not a b c good": 2,
        "good BUT, bad but bad": 1 - 3 - 3,
        "bad!!!!!!": -2 - 4 * 0.292,
        "good bad!": 0,
        " ": 0,
    }
    rows = collect_signals(spark, tiny_models, SignalFamily.SENTIMENT, valence_sums)
    assert [row.compound for row in rows] == pytest.approx(
        [s / math.sqrt(s * s + 15) for s in valence_sums.values()]
    )
    assert [(row.neg, row.neu, row.pos) for row in rows[-2:]] == [
        (0.5, 0, 0.5),
        (0, 0, 0),
    ]


def test_long_texts_are_not_truncated(spark, tiny_models):
    texts = ["x-" * 200_000 + " (bad)", "so " * 200_000 + "(bad)"]
    scored = (
        with_signals(make_texts_df(spark, texts), tiny_models)
        .orderBy("txn_id")
        .collect()
    )
    assert [(row.number_words, row.longest_word) for row in scored] == [
        (2, 400_000),
        (200_001, 5),
    ]
    for row in scored:
        assert (row.toxicity, row.compound) == pytest.approx(
            (1 / (1 + math.exp(-1)), -2 / math.sqrt(19))
        )


def test_toxicity_and_emotion_can_use_different_weights(spark, models, tiny_models):
    # The tiny weights would classify this as anger; the sample weights score fear 4.5 and anger 2.5.
    texts = make_texts_df(spark, ["bad, afraid, afraid"])
    row = with_signals(texts, replace(models, toxicity=tiny_models.toxicity)).first()
    assert (row.toxicity, row.emotion, row.number_words) == (
        pytest.approx(1 / (1 + math.exp(-1))),
        "fear",
        3,
    )


def test_job_requires_only_the_tables_it_reads(spark, folder, expected, tmp_path):
    (tmp_path / "payments.parquet").symlink_to(f"{folder}/payments.parquet")
    assert_tables_equal(
        text_jobs.text_features(spark, str(tmp_path)), expected["text_features"]
    )


def test_model_error_fails_the_job(spark, tiny_models):
    class FailingModel:
        def toxicity(self, text):
            return Signal(
                results=dict.fromkeys(
                    TOXICITY_CLASSES, "double(raise_error('model is broken'))"
                )
            )

    with pytest.raises(PySparkException, match="model is broken"):
        collect_signals(
            spark,
            replace(tiny_models, toxicity=FailingModel()),
            SignalFamily.TOXICITY,
            ["rent"],
        )


def test_precomputed_signals_are_merged_and_must_be_complete(
    spark, folder, expected, models
):
    deliveries = Tables(spark, folder).deliveries
    scores = spark.createDataFrame(expected["toxicity_scores"])
    assert_tables_equal(
        enrich(deliveries, models, {SignalFamily.TOXICITY: scores.union(scores)}),
        expected["enrich_payments"],
    )
    with pytest.raises(PySparkException, match="toxicity signals lack payment 400"):
        enrich(
            deliveries, models, {SignalFamily.TOXICITY: scores.where("txn_id <> 400")}
        ).collect()


def test_adapted_dictionary_matches_brute_force(spark):
    initial_counts = {"a": 9, "b": 2, "ab": 1, "ba": 3, "aba": 1, "bab": 1}
    tokens = ["ababab"] * 9 + ["BabAba", "abab-bab", "abcabc", "abab"]
    counts = initial_counts
    for _ in range(3):
        costs = {
            word: round(1000 * math.log(sum(counts.values()) / count))
            for word, count in counts.items()
        }
        letter_runs = [
            run
            for token in tokens
            if len(token) > 5
            for run in re.findall("[A-Za-z]+", token)
        ]
        usage_counts = Counter(
            segment.lower()
            for run in letter_runs
            for segment in segment_brute_force(run, costs)
        )
        counts = {
            word: count + usage_counts[word] for word, count in initial_counts.items()
        }

    dictionary = create_local_dataframe(
        spark, [*initial_counts.items(), ("abc", 0)], "word string, occurrences long"
    )
    adapted = adapt_dictionary(make_texts_df(spark, tokens), dictionary).collect()
    assert sorted(map(tuple, adapted)) == sorted(
        (word, usage_counts[word], count) for word, count in counts.items()
    )


def test_splitter_accepts_saved_word_frequencies_as_dictionary(spark, folder, tmp_path):
    text_jobs.word_frequencies(spark, folder, str(tmp_path))
    splitter = WordSplitter(Output(spark, tmp_path).read())
    assert (
        splitter.split(make_texts_df(spark, ["pleasestop"]), "tx_description", "cut")
        .first()
        .cut
        == "please stop"
    )


def test_held_out_insults_are_top_lexicon_candidates(spark):
    tables = Tables(spark, MEDIUM)
    held_out = {"moron", "coward", "useless"}
    weights = tables.read("token_weights").where(~col("token").isin(held_out))
    dictionary = tables.read("splitter_words")
    candidates = find_lexicon_candidates(
        tables.payments, dictionary, weights, min_uses=3, min_evidence=0.25
    )
    known_words = (
        candidates.where("class_name = 'insult' AND in_dictionary")
        .orderBy(desc("similarity"))
        .collect()
    )
    assert {row.token for row in known_words[:3]} == held_out
    assert all(
        0 < row.similarity <= 1 and row.proposed_weight > 0 for row in known_words
    )
    assert "wormling" in {
        row.token for row in candidates.where("NOT in_dictionary").collect()
    }


def test_lexicon_candidates_are_unfiltered_by_default(spark, folder):
    minimums = (
        text_jobs.expand_lexicon(spark, folder)
        .selectExpr("min(uses)", "min(evidence)")
        .first()
    )
    assert minimums[0] == 1 and 0 < minimums[1] < 0.05
