"""Tests for bigram-based word segmentation. Uses synthetic messages."""

import math
import random
from itertools import combinations, pairwise, product

import pytest

from memowatch import Tables
from memowatch.functions.segmentation import LETTER_COST, segment_by_bigrams
from memowatch.models.phrase_splitter import PhraseSplitter
from memowatch.plans import text
from memowatch.session import MAX_BROADCAST_ROWS, create_local_dataframe
from tests.support import MEDIUM, make_input_folder, make_payment

DICTIONARY = [
    (word, 100) for word in "now here nowhere you are go to a i zz rent".split()
]
SPACED_TEXTS = [
    "you are now here",
    "rent is now here",
    "we are now here",
    "go nowhere",
    "you snivvet",
    "go away snivvet",
]
SPACED_TEXTS += ["nowhere to go"]
EXPECTED_SPLITS = {
    "YouAreNowHere": "You Are Now Here",
    "gonowhere,yousnivvet  togo": "go nowhere,you snivvet  togo",
    "rent4blizzaiq": "rent blizzaiq",
    "é😀 ": "é😀 ",
    "": "",
    "yousnivvet" * 300: " ".join(["you snivvet"] * 300),
}


@pytest.mark.parametrize("seed", range(30))
def test_segmentation_matches_brute_force_minimum_cost(seed):
    rng = random.Random(seed)
    word_costs = {
        "".join(rng.choices("ab", k=rng.randint(1, 3))): rng.uniform(1, 9)
        for _ in range(6)
    }
    backoffs = {word: rng.uniform(0, 3) for word in ["", *word_costs]}
    bigram_costs = {
        bigram: rng.uniform(0, 4)
        for bigram in product(backoffs, word_costs)
        if rng.random() < 0.3
    }
    token = "".join(rng.choices("aabbc", k=8))
    oov_cost = rng.uniform(0, 5)

    def compute_path_cost(segments: list[str], path: tuple) -> float:
        total = 0.0
        for segment, (previous, word) in zip(
            segments, pairwise(["", *path]), strict=True
        ):
            unigram_cost = backoffs.get(previous, 0) + word_costs.get(
                word, oov_cost + LETTER_COST * len(segment)
            )
            total += min(unigram_cost, bigram_costs.get((previous, word), math.inf))
        return total

    def compute_cost(segments: list[str]) -> float:
        return min(
            compute_path_cost(segments, path)
            for path in product(*({None, *{s} & set(word_costs)} for s in segments))
        )

    all_splits = (
        splits for count in range(8) for splits in combinations(range(1, 8), count)
    )
    min_cost = min(
        compute_cost([token[start:end] for start, end in pairwise([0, *splits, 8])])
        for splits in all_splits
    )
    lattice = [
        (pos, word, word_costs[word], backoffs[word])
        for pos in range(8)
        for word in word_costs
        if token.startswith(word, pos)
    ]
    segments = segment_by_bigrams(
        token, lattice, bigram_costs, backoffs[""], oov_cost
    ).split(" ")
    assert "".join(segments) == token and compute_cost(segments) == pytest.approx(
        min_cost
    )


def test_jobs_segment_with_stored_bigrams_and_preserve_unknown_words(spark, tmp_path):
    rows = [
        make_payment(txn_id, description, 1, 2, None)
        for txn_id, description in enumerate([*EXPECTED_SPLITS, *SPACED_TEXTS])
    ]
    input_dir = make_input_folder(
        tmp_path / "tables", payments=rows, splitter_words=DICTIONARY
    )
    text.word_pair_counts(spark, input_dir, str(tmp_path / "pairs"))
    tables = Tables(spark, input_dir, word_pairs=str(tmp_path / "pairs"))
    cleaned = [
        row.processed_description
        for row in sorted(text.clean_descriptions(spark, tables).collect())
    ]
    assert cleaned == [*EXPECTED_SPLITS.values(), *SPACED_TEXTS]
    assert text.toxicity_scores(spark, tables).count() == len(rows)
    assert tables.origin != Tables(spark, input_dir).origin


def test_falls_back_to_dictionary_without_bigrams_or_broadcast(spark, configure):
    configure({MAX_BROADCAST_ROWS: 1})
    dictionary_df = create_local_dataframe(
        spark, DICTIONARY, "word string, occurrences bigint"
    )
    splitter = PhraseSplitter(
        dictionary_df,
        create_local_dataframe(spark, [], "previous string, word string, uses bigint"),
    )
    segmented_df = splitter.split(
        create_local_dataframe(spark, [("youarenowhere",)] * 2, "text string"),
        "text",
        into="words",
    )
    assert segmented_df.collect() == [("youarenowhere", "you are nowhere")] * 2


def test_bigrams_outperform_unigrams_on_held_out_text(spark):
    unigram_metrics, bigram_metrics = text.splitter_check(spark, MEDIUM).collect()
    assert unigram_metrics.phrases == bigram_metrics.phrases > 300
    assert 1 - bigram_metrics.exact_share < (1 - unigram_metrics.exact_share) / 2
    assert (
        bigram_metrics.precision > unigram_metrics.precision
        and bigram_metrics.recall > unigram_metrics.recall
    )


def test_segment_phrases_covers_every_long_token_and_preserves_characters(
    spark, folder, expected
):
    rows = text.segment_phrases(spark, folder).collect()
    expected_rows = sorted(
        tuple(row.values()) for row in expected["segment_words"].to_pylist()
    )
    assert sorted((row.token, row.by_words, row.uses) for row in rows) == expected_rows
    assert all(row.by_phrases.replace(" ", "") == row.token for row in rows)
