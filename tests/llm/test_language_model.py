import math
import zlib
from collections import Counter
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from memowatch import Output
from memowatch.errors import MemowatchError
from memowatch.llm import jobs
from memowatch.llm.elias_fano import EliasFano, SelectIndex
from memowatch.llm.language_model import (
    LOOKUP_TABLE_IDS,
    NgramModel,
    SizeConfig,
    Unigrams,
    fit_and_score,
)
from memowatch.llm.ngram_trie import (
    DEQUANTIZATION_TABLE,
    Smoothing,
    Trie,
    find_node_starts,
    count_ngrams,
    write_trie,
)
from memowatch.llm.parcels import MIN_PACKED_LENGTH, unpack_payloads, pack_payloads
from memowatch.llm.token_blocks import pack, unpack
from tests.llm.corpus import (
    ASCII_LOWERCASE_MAP,
    make_documents_df,
    generate_text,
    split_words,
)

END_TOKEN = " "


class ReferenceNgramModel:
    """In-memory reference implementation of the n-gram model, backed by counters."""

    def __init__(self, texts: list[str | None], order: int = 3):
        self.order = order
        self.counts = Counter()
        self.totals = Counter()
        self.successors = Counter()
        for text in texts:
            for history, token in self.events(text):
                self.counts.update(
                    (history[start:], token) for start in range(len(history) + 1)
                )
        for (context, _), count in self.counts.items():
            self.totals[context] += count
            self.successors[context] += 1

    def events(self, text: str | None) -> list[tuple[tuple, str]]:
        tokens = (
            END_TOKEN,
            *split_words((text or "").translate(ASCII_LOWERCASE_MAP)),
            END_TOKEN,
        )
        return [
            (tokens[max(i - self.order + 1, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, context: tuple, token: str) -> float:
        count = self.counts[context, token]
        total = self.totals[context]
        successors = self.successors[context]
        if not context:
            return (count + 0.1) / (total + 0.1 * (successors + 1))
        discounted_prob = (
            quantise_probability((count - 0.9) / (total + 5)) if count else 0
        )
        return discounted_prob + quantise_probability(
            (5 + 0.9 * successors) / (total + 5)
        ) * self.probability(context[1:], token)

    def figures(self, text: str | None) -> tuple:
        events = self.events(text)
        return (
            len(events),
            sum(self.counts[(), token] > 0 for _, token in events),
            self.totals[()],
            sum(math.log10(self.probability((), token)) for _, token in events),
            sum(math.log10(self.probability(*event)) for event in events),
        )


def quantise_probability(probability: float) -> float:
    return 10 ** -((round(math.sqrt(-math.log10(probability)) * 64) / 64) ** 2)


def assert_scores(result, rows: list[tuple], model: ReferenceNgramModel) -> None:
    def sort_scores(scores):
        return sorted(scores, key=lambda score: repr(score[:3]))

    actual_rows = result.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    ).collect()
    expected_rows = [(doc_id, *model.figures(text)) for doc_id, text, *_ in rows]
    for actual, expected in zip(
        sort_scores(map(tuple, actual_rows)), sort_scores(expected_rows), strict=True
    ):
        assert actual[:4] == expected[:4]
        assert actual[4:] == pytest.approx(expected[4:], rel=1e-9, abs=1e-9)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**62), max_size=200),
    st.lists(st.integers(0, 2**62)),
)
def test_elias_fano_access_and_search_match_sorted_array(values, extra_targets):
    values = np.sort(np.array(values, np.int64))
    sequence = EliasFano.view(EliasFano.encode(values))
    targets = np.concatenate([values, values + 1, np.array(extra_targets, np.int64)])
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    for start, end in [(0, len(values)), (len(values) // 3, len(values) // 2)]:
        expected = start + np.searchsorted(values[start:end], targets)
        assert sequence.successors(targets, start, end).tolist() == expected.tolist()


def test_elias_fano_stays_within_space_bound():
    values = np.cumsum(np.random.default_rng(0).integers(200, size=10_000))
    assert 8 * len(EliasFano.encode(values)) / len(values) < 2.1 + math.log2(
        values[-1] / len(values)
    )


@pytest.mark.parametrize("zeros", [False, True])
@pytest.mark.parametrize("density", [0, 0.001, 0.4, 0.999, 1])
def test_select_index_finds_every_bit_within_space_bound(density, zeros):
    bits = np.random.default_rng(0).random(64 * 5000) < density
    bits[20_000:40_000] = not zeros and density == 1
    select_index = SelectIndex(np.packbits(bits, bitorder="little").view("<u8"), zeros)
    assert np.array_equal(
        select_index[np.arange(select_index.total)], np.flatnonzero(bits != zeros)
    )
    assert 8 * select_index.nbytes < 1.01 * len(bits)


@pytest.mark.parametrize("largest", [0, 255, 2**24, 2**31 - 1, 2**31, 2**40, 2**63 - 1])
def test_packed_ids_round_trip(largest):
    table = np.array([[0, largest, largest // 3], [largest, 0, 0]])
    assert unpack(pack(table)).tolist() == table.tolist()


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([1, 2, MIN_PACKED_LENGTH - 1, MIN_PACKED_LENGTH, 1000]),
        min_size=1,
        max_size=12,
    )
)
def test_long_and_short_payloads_round_trip_in_any_order(lengths):
    table = np.random.default_rng(0).integers(2**40, size=(3, sum(lengths)))
    payloads = pa.record_batch(pack_payloads(table, np.array(lengths)))
    assert payloads["packed"].null_count == sum(
        length < MIN_PACKED_LENGTH for length in lengths
    )
    segments = np.hsplit(table, np.cumsum(lengths)[:-1])
    for selection in (
        slice(None),
        slice(None, None, -1),
        slice(len(lengths) // 2, None),
    ):
        assert np.array_equal(
            unpack_payloads(payloads[selection], 3), np.hstack(segments[selection])
        )


def test_count_ngrams_handles_large_ids_without_overflow():
    ngrams, counts = count_ngrams(
        np.array([[5, 1, 5], [2**40, 3, 2**40], [2**40, 2, 2**40]]), np.array([1, 2, 3])
    )
    assert (ngrams.T.tolist(), counts.tolist()) == (
        [[1, 3, 2], [5, 2**40, 2**40]],
        [2, 4],
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.tuples(*[st.sampled_from([0, 1, 7, 2**31, 2**45])] * 4),
            st.integers(1, 3),
        ),
        min_size=1,
    )
)
def test_count_ngrams_matches_counter(weighted_ngrams):
    ngrams, counts = count_ngrams(
        np.array([ngram for ngram, _ in weighted_ngrams]).T,
        np.array([count for _, count in weighted_ngrams]),
    )
    expected = Counter(ngram for ngram, count in weighted_ngrams for _ in range(count))
    assert list(
        zip(map(tuple, ngrams.T.tolist()), counts.tolist(), strict=True)
    ) == sorted(expected.items())


def test_unigram_counts_are_correct_across_lookup_table_boundary():
    first_ids = np.array(
        [0, 1, 4, LOOKUP_TABLE_IDS - 1, LOOKUP_TABLE_IDS, LOOKUP_TABLE_IDS + 9]
    )
    unigrams = Unigrams(first_ids, np.array([6, 50, 3, 2, 1, 0]))
    expected = [*np.repeat(unigrams.counts[:-1], np.diff(first_ids)), 0]
    assert unigrams.of_tokens(np.arange(unigrams.unknown + 1)).tolist() == expected


def test_job_matches_reference_and_beats_unigram_baseline_on_held_out_text(
    spark, corpus, documents
):
    def is_held_out(doc_id) -> bool:
        return doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0

    result = jobs.language_model_scores(spark, corpus)
    assert_scores(
        result,
        documents,
        ReferenceNgramModel(
            [text for doc_id, text, *_ in documents if not is_held_out(doc_id)]
        ),
    )
    assert all(row.held_out == is_held_out(row.doc_id) for row in result.collect())
    assert (
        result.where("held_out AND doc_id BETWEEN 0 AND 9000")
        .selectExpr("sum(score - base_score)")
        .first()[0]
        > 0
    )


@pytest.mark.parametrize("order", [2, 4])
def test_skewed_contexts_are_split_without_changing_scores(spark, tmp_path, order):
    rows = [
        (
            n,
            " ".join(f"of the {word}" for word in generate_text(n, 12, 300).split())
            + " ha" * 9,
        )
        for n in range(60)
    ]
    new_rows = [
        (1, "of the unseen of the ha ha ha w7"),
        (2, None),
        (3, rows[0][1].upper()),
    ]
    output = Output(spark, tmp_path)
    sizes = SizeConfig(block_bytes=2000, shard_tokens=160, waves=1)
    reference_model = ReferenceNgramModel([text for _, text in rows[:50]], order)

    documents = make_documents_df(spark, rows, clashing="learn block tokens score")
    assert_scores(
        fit_and_score(documents, col("doc_id") < 50, output, order=order, sizes=sizes),
        rows,
        reference_model,
    )
    model = NgramModel(output)
    assert_scores(
        model.score(make_documents_df(spark, new_rows), sizes),
        new_rows,
        reference_model,
    )

    shard_sizes = [path.stat().st_size for path in tmp_path.rglob("shard-*.arrow")]
    assert len(shard_sizes) == model.layout.shards > 10
    assert max(shard_sizes) < 1.5 * min(shard_sizes)
    assert (model.layout.parents >= 0).any() == (order > 2)


def test_trie_probabilities_sum_to_one_for_every_context(tmp_path):
    vocab_size, rng = 22, np.random.default_rng(0)
    ngrams, counts = count_ngrams(
        np.minimum(rng.geometric(0.2, (3, 2000)), vocab_size - 2),
        np.ones(2000, np.int64),
    )
    starts = find_node_starts(ngrams)
    uri = (tmp_path / "trie.arrow").as_uri()
    write_trie(
        uri,
        ngrams,
        starts,
        [np.add.reduceat(counts, level_starts) for level_starts in starts],
        Smoothing(),
    )

    trie, (first, second, third) = Trie(uri), np.indices([vocab_size] * 3).reshape(
        3, -1
    )
    backoffs, discounted_probs = DEQUANTIZATION_TABLE[
        trie.look_up(np.stack([second, third, third]))[:2]
    ]
    bigram_probs = discounted_probs + backoffs / vocab_size
    backoffs, discounted_probs = DEQUANTIZATION_TABLE[
        trie.look_up(np.stack([first, second, third]))[2:]
    ]
    for probabilities in (bigram_probs, discounted_probs + backoffs * bigram_probs):
        assert probabilities.reshape(-1, vocab_size).sum(axis=1) == pytest.approx(
            1, abs=0.03
        )
    assert np.count_nonzero(discounted_probs) == len(counts)


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceNgramModel([generate_text(n, 50, 20) for n in range(20)])
    tokens = [END_TOKEN, "unknown", *(f"w{n}" for n in range(20))]
    for context in [(END_TOKEN,), (END_TOKEN, "w1"), ("w2", "w3"), ("unknown", "w3")]:
        assert sum(
            model.probability(context, token) for token in tokens
        ) == pytest.approx(1, abs=0.02)


def test_duplicated_training_texts_have_lowest_perplexity_regardless_of_length(
    spark, tmp_path
):
    texts = [generate_text(n, 60 + 9 * n) for n in range(100)]
    documents = make_documents_df(spark, list(enumerate(texts + texts[::10])))
    scores = fit_and_score(
        documents, lit(True), Output(spark, tmp_path), sizes=SizeConfig(waves=1)
    ).collect()
    assert all(
        row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in scores
    )
    lowest = sorted(scores, key=lambda row: row.perplexity)[:20]
    assert {row.doc_id for row in lowest} == {*range(0, 100, 10), *range(100, 110)}


def test_scoring_distributes_blocks_evenly_across_tasks(spark, tmp_path):
    documents = make_documents_df(spark, [(n, generate_text(n, 20)) for n in range(32)])
    one_doc_per_block = SizeConfig(block_bytes=1, waves=2)
    scores = fit_and_score(
        documents, lit(True), Output(spark, tmp_path), sizes=one_doc_per_block
    )
    assert [
        pq.read_metadata(urlparse(file).path).num_rows for file in scores.inputFiles()
    ] == [2] * 16


def test_rejects_model_in_older_format(spark, tmp_path):
    Output(spark, tmp_path).note(order=3)
    with pytest.raises(MemowatchError, match="older format"):
        NgramModel(Output(spark, tmp_path))


def test_empty_training_set_makes_every_token_unknown(spark, tmp_path):
    rows = [(1, "some words"), (2, None)]
    scores = fit_and_score(
        make_documents_df(spark, rows),
        lit(None),
        Output(spark, tmp_path),
        sizes=SizeConfig(waves=1),
    )
    assert sorted(map(tuple, scores.collect())) == [
        (1, 3, 0, 0, 0.0, 0.0, 1.0),
        (2, 1, 0, 0, 0.0, 0.0, 1.0),
    ]
