import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from memowatch.errors import MemowatchError
from memowatch.llm import jobs, neighbourhoods
from memowatch.llm.chosen_path import SearchConfig
from memowatch.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from memowatch.llm.shingle_sets import ShingleSets
from tests.llm.corpus import (
    LOW_LIMITS_CONF,
    make_documents_df,
    generate_text,
    make_shingles,
    split_words,
)
from tests.support import assert_tables_equal


def find_duplicates_brute_force(rows: list[tuple]) -> Counter:
    word_lists = [split_words((row[1] or "").lower()) for row in rows]
    shingle_sets = [make_shingles(words) or {tuple(words)} for words in word_lists]

    def is_similar(a: set, b: set) -> bool:
        return 9 * len(a & b) >= 4 * (len(a) + len(b))

    adjacency = [
        {i for i, b in enumerate(shingle_sets) if is_similar(a, b)}
        for a in shingle_sets
    ]
    result = Counter()
    for (doc_id, *_), neighbours in zip(rows, adjacency, strict=True):
        members = neighbours
        while (
            expanded := set().union(*(adjacency[member] for member in members))
        ) != members:
            members = expanded
        ids = [rows[member][0] for member in members if rows[member][0] is not None]
        result[doc_id, min(ids, default=None), len(members), len(neighbours) - 1] += 1
    return result


def counted(clusters_df) -> Counter:
    return Counter(
        map(
            tuple,
            clusters_df.select("doc_id", "class_id", "class_size", "n_links").collect(),
        )
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_job_matches_brute_force(spark, corpus, documents):
    assert counted(
        jobs.near_duplicate_classes(spark, corpus)
    ) == find_duplicates_brute_force(documents)


def test_link_counts_are_exact_for_groups_much_larger_than_bucket_size(spark):
    variants = [
        apply_random_edits(generate_text("crowd", 150), 1 + n % 3, n)
        for n in range(150)
    ]
    templated = [
        f"{generate_text('template', 40)} {generate_text(n, 40)}" for n in range(80)
    ]
    chain = [
        " ".join(generate_text("chain", 400).split()[8 * n : 8 * n + 100])
        for n in range(30)
    ]
    rows = [
        *enumerate(variants + variants[:10] + templated + chain),
        *enumerate(variants[:4]),
    ]
    assert counted(
        cluster_near_duplicates(
            make_documents_df(spark, rows), SearchConfig(bucket_sets=40)
        )
    ) == find_duplicates_brute_force(rows)


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    captured_dfs = []
    original_compare = neighbourhoods._compared
    monkeypatch.setattr(
        neighbourhoods,
        "_compared",
        lambda df, config: captured_dfs.append(df) or original_compare(df, config),
    )
    rows = [
        (n, apply_random_edits(generate_text("crowd", 150), 1, n)) for n in range(3000)
    ]
    assert counted(cluster_near_duplicates(make_documents_df(spark, rows))) == Counter(
        (n, 0, 3000, 2999) for n in range(3000)
    )
    assert [df.count() for df in captured_dfs] == [0]


def test_long_revision_chain_replicates_each_text_to_few_tiles(spark, monkeypatch):
    captured_dfs = []
    original_compare = neighbourhoods._compared
    monkeypatch.setattr(
        neighbourhoods,
        "_compared",
        lambda df, config: captured_dfs.append(df) or original_compare(df, config),
    )
    words = generate_text("chain", 40_000).split()
    chain_length = 4000
    rows = [(n, " ".join(words[8 * n : 8 * n + 100])) for n in range(chain_length)]
    expected = Counter(
        (n, 0, chain_length, 1 if n in (0, chain_length - 1) else 2)
        for n in range(chain_length)
    )
    assert (
        counted(
            cluster_near_duplicates(
                make_documents_df(spark, rows), SearchConfig(bucket_sets=40)
            )
        )
        == expected
    )
    # The chain spans 100 blocks (tile sides), but each text is likely to be similar to only two others in each direction.
    assert captured_dfs[0].count() < 4.5 * chain_length


def test_pairs_at_threshold_reach_target_recall(spark):
    at_threshold = [
        generate_text(f"at {n}", num_words)
        for n in range(500)
        for num_words in (104, 84)
    ]
    below_threshold = [
        generate_text(f"below {n}", num_words)
        for n in range(100)
        for num_words in (104, 83)
    ]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, list(enumerate(at_threshold + below_threshold)))
    )
    matched_ids = [row.doc_id for row in clusters_df.where("n_links > 0").collect()]
    assert max(matched_ids) < len(at_threshold)
    assert len(matched_ids) >= 0.99 * len(at_threshold)


def test_keeps_one_row_per_cluster_without_broadcast_joins(spark, configure):
    configure(LOW_LIMITS_CONF)
    text = generate_text("kept", 200)
    conflicting_columns = "row_key kept class_id set_key"
    expected_rows = [
        (1, text),
        (2, None),
        (1, generate_text("same id", 50)),
        (None, generate_text("no id", 50)),
        (3, "a b"),
    ]
    duplicate_rows = [
        (1, text),
        (None, text),
        *[(n, apply_random_edits(text, 1, n)) for n in range(5, 12)],
        (4, " "),
        (5, "A  b"),
    ]
    result = drop_near_duplicates(
        make_documents_df(spark, duplicate_rows + expected_rows, conflicting_columns)
    )
    assert_tables_equal(
        result, make_documents_df(spark, expected_rows, conflicting_columns)
    )


def test_minhash_agreement_estimates_jaccard_similarity():
    texts = [generate_text(n, num_words) for n in range(200) for num_words in (104, 64)]
    minhashes = ShingleSets.of(pa.array(texts), 5).minhashes(seed=0)
    agreement = (minhashes[::2] == minhashes[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.6, abs=0.01)
    assert agreement.std() == pytest.approx(np.sqrt(0.6 * 0.4 / 128), rel=0.2)


def test_run_count_increases_with_depth_and_target_recall():
    assert (
        SearchConfig(recall=0.9).runs(3)
        < SearchConfig().runs(3)
        < SearchConfig().runs(10)
    )
    assert (SearchConfig(threshold=1).runs(10), SearchConfig(threshold=1).radius) == (
        1,
        0,
    )
    with pytest.raises(MemowatchError):
        SearchConfig(recall=1)
