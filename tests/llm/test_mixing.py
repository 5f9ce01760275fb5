import math
from collections import Counter

import pytest

from memowatch.llm import jobs
from memowatch.llm.mixing import mix_corpus, compute_source_targets, with_copy_counts
from memowatch.session import create_local_dataframe
from tests.llm.corpus import (
    LOW_LIMITS_CONF,
    make_documents_df,
    uses_python_udf,
    split_words,
)

WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_allocation(sizes: dict) -> dict:
    """Allocate the word budget by weight, repeatedly capping sources over their limit and redistributing the rest."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}, {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in weights if s not in capped
        )
        targets = {
            source: words_per_weight * weight for source, weight in weights.items()
        } | capped
        if not (
            newly_capped := {
                source: 3 * size
                for source, size in sizes.items()
                if targets[source] > 3 * size
            }
        ):
            return targets
        capped |= newly_capped


@pytest.mark.parametrize("limits", [{}, LOW_LIMITS_CONF], ids=["broadcast", "shuffled"])
def test_job_matches_reference_allocation(spark, configure, corpus, documents, limits):
    configure(limits)
    sizes = Counter()
    for _, text, _, source in documents:
        sizes[source] += len(split_words(text))
    targets = compute_expected_allocation(sizes)
    result = jobs.source_mix(spark, corpus)
    rows = result.collect()
    assert Counter((row.doc_id, row.size) for row in rows) == Counter(
        (d[0], len(split_words(d[1]))) for d in documents
    )
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        rate = row.target / max(row.source_size, 1)
        assert row.taken in (math.floor(rate) * row.size, math.ceil(rate) * row.size)
        assert row.taken <= 3 * row.size
    assert any(0 < targets[source] == 3 * size for source, size in sizes.items())
    assert not uses_python_udf(result)


def test_mix_meets_targets_regardless_of_row_order(spark):
    rows = [
        (n, "two words", None, ["big", "big", "big", None, "unlisted"][n % 5])
        for n in range(10_000)
    ]
    documents = make_documents_df(spark, rows, clashing="rate copies row key size")
    targets = compute_source_targets(
        documents,
        create_local_dataframe(
            spark, [("big", 9), (None, 11), ("absent", 5)], WEIGHTS_SCHEMA
        ),
    )
    assert {row.source: row.rate for row in targets.collect()} == {
        "big": 0.75,
        None: 2.75,
        "unlisted": 0,
    }

    mixed_df = mix_corpus(documents, targets)
    assert mixed_df.columns == documents.columns
    assert dict(mixed_df.groupBy("source").count().collect()) == pytest.approx(
        {"big": 4500, None: 5500}, rel=0.03
    )
    copy_counts_df = (
        with_copy_counts(documents.repartition(7), targets)
        .where("copies > 0")
        .select("doc_id", "copies")
    )
    assert dict(mixed_df.groupBy("doc_id").count().collect()) == dict(
        copy_counts_df.collect()
    )
    assert mix_corpus(documents, targets, seed=1).exceptAll(mixed_df).count() > 0


def test_oversized_budget_caps_every_source_at_max_repeats(spark):
    documents = make_documents_df(spark, [(1, "a b c", None, "x"), (2, "d", None, "y")])
    targets = compute_source_targets(
        documents,
        create_local_dataframe(spark, [("x", 1), ("y", 1)], WEIGHTS_SCHEMA),
        budget=10,
        max_repeats=2,
    )
    assert [row.rate for row in targets.collect()] == [2, 2]
