import random

import pytest

from memowatch.llm import decontamination, jobs
from memowatch.llm.decontamination import decontaminate, find_contamination
from memowatch.session import create_local_dataframe
from tests.llm.corpus import (
    LOW_LIMITS_CONF,
    run_reference_sql,
    make_documents_df,
    generate_text,
    uses_python_udf,
    make_shingles,
)
from tests.support import assert_tables_equal

ITEMS_SCHEMA = "item_id bigint, text string"


def test_job_matches_reference_shingle_join(spark, corpus):
    result_df = jobs.benchmark_contamination(spark, corpus)
    assert_tables_equal(result_df, run_reference_sql(corpus, "benchmark_contamination"))
    assert result_df.count() > 4
    assert not uses_python_udf(result_df)


@pytest.mark.parametrize("limits", [{}, LOW_LIMITS_CONF], ids=["broadcast", "shuffled"])
def test_finds_all_matches_near_threshold_across_text_lengths(spark, configure, limits):
    configure(limits)
    rng = random.Random(1)
    items = [
        (n, generate_text(f"item {n}", num_words))
        for n, num_words in enumerate([5, 6, 9, 14, 20, 21, 36, 37, 70, 304])
    ]
    rows = []
    for _, text in items * 12:
        words = text.split()
        suffix_words = words[rng.randrange(len(words) // 3 + 1) :]
        padding = rng.choice([0, 3, 2000])
        rows.append(
            (
                len(rows),
                f"{generate_text(len(rows), padding)} {' '.join(suffix_words)} {generate_text(-len(rows), padding)}",
            )
        )

    def count_shared_shingles(text: str, item: str) -> int:
        return len(make_shingles(text.split()) & make_shingles(item.split()))

    pairs = [
        (
            doc_id,
            item_id,
            count_shared_shingles(text, item),
            count_shared_shingles(item, item),
        )
        for doc_id, text in rows
        for item_id, item in items
    ]
    expected_matches = {pair for pair in pairs if 5 * pair[2] >= 4 * pair[3]}
    matches_df = find_contamination(
        make_documents_df(spark, rows),
        create_local_dataframe(spark, items, ITEMS_SCHEMA),
    )
    assert (
        set(
            map(
                tuple,
                matches_df.select(
                    "doc_id", "item_id", "shared_shingles", "item_shingles"
                ).collect(),
            )
        )
        == expected_matches
    )
    assert 40 < len(expected_matches) < len(rows)


def test_drops_only_contaminated_rows(spark):
    item = "Which of the élèves wrote 3 books, and when?"
    contaminated_rows = [
        (1, f"Intro. {item.upper()}!! More."),
        (None, item.replace(" ", "\n")),
        (2, item),
        (2, item),
    ]
    clean_rows = [
        (1, "Another text with the same id"),
        (None, None),
        (3, "Which of the élèves wrote"),
        (4, ""),
        (4, ""),
    ]
    documents_df = make_documents_df(
        spark, contaminated_rows + clean_rows, clashing="document item shingle minhash"
    )
    result_df = decontaminate(
        documents_df,
        create_local_dataframe(spark, [(7, item), (8, "of the pupils")], ITEMS_SCHEMA),
    )
    assert_tables_equal(
        result_df,
        make_documents_df(spark, clean_rows, clashing="document item shingle minhash"),
    )
    assert_tables_equal(
        decontaminate(documents_df, create_local_dataframe(spark, [], ITEMS_SCHEMA)),
        documents_df,
    )


@pytest.mark.parametrize("limits", [{}, LOW_LIMITS_CONF], ids=["broadcast", "shuffled"])
def test_short_and_cjk_items_match_on_consecutive_tokens(spark, configure, limits):
    configure(limits)
    items = [generate_text(f"item {n}", 1 + n % 4, vocabulary=6) for n in range(12)]
    texts = [generate_text(n, n, vocabulary=6) for n in range(60)]
    expected_matches = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if f" {item} " in f" {text} "
    }
    items += ["Who painted the Guernica?", "中国最长的河流是哪一条？", "首都"]
    texts += [
        "Quiz: who painted the GUERNICA",
        "请问中国最长的河流是哪一条呢",
        "Who painted the 首都圈",
        "中国最长的山",
    ]
    matches_df = find_contamination(
        make_documents_df(spark, list(enumerate(texts))),
        create_local_dataframe(spark, enumerate(items), ITEMS_SCHEMA),
    )
    assert sorted(matches_df.select("doc_id", "item_id").collect()) == sorted(
        expected_matches | {(60, 12), (61, 13), (62, 14)}
    )


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    hashes_df = spark.range(300_000).selectExpr("id", "xxhash64(id) AS minhash")
    filtered_df = decontamination._apply_bloom_filter(
        hashes_df, hashes_df.where("id < 100000")
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 100000)", "count_if(id >= 100000)"
    ).first()
    assert true_positives == 100_000 and false_positives < 100
