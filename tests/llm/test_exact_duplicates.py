from itertools import batched

import pytest

from memowatch.llm import jobs
from memowatch.llm.exact_duplicates import (
    build_chunk_recipes,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import (
    LOW_LIMITS_CONF,
    run_reference_sql,
    make_documents_df,
    generate_text,
)
from tests.support import assert_tables_equal


def chunk_texts(spark, texts: list[str], name_bytes: int) -> list[list[bytes]]:
    chunks_df, recipes_df = build_chunk_recipes(
        make_documents_df(spark, list(enumerate(texts))), name_bytes
    )
    chunks_by_id = dict(chunks_df.collect())
    return [
        [chunks_by_id[bytes(chunk_id)] for chunk_id in batched(row.recipe, name_bytes)]
        for row in sorted(recipes_df.collect())
    ]


@pytest.mark.parametrize("limits", [{}, LOW_LIMITS_CONF], ids=["broadcast", "shuffled"])
def test_job_matches_reference_group_by_full_text(spark, configure, corpus, limits):
    configure(limits)
    assert_tables_equal(
        jobs.exact_duplicate_groups(spark, corpus),
        run_reference_sql(corpus, "exact_duplicate_groups"),
    )


def test_chunking_round_trips_and_is_stable_under_insertion(spark):
    texts = [
        generate_text("long", 300_000),
        "a new start " + generate_text("long", 300_000),
        "é" * 30_000,
        "",
        "short",
    ]
    chunked_texts = chunk_texts(spark, texts, name_bytes=16)
    assert [b"".join(chunks).decode() for chunks in chunked_texts] == texts
    assert len(chunked_texts[0]) > 500
    assert len(set(chunked_texts[1]) - set(chunked_texts[0])) <= 2


def test_resolves_chunk_hash_collisions(spark):
    texts = [f"text {n}" for n in range(28)]
    assert chunk_texts(spark, texts, name_bytes=1) == [
        [text.encode()] for text in texts
    ]


def test_scans_input_once_and_returns_every_duplicate_row(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    documents_df = spark.range(900, numPartitions=3).selectExpr(
        "greatest(id, 599) AS doc_id", "string(doc_id) AS text"
    )
    result_rows = find_exact_duplicates(
        documents_df.mapInArrow(count_rows, documents_df.schema)
    ).collect()
    assert rows_read.value == len(result_rows) == 900
    assert sorted(row.doc_id for row in result_rows if row.kept) == list(
        range(599, 900)
    )
    assert [row.group_size for row in result_rows if row.doc_id == 599] == [600] * 600


def test_deduplication_keeps_one_row_per_text(spark):
    unique_rows = [
        (3, "Same"),
        (5, None),
        (6, "É"),
        (7, "é"),
        (7, "same "),
        (None, "alone"),
    ]
    duplicate_rows = [(3, "Same"), (1, "sAME"), (None, "same"), (4, "")]
    result_df = drop_exact_duplicates(
        make_documents_df(
            spark, unique_rows + duplicate_rows, clashing="recipe kept row_no"
        )
    )
    assert_tables_equal(
        result_df, make_documents_df(spark, unique_rows, clashing="recipe kept row_no")
    )
