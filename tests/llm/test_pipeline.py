import re
from collections import Counter
from functools import partial

from pyspark import TaskContext

import corpus_pipeline
from memowatch.llm import jobs
from memowatch.llm.tables import materialize
from memowatch.session import run_concurrently
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, sample

JOBS = [
    jobs.language_model_scores,
    jobs.benchmark_contamination,
    jobs.near_duplicate_classes,
    jobs.source_mix,
    jobs.archive_pages,
    jobs.document_languages,
    jobs.url_verdicts,
    jobs.document_shards,
    jobs.exact_duplicate_groups,
    jobs.page_texts,
    jobs.tokenizer_alignment,
    jobs.document_quality,
    jobs.manifest_audit,
    corpus_pipeline.run,
]


def rows_of(job, spark, folder: str) -> int:
    return job(spark, folder).toArrow().num_rows


def test_empty_tables_produce_empty_results(spark, empty_corpus):
    assert run_concurrently(
        spark, *(partial(rows_of, job, spark, empty_corpus) for job in JOBS)
    ) == [0] * len(JOBS)


def test_jobs_tolerate_invalid_utf8_and_task_retries(spark, tmp_path, monkeypatch):
    # Synthetic text with deliberately invalid UTF-8 bytes.
    invalid_utf8_expr = "concat('<p>caf', string(X'E9FF'), ' au lait for two, please')"
    columns = [f"id AS {name}_id" for name in ("doc", "page", "item")] + [
        "string(id % 2) AS lang",
        "'a' AS source",
    ]
    columns += [
        "id AS n_chars",
        *(f"{invalid_utf8_expr} AS {name}" for name in ("text", "html", "url")),
    ]
    input_df = spark.range(4, numPartitions=2).selectExpr(*columns)

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("task lost for the test")

    for module in (jobs, corpus_pipeline):
        monkeypatch.setattr(
            module,
            "read_table",
            lambda *_: input_df.mapInArrow(fail_first_attempt, input_df.schema),
        )
    counts = run_concurrently(
        spark, *(partial(rows_of, job, spark, str(tmp_path)) for job in JOBS)
    )
    # Every document is also a benchmark item, so the pipeline drops them all.
    assert counts == [4, 16, *[4] * 11, 0]


def test_each_stage_removes_its_injected_rows(spark, corpus):
    english_texts = [
        text
        for _, text, lang, _ in sample("documents")
        if lang == "en" and len(text) > 3000
    ]
    new_texts = [" ".join(re.findall(r"\w+", text)[::-1]) for text in english_texts[:2]]
    injected_rows = [
        (5001, new_texts[0]),
        (5002, new_texts[0]),
        (5003, new_texts[0] + " and a new ending"),
        (5004, f"{new_texts[1]} {sample('benchmark')[0][1]}"),
        (5005, "Съешь же ещё этих мягких булок, да выпей чаю."),
    ]
    rows = sample("documents") + EDGE_CASE_DOCUMENTS + injected_rows
    docs = make_documents_df(
        spark, rows, clashing="score kept document rate row position"
    )
    columns = docs.columns
    ids_by_stage = [Counter(row[0] for row in rows)]
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus), name)
        assert docs.columns == columns + (
            ["shard", "slot"] if name == "sharding" else []
        )
        ids_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )

    input_ids, language_filtered, deduplicated, decontaminated, mixed, sharded = (
        ids_by_stage
    )
    assert {5005, 9001, 9002, 9003, 9004} <= set(input_ids - language_filtered)
    assert sum(
        row[0] in language_filtered for row in sample("documents")
    ) >= 0.99 * len(sample("documents"))
    assert {5002, 5003} <= set(language_filtered - deduplicated)
    assert 5004 in deduplicated - decontaminated and 5001 in decontaminated
    assert set(mixed) <= set(decontaminated) and max(
        mixed[row[0]] for row in sample("documents")
    ) in (2, 3)
    assert sharded == mixed
