from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, length, when

from memowatch import Output
from memowatch.errors import MemowatchError
from memowatch.llm import jobs
from memowatch.llm.manifest import (
    PROOF_PLACEHOLDER,
    Layout,
    Manifest,
    compute_root_from_proof,
)
from tests.llm.corpus import LOW_LIMITS_CONF, make_documents_df
from tests.llm.merkle import compute_expected_audit, digest
from tests.support import get_physical_plan


def make_dataset(spark, rows: list[tuple]):
    return make_documents_df(
        spark, rows, clashing="tree node position proof"
    ).withColumn("n_chars", length("text"))


def counted(audit_df) -> Counter:
    return Counter(
        (*row[:4], digest(*"".join(row.proof).split(PROOF_PLACEHOLDER)), *row[5:])
        for row in audit_df.collect()
    )


def test_job_matches_in_memory_merkle_tree(spark, corpus):
    rows = pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    result = jobs.manifest_audit(spark, corpus)
    assert Counter(map(tuple, result.collect())) == Counter(
        compute_expected_audit(rows)
    )
    assert "FlatMapCoGroupsInPandas" in get_physical_plan(result)


def test_audit_of_multi_level_tree_with_modified_rows_matches_reference(
    spark, configure, tmp_path
):
    configure(LOW_LIMITS_CONF)
    rows_per_lang = {
        None: 3,
        "": 1,
        "Z": 4,
        "a": 5,
        "é": 16,
        "Ａ": 17,
        "😀": 70,
        "b": 2,
    }
    langs = [lang for lang, count in rows_per_lang.items() for _ in range(count)]
    documents = make_dataset(
        spark,
        [(2**62 - 37 * n % 101, f"Text {n}", lang) for n, lang in enumerate(langs)],
    )
    documents = documents.withColumn(
        "doc_id", expr("IF(text = 'Text 1', NULL, doc_id + 1000 * length(text))")
    )
    manifest = Manifest.build(
        documents, Output(spark, tmp_path), Layout(fan_out=2, superblock_levels=2)
    )

    def modify_row(row: dict) -> dict:
        return row | {"source": "elsewhere"} if row["text"].endswith("1") else row

    modified_df = documents.withColumn(
        "source", when(col("text").endswith("1"), "elsewhere")
    )
    assert counted(manifest.audit(modified_df)) == Counter(
        compute_expected_audit(documents.toArrow().to_pylist(), modify_row, fan_out=2)
    )


def test_loaded_manifest_detects_modified_missing_added_and_duplicate_rows(
    spark, tmp_path
):
    unchanged_rows = [(1, "same", "en"), (2, "shared id", "en"), (5, "twice", "de")]
    original_df = make_dataset(
        spark,
        [
            *unchanged_rows,
            (2, "before", "en"),
            (3, None, "de"),
            (4, "gone", None),
            unchanged_rows[-1],
        ],
    )
    modified_df = make_dataset(
        spark, [*unchanged_rows, (2, "after", "en"), (3, "", "de"), (6, "new", "en")]
    )
    Manifest.build(original_df, Output(spark, tmp_path))
    manifest = Manifest.load(Output(spark, tmp_path))

    status_df = manifest.audit(modified_df).selectExpr(
        "doc_id", "IF(verified, 'intact', nvl2(folded_root, 'altered', 'lost'))"
    )
    expected = [
        (1, "intact"),
        (2, "altered"),
        (2, "intact"),
        (3, "altered"),
        (4, "lost"),
        (5, "intact"),
        (5, "intact"),
    ]
    assert sorted(status_df.collect()) == expected
    differences = sorted(manifest.differences(modified_df).drop("leaf").collect())
    assert differences == [
        (2, 0, 1),
        (2, 1, 0),
        (3, 0, 1),
        (3, 1, 0),
        (4, 1, 0),
        (5, 2, 1),
        (6, 0, 1),
    ]

    with_proofs_df = (
        original_df.drop("proof")
        .withColumn("leaf", manifest.layout.leaf())
        .join(manifest.proofs(), "leaf")
    )
    assert with_proofs_df.select(
        compute_root_from_proof(col("leaf"), "proof")
    ).distinct().collect() == [(manifest.root,)]


def test_single_leaf_is_root_and_empty_table_has_no_root(spark, tmp_path):
    documents = make_dataset(spark, [(None, None)])
    manifest = Manifest.build(documents, Output(spark, tmp_path))
    assert manifest.audit(documents).collect() == [
        (None, *[digest("-----")] * 3, [], digest("-----"), True)
    ]
    assert Manifest.build(documents.limit(0), Output(spark, tmp_path)).root is None
    assert Manifest.load(Output(spark, tmp_path)).proofs().isEmpty()
    with pytest.raises(MemowatchError, match="n_chars"):
        Manifest.build(documents.drop("n_chars"), Output(spark, tmp_path))
