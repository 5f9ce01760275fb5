import re
import zlib
from dataclasses import replace

import numpy as np
import pytest

from memowatch import Output
from memowatch.llm import jobs, language_id
from memowatch.llm.language_id import (
    LanguageIdentifier,
    drop_rejected,
    identify_languages,
    train_identifier,
)
from tests.llm.corpus import make_documents_df, sample
from tests.support import MEDIUM, assert_tables_equal, get_physical_plan


def is_held_out(doc_id) -> bool:
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def model(spark) -> LanguageIdentifier:
    return train_identifier(
        jobs.read_table(spark, MEDIUM, "documents").where("doc_id < 600")
    )


def test_job_identifies_language_of_held_out_documents(spark, corpus, documents):
    rows = jobs.document_languages(spark, corpus).collect()
    true_labels = {row[0]: row[2] for row in sample("documents")}
    assert len(rows) == len(documents)
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1 for row in rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in true_labels
            ]
        )
        > 0.97
    )
    undetermined_rows = [
        (row.doc_id, row.score, row.rejected) for row in rows if row.lang_pred == "und"
    ]
    assert set(undetermined_rows) == {
        (doc_id, 0, True) for doc_id in (9001, 9002, 9003, 9004, None)
    }


def test_scores_are_calibrated_on_short_texts(spark, model):
    held_out_df = jobs.read_table(spark, MEDIUM, "documents").where(
        "doc_id >= 600 AND length(text) > 400"
    )
    snippets_df = held_out_df.selectExpr(
        "lang",
        "explode(transform(sequence(0, 8), n -> substr(text, 40 * n, 9))) AS text",
    )
    predictions_df = identify_languages(snippets_df, model)
    predictions_df = predictions_df.selectExpr(
        "score > 0.85 AS sure", "score", "int(lang = lang_pred) AS right"
    )
    confidence_bins = predictions_df.groupBy("sure").avg("score", "right").collect()
    assert len(confidence_bins) == 2
    assert all(
        abs(mean_score - accuracy) < 0.1 for _, mean_score, accuracy in confidence_bins
    )


def test_rejects_unknown_scripts_and_scores_full_text(spark, model):
    text_by_language = {
        lang: text for _, text, lang, _ in sample("documents") if len(text) > 2000
    }
    accepted_rows = [
        (1, text_by_language["en"] + text_by_language["de"] * 200),
        *[(None, text_by_language["fr"])] * 2,
    ]
    rejected_rows = [
        (2, "Съешь же ещё этих мягких булок, да выпей чаю. " * 20),
        (3, "天地玄黄宇宙洪荒"),
        (4, None),
        (5, "1 2"),
    ]
    documents_df = make_documents_df(
        spark, accepted_rows + rejected_rows, clashing="score rejected row"
    )
    assert_tables_equal(
        drop_rejected(documents_df, model),
        make_documents_df(spark, accepted_rows, clashing="score rejected row"),
    )
    assert get_physical_plan(drop_rejected(documents_df, model)).count("guess(") == 1
    assert (
        identify_languages(documents_df, model).where("doc_id = 1").first().lang_pred
        == "de"
    )


def test_training_is_row_order_independent_and_model_round_trips(
    spark, model, tmp_path
):
    shuffled_df = (
        jobs.read_table(spark, MEDIUM, "documents").where("doc_id < 600").repartition(5)
    )
    train_identifier(shuffled_df.drop("doc_id", "source")).save(Output(spark, tmp_path))
    loaded_model = LanguageIdentifier.load(Output(spark, tmp_path))
    assert loaded_model.languages.tolist() == ["de", "en", "es", "fr"]
    assert np.array_equal(loaded_model.embeddings, model.embeddings)


@pytest.mark.parametrize(
    ("label", "answer"), [(None, ("und", 0, False)), ("xx", ("xx", 1, False))]
)
def test_model_with_fewer_than_two_languages_accepts_text_with_letters(
    spark, label, answer
):
    documents_df = make_documents_df(spark, [(1, "some text", label)])
    predictions_df = identify_languages(documents_df, train_identifier(documents_df))
    assert (
        tuple(predictions_df.select("lang_pred", "score", "rejected").first()) == answer
    )


def test_duplicate_texts_do_not_affect_training(spark):
    documents_df = jobs.read_table(spark, MEDIUM, "documents").select("lang", "text")
    duplicates_df = spark.range(1_000_000).selectExpr(
        "'de'", "'Die Seite wurde nicht gefunden.'"
    )
    baseline_model, duplicates_model = (
        train_identifier(documents_df.union(extra_df), 2000)
        for extra_df in (duplicates_df.limit(1), duplicates_df)
    )
    assert np.array_equal(
        baseline_model.embeddings, duplicates_model.embeddings
    ) and np.array_equal(baseline_model.calibration, duplicates_model.calibration)


@pytest.mark.parametrize("excerpts", [1, 33, 200_000])
def test_training_batches_include_every_excerpt_equally_often(excerpts):
    usage_counts = np.bincount(
        np.concatenate(
            language_id._shuffled_batches(excerpts, np.random.default_rng(0))
        )
    )
    assert (
        len(usage_counts) == excerpts
        and usage_counts.min() == usage_counts.max() >= language_id.EPOCHS
    )


def test_excerpt_length_limit_is_optional(spark):
    training_df = make_documents_df(spark, [(1, "long text " * 2000, "en")]).select(
        "lang", "text"
    )
    truncated, untruncated = (
        language_id._sample_excerpts(training_df, 100, 0, max_length)[
            "excerpt"
        ].to_pylist()
        for max_length in (64, None)
    )
    assert max(map(len, truncated)) <= 64 and max(map(len, untruncated)) > 5000


def predict_language_reference(
    text: str, model: LanguageIdentifier
) -> tuple[str, float]:
    buckets = []
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        for start in range(len(word) + 1):
            ngram_hash = 0
            for length, character in enumerate(f" {word} "[start : start + 5], 1):
                ngram_hash = (
                    (ngram_hash ^ ngram_hash >> 15 ^ ord(character))
                    * 0x9E3779B1
                    % 2**32
                )
                buckets += [ngram_hash >> 14] if (start, length) != (0, 1) else []
    logit_scale, length_exponent = model.calibration
    logits = model.embeddings[:, buckets].mean(axis=1, dtype=float) @ model.weights
    exp_logits = np.exp(
        (logits - logits.max())
        * logit_scale
        * min(len(buckets) / 2560, 1) ** length_exponent
    )
    return model.languages[exp_logits.argmax()], exp_logits.max() / exp_logits.sum()


def test_predictions_match_reference_and_ties_resolve_to_first_language(spark, model):
    texts = [
        text[: 6 + n**2] for n, (_, text, *_) in enumerate(sample("documents")[:60])
    ] + ["玄"]
    predictions = (
        identify_languages(make_documents_df(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    for row in predictions:
        expected_language, expected_score = predict_language_reference(row.text, model)
        assert (row.lang_pred, row.score) == (
            expected_language,
            pytest.approx(expected_score, abs=1e-4),
        )
    untrained_model = replace(model, embeddings=np.zeros_like(model.embeddings))
    tied_prediction = identify_languages(
        make_documents_df(spark, [(1, "any")]), untrained_model
    ).first()
    assert (
        tied_prediction.lang_pred,
        tied_prediction.score,
        tied_prediction.rejected,
    ) == ("de", 0.25, True)
