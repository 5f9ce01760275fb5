"""Jobs that run the corpus operators on a folder containing the ``documents``, ``pages`` and ``benchmark`` tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    explode,
    expr,
    isnull,
    length,
    lit,
    replace,
    sha2,
)

from memowatch.errors import ModelError
from memowatch.functions.text import null_to_empty
from memowatch.llm import quality, quality_rules, token_alignment, warc
from memowatch.llm.byte_tokenizers import TokenizerPair
from memowatch.llm.decontamination import find_contamination
from memowatch.llm.exact_duplicates import find_exact_duplicates
from memowatch.llm.html_extraction import extract_main_text
from memowatch.llm.language_id import identify_languages, train_identifier
from memowatch.llm.language_model import fit_and_score
from memowatch.llm.manifest import PROOF_PLACEHOLDER, Manifest
from memowatch.llm.mixing import (
    assign_cyclic_weights,
    compute_source_targets,
    with_copy_counts,
)
from memowatch.llm.near_duplicates import cluster_near_duplicates
from memowatch.llm.sharding import assign_shards
from memowatch.llm.tables import materialize
from memowatch.llm.url_filter import apply_url_rules
from memowatch.sources.storage import Output

SOURCE_WEIGHTS = (1, 2, 3)
NUM_SHARDS = 8
TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
# Default URL policy, as (host, path, verdict) tuples.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, is ``fold``. Null ids match every fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == fold, lit(True))


def default_targets(documents: DataFrame) -> DataFrame:
    """Return targets for a corpus-sized mix, with source weights cycling 1, 2, 3 and at most three repetitions."""
    return compute_source_targets(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    )


def language_model_scores(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit a trigram model on the corpus, save it to ``output`` and return each document's log10 probability.

    A tenth of the documents are ``held_out`` from training; their scores measure performance on unseen text.
    """
    held_out = in_fold(0, 10)
    scores = fit_and_score(
        read_table(spark, folder, "documents"),
        ~held_out,
        Output.at(spark, output, "ngram-model"),
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents containing at least 80% of a benchmark item's five-word shingles, with the matched item.

    Items shorter than five words must appear in full.
    """
    return find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and edge count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``size`` in words, its source's size and ``target``, and the words ``taken`` for the mix."""
    documents = read_table(spark, folder, "documents")
    mix_plan = with_copy_counts(documents, default_targets(documents))
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def archive_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives at ``output``, deduplicating payloads, and return the record metadata.

    For a revisit record, ``refers_to`` is the page with the original response.
    """
    records = warc.deduplicate_records(
        warc.build_response_records(read_table(spark, folder, "pages"))
    )
    archives = warc.write_archives(records, Output.at(spark, output, "archives"))
    headers = warc.resolve_revisits(
        materialize(warc.read_archives(spark, archives, payloads=False), "headers")
    )
    return headers.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` third and saved to ``output``."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(1, 3)
    model = train_identifier(documents.where(~held_out))
    if output:
        model.save(Output(spark, output))
    predictions = identify_languages(documents, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host and path, the longest matching rule in ``URL_RULES``, and the allow/block verdict."""
    rules = spark.range(1, numPartitions=1).select(
        explode(lit([list(rule) for rule in URL_RULES])).alias("rule")
    )
    rules = rules.selectExpr("rule[0] AS host", "rule[1] AS path", "rule[2] AS verdict")
    return apply_url_rules(read_table(spark, folder, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def document_shards(
    spark: SparkSession, folder: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Return each document's shard, slot, size (UTF-8 bytes plus a separator) and checksum.

    The sharding strategy (``law``) is ``rows``: shards have equal row counts. Adding a shard recomputes all
    shard boundaries, so ``grown_shard`` is null.
    """
    text_bytes = null_to_empty("text").cast("binary")
    size = (length(text_bytes).cast("long") + 1).alias("size")
    checksum = crc32(text_bytes).alias("text_crc32")
    sharded = assign_shards(
        read_table(spark, folder, "documents"),
        shards,
        keep=["doc_id", size, checksum, "source"],
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, ignoring ASCII case."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def default_tokenizers(folder: str | None = None) -> TokenizerPair:
    """Load ``TOKENIZER_FILES`` from ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ModelError("name the folder of the tokenizers, or set TOKENIZER_DIR")
    return TokenizerPair.load(*(Path(folder) / name for name in TOKENIZER_FILES))


def tokenizer_alignment(
    spark: SparkSession,
    folder: str,
    tokenizers: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and add a digest of its alignment groups.

    The digest is empty for a text without tokens. Corpus-wide counts of linked token ids are written to ``output``.
    """
    tokenizer_pair = default_tokenizers(tokenizers)
    encoded = token_alignment.encode_both(
        read_table(spark, folder, "documents"), tokenizer_pair
    )
    link_counts = Output.at(spark, output, "token-links").write(
        token_alignment.count_token_links(encoded, tokenizer_pair)
    )
    aligned = token_alignment.align_documents(encoded, link_counts, tokenizer_pair)
    return aligned.withColumn(
        "groups_sha256", expr("IF(groups = '', '', sha2(groups, 256))")
    ).drop("groups")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics with ``base_failed`` (too short or repetitive) and ``kept`` flags.

    Metrics are computed for every document anyway, so rules that depend only on them add little cost to the cascade.
    """
    documents = read_table(spark, folder, "documents")
    rule_input = quality.build_rule_input(measured=True)
    too_short, repetitive = (
        rule.rejects(rule_input) for rule in quality_rules.BASE_RULES
    )
    passes_rules = isnull(
        quality.first_failed_rule(
            rule_input, quality.plan_cascade(documents, measured=True)
        )
    )
    return quality.with_quality_metrics(documents).select(
        "doc_id",
        *quality_rules.QUALITY_METRICS,
        (too_short | repetitive).alias("base_failed"),
        passes_rules.alias("kept"),
    )


def manifest_audit(
    spark: SparkSession,
    folder: str,
    copy: DataFrame | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the documents' Merkle manifest to ``output`` and verify ``copy`` (by default, the documents) against it.

    Returns one row per document. ``proof_sha256`` is the hash of the sibling nodes on its path to the root.
    """
    documents = read_table(spark, folder, "documents")
    manifest = Manifest.build(documents, Output.at(spark, output, "manifest"))
    proof_digest = sha2(
        replace(array_join("proof", ""), lit(PROOF_PLACEHOLDER)), 256
    ).alias("proof_sha256")
    audited = manifest.audit(documents if copy is None else copy)
    return audited.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )
