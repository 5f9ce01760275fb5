"""Build training shards from raw documents: ``spark-submit corpus_pipeline.py <folder of tables> <output folder>``.

Each stage takes the session, the previous stage's output, and the input table directory. Its result
is materialized as Parquet and read back, so losing an executor never recomputes an earlier stage. Every
stage reads texts without truncation, passes extra columns through, and returns empty output for empty input.
"""

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from memowatch import Output, build_session
from memowatch.llm.decontamination import decontaminate
from memowatch.llm.jobs import NUM_SHARDS, default_targets, read_table
from memowatch.llm.language_id import drop_rejected, train_identifier
from memowatch.llm.mixing import mix_corpus
from memowatch.llm.near_duplicates import drop_near_duplicates
from memowatch.llm.sharding import assign_shards, write_shards
from memowatch.llm.tables import materialize_with_cleanup


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop those it cannot confidently classify.

    Null texts and texts without letters are dropped. Unlabelled rows are classified like any other, and
    duplicates get the same result. With fewer than two training languages, every text with a letter is kept.
    """
    return drop_rejected(docs, train_identifier(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null ids sort last, duplicate rows are kept once, and null and blank texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, regardless of item or document length.

    Texts and items without words never match, so an empty benchmark keeps every row.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source's documents to reach its target share of the word count.

    Null is treated as its own source, a null text has zero words, and identical rows are sampled equally often.
    """
    return mix_corpus(docs, default_targets(docs))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and ``slot`` so that every shard matches the overall corpus mixture.

    Every row gets a unique position, including duplicates and rows with nulls. Existing columns with
    these names are overwritten.
    """
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, keeping each stage's result but not its intermediate tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    session = build_session()
    write_shards(run(session, sys.argv[1]), Output(session, sys.argv[2]))
