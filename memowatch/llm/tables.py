"""DataFrame utilities shared by the corpus operators."""

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from memowatch.functions.text import null_to_empty
from memowatch.operators.skew import join_skewed
from memowatch.session import defaults_applied, new_folder
from memowatch.sources.storage import TempDirectory

# Small row groups, with size checks from the first row, keep reader memory bounded when rows hold megabytes.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_INTERMEDIATES: ContextVar[list[TempDirectory]] = ContextVar("intermediates")


def create_intermediate_folder(spark: SparkSession, name: str) -> TempDirectory:
    """Create a temporary folder in shared storage, which an enclosing :func:`materialize_with_cleanup` removes."""
    folder = TempDirectory(spark, name)
    _INTERMEDIATES.get([]).append(folder)
    return folder


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once and write it to shared storage. Unlike a checkpoint, the result supports column pruning."""
    return materialize_at(df, create_intermediate_folder(df.sparkSession, name).path)


def materialize_with_cleanup(build_df: Callable[[], DataFrame], name: str) -> DataFrame:
    """Materialize the result of ``build_df``, then remove its :func:`materialize` intermediates, even on failure."""
    intermediates = []
    token = _INTERMEDIATES.set(intermediates)
    try:
        df = build_df()
        return materialize_at(df, new_folder(df.sparkSession, name))
    finally:
        _INTERMEDIATES.reset(token)
        for folder in intermediates:
            folder.remove()


def materialize_at(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new ``folder`` and read it back. Spark then cleans up the upstream shuffle files."""
    with defaults_applied(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        df.write.options(**PARQUET_OPTIONS).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def uniform(*cols: Column | str) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) that depends only on ``cols``."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(2**53)


def sanitize_utf8(text: Column | str) -> Column:
    """Make text safe for Python to decode: null becomes empty, and invalid UTF-8 becomes replacement characters."""
    return make_valid_utf8(null_to_empty(text))


def row_key() -> Column:
    """Return a non-null composite key that distinguishes documents even when ids are null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, how: str
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` where ``key`` equals the lookup's first column. Handles skewed keys.

    The lookup's other columns replace those of the same name in ``df``, and no other names can collide.
    """
    key_col = f"key_{uuid.uuid4().hex}"
    value_cols = lookup_df.columns[1:]
    return join_skewed(
        df.withColumn(key_col, key).drop(*value_cols),
        lookup_df.toDF(key_col, *value_cols),
        [key_col],
        how,
    ).drop(key_col)


def filter_by_keep_flags(documents: DataFrame, flags: DataFrame) -> DataFrame:
    """Filter by ``flags``, which has ``row_key`` and ``kept`` for every row. Repeated rows are deduplicated."""
    per_key = flags.groupBy("row_key").agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    affected_keys = materialize(per_key.where("NOT kept OR rows > 1"), "duplicates")
    unaffected = join_lookup(
        documents, row_key(), affected_keys.select("row_key"), "left_anti"
    )
    duplicate_keys = affected_keys.where("kept").select("row_key")
    if duplicate_keys.isEmpty():
        return unaffected
    deduplicated = join_lookup(
        documents, row_key(), duplicate_keys, "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return unaffected.union(deduplicated)
