"""A left join that avoids shuffling wide rows, such as pages and payloads.

A small lookup table is broadcast. For a large one, only the join keys are shuffled, each tagged with the
Parquet row range it came from (the ``stretch`` column). Matches are written as one small file per row range,
so the task that rereads those rows only needs to open that file.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, struct, xxhash64
from pyspark.sql.types import StructType

from memowatch.llm import files
from memowatch.llm.tables import create_intermediate_folder, join_lookup, materialize
from memowatch.operators.skew import is_broadcastable, join_skewed

ROWS_PER_STRETCH = 2**16


def look_up(rows: DataFrame, key: Column, table: DataFrame) -> DataFrame:
    """Left join ``rows`` to the materialized ``table``, matching ``key`` to its first column, which must be unique.

    The table's other columns replace columns of the same name, and are null for unmatched rows. If the table
    is large and ``rows`` are not read directly from Parquet files, they are materialized first.
    """
    if is_broadcastable(table):
        return join_lookup(rows, key, table, "left")
    try:
        keyed = _with_key_range(rows, key)
    except AnalysisException:
        keyed = _with_key_range(materialize(rows, "rows"), key)
    lookup = table.select(
        col(table.columns[0]).alias("key"), struct(*table.columns[1:]).alias("match")
    )
    matches = join_skewed(
        materialize(keyed.select("stretch", "key").distinct(), "keys"),
        lookup,
        ["key"],
        "left",
    )
    folder = create_intermediate_folder(rows.sparkSession, "matches").uri

    def write_matches(group: pa.Table) -> pa.Table:
        with files.created(
            f"{folder}/{group['stretch'][0]}"
        ) as stream, pa.ipc.new_stream(stream, group.schema) as writer:
            writer.write_table(group)
        return group.select(["stretch"])[:1]

    matches.groupBy("stretch").applyInArrow(write_matches, "stretch bigint").count()
    schema = StructType([keyed.schema["row"], matches.schema["match"]]).toNullable()
    joined = keyed.mapInArrow(partial(_lookup_batches, folder=folder), schema)
    return joined.withColumn("row", col("row").dropFields(*table.columns[1:])).select(
        "row.*", "match.*"
    )


def _with_key_range(rows: DataFrame, key: Column) -> DataFrame:
    file_metadata = rows.metadataColumn("_metadata")
    range_id = xxhash64(
        file_metadata["file_path"], floor(file_metadata["row_index"] / ROWS_PER_STRETCH)
    )
    return rows.select(
        struct("*").alias("row"), range_id.alias("stretch"), key.alias("key")
    )


def _lookup_batches(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    @lru_cache(1)
    def read_matches(range_id: int) -> pa.Table:
        return (
            pa.ipc.open_stream(files.read_buffer(f"{folder}/{range_id}"))
            .read_all()
            .combine_chunks()
        )

    for batch in filter(len, batches):
        range_ids = batch["stretch"].to_numpy()
        for start, end in pairwise(
            [0, *np.flatnonzero(range_ids[1:] != range_ids[:-1]) + 1, len(batch)]
        ):
            batch_slice = batch[start:end]
            matches = read_matches(range_ids[start])
            matched_values = (
                matches["match"]
                .chunk(0)
                .take(pc.index_in(batch_slice["key"], matches["key"].chunk(0)))
            )
            yield pa.record_batch({"row": batch_slice["row"], "match": matched_values})
