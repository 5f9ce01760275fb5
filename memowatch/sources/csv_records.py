"""Split CSV files into records consistently, regardless of file size or Spark's input splits.

A quote opens a quoted field only at the start of a field. A record continues past a line break only if its
open field is properly closed later; otherwise its first line is a record by itself and parsing restarts on
the next line.

Lines are classified during the scan. Each *block* of lines is summarized for every possible parser state, the
actual states are propagated through each file's summaries, and the blocks are then split into records. The
summaries include each block's boundary records, which may be a header or span adjacent blocks, and only
those are shuffled. Files are therefore scanned twice, unless a very long boundary record requires another scan.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby, pairwise, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from memowatch.functions.csv_fields import has_unclosed_quote, is_complete_record
from memowatch.operators.skew import is_broadcastable
from memowatch.session import checkpoint, defaults_applied
from memowatch.sources.storage import Folder, literal

# A task holds one block in memory at a time, with the file path repeated on every line. Blocks are therefore capped
# at a few Arrow batches regardless of split size, even for compressed files, which Spark cannot split.
LINES_PER_BLOCK = 2**15
# Each state is (the block starts inside a record, later lines would close a field that the block leaves open).
PARSER_STATES = list(product([False, True], repeat=2))
LINE_KINDS = ["opens", "goes_on", "closes"]
BLOCK_SUMMARY_SCHEMA = """block bigint, file_name string, place array<bigint>,
    closes boolean, ends array<boolean>, starts array<bigint>, firsts array<binary>, lasts array<binary>"""
LONGEST_SUMMARISED_RECORD = 4096
RECORD_FRAGMENT_TYPE = pa.struct({"record_no": pa.int64(), "record": pa.binary()})
BLOCK_STATE_SCHEMA = pa.schema(
    dict.fromkeys(["block", "state", "first_record"], pa.int64())
    | {
        "file_name": pa.string(),
        "place": pa.list_(pa.int64()),
        "pieces": pa.list_(RECORD_FRAGMENT_TYPE),
    }
)


class CsvRecords:
    """Raw CSV records with columns ``file_name``, zero-based ``record_no`` and the unparsed ``record``.

    ``path`` is a list of files, a file or a directory, all treated as literal paths; otherwise it is a glob
    pattern. Duplicate paths in a list are read once.
    """

    def __init__(self, spark: SparkSession, path: str | list[str]):
        self._lines = _classified_lines(spark, path)
        summaries = self._lines.mapInArrow(
            _summarize_blocks, BLOCK_SUMMARY_SCHEMA
        ).groupBy("file_name")
        states_df = checkpoint(
            summaries.applyInArrow(
                _propagate_block_states, from_arrow_schema(BLOCK_STATE_SCHEMA)
            )
        )
        self._states = states_df.select("block", "state", "first_record")
        self._few_blocks = is_broadcastable(self._states)
        fragments_df = states_df.selectExpr("file_name", "place", "inline(pieces)")
        fragments_df = fragments_df.withColumn("record", col("record").cast("string"))
        if not (oversized_df := states_df.where("pieces IS NULL")).isEmpty():
            fragments_df = fragments_df.union(
                self._cut(oversized_df.select(self._states.columns), at_edges=True)
            )
        merged_record = array_join(
            sort_array(collect_list(struct("place", "record")))["record"], "\n"
        )
        reassembled_df = fragments_df.groupBy("file_name", "record_no").agg(
            merged_record.alias("record")
        )
        self._edges = checkpoint(_strip_line_ending(reassembled_df))

    @property
    def headers(self) -> DataFrame:
        return self._edges.where("record_no = 0")

    @property
    def all(self) -> DataFrame:
        return _strip_line_ending(self._cut(self._states, at_edges=False)).union(
            self._edges
        )

    def _cut(self, states_df: DataFrame, at_edges: bool) -> DataFrame:
        if self._few_blocks:
            lines_df = self._lines.join(broadcast(states_df), "block")
        else:
            lines_df = (
                self._lines.join(states_df, "block")
                .repartition("block")
                .sortWithinPartitions("block", "line")
            )
        schema = (
            "file_name string, place array<bigint>, record_no bigint, record string"
        )
        return lines_df.mapInArrow(
            lambda batches: _extract_records(batches, at_edges), schema
        )


@contextmanager
def csv_records(spark: SparkSession, path: str | list[str]) -> Iterator[CsvRecords]:
    """Yield the records. Materialize them inside the context, which keeps input splits stable as executors scale."""
    with defaults_applied(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    ):
        yield CsvRecords(spark, path)


def read_csv_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read and checkpoint all raw records from CSV files of any layout."""
    with csv_records(spark, path) as records:
        return checkpoint(records.all)


def _classified_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read lines, flagging whether each ``opens`` a quoted field, or continues (``goes_on``) or ``closes`` one."""
    line = col("value")
    has_quote = col("value").contains('"')
    continuation = concat(lit('"'), line)
    patterns = (
        sorted(set(map(literal, path)))
        if isinstance(path, list)
        else Folder(spark, path).pattern
    )
    lines_df = spark.read.text(patterns, lineSep="\n").select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        (has_quote & has_unclosed_quote(line)).alias("opens"),
        (~has_quote | has_unclosed_quote(continuation)).alias("goes_on"),
        (has_quote & is_complete_record(continuation)).alias("closes"),
        line,
    )
    return lines_df.withColumn(
        "block", expr(f"xxhash64(file_name, split, line DIV {LINES_PER_BLOCK})")
    )


def _strip_line_ending(records: DataFrame) -> DataFrame:
    record = expr(
        r"IF(endswith(record, '\r'), left(record, length(record) - 1), record) AS record"
    )
    return records.select("file_name", "record_no", record)


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, pa.Table]]:
    """Yield ``(metadata, lines)`` for each block, taking the metadata from its first line."""

    def iter_batch_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            block_ids = batch["block"].to_numpy()
            for start, end in pairwise(
                [
                    0,
                    *np.flatnonzero(block_ids[1:] != block_ids[:-1]) + 1,
                    len(block_ids),
                ]
            ):
                yield block_ids[start], batch[start:end]

    for _, batch_slices in groupby(iter_batch_slices(), itemgetter(0)):
        lines = pa.Table.from_batches(batch_slice for _, batch_slice in batch_slices)
        metadata = {
            name: lines[name][0].as_py()
            for name in lines.column_names
            if name != "value"
        }
        yield metadata | {"place": [metadata["split"], metadata["line"]]}, lines


def _find_record_starts(
    lines: pa.Table, in_record: bool, closed_later: bool
) -> np.ndarray:
    """Return a mask of the lines that start a record, with an extra entry for the line after the block."""
    opens, continues, closes = (lines[kind].to_numpy() for kind in LINE_KINDS)
    stop_indices = np.append(np.flatnonzero(~continues), len(lines))
    span_starts = np.flatnonzero(np.append(in_record, opens)) - 1
    span_ends = stop_indices[np.searchsorted(stop_indices, span_starts, side="right")]
    is_closed = np.append(closes, closed_later)[span_ends]
    starts = np.ones(len(lines) + 1, bool)
    for first, last in zip(
        span_starts[is_closed].tolist(), span_ends[is_closed].tolist(), strict=True
    ):
        if first < 0 or starts[first]:
            starts[first + 1 : last + 1] = False
    return starts


def _summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one summary row per block.

    For each parser state, ``starts`` counts the records that start in the block, ``ends`` is whether the block
    ends on a record boundary, and ``firsts`` and ``lasts`` hold its boundary records. ``closes`` is whether the
    block closes a field left open before it, or null if the field continues through the whole block.
    """
    for metadata, lines in _iter_blocks(batches):
        starts_by_state = [
            _find_record_starts(lines, *state) for state in PARSER_STATES
        ]
        first_records, last_records = zip(
            *(_extract_boundary_records(lines, starts) for starts in starts_by_state),
            strict=True,
        )
        close_flags = lines["closes"].filter(pc.invert(lines["goes_on"]))
        yield pa.record_batch(
            {name: [metadata[name]] for name in ("block", "file_name", "place")}
            | {
                "closes": pa.array(close_flags[:1].to_pylist() or [None], pa.bool_()),
                "ends": [[starts[-1] for starts in starts_by_state]],
                "starts": [[starts[:-1].sum() for starts in starts_by_state]],
                "firsts": pa.array([first_records], pa.list_(pa.binary())),
                "lasts": pa.array([last_records], pa.list_(pa.binary())),
            }
        )


def _record_offsets(starts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.flatnonzero(starts[1:-1]) + 1, [len(starts) - 1]])


def _extract_boundary_records(
    lines: pa.Table, starts: np.ndarray
) -> Iterator[bytes | None]:
    """Yield a block's first and last records (possibly partial), with None for any too long for the summary."""
    offsets = _record_offsets(starts)
    for start, end in (offsets[:2], offsets[-2:]):
        record = lines["value"][start:end]
        fits_in_summary = record.nbytes <= LONGEST_SUMMARISED_RECORD
        yield (
            b"\n".join(record.cast(pa.binary()).to_pylist())
            if fits_in_summary
            else None
        )


def _propagate_block_states(summaries: pa.Table) -> pa.Table:
    """Resolve the parser ``state``, first record number and boundary fragments (``pieces``) of one file's blocks."""
    blocks = sorted(summaries.to_pylist(), key=itemgetter("place"))
    closed_later = False
    for block in reversed(blocks):
        block["closed_later"] = closed_later
        closed_later = closed_later if block["closes"] is None else block["closes"]
    states, in_record, record_count = [], False, 0
    for block in blocks:
        state_index = PARSER_STATES.index((in_record, block["closed_later"]))
        ends_in_record = not block["ends"][state_index]
        first_record_no = record_count - in_record
        record_count = record_count + block["starts"][state_index]
        fragments = (
            {first_record_no: block["firsts"][state_index]}
            if in_record or first_record_no == 0
            else {}
        )
        fragments |= (
            {record_count - 1: block["lasts"][state_index]} if ends_in_record else {}
        )
        resolved = {
            "state": PARSER_STATES.index((in_record, ends_in_record)),
            "first_record": first_record_no,
        }
        states.append(
            block
            | resolved
            | {
                "pieces": (
                    None if None in fragments.values() else list(fragments.items())
                )
            }
        )
        in_record = ends_in_record
    return pa.Table.from_pylist(states, BLOCK_STATE_SCHEMA)


def _extract_records(
    batches: Iterator[pa.RecordBatch], at_edges: bool
) -> Iterator[pa.RecordBatch]:
    """Yield headers and fragments of records that span blocks if ``at_edges``, otherwise all other records."""
    for metadata, lines in _iter_blocks(batches):
        starts = _find_record_starts(lines, *PARSER_STATES[metadata["state"]])
        offsets = _record_offsets(starts)
        records = pc.binary_join(
            pa.ListArray.from_arrays(offsets, lines["value"].combine_chunks()), "\n"
        )
        record_numbers = metadata["first_record"] + np.arange(len(records))
        is_boundary = record_numbers == 0
        is_boundary[0] |= not starts[0]
        is_boundary[-1] |= not starts[-1]
        selected = pa.table({"record_no": record_numbers, "record": records}).filter(
            is_boundary == at_edges
        )
        for batch in filter(len, selected.to_batches(max_chunksize=10_000)):
            metadata_columns = {
                name: pa.repeat(metadata[name], len(batch))
                for name in ("file_name", "place")
            }
            yield pa.record_batch(
                metadata_columns | {name: batch[name] for name in batch.column_names}
            )
