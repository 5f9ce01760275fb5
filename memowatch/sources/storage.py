"""Versioned output directories that can be safely overwritten on any file system.

Outputs are never deleted. Each write goes to a new ``edition=N`` subdirectory and is committed by
creating its marker file, so readers never see a partial result, and a failed job leaves the previous
version in place. Expiring old versions is left to the storage system's retention policy.
"""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, pmod, rank, xxhash64
from pyspark.sql.types import StructType

from memowatch.errors import MemowatchError
from memowatch.functions.fragments import aggregate
from memowatch.operators.skew import join_skewed, filter_new_keys
from memowatch.session import checkpoint, new_folder
from memowatch.sources.skipping import SMALL_PAGE_OPTIONS, prune_by_key_ranges

MARKER_FILE = "_EDITION.json"
BATCHES_PER_FOLD = 16
KEY_BUCKETS = 16
# Py4J transfers bytes to Python one at a time, so larger files are read with a Spark job.
MAX_DIRECT_READ_BYTES = 2**20


def literal(path: str) -> str:
    """Escape glob characters in ``path``. Spark readers treat brackets, braces, ``*`` and ``?`` as wildcards."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location on every node."""
        return self._files.makeQualified(self._path_class(self.path)).toString()

    @property
    def pattern(self) -> str:
        """The path to pass to a Spark reader: glob-escaped if it exists, otherwise left as a glob pattern."""
        return (
            literal(self.path)
            if self._files.exists(self._path_class(self.path))
            else self.path
        )

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path_class(self.path))

    def find(self, pattern: str) -> list[str]:
        """Return the full paths under this directory that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._child(pattern)) or []
        ]

    def names(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        return ["/".join(path.split("/")[-depth:]) for path in self.find(pattern)]

    def has(self, name: str) -> bool:
        """Return whether ``name`` exists and is a file rather than a directory."""
        return self._files.isFile(self._child(name))

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not create {self.path}/{new_name}")

    def copy_to(self, name: str, target: "Folder") -> None:
        """Stream a file of any size into ``target``, which may be on another file system."""
        copy = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy
        hadoop_conf = self._files.getConf()
        copy(
            self._files,
            self._child(name),
            target._files,
            target._child(name),
            False,
            hadoop_conf,
        )

    def join_into(self, part_names: Sequence[str], target: "Folder", name: str) -> None:
        """Concatenate the files in ``part_names``, in order, into a new file in ``target``."""
        copy = getattr(self._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
        with closing(target._files.create(target._child(name), False)) as output_stream:
            for part_name in part_names:
                with closing(self._files.open(self._child(part_name))) as input_stream:
                    copy(input_stream, output_stream, self._files.getConf(), False)

    def read_bytes(self, name: str, limit: int = 2**30) -> bytes:
        """Read a file of at most ``limit`` bytes, such as a commit marker or a tokenizer."""
        size = self._files.getFileStatus(self._child(name)).getLen()
        if size > limit:
            raise MemowatchError(f"{self.path}/{name} is larger than {limit} bytes")
        if size > MAX_DIRECT_READ_BYTES:
            return bytes(
                self.spark.read.format("binaryFile")
                .load(literal(f"{self.path}/{name}"))
                .first()
                .content
            )
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary file and renaming it."""
        stream = self._files.create(self._child(f"{name}.part"))
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(f"{name}.part", name)

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")


class TempDirectory(Folder):
    """A new, randomly named directory that can be deleted without affecting other data."""

    def __init__(self, spark: SparkSession, name: str):
        super().__init__(spark, new_folder(spark, name))

    def remove(self) -> None:
        self._files.delete(self._path_class(self.path), True)


class Output:
    """A versioned output that each run replaces in full."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @classmethod
    def at(cls, spark: SparkSession, path: str | None, job: str) -> "Output":
        """Return the output at ``path``, defaulting to a new location in the shared directory."""
        return cls(spark, path or new_folder(spark, job))

    def __truediv__(self, name: str) -> "Output":
        return Output(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return bool(self._editions(f"/{MARKER_FILE}"))

    def current(self) -> str:
        """Return the directory of the latest committed version."""
        committed_versions = self._editions(f"/{MARKER_FILE}")
        if not committed_versions:
            raise MemowatchError(f"nothing has been written to {self.path}")
        return f"{self.path}/edition={max(committed_versions)}"

    def details(self) -> dict:
        """Return the metadata passed to :meth:`new_edition` for the current version."""
        return json.loads(Folder(self.spark, self.current()).read_bytes(MARKER_FILE))

    def earlier_editions(self) -> Iterator[tuple[Folder, dict]]:
        """Yield the directory and metadata of each committed version before the current one."""
        for version in sorted(self._editions(f"/{MARKER_FILE}"))[:-1]:
            folder = Folder(self.spark, f"{self.path}/edition={version}")
            yield folder, json.loads(folder.read_bytes(MARKER_FILE))

    @contextmanager
    def new_edition(self, **metadata) -> Iterator[str]:
        """Yield a new version directory and commit it if the block succeeds. ``metadata`` is serialized on commit."""
        folder = f"{self.path}/edition={max(self._editions(''), default=0) + 1}"
        yield folder
        Folder(self.spark, folder).write_bytes(
            MARKER_FILE, json.dumps(metadata).encode()
        )

    def note(self, **metadata) -> None:
        """Commit a metadata-only version."""
        with self.new_edition(**metadata):
            pass

    def write(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping | None = None,
        **metadata,
    ) -> DataFrame:
        """Write ``rows`` as Parquet with the given writer ``options`` and return the written table."""
        with self.new_edition(schema=rows.schema.jsonValue(), **metadata) as folder:
            rows.write.options(**options or {}).partitionBy(*partition_by).parquet(
                folder
            )
        return self._read(folder, rows.schema)

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._read(self.current(), StructType.fromJson(self.details()["schema"]))

    def _read(self, folder: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(folder).select(schema.names)

    def _editions(self, suffix: str) -> list[int]:
        return [
            _parse_partition_number(path, "edition")
            for path in Folder(self.spark, self.path).find(f"edition=*{suffix}")
        ]


class BatchTable:
    """A table written incrementally in numbered batches, each stored as a separate :class:`Output`.

    Rewriting a batch ID replaces that batch, so retries are idempotent. With ``key``, writes are upserts:
    a batch's rows for a key supersede those of earlier batches. A keyed table is hash-partitioned by its
    key unless ``partition_by`` is given, and a key must never move to another partition.

    When ``folds`` is enabled, every 16th batch is compacted with the previous 15, every 256th with the previous
    255, and so on. This tiered compaction keeps read and write amplification low as the history grows.

    Files are sorted by ``sorted_by`` (default: the first key column), so lookups on it can skip Parquet pages.
    """

    def __init__(
        self,
        output: Output,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        folds: bool = True,
        sorted_by: str | None = None,
    ):
        self.output = output
        self.key = list(key)
        self.folds = folds
        self.sorted_by = sorted_by or next(iter(key), None)
        self.partition_by = list(partition_by) or (["key_bucket"] if key else [])

    def batches(self) -> dict[int, str]:
        """Map each committed batch ID to the directory of its current version."""
        marker_paths = Folder(self.output.spark, self.output.path).find(
            f"batch=*/edition=*/{MARKER_FILE}"
        )
        marker_paths.sort(key=lambda path: _parse_partition_number(path, "edition"))
        return {
            _parse_partition_number(path, "batch"): path.removesuffix(f"/{MARKER_FILE}")
            for path in marker_paths
        }

    def next_batch(self, before: int | None = None) -> int:
        """Return the ID following the last committed batch below ``before``, or 0 if there is none."""
        batch_ids = [
            _parse_partition_number(path, "batch")
            for path in Folder(self.output.spark, self.output.path).find("batch=*")
        ]
        newest_first = sorted(
            (batch_id for batch_id in batch_ids if before is None or batch_id < before),
            reverse=True,
        )
        return next(
            (
                batch_id + 1
                for batch_id in newest_first
                if self._batch(batch_id).exists()
            ),
            0,
        )

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as batch ``batch_id``, compact if due, and return the written rows."""
        written_df = self._store(batch_id, rows, first=batch_id)
        compaction_span = 1
        while self.folds and (batch_id + 1) % (compaction_span * BATCHES_PER_FOLD) == 0:
            compaction_span *= BATCHES_PER_FOLD
        if compaction_span > 1:
            self.compact(batch_id, first=batch_id + 1 - compaction_span)
        return written_df

    def append_new(
        self, batch_id: int, rows: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Deduplicate, append and return the rows whose ``key`` is new. Rows that share a key must be identical."""
        return self.write(batch_id, self.unseen(rows, key, before=batch_id).distinct())

    def add_up(
        self, batch_id: int, partial_df: DataFrame, aggregations: Mapping[str, str]
    ) -> DataFrame:
        """Merge partial aggregates into the stored ones by key. ``aggregations`` maps columns to sum, min or max."""
        group_keys = [
            column for column in partial_df.columns if column not in aggregations
        ]
        if batch_id > 0:
            partial_df = checkpoint(partial_df)
            existing_df = self.read(batch_id, touching=partial_df.select(*group_keys))
            partial_df = (
                partial_df
                if existing_df is None
                else partial_df.unionByName(existing_df)
            )
        return self.write(
            batch_id,
            aggregate(
                partial_df,
                group_keys,
                {column: f"{func}({column})" for column, func in aggregations.items()},
            ),
        )

    def compact(self, batch_id: int, first: int = 0) -> None:
        """Compact batches ``first`` through ``batch_id`` into the last one, so that readers can skip the others."""
        metadata_by_path = self._parts(batch_id + 1, first)
        rows = self._current(self._scan(metadata_by_path), metadata_by_path)
        self._store(
            batch_id,
            rows,
            first=min(metadata["first"] for metadata in metadata_by_path.values()),
        )

    def read(
        self, before: int | None = None, touching: DataFrame | None = None
    ) -> DataFrame | None:
        """Read a snapshot of the table from the batches below ``before``, or return None if there are none.

        If given, ``touching`` filters the result with a semi join on all its columns and is evaluated more than
        once. Non-matching partitions and pages are pruned, and non-matching rows are not shuffled if it is small.
        """
        if not (
            metadata_by_path := self._parts(
                self.next_batch() if before is None else before
            )
        ):
            return None
        rows = self._scan(metadata_by_path)
        if touching is not None:
            rows = join_skewed(
                self._near(touching, rows), touching, touching.columns, "left_semi"
            )
        return self._current(rows, metadata_by_path)

    def unseen(self, rows: DataFrame, key: Sequence[str], before: int) -> DataFrame:
        """Return the rows whose ``key`` is not in any batch below ``before``. ``rows`` is evaluated more than once.

        The new keys are computed first, scanning only the key columns of the partitions and pages that overlap ``rows``.
        """
        if not (metadata_by_path := self._parts(before)):
            return rows
        existing_df = self._near(rows, self._scan(metadata_by_path))
        return join_skewed(
            rows,
            checkpoint(filter_new_keys(existing_df, rows.select(*key).distinct(), key)),
            key,
            "left_semi",
        )

    def _batch(self, batch_id: int) -> Output:
        return self.output / f"batch={batch_id}"

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        if self.partition_by != ["key_bucket"] or not set(self.key) <= set(
            rows.columns
        ):
            return rows
        string_keys = [col(column).cast("string") for column in self.key]
        return rows.withColumn("key_bucket", pmod(xxhash64(*string_keys), KEY_BUCKETS))

    def _store(self, batch_id: int, rows: DataFrame, first: int) -> DataFrame:
        rows = self._with_bucket(rows)
        sort_columns = [*self.partition_by, self.sorted_by]
        if first < batch_id and self.sorted_by:
            rows = rows.repartitionByRange(*dict.fromkeys(sort_columns + self.key))
        elif first < batch_id or "key_bucket" in rows.columns:
            rows = rows.hint("rebalance", *self.partition_by)
        rows, options = (
            (rows.sortWithinPartitions(*sort_columns), SMALL_PAGE_OPTIONS)
            if self.sorted_by
            else (rows, None)
        )
        return (
            self._batch(batch_id)
            .write(rows, self.partition_by, options, first=first)
            .drop("key_bucket")
        )

    def _parts(self, before: int, first: int = 0) -> dict[str, dict]:
        """Return the metadata, keyed by path, of the directories that cover the batch range ``[first, before)``."""
        metadata_by_path = {}
        while before > first:
            batch_output = self._batch(before - 1)
            if batch_output.exists():
                metadata_by_path[batch_output.current()] = metadata = {
                    "first": before - 1
                } | batch_output.details()
                before = metadata["first"]
            else:
                before = self.next_batch(before)
        return metadata_by_path

    def _scan(self, metadata_by_path: dict[str, dict]) -> DataFrame:
        schema = StructType.fromJson(next(iter(metadata_by_path.values()))["schema"])
        return (
            self.output.spark.read.schema(schema)
            .option("basePath", self.output.path)
            .parquet(*metadata_by_path)
        )

    def _near(self, lookup_df: DataFrame, rows: DataFrame) -> DataFrame:
        lookup_df = self._with_bucket(lookup_df)
        for column in set(self.partition_by) & set(lookup_df.columns):
            rows = rows.where(
                col(column).isin(
                    [
                        row[column]
                        for row in lookup_df.select(column).distinct().collect()
                    ]
                )
            )
        return prune_by_key_ranges(rows, lookup_df, self.sorted_by)

    def _current(self, rows: DataFrame, metadata_by_path: dict[str, dict]) -> DataFrame:
        if self.key and len(metadata_by_path) > 1 and "batch" in rows.columns:
            recency_rank = rank().over(
                Window.partitionBy(*self.key).orderBy(desc("batch"))
            )
            rows = rows.withColumn("age", recency_rank).where("age = 1")
        return rows.select(
            StructType.fromJson(next(iter(metadata_by_path.values()))["schema"]).names
        ).drop("key_bucket")


def _parse_partition_number(path: str, name: str) -> int:
    """Parse the integer from the last ``name=N`` segment of a path."""
    return int(path.rpartition(f"/{name}=")[2].partition("/")[0])
