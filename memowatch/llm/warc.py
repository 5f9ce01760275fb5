"""Read, write and deduplicate WARC archives, replacing duplicate payloads with revisit records.

Only headers are shuffled, keyed by payload digest, to select the original response for each payload. Records
are joined to those originals and written with regenerated headers: one file per task, one gzip member per record.
"""

import gzip
import io
import string
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    format_string,
    isnull,
    lit,
    lpad,
    md5,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    struct,
    substring,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from memowatch.functions.text import null_to_empty
from memowatch.llm import files
from memowatch.llm.arrays import rebatch_by_size
from memowatch.llm.lookups import look_up
from memowatch.llm.tables import sanitize_utf8, materialize
from memowatch.llm.warc_format import WARC_HEADER_FIELDS, format_record, parse_records
from memowatch.sources.storage import Folder, Output

HEADER_SCHEMA = pa.schema(
    dict.fromkeys([*WARC_HEADER_FIELDS, "payload_digest"], pa.string())
    | dict.fromkeys(["page_id", "payload_bytes"], pa.int64())
)
RECORD_SCHEMA = pa.schema(
    [*HEADER_SCHEMA, ("http_headers", pa.binary()), ("payload", pa.binary())]
)
# The WARC 1.1 profile URI for a revisit whose payload digest matches that of the original.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
BLOCK_BYTES = 4 * 2**20
BYTES_PER_HEADER = 1024


def build_response_records(
    pages: DataFrame, captured_at: datetime | None = None
) -> DataFrame:
    """Build one response record per page, with the UTF-8 ``html`` as its payload, dated ``captured_at`` (default: now).

    Null html becomes an empty payload and a null URL becomes ``about:blank``. Duplicate rows get distinct record ids.
    """
    payloads = pages.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    )
    hashed = payloads.withColumn("sha1", F.sha1("payload")).withColumn(
        "unique",
        md5(concat_ws(" ", monotonically_increasing_id(), "page_id", "url", "sha1")),
    )
    columns = {name: lit(None).cast("string") for name in WARC_HEADER_FIELDS} | {
        "record_type": lit("response"),
        "record_id": regexp_replace(
            "unique", "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        ),
        "date": lit(
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        ),
        "url": sanitize_utf8(coalesce("url", lit("about:blank"))),
        "content_type": lit("application/http; msgtype=response"),
        "page_id": col("page_id").cast("long"),
        "payload_digest": _hex_to_base32(col("sha1")),
        "payload_bytes": octet_length("payload").cast("long"),
        "http_headers": format_string(
            HTTP_HEADER_TEMPLATE, octet_length("payload")
        ).cast("binary"),
    }
    return materialize(
        hashed.withColumns(columns).select(RECORD_SCHEMA.names), "responses"
    )


def deduplicate_records(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Keep one response per distinct payload of at least ``min_bytes`` and convert its duplicates to revisit records.

    The original is chosen by lowest ``page_id`` (nulls last), then earliest date. Existing revisits are
    updated to refer to it. Revisits whose original is missing and records of other types are left unchanged.
    """
    captures = records.where("record_type IN ('response', 'revisit')")
    originals = _get_original_records(captures).where(
        f"captures > 1 AND original.payload_bytes >= {int(min_bytes)}"
    )
    reference_fields = ["record_id", "url", "date"]
    lookup_df = originals.select(
        "payload_digest",
        *(col(f"original.{name}").alias(f"first_{name}") for name in reference_fields),
    )
    joined = look_up(
        records, col("payload_digest"), materialize(lookup_df, "originals")
    )
    is_duplicate = expr(
        "record_type IN ('response', 'revisit') AND record_id <> first_record_id"
    )
    revisit_values = {
        f"original_{name}": col(f"first_{name}") for name in reference_fields
    } | {
        "record_type": lit("revisit"),
        "profile": lit(IDENTICAL_PAYLOAD_PROFILE),
        "payload": lit(b""),
    }
    updated_columns = {
        name: when(is_duplicate, value).otherwise(col(name))
        for name, value in revisit_values.items()
    }
    return joined.withColumns(updated_columns).select(RECORD_SCHEMA.names)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Set each revisit's ``payload_bytes`` from its original, and add the original's ``page_id`` as ``refers_to``.

    Both are null if the original is not in ``records``. For other record types, ``refers_to`` is null.
    """
    lookup_df = (
        _get_original_records(records)
        .where("captures > 1")
        .selectExpr(
            "payload_digest",
            "original.page_id AS refers_to",
            "original.payload_bytes AS original_bytes",
        )
    )
    joined = look_up(
        records, col("payload_digest"), materialize(lookup_df, "originals")
    )
    return joined.withColumns(
        {
            "refers_to": expr("IF(record_type = 'revisit', refers_to, NULL)"),
            "payload_bytes": expr(
                "IF(record_type = 'revisit', original_bytes, payload_bytes)"
            ),
        }
    ).drop("original_bytes")


def write_archives(records: DataFrame, output: Output, compression: int = 4) -> str:
    """Write ``records`` as ``.warc.gz`` files, publish them as the current version of ``output`` and return the folder."""
    with output.new_edition() as folder:
        write_partition = partial(
            _write_archive,
            folder=Folder(output.spark, folder).uri,
            compression=compression,
        )
        records.select(RECORD_SCHEMA.names).mapInArrow(
            write_partition, "archive string"
        ).count()
    return folder


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the records of the plain or gzipped archives at ``path``, skipping ``warcinfo`` records.

    Archives are streamed, so they can be any size. Digests and sizes are computed from the payloads
    as they are read, even when ``payloads`` is false and only the headers are returned.
    """
    schema = RECORD_SCHEMA if payloads else HEADER_SCHEMA
    archive_paths = spark.read.format("binaryFile").load(path).select("path")
    return archive_paths.mapInArrow(
        partial(_read_archives, schema=schema), from_arrow_schema(schema)
    )


def deduplicate_archives(path: str, output: Output, min_bytes: int = 0) -> str:
    """Rewrite the archives at ``path`` with deduplicated payloads and return the new folder."""
    return write_archives(
        deduplicate_records(
            materialize(read_archives(output.spark, path), "records"), min_bytes
        ),
        output,
    )


def _get_original_records(records: DataFrame) -> DataFrame:
    """Return the number of ``captures`` and the headers of the ``original`` response for each payload digest."""
    headers = struct(
        isnull("page_id"), "page_id", "date", "record_id", "url", "payload_bytes"
    )
    original = F.min(when(col("record_type") == "response", headers))
    return records.groupBy("payload_digest").agg(
        count("*").alias("captures"), original.alias("original")
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 Base32; every 10 hex digits map to 8 Base32 characters."""
    chunks = [
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    conv_alphabet = string.digits + string.ascii_uppercase[:22]
    base32_alphabet = string.ascii_uppercase + "234567"
    return translate(concat(*chunks), conv_alphabet, base32_alphabet)


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, compression: int
) -> Iterator[pa.RecordBatch]:
    records = (
        record
        for block in rebatch_by_size(batches, "payload", BLOCK_BYTES)
        for record in block.to_pylist()
    )
    if first_record := next(records, None):
        archive_path = f"{folder}/part-{TaskContext.get().partitionId():06}.warc.gz"
        with files.created(archive_path) as stream:
            for record in chain([first_record], records):
                stream.write(gzip.compress(format_record(record), compression, mtime=0))
        yield pa.record_batch({"archive": [archive_path]})


def _read_archives(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for archive_path in (
        path for batch in batches for path in batch["path"].to_pylist()
    ):
        with io.BufferedReader(files.open_stream(archive_path), 2**20) as stream:
            for record in parse_records(stream, archive_path):
                if record["record_type"] != "warcinfo":
                    buffer.append(record)
                    buffered_bytes += BYTES_PER_HEADER + len(record["payload"])
                if buffered_bytes >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
