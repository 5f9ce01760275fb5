"""Hash-bucketed tables that avoid a shuffle for windows, aggregations and joins on the bucket key.

Spark reads bucketing metadata only from its catalog, and the default catalog does not outlive the session. The
bucket spec is therefore stored with each output version, and readers register an external table over its directory.
"""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from memowatch.sources.storage import Folder, Output


@dataclass(frozen=True)
class BucketSpec:
    """``count`` buckets on ``key``, with one file per bucket and partition. Reads use at most ``count`` tasks."""

    key: Sequence[str]
    count: int
    partition_by: str


def write_bucketed(
    df: DataFrame, output: Output, bucket_spec: BucketSpec, **metadata
) -> DataFrame:
    """Like :meth:`Output.write`, but shuffle into buckets once so later jobs need not. Assumes no hot keys."""
    metadata |= {
        "schema": df.schema.jsonValue(),
        "buckets": asdict(bucket_spec),
        "written_as": uuid.uuid4().hex,
    }
    with output.new_edition(**metadata) as version_dir:
        location = Folder(output.spark, version_dir).uri
        writer = (
            df.repartition(bucket_spec.count, *bucket_spec.key)
            .write.format("parquet")
            .option("path", location)
        )
        writer = (
            writer.partitionBy(bucket_spec.partition_by)
            .bucketBy(bucket_spec.count, *bucket_spec.key)
            .sortBy(*bucket_spec.key)
        )
        writer.saveAsTable(_table_name(location, metadata))
    return read_bucketed(output)


def read_bucketed(output: Output) -> DataFrame:
    """Read the current version of ``output``, registering it in the catalog if it is bucketed."""
    spark, metadata = output.spark, output.details()
    if "buckets" not in metadata:
        return output.read()
    schema = StructType.fromJson(metadata["schema"])
    bucket_spec = BucketSpec(**metadata["buckets"])
    location = Folder(spark, output.current()).uri
    table_name = _table_name(location, metadata)
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table_name} ({schema.toNullable().toDDL()}) USING parquet
                  PARTITIONED BY ({bucket_spec.partition_by})
                  CLUSTERED BY ({", ".join(bucket_spec.key)}) INTO {bucket_spec.count} BUCKETS LOCATION '{escaped_location}'"""
    )
    spark.catalog.recoverPartitions(table_name)
    return spark.table(table_name).select(schema.names)


def _table_name(location: str, metadata: dict) -> str:
    """Return a table name that changes if the directory is moved, or is cleared and rewritten."""
    return (
        "memowatch_"
        + hashlib.sha256(f"{location} {metadata['written_as']}".encode()).hexdigest()[
            :32
        ]
    )
