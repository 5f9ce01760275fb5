"""Spark session setup, configurable size limits, and the shared directory for intermediate results."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cached_property
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from memowatch.errors import MemowatchError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_GROUP_ROWS_KEY = "spark.memowatch.maxGroupRows"
MAX_TASK_ROWS_KEY = "spark.memowatch.maxTaskRows"
MAX_BROADCAST_ROWS = "spark.memowatch.maxBroadcastRows"
MAX_BROADCAST_BYTES = "spark.memowatch.maxBroadcastBytes"
MAX_BYTES_PER_TRIGGER = "spark.memowatch.maxBytesPerTrigger"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Most groups have only a few rows, so the first-level hash map just adds generated code.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # A single feature build generates roughly enough classes to fill the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Reference counts of active defaults_applied contexts, per session and config key.
_DEFAULT_USERS = Counter()
_DEFAULTS_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also accept any other session."""
    builder = SparkSession.builder.appName("memowatch")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def defaults_applied(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` the user has not set, unsetting each when its last context exits."""
    with _DEFAULTS_LOCK:
        applied_keys = [
            key
            for key in settings
            if _DEFAULT_USERS[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            if not _DEFAULT_USERS[spark, key]:
                spark.conf.set(key, settings[key])
            _DEFAULT_USERS[spark, key] += 1
    try:
        yield
    finally:
        with _DEFAULTS_LOCK:
            for key in applied_keys:
                _DEFAULT_USERS[spark, key] -= 1
                if not _DEFAULT_USERS[spark, key]:
                    del _DEFAULT_USERS[spark, key]
                    spark.conf.unset(key)


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, "50000"))


def max_task_rows(spark: SparkSession) -> int:
    """Return the average rows per task above which the feature build uses more tasks."""
    return int(spark.conf.get(MAX_TASK_ROWS_KEY, "250000"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count of a table that can be broadcast or collected."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "1000000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a broadcast table, regardless of row count."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(128 * 2**20)))


def max_bytes_per_trigger(spark: SparkSession) -> int:
    """Return the maximum bytes of pending payment files that a stream reads per micro-batch."""
    return int(spark.conf.get(MAX_BYTES_PER_TRIGGER, str(256 * 2**30)))


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise MemowatchError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="memowatch-"))
    return spark.sparkContext.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/memowatch/{name}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    shared_dir = shared_folder(rows.sparkSession)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or urlparse(shared_dir).path not in current_dir:
        sc.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow gives it a known size and avoids Python tasks."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


class ThreadSafeCachedProperty(cached_property):
    """A thread-safe cached property. The first thread computes the value while the others block."""

    def __get__(self, instance: Any, owner: type | None = None) -> Any:
        if instance is None:
            return self
        with vars(instance).setdefault(f"{self.attrname}_lock", threading.Lock()):
            return super().__get__(instance, owner)
