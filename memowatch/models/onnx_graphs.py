"""Distribute ONNX graphs of any size to Spark tasks."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

from memowatch.errors import ModelError
from memowatch.session import new_folder
from memowatch.sources.storage import Folder

# Suffixes that exporters append to a graph's file name for external weights that exceed its 2 GB limit.
WEIGHT_FILE_SUFFIXES = ["_data", ".data"]


@dataclass(frozen=True)
class Graph:
    source: Callable[[], bytes | str]
    """Returns the serialized graph, or its local path on the calling node."""
    digest: str

    @classmethod
    def of_bytes(cls, spark: SparkSession, content: bytes) -> "Graph":
        """Broadcast a serialized graph. It comes from a single table cell, which bounds its size."""
        content_broadcast = spark.sparkContext.broadcast(content)
        return cls(lambda: content_broadcast.value, hashlib.sha256(content).hexdigest())

    @classmethod
    def of_file(cls, folder: Folder, name: str) -> "Graph":
        """Distribute the file ``name`` and its weight files. They are streamed; only ONNX Runtime loads them.

        Tasks read a staged copy in the shared folder, so graphs with the same name do not collide, and replacing
        the original does not affect a running job. Executors download the copy unless it is on a mounted filesystem.
        """
        if not folder.has(name):
            raise ModelError(f"there is no file {folder.path}/{name}")
        file_names = [
            name,
            *filter(folder.has, (name + suffix for suffix in WEIGHT_FILE_SUFFIXES)),
        ]
        sc = folder.spark.sparkContext
        staging_folder = Folder(folder.spark, new_folder(folder.spark, "graph"))
        for file_name in file_names:
            folder.copy_to(file_name, staging_folder)
        uri = staging_folder.uri
        is_mounted = uri.startswith("file:")
        if not is_mounted:
            sc.addFile(uri, recursive=True)

        def get_local_path(file_name: str) -> Path:
            return Path(
                (
                    uri.removeprefix("file:")
                    if is_mounted
                    else SparkFiles.get(uri.rpartition("/")[2])
                ),
                file_name,
            )

        return cls(
            lambda: str(get_local_path(name)),
            "".join(
                _file_digest(get_local_path(file_name)) for file_name in file_names
            ),
        )

    def session(self):
        """Create a single-threaded inference session, since Spark already runs one task per core."""
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        # Batch shapes vary, and the runtime would otherwise cache a memory pattern and preallocate for each shape.
        options.enable_mem_pattern = False
        available_providers = set(onnxruntime.get_available_providers())
        providers = [
            name
            for name in ("CUDAExecutionProvider", "CPUExecutionProvider")
            if name in available_providers
        ]
        return onnxruntime.InferenceSession(self.source(), options, providers=providers)


def _file_digest(path: Path) -> str:
    with path.open("rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()
