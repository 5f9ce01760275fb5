"""Files that tasks write and read themselves, on a mounted folder, HDFS or an object store."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@contextmanager
def created(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file under a hidden name and publish it when complete, so that a task can be repeated."""
    files, path = _resolve_filesystem(uri)
    folder, name = posixpath.split(path)
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    files.create_dir(folder)
    with files.open_output_stream(draft, compression=None) as stream:
        yield stream
    files.move(draft, path)


def open_stream(uri: str) -> pa.NativeFile:
    """A file's content from start to end, decompressed if its name says so."""
    files, path = _resolve_filesystem(uri)
    return files.open_input_stream(path)


def read_buffer(uri: str) -> pa.Buffer:
    """A file's content: memory-mapped on a mounted folder, and fetched from any other store."""
    files, path = _resolve_filesystem(uri)
    with files.open_input_file(path) as file:
        return file.read_buffer()
