"""Write a single CSV file for consumers that cannot read a directory of part files."""

import posixpath
import re
import uuid
from itertools import count

from pyspark.sql import DataFrame

from memowatch.errors import MemowatchError
from memowatch.sources.storage import Folder, TempDirectory

PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*c(\d+)\.csv")


def require_file_path(target: Folder) -> None:
    if target.is_folder():
        raise MemowatchError(
            f"{target.path} is a folder, so one file cannot be written there"
        )


def write_single_file(df: DataFrame, path: str, options: dict) -> None:
    """Atomically write ``df`` to a single CSV file at ``path`` with one header, preserving row order.

    Tasks sort and write part files in parallel as usual. Only the concatenation is serial, which is unavoidable
    for a single file; it streams bytes through a small buffer without parsing rows or holding them in memory.
    An existing file at ``path`` is renamed to ``_<name>.<number>.superseded``.
    """
    target = Folder(df.sparkSession, path)
    staging_dir = TempDirectory(df.sparkSession, "csv-parts")
    require_file_path(target)
    parent_uri, file_name = posixpath.split(target.uri)
    parent_dir = Folder(df.sparkSession, parent_uri)
    temp_name = f".{file_name}.{uuid.uuid4().hex}"
    try:
        df.write.options(**options | {"header": False, "compression": "none"}).csv(
            staging_dir.path
        )
        part_files = sorted(
            staging_dir.names("part-*"),
            key=lambda part: [*map(int, PART_FILE_PATTERN.match(part).groups())],
        )
        staging_dir.write_bytes("header", f"{','.join(df.columns)}\n".encode())
        staging_dir.join_into(["header", *part_files], parent_dir, temp_name)
    finally:
        staging_dir.remove()
    if parent_dir.has(file_name):
        backup_names = (f"_{file_name}.{number}.superseded" for number in count(1))
        parent_dir.rename(
            file_name,
            next(
                candidate for candidate in backup_names if not parent_dir.has(candidate)
            ),
        )
    parent_dir.rename(temp_name, file_name)
