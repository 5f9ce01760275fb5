"""Test helpers for computing DuckDB reference results, building input folders and comparing tables."""

import io
import math
import os
import shutil
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from memowatch.plans import sql
from memowatch.sources.storage import Folder
from memowatch.sources.tables import SCHEMAS

if "TEST_DATA_DIR" not in os.environ:
    raise RuntimeError("set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01")
DATA_DIR = Path(os.environ["TEST_DATA_DIR"])
SMALL = str(DATA_DIR / "sf0.001")
MEDIUM = str(DATA_DIR / "sf0.01")


class SqlReference:
    """Runs each job's reference SQL on an input folder. ``overrides`` replaces the SQL of a table or step.

    An override can query the relation it replaces as ``original``.
    """

    def __init__(self, folder: str, **overrides: str):
        self.db = duckdb.connect()
        self.replace = overrides
        self.done = set()
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            self._create(
                name, f"FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )

    def __getitem__(self, name: str) -> pa.Table:
        return self.query(f"FROM {name}", name)

    def query(self, query: str, *dependencies: str) -> pa.Table:
        for step, step_sql in sql.resolve_query_dependencies(*dependencies).items():
            if step not in self.done:
                self._create(step, step_sql)
        return self.db.sql(query).to_arrow_table()

    def _create(self, name: str, query: str) -> None:
        if name in self.replace:
            query = f"WITH original AS ({query}\n) FROM ({self.replace[name]})"
        self.db.sql(f"CREATE TABLE {name} AS {query}")
        self.done.add(name)


def _sort_key(row: dict) -> list:
    exact_values = [
        (value is None, value)
        for value in row.values()
        if not isinstance(value, float | list)
    ]
    return [
        repr(exact_values),
        [round(value, 6) for value in row.values() if isinstance(value, float)],
    ]


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=tolerance)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in zip(left, right, strict=True)
        )
    return left == right


def _describe_type(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    shapes = [
        ([(field.name, _describe_type(field.type)) for field in t.schema], t.num_rows)
        for t in (actual, expected)
    ]
    assert shapes[0] == shapes[1], f"got {shapes[0]}, expected {shapes[1]}"
    for actual_row, expected_row in zip(
        *(sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected)),
        strict=True,
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"{mismatches} in {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@contextmanager
def stopping_at(path_part: str) -> Iterator[None]:
    """Simulate a crash just before a write to a path containing ``path_part`` commits, and expect the block to fail."""
    write_bytes = Folder.write_bytes

    def write_or_fail(folder: Folder, name: str, content: bytes) -> None:
        if path_part in folder.path:
            raise OSError("stopped for the test")
        write_bytes(folder, name, content)

    with patch.object(Folder, "write_bytes", write_or_fail), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def roc_auc(labels: list[int], scores: list[float]) -> float:
    """Compute ROC AUC by comparing every positive score with every negative score."""
    positives = [
        score for label, score in zip(labels, scores, strict=True) if label == 1
    ]
    negatives = [
        score for label, score in zip(labels, scores, strict=True) if label == 0
    ]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def make_payment(
    txn_id, description, sender_id, receiver_id, tx_date, amount="1.00", posted=None
) -> tuple:
    """Build a row of the payments table. Timestamps are given as ISO 8601 strings."""
    timestamp = tx_date and datetime.fromisoformat(tx_date)
    return (
        txn_id,
        description,
        sender_id,
        receiver_id,
        timestamp,
        amount,
        datetime.fromisoformat(posted or tx_date or "2024-01-01"),
    )


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = pq.read_schema(Path(SMALL) / f"{name}.parquet")
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_input_folder(path: Path, **tables: list[tuple] | pa.Table) -> str:
    """Write the given tables to an input folder, copying the remaining tables from the small sample."""
    path.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        if name in tables:
            rows = tables[name]
            pq.write_table(
                rows if isinstance(rows, pa.Table) else to_arrow_table(name, rows),
                path / f"{name}.parquet",
            )
        else:
            shutil.copyfile(Path(SMALL) / f"{name}.parquet", path / f"{name}.parquet")
    return str(path)
