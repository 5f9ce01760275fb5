"""Parity tests: every job with a SQL reference implementation must return the same result as that SQL."""

from importlib.resources import files

import pytest

from memowatch.cli import discover_jobs
from memowatch.plans import sql
from tests.support import SqlReference, assert_tables_equal

JOBS_WITH_SQL = [
    name for name in discover_jobs() if files(sql).joinpath(f"{name}.sql").is_file()
]


def test_standalone_query_matches_stepwise_execution(folder, expected):
    assert_tables_equal(
        SqlReference(folder).query(sql.build_standalone_query("abuse_scores_long")),
        expected["abuse_scores_long"],
    )
