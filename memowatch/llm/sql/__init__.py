"""DuckDB SQL equivalents of selected corpus jobs, over the ``documents`` and ``pages`` tables."""

from importlib.resources import files


def load_statement(job: str) -> str:
    return files(__name__).joinpath(f"{job}.sql").read_text()
