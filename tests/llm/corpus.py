"""Small test corpora and helpers. All texts, IDs and URLs are synthetic."""

import io
import random
import re
import string
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from memowatch.llm.sql import load_statement
from memowatch.session import (
    MAX_BROADCAST_ROWS,
    MAX_GROUP_ROWS_KEY,
    create_local_dataframe,
)
from tests.support import SMALL, get_physical_plan

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
PAGES_SCHEMA = "page_id bigint, url string, html string"
# These limits disable almost all broadcasts and treat almost every repeated key as a hot key.
LOW_LIMITS_CONF = {
    MAX_BROADCAST_ROWS: 1,
    MAX_GROUP_ROWS_KEY: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: object, num_words: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(words: list[str], shingle_size: int = 5) -> set[tuple]:
    return {
        tuple(words[start : start + shingle_size])
        for start in range(len(words) - shingle_size + 1)
    }


EDGE_CASE_DOCUMENTS = [
    (9001, None, "en", "src0"),
    (9002, "", None, None),
    (9003, " \t\r\n", "en", ""),
    (9004, "12 + 34 = 46", "en", "src1"),
    (9005, "No break \x1c ÉCOLE École \U0001f600 nul\x00l", None, "src1"),
    (9005, generate_text("same id", 30), "en", "src2"),
    (None, generate_text("no id", 30), "en", "src2"),
    (None, generate_text("repeated", 40), "en", None),
    *[(9006, generate_text("repeated", 40), "en", "src3")] * 3,
    (-(2**63), generate_text("repeated", 40).upper(), "en", "src3"),
    (2**63 - 1, generate_text("long", 200_000), "en", "src4"),
    (None, None, None, None),
]
EDGE_CASE_PAGES = [
    (9001, None, None),
    (9002, "", ""),
    (9003, "no scheme/de/", "<p>Same é</p>"),
    *[(9004, "HTTP://Shop.EXAMPLE.org/es/1?x=/#y", "<p>Same é</p>")] * 2,
    (None, "http://example.org", "<p>Same é</p>"),
    *[(9005, "http://notexample.org/es/", "<p>Twice</p>")] * 2,
    (
        9006,
        "http://a.com?next=http://b.com/de/",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
    (
        9007,
        "http://x.com/de/\r\nWARC-Type: revisit",
        f"<article>{generate_text('page', 200_000)}</article>",
    ),
    (9008, "://com/DE/", "\x00"),
    (9009, "ftp://É.example.org:21/en/1", "<"),
]


def sample(name: str) -> list[tuple]:
    table = pq.read_table(Path(SMALL) / f"{name}.parquet")
    return [tuple(row.values())[:4] for row in table.to_pylist()]


def make_corpus_folder(path: Path, **tables: list[tuple]) -> str:
    """Write each table as Parquet under ``path`` and return the folder. Missing trailing columns are null."""
    for name, rows in tables.items():
        schema = pq.read_schema(Path(SMALL) / f"{name}.parquet")
        records = [dict(zip(schema.names, row, strict=False)) for row in rows]
        pq.write_table(pa.Table.from_pylist(records, schema), path / f"{name}.parquet")
    return str(path)


def make_documents_df(
    spark: SparkSession, rows: list[tuple], clashing: str = ""
) -> DataFrame:
    """Create a documents DataFrame coalesced to three partitions, adding the ``clashing`` columns to test name collisions."""
    df = create_local_dataframe(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    ).coalesce(3)
    return df.withColumns({name: lit("other") for name in clashing.split()})


def run_reference_sql(folder: str, job_name: str) -> pa.Table:
    conn = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        conn.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return conn.sql(load_statement(job_name)).to_arrow_table()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|InArrow", get_physical_plan(df)))


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of all input columns to Exchange nodes in the physical plan."""
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain("formatted")
    return set(
        re.findall(
            r"(\w+)#",
            " ".join(re.findall(r"Exchange\nInput.*", explain_output.getvalue())),
        )
    )
