"""Many long run-together texts are divided in little Python memory. The messages are made up for the tests."""

import random
import tracemalloc
from functools import wraps

import pytest
from pyspark.sql import functions as F

from memowatch.plans import text
from tests.support import make_input_folder, make_payment

WORDS = ["you", "are", "go", "rent", "milk", "bus"]
MAX_BYTES = 3 * 2**20


@pytest.fixture(autouse=True)
def little_memory(monkeypatch):
    """Fail any task in which the Python objects for one Arrow batch exceed ``MOST_BYTES``."""
    arrow_udf = F.arrow_udf

    def limited(function):
        @wraps(function)
        def checked(*columns):
            # The first call may import modules, which must not count.
            function(*columns)
            tracemalloc.start()
            result = function(*columns)
            _, peak = tracemalloc.get_traced_memory()
            tracemalloc.stop()
            if peak > MAX_BYTES:
                raise MemoryError(f"{function.__name__} held {peak} bytes")
            return result

        return checked

    monkeypatch.setattr(
        F, "arrow_udf", lambda kind: lambda function: arrow_udf(kind)(limited(function))
    )


@pytest.fixture
def phrases() -> list[str]:
    generator = random.Random(0)
    return [" ".join(generator.choices(WORDS, k=120)) for _ in range(300)]


def make_folder_with_texts(path, texts: list[str]) -> str:
    rows = [
        make_payment(number, written, 1, 2, None)
        for number, written in enumerate(texts)
    ]
    return make_input_folder(
        path, payments=rows, splitter_words=[(word, 100) for word in WORDS]
    )


def test_long_tokens_are_divided_one_at_a_time(spark, tmp_path, phrases):
    joined = {phrase.replace(" ", ""): phrase for phrase in phrases}
    rows = text.segment_phrases(
        spark, make_folder_with_texts(tmp_path, list(joined))
    ).collect()
    assert {row.token: row.by_phrases for row in rows} == joined


def test_long_held_out_phrases_are_divided_one_at_a_time(spark, tmp_path, phrases):
    by_words, by_phrases = text.splitter_check(
        spark, make_folder_with_texts(tmp_path, phrases), folds=2
    ).collect()
    assert by_words.phrases == by_phrases.phrases > 100
    assert (by_phrases.exact_share, by_phrases.precision, by_phrases.recall) == (
        1,
        1,
        1,
    )
