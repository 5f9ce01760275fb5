import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_PAGES,
    make_corpus_folder,
    generate_text,
    sample,
)


@pytest.fixture(scope="session")
def documents() -> list[tuple]:
    return sample("documents") + EDGE_CASE_DOCUMENTS


@pytest.fixture(scope="session")
def corpus(tmp_path_factory, documents) -> str:
    """Return a corpus folder containing the small sample plus edge-case rows."""
    edge_case_items = [
        (900, None),
        (901, ""),
        (902, "12 + 34"),
        *[(None, generate_text("repeated", 20))] * 2,
    ]
    tables = {
        "documents": documents,
        "pages": sample("pages") + EDGE_CASE_PAGES,
        "benchmark": sample("benchmark") + edge_case_items,
    }
    return make_corpus_folder(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return make_corpus_folder(
        tmp_path_factory.mktemp("empty"), documents=[], pages=[], benchmark=[]
    )
