import pytest

from memowatch.llm.exact_duplicates import drop_exact_duplicates
from memowatch.llm.tables import materialize, materialize_with_cleanup
from memowatch.session import shared_folder
from memowatch.sources.storage import Folder
from tests.llm.corpus import make_documents_df


def list_table_names(spark) -> set[str]:
    return set(Folder(spark, shared_folder(spark)).names("memowatch/*"))


def test_cleanup_keeps_only_result_and_existing_tables(spark):
    documents = materialize(
        make_documents_df(spark, [(1, "same"), (2, "SAME"), (3, "other")]), "earlier"
    )
    tables_before = list_table_names(spark)
    result = materialize_with_cleanup(
        lambda: drop_exact_duplicates(documents), "distinct"
    )
    assert [
        name.partition("-")[0] for name in list_table_names(spark) ^ tables_before
    ] == ["memowatch/distinct"]
    assert sorted(row.doc_id for row in result.collect()) == [2, 3]


def test_cleanup_removes_intermediate_tables_on_failure(spark):
    def failing_step():
        materialize(spark.range(3), "halfway")
        raise OSError("step stopped for the test")

    tables_before = list_table_names(spark)
    with pytest.raises(OSError, match="stopped for the test"):
        materialize_with_cleanup(failing_step, "never")
    assert list_table_names(spark) == tables_before
