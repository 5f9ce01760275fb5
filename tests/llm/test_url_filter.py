import pytest

from memowatch.llm import jobs
from memowatch.llm.url_filter import index_rules, apply_url_rules
from memowatch.session import create_local_dataframe
from tests.llm.corpus import LOW_LIMITS_CONF, run_reference_sql, uses_python_udf
from tests.support import assert_tables_equal

# The rules and URLs below are synthetic test data.
RULES_SCHEMA = "host string, path string, verdict string"
RULES = [
    ("Shop.Example", None, "block"),
    ("shop.example", "/help", "allow"),
    ("*", "/*/banner.*.gif", "block"),
    ("ads*.example", "/", "block"),
    ("tie.example", "/a*", "allow"),
    ("tie.example", "/*b", "block"),
    ("tie.example", "/*b", "block"),
    ("odd.example", r"/a+(b)[c]\E$", "block"),
    (None, "/x", "block"),
    ("void.example", "/", None),
]
EXPECTED_VERDICTS = {
    "http://shop.example": ("shop.example", "block"),
    "http://EU.SHOP.example/helpers?x": ("shop.example/help", "allow"),
    "http://shop.example/Help": ("shop.example", "block"),
    "http://workshop.example/": (None, "review"),
    "http://shop.example.test/": (None, "review"),
    "http://a.test/shop.example/help": (None, "review"),
    "http://a.test/img/top/banner.7.gif": ("*/*/banner.*.gif", "block"),
    "http://a.test/img/banner_7.gif": (None, "review"),
    "http://x.ads42.example/": ("ads*.example/", "block"),
    "http://ads.test/y.example/": (None, "review"),
    "http://tie.example/ab": ("tie.example/*b", "block"),
    r"http://odd.example/a+(b)[c]\E$/more": (r"odd.example/a+(b)[c]\E$", "block"),
    "http://odd.example/aabc": (None, "review"),
    "http://any.test/xyz": ("*/x", "block"),
    "http://void.example/": (None, "review"),
    None: (None, "review"),
}


def test_job_matches_reference_sql(spark, corpus):
    result = jobs.url_verdicts(spark, corpus)
    assert_tables_equal(result, run_reference_sql(corpus, "url_verdicts"))
    assert not uses_python_udf(result)


@pytest.mark.parametrize("limits", [{}, LOW_LIMITS_CONF], ids=["broadcast", "shuffled"])
def test_handles_wildcards_ties_and_special_characters(spark, configure, limits):
    configure(limits)
    urls = [*EXPECTED_VERDICTS, *["http://shop.example"] * 9]
    pages_df = create_local_dataframe(
        spark,
        [(url, 1, 1, 1) for url in urls],
        "url string, rule int, host int, address int",
    )
    rows = apply_url_rules(
        pages_df, create_local_dataframe(spark, RULES, RULES_SCHEMA), default="review"
    ).collect()
    assert len(rows) == len(urls)
    assert {(row.url, (row.rule, row.verdict)) for row in rows} == set(
        EXPECTED_VERDICTS.items()
    )
    assert {row.address for row in rows} == {1}


def test_rule_is_indexed_by_rarest_complete_token(spark):
    rules_df = create_local_dataframe(
        spark,
        [("news.example", "/sport/ten", "block"), ("ex*", "/a", "block")],
        RULES_SCHEMA,
    )
    tokens_df = create_local_dataframe(
        spark,
        [(token,) for token in ["example"] * 3 + ["news", "sport", "sport"]],
        "token string",
    )
    assert dict(index_rules(rules_df, tokens_df).select("rule", "token").collect()) == {
        "news.example/sport/ten": "news",
        "ex*/a": "",
    }


def test_empty_rule_set_returns_default_verdict(spark):
    pages_df = create_local_dataframe(
        spark, [("http://shop.example/",), (None,)], "url string"
    )
    result = apply_url_rules(
        pages_df, create_local_dataframe(spark, [], RULES_SCHEMA), default="review"
    )
    assert result.select("rule", "verdict").collect() == [(None, "review")] * 2
