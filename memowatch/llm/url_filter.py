"""Allow or block URLs using pattern rules, without evaluating every rule against every URL.

Each rule is indexed by one token that every matching URL must contain: its least frequent literal token
among the input URLs. URLs are joined to this index on their tokens, and regular expressions are evaluated
only for the resulting candidate rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
)

from memowatch.functions.text import ascii_lower, null_to_empty
from memowatch.llm.tables import join_lookup, materialize
from memowatch.operators.skew import broadcast_if_small, join_skewed

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
TOKEN_PATTERN = r"[A-Za-z0-9]+"
# Matches rule tokens that are not adjacent to a wildcard, which could extend them.
LITERAL_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
# Added to every URL's tokens, and used as the index key for rules with no literal token.
MATCH_ALL_TOKEN = ""


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return ascii_lower(regexp_extract(null_to_empty(url), HOST_AND_PATH_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return regexp_extract(null_to_empty(url), HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, the best matching ``rule`` and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains when
    its path is a prefix of the URL's path; ``*`` matches any characters within the host or the path. The
    longest rule takes precedence, with ties resolved in favor of ``block`` over ``allow``. If no rule matches,
    ``rule`` is null and the verdict is ``default``. A null host or path in a rule matches anything, and rules
    with a null verdict are ignored.
    """
    parsed_pages = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    address = concat("host", "path")
    addresses = materialize(
        parsed_pages.select(address.alias("address")).distinct(), "addresses"
    )
    tokens = array_distinct(
        array_append(
            regexp_extract_all("address", lit(TOKEN_PATTERN), 0), MATCH_ALL_TOKEN
        )
    )
    url_tokens = addresses.select("address", explode(tokens).alias("token"))

    candidates = join_skewed(url_tokens, index_rules(rules, url_tokens), ["token"])
    precedence = struct(length("rule"), col("verdict") == "block", "rule", "verdict")
    best_matches = (
        candidates.where(regexp_like("address", "regex"))
        .groupBy("address")
        .agg(F.max(precedence).alias("won"))
    )
    best_matches = materialize(
        best_matches.select("address", "won.rule", "won.verdict"), "url-verdicts"
    )
    return join_lookup(parsed_pages, address, best_matches, "left").withColumn(
        "verdict", coalesce("verdict", lit(default))
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each distinct ``rule``, with its ``verdict`` and ``regex``, by its rarest ``token`` in ``url_tokens``."""
    host = ascii_lower(coalesce("host", lit("*")))
    path = null_to_empty("path")
    regex = concat(
        lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        lit(r"(?=/|\z)"),
        _wildcard_to_regex(path, ".*"),
    )
    literals = regexp_extract_all(
        concat(host, lit("/"), path, lit("*")), lit(LITERAL_TOKEN_PATTERN), 0
    )
    rule_tokens = (
        rules.where("verdict IS NOT NULL")
        .select(
            concat(host, path).alias("rule"),
            "verdict",
            regex.alias("regex"),
            explode_outer(literals),
        )
        .select(
            "rule",
            "verdict",
            "regex",
            coalesce("col", lit(MATCH_ALL_TOKEN)).alias("token"),
        )
    )
    distinct_tokens = broadcast_if_small(rule_tokens.select("token").distinct())
    token_counts = (
        url_tokens.join(distinct_tokens, "token", "left_semi").groupBy("token").count()
    )
    rarest_token = min_by("token", struct(coalesce("count", lit(0)), "token")).alias(
        "token"
    )
    return materialize(
        rule_tokens.join(token_counts, "token", "left")
        .groupBy("rule", "verdict", "regex")
        .agg(rarest_token),
        "rule-index",
    )


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return regexp_replace(escaped, r"\*+", wildcard_regex)
