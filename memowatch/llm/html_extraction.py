"""Extract the main text of web pages, using per-host voting to locate the content.

Single-page heuristics can fail, e.g. when the comments are longer than the article. Each page therefore
scores its containers and votes for the best one's generalised path of tags and classes. Spark aggregates
the votes per host, and a second pass extracts each page's text using its host's winning paths. Pages also
vote on ambiguous blocks in their content, such as link lists: a block that recurs verbatim alongside different
articles is template boilerplate. Only votes and hosts are shuffled, never the HTML.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, arrow_udf, col, collect_list, sort_array

from memowatch.functions.fragments import aggregate
from memowatch.functions.text import null_to_empty
from memowatch.llm.html_outline import (
    ARTICLE_WORDS,
    CONTENT_WORDS,
    BOILERPLATE_WORDS,
    HEADING_TAGS,
    Element,
    Outline,
    parse_outline,
)
from memowatch.llm.lookups import look_up
from memowatch.llm.tables import sanitize_utf8, materialize
from memowatch.llm.url_filter import url_host
from memowatch.operators.skew import join_skewed

# Fraction of a container's score that propagates to its parent; lists and tables propagate all of it.
PARENT_SCORE_WEIGHT = 0.6
EMBEDDED_CONTENT_TAGS = {"dl", "figure", "ol", "table", "ul"}
TAG_BOOSTS = {"article": 3.0, "main": 1.5}
NAME_BOOST = 1.5
SECTIONING_TAGS = {"article", "main", "section"}
# Articles have a title, unlike the comments and teasers that compete with them.
TITLE_BOOST = 2.0
# Two articles can legitimately list the same links, so more pages are required to treat a block as boilerplate.
MIN_RECURRING_PAGES = 3
PAGE_VOTES_TYPE = pa.struct({"paths": pa.list_(pa.int64()), "article": pa.int64()})


def find_content_paths(
    pages: DataFrame, min_share: float = 0.2, min_votes: int = 2
) -> DataFrame:
    """Return, per ``host``, each ``path`` hash that receives ``votes`` from at least ``min_share`` of its pages.

    A page votes for both the generalised and the exact path of its container; the exact path also wins when its
    digits are part of the template. A host thus has at most 2 / ``min_share`` winning paths, regardless of page count.
    Negative hashes identify recurring blocks, bounded by 1 / ``min_share`` times the ambiguous blocks per page.
    Pages without a host or without text do not vote.
    """
    vote_udf = arrow_udf(_compute_votes, "paths array<bigint>, article bigint")
    pages_with_host = pages.select(url_host("url").alias("host"), "html").where(
        "host <> ''"
    )
    page_votes = pages_with_host.select(
        "host", vote_udf(sanitize_utf8("html")).alias("ballot")
    )
    path_votes = page_votes.selectExpr(
        "host", "ballot.article", "posexplode_outer(ballot.paths) AS (choice, path)"
    )
    agg_exprs = {
        "votes": "count(path)",
        "voters": "count_if(choice = 0)",
        "is_shared": "min(article) < max(article)",
    }
    vote_counts = materialize(
        aggregate(path_votes, ["host", "path"], agg_exprs), "path-votes"
    )
    host_totals = aggregate(vote_counts, ["host"], {"voters": "sum(voters)"})
    eligible = vote_counts.where(
        f"votes >= {max(min_votes, 1)} AND (path >= 0 OR is_shared AND votes >= {MIN_RECURRING_PAGES})"
    )
    candidates = join_skewed(
        eligible.select("host", "path", "votes"), host_totals, ["host"]
    )
    return candidates.where(col("votes") >= min_share * col("voters"))


def extract_main_text(pages: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """Add a ``text`` column with each page's article: its blocks in document order, joined by newlines.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are excluded.
    Character references are decoded and whitespace is collapsed within each block. Each page uses its
    highest-scoring container among its host's ``winners`` (computed from ``pages`` by default), so tied
    votes have no effect. If none contains text, it falls back to its own best container. Score ties
    go to the later container. Null HTML, or a page without an article, yields an empty string.
    """
    winners = find_content_paths(pages) if winners is None else winners
    sorted_paths = sort_array(collect_list("path")).cast("array<string>")
    host_paths = materialize(
        winners.groupBy("host").agg(array_join(sorted_paths, " ").alias("text")),
        "winning-paths",
    )
    with_paths = look_up(pages, url_host("url"), host_paths)
    return with_paths.withColumn(
        "text",
        arrow_udf(_texts, "string")(sanitize_utf8("html"), null_to_empty("text")),
    )


def _compute_votes(pages: pa.Array) -> pa.Array:
    return pa.array(
        [_compute_page_votes(parse_outline(page.as_py())) for page in pages],
        PAGE_VOTES_TYPE,
    )


def _compute_page_votes(outline: Outline) -> dict:
    """Return the ``paths`` a page votes for, plus a hash identifying its ``article`` if it has ambiguous blocks."""
    if not (best := _find_best_container(_scores(outline))):
        return {"paths": []}
    block_hashes = set(_hash_ambiguous_blocks(outline).values())
    article_hash = (
        xxhash.xxh32_intdigest(_render_text(outline, {best}).encode())
        if block_hashes
        else None
    )
    return {
        "paths": [*{best.path, best.exact_path}, *block_hashes],
        "article": article_hash,
    }


def _hash_ambiguous_blocks(outline: Outline) -> dict[Element, int]:
    """Map each ambiguous block to a negative hash of its words and size. The size covers nested ambiguous blocks."""
    block_words = defaultdict(list)
    for element, text in filter(None, outline.pieces):
        if element.doubtful and not text.isspace():
            block_words[element.doubtful] += text.split()
    return {
        block: ~(xxhash.xxh64_intdigest(" ".join(words).encode(), block.size) >> 1)
        for block, words in block_words.items()
    }


def _texts(pages: pa.Array, paths: pa.Array) -> pa.Array:
    winners = (
        {int(path) for path in path_list.split()} for path_list in paths.to_pylist()
    )
    return pa.array(
        map(_extract_page_text, (page.as_py() for page in pages), winners), pa.string()
    )


def _extract_page_text(html: str, winners: set[int]) -> str:
    outline = parse_outline(html)
    for block, block_hash in _hash_ambiguous_blocks(outline).items():
        block.furniture |= block_hash in winners
    selected = _select_containers(_scores(outline), winners)
    return (
        _render_text(outline, selected | _find_preceding_title(outline, selected))
        if selected
        else ""
    )


def _scores(outline: Outline) -> dict[Element, float]:
    """Score each non-boilerplate container as an article candidate, mainly by the length of its non-link text."""
    content = _collect_content_elements(outline, {outline.elements[0]})
    text_weights = defaultdict(float)
    with_title = set()
    scores = {}
    for element, text in filter(None, outline.pieces):
        if element in content and element.tag != "a":
            text_weights[element.container] += len(text.strip())
            if _is_title(outline, element, text):
                with_title.add(
                    element.container
                    if element.container in content
                    else element.container.parent.container
                )
    for element in reversed(outline.elements):
        if element.container is element and element in content:
            boost = TAG_BOOSTS.get(
                element.tag, NAME_BOOST if element.words & CONTENT_WORDS else 1.0
            )
            boost *= TITLE_BOOST if element in with_title else 1.0
            scores[element] = (
                0.0
                if element.tag in EMBEDDED_CONTENT_TAGS
                else text_weights[element] * boost
            )
            if element.parent:
                decay = (
                    1.0 if element.tag in EMBEDDED_CONTENT_TAGS else PARENT_SCORE_WEIGHT
                )
                text_weights[element.parent.container] += text_weights[element] * decay
    return scores


def _is_title(outline: Outline, element: Element, text: str) -> bool:
    if element.tag not in HEADING_TAGS or text.isspace():
        return False
    return element.tag == "h1" or outline.title.startswith(" ".join(text.split()))


def _iter_enclosing_containers(element: Element) -> Iterator[Element]:
    while element.parent:
        yield element.container
        element = element.container.parent or element.container
    yield element


def _find_best_container(scores: dict[Element, float]) -> Element | None:
    """Return the highest-scoring container or its enclosing ``<article>``. Inside a widget, ``<main>`` also counts."""
    best = max(scores, key=scores.get)
    root_tags = {
        "article",
        *(
            "main"
            for ancestor in _iter_enclosing_containers(best)
            if "widget" in ancestor.words
        ),
    }
    articles = (
        ancestor
        for ancestor in _iter_enclosing_containers(best)
        if ancestor.tag in root_tags
    )
    return next(articles, best) if scores[best] else None


def _select_containers(scores: dict[Element, float], winners: set[int]) -> set[Element]:
    """Select the highest-scoring container on any winning path, preferring exact paths to their generalised forms.

    Containers that share a class are treated as parts of one article. Tags without a class or id share
    only their position, so only the best of them is selected.
    """
    exactly_matched = {
        element.path
        for element, score in scores.items()
        if score and element.exact_path in winners
    }
    general_paths = winners - exactly_matched
    matches = [
        e
        for e, score in scores.items()
        if score and (e.exact_path in winners or e.path in general_paths)
    ]
    if not matches:
        return {_find_best_container(scores)} - {None}
    best = max(matches, key=scores.get)
    return (
        {best}
        if best.step == best.tag
        else {match for match in scores if match.exact_path == best.exact_path}
    )


def _find_preceding_title(outline: Outline, selected: set[Element]) -> set[Element]:
    """Find the title before the article body: in the article's header, or nearby if the body has no leading heading."""
    body = _collect_content_elements(outline, selected)
    content = _collect_content_elements(outline, {outline.elements[0]})
    title = None
    for element, text in filter(None, outline.pieces):
        if element in body and not text.isspace():
            if title is None:
                break
            in_article_header = title.container not in content
            is_nearby = (
                title.container in _iter_enclosing_containers(element)
                or "widget" in title.container.words
            )
            introduces_body = element.tag not in HEADING_TAGS and is_nearby
            return {title} if in_article_header or introduces_body else set()
        if element in content and _is_title(outline, element, text):
            title = element
    return set()


def _collect_content_elements(outline: Outline, roots: set[Element]) -> set[Element]:
    """Return ``roots`` and their non-boilerplate descendants. From an article's header, only headings are included."""
    content, header_elements = set(), set()
    for element in outline.elements:
        if element in roots or (element.parent in content and not element.furniture):
            content.add(element)
        elif element.hidden:
            continue
        elif element.parent in header_elements or (
            element.parent in content and _is_article_header(element)
        ):
            (content if element.tag in HEADING_TAGS else header_elements).add(element)
    return content


def _is_article_header(element: Element) -> bool:
    container = element.parent.container
    is_header = element.tag == "header" or element.words & BOILERPLATE_WORDS == {
        "header"
    }
    return is_header and (
        element.parent.in_article
        or container.tag in SECTIONING_TAGS
        or bool(element.words & ARTICLE_WORDS)
    )


def _render_text(outline: Outline, roots: set[Element]) -> str:
    content = _collect_content_elements(outline, roots)
    blocks = (
        text_nodes for is_block, text_nodes in groupby(outline.pieces, bool) if is_block
    )
    lines = (
        " ".join("".join(text for element, text in block if element in content).split())
        for block in blocks
    )
    return "\n".join(filter(None, lines))
