import html
import re
from collections import Counter

import pytest

from memowatch.llm import html_extraction, jobs, lookups
from memowatch.llm.html_extraction import extract_main_text, find_content_paths
from memowatch.llm.html_outline import parse_outline
from memowatch.llm.tables import materialize
from memowatch.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_PAGES,
    PAGES_SCHEMA,
    LOW_LIMITS_CONF,
    generate_text,
    sample,
    get_shuffled_columns,
)

# All pages in this module are synthetic.
A, B, C = (generate_text(name, 40) for name in "abc")
BOILERPLATE_HTML = f"""<header><h1><a href="/">Site</a></h1><p>Tagline</p></header><div id="cookieBar">{C}</div>
    <div class="x1"><a href=a>One</a> | <a href=b>Two</a> | <a href=c>Three</a></div><aside>{C}</aside>"""
POST_HTML = f'<article class="post comments-open"><h2>T</h2><p>{A}</p></article>'
LINK_LIST_HTML = (
    "<ul><li><a href=a>Ada</a><li><a href=b>Bo</a><li><a href=c>Cy</a></ul>"
)
# Article fragments that resemble boilerplate, mapped to their expected extracted text.
IN_CONTENT_CASES = {
    "<section id=related-work><h2>Related work</h2>Much.</section>": "\nRelated work\nMuch.",
    "<section id=social-impact>Some.</section><section id=public-comments>Few.</section>": "\nSome.\nFew.",
    "<table><tr class=header><th>Year<th>Sum</table>": "\nYear\nSum",
    "<pre><code>x = 1 <span class=hljs-comment># one</span></code></pre>": "\nx = 1 # one",
    "<section><header><h2>Part</h2></header>More.</section>": "\nPart\nMore.",
    LINK_LIST_HTML: "\nAda\nBo\nCy",
    f"<div id=disqus_thread>{C}</div><div class='comment-list'>{C}</div><div class=gpt-ad-2>{C}</div>": "",
    f"<section id=ad-hoc-networks>Ours.</section><div class=ad-300x250>{C}</div>": "\nOurs.",
    f"<div class=related-reading>{LINK_LIST_HTML}</div><nav>{LINK_LIST_HTML}</nav>": "",
    "<h2><a class=header href=#p>Part</a></h2><h3><button>Why?</button></h3>": "\nPart\nWhy?",
    "<h2>Part<button>Copy</button> <a class=share href=s>Share</a></h2>": "\nPart",
    "<p>Open <span class=menu>File</span> <i class=ad>Buy</i> and <b class=notice>wait</b>.": "\nOpen File and wait.",
    "<table class=market-share><tr><th>Firm<td>12%</table><table class=share><tr><td>Mail it</table>": "\nFirm\n12%",
    "<ol class=commentlist><li>Nice</ol><div id=comments-holder>Nice</div><video>Cannot play</video>": "",
    "<div class=widget>Sunny today</div>": "",
}
WIDGET_TEMPLATE = "<div class='kit-widget kit-widget-{}'><div class=kit-widget-container>{}</div></div>"
PAGE_BUILDER_HTML = (
    WIDGET_TEMPLATE.format("heading", "<h1>T</h1>")
    + WIDGET_TEMPLATE.format("text", A * 9)
    + WIDGET_TEMPLATE.format("share", "Mail it")
)
CASES = {
    f"{BOILERPLATE_HTML}<main>{PAGE_BUILDER_HTML}{WIDGET_TEMPLATE.format('text', B)}</main>": f"T\n{A * 9}\n{B}",
    f"{BOILERPLATE_HTML}<div>{PAGE_BUILDER_HTML}</div><div class=sidebar>{WIDGET_TEMPLATE.format('text', C)}</div>": f"T\n{A * 9}",
    f"<title>T | Site</title>{BOILERPLATE_HTML}<div class='widget Blog'>{POST_HTML}</div>": f"T\n{A}",
    f"<title>T | Site</title>{BOILERPLATE_HTML}<article class=topic-advertising><h2>T</h2>{A}</article>": f"T\n{A}",
    f"<title>T | Site</title>{BOILERPLATE_HTML}<form><div id=content><h2>T</h2>{A}</div></form>": f"T\n{A}",
    f"{BOILERPLATE_HTML}<article class=section-social><h1>T</h1>{A}</article>": f"T\n{A}",
    f"<title>T</title>{BOILERPLATE_HTML}<div class=share><h4>T</h4>Mail it</div>{POST_HTML}": f"T\n{A}",
    "<title>Site</title><div class=masthead><h2>Site</h2><p>Tagline</p></div>": "",
    BOILERPLATE_HTML + POST_HTML: f"T\n{A}",
    f"{BOILERPLATE_HTML}<div class=content-sidebar-wrap>{POST_HTML}<div class=sidebar>{B[:20]}</div></div>": f"T\n{A}",
    f"{BOILERPLATE_HTML}<div class=sidebar>{POST_HTML}</div>": "",
    **{
        f"{BOILERPLATE_HTML}<article><p>{A}</p>{fragment}</article>": A + text
        for fragment, text in IN_CONTENT_CASES.items()
    },
    f"{BOILERPLATE_HTML}<main><article><h1>T</h1><p>{A}</p></article><div id=comments><p>{C * 9}</p></div></main>": f"T\n{A}",
    f"{BOILERPLATE_HTML}<div><h1>T</h1><div class=text><p>{A}<p>{B}</div></div><footer>{C}": f"T\n{A}\n{B}",
    f"<div id=main><header class=main-header><h1>Site</h1></header><div>{A * 9}</div><div>Since 1990</div>": A
    * 9,
    f"<div><h1>T</h1><div>By someone</div><div class=story>{A * 9}</div><div>{B}</div></div>": f"T\n{A * 9}",
    f"<main><header><h1>T</h1><p>Monday</header><div class=content>{A}</div></main>": f"T\n{A}",
    f"<title>T | Site</title><div><h2>T</h2>{A}</div><div><h2>Others say</h2>{B} {B[:99]}</div>": f"T\n{A}",
    f"{BOILERPLATE_HTML}<h1>T</h1><p>{A}</p><footer>{C}</footer>": f"T\n{A}",
    f"{BOILERPLATE_HTML}<article></article><footer>{C}</footer>": "",
    f"{BOILERPLATE_HTML}<article><p>Short.</p></article>": "Short.",
    f"<article><header><h1>T</h1><p>By someone</p></header><section>{A * 9}</section><section>{B}": f"T\n{A * 9}\n{B}",
    f"<article><p>{A}</p><div class='ad-slot'>{C}</div><form><label>Mail</label></form><p>{B}</p>": f"{A}\n{B}",
    f"<article><p>{A}<span hidden>x</span><span style='display: none'>y</span><button>Like</button>": A,
    f"<form><div class='sidebar-layout'><main><p>{A}</p></main><div class=sidebar>Links</div></div></form>": A,
    f"<article class='post tag-cookies has-comments'><h2 id=related-work>H</h2>{A}</article>": f"H\n{A}",
    f"<article>{A}</article><section class=comments><article>{C * 5}</article></section>": A,
    f"<div><p>{A}<ul><li>{B}<li>{C}<li>{B}</ul><table><tr><td>1<td>2</table></div>": f"{A}\n{B}\n{C}\n{B}\n1\n2",
    "<p> a\n\t<b>b</b>c&nbsp;&amp;lt; &#x1F600;&eacute; <a href='>'>d</a> 1 < 2<br>e </p>": "a bc &lt; 😀é d 1 < 2\ne",
    '<TITLE>t</TITLE><SCRIPT>"</p><p>"</SCRIPT><style>p{}</style><!-- <p>no</p> --><P>same</P><p>same': "same\nsame",
    "<svg><path d='1'/><text>no</text></svg><p>yes</p><script>never closed": "yes",
    "</div></p>plain text": "plain text",
    "<div>" * 50_000 + "deep": "deep",
    "<p>before</p>" + "<a x='" * 50_000: "before",
    "<p>&#" + "9" * 5000 + ";</p>": "�",
}


def test_job_extracts_only_article_text(spark, corpus):
    rows = jobs.page_texts(spark, corpus).collect()
    texts = {row.page_id: row.text for row in rows}
    assert len(rows) == len(sample("pages") + EDGE_CASE_PAGES)
    assert all(row.n_chars == len(row.text) for row in rows)
    assert (texts[9001], texts[9002], texts[None], texts[9007]) == (
        "",
        "",
        "Same é",
        generate_text("page", 200_000),
    )
    for page_id, _, page in sample("pages"):
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        assert texts[page_id] == "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )


def test_extracts_main_text_across_page_layouts(spark):
    pages_df = create_local_dataframe(
        spark, [(n, None, page) for n, page in enumerate(CASES)], PAGES_SCHEMA
    )
    extracted_df = extract_main_text(
        pages_df.withColumns({"text": pages_df.page_id, "host": pages_df.page_id})
    )
    assert [row.text for row in extracted_df.orderBy("host").collect()] == list(
        CASES.values()
    )


@pytest.mark.parametrize("limits", [{}, LOW_LIMITS_CONF], ids=["broadcast", "shuffled"])
def test_per_host_voting_corrects_outlier_pages(spark, configure, limits):
    configure(limits)

    def make_page(page_id: int, article_class: str, other_class: str) -> str:
        lengths = (5, 300) if page_id == 0 else (200, 20)
        containers = [
            (article_class.format(page_id), generate_text(page_id, lengths[0])),
            (other_class, generate_text(-1, lengths[1])),
        ]
        return (
            "<div>"
            + "".join(
                f'<div class="{css_class}"><p>{text}</p></div>'
                for css_class, text in containers
            )
            + "</div>"
        )

    layouts = {
        "a.test": ("k12", "k34"),
        "b.test": ("k34", "k12"),
        "c.test": ("x p-{}", "y"),
    }
    rows = [
        (n, f"https://{host}/{n}", make_page(n, *layout))
        for host, layout in layouts.items()
        for n in range(8)
    ]
    pages_df = create_local_dataframe(
        spark, [*rows, (8, "https://a.test/other", f"<main>{A}</main>")], PAGES_SCHEMA
    )
    content_paths_df = find_content_paths(pages_df)
    # When the two containers' classes differ only in digits, the outlier page still votes for the generalised path.
    expected_votes = [
        ("a.test", 7),
        ("a.test", 8),
        ("b.test", 7),
        ("b.test", 8),
        ("c.test", 7),
    ]
    assert (
        sorted((row.host, row.votes) for row in content_paths_df.collect())
        == expected_votes
    )
    expected_texts = {0: generate_text(0, 5), 8: A} | {
        n: generate_text(n, 200) for n in range(1, 8)
    }
    assert all(
        row.text == expected_texts[row.page_id]
        for row in extract_main_text(pages_df, content_paths_df).collect()
    )
    assert extract_main_text(pages_df, content_paths_df.limit(0)).where(
        "page_id = 0"
    ).first().text == generate_text(-1, 300)


def extract_texts(spark, pages: list[str]) -> list[str]:
    pages_df = create_local_dataframe(
        spark,
        [(n, f"https://site.test/{n}", page) for n, page in enumerate(pages)],
        PAGES_SCHEMA,
    )
    return [
        row.text for row in extract_main_text(pages_df).orderBy("page_id").collect()
    ]


def test_extracts_articles_from_host_with_multiple_templates(spark):
    primary_pages = [f"<div class=one>{generate_text(n, 50)}</div>" for n in range(6)]
    secondary_pages = [
        f"<div class=one>{'Teaser' * (n % 2)}</div><div class=two>{generate_text(n, 50)}</div>"
        for n in range(6, 10)
    ]
    rare_pages = [
        f"<div class=one> </div><div class=three>{generate_text(10, 50)}</div>"
    ]
    assert extract_texts(spark, primary_pages + secondary_pages + rare_pages) == [
        generate_text(n, 50) for n in range(11)
    ]


def test_removes_link_lists_repeated_across_distinct_articles(spark):
    pages = [
        f"<article><p>{generate_text(n, 50)}</p>{LINK_LIST_HTML}{LINK_LIST_HTML.replace('Bo', str(n))}</article>"
        for n in range(4)
    ]
    assert extract_texts(spark, pages + pages[:1] * 5) == [
        f"{generate_text(n, 50)}\nAda\n{n}\nCy" for n in [0, 1, 2, 3] + [0] * 5
    ]


def test_voting_matches_in_memory_reference_without_shuffling_pages(
    spark, configure, monkeypatch
):
    configure(LOW_LIMITS_CONF)
    monkeypatch.setattr(lookups, "ROWS_PER_STRETCH", 7)
    page_template = "".join(
        f"<div class={css_class}>{{}}</div>" for css_class in ("a1", "a2", "b", "c")
    )
    pages = [
        (
            f"h{n % 9}",
            page_template.format(
                *(generate_text(n, 1 + (n * k % 11) ** 3) for k in range(1, 5))
            ),
        )
        for n in range(80)
    ]
    page_votes = [
        (host, html_extraction._compute_page_votes(parse_outline(page))["paths"])
        for host, page in pages
    ]
    vote_counts = Counter((host, path) for host, paths in page_votes for path in paths)
    pages_per_host = Counter(host for host, _ in pages)
    expected_paths = {
        (host, path)
        for (host, path), count in vote_counts.items()
        if count >= max(2, 0.2 * pages_per_host[host])
    }

    pages_df = materialize(
        create_local_dataframe(
            spark,
            [(n, f"http://{host}", page) for n, (host, page) in enumerate(pages)],
            PAGES_SCHEMA,
        ),
        "p",
    )
    assert {
        (row.host, row.path) for row in find_content_paths(pages_df).collect()
    } == expected_paths
    extracted_df = extract_main_text(pages_df)
    expected_texts = [
        html_extraction._extract_page_text(
            page, {path for path_host, path in expected_paths if path_host == host}
        )
        for host, page in pages
    ]
    assert (
        not get_shuffled_columns(extracted_df)
        and [row.text for row in sorted(extracted_df.collect())] == expected_texts
    )
