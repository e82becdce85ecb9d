import re
from collections import defaultdict
from html import unescape
from urllib.parse import urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pointsieve.llm import queries
from pointsieve.llm.html_extraction import TemplateThreshold, extract_main_text
from pointsieve.llm.html_outline import PageOutline
from tests.llm.corpora import (
    assert_columns_preserved,
    in_order,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_column, collect_rows

# All pages and hosts in these tests are synthetic.


def make_pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def make_paragraph(seed):
    return " ".join(prose(seed, 40).split())


def extract_article_blocks(html):
    return PageOutline(html).article().blocks


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("a < b &amp;&#x41;&copy; &lt;p&gt; &amp;lt;", ["a < b &A© <p> &lt;"]),
        (
            "<P>one <b>t</b>wo\n\t x<p><b>3<br>four</P>five",
            ["one two x", "3", "four", "five"],
        ),
        (
            '<title>t</title><script>a="</p>"</script><!-- <p>c --><p title="a>b">x',
            ["x"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f",
            list("abcdef"),
        ),
        (
            "<nav>m</nav><header>h</header>x<aside>s</aside><form>f</form><footer>f",
            ["x"],
        ),
        ("<p hidden>h<p style='display: none'>h<p>x<button>b</button><svg/>y", ["xy"]),
        (
            "<div><a href=a>Home</a> <a href=b>News</a></div><p>See <a>it</a> now",
            ["See it now"],
        ),
        (
            "out<article><p>x<div class='ad top'>a</div><div id=comments>c</div></article>",
            ["x"],
        ),
        (
            "<article><header><h1>t</h1></header><p><a href=x>link</a></article>",
            ["t", "link"],
        ),
        ("<form><div class=sidebar-layout><main><p>x</main><p>s</div></form>", ["x"]),
        (
            "<form><div id=header><h1>s</h1></div><h1>t</h1><p>the text</form>",
            ["t", "the text"],
        ),
        ("<article class='post comments-open'><p>x<article class=comment>c", ["x"]),
        ("<div class=has-sidebar><p>x</div><div role=navigation>n</div>", ["x"]),
        ("<p>x<script>never closed <p>y", ["x"]),
    ],
)
def test_extracts_article_blocks_using_markup_only(html, blocks):
    assert extract_article_blocks(html) == blocks


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<main><h1>T</h1><p>@<div><article><p>Teaser card</article></div>",
            "T|@|Teaser card",
        ),
        (
            "<div class=content-sidebar-wrap><div class=content><h2>T</h2><p>@</div><aside>x",
            "T|@",
        ),
        (
            "<h1>T</h1><article class='post topic-social'><p>@</article><p>Imprint",
            "T|@",
        ),
        (
            "<article><p>@<section id=binary-search>a</section><div id=related-work>b",
            "@|a|b",
        ),
        ("<div><section><p>@</section><div id=related-work>b</div></div>", "@|b"),
        (
            "<div><p>@</div><div id=ad-hoc><h2>T</h2>a</div><div class=x-cookie-note>b",
            "@|T|a",
        ),
        ("<article><p>@<table><tr class=header><td>a<tr><td>b</table>", "@|a|b"),
        (
            "<header>Site</header><article><header><h2>Title</h2></header><p>@",
            "Title|@",
        ),
        ("<div><p>@<p>See <a>the full report</a>.</div>", "@|See the full report."),
        (
            "<ul><li><a>Home</a></ul><p>@<ul><li><a>Source</a></ul><p>End",
            "@|Source|End",
        ),
        (
            "<article><p>@<div class=x-share><a>Post it</a></div><ol class=comment-list><li>@ @",
            "@",
        ),
        ("<div class=x-promo>ab</div><div class=y-promo>cd</div>", "ab"),
    ],
)
def test_single_boilerplate_keyword_or_tag_does_not_remove_content(html, text):
    assert "|".join(
        extract_article_blocks(html.replace("@", make_paragraph(1)))
    ) == text.replace("@", make_paragraph(1))


def test_article_is_selected_after_template_removal(spark):
    html = f"<article><p>{make_paragraph(0) * 3}</article><div><p>{{}}</div>"
    pages = [(n, f"//a.test/{n}", html.format(make_paragraph(n))) for n in range(1, 7)]
    result = extract_main_text(make_pages(spark, pages))
    assert collect_column(result, "text", "page_id") == [
        make_paragraph(n) for n in range(1, 7)
    ]


def test_removes_exactly_the_repeated_subtrees_without_semantic_markup(
    spark, medium_tables
):
    def to_generic_markup(url, html):
        banner = f"<body><div><p>Welcome to {urlparse(url).hostname}<p>Since 1999</div>"
        generic_html = re.sub("(</?)(nav|article|footer|div)[^>]*", r"\1div", html)
        return generic_html.replace("<body>", banner)

    stored_rows = read_stored_rows(medium_tables, "pages", "page_id", "url", "html")
    rows = [
        (page_id, url, to_generic_markup(url, html))
        for page_id, url, html in stored_rows
    ]
    outlines = [(n, urlparse(url).hostname, PageOutline(html)) for n, url, html in rows]
    pages_by_subtree = defaultdict(set)
    for _, host, page in outlines:
        for digest, _, _ in page.subtrees:
            pages_by_subtree[host, digest].add(page.identity)
    expected = []
    for n, host, page in outlines:
        template_spans = [
            span
            for digest, *span in page.subtrees
            if len(pages_by_subtree[host, digest]) >= 3
        ]
        expected.append(
            (
                n,
                "\n".join(page.article(template_spans).blocks),
                sum(page.covered(template_spans)),
            )
        )
    threshold = TemplateThreshold(3, 1e-9)
    result = extract_main_text(make_pages(spark, rows), threshold, threshold)
    assert collect_rows(result, "page_id", "text", "n_template_blocks") == sorted(
        expected
    )
    assert sum("Welcome" in text for _, text, _ in expected) < len(rows) / 5


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            '< > </ <p> </p> <li> <a <div x=" <nav> </div> <!-- & a'.split()
        )
    )
)
def test_parses_arbitrary_malformed_html(fragments):
    page = PageOutline("".join(fragments))
    assert all(0 <= start < end <= len(page.blocks) for _, start, end in page.subtrees)


def test_unlabeled_templates_are_removed_only_on_hosts_where_they_repeat(either_spark):
    def make_html(n):
        body = f"<p>{make_paragraph(n)}<p>Written for our readers.<p>{make_paragraph(-n - 100)}"
        return f"<div><p>Welcome to this site</div><div>{body}{'<p>A saying.' * (n % 2)}</div>"

    def expected_text(n, *template):
        blocks = [
            *template[:1],
            make_paragraph(n),
            *template[1:],
            make_paragraph(-n - 100),
        ]
        return "\n".join(blocks + ["A saying."] * (n % 2))

    urls = [
        f"{('https://a.test', 'http://me@A.test:80')[n % 2]}/{n}" for n in range(12)
    ]
    urls += ["https://b.test/1", "https://b.test/2", None, None, None, "no host"]
    pages = make_pages(
        either_spark, [(n, url, make_html(n)) for n, url in enumerate(urls)]
    )
    template = ("Welcome to this site", "Written for our readers.")
    expected = [
        (n, expected_text(n), 2) if n < 12 else (n, expected_text(n, *template), 0)
        for n in range(18)
    ]
    assert (
        collect_rows(extract_main_text(pages), "page_id", "text", "n_template_blocks")
        == expected
    )


def test_duplicate_articles_are_not_treated_as_template(spark):
    html = "<div class=ad>{}</div><article><p>Always the same story.</article>"
    pages = make_pages(spark, [(n, f"//a.test/{n}", html.format(n)) for n in range(20)])
    assert set(collect_column(extract_main_text(pages), "text")) == {
        "Always the same story."
    }


def test_handles_edge_case_pages_conflicting_columns_and_empty_table(spark):
    paragraphs = [make_paragraph(n) for n in range(5000)]
    cases = [
        (None, None, ""),
        (1, "", ""),
        (2, "<p>x", "x"),
        (2, "<p>x", "x"),
        (2, "<p>y", "y"),
    ]
    cases += [
        (3, "<div><b>" * 50_000 + "deep", "deep"),
        (4, "<p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    pages = make_pages(spark, [(n, "https://a.test/", html) for n, html, _ in cases])
    result = extract_main_text(with_conflicting_columns(pages, "Text", "host", "main"))
    assert collect_rows(result, "page_id", "text") == in_order(
        (n, text) for n, _, text in cases
    )
    assert_columns_preserved(result)
    assert extract_main_text(make_pages(spark, [])).collect() == []


def test_query_extracts_articles_from_stored_pages(spark, medium_tables):
    expected = []
    for page_id, url, html in read_stored_rows(
        medium_tables, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_rows(queries.page_texts(spark, medium_tables)) == in_order(expected)
