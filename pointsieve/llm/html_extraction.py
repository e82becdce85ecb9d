"""Main text extraction from web pages by site template removal.

Every element subtree of every page is hashed, and the hashes are counted per host. A subtree that
recurs across many of a host's pages is treated as template and removed, regardless of its tag or
class names. The article is then located in the remaining text. Markup heuristics are only needed
for boilerplate that varies between pages, such as adverts and reader comments, and for hosts with
too few pages to compare.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pointsieve.llm.frames import (
    ROW_KEY,
    lookup_join,
    row_key_exprs,
    set_aside,
    checkpoint_and_count,
)
from pointsieve.llm.hot_keys import skew_aware_join
from pointsieve.llm.html_outline import PageOutline
from pointsieve.llm.text_sql import sanitize_utf8, sql_string_literal
from pointsieve.parameters import require_count, require_fraction
from pointsieve.scratch import SizedFrame

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_HOST = (
    f"nullif(lower(regexp_extract(url, {sql_string_literal(_HOST_PATTERN)}, 1)), '')"
)


@dataclass(frozen=True)
class TemplateThreshold:
    """Minimum distinct ``pages`` and ``share`` of a host's pages for a subtree to be template."""

    pages: int
    share: float

    def __post_init__(self) -> None:
        require_count("pages", self.pages, 2)
        require_fraction("share", self.share)

    @property
    def sql(self) -> str:
        """The threshold as a SQL predicate on the ``pages`` and ``host_pages`` columns."""
        return f"(pages >= {self.pages} AND pages / host_pages >= {self.share}D)"


def extract_main_text(
    pages: DataFrame,
    around_article: TemplateThreshold = TemplateThreshold(3, 0.05),
    within_article: TemplateThreshold = TemplateThreshold(5, 0.8),
) -> DataFrame:
    """Replace ``html`` with the extracted article ``text``, and add ``n_template_blocks``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Articles can legitimately share a sentence, so the default threshold for removing
    a subtree is much higher for ``within_article`` than for ``around_article``.

    Pages with the same text after markup-based filtering count once, so duplicate pages and rows
    are not mistaken for a template. A page whose ``url`` is null or has no host is filtered by
    markup alone, and ``page_id`` may be null. Null or empty ``html`` yields empty text. Pages of
    any length and depth are parsed in full, in linear time. If containers tie on text length, the
    first is taken as the article. Existing columns with the output names are overwritten, and empty
    input produces empty output.
    """
    key_exprs = row_key_exprs("page_id", "url", "html")
    df, passthrough = set_aside(
        pages, **key_exprs, host=_HOST, html=sanitize_utf8("html")
    )
    template_ranges = _template_ranges(df, around_article, within_article)
    extracted = lookup_join(df, template_ranges, ROW_KEY, "left").select(
        *passthrough.columns, _main_text_column()
    )
    extracted = extracted.select("*", "main.*")
    return passthrough.restore(extracted, "text", "n_template_blocks", without=["html"])


def _template_ranges(
    df: DataFrame, around_article: TemplateThreshold, within_article: TemplateThreshold
) -> SizedFrame:
    """Return each page's ``template`` block ranges, omitting pages that have none."""
    outlines = df.where("host IS NOT NULL").select(
        *ROW_KEY, F.xxhash64("host").alias("site"), _hash_subtrees()
    )
    outlines = checkpoint_and_count(
        outlines.select(*ROW_KEY, "site", "outline.*")
    ).frame
    site_counts = outlines.groupBy("site").agg(
        F.count_distinct("article").alias("host_pages")
    )
    subtrees = outlines.selectExpr(*ROW_KEY, "site", "article", "inline(subtrees)")
    subtree_counts = checkpoint_and_count(
        subtrees.groupBy("site", "subtree")
        .agg(F.count_distinct("article").alias("pages"))
        .where(f"pages >= {min(around_article.pages, within_article.pages)}")
    )
    recurring = skew_aware_join(
        subtree_counts.frame, checkpoint_and_count(site_counts), ["site"]
    )
    recurring = checkpoint_and_count(
        recurring.where(f"{around_article.sql} OR {within_article.sql}")
    )
    return checkpoint_and_count(
        skew_aware_join(subtrees, recurring, ["site", "subtree"])
        .where(f"if(in_article, {within_article.sql}, {around_article.sql})")
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(F.array("first", "end")).alias("template")),
        "size(template)",
    )


def _hash_subtrees() -> Column:
    """Build a struct column with the ``article`` hash and hashed ``subtrees`` of ``html``."""
    fields = {"subtree": pa.int64(), "first": pa.int32(), "end": pa.int32()}
    subtree_type = pa.struct(fields | {"in_article": pa.bool_()})
    return_type = pa.struct({"article": pa.int64(), "subtrees": pa.list_(subtree_type)})

    def parse_outline(html: str) -> tuple[int, list[tuple]]:
        page = PageOutline(html)
        body = page.article().body
        subtrees = [
            (digest, start, end, start < body.stop and end > body.start)
            for digest, start, end in page.subtrees
        ]
        return page.identity, subtrees

    @F.arrow_udf(from_arrow_type(return_type))
    def outline_udf(pages: pa.Array) -> pa.Array:
        return pa.array(
            (parse_outline(html.as_py()) for html in pages),
            return_type,
            size=len(pages),
        )

    return outline_udf("html").alias("outline")


def _main_text_column() -> Column:
    """Build a struct column with the ``text`` of ``html``, minus boilerplate and ``template``."""
    return_type = pa.struct({"text": pa.string(), "n_template_blocks": pa.int64()})

    def extract_text(html: str, template_ranges: list[list[int]]) -> tuple[str, int]:
        page = PageOutline(html)
        return "\n".join(page.article(template_ranges).blocks), sum(
            page.covered(template_ranges)
        )

    @F.arrow_udf(from_arrow_type(return_type))
    def main_text_udf(pages: pa.Array, templates: pa.Array) -> pa.Array:
        inputs = zip(pages, templates)
        results = [
            extract_text(html.as_py(), ranges.as_py() or []) for html, ranges in inputs
        ]
        return pa.array(results, return_type)

    return main_text_udf("html", "template").alias("main")
