"""Extract the main text of web pages by removing each site's repeated boilerplate (its template).

Every block of a page is hashed together with its descendants, Spark counts the hashes per host, and subtrees that
recur on many of a host's pages are removed. Frequency counts cannot detect boilerplate that differs on every page,
such as comments, or the template of a host with few pages. A second pass therefore drops elements that the page's
own markup identifies as boilerplate, but never those that contain the main content.

Only hashes are shuffled for counting, keyed by host and hash, so a very large host is spread across all tasks. A
host's template is at most ``1 / min_share`` times the size of its average page, regardless of its page count. When
the templates are small enough in total, they are broadcast as one sorted array that each task uses for lookups.
Otherwise, subtrees and templates are joined on the hash, and each page receives only its own matches.
"""

from collections.abc import Container
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count_distinct,
    expr,
    greatest,
    inline_outer,
    lit,
    lower,
    nullif,
    regexp_extract,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from wardlake.llm.markup import ARTICLE, BODY, MAIN, Element, Page, with_descendants
from wardlake.llm.texts import sanitize_text
from wardlake.operators.keyed import skew_safe_join, with_group_aggregates
from wardlake.session import scratch_table

SUBTREES_TYPE = pa.list_(
    pa.struct({"subtree": pa.int64(), "place": pa.int64(), "in_article": pa.bool_()})
)
OUTLINE_TYPE = pa.struct({"text": pa.string(), "subtrees": SUBTREES_TYPE})
EXTRACTION_TYPE = pa.struct({"text": pa.string(), "template_chars": pa.int64()})
# Sentinel subtree emitted by every page, so its count equals the host's page count.
WHOLE_PAGE = -1
# An article or main element is treated as the content if it has a headline or this share of the remaining text.
MIN_CONTENT_SHARE = 0.2
# Maximum number of template subtrees to broadcast, at eight bytes each.
MAX_SENT_SUBTREES = 4_000_000


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum count and share of a host's distinct pages that must contain a subtree to make it part of the template."""

    min_pages: int
    min_share: float

    def is_met(self) -> Column:
        return col("pages") >= greatest(
            lit(self.min_pages), self.min_share * col("host_pages")
        )


@dataclass(frozen=True)
class TemplateThresholds:
    """Recurrence thresholds for a subtree, depending on its position in the page.

    The threshold is highest inside articles, because articles quote each other. It is lowest at positions outside
    articles where at least ``rotation_share`` of the subtrees recur, which indicates rotating menus or ads.
    """

    inside_article: RecurrenceThreshold = RecurrenceThreshold(
        min_pages=5, min_share=0.9
    )
    rotating: RecurrenceThreshold = RecurrenceThreshold(min_pages=3, min_share=0.005)
    elsewhere: RecurrenceThreshold = RecurrenceThreshold(min_pages=3, min_share=0.5)
    rotation_share: float = 0.8


def host(url: Column | str) -> Column:
    """Return the lowercase hostname of a URL, or null if it has none."""
    hostname = regexp_extract(
        url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]+)", 1
    )
    return nullif(lower(hostname), lit(""))


def count_subtrees(pages: DataFrame) -> DataFrame:
    """Count how many of each host's ``pages (url, html)`` contain each subtree.

    Returns ``(host, place, in_article, subtree, pages)``. Pages with identical text count once, so duplicates of an
    article do not turn it into a template.
    """
    by_subtree = _explode_subtrees(pages).groupBy(
        "host", "place", "in_article", "subtree"
    )
    return by_subtree.agg(count_distinct("content").alias("pages"))


def site_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return ``(host, subtree)`` for each subtree hash in ``pages (url, html)`` that meets its recurrence threshold."""
    counts = count_subtrees(pages)
    position_columns = ["host", "place", "in_article"]
    # Collapse subtrees that occur only once into a single count per position.
    counts = counts.groupBy(
        *position_columns, expr("if(pages > 1, subtree, NULL) AS subtree")
    )
    counts = scratch_table(counts.agg(F.sum("pages").alias("pages")))

    recurring_share = expr(
        "sum(pages) FILTER (WHERE subtree IS NOT NULL) / sum(pages) AS recurring_share"
    )
    host_pages = counts.where(col("subtree") == WHOLE_PAGE).selectExpr(
        "host", "pages AS host_pages"
    )
    recurring = with_group_aggregates(counts, position_columns, recurring_share).where(
        col("subtree") != WHOLE_PAGE
    )
    is_template = (
        when(col("in_article"), thresholds.inside_article.is_met())
        .when(
            col("recurring_share") >= thresholds.rotation_share,
            thresholds.rotating.is_met(),
        )
        .otherwise(thresholds.elsewhere.is_met())
    )
    template_subtrees = skew_safe_join(recurring, host_pages, ["host"]).where(
        is_template
    )
    return scratch_table(template_subtrees.select("host", "subtree").distinct())


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None, id_column: str = "page_id"
) -> DataFrame:
    """Return the id, ``url``, main ``text`` and ``template_chars`` for each row of ``pages (id, url, html)``.

    ``template_chars`` is the number of characters removed as template. ``templates`` is computed from ``pages`` by
    default, but may come from an earlier crawl. Character references are decoded, runs of ASCII whitespace collapse
    to a single space, and blocks are joined with a single space.

    Null or empty HTML produces empty text, and long or deeply nested HTML is parsed in full. A page whose URL is null
    or has no host has no template. Every input row produces one output row, including duplicates and rows with a null
    id. Other columns are ignored, and empty input produces empty output.
    """
    templates = site_templates(pages) if templates is None else templates
    input_df = pages.select(col(id_column).alias("id"), "url", "html")
    extract_fn = (
        _extract_with_lookup
        if templates.count() <= MAX_SENT_SUBTREES
        else _extract_with_join
    )
    return extract_fn(input_df, templates).select(
        col("id").alias(id_column), "url", "extracted.*"
    )


def _extract_with_lookup(pages: DataFrame, templates: DataFrame) -> DataFrame:
    keys = (
        templates.select(xxhash64("host").bitwiseXOR(col("subtree")))
        .toArrow()[0]
        .to_numpy()
    )
    broadcast_keys = pages.sparkSession.sparkContext.broadcast(
        np.sort(np.append(keys, np.iinfo(np.int64).max))
    )

    def extract_page(page: Page, host_hash: int) -> tuple[str, int]:
        page_keys = np.array([element.key for element in page.elements]) ^ host_hash
        matches = (
            page_keys[
                broadcast_keys.value[np.searchsorted(broadcast_keys.value, page_keys)]
                == page_keys
            ]
            ^ host_hash
        )
        return _extract_page_text(page, set(matches.tolist()))

    @arrow_udf(from_arrow_type(EXTRACTION_TYPE))
    def extract(htmls: pa.Array, host_hashes: pa.Array) -> pa.Array:
        pairs = zip(htmls, host_hashes.to_pylist(), strict=True)
        return pa.array(
            [extract_page(Page(html.as_py()), host_hash) for html, host_hash in pairs],
            EXTRACTION_TYPE,
        )

    return pages.withColumn(
        "extracted", extract(sanitize_text("html"), xxhash64(host("url")))
    )


def _extract_with_join(pages: DataFrame, templates: DataFrame) -> DataFrame:
    @arrow_udf(from_arrow_type(EXTRACTION_TYPE))
    def extract(htmls: pa.Array, matches: pa.Array) -> pa.Array:
        pairs = zip(htmls, matches.to_pylist(), strict=True)
        return pa.array(
            [
                _extract_page_text(Page(html.as_py()), set(keys or ()))
                for html, keys in pairs
            ],
            EXTRACTION_TYPE,
        )

    matched_subtrees = skew_safe_join(
        _explode_subtrees(pages), templates, ["host", "subtree"], "left_semi"
    )
    matches_by_page = matched_subtrees.groupBy("page").agg(
        collect_set("subtree").alias("matches")
    )
    pages_with_matches = skew_safe_join(
        pages.withColumn("page", _page_key()), matches_by_page, ["page"]
    )
    return pages_with_matches.withColumn(
        "extracted", extract(sanitize_text("html"), "matches")
    )


def _explode_subtrees(pages: DataFrame) -> DataFrame:
    """Return one row per subtree of each page that has a host, with ``page`` and ``content`` hashes."""

    @arrow_udf(from_arrow_type(OUTLINE_TYPE))
    def build_outlines(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [_build_outline(Page(html.as_py())) for html in htmls], OUTLINE_TYPE
        )

    pages_with_host = pages.select(
        host("url").alias("host"), _page_key().alias("page"), "html"
    ).where("host IS NOT NULL")
    outlines = pages_with_host.withColumn(
        "outline", build_outlines(sanitize_text("html"))
    )
    content_hash = xxhash64("outline.text").alias("content")
    return outlines.select(
        "host", "page", content_hash, inline_outer("outline.subtrees")
    )


def _page_key() -> Column:
    return xxhash64("url", "html")


def _build_outline(page: Page) -> tuple[str, list[tuple[int, int, bool]]]:
    blocks = (
        element
        for element in page.elements[1:]
        if element.block is element and element.size
    )
    subtrees = {(block.key, block.place, block.zone == ARTICLE) for block in blocks}
    return _get_main_text(page, ()), [(WHOLE_PAGE, WHOLE_PAGE, False), *subtrees]


def _extract_page_text(page: Page, template_keys: Container[int]) -> tuple[str, int]:
    """Return the page's main text and the number of template characters removed.

    If most of an article recurs, including its headline, the host is serving versions of the same article, so the
    article is kept intact.
    """
    removed = with_descendants(
        page, {element for element in page.elements if element.key in template_keys}
    )
    article_sizes = [
        (element, len(text)) for element, text in page.texts if element.zone == ARTICLE
    ]
    removed_sizes = [
        (element, size) for element, size in article_sizes if element in removed
    ]
    has_unique_headline = any(
        element.block.tag == "h1" and element not in removed
        for element, _ in article_sizes
    )
    if not has_unique_headline and 2 * sum(size for _, size in removed_sizes) > sum(
        size for _, size in article_sizes
    ):
        removed = {element for element in removed if element.zone != ARTICLE}
    return _get_main_text(page, removed), sum(
        len(text.strip()) for element, text in page.texts if element in removed
    )


def _get_main_text(page: Page, removed: Container[Element]) -> str:
    boilerplate = with_descendants(
        page, {element for element in page.elements if element.is_furniture}
    )
    texts = [
        (element, text)
        for element, text in page.texts
        if element not in boilerplate and element not in removed
    ]
    texts = [
        (element, text)
        for element, text in texts
        if text.isspace() or not _is_menu_item(element.block)
    ]
    headlines = [element.block for element, _ in texts if element.block.tag == "h1"]
    headline = max(reversed(headlines), key=lambda block: block.zone, default=None)
    zone = _find_content_zone(texts, headline.zone if headline else BODY)
    joined = "".join(
        text if element.zone >= zone or element.block is headline else " "
        for element, text in texts
    )
    # bytes.split() splits on ASCII whitespace only, which preserves non-breaking spaces.
    return b" ".join(joined.encode().split()).decode()


def _is_menu_item(block: Element) -> bool:
    """Return whether the block is outside an article, has no headline and consists mostly of links."""
    return (
        block.zone != ARTICLE
        and not block.has_headline
        and 3 * block.link_size > 2 * block.size
    )


def _find_content_zone(texts: list[tuple[Element, str]], headline_zone: int) -> int:
    zone_sizes = [0] * (ARTICLE + 1)
    for element, text in texts:
        zone_sizes[element.zone] += len(text.strip())
    for zone in (ARTICLE, MAIN):
        content_size = sum(zone_sizes[zone:])
        if content_size and (
            headline_zone >= zone or content_size >= MIN_CONTENT_SHARE * sum(zone_sizes)
        ):
            return zone
    return BODY
