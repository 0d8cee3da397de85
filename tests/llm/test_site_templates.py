"""Tests that main text extraction removes site templates and elements that the markup identifies as boilerplate."""

import html
import re
from collections import Counter
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import generate_text
from tests.support import assert_same_rows
from wardlake.llm import site_templates as templating
from wardlake.llm.markup import Page
from wardlake.llm.queries import main_texts
from wardlake.llm.site_templates import (
    extract_main_text,
    site_templates,
    count_subtrees,
)

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic (HTML, expected main text) pairs. Some pages are deliberately malformed.
SINGLE_PAGE_CASES = [
    (None, ""),
    ("", ""),
    (
        "no markup, 1 < 2 &amp; caf&eacute; &#x1F600;&nbsp;!",
        "no markup, 1 < 2 & café \U0001f600\xa0!",
    ),
    ("<P>one\r\n\t two<BR>three<p>fo<b>ur</p>five", "one two three four five"),
    (
        '<title>T</title><script>var t="</p><p>x";</script><style>p{}</style><!-- <p>c --><p title="a>b">text',
        "text",
    ),
    (
        "<header>Site</header><article><header><h1>Head</h1></header>Body<footer>Tags</footer></article>x",
        "Head Body",
    ),
    (
        "<article>A<div class='ad-slot'>Buy</div>B<aside>C</aside><form>Join</form></article>",
        "A B",
    ),
    (
        "<main>Story<section id=comments><article>First!</article></section></main>",
        "Story",
    ),
    (
        "<div role=dialog>Cookies?</div><p hidden>a<p style='display: none'>b<p>shown",
        "shown",
    ),
    (
        "<ul><li><a href=/>Home</a><li><a href=/a>About</a></ul><p>See <a>this</a> for more",
        "See this for more",
    ),
    (
        "<form><div class='has-sidebar'><h1>Title</h1><p>In a page-wide form</div></form>",
        "Title In a page-wide form",
    ),
    (
        "<article><h2 id=related-work>Related</h2><ul><li class=ad>x<li>item</ul></article>",
        "Related item",
    ),
    (
        "<table><tr><td class=menu>m<td>cell<tr><td>next</table><p>cut <b",
        "cell next cut",
    ),
    (
        "<div>Hello</div><h1>Title</h1><div class='post'>Text<div id=leftSidebar>x</div></div><p>Bye",
        "Title Text",
    ),
    (
        "<h1>Site</h1><article><h1>Title</h1>A longer text<article>A reply</article></article>",
        "Title A longer text",
    ),
    (
        "<div class='layout sidebar-right'><article><h2>Head</h2>Body</article><div id=sidebar>x</div>",
        "Head Body",
    ),
    (
        "<article id=cookie-recipe><h2>Head</h2><section id=cookies>Body</section></article>",
        "Head Body",
    ),
    ("<h1>Head</h1><article class='post comments-open'><p>Body</article>", "Head Body"),
    ("<h1>Head</h1><article class=sponsored><p>Body</article>", "Head Body"),
    (
        "<article><h1>Head</h1><div class=subscriber-content>Body</div><div class=share-buttons>x</div>",
        "Head Body",
    ),
    (
        "<article><section id=social-impact>Body</section><pre>a <span class='hljs-comment comment'># b",
        "Body a # b",
    ),
    (
        "<article><h2>Head</h2>Body</article><section><article>A far longer comment</article></section>",
        "Head Body",
    ),
    (
        "<div class=sidebar-left><p>Body</p><div class=cookie-notice>x</div></div>",
        "Body",
    ),
    ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
    (
        "<p>" + "word " * 300_000 + "&#" + "9" * 5000 + ";",
        "word " * 300_000 + "\N{REPLACEMENT CHARACTER}",
    ),
]


def build_unmarked_page(site, seed):
    """Build a page without semantic markup, so its template is detectable only by repetition across pages."""
    return f"<div><div>Welcome to {site}</div><div><p>{generate_text(seed, 30)}</p></div><div><p>Run by {site}</div></div>"


def test_extracts_article_text_from_sample_pages(spark, corpus):
    expected = []
    for page in pq.read_table(f"{corpus}/pages.parquet").to_pylist():
        article = re.sub(
            "</?b>",
            "",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(main_texts(spark, corpus).drop("template_chars"), expected)


def test_subtree_counts_alone_remove_rotating_ads_but_keep_more_frequent_quote(table):
    stories = [
        [generate_text(n, 30), *["A much quoted line"] * (n % 3 == 0)]
        for n in range(90)
    ]
    layout = "<div class=x><div>Offer {}</div></div><div class=y><p>{}</div>"
    pages = [
        (n, "http://a.example", layout.format(n % 20, "<p>".join(story)))
        for n, story in enumerate(stories)
    ]
    expected = [
        (" ".join(story), len(f"Offer {n % 20}")) for n, story in enumerate(stories)
    ]
    assert_same_rows(
        extract_main_text(table(pages, PAGES_SCHEMA)).select("text", "template_chars"),
        expected,
    )


def test_single_pages_with_null_and_duplicate_ids_and_urls(table):
    cases = [
        (n % 3 or None, None if n % 2 else f"http://{n}.example", *case)
        for n, case in enumerate(SINGLE_PAGE_CASES)
    ]
    cases += cases[:4]
    result_df = extract_main_text(table([case[:3] for case in cases], PAGES_SCHEMA))
    assert_same_rows(
        result_df, [(page_id, url, text, 0) for page_id, url, _, text in cases]
    )


@pytest.mark.parametrize("max_sent_subtrees", [0, templating.MAX_SENT_SUBTREES])
def test_repeated_subtrees_are_removed_per_host(table, monkeypatch, max_sent_subtrees):
    monkeypatch.setattr(templating, "MAX_SENT_SUBTREES", max_sent_subtrees)
    cases = [
        (
            f"https://user@A.example:80/{n}",
            build_unmarked_page("A", n),
            generate_text(n, 30),
        )
        for n in range(6)
    ]
    cases += [
        (
            "http://lone.example/",
            build_unmarked_page("A", 9),
            f"Welcome to A {generate_text(9, 30)} Run by A",
        )
    ]
    cases += [
        (f"http://copies.example/{n}", "<p>The same page", "The same page")
        for n in range(9)
    ]
    for n in range(10):
        quote = "A much quoted line" * (n < 6)
        story = generate_text("story", 80)
        page = f"<article><h1>News {n}</h1><p>{quote}</p><p>Follow us for more</p></article>"
        cases.append((f"http://news.example/{n}", page, f"News {n} {quote}".strip()))
        page = f"<article><h1>Story</h1><p>{story}</p><p>Edition {n}</p></article>"
        cases.append(
            (f"http://versions.example/{n}", page, f"Story {story} Edition {n}")
        )
    result_df = extract_main_text(
        table([(n, url, page) for n, (url, page, _) in enumerate(cases)], PAGES_SCHEMA)
    )
    assert_same_rows(
        result_df.select("url", "text"), [(url, text) for url, _, text in cases]
    )


def test_templates_from_previous_crawl_apply_to_new_page(table):
    templates_df = site_templates(
        table(
            [(n, "http://a.example", build_unmarked_page("A", n)) for n in range(3)],
            PAGES_SCHEMA,
        )
    )
    new_page_df = table(
        [(7, "http://a.example/new", build_unmarked_page("A", 7))], PAGES_SCHEMA
    )
    assert_same_rows(
        extract_main_text(new_page_df, templates_df).select("text"),
        [(generate_text(7, 30),)],
    )


def test_subtree_counts_match_direct_subtree_comparison(table):
    def serialize_subtrees(element, path):
        yield path, ElementTree.tostring(element)
        for child in element:
            yield from serialize_subtrees(child, (*path, element.tag))

    layout = "<div><ul><li>Menu {}</li><li>Home</li></ul><p>Home</p><div><p>Offer {}</p><p>Story {}</p></div></div>"
    pages = [
        (f"{n % 2}.example", layout.format(n % 3, n % 7, n % 40)) for n in range(60)
    ]
    expected_counts = Counter(
        (host, subtree)
        for host, page in set(pages)
        for subtree in serialize_subtrees(ElementTree.fromstring(page), ())
    )
    counts_df = count_subtrees(
        table([(0, f"//{host}", page) for host, page in pages], PAGES_SCHEMA)
    ).filter("subtree >= 0")
    assert_same_rows(
        counts_df.select("host", "pages"),
        [(host, n) for (host, _), n in expected_counts.items()],
    )


def test_query_requires_templates_to_remove_shared_menus(
    spark, table, tmp_path, monkeypatch
):
    pages = [
        (n, f"http://{site}.example/{n}", build_unmarked_page(site, n))
        for n, site in enumerate("ab" * 5)
    ]
    table(pages, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert_same_rows(
        main_texts(spark, str(tmp_path)).select("text"),
        [(generate_text(n, 30),) for n in range(10)],
    )
    monkeypatch.setattr(
        templating, "site_templates", lambda pages: site_templates(pages).limit(0)
    )
    assert (
        main_texts(spark, str(tmp_path)).filter("startswith(text, 'Welcome')").count()
        == 10
    )


def test_empty_input(table):
    assert_same_rows(extract_main_text(table([], PAGES_SCHEMA)), [])


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <ul> </ul> <b> </b> <a> <td> <div </div> <!-- = ' > x &".split()
        )
    )
)
@settings(deadline=None)
def test_malformed_html_parses_into_tree_containing_all_text(fragments):
    page = Page("".join(fragments))
    assert page.elements[0].size == sum(len(text.strip()) for _, text in page.texts)
