"""Test main text extraction on synthetic pages with known article text."""

import math
import re
from collections import Counter, defaultdict
from html import unescape

import pyarrow.parquet as pq
import pytest

from parcelpace.llm.corpus_queries import html_extraction
from parcelpace.llm.html_extraction import (
    extract_main_text,
    extract_page_text,
    extract_page_features,
    build_site_style_trees,
)
from parcelpace.llm.html_tree import parse_page
from tests.llm.corpora import create_test_df, generate_text, rows_equal

PAGE_SCHEMA = "page_id long, url string, html string"
BODY = generate_text(0, 80)
MENU = "<ul><li><a href='/?a>b'>Home</a><li><a href=/x>About us</a></ul>"


@pytest.mark.parametrize(
    "html, expected",
    [
        ("<p>a &amp;lt; b&#233; &lt;i&gt;\n\t c</p>", "a &lt; bé <i> c"),
        ("<P>un<B>brok</B>en<BR>line<p>next", "unbroken line next"),
        (
            "<script>x='</p><p>no'</script><!-- <p>no --><style>p{}</style>1 < 2",
            "1 < 2",
        ),
        ("<title>no</title><p>yes</p></div></b><p hidden>no</p><p class='cut", "yes"),
        ("<div>" * 20_000 + "deep", "deep"),
        (
            f"<nav>{MENU}</nav><article><h1>T</h1><p>{BODY}</article><footer>f</footer>",
            f"T {BODY}",
        ),
        (
            f"<article><p>{BODY}<div class='ad-slot'>buy</div><form>q</form>end",
            f"{BODY} end",
        ),
        (
            f"<article><header><h1>T</h1></header>{BODY}</article><header>site</header>",
            f"T {BODY}",
        ),
        (f"<div><h1>T</h1><p>short</div><div id=comments><article>{BODY}", "T short"),
        (f"<form><div class=has-sidebar><h1>T</h1><p>{BODY}</div></form>", f"T {BODY}"),
        (
            f"{MENU}<h1>T</h1><div><p>{BODY}<ul><li>x<li>y</ul></div><div>z</div>",
            f"T {BODY} x y z",
        ),
        (
            f"<table><tr><td>{MENU}<td><p>{BODY}<p>more<td>side</table>",
            f"{BODY} more side",
        ),
        (f"<h1>T</h1><div class='content with-sidebar'>{BODY}</div>", f"T {BODY}"),
        (
            f"<h1>T</h1><div class=sidebar><p>{BODY}</div><div class=ad><p>buy</div>",
            f"T {BODY}",
        ),
        (f"<form><h2>T</h2>{BODY}<div id=site-footer>f</div></form>", f"T {BODY}"),
        (
            f"<article><p>{BODY}<section id=related-work>prior</section></article>",
            f"{BODY} prior",
        ),
        (
            "<p>A <span class=search-highlight>b</span> <em class=notice>not</em> c",
            "A b not c",
        ),
        (f"<div class=ad>{BODY}</div><article></article><footer><p>f</footer>", ""),
        (
            f"<article><h1>T</h1>a</article><div>no</div><article>{BODY}</article>",
            f"T a {BODY}",
        ),
        ("<article><h1>A</h1>tie</article><article><h1>B</h1>tie</article>", "A tie"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_single_page_text_from_markup_only(html, expected):
    assert extract_page_text(parse_page(html), {}, min_importance=0.3) == expected


def test_removes_site_boilerplate_without_markup_hints(spark):
    def make_page(n: int) -> str:
        article = f"<h2>Summary</h2><p>{generate_text(n, 50)}</p><div class=k3>Call us today</div><p>Thanks."
        return f"<div class=k1><p>{generate_text(-1, 120)}</div><div class=k2>{article}</div>"

    rows = [(n, f"https://User@Shop.example:80/{n}", make_page(n)) for n in range(12)]
    expected = [(n, f"Summary {generate_text(n, 50)} Thanks.") for n in range(12)]
    rows += [
        (20, "http://copies.example/", f"<article><div>{BODY}</div></article>")
    ] * 5
    rows += [(None, None, "<p>é😀"), (21, "no url", None), (22, "//copies.example", "")]
    rows += [(23, "http://long.example", "<p>word</p>" * 100_000)]
    expected += [(20, BODY)] * 5 + [(None, "é😀"), (21, ""), (22, "")]
    expected += [(23, " ".join(["word"] * 100_000))]
    extracted = extract_main_text(create_test_df(spark, rows, PAGE_SCHEMA)).collect()
    assert rows_equal([(row.page_id, row.text) for row in extracted], expected)
    assert all(row.n_chars == len(row.text) for row in extracted)


@pytest.mark.parametrize("n_section_pages", [2, 12])
def test_removes_template_of_small_section_on_large_host(
    spark, settings_for_test, n_section_pages
):
    settings_for_test({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    template = f"<div class=k1><p>{generate_text(-1, 120)}</div>"
    articles = [generate_text(n, 50) for n in range(n_section_pages + 600)]
    pages = [
        f"{template}<div class=k2><p>{article}</div>"
        for article in articles[:n_section_pages]
    ]
    pages += [f"<main><p>{article}</main>" for article in articles[n_section_pages:]]
    rows = [(n, f"https://shop.example/{n}", html) for n, html in enumerate(pages)]
    extracted_df = extract_main_text(create_test_df(spark, rows, PAGE_SCHEMA)).select(
        "page_id", "text"
    )
    assert dict(extracted_df.collect()) == dict(enumerate(articles))


SPLIT_LAYOUTS = [
    "<div><p>{}</div><div><p>{}</div>",
    "<div>{}</div><div>{}</div>",
    "<article><p>{}</article><article><p>{}</article>",
    "<div><div><p>{}</div></div><div><div><p>{}</div></div>",
    "<div><article><p>{}</article>{}</div>",
]


@pytest.mark.parametrize("layout", SPLIT_LAYOUTS)
@pytest.mark.parametrize("lengths", [(60, 40), (40, 60)])
def test_preserves_article_split_across_two_subtrees(layout, lengths):
    parts = [generate_text(n, n) for n in lengths]
    page = parse_page(MENU + layout.format(*parts))
    assert extract_page_text(page, {}, min_importance=0.3) == " ".join(parts)


def test_keeps_important_sibling_subtrees_and_removes_boilerplate(spark):
    template = f"<div class=k1><p>{generate_text(-1, 120)}</div>"
    layouts = [template + layout + template for layout in SPLIT_LAYOUTS]
    layouts += [f"<div><p>{{}}</div><div>{template}<div><p>{{}}</div></div>"]
    rows, expected = [], {}
    for n in range(6 * len(layouts)):
        host = n % len(layouts)
        parts = (generate_text(n, 60), generate_text(n + 100, 2 if n % 4 else 40))
        rows.append(
            (n, f"https://site{host}.example/{n}", layouts[host].format(*parts))
        )
        expected[n] = " ".join(parts)
    extracted_df = extract_main_text(create_test_df(spark, rows, PAGE_SCHEMA)).select(
        "page_id", "text"
    )
    assert dict(extracted_df.collect()) == expected


def test_misleading_or_unknown_class_names_do_not_affect_extraction(spark):
    layouts = [
        "<article class='post tag-social-media'><h2>{}</h2><p>{}</article>",
        "<article><h1>{}</h1><p>{}</article><div class=kommentare><p>{}</div>",
        "<article><h2>{}</h2><p>{}</article><div class=kommentare><p>{}</div>",
        f"<div><p>{generate_text(-1, 300)}</div>"
        + "<div class=widget><h2>{}</h2><p>{}</div>",
    ]
    texts = {
        n: (generate_text(n, 5), generate_text(n + 100, 60), generate_text(n + 200, 30))
        for n in range(48)
    }
    rows = [
        (n, f"//site{n % 4}.example", layouts[n % 4].format(*parts))
        for n, parts in texts.items()
    ]
    extracted_df = extract_main_text(create_test_df(spark, rows, PAGE_SCHEMA)).select(
        "page_id", "text"
    )
    assert dict(extracted_df.collect()) == {
        n: " ".join(parts[:2]) for n, parts in texts.items()
    }


def test_importance_scores_match_reference_entropies(spark):
    pages = [
        f"<div>same</div><div>one of {n % 2}<p>own {'x' * n}<p>all</div>"
        + "<ul></ul>" * (n % 3)
        for n in range(7)
    ]
    layouts = defaultdict(Counter)
    texts = defaultdict(Counter)
    for page in map(parse_page, pages):
        paths = [element.path for element in page.elements]
        for path in set(paths):
            child_paths = (
                child.path for child in page.elements[1:] if paths[child.parent] == path
            )
            layouts[path][frozenset(child_paths)] += 1
        for path, text in {(paths[block.element], block.text) for block in page.blocks}:
            texts[path][text] += 1

    def compute_importances(path: int) -> tuple[float, float]:
        n_pages = layouts[path].total()
        text_counts = texts[path].items()
        presentation = -sum(
            n / n_pages * math.log(n / n_pages, n_pages) for n in layouts[path].values()
        )
        weighted_entropy = sum(
            n * len(text) * math.log(n, n_pages) for text, n in text_counts
        )
        return presentation, 1 - weighted_entropy / (
            sum(n * len(text) for text, n in text_counts) or 1
        )

    rows = [("host", n, html) for n, html in enumerate(pages)]
    pages_df = spark.createDataFrame(
        rows, "host string, version long, html string"
    ).coalesce(2)
    tree = build_site_style_trees(extract_page_features(pages_df)).collect()
    assert {row.path % 2**64: (row.presentation, row.content) for row in tree} == {
        path: pytest.approx(compute_importances(path))
        for path in layouts
        if layouts[path].total() > 1
    }


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_test_df(spark, [], PAGE_SCHEMA)).collect() == []


def test_query_extracts_articles_from_sample_corpus(spark, corpus):
    expected = []
    for page in pq.read_table(f"{corpus}/pages.parquet").to_pylist():
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        text = unescape(re.sub("<[^>]*(>|$)", " ", article))
        expected.append((page["page_id"], page["url"], " ".join(text.split())))
    assert rows_equal(
        html_extraction(spark, corpus).drop("n_chars").collect(), expected
    )
