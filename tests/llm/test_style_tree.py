"""Tests for main-text extraction on synthetic sites with known article text."""

import html
import re

import pytest

from staymart.llm import jobs, style_tree
from staymart.llm.main_text import extract_main_blocks
from staymart.llm.markup import Page
from staymart.llm.style_tree import extract_main_text, build_site_style_trees
from tests.helpers import assert_same_rows, read_records, rows
from tests.llm.corpus import generate_text, table

PAGE_SCHEMA = "page_id long, url string, html string"


def generate_line(seed, num_words):
    return " ".join(generate_text(seed, num_words).split())


def article(page_id):
    return [
        generate_line(page_id, 5),
        *(generate_line(100 * page_id + i, 25) for i in range(1 + page_id % 3)),
    ]


def make_page_without_semantic_tags(page_id):
    """Build a page whose boilerplate can only be detected by its repetition across pages."""
    title, *paragraphs = article(page_id)
    return (
        f"<div>{generate_line(-1, 60)}</div><div><h2>{title}</h2><p>{'<p>'.join(paragraphs)}"
        f"<div class='k{page_id}'>Liked this? {page_id} readers did.</div></div>"
        f"<div><div>{generate_line(-2, 80)}</div><div>{generate_line(5000 + page_id, 4)}</div></div>"
    )


def test_job_extracts_article_from_every_sample_page(spark, sample_dir):
    expected = []
    for page in read_records(sample_dir, "pages"):
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(rows(jobs.page_texts(spark, sample_dir)), expected)


def test_entropy_based_template_removal_is_scoped_to_host(spark):
    pages = [
        (n, f"http://One.test/{n}", make_page_without_semantic_tags(n))
        for n in range(3, 15)
    ]
    pages.append((20, "http://two.test/", make_page_without_semantic_tags(20)))
    actual = dict(rows(extract_main_text(table(spark, pages, PAGE_SCHEMA)).drop("url")))
    assert generate_line(-1, 60) in actual.pop(20)
    assert actual == {n: "\n".join(article(n)) for n in range(3, 15)}


def test_removes_template_from_small_section_of_large_host(spark):
    pages = [
        (n, f"http://one.test/{n}", make_page_without_semantic_tags(n))
        for n in range(3, 15)
    ]
    pages += [
        (n, f"http://one.test/{n}", f"<main>{generate_line(n, 8)}</main>")
        for n in range(100, 1400)
    ]
    actual = dict(rows(extract_main_text(table(spark, pages, PAGE_SCHEMA)).drop("url")))
    assert [actual[n] for n in range(3, 15)] == [
        "\n".join(article(n)) for n in range(3, 15)
    ]


def test_result_is_unchanged_when_tree_exceeds_single_row_limit(spark, monkeypatch):
    pages = [
        (n, f"http://one.test/{n}", make_page_without_semantic_tags(n))
        for n in [3, *range(3, 15)]
    ]
    pages += [(None, None, "<p>alone"), *[(20, "http://two.test/", "<p>copy")] * 2]
    df = table(spark, pages, PAGE_SCHEMA)
    expected_trees = rows(build_site_style_trees(df))
    expected_texts = rows(extract_main_text(df))
    monkeypatch.setattr(style_tree, "MAX_GROUP_ROWS", 4)
    monkeypatch.setattr(style_tree, "SMALL_TEMPLATE_NODES", 1)
    assert_same_rows(rows(build_site_style_trees(df)), expected_trees)
    assert_same_rows(rows(extract_main_text(df)), expected_texts)


def test_importance_is_derived_from_style_and_text_entropy(spark):
    bodies = ["same<ul></ul>", "same<ul></ul>", "same<ol></ol>", "same<ol></ol>"]
    pages_df = table(
        spark,
        [(n, "http://a.test/", body) for n, body in enumerate(bodies)],
        PAGE_SCHEMA,
    )
    root = build_site_style_trees(pages_df).filter("node = site").first()
    assert (root.presentation, root.content) == pytest.approx((0.5, 0))
    assert root.branch == pytest.approx((1 - 0.9**2) * 0.5)


@pytest.mark.parametrize(
    "source, expected",
    [
        (
            "a &amp; b&#33;\n <b>bo</b>ld<br>next<p>one<p>two",
            ["a & b! bold", "next", "one", "two"],
        ),
        (
            "<script>'</p>'</script><!-- <p>x --><style>p{}</style><p title='>'>1 < 2",
            ["1 < 2"],
        ),
        (
            "<p>seen<span hidden>no</span><button>no</button><svg/> too<script>cut",
            ["seen too"],
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", list("abcde")),
        (
            "<header><h1>Site</h1></header><nav>m</nav><p>text</p><form>f</form><footer>c",
            ["text"],
        ),
        (
            "<article><header><h1>T</h1></header><p>text<aside>s</aside></article>no",
            ["T", "text"],
        ),
        (
            "<main><p>text</p><div id='comments'><article>long reader's view</article>",
            ["text"],
        ),
        (
            "<div class='cookieNotice'>c</div><p class=ad>a<p>text<div><a href=x>link</a>",
            ["text"],
        ),
        (
            "<form><div class='has-sidebar'><h1>T</h1><p>text</div></form>",
            ["T", "text"],
        ),
        (
            "<div><h1>T</h1><p>the story</p></div><div>a remark</div>",
            ["T", "the story"],
        ),
        (
            "<nav>a longer menu</nav><article class='tag-social'>text</article>",
            ["text"],
        ),
        ("<div class=post-header><h1>T</h1></div><p>text", ["T", "text"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
    ],
    ids=range(13),
)
def test_single_page_extraction_uses_markup_heuristics(source, expected):
    assert extract_main_blocks(Page(source, 0), {}, 0.4) == expected


def test_handles_edge_cases_and_duplicate_pages(spark):
    long_text = generate_line(1, 60_000)
    cases = [
        (1, None, "<p>no address", "no address"),
        (2, "http://a.test/", None, ""),
        (3, "http://a.test/", "", ""),
        (None, "nonsense", f"<p>{long_text}", long_text),
        *[
            (
                5,
                "http://b.test/",
                "<nav>menu</nav><div><h1>T</h1><p>copy</div>",
                "T\ncopy",
            )
        ]
        * 3,
    ]
    result_df = extract_main_text(
        table(spark, [case[:3] for case in cases], PAGE_SCHEMA)
    )
    assert_same_rows(
        rows(result_df), [(page_id, url, text) for page_id, url, _, text in cases]
    )
    assert not extract_main_text(table(spark, [], PAGE_SCHEMA)).collect()
