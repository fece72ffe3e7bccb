"""Test main text extraction and site template removal. All pages are synthetic."""

import html
import re

import pytest
from pyspark.sql import functions as F

from caseload.llm import jobs, site_templates
from caseload.llm.html_outline import Outline
from caseload.llm.site_templates import extract_main_text
from caseload.runtime import create_local_df
from tests.llm.corpora import (
    sort_rows,
    random_text,
    collect_sorted_rows,
    with_conflicting_columns,
)


def pages(spark, rows):
    return create_local_df(spark, rows, {"url": "string", "html": "string"})


def make_non_semantic_page(story_id: int, extra_text: str = "") -> str:
    """Build a page with no semantic markup to identify its main content."""
    return (
        f"<title>Story {story_id}</title><div><div>Home</div><div>All our news</div></div>"
        f"<div><h2>Story {story_id}</h2><p>{random_text(story_id, 40)}<p>{extra_text}<p>Tell a friend.</div>"
        "<table><tr><td>All rights reserved<td>Imprint</table>"
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<P>a <b>bo</b>ld\n &amp;&nbsp;&#233;&lt;i&gt;<br>b<p>c",
            ["a bold & é<i>", "b", "c"],
        ),
        ("<script>x='</p><p>no'</SCRIPT ><!-- <p>no --><style>p{}</style>yes", ["yes"]),
        ("<div title='a>b' data-x=it's>1 < 2</div></p></div>tail", ["1 < 2", "tail"]),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul>", ["a", "b", "c", "d"]),
        (
            "<p>a<svg><svg/><text>no</text></svg><span hidden>no<span>no</span>no</span>b",
            ["ab"],
        ),
        ("<p><button>unclosed</p><p>yes<script>never closed", ["yes"]),
        ("&#" + "9" * 5000 + "; <a href='", ["\N{REPLACEMENT CHARACTER}"]),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000, ["deep"]),
    ],
    ids=range(8),
)
def test_parses_malformed_html_into_blocks(markup, blocks):
    assert [text for _, text, _ in Outline(markup).blocks] == blocks


@pytest.mark.parametrize("broadcast_bytes", [0, site_templates.MAX_BROADCAST_BYTES])
def test_template_removal_is_scoped_to_host(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(site_templates, "MAX_BROADCAST_BYTES", broadcast_bytes)
    quote = "A paragraph that some articles share."
    rows = [
        (f"http://a.test/{n}", make_non_semantic_page(n, quote * (n < 4)))
        for n in range(10)
    ]
    rows += [(f"https://A.test/copy{n}", make_non_semantic_page(5)) for n in range(60)]
    rows += [
        ("http://b.test/", make_non_semantic_page(5)),
        (None, make_non_semantic_page(5)),
    ]
    actual = {row.url: row for row in extract_main_text(pages(spark, rows)).collect()}
    assert actual["http://a.test/1"].text == f"Story 1\n{random_text(1, 40)}\n{quote}"
    assert actual["https://A.test/copy7"].text == f"Story 5\n{random_text(5, 40)}"
    assert actual["http://a.test/1"].n_template_blocks == 5
    assert actual["http://b.test/"].text.startswith("Home\nAll our news\nStory 5")
    assert actual[None].text == actual["http://b.test/"].text


@pytest.mark.parametrize("broadcast_bytes", [0, site_templates.MAX_BROADCAST_BYTES])
def test_block_on_many_pages_is_template_regardless_of_page_fraction(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(site_templates, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (
            f"http://a.test/{n}",
            f"{make_non_semantic_page(n)}<div>News of section {n % 120}</div>",
        )
        for n in range(3000)
    ]
    actual = dict(
        collect_sorted_rows(extract_main_text(pages(spark, rows)), "url", "text")
    )
    assert [actual[url] for url, _ in rows] == [
        f"Story {n}\n{random_text(n, 40)}" for n in range(3000)
    ]


@pytest.mark.parametrize(
    "shared",
    [
        f"<title>Our site</title><div>{random_text(-1, 300)}</div>",
        f"<div>{random_text(-1, 300)}</div>",
        f"<article><h1>Top story</h1><p>{random_text(-1, 30)}</article>",
    ],
    ids=["one title", "no title", "teaser"],
)
def test_pages_with_shared_prefix_are_distinguished_by_remaining_text(spark, shared):
    texts = {f"http://a.test/{n}": random_text(n, 20) for n in range(10, 18)}
    rows = [
        (url, f"{shared}<section><p>{text}</section>") for url, text in texts.items()
    ]
    assert (
        dict(collect_sorted_rows(extract_main_text(pages(spark, rows)), "url", "text"))
        == texts
    )


def test_subtree_counts_include_duplicate_articles(spark):
    rows = [
        (
            f"http://a.test/{n}/{offer_id}",
            f"<p>{random_text(n, 40)}</p><aside>Offer {offer_id}</aside>",
        )
        for n in range(3)
        for offer_id in range(4)
    ]
    assert (
        collect_sorted_rows(extract_main_text(pages(spark, rows)), "n_template_blocks")
        == [(1,)] * 12
    )


@pytest.mark.parametrize("other_stories", [0, 1, 10])
def test_duplicates_differing_only_in_view_count_keep_article_text(
    spark, other_stories
):
    rows = [
        (f"http://a.test/{n}", make_non_semantic_page(n)) for n in range(other_stories)
    ]
    rows += [
        ("http://a.test/", f"{make_non_semantic_page(50)}<div>{n} views</div>")
        for n in range(9)
    ]
    duplicates = (
        extract_main_text(pages(spark, rows)).filter("url = 'http://a.test/'").collect()
    )
    assert [f"Story 50\n{random_text(50, 40)}" in row.text for row in duplicates] == [
        True
    ] * 9


def test_article_duplicated_under_different_titles_is_not_template(spark):
    make_page = "<title>{}</title><div><article><h1>Short</h1><p>Story</p></article></div>".format
    duplicates_df = pages(
        spark, [(f"http://a.test/{n}", make_page(n)) for n in range(9)]
    )
    assert (
        collect_sorted_rows(extract_main_text(duplicates_df), "text")
        == [("Short\nStory",)] * 9
    )


def test_handles_single_page_hosts_edge_cases_and_duplicates(spark):
    body = random_text(1, 60)
    long_text = random_text(2, 500_000)
    semantic_html = (
        "<body class='has-sidebar'><form><header><h1>Site</h1></header>"
        "<div id=cookieBar>Agree</div>"
        f"<main><article><header><h1>Title 😀</h1></header><p>{body}</p><aside>Also</aside>"
        "<div class='ad-slot'>Buy</div><form><p>Mail</p></form>"
        "<p><a href=x>Source</a></p></article>"
        "<section class='comments'><article><p>First!</p></article></section></main>"
        "<div>Loose notice</div><footer>Legal</footer></form>"
    )
    plain_html = (
        f"<ul><li><a href=/>Home</a></ul><p>{body}<div style='display: none'>Trap</div>"
    )
    expected = [
        ("http://a.test/", semantic_html, f"Title 😀\n{body}\nSource"),
        *[("http://b.test/", plain_html, body)] * 6,
        (None, f"<p>{long_text}", long_text),
        ("no address", "just text", "just text"),
        ("http://c.test/", None, ""),
        (None, "", ""),
    ]
    pages_df = with_conflicting_columns(
        pages(spark, [row[:2] for row in expected]), "text host _host n_chars"
    )
    actual = collect_sorted_rows(
        extract_main_text(pages_df), "url", "text", "n_chars", "host"
    )
    assert actual == sort_rows(
        (url, text, len(text), "host") for url, _, text in expected
    )


def test_descriptive_ids_and_classes_do_not_mark_content_as_boilerplate(spark):
    expected = {
        "<h2 id=related-work>Related work</h2><p>Story": "Related work\nStory",
        "<h2><span id=Social_history>Social history</span></h2>": "Social history",
        "<pre>x = 1 <span class='token comment'># one</span></pre>": "x = 1 # one",
        "<article class='post tag-cookies category-social'><p>Recipe</article>": "Recipe",
        "<div class=has-sidebar><p>Story</p><div class=sidebar>More</div></div>": "Story",
        "<p>Story<h2 id=comments>Comments</h2><div id=related-posts>More</div>": "Story",
        "<pre>Story<span hidden>Trap</span></pre><span class=ad>Buy</span>": "Story",
    }
    pages_df = pages(spark, [(None, markup) for markup in expected]).withColumn(
        "page", F.col("html")
    )
    assert (
        dict(collect_sorted_rows(extract_main_text(pages_df), "page", "text"))
        == expected
    )


def test_job_extracts_exact_article_text(spark, study_dir):
    def extract_article(markup: str) -> str:
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    rows = spark.read.parquet(f"{study_dir}/pages.parquet").collect()
    actual = jobs.page_texts(spark, study_dir).collect()
    assert {row.page_id: row.text for row in actual} == {
        r.page_id: extract_article(r.html) for r in rows
    }
    assert any(row.n_template_blocks for row in actual)


def test_frequency_alone_detects_rotating_boilerplate_on_large_host(spark, study_dir):
    pages_df = spark.read.parquet(f"{study_dir}/pages.parquet").withColumn(
        "url", F.lit("//a.test")
    )
    semantic_tag_pattern = r'(?<=<|</)(nav|footer|article|div class="ad")(?=>)'
    result_df = extract_main_text(
        pages_df.withColumn(
            "html", F.regexp_replace("html", semantic_tag_pattern, "div")
        )
    )
    assert result_df.filter("n_template_blocks > 0").count() > pages_df.count() / 2


def test_handles_empty_input(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
