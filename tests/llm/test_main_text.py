"""Test main text extraction and boilerplate removal. All pages are synthetic."""

import re
from collections import defaultdict
from html import unescape

import numpy as np
import pytest

from ledgerhouse.llm import queries
from ledgerhouse.llm.html_blocks import UNMARKED, split_blocks
from ledgerhouse.llm.main_text import extract_main_text
from ledgerhouse.llm.suffix_array import find_shared_runs, build_suffix_array
from ledgerhouse.llm.tables import SCHEMAS, read_corpus_table
from tests.llm.corpus import sort_rows, random_text, with_clashing_columns
from tests.support import get_final_physical_plan, create_df, collect_sorted

MENU = random_text(501, 8)
IMPRINT = random_text(502, 90)
TAGLINE = random_text(503, 15)


def create_pages_df(spark, rows):
    return with_clashing_columns(
        create_df(spark, rows, SCHEMAS["pages"]).repartition(3)
    )


def make_page_without_markup_hints(page_id, paragraphs):
    """Build an HTML page with no semantic markup, one of four ads and a user comment."""
    article = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    advert = random_text(600 + page_id % 4, 12)
    return (
        f"<div class=a>{MENU}</div><div class=b>{advert}</div>"
        f"<div class=c>{article} {TAGLINE}<p>Print</div>"
        f"<div class=d>{random_text(700 + page_id, 20)}</div><div class=e>{IMPRINT} {page_id}</div>"
    )


@pytest.mark.parametrize(
    ("size", "alphabet"), [(0, 1), (1, 1), (70, 1), (300, 2), (300, 9)]
)
def test_suffix_array_and_shared_runs_match_brute_force(size, alphabet):
    rng = np.random.default_rng(size)
    tokens = rng.integers(0, alphabet, size)
    page_ids = np.sort(rng.integers(0, 12, size))
    token_list = tokens.tolist()
    assert build_suffix_array(tokens).tolist() == sorted(
        range(size), key=lambda start: token_list[start:]
    )

    pages_by_run = defaultdict(set)
    for start in range(size - 2):
        if page_ids[start] == page_ids[start + 2]:
            pages_by_run[tuple(token_list[start : start + 3])].add(page_ids[start])
    actual = [
        tuple(token_list[start : start + 3])
        for start in find_shared_runs(tokens, page_ids, 3, 2)
    ]
    assert actual == sorted(
        run for run, pages in pages_by_run.items() if len(pages) >= 2
    )


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        ("<P> a\n<B>b</b>c&nbsp;&amp;lt; &#x41;<br>d", ["a bc &lt; A", "d"]),
        ('<script>x="</p>"</SCRIPT >a<!-- <p> -->b<style>p{}</style>', ["ab"]),
        ('1 < 2 <img alt="a > b">&#' + "9" * 5000 + ";<![x ]><a href='", ["1 < 2 �"]),
        ("<nav><p>menu</nav>text<footer><div>end", ["text"]),
        ("<p class=ad>buy<p>text <button>Share</button> goes on", ["text goes on"]),
        ("<ul><li class=comment>first!<li>point</ul><p hidden>x", ["point"]),
        ("<header>site</header><article><header><h1>Title</h1></header>", ["Title"]),
        (
            "<form><p>Search<article>text</article></form><aside><article>teaser",
            ["text"],
        ),
        (
            "<div class=has-sidebar><h2 id=related-work>Work</h2><p><a href=/>Home</a>",
            ["Work"],
        ),
        (
            "<div class='page sidebar-left'><p>text</p><div class=' sidebar-left'>links",
            ["text"],
        ),
        (
            "<article class='post comments-open'>text<div class='box comments'>first!",
            ["text"],
        ),
        (
            "<div class='site fixed-header'>text<div class=column id=sidebar-left>links",
            ["text"],
        ),
        ("<a " * 50_000, []),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_split_blocks_handles_malformed_html(html, lines):
    assert [
        text for text, _, _, zone in split_blocks(html) if zone >= UNMARKED
    ] == lines


@pytest.mark.parametrize("part_pages", [128, 7])
def test_removes_repeated_unmarked_boilerplate_regardless_of_host_partitioning(
    spark, part_pages
):
    # A third of the pages contain the same article.
    articles = [
        [random_text(max(n, 12), 20), random_text(100 + max(n, 12), 30)]
        for n in range(40)
    ]
    rows = [
        (n, f"https://A.example/{n}", make_page_without_markup_hints(n, articles[n]))
        for n in range(40)
    ]
    other_host_row = (
        40,
        "http://b.example?x",
        f"<div class=a>{MENU}</div><div class=c>hello</div>",
    )
    extracted_df = extract_main_text(
        create_pages_df(spark, [*rows, other_host_row]), part_pages=part_pages
    )
    expected = [*map("\n".join, articles), f"{MENU}\nhello"]
    assert collect_sorted(extracted_df, "page_id", "text") == list(enumerate(expected))


def test_shared_runs_are_counted_across_host_partitions(spark):
    def make_page_row(page_id):
        note = {0: MENU, 20: MENU, 40: MENU, 1: TAGLINE, 21: TAGLINE}.get(page_id, "")
        return (
            page_id,
            "a.example/",
            f"<div>{random_text(page_id)}</div><div class=note>{note}</div>",
        )

    extracted_df = extract_main_text(
        create_pages_df(spark, [make_page_row(n) for n in range(60)]), part_pages=2
    )
    repeated_counts = collect_sorted(
        extracted_df.filter("n_repeated_words > 0"), "page_id", "n_repeated_words"
    )
    assert repeated_counts == [(0, 8), (20, 8), (40, 8)]


def test_duplicate_pages_are_cleaned_without_inflating_repeat_counts(spark):
    rows = [
        (n, f"a.example/{n}", f"<div class=a>{MENU}</div><p>{random_text(n)}")
        for n in range(6)
    ]
    duplicates = [rows[0]] * 50
    extracted_df = extract_main_text(
        create_pages_df(spark, rows + duplicates), part_pages=4
    )
    expected = sort_rows((n, random_text(n), 8) for n, _, _ in rows + duplicates)
    assert (
        collect_sorted(extracted_df, "page_id", "text", "n_repeated_words") == expected
    )


def test_extract_main_text_handles_edge_cases(spark):
    long_text = random_text(1, 50_000)
    cases = [
        (1, None, None, ""),
        (2, "", "", ""),
        (3, "http://[broken", "<nav>only a menu</nav>", ""),
        (10, "d.example", "<form>Your name</form>", ""),
        (11, "d.example", f"<form><nav>menu</nav><div>{IMPRINT}", IMPRINT),
        (None, None, "plain\ttext", "plain text"),
        (None, "a.example", f"<p>{long_text}", long_text),
        *[
            (
                4,
                "http://b.example/",
                f"<div>{MENU}</div><div>{TAGLINE}",
                f"{MENU}\n{TAGLINE}",
            )
        ]
        * 4,
        *(
            (n, "http://c.example/", f"<article>{IMPRINT}", IMPRINT)
            for n in range(5, 9)
        ),
    ]
    pages_df = create_pages_df(spark, [case[:3] for case in cases])
    expected = sort_rows((page_id, url, text) for page_id, url, _, text in cases)
    assert (
        collect_sorted(extract_main_text(pages_df), "page_id", "url", "text")
        == expected
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_main_texts_returns_full_articles_and_parses_html_once(spark, small_dir):
    def extract_article(html):
        parts = re.split(
            "<[^>]*>", html.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(unescape(part).split()) for part in parts))
        )

    extracted_df = queries.main_texts(spark, small_dir)
    assert get_final_physical_plan(extracted_df).count("MapInArrow") == 1
    assert collect_sorted(extracted_df, "page_id", "text", "n_chars") == [
        (page_id, extract_article(html), len(extract_article(html)))
        for page_id, _, html in collect_sorted(
            read_corpus_table(spark, small_dir, "pages")
        )
    ]
