"""Test article extraction on synthetic pages with known article text. Some pages are deliberately malformed."""

import random
from html import escape
from itertools import combinations
from time import process_time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import prose
from wardbook.llm.extraction import (
    find_best_region,
    extract_main_text,
    learn_weights,
    extract_page_text,
)

# Page layouts, ranging from fully semantic markup to markup with no semantic tags or class names.
LAYOUTS = {
    "elements": "<header>{short}<nav>{menu}</nav></header><main><article>{article}</article>"
    "<section id=comments>{comments}</section></main><aside><p>{long}</p></aside><footer>{short}</footer>",
    "classes": "<div class='cookie-notice'>{long}</div><div id=topMenu>{menu}</div><div class=content>{article}</div>"
    "<div class=comments>{comments}</div><div class=sidebar>{long}</div><div class='site-footer'>{short}</div>",
    "page-wide form": "<form id=page><div class=menu>{menu}</div><div>{article}</div><footer>{short}</footer></form>",
    "anonymous": "<div class=a1><div>{short}</div>{menu}</div><div class=b2><div>{article}</div></div>"
    "<div class=c3>{menu}<div>{short}</div></div>",
    "anonymous with comments": "<div class=d4><p>{long}</p></div>{menu}<div class=e5>{article}</div>"
    "<div class=f6>{comments}</div><div class=g7><p>{long}</p></div>",
    "table": "<table><tr><td>{menu}</td><td>{article}</td></tr><tr><td>{menu}{short}</td></tr></table>",
}
BOILERPLATE_SNIPPETS = [
    "<div class='ad'>Buy more soap</div>",
    "<script>document.write('<p>not text</p>')</script>",
    "<!-- <p>hidden</p> -->",
    "<form><label>Your address</label><input></form>",
    "",
]


def generate_page(rng: random.Random, layout: str) -> tuple[str, str]:
    title = prose(rng, 6)
    paragraphs = [
        (prose(rng, 2), f"{prose(rng, rng.randint(15, 80))} & <more>")
        for _ in range(rng.randint(2, 6))
    ]
    html_paragraphs = (
        f"<p>\n <a href='/x'>{link_text}</a> {escape(rest)}</p>"
        for link_text, rest in paragraphs
    )
    body = LAYOUTS[layout].format(
        article=f"<h1>{title}</h1>"
        + "".join(
            paragraph + rng.choice(BOILERPLATE_SNIPPETS)
            for paragraph in html_paragraphs
        ),
        menu="<ul>"
        + "".join(f"<li><a href='/'>{prose(rng, 2)}</a></li>" for _ in range(6))
        + "</ul>",
        comments="".join(f"<div><p>{prose(rng, 60)}</p></div>" for _ in range(4)),
        short=prose(rng, 5),
        long=prose(rng, 40),
    )
    html = f"<html><head><title>{title}</title><style>p{{}}</style></head><body>{body}</body></html>"
    return html, "\n\n".join([title, *map(" ".join, paragraphs)])


@given(st.lists(st.integers(-5, 5), max_size=14))
def test_best_region_is_the_maximum_sum_subarray(scores):
    start, end = find_best_region(scores)
    region_sums = (
        sum(scores[low:high]) for low, high in combinations(range(len(scores) + 1), 2)
    )
    assert sum(scores[start:end]) == max([0, *region_sums])


@pytest.mark.parametrize(
    "label_column", ["article", None], ids=["given labels", "the pages' own marks"]
)
def test_extracts_exact_article_from_held_out_pages_of_every_layout(
    spark, label_column
):
    rng = random.Random(1)
    rows = [
        (n, *generate_page(rng, layout)) for n, layout in enumerate([*LAYOUTS] * 40)
    ]
    pages = spark.createDataFrame(rows, "page_id long, html string, article string")
    weights = learn_weights(pages.filter("page_id < 120"), label_column)
    assert all(
        (weight > 0) == name.endswith(" word") for (_, name), weight in weights.items()
    )
    assert weights["unmarked", "furniture"] < weights["unmarked", "p"]

    actual = collect_sorted_rows(
        extract_main_text(pages.filter("page_id >= 120"), weights),
        "page_id",
        "text",
        "n_chars",
    )
    assert actual == [(n, article, len(article)) for n, _, article in rows[120:]]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>caf&eacute; &lt;b&gt; &#x1F600; &amp;amp;</p>", "café <b> 😀 &amp;"),
        (
            "<article><p> one\t<b>t</b>wo<br>three <p>four</article>",
            "one two three\n\nfour",
        ),
        (
            "<ARTICLE><P title='a > b'>1 < 2</P><ul><li>a<li>b</ul></ARTICLE>",
            "1 < 2\n\na\n\nb",
        ),
        (
            "<article><header><h1>Title</h1></header><p>Body text</p><footer>Tags</footer>",
            "Title\n\nBody text",
        ),
        ("<p>kept</p><script>never closed <p>lost</p>", "kept"),
        ("</div></p>bare text<a href=", "bare text"),
        ("<nav><a href='/'>Home</a></nav><footer>Imprint</footer>", ""),
    ],
)
def test_handles_html_entities_whitespace_and_malformed_markup(html, text):
    assert extract_page_text(html, {}) == text


@pytest.mark.parametrize(
    "wrapper", ["<div class=x{n}><p>{text}</p></div>", "<div class=x{n}>{text}</div>"]
)
def test_keeps_all_paragraphs_in_separate_containers(wrapper):
    paragraphs = [prose(random.Random(n), 30) for n in range(5)]
    body = "".join(wrapper.format(n=n, text=text) for n, text in enumerate(paragraphs))
    assert extract_page_text(f"<div>{body}</div>", {}) == "\n\n".join(paragraphs)


def test_best_region_returns_first_region_on_tie():
    assert find_best_region([2, -5, 1, 1]) == (0, 1)


@pytest.mark.parametrize(
    "part", ["<", "<div>", "</p>", "<a b='", "<!--", "<script>", "&#1", "<p a=b "]
)
def test_pathological_markup_parses_in_linear_time(part):
    start_time = process_time()
    extract_page_text(part * 50_000, {})
    assert process_time() - start_time < 5


def test_handles_null_empty_duplicate_and_very_long_pages(spark):
    paragraphs = [prose(random.Random(n), 30) for n in range(10_000)]
    long_html = "<article>" + "".join(f"<p>{text}</p>" for text in paragraphs)
    pages = spark.createDataFrame(
        [(None, None), (1, ""), (2, "<p>é😀"), (2, "<p>é😀"), (3, long_html)],
        "id int, html string",
    )
    long_text = "\n\n".join(paragraphs)
    assert collect_sorted_rows(
        extract_main_text(pages, learn_weights(pages)), "id", "text", "n_chars"
    ) == [
        (None, "", 0),
        (1, "", 0),
        (2, "é😀", 2),
        (2, "é😀", 2),
        (3, long_text, len(long_text)),
    ]
