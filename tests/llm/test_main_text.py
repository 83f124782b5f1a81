"""Tests for main text extraction across HTML page layouts. All pages are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.main_text import (
    cluster_threshold,
    extract_main_text,
    extract_article_text,
    gaussian_smooth,
)
from forecourt.llm.queries import page_texts
from tests.llm.texts import (
    LONG_TEXT,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

BLOCKS = [
    "A title",
    generate_text(60, 1),
    "Yes.",
    generate_text(90, 2),
    generate_text(30, 3),
    "End.",
]
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in BLOCKS[1:]
)
DIV_ARTICLE_HTML = ARTICLE_HTML.replace("<p>", "<div>").replace("</p>", "</div>")
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(3, n)}</a>' for n in range(6))
    + "</ul>"
)
ASIDE = generate_text(25, "aside")
COMMENTS_HTML = "".join(
    f"<div><div><a href='/u'>Kim</a></div><p>{generate_text(70, n)}</p></div>"
    for n in range(5)
)
UNLINKED_COMMENTS_HTML = COMMENTS_HTML.replace("<a href='/u'>Kim</a>", "Kim, 3 May")
TITLE = f"<h1>{BLOCKS[0]}</h1>"
START, REST = (
    "".join(f"<p>{block}</p>" for block in part) for part in (BLOCKS[1:3], BLOCKS[3:])
)
ADVERT = f'<div class="ad"><a href="/buy">{ASIDE}</a></div>'
LAYOUTS = {
    "marked": f"""<header>{ASIDE}</header><nav>{LINKS}</nav><main><article>{ARTICLE_HTML}
        <aside>{ASIDE}</aside><form>{ASIDE}</form></article>
        <section id="comments"><article><p>{generate_text(900, 4)}</p></article></section></main>
        <footer>{ASIDE}</footer>""",
    "named": f"""<body class="has-sidebar"><div class="cookieNotice">{ASIDE}</div>
        <div class="with-sidebar"><div>{ARTICLE_HTML}<div class="ad-slot">{ASIDE}</div></div>
        <div class="sidebar">{ASIDE}</div></div>""",
    "unnamed": f"""<div>{LINKS}</div><div>{ASIDE}</div><div><div>{DIV_ARTICLE_HTML}{LINKS}</div>
        <div>{COMMENTS_HTML}</div></div><div>{ASIDE}</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<td>{ASIDE}<tr><td>{ASIDE}</table>",
    "breaks": f"<div>{LINKS}</div><div>{'<br> <br>'.join(BLOCKS)}</div><div>Imprint</div>",
    "bare": f"<body>{LINKS}{ARTICLE_HTML}{LINKS}<div>Imprint</div></body>",
    "in a form": f"<body><form>{LINKS}<div>{ARTICLE_HTML}</div></form></body>",
    "sections": f"""<div>{LINKS}</div><div><h1>{BLOCKS[0]}</h1><section><p>{BLOCKS[1]}<p>{BLOCKS[2]}
        </section><section><p>{BLOCKS[3]}<ul><li>{BLOCKS[4]}<li>{BLOCKS[5]}</ul></section></div>""",
    "remarks in main": f"<div><h1>Site</h1>{LINKS}</div><main><div>{ARTICLE_HTML}</div>{COMMENTS_HTML}</main>",
    "plain remarks": f"<div>{ARTICLE_HTML}</div><div>{f'<p>{generate_text(100, 5)}</p>' * 4}</div>",
    "lead apart": "<div>"
    + ARTICLE_HTML.replace("<p>Yes", "<div><p>Yes")
    + f"</div>{COMMENTS_HTML}</div>",
    "marked teaser": f"<div>{ARTICLE_HTML}</div><article><h3>More</h3><p>{ASIDE}</p></article>",
    "title above": f"<div>{ASIDE}</div>"
    + ARTICLE_HTML.replace("</h1>", "</h1><article>"),
    "tagged": f'<article class="post tag-social">{ARTICLE_HTML}</article><div>{COMMENTS_HTML}</div>',
    "own header": "<article><header>"
    + ARTICLE_HTML.replace("</h1>", "</h1><p>By Kim</p></header>"),
    "named header": f'<div><div class="post-header">{TITLE}</div><div>{START}{REST}</div></div>',
    "two headers": f"""<div><header><h1>Site</h1>{LINKS}</header>
        <div><header>{TITLE}</header>{START}{REST}</div></div>""",
    "lesser title": f"""<header><h1>Site</h1></header>
        <article><header><h2>{BLOCKS[0]}</h2></header>{START}{REST}</article>""",
    "linked title": f'<article><h1><a href="/">{BLOCKS[0]}</a></h1>{START}{REST}</article>',
    "unlinked remarks": f"<article>{ARTICLE_HTML}<div><h3>5 voices</h3>{UNLINKED_COMMENTS_HTML}</div></article>",
    "nested remarks": f"<article>{ARTICLE_HTML}<section><article><p>{ASIDE}</article></section></article>",
    "box of links": f"<div>{TITLE}{START}<div><h4>Read more</h4>{LINKS}</div>{REST}</div>",
    "parted body": f"<div>{TITLE}<div>{START}</div><div>{REST}</div></div><div>{ASIDE}</div>",
    "interrupted": f"""<div><div class="text">{TITLE}{START}</div>{ADVERT}
        <div class="text">{REST}</div><div class="text"><h3>About</h3><p>{ASIDE}</div></div>""",
    "advert in each part": f"<article>{TITLE}"
    + "".join(f"<div><p>{block}</p>{ADVERT}</div>" for block in BLOCKS[1:]),
    "outweighed form": f"<form>{LINKS}<div>{ARTICLE_HTML}</div></form><footer>{generate_text(900, 6)}</footer>",
    "outweighed wrapper": f"""<div class="sidebar-left"><div>{ARTICLE_HTML}</div></div>
        <div id="comments">{COMMENTS_HTML * 3}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_article_text(LAYOUTS[layout]).split("\n") == BLOCKS


@pytest.mark.parametrize("frame", ["body", "div", "main"])
@pytest.mark.parametrize("n_paragraphs", [1, 3, 12])
def test_extracts_article_split_across_siblings_with_different_classes(
    frame, n_paragraphs
):
    sizes = {"intro": 2, "story": n_paragraphs, "ending": 2}
    sections = {
        name: [generate_text(60, f"{name} {n}") for n in range(size)]
        for name, size in sizes.items()
    }
    sections_html = "".join(
        f'<div class="{name}">{TITLE * (name == "intro")}<p>{"<p>".join(blocks)}{LINKS}</div>'
        for name, blocks in sections.items()
    )
    page = f"<{frame}><div>{LINKS}</div>{sections_html}<div>{COMMENTS_HTML}</div></{frame}>"
    expected = [BLOCKS[0], *sections["intro"], *sections["story"], *sections["ending"]]
    assert extract_article_text(page).split("\n") == expected


def test_preserves_lists_tables_and_link_text_in_article():
    list_html = '<ul><li>one two<li>see <a href="/">the other thing</a></ul>'
    sections_html = "".join(
        f"<div><h2>Part {n}</h2><p>{ASIDE}<ul><li>a</ul></div>" for n in range(3)
    )
    page = f"<div>{ARTICLE_HTML}{list_html}<table><tr><td>b<td>c</table>{sections_html}</div>"
    section_blocks = [block for n in range(3) for block in (f"Part {n}", ASIDE, "a")]
    expected = [*BLOCKS, "one two", "see the other thing", "b", "c", *section_blocks]
    assert extract_article_text(page).split("\n") == expected


def test_decodes_entities_collapses_whitespace_and_drops_hidden_text():
    page = """<title>No</title><style>p{}</style><p>  a&amp;b\n&#233;&nbsp;<b>c</b><i>d</i><br>e
        <script>let s = "</p>no";</script><!-- no --><span hidden>no</span> <a href="/">f</a></p>"""
    assert extract_article_text(page) == "a&b é cd e f"


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.full(2, 3.0), 1.0) == pytest.approx([3, 3])
    impulse_response = gaussian_smooth(np.eye(21)[10], 1.0)
    assert impulse_response[11] / impulse_response[10] == pytest.approx(np.exp(-0.5))
    assert cluster_threshold(np.array([9.0, 1, 8, 2, 0, 10])) == 8


_FRAGMENTS = """<p> </p> <div> </div> <nav> <a/href> <li> <td> <br> <![x <!-- <svg> <h1>
    &# < > a b""".split()


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from(
            [*_FRAGMENTS, "<main>", "<form>", "<hr>", "<script>", "9" * 5000]
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert "\n\n" not in extract_article_text("".join(fragments))


def test_handles_edge_case_rows_and_empty_input(spark):
    schema = "page_id long, url string, html string"
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", LINKS),
        *[(3, "u", f"<p>🙂 {LONG_TEXT}")] * 2,
    ]
    pages = spark.createDataFrame(rows, schema).selectExpr(
        "*", "1 AS text", "'x' AS n_chars"
    )
    texts = ["", "", "", *[f"🙂 {LONG_TEXT}"] * 2]
    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, texts)]
    assert sort_rows(
        extract_main_text(with_conflicting_columns(pages)).collect()
    ) == sort_rows(expected)
    assert extract_main_text(spark.createDataFrame([], schema)).count() == 0


def test_extracts_sample_articles_with_and_without_semantic_markup(spark, sample_dir):
    actual = {row.page_id: row.text for row in page_texts(spark, sample_dir).collect()}
    matches = []
    for page in spark.read.parquet(f"{sample_dir}/pages.parquet").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert actual[page.page_id] == "\n".join(filter(None, blocks))
        generic_html = re.sub(
            '<(/?)(article|nav|footer|div class="ad")>', r"<\1div>", page.html
        )
        matches.append(extract_article_text(generic_html) == actual[page.page_id])
    assert np.mean(matches) > 0.95
