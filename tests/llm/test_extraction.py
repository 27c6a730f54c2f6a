"""The pages built here, with their notices and comments, are made up for the tests."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from salesmart.llm.extraction import extract_main_text, main_text
from salesmart.llm.queries import read_table
from tests.llm.corpus import kept_clashing_columns, with_conflicting_columns
from tests.support import make_df


def make_prose(name: str, num_sentences: int = 6) -> str:
    return " ".join(
        f"This is sentence {n} of the {name}." for n in range(num_sentences)
    )


def to_html_paragraphs(texts: list[str]) -> str:
    return "\n".join(f"<p>{text}</p>" for text in texts)


ARTICLE = [
    make_prose("opening"),
    "Short.",
    make_prose("middle", 12),
    make_prose("ending", 3),
]
BODY = f"<h1>Title</h1>{to_html_paragraphs(ARTICLE)}"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Link number {n}</a>' for n in range(8))
    + "</ul>"
)
COMMENTS = "".join(
    f"<div><b>Reader</b>{to_html_paragraphs([make_prose('comment', 9)])}</div>"
    for _ in range(9)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article>
        <section id="comments">{COMMENTS}</section></main><aside>{make_prose("sidebar", 40)}</aside>""",
    "named boxes": f"""<div class="cookieBar">{make_prose("notice")}</div><div class="page has-sidebar">
        <div class="post">{BODY}<div class="ad-slot">Buy now</div>{LINKS}</div>
        <div class="comment-list">{COMMENTS}</div></div>""",
    "nameless boxes": f"""<div>{LINKS}</div><div><div>{BODY}</div><div><h3>More</h3>{LINKS}</div>
        </div><div>Made by <a href="/us">us</a> and <a href="/them">them</a></div>""",
    "nameless comments": f"""<div class="x1">{LINKS}</div><div class="x2"><div class="x3">{BODY}
        </div><div class="x4">{COMMENTS}</div><div class="x5">{make_prose("notice")}</div></div>""",
    "boxes all alike": f"""<div class="box"><p>{make_prose("notice", 9)}</div><div class="box">{BODY}
        </div><div class="box">{COMMENTS}</div>""",
    "broken by an advert": f"""<div><div><h1>Title</h1>{to_html_paragraphs(ARTICLE[:2])}</div>
        <div class="advert">Buy now</div><div>{to_html_paragraphs(ARTICLE[2:])}</div></div>{LINKS}""",
    "post header": f"""<div id="header"><h1><a href="/">Site</a></h1></div><div class="post">
        <div class="post-header"><h1>Title</h1></div><div>{to_html_paragraphs(ARTICLE)}</div></div>""",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td><a href=/>Home</a> | Imprint</table>",
    "sections": f"""<div>{LINKS}</div><div><h1>Title</h1><section>{to_html_paragraphs(ARTICLE[:3])}
        </section><form>Sign up</form><section>{to_html_paragraphs(ARTICLE[3:])}</section></div>""",
    "title apart": f"""{LINKS}<div><div class="heading"><h1>Title</h1></div>
        <div class="entry">{to_html_paragraphs(ARTICLE)}</div></div>""",
    "own header": f"<article><header><h1>Title</h1></header><div>{to_html_paragraphs(ARTICLE)}</div>",
    "line breaks": f"<div>{LINKS}</div><div><font>Title<br>{'<br><br>'.join(ARTICLE)}</font></div>",
    "one big form": f"<form><div>{LINKS}</div><div>{BODY}</div></form>",
    "bare": BODY,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = (
        f"<html><head><title>Site</title></head><body>{LAYOUTS[layout]}</body></html>"
    )
    assert main_text(page).split("\n") == ["Title", *ARTICLE]


def test_short_article_excludes_sibling_blocks():
    blocks = [
        make_prose("notice", 3),
        f"<h1>Title</h1><p>{make_prose('story', 3)}",
        make_prose("imprint", 3),
    ]
    page = "".join(f'<div class="x{n}">{block}</div>' for n, block in enumerate(blocks))
    assert main_text(page) == f"Title\n{make_prose('story', 3)}"


def test_strips_markup_and_normalizes_text():
    page = """<p> Fish\n &amp;  <a href="/c">chi</a>ps&#33; <script>"</p>"</script>&lt;b&gt;
        <p hidden>No</p><!-- no --><style>p {}</style><ul><li>One<li><b>Two</ul>"""
    assert main_text(page) == "Fish & chips! <b>\nOne\nTwo"


@given(
    st.lists(
        st.sampled_from("<p> </p> <a href=x> </a> <li> <td> <![x <!-- &# x <".split())
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert main_text(" ".join(fragments)) == main_text(" ".join(fragments)).strip()


def test_handles_edge_case_rows(spark):
    nested_page = "<div>" * 20_000 + "deep"
    long_page = to_html_paragraphs(["word"] * 50_000)
    pages = [
        None,
        "",
        f"<nav>{LINKS}</nav>",
        nested_page,
        nested_page,
        long_page,
        f"&#{'9' * 5000};",
    ]
    pages_df = make_df(
        spark, [(page, "old") for page in pages], "html string, text string"
    )
    result_rows = extract_main_text(with_conflicting_columns(pages_df)).collect()
    expected = ["", "", "", "deep", "deep", "\n".join(["word"] * 50_000), "�"]
    assert [row.text for row in result_rows] == expected and all(
        map(kept_clashing_columns, result_rows)
    )


def test_extracts_articles_from_sample_pages(spark, sample):
    for page in extract_main_text(read_table(spark, str(sample), "pages")).collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        assert page.text == "\n".join(filter(None, lines))
