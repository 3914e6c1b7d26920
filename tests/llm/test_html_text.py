"""Tests for main text extraction from synthetic HTML pages with different layouts."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterhouse.llm.html_text import with_main_text, main_text
from tests.llm.samples import get_executed_plan, generate_words, add_conflicting_columns
from tests.support import collect_rows, make_df

ONE, TWO, OTHER = (" ".join(generate_words(seed, 40)) for seed in range(3))
LINKS = "".join(f'<li><a href="/{word}">{word}</a>' for word in generate_words(9, 60))
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}<p>Ok.<p>{TWO}</p>"
EXPECTED = f"Title\n\n{ONE}\n\nOk.\n\n{TWO}"

TAGS = [
    "a href=x",
    "article",
    "b",
    "div class=lead",
    "form",
    "h1",
    "h2",
    "main",
    "nav",
    "p",
    "td",
]
FRAGMENTS = [
    "3 comments",
    ONE,
    "\n",
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
]

LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><head><title>T</title><style>p {{}}</style></head>
        <header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><div>{OTHER}</div>
        <article>{ARTICLE_HTML}<footer>{OTHER}</footer></article><aside><p>{OTHER}</aside>
        <section id="comments"><article><p>{OTHER * 9}</article></section>""",
    "named-boxes": f"""<body class="sidebar"><div class="cookieNotice"><p>{OTHER}</div>
        <div class="page has-sidebar"><div>{ARTICLE_HTML}</div><div id=sidebar><p>{OTHER * 9}</div>""",
    "unnamed-boxes": f"""<div class=a><ul>{LINKS}</ul></div><div class=b>Sale ends today</div>
        <div class=c>{ARTICLE_HTML}</div><div class=d><p>{OTHER}</p></div><div class=e>(c) us</div>""",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<td>Buy now<tr><td>(c) us</table>",
    "interrupted": f"""<div><h1>Title</h1><p>{ONE}</p><div class="ad-slot"><p>{OTHER}</div>
        <p>Ok.</p><script>"</p><p>{OTHER}"</script><ul>{LINKS}</ul><!-- <p>x --><form>Mail
        <input></form><p hidden>x<p>{TWO}</div>""",
    "in-sections": f"""<div class=part><h1>Title</h1><p>{ONE}</div>
        <div class=part><h2>Ok.</h2><p>{TWO}</div><div><p>{OTHER[:150]}</div>""",
    "wrapped-and-unclosed": f"<form><nav>Home<article>{ARTICLE_HTML}</article>Send</form><footer>x",
    "long-unnamed-replies": f"<div class=a>{ARTICLE_HTML}</div>"
    + f"<div class=b><p>{OTHER}</div>" * 6,
    "nested-replies": f"<article>{ARTICLE_HTML}<article><p>{OTHER * 4}</article></article>",
    "title-apart": f"""<div class="post comments-open"><div class=a>{ARTICLE_HTML[:14]}</div>
        <div class=b>{ARTICLE_HTML[14:]}</div></div>""",
    "short-ending": f"<article><h1>Title</h1><ul>{LINKS}</ul>{ARTICLE_HTML[14:]}</article>",
    "own-header": f"<article><header><h1><a href=/>Title</a></h1></header>{ARTICLE_HTML[14:]}</article>",
    "header-in-main": f"<header>Site</header><main><header>{ARTICLE_HTML[:14]}</header>{ARTICLE_HTML[14:]}",
    "header-in-post": f"""<body class=post><header>Site</header><div class=post>
        <header>{ARTICLE_HTML[:14]}</header><div><div class=entry>{ARTICLE_HTML[14:]}</div></div></div>""",
    "lead-and-body": f"""<h1>Title</h1><div class=lead><p>{ONE}</div>
        <div class=a><div><p>Ok.<p>{TWO}</div></div><div class=b><p>{OTHER}</div>""",
    "counted-comments": f"""<article><h1>Title</h1><p>{ONE}<section><h2><b>3 Comments</h2>
        <p>{OTHER}</section><p>Ok.<p>{TWO}<h3>Leave a Reply</h3><p>{OTHER}</article>""",
    "labelled": f"""<article>{ARTICLE_HTML}<div itemprop=comment>{OTHER}</div><div role=search>Find</div>
        <div aria-label=Advertisement>Buy</div><div aria-hidden=true>x</div>
        <ol class=commentlist><li>{OTHER}</ol><div class=werbung>Kauf</div></article>""",
}


@pytest.mark.parametrize("html", LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_article_without_boilerplate(html):
    assert main_text(html) == EXPECTED


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a&amp;lt;b\n\t&copy;&#233;&nbsp;<B title='>'>x</b>y </p>",
            "a&lt;b ©é xy",
        ),
        ("1 < 2 and &lt;p&gt;<br>next", "1 < 2 and <p>\n\nnext"),
        ("<p>cut <a href='x", "cut"),
        ("<p>a</p><!-- never closed <p>b", "a"),
        ("<nav>Home</nav><footer>x</footer>", ""),
        ("</div></p>stray", "stray"),
        (f"a&#{'9' * 5000};b&#{'0' * 5000}65;", "a\ufffdbA"),
        ("<h2>Comments</h2><p>start with #", "Comments\n\nstart with #"),
        ("<div><h2>2 replies<i class=ad>x</h2>y</div><p>kept", "kept"),
    ],
    ids=range(9),
)
def test_handles_entities_whitespace_and_malformed_markup(html, text):
    assert main_text(html) == text


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30))
def test_arbitrary_html_yields_normalized_blocks_without_markup(fragments):
    text = main_text("".join(fragments))
    assert "<" not in text
    assert text == "\n\n".join(
        " ".join(block.split()) for block in text.split("\n\n") if block
    )


def test_selects_first_candidate_when_scores_tie():
    assert main_text("<div class=a>one</div><div class=b>two</div>") == "one"


def test_handles_edge_case_rows_long_pages_and_deep_nesting(spark):
    expected = {None: "", "": "", "<div>" * 20_000 + "deep": "deep", "<a " * 50_000: ""}
    expected[f"<p>{ONE}" * 5000] = "\n\n".join([ONE] * 5000)
    pages_df = make_df(
        spark, "html string, text string", [(html, "old") for html in [*expected] * 2]
    )
    result_df = with_main_text(add_conflicting_columns(pages_df))
    assert dict(
        collect_rows(result_df, "html", "text")
    ) == expected and result_df.count() == 2 * len(expected)
    assert "Exchange" not in get_executed_plan(result_df)
    assert with_main_text(pages_df.limit(0)).isEmpty()
