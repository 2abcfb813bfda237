import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dialbook.llm.main_text import extract_main_text, with_main_text
from tests.helpers import make_df, get_physical_plan, collect_sorted
from tests.llm.made_up import (
    assert_extra_columns_preserved,
    make_prose,
    with_extra_columns,
)

# All HTML pages are synthetic, and some are deliberately malformed.
PARAGRAPHS = [make_prose(1, 70), "Short", make_prose(2, 90), make_prose(3, 50)]
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{make_prose(n, 5)}</a>" for n in range(12))
    + "</ul>"
)
TEASER = make_prose(4, 16)
LONG_REMARK = make_prose(5, 400)


def test_finds_article_by_ratios_without_semantic_markup():
    page = (
        f"<body><div class=a>{LINKS}</div><div class=b>{TEASER}</div>"
        f"<div class=c><h2>Title</h2>{BODY}</div>"
        f"<div class=d><p>{TEASER}<p>{TEASER}</div><div class=e>{TEASER}</div>"
    )
    assert extract_main_text(page).split("\n") == ["Title", *PARAGRAPHS]


@pytest.mark.parametrize(
    "layout",
    [
        "<div>{menu}</div><div class=a>{article}</div><div class=b>{remarks}</div>",
        "<main><div class=a>{article}</div><section>{remarks}</section></main>",
        "<table><tr><td>{menu}<td>{article}<td class=a><p>{note}<tr><td class=b>{note}</table>",
        "<div>{note}</div>{article}<div>{note}</div>",
    ],
)
def test_excludes_comments_cells_and_notices_without_semantic_markup(layout):
    comments = "".join(
        f"<div><h4>Reader {n}</h4><p>{make_prose(n, 60)}</p></div>" for n in range(9)
    )
    page = layout.format(
        menu=LINKS, article=f"<h1>Title</h1>{BODY}", remarks=comments, note=TEASER
    )
    assert extract_main_text(page).split("\n") == ["Title", *PARAGRAPHS]


@pytest.mark.parametrize(
    "layout",
    [
        "<div><div class=a><h1>Title</h1><p>{0}</div><div class=b><p>{1}<p>{2}<p>{3}</div></div>",
        "<div><h1>Title</h1><section><p>{0}<p>{1}</section><section><p>{2}<p>{3}</section></div>",
        "<div><h1>Title</h1><div>{0}</div><div>{1}</div><div>{2}</div><div>{3}</div></div>",
        "<h1>Title</h1><div>{0}<br>{1}<br><br>{2}<br>{3}</div>",
    ],
)
def test_extracts_full_article_regardless_of_layout(layout):
    paragraphs = [TEASER, *PARAGRAPHS[1:]]
    assert extract_main_text(layout.format(*paragraphs)).split("\n") == [
        "Title",
        *paragraphs,
    ]


@pytest.mark.parametrize(
    "furniture",
    [
        f"<nav>{LINKS}</nav>",
        f"<header><h1>Site</h1><p>{TEASER}</p></header>",
        f"<footer><p>{LONG_REMARK}</p></footer>",
        f"<aside><p>{LONG_REMARK}</p></aside>",
        f"<section id=comments><article><p>{LONG_REMARK}</p></article></section>",
        f"<div class='cookieNotice'>{LONG_REMARK}</div>",
        f"<div role=complementary>{LONG_REMARK}</div>",
        f"<form><p>{LONG_REMARK}</p><input><button>Send</button></form>",
        f"<div style='display: none'>{LONG_REMARK}</div>",
        f"<script>var a = '</p>{LONG_REMARK}'</script><style>p {{}}</style><!-- {LONG_REMARK} -->",
    ],
    ids=lambda markup: markup[:16],
)
def test_removes_boilerplate_regardless_of_length(furniture):
    page = f"<title>Site</title>{furniture}<div><h1>Title</h1>{BODY}</div>{furniture}"
    assert extract_main_text(page).split("\n") == ["Title", *PARAGRAPHS]


def test_keeps_short_article_blocks_and_removes_ads_and_link_lists():
    page = (
        f"<article><header><h1>Title</h1></header>{BODY}<div class=ad>{TEASER}</div>"
        f"<ol>{'<li>item' * 30}</ol><table><tr><th>A<td>1<tr><th>B<td>2</table>{LINKS}"
        f"<p>Last.</p><blockquote>Quote</blockquote></article><div>{TEASER}</div>"
    )
    expected = [
        "Title",
        *PARAGRAPHS,
        *["item"] * 30,
        "A",
        "1",
        "B",
        "2",
        "Last.",
        "Quote",
    ]
    assert extract_main_text(page).split("\n") == expected


@pytest.mark.parametrize(
    "wrapper", ["form", "div class='sidebar-left'", "div class='has-sidebar'"]
)
def test_page_wrapper_is_not_treated_as_boilerplate(wrapper):
    page = f"<{wrapper}><div><h1>Title</h1><div>{BODY}</div></div><div class=sidebar>{TEASER}</div>"
    assert extract_main_text(page).split("\n") == ["Title", *PARAGRAPHS]


def test_handles_html_entities_whitespace_and_unclosed_tags():
    page = "<p> a &amp;amp;\n\tb&#233;<b>c&nbsp;d <br>e<p>1 &lt; 2 < 3, <a href=x>see</a>.</i></p>"
    assert extract_main_text(page) == "a &amp; béc d\ne\n1 < 2 < 3, see."


HTML_FRAGMENTS = "<p> </p> <li> <td> <tr> <div> </div> <article> <nav> </nav> <br> <a href> <![ <!-- < & x."


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS.split(), " ", "<form>", "</html>", "<p/>"]),
        max_size=25,
    )
)
def test_arbitrary_markup_produces_trimmed_non_empty_lines(pieces):
    text = extract_main_text("".join(pieces))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_pages(spark):
    long_html = "<p>Word, word.</p>" * 20_000
    nested_html = "<div>" * 5_000 + "Deep."
    pages = [None, "", "<nav>Menu</nav>", "plain", "plain", long_html, nested_html]
    pages_df = with_extra_columns(
        make_df(spark, list(enumerate(pages)), "id int, html string"), "path text"
    )
    result = with_main_text(pages_df)
    expected = [
        "",
        "",
        "",
        "plain",
        "plain",
        "\n".join(["Word, word."] * 20_000),
        "Deep.",
    ]
    assert collect_sorted(result.select("id", "text")) == list(enumerate(expected))
    assert_extra_columns_preserved(result, "path")
    assert (
        "Exchange" not in get_physical_plan(result)
        and with_main_text(pages_df.limit(0)).isEmpty()
    )
