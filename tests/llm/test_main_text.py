"""Tests for main text extraction. All pages are synthetic."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import frame, text, with_conflicting_columns
from tests.support import values
from tillhouse.llm.main_text import (
    WEIGHTS,
    extract_main_text,
    fit_weights,
    extract_page_text,
)
from tillhouse.llm.min_cut import solve_min_cut

ONE, TWO, NOISE = (f"{text(seed, 40)}." for seed in range(3))
MENU_HTML = "<ul>" + '<li><a href="/x">Section</a>' * 5 + "</ul>"
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>Yes.</p><p>{TWO}</p>"

LAYOUTS = {
    "semantic tags": f"""<head><title>Site</title><style>p{{}}</style><script>t="</p>"</script>
        <body><header><h1>Site</h1><p>{NOISE}</header><nav>{MENU_HTML}</nav><!-- note -->
        <main><article>{ARTICLE_HTML}<footer>Filed</footer></article><p>{NOISE}</p></main>
        <aside><article><p>{NOISE * 9}</article></aside><footer>{NOISE}</footer>""",
    "class names": f"""<div class="cookie-bar">{NOISE}</div><div id="topNav">{MENU_HTML}</div>
        <div class="post tag-social">{ARTICLE_HTML}</div><div id="sidebar2"><p>{NOISE}</p></div>
        <div class="comments">{f"<article><p>{NOISE}</p></article>" * 20}</div>""",
    "no hints": f"""<div class="x1">{MENU_HTML}</div><div class="x2">{NOISE}</div>
        <div class="x3">{ARTICLE_HTML}</div><div class="x4">{f'<div class="x5"><p>{NOISE}</div>' * 4}</div>
        <div class="x6">© Site</div>""",
    "a table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>Buy it now.<tr><td>© Site</table>",
    "line breaks": f"""<div>{MENU_HTML}</div><div>Title<br>{ONE}<br><br>Yes.<br/>{TWO}</div>
        <div>Bye</div>""",
    "bare body": f"{MENU_HTML}{ARTICLE_HTML}{MENU_HTML}<p>© Site. All rights reserved",
    "a form around all": f'<form><div class="sidebar-left"><nav>{MENU_HTML}</nav>{ARTICLE_HTML}</div></form>',
    "furniture inside": f"""<article><header><h1><a href="/">Title</a></h1></header><p>{ONE}
        <div class="ad">{NOISE}</div><p>Yes.<form><label>Mail<input><button>Go</button></form>
        <p hidden>{NOISE}<p>{TWO}<div style="display: none">{NOISE}</div>{MENU_HTML}</article>""",
    "unlike parts": f"""{MENU_HTML}<div class="a"><div class="b"><h1>Title</h1></div><div class="c">{ONE}
        </div><table><tr><td>Yes.</table><div class="d"><p>{TWO}</div></div><div>{NOISE}</div>""",
    "the site as headline": f"""<div><h1 class="masthead">Site</h1>{MENU_HTML}<div><h2>Title</h2><p>{ONE}
        <p>Yes.<p>{TWO}</div><div>{NOISE}</div></div>""",
    "a misleading wrapper": f"""<div class="content-sidebar-wrap"><article><h2>Title</h2><p>{ONE}
        <p>Yes.<p>{TWO}</article><div class="sidebar">{NOISE}</div></div>""",
    "teasers": f"<div>{ARTICLE_HTML}</div><div>{'<article><h3>More</h3>Read on.</article>' * 3}</div>",
    "sections": f"""<div><h1>Title</h1><section><p>{ONE}<p>Yes.</section><section><p>{TWO}</section>
        </div><div><div><p>{NOISE}</div></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]) == f"Title {ONE} Yes. {TWO}"


def test_html_entities_are_decoded_once_and_only_block_elements_add_spaces():
    page = "<article><p> a&amp;lt;b\t\n&#233;&#x4E2D; un<b>believ</b>able 1 < 2</p><p>x<![if y]>z"
    assert extract_page_text(page) == "a&lt;b é中 unbelievable 1 < 2 xz"


def test_smoothing_keeps_link_between_content_blocks():
    page = (
        f'<article><p>{ONE}</p><p><a href="/s">The source</a></p><p>{TWO}</p></article>'
    )
    assert extract_page_text(page) == f"{ONE} The source {TWO}"
    assert extract_page_text(page, smoothness=0) == f"{ONE} {TWO}"


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_returns_smallest_optimal_labelling(gains, edges):
    def objective(labels):
        cut_cost = sum(weight for a, b, weight in edges if labels[a] != labels[b])
        return sum(
            gain for gain, selected in zip(gains, labels) if selected
        ) - cut_cost, -sum(labels)

    assert tuple(solve_min_cut(gains, edges)) == max(
        product([False, True], repeat=7), key=objective
    )


def test_fit_weights_learns_from_labelled_pages(spark):
    def make_directory_page(seed: int) -> tuple[str, str]:
        """Return the HTML and expected text of a page whose main content is a list of links."""
        entries = [text((seed, i), 3) for i in range(8)]
        links = "".join(f'<li><a href="/">{entry}</a>' for entry in entries)
        return (
            f"<nav>{MENU_HTML}</nav><main><ul>{links}</ul></main><p>{NOISE}",
            " ".join(entries),
        )

    pages_df = frame(
        spark,
        [*map(make_directory_page, range(20)), (None, "x")],
        "html string, text string",
    )
    unseen_page, expected = make_directory_page(99)
    assert (
        extract_page_text(unseen_page)
        != expected
        == extract_page_text(unseen_page, fit_weights(pages_df))
    )
    assert fit_weights(pages_df.limit(0)) == WEIGHTS


def test_edge_case_pages_each_produce_one_row(spark):
    long_html = "<p>é 😀</p>" * 20_000
    nested_html = "<div><b>" * 5_000 + "Deep."
    rows = [
        (1, None, None),
        (None, "u", ""),
        (3, "u", f"<nav>{MENU_HTML}"),
        (4, "u", long_html),
    ]
    pages_df = frame(
        spark,
        [*rows, *[(5, "u", nested_html)] * 2],
        "page_id long, url string, html string",
    )
    result_df = extract_main_text(with_conflicting_columns(pages_df, "TEXT n_chars _0"))
    assert result_df.columns == ["page_id", "url", "_0", "a.b c", "text", "n_chars"]
    assert values(result_df, "page_id", "text", "n_chars") == [
        (1, "", 0),
        (None, "", 0),
        (3, "", 0),
        (4, " ".join(["é 😀"] * 20_000), 79_999),
        *[(5, "Deep.", 5)] * 2,
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []
