"""Tests for main text extraction, using synthetic HTML pages."""

import html
import re
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foliomill.llm import queries
from foliomill.llm.main_text import LineBlockSettings, extract_main_text
from tests.llm.corpora import generate_text
from tests.support.frames import assert_rows_equal, make_df, read_table_rows

A = generate_text("a", 40)
B = generate_text("b", 30)
NOISE = generate_text("noise", 8)
RANT = generate_text("rant", 300)
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>All the news</a></ul>"
BODY = f"<h1>Title</h1><p>{A}<p>Yes.</p><p>{B}</p>"
BOILERPLATE = (
    f"<header><h2>Site</h2>{NOISE}</header><nav>{MENU}</nav><aside><p>{RANT}</aside>"
    f"<div id=cookieNotice>{NOISE}</div><form><p>{NOISE}<input></form><footer>{NOISE}</footer>"
    f"<script>var end = '</p>';</script><style>p {{}}</style><!-- {NOISE} --><p hidden>{NOISE}</p>"
    f"<section class=comments><article><p>{RANT}</article></section>{MENU}"
)
INLINE_BOILERPLATE = f"<div class=k1><div class=k2>{NOISE}</div></div>"
POSTS = "".join(
    f"<div class=z><b>reader{n}</b><p>{generate_text(n, 60)}</div>" for n in range(3)
)
REPLIES = f"<li><a href=/u>reader</a><p>{RANT}" * 2
PAGES = {
    "marked": f"<title>x</title>{BOILERPLATE}<article>{BODY}</article>{BOILERPLATE}",
    "inserts": f"<article><header><h1>Title</h1></header><p>{A}</p>{BOILERPLATE}Yes.<div>{B}</div>",
    "teasers": f"<article><h2>x</h2><p>{RANT}</article><article>{BODY}</article>",
    "bare boxes": f"<div class=q1>{MENU}{NOISE}</div><div class=q2>{BODY}</div><div>{RANT}</div>",
    "nameless boxes": f"<div>{MENU}{NOISE}</div><div>{BODY}</div><div>{NOISE}</div>",
    "wrappers": f"<form><div class=with-sidebar><main>{BODY}</main>{BOILERPLATE}</div></form>",
    "sections": f"<main><h1>Title</h1><section><p>{A}<p>Yes.</section><section><p>{B}</section>",
    "box per paragraph": f"<div><h1>Title</h1><div>{A}</div><div>Yes.</div><div>{B}</div></div>",
    "headline apart": f"<div id=t><h1>Title</h1></div><div id=b>{A}<br>Yes.<br>{B}</div>",
    "layout table": f"<table><tr><td>{MENU}{NOISE}<td>{BODY}<tr><td>{NOISE}</table>",
    "nested inserts": f"<div><h1>Title</h1><p>{A}</p>{INLINE_BOILERPLATE}<p>Yes.</p>{INLINE_BOILERPLATE}<p>{B}</div>",
    "wrapped figure": f"<div><h1>Title</h1>{A}<div><div><figure>Yes.</figure></div></div>{B}</div>",
    "split body": f"<div class=t><h1>Title</h1><p>{A}</div>{INLINE_BOILERPLATE}<div class=t>Yes.<p>{B}</div>",
    "nameless thread": f"<div>{BODY}<div><h3>3 opinions</h3>{POSTS}</div></div>",
    "thread in article": f"<article>{BODY}<h2>Opinions</h2><ol>{REPLIES}</ol></article>",
    "header in main": f"<main><header><h1>Title</h1></header><p>{A}<p>Yes.<p>{B}</main>",
    "standfirst": f"<div class=post-header><h1>Title</h1><p>{A}</div><div><p>Yes.<p>{B}</div>",
    "site as h1": (
        f"<title>Title | Site</title><div><h1>Site</h1></div><div class=n>{generate_text('n', 25)}</div>"
        f"<div class=c>{BODY.replace('h1', 'h2')}</div>"
    ),
    "modifier names": f"<h1>Title</h1><div class='has-sidebar tag-ads'><p>{A}<p>Yes.<p>{B}</div>",
    "generated names": f"<h1>Title</h1><div class=c7ad><p>{A}<p>Yes.<p>{B}</div>",
    "menu as paragraph": f"<div>{BODY}<p><a href=/>Home</a> | <a href=/top>Top</a></div>",
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_text(layout):
    assert LineBlockSettings().main_text(PAGES[layout]) == f"Title {A} Yes. {B}"


@pytest.mark.parametrize(
    "rest",
    [
        f"<div class=s><div class=i><h2>More</h2><p>{B}<p>{RANT}</div></div></div>",
        f"</div><div class=b><p>More {B}<p>{RANT}</div>",
    ],
    ids=["wrapped section", "body after standfirst"],
)
def test_extraction_continues_after_text_density_drop(rest):
    page = (
        f"<div><div class=a><h1>Title</h1><p>{A}</p>{rest}</div><div><p>{A}<p>{B}</div>"
    )
    assert LineBlockSettings().main_text(page) == f"Title {A} More {B} {RANT}"


def test_steps_and_sections_are_not_classified_as_comments():
    steps = f"<ol><li><b>First</b><p>{A}<li><b>Then</b><p>{B}</ol>"
    sections = f"<div><h2>One</h2><p>{A}</div><div><h2>Two</h2><p>{B}</div>"
    divs = f"<div><b>One</b><p>{A}</div><div><b>Two</b><p>{B}</div><p>{A}"
    for fragment in (steps, sections, divs):
        page = f"<article>{BODY}{fragment}</article>"
        assert LineBlockSettings().main_text(page) == " ".join(
            re.sub("<[^>]*>", " ", page).split()
        )


STORY = f"<h2>Title</h2><p>{A}</p><p>{B}</p>"


@pytest.mark.parametrize(
    "page",
    [
        f"<article class='post social-policy'>{STORY}</article>",
        f"<div class=content-sidebar-wrap><article>{STORY}</article></div>",
        f"<article><h1>Title</h1><div class='entry-content sharing-enabled'><p>{A}<p>{B}</div>",
        f"<h1>Title</h1><div class=elementor-widget-container><p>{A}<p>{B}</div>",
        f"<article>{BODY}<section id=related-work><h2>Related work</h2><p>None.</section>",
        f"<article>{BODY}<pre>x <i class=hljs-comment>#a</i> <i class=comment>#b</i></pre>",
        f"<article><header><h2>Title</h2></header><p>{A}<p>{B}</article>",
        f"<div>{BODY}<table><tr><th>Year<th>Sum<tr><td>1<td>2</table></div>",
    ],
)
def test_preserves_all_article_text(page):
    expected = " ".join(re.sub("<[^>]*>", " ", page).split())
    assert LineBlockSettings().main_text(BOILERPLATE + page) == expected


def test_article_tag_is_preferred_over_longer_text_only_with_headline():
    long_div = f"<div><p>{A}<p>{B}<p>{RANT}</div>"
    assert (
        LineBlockSettings().main_text(f"<article>Read on</article>{long_div}")
        == f"{A} {B} {RANT}"
    )
    assert (
        LineBlockSettings().main_text(
            f"<article><h1>Hi</h1><p>Yes.</article>{long_div}"
        )
        == "Hi Yes."
    )


def test_window_and_threshold_control_content_boundaries():
    page = f"{INLINE_BOILERPLATE}<div>{A}</div>{'<div></div>' * 3}<div>{B}</div>"
    assert LineBlockSettings().main_text(page) == f"{A} {B}"
    assert LineBlockSettings(surge_chars=250).main_text(page) == A
    assert LineBlockSettings(surge_chars=20).main_text(page) == f"{NOISE} {A} {B}"
    assert (
        LineBlockSettings(window=4, surge_chars=250).main_text(page) == f"{NOISE} {A}"
    )
    assert (
        LineBlockSettings(window=9, surge_chars=250).main_text(page)
        == f"{NOISE} {A} {B}"
    )


@given(
    boxes=st.lists(
        st.tuples(st.integers(1, 4), st.integers(1, 30)), min_size=1, max_size=9
    ),
    window=st.integers(1, 8),
    surge=st.integers(1, 300),
)
def test_page_without_markup_hints_matches_line_block_reference(boxes, window, surge):
    html_parts = []
    for seed, (depth, n_words) in enumerate(boxes):
        html_parts += (
            ["<div>"] * depth + [generate_text(seed, n_words)] + ["</div>"] * depth
        )
    lines = [re.sub("<[^>]*>", "", part) for part in html_parts]
    block_lengths = [sum(map(len, lines[i : i + window])) for i in range(len(lines))]
    expected_lines = []
    for _, region in groupby(zip(block_lengths, lines), lambda pair: pair[0] > 0):
        lengths, texts = zip(*region)
        expected_lines += (
            filter(None, texts)
            if max(lengths) >= min(surge, max(block_lengths))
            else []
        )
    assert LineBlockSettings(window, surge).main_text("".join(html_parts)) == " ".join(
        expected_lines
    )


def test_content_regions_span_from_density_rise_to_drop():
    weights = [9, 0, 0, 0, 4, 0, 70, 80, 0, 0, 3, 0, 0, 0, 30, 0, 0, 0, 200]
    assert list(LineBlockSettings().stretches(weights)) == [(4, 11), (18, 19)]


def test_normalizes_entities_inline_markup_and_whitespace():
    page = "<p> caf&eacute; &amp;amp; <b>bo</b>ld&#x21;\n\t<a href=x>link</a></p><p>&lt;p&gt;"
    assert LineBlockSettings().main_text(page) == "café &amp; bold! link <p>"
    assert LineBlockSettings().main_text(f"&#{'0' * 5000}65; &#{'9' * 5000};") == "A �"


HTML_FRAGMENTS = [
    *"<>&;/='! x",
    *MENU.split(">"),
    "<![",
    A,
    "<div class=t>",
    "<article>",
    "</article>",
]
HTML_FRAGMENTS += "<p> <div> </div> <td> <h1> </h1> <h2> <header> <pre>".split()


@settings(max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(LineBlockSettings().main_text("".join(fragments)), str)


def test_extracts_articles_from_sample_pages(spark, large_dir):
    expected = []
    for page in read_table_rows(large_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(queries.page_articles(spark, large_dir), expected)


def test_handles_edge_case_pages_and_empty_input():
    long_text = generate_text("long", 200_000)
    cases = [(None, ""), ("", ""), (BOILERPLATE, ""), ("😀", "😀"), ("😀", "😀")]
    cases.append(("<div>" * 5000 + long_text.replace(" ", "<p>", 5000), long_text))
    pages = make_df(
        [(None, page, 1) for page, _ in cases], "page_id long, html string, text int"
    )
    assert_rows_equal(
        extract_main_text(pages), [(None, text, len(text)) for _, text in cases]
    )
    assert_rows_equal(extract_main_text(make_df([], "html string")), [])
