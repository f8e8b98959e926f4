"""All HTML pages in this module are synthetic test data."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pixverdict.llm import html_text
from pixverdict.llm.html_text import (
    cluster_threshold,
    extract_pages,
    extract_text,
    smoothed,
)
from pixverdict.llm.jobs import extract_main_text
from pixverdict.sources.tables import small_table
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_prose, read_rows, with_clashing_columns

A = generate_prose(1, 60)
B = generate_prose(2, 45)
REMARK = generate_prose(3, 25)
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
STORY = f"<h1>Title</h1><p>{A}</p><p>Yes.</p><p>{B}</p>"
NOTICE = "<p>We have changed our terms of service, and ask you to read them at your leisure.</p>"

LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{MENU}</nav><main><article>{STORY}</article></main><aside>{A}</aside>",
    "classes": f'<div id="topNav">{A}</div><div class="post has-sidebar">{STORY}</div><div class="comments">{B}</div>',
    "nameless": f"<div>{MENU}</div><div>We use biscuits.</div><div>{STORY}</div><div><b>Buy</b> it<p>All rights.</div>",
    "table": f"<table><tr><td>{MENU}<td>{STORY}<td><a href=/x>More</a> soon<tr><td>Since 1999</table>",
    "flat": f"<body>{MENU}{STORY}<div>{MENU}<i>Imprint</i></div>",
    "breaks": f"<div>{MENU}</div><div><h2>Title</h2>{A}<br><br>Yes.<br/>{B}</div>",
    "divs": f"<div>{MENU}</div><div><div>Title</div><div>{A}</div><div>Yes.</div><div>{B}</div></div><div>Top</div>",
    "title apart": f"<div>{MENU}</div><div><h1>Title</h1><div><p>{A}<p>Yes.<p>{B}</div></div>",
    "coded names": f"<div class=x1>{MENU}{NOTICE}{MENU}</div><div class=x2>{STORY}</div><div class=x3>{REMARK}</div>",
    "sections": f"<div>{MENU}</div><div><section><h1>Title</h1><p>{A}</section><section><p>Yes.<p>{B}</section></div>",
    "wrapped": f"<div><h1>Title</h1><div><p>{A}</div><div><p>Yes.</div><div><p>{B}</div></div><div>{REMARK}</div>",
    "in a form": f"<form><label>Find</label><input> Search us<article>{STORY}</article><button>Send</button></form>",
    "all a form": f"<form id=page><nav>{MENU}</nav><div>{STORY}</div><form>Join us</form></form>",
    "named wrapper": f"<div class=content-sidebar-wrap><div>{STORY}</div><div class=sidebar>{A} {A}</div></div>Top",
    "named article": f'<article class="post comments-enabled">{STORY}<div class=comments>{REMARK}</div></article>',
    "open header": f"<header><div class=masthead><h1>Site</h1></div><div>{STORY}</div><footer>{REMARK}</footer>",
    "interrupted": (
        f"<article><header><h1><a href=/>Title</a></h1></header><p>{A}<p class=ad>{REMARK}<p>Yes.<p hidden>No."
        f"<script>x = '</p>'</script><nav><a href=/next>Read this next</a></nav><form>Join</form><p>{B}</p>"
        f"<section id=comments><article><p>{REMARK}</article></section></article>"
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_main_content(layout):
    page = f"<!DOCTYPE html><html><head><title>Tab</title><style>p {{}}</style>{LAYOUTS[layout]}<!-- {REMARK} -->"
    assert extract_text(page) == f"Title\n{A}\nYes.\n{B}"


SECTIONS = "".join(
    f'<section id="{name}"><h2>On {name}</h2><p>{text}</p></section>'
    for name, text in {
        "binary-search": A,
        "related-work": B,
        "discussion": "None.",
    }.items()
)
WHOLE_ARTICLES = {
    "lead and body": f'<main><div class=lead><h1>Title</h1><p>{B}</div><div class=text>{f"<p>{A}" * 9}</div></main>',
    "lead without title": f'<div class=lead><p>{B}</div><div class=text>{f"<p>{A}" * 9}</div><div><p>{B}</div>',
    "named sections": f"<article><h1>Title</h1>{SECTIONS}</article>",
    "bare sections": f"<h1>Title</h1>{SECTIONS}",
    "topic class": f'<article class="post topic-social">{STORY}</article>',
    "links": f"<div>{STORY}<ul><li><a href=/1>One</a></ul><p>{A}<p>See <a href=/r>the full report of it</a>.</div>",
    "standfirst": f"<article><header><h1>Title</h1><p>{REMARK}</p>By us</header><p>{A}</article>",
    **{
        f"form of {n}": f"<form><div><h1>Title</h1><p>{A[:n].strip()}</div></form>"
        for n in (5, 190, 210)
    },
    "untitled form": f"<form><div><h2>Title</h2><p>{A}<p>{B}</div></form>",
    "all in a widget": f"<div class=widget><h2>Title</h2><p>{A}<p>{B}</div>",
}


@pytest.mark.parametrize("layout", WHOLE_ARTICLES)
def test_extracts_complete_article(layout):
    blocks = re.split("<[^>]*>", re.sub("</?a( [^>]*)?>", "", WHOLE_ARTICLES[layout]))
    page = f"<body><div>{MENU}</div>{WHOLE_ARTICLES[layout]}<div>{MENU}Since 1999</div>"
    assert extract_text(page) == "\n".join(filter(None, blocks))


def test_excludes_comment_section_longer_than_article():
    assert (
        extract_text(f'<div>{STORY}</div><div id=comments>{f"<p>{A}" * 30}</div>')
        == f"Title\n{A}\nYes.\n{B}"
    )


def test_extracts_same_text_without_semantic_tags_and_attributes(data_dir):
    for page in (row["html"] for row in read_rows(data_dir, "pages")):
        generic_page = re.sub(
            r"<(/?)(?:nav|article|footer|div)\b[^>]*>", r"<\1div>", page
        )
        assert extract_text(generic_page) == extract_text(page)


@pytest.mark.parametrize(
    ("step", "skipped"),
    [("smoothed", lambda ratios: ratios), ("cluster_threshold", lambda _: 0)],
)
def test_isolated_notice_is_included_without_smoothing_or_clustering(
    monkeypatch, step, skipped
):
    monkeypatch.setattr(html_text, step, skipped)
    assert "terms of service" in extract_text(LAYOUTS["coded names"])


def test_decodes_entities_and_collapses_whitespace():
    page = "<p> Fish &amp;\n\t<b>chi</b>ps&nbsp; &#x1F600; &lt;p&gt; </p><ul><li>one<li>two</ul>"
    assert extract_text(page) == "Fish & chips 😀 <p>\none\ntwo"


def test_keeps_headings_table_headers_and_code_with_boilerplate_like_attributes():
    page = (
        f"<article><h1 class=page-header>Title</h1><p>{A}<h2 id=related-work>Related work</h2><h3 class=ad>Buy</h3>"
        "<table><tr class=header><th>Year<tr><td>1999</table><pre>x = 1 <span class=hl-comment># one</span></pre>"
    )
    assert extract_text(page) == f"Title\n{A}\nRelated work\nYear\n1999\nx = 1 # one"


def test_smoothing_keeps_short_line_only_between_long_lines():
    density = smoothed(np.array([0, 1.5, 0, 0, 0, 5, 5, 1.5, 5, 5, 0]))
    assert list(np.flatnonzero(density >= cluster_threshold(density))) == [
        5,
        6,
        7,
        8,
        9,
    ]


MARKUP = "<p> </p> <div> </div> <a href> </a> <li> <td> <article> </article> <head> <![x]> <!-- --> <script> < > & a"


@given(st.lists(st.sampled_from(re.findall(r"<[^<>]*>|\S+", MARKUP))))
def test_arbitrary_markup_never_raises_or_yields_blank_lines(fragments):
    text = extract_text("".join(fragments))
    assert not text or all(line == line.strip() != "" for line in text.split("\n"))


def test_job_extracts_article_from_each_page(spark, data_dir):
    def build_expected_row(page: dict) -> dict:
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(b.replace("<b>", "")).split()) for b in blocks),
            )
        )
        return {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }

    assert_same_rows(
        extract_main_text(spark, data_dir),
        [build_expected_row(page) for page in read_rows(data_dir, "pages")],
    )


def test_extract_pages_handles_edge_cases(spark):
    text_by_html = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav><footer>{A}</footer>": "",
        f"<header><h1>Site</h1><p>News for all.</header><footer>{A}</footer>": "",
        "no markup": "no markup",
        "<div><b>" * 20_000 + "deep": "deep",
        f"<p>{A}" * 10_000: "\n".join([A] * 10_000),
    }
    pages_df = small_table(
        spark,
        [(None, None, page) for page in text_by_html] * 2,
        "page_id long, url string, html string",
    )
    expected = [
        {"page_id": None, "url": None, "text": text} for text in text_by_html.values()
    ] * 2
    assert_same_rows(
        extract_pages(with_clashing_columns(pages_df.withColumn("text", pages_df.url))),
        expected,
    )
