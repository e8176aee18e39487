"""Tests for main text extraction. All pages, including comments and notices, are synthetic."""

import html
import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civicgrid.llm import jobs
from civicgrid.llm.crf import LinearChainCRF, SequenceItem
from civicgrid.llm.html_blocks import parse_page
from civicgrid.llm.main_text import (
    extract_main_text,
    fit_extractor,
    general_model,
    extract_page_text,
)
from civicgrid.llm.page_layouts import generate_labelled_pages
from tests.llm.corpus import table
from tests.support import assert_rows, data_dir, make_dataframe, records, rows

FIRST_PARAGRAPH = "The council met on Tuesday and agreed, after a long debate, to mend the harbour wall."
SECOND_PARAGRAPH = "Work is to start in spring, and the road along the quay will be closed for about six weeks."
ARTICLE_HTML = f"<h1>Harbour wall</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
READER_COMMENT = (
    "I have lived here for forty years and nobody has ever asked me about that wall. "
    * 4
)
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/sport>Sport</a></ul>"

LAYOUTS = {
    "semantic": f"""<header><h1>The Gazette</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}
        <aside><p>{READER_COMMENT}</p></aside><footer>Filed under town</footer></article>
        <section id=comments><article><p>{READER_COMMENT}</p></article></section></main>""",
    "clutter in the article": f"""<article><header><h1>Harbour wall</h1></header><p>{FIRST_PARAGRAPH}
        <div class="ad-slot">Buy boats now, at prices that will not be seen again.</div><p>{SECOND_PARAGRAPH}
        <form><label>Your address</label><button>Send</button></form>
        <div class=comments><h3>Readers</h3><p>{READER_COMMENT}</div></article>""",
    "class names": f"""<div id=cookieNotice>We value your privacy very much.</div>
        <div class="page has-sidebar"><div class=top-menu>{NAV_LINKS_HTML}</div>
        <div class="post-body">{ARTICLE_HTML}</div><div class=sidebar><p>{READER_COMMENT}</p></div></div>""",
    "no names": f"""<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div>
        <div><h3>2 comments</h3><div><p>{READER_COMMENT}</p></div></div></div><div>© 2024 Gazette</div>""",
    "table": f"""<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Copyright 1999 The Gazette</table>""",
    "form around the page": f"<form><nav>{NAV_LINKS_HTML}</nav><div>{ARTICLE_HTML}</div><footer>Hi</footer></form>",
    "misleading names": f"""<div class=layout-sidebar><article class="post comments-open">{ARTICLE_HTML}
        </article></div><div id=comments>{f"<p>{READER_COMMENT}</p>" * 5}</div>""",
    "teasers": f"""<div id=content>{ARTICLE_HTML}</div><div class=more>
        <article><h3><a href=/x>Fair opens</a></h3><p>Stalls are up.</p></article></div>""",
    "headline apart": f"<h1>Harbour wall</h1><div class=content><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>{NAV_LINKS_HTML}",
    "only the headline named": ARTICLE_HTML.replace("<h1>", "<h1 class=entry-title>"),
    "bare": ARTICLE_HTML,
    "comments as nested articles": f"""<article>{ARTICLE_HTML}<section><h2>What readers think</h2>
        <article><p>{READER_COMMENT}</p></article><article><p>{READER_COMMENT}</p></article></section></article>""",
    "articles beside the article": f"""<main><article>{ARTICLE_HTML}</article>
        <article><h3><a href=/x>Fair opens</a></h3><p>{READER_COMMENT}</p></article></main>""",
    "body in an article of its own": f"""<article><h1>Harbour wall</h1>
        <article><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></article></article>""",
    "named body after a lead": f"""<article><h1>Harbour wall</h1><p>{FIRST_PARAGRAPH}</p>
        <article class=story-body><p>{SECOND_PARAGRAPH}</p></article></article>""",
    "names written as one word": f"""<div id=cookiebar><p>{READER_COMMENT}</div><div id=maincontent>{ARTICLE_HTML}
        <div class=adbox><p>{READER_COMMENT}</div><div id=usercomments><p>{READER_COMMENT}</div></div>""",
    "inline clutter": f"""<article>{ARTICLE_HTML}<ins class=adsbygoogle>{READER_COMMENT}</ins>
        <span class=share><span>Tell</span> a friend</span></article>""",
    "custom elements": f"""<main>{ARTICLE_HTML}<amp-ad>{READER_COMMENT}</amp-ad>
        <comment-list><p>{READER_COMMENT}</p></comment-list></main>""",
    "labels and properties": f"""<main>{ARTICLE_HTML}<div aria-label=Advertisement><p>{READER_COMMENT}</div>
        <div itemprop=comment><p>{READER_COMMENT}</div></main>""",
    "byline under a lesser headline": f"""<article><header><h2>Harbour wall</h2>
        <div class=entry-meta>By our reporter</div></header><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article>""",
    "columns in one wrapper": f"""<div class=content-sidebar-wrap><div class=content>
        {ARTICLE_HTML.replace("h1", "h2")}</div><div class=sidebar><p>{READER_COMMENT}</p></div></div>""",
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(name):
    assert (
        extract_page_text(LAYOUTS[name], general_model())
        == f"Harbour wall\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "page", ["Hello", "<p>Hello", "<div class=post>Hello", "<article>Hello"]
)
def test_extracts_single_block_page(page):
    assert extract_page_text(page, general_model()) == "Hello"


def test_held_out_accuracy():
    pages = generate_labelled_pages(200, seed=1)
    assert (
        np.mean(
            [extract_page_text(page, general_model()) == text for page, text in pages]
        )
        >= 0.95
    )


def test_page_texts_job_extracts_all_sample_articles(spark):
    expected = []
    for page in records("pages"):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(f).split()) for f in fragments))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(jobs.page_texts(spark, data_dir()), expected)


def test_blocks_contain_only_visible_text():
    page = """<title>t</title><script>var a = "</p><p>no";</script><![odd]><!-- no -->
        <p> A&amp;B&#33;<br>c<b>d\n&nbsp;e<p hidden>no<p>f<svg><text>no</text></svg>
        <li>g<li>&lt;h&gt;"""
    assert [block.text for block in parse_page(page)[0]] == [
        "A&B! cd e",
        "f",
        "g",
        "<h>",
    ]


def test_inline_elements_with_classes_do_not_split_text_blocks():
    page = "<pre><span class=comment># a</span> b</pre><div>c <span class=tags>d</span> e</div>"
    assert [block.text for block in parse_page(page)[0]] == ["# a b", "c d e"]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ["<![", "<!", "<", "&#", "x y.", "<a href=x>", "<div hidden>", "&#9999999;"]
        )
        | st.sampled_from(
            ["<span class=ad>", "</span>", "<img class=logo>", "<amp-ad>"]
        )
        | st.from_regex(
            r"</?(p|li|ul|td|tr|h1|main|nav|svg|body|script|hr)/?>", fullmatch=True
        )
    )
)
def test_handles_malformed_markup(fragments):
    assert "\n\n" not in extract_page_text("".join(fragments), general_model())


def test_handles_null_empty_and_deeply_nested_pages(spark):
    long_page = (
        f"<nav>{NAV_LINKS_HTML}</nav><article>{f'<div><p>{FIRST_PARAGRAPH}' * 5000}"
    )
    pages = [
        (1, None),
        (2, ""),
        (3, f"<nav>{NAV_LINKS_HTML}</nav>"),
        (None, long_page),
        (None, long_page),
    ]
    result_df = extract_main_text(table(spark, pages, "page_id bigint, html string"))
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        *[(None, "\n".join([FIRST_PARAGRAPH] * 5000))] * 2,
    ]
    assert_rows(result_df.select("page_id", "text"), expected)
    assert rows(extract_main_text(table(spark, [], "html string, text int"))) == []


def test_fit_extractor_learns_from_custom_labels(spark):
    pages = [
        (f"<p>Story {n}</p><aside>Note {n}</aside>", f"Note {n}") for n in range(9)
    ]
    model = fit_extractor(
        make_dataframe(
            spark, [*pages, (None, None), ("", "")], "html string, text string"
        )
    )
    assert extract_page_text("<p>Story</p><aside>Note</aside>", model) == "Note"


def test_viterbi_matches_brute_force():
    rng = random.Random(0)
    for _ in range(50):
        transitions = np.reshape([rng.gauss() for _ in range(8)], (2, 2, 2))
        model = LinearChainCRF(
            {name: rng.gauss() for name in "abc"}, transitions.tolist()
        )
        sequence = [
            SequenceItem([rng.choice("abc")], rng.randrange(2)) for _ in range(6)
        ]

        def score_labels(labels):
            emission_score = sum(
                model.weights[item.features[0]] * label
                for item, label in zip(sequence, labels)
            )
            steps = zip(sequence[1:], labels, labels[1:])
            return emission_score + sum(
                model.transitions[item.step][a][b] for item, a, b in steps
            )

        best_score = max(map(score_labels, itertools.product((0, 1), repeat=6)))
        assert score_labels(model.decode(sequence)) == pytest.approx(best_score)
