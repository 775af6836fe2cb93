"""Tests for main text extraction. All pages defined here are synthetic."""

import html
import random
import re
from collections import Counter
from itertools import product

import pyarrow.parquet as pq
import pytest

from wattmart.llm import crf, main_text, queries
from wattmart.llm.html_blocks import extract_text_blocks
from wattmart.llm.page_layouts import generate_page
from wattmart.llm.tables import read_corpus
from wattmart.session import create_local_dataframe

PAGES_SCHEMA = "page_id long, url string, html string, text string"
FIRST = (
    "The river rose by two metres overnight and closed both bridges, so that schools stayed shut all day. "
    * 3
)
SECOND_PARAGRAPH = (
    "Engineers expect the water to fall by Friday, but warn that the dyke will need repairs before winter. "
    * 2
)
ARTICLE_HTML = f"<h1>Flood closes bridges</h1><p>{FIRST}</p><h2>What next</h2><p>{SECOND_PARAGRAPH}<p>More soon."
ARTICLE_TEXT = f"Flood closes bridges {FIRST}What next {SECOND_PARAGRAPH}More soon."
NAV_LINKS_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a></ul>"
)
COMMENT_HTML = "<p>I have lived here for forty years and have never seen anything like it, not even in the great storm.</p>"
LAYOUTS = {
    "semantic": f"<header><h1>Daily</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><h2>3 comments</h2><article>{COMMENT_HTML * 9}</article></section></main>"
    f"<aside>{COMMENT_HTML}</aside><footer>{COMMENT_HTML}</footer>",
    "named": f"<div class='cookie-banner'>{COMMENT_HTML}</div><div class='wrap has-sidebar'><div id=topNav>{NAV_LINKS_HTML}</div>"
    f"<div class='post-body'>{ARTICLE_HTML}</div><div class='ad_slot'>Buy boots now.</div>"
    f"<div class='comment'><div class='content'>{COMMENT_HTML * 2}</div></div></div><div id=footer>Made by us.</div>",
    "anonymous": f"<div>{NAV_LINKS_HTML}</div><div>We use cookies to improve this site.</div><div>{ARTICLE_HTML}</div>"
    f"<div><h3>Comments</h3><div><b>Kim says:</b>{COMMENT_HTML}</div></div><div>&copy; 2020 Daily</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>All rights reserved.</table>",
    "interrupted": "<article>"
    + ARTICLE_HTML.replace(
        "<h2>",
        f"<div class=advert>{COMMENT_HTML}</div><aside>{NAV_LINKS_HTML}</aside><h2>",
    )
    + f"<form>{COMMENT_HTML}<input></form><div class=comments>{COMMENT_HTML}</div></article>",
    "one form": f"<form><div class=menu>{NAV_LINKS_HTML}</div><div id=content>{ARTICLE_HTML}</div></form>",
    "divs": f"<div>{NAV_LINKS_HTML}</div><div><h2>Flood closes bridges</h2><div>{FIRST}</div><div>What next</div>"
    f"<div>{SECOND_PARAGRAPH}<br>More soon.</div></div><div>All rights reserved.</div>",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return main_text.fit_from_markup(read_corpus(spark, data_dir, "pages"))


def test_text_blocks_match_browser_rendering():
    page = """<title>No</title><script>x="</p>no"</script><p>a<b>b</b> &lt;c&gt;\n&amp;amp;&#x41;<br>d<!-- no --><p>
        e<span hidden>no</span></i><div style="display: none"><p>no</div>f<li>g<li>h &nbsp; i"""
    assert [block.text for block in extract_text_blocks(page)] == [
        "ab <c> &amp;A d",
        "e",
        "f",
        "g",
        "h i",
    ]


@pytest.mark.parametrize("seed", range(10))
def test_crf_decode_finds_highest_scoring_label_sequence(seed):
    rng = random.Random(seed)
    transitions = [[[rng.gauss(0, 1) for _ in "ft"] for _ in "ft"] for _ in "01"]
    crf_model = crf.LinearChainCRF(
        {name: rng.gauss(0, 1) for name in "abcde"}, transitions
    )
    features = [rng.sample("abcde", 2) for _ in range(seed)]
    transition_types = rng.choices((0, 1), k=seed)

    def score(labels):
        transition_score = sum(
            transitions[kind][a][b]
            for kind, a, b in zip(transition_types[1:], labels, labels[1:])
        )
        return transition_score + sum(
            crf_model.weights[name]
            for names, label in zip(features, labels)
            for name in names
            if label
        )

    assert tuple(crf_model.decode(features, transition_types)) == max(
        product((False, True), repeat=seed), key=score
    )


def test_crf_training_learns_label_transitions():
    sequences = [
        crf.LabeledSequence(
            [[str(first)], [], []], [0, 1, 0], [first, first, not first]
        )
        for first in (True, False) * 20
    ]
    crf_model = crf.train(sequences)
    assert crf_model.decode([["True"], [], [], [], []], [0, 0, 1, 0, 1]) == [
        True,
        False,
        False,
        True,
        True,
    ]


def test_extracts_article_from_unseen_layouts(spark, model):
    pages_df = create_local_dataframe(
        spark, [(0, name, page, None) for name, page in LAYOUTS.items()], PAGES_SCHEMA
    )
    actual = {
        row.url: row.text
        for row in main_text.extract_main_text(pages_df, model).collect()
    }
    assert actual == dict.fromkeys(LAYOUTS, ARTICLE_TEXT)


def test_block_accuracy_is_high_on_held_out_layouts(model):
    match_counts = Counter()
    for seed in range(300):
        page, main_texts = generate_page([FIRST, SECOND_PARAGRAPH], seed)
        blocks = extract_text_blocks(page)
        labels = model.decode(
            [block.features for block in blocks], [block.continues for block in blocks]
        )
        match_counts.update(
            label == (block.text in main_texts)
            for block, label in zip(blocks, labels, strict=True)
        )
    assert match_counts[True] > 0.98 * match_counts.total()


def test_manual_labels_determine_main_text(spark):
    page = f"<article>{ARTICLE_HTML}</article><aside><p>Wanted here.</p></aside>"
    labels_df = create_local_dataframe(
        spark,
        [(page, "Wanted\nhere.")] * 10 + [(None, None)],
        "html string, main_text string",
    )
    pages_df = create_local_dataframe(spark, [(1, "u", page, None)], PAGES_SCHEMA)
    assert (
        main_text.extract_main_text(pages_df, main_text.fit(labels_df)).first().text
        == "Wanted here."
    )


def test_extraction_handles_edge_case_pages(spark):
    long_article = "<article>" + "<div>" * 5000 + f"<p>{FIRST}</p>" * 3000
    rows = [
        (1, None, None, "x"),
        (None, "u", "", "x"),
        (3, "u", "<<![x]><!--", "x"),
        *[(4, "u", ARTICLE_HTML, "x")] * 2,
    ]
    pages_df = create_local_dataframe(
        spark,
        [
            *rows,
            (5, "u", long_article, "x"),
            (6, "u", f"<nav>{NAV_LINKS_HTML}</nav>", "x"),
        ],
        PAGES_SCHEMA,
    )
    actual = main_text.extract_main_text(
        pages_df, main_text.fit_from_markup(pages_df, composed_pages=300)
    ).collect()
    assert [row.page_id for row in actual] == [1, None, 3, 4, 4, 5, 6]
    assert [row.text for row in actual if row.page_id != 3] == [
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        (FIRST * 3000)[:-1],
        "",
    ]


def test_fit_and_extract_handle_empty_input(spark):
    pages_df = create_local_dataframe(spark, [], PAGES_SCHEMA)
    assert (
        main_text.extract_main_text(
            pages_df, main_text.fit_from_markup(pages_df, composed_pages=20)
        ).count()
        == 0
    )


def test_extracts_exact_article_text_from_sample_pages(spark, data_dir):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.S)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    }
    rows = queries.page_main_text(spark, data_dir).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)
