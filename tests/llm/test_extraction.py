"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import sorted_rows
from tests.llm.corpora import (
    generate_text,
    read_sample_table,
    df_from_columns,
    with_conflicting_columns,
)
from tillstream.llm import queries
from tillstream.llm.chains import iter_timestep_indices, viterbi
from tillstream.llm.extraction.blocks import extract_leaf_blocks
from tillstream.llm.extraction.crf import compute_marginals
from tillstream.llm.extraction.layouts import generate_labelled_pages
from tillstream.llm.extraction.pages import (
    bootstrap_extractor,
    extract_main_text,
    fit_extractor,
    predict_main_texts,
)

FIRST, SECOND, NOISE = (generate_text(seed, 40) + "." for seed in range(3))
ARTICLE_HTML = f"<h1>Tides &amp; ferries</h1><p>{FIRST}<p>Yes.</p><h2>Later</h2><ul><li>one<li>two</ul><p>{SECOND}</p>"
ARTICLE_TEXT = f"Tides & ferries {FIRST} Yes. Later one two {SECOND}"
NAV_LINKS_HTML = "<a href=/>Home</a> | <a href=/n>News</a> | <a href=/c>Contact</a>"


@pytest.fixture(scope="module")
def model(spark):
    return bootstrap_extractor(df_from_columns(html=pa.array([None], pa.string())))


def test_extracts_article_from_every_sample_page(spark, data_dir):
    def extract_article(page):
        markup = re.search("(?s)<article>(.*)</article>", page)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    pages = sorted_rows(read_sample_table(data_dir, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert sorted_rows(queries.page_texts(spark, data_dir)) == expected


@pytest.mark.parametrize(
    "page",
    [
        ARTICLE_HTML,
        f"<header><h1>Site</h1><nav>{NAV_LINKS_HTML}</nav></header><main>{ARTICLE_HTML}</main><aside><p>{NOISE}</aside><footer>{NOISE}",
        f"<div id=cookieNotice>{NOISE}</div><div class=post>{ARTICLE_HTML}</div><div id=comments><p>{NOISE * 4}</p></div>",
        f"<article>{ARTICLE_HTML}<div class='ad-slot'>{NOISE}</div><section class=comments><article><p>{NOISE}</article>",
        f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td colspan=2>&copy; 2025 Someone</table>",
        f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div><form><p>{NOISE}<input></form>",
        f"<form id=page><div class=menu>{NAV_LINKS_HTML}</div><div class=content>{ARTICLE_HTML}</div><div class=footer>{NOISE}</form>",
        f"<div class='layout has-sidebar'><article>{ARTICLE_HTML}</article><div class=sidebar><p>{NOISE}</div></div>",
    ],
    ids=[
        "plain",
        "semantic",
        "named",
        "nested",
        "table",
        "bare",
        "page_in_form",
        "misleading_wrapper",
    ],
)
def test_extracts_article_from_handwritten_layouts(model, page):
    assert predict_main_texts([page], model) == [ARTICLE_TEXT]


def test_extractor_generalizes_to_held_out_pages():
    sentences = [generate_text(seed, 12) + "." for seed in range(50)]
    pages, texts = zip(*generate_labelled_pages(sentences, 600))
    extractor = fit_extractor(
        df_from_columns(html=pa.array(pages[:400]), main_text=pa.array(texts[:400]))
    )
    matches = [
        predicted == text.replace("\n", " ")
        for predicted, text in zip(
            predict_main_texts(pages[400:], extractor), texts[400:]
        )
    ]
    assert np.mean(matches) >= 0.9


def test_blocks_contain_only_visible_text():
    page = (
        "<title>t</title><script>'</p><p>no'</script><p>a<b>b</b>\n c<br>d<span hidden>no</span>&#233;<!-- no -->"
        "<p style='display: none'>no<p>e &lt;i&gt;</i></div><![odd]><button><div>no</div></button>f<hr>g"
    )
    assert [block.text for block in extract_leaf_blocks(page)] == [
        "ab c dé",
        "e <i>f",
        "g",
    ]


def test_extraction_handles_edge_cases(model):
    long_page = "<article>" + f"<p>{FIRST}" * 5000
    pages = [
        None,
        "",
        "<script>1",
        "<div>" * 20_000 + ARTICLE_HTML,
        long_page,
        ARTICLE_HTML,
        ARTICLE_HTML,
    ]
    pages_df = df_from_columns(
        page_id=pa.array([0, 1, 2, 3, 4, None, None]),
        url=pa.nulls(7, pa.string()),
        html=pa.array(pages),
    )
    expected_texts = [
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "",
        "",
        "",
        ARTICLE_TEXT,
        " ".join([FIRST] * 5000),
    ]
    extracted = sorted_rows(
        extract_main_text(
            with_conflicting_columns(pages_df.withColumn("text", pages_df.url)), model
        )
    )
    assert [row[2:] for row in extracted] == [
        (text, len(text)) for text in expected_texts
    ]


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 5, 5, 6, 13])
    emissions = rng.normal(size=(13, 2))
    transitions = rng.normal(size=(2, 2, 2))
    transition_ids = rng.integers(2, size=13)
    labels = viterbi(emissions, transitions, transition_ids, offsets)
    node_marginals, _ = compute_marginals(
        emissions, transitions[transition_ids], list(iter_timestep_indices(offsets))[1:]
    )
    for indices in (np.arange(0, 5), np.arange(5, 6), np.arange(6, 13)):
        paths = np.array(list(product([0, 1], repeat=len(indices))))
        scores = emissions[indices, paths].sum(axis=1)
        scores += transitions[
            transition_ids[indices[1:]], paths[:, :-1], paths[:, 1:]
        ].sum(axis=1)
        assert labels[indices].tolist() == paths[scores.argmax()].tolist()
        assert node_marginals[indices, 1] == pytest.approx(
            np.exp(scores) @ paths / np.exp(scores).sum()
        )
