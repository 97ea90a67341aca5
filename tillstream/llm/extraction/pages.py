"""Fit the main-text extractor on a bounded sample and apply it to every page in one pass without a shuffle."""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillstream.llm.arrays import text_runs
from tillstream.llm.documents import text_or_empty, uniform
from tillstream.llm.extraction.blocks import extract_leaf_blocks
from tillstream.llm.extraction.crf import LinearChainCRF, fit_crf
from tillstream.llm.extraction.features import NUM_LINK_TYPES, page_features
from tillstream.llm.extraction.layouts import generate_labelled_pages

# Larger pages are excluded from the training sample but are still processed during extraction.
MAX_TRAINING_PAGE_BYTES = 256 << 10

_SENTENCE_END = re.compile(r"(?<=[.!?。]) ")
_PLACEHOLDER = "Lorem ipsum dolor sit amet, consectetur adipiscing elit."


def fit_extractor(labelled_df: DataFrame, max_pages: int = 500) -> LinearChainCRF:
    """Fit the extractor on up to `max_pages` rows of `html` and `main_text` (one main block per line)."""
    return _fit(
        _sample_pages(
            labelled_df.filter(F.col("main_text").isNotNull()).select(
                "html", "main_text"
            ),
            max_pages,
        )
    )


def bootstrap_extractor(
    pages_df: DataFrame, max_pages: int = 100, num_layouts: int = 800
) -> LinearChainCRF:
    """Fit on `num_layouts` synthetic pages generated from the sentences of up to `max_pages` unlabelled pages."""
    blocks = (
        block
        for (html,) in _sample_pages(pages_df.select("html"), max_pages)
        for block in extract_leaf_blocks(html)
    )
    sentences = [
        sentence
        for block in blocks
        if not block.link_chars
        for sentence in _SENTENCE_END.split(block.text)
    ]
    return _fit(generate_labelled_pages(sentences or [_PLACEHOLDER], num_layouts))


def extract_main_text(pages_df: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Return `page_id`, `url`, `text` (the main blocks joined by spaces) and `n_chars` for each page.

    The full `html` is parsed, even if it is very long, deeply nested or malformed. `text` is empty if `html` is
    null or has no main block. Null ids, null URLs and duplicate rows are preserved, other columns are ignored,
    and empty input produces empty output.
    """
    columns = (
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_or_empty("html").alias("html"),
    )
    texts_df = pages_df.select(*columns).mapInArrow(
        partial(_extract_batches, model=model), "page_id long, url string, text string"
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def predict_main_texts(html_pages: Iterable[str], model: LinearChainCRF) -> list[str]:
    """Predict the main text of each page in a small in-memory batch."""
    page_blocks = [extract_leaf_blocks(html) for html in html_pages]
    labels = model.decode(map(page_features, page_blocks))
    return [
        " ".join(block.text for block in compress(blocks, is_main))
        for blocks, is_main in zip(page_blocks, labels)
    ]


def _extract_batches(
    batches: Iterator[pa.RecordBatch], model: LinearChainCRF
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_runs(batch["html"], 1 << 20):
            texts = pa.array(
                predict_main_texts(batch["html"][row_slice].to_pylist(), model),
                pa.string(),
            )
            yield batch[row_slice].drop_columns("html").append_column("text", texts)


def _sample_pages(pages_df: DataFrame, max_pages: int) -> list[Row]:
    """Collect a sample of up to `max_pages` training pages.

    Downsampling before the limit prevents every partition from sending `max_pages` rows of its own.
    """
    sample_key = uniform(*pages_df.columns)
    sampled_df = pages_df.withColumn("html", text_or_empty("html")).filter(
        sample_key * pages_df.count() < 2 * max_pages
    )
    return (
        sampled_df.filter(F.octet_length("html").between(1, MAX_TRAINING_PAGE_BYTES))
        .orderBy(sample_key)
        .limit(max_pages)
        .collect()
    )


def _fit(labelled_pages: Iterable[tuple[str, str]]) -> LinearChainCRF:
    sequences, labels = [], []
    for html, main_text in labelled_pages:
        blocks, main_blocks = extract_leaf_blocks(html), {
            " ".join(line.split()) for line in main_text.split("\n")
        }
        sequences.append(page_features(blocks))
        labels.append([block.text in main_blocks for block in blocks])
    return fit_crf(sequences, labels, NUM_LINK_TYPES)
