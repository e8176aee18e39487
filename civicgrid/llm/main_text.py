"""Main text extraction from web pages using a conditional random field (CRF) over leaf blocks.

Each block is classified as article or boilerplate from its ancestors' tags and names, its text, and
its neighbours' labels. Pages are independent, so extraction is a single scan without a shuffle.
"""

from collections.abc import Iterable
from difflib import SequenceMatcher
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicgrid.llm.block_features import N_TRANSITION_TYPES, extract_block_features
from civicgrid.llm.crf import LinearChainCRF
from civicgrid.llm.html_blocks import parse_page
from civicgrid.llm.page_layouts import generate_labelled_pages
from civicgrid.session import register_module_by_value

register_module_by_value(__name__)


def extract_main_text(
    pages: DataFrame, model: LinearChainCRF | None = None
) -> DataFrame:
    """Add or replace ``text`` with the article extracted from each row's full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by newlines. The text is empty if the HTML is null, empty or contains no article. Malformed HTML
    is parsed on a best-effort basis. No other columns are read, so null ids, duplicate rows and
    empty DataFrames pass through. ``model`` defaults to :func:`general_model`.
    """
    model = model or general_model()

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py() or "", model) for html in html_batch),
            pa.string(),
        )

    return pages.withColumn("text", extract(F.make_valid_utf8("html")))


def extract_page_text(html: str, model: LinearChainCRF) -> str:
    """Return the text of the blocks marked as article in the model's most likely label sequence."""
    blocks, elements = parse_page(html)
    labels = model.decode(extract_block_features(blocks, elements))
    return "\n".join(
        block.text for block, is_article in zip(blocks, labels) if is_article
    )


def fit_extractor(labelled_pages: DataFrame, max_pages: int = 1000) -> LinearChainCRF:
    """Train on up to ``max_pages`` hash-sampled rows of ``html`` and ground-truth ``text``."""
    sample = (
        labelled_pages.select("html", "text")
        .dropna()
        .orderBy(F.xxhash64("html", "text"))
    )
    return _fit_crf(sample.take(max_pages))


@cache
def general_model() -> LinearChainCRF:
    """Return the default model, trained on labelled pages from :mod:`civicgrid.llm.page_layouts`."""
    return _fit_crf(generate_labelled_pages())


def _fit_crf(pages: Iterable[tuple[str, str]]) -> LinearChainCRF:
    """Fit a CRF, labelling a block as article if it aligns with a line of the ground-truth text."""
    feature_sequences, labels = [], []
    for html, text in pages:
        blocks, elements = parse_page(html)
        in_article = [False] * len(blocks)
        matcher = SequenceMatcher(
            None, [b.text for b in blocks], text.split("\n"), autojunk=False
        )
        for start, _, length in matcher.get_matching_blocks():
            in_article[start : start + length] = [True] * length
        feature_sequences.append(list(extract_block_features(blocks, elements)))
        labels.append(in_article)
    return LinearChainCRF.fit(feature_sequences, labels, N_TRANSITION_TYPES)
