"""Extract the main text of web pages with a recurrent block labeller."""

import html
import random
from functools import partial
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitmart.llm.block_labeller import Features, Weights, fit, compute_logits
from orbitmart.llm.frames import text_or_empty, map_text_batches
from orbitmart.llm.html_blocks import split_blocks
from orbitmart.llm.page_layouts import generate_synthetic_example, landmark_example
from orbitmart.llm.quality_rules import STOP_WORDS
from orbitmart.llm.words import batch_texts

_CHUNK_CHARACTERS = 1 << 19
_RESULT_SCHEMA = "text string, n_chars bigint, n_blocks bigint, n_kept_blocks bigint"


def train_block_labeller(
    pages: DataFrame,
    sample_pages: int = 200,
    max_page_bytes: int = 200_000,
    synthetic_pages: int = 1000,
    html_column: str = "html",
) -> Weights:
    """Train the labeller on a bounded sample of pages and synthetic pages built from their words.

    Sampling is hash-based and takes up to ``sample_pages`` whole pages no larger than
    ``max_page_bytes``. Pages with landmark elements supply their own labels. The
    ``synthetic_pages`` add other layouts, so training succeeds even on an empty table.
    """
    html_col = text_or_empty(html_column)
    eligible_df = pages.where(F.octet_length(html_col).between(1, max_page_bytes))
    hashed_df = eligible_df.select(
        F.xxhash64(html_col).alias("draw"), html_col.alias("html")
    )
    hashes = [
        page_hash
        for (page_hash,) in hashed_df.select("draw")
        .distinct()
        .orderBy("draw")
        .take(sample_pages)
    ]
    sample = [
        page
        for _, page in sorted(
            hashed_df.where(hashed_df.draw.isin(hashes)).distinct().collect()
        )
    ]

    examples = [example for example in map(landmark_example, sample) if example]
    texts = (block.text for page in sample for block in split_blocks(page))
    words = html.escape(" ".join(texts)).split() + STOP_WORDS * 5
    rng = random.Random(0)
    return fit(
        examples
        + [generate_synthetic_example(words, rng) for _ in range(synthetic_pages)]
    )


def extract_main_text(
    pages: DataFrame, labeller: Weights, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's main content blocks in order, joined by newlines.

    Also adds the text length ``n_chars`` and the counts ``n_blocks`` and ``n_kept_blocks``. Null,
    empty and textless pages yield an empty string, and malformed HTML is parsed best-effort. Each
    page is labelled in full and independently, with no shuffle, so duplicates get the same text.
    """
    # Safe to broadcast: the weights have a fixed size of about 1 MB.
    labeller_broadcast = pages.sparkSession.sparkContext.broadcast(labeller)
    return map_text_batches(
        pages,
        html_column,
        partial(_extract_batch, labeller=labeller_broadcast),
        _RESULT_SCHEMA,
    )


def _extract_batch(pages: list[str], labeller) -> dict:
    articles, n_blocks = [], []
    for chunk in batch_texts(pages, _CHUNK_CHARACTERS):
        parsed_pages = [split_blocks(page) for page in chunk]
        features = Features.of(parsed_pages)
        is_content = (compute_logits(labeller.value, features) > 0).tolist()
        for blocks, start in zip(parsed_pages, features.page_bounds.tolist()):
            content_blocks = compress(blocks, is_content[start : start + len(blocks)])
            articles.append([block.text for block in content_blocks])
            n_blocks.append(len(blocks))
    texts = ["\n".join(article) for article in articles]
    return {
        "text": pa.array(texts, pa.string()),
        "n_chars": [len(text) for text in texts],
        "n_blocks": n_blocks,
        "n_kept_blocks": [len(article) for article in articles],
    }
