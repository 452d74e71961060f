"""Main-text extraction: a bidirectional LSTM labels each block in the context of its whole page.

No manual labels are needed. The labeller trains on corpus pages whose markup identifies a single
article, and on synthetic layouts of the corpus's paragraphs with correct, misleading or no markup.
"""

import random
from collections.abc import Sequence
from functools import partial
from itertools import compress, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length

from reelgauge.llm.arrays import map_texts, lengths_to_offsets
from reelgauge.llm.documents import uniform, sanitize_text
from reelgauge.llm.pages.blocks import ARTICLE, HEADER, Page, parse_page
from reelgauge.llm.pages.features import FEATURE_DIM, vectorize_blocks, describe_blocks
from reelgauge.llm.pages.layouts import ARTICLE_MARK, generate_random_layout
from reelgauge.llm.pages.lstm import SequenceLabeller

_VECTORS_PER_BATCH = 4_096


def fit_block_labeller(
    pages: DataFrame,
    *,
    sample_pages: int = 250,
    max_sample_chars: int = 200_000,
    seed: int = 0,
) -> SequenceLabeller:
    """Train a labeller on a sample of a DataFrame with ``page_id`` and ``html`` columns.

    Training uses at most ``sample_pages`` pages of at most ``max_sample_chars`` characters each, so
    its cost does not grow with the table. The result depends on the rows and seed, not row order.
    """
    sample_key = uniform("page_id", seed)
    sample = (
        pages.filter(sample_key * pages.count() < 4 * sample_pages)
        .select(sample_key.alias("draw"), sanitize_text("html").alias("html"))
        .filter(length("html") <= max_sample_chars)
        .orderBy("draw", "html")
        .take(sample_pages)
    )
    return train_labeller([row.html for row in sample], seed=seed)


def train_labeller(
    htmls: Sequence[str], *, layouts: int = 2_000, steps: int = 600, seed: int = 0
) -> SequenceLabeller:
    """Train on a small set of pages plus ``layouts`` synthetic pages generated from their text.

    If ``htmls`` is empty, only synthetic pages with placeholder text are used.
    """
    pages = [parse_page(html) for html in htmls]
    labelled = [
        (page, _labels_from_markup(page)) for page in pages if _has_single_article(page)
    ]

    blocks = (
        block for page in pages for block in page.blocks if block.element.zone < HEADER
    )
    paragraphs = [
        block.text
        for block in blocks
        if block.link_share < 0.5 and not block.element.suspect
    ]
    paragraphs = paragraphs or [
        " ".join(["text"] * 3**power) + "." for power in range(5)
    ]
    layout_rng = random.Random(seed)
    for _ in range(layouts):
        page = parse_page(generate_random_layout(paragraphs, layout_rng))
        labelled.append(
            (page, [block.text.startswith(ARTICLE_MARK) for block in page.blocks])
        )

    examples = [
        (vectorize_blocks(describe_blocks(page)), np.array(labels, np.float32))
        for page, labels in labelled
        if labels
    ]
    rng = np.random.default_rng(seed)
    labeller = SequenceLabeller(FEATURE_DIM, rng)
    labeller.fit(examples, rng, steps)
    return labeller


def extract_main_text(html: Column | str, labeller: SequenceLabeller) -> Column:
    """Return the blocks labelled as main text, in document order, separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to a single space.
    A page that is null, empty or has no main text yields an empty string. A block with a predicted
    probability of exactly 0.5 is dropped. Rows are processed independently.
    """
    return map_texts(sanitize_text(html), partial(_extract_texts, labeller), "string")


def _extract_texts(labeller: SequenceLabeller, htmls: list[str]) -> list[str]:
    pages = [describe_blocks(parse_page(html)) for html in htmls]
    blocks = [block for page in pages for block in page]
    if not blocks:
        return [""] * len(htmls)
    embeddings = [
        labeller.embed(vectorize_blocks(blocks[start : start + _VECTORS_PER_BATCH]))
        for start in range(0, len(blocks), _VECTORS_PER_BATCH)
    ]
    lengths = np.array([len(page) for page in pages])
    is_main_text = (labeller.logits(np.vstack(embeddings), lengths) > 0).tolist()
    return [
        "\n\n".join(
            text for text, _, _ in compress(blocks[start:end], is_main_text[start:end])
        )
        for start, end in pairwise(lengths_to_offsets(lengths).tolist())
    ]


def _has_single_article(page: Page) -> bool:
    """Return whether the markup is reliable for labelling: one article with more than one block."""
    num_articles = sum(
        e.zone == ARTICLE and e.parent.zone < ARTICLE for e in page.elements[1:]
    )
    return (
        num_articles == 1
        and sum(block.element.zone == ARTICLE for block in page.blocks) > 1
    )


def _labels_from_markup(page: Page) -> list[float]:
    """Label each block 1 inside the article, 0 outside it, or NaN if ambiguous.

    Ambiguous blocks are titles outside the article, and link-heavy blocks or suspected boilerplate
    inside it.
    """
    labels = []
    for _, element, link_density, _ in page.blocks:
        if in_article := element.zone == ARTICLE:
            is_ambiguous = link_density > 0.8 or (
                element.suspect and element.suspect.zone == ARTICLE
            )
        else:
            is_ambiguous = element.zone < ARTICLE and element.tag == "h1"
        labels.append(np.nan if is_ambiguous else float(in_article))
    return labels
