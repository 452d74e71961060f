"""Block features for the labeller: tag path, hashed bag of words and shape (text and layout)."""

import math
import zlib
from collections import Counter
from collections.abc import Sequence

import numpy as np

from reelgauge.llm.arrays import (
    CharacterMap,
    hash_words,
    join_lines,
    find_runs,
    iter_code_point_chunks,
)
from reelgauge.llm.pages.blocks import (
    ARTICLE,
    BLOCK_TAGS,
    CONTAINERS,
    AMBIGUOUS_HINT_WORDS,
    FURNITURE,
    BOILERPLATE_WORDS,
    HEADINGS,
    HINT_WORDS,
    ZONES,
    Element,
    Page,
    get_path_to_root,
)

# A path is a bitset encoding a block's ancestor tags, their hashed names, its own tag and its zone.
_TAG_BITS = {tag: 1 << i for i, tag in enumerate(BLOCK_TAGS)}
_NAME_BUCKETS = 16
_OWN_TAG_SHIFT = len(BLOCK_TAGS) + _NAME_BUCKETS
_ZONE_SHIFT = _OWN_TAG_SHIFT + len(BLOCK_TAGS)
_PATH_BYTES = math.ceil((_ZONE_SHIFT + len(ZONES)) / 8)
_WORD_BUCKETS = 128
_NUM_SHAPE_FEATURES = 11
_NUM_SUSPECT_FEATURES = 16
FEATURE_DIM = (
    8 * _PATH_BYTES + _WORD_BUCKETS + _NUM_SHAPE_FEATURES + _NUM_SUSPECT_FEATURES
)

_LETTERS = CharacterMap(lambda char: ord(char.lower()[0]) if char.isalpha() else 0)

BlockDescriptor = tuple[str, bytes, tuple[float, ...]]


def describe_blocks(page: Page) -> list[BlockDescriptor]:
    """Return each block's text, packed tag path and shape features, far smaller than its vector."""
    paths, containers = {None: 0}, {}
    for element in page.elements:
        path = paths[element.parent] | _TAG_BITS.get(element.tag, 0)
        for name in element.names:
            path |= 1 << (len(BLOCK_TAGS) + zlib.crc32(name.encode()) % _NAME_BUCKETS)
        paths[element] = path
        containers[element] = (
            element if element.tag in CONTAINERS else containers[element.parent]
        )

    suspect_features = _SuspectFeatures(page)
    prose_scores = Counter()
    for text, element, link_density, _ in page.blocks:
        if element.zone != FURNITURE:
            weight = (
                suspect_features.prose_share(element.suspect or page.elements[0]) ** 2
            )
            prose_scores[containers[element]] += len(text) * (1 - link_density) * weight
    top_container = max(prose_scores, key=prose_scores.get, default=None)
    title = None
    # The title is the last eligible h1 before the body text of the top-scoring container.
    for _, element, link_density, _ in page.blocks:
        if element.tag == "h1" and element.zone != FURNITURE and link_density < 1:
            title = element
        elif title and containers[element] is top_container:
            break
    top_subtree = _collect_subtree(page, top_container)
    title_subtree = _collect_subtree(page, containers.get(title))
    top_ancestors = set(get_path_to_root(top_container))
    title_ancestors = set(get_path_to_root(title))
    has_article = any(block.element.zone == ARTICLE for block in page.blocks)

    descriptors, prev_depth = [], 0
    for text, element, link_density, common_ancestor_depth in page.blocks:
        path = paths[element] | _TAG_BITS.get(element.tag, 0) << _OWN_TAG_SHIFT
        path |= 1 << (_ZONE_SHIFT + element.zone)
        shape_features = (
            min(math.log(len(text)), 7) / 2 - 2,
            2 * link_density,
            text[-1] in ".!?。",
            "©" in text,
            min(prev_depth - common_ancestor_depth, 4) / 2,
            min(element.depth - common_ancestor_depth, 4) / 2,
            prose_scores[containers[element]] / (prose_scores[top_container] + 1),
            element in top_subtree,
            element in title_subtree,
            has_article,
            element is title,
            element.suspect in top_ancestors,
            element.suspect in title_ancestors,
            *suspect_features.figures(element),
        )
        descriptors.append((text, path.to_bytes(_PATH_BYTES, "little"), shape_features))
        prev_depth = element.depth
    return descriptors


class _SuspectFeatures:
    """Features that distinguish boilerplate from elements that wrap or belong to the article."""

    def __init__(self, page: Page):
        self._root, self._opener = page.elements[0], {}
        self._prose, self._chars = Counter(), Counter()
        for text, element, link_density, _ in page.blocks:
            self._opener.setdefault(element.suspect, element)
            if element.zone != FURNITURE:
                self._prose[element] += len(text) * (1 - link_density)
                self._chars[element] += len(text)
        for element in reversed(page.elements[1:]):
            self._prose[element.parent] += self._prose[element]
            self._chars[element.parent] += self._chars[element]

    def prose_share(self, element: Element) -> float:
        return (self._prose[element] + 1) / (self._prose[self._root] + 1)

    def figures(self, element: Element) -> tuple[float, ...]:
        if not (suspect := element.suspect):
            return (0.0,) * (_NUM_SUSPECT_FEATURES - 2)
        return (
            1.0,
            not BOILERPLATE_WORDS.isdisjoint(suspect.names),
            not AMBIGUOUS_HINT_WORDS.isdisjoint(suspect.names),
            not HINT_WORDS.issuperset(suspect.names),
            suspect.is_anchor,
            suspect.tag == "section",
            suspect.tag == "form",
            suspect.tag in HEADINGS,
            self._opener[suspect].tag in HEADINGS,
            suspect.parent.zone == ARTICLE,
            element.zone > suspect.parent.zone,
            min(element.depth - suspect.depth, 4) / 2,
            2 * self.prose_share(suspect),
            2 * (1 - (self._prose[suspect] + 1) / (self._chars[suspect] + 1)),
        )


def vectorize_blocks(descriptors: Sequence[BlockDescriptor]) -> np.ndarray:
    """Return a matrix with one row of ``FEATURE_DIM`` features per block. Input cannot be empty."""
    texts, paths, shape_features = zip(*descriptors)
    path_bits = np.unpackbits(np.frombuffer(b"".join(paths), np.uint8)).reshape(
        len(texts), -1
    )
    joined_text, offsets = join_lines(texts)
    term_freqs = np.zeros((len(texts), _WORD_BUCKETS), np.float32)
    for offset, code_points in iter_code_point_chunks(joined_text):
        letters = _LETTERS(code_points)
        starts, _ = find_runs(letters != 0)
        buckets = (hash_words(letters, starts) % _WORD_BUCKETS).astype(np.int64)
        rows = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts + offset, offsets))
        )
        np.add.at(term_freqs.reshape(-1), rows * _WORD_BUCKETS + buckets, np.float32(1))
    term_freqs /= term_freqs.sum(axis=1, keepdims=True) + 4
    return np.hstack([path_bits, term_freqs, np.array(shape_features, np.float32)])


def _collect_subtree(page: Page, root: Element | None) -> set[Element]:
    subtree = set()
    for element in page.elements:
        if element is root or element.parent in subtree:
            subtree.add(element)
    return subtree
