"""Exact word shingle sets and b-bit MinHash signatures for a batch of texts.

Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the
shingle size yields a single shingle of all its words, and a text without words yields none.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array

from reelgauge.llm.arrays import lengths_to_offsets, ranges, splitmix64_mix, split_words

_HASH_BASE = 0x9E3779B97F4A7C15


class ShingleSets:
    """Per-text shingle sets, in which two shingles share an id if and only if they are equal."""

    def __init__(self, texts: Sequence[str], shingle_words: int):
        text_indices, (shingle_ids, *columns), _ = _extract_shingles(
            texts, shingle_words
        )
        for column in columns:
            _, shingle_ids = np.unique(
                shingle_ids.astype(np.int64) << 32 | column, return_inverse=True
            )
        packed_keys = np.sort(text_indices << 32 | shingle_ids)
        packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
        self._numbers = packed_keys & 0xFFFFFFFF
        self.sizes = np.bincount(packed_keys >> 32, minlength=len(texts))
        self._offsets = lengths_to_offsets(self.sizes)
        self._marks = np.zeros(shingle_ids.max(initial=-1) + 1, bool)

    def common(self, text_index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return one set's intersection size with each of the others, which must be non-empty."""
        shingle_ids = self._numbers[
            self._offsets[text_index] : self._offsets[text_index + 1]
        ]
        sizes = self.sizes[other_indices]
        self._marks[shingle_ids] = True
        is_shared = self._marks[
            self._numbers[ranges(self._offsets[other_indices], sizes)]
        ]
        self._marks[shingle_ids] = False
        return np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )


def compute_shingle_hashes(
    texts: Sequence[str], shingle_words: int
) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, which are stable across batches."""
    text_indices, columns, vocabulary = _extract_shingles(texts, shingle_words)
    word_hashes = hash_array(
        vocabulary.to_numpy(zero_copy_only=False), categorize=False
    )
    word_hashes = np.append(word_hashes, np.uint64(1))
    hashes = np.zeros(len(text_indices), np.uint64)
    for column in columns:
        hashes = hashes * np.uint64(_HASH_BASE) + word_hashes[column]
    per_text = map(
        np.sort,
        np.split(
            splitmix64_mix(hashes), np.searchsorted(text_indices, range(1, len(texts)))
        ),
    )
    return [np.append(arr[:1], arr[1:][arr[1:] != arr[:-1]]) for arr in per_text]


def compute_minhash_signatures(
    hash_sets: list[np.ndarray], num_perm: int, bits: int
) -> np.ndarray:
    """Return ``bits`` bits of each hash set's minimum under each of ``num_perm`` permutations.

    This is b-bit minwise hashing (Li and König, 2010). An empty set gets an all-zero signature.
    """
    sizes = np.array([len(hashes) for hashes in hash_sets])
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    # Multiplying by an odd number permutes the odd 32-bit values.
    values = np.concatenate(hash_sets).astype(np.uint32) | 1
    multipliers = (
        splitmix64_mix(np.arange(1, num_perm + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    minima = np.stack(
        [np.minimum.reduceat(values * factor, starts) for factor in multipliers], 1
    )
    signatures = np.zeros((len(hash_sets), num_perm), np.uint8)
    signatures[sizes > 0] = splitmix64_mix(minima.astype(np.uint64)) >> (64 - bits)
    return signatures


def _extract_shingles(
    texts: Sequence[str], shingle_words: int
) -> tuple[np.ndarray, list[np.ndarray], pa.Array]:
    """Return each shingle's text index, a column of word ids per position, and the vocabulary."""
    text_indices, word_ids, vocabulary = split_words(
        pc.ascii_lower(pa.array(texts, pa.string()))
    )
    lengths = np.bincount(text_indices, minlength=len(texts))
    shingle_counts = np.where(
        lengths > 0, np.maximum(lengths - shingle_words + 1, 1), 0
    )
    # Pad each text with an out-of-vocabulary id so that short texts still fill a shingle.
    text_offsets = lengths_to_offsets(lengths + shingle_words)
    padded = np.full(text_offsets[-1], len(vocabulary))
    padded[ranges(text_offsets[:-1], lengths)] = word_ids
    starts = ranges(text_offsets[:-1], shingle_counts)
    columns = [padded[starts + position] for position in range(shingle_words)]
    return (
        np.repeat(np.arange(len(texts)), shingle_counts),
        columns,
        vocabulary.cast(pa.binary()),
    )
