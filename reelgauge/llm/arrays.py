"""NumPy and Arrow helpers for vectorized text processing on executors."""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reelgauge.session import session_settings

BLOCK_BYTES = 1 << 19
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"
_WINDOW_CHARS = 1 << 17
_WHITE_SPACE = re.compile(r"\s")
_HASH_BASE = 0x9E3779B97F4A7C15
_PIECE_ITEMS = 250
_GUESSING_PASSES = 3


def map_texts(
    text: Column | str,
    func: Callable[[list[str]], Sequence],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to a non-null text column as an Arrow UDF.

    ``func`` maps a list of texts to a list of results. Each call receives about ``block_bytes`` of
    whole texts, so its memory use depends on the longest text, not on the batch or partition size.

    Also sets the session's Arrow batch byte limit if it is unset, because with Spark's default
    every task buffers 64 MB of text twice.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        blocks = iter_text_blocks(texts, block_bytes)
        return pa.concat_arrays([pa.array(func(block), arrow_type) for block in blocks])

    return arrow_udf(apply_to_blocks, data_type)(text)


def limit_arrow_batch_bytes(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps Arrow batch bytes, respecting any existing limit."""
    limit = spark.conf.get(_BATCH_BYTES_SETTING, None) or _BATCH_BYTES
    return session_settings(spark, {_BATCH_BYTES_SETTING: limit})


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``min_bytes``, except for the last."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split on ASCII whitespace; return each word's text index and word id, and the vocabulary."""
    token_lists = pc.ascii_split_whitespace(texts)
    words = token_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).to_numpy()
    return (
        text_indices[is_word],
        encoded.indices.to_numpy()[is_word],
        encoded.dictionary,
    )


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[list[str]]:
    """Yield consecutive lists of whole texts, about ``block_bytes`` each."""
    block_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1] // block_bytes
    )
    block_starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    for start, stop in pairwise([*block_starts, len(texts)]):
        yield texts[start:stop].to_pylist()


def join_lines(texts: Sequence[str]) -> tuple[str, np.ndarray]:
    """Concatenate the texts with a newline after each; return the string and their offsets."""
    return "\n".join([*texts, ""]), lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def from_code_points(codes: np.ndarray) -> str:
    return codes.astype("<i4", copy=False).tobytes().decode("utf-32-le")


def iter_code_point_chunks(text: str) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (offset, code points) for cache-sized chunks of the text, split after whitespace."""
    start = 0
    while start < len(text):
        whitespace = _WHITE_SPACE.search(text, start + _WINDOW_CHARS)
        stop = whitespace.end() if whitespace else len(text)
        yield start, to_code_points(text[start:stop])
        start = stop


class CharacterMap:
    """A lazily filled lookup table that maps code points to non-negative integers.

    Results are cached, so ``rule`` is called once per distinct character in each task.
    """

    def __init__(self, rule: Callable[[str], int]):
        self._rule = rule
        self._table = None

    def __reduce__(self):
        return CharacterMap, (self._rule,)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        if self._table is None:
            self._table = np.full(0x110000, -1, np.int32)
        mapped = self._table.take(codes)
        if mapped.min(initial=0) >= 0:
            return mapped
        for code in np.unique(codes[mapped < 0]).tolist():
            self._table[code] = self._rule(chr(code))
        return self._table.take(codes)


def find_runs(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of equal non-zero values."""
    padded = np.pad(classes, 1)
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    start_edges = np.flatnonzero(padded[edges + 1])
    return edges[start_edges], edges[start_edges + 1]


def hash_words(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of the word at each start. All codes between words must be zero."""
    powers = np.cumprod(np.full(len(codes), _HASH_BASE, np.uint64))
    sums = np.add.reduceat(codes.astype(np.uint64) * powers, starts)
    inverse_powers = powers[::-1][starts] * np.uint64(
        pow(_HASH_BASE, -len(codes), 1 << 64)
    )
    return splitmix64_mix(sums * inverse_powers)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(values: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``size`` values. The high bits are better mixed."""
    values = values.astype(np.uint64, copy=False)
    count = max(len(values) - size + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(size):
        hashes += values[offset : offset + count]
        hashes *= np.uint64(_HASH_BASE)
    return hashes


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated sequence, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack concatenated sequences in time-major order so a recurrence can be vectorized over them.

    Returns a permutation of the items (all first items, then all second items, and so on, longest
    sequence first) and one row ``(prev_start, start, count)`` per step after the first. In packed
    order, the ``count`` items at ``start`` are the successors of those at ``prev_start``.
    """
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    sequence_starts = lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
    order = sequence_starts[ranges(np.zeros_like(batch_sizes), batch_sizes)]
    order += np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    step_starts = lengths_to_offsets(batch_sizes)[:-1]
    return order, np.stack([step_starts[:-1], step_starts[1:], batch_sizes[1:]], axis=1)


def solve_recurrence(
    initial: np.ndarray,
    lengths: np.ndarray,
    step_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Compute the exact states of a recurrence over concatenated sequences, one column per item.

    The first item of a sequence keeps its ``initial`` state; the others get
    ``step_fn(previous_states, item_indices)``. Long sequences are split into chunks that run
    speculatively in parallel from a guessed start state, and a chunk is recomputed if its guess was
    wrong. A recurrence that converges regardless of its start state finishes in two passes (Maleki,
    Musuvathi and Mytkowicz, 2014). After a few passes, only chunks with a known start state are
    run, so the total work is linear for any recurrence.
    """
    chunk_counts = -(-np.maximum(lengths - 1, 0) // _PIECE_ITEMS)
    seq_ids = np.repeat(np.arange(len(lengths)), chunk_counts)
    offsets = lengths_to_offsets(lengths)
    starts = (
        offsets[seq_ids]
        + 1
        + ranges(np.zeros_like(chunk_counts), chunk_counts) * _PIECE_ITEMS
    )
    sizes = np.minimum(offsets[seq_ids + 1] - starts, _PIECE_ITEMS)

    states = initial.copy()
    guesses = initial[:, starts - 1]
    pending, passes = np.arange(len(starts)), 0
    while len(pending):
        if passes >= _GUESSING_PASSES:
            pending = pending[np.diff(seq_ids[pending], prepend=-1) > 0]
        pending = pending[np.argsort(-sizes[pending], kind="stable")]
        pending_starts = starts[pending]
        state = guesses[:, pending] = states[:, pending_starts - 1]
        batch_sizes = len(pending) - np.cumsum(np.bincount(sizes[pending]))[:-1]
        for step, count in enumerate(batch_sizes.tolist()):
            item_indices = pending_starts[:count] + step
            state = states[:, item_indices] = step_fn(state[:, :count], item_indices)
        pending = np.flatnonzero((guesses != states[:, starts - 1]).any(axis=0))
        passes = passes + 1
    return states
