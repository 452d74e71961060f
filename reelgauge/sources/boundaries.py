"""Detect record boundaries in byte blocks and propagate parser state across blocks.

This is the executor-side part of :mod:`reelgauge.sources.splits`.
"""

import re
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_BYTES = 32 << 10
_QUOTE, _COMMA, _LINE_FEED, _BACKSLASH = b'",\n\\'


class ScanResult(NamedTuple):
    """A block's separator offsets (``places``), their nesting ``depths``, and its end state."""

    places: np.ndarray
    depths: np.ndarray
    quoted: bool
    depth: int


class RecordFormat(NamedTuple):
    """Rules for splitting a file format into records.

    Files can be split at any ``edge`` byte, and separators at ``record_depth`` delimit records.
    ``scan`` takes a block and whether it starts inside quotes. ``opening`` is prepended to each
    file before scanning.
    """

    edge: bytes
    opening: bytes
    record_depth: int
    scan: Callable[[bytes, bool], ScanResult]


class Stretch(NamedTuple):
    """The parser state transition over a segment of ``size`` bytes.

    ``quoted`` is the final quote state and ``depth`` is the net change in nesting depth. Only the
    outermost separators can delimit records: ``cuts`` is their count and ``lowest`` their depth.
    """

    quoted: bool = False
    depth: int = 0
    lowest: int = 0
    cuts: int = 0
    size: int = 0

    def then(self, other: "Stretch") -> "Stretch":
        """Combine this segment with the one that follows it. The operation is associative."""
        levels = [(self.lowest, self.cuts), (self.depth + other.lowest, other.cuts)]
        min_depth = min((depth for depth, count in levels if count), default=0)
        num_separators = sum(count for depth, count in levels if depth == min_depth)
        return Stretch(
            other.quoted,
            self.depth + other.depth,
            min_depth,
            num_separators,
            self.size + other.size,
        )


SEGMENT_TYPE = pa.struct(
    {**dict.fromkeys(Stretch._fields, pa.int64()), "quoted": pa.bool_()}
)


def _scan_lines(block: bytes, _quoted: bool) -> ScanResult:
    offsets = _matches(rb"\n[ \t\r]*[^ \t\r\n]", block)
    return ScanResult(offsets, np.zeros_like(offsets), False, 0)


def _scan_csv(block: bytes, quoted: bool) -> ScanResult:
    """Find the CSV record separators that are outside quoted fields.

    Quoting can only begin at the start of a field, so counting quotes is not enough. An even-length
    run of quotes leaves the state unchanged. An odd-length run closes an open quote; if none is
    open, it opens one at the start of a field and is literal text elsewhere.
    """
    byte_values = np.frombuffer(block, np.uint8)
    run_starts, _ = _find_odd_length_runs(byte_values, _QUOTE)
    toggles = np.append(
        quoted, np.isin(byte_values[run_starts - 1], (_COMMA, _LINE_FEED))
    )
    toggle_counts = np.cumsum(toggles)
    in_quotes = (
        toggle_counts - np.maximum.accumulate(toggle_counts * ~toggles)
    ) % 2 == 1
    offsets = _matches(rb"\n(?!\r?(?:\n|\Z))", block)
    offsets = offsets[~in_quotes[np.searchsorted(run_starts, offsets)]]
    return ScanResult(offsets, np.zeros_like(offsets), bool(in_quotes[-1]), 0)


def _scan_json(block: bytes, quoted: bool) -> ScanResult:
    byte_values = np.frombuffer(block, np.uint8)
    is_quote = np.append(byte_values == _QUOTE, False)
    is_quote[_find_odd_length_runs(byte_values, _BACKSLASH)[1]] = False
    quote_offsets = np.flatnonzero(is_quote)
    # Setting bit 0x20 maps square brackets to braces, so one comparison matches both.
    is_opening, is_closing = (byte_values | 0x20 == brace for brace in b"{}")
    token_offsets = np.flatnonzero(is_opening | is_closing | (byte_values == _COMMA))
    token_offsets = token_offsets[
        np.searchsorted(quote_offsets, token_offsets) % 2 == quoted
    ]
    deltas = is_opening[token_offsets].astype(np.int64) - is_closing[token_offsets]
    ends_quoted = len(quote_offsets) % 2 != quoted
    return ScanResult(
        token_offsets[deltas == 0],
        np.cumsum(deltas)[deltas == 0],
        ends_quoted,
        int(deltas.sum()),
    )


# A line feed counts as a separator only if a record follows it, so empty lines are not numbered.
LINES = RecordFormat(b"\n", b"\n", 0, _scan_lines)
CSV = RecordFormat(b"\n", b"\n", 0, _scan_csv)
JSON_ARRAY = RecordFormat(b"{", b"", 1, _scan_json)


def scan_splits(
    batches: Iterator[pa.RecordBatch], layout: RecordFormat
) -> Iterator[pa.RecordBatch]:
    """Concatenate each split's pieces into blocks and attach the cumulative parser states.

    ``before`` excludes the block and ``through`` includes it. Both are relative to the start of the
    split and are computed for both possible initial states: outside quotes and inside quotes.
    """
    current_split = None
    for batch in batches:
        blocks, before_states, through_states = [], [], []
        for split, text in _iter_blocks(batch, layout.edge):
            if is_first := split != current_split:
                current_split, through = split, [
                    Stretch(quoted=False),
                    Stretch(quoted=True),
                ]
            text = (
                layout.opening if is_first and split["split"] == 0 else layout.edge
            ) + text
            before, quote_states = through, {segment.quoted for segment in through}
            transitions = {
                quoted: _summarize_segment(text, quoted, layout)
                for quoted in quote_states
            }
            through = [segment.then(transitions[segment.quoted]) for segment in before]
            blocks.append({**split, "text": text})
            before_states.append(before)
            through_states.append(through)
        if blocks:
            result = pa.RecordBatch.from_pylist(blocks)
            result = result.append_column(
                "before", pa.array(before_states, pa.list_(SEGMENT_TYPE))
            )
            yield result.append_column(
                "through", pa.array(through_states, pa.list_(SEGMENT_TYPE))
            )


def chain_splits(splits: pa.Table) -> pa.Table:
    """Resolve the parser state at each split's ``start`` and for the ``whole`` file.

    Expects one row per split of a single file.
    """
    splits = splits.sort_by("split")
    start_states = [Stretch()]
    for transitions in splits["through"]:
        start_states.append(
            start_states[-1].then(
                Stretch(**transitions.as_py()[start_states[-1].quoted])
            )
        )
    *start_states, final_state = start_states
    result = splits.drop_columns("through").append_column(
        "start", pa.array(start_states, SEGMENT_TYPE)
    )
    return result.append_column(
        "whole", pa.array([final_state] * len(start_states), SEGMENT_TYPE)
    )


def split_blocks(
    batches: Iterator[pa.RecordBatch], layout: RecordFormat
) -> Iterator[pa.RecordBatch]:
    """Split blocks at record separators. A fragment at a block's edge may be a partial record."""
    input_cols = ["text", "start", "before"]
    for batch in batches:
        row_indices = []
        record_numbers = []
        fragments = []
        for row_index, block in enumerate(batch.select(input_cols).to_pylist()):
            text, start = block["text"], Stretch(**block["start"])
            before = start.then(Stretch(**block["before"][start.quoted]))
            scan = layout.scan(text, before.quoted)
            offsets = scan.places[
                before.depth + scan.depths == layout.record_depth
            ].tolist()
            first_number = before.cuts if before.lowest == layout.record_depth else 0
            row_indices.append(np.full(len(offsets) + 1, row_index))
            record_numbers.append(
                np.arange(first_number, first_number + len(offsets) + 1)
            )
            fragments += [
                text[left + 1 : right]
                for left, right in pairwise([-1, *offsets, len(text)])
            ]
        if fragments:
            row_indices = np.concatenate(row_indices)
            at_edge = (np.diff(row_indices, prepend=-1) != 0) | (
                np.diff(row_indices, append=-1) != 0
            )
            result = batch.drop_columns(input_cols).take(row_indices)
            result = result.append_column(
                "number", pa.array(np.concatenate(record_numbers))
            )
            result = result.append_column("at_edge", pa.array(at_edge))
            yield result.append_column("text", pa.array(fragments, pa.binary()))


def _iter_blocks(
    batch: pa.RecordBatch, delimiter: bytes
) -> Iterator[tuple[dict, bytes]]:
    metadata = batch.drop_columns(["piece"])
    pieces = batch["piece"]
    block_keys = [
        batch["file_path"].dictionary_encode().indices.to_numpy(),
        batch["split"].to_numpy(),
        np.cumsum(pc.binary_length(pieces).to_numpy() + 1) // _BLOCK_BYTES,
    ]
    block_starts = np.flatnonzero(np.diff(block_keys, prepend=-1).any(axis=0)).tolist()
    for start, stop in pairwise([*block_starts, len(batch)]):
        yield metadata.slice(start, 1).to_pylist()[0], delimiter.join(
            pieces[start:stop].to_pylist()
        )


def _summarize_segment(text: bytes, quoted: bool, layout: RecordFormat) -> Stretch:
    scan = layout.scan(text, quoted)
    min_depth = int(scan.depths.min()) if len(scan.depths) else 0
    return Stretch(
        scan.quoted,
        scan.depth,
        min_depth,
        int((scan.depths == min_depth).sum()),
        len(text),
    )


def _matches(pattern: bytes, block: bytes) -> np.ndarray:
    return np.fromiter(
        (match.start() for match in re.finditer(pattern, block)), np.int64
    )


def _find_odd_length_runs(
    byte_values: np.ndarray, target_byte: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of the odd-length runs of ``target_byte``."""
    run_boundaries = np.flatnonzero(
        np.diff(byte_values == target_byte, prepend=False, append=False)
    )
    starts = run_boundaries[::2]
    ends = run_boundaries[1::2]
    is_odd = (ends - starts) % 2 == 1
    return starts[is_odd], ends[is_odd]
