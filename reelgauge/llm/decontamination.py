"""Detect benchmark contamination in documents using approximate string matching.

By the q-gram lemma, a text within ``k`` edits of a passage of ``m`` characters shares at least
``m + 1 - q * (k + 1)`` of its q-grams, and these lie on ``k + 1`` adjacent diagonals of the
alignment. Filtering on the shared q-gram count in such bands therefore has no false negatives, and
only the few bands that reach the threshold need to be aligned. The alignment is local: a passage
may start anywhere in its benchmark item.
"""

import math
import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    inline_outer,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelgauge.llm.arrays import (
    CharacterMap,
    to_code_points,
    hash_ngrams,
    join_lines,
    map_texts,
    lengths_to_offsets,
    ranges,
    from_code_points,
)
from reelgauge.llm.documents import select_id_and_text, join_documents, sanitize_text
from reelgauge.scratch import materialize

_SPACE = ord(" ")
_FOLDED = CharacterMap(lambda char: ord(char.lower()[0]) if char.isalnum() else _SPACE)
_MATCHES = "array<struct<piece_id:bigint, start:int, end:int, similarity:double>>"
# Scripts without space-delimited words: Thai, Lao, Burmese, Khmer, Chinese, Japanese, Korean.
_UNSPACED = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u9fff\uac00-\ud7a3\uf900-\ufaff"
    "\uff66-\uff9f\U00020000-\U0003ffff]"
)

# Limits on a task's working set. Larger inputs are split into batches, never truncated.
_WINDOW_CHARS = 1 << 16
_HITS_AT_ONCE = 1 << 20
_CELLS_AT_ONCE = 1 << 20
_DIAGONAL_BITS = 40
_SHORT_GRAM = 4


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    error_rate: float = 0.1,
    gram_size: int = 8,
    passage_chars: int = 100,
    least_chars: int = 20,
    least_words: int = 3,
    passages_per_scan: int = 20_000,
) -> DataFrame:
    """Find all document spans that match a passage of a benchmark (``item_id``, ``text``).

    Matching is case-insensitive, and each run of non-alphanumeric characters counts as one space.
    A passage is any substring of an item with at least ``passage_chars`` characters and fewer than
    twice that, or the whole item if it is shorter. A longer quote within ``error_rate`` always
    contains a passage within that rate. A passage of ``m`` characters matches with up to
    ``error_rate * m`` edits, but fewer than ``m // gram_size``, the limit of the q-gram lemma.
    Items under ``least_chars`` use shorter q-grams, and those too short to allow an edit match only
    as whole words. Only items with no alphanumeric characters can never match.

    Returns ``doc_id``, ``item_id``, ``start`` and exclusive ``end`` in code points of the original
    text, ``similarity`` (1 minus the edits per character of the best passage) and ``is_short``.
    ``is_short`` flags items under both ``least_chars`` and ``least_words``, like "yes" or "42",
    which may also occur in unrelated documents. In scripts such as Chinese, two characters count
    as one word.

    Overlapping matches of an item are merged into one row, and a span may extend past a partial
    quote by up to the edit budget. All rows with a duplicate id are searched, so contamination in
    any of them is detected.

    Long items are indexed in chunks (the ``piece`` column) that overlap by the maximum passage
    length, and chunks are deduplicated across items. Each scan of the documents searches for about
    ``passages_per_scan`` chunks, which bounds the index size without affecting the results.
    """
    if not 0 <= error_rate < 1 or not 0 < gram_size <= least_chars <= passage_chars:
        raise ValueError(
            "need 0 <= error_rate < 1, 0 < gram_size <= least_chars <= passage_chars"
        )
    chunked = partial(_chunk_items, passage_chars, least_chars, least_words)
    chunked = map_texts(
        sanitize_text("text"), chunked, "array<struct<piece:string, is_short:boolean>>"
    )
    item_chunks = materialize(
        benchmark.select(col("item_id").cast("bigint"), inline(chunked))
        .distinct()
        .withColumn("piece_id", xxhash64("piece"))
    )
    docs = select_id_and_text(docs)
    chunks = item_chunks.select("piece", "piece_id").distinct()
    num_scans = math.ceil(chunks.count() / passages_per_scan)
    match_dfs = [docs.limit(0).select("doc_id", inline(lit(None).cast(_MATCHES)))]
    for scan in range(num_scans):
        if chunk_to_id := dict(
            chunks.filter(pmod("piece_id", lit(num_scans)) == scan).collect()
        ):
            indexes = _build_indexes(
                chunk_to_id, gram_size, error_rate, least_chars, passage_chars
            )
            matches = inline_outer(
                map_texts("text", partial(_search_all, indexes), _MATCHES)
            )
            match_dfs.append(
                materialize(docs.select("doc_id", matches).filter("start IS NOT NULL"))
            )
    return _merge_matches_by_item(
        reduce(DataFrame.union, match_dfs).join(item_chunks.drop("piece"), "piece_id")
    )


def build_contamination_report(
    docs: DataFrame, matches: DataFrame, *, short_items_count: bool = False
) -> DataFrame:
    """Return one row per document: ``contaminated``, best ``similarity`` (or 0) and ``matches``.

    ``contaminated`` and ``similarity`` ignore matches flagged ``is_short`` unless
    ``short_items_count`` is set. ``matches`` always includes them.
    """
    match = struct("start", "end", "item_id", "similarity", "is_short")
    is_eligible = ~col("is_short") | lit(short_items_count)
    matches_by_doc = matches.groupBy("doc_id").agg(
        F.max(when(is_eligible, col("similarity"))).alias("similarity"),
        sort_array(collect_list(match)).alias("matches"),
    )
    doc_ids = select_id_and_text(docs).select("doc_id").distinct()
    return doc_ids.join(matches_by_doc, "doc_id", "left").select(
        "doc_id",
        col("similarity").isNotNull().alias("contaminated"),
        coalesce("similarity", lit(0.0)).alias("similarity"),
        coalesce("matches", array()).alias("matches"),
    )


def remove_contaminated(
    docs: DataFrame, matches: DataFrame, *, short_items_count: bool = False
) -> DataFrame:
    """Drop documents that :func:`build_contamination_report` flags; other rows are unchanged."""
    eligible_matches = matches if short_items_count else matches.filter("NOT is_short")
    return join_documents(docs, eligible_matches.select("doc_id").distinct(), "anti")


def _merge_matches_by_item(matches: DataFrame) -> DataFrame:
    keys = ["doc_id", "item_id", "is_short"]
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_span_start = when(col("start") > coalesce(prev_max_end, lit(-1)), col("start"))
    return (
        matches.withColumn("opens", new_span_start)
        .withColumn("start", F.max("opens").over(window))
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"), F.max("similarity").alias("similarity"))
        .select("doc_id", "item_id", "start", "end", "similarity", "is_short")
    )


def _normalize_text(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized code points and a mask of the original characters they came from."""
    codes = _FOLDED(to_code_points(text))
    keep_mask = codes != _SPACE
    keep_mask[1:] |= codes[:-1] != _SPACE
    return codes[keep_mask], keep_mask


def _chunk_items(
    passage_chars: int, least_chars: int, least_words: int, texts: list[str]
) -> list[list[tuple[str, bool]]]:
    """Normalize each item and split it into overlapping chunks so every passage fits in one."""
    size = 6 * passage_chars
    overlap = 2 * passage_chars

    def chunk_item(text: str) -> list[tuple[str, bool]]:
        item = from_code_points(_normalize_text(text)[0]).strip()
        spaced_words = sum(
            any(map(str.isalnum, word)) for word in _UNSPACED.sub(" ", text).split()
        )
        word_count = spaced_words + len(_UNSPACED.findall(item)) / 2
        is_short = len(item) < least_chars and word_count < least_words
        starts = range(0, max(len(item) - overlap, 1), size - overlap)
        return [(item[start : start + size], is_short) for start in starts if item]

    return list(map(chunk_item, texts))


def _build_indexes(
    chunk_to_id: dict[str, int],
    gram_size: int,
    error_rate: float,
    least_chars: int,
    passage_chars: int,
) -> list:
    """Build one index per chunk category: exact match (too short for an edit), short, regular."""
    exact = {}
    short = {}
    regular = {}
    short_gram = min(gram_size, _SHORT_GRAM)
    for chunk, chunk_id in chunk_to_id.items():
        allows_edit = (
            len(chunk) * error_rate + 1e-9 >= 1 and len(chunk) >= 2 * short_gram
        )
        group = (
            regular if len(chunk) >= least_chars else short if allows_edit else exact
        )
        group[chunk] = chunk_id
    indexes = [_ShortItemIndex(exact)] if exact else []
    for group, size, chars in (
        (short, short_gram, least_chars),
        (regular, gram_size, passage_chars),
    ):
        indexes += [_PassageIndex(group, size, error_rate, chars)] if group else []
    return indexes


def _search_all(indexes: list, texts: list[str]) -> list[list[tuple]]:
    return [
        sum(results, []) for results in zip(*(index.search(texts) for index in indexes))
    ]


class _ShortItemIndex:
    """An exact-match index of short items, keyed by prefix hash."""

    def __init__(self, item_to_id: dict[str, int]):
        self.id_of_item = item_to_id
        self.prefix_chars = min(map(len, item_to_id))
        self.lengths_of = {}
        for item in item_to_id:
            prefix_hash = int(hash_ngrams(to_code_points(item), self.prefix_chars)[0])
            self.lengths_of.setdefault(prefix_hash, set()).add(len(item))
        self.shift = 64 - min(len(item_to_id).bit_length() + 10, 24)
        self.may_occur = np.zeros(1 << (64 - self.shift), bool)
        self.may_occur[
            [prefix_hash >> self.shift for prefix_hash in self.lengths_of]
        ] = True

    def search(self, texts: list[str]) -> list[list[tuple]]:
        """Return the matches in each text as ``(piece_id, start, end, similarity)`` tuples."""
        return [self._matches(text) for text in texts]

    def _matches(self, text: str) -> list[tuple]:
        codes, keep_mask = _normalize_text(text)
        normalized = from_code_points(codes)
        source_positions = np.flatnonzero(keep_mask)
        spans = {}
        for start, end in self._candidates(codes):
            item = normalized[start:end]
            if item in self.id_of_item and not (
                _is_inside_word(normalized, start) or _is_inside_word(normalized, end)
            ):
                span = (
                    int(source_positions[start]),
                    int(source_positions[start + len(item) - 1]) + 1,
                    1.0,
                )
                spans.setdefault(self.id_of_item[item], []).append(span)
        return [
            (key, *span)
            for key, item_spans in spans.items()
            for span in _merge_overlapping(item_spans)
        ]

    def _candidates(self, codes: np.ndarray) -> Iterator[tuple[int, int]]:
        for offset in range(0, len(codes), _WINDOW_CHARS):
            window = codes[offset : offset + _WINDOW_CHARS + self.prefix_chars - 1]
            hashes = hash_ngrams(window, self.prefix_chars)
            positions = np.flatnonzero(self.may_occur[hashes >> self.shift])
            for start, prefix_hash in zip(
                (offset + positions).tolist(), hashes[positions].tolist()
            ):
                yield from (
                    (start, start + size)
                    for size in self.lengths_of.get(prefix_hash, ())
                )


def _is_inside_word(normalized: str, position: int) -> bool:
    neighbors = normalized[max(position - 1, 0) : position + 1]
    return (
        len(neighbors) == 2 and " " not in neighbors and not _UNSPACED.search(neighbors)
    )


class _PassageIndex:
    """An inverted q-gram index over a bounded number of item chunks, sorted by hash."""

    def __init__(
        self,
        chunk_to_id: dict[str, int],
        gram_size: int,
        error_rate: float,
        passage_chars: int = 100,
    ):
        chunks = [to_code_points(chunk) for chunk in chunk_to_id]
        self.item_ids = list(chunk_to_id.values())
        self.gram_size = gram_size
        self.lengths = np.array([len(chunk) for chunk in chunks])
        self.error_rate = error_rate
        self.shortest = np.minimum(self.lengths, passage_chars)
        self.longest = np.minimum(self.lengths, 2 * passage_chars - 1)
        sizes = np.arange(2 * passage_chars)
        self.budget_of = np.minimum(
            (sizes * error_rate + 1e-9).astype(int), sizes // gram_size - 1
        )
        min_shared_grams = sizes + 1 - gram_size * (self.budget_of + 1)
        # Use the widest band and lowest threshold among a chunk's passages, so none is missed.
        self.budgets = self.budget_of[self.longest]
        length_ranges = zip(self.shortest, self.longest + 1)
        self.needed = np.array(
            [min_shared_grams[low:high].min() for low, high in length_ranges]
        )
        # Bands are aligned to a fixed grid, so a chunk's matches do not depend on other chunks.
        self.band_step = int(self.budget_of[-1]) + 1
        self.reach = (
            math.ceil(self.lengths.max() / self.band_step) + 1
        ) * self.band_step
        self.codes = np.stack(
            [np.pad(codes, (0, self.reach - len(codes))) for codes in chunks]
        )

        counts = self.lengths - gram_size + 1
        grams = np.concatenate([hash_ngrams(codes, gram_size) for codes in chunks])
        order = np.argsort(grams)
        self.grams, self.first_entry, self.entries = np.unique(
            grams[order], return_index=True, return_counts=True
        )
        # Adding a text position to an entry key gives the packed (chunk, diagonal) of that hit.
        chunk_keys = np.repeat(np.arange(len(chunks)), counts) << _DIAGONAL_BITS
        self.entry_keys = (
            chunk_keys + self.reach - ranges(np.zeros_like(counts), counts)
        )[order]
        self.shift = 64 - min(len(grams).bit_length() + 4, 24)
        self.may_occur = np.zeros(1 << (64 - self.shift), bool)
        self.may_occur[self.grams >> self.shift] = True

    def search(self, texts: list[str]) -> list[list[tuple]]:
        """Return the matches in each text as ``(piece_id, start, end, similarity)`` tuples."""
        joined, offsets = join_lines(texts)
        codes, keep_mask = _normalize_text(joined)
        bounds = lengths_to_offsets(
            [np.count_nonzero(keep_mask[start:end]) for start, end in pairwise(offsets)]
        )
        spans = {}
        source_positions = np.flatnonzero(keep_mask)
        for rows, chunks, diagonals in self._batches(
            self._close_regions(codes, bounds)
        ):
            is_equal = self._compare(codes, bounds, rows, chunks, diagonals)
            for region, start, end, similarity in self._align(is_equal, chunks):
                row = rows[region]
                band_start = diagonals[region] - self.band_step
                start, end = max(band_start + start, bounds[row]), min(
                    band_start + end, bounds[row + 1]
                )
                start, last = (
                    source_positions[[start, end - 1]] - offsets[row]
                ).tolist()
                span = start, min(last + 1, len(texts[row])), similarity
                spans.setdefault((row, self.item_ids[chunks[region]]), []).append(span)

        matches = [[] for _ in texts]
        for (row, chunk_id), chunk_spans in spans.items():
            matches[row] += [
                (chunk_id, *span) for span in _merge_overlapping(chunk_spans)
            ]
        return matches

    def _regions(self, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return candidate regions as rows of (text index, chunk index, diagonal).

        In each region, a band within one ``band_step`` of the diagonal meets the q-gram threshold.
        """
        regions = [np.empty((0, 3), np.int64)]
        for positions, grams in self._shared_grams(codes):
            # Offset the texts from each other so that no band counts hits from two of them.
            rows = np.searchsorted(bounds, positions, "right") - 1
            entries = ranges(self.first_entry[grams], self.entries[grams])
            keys = np.repeat(positions + rows * 2 * self.reach, self.entries[grams])
            keys = np.sort(keys + self.entry_keys[entries])

            # A band starts at every diagonal with a hit; its hits are contiguous after sorting.
            chunks = keys >> _DIAGONAL_BITS
            last_hit = np.arange(len(keys)) + self.needed[chunks] - 1
            width = keys.take(last_hit, mode="clip") - keys
            chunks, diagonals = np.divmod(
                keys[(last_hit < len(keys)) & (width <= self.budgets[chunks])],
                1 << _DIAGONAL_BITS,
            )
            padded_bounds = bounds + np.arange(len(bounds)) * 2 * self.reach
            rows = np.searchsorted(padded_bounds, diagonals, "right") - 1
            rounded = (
                (diagonals - padded_bounds[rows]) // self.band_step * self.band_step
            )
            candidates = np.stack(
                [rows, chunks, bounds[rows] + rounded - self.reach], axis=1
            )
            regions.append(np.unique(candidates, axis=0))
        return np.concatenate(regions)

    def _shared_grams(
        self, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text positions and q-gram indices of hits, in windows that overlap by one match."""
        pending = [
            (start, _WINDOW_CHARS) for start in range(0, len(codes), _WINDOW_CHARS)
        ]
        while pending:
            start, size = pending.pop()
            hashes = hash_ngrams(
                codes[start : start + size + self.reach], self.gram_size
            )
            positions = np.flatnonzero(
                self.may_occur.take((hashes >> self.shift).view(np.int64))
            )
            grams = np.searchsorted(self.grams, hashes[positions])
            is_hit = self.grams.take(grams, mode="clip") == hashes[positions]
            if size > self.reach and self.entries[grams[is_hit]].sum() > _HITS_AT_ONCE:
                pending += [(start, size // 2), (start + size // 2, size // 2)]
            else:
                yield start + positions[is_hit], grams[is_hit]

    def _close_regions(self, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Filter regions again with short q-grams to prune false positives from common phrases."""
        filtered = [np.empty((0, 3), np.int64)]
        size = min(_SHORT_GRAM, self.gram_size)
        for batch in self._batches(self._regions(codes, bounds)):
            is_shared = self._compare(codes, bounds, *batch)
            for _ in range(size - 1):
                is_shared = is_shared[:, :, :-1] & is_shared[:, :, 1:]
            # An edit changes at most `size` q-grams, so a passage may miss that many per edit.
            miss_rate = size * self.error_rate
            slack = np.pad(
                np.cumsum(miss_rate - ~is_shared.any(axis=0), axis=1), ((0, 0), (1, 0))
            )
            max_start = np.arange(slack.shape[1]) - (
                self.shortest[batch[1], None] - size + 1
            )
            min_slack = np.take_along_axis(
                np.minimum.accumulate(slack, axis=1), max_start.clip(0), 1
            )
            is_candidate = (max_start >= 0) & (
                slack - min_slack + miss_rate * (size - 1) > -1e-6
            )
            filtered.append(batch.T[is_candidate.any(axis=1)])
        return np.concatenate(filtered)

    def _batches(self, regions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield transposed batches of regions, grouping chunks of similar length."""
        regions = regions[np.argsort(self.lengths[regions[:, 1]], kind="stable")]
        batch_size = max(_CELLS_AT_ONCE // (3 * self.band_step * self.reach), 1)
        for start in range(0, len(regions), batch_size):
            yield regions[start : start + batch_size].T

    def _compare(
        self,
        codes: np.ndarray,
        bounds: np.ndarray,
        rows: np.ndarray,
        chunks: np.ndarray,
        diagonals: np.ndarray,
    ) -> np.ndarray:
        """Return a chunk-to-text equality mask indexed by (diagonal, region, position in chunk)."""
        width = 3 * self.band_step
        size = self.lengths[chunks].max() + 1
        positions = diagonals[:, None] - self.band_step + np.arange(size + width)
        in_bounds = (positions >= bounds[rows, None]) & (
            positions < bounds[rows + 1, None]
        )
        text = np.where(in_bounds, codes.take(positions, mode="clip"), -1)
        pattern = self.codes[chunks, :size]
        return np.stack(
            [text[:, shift : shift + size] == pattern for shift in range(width)]
        )

    def _align(self, is_equal: np.ndarray, chunks: np.ndarray) -> Iterator[tuple]:
        """Run a banded alignment and yield (region, start, end, similarity) for each match.

        Offsets are relative to the band. Iteration ``e`` computes the furthest-reaching alignment
        from every cell with ``e`` edits.
        """
        width, _, size = is_equal.shape
        dtype = np.promote_types(np.int32, np.min_scalar_type(-size * width * width))
        positions = np.arange(size, dtype=dtype)
        shifts = np.arange(width, dtype=dtype)[:, None, None]
        mismatches = np.flatnonzero(~is_equal)
        next_mismatch = np.repeat(mismatches, np.diff(mismatches, prepend=-1)).reshape(
            is_equal.shape
        )
        is_padding = positions >= self.lengths[chunks, None]

        # Each cell packs (end position in chunk, start diagonal, reversed end diagonal) in base
        # `width`, so the maximum is the alignment that reaches furthest using the least text.
        initial_cells = positions * width * width + (width - 1 - shifts)
        cells = np.broadcast_to(initial_cells, is_equal.shape).copy()
        best = np.zeros(is_padding.shape, dtype)
        similarities = np.zeros(is_padding.shape)
        for edits in range(self.budgets[chunks].max() + 1):
            extended = cells.take(next_mismatch)
            furthest = (extended + shifts * width).max(axis=0)
            lengths = (furthest // width**2 - positions).clip(
                0, self.longest[chunks, None]
            )
            similarity = 1 - edits / lengths.clip(1)
            is_valid = (lengths >= self.shortest[chunks, None]) & (
                edits <= self.budget_of[lengths]
            )
            is_better = is_valid & (similarity > similarities)
            best[is_better], similarities[is_better] = (
                furthest[is_better],
                similarity[is_better],
            )

            cells[:, :, :-1] = extended[:, :, 1:]
            np.maximum(cells[1:, :, :-1], extended[:-1, :, 1:], out=cells[1:, :, :-1])
            np.maximum(cells[:-1], extended[1:], out=cells[:-1])
            np.copyto(cells, initial_cells, where=is_padding)

        starts = positions + best // width % width
        ends = best // width**2 + (width - 1 - best % width)
        for region, is_match in enumerate(similarities > 0):
            spans = zip(
                *(
                    values[region, is_match].tolist()
                    for values in (starts, ends, similarities)
                )
            )
            yield from ((region, *span) for span in _merge_overlapping(list(spans)))


def _merge_overlapping(
    spans: list[tuple[int, int, float]],
) -> list[tuple[int, int, float]]:
    merged = []
    for start, end, similarity in sorted(spans):
        if merged and start <= merged[-1][1]:
            start, prev_end, prev_similarity = merged.pop()
            end = max(end, prev_end)
            similarity = max(similarity, prev_similarity)
        merged.append((start, end, similarity))
    return merged
