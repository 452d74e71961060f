"""Cross-document line deduplication using per-document keep bitmaps.

Finding duplicates shuffles only 128-bit line hashes. They are range-partitioned and sorted by hash,
document and position, so a single streaming pass finds the first document for each hash.

Bitmaps are run-length encoded as the LEB128 lengths of alternating runs of kept and dropped lines,
starting with a kept run. An unchanged document with fewer than 128 lines takes one byte.
"""

import hashlib
import struct
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    inline,
    size,
    sort_array,
    when,
)

from reelgauge.llm.arrays import map_texts
from reelgauge.llm.documents import join_documents, select_unique_documents
from reelgauge.scratch import materialize

_HASH_COLUMNS = ["high", "low"]


def compute_keep_bitmaps(docs: DataFrame, *, least_chars: int = 10) -> DataFrame:
    """Find duplicate lines and return ``doc_id``, ``n_lines``, ``n_dropped`` and ``keep_bitmap``.

    Lines are split on line feeds; a null or empty text is one empty line. The deduplication key is
    the line with ASCII whitespace trimmed and A-Z lowercased. A key of at least ``least_chars`` code
    points is kept only in the smallest ``doc_id`` that contains it, including any repeats there.
    For duplicate ids, the text that sorts first is used. Rows with a null id are dropped.
    """
    line_hashes = map_texts(
        "text",
        partial(_hash_lines, least_chars),
        "n_lines long, lines array<struct<high:long, low:long, position:int>>",
    )
    hashed_docs = select_unique_documents(docs).select(
        "doc_id", line_hashes.alias("hashes")
    )
    hashed_docs = materialize(hashed_docs.select("doc_id", "hashes.*"))
    # Include doc_id in the range partition key so very frequent lines do not cause skew.
    flagged_lines = materialize(
        hashed_docs.select("doc_id", inline("lines"))
        .repartitionByRange(*_HASH_COLUMNS, "doc_id")
        .sortWithinPartitions(*_HASH_COLUMNS, "doc_id", "position")
        .mapInArrow(
            _find_duplicate_lines,
            "doc_id long, high long, low long, position int, at_edge boolean",
        )
    )
    boundary_lines = flagged_lines.filter("at_edge")
    first_docs = boundary_lines.groupBy(*_HASH_COLUMNS).agg(
        F.min("doc_id").alias("owner")
    )
    dropped = (
        flagged_lines.filter("NOT at_edge")
        .unionByName(
            boundary_lines.join(first_docs, _HASH_COLUMNS)
            .filter("doc_id > owner")
            .drop("owner")
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_set("position")).alias("dropped"))
    )
    dropped_positions = coalesce("dropped", array())
    return hashed_docs.join(dropped.hint("merge"), "doc_id", "left").select(
        "doc_id",
        "n_lines",
        size(dropped_positions).cast("bigint").alias("n_dropped"),
        arrow_udf(_encode_bitmaps, "binary")("n_lines", dropped_positions).alias(
            "keep_bitmap"
        ),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each ``doc_id`` and its ``text`` with the dropped lines removed.

    Texts with dropped lines are shuffled to join their bitmaps; nearly all others skip the shuffle.
    """
    changed_bitmaps = bitmaps.filter("n_dropped > 0").select("doc_id", "keep_bitmap")
    deduped_text = arrow_udf(_drop_lines, "string")(
        when(col("keep_bitmap").isNotNull(), col("text")), "keep_bitmap"
    )
    return join_documents(
        select_unique_documents(docs), changed_bitmaps, "left"
    ).select("doc_id", coalesce(deduped_text, "text").alias("text"))


def encode_bitmap(n_lines: int, dropped: Sequence[int]) -> bytes:
    """Encode the keep bitmap for ``n_lines`` lines, given the ascending ``dropped`` positions."""
    run_bounds = []
    for position in dropped:
        if run_bounds and run_bounds[-1] == position:
            run_bounds[-1] += 1
        else:
            run_bounds += [position, position + 1]
    encoded = bytearray()
    for start, end in pairwise([0, *run_bounds, n_lines]):
        length = end - start
        while length >= 128:
            encoded.append(length % 128 + 128)
            length //= 128
        encoded.append(length)
    return bytes(encoded)


def decode_bitmap(bitmap: bytes) -> list[bool]:
    """Decode a bitmap into one keep flag per line."""
    flags, keep, length, scale = [], True, 0, 1
    for byte in bitmap:
        length = length + byte % 128 * scale
        scale = scale * 128
        if byte < 128:
            flags += [keep] * length
            keep, length, scale = not keep, 0, 1
    return flags


def _hash_lines(least_chars: int, texts: list[str]) -> list[tuple]:
    results = []
    for text in texts:
        # On bytes, lower() and strip() affect only ASCII letters and ASCII whitespace.
        keys = [line.strip() for line in text.encode().lower().split(b"\n")]
        line_hashes = [
            (*struct.unpack_from("<qq", hashlib.sha256(key).digest()), position)
            for position, key in enumerate(keys)
            if len(key) >= 4 * least_chars or len(key.decode()) >= least_chars
        ]
        results.append((len(keys), line_hashes))
    return results


def _find_duplicate_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the lines of a sorted partition that are not in the first document for their hash.

    The partition's first and last hashes may span adjacent partitions. For those two, lines from
    the first document are also emitted, flagged ``at_edge``, to be resolved across partitions.
    """
    group_head, group_offset = None, 0
    for batch in filter(len, batches):
        # Prepend the first row of the current hash group to carry its state across batches.
        n_carried = int(group_head is not None)
        rows = pa.concat_batches([group_head, batch]) if n_carried else batch
        doc_ids, high, low = (
            rows[name].to_numpy() for name in ("doc_id", *_HASH_COLUMNS)
        )
        is_group_start = np.concatenate(
            [[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])]
        )
        group_starts = np.flatnonzero(is_group_start)
        group_ids = np.cumsum(is_group_start) - 1
        is_first_doc = doc_ids == doc_ids[group_starts][group_ids]
        emit_mask = ~is_first_doc | (group_ids + group_offset == 0)
        yield rows.append_column("at_edge", pa.array(is_first_doc))[n_carried:].filter(
            emit_mask[n_carried:]
        )
        group_head = rows.take(group_starts[-1:])
        group_offset = group_offset + group_ids[-1]
    if group_offset:
        yield group_head.append_column("at_edge", pa.array([True]))


def _encode_bitmaps(n_lines: pa.Array, dropped: pa.Array) -> pa.Array:
    return pa.array(
        map(encode_bitmap, n_lines.to_pylist(), dropped.to_pylist()), pa.binary()
    )


def _drop_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    deduped_texts = (
        (
            "\n".join(compress(text.as_py().split("\n"), decode_bitmap(bitmap)))
            if bitmap
            else None
        )
        for text, bitmap in zip(texts, bitmaps.to_pylist())
    )
    return pa.array(deduped_texts, pa.string())
