"""Multi-index hashing for Hamming distance search without an all-pairs comparison.

A signature is split into chunks. If two signatures differ in at most ``distance`` symbols, then by
the pigeonhole principle some chunk contains at most ``distance // chunks`` of the differences
(Norouzi, Punjani and Fleet, 2012). Each combination of that many positions in a chunk yields a
*key*: a hash of the chunk with those positions masked. A mask that covers the differences yields
the same key for both signatures.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from reelgauge.llm.arrays import splitmix64_mix
from reelgauge.operators.joins import hot_keys, lookup_join
from reelgauge.scratch import materialize

_KEYS_PER_BATCH = 1 << 19
_BUNDLE_SCHEMA = "slice long, are_shared boolean, keys binary, ids binary"


@dataclass(frozen=True)
class HammingIndex:
    """Key generator for signatures of length ``symbols``; any two within ``distance`` share a key.

    A higher ``chunk_errors`` gives fewer, longer chunks: more keys, but fewer chance collisions.
    """

    symbols: int
    distance: int
    chunk_errors: int = 1

    def __post_init__(self):
        if (
            min(self.distance, self.chunk_errors) < 0
            or len(self.chunks()[-1]) <= self.chunk_errors
        ):
            raise ValueError(
                "the distance leaves no symbol of a chunk that has to agree"
            )

    def chunks(self) -> list[np.ndarray]:
        """Return the symbol positions of each chunk.

        There are enough chunks that, within ``distance``, they cannot all exceed ``chunk_errors``.
        """
        num_chunks = self.distance // (self.chunk_errors + 1) + 1
        return np.array_split(np.arange(self.symbols), num_chunks)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a row of 64-bit keys for each signature."""
        chunks = self.chunks()
        masks = [
            (chunk_id, *masked)
            for chunk_id, positions in enumerate(chunks)
            for masked in combinations(positions.tolist(), self.chunk_errors)
        ]
        chunk_ids, *masked_positions = np.array(masks).T
        seeds = splitmix64_mix(
            np.arange(1, self.symbols + len(masks) + 1, dtype=np.uint64)
        )
        terms = signatures * seeds[: self.symbols]
        chunk_sums = np.add.reduceat(
            terms, [positions[0] for positions in chunks], axis=1
        )
        keys = chunk_sums.take(chunk_ids, axis=1) + seeds[self.symbols :]
        for positions in masked_positions:
            keys -= terms.take(positions, axis=1)
        return keys.view(np.int64)


def signatures_to_matrix(signatures: pa.Array) -> np.ndarray:
    """Convert a non-empty binary column of signatures (one byte per symbol) to a matrix."""
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
        len(signatures), -1
    )


def assign_candidate_cells(signatures: DataFrame, index: HammingIndex) -> DataFrame:
    """Assign materialized ``(text_id, signature)`` rows to candidate groups, called cells.

    Any two signatures within the index distance share a cell. A key's leader is the smallest id
    with that key, and a ``cell`` combines all keys with the same leader, so a group of similar
    signatures is listed a few times rather than once per key. ``shared_keys`` counts a text's keys
    in the cell. Texts with no shared key are omitted.
    """
    keys_per_text = index.keys(np.zeros((1, index.symbols), np.uint8)).size
    num_partitions = int(
        signatures.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_slices = max(
        math.ceil(signatures.count() * keys_per_text / _KEYS_PER_BATCH), num_partitions
    )
    # Nearly all keys are unique to one text, so shuffle them as packed binary rather than as rows.
    shared_entries = materialize(
        signatures.select("text_id", "signature")
        .mapInArrow(
            lambda batches: _bundle_keys(batches, index, keys_per_text, num_slices),
            _BUNDLE_SCHEMA,
        )
        .groupBy("slice")
        .applyInArrow(_find_shared_entries, "key long, text_id long")
    )
    leaders = materialize(
        shared_entries.groupBy("key").agg(
            F.min("text_id").alias("cell"), count("*").alias("texts")
        )
    )
    skewed_keys = hot_keys(leaders, ["key"], weight="texts")
    return (
        lookup_join(
            shared_entries,
            leaders.drop("texts").hint("merge"),
            ["key"],
            hot=skewed_keys,
        )
        .groupBy("text_id", "cell")
        .agg(count("*").alias("shared_keys"))
    )


def _bundle_keys(
    batches: Iterator[pa.RecordBatch],
    index: HammingIndex,
    keys_per_text: int,
    num_slices: int,
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each block's keys into slices and pack them for the shuffle.

    One entry per key goes to the key's slice, emitted twice if the key repeats within the block.
    The remaining entries are already known to be shared and go to an arbitrary slice, so frequent
    keys cause no skew.
    """
    block_size = max(_KEYS_PER_BATCH // keys_per_text, 1)
    for block in (
        batch.slice(i, block_size)
        for batch in batches
        for i in range(0, len(batch), block_size)
    ):
        keys = index.keys(signatures_to_matrix(block["signature"])).ravel()
        order = np.argsort(keys)
        keys = keys[order]
        ids = block["text_id"].to_numpy()[order // keys_per_text]
        is_duplicate = np.append(False, keys[1:] == keys[:-1])
        first_idx = np.flatnonzero(~is_duplicate)
        duplicate_idx = np.flatnonzero(is_duplicate)
        first_idx = np.repeat(
            first_idx, np.diff(first_idx, append=len(keys)).clip(max=2)
        )
        yield _pack_bundles(
            keys[first_idx],
            ids[first_idx],
            keys[first_idx] % num_slices,
            are_shared=False,
        )
        if len(duplicate_idx):
            salted_slices = (
                np.full(len(duplicate_idx), keys[len(keys) // 2] ^ ids[0]) % num_slices
            )
            yield _pack_bundles(
                keys[duplicate_idx], ids[duplicate_idx], salted_slices, are_shared=True
            )


def _pack_bundles(
    keys: np.ndarray, ids: np.ndarray, slice_ids: np.ndarray, *, are_shared: bool
) -> pa.RecordBatch:
    order = np.argsort(slice_ids)
    starts = np.flatnonzero(np.diff(slice_ids[order], prepend=-1))
    packed = {
        name: [part.tobytes() for part in np.split(values[order], starts[1:])]
        for name, values in (("keys", keys), ("ids", ids))
    }
    return pa.record_batch(
        {
            "slice": slice_ids[order[starts]],
            "are_shared": [are_shared] * len(starts),
            **packed,
        }
    )


def _find_shared_entries(bundles: pa.Table) -> pa.Table:
    packed = {name: bundles[name].to_pylist() for name in ("keys", "ids")}
    keys, ids = (np.frombuffer(b"".join(parts), np.int64) for parts in packed.values())
    is_shared = np.repeat(
        bundles["are_shared"].to_numpy(), [len(p) // 8 for p in packed["keys"]]
    )
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    is_shared[order[duplicate_idx]] = is_shared[order[duplicate_idx + 1]] = True
    entries = pa.table({"key": keys[is_shared], "text_id": ids[is_shared]})
    return entries.group_by(entries.column_names, use_threads=False).aggregate([])
