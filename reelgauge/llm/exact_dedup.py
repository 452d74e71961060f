"""Exact deduplication using composable polynomial fingerprints, verified byte for byte.

The hash of bytes ``b`` is the sum of ``b[i] * BASE**i`` modulo a prime, so that
``hash(x + y) = hash(x) + BASE**len(x) * hash(y)``. The chunks of a large document can therefore be
hashed by different tasks, shifted by their byte offsets, and summed in any order.
"""

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    equal_null,
    every,
    greatest,
    inline,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    struct,
    substring,
    transform,
)

from reelgauge.llm.documents import join_documents, select_unique_documents
from reelgauge.operators.joins import lookup_join
from reelgauge.scratch import materialize

HASH_BASE = 1_583_458_089
PRIMES = (2_147_483_647, 2_147_483_629)
CHUNK_BYTES = 1 << 16
# Up to this size, a chunk's sum cannot overflow 64 bits before the modulo is applied.
_MAX_CHUNK_BYTES = 1 << 24


def collapse_white_space(text: Column) -> Column:
    """Replace every run of ASCII whitespace with a single space."""
    return regexp_replace(text, r"[ \t-\r](?:[ \t-\r]+|(?<! ))", " ")


def find_exact_duplicates(
    docs: DataFrame,
    *,
    normalize: Callable[[Column], Column] = collapse_white_space,
    chunk_bytes: int = CHUNK_BYTES,
    primes: Sequence[int] = PRIMES,
) -> DataFrame:
    """Group documents whose normalized texts are identical.

    Returns one row per document: ``doc_id``, ``keep_id`` (the smallest id in its group),
    ``group_size``, ``kept`` and ``fingerprint``. Null and empty texts form one group, duplicate
    ids count once using the text that sorts first, and rows with a null id are dropped.

    To guard against hash collisions, documents that share a fingerprint are compared chunk by chunk
    with the one that has the smallest id. Any that differ are compared with each other in the next
    pass.
    """
    docs = select_unique_documents(docs)
    fingerprints = materialize(
        _compute_fingerprints(docs, normalize, chunk_bytes, primes)
    )
    verified_dfs, unresolved = [], fingerprints
    while not verified_dfs or not unresolved.isEmpty():
        candidates = join_documents(docs, _filter_shared_fingerprints(unresolved))
        compared = materialize(
            _compare(
                materialize(_split_into_chunks(candidates, normalize, chunk_bytes))
            )
        )
        verified_dfs.append(compared.filter("equal").select("doc_id", "keep_id"))
        unresolved = compared.filter("NOT equal").select("doc_id", "fingerprint")

    duplicates = reduce(DataFrame.union, verified_dfs)
    group_sizes = materialize(
        duplicates.groupBy("keep_id").agg(count("*").alias("group_size"))
    )
    keep_id = coalesce("keep_id", "doc_id")
    return fingerprints.join(
        lookup_join(duplicates, group_sizes, ["keep_id"]), "doc_id", "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        "fingerprint",
    )


def compute_fingerprints(
    docs: DataFrame,
    *,
    normalize: Callable[[Column], Column] = collapse_white_space,
    chunk_bytes: int = CHUNK_BYTES,
    primes: Sequence[int] = PRIMES,
) -> DataFrame:
    """Return a ``fingerprint`` per ``doc_id``: the byte length and one hash per prime, in hex.

    The fingerprint does not depend on ``chunk_bytes``. Single-chunk documents are hashed without
    shuffling their text; the chunks of longer ones are repartitioned across the cluster first.
    """
    return _compute_fingerprints(
        select_unique_documents(docs), normalize, chunk_bytes, primes
    )


def _compute_fingerprints(
    docs: DataFrame,
    normalize: Callable[[Column], Column],
    chunk_bytes: int,
    primes: Sequence[int],
) -> DataFrame:
    if not 0 < chunk_bytes <= _MAX_CHUNK_BYTES or max(primes) >= 1 << 31:
        raise ValueError(
            "chunks must hold 1 byte to 16 MiB, and primes must be below 2**31"
        )
    is_long = octet_length("text") > chunk_bytes
    hash_chunk = _make_chunk_hasher(chunk_bytes, primes)
    short_hashes, long_hashes = (
        chunks.select(
            "doc_id", "length", "offset", hash_chunk("chunk", "offset").alias("hashes")
        )
        for chunks in (
            _split_into_chunks(docs.filter(~is_long), normalize, chunk_bytes),
            _split_into_chunks(
                docs.filter(is_long), normalize, chunk_bytes
            ).repartition("doc_id", "offset"),
        )
    )
    hash_sums = [
        F.hex(F.sum(col("hashes")[i]) % prime) for i, prime in enumerate(primes)
    ]
    fingerprint = concat_ws("-", F.hex(F.max("length")), *hash_sums)
    return (
        short_hashes.union(long_hashes)
        .groupBy("doc_id")
        .agg(fingerprint.alias("fingerprint"))
    )


def _split_into_chunks(
    docs: DataFrame, normalize: Callable[[Column], Column], chunk_bytes: int
) -> DataFrame:
    """Explode ``text`` into (``length``, ``offset``, ``chunk``) rows; empty text yields one row."""
    other_cols = [name for name in docs.columns if name != "text"]
    length = F.length("bytes")
    chunks = transform(
        sequence(lit(0), greatest(length - 1, lit(0)), lit(chunk_bytes)),
        lambda offset: struct(
            length.alias("length"),
            offset.alias("offset"),
            substring("bytes", offset + 1, chunk_bytes).alias("chunk"),
        ),
    )
    encoded = docs.select(
        *other_cols, normalize(col("text")).cast("binary").alias("bytes")
    )
    return encoded.select(*other_cols, inline(chunks))


def _make_chunk_hasher(
    chunk_bytes: int, primes: Sequence[int]
) -> Callable[..., Column]:
    """Build an Arrow UDF that maps (chunk, offset) to one hash per prime, shifted by the offset."""
    moduli = np.array(primes)[:, None]

    def hash_chunks(chunks: pa.Array, offsets: pa.Array) -> pa.Array:
        powers = np.ones_like(moduli)
        while powers.shape[1] < chunk_bytes:
            powers = np.hstack(
                [powers, powers * (powers[:, -1:] * HASH_BASE % moduli) % moduli]
            )
        hashes = []
        for chunk, offset in zip(chunks, offsets.to_pylist()):
            byte_values = np.frombuffer(chunk.as_py(), np.uint8)
            sums = (powers[:, : len(byte_values)] @ byte_values).tolist()
            hashes.append(
                [
                    total * pow(HASH_BASE, offset, p) % p
                    for total, p in zip(sums, primes)
                ]
            )
        return pa.array(hashes, pa.list_(pa.int64()))

    return arrow_udf(hash_chunks, "array<bigint>")


def _filter_shared_fingerprints(fingerprints: DataFrame) -> DataFrame:
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("size")
    )
    return lookup_join(
        fingerprints,
        materialize(groups.filter("size > 1").drop("size")),
        ["fingerprint"],
    )


def _compare(chunks: DataFrame) -> DataFrame:
    """Compare each document with its ``keep_id`` document chunk by chunk to compute ``equal``."""
    is_canonical = col("doc_id") == col("keep_id")
    canonical_chunks = chunks.filter(is_canonical).select(
        "keep_id", "offset", col("chunk").alias("original")
    )
    return (
        lookup_join(
            chunks, canonical_chunks.hint("merge"), ["keep_id", "offset"], "left"
        )
        .groupBy("doc_id", "fingerprint", "keep_id")
        .agg(every(is_canonical | equal_null("chunk", "original")).alias("equal"))
    )
