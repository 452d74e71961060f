"""Shared helpers for document operators: preparing input and joining results back to documents."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    conv,
    explode,
    lit,
    make_valid_utf8,
    min_by,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    to_json,
    xxhash64,
)

from reelgauge.functions.expressions import quoted
from reelgauge.scratch import materialize

# The Bloom filter is stored in pages the size of a Spark bitmap and is capped at 32 MiB.
_BLOOM_PAGE_BITS = 32_768
_BLOOM_MAX_PAGES = 8_192
_BLOOM_BITS_PER_ID = 16
_BLOOM_NUM_HASHES = 4


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, sanitized ``text`` and ``extra_cols`` from rows with a non-null id."""
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint").alias("doc_id"),
        sanitize_text("text").alias("text"),
        *extra_cols,
    )


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a struct named ``row`` to avoid collisions with operator columns."""
    return struct(*map(quoted, df.columns)).alias("row")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate on ``doc_id``, keeping the row whose text sorts first.

    Duplicates are detected from the ids alone, so text of unique documents is rarely shuffled.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = materialize(docs.groupBy("doc_id").count().filter("count > 1"))
    if duplicate_ids.isEmpty():
        return docs
    row = pack_row(docs)
    maybe_duplicate = bloom_might_contain(duplicate_ids, "doc_id")
    first_row = min_by(row, struct(sanitize_text("text"), xxhash64(to_json(row))))
    deduplicated = (
        docs.filter(maybe_duplicate)
        .groupBy("doc_id")
        .agg(first_row.alias("row"))
        .select("row.*")
    )
    return docs.filter(~maybe_duplicate).union(deduplicated)


def select_unique_documents(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Apply :func:`select_id_and_text`, then :func:`deduplicate_by_id`."""
    return deduplicate_by_id(select_id_and_text(docs, *extra_cols))


def uniform(key: Column | str, seed: int) -> Column:
    """Hash the key and seed to a uniform value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(2**53)


def join_documents(docs: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join documents to ``right`` on ``doc_id`` with an 'inner', 'left' or 'anti' join.

    Text dominates the shuffle size, so a Bloom filter on the ids in ``right`` lets documents that
    cannot match bypass the join.
    """
    if how not in ("inner", "left", "anti"):
        raise ValueError(f"documents cannot be joined with type {how!r}")
    right = materialize(right)
    may_match = bloom_might_contain(right, "doc_id")
    # Force a sort-merge join: materialized ids compress so well that Spark would underestimate
    # their size and broadcast them.
    joined = docs.filter(may_match).join(right.hint("merge"), "doc_id", how)
    if how == "inner":
        return joined
    return docs.filter(~may_match).unionByName(joined, allowMissingColumns=True)


def bloom_might_contain(df: DataFrame, key: str) -> Column:
    """Return a Bloom filter predicate for whether the integer column ``key`` has a match in ``df``.

    ``df`` should be materialized. There are no false negatives and few false positives, but the
    filter size is capped, so the false positive rate rises beyond tens of millions of values. All
    bits of a value fall in one 32-bit word, so each lookup is a single read.
    """
    num_pages = min(
        df.count() * _BLOOM_BITS_PER_ID // _BLOOM_PAGE_BITS + 1, _BLOOM_MAX_PAGES
    )
    page, word, *bits = (
        pmod(F.hash(lit(seed), col(key).cast("bigint")), lit(size))
        for seed, size in enumerate(
            [num_pages, _BLOOM_PAGE_BITS // 32, *[32] * _BLOOM_NUM_HASHES]
        )
    )
    # Swap the byte order: bitmaps are little-endian, but the word is parsed as big-endian below.
    positions = array(*(word * 32 + bit.bitwiseXOR(24) for bit in bits))
    all_pages = df.sparkSession.range(num_pages, numPartitions=1).select(
        "id", lit(None)
    )
    bitmaps = (
        df.select(page.alias("page"), explode(positions).alias("position"))
        .union(all_pages)
        .groupBy("page")
        .agg(bitmap_construct_agg("position").alias("bitmap"))
        .agg(sort_array(collect_list(struct("page", "bitmap")))["bitmap"])
        .scalar()
    )
    stored_word = conv(F.hex(substring(bitmaps[page], word * 4 + 1, 4)), 16, 10).cast(
        "bigint"
    )
    masks = (call_function("shiftleft", lit(1).cast("bigint"), bit) for bit in bits)
    return (
        bitwise_not(stored_word).bitwiseAND(reduce(lambda a, b: a.bitwiseOR(b), masks))
        == 0
    )
