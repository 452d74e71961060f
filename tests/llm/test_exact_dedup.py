import random
import re

import pytest

from reelgauge.llm.exact_dedup import (
    HASH_BASE,
    PRIMES,
    find_exact_duplicates,
    compute_fingerprints,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
)
from tests.support import assert_same_rows


def brute_force_dedup(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            groups.setdefault(re.sub(r"[ \t-\r]+", " ", text or ""), set()).add(doc_id)
    return [
        (n, min(ids), len(ids), n == min(ids)) for ids in groups.values() for n in ids
    ]


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1 << 16])
def test_combined_chunk_hashes_equal_full_text_hash(spark, chunk_bytes):
    text = prose(random.Random(1), 60, "abcé😀")
    encoded = text.encode()
    hashes = [
        sum(byte * pow(HASH_BASE, i, p) for i, byte in enumerate(encoded)) % p
        for p in PRIMES
    ]
    (row,) = compute_fingerprints(
        documents(spark, [text]), chunk_bytes=chunk_bytes
    ).collect()
    assert row.fingerprint == "-".join(
        f"{value:X}" for value in [len(encoded), *hashes]
    )


def test_duplicate_groups_match_brute_force(spark, either_plan):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("aA \t\n\x0b\x0c\r\xa0", k=rng.randint(0, 4)))
        for _ in range(400)
    ]
    texts += ["a third of all rows"] * 200
    actual = find_exact_duplicates(documents(spark, texts), chunk_bytes=3)
    assert_same_rows(actual.drop("fingerprint"), brute_force_dedup(enumerate(texts)))


def test_resolves_fingerprint_collisions(spark):
    texts = [f"same start {letter}" for letter in "abcdef"] * 2
    actual = find_exact_duplicates(documents(spark, texts), chunk_bytes=4, primes=[2])
    assert actual.select("fingerprint").distinct().count() == 2
    assert_same_rows(actual.drop("fingerprint"), brute_force_dedup(enumerate(texts)))


def test_handles_edge_case_and_empty_tables(spark):
    actual = find_exact_duplicates(make_edge_case_documents(spark))
    assert_same_rows(
        actual.drop("fingerprint"), brute_force_dedup(make_edge_case_rows())
    )
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
