"""Test the Hamming index, shingle sets and near-duplicate components against brute force."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from reelgauge.llm import minhash_dedup, queries
from reelgauge.llm.hamming_index import HammingIndex, assign_candidate_cells
from reelgauge.llm.minhash_dedup import (
    MinHashConfig,
    find_duplicate_components,
    keep_one_per_component,
)
from reelgauge.llm.recipe import read_corpus_table
from reelgauge.llm.shingles import (
    ShingleSets,
    compute_minhash_signatures,
    compute_shingle_hashes,
)
from tests.llm.corpus import documents, make_edge_case_documents, prose
from tests.support import assert_same_rows, make_df

BIGRAM_SETTINGS = MinHashConfig(shingle_words=2)


def make_shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_dedup(texts, settings):
    sets = {
        doc_id: make_shingles(text, settings.shingle_words)
        for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in sets}
    for (left_id, left_set), (right_id, right_set) in combinations(sets.items(), 2):
        min_size, max_size = sorted([len(left_set), len(right_set)])
        if min_size and 100 * min_size >= settings.percent * max_size:
            overlap = len(left_set & right_set)
            if 100 * overlap >= settings.percent * (min_size + max_size - overlap):
                merged = components[left_id] | components[right_id]
                components.update(dict.fromkeys(merged, merged))
    return [
        (d, len(sets[d]), min(components[d]), min(components[d]) == d) for d in sets
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = prose(rng, 1)
    return " ".join(words)


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_all_error_patterns_within_distance_share_a_key(chunk_errors):
    index = HammingIndex(symbols=13, distance=5, chunk_errors=chunk_errors)
    patterns = (np.arange(2**13)[:, None] >> np.arange(13) & 1).astype(np.uint8)
    keys = index.keys(patterns)
    shares_a_key = (keys == keys[0]).any(axis=1)
    assert shares_a_key[patterns.sum(axis=1) <= 5].all()
    min_errors = np.min(
        [patterns[:, chunk].sum(axis=1) for chunk in index.chunks()], axis=0
    )
    assert (shares_a_key == (min_errors <= chunk_errors)).all()


def test_signatures_with_evenly_spread_errors_share_a_cell(spark, either_plan):
    index = BIGRAM_SETTINGS.index()
    rng = np.random.default_rng(3)
    signatures = rng.integers(
        0, 256, (2 * len(index.chunks()), index.symbols), dtype=np.uint8
    )
    for matching_chunk in range(len(index.chunks())):
        perturbed = signatures[2 * matching_chunk + 1]
        perturbed[:] = signatures[2 * matching_chunk]
        for chunk_index, positions in enumerate(index.chunks()):
            perturbed[
                rng.choice(
                    positions, 1 if chunk_index == matching_chunk else 2, replace=False
                )
            ] ^= 1
    assert (signatures[0] != signatures[1]).sum() >= index.distance
    signatures_df = make_df(
        spark, "text_id long, signature binary", enumerate(map(bytes, signatures))
    )
    expected = [
        (text_id, text_id - text_id % 2, 1) for text_id in range(len(signatures))
    ]
    assert_same_rows(assign_candidate_cells(signatures_df, index), expected)


def test_rejects_distance_too_large_to_filter_candidates():
    with pytest.raises(ValueError, match="no symbol"):
        MinHashConfig(percent=1).index()


@pytest.mark.parametrize("size", [1, 2, 5])
def test_shingle_sets_are_exact(size):
    rng = random.Random(size)
    characters = "aAbÉé \t\n\x0b\x1c\xa0"
    texts = ["".join(rng.choices(characters, k=rng.randint(0, 30))) for _ in range(99)]
    actual = ShingleSets(texts, size)
    expected = [make_shingles(text, size) for text in texts]
    hashes = compute_shingle_hashes(texts, size)
    assert actual.sizes.tolist() == list(map(len, expected)) == list(map(len, hashes))
    non_empty_rows = np.flatnonzero(actual.sizes)
    for row in non_empty_rows:
        overlaps = [len(expected[row] & expected[other]) for other in non_empty_rows]
        assert actual.common(row, non_empty_rows).tolist() == overlaps
        assert (
            hashes[row].tolist()
            == compute_shingle_hashes([texts[row]], size)[0].tolist()
        )


@pytest.mark.parametrize("bits", [2, 8])
def test_signature_distances_at_threshold_are_binomial(bits):
    hashes = np.random.default_rng(1).integers(0, 2**64, (3000, 50), dtype=np.uint64)
    left, right = (
        compute_minhash_signatures(list(s), 192, bits)
        for s in (hashes[:, :45], hashes[:, 5:])
    )
    distances = (left != right).sum(axis=1)
    mismatch_prob = 0.2 * (1 - 0.5**bits)
    assert left.max() == 2**bits - 1
    assert distances.mean() == pytest.approx(192 * mismatch_prob, rel=0.02)
    assert distances.var() == pytest.approx(
        192 * mismatch_prob * (1 - mismatch_prob), rel=0.1
    )
    assert distances.max() <= MinHashConfig(bits=bits).index().distance


@pytest.mark.parametrize(
    "settings",
    [BIGRAM_SETTINGS, MinHashConfig(70, 3, bits=4, chunk_errors=2, part_texts=4)],
    ids=["usual", "small parts"],
)
def test_components_match_brute_force_near_threshold(spark, either_plan, settings):
    rng, texts = random.Random(2), []
    for cluster_size in [1] * 20 + [3] * 20 + [60]:
        original = prose(rng, 100)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 7))
            for _ in range(cluster_size)
        ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 4))
    rng.shuffle(texts)
    actual = find_duplicate_components(documents(spark, texts), settings)
    assert_same_rows(actual, brute_force_dedup(dict(enumerate(texts)), settings))


def test_links_pair_at_threshold_but_not_just_below(spark):
    words_at, words_below = ([f"{prefix}{n}" for n in range(101)] for prefix in "ab")
    texts = [
        *map(" ".join, [words_at, words_at[:81], words_below, words_below[:80]]),
        "One",
        "oNE",
        "É",
        "é",
    ]
    expected = [(100, 0), (80, 0), (100, 2), (79, 3), (1, 4), (1, 4), (1, 6), (1, 7)]
    actual = find_duplicate_components(
        documents(spark, texts), BIGRAM_SETTINGS
    ).orderBy("doc_id")
    assert [(row.n_shingles, row.component_id) for row in actual.collect()] == expected


def test_verification_cost_scales_linearly_with_cluster_size(spark, monkeypatch):
    rng = random.Random(4)
    candidate_counts = Counter()
    real_confirmed_links = minhash_dedup._confirmed_links
    original = prose(rng, 200)

    def spy_confirmed_links(candidates_df, *args):
        candidate_counts[cluster_size] += candidates_df.count()
        return real_confirmed_links(candidates_df, *args)

    monkeypatch.setattr(minhash_dedup, "_confirmed_links", spy_confirmed_links)
    for cluster_size in (400, 1600):
        docs = documents(
            spark, [apply_random_edits(rng, original, 4) for _ in range(cluster_size)]
        )
        settings = MinHashConfig(shingle_words=2, part_texts=32)
        assert find_duplicate_components(docs, settings).filter("kept").count() == 1
        assert candidate_counts[cluster_size] < 1.5 * cluster_size


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    texts = {
        row.doc_id: row.text for row in docs.filter("doc_id IS NOT NULL").collect()
    }
    assert_same_rows(
        find_duplicate_components(docs, BIGRAM_SETTINGS),
        brute_force_dedup(texts, BIGRAM_SETTINGS),
    )
    deduped_df = keep_one_per_component(docs, BIGRAM_SETTINGS)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [-7, 1, 3, 4, 5, 6]


@pytest.mark.parametrize("texts", [[], [None, "", " "]], ids=["no rows", "no words"])
def test_handles_empty_table_and_blank_texts(spark, texts):
    actual = find_duplicate_components(documents(spark, texts))
    assert_same_rows(
        actual, [(doc_id, 0, doc_id, True) for doc_id in range(len(texts))]
    )


def test_sample_documents_match_brute_force(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text")
    expected = brute_force_dedup(dict(docs.collect()), BIGRAM_SETTINGS)
    assert_same_rows(queries.near_duplicate_components(spark, sample_dir), expected)
