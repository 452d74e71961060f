import random
from itertools import combinations

import pytest

from reelgauge.llm.jaccard_join import (
    SimilarityConfig,
    remove_near_duplicates,
    find_similar_pairs,
    compute_similarity_classes,
)
from tests.llm.corpus import collect_by_id, documents, make_edge_case_documents, prose
from tests.support import assert_same_rows


def make_shingles(text):
    words = text.lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def jaccard(left, right):
    return len(left & right) / len(left | right)


@pytest.fixture(scope="module")
def texts():
    """Return edit chains around the threshold, a large near-duplicate cluster and duplicates."""
    rng = random.Random(1)

    def replace_random_word(text):
        words = text.split()
        words[rng.randrange(len(words))] = prose(rng, 1)
        return " ".join(words)

    texts = [prose(rng, rng.randint(35, 130)) for _ in range(25)]
    for _ in range(90):
        texts.append(replace_random_word(rng.choice(texts)))
    hot_text = prose(rng, 85)
    texts += (
        [replace_random_word(hot_text) for _ in range(70)]
        + [hot_text] * 90
        + rng.choices(texts, k=20)
    )
    texts += [f"{hot_text} {prose(rng, rng.randint(1, 12))}" for _ in range(40)]
    texts += [
        texts[0].upper().replace(" ", "\n "),
        "one two",
        "One  two",
        "one",
        "two one",
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("part_texts", [1024, 9])
def test_classes_and_links_match_brute_force(
    spark, large_data_plans, texts, part_texts
):
    sets = [make_shingles(text) for text in texts]
    adjacency = [
        [m for m, other in enumerate(sets) if jaccard(shingles, other) >= 0.8]
        for shingles in sets
    ]
    class_ids = list(range(len(texts)))
    for _ in texts:
        class_ids = [min(class_ids[m] for m in neighbours) for neighbours in adjacency]
    expected = [
        (
            n,
            class_ids[n],
            len(neighbours) - 1,
            len({sets[m] for m in neighbours}) - 1,
            sets.index(sets[n]),
        )
        for n, neighbours in enumerate(adjacency)
    ]
    actual = compute_similarity_classes(
        documents(spark, texts), SimilarityConfig(part_texts=part_texts)
    )
    assert_same_rows(actual.drop("kept"), expected)


def test_pairs_match_brute_force(spark, texts):
    sets = [make_shingles(text) for text in texts]
    canonical_ids = sorted({sets.index(shingles) for shingles in sets})
    scored_pairs = [
        (a, b, jaccard(sets[a], sets[b])) for a, b in combinations(canonical_ids, 2)
    ]
    pairs, members = find_similar_pairs(
        documents(spark, texts), SimilarityConfig(0.6, part_texts=16)
    )
    assert_same_rows(pairs, [pair for pair in scored_pairs if pair[2] >= 0.6])
    assert_same_rows(
        members, [(n, sets.index(shingles)) for n, shingles in enumerate(sets)]
    )


def test_keeps_first_document_of_each_class(spark, texts):
    docs = documents(spark, texts)
    config = SimilarityConfig(part_texts=9)
    canonical_ids = (
        compute_similarity_classes(docs, config).select("class_id").distinct()
    )
    assert_same_rows(
        remove_near_duplicates(docs, config).select("doc_id"), canonical_ids
    )


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9)]
)
def test_banding_uses_fewest_bands_for_target_recall(threshold, recall):
    bands, rows = SimilarityConfig(threshold, recall=recall).banding()
    band_miss_prob = 1 - threshold**rows
    assert bands * rows <= 192
    assert band_miss_prob**bands <= 1 - recall < band_miss_prob ** (bands - 1)


def test_handles_edge_case_and_empty_tables(spark):
    docs = make_edge_case_documents(spark)
    actual = {
        n: (row.class_id, row.n_links)
        for n, row in collect_by_id(compute_similarity_classes(docs)).items()
    }
    assert actual == {
        1: (1, 1),
        2: (1, 1),
        3: (3, 2),
        4: (3, 2),
        5: (3, 2),
        6: (6, 0),
        -7: (-7, 0),
    }
    deduped_df = remove_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and sorted(collect_by_id(deduped_df)) == [
        -7,
        1,
        3,
        6,
    ]
    assert compute_similarity_classes(documents(spark, [])).isEmpty()


def test_large_near_duplicate_cluster_is_counted_without_tile_comparisons(
    spark, monkeypatch
):
    def fail_if_called(*_):
        raise AssertionError("no tile should be needed")

    monkeypatch.setattr("reelgauge.llm.jaccard_join._summarize_links", fail_if_called)
    words = prose(random.Random(2), 150).split()
    near_duplicates = [
        " ".join([*words[: n % 150], str(n), *words[n % 150 + 1 :]])
        for n in range(5_000)
    ]
    actual = compute_similarity_classes(documents(spark, near_duplicates))
    assert_same_rows(actual.groupBy("class_id", "n_links").count(), [(0, 4_999, 5_000)])


def test_duplicate_id_uses_first_text_in_sort_order(spark):
    rng = random.Random(9)
    text_a = f"a {prose(rng, 60)}"
    text_z = f"z {prose(rng, 60)}"
    rows = [
        (1, text_z),
        (1, text_a),
        (2, f"{text_a} more"),
        (3, text_z),
        (4, f"{text_z} more"),
    ]
    deduped_df = remove_near_duplicates(documents(spark, rows))
    assert sorted(deduped_df.select("doc_id", "text").collect()) == [
        (1, text_a),
        (3, text_z),
    ]
