"""Test the source divergence report against a brute-force, per-term reference."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from reelgauge.llm import source_divergence
from reelgauge.llm.source_divergence import (
    SourceProfiles,
    VocabularyConfig,
    build_divergence_report,
)
from reelgauge.session import GROUP_LIMIT_SETTING, session_settings
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def brute_force_divergence(rows, vocab_config=VocabularyConfig(), top_terms=200):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    report = []
    for _, text, lang, source in rows:
        terms = re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        counts[lang or ""][(source or "").encode()].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_shares(term_counts, vocab):
        smoothed = {term: term_counts[term] + vocab_config.smoothing for term in vocab}
        total = sum(smoothed.values())
        return {term: 1 + 10**9 * count // total for term, count in smoothed.items()}

    for lang, by_source in counts.items():
        vocab = [
            term
            for term, n in doc_freqs[lang].items()
            if n >= vocab_config.least_documents
        ]
        source_shares = {
            source: compute_shares(term_counts, vocab)
            for source, term_counts in by_source.items()
        }
        lang_shares = compute_shares(sum(by_source.values(), Counter()), vocab)
        for source, p in source_shares.items():
            pairs = [
                (
                    -sum((p[term] - q[term]) ** 2 // q[term] for term in vocab),
                    other_source,
                )
                for other_source, q in source_shares.items()
                if other_source != source
            ]
            terms = [
                (-((p[term] - q) ** 2 // q), term)
                for term, q in lang_shares.items()
                if by_source[source][term] and p[term] > q
            ]
            for part, items in (
                ("pair", sorted(pairs)),
                ("term", sorted(terms)[:top_terms]),
            ):
                report += [
                    (lang, source.decode(), part, item.decode(), -value, rank)
                    for rank, (value, item) in enumerate(items, 1)
                ]
    return report


def generate_skewed_rows(seed, num_rows):
    rng = random.Random(seed)
    words = prose(rng, 300, "abcÉ😀Z").split()
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    sources = ["hot"] * 5 + ["Z", "a", "é", "￿", "😀", "b", "c"]
    return [
        (n, rng.choice(" 1_-").join(rng.choices(words, weights, k=rng.randint(0, 90))))
        + (rng.choice(["en", "en", "fr"]), rng.choice(sources))
        for n in range(num_rows)
    ]


def test_two_source_report_matches_hand_computed_values(spark):
    rows = [
        (1, "a A b", "en", "x"),
        (2, "a,b", "en", "x"),
        (3, "a b9b b rare", "en", "y"),
    ]
    # Smoothed shares of a and b: 4/7 and 3/7 in x, 2/6 and 4/6 in y, 5/11 and 6/11 language-wide.
    x = (571428572, 428571429)
    y = (333333334, 666666667)
    lang = (454545455, 545454546)
    expected = [
        ("en", "x", "pair", "y", sum((p - q) ** 2 // q for p, q in zip(x, y)), 1),
        ("en", "y", "pair", "x", sum((p - q) ** 2 // q for p, q in zip(y, x)), 1),
        ("en", "x", "term", "a", (x[0] - lang[0]) ** 2 // lang[0], 1),
        ("en", "y", "term", "b", (y[1] - lang[1]) ** 2 // lang[1], 1),
    ]
    assert_same_rows(build_divergence_report(documents(spark, rows)), expected)


def test_report_matches_brute_force(spark, either_plan):
    rows = generate_skewed_rows(1, 300)
    vocab_config = VocabularyConfig(least_documents=4, smoothing=2)
    actual = build_divergence_report(documents(spark, rows), vocab_config, top_terms=9)
    assert_same_rows(actual, brute_force_divergence(rows, vocab_config, top_terms=9))


def test_pair_divergences_are_independent_of_block_size(spark):
    rows = generate_skewed_rows(2, 150) + [(-1, "123", "en", "no terms")]
    expected = [
        (*row[:2], *row[3:5])
        for row in brute_force_divergence(rows)
        if row[2] == "pair"
    ]
    with session_settings(spark, {GROUP_LIMIT_SETTING: "100"}):
        profiles = SourceProfiles(documents(spark, rows))
    for block_sources in (1, 2, 4, 9):
        assert_same_rows(profiles.pair_divergences(block_sources), expected)


def test_partial_joint_tables_sum_to_brute_force_counts():
    rng = np.random.default_rng(5)
    counts = rng.poisson(np.sort(rng.pareto(0.6, (9000, 1)), axis=0), (9000, 5))
    actual = Counter()
    for left, right, joint in source_divergence._iter_joint_tables(
        counts[:, :3], counts[:, 3:]
    ):
        for row, column in zip(*np.nonzero(joint)):
            cell = (
                left.groups[row],
                left.counts[row],
                right.groups[column],
                right.counts[column],
            )
            actual[cell] += joint[row, column]
    cells = (
        (i, term[i], j, term[3 + j])
        for term in counts
        for i in range(3)
        for j in range(2)
    )
    assert actual == Counter(cells)


def test_shares_are_exact_when_product_exceeds_64_bits(spark):
    count, mass = 3 * 10**13 - 1, 9 * 10**13 + 1
    expected = 1 + 10**9 * (count + 1) // mass
    assert source_divergence._compute_smoothed_shares(
        np.array([count]), np.array([mass]), 1
    ).tolist() == [expected]
    df = spark.range(1).select(lit(count).alias("count"), lit(mass).alias("mass"))
    assert (
        df.select(source_divergence._share("count", "mass", 1)).first()[0] == expected
    )


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows() + [
        (20, "tie tied", None, source) for source in (None, "", "b", "c")
    ]
    rows += [(30, "only once", "no kept terms", source) for source in "ab"]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn("term", lit(0))
    assert_same_rows(build_divergence_report(docs), brute_force_divergence(rows))


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None, None)]], ids=["no rows", "one empty row"]
)
def test_empty_input_produces_empty_report(spark, rows):
    assert build_divergence_report(documents(spark, rows)).isEmpty()
