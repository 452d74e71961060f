import random

import numpy as np
import pytest

from reelgauge.llm import decontamination
from reelgauge.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
    remove_contaminated,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
)
from tests.support import make_df

BENCHMARK_SCHEMA = "item_id long, text string"


def substring_edit_distance(passage, text):
    """Return the edit distance to the closest substring, using the full alignment matrix."""
    row = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (passage_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def brute_force_similarity(item, text, min_chars, error_rate):
    """Return the best similarity of any item substring, using unbanded alignment.

    Only substrings within ``error_rate`` that have at least ``min_chars`` characters (or span
    the whole item) are considered.
    """
    text_chars = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    rows, best = np.zeros((0, len(offsets)), int), 0
    for item_char in item:
        prev_rows = np.vstack([rows, np.zeros_like(offsets)])
        rows = prev_rows + 1
        rows[:, 1:] = np.minimum(
            rows[:, 1:], prev_rows[:, :-1] + (text_chars != item_char)
        )
        rows = np.minimum.accumulate(rows - offsets, axis=1) + offsets
        edits = rows.min(axis=1)
        lengths = np.arange(len(rows), 0, -1)
        is_match = (lengths >= min(min_chars, len(item))) & (
            edits <= lengths * error_rate + 1e-9
        )
        best = (1 - edits / lengths)[is_match].max(initial=best)
    return best


def apply_random_edits(rng, text, n_edits, alphabet="abcd"):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def test_matches_equal_full_alignment(spark):
    rng = random.Random(1)

    def random_string(min_length, max_length):
        return "".join(rng.choices("abcd", k=rng.randint(min_length, max_length)))

    items = [random_string(30, 60) for _ in range(6)]
    texts = [
        rng.choice(["", random_string(0, 40)])
        + apply_random_edits(rng, rng.choice(items), rng.randint(0, 22))
        + rng.choice(["", random_string(0, 40)])
        for _ in range(200)
    ]
    expected = {
        (doc_id, item_id): pytest.approx(1 - edits / len(item))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := substring_edit_distance(item, text)) <= len(item) * 0.15
    }
    benchmark = make_df(spark, BENCHMARK_SCHEMA, enumerate(items))
    matches = find_benchmark_matches(
        documents(spark, texts),
        benchmark,
        error_rate=0.15,
        gram_size=4,
        passages_per_scan=3,
    )
    best_matches = matches.groupBy("doc_id", "item_id").max("similarity").collect()
    assert 50 < len(expected) < 180
    assert {
        (doc_id, item_id): similarity for doc_id, item_id, similarity in best_matches
    } == expected


def test_finds_partial_quote_at_every_offset(spark):
    rng = random.Random(4)
    items = [
        "".join(rng.choices("abcdefghijklm", k=size)) for size in (197, 330, 1_050)
    ]
    quotes = [
        (item_id, item[start : start + 100])
        for item_id, item in enumerate(items)
        for start in range(len(item) - 99)
    ]
    texts = [
        f"{'x' * 30}{quote[:size]}{'y' * 30}"
        for size in (100, 89)
        for _, quote in quotes
    ]
    matches = find_benchmark_matches(
        documents(spark, texts), make_df(spark, BENCHMARK_SCHEMA, enumerate(items))
    )
    expected = [
        (doc_id, item_id, 30, 130, 1.0, False)
        for doc_id, (item_id, _) in enumerate(quotes)
    ]
    assert sorted(map(tuple, matches.collect())) == expected


@pytest.mark.parametrize(("least", "rate", "gram_size"), [(100, 0.1, 8), (30, 0.15, 4)])
def test_edited_partial_quotes_match_brute_force(spark, least, rate, gram_size):
    rng = random.Random(5)
    item = "".join(rng.choices("abcd", k=260))
    texts = []
    # Generate a synthetic quote at every offset, with random edits and random padding.
    for start in range(len(item) - least + 1):
        quote = item[start : start + rng.randint(least - 10, 3 * least)]
        prefix, suffix = (
            "".join(rng.choices("abcd", k=rng.choice([0, 25]))) for _ in range(2)
        )
        n_edits = rng.randint(0, int(len(quote) * rate * 4))
        texts.append(prefix + apply_random_edits(rng, quote, n_edits) + suffix)
    expected = {
        doc_id: pytest.approx(similarity)
        for doc_id, text in enumerate(texts)
        if (similarity := brute_force_similarity(item, text, least, rate))
    }
    docs = documents(spark, texts)
    benchmark = make_df(spark, BENCHMARK_SCHEMA, [(0, item)])
    options = {"error_rate": rate, "gram_size": gram_size, "passage_chars": least}
    best_matches = (
        find_benchmark_matches(docs, benchmark, **options)
        .groupBy("doc_id")
        .max("similarity")
    )
    assert 50 < len(expected) < len(texts)
    assert dict(best_matches.collect()) == expected


def test_matches_long_passage_with_all_edits_in_the_middle():
    item = "".join(random.Random(6).choices("abcdefghijklm", k=150))
    # Place the synthetic edits so that every 100-character substring contains all of them.
    texts = [item[:67] + "x" * n_edits + item[67 + n_edits :] for n_edits in (15, 16)]
    index = decontamination._PassageIndex({item: 1}, 8, 0.1)
    assert index.search(texts) == [[(1, 0, 150, 0.9)], []]


def test_span_offsets_refer_to_original_text(spark):
    rng = random.Random(2)
    item = prose(rng, 90)
    reformatted = item.upper().replace(" ", "!!\n ")
    texts = [
        f"😀 ... {reformatted} ?",
        f"{prose(rng, 30)} {item[:230]} {prose(rng, 30)}",
        item[:50],
    ]
    docs = documents(spark, texts)
    matches = find_benchmark_matches(
        docs, make_df(spark, BENCHMARK_SCHEMA, [(9, item)])
    )
    report = collect_by_id(build_contamination_report(docs, matches))
    (full_match,) = report[0].matches
    assert (
        texts[0][full_match.start : full_match.end],
        full_match.item_id,
        full_match.similarity,
    ) == (reformatted, 9, 1.0)
    assert [report[n].contaminated for n in range(3)] == [True, True, False]


def test_finds_matches_across_window_boundaries_and_hit_batches(monkeypatch):
    monkeypatch.setattr(decontamination, "_WINDOW_CHARS", 256)
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 10)
    item = prose(random.Random(3), 10)
    index = decontamination._PassageIndex({item: 1, "z" * 40: 2}, 8, 0.1)
    for start in range(0, 300, 7):
        text = "x" * start + item + "y" * 99
        assert index.search([text]) == [[(1, start, start + len(item), 1.0)]]
    assert index.search(["z" * 3000])[0][0][0] == 2
    assert index.search([item[:25], item[25:]]) == [[], []]


def test_short_items_are_matched_and_optionally_count_as_contamination(spark):
    # Synthetic questions and answers.
    chinese = "世界上海拔最高的淡水湖位于哪一个国家呢"
    japanese = "日本の首都はどこ"
    long_item = "Which river flows through the most countries?"
    items = [
        f"{chinese}？",
        japanese,
        "Who wrote Hamlet?",
        long_item,
        "yes",
        "北京",
        "?!",
        None,
    ]
    texts = [
        f"请问{chinese}我不知道",
        f"問{japanese}ですか",
        f"😀 WHO wrote -- Hamlet? {long_item}",
        "x" * 65_530 + " who wrote hamlet",
        "yes 北京 eyes, Avogadro constant",
        "who wrate hamlet, but not who wrate hemlet",
        "",
    ]
    docs = documents(spark, texts)
    benchmark = make_df(
        spark, BENCHMARK_SCHEMA, enumerate([*items, "Avogadro constant"])
    )
    matches = find_benchmark_matches(docs, benchmark)
    assert sorted(map(tuple, matches.collect())) == [
        (0, 0, 2, 21, 1.0, False),
        (1, 1, 1, 9, 1.0, False),
        (2, 2, 2, 21, 1.0, False),
        (2, 3, 23, 67, 1.0, False),
        (3, 2, 65_531, 65_547, 1.0, False),
        (4, 4, 0, 3, 1.0, True),
        (4, 5, 4, 6, 1.0, True),
        (4, 8, 13, 30, 1.0, True),
        (5, 2, 0, 16, 15 / 16, False),
    ]
    for short_items_count, clean_ids in ((False, [4, 6]), (True, [6])):
        options = {"short_items_count": short_items_count}
        assert (
            sorted(collect_by_id(remove_contaminated(docs, matches, **options)))
            == clean_ids
        )
        report = build_contamination_report(docs, matches, **options)
        assert sorted(collect_by_id(report.filter("NOT contaminated"))) == clean_ids


@pytest.mark.parametrize("passages_per_scan", [1, 100])
def test_overlapping_items_match_once_regardless_of_scan_count(
    spark, passages_per_scan
):
    item = prose(random.Random(8), 250)
    benchmark = make_df(
        spark, BENCHMARK_SCHEMA, [(10, item), (11, item), (11, item), (12, item[:41])]
    )
    docs = documents(spark, [f"123 {item} 456"])
    matches = find_benchmark_matches(
        docs, benchmark, passages_per_scan=passages_per_scan
    )
    match_lengths = {10: len(item), 11: len(item), 12: len(item[:41].strip())}
    expected = [
        (0, item_id, 4, 4 + length, 1.0, False)
        for item_id, length in match_lengths.items()
    ]
    assert sorted(map(tuple, matches.collect())) == expected


def test_handles_edge_case_and_empty_tables(spark):
    docs = make_edge_case_documents(spark)
    suffix = make_edge_case_rows()[6][1][-150:]
    items = [(1, None), (2, ""), (3, "ab"), (None, suffix), (None, suffix)]
    matches = find_benchmark_matches(docs, make_df(spark, BENCHMARK_SCHEMA, items))
    assert list(
        collect_by_id(build_contamination_report(docs, matches).filter("contaminated"))
    ) == [6]
    clean_df = remove_contaminated(docs, matches)
    assert clean_df.columns == docs.columns and clean_df.count() == docs.count() - 1
    assert find_benchmark_matches(docs, make_df(spark, BENCHMARK_SCHEMA, [])).isEmpty()
    assert find_benchmark_matches(
        documents(spark, []), make_df(spark, BENCHMARK_SCHEMA, items)
    ).isEmpty()
