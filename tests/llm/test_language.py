import random
from itertools import pairwise, product

import numpy as np
import pytest

from reelgauge.llm import arrays
from reelgauge.llm.language import fit_language_model, identify_language, viterbi
from tests.llm.corpus import documents, make_edge_case_documents, prose

# Synthetic languages: two have overlapping Latin alphabets, and only one uses Cyrillic.
ALPHABETS = {"north": "aaabcdeefghk", "south": "aeiioomnpprs", "east": "абвгдежзик"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (n, prose(rng, 150, ALPHABETS[lang]), lang)
        for n, lang in enumerate([*ALPHABETS] * 30)
    ]
    return fit_language_model(
        documents(spark, [*rows, (98, "unlabelled", None), (99, None, "north")])
    )


def predict_languages(spark, model, texts, **options):
    predictions = documents(spark, texts).select(
        "doc_id", identify_language("text", model, **options)
    )
    return [result for _, result in sorted(predictions.collect())]


@pytest.mark.parametrize("piece_items", [1, 2, 250])
@pytest.mark.parametrize("seed", range(20))
def test_viterbi_finds_highest_scoring_path(seed, piece_items, monkeypatch):
    monkeypatch.setattr(arrays, "_PIECE_ITEMS", piece_items)
    rng = np.random.default_rng(seed)
    lengths = np.array([4, 0, 6, 1, 5])
    penalty = rng.uniform(0, 2)
    scores = rng.normal(size=(3, lengths.sum()))
    labels = viterbi(scores, lengths, penalty)

    def score_path(path, start):
        emission_score = sum(scores[label, start + i] for i, label in enumerate(path))
        return emission_score - penalty * sum(a != b for a, b in pairwise(path))

    for start, end in pairwise([0, *np.cumsum(lengths)]):
        best_score = max(
            score_path(path, start) for path in product(range(3), repeat=end - start)
        )
        assert score_path(labels[start:end], start) == pytest.approx(best_score)


def test_recurrence_with_unbounded_history_is_solved_exactly_in_linear_time():
    lengths = np.array([9_000, 0, 1, 251, 252])
    batch_sizes = []
    values = np.random.default_rng(1).integers(1, 9, size=(2, lengths.sum()))

    def add(totals, indices):
        batch_sizes.append(len(indices))
        return totals + values[:, indices]

    expected = [part.cumsum(axis=1) for part in np.hsplit(values, lengths.cumsum())]
    assert (arrays.solve_recurrence(values, lengths, add) == np.hstack(expected)).all()
    assert sum(batch_sizes) <= 4 * lengths.sum()


def test_viterbi_propagates_evidence_from_either_end_of_long_sequence():
    for evidence_pos in (0, -1):
        scores = np.zeros((3, 5_000))
        scores[2, evidence_pos] = 1
        assert (viterbi(scores, np.array([5_000]), 12.0) == 2).all()


def test_identifies_short_unseen_texts(spark, model):
    rng = random.Random(2)
    languages = [*ALPHABETS] * 40
    predictions = predict_languages(
        spark, model, [prose(rng, 4, ALPHABETS[lang]).upper() for lang in languages]
    )
    assert [result.lang for result in predictions] == languages


def test_spans_split_at_language_switches(spark, model):
    rng = random.Random(3)
    word_counts = {"north": 20, "east": 10, "south": 40_000}
    segments = [
        (lang, prose(rng, n_words, ALPHABETS[lang]))
        for lang, n_words in word_counts.items()
    ]
    text = "😀 " + ". ".join(segment for _, segment in segments)
    (prediction,) = predict_languages(spark, model, [text])
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.spans
    ] == segments
    assert prediction.lang == "south" and 0.99 < prediction.score < 1


def test_switch_penalty_suppresses_loanword_span(spark, model):
    rng = random.Random(4)
    text = f"{prose(rng, 9, ALPHABETS['north'])} pomoris {prose(rng, 9, ALPHABETS['north'])}"
    assert len(predict_languages(spark, model, [text])[0].spans) == 1
    assert (
        len(predict_languages(spark, model, [text], switch_penalty=1.0)[0].spans) == 3
    )


def test_falls_back_to_script_for_unseen_letters(spark, model):
    known_script, unknown_script = predict_languages(spark, model, ["эюя щъы", "λόγος"])
    assert (known_script.lang, known_script.score) == ("east", 1.0)
    assert unknown_script.lang in ALPHABETS


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = predict_languages(spark, model, [None, "", "12 + 3 😀", "\u0301"])
    assert [tuple(result) for result in predictions] == [("und", 0.0, [])] * 4


def test_supports_many_languages_and_breaks_ties_alphabetically(spark):
    texts = [prose(random.Random(seed), 30) for seed in range(260)]
    rows = [(doc_id, text, f"l{doc_id}") for doc_id, text in enumerate(texts)]
    model = fit_language_model(documents(spark, [*rows, (999, texts[7], "a twin")]))
    predictions = predict_languages(spark, model, [texts[259], texts[7]])
    assert [result.lang for result in predictions] == ["l259", "a twin"]


def test_handles_edge_case_and_empty_tables(spark):
    docs = make_edge_case_documents(spark)
    actual = dict(
        docs.select(
            "doc_id", identify_language("text", fit_language_model(docs)).lang
        ).collect()
    )
    assert actual == {
        1: "en",
        2: "en",
        3: "und",
        4: "und",
        5: "und",
        6: "en",
        -7: "de",
        None: "en",
    }
    assert (
        predict_languages(spark, fit_language_model(documents(spark, [])), ["words"])[
            0
        ].lang
        == "und"
    )
