"""Tests for toxicity filtering. All insults and their obfuscated spellings are synthetic."""

import random
from itertools import product

import pytest

from reelgauge.llm.toxicity import (
    COMMON_INSULTS,
    THRESHOLD,
    Lexicon,
    fit_lexicon,
    normalize_texts,
    remove_toxic,
    toxicity_score,
)
from tests.llm.corpus import documents, make_edge_case_documents, prose
from tests.support import make_df

LABELS_SCHEMA = "doc_id long, toxic int"
LEXICON = Lexicon(
    {"idiot": 1.0, "trash": 0.5, "loser*": 1.0, "losers": 0.2, "shut up": 0.5},
    toxic_density=0.1,
    padding_words=0,
    length_exponent=1,
)


def scores(spark, lexicon, texts):
    scored_df = documents(spark, texts).select(
        "doc_id", toxicity_score("text", lexicon)
    )
    return [score for _, score in sorted(scored_df.collect())]


@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("You, IDIOT!!\n", "you idiot"),
        ("1d10t", "idiot"),
        ("іdіоt", "idiot"),
        ("ＩＤＩＯＴ 𝐢𝐝𝐢𝐨𝐭", "idiot idiot"),
        ("id\u200bi\u00adot", "idiot"),
        ("tr@$h trash$$$ $cum", "trash trash scum"),
        ("in 1907 for $5", "in 1907 for 5"),
        ("ídiot i\u0301diot Café 한글", "idiot idiot cafe 한글"),
        ("", ""),
    ],
)
def test_normalization_reverses_obfuscation(text, folded):
    assert normalize_texts(["before", text, "after"]) == ["before", folded, "after"]


def test_scores_reflect_weighted_term_density(spark):
    densities = {
        "what an 1d10t": 1 / 3,
        "idiot idiot, trash and more": 2.5 / 5,
        "idiotic trashy closer": 0,
        "you 1osers": 1 / 2,
        "you id!ot": 1 / 2,
        "stop!idiot": 1 / 2,
        "oh, shut\nup": 0.5 / 3,
        "the Trash-can is trash": 0.5 / 5,
        "": 0,
        None: 0,
    }
    expected = [
        1 - (1 - THRESHOLD) ** (density / 0.1) for density in densities.values()
    ]
    assert scores(spark, LEXICON, list(densities)) == pytest.approx(expected)


def test_scores_match_naive_scan(spark):
    rng = random.Random(3)
    words = "a ab abc abd b ba cab c".split()
    weights = {"ab": 0.3, "ab*": 0.2, "abc": 0.9, "b c": 0.6, "b": 0.1, "c a b*": 0.7}
    lexicon = Lexicon(
        weights, ["ab b", "a b c"], 0.1, padding_words=5, length_exponent=0.8
    )

    def matches(entry, tokens, pos):
        ngram = " ".join(tokens[pos : pos + len(entry.split())])
        return ngram.startswith(entry[:-1]) if entry.endswith("*") else ngram == entry

    def naive_score(tokens):
        exception_spans = [
            (pos, pos + len(phrase.split()))
            for phrase in lexicon.exceptions
            for pos in range(len(tokens))
            if matches(phrase, tokens, pos)
        ]

        def is_hit(entry, pos):
            in_exception = any(
                start <= pos <= end - len(entry.split())
                for start, end in exception_spans
            )
            return matches(entry, tokens, pos) and not in_exception

        total = sum(
            max(w * is_hit(e, pos) for e, w in weights.items())
            for pos in range(len(tokens))
        )
        return 1 - (1 - THRESHOLD) ** (total / (len(tokens) + 5) ** 0.8 / 0.1)

    token_lists = [rng.choices(words, k=rng.randint(0, 40)) for _ in range(400)]
    actual = scores(
        spark,
        lexicon,
        [rng.choice([" ", ", ", "\n"]).join(tokens) for tokens in token_lists],
    )
    assert actual == pytest.approx(list(map(naive_score, token_lists)))


def test_score_at_threshold_is_toxic(spark):
    at_threshold = "idiot" + " word" * 9
    below_threshold = "idiot" + " word" * 10
    assert scores(spark, LEXICON, [at_threshold]) == pytest.approx(
        [THRESHOLD], abs=1e-15
    )
    filtered_df = remove_toxic(
        documents(spark, [at_threshold, below_threshold]), LEXICON
    )
    assert [row.text for row in filtered_df.collect()] == [below_threshold]


def test_learns_all_predictive_words_without_size_limit(spark):
    rng = random.Random(5)
    insults = [
        "".join(letters)
        for letters in product("бгджзилпфцчшщъыьэюяγδζθλξπσφω", repeat=3)
    ]
    texts = [" ".join(rng.sample(insults, len(insults)) * 2) for _ in range(6)]
    texts += [prose(rng, 9_000) for _ in range(20)]
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id < 6)) for doc_id in range(len(texts))],
    )
    lexicon = fit_lexicon(documents(spark, texts), labels)
    assert (
        set(normalize_texts(insults)) <= set(lexicon.weights)
        and len(lexicon.weights) > 20_000
    )


def test_long_text_is_scored_without_truncation(spark):
    assert (
        scores(spark, LEXICON, ["fine " * 100_000 + "idiot " * 20_000])[0] > THRESHOLD
    )


def test_fitted_lexicon_classifies_held_out_documents(spark):
    rng = random.Random(1)
    vocabulary = prose(rng, 3000).split()
    insults = prose(rng, 12, "qrstuvwxyz").split()

    def generate_text(toxic):
        words = rng.choices(vocabulary, k=150) + rng.choices(insults, k=4 * toxic)
        return " ".join(rng.sample(words, len(words)))

    labels = [int(n % 8 == 0) for n in range(600)]
    texts = [generate_text(toxic) for toxic in labels]
    # A third of the training rows are near-duplicates of one toxic document.
    texts += [f"{texts[0]} {word}" for word in vocabulary[:200]]
    train_labels = [*enumerate(labels[:400]), *((n, 1) for n in range(600, 800))]
    lexicon = fit_lexicon(
        documents(spark, texts), make_df(spark, LABELS_SCHEMA, train_labels)
    )
    held_out_scores = scores(spark, lexicon, texts[400:600])
    assert [int(score >= THRESHOLD) for score in held_out_scores] == labels[400:]


def fit_test_lexicon(spark, toxic_words, clean_words="", **options):
    rng = random.Random(2)
    vocabulary = prose(rng, 300).split()
    labels = [int(n % 5 == 0) for n in range(200)]
    texts = [
        " ".join(
            [*rng.choices(vocabulary, k=150), toxic_words if toxic else clean_words]
        )
        for toxic in labels
    ]
    return fit_lexicon(
        documents(spark, texts),
        make_df(spark, LABELS_SCHEMA, enumerate(labels)),
        **options,
    )


def test_stem_is_learned_only_from_multiple_words(spark):
    lexicon = fit_test_lexicon(spark, "pathetic worthless blorter blorting")
    benign_score, inflected_score = scores(
        spark, lexicon, ["the path is worth it " * 9, "blorted " * 9]
    )
    assert benign_score == 0 and inflected_score > THRESHOLD


def test_labels_override_prior_insult_weights(spark):
    prior_weights = {"jerk": 0.5, "dumb": 0.5, "cretin": 0.8}
    weights = fit_test_lexicon(spark, "dumb", "jerk", known=prior_weights).weights
    assert [weights.get(word, 0) for word in prior_weights] == pytest.approx(
        [0, 1, 0.8]
    )


def test_detects_common_insults_without_labels(spark):
    lexicon = fit_lexicon(
        documents(spark, []), make_df(spark, LABELS_SCHEMA, []), known=COMMON_INSULTS
    )
    toxic_score, benign_score = scores(
        spark, lexicon, ["you 1d10t, you m0ron", "an idiot-proof jerk chicken"]
    )
    assert toxic_score > THRESHOLD and benign_score == 0


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(1, 1), (1, 0), (2, None), (3, 1), (4, 0), (-7, 0), (None, 1)],
    )
    for lexicon in (
        fit_lexicon(docs, labels),
        fit_lexicon(docs, labels.limit(0)),
        LEXICON,
    ):
        filtered_df = remove_toxic(docs, lexicon)
        assert (
            filtered_df.columns == docs.columns and filtered_df.count() == docs.count()
        )
    assert fit_lexicon(documents(spark, []), labels).weights == {}
    assert remove_toxic(documents(spark, []), LEXICON).isEmpty()
