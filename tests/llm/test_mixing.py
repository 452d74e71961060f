import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, length

from reelgauge.llm.mixing import Margin, count_tokens, draw_mixture, sample_mixture
from reelgauge.llm.recipe import TOKEN_SHARE, draw_corpus_mixture, read_corpus_table
from reelgauge.llm.topics import with_topics
from tests.llm.corpus import documents, make_edge_case_documents, prose
from tests.support import assert_same_rows, evaluate_column_function, make_df


@pytest.fixture(scope="module")
def docs(spark):
    """Return documents skewed toward one source, with language correlated with source."""
    rng, rows = random.Random(1), []
    for doc_id in range(6000):
        source = rng.choice(["web", "web", "web", "books", None])
        lang = rng.choice(["en", "en", "de"] if source == "web" else ["en", "de"])
        rows.append((doc_id, source, lang, rng.choice("xyy"), rng.randint(1, 200)))
    return make_df(
        spark, "doc_id long, source string, lang string, topic string, n long", rows
    )


def sum_tokens_by(draws, column, weight="probability"):
    totals = Counter()
    for draw in draws:
        totals[draw.row[column]] += draw.row.n * draw[weight]
    return totals


def test_mixture_satisfies_all_margins(docs, either_plan):
    targets = {
        "source": {"web": 0.4, "books": 0.35, None: 0.25},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {"x": 0.4, "y": 0.6},
    }
    margins = [Margin(col(column), shares) for column, shares in targets.items()]
    draws = draw_mixture(docs, margins, col("n"), token_share=0.3).collect()
    budget = 0.3 * sum(draw.row.n for draw in draws)
    for column, shares in targets.items():
        expected = {category: share * budget for category, share in shares.items()}
        assert sum_tokens_by(draws, column) == pytest.approx(expected, rel=1e-3)
        assert sum_tokens_by(draws, column, "selected") == pytest.approx(
            expected, rel=0.15
        )


def test_probabilities_match_numpy_raking(docs):
    targets = {
        "source": {"web": 0.5, "books": 0.3, None: 0.2},
        "lang": {"en": 0.45, "de": 0.55},
    }
    targets["topic"] = {"x": 0.5, "y": 0.5}
    margins = [Margin(col(column), shares) for column, shares in targets.items()]
    draws = draw_mixture(
        docs, margins, col("n"), token_share=0.2, tolerance=1e-9
    ).collect()

    tokens = np.array([draw.row.n for draw in draws])
    expected = np.ones(len(draws))
    for _ in range(50):
        for column, shares in targets.items():
            for category, share in shares.items():
                mask = np.array([draw.row[column] == category for draw in draws])
                expected[mask] *= (
                    share * 0.2 * tokens.sum() / (expected * tokens)[mask].sum()
                )
    assert [draw.probability for draw in draws] == pytest.approx(
        expected.tolist(), rel=1e-6
    )


def test_recovers_synthetic_topics_across_languages(spark):
    rng = random.Random(2)
    topic_words = [prose(rng, 25).split() for _ in range(4)]
    lang_words = {lang: prose(rng, 40).split() for lang in ("en", None)}
    rows = []
    for doc_id, lang in enumerate(rng.choices(list(lang_words), k=600)):
        words = rng.choices(topic_words[doc_id % 4], k=40) + rng.choices(
            lang_words[lang], k=90
        )
        rows.append((doc_id, " ".join(words), lang, f"subject {doc_id % 4}"))
    topics_df = with_topics(documents(spark, rows), "source", topics=4)
    pairs = topics_df.select("source", "topic").distinct().collect()
    assert sorted(topic for _, topic in pairs) == [
        0,
        1,
        2,
        3,
    ] and topics_df.count() == len(rows)


def test_sample_corpus_satisfies_all_three_margins(spark, sample_dir):
    draws = draw_corpus_mixture(
        read_corpus_table(spark, sample_dir, "documents")
    ).toPandas()
    assert (
        draws.topic.nunique() == 8 and draws.topic.value_counts().max() < len(draws) / 3
    )
    for column, exponent in {"topic": 0.95, "lang": 0.85, "source": 0.8}.items():
        weights = draws.groupby(column).tokens.sum() ** exponent
        target_tokens = weights / weights.sum() * TOKEN_SHARE * draws.tokens.sum()
        weighted_tokens = (
            (draws.tokens * draws.probability).groupby(draws[column]).sum()
        )
        assert weighted_tokens.tolist() == pytest.approx(
            target_tokens.tolist(), rel=1e-3
        )


def test_undersized_category_is_fully_sampled_and_unlisted_category_is_excluded(docs):
    margins = [
        Margin(col("lang"), exponent=0),
        Margin(col("source"), {"web": 1, "books": 9}),
    ]
    draws = draw_mixture(docs, margins, col("n"), token_share=0.5).collect()
    rates = {
        (draw.row.source, draw.probability)
        for draw in draws
        if draw.row.source != "web"
    }
    assert rates == {("books", 1.0), (None, 0.0)}
    half_budget = 0.25 * sum(draw.row.n for draw in draws)
    assert sum_tokens_by(draws, "lang") == pytest.approx(
        {"en": half_budget, "de": half_budget}, rel=1e-3
    )


def test_conflicting_margins_log_warning(docs, caplog):
    margins = [
        Margin(col("lang"), {"en": 1, "de": 3}),
        Margin(col("lang"), {"en": 1, "de": 1}),
    ]
    draws = draw_mixture(
        docs, margins, col("n"), token_share=0.2, most_sweeps=5
    ).collect()
    assert sum_tokens_by(draws, "lang")["en"] == pytest.approx(
        sum_tokens_by(draws, "lang")["de"]
    )
    assert "do not all hold" in caplog.text


def test_sample_is_independent_of_partitioning(docs):
    coalesced_sample, repartitioned_sample = (
        sample_mixture(df, [Margin(col("source"))], col("n"), token_share=0.4)
        for df in (docs.coalesce(1), docs.repartition(7))
    )
    assert_same_rows(coalesced_sample, repartitioned_sample)


def test_count_tokens(spark):
    texts = [None, "", " two\nwords ", "x = 1 under a License", "a | b"]
    assert evaluate_column_function(spark, count_tokens, texts) == [1, 1, 3, 7, 4]


def test_handles_edge_cases_and_empty_input(spark):
    text = col("text")
    margins = [Margin(col("source")), Margin(col("lang")), Margin(length(text) % 3)]
    preserved_cols = ["doc_id", "lang", "source"]
    for df in (make_edge_case_documents(spark), documents(spark, [])):
        assert_same_rows(
            sample_mixture(df, margins, count_tokens(text), token_share=1), df
        )
        topics_df = with_topics(df, "source", most_passes=2).where(
            "topic BETWEEN 0 AND 7"
        )
        assert_same_rows(topics_df.select(preserved_cols), df.select(preserved_cols))
