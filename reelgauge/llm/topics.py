"""Topic clustering for an unlabeled corpus, using spherical k-means on hashed term vectors.

A document's terms are the stems of its distinct words above a minimum length. Each of the 64 bits
of a term's hash is a dimension, and the document's vector counts the terms with that bit set: a
random projection. Vectors are centered per language, otherwise the clusters would just reproduce
the languages. The texts are read once; each k-means iteration then scans the compact document
vectors and shuffles only their sums. Only built-in Spark expressions are used.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    replace,
    sequence,
    size,
    split,
    struct,
)

from reelgauge.llm.documents import uniform, sanitize_text
from reelgauge.operators.joins import size_aware_lookup_join
from reelgauge.operators.rows import with_columns_once
from reelgauge.scratch import materialize, release_materialized
from reelgauge.session import session_settings

DIMENSIONS = 64

# Shorter words carry little topic signal, and later characters are mostly suffixes and punctuation.
_STEM_CHARS = 5
_CANDIDATES_PER_TOPIC = 32
_CONVERGENCE_TOLERANCE = 0.05


def with_topics(
    docs: DataFrame,
    *extra_columns: Column | str,
    topics: int = 8,
    most_passes: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``extra_columns``, ``n_words`` and a zero-based ``topic`` per row.

    Words are split on spaces and line feeds. Null text is treated as empty, and a null language as
    a separate language. Ties go to the lowest topic id, and rows that match on all other output
    columns get the topic of their combined texts. There may be fewer topics than requested, and
    empty input gives empty output.
    """
    term_counts = materialize(
        _compute_term_counts(docs, ["doc_id", "lang", *extra_columns])
    )
    vectors = materialize(_center_and_normalize(term_counts))
    release_materialized(term_counts)

    # Centroids are initialized from a small sample, then fitted on all rows.
    shuffled_df = vectors.orderBy(uniform("doc_id", seed), "_vector").select("_vector")
    candidates = [
        vector for (vector,) in shuffled_df.take(topics * _CANDIDATES_PER_TOPIC)
    ]
    centroids = _select_initial_centroids(
        np.array(candidates or [[0.0] * DIMENSIONS]), topics
    )
    # Whole-stage codegen would put all dot products in one method, too large for the JVM to compile.
    with session_settings(docs.sparkSession, {"spark.sql.codegen.wholeStage": "false"}):
        for _ in range(most_passes):
            previous, centroids = centroids, _update_centroids(centroids, vectors)
            if (
                np.linalg.norm(centroids - previous, axis=1).max()
                < _CONVERGENCE_TOLERANCE
            ):
                break
        return materialize(
            vectors.withColumn("topic", _nearest_centroid(centroids)).drop("_vector")
        )


def _update_centroids(centroids: np.ndarray, vectors: DataFrame) -> np.ndarray:
    """Recompute each centroid as the normalized sum of the vectors assigned to it."""
    updated = centroids.copy()
    assigned_df = vectors.withColumn("topic", _nearest_centroid(centroids))
    for topic, sums in (
        assigned_df.groupBy("topic").agg(_sum_vectors("_vector")).collect()
    ):
        updated[topic] = sums
    return (
        updated / np.maximum(np.linalg.norm(updated, axis=1, keepdims=True), 1e-12)
    ).round(9)


def _compute_term_counts(docs: DataFrame, columns: list[Column | str]) -> DataFrame:
    """Return ``columns`` with the term count (``_terms``) and counts per hash bit (``_counts``)."""
    words = split(replace(sanitize_text("text"), lit("\n"), lit(" ")), " ")
    # Wrap the columns in their own generator so that Spark does not re-evaluate them for every word.
    df = docs.select(inline(array(struct(*columns, words.alias("_words")))))
    df = with_columns_once(df, n_words=size(array_remove("_words", "")))
    key_columns = df.drop("_words").columns
    is_term = f"octet_length(_word) >= {_STEM_CHARS}"
    # Setting the ASCII case bit lowercases the first letter, far more cheaply than calling lower().
    stem = f"ascii(_word) | 32, substr(_word, 2, {_STEM_CHARS - 1})"
    # Each sum packs the counters for two bits into the two halves of a 64-bit integer.
    packed_sums = [
        f"sum(shiftright(_hash, {bit}) & {2**32 + 1})" for bit in range(DIMENSIONS // 2)
    ]
    bit_counts = (
        f"int({total} {op})"
        for total in packed_sums
        for op in (f"DIV {2**32}", f"% {2**32}")
    )
    return (
        df.select(
            *key_columns, posexplode(array_distinct("_words")).alias("_place", "_word")
        )
        .filter(f"_place = 0 OR {is_term}")
        .selectExpr("*", f"IF({is_term}, xxhash64({stem}), 0) AS _hash")
        .groupBy(*key_columns)
        .agg(
            expr(f"array({', '.join(bit_counts)}) AS _counts"),
            expr(f"count_if({is_term}) AS _terms"),
            expr("count_if(_place = 0) AS _rows"),
        )
        .withColumn("_rows", explode(sequence(lit(1), "_rows")))
        .drop("_rows")
    )


def _center_and_normalize(term_counts: DataFrame) -> DataFrame:
    """Subtract the counts expected for each row's language and scale the result to unit length."""
    df = term_counts.withColumn("_lang", struct("lang"))
    totals = df.groupBy("_lang").agg(
        _sum_vectors("_counts").alias("sums"), F.sum("_terms").alias("n")
    )
    lang_means = totals.selectExpr(
        "_lang", "transform(sums, total -> total / greatest(n, 1)) AS _usual"
    )
    df = size_aware_lookup_join(df, materialize(lang_means), ["_lang"])
    centered = expr(
        "zip_with(_counts, _usual, (count, share) -> count - share * _terms)"
    )
    norm = expr("sqrt(aggregate(_surplus, 1e-9, (total, part) -> total + part * part))")
    df = with_columns_once(with_columns_once(df, _surplus=centered), _length=norm)
    vector = expr("transform(_surplus, part -> float(part / _length)) AS _vector")
    return df.select(*term_counts.drop("_counts", "_terms").columns, vector)


def _sum_vectors(vector_col: str) -> Column:
    return expr(
        f"array({', '.join(f'sum({vector_col}[{dim}])' for dim in range(DIMENSIONS))})"
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    def dot_product_sql(centroid: np.ndarray) -> str:
        products = np.array(
            [f"_vector[{dim}] * {weight:.9f}D" for dim, weight in enumerate(centroid)]
        )
        # Parentheses keep the expression tree shallow, which Spark analyzes much faster.
        return " + ".join(f"({' + '.join(chunk)})" for chunk in products.reshape(-1, 8))

    scores = (
        f"array({dot_product_sql(centroid)}, {-topic})"
        for topic, centroid in enumerate(centroids)
    )
    return expr(f"int(-array_max(array({', '.join(scores)}))[1])")


def _select_initial_centroids(candidates: np.ndarray, num_centroids: int) -> np.ndarray:
    """Greedily select the candidates that maximize total similarity to the nearest centroid."""
    similarity = candidates @ candidates.T
    best_similarity = np.zeros(len(candidates))
    selected = []
    for _ in range(min(num_centroids, len(candidates))):
        selected.append(np.maximum(similarity, best_similarity).sum(axis=1).argmax())
        best_similarity = np.maximum(best_similarity, similarity[selected[-1]])
    return candidates[selected]
