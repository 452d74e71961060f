"""Helpers for building small synthetic test corpora."""

import random

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row size count text_id keep_id tokens shard start rank toxic _salt a.b".split()
)


def prose(rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def documents(spark, texts, partitions=3):
    """Build a DataFrame from texts (ids from 0) or ``(doc_id, text, lang, source)`` prefixes."""
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(texts)]
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(partitions)


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_rows():
    """Return rows with nulls in every column, empty and very long texts, ties and a duplicate."""
    rng = random.Random(7)
    typical_text = prose(rng, 80)
    long_text = prose(rng, 120_000)
    return [
        (1, typical_text, "en", "a"),
        (1, typical_text, "en", "a"),
        (2, typical_text, None, None),
        (3, None, "en", "a"),
        (4, "", "en", "b"),
        (5, " \n\t", None, "b"),
        (6, long_text, "en", "b"),
        (-7, "\x00 😀 ß İ", "de", None),
        (None, typical_text, "en", "a"),
    ]


def make_edge_case_documents(spark):
    return with_conflicting_columns(documents(spark, make_edge_case_rows()))


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
