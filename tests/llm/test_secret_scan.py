"""Tests for secret scanning. All credentials in this file are fake."""

import random
import re

from pyspark.sql.functions import col

from reelgauge.llm.secret_scan import find_secrets, group_secrets_by_document
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
FAKE_API_KEY = "Zq7Lm2Xv9Rt4Kp8Wn3Hs6Jd1Y"


def scan(docs):
    return find_secrets(docs, repository=col("lang"), owner=col("source"))


def test_base_spans_match_reference_regex_scan(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_Key",
        "toKen",
        "passwd",
        " ",
        "=",
        ": ",
        '"',
        "AKIA",
        "QW3RTY7U",
        "\n",
    ]
    fragments += ["😀", "é", "0a1b2c3d4e5f", "0a1b2c3d4e5f", "secret=", "abc"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += [
        "token=token =abcdefg",
        "AKIA" + "A" * 15,
        "AKIA" + "A" * 16,
        "f" * 23,
        "f" * 24,
    ]
    expected = [
        (doc_id, kind, *match.span(group))
        for doc_id, text in enumerate(texts)
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    secrets_df = scan(documents(spark, texts)).filter("base")
    assert_same_rows(secrets_df.select("doc_id", "kind", "start", "end"), expected)


def test_owner_count_distinguishes_examples_from_live_secrets(spark, either_plan):
    rows = [
        *(
            (
                n,
                f"token = a{FAKE_API_KEY} and b{FAKE_API_KEY}",
                f"repo{n}",
                f"owner{n % 5}",
            )
            for n in range(20)
        ),
        *(
            (
                n,
                f"token = c{FAKE_API_KEY} and d{FAKE_API_KEY}",
                f"repo{n % 2}",
                "one owner",
            )
            for n in range(20, 30)
        ),
        (
            30,
            "password: changeme1 db://me:s3cr3tPw9@host internationalization_support",
            None,
            None,
        ),
    ]
    secrets_df = scan(documents(spark, rows)).filter("doc_id IN (0, 20, 30)")
    assert_same_rows(
        secrets_df.select(
            "doc_id", "kind", "start", "end", "repositories", "owners", "verdict"
        ),
        [
            (0, "assign", 8, 34, 20, 5, "example"),
            (20, "assign", 8, 34, 2, 1, "live"),
            (20, "opaque", 39, 65, 2, 1, "live"),
            (30, "assign", 10, 19, 1, 1, "weak"),
            (30, "url", 28, 37, 1, 1, "live"),
        ],
    )


def test_handles_edge_cases_and_empty_input(spark):
    large_row = (8, f"😀 token={FAKE_API_KEY} " * 20_000)
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), large_row, large_row])
    )
    rows_by_id = collect_by_id(group_secrets_by_document(docs, scan(docs)))
    assert {doc_id: len(row.secrets) for doc_id, row in rows_by_id.items()} == {
        **dict.fromkeys([-7, 1, 2, 3, 4, 5, 6], 0),
        8: 20_000,
    }
    assert {
        large_row[1][secret.start : secret.end] for secret in rows_by_id[8].secrets
    } == {FAKE_API_KEY}
    assert scan(documents(spark, [])).isEmpty()
