import random

from hypothesis import given
from hypothesis import strategies as st

from reelgauge.llm.line_dedup import (
    apply_bitmaps,
    decode_bitmap,
    encode_bitmap,
    compute_keep_bitmaps,
)
from reelgauge.session import session_settings
from tests.llm.corpus import collect_by_id, documents, make_edge_case_documents, prose
from tests.support import assert_same_rows


def brute_force_dedup(texts):
    first_doc_by_key, results = {}, []
    for doc_id, text in enumerate(texts):
        lines = text.split("\n")
        keys = [
            "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\v\f\r"))
            for line in lines
        ]
        kept_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_by_key.setdefault(key, doc_id) == doc_id
        ]
        results.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return results


@given(st.lists(st.tuples(st.booleans(), st.integers(1, 300)), max_size=6))
def test_bitmap_encoding_round_trips(runs):
    flags = [keep for keep, length in runs for _ in range(length)]
    bitmap = encode_bitmap(len(flags), [i for i, keep in enumerate(flags) if not keep])
    assert decode_bitmap(bitmap) == flags
    assert len(bitmap) <= 2 * len(runs) + 2


def test_matches_brute_force_when_hot_line_spans_partitions_and_batches(
    spark, large_data_plans
):
    rng = random.Random(1)
    lines = [prose(rng, 4) for _ in range(200)]
    lines += ["a very common line", " A very COMMON line\r"] * 60
    lines += [
        "",
        "😀" * 9,
        "😀" * 10,
        "Éléphant rose",
        "éléphant rose",
        "\xa0a very common line",
    ] * 3
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(300)]
    docs = documents(spark, texts)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        bitmaps = compute_keep_bitmaps(docs)
        actual = bitmaps.drop("keep_bitmap").join(
            apply_bitmaps(docs, bitmaps), "doc_id"
        )
        assert_same_rows(actual, brute_force_dedup(texts))


def test_handles_edge_case_and_empty_tables(spark):
    docs = make_edge_case_documents(spark)
    bitmaps = compute_keep_bitmaps(docs)
    actual = {
        n: (row.n_lines, row.n_dropped) for n, row in collect_by_id(bitmaps).items()
    }
    assert actual == {
        1: (1, 0),
        2: (1, 1),
        3: (1, 0),
        4: (1, 0),
        5: (2, 0),
        6: (1, 0),
        -7: (1, 0),
    }
    texts = dict(apply_bitmaps(docs, bitmaps).collect())
    assert (texts[2], texts[3], texts[5]) == ("", "", " \n\t")
    assert compute_keep_bitmaps(documents(spark, [])).isEmpty()
