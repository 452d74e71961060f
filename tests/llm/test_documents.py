import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from reelgauge.llm import arrays
from reelgauge.llm.documents import (
    select_id_and_text,
    join_documents,
    bloom_might_contain,
)
from tests.support import assert_same_rows, make_df


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_bloom_filtered_join_matches_plain_join(spark, either_plan, how):
    docs = make_df(
        spark,
        "doc_id long, text string",
        [(None, "x"), *((n, "t") for n in range(-50, 900))],
    )
    right_df = make_df(
        spark, "doc_id long, fact long", [(n, -n) for n in range(-49, 1200, 7)]
    )
    assert_same_rows(
        join_documents(docs, right_df, how), docs.join(right_df, "doc_id", how)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids = spark.range(200_000).toDF("doc_id")
    is_member = col("doc_id") % 10 == 0
    pass_counts = dict(
        ids.filter(bloom_might_contain(ids.filter(is_member), "doc_id"))
        .groupBy(is_member)
        .count()
        .collect()
    )
    assert pass_counts[True] == 20_000
    assert pass_counts[False] < 0.02 * 180_000


def test_malformed_bytes_become_replacement_characters(spark):
    docs = spark.sql("SELECT 1 AS doc_id, cast(x'61ff62' AS string) AS text")
    assert select_id_and_text(docs).first().text == "a\ufffdb"


def test_word_hash_is_position_independent():
    def word_hashes(text):
        codes = np.where(
            arrays.to_code_points(text) == ord(" "), 0, arrays.to_code_points(text)
        )
        return arrays.hash_words(codes, arrays.find_runs(codes != 0)[0]).tolist()

    hashes_a = word_hashes("ab ba  ab")
    hashes_b = word_hashes("  xyz ab ")
    assert hashes_a[0] == hashes_a[2] == hashes_b[1] != hashes_a[1]


@given(st.lists(st.integers(0, 6), min_size=1, max_size=8))
def test_pack_sequences_pairs_each_item_with_its_predecessor(lengths):
    order, steps = arrays.pack_sequences(np.array(lengths))
    assert sorted(order) == list(range(sum(lengths)))
    assert steps[:, 2].sum() == sum(max(length - 1, 0) for length in lengths)
    for prev_start, start, count in steps:
        assert (
            order[start : start + count] == order[prev_start : prev_start + count] + 1
        ).all()
