import random
import zlib
from collections import Counter
from functools import cache

import pyarrow.parquet as pq
import pytest

from reelgauge.llm.sharding import assign_minimax_shards, shard_documents, write_shards
from tests.llm.corpus import collect_by_id, documents, make_edge_case_documents
from tests.support import make_df

ITEMS_SCHEMA = "doc_id long, group string, size long"


def optimal_max_shard_size(sizes, num_shards):
    @cache
    def solve(start, remaining_shards):
        if remaining_shards == 1:
            return sum(sizes[start:])
        cuts = range(start, len(sizes) + 1)
        return min(
            max(sum(sizes[start:cut]), solve(cut, remaining_shards - 1)) for cut in cuts
        )

    return solve(0, num_shards)


@pytest.mark.parametrize(
    ("seed", "shards", "resolution"), [(1, 8, 256), (2, 5, 2), (3, 13, 3), (4, 1, 2)]
)
def test_minimizes_max_shard_size(spark, large_data_plans, seed, shards, resolution):
    rng = random.Random(seed)
    rows = [
        (n, str(rng.randrange(70)), int(rng.paretovariate(1.5) * 50))
        for n in range(150)
    ]
    sharded_df = assign_minimax_shards(
        make_df(spark, ITEMS_SCHEMA, rows),
        shards,
        carry=("group",),
        resolution=resolution,
    )
    assignments = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))

    group_sizes = Counter()
    shard_sizes = Counter()
    next_slot = Counter()
    for _, group, size in rows:
        group_sizes[group] += size
    for row in assignments:
        assert row.slot == next_slot[row.shard]
        next_slot[row.shard] += 1
        shard_sizes[row.shard] += row.size
    group_order = list(group_sizes)
    sorted_rows = sorted(rows, key=lambda row: group_order.index(row[1]))
    assert [row.doc_id for row in assignments] == [
        doc_id for doc_id, _, _ in sorted_rows
    ]
    assert len({(row.group, row.shard) for row in assignments}) == len(group_order)
    assert sorted(shard_sizes) == list(range(shards))
    assert max(shard_sizes.values()) == optimal_max_shard_size(
        [*group_sizes.values()], shards
    )


def test_oversized_group_leaves_other_shards_balanced(spark):
    rows = [(n, None if n < 60 else str(n), 10) for n in range(130)]
    counts = Counter(
        row.shard
        for row in assign_minimax_shards(
            make_df(spark, ITEMS_SCHEMA, rows), 8
        ).collect()
    )
    assert counts == {0: 60, **dict.fromkeys(range(1, 8), 10)}


def test_written_shards_are_sorted_by_slot(spark, tmp_path, large_data_plans):
    sharded_df = spark.range(900).selectExpr(
        "id % 3 AS shard", "299 - id DIV 3 AS slot"
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(300))


def test_handles_edge_cases_and_empty_input(spark):
    rows_by_id = collect_by_id(shard_documents(make_edge_case_documents(spark), 8))
    assert sorted(rows_by_id) == [-7, 1, 2, 3, 4, 5, 6]
    assert (
        rows_by_id[1].shard == rows_by_id[2].shard
        and rows_by_id[3].shard == rows_by_id[4].shard
    )
    assert (rows_by_id[3].size, rows_by_id[3].text_crc32) == (1, 0)
    assert (rows_by_id[5].size, rows_by_id[5].text_crc32) == (4, zlib.crc32(b" \n\t"))
    assert rows_by_id[6].slot == 0
    assert shard_documents(documents(spark, []), 8).isEmpty()
