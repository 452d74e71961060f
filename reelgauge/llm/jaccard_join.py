"""Similarity self-join of documents on the Jaccard similarity of their word n-grams.

1. Documents with identical n-gram sets are deduplicated into one *text*, keyed by the smallest id.
2. MinHash LSH banding hashes similar texts to shared buckets. A bucket's *leader* is its smallest
   id.
3. Buckets with the same leader are merged into one *cell*, so a text is shuffled once per leader
   rather than once per band. A pair is verified only in the cell of the first band it shares.
4. Large cells are partitioned into parts. Each pair of parts forms a *tile* of bounded size, in
   which candidates are verified on their full n-gram sets. No bucket is capped or skipped.
5. Before tiling, the texts in a large cell are compared with a center made of their majority
   n-grams. Jaccard distance is a metric, so texts within half the maximum distance of the center
   form a *ball* in which every pair matches. These pairs need no verification, which keeps the
   cost linear for very large groups of near-duplicates.

Words are split on whitespace and lowercased; each n-gram is a 64-bit hash. A text with fewer than
n words is a single n-gram, so null and blank texts match only each other. Rows with a duplicate id
are deduplicated by keeping the one whose text sorts first.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    map_from_entries,
    map_values,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from reelgauge.llm.arrays import (
    CharacterMap,
    hash_ngrams,
    hash_words,
    join_lines,
    map_texts,
    lengths_to_offsets,
    find_runs,
    splitmix64_mix,
    iter_code_point_chunks,
)
from reelgauge.llm.documents import (
    select_id_and_text,
    join_documents,
    bloom_might_contain,
    deduplicate_by_id,
)
from reelgauge.operators.components import connected_components
from reelgauge.operators.joins import hot_keys, lookup_join
from reelgauge.scratch import materialize

_WORD_CHARACTERS = CharacterMap(
    lambda char: 0 if char.isspace() else ord(char.lower()[0]) + 1
)
# Longer texts count as multiple texts when sizing parts.
_TYPICAL_NGRAM_COUNT = 512
_LINKS_SCHEMA = pa.schema(
    dict.fromkeys(["text_id", "root", "documents", "texts"], pa.int64())
)
_PAIRS_SCHEMA = pa.schema(
    {"text_id": pa.int64(), "other_id": pa.int64(), "similarity": pa.float64()}
)

# Filters texts to those that qualify for their proposed ``ball``. The arguments are the texts, all
# candidates, the threshold and the skewed ball ids.
_BallRule = Callable[[DataFrame, DataFrame, float, list[int]], DataFrame]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH recall settings for the join.

    A pair exactly at ``threshold`` is found with probability ``recall``, and more similar pairs
    with higher probability. Pairs below the threshold are never returned. ``part_texts`` controls
    the tile size and does not affect results.
    """

    threshold: float = 0.8
    gram_words: int = 5
    recall: float = 0.9999
    most_hashes: int = 192
    part_texts: int = 1024

    def banding(self) -> tuple[int, int]:
        """Return the (bands, rows) meeting the recall with the most rows (fewest false positives)."""
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.gram_words > 0
        ):
            raise ValueError(
                "need 0 < threshold <= 1, 0 < recall < 1 and gram_words > 0"
            )
        for rows in range(self.most_hashes, 0, -1):
            for bands in range(1, self.most_hashes // rows + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.most_hashes} hashes cannot reach a recall of {self.recall}"
        )


def compute_similarity_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster similar documents, returning one row per document regardless of the pair count.

    Returns ``doc_id``, ``class_id`` (the smallest id in its connected component), ``n_links``
    (other matching documents, including exact duplicates), ``n_text_links`` (other distinct
    matching texts), ``text_id`` and ``kept`` (whether it has the smallest id in its class).
    Duplicate rows count once, and rows with a null id are dropped.

    Tiles emit counts and a spanning forest rather than pairs. The counts are exact, so the cost is
    quadratic in the number of distinct texts whose similarity is close to the threshold.
    """
    join = _JaccardJoin(docs, similarity, ball_rule=_filter_near_majority_center)
    links = join.links()
    link_stats = (
        links.groupBy("text_id")
        .agg(F.sum("documents").alias("documents"), F.sum("texts").alias("texts"))
        .join(_links_to_components(links), "text_id")
    )
    class_id = coalesce("component", "text_id")
    return join.for_documents(link_stats).select(
        "doc_id",
        class_id.alias("class_id"),
        (col("copies") - 1 + zeroifnull("documents")).alias("n_links"),
        zeroifnull("texts").alias("n_text_links"),
        "text_id",
        (class_id == col("doc_id")).alias("kept"),
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Find similar pairs of distinct texts, along with the document-to-text mapping.

    Returns ``(text_id, other_id, similarity)``, the smaller id first, and ``(doc_id, text_id)``.
    """
    join = _JaccardJoin(docs, similarity, ball_rule=lambda texts, *_: texts.limit(0))
    pairs = join.tiles().applyInArrow(
        lambda tile: _list_links(tile, similarity.threshold),
        "text_id long, other_id long, similarity double",
    )
    return pairs, join.members.select("doc_id", "text_id")


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per class of :func:`compute_similarity_classes`: the smallest id."""
    join = _JaccardJoin(docs, similarity, ball_rule=_filter_linked_to_leader)
    clustered = join.for_documents(_links_to_components(join.links()))
    duplicate_ids = clustered.filter("doc_id > coalesce(component, text_id)").select(
        "doc_id"
    )
    return join_documents(join.docs, duplicate_ids, "anti")


class _JaccardJoin:
    """Materialized intermediate results of one similarity join.

    Texts are scanned twice: once to sketch all of them, and once to verify the candidates.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, ball_rule: _BallRule
    ):
        self._similarity = similarity
        self.docs = deduplicate_by_id(docs)
        docs = select_id_and_text(self.docs)
        ngram_size = similarity.gram_words
        banding = similarity.banding()
        sketch_col = map_texts(
            "text",
            lambda texts: _sketch(_hash_ngram_sets(texts, ngram_size), *banding),
            "digest binary, buckets array<long>",
        )
        ngrams_col = map_texts(
            "text",
            lambda texts: [
                hashes.view(np.int64) for hashes in _hash_ngram_sets(texts, ngram_size)
            ],
            "array<long>",
        )
        sketches = materialize(
            docs.select("doc_id", sketch_col.alias("s")).select("doc_id", "s.*")
        )
        self.members, self._hot_texts = _group_identical_sets(sketches)
        canonical_docs = self.members.filter("doc_id = text_id").select(
            "doc_id", "copies"
        )
        duplicate_ids = self.members.filter("doc_id <> text_id").select("doc_id")
        lsh_candidates = _find_lsh_candidates(
            join_documents(sketches, duplicate_ids, "anti"), banding[0]
        )
        self._candidates = materialize(
            join_documents(docs, lsh_candidates.join(canonical_docs, "doc_id"))
            .select("doc_id", "copies", "cells", "leaders", ngrams_col.alias("grams"))
            .withColumnRenamed("doc_id", "text_id")
            .withColumn(
                "load", greatest(floor(size("grams") / _TYPICAL_NGRAM_COUNT), lit(1))
            )
        )
        cell = explode("cells").alias("cell")
        self._in_cells = self._candidates.select("text_id", "load", cell)
        large_cells = (
            self._in_cells.groupBy("cell")
            .count()
            .filter(col("count") > similarity.part_texts)
        )
        large_cells = materialize(large_cells)
        self._hot_cells = hot_keys(large_cells, ["cell"], weight="count")
        ball_candidates = (
            lookup_join(self._in_cells, large_cells, ["cell"], hot=self._hot_cells)
            .groupBy("text_id")
            .agg(max_by("cell", struct("count", "cell")).alias("ball"))
            .join(self._candidates, "text_id")
        )
        ball_members = ball_rule(
            ball_candidates, self._candidates, similarity.threshold, self._hot_cells
        )
        self._balls = materialize(ball_members.select("text_id", "copies", "ball"))

    def for_documents(self, text_results: DataFrame) -> DataFrame:
        """Left-join ``text_results`` onto every ``(doc_id, text_id, copies)`` row."""
        text_results = materialize(text_results)
        return lookup_join(
            self.members, text_results, ["text_id"], "left", hot=self._hot_texts
        )

    def links(self) -> DataFrame:
        """Return ``(text_id, root)`` edges with partial counts of matching documents and texts."""
        threshold = self._similarity.threshold
        tile_links = self.tiles().applyInArrow(
            lambda tile: _summarize_links(tile, threshold),
            "text_id long, root long, documents long, texts long",
        )
        ball_stats = self._balls.groupBy("ball").agg(
            F.min("text_id").alias("root"),
            F.sum("copies").alias("documents"),
            count("*").alias("texts"),
        )
        ball_links = lookup_join(self._balls, ball_stats, ["ball"], hot=self._hot_cells)
        ball_links = ball_links.selectExpr(
            "text_id", "root", "documents - copies", "texts - 1"
        )
        return materialize(tile_links.union(ball_links))

    def tiles(self) -> GroupedData:
        """Group the candidates into tiles for verification.

        A cell's largest ball is its *core*. Core parts are paired only with non-core parts.
        """
        cell_members = self._in_cells.join(
            self._balls.drop("copies"), "text_id", "left"
        )
        core = F.max(when(isnotnull("ball"), struct("load", "texts", "ball")))
        core_totals = {name: zeroifnull(core[name]) for name in ("load", "texts")}

        def count_parts(load: Column, texts: Column) -> Column:
            return least(ceil(load / self._similarity.part_texts), texts)

        cells = materialize(
            cell_members.groupBy("cell", "ball")
            .agg(F.sum("load").alias("load"), count("*").alias("texts"))
            .groupBy("cell")
            .agg(
                core["ball"].alias("core"),
                count_parts(*core_totals.values()).alias("core_parts"),
                count_parts(
                    *(F.sum(name) - total for name, total in core_totals.items())
                ).alias("rest_parts"),
            )
        )
        # Non-core parts are numbered first. Each part is paired with all parts below ``partners``.
        is_core = col("ball") == col("core")
        id_hash = xxhash64("text_id")
        rest_parts = col("rest_parts")
        core_parts = col("core_parts")
        part = when(is_core, rest_parts + pmod(id_hash, core_parts)).otherwise(
            pmod(id_hash, rest_parts)
        )
        num_partners = when(is_core, rest_parts).otherwise(rest_parts + core_parts)
        assignment = struct("cell", part.alias("part"), num_partners.alias("partners"))
        assignments = (
            lookup_join(
                cell_members,
                cells.filter("rest_parts > 0"),
                ["cell"],
                hot=self._hot_cells,
            )
            .groupBy("text_id")
            .agg(first("ball").alias("ball"), collect_list(assignment).alias("places"))
        )
        return (
            self._candidates.hint("merge")
            .join(assignments, "text_id")
            .select("*", inline("places"))
            .withColumn("partner", explode(sequence(lit(0), col("partners") - 1)))
            .selectExpr(
                "array(cell, least(part, partner), greatest(part, partner)) AS tile",
                *("part", "text_id", "copies", "ball", "leaders", "grams"),
            )
            .groupBy("tile")
        )


def _filter_near_majority_center(
    texts: DataFrame, _: DataFrame, threshold: float, hot: list[int]
) -> DataFrame:
    """Keep texts within half the maximum distance of their ball's majority n-grams.

    Lightly edited copies are closer to this center than to one another.
    """
    ball_sizes = texts.groupBy("ball").agg(count("*").alias("texts"))
    ngram_counts = (
        texts.select("ball", explode("grams").alias("gram"))
        .groupBy("ball", "gram")
        .count()
    )
    centers = (
        lookup_join(ngram_counts.filter("count > 1"), ball_sizes, ["ball"], hot=hot)
        .filter("2 * count > texts")
        .groupBy("ball")
        # The list is bounded: it has fewer than twice as many n-grams as the average text.
        .agg(collect_list("gram").alias("centre"))
    )
    return _filter_near_center(texts, centers, (1 + threshold) / 2 + 1e-9, hot)


def _filter_linked_to_leader(
    texts: DataFrame, candidates: DataFrame, threshold: float, hot: list[int]
) -> DataFrame:
    """Keep texts that match their ball's leader.

    This gives a wider ball. Its members are all in one class, but it cannot be used to count links.
    """
    leaders = candidates.selectExpr("text_id AS ball", "grams AS centre")
    return _filter_near_center(
        texts, leaders.join(texts.select("ball").distinct(), "ball"), threshold, hot
    )


def _filter_near_center(
    texts: DataFrame, centers: DataFrame, min_similarity: float, hot: list[int]
) -> DataFrame:
    overlap = size(array_intersect("grams", "centre"))
    with_center = lookup_join(texts, centers.hint("merge"), ["ball"], hot=hot)
    return with_center.filter(
        overlap / (size("grams") + size("centre") - overlap) >= min_similarity
    )


def _group_identical_sets(sketches: DataFrame) -> tuple[DataFrame, list[int]]:
    """Group documents by digest, returning ``(doc_id, text_id, copies)`` and the skewed text ids."""
    digests = sketches.select("doc_id", "digest")
    duplicate_groups = materialize(
        digests.groupBy("digest")
        .agg(F.min("doc_id").alias("text_id"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    hot_digests = hot_keys(duplicate_groups, ["digest"], weight="copies")
    members = lookup_join(
        digests, duplicate_groups, ["digest"], "left", hot=hot_digests
    ).selectExpr(
        "doc_id",
        "coalesce(text_id, doc_id) AS text_id",
        "coalesce(copies, 1) AS copies",
    )
    return materialize(members), hot_digests and hot_keys(
        duplicate_groups, ["text_id"], weight="copies"
    )


def _find_lsh_candidates(sketches: DataFrame, bands: int) -> DataFrame:
    """Return documents that share at least one bucket, with their ``cells`` and ``leaders``."""
    entries = sketches.select("doc_id", posexplode("buckets").alias("band", "bucket"))
    shared_buckets = materialize(
        entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), count("*").alias("texts"))
        .filter("texts > 1")
    )
    hot_buckets = hot_keys(shared_buckets, ["bucket"], weight="texts")
    # A text in a singleton bucket is its own leader for that band.
    leaders = transform(
        sequence(lit(0), lit(bands - 1)),
        lambda band: coalesce(try_element_at("shared", band), "doc_id"),
    )
    prefiltered = entries.filter(bloom_might_contain(shared_buckets, "bucket"))
    return (
        lookup_join(
            prefiltered, shared_buckets.drop("texts"), ["bucket"], hot=hot_buckets
        )
        .groupBy("doc_id")
        .agg(map_from_entries(collect_set(struct("band", "leader"))).alias("shared"))
        .withColumns(
            {"cells": array_distinct(map_values("shared")), "leaders": leaders}
        )
        .drop("shared")
    )


def _links_to_components(links: DataFrame) -> DataFrame:
    components = connected_components(
        links.selectExpr("text_id AS node", "root AS other")
    )
    return components.selectExpr("node AS text_id", "component")


def _hash_ngram_sets(texts: list[str], ngram_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct n-gram hashes of each text; there is always at least one."""
    joined, offsets = join_lines(texts)
    word_starts, word_hashes = [], []
    for offset, codes in iter_code_point_chunks(joined):
        codes = _WORD_CHARACTERS(codes)
        starts, _ = find_runs(codes != 0)
        word_starts.append(starts + offset)
        word_hashes.append(hash_words(codes, starts))
    word_hashes = np.concatenate(word_hashes)
    bounds = np.searchsorted(np.concatenate(word_starts), offsets)
    ngrams = hash_ngrams(word_hashes, ngram_size)
    ngram_sets = []
    for start, end in pairwise(bounds.tolist()):
        if end - start < ngram_size:
            ngram_sets.append(hash_ngrams(word_hashes[start:end], end - start))
        else:
            hashes = np.sort(ngrams[start : end - ngram_size + 1])
            ngram_sets.append(
                hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]
            )
    return ngram_sets


def _sketch(ngram_sets: list[np.ndarray], bands: int, rows: int) -> list[tuple]:
    """Return each n-gram set's content digest and its MinHash bucket in every band."""
    starts = lengths_to_offsets([len(ngrams) for ngrams in ngram_sets])[:-1]
    values = splitmix64_mix(np.concatenate(ngram_sets)).astype(np.uint32) | 1
    seeds = splitmix64_mix(
        np.arange(1, bands * (rows + 1) + 1, dtype=np.uint64)
    ).reshape(bands, -1)
    buckets = np.repeat(seeds[:, :1], len(ngram_sets), axis=1)
    # Multiplying by an odd number permutes the odd 32-bit values.
    for multipliers in (seeds[:, 1:].astype(np.uint32) | 1).T:
        minhashes = [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in multipliers
        ]
        buckets = splitmix64_mix(buckets + np.stack(minhashes))
    return [
        (hashlib.sha256(ngrams).digest()[:16], band_buckets)
        for ngrams, band_buckets in zip(
            ngram_sets, np.ascontiguousarray(buckets.T).view(np.int64)
        )
    ]


def _iter_verified_links(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(row, matching rows, similarities)`` for the pairs assigned to this tile."""
    cell, low_part, high_part = tile["tile"][0].as_py()
    parts = tile["part"].to_numpy()
    ngrams = tile["grams"].combine_chunks()
    sizes = ngrams.value_lengths().to_numpy().astype(np.int64)
    bitsets = _build_shared_ngram_bitsets(ngrams.flatten(), sizes)
    balls = _factorize(tile["ball"].combine_chunks())
    leaders = tile["leaders"].combine_chunks().flatten()
    buckets = _factorize(leaders).reshape(len(tile), -1)
    # Ranks decrease by band, so a pair's maximum rank identifies its first shared band (0 if none).
    ranks = np.arange(buckets.shape[1], 0, -1, dtype=np.uint16)[:, None]
    is_current_cell = np.zeros((len(tile), len(ranks) + 1), bool)
    is_current_cell[:, :0:-1] = leaders.to_numpy().reshape(buckets.shape) == cell

    right_rows = np.flatnonzero(parts == high_part)
    right_buckets = np.ascontiguousarray(buckets[right_rows].T)
    for row in np.flatnonzero(parts == low_part).tolist():
        start = row + 1 if low_part == high_part else 0
        first_shared_rank = (
            (right_buckets[:, start:] == buckets[row, :, None]) * ranks
        ).max(axis=0)
        candidates = right_rows[start:][is_current_cell[row].take(first_shared_rank)]
        if balls[row] >= 0:
            candidates = candidates[balls[candidates] != balls[row]]
        if not len(candidates):
            continue
        overlap = np.bitwise_count(bitsets.take(candidates, 0) & bitsets[row]).sum(
            axis=1, dtype=np.int64
        )
        jaccard = overlap / (sizes[row] + sizes[candidates] - overlap)
        is_match = jaccard >= threshold
        if is_match.any():
            yield row, candidates[is_match], jaccard[is_match]


def _factorize(values: pa.Array) -> np.ndarray:
    """Dictionary-encode values as integer codes, using -1 for null."""
    return values.dictionary_encode().indices.fill_null(-1).to_numpy()


def _build_shared_ngram_bitsets(ngrams: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """Encode each set as a bitset, omitting n-grams unique to one set as they never intersect."""
    codes = _factorize(ngrams)
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    rows = np.repeat(np.arange(len(sizes)), sizes)[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
    words_per_row = math.ceil(is_shared.sum() / 64)
    bitsets = np.zeros(len(sizes) * words_per_row, np.int64)
    np.add.at(bitsets, rows * words_per_row + columns // 64, 1 << (columns % 64))
    return bitsets.view(np.uint64).reshape(len(sizes), words_per_row)


def _summarize_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each matched text's link counts and the smallest id in its component in this tile."""
    ids = tile["text_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    roots = ids.copy()
    doc_counts = np.zeros_like(ids)
    text_counts = np.zeros_like(ids)
    for row, matches, _ in _iter_verified_links(tile, threshold):
        doc_counts[row] += copies[matches].sum()
        doc_counts[matches] += copies[row]
        text_counts[row] += len(matches)
        text_counts[matches] += 1
        if (roots[matches] != roots[row]).any():
            roots_to_merge = np.append(roots[matches], roots[row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table(
        [column[text_counts > 0] for column in (ids, roots, doc_counts, text_counts)],
        _LINKS_SCHEMA,
    )


def _list_links(tile: pa.Table, threshold: float) -> pa.Table:
    ids, batches = tile["text_id"].to_numpy(), []
    for row, matches, jaccard in _iter_verified_links(tile, threshold):
        pair_ids = np.minimum(ids[row], ids[matches]), np.maximum(
            ids[row], ids[matches]
        )
        batches.append(pa.record_batch([*pair_ids, jaccard], schema=_PAIRS_SCHEMA))
    return pa.Table.from_batches(batches, _PAIRS_SCHEMA)
