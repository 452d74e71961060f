"""Near-duplicate removal by a Hamming join on b-bit MinHash signatures.

1. Documents with identical shingle sets collapse into one *text*, keyed by their smallest id.
2. Multi-index hashing assigns any two texts whose signatures are within the distance threshold to a
   common *cell* (bucket). These candidate pairs become edges only if their exact Jaccard similarity
   meets the threshold.
3. Only connected components are needed, so pairs that are already connected can be skipped. Each
   text is first compared with the cell leader it shares the most keys with. This connects clusters
   of near-duplicates, of any size, with one comparison per text.
4. In cells that still contain several components, all cross-component pairs are compared in *tiles*
   of bounded size: first by signature, then by full text if the signatures are close. Candidates
   are never capped or dropped, and tiles emit spanning forests rather than all matching pairs.

Null text is treated as empty, and a text with no words matches nothing, not even its exact
duplicates. Rows with a null id are dropped; for duplicate ids, the text that sorts first is used.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    least,
    max_by,
    struct,
)

from reelgauge.llm.arrays import map_texts, limit_arrow_batch_bytes
from reelgauge.llm.documents import (
    select_id_and_text,
    join_documents,
    deduplicate_by_id,
)
from reelgauge.llm.hamming_index import (
    HammingIndex,
    assign_candidate_cells,
    signatures_to_matrix,
)
from reelgauge.llm.shingles import (
    ShingleSets,
    compute_minhash_signatures,
    compute_shingle_hashes,
)
from reelgauge.operators.components import connected_components
from reelgauge.operators.joins import hot_keys, lookup_join, size_aware_lookup_join
from reelgauge.scratch import materialize, release_materialized

# When sizing parts, a text counts as one extra text for each multiple of this many shingles.
_USUAL_SHINGLES = 1024
# Tile key: a tile compares parts ``low`` and ``high`` of a cell.
_TILE = ["cell", "low", "high"]

_Tile = dict[str, np.ndarray]


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash settings. Texts match if their shingle Jaccard similarity is at least ``percent``.

    A signature has ``symbols`` symbols of ``bits`` bits each. The Hamming distance threshold is the
    smallest that captures a pair at exactly ``percent`` with probability ``recall``; more similar
    pairs have higher recall. ``chunk_errors`` and ``part_texts`` only affect performance.
    """

    percent: int = 80
    shingle_words: int = 5
    symbols: int = 192
    bits: int = 8
    recall: float = 0.99999
    chunk_errors: int = 1
    part_texts: int = 256

    def index(self) -> HammingIndex:
        """Build the multi-index that finds all signatures within the distance threshold."""
        if not (
            0 < self.percent <= 100 and 0 < self.bits <= 8 and self.shingle_words > 0
        ):
            raise ValueError(
                "need 0 < percent <= 100, 0 < bits <= 8 and shingle_words > 0"
            )
        mismatch_prob = (1 - self.percent / 100) * (1 - 0.5**self.bits)
        distance_pmf = np.ones(1)
        for _ in range(self.symbols):
            distance_pmf = np.convolve(distance_pmf, [1 - mismatch_prob, mismatch_prob])
        distance = int(np.searchsorted(distance_pmf.cumsum(), self.recall))
        return HammingIndex(self.symbols, distance, self.chunk_errors)


def find_duplicate_components(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component; only that document is kept.
    """
    return _compute_components(deduplicate_by_id(docs), settings)


def keep_one_per_component(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return one full row for each document that :func:`find_duplicate_components` keeps."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        _compute_components(docs, settings).filter("NOT kept").select("doc_id")
    )
    return join_documents(docs, duplicate_ids, "anti")


def _compute_components(docs: DataFrame, settings: MinHashConfig) -> DataFrame:
    docs = select_id_and_text(docs)
    index = settings.index()
    current_component = coalesce("component", "text_id")
    with limit_arrow_batch_bytes(docs.sparkSession):
        members, hot_text_ids = _sketch_documents(docs, settings)
        texts = _find_candidate_texts(members, index)
        leader_links = _confirmed_links(
            _build_leader_tiles(texts, settings.part_texts), docs, settings
        )
        roots = _resolve_roots(leader_links).toDF("text_id", "component").hint("merge")

        texts = texts.join(roots, "text_id", "left").withColumn(
            "component", current_component
        )
        places = _build_cross_tiles(materialize(texts), settings.part_texts)
        flagged = _apply_per_tile(
            places, lambda tile: _has_candidate(tile, index.distance), "boolean"
        )
        merged = connected_components(
            _confirmed_links(flagged.filter("found"), docs, settings)
        )

    labelled = lookup_join(members, roots, ["text_id"], "left", hot=hot_text_ids)
    labelled = materialize(
        labelled.select("doc_id", "n_shingles", current_component.alias("node"))
    )
    component_id = coalesce("component", "node")
    return size_aware_lookup_join(
        labelled, materialize(merged), ["node"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def _sketch_documents(
    docs: DataFrame, settings: MinHashConfig
) -> tuple[DataFrame, list[int]]:
    """Return each document's ``n_shingles``, ``text_id`` and ``signature``, plus the hot text ids.

    ``signature`` is null except on the document with the smallest id for each text.
    """
    sketch = map_texts(
        "text",
        lambda texts: _sketch(texts, settings),
        "n_shingles long, digest binary, signature binary",
    )
    sketches = materialize(
        docs.select("doc_id", sketch.alias("s")).select("doc_id", "s.*")
    )
    duplicate_groups = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("text_id"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    members = (
        size_aware_lookup_join(sketches, duplicate_groups, ["digest"], "left")
        .withColumn("text_id", coalesce("text_id", "doc_id"))
        .selectExpr(
            "doc_id",
            "n_shingles",
            "text_id",
            "IF(doc_id = text_id, signature, NULL) AS signature",
        )
    )
    return materialize(members), hot_keys(
        duplicate_groups, ["text_id"], weight="copies"
    )


def _find_candidate_texts(members: DataFrame, index: HammingIndex) -> DataFrame:
    """Return texts that share an index key, with their ``cells`` and ``closest`` other leader."""
    texts = members.filter("doc_id = text_id AND n_shingles > 0").selectExpr(
        "text_id", "signature", f"1 + n_shingles DIV {_USUAL_SHINGLES} AS load"
    )
    leader_score = expr("IF(cell = text_id, NULL, struct(shared_keys, ~cell))")
    return materialize(
        assign_candidate_cells(texts, index)
        .groupBy("text_id")
        .agg(
            collect_list("cell").alias("cells"),
            max_by("cell", leader_score).alias("closest"),
        )
        .join(texts.hint("merge"), "text_id")
    )


def _build_leader_tiles(texts: DataFrame, part_texts: int) -> DataFrame:
    """Build tiles that pair each leader (part 0) with each part of the texts closest to it."""
    followers = texts.withColumnRenamed("closest", "cell").filter("cell IS NOT NULL")
    num_parts = _num_parts(F.sum("load"), count("*"), part_texts)
    part_counts = materialize(followers.groupBy("cell").agg(num_parts.alias("parts")))
    followers = size_aware_lookup_join(followers, part_counts, ["cell"]).selectExpr(
        "text_id", "signature", "cell", "1 + pmod(xxhash64(text_id), parts) AS high"
    )
    leaders = texts.join(part_counts.hint("merge"), expr("text_id = cell")).selectExpr(
        "text_id", "signature", "cell", "explode(sequence(1, parts))"
    )
    return followers.union(leaders).selectExpr(
        "*", "0L AS low", "IF(text_id = cell, 0, high) AS part", "text_id AS component"
    )


def _resolve_roots(links: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its root by pointer jumping. Each node has one outgoing link."""
    links = materialize(links)
    while True:
        two_hop = size_aware_lookup_join(
            links, links.toDF("other", "next"), ["other"], "left"
        )
        if two_hop.filter("next IS NOT NULL").isEmpty():
            return links
        next_links = materialize(
            two_hop.selectExpr("node", "coalesce(next, other) AS other")
        )
        release_materialized(links)
        links = next_links


def _build_cross_tiles(texts: DataFrame, part_texts: int) -> DataFrame:
    """Replicate each text to every tile that compares its ``part`` of a cell.

    A cell's largest component is its core. Core parts are already connected, so they are not
    compared with each other.
    """
    cell_members = texts.withColumn("cell", explode("cells"))
    core = F.max(struct("load", "texts", "component"))
    non_core_totals = (F.sum(name) - core[name] for name in ("load", "texts"))
    cells = materialize(
        cell_members.groupBy("cell", "component")
        .agg(F.sum("load").alias("load"), count("*").alias("texts"))
        .groupBy("cell")
        .agg(
            core["component"].alias("core"),
            _num_parts(core["load"], core["texts"], part_texts).alias("core_parts"),
            _num_parts(*non_core_totals, part_texts).alias("rest_parts"),
        )
        .filter("rest_parts > 0")
    )
    base_columns = ["text_id", "signature", "component", "cell"]
    return (
        size_aware_lookup_join(cell_members, cells, ["cell"])
        .selectExpr(
            *base_columns,
            "IF(component = core, rest_parts + pmod(xxhash64(text_id), core_parts),"
            " pmod(xxhash64(text_id), rest_parts)) AS part",
            "explode(sequence(0, rest_parts + IF(component = core, 0, core_parts) - 1)) AS met",
        )
        .selectExpr(
            *base_columns,
            "part",
            "least(part, met) AS low",
            "greatest(part, met) AS high",
        )
    )


def _num_parts(load: Column, num_texts: Column, part_texts: int) -> Column:
    return least(ceil(load / part_texts), num_texts)


def _confirmed_links(
    places: DataFrame, docs: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Join texts to their tile assignments and return the verified links between components."""
    assignments = places.groupBy(
        col("text_id").alias("doc_id"), "component", "signature"
    ).agg(collect_list(struct(*_TILE, "part")).alias("places"))
    rows = join_documents(docs, assignments).select(
        "component", "signature", "text", inline("places")
    )
    distance = settings.index().distance
    return (
        _apply_per_tile(
            rows, lambda tile: _merge_tile_components(tile, distance, settings), "long"
        )
        .filter("component <> found")
        .selectExpr("component AS node", "found AS other")
    )


def _apply_per_tile(
    rows: DataFrame, tile_fn: Callable[[_Tile], np.ndarray], result_type: str
) -> DataFrame:
    """Apply ``tile_fn`` to each tile, add its per-row result as ``found`` and drop any ``text``.

    Most tiles have only two or three rows, so tasks process many per batch, using array views.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _iter_complete_tiles(batches):
            columns = {name: table[name].to_numpy() for name in table.column_names}
            columns["signature"] = signatures_to_matrix(table["signature"])
            results = [
                tile_fn({name: column[start:stop] for name, column in columns.items()})
                for start, stop in pairwise([*starts, len(table)])
            ]
            table = table.select(output_columns).append_column(
                "found", pa.array(np.concatenate(results))
            )
            yield from table.to_batches()

    output_columns = rows.drop("text").columns
    schema = f"{rows.drop('text').schema.toDDL()}, found {result_type}"
    return (
        rows.repartition(*_TILE)
        .sortWithinPartitions(*_TILE)
        .mapInArrow(process_batches, schema)
    )


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, list[int]]]:
    """Regroup sorted batches so no tile is split, yielding each table and its tile start rows."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        keys = np.array([table[name].to_numpy() for name in _TILE])
        *starts, last_start = [
            0,
            *(1 + np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0))),
        ]
        if starts:
            yield table.slice(0, last_start), starts
        pending = table.slice(last_start).to_batches()
    if pending:
        yield pa.Table.from_batches(pending), [0]


def _sketch(
    texts: list[str], settings: MinHashConfig
) -> list[tuple[int, bytes, bytes]]:
    shingle_sets = compute_shingle_hashes(texts, settings.shingle_words)
    signatures = compute_minhash_signatures(
        shingle_sets, settings.symbols, settings.bits
    )
    return [
        (len(hashes), hashlib.sha256(hashes).digest()[:16], signature.tobytes())
        for hashes, signature in zip(shingle_sets, signatures)
    ]


def _candidates(
    tile: _Tile, components: np.ndarray, distance: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield rows of the low part with their candidates in the high part, nearest first.

    Candidates are within ``distance`` of the row and belong to a different component. The caller
    may mutate ``components`` between iterations.
    """
    parts = tile["part"]
    signatures = tile["signature"]
    low = tile["low"][0]
    high = tile["high"][0]
    high_rows = np.flatnonzero(parts == high)
    for row in np.flatnonzero(parts == low).tolist():
        candidates = high_rows[row + 1 :] if low == high else high_rows
        candidates = candidates[components[candidates] != components[row]]
        distances = np.count_nonzero(signatures[candidates] != signatures[row], axis=1)
        order = np.argsort(distances)[: np.count_nonzero(distances <= distance)]
        if len(order):
            yield row, candidates[order]


def _has_candidate(tile: _Tile, distance: int) -> np.ndarray:
    mask = np.zeros(len(tile["part"]), bool)
    for row, candidates in _candidates(tile, tile["component"], distance):
        mask[row] = mask[candidates] = True
    return mask


def _merge_tile_components(
    tile: _Tile, distance: int, settings: MinHashConfig
) -> np.ndarray:
    """Return, for each row, the smallest component id reachable via the tile's verified links."""
    shingle_sets = ShingleSets(tile["text"], settings.shingle_words)
    roots = tile["component"].copy()
    for row, candidates in _candidates(tile, roots, distance):
        # Check the nearest candidate first, since it often connects the row to all the others.
        for batch in (candidates[:1], candidates[1:]):
            batch = batch[roots[batch] != roots[row]]
            if not len(batch):
                continue
            intersection_sizes = shingle_sets.common(row, batch)
            union_sizes = (
                shingle_sets.sizes[row] + shingle_sets.sizes[batch] - intersection_sizes
            )
            matched_roots = roots[
                batch[100 * intersection_sizes >= settings.percent * union_sizes]
            ]
            if len(matched_roots):
                matched_roots = np.append(matched_roots, roots[row])
                roots[np.isin(roots, matched_roots)] = matched_roots.min()
    return roots
