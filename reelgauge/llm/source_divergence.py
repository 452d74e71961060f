"""Vocabulary divergence between sources of the same language, and the terms that drive it.

A *group* is a (language, source) pair. Each term in the language's vocabulary has a smoothed share
of the group, in integer parts per billion. The contribution of a share ``p`` against a share ``q``
is the chi-square term ``(p - q)² / q``, rounded down. All arithmetic is exact.

The divergence of two groups sums these contributions over all terms, but each depends only on the
two counts. It is therefore enough to know the *joint table* (contingency table) of each pair of
groups: how many terms have count a in one and count b in the other. Given a one-hot matrix with a
row per term and a column per group and count level, its Gram matrix holds all of those tables. The
product is computed in *tiles*, each covering one block of terms and two blocks of sources, and the
chi-square term is evaluated once per cell.

Terms are runs of ASCII letters and non-ASCII characters, with A to Z lowercased. Every row counts
as a document, including duplicates: ids and other columns are not read. A null text, language or
source is treated as the empty string, and empty input gives empty results.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reelgauge.llm.arrays import (
    coalesce_batches,
    lengths_to_offsets,
    limit_arrow_batch_bytes,
    split_words,
)
from reelgauge.llm.documents import sanitize_text
from reelgauge.operators.joins import hot_keys, lookup_join
from reelgauge.operators.ordering import top_per_group
from reelgauge.operators.totals import running_totals
from reelgauge.scratch import materialize
from reelgauge.session import get_group_limit

FIXED_POINT_SCALE = 10**9

_GROUP_COLUMNS = ["lang", "source"]
_TEXT_BYTES_PER_BATCH = 16 << 20
# Sums of zeros and ones are exact in float32 up to 2**24, far above this row limit.
_PRODUCT_ROWS = 4096
_PRODUCT_COLUMNS = 384
_TERM_BYTES = bytes(
    byte if byte > 127 else ord(chr(byte).lower() if chr(byte).isalpha() else " ")
    for byte in range(256)
)


@dataclass(frozen=True)
class VocabularyConfig:
    """Vocabulary filtering and smoothing settings.

    ``least_documents`` is the minimum document frequency of a term within its language.
    ``smoothing`` is added to every count (additive smoothing), so that no share is zero.
    """

    least_documents: int = 3
    smoothing: int = 1


class SourceProfiles:
    """Materialized term counts for all groups, computed in a single pass over the texts."""

    def __init__(self, docs: DataFrame, config: VocabularyConfig = VocabularyConfig()):
        if config.smoothing < 1:
            raise ValueError("smoothing must be at least 1")
        self._smoothing = config.smoothing
        self._tile_cells = get_group_limit(docs.sparkSession)
        docs = docs.select(
            *(sanitize_text(name).alias(name) for name in [*_GROUP_COLUMNS, "text"])
        )
        counts = _count_vocabulary_terms(docs, config.least_documents)

        group_sizes = materialize(
            counts.selectExpr(
                *_GROUP_COLUMNS, "count", "int(is_first) AS terms", "1 AS entries"
            )
            .union(docs.selectExpr(*_GROUP_COLUMNS, "0", "0", "0"))
            .groupBy(*_GROUP_COLUMNS)
            .agg(*(F.sum(name).alias(name) for name in ("count", "terms", "entries")))
            .withColumn("sources", lit(1))
        )
        has_few_groups = group_sizes.count() <= self._tile_cells
        sum_columns = ["sources", "count", "terms"]
        self._groups = materialize(
            running_totals(
                group_sizes,
                ["lang"],
                ["source"],
                sum_columns,
                small_groups=has_few_groups,
            ).selectExpr(
                *_GROUP_COLUMNS,
                "sources_before AS place",
                "sources_total AS sources",
                "terms_total AS terms",
                f"count + {self._smoothing} * terms_total AS mass",
                f"count_total + {self._smoothing} * terms_total AS lang_mass",
            )
        )
        lookup = broadcast(self._groups) if has_few_groups else self._groups
        skewed_keys = (
            []
            if has_few_groups
            else hot_keys(group_sizes, _GROUP_COLUMNS, weight="entries")
        )
        self._counts = lookup_join(counts, lookup, _GROUP_COLUMNS, hot=skewed_keys)

    def pair_divergences(self, sources_per_block: int = 32) -> DataFrame:
        """Return the ``divergence`` of each ``source`` from each ``other`` source in its ``lang``.

        ``sources_per_block`` controls the tile shape and does not affect the result.
        """
        num_cells = col("terms") * least("sources", lit(2 * sources_per_block))
        num_term_blocks = greatest(ceil(num_cells / self._tile_cells), lit(1))

        def group_by_tile(
            df: DataFrame, term_block: Column, *columns: str
        ) -> GroupedData:
            source_block = expr(f"place DIV {sources_per_block}")
            tile_keys = ["lang", "term_block", "low", "high"]
            return (
                df.withColumn("term_block", term_block)
                .selectExpr(
                    "*",
                    f"explode(sequence(0, (sources - 1) DIV {sources_per_block})) AS met",
                )
                .withColumns(
                    {
                        "low": least(source_block, "met"),
                        "high": greatest(source_block, "met"),
                    }
                )
                # Both cogroup sides derive from the groups table; re-alias to avoid ambiguous columns.
                .select(
                    [col(name).alias(name) for name in [*tile_keys, "place", *columns]]
                )
                .groupBy(*tile_keys)
            )

        all_term_blocks = explode(sequence(lit(0), num_term_blocks - 1))
        groups = group_by_tile(self._groups, all_term_blocks, "source", "mass", "terms")
        counts = group_by_tile(
            self._counts, pmod(xxhash64("term"), num_term_blocks), "term", "count"
        )
        smoothing = self._smoothing
        return (
            groups.cogroup(counts)
            .applyInArrow(
                lambda groups, counts: _compute_tile_divergences(
                    groups, counts, sources_per_block, smoothing
                ),
                "lang string, source string, other string, divergence long",
            )
            .groupBy(*_GROUP_COLUMNS, "other")
            .agg(F.sum("divergence").alias("divergence"))
        )

    def overused_terms(self, top_terms: int = 200) -> DataFrame:
        """Return each group's ``top_terms`` most overrepresented terms relative to its language.

        The columns are ``lang``, ``source``, ``term``, ``count``, ``divergence`` and ``place``, a
        one-based rank by descending divergence and then by term.
        """
        scored_df = (
            self._counts.withColumn("p", _share("count", "mass", self._smoothing))
            .withColumn("q", _share("lang_count", "lang_mass", self._smoothing))
            .filter("p > q")
            .selectExpr(
                *_GROUP_COLUMNS,
                "term",
                "count",
                "(p - q) * (p - q) DIV q AS divergence",
            )
        )
        return top_per_group(
            scored_df, _GROUP_COLUMNS, [desc("divergence"), "term"], top_terms
        )


def build_divergence_report(
    docs: DataFrame, config: VocabularyConfig = VocabularyConfig(), top_terms: int = 200
) -> DataFrame:
    """Combine pairwise divergences and overused terms into one table.

    The columns are ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part 'pair'
    lists all other sources of the language, and part 'term' the most overused terms. Ranks are
    one-based by descending value, with ties broken by the item's byte order.
    """
    profiles = SourceProfiles(docs, config)
    pairs = profiles.pair_divergences().selectExpr(
        *_GROUP_COLUMNS,
        *("'pair' AS part", "other AS item", "divergence AS value"),
        "row_number() OVER (PARTITION BY lang, source ORDER BY divergence DESC, other) AS rank",
    )
    terms = profiles.overused_terms(top_terms)
    return pairs.union(
        terms.selectExpr(*_GROUP_COLUMNS, "'term'", "term", "divergence", "place")
    )


def _count_vocabulary_terms(docs: DataFrame, min_doc_freq: int) -> DataFrame:
    """Return ``count`` and ``lang_count`` for each group and vocabulary term.

    ``is_first`` flags exactly one row per language and term.
    """
    schema = "lang string, source string, term string, count long, documents long"
    term_window = "OVER (PARTITION BY lang, term)"
    with limit_arrow_batch_bytes(docs.sparkSession):
        return materialize(
            docs.mapInArrow(_count_terms, schema)
            # Counts are pre-aggregated map-side, so even the most frequent term has few rows per source.
            .repartition("lang", "term")
            .groupBy(*_GROUP_COLUMNS, "term")
            .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
            .selectExpr(
                *_GROUP_COLUMNS,
                *("term", "count", f"sum(count) {term_window} AS lang_count"),
                f"source = min(source) {term_window} AS is_first",
                f"sum(documents) {term_window} >= {min_doc_freq} AS is_kept",
            )
            .filter("is_kept")
            .drop("is_kept")
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, _TEXT_BYTES_PER_BATCH):
        batch = batch.sort_by([(name, "ascending") for name in _GROUP_COLUMNS])
        langs, sources = (batch[name].combine_chunks() for name in _GROUP_COLUMNS)
        is_new_group = pc.or_(
            *(pc.not_equal(key[1:], key[:-1]) for key in (langs, sources))
        )
        group_ids = lengths_to_offsets(is_new_group.to_numpy(zero_copy_only=False))

        texts = batch["text"].cast(pa.binary()).to_pylist()
        normalized = pa.array(
            [text.translate(_TERM_BYTES) for text in texts], pa.binary()
        )
        rows, term_ids, vocabulary = split_words(normalized.view(pa.string()))
        # Sorting by term and row makes the occurrences of a term within a group contiguous.
        occurrences = np.sort(term_ids.astype(np.int64) << 32 | rows)
        is_new_row = np.diff(occurrences, prepend=-1) > 0
        term_ids = occurrences >> 32
        rows = occurrences & 0xFFFFFFFF
        starts = np.flatnonzero(np.diff(term_ids << 32 | group_ids[rows], prepend=-1))
        term_counts = pa.table(
            {
                "lang": langs.take(rows[starts]),
                "source": sources.take(rows[starts]),
                "term": vocabulary.take(term_ids[starts]),
                "count": np.diff(starts, append=len(occurrences)),
                "documents": np.add.reduceat(is_new_row, starts, dtype=np.int64),
            }
        )
        yield from term_counts.to_batches(max_chunksize=1 << 16)


class _Levels(NamedTuple):
    """One-hot encoding of counts: each column's group and count, and each term's column indices."""

    groups: np.ndarray
    counts: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> "_Levels":
        num_groups = counts.shape[1]
        levels, columns = np.unique(
            counts * num_groups + np.arange(num_groups), return_inverse=True
        )
        return cls(
            levels % num_groups, levels // num_groups, columns.reshape(counts.shape)
        )

    def one_hot(self) -> np.ndarray:
        indicators = np.zeros((len(self.columns), len(self.groups)), np.float32)
        np.put_along_axis(indicators, self.columns, 1, axis=1)
        return indicators

    def shares(self, totals: np.ndarray, smoothing: int) -> np.ndarray:
        return _compute_smoothed_shares(self.counts, totals[self.groups], smoothing)


def _iter_joint_tables(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[_Levels, _Levels, np.ndarray]]:
    """Yield partial products that sum to the joint tables of two term-by-group count matrices."""
    left_levels = _Levels.of(left)
    right_levels = _Levels.of(right)
    is_wide = max(len(left_levels.groups), len(right_levels.groups)) > _PRODUCT_COLUMNS
    if len(left) > _PRODUCT_ROWS or (is_wide and len(left) > 1):
        for half in zip(np.array_split(left, 2), np.array_split(right, 2)):
            yield from _iter_joint_tables(*half)
    else:
        yield left_levels, right_levels, left_levels.one_hot().T @ right_levels.one_hot()


def _compute_tile_divergences(
    groups: pa.Table, term_counts: pa.Table, block_size: int, smoothing: int
) -> pa.Table:
    """Compute a tile's partial divergences between its two blocks of ``block_size`` sources."""
    groups = groups.sort_by("place")
    tile = groups.slice(0, 1).to_pylist()[0]
    source_indices = groups["place"].to_numpy()
    totals = groups["mass"].to_numpy()
    left, right = (
        np.flatnonzero(source_indices // block_size == tile[side])
        for side in ("low", "high")
    )

    terms = term_counts["term"].combine_chunks().dictionary_encode()
    counts = np.zeros((len(terms.dictionary), len(groups)), np.int64)
    columns = np.searchsorted(source_indices, term_counts["place"].to_numpy())
    counts[terms.indices.to_numpy(), columns] = term_counts["count"].to_numpy()
    # Rare terms share a few count levels, so sorting by max count keeps most products tall and narrow.
    counts = counts[np.argsort(counts.max(axis=1))]

    divergences = np.zeros((len(groups), len(groups)), np.int64)
    if tile["terms"]:
        # Terms absent from all of these groups never reach a tile. To cover them, the first term block
        # adds the zero-count contribution for all terms, and each block subtracts it for its own terms.
        zero_count_shares = _compute_smoothed_shares(
            np.zeros_like(totals), totals, smoothing
        )
        num_unseen = (tile["terms"] if tile["term_block"] == 0 else 0) - len(counts)
        divergences += num_unseen * _chi_square_term(
            zero_count_shares[:, None], zero_count_shares
        )
    for left_levels, right_levels, joint in _iter_joint_tables(
        counts[:, left], counts[:, right]
    ):
        rows, columns = np.nonzero(joint)
        terms_in_cell = joint[rows, columns].astype(np.int64)
        source_idx = left[left_levels.groups[rows]]
        other_idx = right[right_levels.groups[columns]]
        p = left_levels.shares(totals[left], smoothing)[rows]
        q = right_levels.shares(totals[right], smoothing)[columns]
        np.add.at(
            divergences.ravel(),
            source_idx * len(groups) + other_idx,
            terms_in_cell * _chi_square_term(p, q),
        )
        if tile["low"] != tile["high"]:
            np.add.at(
                divergences.ravel(),
                other_idx * len(groups) + source_idx,
                terms_in_cell * _chi_square_term(q, p),
            )

    pair_mask = np.zeros(divergences.shape, bool)
    pair_mask[np.ix_(left, right)] = pair_mask[np.ix_(right, left)] = True
    np.fill_diagonal(pair_mask, False)
    source_idx, other_idx = np.nonzero(pair_mask)
    pairs = (
        groups.select(_GROUP_COLUMNS)
        .take(source_idx)
        .append_column("other", groups["source"].take(other_idx))
    )
    return pairs.append_column(
        "divergence", pa.array(divergences[source_idx, other_idx])
    )


def _share(count_col: str, total_col: str, smoothing: int) -> Column:
    """Compute the smoothed share, falling back to decimals if the product overflows 64 bits."""
    return expr(
        f"1 + coalesce(try_multiply({count_col} + {smoothing}, {FIXED_POINT_SCALE}) DIV {total_col},"
        f" CAST({count_col} + {smoothing} AS decimal(20)) * {FIXED_POINT_SCALE} DIV {total_col})"
    )


def _compute_smoothed_shares(
    counts: np.ndarray, totals: np.ndarray, smoothing: int
) -> np.ndarray:
    """Compute smoothed shares using Python integers, since the product may overflow 64 bits."""
    shares = (
        (counts.astype(object) + smoothing) * FIXED_POINT_SCALE // totals.astype(object)
    )
    return 1 + shares.astype(np.int64)


def _chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q
