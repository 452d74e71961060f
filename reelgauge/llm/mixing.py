"""Corpus sampling that meets target token shares by source, language and topic simultaneously.

Documents are aggregated into *cells*, one per combination of categories. Iterative proportional
fitting (raking) then rescales each cell's sampling probability to each margin in turn until all
margins are met. Only built-in Spark expressions are used, and cells are never collected.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    regexp_count,
    try_divide,
    when,
)

from reelgauge.llm.documents import uniform, pack_row
from reelgauge.operators.joins import hot_keys, lookup_join
from reelgauge.scratch import materialize
from reelgauge.session import get_group_limit

_LOG = logging.getLogger(__name__)
_SWEEPS_PER_CHECK = 5
_MIN_PROGRESS = 0.01
_MAX_SCALE_FACTOR = 1e9


@dataclass(frozen=True, eq=False)
class Margin:
    """A stratification column and the target token share for each of its categories.

    ``weights`` maps category names to relative weights; unlisted categories get zero. If omitted,
    a category's weight is its token count raised to ``exponent``: 1 preserves the corpus
    distribution and 0 makes it uniform. Null is treated as a regular category.
    """

    category: Column
    weights: Mapping[str | None, float] | None = None
    exponent: float = 0.7

    def weight(self, category: Column, tokens: Column) -> Column:
        if self.weights is None:
            return F.pow(tokens, self.exponent)
        if min(self.weights.values(), default=-1) < 0:
            raise ValueError("a margin needs weights, and none may be negative")
        cases = (
            when(category.eqNullSafe(name), float(w))
            for name, w in self.weights.items()
        )
        return coalesce(*cases, lit(0.0))


def count_tokens(text: Column) -> Column:
    """Count whitespace-separated words, plus one end-of-document token."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)) + 1


def draw_mixture(
    docs: DataFrame,
    margins: Sequence[Margin],
    tokens: Column,
    *,
    token_share: float,
    seed: int = 0,
    tolerance: float = 1e-4,
    most_sweeps: int = 100,
) -> DataFrame:
    """Return each input ``row`` as a struct, with its ``probability`` and a ``selected`` flag.

    In expectation, the selected rows contain ``token_share`` of all tokens and satisfy every
    margin. Sampling is without replacement: a category too small for its target is selected in
    full, and the remaining budget is split among the others. If the margins conflict, the last one
    is satisfied as far as possible, and a warning is logged once the sweeps stop making progress.

    The random draw depends only on ``doc_id`` and ``seed``, so rows with duplicate or null ids get
    the same draw. Token counts that are null or below 1 count as 1. Empty input gives empty output.
    """
    if not margins or not 0 < token_share <= 1:
        raise ValueError("need at least one margin, and 0 < token_share <= 1")
    keys = [f"category_{i}" for i in range(len(margins))]
    rows = docs.select(
        pack_row(docs),
        *(
            margin.category.cast("string").alias(key)
            for margin, key in zip(margins, keys)
        ),
        greatest(tokens.cast("bigint"), lit(1)).alias("tokens"),
    )
    cells = materialize(
        rows.groupBy(*keys).agg(
            F.sum("tokens").alias("tokens"), count("*").alias("rows")
        )
    )
    solver = _RakingSolver(cells, dict(zip(keys, margins)), token_share)
    rates = solver.probabilities(tolerance, most_sweeps)
    # Broadcast a small cell table to avoid shuffling document text; otherwise use a salted join.
    skewed_keys = [] if solver.is_small else hot_keys(cells, keys, weight="rows")
    rates = broadcast(rates) if solver.is_small else rates
    return lookup_join(rows, rates, keys, hot=skewed_keys, null_safe=True).select(
        "row",
        "probability",
        (uniform("row.doc_id", seed) < col("probability")).alias("selected"),
    )


def sample_mixture(
    docs: DataFrame,
    margins: Sequence[Margin],
    tokens: Column,
    *,
    token_share: float,
    seed: int = 0,
) -> DataFrame:
    """Return the input rows selected by :func:`draw_mixture`, unchanged."""
    draws = draw_mixture(docs, margins, tokens, token_share=token_share, seed=seed)
    return draws.filter("selected").select("row.*")


class _RakingSolver:
    """Fits per-cell sampling probabilities. Category statistics are denormalized onto each cell."""

    def __init__(
        self, cells: DataFrame, margins: Mapping[str, Margin], token_share: float
    ):
        num_cells, total_tokens = cells.agg(count("*"), F.sum("tokens")).first()
        self.is_small = num_cells <= get_group_limit(cells.sparkSession)
        self._cells = cells
        self._margins = margins
        self._budget = token_share * (total_tokens or 0)

    def probabilities(self, tolerance: float, most_sweeps: int) -> DataFrame:
        keys = list(self._margins)
        targets = [col(f"{key}_target") for key in keys]
        has_zero_target = least(*targets, lit(1)) == 0
        is_saturated = reduce(
            or_, (t >= col(f"{key}_tokens") for key, t in zip(keys, targets))
        )
        initial_factor = (
            when(has_zero_target, 0.0)
            .when(is_saturated, _MAX_SCALE_FACTOR)
            .otherwise(1.0)
        )
        cells = self._with_targets().select(
            *keys, "tokens", *targets, initial_factor.alias("factor")
        )

        probability = least("factor", lit(1.0))
        gap = math.inf
        for sweep in range(1, most_sweeps + 1):
            cells = cells.withColumn("gap", lit(0.0))
            for key, target in zip(keys, targets):
                cells = self._with_sum(
                    cells, key, col("tokens") * probability, "expected"
                )
                ratio = coalesce(try_divide(target, "expected"), lit(1.0))
                cells = cells.select(
                    *(*keys, "tokens", *targets),
                    least(col("factor") * ratio, lit(_MAX_SCALE_FACTOR)).alias(
                        "factor"
                    ),
                    greatest("gap", F.abs(ratio - 1)).alias("gap"),
                )
            if sweep % _SWEEPS_PER_CHECK == 0 or sweep == most_sweeps:
                cells = self._stored(cells)
                prev_gap = gap
                gap = cells.agg(F.max("gap")).first()[0] or 0.0
                if gap <= tolerance or math.isclose(
                    gap, prev_gap, rel_tol=_MIN_PROGRESS
                ):
                    break
        if gap > tolerance:
            _LOG.warning(
                "the margins do not all hold: one is off by %.2g of its target", gap
            )
        return cells.select(*keys, F.round(probability, 12).alias("probability"))

    def _with_targets(self) -> DataFrame:
        """Allocate the budget by weight per margin, capping each category at its token count."""
        cells = self._cells.coalesce(1) if self.is_small else self._cells
        for key, margin in self._margins.items():
            cells = self._with_sum(cells, key, col("tokens"), f"{key}_tokens")
            weight = margin.weight(col(key), col(f"{key}_tokens"))
            cells = cells.withColumn(f"{key}_weight", weight)
        cells = self._stored(cells)

        for key in self._margins:
            available = col(f"{key}_tokens")
            weight = col(f"{key}_weight")
            scale, prev_saturated_tokens = 0.0, -1
            while True:
                is_saturated = weight * scale >= available
                saturated_tokens, remaining_weight = cells.agg(
                    coalesce(F.sum(when(is_saturated, col("tokens"))), lit(0)),
                    F.sum(when(~is_saturated, weight * col("tokens") / available)),
                ).first()
                if saturated_tokens <= prev_saturated_tokens or not remaining_weight:
                    break
                scale = (self._budget - saturated_tokens) / remaining_weight
                prev_saturated_tokens = saturated_tokens
            cells = cells.withColumn(f"{key}_target", least(weight * scale, available))
        return cells

    def _with_sum(
        self, cells: DataFrame, key: str, value: Column, output_col: str
    ) -> DataFrame:
        """Add a per-category sum, using a window if all cells fit in one task, otherwise a join."""
        if self.is_small:
            return cells.withColumn(
                output_col, F.sum(value).over(Window.partitionBy(key))
            )
        cells = materialize(cells)
        sums = cells.groupBy(key).agg(F.sum(value).alias(output_col))
        return lookup_join(cells, sums, [key], null_safe=True)

    def _stored(self, cells: DataFrame) -> DataFrame:
        """Materialize the cells, coalescing a small table to one partition to avoid shuffles."""
        cells = materialize(cells)
        return cells.coalesce(1) if self.is_small else cells
