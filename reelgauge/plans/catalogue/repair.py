"""Repair of catalogue rows split in two by a stray line break in ``overview``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_join, coalesce, col, struct, when

from reelgauge.operators.ordering import with_row_number
from reelgauge.plans.catalogue.clean import is_corrupt
from reelgauge.scratch import materialize
from reelgauge.sources.tables import CATALOGUE_COLUMNS

_TRUNCATED_COLUMNS = CATALOGUE_COLUMNS[CATALOGUE_COLUMNS.index("overview") + 1 :]
# A tail row starts with the rest of the overview, so the missing values start at its second column.
_SHIFTED_COLUMN_MAP = dict(zip(_TRUNCATED_COLUMNS, CATALOGUE_COLUMNS[1:]))


def repair_split_rows(catalogue_df: DataFrame) -> DataFrame:
    """Merge each row truncated after ``overview`` (head) with a shifted row right after it (tail).

    Adds ``tail_row_no``, the row number of the merged tail or null. All other rows pass through
    unchanged, including unmatched heads and tails. Only row numbers and split rows are shuffled.
    """
    is_head = ~is_corrupt() & _all_null(_TRUNCATED_COLUMNS)
    is_tail = is_corrupt() & _all_null(CATALOGUE_COLUMNS[len(_TRUNCATED_COLUMNS) + 1 :])
    fragment = when(is_head | is_tail, struct("*")).alias("half")
    numbered_df = with_row_number(catalogue_df.select("row_no", fragment), ["row_no"])
    fragments_df = materialize(
        numbered_df.filter("half IS NOT NULL").select("place", "half.*")
    )
    heads_df = fragments_df.filter(is_head).withColumn("place", col("place") + 1)
    tails_df = fragments_df.filter(is_tail)

    tail = col("tail")
    overview = array_join(array("overview", tail["adult"]), "\n", "")
    repaired_df = heads_df.join(
        tails_df.select("place", struct("*").alias("tail")), "place", "left"
    )
    repaired_df = repaired_df.withColumns(
        {
            "overview": when(tail.isNull(), col("overview")).otherwise(overview),
            **{
                name: tail[shifted_name]
                for name, shifted_name in _SHIFTED_COLUMN_MAP.items()
            },
            "tail_row_no": tail["row_no"],
        }
    )
    return (
        catalogue_df.filter(~(is_head | is_tail))
        .unionByName(tails_df.join(heads_df, "place", "anti").drop("place"))
        .unionByName(repaired_df.drop("place", "tail"), allowMissingColumns=True)
    )


def _all_null(columns: Sequence[str]) -> Column:
    return coalesce(*columns).isNull()
