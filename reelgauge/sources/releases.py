"""Replace a live table with a new release and report the differences."""

from pyspark.sql import DataFrame

from reelgauge.operators.differences import compare_versions
from reelgauge.sources.warehouse import CatalogWarehouse


def publish_release(
    warehouse: CatalogWarehouse, table_name: str, df: DataFrame, key: str
) -> DataFrame:
    """Publish ``df`` with zero downtime and return a diff against the previous release by ``key``.

    The previous release is read in place rather than copied. A rerun after an interruption
    publishes the same rows again and compares against whichever release is live at that point.
    """
    previous_df = warehouse.read(table_name)
    if key not in previous_df.columns:
        raise ValueError(f"{table_name} has no column {key}")
    warehouse.publish(table_name, df)
    return compare_versions(previous_df, warehouse.read(table_name), key)
