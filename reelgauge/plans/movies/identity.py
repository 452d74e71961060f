"""Entity resolution for IMDb IDs, to review linked IDs before the sources are joined."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit

from reelgauge.functions.records import as_string
from reelgauge.operators.components import connected_components
from reelgauge.operators.joins import lookup_join
from reelgauge.plans.wiki.fields import FILM_ID_PATTERN, field_value, extract_imdb_id
from reelgauge.scratch import materialize


def resolve_identity_groups(records: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each IMDb ID with the minimum ID and the size of its connected component.

    Two IDs are in the same component if shared catalogue IDs or page URLs link them transitively.
    """
    catalogue_links = catalogue.filter(
        col("imdb_id").rlike(rf"\A{FILM_ID_PATTERN}\z")
    ).select("imdb_id", concat(lit("id "), "id").alias("link"))
    url_links = records.select(
        extract_imdb_id(), concat(lit("url "), as_string(field_value("url")))
    )
    links = materialize(
        catalogue_links.union(url_links).filter("imdb_id IS NOT NULL").distinct()
    )

    # Connect each ID to the minimum ID sharing its link, giving one edge per ID, not per pair.
    hubs = (
        links.groupBy("link")
        .agg(F.min("imdb_id").alias("hub"), count("*").alias("id_count"))
        .filter("id_count > 1")
    )
    edges = lookup_join(links, hubs, ["link"]).selectExpr(
        "imdb_id AS node", "hub AS other"
    )
    components = connected_components(edges).withColumnRenamed("node", "imdb_id")
    return (
        links.select("imdb_id")
        .distinct()
        .join(components, "imdb_id", "left")
        .selectExpr(
            "imdb_id",
            "coalesce(component, imdb_id) AS group_id",
            "coalesce(component_size, 1) AS group_size",
        )
    )
