"""Build a clean, mixed and sharded training corpus from raw documents.

Each stage consumes the previous stage's output. All stages but the last only filter rows and
preserve the input columns. Null text is treated as empty, null sources and languages form their
own categories, and empty input produces empty output. The second and last stages both drop null
ids and deduplicate by id. Ties are broken by the smallest id. Each text is loaded in full, so the
longest one must fit in a single task's memory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from reelgauge.llm import decontamination, recipe
from reelgauge.llm.documents import join_documents, deduplicate_by_id
from reelgauge.llm.jaccard_join import remove_near_duplicates
from reelgauge.llm.sharding import shard_documents, write_shards
from reelgauge.llm.toxicity import remove_toxic
from reelgauge.scratch import materialize_job, release_materialized
from reelgauge.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labels table in ``sf_dir``."""
    return remove_toxic(docs, recipe.learn_lexicon(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    benchmark_df = recipe.read_corpus_table(spark, sf_dir, "benchmark")
    matches_df = decontamination.find_benchmark_matches(docs, benchmark_df)
    return decontamination.remove_contaminated(docs, matches_df)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target token proportions by source, language and topic."""
    unselected_ids = (
        recipe.draw_corpus_mixture(docs).filter("NOT selected").select("doc_id")
    )
    return join_documents(docs, unselected_ids, "anti")


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, replacing any existing columns with those names."""
    assignments = shard_documents(docs, recipe.SHARDS).select("doc_id", "shard", "slot")
    # Force a sort-merge join: both sides have one row per document, so neither is safe to
    # broadcast based on a size estimate.
    return (
        deduplicate_by_id(docs)
        .drop("shard", "slot")
        .join(assignments.hint("merge"), "doc_id")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = recipe.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_job(stage, spark, docs, sf_dir)
        release_materialized(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the shards."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("target", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.data), args.target)


if __name__ == "__main__":
    main()
