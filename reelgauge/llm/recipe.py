"""Table readers and production settings shared by all corpus jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from reelgauge.llm.mixing import Margin, draw_mixture
from reelgauge.llm.topics import with_topics
from reelgauge.llm.toxicity import COMMON_INSULTS, Lexicon, fit_lexicon
from reelgauge.sources.tables import table_path

SHARDS = 8
TOKEN_SHARE = 0.75


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def learn_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Fit a toxicity lexicon by correcting and extending common insults with training labels."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    docs = read_corpus_table(spark, data_dir, "documents")
    return fit_lexicon(docs, train_labels, known=COMMON_INSULTS)


def draw_corpus_mixture(docs: DataFrame) -> DataFrame:
    """Return each row's categories, token count, sampling ``probability`` and ``selected`` flag.

    The target marginals downweight dominant sources the most, then languages, then topics.
    """
    margins = [
        Margin(col("topic"), exponent=0.95),
        Margin(col("lang"), exponent=0.85),
        Margin(col("source"), exponent=0.8),
    ]
    profiles = with_topics(docs, "source").withColumn("tokens", col("n_words") + 1)
    mixture = draw_mixture(profiles, margins, col("tokens"), token_share=TOKEN_SHARE)
    profile_cols = (
        f"row.{name}" for name in ("doc_id", "source", "lang", "topic", "tokens")
    )
    return mixture.select(*profile_cols, "probability", "selected")
