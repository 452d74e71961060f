"""Queries that run each corpus operator on a data directory with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from reelgauge.llm import (
    decontamination,
    exact_dedup,
    line_dedup,
    secret_scan,
    toxicity,
)
from reelgauge.llm.documents import select_unique_documents
from reelgauge.llm.jaccard_join import compute_similarity_classes
from reelgauge.llm.language import fit_language_model, identify_language
from reelgauge.llm.minhash_dedup import MinHashConfig, find_duplicate_components
from reelgauge.llm.pages.extraction import fit_block_labeller, extract_main_text
from reelgauge.llm.recipe import (
    SHARDS,
    draw_corpus_mixture,
    is_held_out,
    learn_lexicon,
    read_corpus_table,
)
from reelgauge.llm.sharding import shard_documents
from reelgauge.llm.source_divergence import build_divergence_report
from reelgauge.scratch import materialize


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and per-language spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~is_held_out()))
    return docs.select(
        "doc_id", identify_language("text", model).alias("found")
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.spans",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with the same whitespace-normalized text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    normalized = exact_dedup.collapse_white_space(col("text"))
    digests = _compute_digests(select_unique_documents(docs), normalized, "text_sha256")
    return (
        exact_dedup.find_exact_duplicates(docs)
        .join(digests, "doc_id")
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256", "fingerprint")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    return shard_documents(
        read_corpus_table(spark, data_dir, "documents"), SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark passage."""
    docs = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    matches = decontamination.find_benchmark_matches(docs, benchmark)
    return decontamination.build_contamination_report(docs, matches)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted on the training labels."""
    score = toxicity.toxicity_score("text", learn_lexicon(spark, data_dir))
    return (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (col("score") >= toxicity.THRESHOLD).cast("int"))
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and links at a 0.8 Jaccard threshold on five-word shingles."""
    return compute_similarity_classes(read_corpus_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, using ``doc_id`` as repository and ``source`` as owner.

    For base kinds the span covers the full match, so an assignment's span starts at its keyword.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    findings = secret_scan.find_secrets(
        docs, repository=col("doc_id"), owner=col("source")
    )

    def count_secrets(field: str, value: str) -> Column:
        matching = F.filter("secrets", lambda secret: secret[field] == value)
        return size(matching).cast("bigint").alias(f"n_{value}")

    def to_span(secret: Column) -> Column:
        start = when(secret["base"], secret["match_start"]).otherwise(secret["start"])
        text = concat_ws(":", secret["kind"], start, secret["end"])
        return struct(
            start.alias("start"), secret["rank"].alias("rank"), text.alias("text")
        )

    def format_spans(secrets: Column) -> Column:
        return array_join(sort_array(transform(secrets, to_span))["text"], ",")

    base_secrets = F.filter("secrets", lambda secret: secret["base"])
    return secret_scan.group_secrets_by_document(docs, findings).select(
        "doc_id",
        *(
            count_secrets("kind", kind.name)
            for kind in secret_scan.SECRET_KINDS
            if kind.base
        ),
        sha2(format_spans(base_secrets), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets("verdict", "live"),
        count_secrets("verdict", "example"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-line keep bitmap and a digest of its deduplicated text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    bitmaps = materialize(line_dedup.compute_keep_bitmaps(docs))
    digests = _compute_digests(
        line_dedup.apply_bitmaps(docs, bitmaps), col("text"), "kept_sha256"
    )
    return bitmaps.join(digests, "doc_id").select(
        "doc_id", "n_lines", "n_dropped", "kept_sha256", "keep_bitmap"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated sampling probability and whether it was selected."""
    return draw_corpus_mixture(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    text = extract_main_text("html", fit_block_labeller(pages))
    extracted = pages.select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% similarity on two-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_duplicate_components(docs, MinHashConfig(shingle_words=2))


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's divergence from same-language sources and its overrepresented terms."""
    return build_divergence_report(read_corpus_table(spark, data_dir, "documents"))


def _compute_digests(docs: DataFrame, text: Column, output_col: str) -> DataFrame:
    return docs.select("doc_id", sha2(text, 256).alias(output_col)).hint("merge")
