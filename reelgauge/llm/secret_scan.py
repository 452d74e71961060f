"""Detect credentials and classify them as live or examples by their number of distinct owners.

A key from a tutorial appears under many unrelated owners, whereas a leaked key belongs to a single
owner no matter how often it is copied. Candidates are hashed map-side, so plaintext secrets are
never shuffled or stored. The module uses only built-in Spark expressions.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from reelgauge.llm.documents import select_id_and_text, select_unique_documents
from reelgauge.operators.joins import lookup_join
from reelgauge.scratch import materialize


class SecretKind(NamedTuple):
    """A detection rule. Group 1 of ``pattern`` captures the secret and must end the match.

    Secrets shorter than ``least_chars`` are dropped. ``base`` kinds are always reported. The others
    are prone to false positives, so they are reported only when the value is classified as live.
    """

    name: str
    pattern: str
    least_chars: int
    base: bool


SECRET_KINDS = (
    SecretKind(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        base=True,
    ),
    SecretKind("access", r"(AKIA[A-Z0-9]{16,})", 20, base=True),
    SecretKind("hex", r"([0-9a-f]{24,})", 24, base=True),
    SecretKind("url", r"://[^\s:/@]++:([^\s/@]++)(?=@)", 8, base=False),
    SecretKind("opaque", r"([A-Za-z0-9+_-]{24,}={0,2})", 24, base=False),
)

_PLACEHOLDER = (
    r"(?i)example|sample|dummy|placeholder|changeme|redacted|your_|x{5}|0{8}|123456"
)
_MIN_DISTINCT_CHARS = 7


def find_secrets(
    docs: DataFrame,
    *,
    repository: Column,
    owner: Column,
    example_owners: int = 3,
    kinds: Sequence[SecretKind] = SECRET_KINDS,
) -> DataFrame:
    """Return one row per detected secret, with corpus-wide repository and owner counts.

    The output has ``doc_id``, the value's ``start`` and exclusive ``end`` offsets in code points,
    the ``match_start`` of the full match, ``kind``, its ``rank`` in ``kinds``, ``base``, the value's
    ``sha256``, its distinct ``repositories`` and ``owners`` counts, and a ``verdict``:

    - 'example' if the value appears under at least ``example_owners`` owners;
    - 'live' if it appears under fewer, and has letters, digits, enough distinct characters and no
      placeholder text;
    - 'weak' otherwise.

    Matches are leftmost and non-overlapping within a kind. A non-base match is dropped if an
    earlier kind matches exactly the same span. Null owners count as a single owner, and an owner's
    null repositories as a single repository. Duplicate ids are deduplicated by keeping the text that
    sorts first. Rows with a null text or id produce no output.
    """
    docs = select_unique_documents(
        docs, repository.alias("repository"), owner.alias("owner")
    )
    candidates = materialize(_candidates(docs, kinds))
    # Each step uses partial aggregation, so very common values do not cause partition skew.
    value_counts = materialize(
        candidates.select("sha256", "owner", "repository")
        .distinct()
        .groupBy("sha256", "owner")
        .count()
        .groupBy("sha256")
        .agg(F.sum("count").alias("repositories"), count("*").alias("owners"))
    )
    verdict = (
        when(col("owners") >= example_owners, "example")
        .when(col("looks_live"), "live")
        .otherwise("weak")
    )
    return (
        lookup_join(candidates, value_counts, ["sha256"])
        .withColumn("verdict", verdict)
        .filter("base OR verdict = 'live'")
        .drop("repository", "owner", "looks_live")
    )


def group_secrets_by_document(docs: DataFrame, secrets: DataFrame) -> DataFrame:
    """Return every ``doc_id`` with an array of its ``secrets``, sorted by start, then kind rank."""
    secret = struct(
        "start",
        "rank",
        "end",
        "kind",
        "base",
        "repositories",
        "owners",
        "verdict",
        "match_start",
    )
    grouped = secrets.groupBy("doc_id").agg(
        sort_array(collect_list(secret)).alias("secrets")
    )
    all_doc_ids = select_id_and_text(docs).select("doc_id").distinct()
    return all_doc_ids.join(grouped, "doc_id", "left").select(
        "doc_id", coalesce("secrets", array()).alias("secrets")
    )


def _candidates(docs: DataFrame, kinds: Sequence[SecretKind]) -> DataFrame:
    def get_field(field: str) -> Column:
        return lit([getattr(kind, field) for kind in kinds])[col("rank")]

    matches = concat(*(_matches(rank, kind.pattern) for rank, kind in enumerate(kinds)))
    hashed = (
        docs.select(
            "doc_id", "repository", "owner", posexplode(matches).alias("place", "match")
        )
        .select("doc_id", "repository", "owner", "place", "match.*")
        .withColumns(
            {
                "chars": F.length("value"),
                "sha256": sha2("value", 256),
                "looks_live": _is_likely_real_secret(col("value")),
            }
        )
        .drop("value")
        .repartition("doc_id")
    )
    end_offset = F.sum("advance").over(
        Window.partitionBy("doc_id", "rank").orderBy("place")
    )
    min_rank = F.min("rank").over(Window.partitionBy("doc_id", "end", "chars"))
    return (
        hashed.withColumn("end", end_offset)
        .filter(col("chars") >= get_field("least_chars"))
        .withColumns(
            {
                "first_rank": min_rank,
                "kind": get_field("name"),
                "base": get_field("base"),
            }
        )
        .filter("base OR (looks_live AND rank = first_rank)")
        .selectExpr(
            *("doc_id", "end - chars AS start", "end", "kind", "rank", "base"),
            *(
                "sha256",
                "looks_live",
                "repository",
                "owner",
                "end - match_chars AS match_start",
            ),
        )
    )


def _matches(rank: int, pattern: str) -> Column:
    """Return each match's value, length and ``advance`` (end offset from the previous end)."""
    text, regex = col("text"), lit(pattern)
    lengths = zip_with(
        split(text, pattern),
        regexp_extract_all(text, regex, 0),
        lambda gap, match: when(
            match.isNotNull(),
            struct(F.length(gap).alias("gap"), F.length(match).alias("match")),
        ),
    )
    matches = zip_with(
        array_compact(lengths),
        regexp_extract_all(text, regex, 1),
        lambda length, value: struct(
            lit(rank).alias("rank"),
            (length["gap"] + length["match"]).alias("advance"),
            length["match"].alias("match_chars"),
            value.alias("value"),
        ),
    )
    return when(text.rlike(pattern), matches).otherwise(array())


def _is_likely_real_secret(value: Column) -> Column:
    is_diverse = size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARS
    return (
        value.rlike("[0-9]")
        & value.rlike("[A-Za-z]")
        & ~value.rlike(_PLACEHOLDER)
        & is_diverse
    )
