"""Toxicity scoring with a weighted lexicon, matched by Aho-Corasick on normalized text.

Normalization reverses common obfuscations: case, accents, homoglyphs from other scripts, invisible
characters, and leetspeak digits or symbols. The lexicon can be written by hand or learned from
labelled documents.
"""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    greatest,
    inline_outer,
    left,
    lit,
    median,
    posexplode,
    struct,
    when,
)

from reelgauge.llm.arrays import (
    CharacterMap,
    hash_ngrams,
    join_lines,
    map_texts,
    find_runs,
    splitmix64_mix,
    from_code_points,
    iter_code_point_chunks,
)
from reelgauge.llm.documents import (
    select_id_and_text,
    join_documents,
    uniform,
    sanitize_text,
)
from reelgauge.scratch import materialize

THRESHOLD = 0.3

# Cyrillic and Greek homoglyphs, keyed by the Latin letter they resemble.
HOMOGLYPHS = {
    "a": "АаΑα",
    "b": "ВвΒβ",
    "c": "СсϹϲ",
    "d": "Ԁԁ",
    "e": "ЕеΕε",
    "h": "НнҺһΗ",
    "i": "ІіΙιı",
    "j": "Јј",
    "k": "КкΚκ",
    "m": "МмΜ",
    "n": "Νη",
    "o": "ОоΟο",
    "p": "РрΡρ",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "υ",
    "v": "ν",
    "w": "Ԝԝ",
    "x": "ХхΧχ",
    "y": "УуΥ",
    "z": "Ζ",
}
# Leetspeak digits and symbols, mapped to the letters they replace.
SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
}
# Common English insults, with the prior probability that an occurrence is toxic.
COMMON_INSULTS = {
    **dict.fromkeys(
        """asshole assholes bastard bastards bitch bitches cretin cretins dimwit dumbass fuck*
        halfwit idiot idiots imbecile imbeciles moron morons motherfuck* scum scumbag shithead
        wanker""".split(),
        0.9,
    ),
    **dict.fromkeys("dumb jerk loser losers pathetic stupid worthless".split(), 0.5),
}
# Allowlist of benign phrases that contain a potentially insulting word.
HARMLESS_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "garbage truck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
)

_GAP, _INVISIBLE, _SPACE = 0, 1, ord(" ")
_ACCENT = re.compile("[\u0300-\u036f]")
_INNER_EXCLAMATION = re.compile(r"!(?<=\w!)(?=\w)")
_STEM_LENGTHS = range(4, 9)
_MAX_VOTES_PER_WORD = 2
_MAX_VOTES_PER_STEM = 6
_PURITY = 0.9
_PRIOR_LOG_ODDS = -8.0
_MIN_LOG_ODDS = -2.0
_NUM_MINHASH_KEYS = 4
_MINHASH_KEY_CHARS = 32


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. An entry that ends in ``*`` is a prefix match.

    A text's *density* is the total weight of its matches divided by
    ``(word count + padding_words) ** length_exponent``. The padding stops a single match from
    flagging a short text, and the exponent stops a long text from diluting a toxic passage. If
    several entries match at the same word, only the highest weight counts. Matches inside any of
    the ``exceptions`` are ignored. A density of ``toxic_density`` scores exactly ``THRESHOLD``.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = HARMLESS_PHRASES
    toxic_density: float = 0.01
    padding_words: int = 300
    length_exponent: float = 0.8


def toxicity_score(text: Column | str, lexicon: Lexicon) -> Column:
    """Score the full text from 0 to 1. Null texts, empty texts and texts with no match score 0."""
    return 1 - F.pow(
        lit(1 - THRESHOLD), _match_density(text, lexicon) / lexicon.toxic_density
    )


def remove_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Filter to the rows whose ``text`` scores below ``THRESHOLD``, without a shuffle."""
    return docs.filter(toxicity_score("text", lexicon) < THRESHOLD)


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    *,
    documents_per_label: int = 8_000,
    known: Mapping[str, float] | None = None,
    exceptions: Sequence[str] = HARMLESS_PHRASES,
    seed: int = 0,
) -> Lexicon:
    """Learn a lexicon from documents and their ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Trains on a stratified sample of about ``documents_per_label`` full documents per label, or on
    all of them if there are fewer, and keeps every discriminative word and stem in the sample. An
    entry's weight is the probability that it indicates toxic text rather than occurring by chance.

    ``known`` maps normalized entries to prior weights strictly between 0 and 1; the labels may
    reinforce or override them. Null labels are ignored, and an id with several labels takes the
    maximum. Unless both classes have examples, the lexicon falls back to ``known``.
    """
    known = dict(known or {})
    if not all(0 < weight < 1 for weight in known.values()):
        raise ValueError("known weights must lie strictly between 0 and 1")
    examples = _sample_training_examples(docs, labels, documents_per_label, seed)
    votes = map_texts("text", _count_votes, "array<struct<entry:string, votes:int>>")
    counts = materialize(
        examples.select("toxic", inline_outer(votes))
        .groupBy("entry")
        .agg(
            F.sum(when(col("toxic"), col("votes")).otherwise(0)).alias("toxic"),
            F.sum(when(~col("toxic"), col("votes")).otherwise(0)).alias("clean"),
            count_if("toxic").alias("toxic_documents"),
        )
        .filter("entry IS NOT NULL")
    )
    total_toxic, total_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total_toxic or not total_clean:
        return Lexicon(known, exceptions)

    base_rate = total_toxic / (total_toxic + total_clean)
    lexicon = Lexicon(_estimate_weights(counts, base_rate, known), exceptions)

    # Set the density threshold a third of the way from the clean median to the toxic median.
    densities = examples.select(
        "toxic", _match_density("text", lexicon).alias("density")
    )
    medians = dict(densities.groupBy("toxic").agg(median("density")).collect())
    if medians[True] <= medians[False]:
        return lexicon
    return replace(lexicon, toxic_density=(medians[True] + 2 * medians[False]) / 3)


def normalize_texts(texts: Sequence[str]) -> list[str]:
    """Normalize each text to deobfuscated, lowercase words separated by single spaces."""
    joined, offsets = join_lines(texts)
    chunks = []
    for offset, codes in iter_code_point_chunks(joined):
        codes = _undo_substitutions(_NORMALIZATION_MAP(codes))
        ends = offsets[1:] - 1 - offset
        codes[ends[(ends >= 0) & (ends < len(codes))]] = ord("\n")
        codes = codes[codes != _INVISIBLE]
        keep_mask = codes != _GAP
        keep_mask[1:] |= codes[:-1] != _GAP
        chunks.append(from_code_points(codes[keep_mask]).replace(chr(_GAP), " "))
    return [text.strip() for text in "".join(chunks).split("\n")[:-1]]


def _normalize_character(character: str) -> int:
    if unicodedata.category(character) == "Cf" or _ACCENT.match(character):
        return _INVISIBLE
    unaccented = _ACCENT.sub("", unicodedata.normalize("NFKD", character))
    normalized = (
        unaccented if unaccented.isascii() else unicodedata.normalize("NFKC", character)
    )
    normalized = normalized if len(normalized) == 1 else character
    if (
        normalized not in SUBSTITUTIONS
        and unicodedata.category(normalized)[0] not in "LMN"
    ):
        return _GAP
    latin = (
        letter for letter, homoglyphs in HOMOGLYPHS.items() if normalized in homoglyphs
    )
    return ord(next(latin, normalized.lower()[0]))


_NORMALIZATION_MAP = CharacterMap(_normalize_character)
_SUBSTITUTION_MAP = CharacterMap(
    lambda character: ord(SUBSTITUTIONS.get(character, character))
)


def _undo_substitutions(codes: np.ndarray) -> np.ndarray:
    """Decode leetspeak to letters, except within numbers and for symbols that end a word."""
    positions = np.flatnonzero((codes > _SPACE) & (codes < ord("a")))
    if not len(positions):
        return codes
    starts, _ = find_runs(codes != _GAP)
    has_letter = np.maximum.reduceat(codes, starts) >= ord("a")
    in_word = has_letter[np.searchsorted(starts, positions, "right") - 1]
    chars = codes[positions]
    is_digit = (chars >= ord("0")) & (chars <= ord("9"))
    _, symbol_run_ends = find_runs((codes == ord("@")) | (codes == ord("$")))
    next_pos = np.append(symbol_run_ends, 0)[
        np.searchsorted(symbol_run_ends, positions, "right")
    ]
    word_continues = codes.take(next_pos, mode="clip") != _GAP
    decode = in_word & (is_digit | word_continues)
    codes[positions] = np.where(
        decode, _SUBSTITUTION_MAP(chars), np.where(is_digit, chars, _GAP)
    )
    return codes


def _match_density(text: Column | str, lexicon: Lexicon) -> Column:
    # Exceptions are stored as entries with a weight of None.
    entries = {**lexicon.weights, **dict.fromkeys(lexicon.exceptions)}
    automaton = ahocorasick.Automaton()
    for (entry, weight), normalized in zip(
        entries.items(), normalize_texts(list(entries))
    ):
        pattern = f" {normalized}" if entry.endswith("*") else f" {normalized} "
        # The digit 1 is normalized to "i" but can also replace "l", so add both variants.
        for variant in {pattern, pattern.replace("l", "i")} if normalized else ():
            automaton.add_word(variant, (len(variant), weight))
    if not len(automaton):
        return lit(0.0)
    automaton.make_automaton()

    def compute_density(normalized: str) -> float:
        hits = automaton.iter(f" {normalized} ")
        matches = [(end - size, end, weight) for end, (size, weight) in hits]
        exception_end, max_weights = -1, {}
        for start, end, weight in sorted(
            matches, key=lambda m: (m[0], m[2] is not None)
        ):
            if weight is None:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                max_weights[start] = max(weight, max_weights.get(start, 0.0))
        length = normalized.count(" ") + 1 + lexicon.padding_words
        return sum(max_weights.values()) / length**lexicon.length_exponent

    def compute_densities(texts: list[str]) -> list[float]:
        densities = [*map(compute_density, normalize_texts(texts))]
        # Inside a word, "!" may be an "i" or a missing space, so score both and take the maximum.
        for i, raw_text in enumerate(texts):
            if _INNER_EXCLAMATION.search(raw_text):
                (alternative,) = normalize_texts(
                    [_INNER_EXCLAMATION.sub("i", raw_text)]
                )
                densities[i] = max(densities[i], compute_density(alternative))
        return densities

    return map_texts(sanitize_text(text), compute_densities, "double")


def _estimate_weights(
    counts: DataFrame, base_rate: float, known: Mapping[str, float]
) -> dict[str, float]:
    """Estimate each discriminative entry's posterior from its ``toxic`` and ``clean`` votes."""
    # Votes come from toxic documents at the base rate for a neutral entry, and almost always for
    # a toxic entry.
    toxic_rate = _PURITY + (1 - _PURITY) * base_rate

    def log_likelihood_ratio(toxic: Column, clean: Column) -> Column:
        return toxic * math.log(toxic_rate / base_rate) + clean * math.log(1 - _PURITY)

    # A stem must still have positive evidence without its dominant extension. Otherwise
    # "pathetic" alone would mark "path*" as toxic.
    entry = col("entry")
    is_stem = col("entry").endswith("*")
    prefix_len = when(is_stem, F.length(entry) - 2).otherwise(_STEM_LENGTHS[-1])
    extensions = counts.groupBy(
        concat(left(entry, prefix_len), lit("*")).alias("entry")
    ).agg(F.max(struct("toxic", "clean")).alias("main"))
    other_votes = (
        greatest(col(n) - col("main")[n], lit(0)) for n in ("toxic", "clean")
    )
    counts = counts.withColumn(
        "evidence", log_likelihood_ratio(col("toxic"), col("clean"))
    )
    is_discriminative = col("evidence") + _PRIOR_LOG_ODDS > _MIN_LOG_ODDS
    learned_rows = (
        counts.filter((col("toxic_documents") > 1) & is_discriminative)
        .join(extensions, "entry", "left")
        .filter(~is_stem | (log_likelihood_ratio(*other_votes) > 0))
        .select("entry", "evidence")
        .collect()
    )
    learned_rows.sort(key=lambda row: (-row.evidence, row.entry))
    known_rows = counts.filter(entry.isin(*known)).select("entry", "evidence").collect()

    weights = {}
    for term, evidence in {
        **dict.fromkeys(known, 0.0),
        **dict(learned_rows + known_rows),
    }.items():
        prior = (
            math.log(known[term] / (1 - known[term]))
            if term in known
            else _PRIOR_LOG_ODDS
        )
        if prior + evidence > _MIN_LOG_ODDS:
            weights[term] = 1 / (1 + math.exp(-prior - evidence))
    return weights


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, per_label: int, seed: int
) -> DataFrame:
    """Sample normalized texts with their labels, removing near-duplicates within each label.

    Without deduplication, every rare word in a heavily duplicated toxic document would look toxic.
    """
    labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max(col("toxic").cast("int")) > 0).alias("toxic"))
    )
    counts = dict(labels.groupBy("toxic").count().collect())
    class_size = when(col("toxic"), counts.get(True, 0)).otherwise(counts.get(False, 0))
    sampled_labels = labels.filter(uniform("doc_id", seed) * class_size < per_label)
    sample = join_documents(select_id_and_text(docs), sampled_labels)
    normalized = map_texts(
        "text", _normalize_with_minhash_keys, "text string, keys array<long>"
    )
    sample = materialize(
        sample.withColumn("text", normalized).select("doc_id", "toxic", "text.*")
    )
    deduplicated_ids = (
        sample.select("doc_id", "toxic", posexplode("keys"))
        .groupBy("toxic", "pos", "col")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
        .filter(col("count") == _NUM_MINHASH_KEYS)
    )
    return materialize(
        sample.join(deduplicated_ids, "doc_id", "semi").select("toxic", "text")
    )


def _normalize_with_minhash_keys(texts: list[str]) -> list[tuple]:
    """Return each normalized text with its MinHash keys; near-duplicates likely share a key."""

    def minhash(codes: np.ndarray) -> list[int]:
        hashes = splitmix64_mix(hash_ngrams(codes, min(len(codes), _MINHASH_KEY_CHARS)))
        return [
            (hashes * (2 * i + 1) ** 15).view(np.int64).min()
            for i in range(_NUM_MINHASH_KEYS)
        ]

    return [
        (
            text,
            np.min(
                [minhash(codes) for _, codes in iter_code_point_chunks(f"{text} ")],
                axis=0,
            ),
        )
        for text in normalize_texts(texts)
    ]


def _count_votes(texts: list[str]) -> list[list[tuple[str, int]]]:
    """Count occurrences per word and distinct words per stem, capped so no one text dominates."""
    results = []
    for text in texts:
        words = Counter(text.split())
        stems = Counter(
            word[:n] + "*" for word in words for n in _STEM_LENGTHS if n <= len(word)
        )
        votes = [(word, min(n, _MAX_VOTES_PER_WORD)) for word, n in words.items()]
        votes += [(stem, min(n, _MAX_VOTES_PER_STEM)) for stem, n in stems.items()]
        results.append(votes)
    return results
