"""Language identification with span labels for mixed-language text.

A word's script determines its candidate languages, which are scored on its character n-grams. The
Viterbi algorithm then finds the best label sequence over all words, with a penalty for each
language switch.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit

from reelgauge.llm.arrays import (
    CharacterMap,
    hash_ngrams,
    hash_words,
    join_lines,
    map_texts,
    lengths_to_offsets,
    find_runs,
    solve_recurrence,
    iter_text_blocks,
    iter_code_point_chunks,
)
from reelgauge.llm.documents import uniform, sanitize_text

UNDETERMINED = "und"

# Inclusive code point ranges of each script. All other letters map to ``_OTHER_SCRIPT``.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
_OTHER_SCRIPT = len(SCRIPT_RANGES) + 1

_FEATURE_BITS = 17
_NUM_FEATURES = 1 << _FEATURE_BITS
_NUM_COUNTERS = _NUM_FEATURES + _OTHER_SCRIPT + 1
_MIN_SCRIPT_SHARE = 0.02
_SMOOTHING = 0.02
_MAX_EVIDENCE_PER_WORD = 8.0
_EXCLUDED_SCORE = -1_000.0
_BLOCK_BYTES_TIMES_LANGUAGES = 1 << 24
_RESULT_SCHEMA = (
    "lang string, score double, spans array<struct<start:int, end:int, lang:string>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of hashed features, and the scripts each language uses."""

    languages: tuple[str, ...]
    weights: np.ndarray
    uses_script: np.ndarray


def fit_language_model(
    examples: DataFrame, *, documents_per_language: int = 10_000, seed: int = 0
) -> LanguageModel:
    """Fit a language identification model on rows with ``doc_id``, ``text`` and ``lang``.

    Training samples about ``documents_per_language`` full texts per language, or uses all of them
    if there are fewer. Rows with a null ``lang`` are ignored. The model size is 0.5 MB per
    language.
    """
    examples = examples.filter(col("lang").isNotNull())
    doc_counts = dict(examples.groupBy("lang").count().orderBy("lang").collect())

    counts = np.zeros((len(doc_counts), _NUM_COUNTERS))
    if doc_counts:
        language_id = (array_position(lit(list(doc_counts)), col("lang")) - 1).cast(
            "int"
        )
        sample_rates = lit(
            [documents_per_language / count for count in doc_counts.values()]
        )
        totals = (
            examples.filter(uniform("doc_id", seed) < get(sample_rates, language_id))
            .select(language_id.alias("language"), sanitize_text("text").alias("text"))
            .mapInArrow(_count_features, "language long, counter long, n long")
            .groupBy("language", "counter")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts[totals["language"].to_numpy(), totals["counter"].to_numpy()] = totals[
            "n"
        ].to_numpy()

    feature_freqs, script_freqs = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1)
        for part in np.hsplit(counts, [_NUM_FEATURES])
    )
    # Smooth towards the mean of all languages so that unseen features favor no language.
    background = feature_freqs.sum(axis=0) / max(len(doc_counts), 1) + 1 / _NUM_FEATURES
    weights = np.log(feature_freqs + _SMOOTHING * background).astype(np.float32)
    uses_script = script_freqs >= _MIN_SCRIPT_SHARE
    return LanguageModel(
        tuple(doc_counts), weights, uses_script | ~uses_script.any(axis=0)
    )


def identify_language(
    text: Column | str, model: LanguageModel, *, switch_penalty: float = 12.0
) -> Column:
    """Return a struct column with the text's primary ``lang``, its ``score`` and the ``spans``.

    Spans are ``(start, end, lang)`` in code points, with ``end`` exclusive. The primary language is
    the one with the most letters, with ties broken by name. Its score, from 0 to 1, is its share of
    the letters, with each span weighted by its label confidence. ``switch_penalty`` is in nats.

    The result is 'und' with score 0 and no spans if the text is null or has no letters, or if the
    model has no languages. For a script that no language uses, all languages remain candidates.
    """
    label_fn = partial(_label_texts, model, switch_penalty)
    block_bytes = _BLOCK_BYTES_TIMES_LANGUAGES // max(len(model.languages), 4)
    return map_texts(sanitize_text(text), label_fn, _RESULT_SCHEMA, block_bytes)


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Return the labels that maximize the total score minus ``penalty`` per label change.

    ``scores`` must be finite, with one row per label and one column per item of the concatenated
    sequences, whose sizes are given by ``lengths``.
    """

    def forward(prev_scores: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return scores.take(positions, axis=1) + np.maximum(
            prev_scores - prev_scores.max(axis=0), -penalty
        )

    path_scores = solve_recurrence(scores, lengths, forward)
    best_labels = path_scores.argmax(axis=0, keepdims=True)[:, ::-1]
    keep_label = (path_scores >= path_scores.max(axis=0) - penalty)[:, ::-1]

    def backward(next_labels: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return np.where(
            keep_label[next_labels, positions], next_labels, best_labels[:, positions]
        )

    return solve_recurrence(best_labels, lengths[::-1], backward)[0, ::-1]


def _get_script_id(character: str) -> int:
    if unicodedata.category(character)[0] not in "LM":
        return 0
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        if any(first <= ord(character) <= last for first, last in ranges):
            return script_id
    return _OTHER_SCRIPT if character.isalpha() else 0


_SCRIPTS = CharacterMap(_get_script_id)
_LETTERS = CharacterMap(
    lambda letter: ord(letter.lower()[0]) if _get_script_id(letter) else 0
)


class _WordFeatures(NamedTuple):
    """Words (single-script letter runs), with one feature per word and three n-grams per letter."""

    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    features: np.ndarray
    grams: list[np.ndarray]


def _words(text: str) -> Iterator[_WordFeatures]:
    def to_feature_index(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - _FEATURE_BITS)).view(np.int64)

    for offset, codes in iter_code_point_chunks(text):
        scripts = _SCRIPTS(codes)
        letters = _LETTERS(codes)
        starts, ends = find_runs(scripts)
        letter_positions, padded = (
            np.flatnonzero(letters),
            np.pad(letters, 1).astype(np.uint64) + 1,
        )
        # For each letter: its unigram, the bigram starting at it and the trigram centered on it.
        ngrams = (
            hash_ngrams(padded[1:], 1),
            hash_ngrams(padded[1:], 2),
            hash_ngrams(padded, 3),
        )
        yield _WordFeatures(
            starts + offset,
            ends + offset,
            scripts[starts],
            to_feature_index(hash_words(letters, starts)),
            [to_feature_index(hashes.take(letter_positions)) for hashes in ngrams],
        )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages).tolist():
            counts = totals.setdefault(language, np.zeros(_NUM_COUNTERS, np.int64))
            for texts in iter_text_blocks(batch["text"].filter(languages == language)):
                for words in _words("\n".join(texts)):
                    counter_ids = np.concatenate(
                        [words.features, *words.grams, _NUM_FEATURES + words.scripts]
                    )
                    counts += np.bincount(counter_ids, minlength=_NUM_COUNTERS)
    for language, counts in totals.items():
        nonzero = np.flatnonzero(counts)
        columns = {
            "language": np.full_like(nonzero, language),
            "counter": nonzero,
            "n": counts[nonzero],
        }
        yield pa.record_batch(columns)


def _score_words(model: LanguageModel, words: _WordFeatures) -> np.ndarray:
    letter_scores = sum(model.weights.take(ngrams, axis=1) for ngrams in words.grams)
    word_scores = np.add.reduceat(
        letter_scores, lengths_to_offsets(words.ends - words.starts)[:-1], axis=1
    )
    scores = word_scores / len(words.grams) + model.weights.take(words.features, axis=1)
    is_candidate = model.uses_script.take(words.scripts, axis=1)
    scores -= np.where(is_candidate, scores, -np.inf).max(axis=0)
    # Clip the scores so that a single name or loanword cannot outweigh the switch penalty.
    return np.where(
        is_candidate, np.maximum(scores, -_MAX_EVIDENCE_PER_WORD), _EXCLUDED_SCORE
    )


def _label_texts(model: LanguageModel, penalty: float, texts: list[str]) -> list[dict]:
    results = [{"lang": UNDETERMINED, "score": 0.0, "spans": []} for _ in texts]
    texts = [text if any(map(str.isalpha, text)) else "" for text in texts]
    if not model.languages or not any(texts):
        return results

    joined, offsets = join_lines(texts)
    scored_chunks = (
        (words.starts, words.ends, _score_words(model, words))
        for words in _words(joined)
    )
    starts, ends, scores = (
        np.concatenate(parts, axis=-1) for parts in zip(*scored_chunks)
    )
    text_bounds = np.searchsorted(starts, offsets)
    labels = viterbi(scores, np.diff(text_bounds), penalty)

    span_bounds = np.union1d(text_bounds, np.flatnonzero(np.diff(labels)) + 1)
    first_word = span_bounds[:-1]
    last_word = span_bounds[1:] - 1
    rows = np.searchsorted(text_bounds, first_word, "right") - 1
    labels = labels[first_word]
    spans = np.stack(
        [
            rows,
            starts[first_word] - offsets[rows],
            ends[last_word] - offsets[rows],
            labels,
        ],
        1,
    )
    for row, start, end, label in spans.tolist():
        results[row]["spans"].append((start, end, model.languages[label]))

    span_scores = np.add.reduceat(scores, first_word, axis=1).astype(np.float64)
    confidence = np.exp(
        span_scores[labels, np.arange(len(first_word))]
        - np.logaddexp.reduce(span_scores)
    )
    span_letter_counts = np.add.reduceat(ends - starts, first_word)
    letter_counts, weighted_counts = np.zeros((2, len(texts), len(model.languages)))
    np.add.at(letter_counts, (rows, labels), span_letter_counts)
    np.add.at(weighted_counts, (rows, labels), span_letter_counts * confidence)
    for row in np.unique(rows).tolist():
        primary_label = letter_counts[row].argmax()
        score = round(weighted_counts[row, primary_label] / letter_counts[row].sum(), 6)
        results[row].update(lang=model.languages[primary_label], score=score)
    return results
