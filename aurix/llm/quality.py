"""Quality rules: basic counts of a text, and how far its characters and common words
stray from what is usual in its language.

The references are histograms over all documents of a language, in which every document
long enough weighs the same: one of character classes, one of the language's common words
(those that make up at least ``COMMON`` of a mean document) and all others together.
The Jensen-Shannon distance (0: equal, 1: nothing in common) between a document's own
histograms and those decides.  A short text says too little about either, so it is not
judged by them; nor is a text in a language with fewer than ``LANGUAGE_DOCS`` long ones,
whose mean would be little more than the texts themselves.
"""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurix.llm.scratch import stored
from aurix.llm.text import WordHasher, covered, distinct, record_batch, utf8, window_hashes

#: A word is common from this mean share of a document on; so a language has 1 / COMMON at most.
COMMON = 0.005
#: A language has a reference from this many long documents on, however large the corpus is.
LANGUAGE_DOCS = 20
#: Languages whose references every task holds: the largest.  Those of others are joined to their documents.
HELD_LANGUAGES = 1_000
#: Words that a text needs before its histograms are judged, and before they count in a reference.
MIN_WORDS = 50
#: Largest distance that a text may have.
MAX_CHARACTER_DISTANCE, MAX_WORD_DISTANCE = 0.22, 0.4
#: Distinct words that a task counts before it sends them on.
HELD_WORDS = 200_000

_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_CLASSES = 8


def _character_classes() -> np.ndarray:
    """The class of each UTF-8 byte: lower case, capital, digit, white space, sentence
    punctuation, other ASCII, start of a two-byte character, start of a longer one.
    Bytes that continue a character have none."""
    classes = np.full(256, 5)
    classes[97:123], classes[65:91], classes[48:58] = 0, 1, 2
    classes[list(_SPACE)] = 3
    classes[list(b".,;:!?'\"()-")] = 4
    classes[128:192], classes[192:224], classes[224:] = _CLASSES, 6, 7
    return classes


_CLASS_OF = _character_classes()


def byte_counts(text: bytes) -> np.ndarray:
    parts = (np.bincount(np.frombuffer(text, np.uint8, min(len(text) - i, 1 << 20), i), minlength=256) for i in range(0, len(text), 1 << 20))
    return sum(parts, np.zeros(256, np.int64))


def class_counts(byte_count: np.ndarray) -> np.ndarray:
    return np.bincount(_CLASS_OF, byte_count, _CLASSES + 1)[:_CLASSES]


def distance(a: np.ndarray, b: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms, from 0 to 1."""
    a, b = a / a.sum(), b / b.sum()
    middle = (a + b) / 2

    def relative(p):
        return np.sum(p[p > 0] * np.log2(p[p > 0] / middle[p > 0]))

    return float(np.sqrt(max(0.0, (relative(a) + relative(b)) / 2)))


def language_references(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """``(of, n_docs, usual)`` for each language: its long documents, and as ``usual`` its
    mean histogram of character classes (kind 1) and the mean share of each of its common
    words (kind 2)."""

    def shares(batches):
        totals = defaultdict(float)
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), utf8(batch.column("text"))):
                words = text.lower().split()
                if len(words) < MIN_WORDS:
                    continue
                totals[lang, 0, b""] += 1
                classes = class_counts(byte_counts(text))
                for i, share in enumerate(classes / classes.sum()):
                    totals[lang, 1, b"%d" % i] += share
                for word, n in Counter(words).items():
                    totals[lang, 2, word] += n / len(words)
                if len(totals) > HELD_WORDS:
                    yield sent(totals)
                    totals.clear()
        yield sent(totals)

    def sent(totals):
        return record_batch([(*key, total) for key, total in totals.items()], pa.schema([("lang", pa.string()), ("kind", pa.int32()), ("entry", pa.binary()), ("total", pa.float64())]))

    rows = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    totals = rows.mapInArrow(shares, "lang string, kind int, entry binary, total double").groupBy("lang", "kind", "entry").agg(F.sum("total").alias("total"))
    # Rarer words can't be common in a language that has a reference.
    totals = stored(totals.where((F.col("kind") < 2) | (F.col("total") > COMMON * (LANGUAGE_DOCS - 1))), "word-shares")
    sizes = totals.where("kind = 0").select(F.col("lang").alias("of"), F.col("total").alias("n_docs"))
    means = totals.where("kind > 0").join(sizes.where(F.col("n_docs") >= LANGUAGE_DOCS), F.col("lang").eqNullSafe(F.col("of")))
    means = means.withColumn("share", F.col("total") / F.col("n_docs")).where((F.col("kind") == 1) | (F.col("share") >= COMMON))
    return means.groupBy("of", "n_docs").agg(F.sort_array(F.collect_list(F.struct("kind", "entry", "share"))).alias("usual"))


def _reference(usual: list) -> tuple[np.ndarray, dict[bytes, float]]:
    """The character classes and common words of a language, from (kind, entry, share)."""
    classes, words = np.zeros(_CLASSES), {}
    for kind, entry, share in usual:
        if kind == 1:
            classes[int(entry)] = share
        else:
            words[bytes(entry)] = share
    return classes, words


def _distances(text: bytes, byte_count: np.ndarray, n_words: int, reference) -> tuple[float | None, float | None]:
    if reference is None or n_words < MIN_WORDS:
        return None, None
    classes, common = reference
    counts = Counter(filter(common.__contains__, text.lower().split()))
    own = np.array([*map(counts.__getitem__, common), n_words - counts.total()], float)
    usual = np.array([*common.values(), max(0.0, 1 - sum(common.values()))])
    return distance(class_counts(byte_count), classes), distance(own, usual)


def basic_counts(text: bytes, words: np.ndarray, byte_count: np.ndarray, window: int = 8) -> tuple[int, int, int, int]:
    """Code points in words, symbols, repeated lines, and words in repeated windows.
    ``words`` holds the hash of each word."""
    characters = int(byte_count.sum() - byte_count[128:192].sum() - byte_count[list(_SPACE)].sum())
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    hashes, repeated = window_hashes(words, window), 0
    if len(distinct(hashes)) < len(hashes):
        _, place, times = np.unique(hashes, return_inverse=True, return_counts=True)
        repeated = int(covered(np.flatnonzero(times[place] > 1), window, len(words)).sum())
    return characters, int(byte_count[list(_SYMBOLS)].sum()), len(lines) - len(set(lines)), repeated


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document: ``id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under 20 words, or over 30 % of
    them in repeated windows), ``kept``, ``character_distance`` and ``word_distance`` (null
    if not judged).

    A null text has no words.  A null language is a language of its own.
    """
    found = language_references(docs, lang_col, text_col)
    largest = found.orderBy(F.desc("n_docs"), "of").limit(HELD_LANGUAGES + 1).collect()
    held = {row.of: _reference(row.usual) for row in largest[:HELD_LANGUAGES]}
    references = docs.sparkSession.sparkContext.broadcast(held)
    schema = pa.schema([("id", pa.int64()), *((c, pa.int64()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), ("base_failed", pa.bool_()), ("kept", pa.bool_()), ("character_distance", pa.float64()), ("word_distance", pa.float64())])

    def score(batches):
        hasher = WordHasher()
        for batch in batches:
            out = []
            joined = batch.column("usual").to_pylist() if "usual" in batch.schema.names else [None] * len(batch)
            for one, lang, text, usual in zip(batch.column("id").to_pylist(), batch.column("lang").to_pylist(), utf8(batch.column("text")), joined):
                reference = _reference(map(dict.values, usual)) if usual else references.value.get(lang)
                words, byte_count = hasher(text), byte_counts(text)
                counts = basic_counts(text, words, byte_count)
                failed = len(words) < 20 or 100 * counts[3] > 30 * len(words)
                characters, common = _distances(text, byte_count, len(words), reference)
                near = characters is None or (characters <= MAX_CHARACTER_DISTANCE and common <= MAX_WORD_DISTANCE)
                out.append((one, len(words), *counts, failed, near and not failed, characters, common))
            yield record_batch(out, schema)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    scores = "id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, character_distance double, word_distance double"
    if len(largest) <= HELD_LANGUAGES:
        return rows.mapInArrow(score, scores)
    # Each of the other languages has a small share of the documents, so none makes a large task.
    is_held = F.coalesce(F.col("lang").isin([lang for lang in held if lang is not None]), F.lit(None in held))
    others = rows.where(~is_held).join(found.select("of", "usual"), F.col("lang").eqNullSafe(F.col("of")), "left").drop("of")
    return rows.where(is_held).mapInArrow(score, scores).union(others.mapInArrow(score, scores))
