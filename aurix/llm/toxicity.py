"""Toxicity scores: gradient-boosted trees over dense features of a text.

Labelled documents first give a lexicon: beginnings of words that are far more common in
toxic texts than in others, so that inflected forms count too.  The features are rates of
lexicon words (all of them, those close to a word that addresses the reader, and those
found only after undoing look-alike characters), of obfuscated and capital words, and of
punctuation.  Isotonic regression on documents that the trees haven't seen turns their
output into a probability.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from aurix.llm.scratch import stored
from aurix.llm.text import record_batch, utf8

#: Labelled documents that a model is fitted on, at most; chosen by the hash of their id.
MAX_LABELLED = 30_000
#: Letters of a word's beginning, how much likelier it is in a toxic text, the share of toxic texts it must be in, and how many the lexicon holds at most.
BEGINNINGS, LIKELIER, LEAST_SHARE, MAX_LEXICON = range(3, 9), 20, 0.005, 5_000
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine euch euer ihr tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split())
#: Characters that stand for letters.
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
#: Words between a lexicon word and one that addresses the reader, at most.
NEAR = 3

_LEXICON, _HIDDEN, _SECOND, _OBFUSCATED, _CAPITALS = 1, 2, 4, 8, 16
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_INNER = re.compile(r"[^\W\d_][\d*@$!#%&]+[^\W\d_]")


def plain(word: str) -> str:
    """A word in lower case without the punctuation around it."""
    return _EDGES.sub("", word).lower()


class Traits(dict):
    """The traits of words as bits, each worked out once."""

    def __init__(self, lexicon: frozenset):
        self._lexicon = lexicon

    def _listed(self, word: str) -> bool:
        return any(word[:n] in self._lexicon for n in BEGINNINGS if n <= len(word))

    def __missing__(self, data: bytes) -> int:
        raw = data.decode("utf-8", "replace")
        word = plain(raw)
        traits = _LEXICON * self._listed(word) + _SECOND * (word in SECOND_PERSON) + _CAPITALS * (len(word) > 2 and raw.isupper())
        if _INNER.search(raw):
            traits += _OBFUSCATED
            letters = re.sub(r"[\W\d_]", "", raw.lower().translate(LOOKALIKES))
            traits += _HIDDEN * (not traits & _LEXICON and self._listed(letters))
        if len(self) > 300_000:
            self.clear()
        self[data] = traits
        return traits


def dense_features(text: bytes, traits: Traits) -> list[float]:
    words = text.split()
    if not words:
        return [0.0] * 9
    found = np.frombuffer(bytes(map(traits.__getitem__, words)), np.uint8)
    listed = found & (_LEXICON | _HIDDEN) > 0
    second = np.convolve(found & _SECOND > 0, np.ones(2 * NEAR + 1))[NEAR : NEAR + len(found)] > 0
    counts = [listed.sum(), (listed & second).sum(), *((found & bit > 0).sum() for bit in (_HIDDEN, _OBFUSCATED, _CAPITALS)), text.count(b"!") + text.count(b"?"), sum(map(text.count, (b"#", b"*", b"$", b"%", b"&")))]
    return [float(np.log1p(listed.sum())), float(np.log1p(len(words))), *(float(n) / len(words) for n in counts)]


def features(text: Column, lexicon: frozenset) -> Column:
    """The features of a text as a vector."""

    @arrow_udf("array<double>")
    def dense(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        traits = Traits(lexicon)
        for batch in texts:
            yield pa.array([dense_features(text, traits) for text in utf8(batch)], pa.list_(pa.float64()))

    return array_to_vector(dense(text))


def learn_lexicon(examples: DataFrame) -> frozenset:
    """Word beginnings that mark toxic texts among ``examples`` (``text``, ``toxic``)."""

    def counts(batches):
        of = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(utf8(batch.column("text")), batch.column("toxic").to_pylist()):
                words = {plain(word) for word in text.decode("utf-8", "replace").split()}
                of[toxic].update({word[:n] for word in words for n in BEGINNINGS if n <= len(word)})
        rows = [(start, of[1][start], of[0][start]) for start in of[0].keys() | of[1].keys()]
        yield record_batch(rows, pa.schema([("start", pa.string()), ("toxic", pa.int64()), ("other", pa.int64())]))

    n_toxic, n = examples.agg(F.sum("toxic"), F.count("*")).first()
    seen = examples.select("text", "toxic").mapInArrow(counts, "start string, toxic long, other long")
    seen = seen.groupBy("start").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    likelier = (F.col("toxic") + 0.5) / (F.col("other") + 0.5) * ((n - n_toxic + 1) / (n_toxic + 1))
    # In three toxic texts at least, or in all of them if there are fewer.
    found = seen.where((likelier >= LIKELIER) & (F.col("toxic") >= max(min(3, n_toxic), LEAST_SHARE * n_toxic)))
    return frozenset(row.start for row in found.orderBy(likelier.desc(), "start").limit(MAX_LEXICON).collect())


@dataclass(frozen=True)
class ToxicityModel:
    """``trees`` is null if the labels were all alike, or all but one, which can't be both
    learned from and checked against; then every text scores ``share``."""

    lexicon: frozenset
    trees: PipelineModel | None
    share: float

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """``(row, score)``: each row of ``docs`` as a struct, and the probability that its
        text is toxic.  A null text counts as an empty one."""
        row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
        if self.trees is None:
            return docs.select(row, F.lit(self.share).alias("score"))
        scored = self.trees.transform(docs.select(row, features(F.col(text_col), self.lexicon).alias("features")))
        return scored.select("row", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit on the documents that ``labels`` marks with 0 or 1; other labels are ignored.
    Of more than ``max_labelled`` labels, those with the smallest hashes of their id count.
    A quarter of each class, one document at least, calibrates; the rest is fitted on."""
    marks = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("marked"), F.col(label_col).cast("int").alias("toxic"))
    marks = marks.orderBy(F.xxhash64("marked"), "marked").limit(max_labelled)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # At most ``max_labelled`` pairs of numbers, so the texts stay where they are.
    examples = stored(texts.join(F.broadcast(marks), F.col("id") == F.col("marked")).select("id", "text", "toxic"), "labelled-texts")
    # 52 bits, which the quantile's floating-point numbers hold exactly.
    draw = F.shiftrightunsigned(F.xxhash64("id", F.lit("calibration")), 12)
    n_toxic, n = examples.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    classes = examples.select("toxic", draw.alias("draw")).distinct().groupBy("toxic").agg(F.count("*").alias("n"), F.percentile_approx("draw", 0.25).alias("quarter"))
    quarters = {r.toxic: r.quarter for r in classes.where("n > 1").collect()}
    if len(quarters) < 2:
        return ToxicityModel(frozenset(), None, n_toxic / n if n else 0.0)
    fitted = draw > F.when(F.col("toxic") == 1, quarters[1]).otherwise(quarters[0])
    lexicon = learn_lexicon(examples.where(fitted))
    rows = stored(examples.select(features(F.col("text"), lexicon).alias("features"), F.col("toxic").cast("double").alias("label"), fitted.alias("fitted")), "labelled-features")
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, seed=1).fit(rows.where("fitted"))
    calibrated = IsotonicRegression(featuresCol="probability", featureIndex=1, predictionCol="score").fit(trees.transform(rows.where("not fitted")))
    return ToxicityModel(lexicon, PipelineModel([trees, calibrated]), n_toxic / n)
