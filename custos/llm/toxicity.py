"""Toxicity: gradient-boosted trees over dense features, with isotonic calibration.

The lexicon is learned: words and word beginnings that toxic documents use far
more often than others. The features say how much of a text it covers, how near to
a second-person word, and how the text uses capitals, punctuation and disguised
letters.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from itertools import islice
from math import log

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from custos.llm.packing import packed, row_columns
from custos.llm.storage import stored
from custos.workspace import new_run_dir

#: Labelled documents of either class that the model is fitted on at most.
SAMPLE = 10_000
#: Parts of the labelled documents; each is scored by trees fitted on the others, and these scores calibrate.
FOLDS = 5
#: Words for the addressed person in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tus usted ustedes".split())
#: Signs that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
_BEGINNINGS = (4, 5, 6)
_REMEMBERED = 500_000
_UPPER, _SIGNS, _DIGITS = (np.array([f(chr(b)) if b < 128 else False for b in range(256)]) for f in (str.isupper, lambda c: c.isprintable() and not c.isalnum() and c != " ", str.isdigit))


def entries(word: str) -> tuple[str, ...]:
    """The lexicon entries that a word can match: itself and its beginnings, in lower case and undisguised."""
    plain = "".join(c for c in word.rstrip("!.,;:?").lower().translate(DISGUISES) if c.isalpha())
    return tuple(dict.fromkeys([plain, *(plain[:n] + "*" for n in _BEGINNINGS if len(plain) > n)])) if plain else ()


class Lexicon:
    """How often each entry occurs in toxic and in other documents."""

    def __init__(self, counts: dict[str, tuple[int, int]], toxic: int, other: int):
        self.counts, self.sizes = counts, (toxic, other)
        self.known: dict[float | None, dict[str, float]] = {}

    def _weight(self, word: str, label: float | None) -> float:
        best = 0.0
        for entry in entries(word):
            toxic, other = self.counts.get(entry, (0, 0))
            toxic, other = toxic - (label == 1), other - (label == 0)  # a labelled document doesn't vouch for itself
            if toxic >= 2:
                best = max(best, log((toxic + 0.5) / (self.sizes[0] + 1) * (self.sizes[1] + 1) / (max(other, 0) + 0.5)))
        return best

    def weights(self, words: list[str], label: float | None) -> np.ndarray:
        known = self.known.setdefault(label, {})
        if len(known) > _REMEMBERED:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self._weight(word, label)
        return np.fromiter(map(known.__getitem__, words), np.float64, len(words))

    def features(self, text: str, label: float | None = None) -> list[float]:
        words = text.split()
        n = max(1, len(words))
        weights = self.weights(words, label)
        top = np.zeros(4)
        if len(words):
            highest = np.sort(weights[np.argpartition(weights, -4)[-4:]] if len(words) > 4 else weights)[::-1]
            top[: len(highest)] = highest
        hits = np.flatnonzero(weights > 4)
        near = sum(not SECOND_PERSON.isdisjoint(w.lower().strip(".,!?") for w in words[max(0, k - 3) : k + 4]) for k in hits.tolist())
        disguised = sum(not words[k].strip(".,;:!?").isalpha() for k in hits.tolist())
        signs = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
        size = max(1, int(signs.sum()))
        rates = [float(signs[kind].sum()) / size for kind in (_UPPER, _SIGNS, _DIGITS)]
        return [*top.tolist(), len(hits), len(hits) / n, float(weights.sum()) / n, near / n, disguised / n, *rates, text.count("!") / size, log(n)]


def _lexicon(rows: DataFrame) -> Lexicon:
    """Entries in three toxic documents at least that are several times as frequent there as elsewhere."""

    def count(batches):
        batches = iter(batches)
        while some := list(islice(batches, 8)):
            found = (Counter(), Counter())
            for batch in some:
                for label, text in zip(batch.column("label").to_pylist(), batch.column("text").to_pylist(), strict=True):
                    found[label == 0].update({e for w in set((text or "").split()) for e in entries(w)})
            names = list(found[0].keys() | found[1].keys())
            yield pa.record_batch([pa.array(names, pa.string()), *(pa.array([c[e] for e in names], pa.int64()) for c in found)], ["entry", "toxic", "other"])

    sizes = rows.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    odds = (F.col("toxic") + 0.5) / (sizes[0] + 1) / ((F.col("other") + 0.5) / (sizes[1] + 1))
    top = (
        rows.select("label", "text").mapInArrow(count, "entry string, toxic bigint, other bigint")
        .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where("toxic >= 3").where(odds > 4).collect()
    )
    return Lexicon({r.entry: (r.toxic, r.other) for r in top}, *sizes)


def _with_features(docs: DataFrame, lexicon: Lexicon, label=None) -> DataFrame:
    known = docs.sparkSession.sparkContext.broadcast(lexicon)  # each worker remembers the words it has weighed

    @F.arrow_udf(ArrayType(DoubleType()))
    def features(text: pa.Array, label: pa.Array) -> pa.Array:
        found = [known.value.features(t or "", x) for t, x in zip(text.to_pylist(), label.to_pylist(), strict=True)]
        return pa.array(found, pa.list_(pa.float64()))

    return docs.withColumn("_features", array_to_vector(features("text", F.lit(None).cast("double") if label is None else F.col(label))))


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``docs`` plus ``score``, the probability that ``text`` is toxic, learned from ``labels`` (``doc_id, label`` 0 or 1).

    At most ``sample`` labelled documents of either class are used, chosen by a hash
    of their ids and weighted back to the classes' true shares. All of them fit the
    trees, and cross-fitted scores calibrate. Null labels are left out. If a class has no
    document, every text gets the share of toxic labels, or 0 without labels. Null
    texts count as empty. A column ``score`` of ``docs`` is replaced.
    """
    folder = new_run_dir(docs.sparkSession, "toxicity")
    labels = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("double").alias("label"))
    sizes = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    by_hash = lambda x: labels.where(F.col("label") == x).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    chosen = by_hash(0).union(by_hash(1))
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), f"{folder}/labelled")
    lexicon = _lexicon(rows)
    if min(lexicon.sizes) == 0:
        return docs.withColumn("score", F.lit(sizes.get(1.0, 0) / max(1, sum(sizes.values()))))
    weight = F.when(F.col("label") == 1, sizes[1.0] / min(sample, sizes[1.0])).otherwise(sizes[0.0] / min(sample, sizes[0.0]))
    known = _with_features(rows, lexicon, "label").select("doc_id", "label", weight.alias("weight"), "_features")
    known = stored(known, f"{folder}/features").coalesce(4)
    learner = GBTClassifier(
        featuresCol="_features", labelCol="label", weightCol="weight", predictionCol="_class", maxDepth=3, maxIter=12, stepSize=0.3, seed=7
    )
    learner = learner.setProbabilityCol("_p").setRawPredictionCol("_raw")
    trees = learner.fit(known)
    # Each class is dealt out evenly; its first document goes to a fold of its own, so that no fold holds all documents.
    nth = F.dense_rank().over(Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id"))
    dealt = stored(known.withColumn("fold", (nth + F.col("label").cast("int")) % FOLDS), f"{folder}/folds").coalesce(4)
    folds = [r.fold for r in dealt.select("fold").distinct().orderBy("fold").collect()]
    judged = reduce(DataFrame.union, [learner.fit(dealt.where(F.col("fold") != k)).transform(dealt.where(F.col("fold") == k)) for k in folds])
    probability = vector_to_array("_p")[1]
    curve = IsotonicRegression(featuresCol="_probability", labelCol="label", weightCol="weight", predictionCol="_score").fit(
        judged.withColumn("_probability", probability)
    )
    scored = curve.transform(trees.transform(_with_features(packed(docs, "text"), lexicon)).withColumn("_probability", probability))
    # The trees' own probability breaks the ties that the calibrated steps leave.
    score = 0.98 * F.col("_score") + 0.02 * F.col("_probability")
    return scored.select(*row_columns(docs, ["score"]), score.alias("score"))
