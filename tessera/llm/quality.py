"""Text quality: a linear classifier over n-grams weighted by how far they speak for a class.

Every n-gram that a text holds counts once, scaled by the logarithm of the ratio of its smoothed
shares in good and bad texts (a naive Bayes weight). A linear support vector machine is fitted to
these vectors, at unit length, by dual coordinate descent, and its margins are turned into
probabilities on examples that it has not seen, weighted by how common each class is. A word
that repeats the one before it is read as a mark, so that runs of any word have n-grams in common.

The model is fitted to at most ``EXAMPLES`` labelled texts of each class, and of a very long one to
``NGRAMS`` of its distinct n-grams. It is a few megabytes, whatever the number of documents, and goes
to the tasks that score them. Scores take in whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.features import examples_of, ngram_buckets, spread
from tessera.llm.folds import fold_of
from tessera.sources.readers import read_table

EXAMPLES = 3000  # of each class
NGRAMS = 1 << 14  # distinct ones that an example may have
SIZES, BITS = (3, 5), 18
GOOD_FROM = 0.7
FOLDS, HELD_OUT = 4, 2


def buckets_of(text: bytes, stamps: np.ndarray) -> np.ndarray:
    """The distinct n-gram buckets of a text, white space and repeated words apart."""
    words = text.split()
    marked = [b"\x01" if word == last else word for last, word in zip([b"", *words], words)]
    return distinct(ngram_buckets(b" ".join(marked), SIZES, BITS), stamps)


def distinct(buckets: np.ndarray, stamps: np.ndarray) -> np.ndarray:
    """Each bucket once; ``stamps`` is scratch space with a place for every bucket."""
    order = np.arange(len(buckets), dtype=np.int32)
    stamps[buckets] = order
    return buckets[stamps[buckets] == order]


@dataclass
class QualityModel:
    """``weight`` of an n-gram in the margin, ``square`` in the squared length, and the calibration."""

    weight: np.ndarray
    square: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, buckets: np.ndarray) -> float:
        return float(self.weight[buckets].sum() / np.sqrt(max(self.square[buckets].sum(), 1e-12)) + self.bias)

    def score(self, buckets: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(buckets) + self.offset, -30, 30))))


def calibrated(margins: np.ndarray, good: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the margins, by Newton's method on smoothed targets.

    ``share`` is the share of good texts among all, whatever it is among the margins.
    """
    n_good, n_bad = good.sum(), (~good).sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    counts = len(good) * np.where(good, share / n_good, (1 - share) / n_bad)
    x = np.c_[margins, np.ones(len(margins))]
    fit = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (counts * (p - target)) + 1e-3 * fit
        curve = (x * (counts * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        fit = fit - step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
    return float(max(fit[0], 1e-3)), float(fit[1])


def fit(examples: list[np.ndarray], good: np.ndarray, share: float, cost: float = 1.0, passes: int = 12) -> QualityModel:
    """A model of distinct n-gram buckets per example; a class without examples gives a constant score.

    ``share`` is the share of good texts, strictly between 0 and 1.
    """
    size = 1 << BITS
    if good.all() or not good.any():
        return QualityModel(np.zeros(size, np.float32), np.ones(size, np.float32), 0.0, 1.0, float(np.log(share / (1 - share))))
    rng = np.random.default_rng(11)
    unseen = np.zeros(len(good), bool)
    unseen[rng.permutation(len(good))[: len(good) // 5]] = True
    counts = [np.ones(size), np.ones(size)]
    for buckets, label, skip in zip(examples, good, unseen):
        if not skip:
            counts[int(label)][buckets] += 1
    ratio = (np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())).astype(np.float32)
    rows = [ratio[b] / np.sqrt(max((ratio[b] ** 2).sum(), 1e-12)) for b in examples]
    sign, alpha = np.where(good, 1.0, -1.0), np.zeros(len(good))
    weight, bias = np.zeros(size, np.float32), 0.0
    training = np.flatnonzero(~unseen)
    for _ in range(passes):
        for i in rng.permutation(training):
            gradient = sign[i] * (weight[examples[i]] @ rows[i] + bias) - 1
            moved = min(max(alpha[i] - gradient / 2, 0.0), cost)  # a row has length 1, and 1 for the bias
            change, alpha[i] = (moved - alpha[i]) * sign[i], moved
            if change:
                weight[examples[i]] += np.float32(change) * rows[i]
                bias += change
    model = QualityModel(weight * ratio, ratio**2, bias, 1.0, 0.0)
    held = np.flatnonzero(unseen)
    if good[held].any() and not good[held].all():
        model.slope, model.offset = calibrated(np.array([model.margin(examples[i]) for i in held]), good[held], share)
    return model


def learn_quality(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality"
) -> QualityModel:
    """Fit a model to the labelled documents: label 1 is good, 0 bad, any other or null unused.

    At most ``EXAMPLES`` labels of each class are used, picked by a hash of their ids. An id labelled
    both ways is bad. Of rows that share an id, one is an example; a null id has no label.
    """
    rated = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label")).where("label in (0, 1) and id is not null")
    known = rated.groupBy("id").agg(F.min("label").alias("label"))
    n_good, n = known.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("label")).first()
    picked = [known.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(EXAMPLES) for k in (0, 1)]

    def ngrams(text: bytes) -> np.ndarray:
        return spread(buckets_of(text, np.zeros(1 << BITS, np.int32)), NGRAMS)

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # Two limited picks: the broadcast side has at most 2 * EXAMPLES rows.
    rows = texts.join(F.broadcast(picked[0].union(picked[1])), "id").withColumn("example", F.xxhash64("id"))
    buckets, good = examples_of(rows, ngrams)
    return fit(buckets, good == 1, (n_good + 1) / (n + 2))


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is good. Null and empty texts get one too.

    Every row is kept, also repeated ones. A column named ``score_column`` is replaced, others stay.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts):
        stamps = np.zeros(1 << BITS, np.int32)
        return texts.map(lambda t: sent.value.score(buckets_of(t, stamps)))

    return docs.withColumn(score_column, score(F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fold."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = learn_quality(docs, labels.where(fold_of("doc_id", FOLDS) != HELD_OUT))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        (fold_of("doc_id", FOLDS) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
