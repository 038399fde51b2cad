"""Language of a text from averaged embeddings of its hashed subwords.

Every byte n-gram of the lower-cased text has an embedding. Their mean goes through a linear
softmax, and both are trained by stochastic gradient descent. The confidence is calibrated on
examples that the model has not seen, and the confidence below which a prediction is rejected is
taken from the same examples.

The model is fitted to about ``EXAMPLES`` texts of each language, and of a very long one to
``SUBWORDS`` of its distinct subwords. It is a few megabytes, whatever the number of documents.
Predictions read whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.features import examples_of, ngram_buckets, spread
from tessera.llm.folds import fold_of
from tessera.sources.readers import read_table

EXAMPLES = 1500  # of each language
SUBWORDS = 1 << 13  # distinct ones that an example may have
SIZES, BITS, WIDTH = (2, 3, 4), 16, 12
UNDETERMINED = "und"
LOST = 0.001  # share of right predictions that rejection may cost
FOLDS, HELD_OUT = 3, 1


@dataclass
class LanguageModel:
    """``logits`` of every subword by language, their temperature, and the least accepted confidence."""

    languages: list[str]
    logits: np.ndarray
    offset: np.ndarray
    temperature: float
    accept_from: float

    def predict(self, text: bytes) -> tuple[str, float]:
        buckets = ngram_buckets(text.lower(), SIZES, BITS)
        p = softmax((self.logits[buckets].mean(0, dtype=np.float64) + self.offset) / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, languages: list[str], passes: int = 6) -> LanguageModel:
    """A model of examples given as distinct subword buckets and their shares of the text."""
    rng = np.random.default_rng(5)
    order = rng.permutation(len(labels))
    unseen, training = order[: len(order) // 5], order[len(order) // 5 :]
    subwords = rng.normal(0, 0.1, (1 << BITS, WIDTH)).astype(np.float32)
    output = rng.normal(0, 0.1, (len(languages), WIDTH)).astype(np.float32)
    offset = np.zeros(len(languages), np.float32)
    steps, step = max(1, passes * len(training)), 0
    for _ in range(passes):
        for i in rng.permutation(training):
            rate = np.float32(0.5 * (1 - step / steps))
            step += 1
            buckets, share = examples[i]
            own = subwords[buckets]
            mean = share @ own
            error = softmax(output @ mean + offset)
            error[labels[i]] -= 1
            back = error @ output
            output -= rate * np.outer(error, mean)
            offset -= rate * error
            # Each bucket's part of the mean is small, so subwords move at the rate of the whole text.
            subwords[buckets] = own - rate * np.outer(share / max(share.max(), 1e-9), back)
    model = LanguageModel(languages, subwords @ output.T, offset, 1.0, 0.0)
    if len(unseen):
        logits = np.array([examples[i][1] @ model.logits[examples[i][0]] + offset for i in unseen], np.float64)
        right = np.arange(len(unseen)), labels[unseen]
        loss = lambda t: -np.log(np.maximum(softmax(logits / t)[right], 1e-12)).mean()
        model.temperature = float(min(np.geomspace(0.2, 20, 60), key=loss))
        p = softmax(logits / model.temperature)
        sure = p.max(1)[p.argmax(1) == labels[unseen]]
        model.accept_from = float(min(0.5, np.quantile(sure, LOST))) if len(sure) else 0.0
    return model


def learn_languages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang"
) -> LanguageModel | None:
    """Fit a model to documents with a known language; None if there are none.

    Texts are picked by a hash of id and text, at a rate that gives about ``EXAMPLES`` of each
    language; a row that is repeated counts as one example. The driver holds the examples and one
    number per language.
    """
    known = docs.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
    rates = {r[0]: min(1.0, EXAMPLES / r[1]) for r in known.groupBy(language_column).count().collect()}
    if not rates:
        return None
    languages = sorted(rates)
    scale = 1 << 30
    most = F.create_map(*(F.lit(x) for name in languages for x in (name, int(rates[name] * scale))))
    number = F.create_map(*(F.lit(x) for k, name in enumerate(languages) for x in (name, k)))
    texts = known.select(F.xxhash64(id_column, text_column).alias("example"), F.col(text_column).alias("text"), F.col(language_column).alias("language"))
    picked = texts.where(F.pmod("example", F.lit(scale)) <= most[F.col("language")]).withColumn("label", number[F.col("language")])

    def subwords(text: bytes) -> np.ndarray:
        counted = np.unique(ngram_buckets(text.lower(), SIZES, BITS), return_counts=True)
        return np.concatenate([spread(x, SUBWORDS) for x in counted])

    found, labels = examples_of(picked, subwords)
    examples = []
    for buckets, counts in (x.reshape(2, -1) for x in found):
        examples.append((buckets, (counts / counts.sum()).astype(np.float32)))
    return fit(examples, labels, languages)


def predict_language(docs: DataFrame, model: LanguageModel | None, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, its confidence ``score`` and whether the prediction is ``accepted``.

    A text that is null or has no letter is ``und`` with score 0 and not accepted, and so is every
    text if there is no model. Columns of these names in ``docs`` are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts):
        import pandas as pd

        found = [(UNDETERMINED, 0.0) if t is None or sent.value is None else sent.value.predict(t) for t in texts]
        return pd.DataFrame(found, columns=["lang", "score"])

    text = F.col(text_column).cast("string")
    found = predict(F.when(text.rlike(r"\p{L}"), text.cast("binary")))
    least = model.accept_from if model else 0.0
    own = max(docs.columns, key=len) + "_"  # no column has this name
    return (
        docs.withColumn(own, found)
        .withColumns({"lang_pred": F.col(f"`{own}`.lang"), "score": F.col(f"`{own}`.score")})
        .withColumn("accepted", (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least))
        .drop(own)
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold_of("doc_id", FOLDS) == HELD_OUT
    found = predict_language(docs.select("doc_id", "text"), learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
