"""Toxicity scores from a linear classifier over character n-grams.

The features are the character n-grams of a text, present or absent, each scaled by its naive Bayes log-count
ratio between toxic and other training texts; a logistic regression weighs them. The classifier is fitted on a
bounded sample of the labelled texts and then scores every text in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.common import hash_sample, slices, staged, table
from kpiforge.llm.hashing import WindowHasher

ORDERS = (4, 5, 6)
CHARS_AT_ONCE = 500_000
_FILTER_BITS = 22
#: The lower-case letter of each character of the basic plane; 0 for all that is no letter.
_LETTER = np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(1 << 16)], np.uint32)


@dataclass
class Model:
    """Weights of the chosen n-grams, by hash in ascending order, and the bias."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self.known = np.zeros(1 << _FILTER_BITS, bool)
        self.known[self.grams >> np.uint64(64 - _FILTER_BITS)] = True


def _ngrams(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """The hashes of all n-grams by start, for each order, and where the last blank of each text lies.

    Letters are lower-cased, and whatever lies between two words counts as one blank, which also stands before
    the first and after the last word of a text."""
    codes = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.where(codes < len(_LETTER), _LETTER[np.minimum(codes, len(_LETTER) - 1)], codes)
    kept = letters != 0
    kept[1:] |= kept[:-1].copy()
    kept[0] = True
    ends = np.cumsum(kept)[np.cumsum([len(t) + 1 for t in texts])] - 1
    hasher = WindowHasher(letters[kept].astype(np.uint64))
    return [hasher.fixed(n) for n in ORDERS], ends


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[: len(values)])
    return values[first], np.diff(np.append(first, len(values)))


def _chunks(texts: pd.Series) -> Iterator[tuple[slice, list[str]]]:
    values = texts.fillna("").tolist()
    for part in slices([len(t) for t in values], CHARS_AT_ONCE):
        yield part, values[part]


def _count_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many toxic and other texts each n-gram occurs, summed per piece of a batch."""
    for batch in batches:
        for part, texts in _chunks(batch["text"]):
            once = [_distinct(np.concatenate(_ngrams([t])[0]))[0] for t in texts]
            label = batch["label"].to_numpy()[part]
            for toxic in (0, 1):
                of_class = [grams for grams, is_toxic in zip(once, label) if is_toxic == toxic]
                if of_class:
                    found, n = _distinct(np.concatenate(of_class))
                    yield pd.DataFrame({"gram": found.view(np.int64), "toxic": n * toxic, "other": n * (1 - toxic)})


def _hits(texts: list[str], model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of text number and chosen n-gram number, each once."""
    by_order, ends = _ngrams(texts)
    owners, found = [], []
    for n, grams in zip(ORDERS, by_order):
        start = np.flatnonzero(model.known[grams >> np.uint64(64 - _FILTER_BITS)])
        at = np.searchsorted(model.grams, grams[start])
        at[at == len(model.grams)] = 0
        owner = np.searchsorted(ends, start, side="right")
        right = (model.grams[at] == grams[start]) & (start + n - 1 <= ends[owner])
        owners.append(owner[right])
        found.append(at[right])
    pairs = _distinct(np.concatenate(owners) * len(model.grams) + np.concatenate(found))[0]
    return pairs // len(model.grams), pairs % len(model.grams)


def _regression(owner: np.ndarray, gram: np.ndarray, ratio: np.ndarray, label: np.ndarray, penalty: float, rounds: int):
    """Logistic regression on presence times ``ratio`` by accelerated gradient descent."""
    n, value = len(label), ratio[gram]

    def margins(w, b):
        return np.bincount(owner, weights=value * w[gram], minlength=n) + b

    def slopes(error):
        return np.bincount(gram, weights=value * error[owner], minlength=len(ratio)) / n, error.mean()

    # The step is the inverse of the largest curvature, found by power iteration.
    at, at_bias, top = np.ones(len(ratio)), 1.0, 1.0
    for _ in range(20):
        at, at_bias = slopes(margins(at, at_bias))
        top = float(np.sqrt(at @ at + at_bias**2))
        at, at_bias = at / top, at_bias / top
    step = 1.0 / (0.3 * top + penalty)
    weights = ahead = np.zeros(len(ratio))
    bias = ahead_bias = float(np.log((label.sum() + 1) / (n - label.sum() + 1)))
    for k in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(margins(ahead, ahead_bias), -40, 40))) - label
        slope, slope_bias = slopes(error)
        new, new_bias = ahead - step * (slope + penalty * ahead), ahead_bias - step * slope_bias
        pull = k / (k + 3)
        ahead, ahead_bias = new + pull * (new - weights), new_bias + pull * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, bias


def train(
    docs: DataFrame,
    labels: DataFrame,
    rows: int = 20_000,
    max_grams: int = 5_000,
    min_texts: int = 8,
    penalty: float = 1e-4,
    rounds: int = 200,
) -> Model:
    """Fit the classifier on about ``rows`` labelled texts, or all if there are fewer, chosen by the hash of their id.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); rows with a null in either are left out, and an id with
    several labels counts as toxic if any of them says so. The ``max_grams`` n-grams that separate the classes
    best, out of those in at least ``min_texts`` texts, become features. With one class or no labelled text, the
    model has no features and gives every text the same score.
    """
    labelled = labels.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
    sample = hash_sample(labelled.groupBy("doc_id").agg(F.max("label").cast("double").alias("label")), "doc_id", rows)
    texts = staged(
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "label", "text"),
        "toxicity-sample",
    )
    size = texts.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("toxic")).first()
    toxic, other = size["toxic"], size["n"] - size["toxic"]
    p = (F.col("toxic") + 0.5) / F.lit(toxic + 1.0)
    q = (F.col("other") + 0.5) / F.lit(other + 1.0)
    counted = (
        texts.mapInPandas(_count_ngrams, "gram long, toxic long, other long")
        .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where(F.col("toxic") + F.col("other") >= min_texts)
        .select("gram", F.log(p / q).alias("ratio"), (F.abs(p - q) / F.sqrt(p + q)).alias("gain"))
        .orderBy(F.desc("gain"), "gram").limit(max_grams).toPandas()
    )
    grams = counted["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(grams)
    ratio = counted["ratio"].to_numpy(float)[order]
    model = Model(grams[order], np.zeros(len(grams)), float(np.log((toxic + 1) / (other + 1))))
    if not len(grams) or not toxic or not other:
        return model

    def present(batches):
        for batch in batches:
            for part, chunk in _chunks(batch["text"]):
                owner, gram = _hits(chunk, model)
                found = np.split(gram.astype(np.int32), np.searchsorted(owner, np.arange(1, len(chunk))))
                yield pd.DataFrame({"label": batch["label"].to_numpy()[part], "grams": [f.tobytes() for f in found]})

    seen = texts.mapInPandas(present, "label double, grams binary").toPandas()
    found = [np.frombuffer(g, np.int32) for g in seen["grams"]]
    owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
    weights, bias = _regression(owner, np.concatenate(found), ratio, seen["label"].to_numpy(), penalty, rounds)
    return Model(model.grams, weights * ratio, float(bias))


def score(docs: DataFrame, model: Model, column: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic, in ``column`` (replacing one of that name).
    A null or empty text has no n-grams, so its score is that of the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        model, out = shared.value, np.zeros(len(texts))
        if len(model.grams):
            for part, chunk in _chunks(texts):
                owner, gram = _hits(chunk, model)
                out[part] = np.bincount(owner, weights=model.weights[gram], minlength=len(chunk))
        return pd.Series(1 / (1 + np.exp(-np.clip(out + model.bias, -500, 500))))

    return docs.withColumn(column, probability("text"))


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels of the texts that are not held out, as ``doc_id`` and ``label``."""
    return labels.where(~held_out("doc_id")).select("doc_id", F.col("toxic").alias("label"))


def held_out(doc_id: str):
    """True for the fifth of the ids that the classifier never learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its toxicity score; the labels of a fifth of the ids are held out of training."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train(docs, training_labels(table(spark, tables_dir, "labels")))
    return score(docs, model, "score").select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
