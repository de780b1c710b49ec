"""Toxicity scores from a linear classifier over character n-grams.

A document is the set of character n-grams (3 to 6 characters, word starts and ends
included) that occur anywhere in its lower-cased text, hashed into a fixed table. Each
n-gram is scaled by its naive Bayes log-count ratio, the log of how much more often toxic
than clean training documents hold it, and a logistic regression is fitted on the scaled
features. The features are sets, so an insult weighs the same in a note and in a book.

The classifier is fitted on at most ``per_class`` labelled rows of each class, taken in the
order of a hash of their id; one task fits it and returns the weights. Scoring is a single
pass over the documents, without a shuffle.

Odd rows: a null or empty text holds no n-gram and gets the score of the bias alone.
Repeated rows are scored alike, once per row. A null label is no label. Without labels of
both classes every score is the share of toxic labels, 0 if there are none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import source_path

SIZES = (3, 4, 5, 6)
TABLE_BITS = 18
PER_CLASS = 3000
FOLDS = 5


def held_out(doc_id: str = "doc_id", folds: int = FOLDS):
    """True for the one fold of ids whose labels no fit may see."""
    return F.crc32(F.col(doc_id).cast("string")) % folds == 0


def ngram_slots(text: str, seen: np.ndarray) -> np.ndarray:
    """Table slots of the distinct n-grams of ``text``; ``seen`` is scratch of table size."""
    words = " " + " ".join(text.lower().split()) + " "
    code = np.frombuffer(words.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    rolled, found = np.zeros(len(code), np.uint64), []
    for n in range(1, max(SIZES) + 1):
        if len(code) < n:
            break
        rolled = rolled[: len(code) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + code[n - 1 :] + np.uint64(n)
        if n in SIZES:
            found.append(((rolled ^ (rolled >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - TABLE_BITS))
    if not found:
        return np.empty(0, np.int64)
    slots = np.concatenate(found).astype(np.int64)
    order = np.arange(len(slots), dtype=seen.dtype)
    seen[slots] = order
    return slots[seen[slots] == order]


def fit(texts: list[str], toxic: np.ndarray, epochs: int = 5, rate: float = 0.1, penalty: float = 1e-4) -> np.ndarray:
    """Weights per table slot, the bias last, of the n-gram ratios' logistic regression."""
    size = 1 << TABLE_BITS
    if not len(texts) or toxic.min() == toxic.max():
        share = float(toxic.mean()) if len(texts) else 0.0
        return np.append(np.zeros(size), np.inf if share == 1 else -np.inf)
    seen = np.zeros(size, np.int64)
    slots = [ngram_slots(text, seen) for text in texts]
    counts = np.ones((2, size))
    for found, label in zip(slots, toxic, strict=True):
        counts[label, found] += 1
    ratio = np.log(counts[1] / (toxic.sum() + 2)) - np.log(counts[0] / ((1 - toxic).sum() + 2))
    weight, bias = np.zeros(size), 0.0
    squares, bias_square = np.full(size, 1e-8), 1e-8
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(slots)):
            found = slots[i]
            x = ratio[found]
            miss = 1 / (1 + np.exp(-np.clip(weight[found] @ x + bias, -30, 30))) - toxic[i]
            step = miss * x + penalty * weight[found]
            squares[found] += step * step
            weight[found] -= rate * step / np.sqrt(squares[found])
            bias_square += miss * miss
            bias -= rate * miss / np.sqrt(bias_square)
    return np.append(weight * ratio, bias)


def score_texts(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """Probability of toxicity for each text."""
    seen = np.zeros(len(weights) - 1, np.int64)
    logits = np.array([weights[ngram_slots(text, seen)].sum() + weights[-1] for text in texts])
    return 1 / (1 + np.exp(-np.clip(logits, -700, 700)))


def train(documents: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> np.ndarray:
    """Weights fitted on at most ``per_class`` labelled documents of each class."""
    usable = labels.where(~held_out()).select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("_toxic"))
    order = F.xxhash64("_id")
    sample = (
        usable.where("_toxic = 1").orderBy(order, "_id").limit(per_class)
        .unionByName(usable.where("_toxic = 0").orderBy(order, "_id").limit(per_class))
    )
    rows = documents.join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).select("text", "_toxic")

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = [(text or "", toxic) for batch in batches for text, toxic in zip(batch["text"], batch["_toxic"], strict=True)]
        read.sort()
        weights = fit([text for text, _ in read], np.array([toxic for _, toxic in read], np.int64))
        yield pd.DataFrame({"weights": [weights.astype(np.float32).tobytes()]})

    model = rows.repartition(1).mapInPandas(fitted, "weights binary").first()
    if model is None:
        return fit([], np.empty(0, np.int64))
    return np.frombuffer(model["weights"], np.float32).astype(np.float64)


def score(documents: DataFrame, weights: np.ndarray, out: str = "score") -> DataFrame:
    """``documents`` with the column ``out``, the probability that the text is toxic."""
    shared = documents.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = shared.value.astype(np.float64)
        for text in texts:
            yield pd.Series(score_texts([t or "" for t in text], table))

    return documents.withColumn(out, scored(F.coalesce(F.col("text"), F.lit(""))))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score and decision for every document, learnt from the labels outside the held-out fold."""
    documents = spark.read.parquet(source_path(base, "documents")).select("doc_id", "text")
    weights = train(documents, spark.read.parquet(source_path(base, "labels")))
    return score(documents, weights).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents that the classifier doesn't reject, with their own columns."""
    weights = train(spark.read.parquet(source_path(base, "documents")), spark.read.parquet(source_path(base, "labels")))
    return score(docs, weights, "_toxicity").where(F.col("_toxicity") < 0.5).drop("_toxicity")
