"""Text quality by logistic regression over hashed word n-grams.

Words are runs of letters and digits or runs of other signs.  Each word and each pair of
neighbours is hashed to one of 2**18 weights; a pair of equal words is a feature of its
own.  The model learns by follow-the-regularised-leader updates, one labelled text after
another, and keeps most weights at exactly zero.  A score is the sigmoid of a sparse dot
product.

At most ``TRAIN_ROWS`` labelled texts, chosen by a hash of their id, are learned from.
Null and empty texts have no features and get the score of the bias alone.  Without
labelled texts every score is 0.5.  Labels other than 0 and 1, null ids and ids with
contradictory labels are not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farspark.llm.shingles import chunks, scramble, span_hashes

BITS = 18
TRAIN_ROWS = 8000
EPOCHS = 3
THRESHOLD = 0.3
#: Learning rate and its offset, and the weights of the absolute and the squared penalty.
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.02, 0.01

_KIND = np.array([0 if c in b" \t\n\v\f\r" else 1 if chr(c).isalnum() or c > 127 else 2 for c in range(256)], np.int8)


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts in a row, and the place where each text begins, with the end."""
    letters = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    kind = np.concatenate([[0], _KIND[letters], [0]])
    change = kind[1:] != kind[:-1]
    starts, ends = np.flatnonzero(change & (kind[1:] > 0)), np.flatnonzero(change & (kind[:-1] > 0))
    word = span_hashes(letters, starts, ends)
    edges = np.cumsum([0, *(len(t) + 1 for t in texts)])
    first = np.searchsorted(starts, edges)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    pair = np.where(word[1:] == word[:-1], np.uint64(1), scramble(word[:-1] * np.uint64(3) + word[1:]))
    both = np.concatenate([word, pair[owner[1:] == owner[:-1]]]) if len(word) else word
    of = np.concatenate([owner, owner[1:][owner[1:] == owner[:-1]]])
    order = np.argsort(of, kind="stable")
    return (both[order] >> np.uint64(64 - BITS)).astype(np.int64), np.searchsorted(of[order], np.arange(len(texts) + 1))


def score(texts: list[bytes], weights: np.ndarray) -> np.ndarray:
    """Probability of good quality; the last weight is the bias."""
    at, edges = features(texts)
    total = np.concatenate([[0.0], np.cumsum(weights[at], dtype=np.float64)])
    length = np.sqrt(np.maximum(np.diff(edges), 1))
    return 1 / (1 + np.exp(-np.clip((total[edges[1:]] - total[edges[:-1]]) / length + weights[-1], -30, 30)))


def train(texts: list[bytes], labels: list[int], epochs: int = EPOCHS) -> np.ndarray:
    """Weights after ``epochs`` passes of per-coordinate follow-the-regularised-leader updates."""
    z, n = np.zeros(2**BITS + 1), np.zeros(2**BITS + 1)
    rows = []
    for text in texts:
        at, count = np.unique(features([text])[0], return_counts=True)
        rows.append((np.append(at, 2**BITS), np.append(count / np.sqrt(max(count.sum(), 1)), 1.0)))

    def weight(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    for _ in range(epochs):
        for (at, value), label in zip(rows, labels, strict=True):
            w = weight(z[at], n[at])
            slope = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - label) * value
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += slope**2
    return weight(z, n).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
        rows: int = TRAIN_ROWS) -> np.ndarray:
    """Train in one task on at most ``rows`` labelled documents."""
    chosen = (labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(key)
              .agg(F.min(label).alias("_label"), F.max(label).alias("_other")).filter("_label = _other")
              .orderBy(F.xxhash64(key)).limit(rows).select(F.col(key).alias("_key"), "_label"))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = pd.concat([pd.DataFrame({"order": [], "text": [], "_label": []}), *batches]).sort_values(["order", "text"])
        yield pd.DataFrame({"w": [train([t.encode("utf-8", "surrogatepass") for t in known["text"]],
                                        known["_label"].tolist()).tobytes()]})

    known = docs.join(F.broadcast(chosen), F.col(key) == F.col("_key")).select(
        F.xxhash64(F.lit(1), "_key").alias("order"), F.coalesce(text, F.lit("")).alias("text"), "_label")
    model = known.repartition(1).mapInPandas(learn, "w binary").collect()
    return np.frombuffer(model[0][0], np.float32) if model else np.zeros(2**BITS + 1, np.float32)


def classify(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """The columns of ``docs`` without the text, with ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, part in chunks(batch[text]):
                yield batch.iloc[first:first + len(part)].drop(columns=text).assign(score=score(part, shared.value))

    others = docs.drop(text, "score")
    return docs.select(*others.columns, text).mapInPandas(judge, others.limit(0).withColumn("score", F.lit(0.0)).schema)


def held_out(key: Column) -> Column:
    """True for one id in five."""
    return F.crc32(F.encode(key.cast("string"), "UTF-8")) % 5 == 0


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of the ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out(F.col("doc_id")))
    scored = classify(docs, fit(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
