"""Toxicity by a classifier chain.

Categories are predicted one after another, each by a logistic model over the words
of the text and over what the chain predicted before.  In training those earlier
predictions come from models that have not seen the row (out of fold), so later
models learn from probabilities as uncertain as the ones they will meet.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from craftdw.llm.words import PUNCTUATION, WHITESPACE, hash_words, mix, slices

_BITS = 22
_SEPARATORS = bytes(sorted({*PUNCTUATION, *WHITESPACE}))


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words and word beginnings of all texts as hashed features, and the text that each belongs to.

    Beginnings stand for word stems, so that rare inflected forms count too.
    """
    words, stems = hash_words(texts, _SEPARATORS), hash_words(texts, _SEPARATORS, 4)
    row = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    hashes = np.concatenate([words.hashes, mix(stems.hashes)])
    return (hashes >> np.uint64(64 - _BITS)).astype(np.int64), np.concatenate([row, row])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class Link:
    """One model of the chain: weights of its words, then of earlier log-odds, then the constant."""

    words: np.ndarray
    weights: np.ndarray

    def odds(self, feature: np.ndarray, row: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, feature), max(len(self.words) - 1, 0))
        z = earlier @ self.weights[len(self.words) : -1] + self.weights[-1]
        if len(self.words):
            hit = self.words[at] == feature
            seen = np.unique(row[hit].astype(np.int64) * len(self.words) + at[hit])
            z += np.bincount(seen // len(self.words), self.weights[seen % len(self.words)], len(earlier))
        return np.clip(z, -8, 8)


_WORDS = 256  # that a link may use


def _telling(rows: DataFrame, categories: int) -> np.ndarray:
    """Features of rows (labels, features) that tell the labels of some category apart best, counted by Spark."""
    positive = [F.sum(F.get("labels", F.lit(i))).alias(f"y{i}") for i in range(categories)]
    total = rows.agg(F.count(F.lit(1)).alias("n"), *positive).first()
    seen = rows.select("labels", F.explode("features").alias("feature")).groupBy("feature").agg(F.count(F.lit(1)).alias("n"), *positive)
    seen = seen.where("n >= 5").checkpoint()
    best: set[int] = set()
    for i in range(categories):
        expected = F.col("n") * (total[f"y{i}"] / total["n"])
        surprise = F.abs(F.col(f"y{i}") - expected) / F.sqrt(expected + 1)
        best |= {r[0] for r in seen.orderBy(surprise.desc(), "feature").limit(2 * _WORDS).select("feature").collect()}
    return np.array(sorted(best), np.int64)


def _fit(feature: np.ndarray, row: np.ndarray, earlier: np.ndarray, label: np.ndarray, most: int = _WORDS, penalty: float = 1.0) -> Link:
    """Fit a link on distinct (row, feature) pairs, using the words that tell the labels apart best."""
    n, positive = len(label), label.sum()
    seen = np.bincount(feature, minlength=1 << _BITS)
    with_label = np.bincount(feature, label[row], minlength=1 << _BITS)
    words = np.flatnonzero(seen >= 5)
    expected = seen[words] * positive / n
    surprise = np.abs(with_label[words] - expected) / np.sqrt(expected + 1)
    del seen, with_label
    words = np.sort(words[np.argsort(-surprise, kind="stable")[:most]])

    x = np.zeros((n, len(words) + earlier.shape[1] + 1))
    at = np.minimum(np.searchsorted(words, feature), max(len(words) - 1, 0))
    if len(words):
        hit = words[at] == feature
        x[row[hit], at[hit]] = 1
    x[:, len(words) : -1] = earlier
    x[:, -1] = 1
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), penalty)
    ridge[-1] = 1e-3
    for _ in range(12):  # Newton's method
        p = _sigmoid(x @ w)
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, x.T @ (label - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return Link(words, w)


@dataclass
class Chain:
    categories: Sequence[str]
    links: list[Link] = field(default_factory=list)

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Probabilities, one row per text and one column per category."""
        feature, row = _buckets(texts)
        odds = np.zeros((len(texts), 0))
        for link in self.links:
            odds = np.column_stack([odds, link.odds(feature, row, odds)])
        return _sigmoid(odds)


def train(docs: DataFrame, labels: DataFrame, categories: Sequence[str], most_rows: int = 8_000, folds: int = 4) -> Chain:
    """Train a chain on at most ``most_rows`` labelled documents, chosen by a hash of doc_id.

    ``labels`` has doc_id and one 0/1 column per category, in the order of the chain;
    rows with a NULL label are left out.  Without labelled rows every probability is
    one half.
    """
    chosen = (
        labels.select(F.col("doc_id").cast("long"), *[F.col(c).cast("int") for c in categories])
        .dropna()
        .orderBy(F.xxhash64("doc_id"), "doc_id", *categories)
        .limit(most_rows)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            feature, row = _buckets(batch.column("text"))
            pairs = np.unique(row << _BITS | feature)
            edges = np.searchsorted(pairs >> _BITS, np.arange(batch.num_rows + 1))
            features = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array((pairs & (1 << _BITS) - 1).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("labels"), features], ["labels", "features"])

    # the chosen ids are at most most_rows, so they are sent to the texts
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = texts.join(F.broadcast(chosen), "doc_id").select("text", F.array(*categories).alias("labels"))
    chosen_rows = rows.mapInArrow(run, "labels array<int>, features array<int>").orderBy(F.xxhash64("features"), "labels").limit(most_rows).checkpoint()
    if chosen_rows.isEmpty():
        return Chain(categories, [Link(np.zeros(0, np.int64), np.zeros(i + 1)) for i in range(len(categories))])

    telling = _telling(chosen_rows, len(categories))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [f[np.isin(f, telling)].tobytes() for f in batch.column("features").to_numpy(zero_copy_only=False)]
            yield pa.RecordBatch.from_arrays([batch.column("labels"), pa.array(features, pa.binary())], ["labels", "features"])

    rows = chosen_rows.mapInArrow(keep, "labels array<int>, features binary").collect()  # a few hundred features each at most
    features = [np.frombuffer(r["features"], np.int32) for r in rows]
    row = np.repeat(np.arange(len(rows), dtype=np.int32), [len(f) for f in features])
    feature = np.concatenate(features)
    label = np.array([r["labels"] for r in rows], np.float32)
    fold = np.arange(len(rows)) % folds
    chain, earlier = Chain(categories), np.zeros((len(rows), 0))
    del features
    for i in range(len(categories)):
        chain.links.append(_fit(feature, row, earlier, label[:, i]))
        if i + 1 == len(categories):
            break
        unseen = np.zeros(len(rows))
        for f in range(folds):
            inside = fold != f
            if not inside.any() or inside.all():
                continue
            number = np.cumsum(inside) - 1
            pairs = inside[row]
            link = _fit(feature[pairs], number[row[pairs]], earlier[inside], label[inside, i])
            unseen[~inside] = link.odds(feature, row, earlier)[~inside]
        earlier = np.column_stack([earlier, unseen])
    return chain


def score_toxicity(docs: DataFrame, chain: Chain, threshold: float = 0.5) -> DataFrame:
    """Judge every text by the chain's last category.

    ``docs`` needs doc_id and text.  Returns one row per row of docs: doc_id,
    probabilities (one per category, in order) and toxic (the last is at least
    ``threshold``).  NULL and empty texts have no words and are judged on that.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            p = chain.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(list(p), pa.list_(pa.float64())), pa.array(p[:, -1] >= threshold)],
                ["doc_id", "probabilities", "toxic"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, probabilities array<double>, toxic boolean")


def drop_toxic(docs: DataFrame, chain: Chain, threshold: float = 0.5) -> DataFrame:
    """The rows of docs, all columns, whose text is not toxic."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(chain.predict(batch.column("text"))[:, -1] < threshold))

    return docs.mapInArrow(run, docs.schema)
