"""Rank all documents for each query text by its words, skipping with bounds on pairs of terms.

MaxScore leaves out documents that cannot reach the best ones already found, judging by
the highest impact of each term.  Two rare terms seldom peak in the same document, so
the sum of their maxima promises too much.  Here the terms of a query go in pairs: the
documents that hold both are looked up once, and their highest joint impact, or the
highest single one if that is more, bounds the pair.  The bounds of all pairs of a query
add up to a tighter limit, so more documents are skipped without being scored.

1. One pass over the texts keeps, per document, its length and how often the terms that
   any query asks for occur.
2. Term weights follow from document counts.
3. Tasks search blocks of documents one after another.  Each block gets its lists and
   pair bounds first; a query's best documents so far set the score to reach next.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from craftdw.llm.words import PUNCTUATION, hash_words, slices

_NO_ID = 2**63 - 1  # stands for a NULL doc_id, so that it comes last among equal scores


def _asked_terms(items: DataFrame) -> DataFrame:
    """(item_id, terms): the distinct term hashes of each item; rows that share an item_id are one item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = hash_words(batch.column("text"), PUNCTUATION)
            terms = pa.ListArray.from_arrays(pa.array(found.bounds, pa.int32()), pa.array(found.hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), terms], ["item_id", "terms"])

    texts = items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    found = texts.mapInArrow(run, "item_id long, terms array<long>")
    return found.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).where(F.size("terms") > 0)


def _count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, length, terms, counts) of documents with a term; terms are positions in the sorted vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = hash_words(batch.column("text"), PUNCTUATION)
            length = np.diff(found.bounds)
            at = np.minimum(np.searchsorted(vocabulary, found.hashes), len(vocabulary) - 1)
            known = vocabulary[at] == found.hashes
            doc = np.repeat(np.arange(batch.num_rows), length)
            key, counts = np.unique(doc[known] * len(vocabulary) + at[known], return_counts=True)
            bounds = pa.array(np.searchsorted(key, np.arange(batch.num_rows + 1) * len(vocabulary)), pa.int32())
            terms = pa.ListArray.from_arrays(bounds, pa.array(key % len(vocabulary), pa.int32()))
            counts = pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(length, pa.int64()), terms, counts], ["doc_id", "length", "terms", "counts"]
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, length long, terms array<int>, counts array<int>").where("length > 0")


class Block:
    """The term lists of some documents, and a bound for each pair of terms."""

    def __init__(self, size: int, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, pairs: np.ndarray, terms: int):
        order = np.argsort(term, kind="stable")
        self.size, self.doc, self.impact = size, doc[order], impact[order]
        self.starts = np.searchsorted(term[order], np.arange(terms + 1))
        most = np.zeros(terms, np.int64)
        held = np.flatnonzero(np.diff(self.starts))
        if len(held):
            most[held] = np.maximum.reduceat(self.impact, self.starts[held])
        self.bounds = most[pairs].max(axis=1, initial=0)
        row = np.zeros(size, np.int64)
        for i in np.flatnonzero((most[pairs] > 0).all(axis=1) & (pairs[:, 0] != pairs[:, 1])):
            (first, one), (second, other) = self.list(pairs[i, 0]), self.list(pairs[i, 1])
            row[first] = one
            both = row[second] > 0
            self.bounds[i] = max(self.bounds[i], (row[second] + other)[both].max(initial=0))
            row[first] = 0

    def list(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that hold the term, ascending, and its impact in each."""
        part = slice(self.starts[term], self.starts[term + 1])
        return self.doc[part], self.impact[part]

    def best(self, pairs: np.ndarray, numbers: np.ndarray, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score at least ``floor`` (1 or more) for a query's pairs, and their scores."""
        order = np.argsort(-self.bounds[numbers], kind="stable")
        rest = np.append(np.cumsum(self.bounds[numbers][order][::-1])[::-1], 0)
        needed = int(np.argmax(rest < floor))  # a document without the pairs before this one stays below the floor
        score = np.zeros(self.size, np.int64)
        for pair in pairs[order[:needed]]:
            for term in set(pair.tolist()):
                doc, impact = self.list(term)
                score[doc] += impact
        open_ = np.flatnonzero(score + rest[needed] >= floor)
        for k in range(needed, len(order)):
            if not len(open_):
                break
            for term in set(pairs[order[k]].tolist()):
                doc, impact = self.list(term)
                if len(doc):
                    at = np.minimum(np.searchsorted(doc, open_), len(doc) - 1)
                    score[open_] += np.where(doc[at] == open_, impact[at], 0)
            open_ = open_[score[open_] + rest[k + 1] >= floor]
        return open_, score[open_]


def _search(counted: DataFrame, asked: list[Row], vocabulary: np.ndarray, top: int) -> DataFrame:
    """The best documents of each partition for each item: (item_id, doc_id, score)."""
    documents, terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the items' terms only
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)

    queries = []
    for row in asked:
        own = np.searchsorted(vocabulary, np.array(row.terms, np.int64).view(np.uint64))
        own = own[np.argsort(-weights[own], kind="stable")]
        queries.append(np.append(own, own[-1:] if len(own) % 2 else own[:0]).reshape(-1, 2))  # a last single term pairs with itself
    ids = [row.item_id for row in asked]
    pairs, numbers = np.unique(np.concatenate(queries), axis=0, return_inverse=True)
    numbers = np.split(numbers.reshape(-1), np.cumsum([len(q) for q in queries])[:-1])

    def block(batch: pa.RecordBatch) -> Block:
        length = batch.column("length").to_numpy()
        doc = np.repeat(np.arange(batch.num_rows), batch.column("terms").value_lengths().to_numpy())
        term, n = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        size = 100 - 50 + 50 * length * documents // terms
        impact = weights[term] * (1_000_000_000 * n // (1000 * n + 20 * size[doc]))
        return Block(batch.num_rows, doc, term, impact, pairs, len(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        found = [(none, none)] * len(queries)
        for batch in batches:
            if not batch.num_rows:
                continue
            lists, names = block(batch), batch.column("doc_id").fill_null(_NO_ID).to_numpy()
            for i, query in enumerate(queries):
                scores, docs = found[i]
                at, score = lists.best(query, numbers[i], int(scores[-1]) if len(scores) == top else 1)
                if len(at):
                    scores, docs = np.concatenate((scores, score)), np.concatenate((docs, names[at]))
                    keep = np.lexsort((docs, -scores))[:top]
                    found[i] = scores[keep], docs[keep]
        for i, (scores, docs) in enumerate(found):
            if len(scores):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[i]] * len(docs), pa.int64()), pa.array(docs, mask=docs == _NO_ID), pa.array(scores)],
                    ["item_id", "doc_id", "score"],
                )

    return counted.mapInArrow(run, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50, at_once: int = 20_000) -> DataFrame:
    """The ``top`` highest-scoring documents of each item: (item_id, rank, doc_id, score).

    ``docs`` needs doc_id and text, ``items`` item_id and text.  Terms are runs of letters,
    digits and characters beyond ASCII, with A-Z lower-cased; each counts once per item.
    Only scores above 0 are listed, equal ones by ascending doc_id.  The terms of at most
    ``at_once`` items are held in memory; more items are searched in several passes.

    NULL and blank texts have no terms and are never found; such items find nothing.  Rows
    that share an item_id are one item with the terms of all.  Repeated documents are
    ranked each on its own, and one without doc_id is listed after equal scores.  Terms are
    told apart by 64-bit hashes.
    """
    asked = _asked_terms(items).checkpoint()
    passes = max(1, math.ceil(asked.count() / at_once))
    found = []
    for i in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).collect()  # near at_once rows
        if rows:
            vocabulary = np.unique(np.concatenate([np.array(r.terms, np.int64) for r in rows]).view(np.uint64))
            found.append(_search(_count_terms(docs, vocabulary).checkpoint(), rows, vocabulary, top))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")
