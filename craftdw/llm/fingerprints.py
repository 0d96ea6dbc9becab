"""Near-duplicate documents by SimHash, compared around the words of a covering code.

A SimHash fingerprint has 64 bits; texts are near duplicates when theirs differ in few.
The anchors are words of a covering code: two Golay codes side by side on the first 46
bits.  Each of them is perfect with radius 3, so every fingerprint has exactly one
anchor at home, at most 3 bits away in either part.  A fingerprint that differs from it
in d bits lies at most d bits further from that anchor.  So each fingerprint also
visits every anchor within the radius plus the threshold, and any two linked ones meet
at both of their homes.

Where many fingerprints crowd around one anchor, comparing them would grow with the
square of their number.  Those use the finest covering code instead, in which every
fingerprint is an anchor and the radius is 0: two fingerprints differ in at most two
bits exactly if some fingerprint is at most one bit from both.  All that meet there
are linked, so nothing needs comparing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from craftdw.operators.graph import components

SHINGLE = 3
SEED = 42
THRESHOLD = 2

_BITS, _RADIUS = 23, 3
#: Generator polynomial of the binary Golay code, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
_BLANK = re.compile(rb"[\x20\x09-\x0D]")


def _word_blocks(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The text's words in lists of about ``size`` bytes; each list repeats the last words of the one before."""
    start, kept = 0, []
    while start < len(text):
        edge = _BLANK.search(text, start + size)
        end = edge.start() if edge else len(text)
        found = kept + text[start:end].lower().split()
        yield found
        start, kept = end, found[-(SHINGLE - 1) :]


def fingerprint(text: bytes | None) -> int:
    """SimHash of a UTF-8 text: each bit set in over half the hashes of its three-word shingles.

    Only A-Z are lower-cased.  A text with fewer words is one shingle; without words
    the fingerprint is 0.
    """
    votes, total, short = np.zeros(64, np.int64), 0, []
    for found in _word_blocks(text or b""):
        if len(found) < SHINGLE:
            short = found
            continue
        joined = b" ".join(found)
        ends = list(accumulate(len(w) + 1 for w in found))
        hashes = [xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip([0, *ends], ends[SHINGLE - 1 :])]
        votes += _votes(hashes)
        total += len(hashes)
    if not total and short:
        votes, total = _votes([xxh64_intdigest(b" ".join(short), SEED)]), 1
    return int(np.packbits(2 * votes > total, bitorder="little").view("<u8")[0])


def _votes(hashes: list[int]) -> np.ndarray:
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.sum(axis=0, dtype=np.int64)


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every row; the 64 bits are stored as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((fingerprint(t.as_py()) for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(marks.view(np.int64))], ["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, fingerprint long")


class _Anchors:
    """For each part of a fingerprint, the code words around it by their distance beyond the radius."""

    def __init__(self) -> None:
        weight = np.bitwise_count(errors := np.arange(1 << _BITS, dtype=np.uint32))
        errors = errors[weight <= _RADIUS + THRESHOLD]
        rest = self._remainder(errors)
        order = np.argsort(rest, kind="stable")
        errors, rest = errors[order], rest[order]
        excess = np.maximum(np.bitwise_count(errors).astype(int) - _RADIUS, 0)
        self.errors = [errors[excess == e].astype(np.uint64) for e in range(THRESHOLD + 1)]
        self.starts = [np.searchsorted(rest[excess == e], np.arange((1 << 11) + 1)) for e in range(THRESHOLD + 1)]

    @staticmethod
    def _remainder(x: np.ndarray) -> np.ndarray:
        """Remainder by the generator polynomial: equal for words that lie alike around the code."""
        x = x.astype(np.uint32)
        for bit in range(_BITS - 1, 10, -1):
            x = np.where(x >> np.uint32(bit) & np.uint32(1), x ^ np.uint32(_GENERATOR << (bit - 11)), x)
        return x

    def around(self, marks: np.ndarray, slack: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(index of the fingerprint, anchor) for all anchors within the radius plus ``slack``, in blocks."""
        parts = [marks >> np.uint64(_BITS * i) & np.uint64((1 << _BITS) - 1) for i in (0, 1)]
        rests = [self._remainder(p) for p in parts]
        for excess in product(range(slack + 1), repeat=2):
            if sum(excess) > slack:
                continue
            at, anchor = np.arange(len(marks)), np.zeros(len(marks), np.uint64)
            for i, e in enumerate(excess):
                start, stop = self.starts[e][rests[i][at]], self.starts[e][rests[i][at] + 1]
                many = stop - start
                near = np.arange(many.sum()) + np.repeat(start - np.cumsum(many) + many, many)
                at, anchor = np.repeat(at, many), np.repeat(anchor, many)
                anchor |= (parts[i][at] ^ self.errors[e][near]) << np.uint64(_BITS * i)
            yield at, anchor


def _anchors(marks: DataFrame, slack: int) -> DataFrame:
    """The anchors within the radius plus ``slack`` of each fingerprint: (anchor, fingerprint)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = _Anchors()
        for batch in batches:
            found = batch.column("fingerprint").to_numpy()
            for at, anchor in anchors.around(found.view(np.uint64), slack):
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(found[at])], ["anchor", "fingerprint"])

    return marks.mapInArrow(run, "anchor long, fingerprint long")


def _links(marks: DataFrame, crowd: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most THRESHOLD bits apart."""
    homes = _anchors(marks, 0).withColumnRenamed("fingerprint", "a").checkpoint()
    guests = _anchors(marks, THRESHOLD).withColumnRenamed("fingerprint", "b")
    full = homes.groupBy("anchor").agg(F.count(F.lit(1)).alias("homes")).where(F.col("homes") > crowd).select("anchor").checkpoint()

    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    calm = homes.join(full, "anchor", "left_anti").join(guests.join(full, "anchor", "left_anti"), "anchor")
    met = calm.where((F.col("a") != F.col("b")) & (apart <= THRESHOLD)).select("a", "b")

    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)])
    crowded = guests.join(full, "anchor", "left_semi").select("b").distinct()
    close = crowded.select("b", F.explode(F.transform(flips, lambda f: F.col("b").bitwiseXOR(f))).alias("middle"))
    least = close.groupBy("middle").agg(F.min("b").alias("a"), F.max("b").alias("top")).where("a <> top").select("middle", "a")
    return met.unionByName(close.join(least, "middle").select("a", "b"))


def similar_documents(docs: DataFrame, crowd: int = 64) -> DataFrame:
    """Group documents whose fingerprints differ in at most two bits, directly or through others.

    ``docs`` needs doc_id and text.  Returns one row per row of docs: doc_id, fingerprint
    (16 hexadecimal digits) and component_id, the smallest doc_id of the group.  Anchors
    that are home to more than ``crowd`` fingerprints are searched by single bits.

    NULL, empty and blank texts have the fingerprint 0 and link like any other.  Rows that
    repeat a doc_id keep their own fingerprints.  A row without doc_id takes part in links
    but lends no id; a group of such rows has a NULL component_id.
    """
    signed = with_fingerprints(docs).checkpoint()
    marks = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    # components() wants vertices in random order; the hash of one long is a permutation, so none collide
    vertex = F.xxhash64
    joined = components(_links(marks.select("fingerprint"), crowd).select(vertex("a").alias("a"), vertex("b").alias("b")))
    named = marks.withColumn("vertex", vertex("fingerprint")).join(joined, "vertex", "left")
    named = named.withColumn("component", F.coalesce("component", "vertex")).select("fingerprint", "doc_id", "component").checkpoint()
    lowest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = named.join(lowest, "component").select("fingerprint", "component_id")
    return signed.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
