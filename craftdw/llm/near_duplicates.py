"""Near-duplicate documents by MinHash with tensored banding.

Two texts are near duplicates when the Jaccard similarity of their word-shingle
sets reaches a threshold.  Candidates come from hash tables whose keys pair one
entry of a collection A with one of a second collection B: ``tables`` hashes in
each collection give ``tables ** 2`` keys, so the number of minhashes grows only
with the square root of the number of tables.  Candidates are then confirmed on
their full shingle sets.

1. One pass over the texts leaves a small row per document: set size, a 128-bit
   digest of the set, and the entries of A and B.  Equal sets form one class from
   here on, so copies cost nothing further.
2. Only classes that share an entry of A with another class form table keys.
   Every class links to the smallest one under its key, and connected links form
   clusters of candidates.
3. Every set is compared with the smallest one it shares a key with.  That connects
   nearly all copies at the cost of sending each set once.
4. Only clusters that are still in pieces are compared further.  Their largest piece
   meets the rest, and the rest meets itself; sets of one piece are not compared.
   Similar sets have similar sizes, so this goes by size class.  A class over ``block``
   shingles is dealt into blocks, and each pair of blocks is one unit of work, so no
   task holds a whole class.  A task returns at most one link per set that it joins to
   another, never all pairs.
5. Connected links give the components.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from craftdw.operators.graph import components
from craftdw.operators.hash_bits import hash_bits, mark_listed
from craftdw.llm.words import hash_words, mix, slices
from craftdw.session import stored

_STEP = 1.3  # width of a size class; sets of similarity 0.8 or more are at most one class apart
_SIGNATURE = "doc_id long, n_shingles long, digest binary, a array<long>, b array<long>"


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's set of ``words``-word shingles as sorted 64-bit hashes.

    A text with fewer words has its whole word sequence as its only shingle; one
    without words has an empty set.
    """
    found = hash_words(texts)
    h, multiplier = found.hashes, np.uint64(0x2545F4914F6CDD1D)
    rolled = np.zeros(max(0, len(h) - words + 1), np.uint64)
    for i in range(words):
        rolled = rolled * multiplier + h[i : i + len(rolled)]
    rolled = mix(rolled)
    sets = []
    for start, end in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist()):
        n = end - start
        if n >= words:
            s = np.sort(rolled[start : end - words + 1])
            sets.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
        elif n:
            whole = np.uint64(n)
            for x in h[start:end]:
                with np.errstate(over="ignore"):
                    whole = whole * multiplier + x
            sets.append(mix(np.array([whole], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _entries(sets: list[np.ndarray], tables: int, hashes: int) -> np.ndarray:
    """For each set, the 2 * tables entries of A and B, each made of ``hashes`` minhashes."""
    rng = np.random.default_rng(20240229)
    flips, factors = (rng.integers(1, 2**63, 2 * tables * hashes, np.uint64) for _ in range(2))
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    joined = np.concatenate(sets)
    out = np.zeros((2 * tables, len(sets)), np.uint64)
    for i in range(2 * tables * hashes):
        lowest = np.minimum.reduceat((joined ^ flips[i]) * (factors[i] | np.uint64(1)), starts)
        out[i // hashes] = mix(out[i // hashes] + lowest + np.uint64(i))
    return out.T.view(np.int64)


def _signatures(docs: DataFrame, words: int, tables: int, hashes: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), words)
            full = [s for s in sets if len(s)]
            entries = iter(_entries(full, tables, hashes)) if full else iter(())
            none = np.zeros(0, np.int64)
            rows = [next(entries) if len(s) else none for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([digest(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array([r[:tables] for r in rows], pa.list_(pa.int64())),
                    pa.array([r[tables:] for r in rows], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "digest", "a", "b"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, _SIGNATURE)


def _candidates(classes: DataFrame) -> DataFrame:
    """Pairs (a, b) of classes that share a table key: each with the smallest under the key.

    Entries of B join those of A that are shared; most are not, so they would move for nothing.
    """
    left = classes.select("digest", F.posexplode("a").alias("i", "entry"))
    shared = left.groupBy("i", "entry").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    keyed = (
        left.join(shared, ["i", "entry"], "left_semi")
        .join(classes.select("digest", "b"), "digest")
        .select("digest", "i", "entry", F.posexplode("b").alias("j", "other"))
        .select("digest", F.xxhash64("i", "entry", "j", "other").alias("key"))
        .transform(stored, "near_duplicates")
    )
    first = keyed.groupBy("key").agg(F.min("digest").alias("a"), F.max("digest").alias("b")).where("a <> b")
    pairs = keyed.join(first.select("key", "a"), "key").select("a", F.col("digest").alias("b"))
    return pairs.where("a <> b").distinct().transform(stored, "near_duplicates")


def _sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(digest, shingles) of the wanted (doc_id, digest), once each, and of all rows without doc_id.

    Texts whose id is certainly not wanted stay where they are instead of moving for the join.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), words)
            keep = [s for s, d in zip(sets, batch.column("digest").to_pylist()) if len(s) and d in (None, digest(s))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([digest(s) for s in keep], pa.binary()), pa.array([s.tobytes() for s in keep], pa.binary())],
                ["digest", "shingles"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    unnamed = texts.where("doc_id is null").select(F.lit(None).cast("binary").alias("digest"), "text")
    bits = hash_bits(wanted.select(F.xxhash64("doc_id"))).transform(stored, "near_duplicates")
    near = mark_listed(texts.where("doc_id is not null"), bits, F.xxhash64("doc_id")).where("listed")
    chosen = near.join(wanted, "doc_id").select("digest", "text").unionByName(unnamed)
    return chosen.mapInArrow(run, "digest binary, shingles binary").dropDuplicates(["digest"])


class _Forest:
    """Which of n sets are known to be connected."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def join(self, x: int, y: int) -> bool:
        old, new = self.label[x], self.label[y]
        if old == new:
            return False
        self.label[self.label == old] = new
        return True


def _compare(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all sets of at least ``percent`` similarity; sets whose sides share a bit are not compared."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    if n == 2:
        both = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        if 100 * both >= percent * (sizes.sum() - both) and not sides[0] & sides[1]:
            yield 0, 1
        return
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    terms, inverse = np.unique(np.concatenate(sets), return_inverse=True)
    forest, has = _Forest(n), np.zeros(len(terms), bool)
    for x in range(n - 1):
        later = np.arange(x + 1, n)
        later = later[
            (forest.label[later] != forest.label[x])
            & (100 * np.minimum(sizes[later], sizes[x]) >= percent * np.maximum(sizes[later], sizes[x]))
            & (sides[later] & sides[x] == 0)
        ]
        if not len(later):
            continue
        own = inverse[starts[x] : starts[x] + sizes[x]]
        has[own] = True
        from_ = later[0]
        both = np.add.reduceat(has[inverse[starts[from_] :]], starts[from_:] - starts[from_], dtype=np.int64)[later - from_]
        has[own] = False
        for y in later[100 * both >= percent * (sizes[x] + sizes[later] - both)].tolist():
            if forest.join(x, y):
                yield x, y


def _links(groups: DataFrame, percent: int) -> DataFrame:
    """Compare each unit of work; rows of a unit arrive together, sorted by their key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def units():
            key, rows = None, []
            for part in (b.slice(at, 256) for b in batches for at in range(0, b.num_rows, 256)):
                columns = [c.to_pylist() for c in part.columns]
                for unit, side, name, shingles in zip(*columns):
                    if unit != key:
                        if len(rows) > 1:
                            yield rows
                        key, rows = unit, []
                    rows.append((side, name, np.frombuffer(shingles, np.uint64)))
            if len(rows) > 1:
                yield rows

        found: list[tuple[bytes, bytes]] = []
        for rows in units():
            sides, names, sets = zip(*rows)
            found += [(names[x], names[y]) for x, y in _compare(list(sets), np.array(sides), percent)]
            if len(found) > 10_000:
                yield _pairs(found)
                found = []
        yield _pairs(found)

    return (
        groups.repartition("unit")
        .sortWithinPartitions("unit")
        .select("unit", "side", "digest", "shingles")
        .mapInArrow(run, "a binary, b binary")
    )


def _pairs(found: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([f[i] for f in found], pa.binary()) for i in (0, 1)], ["a", "b"]
    )


_VISITS, _MAIN, _REST = 1, 2, 4  # sides
_STAR = 1 << 15  # shingles compared with a copy of one set; a small set costs as much as _LEAST shingles
_LEAST = 512


def _blocks(rows: DataFrame, key: list[str], name: str, block: int) -> DataFrame:
    """How many blocks of about ``block`` shingles the rows of each key need.

    A table of its own: joined to the rows it leaves the planner free to split a large key.
    """
    return rows.groupBy(*key).agg(F.ceil(F.sum("n") / block).alias(name)).transform(stored, "near_duplicates")


def _own(blocks: str) -> Column:
    return F.pmod(F.xxhash64("digest"), F.col(blocks)).alias("own")


def _each(blocks: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1)).alias("other")


def _with_smallest(pairs: DataFrame, classes: DataFrame, block: int) -> DataFrame:
    """Units of work that compare every set with the smallest one it shares a key with."""
    nearest = pairs.groupBy(F.col("b").alias("digest")).agg(F.min("a").alias("a")).join(classes.select("digest", F.greatest("n", F.lit(_LEAST)).alias("n")), "digest").transform(stored, "near_duplicates")
    blocks = _blocks(nearest, ["a"], "blocks", min(block, _STAR))
    sets = nearest.join(blocks, "a").select("a", "digest", _own("blocks"))
    centres = blocks.select("a", F.col("a").alias("digest"), _each("blocks")).withColumnRenamed("other", "own")
    dealt = sets.withColumn("side", F.lit(_VISITS)).unionByName(centres.withColumn("side", F.lit(0)))
    return dealt.select(F.xxhash64("a", "own").alias("unit"), "side", "digest")


def _between_pieces(pieces: DataFrame, block: int) -> DataFrame:
    """Units of work that compare all sets of a cluster that lie in different pieces.

    ``pieces`` has component, piece, digest and n (shingles).
    """
    weight = pieces.groupBy("component", "piece").agg(F.sum("n").alias("n"))
    main = weight.groupBy("component").agg(F.count(F.lit(1)).alias("pieces"), F.max_by("piece", F.struct("n", "piece")).alias("main"))
    main = main.where("pieces > 1").select("component", "main").transform(stored, "near_duplicates")
    size = F.floor(F.log(F.col("n")) / math.log(_STEP))
    classes = F.array(F.struct(size.alias("size"), F.lit(0).alias("side")), F.struct((size - 1).alias("size"), F.lit(_VISITS).alias("side")))
    visits = pieces.join(main, "component").select("component", "digest", "n", (F.col("piece") == F.col("main")).alias("is_main"), F.explode(classes).alias("at"))
    visits = visits.select("component", "digest", "n", "is_main", "at.*").transform(stored, "near_duplicates")
    key = ["component", "size"]
    most, rest = visits.where("is_main"), visits.where("not is_main")
    most_blocks, rest_blocks = _blocks(most, key, "most_blocks", block), _blocks(rest, key, "rest_blocks", block)
    both = most_blocks.join(rest_blocks, key).transform(stored, "near_duplicates")

    def unit(kind: str, first: Column, second: Column) -> Column:
        return F.xxhash64(F.lit(kind), *key, first, second).alias("unit")

    own, other = F.col("own"), F.col("other")
    among = rest.join(rest_blocks, key).select("*", _own("rest_blocks")).select("*", _each("rest_blocks"))
    met = most.join(both, key).select("*", _own("most_blocks")).select("*", _each("rest_blocks"))
    meeting = rest.join(both, key).select("*", _own("rest_blocks")).select("*", _each("most_blocks"))
    return (
        among.select(unit("rest", F.least(own, other), F.greatest(own, other)), "side", "digest")
        .unionByName(met.select(unit("main", own, other), (F.col("side") + _MAIN).alias("side"), "digest"))
        .unionByName(meeting.select(unit("main", other, own), (F.col("side") + _REST).alias("side"), "digest"))
    )


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, tables: int = 17, hashes: int = 4, block: int = 1 << 20
) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` per cent similar (80 or more).

    ``docs`` needs doc_id and text; other columns are ignored.  Returns one row per
    document: doc_id, n_shingles (distinct shingles), component_id (the smallest
    doc_id that links reach, itself included) and kept (doc_id = component_id).
    At 80% similarity the default tables miss a pair with a chance under 1 in 3,500,
    and the chance falls quickly above.  A pair of 2% similarity becomes a candidate
    once in 10**11 times, so unrelated texts do not grow into one cluster in large corpora.

    NULL, empty and blank texts have no shingles and link with nothing.  Rows that
    repeat a doc_id are one document for kept.  A row without doc_id takes part in
    links but lends no id; alone, its component_id is NULL and it is kept.
    """
    if percent < 80:
        raise ValueError("size classes hold for a similarity of 80 per cent or more")
    signed = _signatures(docs, words, tables, hashes).transform(stored, "near_duplicates")
    classes = (
        signed.where("digest is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("a").alias("a"), F.first("b").alias("b"))
        .transform(stored, "near_duplicates")
    )
    pairs = _candidates(classes)
    clusters = components(pairs)
    members = clusters.join(classes.select("digest", "doc_id", "n"), F.col("vertex") == F.col("digest")).drop("vertex").transform(stored, "near_duplicates")

    def compared(units: DataFrame) -> DataFrame:
        wanted = members.join(units.select("digest").distinct(), "digest", "left_semi")
        return _links(units.join(_sets(docs, wanted.select("doc_id", "digest"), words), "digest"), percent).transform(stored, "near_duplicates")

    first = compared(_with_smallest(pairs, classes, block).transform(stored, "near_duplicates"))
    found = components(first).select(F.col("vertex").alias("digest"), F.col("component").alias("piece"))
    pieces = members.join(found, "digest", "left").withColumn("piece", F.coalesce("piece", "digest"))
    second = compared(_between_pieces(pieces, block).transform(stored, "near_duplicates"))
    joined = components(first.unionByName(second))

    grouped = classes.select("digest", "doc_id").join(joined, F.col("digest") == F.col("vertex"), "left")
    grouped = grouped.select("digest", "doc_id", F.coalesce("component", "digest").alias("component"))
    lowest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(lowest, "component").select("digest", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return signed.join(named, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest doc_id.

    Takes the options of ``near_duplicates`` and returns all columns of docs.  Rows are
    judged one by one, also where they share a doc_id or have none: of repeated rows one
    stays, and a text of its own stays whatever becomes of others under its doc_id.  Rows
    without words have no duplicates and all stay.
    """
    shared = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1 or doc_id is null")
    if shared.isEmpty():
        extra = near_duplicates(docs, **options).where("not kept").select("doc_id")
        return docs.join(extra, "doc_id", "left_anti").select(docs.columns)
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).transform(stored, "near_duplicates")
    found = near_duplicates(numbered.select(F.col("row").alias("doc_id"), "doc.text"), **options)
    groups = found.select(F.col("doc_id").alias("row"), "component_id").join(numbered.select("row", "doc.doc_id"), "row")
    smallest = F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("row")
    return numbered.join(groups.groupBy("component_id").agg(smallest), "row", "left_semi").select("doc.*")
