"""Mix sources to target weights by systematic sampling.

Every document of a source expects the same number of copies, its source's target
over its size.  The expected copies are summed in order within the source, from one
random offset, and a document is taken once for each whole number the sum passes.
Since documents are ordered by size, each source's words land close to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from craftdw.llm.expressions import WORD

MOST_COPIES = 3


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text.cast("string"), F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """Share all sizes out to the sources by weight.

    ``sizes`` has one row per source: source and source_size.  Sources in code point
    order, NULL last, weigh ``weights`` in turn.  A target stops at MOST_COPIES times
    its source's size and the rest is shared again, which comes to one common level:
    every source gets the smaller of its limit and its weight times that level.
    Returns source, source_size and target.
    """
    one = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*[F.lit(float(w)) for w in weights])[(F.row_number().over(order) - 1) % len(weights)]
    limit = (MOST_COPIES * F.col("source_size")).cast("double")
    # by level at which a source reaches its limit: what is left for this source and all after it
    rising = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    after = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(one) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    return (
        sizes.withColumns({"weight": weight, "limit": limit})
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("level", left / F.sum("weight").over(after))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(one))
        .select("source", "source_size", F.least("limit", F.col("weight") * F.coalesce("level", F.lit(0.0))).alias("target"))
    )


def _copies(docs: DataFrame, keep: Column, weights: Sequence[float], seed: int, salts: int) -> DataFrame:
    """One row per row of docs: kept, size, source_size, target and copies."""
    label = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))  # NULL stays apart
    name = F.xxhash64(F.col("doc_id"), F.col("text").cast("string"))
    sized = docs.select(keep.alias("kept"), label.alias("label"), name.alias("name"), word_count(F.col("text")).alias("size"))
    # a source of any size is spread over grades of similar sizes, each dealt into salts
    cell = ["label", "grade", "salt"]
    # (coalesce tells the join that the keys are never NULL, which saves it a filter over the texts)
    grade = F.coalesce((F.log2(F.col("size") + 1) * 4).cast("int"), F.lit(0))
    salt = F.coalesce(F.pmod(F.xxhash64("name", F.lit(seed)), F.lit(salts)), F.lit(0))
    sized = sized.withColumns({"grade": grade, "salt": salt})

    cells = sized.groupBy(cell).agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("size")).checkpoint()
    source = F.when(F.col("label") != "", F.substring("label", 2, 2**31 - 1)).alias("source")
    totals = cells.groupBy("label").agg(F.sum("size").alias("source_size")).select(source, "source_size")
    targets = source_targets(totals, weights).select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("label"), "source_size", "target"
    )
    earlier = Window.partitionBy("label").orderBy("grade", "salt").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("rows").over(earlier), F.lit(0))
    cells = cells.select(*cell, before.alias("before")).join(targets, "label")

    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    offset = F.pmod(F.xxhash64("label", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    rank = F.col("before") + F.row_number().over(Window.partitionBy(cell).orderBy("size", "name"))
    copies = F.floor(rank * rate + offset) - F.floor((rank - 1) * rate + offset)
    return sized.join(cells, cell).select("kept", "size", "source_size", "target", copies.cast("long").alias("copies"))


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), seed: int = 7, salts: int = 256) -> DataFrame:
    """How many copies of each document the mix takes.

    ``docs`` needs doc_id, text and source; a document's size is its number of words.
    Returns one row per row of docs: doc_id, size, source_size and target (of its
    source) and copies (0 to 3).  Equal input and seed give equal results, whatever
    the partitioning.  NULL and empty texts have size 0 and are taken at their
    source's rate, which is 0 for a source without words.  Raise ``salts`` with the
    largest source: each task sorts one of that many parts of a size grade.
    """
    return _copies(docs, F.col("doc_id"), weights, seed, salts).withColumnRenamed("kept", "doc_id")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), seed: int = 7, salts: int = 256) -> DataFrame:
    """The mixed documents: each row of docs as often as :func:`plan_mix` takes it, with all its columns."""
    taken = _copies(docs, F.struct("*"), weights, seed, salts).where("copies > 0")
    return taken.select("kept", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("kept.*")
