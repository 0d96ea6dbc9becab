"""What each quality filter removes in every order the filters could run in.

A document's failures form a bit mask, one bit per filter.  Documents are counted per
part and mask first; a handful of such cells then stands for the whole corpus, however
large it is.  A recursive common table expression extends each prefix of filters by
every filter not yet used and carries the bits applied so far; each level of the
recursion says for every mask what its last filter does to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from craftdw.llm.expressions import let, words

#: A: under 100 words. B: under 80% distinct words. C: over 10% capitals A-Z. D: symbols. E: repeats an earlier text.
FILTERS = "ABCDE"

COUNTS = ["rows", "good", "toxic"]


def _bit(name: str) -> int:
    return 1 << FILTERS.index(name)


def _text_failures(text: Column) -> Column:
    """The bits of the filters that judge a text on its own."""

    def failures(w: Column) -> Column:
        capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
        failed = {
            "A": F.size(w) < 100,
            "B": 100 * F.size(F.array_distinct(w)) < 80 * F.size(w),
            "C": 100 * capitals > 10 * F.length(text),
            "D": text.rlike(r"[#$%&*|]"),
        }
        bits = [F.when(condition, _bit(name)).otherwise(0) for name, condition in failed.items()]
        return bits[0] + bits[1] + bits[2] + bits[3]

    return let(words(text), failures)


def mask_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and set of failed filters: (part, mask, rows, good, toxic).

    Repeated texts are found from their digests.  Rows are summed per digest and doc_id,
    then per digest, so a text that fills a third of the table is a few rows by the time
    its smallest doc_id is sought.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    judged = docs.select(
        "doc_id",
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        F.when(F.col("doc_id").isNotNull(), F.unhex(F.sha2(text, 256))).alias("digest"),
        _text_failures(text).alias("mask"),
    )
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    one = F.count(F.lit(1)).alias("rows")
    totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS]
    by_id = judged.join(marks, "doc_id", "left").groupBy("digest", "part", "mask", "doc_id").agg(one, *totals[1:])
    first = F.min_by(F.struct(*COUNTS), "doc_id").alias("first")
    by_text = by_id.groupBy("digest", "part", "mask").agg(*totals, first, F.min("doc_id").alias("doc_id"))

    lowest = F.min("doc_id").over(Window.partitionBy("digest"))  # a row per part at most
    original = F.when(F.col("digest").isNull(), F.struct(*COUNTS)).when(F.col("doc_id") == lowest, F.col("first"))
    counts = by_text.withColumn("original", original)
    kept = {c: F.coalesce(F.col(f"original.{c}"), F.lit(0)) for c in COUNTS}
    cells = F.array(
        F.struct("mask", *[n.alias(c) for c, n in kept.items()]),
        F.struct((F.col("mask") + _bit("E")).alias("mask"), *[(F.col(c) - n).alias(c) for c, n in kept.items()]),
    )
    cell = counts.select("part", F.explode(cells).alias("cell")).select("part", "cell.*").where("rows > 0")
    return cell.groupBy("part", "mask").agg(*totals)


STEPS_SQL = """
WITH RECURSIVE steps (prefix, filter, bit, before, mask) AS (
  SELECT '', '', 0, 0, mask FROM (SELECT DISTINCT mask FROM {cells})
  UNION ALL
  SELECT concat(prefix, next), next, shiftleft(1, locate(next, {filters}) - 1), before | bit, mask
  FROM steps LATERAL VIEW explode(split(translate({filters}, prefix, ''), '')) AS next
  WHERE length(prefix) < length({filters})
)
SELECT part, prefix, filter,
       sum(IF(mask & (before | bit) = 0, rows, 0)) AS kept,
       sum(IF(mask & bit <> 0 AND mask & before = 0, rows, 0)) AS removed,
       sum(IF(mask & bit <> 0 AND mask & before <> 0, rows, 0)) AS redundant,
       sum(IF(mask = bit, rows, 0)) AS unique_fails,
       sum(IF(mask & bit <> 0 AND mask & before = 0, good, 0)) AS good_lost,
       sum(IF(mask & bit <> 0 AND mask & before = 0, toxic, 0)) AS toxic_lost
FROM steps JOIN {cells} USING (mask)
WHERE prefix <> ''
GROUP BY part, prefix, filter
"""


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Metrics of every step of every order of the filters, per language.

    ``docs`` needs doc_id, text and lang, ``labels`` doc_id, quality and toxic.  Returns one
    row per part (language), filter_order and step (from 1): kept, removed and redundant
    documents, those that fail this filter only (unique_fails), good and toxic documents
    among the removed ones, and shapley, the filter's removed documents summed over all
    orders.

    NULL texts are empty and a NULL language is the part ''.  A text repeats when a row
    with a smaller doc_id has the same one; rows that share the smallest doc_id do not
    repeat each other, and a row without doc_id neither repeats nor is repeated.  A
    doc_id labelled twice is good or toxic if either label says so.  An empty table has
    no parts and gives no rows.
    """
    cells = mask_cells(docs, labels).checkpoint()
    steps = docs.sparkSession.sql(STEPS_SQL, cells=cells, filters=FILTERS).checkpoint()
    orders = steps.where(F.length("prefix") == len(FILTERS)).select(
        "part", F.col("prefix").alias("filter_order"), F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step")
    )
    orders = orders.withColumn("prefix", F.left("filter_order", F.col("step")))
    over_orders = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return orders.join(steps, ["part", "prefix"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", over_orders.alias("shapley")
    )
