"""Shuffle documents into shards in two passes, as an external shuffle does.

The first pass scatters records by a seeded hash into buckets that fit in memory;
the second shuffles each bucket (Fisher-Yates) and writes it.  Every order of all
records is about equally likely, and no step sorts or holds more than one bucket.
Shard sizes in rows differ by at most one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def record_size(text) -> F.Column:
    """UTF-8 bytes of a text (NULL: none) plus 8 for its id."""
    return (F.coalesce(F.octet_length(text.cast("string")), F.lit(0)) + 8).cast("long")


def shuffle_into_shards(docs: DataFrame, folder: str, shards: int, seed: int = 11, bucket_bytes: int = 32 << 20) -> DataFrame:
    """Write docs to ``folder``, shuffled and split into ``shards``, and return what was written.

    ``docs`` needs doc_id and text; every column is written, in a struct named doc so
    that names cannot clash, next to shard (from 0) and slot (place in the shard, from
    0 without gaps).  ``folder`` must be new and on shared storage; its files are
    partitioned by shard.  Equal input and seed give equal shards whatever the
    partitioning, up to the order of rows that equal each other in doc_id and text.

    A bucket takes about ``bucket_bytes`` of text, or a single longer text.  Repeated rows
    are numbered, so that they spread over the buckets like others.  NULL ids and texts
    are records like others.  With fewer rows than shards the last shards
    are empty.
    """
    key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    rows, size = docs.agg(F.count(F.lit(1)), F.sum(record_size(F.col("text")))).first()
    buckets = max(1, -(-(size or 0) // bucket_bytes))
    keyed = docs.select(key.alias("key"), F.struct("*").alias("doc"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("key").checkpoint()
    if not shared.isEmpty():  # the joins move all texts once more
        repeats = keyed.join(shared, "key", "left_semi").groupBy("doc").agg(F.count(F.lit(1)).alias("rows"))
        repeats = repeats.select(F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))).alias("copy"), "doc")
        repeats = repeats.select(F.xxhash64(F.lit(seed), "doc", "copy").alias("key"), "doc")
        keyed = keyed.join(shared, "key", "left_anti").unionByName(repeats)
    records = keyed.select(F.pmod("key", F.lit(buckets)).alias("bucket"), "key", "doc")

    counts = records.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)  # one row per bucket
    starts = counts.select("bucket", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))

    def fisher_yates(bucket: pd.DataFrame) -> pd.DataFrame:
        bucket = bucket.sort_values("key", kind="stable", ignore_index=True)
        rng = np.random.default_rng([seed, int(bucket["bucket"].iloc[0])])
        bucket["place"] = bucket["start"] + rng.permutation(len(bucket))
        return bucket[["place", "doc"]]

    kind = records.schema["doc"].dataType.simpleString()
    placed = records.join(starts, "bucket").groupBy("bucket").applyInPandas(fisher_yates, f"place long, doc {kind}")
    # the first shards take one row more each until the remainder is used up
    small, more = divmod(rows, shards)
    place, edge = F.col("place"), more * (small + 1)
    first = F.floor(place / (small + 1))
    shard = F.when(place < edge, first).otherwise(more + F.floor((place - edge) / max(small, 1))).cast("int")
    start = shard * small + F.least(shard, F.lit(more))
    placed.select(shard.alias("shard"), (place - start).cast("long").alias("slot"), "doc").write.partitionBy("shard").parquet(folder)
    schema = f"shard int, slot long, doc {kind}"
    return docs.sparkSession.read.schema(schema).parquet(folder).select("shard", "slot", "doc")
