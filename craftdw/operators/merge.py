"""MERGE, UPDATE ... FROM and INSERT on DataFrames.

``merge_upsert`` is a type-1 upsert: the target left-joined to the source on
the business key, with a presence flag (not ``coalesce``) deciding whether a
row matched, so a NULL in the source overwrites the old value; new keys come
from an anti join of the source against the target's key columns.  Rows
are never deleted.  The result is a new table version; writing it to the path
the target was read from would destroy the data, so callers write elsewhere.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from craftdw.functions.columns import stamp
from craftdw.operators.identity import assign_identity


class DuplicateSourceKey(ValueError):
    """Two source versions of one existing key under the strict duplicate policy."""


def survivors(
    source: DataFrame, key: Sequence[str], versions: Sequence[str]
) -> DataFrame:
    """One row per key: the greatest version tuple, compared in order, NULL lowest.

    ``max`` over a struct runs as a partial aggregate, so a key that holds a
    third of all rows is reduced on the map side before the shuffle.
    """
    if not versions:
        return source.select(*key).distinct()
    best = F.max(F.struct(*[F.col(c) for c in versions])).alias("_best")
    return source.groupBy(*key).agg(best).select(
        *key, *[F.col(f"_best.{c}").alias(c) for c in versions]
    )


def key_not_null(df: DataFrame, key: Sequence[str]):
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return cond


def key_digest(key: Sequence[str]) -> Column:
    """16 bytes that stand for a whole key; NULL if a part is, so it never matches.

    Each part comes with its length, so no two keys run into the same text.
    """
    parts = [p for c in key for p in (F.length(F.col(c).cast("string")), F.lit(":"), F.col(c))]
    return F.unhex(F.md5(F.concat(*parts)))


def row_digest(columns: Sequence[str]) -> Column:
    """16 bytes that stand for a whole row; two NULLs are equal, a NULL and a text are not."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.unhex(F.md5(F.concat(*[F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("-")) for t in texts])))


@dataclass
class MergeResult:
    """The merged table plus the touched rows and the action each underwent.

    ``rows`` is the table with that action, NULL for untouched rows.  Who needs both
    table and touched rows writes ``rows`` once instead of computing the merge twice.
    """

    rows: DataFrame

    @property
    def table(self) -> DataFrame:
        return self.rows.drop("action")

    @property
    def touched(self) -> DataFrame:
        return self.rows.filter(F.col("action").isNotNull())


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    *,
    id_col: str,
    key: Sequence[str],
    update_cols: Sequence[str],
    run_ts: dt.datetime | str,
    touch: str = "always",
    duplicates: str = "survivor",
    stamp_col: str = "load_dttm",
) -> MergeResult:
    """Update matched target rows, insert new keys with fresh ids, keep the rest.

    - ``touch="always"`` restamps every matched row; ``"changed"`` only rows
      whose updated columns differ (NULL and a value differ, two NULLs do not).
    - ``duplicates="survivor"`` keeps the greatest version per key (NULL lowest);
      ``"strict"`` inserts every version of a new key and raises when an existing
      key receives two versions; ``"unique"`` trusts the source to hold one row
      per key (as an aggregate grouped by the key does) and skips both steps.
    - A NULL in a key column never matches, so such a source row is inserted.
    New ids continue above the target's greatest id, in key order.
    """
    if touch not in ("always", "changed"):
        raise ValueError(f"touch must be 'always' or 'changed', not {touch!r}")
    if duplicates not in ("survivor", "strict", "unique"):
        raise ValueError(f"duplicates must be 'survivor', 'strict' or 'unique', not {duplicates!r}")
    key, update_cols = list(key), list(update_cols)
    cols = target.columns
    ts = stamp(run_ts)

    src = source.select(*key, *update_cols)
    keyed = src.filter(key_not_null(src, key))
    if duplicates == "survivor":
        keyed = survivors(keyed, key, update_cols).checkpoint()  # read for matches and for new keys
    elif duplicates == "strict":
        keyed = keyed.distinct()

    # Existing rows: the target left-joined to the source versions.  This is
    # the only pass over whole target rows and it streams straight into the
    # caller's write; nothing table-sized is cached.
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols])
    s = keyed.select(*[F.col(c).alias(f"s_{c}") for c in key + update_cols], F.lit(True).alias("_s"))
    on = [F.col(f"t_{k}") == F.col(f"s_{k}") for k in key]
    joined = t.join(s, on, "left")

    if duplicates == "strict":
        clash = (
            joined.filter(F.col("_s").isNotNull())
            .groupBy(f"t_{id_col}")
            .count()
            .filter(F.col("count") > 1)
            .limit(1)
            .count()
        )
        if clash:
            raise DuplicateSourceKey("an existing key receives two source versions")

    matched = F.col("_s").isNotNull()
    if touch == "always":
        restamp = matched
    else:
        differs = F.lit(False)
        for c in update_cols:
            differs = differs | ~F.col(f"t_{c}").eqNullSafe(F.col(f"s_{c}"))
        restamp = matched & differs

    def value(c: str):
        if c in update_cols:
            return F.when(matched, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}"))
        if c == stamp_col:
            return F.when(restamp, ts).otherwise(F.col(f"t_{c}"))
        return F.col(f"t_{c}")

    action = F.when(matched, F.lit("update")).otherwise(F.lit(None).cast("string"))
    existing = joined.select(*[value(c).alias(c) for c in cols], action.alias("action"))

    # New rows: source versions whose key no target row holds, found with an
    # anti join against the target's key columns only.  A NULL in a key column
    # never matches, so such rows are always new; they are kept apart from the
    # survivor grouping, which would treat NULLs as equal and collapse them.
    null_keyed = src.filter(~key_not_null(src, key)).distinct()
    new = keyed.join(target.select(*key), key, "left_anti").unionByName(null_keyed)
    top = target.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    numbered = assign_identity(new, id_col, key + update_cols, int(top))
    inserted = numbered.select(
        *[
            F.col(c)
            if c in (id_col, *key, *update_cols)
            else (ts if c == stamp_col else F.lit(None).cast(target.schema[c].dataType)).alias(c)
            for c in cols
        ],
        F.lit("insert").alias("action"),
    )

    return MergeResult(existing.unionByName(inserted))


def update_from(
    target: DataFrame,
    updates: DataFrame,
    on: Sequence[str],
    set_cols: Sequence[str],
) -> DataFrame:
    """UPDATE target SET set_cols FROM updates WHERE keys match; other rows kept.

    The update side must hold at most one row per key (deduplicate it first).
    """
    on, set_cols = list(on), list(set_cols)
    u = updates.select(*on, *[F.col(c).alias(f"u_{c}") for c in set_cols]).withColumn(
        "_u", F.lit(True)
    )
    j = target.join(u, on, "left")
    out = [
        F.when(F.col("_u").isNotNull(), F.col(f"u_{c}")).otherwise(F.col(c)).alias(c)
        if c in set_cols
        else F.col(c)
        for c in target.columns
    ]
    return j.select(*out)


def insert_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """INSERT INTO target (columns) SELECT ...: append rows by column name."""
    return target.unionByName(rows.select(*target.columns))
