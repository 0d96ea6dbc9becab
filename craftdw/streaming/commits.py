"""A commit log of table versions written by ``foreachBatch`` sinks.

Each micro-batch writes its outputs into a fresh folder and then appends one
row (batch id, folder) to the log.  A batch reads the newest version committed
by an earlier batch, so a batch that is re-run after a crash starts from the
same input and nothing it half-wrote is ever read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("folder", T.StringType())]
)


class CommitLog:
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.path = f"{self.root}/_commits"

    def new_folder(self, batch_id: int) -> str:
        return f"{self.root}/batch={batch_id}/{uuid.uuid4().hex}"

    def latest(self, spark: SparkSession, before: int | None = None) -> str | None:
        """Folder of the newest committed batch (below ``before`` when given), or None."""
        try:
            log = spark.read.schema(COMMITS).parquet(self.path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":  # an unreadable log must not pass for an empty one
                raise
            return None
        if before is not None:
            log = log.filter(F.col("batch_id") < before)
        row = log.orderBy(F.desc("batch_id")).select("folder").limit(1).collect()
        return row[0][0] if row else None

    def commit(self, spark: SparkSession, batch_id: int, folder: str) -> None:
        spark.createDataFrame([(batch_id, folder)], COMMITS).write.mode("append").parquet(self.path)
