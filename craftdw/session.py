"""Session settings and the shared work folder.

Jobs that must cut lineage or write intermediate tables use the folder the
cluster names in ``spark.checkpoint.dir`` (shared storage visible to every
executor).  The library never invents a machine-local folder: when the
setting is missing it fails and asks for one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# shuffle partition counts at run time, splits skewed join partitions, and
# streaming state lives in RocksDB so unbounded keyed state spills to disk.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply the recommended settings to a session builder."""
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, as configured by the cluster."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage; "
            "jobs write intermediate tables and checkpoints there"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/craftdw/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Compute rows once: written below the shared work folder and read back.

    Unlike a checkpoint, which hands on the planner's estimate, files have a known size.
    Every join multiplies estimates, so those of a loop would soon fill the driver's memory.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
