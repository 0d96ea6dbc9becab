"""From raw documents to token ids for training, in five stages.

Toxic documents go, one document of each group of near duplicates stays, personal
data is replaced by labels, sources are mixed to their target weights, and the texts
are encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from craftdw.llm.mixing import mix_sources
from craftdw.llm.near_duplicates import drop_near_duplicates
from craftdw.llm.personal_data import redact_personal_data
from craftdw.llm.queries import default_model, table, toxicity_chain
from craftdw.llm.tokens import encode_texts
from craftdw.llm.toxicity import drop_toxic
from craftdw.session import work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, judged by a chain trained on the folder's labels."""
    return drop_toxic(docs, toxicity_chain(docs, table(spark, sf_dir, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group, the one with the smallest doc_id."""
    return drop_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in texts by labels such as [EMAIL]."""
    return redact_personal_data(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source by its weight; a document taken twice becomes two rows."""
    return mix_sources(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every row, as (doc_id, ids, n_ids)."""
    return encode_texts(docs, default_model()).select("doc_id", "ids", F.size("ids").alias("n_ids"))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("source mix", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared work folder first."""
    docs, folder = table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(path := f"{folder}/{i}")
        docs = spark.read.parquet(path)
    return docs
