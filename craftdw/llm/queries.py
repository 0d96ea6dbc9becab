"""The text, page and embedding operators applied to a folder of tables.

Each function takes the session and a folder that holds ``documents``, ``labels``,
``pages`` or ``embeddings`` as ``<table>.parquet``, and returns a small row per
document, page or neighbour.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from craftdw.llm.filter_audit import audit_filters
from craftdw.llm.fingerprints import similar_documents
from craftdw.llm.licenses import scan_licenses
from craftdw.llm.mixing import plan_mix
from craftdw.llm.near_duplicates import near_duplicates
from craftdw.llm.neighbours import nearest_neighbours
from craftdw.llm.personal_data import CERTAIN, find_personal_data
from craftdw.llm.quality import judge_quality
from craftdw.llm.search import rank_documents
from craftdw.llm.sharding import record_size, shuffle_into_shards
from craftdw.llm.tokens import encode_texts
from craftdw.llm.toxicity import Chain, score_toxicity, train
from craftdw.llm.url_rules import HostRule, judge_urls
from craftdw.session import work_dir

SHARDS = 24

#: Which hosts and paths are allowed or blocked whatever the mined rules say.
HOST_RULES = (
    HostRule("allow", "org", "/"),
    HostRule("block", "example.org", "/es/"),
    HostRule("block", "example.org", "/en/1"),
    HostRule("allow", "com", "/fr/"),
    HostRule("block", "com", "/de/"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_texts(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Token ids of every document, and whether they decode to the same text."""
    encoded = encode_texts(table(spark, folder, "documents"), model_file or default_model())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "restored")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the certain kinds and a digest of their spans, then all spans."""

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    certain = F.filter("spans", lambda s: s["rank"] < len(CERTAIN))
    found = find_personal_data(table(spark, folder, "documents")).withColumn("certain", certain)

    def count(name: str) -> Column:
        return F.size(F.filter("certain", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")

    counts = [count(kind.name) for kind in CERTAIN]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("certain")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose sets of word pairs are at least 80% similar."""
    return near_duplicates(table(spark, folder, "documents"), words=2)


def toxicity_chain(docs: DataFrame, labels: DataFrame) -> Chain:
    """A chain that first predicts low quality and then toxicity, the two categories that are labelled."""
    return train(docs, labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic"), ["low_quality", "toxic"])


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities of low quality and toxicity for every document."""
    docs = table(spark, folder, "documents")
    scored = score_toxicity(docs, toxicity_chain(docs, table(spark, folder, "labels")))
    return scored.select("doc_id", F.get("probabilities", F.lit(0)).alias("low_quality"), F.get("probabilities", F.lit(1)).alias("toxicity"), "toxic")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return judge_quality(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of sources weighted 5, 2, 1 takes."""
    plan = plan_mix(table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents are or state."""
    return scan_licenses(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies after a shuffle into shards; the shards are written below the shared work folder."""
    written = shuffle_into_shards(table(spark, folder, "documents"), work_dir(spark, "shards"), SHARDS)
    text = F.col("doc.text")
    return written.select(
        "doc.doc_id",
        record_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed."""
    return judge_urls(table(spark, folder, "pages"), HOST_RULES)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes at every step of every order, per language."""
    return audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of all documents and their groups within two bits."""
    return similar_documents(table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match the words of each benchmark item best."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
