"""The corpus pipeline as a whole and stage by stage.  All texts, insults and addresses are made up for the tests."""

import random
import tempfile

import pytest

import corpus_pipeline
from craftdw.llm.queries import default_model
from craftdw.llm.tokens import decode_ids

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars int, ids string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "vo") for b in ("ban", "der", "fil", "gor", "hun", "jas", "pel")]


def prose(seed, n=40):
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark):
    """Clean and toxic texts, and odd rows: no text, an empty one, a very long one, copies; ``ids`` clashes with a result column."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    texts = {i: prose(i) + (" you vile snorkwit" if i % 2 else "") for i in range(200)}
    texts |= {200: None, 201: "", 202: prose(202, 60_000), 203: prose(4), 204: prose(4), 205: f"{prose(205)} write to a.b@example.com"}
    rows = [(i, t, "en", "web" if i % 4 else None, None, "x") for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENT).write.parquet(f"{out}/documents.parquet")
    labels = [(i, 1 - i % 2, i % 2) for i in range(150)] + [(None, None, None), (200, 1, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    return out


def test_stages_keep_clean_documents(spark, folder):
    docs = given = spark.read.parquet(f"{folder}/documents.parquet")
    texts = {r.doc_id: r.text for r in given.collect()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == given.columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        assert docs.count() == len(kept[name])
    clean = {i for i in texts if i >= 200 or i % 2 == 0}
    assert kept["toxicity"] == {i: texts[i] for i in clean}
    assert kept["near duplicates"] == {i: texts[i] for i in clean - {203, 204}}
    assert kept["personal data"] == {i: texts[i] for i in clean - {203, 204, 205}} | {205: f"{prose(205)} write to [EMAIL]"}


def test_whole_run_gives_ids_of_what_is_kept(spark, folder):
    got = corpus_pipeline.run(spark, folder)
    assert got.columns == ["doc_id", "ids", "n_ids"]
    back = {r.doc_id: r.text for r in decode_ids(got, default_model()).collect()}
    assert back.keys() <= {i for i in range(206) if i >= 200 or i % 2 == 0} - {203, 204}
    assert all(back[i] == prose(i) for i in back if i < 200) and len(back) > 50


def test_empty_table(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).isEmpty()
