"""Token ids against the model's own library, neighbours against all pairs, URL rules against plain Python."""

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from craftdw.llm.neighbours import nearest_neighbours
from craftdw.llm.queries import HOST_RULES
from craftdw.llm.tokens import Pieces, _encode_batches, decode_ids, encode_texts
from craftdw.llm.url_rules import judge_urls, match_rules, mine_rules


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_library_and_decode_to_the_text(spark, model_file):
    rng = random.Random(2)
    texts = [None, "", " ", "  a", "ab" * 400, "the" * 300, " " * 70, "жизнь 中文 😀 é\x00", "def f(x):\n        return x"]
    texts += ["".join(rng.choices(" aeinorstlh.-_=0", k=rng.randrange(1, 60))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = encode_texts(docs, model_file)
    library = Pieces(open(model_file, "rb").read()).processor
    for r in encoded.collect():
        text = texts[r.doc_id]
        assert r.ids == (None if text is None else library.encode(text)) and r.restored is (None if text is None else True)
    assert {r.doc_id: r.text for r in decode_ids(encoded, model_file).collect()} == dict(enumerate(texts))


def test_encoding_a_large_batch_takes_little_memory(model_file):
    pieces = Pieces(open(model_file, "rb").read())
    texts = ["the same few words " * 100] * 2000  # 3.8 MB
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(2000)), "text": texts})
    tracemalloc.start()
    try:
        rows = sum(part.num_rows for part in _encode_batches(pieces, iter([batch])))
        assert rows == 2000 and tracemalloc.get_traced_memory()[1] < 40 << 20
    finally:
        tracemalloc.stop()


def test_words_of_short_pieces_take_few_tries(model_file):
    """Words made up for the test: no long piece ends in them, so none needs to be tried for long."""

    class Counted(dict):
        tries = 0

        def __contains__(self, piece):
            self.tries += 1
            return super().__contains__(piece)

    pieces = Pieces(open(model_file, "rb").read())
    pieces.made = Counted(pieces.made)
    words = ["▁ofthndrest", "▁lañtaosci", "▁esorreonlyan", "▁vonchheitgelich"]
    for word in words:
        pieces.encode(word)
    assert pieces.made.tries < 4 * sum(map(len, words))


def test_scored_pieces_take_the_best_path():
    """A unigram vocabulary written by hand: the path must score as high as the library's."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    proto.trainer_spec.model_type = 1
    proto.normalizer_spec.remove_extra_whitespaces = False
    pieces = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), ("▁", -3.1, 1), ("a", -2.2, 1), ("b", -2.7, 1), ("ab", -4.1, 1), ("ba", -4.6, 1), ("aba", -6.05, 1), ("▁ab", -5.7, 1)]
    for piece, score, kind in pieces:
        proto.pieces.add(piece=piece, score=score, type=kind)
    own, rng = Pieces(proto.SerializeToString()), random.Random(4)
    for _ in range(500):
        text = "".join(rng.choices("aabb c", k=rng.randrange(80)))
        got, expected = np.frombuffer(own.encode(text), np.int32).tolist(), own.processor.encode(text)
        assert own.processor.decode(got) == own.processor.decode(expected)
        assert sum(pieces[i][1] for i in got) == pytest.approx(sum(pieces[i][1] for i in expected))


def test_neighbours_of_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 16))
    vectors = (centres[rng.integers(0, 40, 4000)] + 0.5 * rng.normal(size=(4000, 16))).astype(np.float32)
    vectors[1000:2000] = vectors[0]  # many equal vectors
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15]
    df = spark.createDataFrame([(i, v) for i, v in enumerate([*vectors.tolist(), *odd])] + [(None, vectors[0].tolist())], "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_neighbours(df, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    hits = 0
    for q in range(0, 4000, 50):
        near = unit @ unit[q]
        near[q] = -2
        best = np.lexsort((np.arange(4000), -near.round(12)))[:5].tolist()
        found = [got[q][k] for k in range(1, 6)]
        assert all(score == pytest.approx(near[i], abs=1e-12) for i, score in found)
        assert found == sorted(found, key=lambda x: (-x[1], x[0]))
        hits += len({i for i, _ in found} & set(best))
    assert set(got) == set(range(0, 4000, 50)) and hits >= 0.9 * 5 * 80
    assert [i for i, _ in (got[1000][k] for k in range(1, 6))] == [0, 1001, 1002, 1003, 1004]
    assert nearest_neighbours(df.limit(0), F.lit(True)).count() == 0
    assert nearest_neighbours(df.limit(3), F.lit(True)).count() == 6


def test_url_rules(spark):
    urls = {
        "http://a.example.org/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://EXAMPLE.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "http://b.com/de/": ("b.com", "/de/", "com/de/", "block"),
        "http://b.com?/de/": ("b.com", "", None, "allow"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "other") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, HOST_RULES, support=0.5).collect()}
    assert list(got[i] for i in range(len(urls))) == list(urls.values())
    assert judge_urls(pages.limit(0), HOST_RULES).count() == 0


def test_mined_rules_need_the_fewest_tokens(spark):
    rows = [(f"http://{h}.net/{p}/x{i}", "block" if h == "spam" else "allow") for i in range(40) for h in ("spam", "news") for p in ("a", "b")]
    rules = mine_rules(spark.createDataFrame(rows, "url string, label string"), support=0.1).collect()
    assert {(tuple(r["items"]), r.label) for r in rules} == {(("host:spam",), "block"), (("host:news",), "allow")}


def test_tokens_shared_by_the_same_urls_do_not_multiply_rules(spark):
    """Twenty query keys come together, on URLs of both labels, and decide only with the path beside them."""
    keys = "&".join(f"k{i}=1" for i in range(20))
    spam, news = f"http://h.net/a?{keys}", f"http://h.net/b?{keys}"
    rows = [(spam, "block")] * 40 + [(news, "allow")] * 40 + [("http://h.net/a", "allow")] * 40
    rules = mine_rules(spark.createDataFrame(rows, "url string, label string"), support=0.1)
    found = {(tuple(r["items"]), r.label): (r.any_of, r.confidence, round(r.support, 6)) for r in rules.collect()}
    assert found == {
        (("path:b",), "allow"): ([["path:b"]], 1.0, 0.333333),
        (("path:a", "query:k0"), "block"): (found[("path:a", "query:k0"), "block"][0], 1.0, 0.333333),
    }
    urls = {"http://h.net/a?k7=1": "block", "http://h.net/a?other=1": None, "http://x.org/b": "allow", spam: "block"}
    got = {r.url: r.label for r in match_rules(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()}
    assert got == {u: label for u, label in urls.items() if label}


def test_vectors_of_every_length_are_searched(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=3 + (i % 5 == 0)).tolist()) for i in range(60)] + [(60, [1.0, 2.0])]
    got = {}
    for r in nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.lit(True)).collect():
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    for i, v in rows:
        near = [(-np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w), j) for j, w in rows if j != i and len(w) == len(v)]
        assert [j for _, j in sorted(got.get(i, []))] == [j for _, j in sorted(near)[:5]]
