"""Filter audit, fingerprints and search against plain Python versions on small texts made up for these tests."""

import math
import random
import re
from collections import Counter
from itertools import permutations

import pytest
import xxhash

from craftdw.llm.filter_audit import FILTERS, audit_filters
from craftdw.llm.fingerprints import fingerprint, similar_documents
from craftdw.llm.search import rank_documents

#: Extra columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, mask int, fingerprint string, terms string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["Ärger", "año", "THE", "x&y", "$5"]
    texts = [None, "", " \n\t", "one", "One two", "ONE TWO THREE", "w1 " * 4000, "a" * 300_000]
    for _ in range(60):
        base = rng.choices(vocabulary, k=rng.choice([5, 40, 120, 400]))
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 0, 1, 3])):
            copy = list(base)
            if rng.random() < 0.7:
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append("\n".join(copy) if rng.random() < 0.5 else " ".join(copy))
    made = [(i, t, rng.choice(["en", "de", None, ""]), 1, "f", "t") for i, t in enumerate(texts)]
    return made + made[3:6] + [(None, "one", "en", 1, "f", "t"), (None, texts[20], None, 1, "f", "t")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_every_order_of_filters_equals_applying_them(spark, docs, rows):
    labels = [(i, i % 3 != 0, i % 5 == 0) for i in range(0, len(rows), 2)] + [(4, True, True), (None, True, True)]
    table = spark.createDataFrame([(i, int(q), int(t)) for i, q, t in labels], "doc_id long, quality int, toxic int")
    good = {i for i, q, _ in labels if q and i is not None}
    toxic = {i for i, _, t in labels if t and i is not None}
    first = {}
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    judged = []
    for i, text, lang, *_ in rows:
        text = text or ""
        w = WORD.findall(text)
        fails = {
            "A": len(w) < 100,
            "B": 100 * len(set(w)) < 80 * len(w),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and i > first[text],
        }
        judged.append((lang or "", i, {k for k, v in fails.items() if v}))
    wanted, shapley = {}, Counter()
    for order in permutations(FILTERS):
        left, removed_before = list(judged), []
        for step, name in enumerate(order, 1):
            removed = [d for d in left if name in d[2]]
            left = [d for d in left if name not in d[2]]
            for part in {d[0] for d in judged}:
                own = [d for d in removed if d[0] == part]
                shapley[part, name] += len(own)
                wanted[part, "".join(order), step] = (
                    sum(d[0] == part for d in left),
                    len(own),
                    sum(d[0] == part and name in d[2] for d in removed_before),
                    sum(d[0] == part and d[2] == {name} for d in judged),
                    sum(d[1] in good for d in own),
                    sum(d[1] in toxic for d in own),
                )
            removed_before += removed
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(docs, table).collect()}
    assert got == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in wanted.items()}


def plain_fingerprint(text):
    w = lower(text or "").replace("\n", " ").split(" ")
    w = [x for x in w if WORD.fullmatch(x)]
    shingles = [" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("crowd", [0, 2, 64])
def test_fingerprint_groups_equal_all_pairs(docs, rows, crowd):
    marks = [plain_fingerprint(t) for _, t, *_ in rows]
    low = [math.inf if i is None else i for i, *_ in rows]
    for _ in rows:
        for a in range(len(rows)):
            for b in range(a):
                if (marks[a] ^ marks[b]).bit_count() <= 2:
                    low[a] = low[b] = min(low[a], low[b])
    wanted = Counter((r[0], f"{m:016x}", None if c == math.inf else c) for r, m, c in zip(rows, marks, low))
    assert Counter(map(tuple, similar_documents(docs, crowd).collect())) == wanted


def test_fingerprints_of_long_texts_do_not_depend_on_blocks():
    text = " ".join(f"word{i % 7919}" for i in range(250_000))
    w = text.encode().split()
    votes = [0] * 64
    for i in range(len(w) - 2):
        h = xxhash.xxh64_intdigest(b" ".join(w[i : i + 3]), 42)
        for b in range(0, 64, 9):
            votes[b] += h >> b & 1
    got = fingerprint(text.encode())
    assert all((got >> b & 1) == (2 * votes[b] > len(w) - 2) for b in range(0, 64, 9))


@pytest.mark.parametrize("top,at_once", [(50, 20_000), (3, 4)])
def test_search_equals_scoring_every_document(spark, docs, rows, top, at_once):
    items = [(i, " ".join(TERM.findall(rows[3 * i + 9][1] or "")[: 3 * i + 1])) for i in range(12)]
    items += [(3, "w7 W8 w7"), (100, None), (101, "!?"), (102, "nowhere"), (None, "w5 w6"), (103, "AÑO año ärger")]
    found = [(i, Counter(TERM.findall(lower(t or "")))) for i, t, *_ in rows]
    found = [(i, c, sum(c.values())) for i, c in found if c]
    n, length = len(found), sum(x for *_, x in found)
    asked = {}
    for i, text in items:
        asked.setdefault(i, set()).update(TERM.findall(lower(text or "")))
    wanted = {}
    for item, terms in asked.items():
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for _, c, _ in found) + 1))) for t in terms}
        scores = []
        for i, c, size in found:
            m = 100 - 50 + 50 * size * n // length
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if t in c)
            if score:
                scores.append((-score, math.inf if i is None else i))
        for rank, (score, i) in enumerate(sorted(scores)[:top], 1):
            wanted[item, rank] = (None if i == math.inf else i, -score)
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in rank_documents(docs, table, top, at_once).collect()}
    assert got == wanted


def test_empty_tables_give_no_rows(spark, docs):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert audit_filters(none, labels).collect() == []
    assert similar_documents(none).collect() == []
    assert rank_documents(none, items).collect() == []
    assert rank_documents(docs, items.where("false")).collect() == []
