"""Document operators against plain Python versions on small texts made up for these tests."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from craftdw.llm.licenses import KNOWN_LICENSES, scan_licenses
from craftdw.llm.mixing import mix_sources, plan_mix
from craftdw.llm.near_duplicates import _sets, drop_near_duplicates, near_duplicates
from craftdw.llm.personal_data import find_personal_data, redact_personal_data
from craftdw.llm.quality import judge_quality
from craftdw.llm.sharding import shuffle_into_shards
from craftdw.llm.toxicity import drop_toxic, score_toxicity, train
from craftdw.operators.graph import components
from craftdw.operators.hash_bits import hash_bits, mark_listed
from craftdw.session import work_dir

from tests.test_plans import plan_text

SCHEMA = "doc_id long, text string, lang string, source string, kept string, bucket int"
COMMON_LICENSES = Path("/usr/share/common-licenses")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows(texts, source=lambda i: f"s{i % 4}"):
    """Documents with two extra columns whose names operators use themselves."""
    return [(i, t, "en", source(i), "mine", 5) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    out = [None, "", " \n\t ", "one", "one", "One two", "two one", "x " * 3000]
    for _ in range(30):
        base = rng.choices(words, k=rng.choice([6, 20, 60, 300]))
        out.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 4])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append("\n".join(copy))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(rows(texts), SCHEMA)


@pytest.mark.parametrize("size,block", [(2, 1 << 20), (5, 1 << 20), (2, 200)])
def test_near_duplicates_equal_all_pairs(docs, texts, size, block):
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    low = list(range(len(sets)))
    links = [(a, b) for a, b in combinations(low, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in low:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    got = {r.doc_id: r for r in near_duplicates(docs, words=size, block=block).collect()}
    assert [got[i].component_id for i in range(len(texts))] == low
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_rows_without_id_link_their_near_copies(spark):
    words = [f"w{i}" for i in range(60)]
    made = [(None, " ".join(words)), (5, " ".join(words[1:])), (None, "alone here"), (7, " ".join(words[2:])), (None, " ".join(words))]
    got = near_duplicates(spark.createDataFrame(made, "doc_id long, text string"), words=2).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, True), (0, 5, False), (0, 5, False), (5, 5, True), (7, 5, False)
    ]


def test_rows_that_share_an_id_are_dropped_one_by_one(spark):
    words = [f"w{i}" for i in range(60)]
    text, near = " ".join(words), " ".join(words[1:])
    made = [(9, text, 1), (9, text, 1), (4, near, 2), (9, "a text of its own", 3), (None, near, 4), (None, "one more", 5), (4, None, 6), (4, None, 6)]
    docs = spark.createDataFrame(made, "doc_id long, text string, row int")
    kept = [made[2], made[3], made[5], made[6], made[7]]
    assert Counter(map(tuple, drop_near_duplicates(docs, words=2).collect())) == Counter(kept)


def test_size_estimates_stay_small_however_many_rounds_components_take(spark, capsys):
    path = spark.range(300).select(F.sha1(F.col("id").cast("string")).alias("a"), F.sha1((F.col("id") + 1).cast("string")).alias("b"))
    found = components(path)
    assert found.count() == 301 and found.select("component").distinct().count() == 1
    found.explain(mode="cost")
    assert "sizeInBytes=" in (plan := capsys.readouterr().out) and not re.search(r"sizeInBytes=[\d.]+E\+", plan)


def test_a_chain_and_a_large_group_of_near_copies_stay_connected(spark):
    words = [f"w{i}" for i in range(140)]
    chain = [" ".join(words[i : i + 60]) for i in range(0, 60, 3)]
    group = [" ".join(f"g{j}" if j != i % 50 else f"n{i}" for j in range(50)) for i in range(120)]
    got = near_duplicates(spark.createDataFrame(rows(chain + group), SCHEMA), words=2, block=400).collect()
    assert {r.component_id for r in got if r.doc_id < len(chain)} == {0}
    assert {r.component_id for r in got if r.doc_id >= len(chain)} == {len(chain)}


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            number = re.sub(r"\D", "", m[0])
            double = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
            right = {
                "email": lambda: True,
                "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                "card": lambda: 12 <= len(number) <= 19 and sum(d - 9 * (d > 9) for d in double) % 10 == 0,
                "phone": lambda: 9 <= len(number) <= 15,
            }[kind]
            if right():
                found.append((m.start(), rank, m.end(), kind))
    return sorted(found)


def test_personal_data_equals_plain_matching(spark):
    rng = random.Random(5)
    parts = ["a@b.c", "_d@e-f.g1.h", "@", ".", " ", "-", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "+1 (303) 555-7713", "7", "+", "é😀", "x" * 50]
    made = [None, "", "1" * 5000, "a" * 5000, "a@" + "b." * 3000] + ["".join(rng.choices(parts, k=9)) for _ in range(300)]
    got = find_personal_data(spark.createDataFrame(rows(made), SCHEMA)).collect()
    for r in got:
        assert [(s.start, s["rank"], s.end, s.kind) for s in r.spans if s["rank"] < 4] == plain_spans(made[r.doc_id])


def test_checksums_and_context_add_spans_and_redaction_keeps_columns(spark):
    # invented numbers; the account number is the usual documentation example
    made = ["IBAN DE89 3704 0044 0532 0130 00 ok", "IBAN DE88 3704 0044 0532 0130 00 ok", "call (030) 555 1234", "size (030) 555 1234", "a@b.c,1.2.3.4", None]
    docs = redact_personal_data(spark.createDataFrame(rows(made), SCHEMA))
    assert docs.columns == ["doc_id", "text", "lang", "source", "kept", "bucket"]
    got = {r.doc_id: r.text for r in docs.collect()}
    assert got == {0: "IBAN [IBAN] ok", 1: made[1], 2: "call [LOCAL_PHONE]", 3: made[3], 4: "[EMAIL],[IP]", 5: None}


def found(spark, made):
    """For each text the parts that count as personal data."""
    spans = find_personal_data(spark.createDataFrame(rows(made), SCHEMA)).collect()
    return [[made[r.doc_id][s.start : s.end] for s in r.spans] for r in sorted(spans, key=lambda r: r.doc_id)]


def test_local_phone_numbers_end_before_words_stops_and_other_numbers(spark):
    # invented numbers
    made = {
        "call 555-123-4567 today": ["555-123-4567"],
        "call (030) 555 1234 today": ["(030) 555 1234"],
        "call (030) 555 1234.": ["(030) 555 1234"],
        "call (555) 123-4567 1234 Main St": ["(555) 123-4567"],
        "call 01 23 45 67 89 12 or call 06 12 34 56 78": ["01 23 45 67 89", "06 12 34 56 78"],
        "call 12345 123 or 555-123-4567-8901 or 555-123-4567.5": [],
        "call on 2024-05-12 at noon or 12-05-2024 at one": [],
    }
    assert found(spark, list(made)) == list(made.values())


def test_account_numbers_end_before_capitalised_words_and_digits(spark):
    # the usual documentation examples of account numbers
    made = {
        "IBAN DE89370400440532013000 Bitte": ["DE89370400440532013000"],
        "DE89 3704 0044 0532 0130 00 BIC X": ["DE89 3704 0044 0532 0130 00"],
        "GB82 WEST 1234 5698 7654 32 AND NO93 8601 1117 947 A": ["GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"],
        "DE88 3704 0044 0532 0130 00 BIC X": [],
    }
    assert found(spark, list(made)) == list(made.values())


def test_context_words_reach_past_neighbouring_numbers(spark):
    # invented numbers
    made = {
        "tel (030) 555 1234, (030) 555 9876": ["(030) 555 1234", "(030) 555 9876"],
        "01 23 45 67 89 06 12 34 56 78 call": ["01 23 45 67 89", "06 12 34 56 78"],
        "call " + "x" * 30 + " 030 555 1234, 030 555 9876": ["030 555 1234"],
    }
    assert found(spark, list(made)) == list(made.values())


def test_quality_counts_and_adaptive_fences(spark, texts):
    symbols = [" ".join(f"t{i}# |" for i in range(n)) for n in range(20, 40)]
    made = texts + ["a b c d e f\n" * 3 + "z y"] + symbols[:1] + symbols
    tables = len(texts) + 2
    df = spark.createDataFrame(rows(made, lambda i: "tables" if i >= tables else None), SCHEMA)
    got = {r.doc_id: r for r in judge_quality(df).collect()}
    for i, t in enumerate(made):
        w = WORD.findall(t or "")
        at = defaultdict(list)
        for j in range(len(w) - 4):
            at[tuple(w[j : j + 5])].append(j)
        repeated = {j + k for v in at.values() if len(v) > 1 for j in v for k in range(5)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(repeated))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
    assert not got[tables - 1].kept and got[tables].kept  # the same text is odd among prose and usual among tables

    def shares(t):
        t = t or ""
        w, lines = WORD.findall(t), [x for x in t.split("\n") if WORD.search(x)]
        chars = sum(map(len, w))
        counts = [
            ("symbol_share", len(re.findall(r"[#*$%&|<>]", t)), chars),
            ("capital_share", len(re.findall("[A-Z]", t)), chars),
            ("dup_line_share", len(lines) - len(set(lines)), t.count("\n") + 1),
            ("word_length", chars, len(w)),
        ]
        return {name: (n / of if of else 0.0, max(of, 1)) for name, n, of in counts}

    groups = defaultdict(list)
    for i, t in enumerate(made):
        groups[i >= tables].append(shares(t))
    for i, t in enumerate(made):
        beyond = set()
        for name, (value, of) in shares(t).items():
            usual = sorted(x[name][0] for x in groups[i >= tables])
            low, high = (usual[math.ceil(q * len(usual)) - 1] for q in (0.25, 0.75))
            if value > high + 3 * (high - low) + (high if name == "word_length" else 1) / math.sqrt(of):
                beyond.add(name)
        assert set(got[i].outlier) == beyond
        assert got[i].kept == (not got[i].base_failed and not beyond)


def test_mix_meets_capped_targets_and_keeps_columns(spark):
    rng = random.Random(9)
    made = ["w " * rng.randrange(1, 200) for _ in range(3000)] + [None, ""]
    def source(i):
        return ("a", "b", "c", None)[min(3, i % 30)] if i % 30 < 3 else ("c", None)[i % 2]

    df = spark.createDataFrame(rows(made, source), SCHEMA)
    plan = plan_mix(df).withColumn("taken", F.col("copies") * F.col("size")).join(df.select("doc_id", "source"), "doc_id")
    got = {r.source: r for r in plan.groupBy("source").agg(F.sum("size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken"), F.max("copies").alias("most")).collect()}
    total = sum(r["size"] for r in got.values())
    level, weights = 0.0, {"a": 5, "b": 2, "c": 1, None: 5}
    capped = set()
    while True:  # share out, cap, share again
        left = total - sum(3 * got[s]["size"] for s in capped)
        level = left / sum(w for s, w in weights.items() if s not in capped)
        more = {s for s, w in weights.items() if s not in capped and w * level > 3 * got[s]["size"]}
        if not more:
            break
        capped |= more
    for s, w in weights.items():
        assert got[s].target == pytest.approx(3 * got[s]["size"] if s in capped else w * level)
        assert got[s].taken == pytest.approx(got[s].target, rel=0.03) and got[s].most <= 3
    assert sorted(plan.select("doc_id", "copies").collect()) == sorted(plan_mix(df.repartition(7)).select("doc_id", "copies").collect())
    taken = mix_sources(df)
    assert taken.columns == df.columns and taken.count() == plan.agg(F.sum("copies")).first()[0]


def test_licences_survive_case_punctuation_spelling_and_copyright_lines(spark):
    mit = KNOWN_LICENSES["MIT"][0]
    made = ["Copyright (c) 2020 Someone\n\n" + mit.upper().replace(",", " ,"), "text\n  released under the MIT LICENCE!\nmore", mit[:200], None, ""]
    got = {(r.doc_id, r.license): r.whole_text for r in scan_licenses(spark.createDataFrame(rows(made), SCHEMA)).collect()}
    assert got == {(0, "MIT"): True, (1, "MIT"): False}


def test_only_copyright_notices_are_left_out_of_licences(spark):
    mit, isc = KNOWN_LICENSES["MIT"][0], KNOWN_LICENSES["ISC"][0]
    wrapped = isc.replace("\n", " ").replace("above copyright", "above\ncopyright")
    # invented owners
    notices = ["(c) 2020 Someone", "© Someone", "Copyright Someone and others", "* COPYRIGHT SOMEONE, 2020", "Copyright (C) <year> <owner>"]
    made = [wrapped, *(f"{n}\n{mit}" for n in notices), f"(c) You must keep this\n{mit}"]
    got = {(r.doc_id, r.license) for r in scan_licenses(spark.createDataFrame(rows(made), SCHEMA)).where("whole_text").collect()}
    assert got == {(0, "ISC")} | {(i, "MIT") for i in range(1, 6)}


@pytest.mark.skipif(not COMMON_LICENSES.is_dir(), reason="needs the licence texts that Debian installs")
def test_full_texts_of_common_licences_are_found(spark):
    files = {"Apache-2.0": "Apache-2.0", "BSD": "BSD-3-Clause", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "MPL-2.0": "MPL-2.0"}
    made = [(COMMON_LICENSES / name).read_text() for name in files]
    made.append(made[0].split("   APPENDIX")[0])
    got = {r.doc_id: r.license for r in scan_licenses(spark.createDataFrame(rows(made), SCHEMA)).where("whole_text").collect()}
    assert got == dict(enumerate([*files.values(), "Apache-2.0"]))


def test_shards_hold_every_row_once_in_gapless_slots(spark, docs, texts):
    def shards(df, n=7):
        return shuffle_into_shards(df, work_dir(spark, "shard-test"), n, bucket_bytes=2000)

    got = shards(docs).collect()
    assert sorted(r.doc.doc_id for r in got) == list(range(len(texts)))
    assert all(r.doc.text == texts[r.doc.doc_id] for r in got)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(7)]
    assert max(sizes) - min(sizes) <= 1 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    place = {r.doc.doc_id: (r.shard, r.slot) for r in got}
    assert place == {r.doc.doc_id: (r.shard, r.slot) for r in shards(docs.repartition(5)).collect()}
    assert shards(docs.limit(3)).count() == 3 and shards(docs.limit(0)).count() == 0


def test_toxicity_on_held_out_rows(spark):
    # the insults are made-up words
    rng = random.Random(1)
    words, bad = [f"w{i}" for i in range(3000)], ["zorka", "blenk", "muffel", "drosk"]
    made, labels = [], []
    for i in range(1200):
        toxic = i % 6 == 0
        made.append(" ".join(rng.choices(words, k=40) + rng.choices(bad, k=3) * toxic))
        labels.append((i, int(toxic), int(toxic and i % 12 == 0)))
    df = spark.createDataFrame(rows([*made, None, ""]), SCHEMA)
    truth = spark.createDataFrame(labels, "doc_id long, insult int, threat int")
    chain = train(df, truth.where("doc_id < 800"), ["threat", "insult"])
    got = {r.doc_id: r.toxic for r in score_toxicity(df, chain).collect()}
    assert sum(got[i] == bool(t) for i, t, _ in labels[800:]) >= 0.98 * 400
    assert not got[1200] and not got[1201]
    kept = drop_toxic(df, chain)
    assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} == {i for i, t in got.items() if not t}


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    chain = train(none, spark.createDataFrame([], "doc_id long, toxic int"), ["toxic"])
    results = [near_duplicates(none), find_personal_data(none), judge_quality(none), plan_mix(none), mix_sources(none), scan_licenses(none), score_toxicity(none, chain)]
    assert [r.count() for r in results] == [0] * len(results)


def test_many_spans_are_redacted_in_place(spark):
    """All data is made up for the test."""
    parts = [f"é{i} 10.0.{i % 250}.7 or a{i}@example.org," for i in range(300)]
    made = [(0, " ".join(parts)), (1, "10.0.0.1"), (2, "none"), (3, None)]
    got = {r.doc_id: r.text for r in redact_personal_data(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert got == {0: " ".join(f"é{i} [IP] or [EMAIL]," for i in range(300)), 1: "[IP]", 2: "none", 3: None}


def test_repeated_rows_spread_over_shuffle_buckets(spark):
    copies = [(1, "the same " * 20, "x")] * 400 + [(2, "other", "y"), (2, "other", "z")]
    docs = spark.createDataFrame(copies, "doc_id long, text string, source string")
    got = shuffle_into_shards(docs, work_dir(spark, "shard-repeats"), 4, bucket_bytes=2000).collect()
    assert sorted((r.doc.doc_id, r.doc.source) for r in got) == sorted((i, s) for i, _, s in copies)
    assert sorted(Counter(r.shard for r in got).values()) == [100, 100, 101, 101]


def test_hash_bits_list_every_wanted_row_and_few_others(spark):
    ids = spark.range(-5000, 5000)
    bits = hash_bits(ids.where("id % 10 = 0").select(F.xxhash64("id")))
    marked = mark_listed(ids, bits, F.xxhash64("id"))
    assert marked.columns == ["id", "listed"] and marked.count() == 10_000
    assert marked.where("id % 10 = 0 and listed").count() == 1000
    assert marked.where("id % 10 <> 0 and listed").count() < 50


def test_texts_without_candidates_do_not_move(spark):
    docs = spark.createDataFrame([(i, f"made up text {i}") for i in range(200)], "doc_id long, text string")
    wanted = spark.createDataFrame([(7, b"any")], "doc_id long, digest binary")
    lines = plan_text(_sets(docs, wanted, 2)).splitlines()
    assert any(line.startswith("Condition") and "getbit" in line for line in lines)
