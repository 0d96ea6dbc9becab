"""Quality filtering with thresholds that adapt to each language and source.

Each text is measured; a mergeable quantile sketch (KLL) per language, source and
measure then gives the fence beyond which a text is an outlier among its own kind.
Texts join the fences of their group, so what counts as too many symbols in prose
can be normal in a source of tables.  No measure has a cutoff of its own: besides its
group's spread, a text is only allowed the error of a measurement on so few words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from craftdw.llm.expressions import let, without, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Measure -> (what is counted, out of what).
MEASURES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "word_length": ("word_chars", "n_words"),
}


def _repeated_words(found: Column) -> Column:
    """Words that lie in a window of five words which occurs twice or more in the text."""
    none = F.lit(0).cast("long")

    def windows(h: Column) -> Column:
        inner = F.slice(h, F.lit(1), F.size(h) - (WINDOW - 1))
        return F.transform(inner, lambda x, i: F.xxhash64(x, *[h[i + j] for j in range(1, WINDOW)]))

    def covered(at: Column) -> Column:
        step = F.transform(at, lambda p, i: F.least(F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(step, none, lambda a, b: a + b)

    def repeated(pairs: Column) -> Column:
        def same(i: Column, p: Column) -> Column:
            return F.coalesce(F.get(pairs, i)["hash"] == p["hash"], F.lit(False))

        return F.filter(pairs, lambda p, i: same(i - 1, p) | same(i + 1, p))

    def placed(w: Column) -> Column:
        pairs = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        return let(F.sort_array(F.transform(let(pairs, repeated), lambda p: p["at"])), covered)

    def counted(w: Column) -> Column:
        return F.when(F.size(F.array_distinct(w)) < F.size(w), placed(w)).otherwise(none)

    hashes = F.transform(found, lambda w: F.xxhash64(w))
    return F.when(F.size(found) > WINDOW, let(let(hashes, windows), counted)).otherwise(none)


def _repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """Counts per row of docs: (doc_id, lang, source, n_words, word_chars, n_symbols, n_capitals,
    n_lines, n_dup_lines, n_repeat_words); NULL texts count as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = words(F.col("text").cast("string"))
    chars = F.length(without(text, " \t\n\v\f\r")).cast("long")
    return docs.select(
        "doc_id",
        "lang",
        "source",
        let(found, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words"))).alias("w"),
        chars.alias("word_chars"),
        (F.length(text) - F.length(without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long").alias("n_capitals"),
        (F.length(text) - F.length(without(text, "\n")) + 1).cast("long").alias("n_lines"),
        _repeated_lines(text).alias("n_dup_lines"),
    ).select("doc_id", "lang", "source", "w.*", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines")


def judge_quality(docs: DataFrame, reach: float = 3.0) -> DataFrame:
    """Measure every text and decide whether to keep it.

    ``docs`` needs doc_id, text, lang and source.  A text fails outright with fewer
    than 10 words, or when over a fifth of its words lie in repeated five-word
    windows.  The others fail when a measure lies above its fence: the upper quartile of
    its group, plus ``reach`` times the distance between the quartiles, plus twice the
    standard error of the text's own measurement.  For a share of n things that error is
    at most 0.5 / sqrt(n); for the mean length of n words it is taken as half the group's
    upper quartile / sqrt(n).

    Returns one row per row of docs: doc_id, the counts, base_failed, outlier (the
    measures beyond their fence) and kept.  NULL languages and sources are groups of
    their own.
    """

    def share(n: str, of: str) -> Column:
        return F.coalesce(F.col(n) / F.nullif(F.col(of), F.lit(0)), F.lit(0.0))

    measured = measure(docs).withColumns({name: share(*of) for name, of in MEASURES.items()}).checkpoint()
    sketches = measured.groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])

    def quartiles(name: str) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        return F.struct(high.alias("high"), (high + reach * (high - low)).alias("fence")).alias(f"{name}_group")

    def beyond(name: str) -> Column:
        scale = F.col(f"{name}_group.high") if name == "word_length" else F.lit(1.0)
        error = scale / F.sqrt(F.greatest(F.col(MEASURES[name][1]), F.lit(1)))
        return F.col(name) > F.col(f"{name}_group.fence") + error

    fences = sketches.select(F.col("lang").alias("group_lang"), F.col("source").alias("group_source"), *[quartiles(m) for m in MEASURES])
    joined = measured.join(
        fences, F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source"))
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    outlier = F.array_compact(F.array(*[F.when(beyond(m), F.lit(m)) for m in MEASURES]))
    return joined.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        outlier.alias("outlier"),
        (~failed & (F.size(outlier) == 0)).alias("kept"),
    )
