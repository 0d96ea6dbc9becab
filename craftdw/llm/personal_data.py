"""Personal data in texts: patterns propose spans, checksums confirm them, context words score them.

Everything is a column expression, so it runs inside the scan of the texts.  The
patterns use possessive quantifiers and start only where a match can start, which
keeps them linear on very long runs of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from craftdw.llm.expressions import let, running_totals


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum of payment cards."""

    def weigh(i: Column) -> Column:
        digit = F.substring(number, F.length(number) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    places = F.sequence(F.lit(0), F.length(number) - 1)
    return F.aggregate(F.transform(places, weigh), F.lit(0), lambda a, b: a + b) % 10 == 0


def mod_97(iban: Column) -> Column:
    """Whether an account number without blanks passes the IBAN checksum."""
    turned = F.concat(F.substring(iban, F.lit(5), F.length(iban)), F.substring(iban, 1, 4))

    def step(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    A confirmed match starts with ``score``; a context word within 48 characters
    before it or 24 after it adds 0.4.  Spans under 0.5 are dropped.  ``hint`` is a
    string without which a text cannot hold the kind.
    """

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    hint: str | None = None


_LOCAL = r"A-Za-z0-9._%+-"
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

#: Length of account numbers -> countries that use it.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH CR HR LI LV",
    22: "BG BH DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI BL CF CG CM DJ FR GA GF GP GQ GR IT KM MC MF MG MQ MR NC PF PM RE SM TD TF WF YT",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban() -> str:
    """An account number of its country's length, so that it ends before the next word."""
    by_length = [
        rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, countries in IBAN_LENGTHS.items()
    ]
    return rf"(?=[A-Z]{{2}}[0-9]{{2}})(?<![A-Za-z0-9])(?:{'|'.join(by_length)})(?![A-Za-z0-9])"


def _local_phone() -> str:
    """Three to five groups of 2 to 5 digits, 7 to 12 digits in all.

    The digits are counted in the pattern, so that a house number or a second number
    behind a blank is left out instead of making the match too long.  Dates do not count.
    """
    group = "(?=[0-9]{2,5}(?![0-9]))"
    pairs = r"[0-9]{2}\)?[ /-][0-9]{2}(?:[ -][0-9]{2}){3}(?![0-9]|[.-][0-9])"
    by_area_code = [
        rf"[0-9]{{{n}}}\)?[ /-]{group}[0-9](?:(?:[ -]{group})?[0-9]){{{6 - n},{11 - n}}}"
        for n in range(2, 6)
    ]
    three = r"(?<=[0-9]{2}[ /-][0-9]{2,5}[ -][0-9]{2,5}|[0-9]{2}\)[ /-][0-9]{2,5}[ -][0-9]{2,5})"
    date = "(?:(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]|[0-3][0-9][/-][01][0-9]-(?:19|20)[0-9]{2})(?![0-9])"
    start = rf"(?=[(0-9])(?<![0-9+.-])(?!{date})\(?(?=[0-9]{{2,5}}\)?[ /-][0-9]{{2}})"
    return rf"{start}(?:{'|'.join([pairs, *by_area_code])})(?![0-9]|[.-][0-9]){three}"

#: Kinds whose confirmed matches always count.
CERTAIN = (
    Kind(
        "email",
        rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda v: F.lit(True),
        0.6,
        "mail|contact|kontakt|correo|courriel",
        "@",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda v: v.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
        0.5,
        r"\bip\b|address|server|host|adresse|dirección",
        ".",
    ),
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,}+",
        lambda v: let(digits(v), lambda d: F.when(F.length(d) <= 19, luhn(d)).otherwise(False)),
        0.6,
        "card|visa|mastercard|karte|tarjeta|carte",
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda v: F.length(digits(v)).between(9, 15),
        0.6,
        "phone|call|tel|mobile|fax|anruf|llam|appel",
        "+",
    ),
)

#: Kinds that need a checksum or context, and count only outside the spans above.
SCORED = (
    Kind(
        "iban",
        _iban(),
        lambda v: mod_97(F.replace(v, F.lit(" "), F.lit(""))),
        0.6,
        "iban|account|konto|cuenta|compte",
    ),
    Kind(
        "local_phone",
        _local_phone(),
        lambda v: F.lit(True),
        0.2,
        r"phone|\bcall\b|\btel|mobile|\bfax|anruf|llam|appele",
    ),
)


def _matches(text: Column, rank: int, kind: Kind, certain: bool) -> Column:
    """Confirmed spans of one kind, leftmost and non-overlapping, as an array of structs."""

    def place(found: Column, gaps: Column, ends: Column, left: Column, right: Column) -> Column:
        def span(value: Column, i: Column) -> Column:
            # no pattern matches fewer than 4 characters, so 12 matches fill 48 characters and 6 fill 24
            before = F.concat_ws("", *[F.get(left, i - k) for k in range(12, 0, -1)], F.substring(gaps[i], -48, 48))
            after = F.concat_ws("", F.substring(gaps[i + 1], 1, 24), *[F.get(right, i + k) for k in range(1, 7)])
            near = F.concat_ws(" ", F.substring(before, -48, 48), F.substring(after, 1, 24))
            bonus = F.when(F.lower(near).rlike(kind.context), 0.4).otherwise(0.0)
            return F.struct(
                (ends[i] - F.length(value)).alias("start"),
                F.lit(rank).alias("rank"),
                ends[i].alias("end"),
                F.lit(kind.name).alias("kind"),
                (F.lit(kind.score) + bonus).alias("score"),
                kind.confirm(value).alias("confirmed"),
            )

        return F.transform(found, span)

    def measure(found: Column, gaps: Column) -> Column:
        """Ends of the matches, and the text around each that may be context of its neighbours."""
        ends = running_totals(F.transform(found, lambda v, i: (F.length(gaps[i]) + F.length(v)).cast("long")))
        left = F.transform(found, lambda v, i: F.substring(F.concat(F.substring(gaps[i], -48, 48), v), -48, 48))
        right = F.transform(found, lambda v, i: F.substring(F.concat(v, F.substring(gaps[i + 1], 1, 24)), 1, 24))
        return F.struct(ends.alias("ends"), left.alias("left"), right.alias("right"))

    def locate(found: Column) -> Column:
        return let(
            F.split(text, kind.pattern, -1),
            lambda gaps: let(measure(found, gaps), lambda m: place(found, gaps, m["ends"], m["left"], m["right"])),
        )

    nothing = F.array().cast(
        "array<struct<start:bigint,rank:int,end:bigint,kind:string,score:double,confirmed:boolean>>"
    )
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    spans = let(found, lambda f: F.when(F.size(f) > 0, locate(f)).otherwise(nothing))
    if kind.hint:
        spans = F.when(F.contains(text, F.lit(kind.hint)), spans).otherwise(nothing)
    return F.filter(spans, lambda s: s["confirmed"] & (F.lit(certain) | (s["score"] >= 0.5)))


def personal_spans(text: Column) -> Column:
    """All spans of personal data in a text, by start, then kind.

    An array of structs with start and end (code points, end exclusive), kind and
    score (0 to 1).  NULL and empty texts give an empty array.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    certain = F.concat(*[_matches(text, i, k, True) for i, k in enumerate(CERTAIN)])
    scored = F.concat(*[_matches(text, len(CERTAIN) + i, k, False) for i, k in enumerate(SCORED)])

    def apart(base: Column) -> Column:
        def free(s: Column) -> Column:
            return ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))

        return F.sort_array(F.concat(base, F.filter(scored, free)))

    return let(certain, apart)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of docs, which needs doc_id and text; repeated rows stay repeated."""
    return docs.select("doc_id", personal_spans(F.col("text")).alias("spans"))


def _redact(text: Column, spans: Column, block: int = 64) -> Column:
    """The text with a label for each span.

    Spans are taken ``block`` at a time, each time from a piece of the text cut out once, so
    that many spans in a long text do not each read it from its start.
    """

    def redact_piece(spans: Column, piece: Column, start: Column) -> Column:
        def step(done: Column, s: Column) -> Column:
            gap = F.substring(piece, (done["at"] - start + 1).cast("int"), F.greatest(s["start"] - done["at"], F.lit(0)).cast("int"))
            label = F.when(s["start"] >= done["at"], F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")
            return F.struct(
                F.greatest(done["at"], s["end"]).alias("at"),
                F.concat(done["parts"], F.array(F.concat(gap, label))).alias("parts"),
            )

        return F.aggregate(spans, F.struct(start.alias("at"), F.array().cast("array<string>").alias("parts")), step)

    def extend(done: Column, first: Column) -> Column:
        def cut(own: Column) -> Column:
            length = F.greatest(F.array_max(F.transform(own, lambda s: s["end"])) - done["at"], F.lit(0))
            return F.substring(text, (done["at"] + 1).cast("int"), length.cast("int"))

        def redacted(own: Column) -> Column:
            return let(cut(own), lambda piece: redact_piece(own, piece, done["at"]))

        return let(
            let(F.slice(spans, first, block), redacted),
            lambda r: F.struct(r["at"].alias("at"), F.concat(done["parts"], F.array(F.array_join(r["parts"], ""))).alias("parts")),
        )

    empty = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    done = F.aggregate(F.sequence(F.lit(1), F.greatest(F.size(spans), F.lit(1)), F.lit(block)), empty, extend)
    return let(
        done, lambda d: F.concat(F.array_join(d["parts"], ""), F.substring(text, (d["at"] + 1).cast("int"), F.length(text)))
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each span of personal data in ``text`` by its kind, as in ``[EMAIL]``.

    All other columns and all rows stay; overlapping spans become one label.  Texts
    without personal data, NULL included, stay as they are.
    """
    text = F.col("text")
    clean = let(personal_spans(text), lambda s: F.when(F.size(s) > 0, _redact(text, s)).otherwise(text))
    return docs.withColumn("text", clean)
