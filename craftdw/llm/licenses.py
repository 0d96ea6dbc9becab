"""Licence texts in documents, found by the digest of their canonical form.

A text is brought to canonical form (case, punctuation, copyright lines and
equivalent spellings) and its digest joined to the digests of known licences.  The
whole document, each paragraph and each line are looked up as entire texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR
THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies."""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO
THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR
BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING
FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION,
ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0"""



def _bsd(clauses: int) -> tuple[str, ...]:
    """The licence with 2 or 3 clauses: as a list with and without numbers, under and without its name."""
    texts = []
    for holders, holder, name in (
        ("COPYRIGHT HOLDERS", "COPYRIGHT HOLDER", "copyright holder"),
        ("COPYRIGHT HOLDERS", "COPYRIGHT OWNER", "copyright holder"),
        ("REGENTS", "REGENTS", "University"),
    ):
        items = (
            """Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer.""",
            """Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the distribution.""",
            f"""Neither the name of the {name} nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.""",
        )[:clauses]
        for marks in (("1. ", "2. ", "3. "), ("* ", "* ", "* ")):
            listed = "\n".join(mark + item for mark, item in zip(marks, items))
            text = f"""Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
{listed}

THIS SOFTWARE IS PROVIDED BY THE {holders} AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE {holder} OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY
OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
            texts += [text, f"BSD {clauses}-Clause License\n\n{text}"]
    return tuple(texts)


#: SPDX identifier -> texts that grant or state the licence.
KNOWN_LICENSES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        _APACHE_NOTICE,
        _APACHE_NOTICE.split("\n\n")[0],
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD-2-Clause": (*_bsd(2), "SPDX-License-Identifier: BSD-2-Clause"),
    "BSD-3-Clause": (*_bsd(3), "SPDX-License-Identifier: BSD-3-Clause"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "SPDX-License-Identifier: CC-BY-4.0"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "SPDX-License-Identifier: CC-BY-SA-4.0"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "SPDX-License-Identifier: CC-BY-NC-4.0"),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-only",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "ISC": (f"{_ISC}\n\n{_ISC_DISCLAIMER}", _ISC, "SPDX-License-Identifier: ISC"),
    "MIT": (
        _MIT,
        f"MIT License\n\n{_MIT}",
        _MIT.split("\n\n")[0],
        "Released under the MIT License.",
        "SPDX-License-Identifier: MIT",
    ),
}

#: Long licences, whole and without the appendix on how to apply them (with and without the closing line
#: "end of terms and conditions"): digest of the canonical text -> SPDX identifier and length of that text.
FULL_TEXTS = {
    "75acde0fb516a7ba4597dfc23680cf78281f7fae7f3b74a78e06ef83c1c375c6": ("Apache-2.0", 9881),
    "f9138026e58bdb767e6c6e974637ff9aacbaedf2695e30fef144e5d7d84448ff": ("Apache-2.0", 8865),
    "6fb8411669deea22294b6190fad00b8e39899d0b7b6c5cf97a3b15b47e129c38": ("Apache-2.0", 8837),
    "08f1dc258c8f9e175155356aa1dd0dead8cfdec586bc1bb4c8b1452699a91702": ("Artistic-1.0-Perl", 5833),
    "96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f": ("CC0-1.0", 6692),
    "94541e73869af10ab6bd68a29575eede324e54e7d5237e7386d12444f593af60": ("GFDL-1.2", 19583),
    "a92fdbaeafedd9cbeb812ebbded06ee07e3b1427c81cfc333e682109c594d826": ("GFDL-1.3", 22018),
    "8f586b09c093668e2db772bdcfc1d5dc0b03e0e862fccbff035e1bf134e9b224": ("GPL-1.0", 11765),
    "6375a768fd262bf5281905a9585411d2d0fb4ea15cb08cfcba49f73fedb82abc": ("GPL-1.0", 9415),
    "89f75ffda938e788be38679f9f83e317c2a03398fccf03ee60505d44d1bf9f70": ("GPL-1.0", 9387),
    "efe73660e5476cf0368fc0fc143f624ff9d1b73c4484b14a9969dd20c5786821": ("GPL-2.0", 17117),
    "e1270b653c300290e7c039142bccb8776f9b5d14e8a05bc4e87dc7d1614a3b34": ("GPL-2.0", 14483),
    "6d332dc4c3c5293a73c6c9da402f9bbc970b3bb1eb472f577e00580573469808": ("GPL-2.0", 14455),
    "eaab5d82fdcca441d83a1913bbf07e4de3a739e190578c0bffde24f84e93bb2a": ("GPL-3.0", 33406),
    "ac6b52d57c0104e687039148f7b8e370e04c9bb5705bb786f8ef814eb65e8636": ("GPL-3.0", 30968),
    "092a7f3b82e6c22949b46388bca99e725b6e756f1c2b1e3f575447fbd44b6191": ("GPL-3.0", 30940),
    "61af4dcea4e412e8ccfb8877fd2762bd6d962f8d42a9fa2c06cf7b4613f2c908": ("LGPL-2.0", 24130),
    "504542bce5421b0f5a7e63ddb55443ccb300b27a65ba6bfc1370fed16a3af260": ("LGPL-2.0", 22277),
    "430627da7218a92ab4a6d75d5140cdb70ee750be7a53f913299b37e0d1b0eea2": ("LGPL-2.0", 22249),
    "4d55922bdeafabde164d75448bbfb0b474bf952bbb541325364010900acd9891": ("LGPL-2.1", 25217),
    "48d2010e70a815a564f914b0c7c1e80d7a6843793348fed3684c957112fe0aa4": ("LGPL-2.1", 23365),
    "bf2f0c6bf1c47b3b1e3cbedeefecddd1e7db21d1919858d45c2f918efaf426df": ("LGPL-2.1", 23337),
    "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be": ("LGPL-3.0", 7104),
    "cbbde7eeab9b4d180dc00b34252f800e97fb1cddbab38ed8c0c73b956dc2cbf6": ("MPL-1.1", 22447),
    "f82071285728ca3ec7685ee9bc4acdae0b8267142a4d20b8f1805eabedb4a98a": ("MPL-2.0", 14341),
}

#: Spellings that mean the same, the second being canonical.
SPELLINGS = {
    "licence": "license",
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "favour": "favor",
    "organisation": "organization",
    "authorised": "authorized",
    "https": "http",
}

_YEAR = r"(?:(?:19|20)[0-9]{2}|[<\[{](?:yyyy|year))"
#: Words of licence texts that follow "copyright", where an owner's name follows it in a notice.
_NO_OWNER = r"(?!(?:notices?|holders?|owners?|laws?|acts?|licen[sc]es?|disclaimers?|statements?|interests?|and|or|in|on)\b)"
#: A line that names a year or an owner, unlike lines of a licence that go on with "copyright notice" or an item (c).
_COPYRIGHT_LINE = (
    r"(?m)^[^\p{Alnum}\n]*?(?i:©|all rights reserved|"
    rf"\(c\)[^\n]{{0,80}}?{_YEAR}|copyright\b[ :,]*(?:\(c\)|©|{_YEAR}|{_NO_OWNER}[^\n]{{0,80}}?{_YEAR})|"
    rf"(?-i:Copyright (?:by )?(?i:{_NO_OWNER})\p{{Lu}}))[^\n]*+$"
)


def canonical(text: Column) -> Column:
    """Canonical form of a text: one blank between words, line breaks kept, no copyright lines."""
    text = F.lower(F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), _COPYRIGHT_LINE, ""))
    text = F.regexp_replace(text, r"[^\p{IsAlphabetic}\p{IsDigit}\n]++", " ")
    for spelling, same in SPELLINGS.items():
        text = F.replace(text, F.lit(spelling), F.lit(same))
    return text


def _flat(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"[ \n]+", " "))


def scan_licenses(
    docs: DataFrame,
    known: dict[str, tuple[str, ...]] = KNOWN_LICENSES,
    full_texts: dict[str, tuple[str, int]] = FULL_TEXTS,
) -> DataFrame:
    """Find the licences that documents are, or state in a paragraph or line of their own.

    ``docs`` needs doc_id and text.  Returns one row per document and licence found:
    doc_id, license, whole_text (the document is nothing but the licence) and places
    (distinct paragraphs or lines that hold it).  Texts that are NULL, empty or hold
    no known licence give no row; rows that repeat a doc_id count together.
    """
    spark = docs.sparkSession
    listed = spark.createDataFrame([(name, text) for name, texts in known.items() for text in texts], "license string, text string")
    listed = listed.select("license", F.sha2(_flat(canonical(F.col("text"))), 256).alias("digest"))
    full = spark.createDataFrame([(name, digest) for digest, (name, _) in full_texts.items()], "license string, digest string")
    listed = listed.union(full).distinct()

    def part(kind: str, text: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), text.alias("text"))

    whole = F.array(part("text", F.col("canonical")))
    paragraphs = F.transform(F.split("canonical", r"\n ?(?:\n ?)+"), lambda p: part("paragraph", p))
    lines = F.transform(F.split("canonical", "\n"), lambda p: part("line", p))
    parts = docs.select("doc_id", canonical(F.col("text")).alias("canonical")).select(
        "doc_id", F.explode(F.concat(whole, F.when(F.size(paragraphs) > 1, paragraphs).otherwise(F.array().cast("array<struct<kind:string,text:string>>")), lines)).alias("part")
    )
    # parts much longer than every licence cannot equal one
    lengths = [len(t) for texts in known.values() for t in texts] + [length for _, length in full_texts.values()]
    longest = max(lengths, default=0) * 2
    parts = parts.where(F.length("part.text") <= longest).select(
        "doc_id", "part.kind", F.sha2(_flat(F.col("part.text")), 256).alias("digest")
    )
    return (
        parts.join(F.broadcast(listed), "digest")  # as long as the list of known texts
        .groupBy("doc_id", "license")
        .agg(F.max(F.col("kind") == "text").alias("whole_text"), F.countDistinct("digest").alias("places"))
    )
