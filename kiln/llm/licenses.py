"""Recognising licence texts and notices by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, the names of the copyright
holders, the publisher's address and a few spellings. With these evened out they are equal, so
one hash join finds them.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm._store import table

#: Spellings that licence guidelines treat as equal.
SPELLINGS = (
    ("licence", "license"), ("sub-license", "sublicense"), ("sub license", "sublicense"), ("non-commercial", "noncommercial"),
    ("non commercial", "noncommercial"), ("copyright owner", "copyright holder"), ("https:", "http:"), ("merchantibility", "merchantability"),
    ("organisation", "organization"), ("favour", "favor"), ("whilst", "while"), ("acknowledgement", "acknowledgment"), ("per cent", "percent"),
)

_MIT = """MIT License

Copyright (c) <year> <copyright holders>

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """ISC License

Copyright (c) <year> <copyright holders>

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: (licence, text): short licences, and the notices by which files refer to one. The texts of
#: longer licences are in the folder license_texts.
KNOWN = (
    ("MIT", _MIT),
    ("MIT", _MIT.removeprefix("MIT License")),
    ("ISC", _ISC),
    ("ISC", _ISC.removeprefix("ISC License")),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License").'),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)

#: Headings that copies of a licence carry or leave out.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License'),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", "BSD License", 'BSD 3-Clause "New" or "Revised" License'),
    "BSL-1.0": (), "Unlicense": (),
}
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

#: (words, pattern, replacement): what differs between whole canonical texts that hold ``words``.
#: The BSD licences name the holders in their terms and number their clauses or don't; the GNU
#: licences give the address their publisher had at the time.
WORDINGS = (
    ("redistributions in binary form", r"\b(neither the names? of|this software is provided by|in no event shall) .{1,200}? (nor the names of|as is|be liable)\b", "$1 $2"),
    ("redistributions in binary form", r" (\d|[a-c]|i{1,3}) (?=redistributions |neither the name)", " "),
    ("free software foundation", r" (51 franklin st(reet)?( fifth floor)?|59 temple place( suite 330)?|675 mass ave) (boston|cambridge) ma \d{5}( \d{4})?( usa)?\b| http fsf org\b", ""),
    ("free software foundation", r"\bif not write to the free software foundation inc\b", "if not see http www gnu org licenses"),
)


def _changed(value: Column, change: Callable[[Column], Column]) -> Column:
    """``change(value)``, with ``value`` computed once however often ``change`` uses it."""
    return F.get(F.transform(F.array(value), lambda x: change(x)), F.lit(0))


def canonical_lines(text: Column) -> Column:
    """The lines of ``text`` in canonical form: lower case, equal spellings, only letters and
    digits with single spaces between words, and empty for a copyright line."""
    lower = F.lower(F.coalesce(text, F.lit("")))
    for other, usual in SPELLINGS:
        lower = F.replace(lower, F.lit(other), F.lit(usual))
    line = r"(?m)^[^\p{L}\p{N}\n(©]*+(copyright\s*(\(c\)|©|[0-9<\[{])|%s|©)[^\n]*+"

    def without_names(x: Column) -> Column:
        # beside a (b), a (c) without a year is an item of a list
        marked = F.when(x.contains("(b)"), F.regexp_replace(x, line % r"\(c\)\s*(copyright|[0-9<\[{])", "")).otherwise(F.regexp_replace(x, line % r"\(c\)", ""))
        return F.when(x.contains("copyright") | x.contains("(c)") | x.contains("©"), marked).otherwise(x)

    lower = _changed(lower, without_names)
    return F.transform(F.split(F.regexp_replace(lower, r"[^\p{L}\p{N}\n]++", " "), "\n"), lambda x: F.trim(x))


def _joined(lines: Column) -> Column:
    return F.array_join(F.filter(lines, lambda x: x != ""), " ")


def _whole(lines: Column) -> Column:
    """The canonical text of all lines, with the wordings evened out that copies may differ in."""
    whole = _joined(lines)
    for words, pattern, usual in WORDINGS:
        whole = _changed(whole, lambda x: F.when(x.contains(words), F.regexp_replace(x, pattern, usual)).otherwise(x))
    return whole


def license_digests(known: DataFrame) -> DataFrame:
    """(digest, license) of the texts in ``known`` (license, text); of licences with equal
    canonical texts the first by name stays, and texts without letters or digits name none."""
    whole = known.select("license", _whole(canonical_lines(F.col("text"))).alias("whole")).where("whole <> '' and license is not null")
    return whole.groupBy(F.sha2("whole", 256).alias("digest")).agg(F.min("license").alias("license"))


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, license, notices), one row per row of ``docs`` (doc_id, text).

    ``license`` is the known text that the whole document equals in canonical form, else null.
    ``notices`` has the licences whose known text equals a line of the document, sorted, each
    once. Null and empty texts match nothing. Rows with the same doc_id share what any of
    them matches; rows without a doc_id count as having the same one. Other columns are ignored.
    """
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    texts = lines.select("doc_id", F.explode(F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), _whole(F.col("lines")).alias("line"))),
        F.transform(F.array_distinct("lines"), lambda x: F.struct(F.lit(False).alias("whole"), x.alias("line"))),
    )).alias("part")).select("doc_id", "part.whole", F.sha2("part.line", 256).alias("digest"))
    matches = texts.join(license_digests(known), "digest").groupBy(F.col("doc_id").alias("matched")).agg(
        F.min(F.when(F.col("whole"), F.col("license"))).alias("license"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices"),
    )
    return docs.select("doc_id").join(matches, F.col("doc_id").eqNullSafe(F.col("matched")), "left").select(
        "doc_id", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"),
    )


def license_texts() -> dict[str, str]:
    """The full text of every known licence, by name."""
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files("kiln.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")}
    return {"MIT": _MIT, "ISC": _ISC} | dict(sorted(texts.items()))


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license, text): the notices, and every licence with and without what copies leave out:
    the heading, the line that reserves all rights, and the advice that follows the terms."""
    rows = list(KNOWN)
    for name, text in license_texts().items():
        rows.append((name, text))
        if END_OF_TERMS in text:
            terms = text[: text.index(END_OF_TERMS)]
            rows += [(name, terms), (name, terms + END_OF_TERMS)]
        if name in TITLES:
            body = text.removeprefix(f"{name} License")
            rows += [(name, f"{title}\n{rights}\n{body}") for title in ("", *TITLES[name]) for rights in ("", "All rights reserved.")]
    return spark.createDataFrame(rows, "license string, text string")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are a licence, and which carry a licence notice."""
    return find_licenses(table(spark, folder, "documents"), known_licenses(spark))
