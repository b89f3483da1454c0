"""Finding secrets in texts with column expressions only.

Assignments, access keys and long hexadecimal strings are found by pattern. Other random
strings are found by their entropy: a window slides along each candidate string, and the counts
of its characters are updated by the one that enters and the one that leaves.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm._store import table

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "random")

WINDOW = 20
#: A whole word of at least a window's length that has a digit and a letter.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"


@dataclass(frozen=True)
class CharacterClass:
    """Strings of the characters in ``alphabet`` are random from ``bits`` bits per character on.
    ``pattern`` finds the runs in a longer string that are judged by this class."""

    alphabet: str
    pattern: str
    bits: float


CLASSES = (
    CharacterClass("0123456789abcdef", r"(?=[a-fA-F]*[0-9])(?=[0-9]*[a-fA-F])[0-9a-fA-F]{20,}", 3.0),
    CharacterClass("abcdefghijklmnopqrstuvwxyz0123456789", r"(?=[a-z]*[0-9])(?=[0-9]*[a-z])[a-z0-9]{20,}|(?=[A-Z]*[0-9])(?=[0-9]*[A-Z])[A-Z0-9]{20,}", 3.75),
    CharacterClass("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=_-", r"[A-Za-z0-9+/_-]{20,}=*", 3.95),
)

#: What looks random and is no secret: placeholders, UUIDs, and digests that packages publish.
ALLOWED = (
    r"(?i)example|placeholder|redacted", r"(?i)(?<![0-9a-z])[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![0-9a-z])",
    r"(?i)(?<![0-9a-z])sha(1|256|384|512)[-=][A-Za-z0-9+/=_-]+",
)


#: Texts are cut into blocks of so many characters, so that a piece is found without counting from the start.
BLOCK = 4096
_STEPS = [1 << k for k in range(27)]


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it. Every round reaches twice as far, so the time grows
    little faster than the number of values."""
    steps = F.filter(F.array(*map(F.lit, _STEPS)), lambda step: step < F.size(values))
    return F.aggregate(steps, values, lambda s, step: F.transform(s, lambda x, i: F.when(i < step, x).otherwise(combine(x, F.get(s, i - step)))))


def _found(text: Column, pattern: str, kind: str) -> Column:
    """(kind, start, end, value) of all matches, as characters: what lies between the matches
    has known lengths, and so have they."""
    rests, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sizes = F.zip_with(F.slice(rests, 1, F.size(matches)), matches, lambda rest, value: F.length(rest) + F.length(value))
    ends = F.flatten(F.transform(F.array(sizes), lambda known: _running(known, lambda x, y: x + y)))
    spans = F.transform(F.arrays_zip(matches.alias("value"), ends.alias("end")), lambda x: F.struct(
        F.lit(kind).alias("kind"), (x["end"] - F.length(x["value"])).alias("start"), x["end"].alias("end"), x["value"].alias("value"),
    ))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>"))


def _replaced(text: Column, spans: Column, put: Callable[[Column, Column], Column]) -> Column:
    """``text`` with ``put(span, covered)`` in place of what each of the sorted ``spans`` adds to
    those before it, which cover the text up to ``covered``."""
    known = F.struct(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)).alias("blocks"), F.length(text).alias("size"),
        spans.alias("spans"), F.transform(spans, lambda x: x["end"]).alias("ends"),
    )

    def rebuilt(s: Column) -> Column:
        def piece(start: Column, end: Column) -> Column:
            first = F.floor(start / BLOCK).cast("int")
            blocks = F.slice(s["blocks"], first + 1, F.greatest(F.ceil(end / BLOCK).cast("int") - first, F.lit(0)))
            return F.substring(F.array_join(blocks, ""), start - first * BLOCK + 1, F.greatest(end - start, F.lit(0)))

        covered = F.concat(F.array(F.lit(0)), s["covered"])
        parts = F.transform(F.arrays_zip(s["spans"].alias("span"), covered.alias("covered")), lambda x: F.when(
            x["span"].isNull(), piece(x["covered"], s["size"])  # after the last span
        ).otherwise(F.concat(piece(x["covered"], x["span"]["start"]), put(x["span"], x["covered"]))))
        return F.array_join(parts, "")

    bound = F.transform(F.array(known), lambda s: s.withField("covered", _running(s["ends"], F.greatest)))
    return F.when(F.size(spans) > 0, F.array_join(F.transform(bound, rebuilt), "")).otherwise(text)


def _weight(count: Column) -> Column:
    """n log2 n for a count n, from a table."""
    table_of = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 1)))
    return F.get(table_of, count)


def random_part(value: Column, alphabet: str, bits: float) -> Column:
    """(first, last): start of the first and end of the last window whose characters have an
    entropy of at least ``bits``; nulls if there is none.

    The entropy of a window of w characters is log2 w - sum(n log2 n) / w over the counts n of
    its characters, so one step changes two terms of the sum.
    """
    most = WINDOW * (math.log2(WINDOW) - bits) + 1e-9
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(alphabet), c) - 1)
    start = F.struct(
        F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).cast("double").alias("total"),
        F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"), F.lit(0).alias("at"),
    )
    steps = F.arrays_zip(codes.alias("enters"), F.concat(F.array_repeat(F.lit(-1), WINDOW), codes).alias("leaves"))

    def step(s: Column, x: Column) -> Column:
        enters, leaves = x["enters"], x["leaves"]
        n, m = F.get(s["counts"], enters), F.get(s["counts"], leaves)
        changed = enters != leaves
        total = (
            s["total"]
            + F.when(changed, _weight(n + 1) - _weight(n)).otherwise(0.0)
            + F.when(changed & (leaves >= 0), _weight(m - 1) - _weight(m)).otherwise(0.0)
        )
        counts = F.when(changed, F.transform(s["counts"], lambda c, k: c + (k == enters).cast("int") - (k == leaves).cast("int"))).otherwise(s["counts"])
        at = s["at"] + 1
        hot = (at >= WINDOW) & (total <= most)
        return F.struct(
            counts.alias("counts"), total.alias("total"),
            F.coalesce(s["first"], F.when(hot, at - WINDOW)).alias("first"), F.when(hot, at).otherwise(s["last"]).alias("last"), at.alias("at"),
        )

    return F.aggregate(F.slice(steps, 1, F.size(codes)), start, step, lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last")))


def _blanked(text: Column, secrets: Column) -> Column:
    """``text`` with spaces in place of the sorted ``secrets``, so that all positions stay."""
    return _replaced(text, secrets, lambda x, covered: F.repeat(F.lit(" "), F.greatest(F.lit(0), x["end"] - F.greatest(covered, x["start"]))))


def _random_strings(text: Column, allowed: tuple[str, ...]) -> Column:
    """The strings with a random part, each as a whole: its ends belong to the secret as well.

    A string may hold a name, a separator and a value. So besides the whole string, its runs of
    one class of characters are judged, each by the threshold of its class. Allowed text clears
    only what it is a part of: a word in the name says nothing about the value.
    """
    def is_random(value: Column, c: CharacterClass) -> Column:
        return random_part(F.lower(value) if c.alphabet.islower() else value, c.alphabet, c.bits)["first"].isNotNull()

    def judged(x: Column) -> Column:
        value = x["value"]
        clear = reduce(lambda rest, pattern: F.regexp_replace(rest, pattern, " "), allowed, value)
        runs = lambda pattern: F.filter(F.regexp_extract_all(value, F.lit(pattern), F.lit(0)), lambda run: clear.contains(run))
        *narrow, widest = CLASSES
        # the whole string has all windows of its runs, which count alone only if a part is allowed
        wide = F.when(clear == value, F.array(value)).otherwise(F.concat(runs(widest.pattern), runs(r"[A-Za-z0-9]{20,}")))
        return reduce(or_, (F.exists(runs(c.pattern), lambda run: is_random(run, c)) for c in narrow), F.exists(wide, lambda run: is_random(run, widest)))

    return F.filter(_found(text, CANDIDATE, "random"), judged)


def find_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` (with a column text) plus secrets, an array of (kind, start, end) in characters,
    which replaces a column of that name.

    assign: a value of 8 characters or more given to something called a password, secret, token
    or API key; the span holds the name as well. access: AKIA and 12 or more capitals or digits.
    hex: 32 or more lower-case hexadecimal digits. random: a string of 20 or more characters, outside
    of the other secrets, with a part whose entropy is high for its kind of characters, unless a
    match of one of ``allowed`` overlaps that part's run of characters. Spans are sorted by start, then in the order above. Null
    and empty texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    plain = lambda spans: F.transform(spans, lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    long_enough = F.filter(_found(text, ASSIGNMENT, "assign"), lambda x: F.length(F.regexp_extract(x["value"], ASSIGNMENT, 2)) >= 8)
    order = F.array(*map(F.lit, KINDS))
    ranked = lambda spans: plain(F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), F.array_position(order, x["kind"]).alias("rank"), x["kind"].alias("kind"), x["end"].alias("end")))))
    found = docs.withColumn("secrets", ranked(F.concat(plain(long_enough), plain(_found(text, ACCESS_KEY, "access")), plain(_found(text, HEX, "hex")))))
    # the rest of the text is used many times, and computed once
    other = F.flatten(F.transform(F.array(_blanked(text, F.col("secrets"))), lambda rest: plain(_random_strings(rest, allowed))))
    return found.withColumn("secrets", ranked(F.concat("secrets", other)))


def redact(text: Column, secrets: Column, by: str = "[SECRET]") -> Column:
    """``text`` with each secret, or run of overlapping ones, replaced."""
    return _replaced(text, secrets, lambda x, covered: F.when(x["start"] >= covered, F.lit(by)).otherwise(F.lit("")))


def _spelled(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: counts by kind, and where they are."""
    found = find_secrets(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(_spelled(F.filter("secrets", lambda x: x["kind"] != "random")), 256).alias("base_sha256"),
        _spelled(F.col("secrets")).alias("spans"),
    )
