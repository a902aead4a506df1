"""Secret scans: credentials by their shape, and other strings by their entropy.

Known shapes are found by pattern. Further candidates are long unbroken strings
of one character class; a window slides over each, its character counts are
kept up to date one character at a time, and the Shannon entropy they give
tells random keys from words. Strings on an allow-list are passed over.
All of it is built-in SQL functions.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_KEY = r"[0-9a-f]{24,}"
BASE_KINDS = ("assign", "access", "hex")


class Charset(NamedTuple):
    """Candidate strings of one character class, and the entropy per character that marks them in a full window."""

    name: str
    pattern: str
    bits: float
    #: What a candidate must hold. Patterns do not look for it ahead, or every start would read on to the end of a long line.
    holds: str = ""


WINDOW = 24
#: About nine in ten random strings or more reach their class's limit; of 24 capitals alone, six in ten do. Shorter runs
#: of letters are left out: long words are as varied as random letters. Numbers with an exponent have one letter only.
#: Longer runs of small hex digits are keys in any case, and classes with more digits leave hex digits alone.
#: An equals sign before a run gives it a name, and after it is padding; a run with a value behind it is the name.
CHARSETS = (
    Charset("mixed", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?!=*[A-Za-z0-9+/_-])={0,2}", 3.9,
            "^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])"),
    Charset("upper_hex", r"(?<![A-Za-z0-9])(?=[A-F]*[0-9])(?=[0-9]*[A-F][0-9]*[A-F])[0-9A-F]{16,}(?![A-Za-z0-9])", 2.9),
    Charset("lower_hex", r"(?<![A-Za-z0-9])(?=[a-f]*[0-9])(?=[0-9]*[a-f][0-9]*[a-f])[0-9a-f]{16,23}(?![A-Za-z0-9])", 2.9),
    Charset("upper_digits", r"(?<![A-Za-z0-9])(?![0-9A-F]++(?![A-Za-z0-9]))(?=[A-Z]*[0-9])(?=[0-9]*[A-Z][0-9]*[A-Z])[0-9A-Z]{16,}(?!=*[A-Za-z0-9])={0,6}", 3.7),
    Charset("lower_digits", r"(?<![A-Za-z0-9])(?![0-9a-f]++(?![A-Za-z0-9]))(?=[a-z]*[0-9])(?=[0-9]*[a-z][0-9]*[a-z])[0-9a-z]{16,}(?!=*[A-Za-z0-9])", 3.7),
    Charset("letters", r"(?<![A-Za-z0-9])(?=[A-Za-z][a-z]*[A-Z])(?=[A-Z]*[a-z])[A-Za-z]{20,}(?!=*[A-Za-z0-9])={0,2}", 4.0),
    Charset("one_case", r"(?<![A-Za-z0-9])(?:[A-Z]?[a-z]{31,}|[A-Z]{24,})(?!=*[A-Za-z0-9])", 3.8),
)
#: Placeholders and well-known public strings.
ALLOWED = r"(?i)example|sample|dummy|placeholder|x{6}|0{8}|abcdef|123456|lorem|sha(1|256|512)-"

SPAN = "array<struct<start:int,kind_no:int,end:int,kind:string,value:string>>"


def _spans(text: Column, pattern: str, kind: str, kind_no: int) -> Column:
    """Where ``pattern`` matches: the text between matches tells each one's place."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))

    def add(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["value"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind_no).alias("kind_no"), end.alias("end"),
                        F.lit(kind).alias("kind"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(piece["value"].isNull(), state["found"])
                        .otherwise(F.array_append(state["found"], span)).cast(SPAN).alias("found"))

    found = F.aggregate(pieces, start, add, lambda state: state["found"])
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(F.array().cast(SPAN))


def _peak_entropy(value: Column) -> Column:
    """The highest entropy, in bits per character, of any window of ``value``.

    A shorter value is a window of its own. It cannot reach the entropy of a full
    one, so what it lacks to its own maximum is taken from that of a full window.
    """
    terms = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 2)])

    def count(window: Column, char: Column) -> Column:
        return F.length(window) - F.length(F.replace(window, char, F.lit("")))

    def change(n: Column) -> Column:
        """What one more character seen ``n`` times so far adds to the sum of n * log2(n)."""
        return F.element_at(terms, n + 2) - F.element_at(terms, n + 1)

    def slide(state: Column, char: Column) -> Column:
        full = F.length(state["window"]) == state["width"]
        oldest = F.substring(state["window"], 1, 1)
        total = F.when(full, state["total"] - change(count(state["window"], oldest) - 1)).otherwise(state["total"])
        rest = F.when(full, F.substring(state["window"], 2, WINDOW)).otherwise(state["window"])
        return F.struct(rest.alias("rest"), total.alias("total"), char.alias("char"), state["peak"].alias("peak"),
                        state["width"].alias("width"))

    def take(moved: Column) -> Column:
        window = F.concat(moved["rest"], moved["char"])
        total = moved["total"] + change(count(moved["rest"], moved["char"]))
        bits = F.when(F.length(window) == moved["width"], F.lit(math.log2(WINDOW)) - total / moved["width"]).otherwise(F.lit(0.0))
        return F.struct(window.alias("window"), total.alias("total"), F.greatest(moved["peak"], bits).alias("peak"),
                        moved["width"].alias("width"))

    first = F.struct(F.lit("").alias("window"), F.lit(0.0).alias("total"), F.lit(0.0).alias("peak"),
                     F.least(F.length(value), F.lit(WINDOW)).alias("width"))
    return F.aggregate(F.split(value, ""), first, lambda state, char: take(slide(state, char)), lambda state: state["peak"])


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``, the places of likely credentials in each text.

    Each entry has ``start`` and ``end`` (code points, end exclusive), ``kind``,
    ``kind_no`` and the ``value`` found; entries are sorted by start, then kind.
    Kinds are ``assign`` (a value of six characters or more given to a name such as
    password), ``access`` (access key ids), ``hex`` (24 or more lower-case hex
    digits), and ``entropy`` for strings outside those whose entropy is high: from 16
    characters on, from 20 if they are letters alone, and if those have one case, from 24 capitals or 32
    small letters; shorter ones cannot be told from words.

    Null and empty texts have no entries. An input column named ``secrets`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    assigned = F.filter(_spans(body, ASSIGNMENT, "assign", 0),
                        lambda s: F.length(F.regexp_extract(s["value"], ASSIGNMENT, 1)) >= 6)
    found = docs.withColumn("secrets", F.concat(
        assigned, _spans(body, ACCESS_KEY, "access", 1), _spans(body, HEX_KEY, "hex", 2)))

    def random(charset: Charset) -> Column:
        """Candidates of the class that are random and not on the allow-list."""
        return F.filter(_spans(body, charset.pattern, "entropy", 3), lambda s: F.regexp_like(s["value"], F.lit(charset.holds))
                        & ~F.regexp_like(s["value"], F.lit(ALLOWED)) & (_peak_entropy(s["value"]) >= charset.bits))

    def apart(spans: Column, others: Column) -> Column:
        return F.filter(spans, lambda s: ~F.exists(others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))

    # A string can be a candidate of several classes, whole or in part: the first that finds it random counts.
    for charset in CHARSETS:
        found = found.withColumn("secrets", F.concat("secrets", apart(random(charset), F.col("secrets"))))
    return found.withColumn("secrets", F.array_sort("secrets"))


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with ``mark`` in place of every stretch of text that holds a secret."""

    def keep(state: Column, span: Column) -> Column:
        gap = F.when(span["start"] >= state["at"],
                     F.concat(F.substring(F.col(text), state["at"] + 1, span["start"] - state["at"]), F.lit(mark))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["text"], gap).alias("text"))

    rebuilt = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), keep,
                          lambda state: F.concat(state["text"], F.substring(F.col(text), state["at"] + 1, F.length(text))))
    return find_secrets(docs, text).withColumn(text, F.when(F.size("secrets") > 0, rebuilt).otherwise(F.col(text))).drop("secrets")
