"""Personal data in texts: spans proposed by patterns, confirmed by checksums, scored by their context.

Everything runs as DataFrame functions. Kinds and what confirms them:

* email, phone, ip: form, number of digits, range of the parts
* card: 13 to 19 digits that pass the Luhn check
* iban: 15 to 34 characters whose rearranged number leaves 1 modulo 97
* ssn: form alone is weak evidence, so a context word must stand nearby

A null text counts as empty and has no spans. Spans count code points from 0,
their end exclusive. Spans of one kind never overlap, those of two kinds may.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before and after a span in which context words count.
NEARBY = 40
#: What a context word adds to a score.
CONTEXT_BONUS = 0.2
#: Matches that are located together.
BLOCK = 64
#: Spans that score less are dropped.
LEAST_SCORE = 0.5


class Kind(NamedTuple):
    """How one kind of personal data is found. Patterns are possessive, so long runs cost linear time."""

    name: str
    pattern: str
    score: float
    context: str


KINDS = [
    Kind(
        "email",
        # A match begins where a run of its characters does, or right after the last match.
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        r"e-?mail|contact|write to",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, r"\bip\b|host|server|address"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", 0.8, r"card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.6, r"phone|\btel\b|call|mobile"),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        0.8,
        r"iban|bank|account",
    ),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.4, r"\bssn\b|social security|taxpayer"),
]


def _characters(text: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(text, i, 1))


def passes_luhn(digits: Column) -> Column:
    """From the right, every second digit doubled and its digits added: the sum is a multiple of 10."""

    def add(total: Column, digit: Column) -> Column:
        value = digit["value"].cast("int") * F.when(digit["place"] % 2 == 1, 2).otherwise(1)
        return total + value - F.when(value > 9, 9).otherwise(0)

    numbered = F.transform(
        _characters(F.reverse(digits)), lambda c, i: F.struct(c.alias("value"), i.alias("place"))
    )
    return F.aggregate(numbered, F.lit(0), add) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """With the first four characters moved to the end and letters read as 10 to 35, the number leaves 1."""

    def step(rest: Column, c: Column) -> Column:
        letter = F.ascii(c) >= 65
        value = F.ascii(c) - F.when(letter, 55).otherwise(48)
        return (rest * F.when(letter, 100).otherwise(10) + value) % 97

    moved = F.concat(F.substring(iban, 5, 64), F.substring(iban, 1, 4))
    return F.aggregate(_characters(moved), F.lit(0), step) == 1


def _confirmed(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        compact = F.replace(match, F.lit(" "), F.lit(""))
        return F.when(F.length(compact).between(15, 34), passes_mod_97(compact)).otherwise(False)
    return F.lit(True)


_SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def _parts(matches: Column, between: Column) -> Column:
    """Matches, each with the stretch of text before and after it."""
    n = F.size(matches)
    sides = F.zip_with(
        F.slice(between, F.lit(1), n),
        F.slice(between, F.lit(2), n),
        lambda a, b: F.struct(a.alias("before"), b.alias("after")),
    )
    joined = F.zip_with(
        matches, sides, lambda m, s: F.struct(m.alias("text"), s["before"].alias("before"), s["after"].alias("after"))
    )
    return F.when(n > 0, joined)


def _blocks(kind: Kind, parts: Column) -> Column:
    """Spans of each ``BLOCK`` matches, counted from the block's start, and the block's length.

    Collecting spans copies the array at every step, so blocks keep a text with
    very many matches linear.
    """

    def locate(so_far: Column, part: Column) -> Column:
        start = so_far["length"] + F.length(part["before"])
        end = start + F.length(part["text"])
        nearby = F.concat_ws(" ", F.right(part["before"], F.lit(NEARBY)), F.left(part["after"], F.lit(NEARBY)))
        bonus = F.when(F.lower(nearby).rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
        score = F.lit(kind.score) + bonus
        span = F.struct(start.alias("start"), end.alias("end"), score.alias("score"))
        sure = _confirmed(kind.name, part["text"]) & (score >= LEAST_SCORE)
        kept = F.when(sure, F.concat(so_far["spans"], F.array(span))).otherwise(so_far["spans"])
        return F.struct(end.alias("length"), kept.alias("spans"))

    empty = F.array().cast("array<struct<start:int,end:int,score:double>>")
    start = F.struct(F.lit(0).alias("length"), empty.alias("spans"))
    return F.when(
        F.size(parts) > 0,
        F.transform(
            F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK)),
            lambda at: F.aggregate(F.slice(parts, at, F.lit(BLOCK)), start, locate),
        ),
    )


def _spans(kind: Kind, blocks: Column) -> Column:
    """Spans of all blocks, counted from the start of the text."""

    def moved(block: Column, i: Column) -> Column:
        offset = F.aggregate(F.slice(blocks, F.lit(1), i), F.lit(0), lambda total, b: total + b["length"])
        return F.transform(
            block["spans"],
            lambda s: F.struct(
                F.lit(kind.name).alias("kind"),
                (s["start"] + offset).alias("start"),
                (s["end"] + offset).alias("end"),
                s["score"].alias("score"),
            ),
        )

    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    return F.when(F.size(blocks) > 0, F.flatten(F.transform(blocks, moved))).otherwise(none)


def find_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text with its spans of personal data, by kind in the order of ``KINDS``, then by start.

    Returns the id column, ``text`` (null as empty) and ``spans`` (kind, start,
    end, score). Every input row gives one row.
    """
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def add(rows: DataFrame, name: str, make) -> DataFrame:
        return rows.select("*", *(make(k).alias(f"{k.name}_{name}") for k in KINDS))

    # One projection for each step: what a later step uses more than once is computed once.
    rows = add(rows, "matches", lambda k: F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0)))
    rows = add(rows, "between", lambda k: F.when(F.size(f"{k.name}_matches") > 0, F.split("text", k.pattern, -1)))
    rows = add(rows, "parts", lambda k: _parts(F.col(f"{k.name}_matches"), F.col(f"{k.name}_between")))
    rows = add(rows, "blocks", lambda k: _blocks(k, F.col(f"{k.name}_parts")))
    spans = F.concat(*(_spans(k, F.col(f"{k.name}_blocks")) for k in KINDS))
    return rows.select(F.col(id_col), "text", spans.alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    ordered = F.array_sort(
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    )

    def replace(so_far: Column, s: Column) -> Column:
        gap = F.substring(text, so_far["at"] + 1, s["start"] - so_far["at"])
        added = F.concat(so_far["done"], gap, F.lit("<"), s["kind"], F.lit(">"))
        return F.struct(
            F.greatest(so_far["at"], s["end"]).alias("at"),
            F.when(s["start"] >= so_far["at"], added).otherwise(so_far["done"]).alias("done"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    whole = F.aggregate(
        ordered,
        start,
        replace,
        lambda last: F.concat(last["done"], F.substring(text, last["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def span_digests(docs: DataFrame) -> DataFrame:
    """Counts and positions of personal data per document.

    ``spans`` lists all spans as kind:start:end; ``base_sha256`` hashes the same
    list restricted to email, ip, card and phone.
    """
    found = find_spans(docs)
    base = ["email", "ip", "card", "phone"]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    is_base = lambda s: reduce(lambda a, b: a | b, [s["kind"] == k for k in base])
    return found.select(
        "doc_id",
        *map(count, base),
        F.sha2(listed(F.filter("spans", is_base)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
