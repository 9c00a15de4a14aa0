"""Secret scans: credentials by pattern, and unknown ones by entropy.

Patterns find assignments, access keys and long hexadecimal strings.  Other
long strings are candidates: a window slides over each, and its Shannon
entropy is updated from the counts of the characters that enter and leave.  A
window too random for its character class gives the string away.  Parts of a
path that an allow-list names are not measured; what stands beside them is.
All of it is column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.text import whole

ASSIGN = (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
MIN_ASSIGNED = 6
KINDS = ("assign", "access", "hex", "entropy")


@dataclass(frozen=True)
class EntropyClass:
    """Strings of one character class, and the bits a character at which a window counts as random."""

    pattern: str
    window: int
    min_bits: float


# Random windows of these sizes lie above the limits nearly always; words and counters below.
ENTROPY_CLASSES = (
    EntropyClass(r"\b(?=[A-Fa-f]*[0-9])(?=[0-9]*[A-Fa-f])(?:[0-9a-f]{16,}|[0-9A-F]{16,})\b", 16, 2.9),
    EntropyClass(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])"
                 r"[A-Za-z0-9+/_-]{20,}", 20, 3.7),
    EntropyClass(r"(?<![A-Za-z0-9])(?=[a-z]*[0-9])(?=[0-9]*[a-z])[a-z0-9]{20,}+(?![A-Z])", 20, 3.4),
    EntropyClass(r"(?<![A-Za-z0-9])(?=[A-Z]*[0-9])(?=[0-9]*[A-Z])[A-Z0-9]{20,}+(?![a-z])", 20, 3.3),
)
# Parts between slashes that open nothing: UUIDs, words with a version, dates run together.
ALLOWED = (r"^[0-9a-fA-F]{8}-(?:[0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}$",
           r"^(?:[A-Z]?[a-z]+|[A-Z]+)(?:[A-Z][a-z]+){0,5}[0-9]{0,2}$", r"^(?:19|20)[0-9]{2}[0-9_-]*$")


def spans_of(text: Column, pattern: str, kind: str) -> Column:
    """All matches, leftmost first and without overlap: ``start``, ``end``, ``kind`` and ``found``.

    Offsets are code points.  Splitting at the same pattern gives the text
    between the matches, so the lengths of both add up to the places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    first = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<start:int,end:int,kind:int,found:string>>").alias("spans"))

    def place(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(KINDS.index(kind)).alias("kind"),
                        pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(found, F.slice(gaps, 1, F.greatest(F.size(found), F.lit(1))),
                       lambda f, g: F.struct(f.alias("found"), g.alias("gap")))
    placed = F.aggregate(F.filter(pairs, lambda p: p["found"].isNotNull()), first, place,
                         lambda s: s["spans"])
    return F.when(text.rlike(pattern), placed).otherwise(first["spans"])


def max_entropy(text: Column, window: int) -> Column:
    """The highest Shannon entropy, in bits a character, of any ``window`` characters in a row.

    With c(x) the count of x in the window, the entropy is
    ``log2(window) - sum(c * log2(c)) / window``; only the terms of the
    character that enters and the one that leaves change.
    """
    def term(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(0.0)

    def count(part: Column, char: Column) -> Column:
        return F.size(part) - F.size(F.array_remove(part, char))

    def step(chars: Column, state: Column, i: Column) -> Column:
        held = F.slice(chars, F.greatest(i - window, F.lit(1)), F.least(i - 1, F.lit(window)))
        new, old = F.get(chars, i - 1), F.get(chars, i - window - 1)
        same = F.when(i > window, (new == old).cast("int")).otherwise(0)
        entering = count(held, new) - same
        leaving = F.when(i > window, count(held, old)).otherwise(0)
        total = (state["sum"] - term(leaving) + term(leaving - 1)
                 - term(entering) + term(entering + 1))
        return F.struct(total.alias("sum"), F.when(
            i >= window, F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

    start = F.struct(F.lit(0.0).alias("sum"), F.lit(float("inf")).alias("least"))

    def slide(chars: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.greatest(F.size(chars), F.lit(1))), start,
                           lambda state, i: step(chars, state, i),
                           lambda s: F.log2(F.lit(float(window))) - s["least"] / window)

    # As an element of an array, the characters are split once, not at every step.
    return F.transform(F.array(F.split(text, "")), slide)[0]


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 classes: tuple[EntropyClass, ...] = ENTROPY_CLASSES,
                 allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """One row per document row: its id and ``spans``, sorted by start, then kind.

    ``kind`` indexes ``KINDS``.  Strings found by entropy alone are left out
    where a pattern has found them too.  A null text is empty; nothing but the
    two columns is read.
    """
    content = F.col("content")
    # Group 2 of each match decides; what a failing match covers is not searched again.
    values = F.regexp_extract_all(content, F.lit(ASSIGN), F.lit(2))
    pairs = F.zip_with(spans_of(content, ASSIGN, "assign"), values,
                       lambda span, value: F.struct(span.alias("span"), F.length(value).alias("length")))
    assigned = F.filter(pairs, lambda p: p["length"] >= MIN_ASSIGNED)["span"]
    based = docs.select(F.col(doc_id).alias("id"), whole(text).alias("content")).select(
        "id", "content", F.concat(assigned, spans_of(content, ACCESS, "access"),
                                  spans_of(content, HEX, "hex")).alias("base"))

    def suspect(kind: EntropyClass) -> Column:
        def random(span: Column) -> Column:
            def unlisted(part: Column) -> Column:
                listed = F.lit(False)
                for pattern in allowed:
                    listed = listed | part.rlike(pattern)
                return ~listed

            left = F.array_join(F.filter(F.split(span["found"], "/"), unlisted), "/")
            known = F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
            return ~known & (max_entropy(left, kind.window) >= kind.min_bits)

        return F.filter(spans_of(content, kind.pattern, "entropy"), random)

    spans = F.concat("base", F.array_distinct(F.concat(*[suspect(c) for c in classes])))
    return based.select(F.col("id").alias(doc_id), F.array_sort(spans).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")
