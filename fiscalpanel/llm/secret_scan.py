"""Finding secrets in whole texts: known forms, and strings that look random.

Three known forms are always reported: assignments to a password-like name
(``assign``), cloud access keys (``access``) and long hexadecimal strings
(``hex``). Other long strings are ``random`` if a battery of tests can't tell
them from random characters of their encoding: a chi-squared test that all
parts of the alphabet are used alike, a runs test and a serial-correlation
test. An ordinary long string (a path, a joined name) fails them.

How strict the battery is depends on the corpus and on length: within each
class of lengths the Benjamini-Hochberg procedure dismisses strings as
ordinary such that at most ``DISMISSED_IN_ERROR`` of the dismissed ones are
expected to be random after all.

Positions count code points, with the end excluded. Null and empty texts have
no secrets; repeated rows are scanned one by one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalpanel.llm.common import let

KINDS = ["assign", "access", "hex", "random"]
ASSIGN = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGN_VALUE_CHARS = 6
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
#: What may be random: a long string with a digit and a letter, or with capitals after small letters.
CANDIDATE = r"(?=[A-Za-z+/_-]{0,200}[0-9]|[A-Z0-9+/_-]{0,200}[a-z]+[A-Z])[A-Za-z0-9+/_-]{20,}"
#: Encodings by the characters that a string uses, narrowest first.
ALPHABETS = {
    "^[0-9]+$": "0123456789",
    "^[0-9a-f]+$": "0123456789abcdef",
    "^[0-9A-F]+$": "0123456789ABCDEF",
    "^[A-Z2-7]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "^[A-Za-z0-9_-]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
    "": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
#: Lower ends of the classes of lengths.
LENGTH_CLASSES = [20, 28, 40, 64]
DISMISSED_IN_ERROR = 0.05
#: P-values are counted in steps of a quarter of a decimal, down to 1e-20.
STEPS, FINEST = 4, 80


def spans(text: Column, pattern: str, kind: str) -> Column:
    """``start``, ``end``, ``kind`` number and matched ``value`` of all matches, from the lengths between them."""
    parts = F.arrays_zip(
        F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    )

    def add(done: Column, part: Column) -> Column:
        start = F.coalesce(F.get(done, F.size(done) - 1)["end"], F.lit(0)) + F.length(part["gap"])
        span = F.struct(
            start.alias("start"),
            F.lit(KINDS.index(kind)).alias("kind"),
            (start + F.length(part["value"])).alias("end"),
            part["value"].alias("value"),
        )
        return F.when(part["value"].isNull(), done).otherwise(F.concat(done, F.array(span)))

    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    return F.when(text.rlike(pattern), F.aggregate(parts, none, add)).otherwise(none)


def known_spans(text: Column) -> Column:
    """Spans of the three known forms, by start and kind."""
    value = lambda x: F.regexp_extract(x["value"], ASSIGN, 2)
    assigned = F.filter(spans(text, ASSIGN, "assign"), lambda x: F.length(value(x)) >= ASSIGN_VALUE_CHARS)
    return F.sort_array(F.concat(assigned, spans(text, ACCESS, "access"), spans(text, HEX, "hex")))


def _upper_tail(z: Column) -> Column:
    """Chance of a standard normal value above ``z`` (logistic approximation)."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _standard(chi_squared: Column, freedom: Column | int) -> Column:
    """A chi-squared value as a standard normal one (Wilson and Hilferty)."""
    spread = 2 / (9 * (F.lit(freedom) if isinstance(freedom, int) else freedom))
    base = chi_squared / freedom
    return (F.pow(base, F.lit(1 / 3)) - 1 + spread) / F.sqrt(spread)


def chance_if_random(value: Column) -> Column:
    """P-value of a string under the assumption that its characters are random in its encoding."""
    alphabet = F.lit(ALPHABETS[""])
    for pattern, letters in reversed(ALPHABETS.items()):
        alphabet = F.when(value.rlike(pattern), F.lit(letters)).otherwise(alphabet) if pattern else alphabet

    def positions(letters: Column) -> Column:
        # Positions in the alphabet, as shares of its length.
        return F.transform(F.split(value, ""), lambda c: (F.instr(letters, c) - 0.5) / F.length(letters))

    def tests(at: Column) -> Column:
        n = F.size(at).cast("double")
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
        cells = F.when(n < 40, 4).otherwise(8)
        in_cell = lambda k: F.size(F.filter(at, lambda x: F.floor(x * cells) == k)).cast("double")
        uneven = total(F.transform(F.sequence(F.lit(0), cells - 1), lambda k: F.pow(in_cell(k) - n / cells, F.lit(2.0))))
        chi = _standard(uneven * cells / n, cells - 1)
        high = F.size(F.filter(at, lambda x: x > 0.5)).cast("double")
        both = 2 * high * (n - high)
        turns = total(
            F.transform(at, lambda x, i: F.when((i > 0) & ((x > 0.5) != (F.get(at, i - 1) > 0.5)), 1.0).otherwise(0.0))
        )
        spread = F.greatest(both * (both - n) / (n * n * (n - 1)), F.lit(0.25))
        runs = (turns - both / n) / F.sqrt(spread)
        # The variance of a uniform share is 1/12.
        serial = 12 * total(
            F.transform(at, lambda x, i: F.when(i > 0, (x - 0.5) * (F.get(at, i - 1) - 0.5)).otherwise(0.0))
        ) / F.sqrt(n - 1)
        chi = F.greatest(chi, F.lit(0.0))
        return _upper_tail(_standard(chi * chi + runs * runs + serial * serial, 3))

    return let(let(alphabet, positions), tests)


def _length_class(value: Column) -> Column:
    return sum((F.length(value) >= low).cast("int") for low in LENGTH_CLASSES[1:]) + F.lit(0)


def _step(chance: Column) -> Column:
    return F.least(F.lit(FINEST), F.floor(-F.log10(chance) * STEPS)).cast("int")


def dismissal_limits(docs: DataFrame) -> list[float]:
    """For each class of lengths, the p-value below which a string counts as ordinary, from all texts."""
    text = F.coalesce("text", F.lit(""))
    found = docs.select(F.explode(spans(text, CANDIDATE, "random")["value"]).alias("value"))
    counts = found.groupBy(
        _length_class(F.col("value")).alias("lengths"), _step(chance_if_random(F.col("value"))).alias("step")
    ).count()
    smaller = Window.partitionBy("lengths").orderBy(F.desc("step"))
    ranked = counts.select(
        "lengths",
        F.pow(F.lit(10.0), -F.col("step") / STEPS).alias("chance"),
        F.sum("count").over(smaller).alias("rank"),
        F.sum("count").over(Window.partitionBy("lengths")).alias("all"),
    )
    limits = (
        ranked.filter(F.col("chance") <= DISMISSED_IN_ERROR * F.col("rank") / F.col("all"))
        .groupBy("lengths")
        .agg(F.max("chance").alias("limit"))
    )
    # One row for each class of lengths at most.
    by_class = {r["lengths"]: r["limit"] for r in limits.collect()}
    return [by_class.get(k, 0.0) for k in range(len(LENGTH_CLASSES))]


def all_spans(text: Column, limits: list[float]) -> Column:
    """Known spans and, outside them, strings that pass as random; by start and kind."""

    def with_random(known: Column) -> Column:
        def passes(x: Column) -> Column:
            limit = F.get(F.array(*map(F.lit, limits)), _length_class(x["value"]))
            apart = ~F.exists(known, lambda k: (k["start"] < x["end"]) & (x["start"] < k["end"]))
            return apart & (chance_if_random(x["value"]) > limit)

        return F.sort_array(F.concat(known, F.filter(spans(text, CANDIDATE, "random"), passes)))

    return let(known_spans(text), with_random)


def _joined(found: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    label = lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))
    return F.concat_ws(",", F.transform(found, label))


def scan(docs: DataFrame) -> DataFrame:
    """Counts and positions of the secrets in every text."""
    limits = dismissal_limits(docs)
    found = docs.select("doc_id", all_spans(F.coalesce("text", F.lit("")), limits).alias("found"))
    of = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == KINDS.index(kind))).cast("long")
    known = F.filter("found", lambda x: x["kind"] < KINDS.index("random"))
    return found.select(
        "doc_id",
        of("assign").alias("n_assign"),
        of("access").alias("n_access"),
        of("hex").alias("n_hex"),
        F.sha2(_joined(known), 256).alias("base_sha256"),
        _joined(F.col("found")).alias("spans"),
        of("random").alias("n_random"),
    )


def mask(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with ``mark`` in place of each secret; all other columns stay as they are."""
    limits = dismissal_limits(docs)

    def replaced(text: Column, found: Column) -> Column:
        def step(done: Column, x: Column) -> Column:
            before = F.substring(text, done["at"] + 1, F.greatest(F.lit(0), x["start"] - done["at"]))
            out = F.when(x["start"] < done["at"], done["out"]).otherwise(F.concat(done["out"], before, F.lit(mark)))
            return F.struct(F.greatest(done["at"], x["end"]).alias("at"), out.alias("out"))

        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
        finish = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
        return F.when(F.size(found) == 0, text).otherwise(F.aggregate(found, start, step, finish))

    text = F.col("text")
    return docs.withColumn("text", F.when(text.isNotNull(), let(all_spans(text, limits), lambda x: replaced(text, x))))
