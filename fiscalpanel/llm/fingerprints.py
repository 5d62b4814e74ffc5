"""Document fingerprints over randomised subsets of a lexicon, by I-Match.

The lexicon holds the terms whose inverse document frequency lies in a chosen
band: very common terms say little, and very rare ones are often slips. From
it come ``ORDERS`` times ``SIZES`` random subsets, the same for every document:
in each order the first holds half of the lexicon and every further one a
quarter of the one before. A document's distinct terms are sorted, and those in
a subset are hashed together, which gives one place of its fingerprint.

A place survives an edit only if no term of its subset came or went. Large
subsets tell apart long texts that differ in a few terms; small ones hold one
or two terms of a long text and so recognise it after heavy edits. How alike
two documents are is read from the smallest subsets that hold a term of them.

Terms are counted by hashed class, so the lexicon has a fixed size for any
corpus. A text without a term in the lexicon is hashed over all its terms. Null
and empty texts share the fingerprint of no terms, all zeros. Equal texts
always have equal fingerprints, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalpanel.llm.common import let

#: Band of natural logarithms of (documents / documents with the term).
LOWEST_IDF, HIGHEST_IDF = 1.5, 9.5
#: Random orders of the lexicon, and subsets of falling size in each.
ORDERS, SIZES = 20, 6
#: Hex digits of each hash in a fingerprint.
DIGITS = 4
NO_TERM = "0" * DIGITS
CLASS_BITS = 20


def term_classes(text: Column) -> Column:
    """Distinct classes of the terms (runs of letters or digits, in lower case), sorted."""
    terms = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    classes = F.transform(
        F.filter(terms, lambda t: t != ""), lambda t: F.shiftrightunsigned(F.xxhash64(t), 64 - CLASS_BITS).cast("int")
    )
    return F.sort_array(F.array_distinct(classes))


def lexicon(docs: DataFrame) -> DataFrame:
    """One row: ``lexicon``, a bit for each class, set if its document frequency lies in the band."""
    terms = docs.select(F.explode(term_classes(F.coalesce("text", F.lit("")))).alias("class"))
    counts = terms.groupBy("class").agg(F.count(F.lit(1)).alias("n"))
    idf = F.log(docs.select(F.count(F.lit(1)).cast("double")).scalar() / F.col("n"))
    words = (
        counts.filter(idf.between(LOWEST_IDF, HIGHEST_IDF))
        .groupBy((F.col("class") / 32).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, class % 32)")).alias("bits"))
    )
    every = docs.sparkSession.range(1 << (CLASS_BITS - 5)).select(F.col("id").cast("int").alias("word"))
    filled = every.join(words, "word", "left").fillna(0)
    return filled.agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("lexicon"))


def fingerprint(text: Column, lexicon: Column) -> Column:
    """Fingerprint of a text: ``ORDERS * SIZES`` places of ``DIGITS`` hex digits each."""

    def known(classes: Column) -> Column:
        has = lambda bits: F.filter(
            classes, lambda c: F.getbit(F.get(bits, F.shiftright(c, 5)), c.bitwiseAND(F.lit(31))) == 1
        )
        return let(let(lexicon, has), lambda found: F.when(F.size(found) > 0, found).otherwise(classes))

    def places(terms: Column, size: int) -> Column:
        """Hashes of the terms in this subset and, picked from them, in all smaller ones of the order."""
        if size == SIZES:
            return F.lit("")
        most = F.lit((1 << (62 - 2 * size)) - 1)

        def place(subset: Column) -> Column:
            digits = F.right(F.lpad(F.hex(F.xxhash64(subset)), 16, "0"), F.lit(DIGITS))
            return F.concat(F.when(F.size(subset) > 0, digits).otherwise(NO_TERM), places(subset, size + 1))

        return let(F.filter(terms, lambda v: v <= most), place)

    def hashes(classes: Column) -> Column:
        rank = lambda k: F.transform(classes, lambda c: F.shiftrightunsigned(F.xxhash64(k, c), 1))
        orders = F.transform(F.sequence(F.lit(1), F.lit(ORDERS)), lambda k: places(rank(k), 0))
        return F.concat_ws("", orders)

    return F.lower(let(let(term_classes(text), known), hashes))


def likeness(one: Column, other: Column) -> Column:
    """Share of places in which two fingerprints agree.

    It is taken over the ``ORDERS`` places of the smallest subsets that hold a term of at least one of the texts.
    """
    part = lambda mark, k: F.substring(mark, k * DIGITS + 1, F.lit(DIGITS))
    smallest_first = F.array(*(F.lit(order * SIZES + size) for size in reversed(range(SIZES)) for order in range(ORDERS)))
    used = F.filter(smallest_first, lambda k: (part(one, k) != NO_TERM) | (part(other, k) != NO_TERM))
    agreeing = lambda found: F.size(F.filter(found, lambda k: part(one, k) == part(other, k))) / F.size(found)
    return F.when(one == other, 1.0).otherwise(let(F.slice(used, 1, ORDERS), agreeing))
