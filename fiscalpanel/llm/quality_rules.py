"""Quality rules for documents: counted faults, then likeness to trusted text.

``measures`` counts what simple rules look at: words, symbols, repeated lines
and repeated windows of words. ``likeness_weights`` compares two multinomials
over hashed word unigrams and bigrams, that of trusted documents and that of
the whole corpus; a document's score is the mean log-likelihood ratio of its
n-grams, so length doesn't matter. Each document is judged by a fixed
threshold, never by a random draw.

Null and empty texts have no words and fail the rules. Equal texts get equal
verdicts. An empty corpus gives an empty result, and with no trusted documents
every score is 0, which passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalpanel.llm.common import let

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Word windows of this length that occur twice count as repetition.
WINDOW = 5
#: A document needs so many words, and at most this share of them in repeated windows.
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
#: N-grams are hashed into so many classes, whatever the size of the corpus.
CLASSES = 1 << 16
#: Trusted documents that the target multinomial is fitted on, at most.
MAX_TRUSTED = 20_000
#: Added to the seen and to the expected count of each class, so that rare n-grams say little.
SMOOTHING = 5.0
#: Lowest mean log-likelihood ratio of a document that is kept.
MIN_LIKENESS = -0.2


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, f"[{SPACES}]+"), lambda w: w != "")


def _without(text: Column, characters: str) -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def _windows(hashes: Column, size: int) -> Column:
    """Hash of each window of ``size`` consecutive words, from the words' hashes."""
    starts = F.when(F.size(hashes) >= size, F.sequence(F.lit(0), F.size(hashes) - size)).otherwise(
        F.array().cast("array<int>")
    )
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(size))))


def _covered(windows: Column) -> Column:
    """Words inside windows that occur twice or more: equal windows meet after sorting."""

    def neighbours(placed: Column) -> Column:
        def again(x: Column, k: Column) -> Column:
            same = [F.coalesce(F.get(placed, k + d)["h"] == x["h"], F.lit(False)) for d in (-1, 1)]
            return same[0] | same[1]

        return F.sort_array(F.transform(F.filter(placed, again), lambda x: x["at"]))

    def words(at: Column) -> Column:
        reach = F.transform(at, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - x, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    repeated = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(repeated, let(let(placed, neighbours), words)).otherwise(0)


def _ngram_classes(hashes: Column) -> Column:
    return F.transform(F.concat(hashes, _windows(hashes, 2)), lambda h: F.pmod(h, F.lit(CLASSES)).cast("int"))


def word_hashes(text: Column) -> Column:
    return F.transform(words_of(text), lambda w: F.xxhash64(w))


def ngram_classes(text: Column) -> Column:
    """Class of each word and of each pair of neighbouring words."""
    return let(word_hashes(text), _ngram_classes)


def likeness_weights(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row: ``weights``, the log-likelihood ratio of trusted to corpus text for each n-gram class.

    ``trusted`` holds ``doc_id`` of documents known to be good; those with the
    ``MAX_TRUSTED`` smallest hashes are used. The corpus counts cover every document.
    """
    sample = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRUSTED)
    marked = docs.select("doc_id", "text").join(F.broadcast(sample.withColumn("good", F.lit(1))), "doc_id", "left")
    counts = (
        marked.select("good", F.explode(ngram_classes(F.coalesce("text", F.lit("")))).alias("class"))
        .groupBy("class")
        .agg(F.count("good").alias("good"), F.count(F.lit(1)).alias("n"))
    )
    every = docs.sparkSession.range(CLASSES).select(F.col("id").cast("int").alias("class"))
    filled = every.join(counts, "class", "left").fillna(0)
    rows = filled.agg(
        F.sum("good").alias("all_good"),
        F.sum("n").alias("all"),
        F.sort_array(F.collect_list(F.struct("class", "good", "n"))).alias("classes"),
    )
    expected = lambda x: x["n"] * F.col("all_good") / F.col("all")
    ratio = lambda x: F.log((x["good"] + SMOOTHING) / (expected(x) + SMOOTHING))
    zero = lambda x: F.lit(0.0)
    return rows.select(
        F.when(F.col("all_good") > 0, F.transform("classes", ratio)).otherwise(F.transform("classes", zero)).alias("weights")
    )


def measures(text: Column, weights: Column) -> Column:
    """A struct of all counts of one text and its ``likeness``."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]"))

    def from_hashes(h: Column) -> Column:
        scores = let(weights, lambda w: F.aggregate(_ngram_classes(h), F.lit(0.0), lambda s, c: s + F.get(w, c)))
        return F.struct(
            F.size(h).cast("long").alias("n_words"),
            let(_windows(h, WINDOW), _covered).cast("long").alias("n_repeat_words"),
            (scores / F.greatest(F.lit(1), 2 * F.size(h) - 1)).alias("likeness"),
        )

    return F.struct(
        F.length(_without(text, SPACES)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        let(word_hashes(text), from_hashes).alias("words"),
    )


def judge(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``row`` (all columns of the document as they came) and ``verdict`` with its counts and decisions."""
    weights = likeness_weights(docs, trusted)
    rows = docs.select(F.struct("*").alias("row"), weights.scalar().alias("weights"))

    def decide(m: Column) -> Column:
        n_words, repeated, likeness = m["words"]["n_words"], m["words"]["n_repeat_words"], m["words"]["likeness"]
        failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
        return F.struct(
            n_words.alias("n_words"),
            m["word_chars"].alias("word_chars"),
            m["n_symbols"].alias("n_symbols"),
            m["n_dup_lines"].alias("n_dup_lines"),
            repeated.alias("n_repeat_words"),
            failed.alias("base_failed"),
            (~failed & (likeness >= MIN_LIKENESS)).alias("kept"),
            likeness.alias("likeness"),
        )

    # One expression, so that a filter on it counts everything once.
    counted = measures(F.coalesce("row.text", F.lit("")), F.col("weights"))
    return rows.select("row", let(counted, decide).alias("verdict"))


def keep_good(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    return judge(docs, trusted).filter("verdict.kept").select("row.*")
