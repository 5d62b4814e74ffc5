"""Drawing documents that read like a target collection, by hashed runs of words.

Every run of up to ``longest`` words is a feature and falls into a bucket by
the CRC-32 of its bytes. A bucket's gain tells how much more often the target
uses it than the corpus, a document's weight is the mean gain of its features,
and documents are drawn by weight plus Gumbel noise that follows from the seed
and the id, so a draw can be repeated.

Few words and pairs make up most of a corpus. The CRC states of these frequent
ones are broadcast, and longer runs go on from the state of their beginning.
All other features get their CRC directly. Both ways give the same bucket, so
totals are exact whatever the head holds.

Null and empty texts have no features and weigh 0. Repeated rows count each
time. Without documents the result is empty; without a target text all gains
follow from the corpus alone. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalpanel.llm.common import plain_words, range_bounds, range_of, shuffle_tasks, written

BUCKETS = 10_000
#: Frequent features whose CRC states are broadcast, at most.
HEAD = 1 << 16
#: Different features that a task counts before it passes on the frequent ones.
COUNTED_AT_ONCE = 1 << 20


class States(dict):
    """CRC states of frequent words, and of frequent pairs as tuples; those of other words are worked out."""

    def __missing__(self, word: bytes) -> int:
        return zlib.crc32(word)

    def of_runs(self, words: list[bytes], longest: int) -> np.ndarray:
        """CRC-32 of all runs of 1 to ``longest`` words, joined by one blank."""
        states = list(map(self.__getitem__, words))
        found = states.copy()
        for length in range(2, longest + 1):
            last = words[length - 1 :]
            known = map(self.get, zip(words, last, strict=False)) if length == 2 else [None] * len(last)
            states = [
                zlib.crc32(b" " + word, state) if pair is None else pair
                for pair, state, word in zip(known, states, last, strict=False)
            ]
            found += states
        return np.array(found, dtype=np.uint32)


def frequent_states(docs: DataFrame, longest: int = 1) -> States:
    """States of the words and pairs that make up more than a share of 1 / ``HEAD`` of the corpus.

    Such a feature exceeds that share in one of the parts that are counted apart, so each part passes on few.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def frequent() -> pa.RecordBatch:
            least = counts.total() / HEAD
            rows = [(b" ".join(k) if isinstance(k, tuple) else k, n) for k, n in counts.items() if n > least]
            return pa.RecordBatch.from_pydict(
                {"feature": pa.array([r[0] for r in rows], pa.binary()), "n": pa.array([r[1] for r in rows], pa.int64())}
            )

        for batch in batches:
            for text in batch["text"]:
                words = plain_words(text.as_py())
                counts.update(words)
                if longest > 1:
                    counts.update(zip(words, words[1:], strict=False))
                if len(counts) > COUNTED_AT_ONCE:
                    yield frequent()
                    counts.clear()
        yield frequent()

    found = docs.select("text").mapInArrow(run, "feature binary, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    states = States()
    for row in found.orderBy(F.desc("n"), "feature").limit(HEAD).collect():
        words = tuple(bytes(row["feature"]).split(b" "))
        states[words if len(words) > 1 else words[0]] = zlib.crc32(row["feature"])
    return states


def bucket_totals(texts: DataFrame, states: States, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                totals += np.bincount(states.of_runs(plain_words(text.as_py()), longest) % buckets, minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(buckets, dtype=np.int64)
    for row in found.collect():
        totals[row["bucket"]] = row["n"]
    return totals


@dataclass(frozen=True)
class Gains:
    """Gain of each bucket in thousandths, for runs of up to ``longest`` words."""

    values: np.ndarray
    states: States
    longest: int


def fit(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> Gains:
    """Compare the ``text`` of all ``docs`` with that of ``target``; counts are raised by one."""
    states = frequent_states(docs, longest)
    corpus, wanted = (bucket_totals(t, states, longest, buckets).astype(float) for t in (docs, target))
    ratios = (wanted + 1) * (corpus.sum() + buckets) / ((corpus + 1) * (wanted.sum() + buckets))
    return Gains(np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64), states, longest)


def weigh(docs: DataFrame, gains: Gains) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain of a document's features, rounded down."""
    values, states, longest = gains.values, gains.states, gains.longest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = plain_words(text.as_py())
                features = states.of_runs(words, longest) % len(values)
                total, n = int(values[features].sum()), len(features)
                rows.append((len(words), n, total // n if n else 0))
            columns = [pa.array([r[k] for r in rows], pa.int64()) for k in range(3)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_words", "n_features", "weight"])

    schema = "doc_id long, n_words long, n_features long, weight long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def draw(weighed: DataFrame, percent: int = 10, seed: int = 2024, least_words: int = 20) -> DataFrame:
    """Adds ``score`` and ``rank``: that ``percent`` of the documents with enough words whose scores are highest.

    Scores are weights plus noise in thousandths; ranks count from 1, and equal scores go by ``doc_id``. Documents
    that are not drawn have no rank. Rows are ranked by range of scores, so no task sees them all.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = written(weighed.withColumn("score", F.col("weight") + noise), "scores")

    fit_for_draw = F.col("n_words") >= least_words
    ranges = shuffle_tasks(scored.sparkSession)
    falling = -F.col("score")
    bounds = range_bounds(scored.filter(fit_for_draw).select(falling.alias("falling")), "falling", ranges)
    # Documents that cannot be drawn are dealt evenly and follow the others of their range.
    place = F.when(fit_for_draw, range_of(falling, bounds)).otherwise(F.pmod(F.hash("doc_id"), F.lit(len(bounds) + 1)))
    placed = scored.withColumn("_range", place)
    sizes = {r["_range"]: r["n"] for r in placed.filter(fit_for_draw).groupBy("_range").agg(F.count("*").alias("n")).collect()}
    before, earlier = 0, []
    for k in range(len(bounds) + 1):
        earlier += [F.lit(k), F.lit(before)]
        before += sizes.get(k, 0)
    order = Window.partitionBy("_range").orderBy(F.desc(fit_for_draw), F.desc("score"), "doc_id")
    rank = F.row_number().over(order) + F.create_map(*earlier)[F.col("_range")]
    drawn = fit_for_draw & (F.col("_rank") <= percent * before // 100)
    return (
        placed.withColumn("_rank", rank.cast("long"))
        .withColumn("rank", F.when(drawn, F.col("_rank")))
        .select(*weighed.columns, "score", "rank")
    )
