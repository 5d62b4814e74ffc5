"""Near-duplicate documents by ProbMinHash over word shingles.

Every distinct text is a weighted set of windows of five words. Its signature
comes from one exponential process per shingle, as fast as the shingle weighs:
arrivals fall on random places of the signature, each place keeps the earliest
one, and a process ends once it is later than all of them. Two signatures thus
agree in a place with the probability Jaccard similarity of the weighted sets.

A shingle weighs more the more often its text has it, but never ``HEAVIEST``
times as much as one that occurs once. A line that one text repeats many times
can therefore hide no link: of a pair with a Jaccard similarity of 0.8, the
signatures agree in 0.73 of all places or more, or in 0.64 if each text also
repeats many shingles that the other has once. Texts that agree in all places
of a band are candidates if ``MIN_PLACES`` places agree in all, and a candidate
pair is a link if its exact Jaccard similarity is ``MIN_SIMILARITY`` or more.
Linked texts form a class, named after its smallest ``doc_id``.

Copies are joined first, so a text counts once however often it occurs. In a
bucket of candidates all are compared with one centre instead of with each
other. Where members are then in different classes, those outside the largest
class are compared with all others. If they are more than ``SMALL``, a few
random centres first join what is easily joined; then blocks of those that are
still outside meet all blocks of the bucket.

Null and empty texts are copies of each other. Texts of under five words have
one shingle. Rows that share a ``doc_id`` are one document. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalpanel.llm.common import whole_texts, written

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Bound of the weight of a shingle that its text repeats; others weigh 1.
HEAVIEST = 1.5
#: A pair of similarity 0.8 shares none of the bands with a chance of 3e-8 if no shingle is repeated, of 9e-6 if all that
#: differ are, and of 7e-4 at worst.
BANDS, BAND_PLACES = 24, 3
#: Candidates that agree in fewer places aren't compared. A pair of similarity 0.8 does so with a chance of 5e-5 at worst.
MIN_PLACES = 30
#: A bucket is settled pair by pair if so many texts or fewer are outside its largest class, else in blocks.
SMALL = 50
CENTRES = 8
#: About so many texts are in a block, ...
BLOCK = 500
#: ... and their common shingles are counted so many at a time.
AT_ONCE = 4096

_M1, _M2, _STEP = (np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15))


def _mix(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values for any 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each document, sorted: document number, 52-bit hash and number of occurrences.

    ``words`` are hashes of all words, document by document; at most 4096 documents.
    """
    count = np.diff(bounds)
    number = np.where(count >= SHINGLE_WORDS, count - SHINGLE_WORDS + 1, np.minimum(count, 1))
    doc = np.repeat(np.arange(len(count), dtype=np.uint64), number)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(number) - number - bounds[:-1], number)
    left = np.repeat(bounds[1:], number) - at
    value = np.zeros(len(doc), dtype=np.uint64)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    for k in range(SHINGLE_WORDS):
        value = np.where(left > k, _mix(value + _STEP + padded[at + k]), value)
    keys, times = np.unique(doc << np.uint64(52) | value >> np.uint64(12), return_counts=True)
    return (keys >> np.uint64(52)).astype(np.int64), keys & np.uint64((1 << 52) - 1), times


def weights(times: np.ndarray) -> np.ndarray:
    """Weights of shingles by their number of occurrences: 1 for one, then ever closer to ``HEAVIEST``."""
    return HEAVIEST - (HEAVIEST - 1) / times


def signatures(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, docs: int, places: int) -> np.ndarray:
    """ProbMinHash signatures: a row of ``places`` shingles for each of ``docs`` documents."""
    earliest = np.full(docs * places, np.inf)
    kept = np.zeros(docs * places, dtype=np.uint64)
    time, state = np.zeros(len(doc)), _mix(shingle)
    while len(doc):
        state = _mix(state + _STEP)
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / weight
        place = doc * places + (_mix(state) % np.uint64(places)).astype(np.int64)
        np.minimum.at(earliest, place, time)
        first = earliest[place] == time
        kept[place[first]] = shingle[first]
        # A process that is later than every place of its document can't change it any more.
        going = time < earliest.reshape(docs, places).max(axis=1)[doc]
        doc, shingle, weight, time, state = (x[going] for x in (doc, shingle, weight, time, state))
    return kept.reshape(docs, places)


def band_keys(signature: np.ndarray) -> np.ndarray:
    keys = np.zeros((len(signature), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_PLACES):
        keys = _mix(keys + _STEP + signature[:, k::BAND_PLACES])
    return keys.astype(np.int64)


def sketches(texts: DataFrame) -> DataFrame:
    """For each row of ``doc_id`` and ``text``: ``bands``, ``places`` and ``shingles``.

    ``places`` holds 8 bits of each place of the signature, marked with its number. ``shingles`` are the distinct ones,
    as sorted 32-bit hashes.
    """
    numbers = np.arange(BANDS * BAND_PLACES, dtype=np.uint64) << np.uint64(8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                bounds = np.asarray(part["words"].offsets, dtype=np.int64)
                words = part["words"].flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                bounds = bounds - bounds[0]
                doc, shingle, times = shingles(words, bounds)
                found = signatures(doc, shingle, weights(times), len(part), BANDS * BAND_PLACES)
                short = (shingle >> np.uint64(20)).astype("<u4")
                ends = np.searchsorted(doc, np.arange(len(part) + 1))
                sets = [short[a:b].tobytes() for a, b in zip(ends, ends[1:], strict=False)]
                keys = pa.FixedSizeListArray.from_arrays(pa.array(band_keys(found).ravel()), BANDS)
                marked = (found & np.uint64(255) | numbers).astype(np.int16)
                places = pa.FixedSizeListArray.from_arrays(pa.array(marked.ravel()), BANDS * BAND_PLACES)
                columns = [part["doc_id"], part["copy_of"], keys.cast(pa.list_(pa.int64()))]
                columns += [places.cast(pa.list_(pa.int16())), pa.array(sets, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "copy_of", "bands", "places", "shingles"])

    words = F.transform(F.filter(F.split("text", r"\s+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    rows = texts.select(F.col("doc_id").cast("long"), F.md5("text").alias("copy_of"), words.alias("words"))
    return rows.mapInArrow(run, "doc_id long, copy_of string, bands array<long>, places array<short>, shingles binary")


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets of shingles are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch["set_a"], batch["set_b"], strict=True):
                x, y = (np.frombuffer(s.as_buffer(), "<u4") for s in (one, other))
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                same = int((both[1:] == both[:-1]).sum())
                keep.append(same >= MIN_SIMILARITY * (len(both) - same))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    with_a = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
    with_b = with_a.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
    return with_b.select("a", "b", "set_a", "set_b").mapInArrow(run, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id that it is linked with, directly or through others."""
    both = written(links.union(links.select("b", "a")).toDF("doc_id", "other").distinct(), "links")
    classes = both.groupBy("doc_id").agg(F.least("doc_id", F.min("other")).alias("class_id"))
    while True:
        named = classes.toDF("other", "found")
        spread = both.join(named, "other").groupBy("doc_id").agg(F.min("found").alias("found"))
        nearer = classes.join(spread, "doc_id").select("doc_id", "class_id", F.least("class_id", "found").alias("found"))
        # The class of the class: halves long chains.
        jumps = classes.select(F.col("doc_id").alias("found"), F.col("class_id").alias("far"))
        step = nearer.join(jumps, "found", "left").select(
            "doc_id", F.least("found", "far").alias("class_id"), (F.least("found", "far") < F.col("class_id")).alias("moved")
        )
        step = written(step, "classes")
        classes = step.drop("moved")
        if step.filter("moved").isEmpty():
            return classes


def _compared(rows: DataFrame, centres: DataFrame) -> DataFrame:
    """Pairs of each of ``rows`` with the ``centre`` of its bucket, if they are in different classes and may be similar."""
    a, b = F.least("doc_id", "centre.doc_id"), F.greatest("doc_id", "centre.doc_id")
    alike = F.least("n", "centre.n") >= MIN_SIMILARITY * F.greatest("n", "centre.n") - 2
    apart = F.col("class_id") != F.col("centre.class_id")
    agreeing = F.size(F.array_intersect("places", "centre.places")) >= MIN_PLACES
    return rows.join(centres, "key").filter(alike & apart & agreeing).select(a.alias("a"), b.alias("b")).distinct()


def _mixed(buckets: DataFrame, named: DataFrame) -> DataFrame:
    """The rows of buckets with texts of different classes.

    They name the ``largest`` class of the bucket and the numbers of texts ``inside`` and ``outside`` it.
    """
    own = F.coalesce("class_id", "doc_id").alias("class_id")
    placed = buckets.join(named, "doc_id", "left").select("key", "doc_id", "n", "places", own)
    by_class = placed.groupBy("key", "class_id").agg(F.count(F.lit(1)).alias("texts"))
    mixed = by_class.groupBy("key").agg(
        F.max_by("class_id", "texts").alias("largest"),
        F.max("texts").alias("inside"),
        (F.sum("texts") - F.max("texts")).alias("outside"),
    )
    return placed.join(written(mixed.filter("outside > 0"), "mixed"), "key")


def _centres(rows: DataFrame) -> DataFrame:
    """Texts that the others of their bucket are compared with.

    If few are outside the largest class, all of them are centres, which settles the bucket; else some are picked by
    a hash.
    """
    centre = F.struct("doc_id", "n", "class_id", "places").alias("centre")
    order = F.xxhash64("key", "doc_id")
    few = rows.filter((F.col("outside") <= SMALL) & (F.col("class_id") != F.col("largest"))).select("key", centre)
    many = rows.filter(F.col("outside") > SMALL).groupBy("key", F.pmod(order, F.lit(CENTRES)).alias("salt"))
    return few.union(many.agg(F.min_by(centre, order).alias("centre")).drop("salt"))


def common_shingles(one: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``one`` has in common with each of ``other``."""
    sets = [*one, *other]
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    first = row < len(one)
    shared = np.zeros((2, len(values)), dtype=bool)
    shared[0, column[first]] = shared[1, column[~first]] = True
    # Most shingles are on one side only and add nothing.
    on_both = shared.all(axis=0)
    kept = on_both[column]
    row, column = row[kept], (np.cumsum(on_both) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    same = np.zeros((len(one), len(other)))
    for low in range(0, int(on_both.sum()), AT_ONCE):
        a, b = np.searchsorted(column, [low, low + AT_ONCE])
        has = np.zeros((len(sets), AT_ONCE), dtype=np.float32)
        has[row[a:b], column[a:b] - low] = 1
        same += has[: len(one)] @ has[len(one) :].T
    return same


def _links_in_blocks(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the classes of a bucket, from all texts outside its largest class and all others.

    The texts are dealt into blocks, and every two blocks that can hold a new link meet in a group of their own. Of
    classes that are linked there, each gets one link with the smallest that it reaches.
    """

    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        block, name = group["block"].to_numpy(), group["class_id"].to_numpy()
        held = [np.frombuffer(s.as_buffer(), "<u4") for s in group["shingles"]]
        left = np.flatnonzero(block == group["low"][0].as_py())
        right = np.flatnonzero(block == group["high"][0].as_py())
        found = name.copy()
        if len(left) and len(right):
            size = np.array([len(s) for s in held])
            same = common_shingles([held[i] for i in left], [held[i] for i in right])
            x, y = np.nonzero(same >= MIN_SIMILARITY * (size[left][:, None] + size[right] - same))
            x, y = left[x], right[y]
            while (found[x] != found[y]).any():
                least = np.minimum(found[x], found[y])
                np.minimum.at(found, x, least)
                np.minimum.at(found, y, least)
        moved = found != name
        return pa.table({"a": found[moved], "b": name[moved]})

    outer, inner = (F.ceil(F.col(c) / BLOCK).cast("int") for c in ("outside", "inside"))
    salt = F.xxhash64("doc_id")
    is_outside = F.col("class_id") != F.col("largest")
    block = F.when(is_outside, F.pmod(salt, outer)).otherwise(outer + F.pmod(salt, inner)).cast("int")
    # Two blocks of the largest class needn't meet.
    partners = F.sequence(F.lit(0), F.when(is_outside, outer + inner).otherwise(outer) - 1)
    dealt = rows.select("key", "doc_id", "class_id", block.alias("block"), partners.alias("partners"))
    full = dealt.join(sets.select("doc_id", "shingles"), "doc_id").withColumn("partner", F.explode("partners"))
    low, high = F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high")
    meeting = full.select("key", low, high, "block", "class_id", "shingles")
    return meeting.groupBy("key", "low", "high").applyInArrow(run, "a long, b long").distinct()


def classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` of every document."""
    sketched = written(sketches(whole_texts(docs)), "sketches")
    copies = written(
        sketched.groupBy("copy_of").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "copies"
    )
    distinct = sketched.join(copies.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    members = distinct.filter(F.length("shingles") > 0).select(
        "doc_id", (F.length("shingles") / 4).cast("int").alias("n"), F.explode("bands").alias("key")
    )
    shared = members.groupBy("key").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1")
    filled = written(members.join(shared.select("key"), "key"), "buckets")
    own_sketch = sketched.select("doc_id", "places", "shingles")
    ids = filled.select("doc_id").distinct()
    sets = written(own_sketch.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "sets")
    buckets = written(filled.join(sets.select("doc_id", "places"), "doc_id"), "buckets-with-places")

    alone = buckets.withColumn("class_id", F.col("doc_id"))
    smallest = alone.groupBy("key").agg(F.min(F.struct("doc_id", "n", "class_id", "places")).alias("centre"))
    links = written(linked(_compared(alone, smallest), sets), "found")
    named = components(links)
    mixed = _mixed(buckets, named)
    found = written(linked(_compared(mixed, _centres(mixed)), sets), "found")
    if not found.isEmpty():
        links = links.union(found)
        named = components(links)
    crowded = written(mixed.filter(F.col("outside") > SMALL).select("key", "doc_id", "n", "places"), "crowded")
    if not crowded.isEmpty():
        found = written(_links_in_blocks(_mixed(crowded, named), sets), "found")
        named = components(links.union(found))

    own = F.coalesce("class_id", "first_id").alias("class_id")
    of_text = copies.join(named.withColumnRenamed("doc_id", "first_id"), "first_id", "left").select("copy_of", own)
    return sketched.select("doc_id", "copy_of").join(of_text, "copy_of").select("doc_id", "class_id")


def keep_first(docs: DataFrame) -> DataFrame:
    """The documents without those that are near-duplicates of one with a smaller ``doc_id``."""
    others = classes(docs).filter("doc_id > class_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)
