"""Removing runs of words that occur earlier in a corpus, found with suffix trees.

A word goes if it lies in a window of ``window`` consecutive words whose
sequence also starts earlier: in a document with a smaller id, or further up in
the same one. Windows don't cross documents and are judged on the input.

One suffix tree of a corpus fits no machine. Suffixes are therefore split by
their first words into groups of a size that one task holds, with longer
prefixes where short ones are frequent, and each group becomes a subtree. An
inner node at a depth of ``window`` words or more is a repeat, and its leaves
are the places where it starts. Where a prefix of a whole window is still too
frequent for a group, all its suffixes hang below one such node, which then
only needs its earliest leaf.

Most suffixes share no long beginning with any other and never travel. A window
is filed under its anchor, the ``GRAM`` words in it with the smallest hash, and
neighbours with one anchor form a stretch. Only stretches whose anchor occurs
elsewhere too enter the trees, and of equal stretches only the earliest. There,
an edge stands for ``LABEL`` words and is labelled with their joint hash.

Null and empty texts have no words. Repeated rows are copies: the one with the
smallest id stays. Words are compared by 64-bit hashes. Rows must differ in
``doc_id``; other columns are not read. Without documents the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalpanel.llm.common import shuffle_tasks, whole_texts, written

WINDOW = 20
#: Words of an anchor.
GRAM = 5
#: Words of an edge in a tree.
LABEL = 4
#: Suffixes of one subtree, at most.
SUBTREE = 100_000
#: Words that are searched at once, and bytes of a text that are split into words at once.
SEARCHED_AT_ONCE = 1 << 21
SPLIT_AT_ONCE = 1 << 23
#: Stretches that make up more than this share of all are joined by broadcast; there are at most 10,000 of them.
FREQUENT = 1 / 10_000

BLANKS = b" \t\n\r\x0b\x0c"


class Codes(dict):
    """64-bit hashes of words; frequent ones are kept."""

    def __missing__(self, word: bytes) -> int:
        code = xxhash.xxh3_64_intdigest(word)
        if len(self) < 1 << 19:
            self[word] = code
        return code

    def of_text(self, text: bytes) -> np.ndarray:
        """Hashes of all words of a text, which is split in parts that end at a blank."""
        parts, low = [], 0
        while low < len(text):
            high = low + SPLIT_AT_ONCE
            while high < len(text) and text[high] not in BLANKS:
                high += 1
            words = text[low:high].split()
            parts.append(np.fromiter(map(self.__getitem__, words), np.uint64, len(words)))
            low = high
        return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def _joint_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """One hash for the ``size`` words from each position on."""
    hashes = np.zeros(max(len(codes) - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes[k : len(hashes) + k]
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def stretches_of(codes: np.ndarray, owner: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """``anchor``, ``first``, ``last`` and ``folded`` of the stretches in joined texts.

    ``owner`` tells which text a word belongs to. ``folded`` is set if a stretch may hold one window twice.
    """
    gram = min(GRAM, window)
    width = window - gram + 1
    hashes = _joint_hashes(codes, gram)
    lowest = _sliding_minimum(hashes, width)

    inside = owner[: len(lowest)] == owner[window - 1 :]
    joined = inside[1:] & inside[:-1] & (lowest[1:] == lowest[:-1]) & (owner[1 : len(lowest)] == owner[: len(lowest) - 1])
    first = np.flatnonzero(inside & ~np.concatenate([[False], joined]))
    last = np.flatnonzero(inside & ~np.concatenate([joined, [False]]))

    twice = np.zeros(len(hashes) + 1, dtype=np.int64)
    for apart in range(1, min(width, len(hashes))):
        twice[1:-apart] |= hashes[:-apart] == hashes[apart:]
    twice = np.cumsum(twice)
    folded = (twice[last + width] > twice[first]) | (last - first >= width)
    return lowest[first].view(np.int64), first, last, folded


def stretches(texts: DataFrame, window: int) -> DataFrame:
    """One row for each stretch of each text; ``digest`` stands for the words that its windows cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, ids, parts, starts = Codes(), [], [], []

        def found() -> pa.RecordBatch:
            lengths = [len(p) for p in parts]
            owner = np.repeat(np.arange(len(parts)), lengths)
            joined = np.concatenate(parts)
            anchor, first, last, folded = stretches_of(joined, owner, window)
            held = owner[first]
            at = np.array(starts)[held] - (np.cumsum(lengths) - lengths)[held]
            raw, digest = memoryview(joined).cast("B"), xxhash.xxh3_64_intdigest
            ends = (last + window) * 8
            digests = [digest(raw[a:b]) for a, b in zip((first * 8).tolist(), ends.tolist(), strict=True)]
            columns = [np.array(ids, np.int64)[held], anchor, np.array(digests, np.uint64).view(np.int64)]
            columns += [(first + at).astype(np.int32), (last + at).astype(np.int32), folded]
            return pa.RecordBatch.from_arrays(
                [pa.array(c) for c in columns], ["doc_id", "anchor", "digest", "first", "last", "folded"]
            )

        waiting = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["bytes"], strict=True):
                words = codes.of_text(text.as_py())
                for low in range(0, len(words) - window + 1, SEARCHED_AT_ONCE):
                    part = words[low : low + SEARCHED_AT_ONCE + window - 1]
                    ids.append(doc_id)
                    parts.append(part)
                    starts.append(low)
                    waiting += len(part)
                    if waiting >= SEARCHED_AT_ONCE:
                        yield found()
                        ids, parts, starts, waiting = [], [], [], 0
        if parts:
            yield found()

    schema = "doc_id long, anchor long, digest long, first int, last int, folded boolean"
    return _bytes(texts).mapInArrow(run, schema)


def _bytes(texts: DataFrame, *more: str) -> DataFrame:
    return texts.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("bytes"), *more)


def suffixes(texts: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """The suffixes that start in the stretches of ``wanted``, with the labels of their first ``window`` words.

    The last label of a window that ``LABEL`` doesn't divide overlaps the one before.
    """
    size = min(LABEL, window)
    steps = np.array([*range(0, window - size, size), window - size])

    def rows(ids: list[int], starts: list[np.ndarray], labels: list[np.ndarray]) -> pa.RecordBatch:
        held = np.repeat(np.array(ids, np.int64), [len(s) for s in starts])
        ends = np.arange(0, 8 * len(steps) * len(held) + 1, 8 * len(steps), dtype=np.int32)
        data = pa.Array.from_buffers(pa.binary(), len(held), [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate(labels))])
        return pa.RecordBatch.from_arrays([pa.array(held), pa.array(np.concatenate(starts)), data], ["doc_id", "start", "labels"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, found, waiting = Codes(), [], 0
        for batch in batches:
            for doc_id, text, runs in zip(*(batch[k] for k in ("doc_id", "bytes", "runs")), strict=True):
                hashes = _joint_hashes(codes.of_text(text.as_py()), size)
                wanted_here = np.concatenate([np.arange(r["first"], r["last"] + 1, dtype=np.int32) for r in runs.as_py()])
                for low in range(0, len(wanted_here), SUBTREE):
                    starts = wanted_here[low : low + SUBTREE]
                    found.append((doc_id.as_py(), starts, hashes[starts[:, None] + steps]))
                    waiting += len(starts)
                    if waiting >= SUBTREE:
                        yield rows(*zip(*found, strict=True))
                        found, waiting = [], 0
        if found:
            yield rows(*zip(*found, strict=True))

    runs = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    return _bytes(texts.join(runs, "doc_id"), "runs").mapInArrow(run, "doc_id long, start int, labels binary")


def later_leaves(labels: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which suffixes hang below an inner node as deep as ``labels`` is wide, and are not its earliest.

    The subtree is read off its leaves in order: neighbours that share ``k`` labels meet in a node of depth ``k``.
    """
    order = np.lexsort((starts, doc_ids, *labels.T[::-1]))
    ranked = labels[order]
    shared = np.cumprod(ranked[1:] == ranked[:-1], axis=1).sum(axis=1)
    return order[1:][shared == labels.shape[1]]


def _subtrees(grouped: DataFrame) -> DataFrame:
    """``doc_id`` and ``start`` of repeats among suffixes with their ``group``."""

    def judged(waiting: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        rows = pa.Table.from_batches(waiting).combine_chunks()
        labels = np.frombuffer(b"".join(rows["labels"].to_pylist()), np.uint64).reshape(len(rows), -1)
        later = later_leaves(labels, rows["doc_id"].to_numpy(), rows["start"].to_numpy())
        return rows.select(["doc_id", "start"]).take(pa.array(later)).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            if size > SUBTREE:
                # The last group may go on in this batch; all groups before it are complete.
                rows = pa.Table.from_batches([*waiting, batch]).combine_chunks().to_batches()[0]
                last = rows["group"][-1]
                cut = pc.index(rows["group"], last).as_py()
                if cut:
                    yield from judged([rows.slice(0, cut)])
                waiting, size = [rows.slice(cut)], len(rows) - cut
            else:
                waiting.append(batch)
                size += len(batch)
        if size:
            yield from judged(waiting)

    together = grouped.repartition(shuffle_tasks(grouped.sparkSession), "group").sortWithinPartitions("group")
    return together.select("doc_id", "start", "labels", "group").mapInArrow(run, "doc_id long, start int")


def repeats(found: DataFrame, depth: int) -> DataFrame:
    """``doc_id`` and ``start`` of suffixes that share all ``depth`` labels with an earlier one of ``found``."""
    parts, length = [], 1
    while length < depth:
        named = found.withColumn("group", F.substring("labels", 1, 8 * length))
        # At most one in SUBTREE suffixes names such a prefix, so this table stays small.
        frequent = written(named.groupBy("group").count().filter(F.col("count") > SUBTREE).select("group"), "prefixes")
        if frequent.isEmpty():
            return reduce(DataFrame.union, [*parts, _subtrees(named)])
        parts.append(_subtrees(named.join(frequent, "group", "left_anti")))
        found = named.join(frequent, "group", "left_semi").drop("group")
        length *= 2
    at = F.struct("doc_id", "start")
    sizes = found.groupBy("labels").agg(F.count("*").alias("n"), F.min(at).alias("earliest"))
    nodes = written(sizes.filter(F.col("n") > SUBTREE).drop("n"), "nodes")
    parts.append(_subtrees(found.join(nodes, "labels", "left_anti").withColumn("group", F.col("labels"))))
    parts.append(found.join(nodes, "labels").filter(at != F.col("earliest")).select("doc_id", "start"))
    return reduce(DataFrame.union, parts)


def repeated_windows(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id`` and ``runs``: first and last starts of windows that occur earlier, for texts that have any."""
    found = written(stretches(texts, window), "stretches")
    keys = ["anchor", "digest"]
    at = F.struct("doc_id", "first", "last")
    different = found.groupBy(*keys).agg(F.count("*").alias("copies"), F.min(at).alias("at"), F.max("folded").alias("folded"))
    different = written(different, "different-stretches")
    anchors = different.groupBy("anchor").agg(F.count("*").alias("n"), F.max("folded").alias("folded"))
    wanted = different.join(anchors.filter("n > 1 or folded"), "anchor", "left_semi").select("at.*")
    leaves = written(repeats(written(suffixes(texts, wanted, window), "suffixes"), -(-window // LABEL)), "leaves")

    copied = different.filter("copies > 1").select(*keys, "copies", F.struct("at.doc_id", "at.first").alias("earliest"))
    often = F.col("copies") > FREQUENT * found.count()
    frequent = F.broadcast(written(copied.filter(often), "frequent-stretches"))
    copies = found.join(frequent, keys).union(found.join(frequent, keys, "left_anti").join(copied.filter(~often), keys))
    later = copies.filter(F.struct("doc_id", "first") != F.col("earliest")).select("doc_id", "first", "last")
    starts = later.union(leaves.select("doc_id", "start", "start"))
    return written(starts.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs")), "repeats")


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text``: the words that stay, joined by one blank."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, gone, texts = [], [], []
            for text, runs in zip(batch["bytes"], batch["runs"], strict=True):
                words = text.as_py().split()
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                for r in runs.as_py() or []:
                    edges[r["first"]] += 1
                    edges[r["last"] + window] -= 1
                removed = np.cumsum(edges[:-1]) > 0
                counts.append(len(words))
                gone.append(int(removed.sum()))
                texts.append(b" ".join(w for w, r in zip(words, removed.tolist(), strict=True) if not r))
            columns = [pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_words", "n_removed", "text"])

    texts = whole_texts(docs)
    joined = texts.join(repeated_windows(texts, window), "doc_id", "left")
    return _bytes(joined, "runs").mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")
