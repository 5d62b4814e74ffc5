"""Removing passages that repeat anywhere in a corpus, found with suffix arrays.

A byte is removed if it lies in a string of ``length`` bytes that also starts
somewhere else, in the same text or another. Matches don't cross texts and are
judged on the input.

Equal strings must meet in one task without moving all suffixes of a corpus.
Each window of ``length`` bytes is therefore filed under its anchor, the
``GRAM`` bytes in it with the smallest hash: equal windows have equal anchors,
and neighbouring windows mostly share one, so they travel together as one
segment. Segments whose anchor occurs once are done with. Equal segments
become one with a count. The rest are gathered by anchor, their suffixes are
sorted in two stages, and adjacent ones with ``length`` common bytes are
repeats. An anchor with very many different segments, such as the edge of a
licence text, has blocks of its windows counted by digest across tasks instead.

Null and empty texts have nothing to remove. Repeated rows are copies of each
other, so all of their windows repeat. Rows must differ in ``doc_id``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalpanel.llm.common import shuffle_tasks, whole_texts, written
from fiscalpanel.llm.suffix_sort import repeated_starts

#: Usual length of a repeated string, and bytes of its anchor. Strings must be longer than anchors.
LENGTH = 400
GRAM = 64
#: Texts are searched in stretches of this many windows.
STRETCH = 1 << 22
#: Suffixes sorted at once, and segments of one anchor that are still sorted together.
SORTED_AT_ONCE = 300_000
MAX_SEGMENTS = 1000
#: Beyond that, windows are compared in blocks of so many neighbours, down to single ones.
BLOCK_SIZES = [64, 8, 1]

_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_POSITION = np.uint64((1 << 23) - 1)


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each position on, by doubling."""
    value, size, factor = text.astype(np.uint64) + np.uint64(1), 1, int(_M1)
    while size < GRAM:
        value = value[:-size] * np.uint64(factor) + value[size:]
        factor, size = (factor * factor + 2) % (1 << 64), 2 * size
    value = (value ^ (value >> np.uint64(30))) * _M2
    return value ^ (value >> np.uint64(29))


def anchored_windows(text: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    """``(anchor, first, last)``: windows that start from ``first`` to ``last`` are filed under ``anchor``."""
    width = length - GRAM + 1
    for low in range(0, len(text) - length + 1, STRETCH):
        part = np.frombuffer(text, np.uint8)[low : low + STRETCH + length - 1]
        hashes = gram_hashes(part)
        # The position decides between equal hashes: the leftmost in the window wins.
        ranked = hashes & ~_POSITION | np.arange(len(hashes), dtype=np.uint64)
        rows = -(-len(ranked) // width)
        table = np.full(rows * width, np.iinfo(np.uint64).max, dtype=np.uint64)
        table[: len(ranked)] = ranked
        table = table.reshape(rows, width)
        to_left = np.minimum.accumulate(table, axis=1).ravel()
        to_right = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = len(ranked) - width + 1
        place = (np.minimum(to_right[:windows], to_left[width - 1 : width - 1 + windows]) & _POSITION).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:], windows) - 1
        anchors = hashes[place[first]].view(np.int64)
        yield from zip(anchors.tolist(), (first + low).tolist(), (last + low).tolist(), strict=True)


SEGMENTS = "doc_id long, anchor long, digest long, first int, last int"


def segments(texts: DataFrame, length: int) -> DataFrame:
    """One row for each anchor of each text, with a digest of the bytes that its windows cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "anchor", "digest", "first", "last"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["bytes"], strict=True):
                raw = text.as_py()
                for anchor, first, last in anchored_windows(raw, length):
                    digest = xxhash.xxh3_64_intdigest(raw[first : last + length])
                    rows.append((doc_id, anchor, digest - (1 << 63), first, last))
                if len(rows) > 100_000:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names
                    )
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names
                )

    long_enough = texts.filter(F.octet_length("text") >= length)
    return long_enough.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("bytes")).mapInArrow(
        run, SEGMENTS
    )


def _runs(starts: np.ndarray) -> list[int]:
    """Runs of set flags as first and last, one after the other."""
    edges = np.flatnonzero(np.diff(starts.astype(np.int8), prepend=0, append=0))
    edges[1::2] -= 1
    return edges.tolist()


def _sorted_repeats(rows: DataFrame, length: int) -> DataFrame:
    """``anchor``, ``digest`` and ``runs`` of repeated windows, for segments with their ``bytes`` and ``copies``."""

    def judge(group: list[dict]) -> pa.RecordBatch:
        wanted = [len(r["bytes"]) - length + 1 for r in group]
        found = repeated_starts([r["bytes"] for r in group], wanted, length)
        runs = [[0, w - 1] if r["copies"] > 1 else _runs(f) for r, w, f in zip(group, wanted, found, strict=True)]
        columns = [pa.array([r[k] for r in group], pa.int64()) for k in ("anchor", "digest")]
        return pa.RecordBatch.from_arrays([*columns, pa.array(runs, pa.list_(pa.int32()))], ["anchor", "digest", "runs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, size = [], 0
        for batch in batches:
            for low in range(0, len(batch), 1000):
                for row in batch.slice(low, 1000).to_pylist():
                    if size > SORTED_AT_ONCE and row["anchor"] != group[-1]["anchor"]:
                        yield judge(group)
                        group, size = [], 0
                    group.append(row)
                    size += len(row["bytes"]) - length + 1
        if group:
            yield judge(group)

    together = rows.repartition(2 * shuffle_tasks(rows.sparkSession), "anchor").sortWithinPartitions("anchor")
    return together.mapInArrow(run, "anchor long, digest long, runs array<int>")


def _blocks(rows: DataFrame, size: int, length: int) -> DataFrame:
    """The windows of ``rows`` in blocks of ``size`` neighbours.

    Blocks end at fixed distances before the anchor, so equal windows lie in blocks at the same distance. ``inner``
    is a digest of the bytes that all windows of a full block share, ``outer`` one of all bytes of this block.
    """

    def cut(row: dict) -> Iterator[tuple]:
        raw, digest = row["bytes"], lambda part: xxhash.xxh3_128_digest(part)
        windows = len(raw) - length + 1
        anchor = int(np.argmax(gram_hashes(np.frombuffer(raw, np.uint8)).view(np.int64) == row["anchor"]))
        for number in range((anchor - windows + 1) // size, anchor // size + 1):
            end = anchor - number * size
            start = end - size + 1
            first, last = max(start, 0), min(end, windows - 1)
            part = raw[first : last + length]
            inner = digest(b"%d:%d:" % (row["anchor"], number) + raw[end : start + length])
            yield row["anchor"], row["digest"], row["copies"], row["at"] + first, inner, digest(part), part

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "digest", "copies", "at", "inner", "outer", "bytes"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        for batch in batches:
            for low in range(0, len(batch), 1000):
                found = zip(*(block for row in batch.slice(low, 1000).to_pylist() for block in cut(row)), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(found, kinds, strict=True)], names)

    schema = "anchor long, digest long, copies long, at int, inner binary, outer binary, bytes binary"
    return rows.select("anchor", "digest", "copies", "at", "bytes").mapInArrow(run, schema)


def _counted_repeats(rows: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many segments: blocks of windows meet by digest, spread over all tasks.

    Blocks with equal bytes repeat as a whole and go on as one. Of the others, only those that share their inner bytes
    with a different block can hold a repeated window, and are cut into smaller blocks.
    """
    rows, settled = rows.withColumn("at", F.lit(0)), []
    for size in BLOCK_SIZES:
        blocks = written(_blocks(rows, size, length), "blocks")
        different = blocks.groupBy("inner", "outer").agg(
            F.sum("copies").alias("copies"), F.min(F.struct("anchor", "digest", "at", "bytes")).alias("block")
        )
        different = written(different, "different-blocks")
        repeated = different.filter("copies > 1").select("inner", "outer")
        run = F.array(F.col("at"), F.col("at") + F.octet_length("bytes") - length)
        settled.append(blocks.join(repeated, ["inner", "outer"], "left_semi").select("anchor", "digest", run.alias("run")))
        open_ones = different.groupBy("inner").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        rows = different.join(open_ones, "inner", "left_semi").select("copies", "block.*")
    runs = reduce(DataFrame.union, settled)
    return runs.groupBy("anchor", "digest").agg(F.flatten(F.collect_set("run")).alias("runs"))


def repeated_ranges(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id`` and ``runs``: starts of repeated windows as firsts and lasts, for texts that have any."""
    found = written(segments(texts, length), "segments")
    different = found.groupBy("anchor", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "first", "last")).alias("at")
    )
    anchors = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = different.join(anchors, "anchor", "left_semi")
    holders = shared.groupBy(F.col("at.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("anchor", "digest", "copies", "at.first", "at.last")).alias("parts")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, parts in zip(batch["bytes"], batch["parts"], strict=True):
                raw, rows = text.as_py(), parts.as_py()
                columns = [pa.array([r[k] for r in rows], pa.int64()) for k in ("anchor", "digest", "copies")]
                columns.append(pa.array([raw[r["first"] : r["last"] + length] for r in rows], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "digest", "copies", "bytes"])

    with_text = texts.select("doc_id", F.col("text").cast("binary").alias("bytes")).join(holders, "doc_id")
    rows = written(
        with_text.select("bytes", "parts").mapInArrow(cut, "anchor long, digest long, copies long, bytes binary"), "shared"
    )
    crowded = written(rows.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > MAX_SEGMENTS), "crowded")
    repeats = _sorted_repeats(rows.join(crowded, "anchor", "left_anti"), length)
    if not crowded.isEmpty():
        repeats = repeats.union(_counted_repeats(rows.join(crowded, "anchor", "left_semi"), length))
    repeats = written(repeats.filter(F.size("runs") > 0), "repeats")
    placed = found.join(repeats, ["anchor", "digest"]).select(
        "doc_id", F.transform("runs", lambda x: x + F.col("first")).alias("runs")
    )
    return placed.groupBy("doc_id").agg(F.flatten(F.collect_list("runs")).alias("runs"))


def _removed(runs: list[int], length: int) -> list[tuple[int, int]]:
    """Byte ranges covered by the windows that start in ``runs``, merged."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(zip(runs[::2], runs[1::2], strict=True)):
        end = last + length
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def _kept(raw: bytes, removed: list[tuple[int, int]]) -> bytes:
    ends = [0, *(b for _, b in removed)]
    return b"".join(raw[a:b] for a, b in zip(ends, [*(a for a, _ in removed), len(raw)], strict=True))


def removal_digests(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and the SHA-256 of what is left."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch["bytes"], batch["runs"], strict=True):
                raw, removed = text.as_py(), _removed(runs.as_py() or [], length)
                gone = sum(b - a for a, b in removed)
                rows.append((len(raw), gone, len(removed), hashlib.sha256(_kept(raw, removed)).hexdigest()))
            columns = [pa.array([r[k] for r in rows], pa.int64()) for k in range(3)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), *columns, pa.array([r[3] for r in rows], pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    texts = whole_texts(docs)
    joined = texts.join(repeated_ranges(texts, length), "doc_id", "left")
    return joined.select("doc_id", F.col("text").cast("binary").alias("bytes"), "runs").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents with repeated passages cut out of ``text``; bytes of a cut character go with it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                None if t is None else _kept(t.encode(), _removed(runs or [], length)).decode(errors="ignore")
                for t, runs in zip(batch["_text"].to_pylist(), batch["_runs"].to_pylist(), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([batch["_row"], pa.array(texts, pa.string())], ["_row", "_text"])

    ranges = repeated_ranges(whole_texts(docs), length).select(F.col("doc_id").alias("_id"), F.col("runs").alias("_runs"))
    joined = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("_row"), F.col("text").alias("_text")).join(
        ranges, F.col("_row.doc_id") == F.col("_id"), "left"
    )
    row = joined.schema["_row"].dataType.simpleString()
    cut = joined.select("_row", "_text", "_runs").mapInArrow(run, f"_row {row}, _text string")
    return cut.select("_row.*", F.col("_text").alias("text")).select(*docs.columns)
