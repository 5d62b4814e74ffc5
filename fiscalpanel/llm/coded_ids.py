"""Token ids on disk, packed with a canonical length-limited Huffman code.

A stored folder has two Parquet tables:

* ``code``: one row per id that occurs, with its count and the length of its
  code word. Lengths alone fix a canonical code: words are handed out by
  length, then by id.
* ``blocks``: one row per document in ascending ``doc_id``, in folders
  ``part_no=<n>`` that follow one another. ``bits`` holds the code words,
  first bit first, and ``checkpoints`` the bit offset of every
  ``CHECKPOINT``-th id as little-endian unsigned 64-bit integers, so a reader
  can start in the middle and decodes all stretches side by side.

A null text is an empty document, which still has its end id. Repeated rows
are stored as often as they occur. An empty table gives an empty folder of
blocks, which reads as no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalpanel.llm.common import (
    range_bounds,
    range_of,
    shuffle_tasks,
    shuffles_removed,
    totals_before,
    whole_texts,
    written,
)
from fiscalpanel.llm.word_encoder import encoder, text_groups

#: Closes every document.
END_ID = 0
#: Ids between two checkpoints.
CHECKPOINT = 512
#: The longest code word has so many bits, or one more than the number of ids needs.
LONGEST = 16
BLOCKS = "doc_id long, n_tokens long, checkpoints binary, bits binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Lengths of the best prefix code with words of at most ``longest`` bits (package-merge).

    ``counts`` are positive and ascending.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, dtype=np.int64)
    longest = max(longest, int(n - 1).bit_length() + 1)
    weights, packages, leaves = counts.astype(np.float64), np.zeros(0), []
    for _ in range(longest):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        leaves.append(np.cumsum(order < n))
        merged = merged[order]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, taken = np.zeros(n, dtype=np.int64), 2 * n - 2
    for counted in reversed(leaves):
        own = int(counted[taken - 1]) if taken else 0
        lengths[:own] += 1
        taken = 2 * (taken - own)
    return lengths


class Code:
    """A canonical code, as tables by id and by the next bits of a stream."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort([ids, lengths])
        ids, lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        self.bits = int(lengths.max(initial=1))
        room = np.int64(1) << (self.bits - lengths)
        first = np.cumsum(room) - room
        size = int(ids.max(initial=0)) + 1
        self.word, self.length = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.word[ids], self.length[ids] = first >> (self.bits - lengths), lengths
        self.next_id, self.next_length = np.zeros(1 << self.bits, np.uint32), np.ones(1 << self.bits, np.int64)
        self.next_id[: room.sum()], self.next_length[: room.sum()] = np.repeat(ids, room), np.repeat(lengths, room)

    def encode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """Bits and checkpoints of the documents ``ids[bounds[i]:bounds[i + 1]]``, none of them empty."""
        length = self.length[ids]
        ends = np.concatenate([[0], np.cumsum(length)])
        sizes = np.diff(ends[bounds])
        words = (sizes + 31) // 32 + 1
        base = np.cumsum(words) - words
        at = ends[:-1] + np.repeat(32 * base - ends[bounds[:-1]], np.diff(bounds))
        value = self.word[ids] << (64 - (at & 31) - length).astype(np.uint64)
        place = at >> 5
        new = np.flatnonzero(np.diff(place, prepend=-1))
        out = np.zeros(int(words.sum()) + 1, dtype=np.uint32)
        out[place[new]] = np.bitwise_or.reduceat((value >> np.uint64(32)).astype(np.uint32), new)
        out[place[new] + 1] |= np.bitwise_or.reduceat((value & np.uint64(0xFFFFFFFF)).astype(np.uint32), new)
        raw = out.astype(">u4").tobytes()
        bits = [raw[4 * b : 4 * b + (s + 7) // 8] for b, s in zip(base.tolist(), sizes.tolist(), strict=True)]
        marks = [(ends[a:b:CHECKPOINT] - ends[a]).astype("<u8").tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
        return bits, marks

    def decode(self, bits: list[bytes], marks: list[bytes], counts: np.ndarray) -> np.ndarray:
        """The ids of all documents, one after the other. Stretches between checkpoints are decoded side by side."""
        raw = np.frombuffer(b"".join(bits) + bytes(8), dtype=np.uint8)
        size = np.fromiter(map(len, bits), np.int64, len(bits))
        stretches = np.fromiter((len(m) // 8 for m in marks), np.int64, len(marks))
        at = np.frombuffer(b"".join(marks), dtype="<u8").astype(np.int64)
        at = at + np.repeat(8 * (np.cumsum(size) - size), stretches)
        nth = np.arange(len(at)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        left = np.minimum(np.repeat(counts, stretches) - nth * CHECKPOINT, CHECKPOINT)
        to = np.repeat(np.cumsum(counts) - counts, stretches) + nth * CHECKPOINT
        order = np.argsort(-left, kind="stable")
        at, left, to = at[order], left[order], to[order]
        out = np.zeros(int(counts.sum()), dtype=np.uint32)
        running = np.searchsorted(-left, -np.arange(int(left.max(initial=0))), side="left")
        for step, n in enumerate(running.tolist()):
            at, to = at[:n], to[:n]
            byte = at >> 3
            seen = raw[byte].astype(np.int64)
            for k in (1, 2, 3):
                seen = seen << 8 | raw[byte + k]
            seen = seen >> (32 - self.bits - (at & 7)) & ((1 << self.bits) - 1)
            out[to + step] = self.next_id[seen]
            at = at + self.next_length[seen]
        return out


def token_ids(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and the ids of each whole text with the end id, as little-endian unsigned integers of 16 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer_file)
        if len(known.begins_piece) > 1 << 16:
            raise ValueError("ids of this tokenizer don't fit in 16 bits")
        for batch in batches:
            for low, high in text_groups(batch["text"]):
                ids, bounds = known.encode(batch["text"].slice(low, high - low))
                ids = np.insert(ids, bounds[1:], END_ID).astype("<u2")
                ends = bounds + np.arange(len(bounds))
                raw = pa.Array.from_buffers(
                    pa.large_binary(), high - low, [None, pa.py_buffer((2 * ends).astype(np.int64)), pa.py_buffer(ids)]
                )
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(low, high - low).cast(pa.int64()), raw.cast(pa.binary())], ["doc_id", "ids"]
                )

    return whole_texts(docs).mapInArrow(run, "doc_id long, ids binary")


def id_counts(coded: DataFrame) -> DataFrame:
    """How often each id occurs: ``id`` and ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, dtype=np.int64)
        for batch in batches:
            for raw in batch["ids"]:
                total += np.bincount(np.frombuffer(raw.as_buffer(), "<u2"), minlength=1 << 16)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["id", "n"])

    return coded.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_coded(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Encode every whole text and store the ids in the folder ``path``, which must not exist."""
    spark = docs.sparkSession
    plain = written(token_ids(docs, tokenizer_file), "token-ids")
    # One row for each id of the vocabulary at most.
    counted = sorted((r["n"], r["id"]) for r in id_counts(plain).collect())
    counts, ids = (np.array([r[k] for r in counted], dtype=np.int64) for k in (0, 1))
    lengths = code_lengths(counts)
    rows = [(int(i), int(n), int(size)) for i, n, size in zip(ids, counts, lengths, strict=True)]
    spark.createDataFrame(rows, "id long, n long, bits int").coalesce(1).write.parquet(f"{path}/code")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(ids, lengths)
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                raw = part["ids"].to_pylist()
                bounds = np.cumsum([0, *(len(x) // 2 for x in raw)])
                bits, marks = code.encode(np.frombuffer(b"".join(raw), "<u2"), bounds)
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"],
                        pa.array(np.diff(bounds), pa.int64()),
                        pa.array(marks, pa.binary()),
                        pa.array(bits, pa.binary()),
                    ],
                    ["doc_id", "n_tokens", "checkpoints", "bits"],
                )

    parts = shuffle_tasks(spark)
    bounds = range_bounds(plain, "doc_id", parts)
    placed = plain.mapInArrow(run, BLOCKS).withColumn("part_no", range_of(F.col("doc_id"), bounds))
    with shuffles_removed(spark):
        (
            placed.repartition(parts, "part_no")
            .sortWithinPartitions("part_no", "doc_id")
            .write.partitionBy("part_no")
            .parquet(f"{path}/blocks")
        )


def read_coded(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every stored document, from its decoded ids.

    ``start`` counts the ids of all documents before it.
    """
    # The code has one row for each id of the vocabulary at most.
    code_rows = spark.read.parquet(f"{path}/code").collect()
    ids, lengths = (np.array([r[k] for r in code_rows], dtype=np.int64) for k in ("id", "bits"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(ids, lengths)
        for batch in batches:
            for low in range(0, len(batch), 2000):
                part = batch.slice(low, 2000)
                counts = part["n_tokens"].to_numpy()
                found = code.decode(part["bits"].to_pylist(), part["checkpoints"].to_pylist(), counts).astype("<u4")
                ends = np.cumsum(counts)
                sums = [zlib.crc32(found[a:b]) for a, b in zip(ends - counts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["n_tokens"], pa.array(sums, pa.int64())], ["doc_id", "n_tokens", "ids_crc32"]
                )

    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    decoded = written(blocks.mapInArrow(run, "doc_id long, n_tokens long, ids_crc32 long"), "decoded")
    return totals_before(decoded, "doc_id", "n_tokens", "start").select("doc_id", "start", "n_tokens", "ids_crc32")
