"""Packing tokenised documents into sequences of a fixed length (sum of squares).

Documents longer than a sequence are cut into full sequences, with the rest as
first piece. Pieces are then placed longest first. Of the open sequences with
enough room, a piece goes where the sum over all gap sizes of (number of open
sequences with that gap) squared becomes smallest, which keeps gaps varied so
that later pieces find one they fill exactly. A new sequence is opened only if
no open one has room.

Pieces are dealt at random into groups of about ``GROUP_PIECES``, packed side
by side. A group leaves about one sequence unfilled, whatever the size of the
table, and only lengths and ids of pieces are moved, never token ids.

A null or empty text is one piece that holds the end id. Repeated rows are
packed as often as they occur. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalpanel.llm.coded_ids import END_ID
from fiscalpanel.llm.common import whole_texts, written
from fiscalpanel.llm.word_encoder import encoder, text_groups

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 40_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of the sequence of each piece, and its offset there."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_with: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)
    used, never = 0, np.int64(1) << 40
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        # Change of the sum of squares, by the gap that would be left.
        change = 2 * (count[: capacity + 1 - size] - count[size:] + 1)
        change[0] = 1 - 2 * count[size]
        change[count[size:] == 0] = never
        gap = int(change.argmin())
        if change[gap] == never:
            gap = capacity - size
            sequence[i], used = used, used + 1
        else:
            sequence[i] = open_with[gap + size].pop()
            count[gap + size] -= 1
            offset[i] = capacity - gap - size
        if gap:
            open_with[gap].append(int(sequence[i]))
            count[gap] += 1
    return sequence, offset


def cut_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of every whole text with its end id: where each starts in its document, its length and its ids' crc32."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer_file)
        for batch in batches:
            for low, high in text_groups(batch["text"]):
                ids, bounds = known.encode(batch["text"].slice(low, high - low))
                ids = np.insert(ids, bounds[1:], END_ID).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                sizes = np.diff(bounds)
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = sizes - (pieces - 1) * capacity
                start = np.where(piece == 0, 0, first[row] + (piece - 1) * capacity)
                length = np.where(piece == 0, first[row], capacity)
                at = bounds[row] + start
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(at, at + length, strict=True)]
                doc_id = batch["doc_id"].slice(low, high - low).cast(pa.int64()).take(pa.array(row))
                columns = [doc_id, *map(pa.array, (piece.astype(np.int32), start, length, np.array(sums, np.int64)))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return whole_texts(docs).mapInArrow(run, PIECES)


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece with its place: ``sequence_id`` and ``offset``."""
    pieces = written(cut_pieces(docs, tokenizer_file, capacity), "pieces")
    groups = pieces.count() // GROUP_PIECES + 1

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"]).reset_index(drop=True)
        sequence, offset = sum_of_squares(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=sequence * groups + group["part"], offset=offset).drop(columns="part")

    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("part").applyInPandas(place, PIECES + ", sequence_id long, offset long")
