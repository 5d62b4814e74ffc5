"""Byte-level BPE encoding and decoding of whole texts with a local rank file.

Long texts are cut where the split pattern must end a match anyway: before a
blank or line break that follows anything else, and before a full stop or comma
of Chinese and Japanese, which have few blanks. The ids are therefore those of
the whole text, while the regular expression runs over one stretch at a time.
Only a text without such places stays whole. Decoding gives raw bytes, since a single id
may hold part of a character.

A null text counts as empty and has no ids. Repeated rows are encoded one by
one; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import hashlib
import re
import threading
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fiscalpanel.llm.common import whole_texts

#: The split pattern of the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts longer than this many characters are encoded in stretches of about that length.
STRETCH = 50_000
#: No match of the pattern reaches across the start of white space, nor from a letter to a punctuation mark.
SAFE_CUT = re.compile(r"(?<=\S)[ \n]|(?<=[\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5])[\u3001\u3002\uff0c]")

_local = threading.local()


def encoding(rank_file: str):
    """The worker's ``tiktoken`` encoding for a rank file, loaded once; it has no special tokens."""
    if getattr(_local, "path", None) != rank_file:
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _local.encoding = tiktoken.Encoding(
            "local ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        _local.path = rank_file
    return _local.encoding


def stretches(text: str, size: int = STRETCH) -> Iterator[str]:
    """``text`` in parts of at least ``size`` characters that can be encoded on their own."""
    start = 0
    while len(text) - start > size and (cut := SAFE_CUT.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode(text: str, rank_file: str) -> np.ndarray:
    known = encoding(rank_file)
    return np.array([i for part in stretches(text) for i in known.encode_ordinary(part)], dtype="<u4")


def encode_texts(docs: DataFrame, rank_file: str, keep_ids: bool = True) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of every whole text.

    The digests are of the ids as little-endian unsigned 32-bit integers and of
    the bytes that the ids decode to. ``keep_ids`` adds ``ids`` as an array.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoding(rank_file)
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                ids = [encode(text, rank_file) for text in part["text"].to_pylist()]
                columns = [
                    part["doc_id"],
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in ids], pa.string()),
                    pa.array([hashlib.sha256(known.decode_bytes(x.tolist())).hexdigest() for x in ids], pa.string()),
                ]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if keep_ids:
                    columns.append(pa.array([x.astype(np.int64) for x in ids], pa.list_(pa.int64())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    texts = whole_texts(docs)
    kind = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return texts.mapInArrow(run, schema + ", ids array<long>" * keep_ids)
