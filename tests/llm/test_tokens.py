import base64
import hashlib
import os
import tempfile
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from fiscalpanel.llm import byte_tokens, coded_ids, packing
from tests.llm.rows import ODD, documents, prose

TEXTS = [*ODD, *(prose(n) for n in (3, 50, 700, 2500)), "it's <|endoftext|> 12  34\n - x"]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids(tokenizer):
    known = Tokenizer.from_file(tokenizer)
    known.encode_special_tokens = True
    return [np.array([*known.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for t in TEXTS]


def test_byte_tokens_equal_the_library_and_decode_to_the_text(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    whole = tiktoken.Encoding("whole", pat_str=byte_tokens.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    found = {r["doc_id"]: r for r in byte_tokens.encode_texts(documents(spark, TEXTS), ranks).collect()}
    for i, text in enumerate(TEXTS):
        assert found[i]["ids"] == whole.encode_ordinary(text or "")
        assert found[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    cyrillic, thai = "Слово, ещё  одно — и «третье»!\n\n 12 ", "ภาษาไทย  มี วรรณยุกต์ \u00a0 "
    for long in [prose(4000), cyrillic * 500, thai * 500, "漢字、かな。12。カナ・「語」，" * 500, "_ ' \x1c 's \t\n ... " * 500]:
        parts = list(byte_tokens.stretches(long, 500))
        assert "".join(parts) == long and len(parts) > 5
        assert np.concatenate([byte_tokens.encode(p, ranks) for p in parts]).tolist() == whole.encode_ordinary(long)


def test_coded_ids_round_trip(spark, tokenizer, ids):
    path = f"{tempfile.mkdtemp()}/coded"
    coded_ids.write_coded(documents(spark, TEXTS), tokenizer, path)
    start = 0
    for row, own in zip(coded_ids.read_coded(spark, path).orderBy("doc_id").collect(), ids, strict=True):
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(own), zlib.crc32(own))
        start += len(own)


def test_code_words_are_limited_and_complete():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144, 233, 377, 610, 987, 1597, 2584, 4181, 6765])
    lengths = coded_ids.code_lengths(counts, 8)
    assert lengths.max() <= 8 and (0.5**lengths).sum() == 1
    assert coded_ids.code_lengths(counts, 30).max() == 19  # the unlimited code of these counts
    for some in (np.array([5]), np.array([1, 9])):
        code = coded_ids.Code(np.arange(len(some)), coded_ids.code_lengths(some))
        bits, marks = code.encode(np.zeros(1300, int), np.array([0, 1, 1300]))
        assert not code.decode(bits, marks, np.array([1, 1299])).any()


def test_packing_places_every_piece_once(spark, tokenizer, ids):
    rows = packing.pack(documents(spark, TEXTS), tokenizer, 256).collect()
    assert sum(r["length"] for r in rows) == sum(map(len, ids))
    sequences = {}
    for r in rows:
        assert r["ids_crc32"] == zlib.crc32(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]])
        assert r["length"] == 256 or r["piece"] == 0
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= -(-sum(map(len, ids)) // 256) + 1


def test_empty_tables(spark, tokenizer):
    none = documents(spark, ["x"]).filter("doc_id < 0")
    assert packing.pack(none, tokenizer).count() == 0
    path = f"{tempfile.mkdtemp()}/coded"
    coded_ids.write_coded(none, tokenizer, path)
    assert coded_ids.read_coded(spark, path).count() == 0
