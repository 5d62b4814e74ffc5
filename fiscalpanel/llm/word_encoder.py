"""Encoding many texts with a byte-level BPE tokenizer at a fraction of its usual cost.

A byte-level BPE tokenizer never merges across a blank or a line break that
follows another character, so a text can be cut there and each distinct piece
encoded once. Texts with runs of white space, where the cut could change a
match, go to the tokenizer whole. The ids are those of the tokenizer for the
whole text in either case.
"""

from __future__ import annotations

import os
import threading

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Pieces remembered by a worker; beyond this it starts afresh.
MAX_REMEMBERED = 800_000
#: Texts are encoded in groups of about this many bytes.
GROUP_BYTES = 8_000_000


class WordEncoder:
    """Ids of whole texts by the tokenizer in ``path`` (a ``tokenizers`` JSON file)."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        size = self.tokenizer.get_vocab_size()
        starts = [(self.tokenizer.id_to_token(i) or "")[:1] in ("Ġ", "Ċ") for i in range(size)]
        self.begins_piece = np.array(starts)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, dtype=np.uint32)
        self.start = np.zeros(1 << 16, dtype=np.int64)
        self.length = np.zeros(1 << 16, dtype=np.int64)
        self.used = 0

    def whole(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype=np.uint32) for x in found]

    def learn(self, pieces: list[str]) -> None:
        """Remember the ids of ``pieces``; length -1 marks those that can't be encoded alone."""
        sound = [p for p in pieces if p and not p[-1].isspace()]
        marked = [p if p[0] == "\n" else " " + p for p in sound]
        groups = ["".join(marked[i : i + 500]) for i in range(0, len(marked), 500)]
        ids = np.concatenate([np.zeros(0, np.uint32), *self.whole(groups)])
        starts = np.flatnonzero(self.begins_piece[ids])
        if len(starts) != len(sound):
            each = self.whole(marked)
            ids = np.concatenate([np.zeros(0, np.uint32), *each])
            starts = np.cumsum([0, *map(len, each)])[:-1]
        lengths = np.diff(np.append(starts, len(ids)))
        first = len(self.known)
        self.known.update(zip(sound, range(first, first + len(sound)), strict=True))
        bad = [p for p in pieces if not p or p[-1].isspace()]
        self.known.update(zip(bad, range(first + len(sound), first + len(pieces)), strict=True))
        self.ids = _room(self.ids, self.used + len(ids))
        self.start, self.length = _room(self.start, len(self.known)), _room(self.length, len(self.known))
        self.ids[self.used : self.used + len(ids)] = ids
        self.start[first : first + len(sound)] = self.used + starts
        self.length[first : first + len(sound)] = lengths
        self.length[first + len(sound) : first + len(pieces)] = -1
        self.used += len(ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and for each text the place where its ids start (and the end)."""
        if len(texts) == 0:
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        cut = pc.split_pattern(pc.replace_substring(texts.cast(pa.large_string()), "\n", " \n"), " ")
        bounds = np.asarray(cut.offsets, dtype=np.int64)
        pieces = pc.dictionary_encode(cut.flatten())
        distinct = pieces.dictionary.to_pylist()
        if len(self.known) > MAX_REMEMBERED:
            self.forget()
        if new := [p for p in distinct if p not in self.known]:
            self.learn(new)
        at = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[np.asarray(pieces.indices)]
        start, length = self.start[at], self.length[at]

        # The first piece has no blank before it, so it is encoded as it stands. The last may end in white space
        # only if the text is encoded whole.
        bounds = bounds - bounds[0]
        opening = cut.flatten().take(pa.array(bounds[:-1])).to_pylist()
        length[bounds[:-1]] = 0
        odd = np.add.reduceat((length < 0).astype(np.int64), bounds[:-1]) > 0
        odd |= np.array([p[-1:].isspace() for p in opening])
        length[np.repeat(odd, np.diff(bounds))] = 0
        heads = self.whole([("" if o else p) for p, o in zip(opening, odd, strict=True)])
        for i, ids in zip(np.flatnonzero(odd), self.whole(texts.filter(pa.array(odd)).to_pylist()), strict=True):
            heads[i] = ids

        # Gather: for each text its head, then the ids of its remembered pieces.
        head_length = np.fromiter(map(len, heads), np.int64, len(heads))
        source = np.concatenate([self.ids[: self.used], *heads])
        start[bounds[:-1]] = self.used + np.cumsum(head_length) - head_length
        length[bounds[:-1]] = head_length
        ends = np.cumsum(length)
        shift = np.repeat(start - (ends - length), length)
        flat = source[shift + np.arange(len(shift))]
        return flat, np.concatenate([[0], ends[bounds[1:] - 1]])


def _room(values: np.ndarray, size: int) -> np.ndarray:
    if size <= len(values):
        return values
    return np.concatenate([values, np.zeros(max(size, 2 * len(values)) - len(values), values.dtype)])


_local = threading.local()


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    if getattr(_local, "path", None) != path:
        _local.encoder, _local.path = WordEncoder(path), path
    return _local.encoder


def text_groups(texts: pa.Array) -> list[tuple[int, int]]:
    """Ranges of consecutive texts that hold about ``GROUP_BYTES`` each, or one longer text."""
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    cuts = [0]
    while cuts[-1] < len(texts):
        done = sizes[cuts[-1] - 1] if cuts[-1] else 0
        cuts.append(max(cuts[-1] + 1, int(np.searchsorted(sizes, done + GROUP_BYTES, "right"))))
    return list(zip(cuts, cuts[1:], strict=False))
