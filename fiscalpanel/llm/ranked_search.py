"""Ranking all documents for each text of a set of items, by terms they share.

A document's score sums, over an item's different terms, the term's weight
times a share that grows with its occurrences and falls with the document's
length. All of it is integer arithmetic, so ranks don't depend on the order of
additions.

Documents are filed in blocks, with one list of occurrences for each term that
any item holds. Terms are dealt to owners, the rarest first. Each block's
items then travel from owner to owner as one bundle with their accumulators:
a stage brings a block's bundles and the lists of one owner together, adds the
contributions and passes the bundles on. An accumulator is dropped on the way
only if all terms still to come could not lift its document into the best
``top`` of its block, so nothing that belongs in the result is lost.

Null and empty texts have no terms; they match nothing and don't count as
documents. Rows with the same ``item_id`` are one item. Equal scores are ranked
by ``doc_id``. Without documents or items the result is empty. Only the id and
``text`` of both tables are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalpanel.llm.common import plain_words, written

#: Share of a document's length in its damping, in percent.
LENGTH_SHARE = 50
#: Owners that terms are dealt to, one stage each.
OWNERS = 4
#: Documents of one block, and items of one bundle.
BLOCK = 4096
BUNDLE = 256
#: Items whose terms are broadcast at once; more items take further passes over the documents.
ITEMS_AT_ONCE = 20_000

BLOCKS = "block long, n_terms long, ids binary, lengths binary, term int, places binary, counts binary"
BUNDLES = "block long, bundle int, ids binary, damping binary, items binary, places binary, scores binary"


def _blocks(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Documents with terms in blocks: one row with their ids and lengths, and one for each known term.

    A block is named after its first document. ``places`` are positions in the block, ``counts`` occurrences there.
    """

    def block(ids: list[int], lengths: list[int], found: list[np.ndarray]) -> Iterator[tuple]:
        name, sizes = ids[0], [len(f) for f in found]
        yield name, sum(lengths), np.array(ids, np.int64).tobytes(), np.array(lengths, np.int64).tobytes(), None, None, None
        place = np.repeat(np.arange(len(ids)), sizes)
        keys, counts = np.unique(np.concatenate(found).astype(np.int64) * BLOCK + place, return_counts=True)
        held, places = np.divmod(keys, BLOCK)
        cuts = np.flatnonzero(np.diff(held, prepend=-1, append=-1))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            listed = places[a:b].astype(np.int32).tobytes(), counts[a:b].astype(np.int32).tobytes()
            yield name, None, None, None, int(held[a]), *listed

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int32(), pa.binary(), pa.binary()]
        names = ["block", "n_terms", "ids", "lengths", "term", "places", "counts"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, found = [], [], []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                words = plain_words(text.as_py())
                if not words:
                    continue
                known = np.fromiter(map(terms.get, words, repeat(-1)), np.int32, len(words))
                ids.append(doc_id)
                lengths.append(len(words))
                found.append(known[known >= 0])
                if len(ids) == BLOCK:
                    yield batch_of(list(block(ids, lengths, found)))
                    ids, lengths, found = [], [], []
        if ids:
            yield batch_of(list(block(ids, lengths, found)))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, BLOCKS)


def _stage(bundles: DataFrame, lists: DataFrame, weights: dict[int, int], holders: dict, later: np.ndarray, top: int) -> DataFrame:
    """All bundles after one owner has added what its terms contribute.

    ``holders`` names the items of each bundle that hold a term, ``later`` how much each item can still gain.
    """

    def add(bundle: dict, listed: list[tuple]) -> dict:
        number, damping = bundle["bundle"], np.frombuffer(bundle["damping"], np.int64)
        scores = np.zeros((BUNDLE, len(damping)), dtype=np.int64)
        items, places = (np.frombuffer(bundle[k], np.int32) for k in ("items", "places"))
        scores[items, places] = np.frombuffer(bundle["scores"], np.int64)
        for term, at, counts in listed:
            if (number, term) in holders:
                share = 1_000_000_000 * counts // (1000 * counts + 20 * damping[at])
                for item in holders[number, term]:
                    scores[item, at] += weights[term] * share
        if scores.shape[1] > top:
            bar = np.partition(scores, -top, axis=1)[:, -top]
            scores[scores + later[number * BUNDLE : (number + 1) * BUNDLE, None] < bar[:, None]] = 0
        items, places = np.nonzero(scores)
        kept = {"items": items.astype(np.int32), "places": places.astype(np.int32), "scores": scores[items, places]}
        return bundle | {k: v.tobytes() for k, v in kept.items()}

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        listed = [
            (term, np.frombuffer(places, np.int32), np.frombuffer(counts, np.int32).astype(np.int64))
            for term, places, counts in zip(*(right[k].to_pylist() for k in ("term", "places", "counts")), strict=True)
        ]
        return pa.Table.from_pylist([add(bundle, listed) for bundle in left.to_pylist()], left.schema)

    return bundles.groupBy("block").cogroup(lists.groupBy("block")).applyInArrow(run, BUNDLES)


def _search(docs: DataFrame, items: list[tuple], top: int) -> DataFrame:
    """Best documents for some ``(item_id, words)``; ``item`` counts the items."""
    spark = docs.sparkSession
    terms = {w: k for k, w in enumerate(sorted({w for _, words in items for w in words}))}
    blocks = written(_blocks(docs, terms), "blocks")
    sizes = blocks.filter("term is null").agg(F.sum(F.octet_length("ids") / 8), F.sum("n_terms")).first()
    n_docs, length = (int(x or 0) for x in sizes)
    held = blocks.filter("term is not null").groupBy("term").agg(F.sum(F.octet_length("places") / 4).cast("long").alias("n"))
    weights = {r["term"]: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["n"] + 1))) for r in held.collect()}

    rarest_first = sorted(weights, key=lambda t: (-weights[t], t))
    owner = {t: k * OWNERS // len(weights) for k, t in enumerate(rarest_first)}
    gains = np.zeros((-(-len(items) // BUNDLE) * BUNDLE, OWNERS + 1), dtype=np.int64)
    holders: list[dict] = [{} for _ in range(OWNERS)]
    for k, (_, words) in enumerate(items):
        for term in {terms[w] for w in words} & weights.keys():
            holders[owner[term]].setdefault((k // BUNDLE, term), []).append(k % BUNDLE)
            gains[k, owner[term]] += weights[term] * 1_000_000

    def damped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                n = np.frombuffer(row["lengths"], np.int64)
                damping = 100 - LENGTH_SHARE + (LENGTH_SHARE * n * n_docs) // length
                start = {"block": row["block"], "ids": row["ids"], "damping": damping.tobytes()}
                start |= dict.fromkeys(("items", "places", "scores"), b"")
                rows += [start | {"bundle": k} for k in range(len(gains) // BUNDLE)]
            kinds = [("block", pa.int64()), ("bundle", pa.int32())]
            kinds += [(k, pa.binary()) for k in ("ids", "damping", "items", "places", "scores")]
            yield from pa.Table.from_pylist(rows, pa.schema(kinds)).to_batches()

    bundles = blocks.filter("term is null").select("block", "ids", "lengths").mapInArrow(damped, BUNDLES)
    for k in range(OWNERS):
        owned = spark.createDataFrame([(t,) for t, o in owner.items() if o == k], "term int")
        lists = blocks.join(F.broadcast(owned), "term").select("block", "term", "places", "counts")
        later = gains[:, k + 1 :].sum(axis=1)
        bundles = _stage(bundles, lists, weights, holders[k], later, top)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found, places = (np.frombuffer(row[k], np.int32) for k in ("items", "places"))
                columns = [found + row["bundle"] * BUNDLE, np.frombuffer(row["ids"], np.int64)[places]]
                columns.append(np.frombuffer(row["scores"], np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "doc_id", "score"])

    return bundles.mapInArrow(best, "item int, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` of the ``top`` documents of each item that score above 0."""
    spark = docs.sparkSession
    texts = items.groupBy("item_id").agg(F.array_join(F.collect_list("text"), " ").alias("text"))
    rows = [(r["item_id"], set(plain_words(r["text"]))) for r in texts.toLocalIterator()]
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    parts = []
    for low in range(0, max(len(rows), 1), ITEMS_AT_ONCE):
        part = rows[low : low + ITEMS_AT_ONCE]
        ranked = _search(docs, part, top).withColumn("rank", rank).filter(F.col("rank") <= top)
        ids = spark.createDataFrame([(k, item_id) for k, (item_id, _) in enumerate(part)], f"item int, item_id {_kind(items)}")
        parts.append(ranked.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, parts)


def _kind(items: DataFrame) -> str:
    return items.schema["item_id"].dataType.simpleString()
