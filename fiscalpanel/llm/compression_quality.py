"""A quality classifier that compares how well two compression dictionaries suit a text.

One zstandard dictionary is built from good labelled texts and one from bad
ones. A text is compressed in blocks with each, so long texts can't fall back
on their own words; the difference of the two compressed sizes per byte is
turned into a probability by a logistic curve, fitted on labelled texts that
the dictionaries haven't seen.

``MAX_LABELLED`` labelled texts at most are used for fitting, chosen by hash;
every text is scored. Null and empty texts get the score of a difference of
0. If only one class has labels, every score is the share of that class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalpanel.llm.common import whole_texts, written

MAX_LABELLED = 12_000
#: Bytes that are compressed at once, and of a dictionary.
BLOCK_BYTES, DICTIONARY_BYTES = 1000, 1 << 16
#: Blocks of each class that a dictionary is built from.
MAX_BLOCKS = 6_000
LEVEL = 3
#: A score from here on counts as good.
GOOD_FROM = 0.3


def blocks(text: bytes) -> list[bytes]:
    return [text[i : i + BLOCK_BYTES] for i in range(0, max(len(text), 1), BLOCK_BYTES)]


def differences(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """Bytes saved by the good dictionary over the bad one, per byte of text."""
    import zstandard

    def sizes(dictionary: bytes) -> np.ndarray:
        settings = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
        data = zstandard.ZstdCompressionDict(dictionary)
        compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=data, **settings).compress
        return np.array([sum(len(compress(b)) for b in blocks(t)) for t in texts], dtype=np.float64)

    return (sizes(bad) - sizes(good)) / np.array([max(len(t), 1) for t in texts])


def logistic_fit(values: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of the probability of label 1, with labels drawn in slightly against overconfidence."""
    n1, n0 = labels.sum(), (1 - labels).sum()
    target = np.where(labels == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    design = np.column_stack([values, np.ones(len(values))])
    weights = np.array([0.0, np.log((n1 + 1) / (n0 + 1))])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (target - chance) - 1e-3 * weights
        bend = (design * (chance * (1 - chance))[:, None]).T @ design + 1e-3 * np.eye(2)
        move = np.linalg.solve(bend, slope)
        weights = weights + move * min(1.0, 20 / max(np.abs(move).max(), 1e-9))
    return float(weights[0]), float(weights[1])


def fit(docs: DataFrame, labels: DataFrame) -> dict:
    """The model, from ``labels`` with ``doc_id`` and ``quality`` (0 or 1)."""
    import zstandard

    chosen = labels.filter("quality in (0, 1)").select("doc_id", "quality").dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    known = written(whole_texts(docs).join(F.broadcast(chosen), "doc_id"), "labelled")
    # Two thirds make the dictionaries, the rest the curve.
    for_curve = F.pmod(F.xxhash64(F.lit("curve"), "doc_id"), F.lit(3)) == 0
    cut = F.transform(
        F.sequence(F.lit(0), F.floor((F.length("text") - 1) / BLOCK_BYTES).cast("int")),
        lambda k: F.substring(F.col("text"), k * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)),
    )
    parts = known.filter(~for_curve & (F.length("text") > 0)).select("quality", F.explode(cut).alias("block"))
    dictionaries = {}
    for label in (0, 1):
        some = parts.filter(F.col("quality") == label).orderBy(F.xxhash64("block"), "block").limit(MAX_BLOCKS)
        samples = [r["block"].encode() for r in some.collect()]
        try:
            dictionaries[label] = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
        except (zstandard.ZstdError, ValueError):
            # Too few samples to select from: they are the dictionary themselves.
            dictionaries[label] = b"".join(samples)[-DICTIONARY_BYTES:] or b"\n" * 8

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.encode() for t in batch["text"].to_pylist()]
            found = pa.array(differences(texts, dictionaries[1], dictionaries[0]), pa.float64())
            yield pa.RecordBatch.from_arrays([found, batch["quality"].cast(pa.int64())], ["difference", "quality"])

    rows = known.filter(for_curve).select("text", "quality").mapInArrow(measure, "difference double, quality long").collect()
    values, marks = (np.array([r[k] for r in rows], dtype=np.float64) for k in (0, 1))
    slope, intercept = logistic_fit(values, marks)
    return {"good": dictionaries[1], "bad": dictionaries[0], "slope": slope, "intercept": intercept}


def score(docs: DataFrame, model: dict) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                found = differences([t.encode() for t in part["text"].to_pylist()], model["good"], model["bad"])
                chance = 1 / (1 + np.exp(-np.clip(model["slope"] * found + model["intercept"], -30, 30)))
                columns = [part["doc_id"], pa.array(chance), pa.array((chance >= GOOD_FROM).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted"])

    texts = whole_texts(docs)
    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double, predicted int")
