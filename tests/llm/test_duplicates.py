import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from fiscalpanel.llm import fingerprints, near_duplicates, repeated_passages
from tests.llm.rows import ODD, documents, prose


def _edited(text, every):
    words = text.split()
    return " ".join("other" if i % every == every - 1 else w for i, w in enumerate(words))


def test_near_duplicates_form_classes(spark):
    base, apart = prose(400), prose(400)
    chain = base.split()
    texts = [*ODD, base, base, _edited(base, 100), _edited(base, 8), apart]
    texts += [" ".join(chain[k : k + 300]) for k in (0, 25, 50)]  # neighbours are alike, the ends less so
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.classes(documents(spark, texts)).collect()}
    n = len(ODD)
    assert len(found) == len(texts)
    assert found[n] == found[n + 1] == found[n + 2] == n
    assert found[n + 3] == n + 3 and found[n + 4] == n + 4
    assert found[n + 5] == found[n + 6] == found[n + 7] == n + 5
    assert found[0] == found[1] == 0 and found[7] == found[8] == 7
    kept = near_duplicates.keep_first(documents(spark, texts).selectExpr("*", "1 AS _other"))
    assert kept.columns == ["doc_id", "text", "bands", "row", "n_chars", "_other"]
    assert {r["doc_id"] for r in kept.collect()} == set(found.values())
    assert near_duplicates.classes(documents(spark, texts).filter("doc_id < 0")).count() == 0


def test_pairs_hidden_among_pages_of_one_template_are_found(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 100)
    template = prose(244)
    texts = [f"{template} {prose(40)}" for _ in range(400)]  # any two are 0.75 alike
    pairs = {380 + k: 200 + 7 * k for k in range(20)}
    for new, old in pairs.items():
        texts[new] = texts[old].rsplit(" ", 30)[0] + " " + prose(30)  # 0.806 alike
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.classes(documents(spark, texts)).collect()}
    assert found == {i: pairs.get(i, i) for i in range(400)}


def test_a_line_repeated_many_times_hides_no_link(spark):
    texts = [prose(66) for _ in range(20)]
    texts += [f"{text} {' '.join([prose(10)] * 200)}" for text in texts]  # 0.82 alike, whatever the number of repeats
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.classes(documents(spark, texts)).collect()}
    assert found == {i: i % 20 for i in range(40)}


def _shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def test_classes_equal_a_comparison_of_all_pairs(spark):
    bases = [prose(random.randint(40, 300)) for _ in range(25)]
    bases += [f"{text} {' '.join([prose(12)] * random.randint(2, 30))}" for text in bases[:10]]
    texts = [*ODD, *bases]
    for text in bases:
        for _ in range(6):
            words = text.split()
            for i in random.sample(range(len(words)), random.randint(0, len(words) // 20)):
                words[i] = prose(1)
            texts.append(" ".join(words))
    sets = [_shingles(t or "") for t in texts]
    want = list(range(len(texts)))
    links = 0
    for i, j in itertools.combinations(range(len(texts)), 2):
        same = len(sets[i] & sets[j])
        if (texts[i] or "") == (texts[j] or "") or (same and same >= 0.8 * len(sets[i] | sets[j])):
            links += 1
            low, high = sorted((want[i], want[j]))
            want = [low if c == high else c for c in want]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.classes(documents(spark, texts)).collect()}
    assert links > 100 and len(set(want)) > 50
    assert [found[i] for i in range(len(texts))] == want


def test_signatures_agree_as_often_as_weighted_sets_are_alike():
    places = 20_000
    one = {k: 1 + k % 4 for k in range(1, 61)}  # how often each shingle occurs
    other = {k: 1 + k % 3 for k in range(21, 91)}
    x, y = ({k: near_duplicates.weights(np.array(n)) for k, n in times.items()} for times in (one, other))
    either = x.keys() | y.keys()
    alike = sum(1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in either) for i in x.keys() & y.keys())
    doc = np.repeat([0, 1], [len(x), len(y)])
    shingle, weight = np.array([*x, *y], np.uint64), np.array([*x.values(), *y.values()])
    a, b = near_duplicates.signatures(doc, shingle, weight, 2, places)
    assert abs((a == b).mean() - alike) < 5 * math.sqrt(alike * (1 - alike) / places)


def _brute_force(texts, length):
    raw = [(t or "").encode() for t in texts]
    often = Counter(r[i : i + length] for r in raw for i in range(len(r) - length + 1))
    kept = []
    for r in raw:
        gone = {j for i in range(len(r) - length + 1) if often[r[i : i + length]] > 1 for j in range(i, i + length)}
        kept.append(bytes(b for j, b in enumerate(r) if j not in gone))
    return kept


def test_repeated_passages_equal_brute_force(spark, monkeypatch):
    shared = prose(120)
    texts = [*ODD[:6], prose(30) + shared + prose(40), shared[5:], prose(300), prose(20) + shared[:450] + prose(9)]
    texts += [prose(90) * 2, "z" * 900, "z" * 399, *(prose(10) + shared + prose(10) for _ in range(8))]
    want = _brute_force(texts, repeated_passages.LENGTH)
    for limit in (1000, 3):  # the second way is for anchors with very many segments
        monkeypatch.setattr(repeated_passages, "MAX_SEGMENTS", limit)
        left = repeated_passages.without_repeats(documents(spark, texts)).orderBy("doc_id")
        assert left.columns == ["doc_id", "text", "bands", "row", "n_chars"]
        assert [(r["text"] or "").encode() for r in left.collect()] == want
    assert repeated_passages.removal_digests(documents(spark, texts).filter("doc_id < 0")).count() == 0


def test_fingerprints_follow_likeness(spark):
    base = prose(300)
    texts = [*ODD, base, base, _edited(base, 20), prose(300), *(prose(100) for _ in range(20))]
    docs = documents(spark, texts)
    known = docs.withColumn("lexicon", fingerprints.lexicon(docs).scalar())
    marked = known.select("doc_id", fingerprints.fingerprint(known["text"], known["lexicon"]).alias("f")).na.fill("none")
    found = {r["doc_id"]: r["f"] for r in marked.collect()}
    one, other = marked.toDF("a", "f"), marked.toDF("b", "g")
    n = len(ODD)
    pairs = one.filter(f"a = {n}").join(other, one["a"] != other["b"])
    like = {r["b"]: r["l"] for r in pairs.select("b", fingerprints.likeness(pairs["f"], pairs["g"]).alias("l")).collect()}
    assert found[n] == found[n + 1] and found[7] == found[8] and found[1] == found[2]
    assert like[n + 1] == 1 and like[n + 2] > 0.5 > like[n + 3]


def _plain_fingerprints(texts):
    """The same fingerprints from plain sets and loops."""

    def chained(parts):
        seed = 42
        for part in parts:
            seed = xxhash.xxh64_intdigest(part, seed=seed)
        return seed

    terms = [sorted({chained([t.encode()]) >> 44 for t in re.split(r"[\W_]+", (text or "").lower()) if t}) for text in texts]
    often = Counter(c for found in terms for c in found)
    lexicon = {c for c, n in often.items() if fingerprints.LOWEST_IDF <= math.log(len(texts) / n) <= fingerprints.HIGHEST_IDF}
    marks = []
    for found in terms:
        found = [c for c in found if c in lexicon] or found
        mark = ""
        for k in range(1, fingerprints.ORDERS + 1):
            ranks = [chained([k.to_bytes(4, "little"), c.to_bytes(4, "little")]) >> 1 for c in found]
            for size in range(fingerprints.SIZES):
                subset = [r for r in ranks if r < 2 ** (62 - 2 * size)]
                mark += f"{chained(r.to_bytes(8, "little") for r in subset) & 0xFFFF:04x}" if subset else "0000"
        marks.append(mark)
    return marks


def test_fingerprints_equal_plain_python(spark):
    base = prose(500)
    texts = [*ODD, base, _edited(base, 50), *(prose(k) for k in range(1, 60))]
    docs = documents(spark, texts)
    known = docs.withColumn("lexicon", fingerprints.lexicon(docs).scalar())
    marked = known.select("doc_id", fingerprints.fingerprint(F.coalesce(known["text"], F.lit("")), known["lexicon"]).alias("f"))
    assert [r["f"] for r in marked.orderBy("doc_id").collect()] == _plain_fingerprints(texts)
    assert fingerprints.lexicon(docs.filter("doc_id < 0")).count() == 1
