import hashlib
import math
import random
import re
import zlib
from collections import Counter

from fiscalpanel.llm import importance_resampling, ranked_search, repeated_words
from tests.llm.rows import ODD, documents, prose

MIXED = ["Ab-cD é1 É", "the of and 漢字 the", "the the the\x00of", "Of THE"]


def _without_earlier_windows(texts, window):
    seen, out = set(), []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def test_repeated_words_equal_brute_force(spark, monkeypatch):
    shared, other = prose(60), prose(45)
    texts = [*ODD, f"{prose(30)} {shared} {prose(9)}", shared, f"{shared} {other}", f"{other} {shared} {other}"]
    texts += ["a " * 21, "b " * 500, "c d " * 40, "a " * 30, *(f"{prose(3)} {shared} {prose(4)}" for _ in range(30))]
    texts += [" ".join(random.choices("xy", k=300)), prose(25), f"{shared[:200]}\x0b\x0c{shared[200:]}"]
    for window, most in ((20, 100_000), (20, 12), (3, 40), (1, 100_000)):
        monkeypatch.setattr(repeated_words, "SUBTREE", most)  # small ones need longer prefixes
        monkeypatch.setattr(repeated_words, "SEARCHED_AT_ONCE", most)
        monkeypatch.setattr(repeated_words, "SPLIT_AT_ONCE", most)
        left = repeated_words.without_repeats(documents(spark, texts), window).orderBy("doc_id").collect()
        assert [(r["n_words"], r["n_removed"], r["text"]) for r in left] == _without_earlier_windows(texts, window)
    assert repeated_words.without_repeats(documents(spark, texts).filter("doc_id < 0")).count() == 0


def _features(text, longest):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def _drawn(texts, target, longest, buckets, percent):
    def bucket(feature):
        return zlib.crc32(feature.encode()) % buckets

    corpus = Counter(bucket(f) for t in texts for f in _features(t, longest)[1])
    wanted = Counter(bucket(f) for t in target for f in _features(t, longest)[1])
    every, all_wanted = corpus.total() + buckets, wanted.total() + buckets
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * every / ((corpus[b] + 1) * all_wanted))) for b in range(buckets)}
    rows = []
    for i, text in enumerate(texts):
        words, features = _features(text, longest)
        weight = sum(gain[bucket(f)] for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([i, len(words), len(features), weight, score, None])
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[5] = rank
    return [tuple(r) for r in rows]


def test_draw_equals_plain_computation(spark, monkeypatch):
    texts = [*ODD, *MIXED, *(f"Of the {prose(random.randint(15, 60)).upper()}" for _ in range(80))]
    target = [*texts[40:50], None, ""]
    for longest, head in ((1, 1 << 16), (3, 200)):
        monkeypatch.setattr(importance_resampling, "HEAD", head)
        docs = documents(spark, texts)
        gains = importance_resampling.fit(docs, documents(spark, target), longest, 500)
        assert 0 < len(gains.states) <= head
        found = importance_resampling.draw(importance_resampling.weigh(docs, gains), percent=30).orderBy("doc_id")
        assert [tuple(r) for r in found.collect()] == _drawn(texts, target, longest, 500, 30)
    none = documents(spark, texts).filter("doc_id < 0")
    gains = importance_resampling.fit(none, none)
    assert importance_resampling.draw(importance_resampling.weigh(none, gains)).count() == 0


def _ranked(texts, items, top):
    def terms(text):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)

    docs = {i: Counter(terms(t)) for i, t in enumerate(texts) if terms(t)}
    n, length = len(docs), sum(d.total() for d in docs.values())
    held = Counter(t for d in docs.values() for t in d)
    out = []
    for item_id, text in items:
        scores = []
        for i, d in docs.items():
            m = 50 + 50 * d.total() * n // length
            weights = ((math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))), d[t]) for t in set(terms(text)) & d.keys())
            scores.append((-sum(w * (10**9 * tf // (1000 * tf + 20 * m)) for w, tf in weights), i))
        out += [(item_id, k, i, -s) for k, (s, i) in enumerate(sorted(scores)[:top], 1) if s < 0]
    return out


def test_search_equals_plain_ranking(spark, monkeypatch):
    texts = [*ODD, *MIXED, *(f"The {prose(random.randint(1, 60))}" for _ in range(150))]
    texts += texts[30:60]
    items = [(7, texts[20]), (3, "the the OF and"), (4, None), (5, ""), (6, "nowhereatall"), *((k, prose(8)) for k in range(10, 25))]
    asked = spark.createDataFrame(items, "item_id long, text string")
    want = _ranked(texts, items, 20)
    assert len(want) > 100
    for block, bundle, at_once in ((4096, 256, 20_000), (30, 4, 9)):
        monkeypatch.setattr(ranked_search, "BLOCK", block)
        monkeypatch.setattr(ranked_search, "BUNDLE", bundle)
        monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", at_once)
        found = ranked_search.search(documents(spark, texts), asked, top=20).collect()
        assert sorted(map(tuple, found)) == sorted(want)
    assert ranked_search.search(documents(spark, texts).filter("doc_id < 0"), asked).count() == 0
    assert ranked_search.search(documents(spark, texts), asked.filter("item_id < 0")).count() == 0
