import random
from collections import defaultdict

import numpy as np

from runnel.llm import repeated_passages
from runnel.llm.repeated_passages import previous_factors, shared_suffixes, strip_documents, without_repeats


def _plain(rows, length, keep_first):
    """What stays of each text, by looking up every stretch of ``length`` bytes."""
    rows, places, found = sorted(set(rows)), defaultdict(list), []
    for row, (_, text) in enumerate(rows):
        for at in range(len(text) - length + 1):
            places[text[at:at + length]].append((row, at))
    gone = [bytearray(len(t)) for _, t in rows]
    for same in places.values():
        for row, at in same[1:] if keep_first or len(same) == 1 else same:
            gone[row][at:at + length] = b"\x01" * length
    for (doc, text), mask in zip(rows, gone):
        spans = sum(b and (i == 0 or not mask[i - 1]) for i, b in enumerate(mask))
        found.append((doc, bytes(c for c, b in zip(text, mask) if not b), spans, len(text)))
    return sorted(found)


def _made(seed, n=60):
    rng = random.Random(seed)
    passages = ["".join(rng.choice("ab é") for _ in range(rng.randrange(90, 300))) for _ in range(6)]
    texts = []
    for _ in range(n):
        text = "".join(rng.choice("xyz") for _ in range(rng.randrange(150)))
        for _ in range(rng.randrange(4)):
            passage = list(rng.choice(passages))
            passage[rng.randrange(len(passage))] = rng.choice("ab!")
            text += "".join(passage) + "".join(rng.choice("uvw") for _ in range(rng.randrange(60)))
        texts.append(text)
    return texts + [texts[3], texts[3], "-" * 500, "ab" * 200, "=" * 99, "=" * 100, "=" * 101, "", "x"]


def _rows(found):
    return sorted((r["doc_id"], bytes(r["kept"]), len(r["removed"]), r["n_bytes"]) for r in found.collect())


def test_equals_looking_up_every_stretch(spark):
    texts = list(enumerate(_made(1)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    for keep_first in (True, False):
        assert _rows(without_repeats(docs, 100, keep_first)) == _plain([(i, t.encode()) for i, t in texts], 100, keep_first)


def test_crowded_anchors_are_cut_again(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "MOST_PIECES", 3)
    monkeypatch.setattr(repeated_passages, "BLOCK", 1000)
    texts = list(enumerate(_made(2)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    for keep_first in (True, False):
        assert _rows(without_repeats(docs, 100, keep_first)) == _plain([(i, t.encode()) for i, t in texts], 100, keep_first)


def test_long_texts_are_hashed_in_parts(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "PLACES", 1 << 9)
    texts = [(i, "".join(_made(i + 3, 12)[:12])) for i in range(3)] + [(7, "".join(_made(3, 12)[:12]))]
    found = without_repeats(spark.createDataFrame(texts, "doc_id long, text string"), 100, False)
    assert _rows(found) == _plain([(i, t.encode()) for i, t in texts], 100, False)


def test_suffix_order_and_earlier_matches():
    rng = np.random.default_rng(4)
    data = rng.integers(97, 99, 600).astype(np.uint8)
    text, depth = data.tobytes(), 11
    order, classes = shared_suffixes(data, depth)
    whole = order + depth <= len(text)
    order, classes = order[whole], classes[whole]
    assert [text[i:i + depth] for i in order] == sorted(text[i:i + depth] for i in order)
    common = np.append(0, np.where(classes[1:] == classes[:-1], depth, 0))
    earlier = {int(i): bool(f >= depth) for i, f in zip(order, previous_factors(order, common))}
    for i in range(len(text) - depth + 1):
        assert earlier.get(i, False) == (text.find(text[i:i + depth]) < i)


def test_odd_rows(spark, docs, no_docs):
    found = without_repeats(docs, 100)
    assert found.count() == docs.count() and found.where("n_bytes = 0").count() == 2
    assert without_repeats(no_docs, 100).count() == 0
    ids = spark.createDataFrame([(None, "ab" * 60), (None, "cd" * 60), (1, "ab" * 60)], "doc_id long, text string")
    assert sorted(len(r["kept"]) for r in without_repeats(ids, 100, False).collect()) == [0, 0, 0]


def test_whole_table(spark, small_root):
    texts = spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "text").collect()
    want = [(d, n - len(kept), spans) for d, kept, spans, n in _plain([(r[0], (r[1] or "").encode()) for r in texts], 400, False)]
    assert sorted((r["doc_id"], r["n_removed"], r["n_spans"]) for r in strip_documents(spark, small_root).collect()) == want
