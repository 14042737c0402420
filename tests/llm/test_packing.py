import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from runnel.llm import packing
from runnel.llm.packing import OpenSequences, WordTokens, pack, piece_batches, plan_sequences, read_tokenizer, token_pieces


def test_tightest_open_sequence_is_found():
    open_ones = OpenSequences(100)
    for number, room in enumerate((70, 30, 45)):
        open_ones.put(room, number, 1)
    assert open_ones.take(31) == (45, 2, 1)
    assert open_ones.take(31) == (70, 0, 1)
    assert open_ones.take(31) is None


def test_plan_uses_as_many_sequences_as_best_fit_decreasing():
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 101, 400)
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= length]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else 100) - length)
    counts = dict(zip(*map(np.ndarray.tolist, np.unique(lengths, return_counts=True))))
    plan = plan_sequences(counts, 100)
    rank_end = plan.groupby("length")["rank"].shift(-1).fillna(plan["length"].map(counts)).astype(int)
    last = plan["first"] + (rank_end - plan["rank"] - 1) // plan["per_sequence"]
    assert last.max() + 1 == len(rooms)


@pytest.mark.parametrize("size", [8, 2048])
def test_pieces_hold_the_tokenizers_ids_without_gaps(docs, size):
    tokenizer = read_tokenizer()
    encoder = Tokenizer.from_str(tokenizer)
    rows = pack(token_pieces(docs, tokenizer, size), size).collect()
    expected = []
    for doc in docs.collect():
        ids = np.array([*encoder.encode(doc["text"] or "", add_special_tokens=False).ids, 0], "<u4")
        expected += [(doc["doc_id"], k, s, len(ids[s:s + size]), zlib.crc32(ids[s:s + size].tobytes()))
                     for k, s in enumerate(range(0, len(ids), size))]
    assert sorted(tuple(r)[:5] for r in rows) == sorted(expected)
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= size


def test_no_documents(no_docs):
    assert pack(token_pieces(no_docs, read_tokenizer())).count() == 0


def test_batches_of_long_pieces_stay_small():
    rows = [(d, 0, 0, 2048, 1, bytes(4 * 2048)) for d in range(2000)]
    batches = list(piece_batches(iter(rows), with_ids=True))
    assert [r for b in batches for r in b["doc_id"].to_pylist()] == list(range(2000))
    assert max(b.nbytes for b in batches) < 5_000_000


def test_words_have_the_ids_of_the_whole_text():
    tokens = WordTokens(read_tokenizer())
    assert tokens.by_letter
    odd = ["The fin\u0301 FIN\u00c9E fin\u00e9e... na\u00efve, \u0130stanbul! \u0130", "don't we'll x's. ''s 's", "a$$$ b,%%% \u00e9** 12:30; (so)",
           "end<|endoftext|>. <|endoftext|> <|x|>", "\u03a3\u03a3 \u01c5 \u02b0a \ufb01n \u4f60\u597d, \u1112\u1161", "a\u00a0b\tc\r\nd\u2003 e", "", "\u00aa\u00ba \u00df\u1e9e"]
    for text in odd:
        ids = tokens.encoder.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(tokens.encode(text), "<u4").tolist() == ids, text


def test_frequent_words_stay_when_the_memory_is_full(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 8)
    tokens = WordTokens(read_tokenizer())
    for number in range(50):
        text = "the sea w" + "xyz"[number % 3] * number
        ids = tokens.encoder.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(tokens.encode(text), "<u4").tolist() == ids
        assert {b"the", b"sea"} <= tokens.keys() and len(tokens) <= 8
