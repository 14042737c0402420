import numpy as np

from runnel.llm.subwords import PieceSampler, read_pieces, sample_pieces


def test_round_trip_and_repeatable_cuts(docs, no_docs):
    pieces = read_pieces()
    rows = sample_pieces(docs, pieces).collect()
    assert all(r["decodes"] == (r["pieces"] is not None) for r in rows) and len(rows) == docs.count()
    again = sample_pieces(docs.repartition(3), pieces).collect()
    assert sorted(rows, key=str) == sorted(again, key=str)
    assert sorted(rows, key=str) != sorted(sample_pieces(docs, pieces, seed=1).collect(), key=str)
    assert sample_pieces(no_docs, pieces).count() == 0


def test_cuts_follow_their_weights():
    vocabulary = [f"<0x{b:02X}>" for b in range(256)] + ["a", "b", "ab"]
    sampler = PieceSampler(vocabulary)
    cuts = sampler.encode(["ab"] * 20_000, np.arange(20_000, dtype=np.uint64))
    weight = {w: float(np.exp(-1.5 * np.log(k + 10.0))) for k, w in enumerate(["a", "b", "ab"])}
    whole = weight["ab"] / (weight["ab"] + weight["a"] * weight["b"])
    assert abs(np.mean([len(c) == 1 for c in cuts]) - whole) < 0.01
