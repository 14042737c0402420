import random
import re

import numpy as np
import pytest

from runnel.llm.jaccard_join import near_groups, part_keys


def _sets(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def _expected(rows, n=3, percent=90):
    """Sizes and components by comparing every pair."""
    sets, group = [_sets(t, n) for _, t in rows], [d for d, _ in rows]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return sorted((d, len(s), g) for (d, _), s, g in zip(rows, sets, group))


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_equals_comparing_every_pair(spark, n, percent):
    rng, rows = random.Random(3), []
    for base in range(12):
        words = [f"b{base}w{rng.randrange(400)}" for _ in range(rng.choice([3, 10, 40, 120, 300]))]
        for _ in range(15):
            words = list(words)
            for _ in range(rng.choice([0, 1, 2])):
                words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(words)))
    rng.shuffle(rows)
    found = near_groups(spark.createDataFrame(rows, "doc_id long, text string"), n, percent, block=20)
    assert sorted(map(tuple, found.collect())) == _expected(rows, n, percent)


@pytest.mark.parametrize("percent", [80, 90])
def test_near_sets_of_any_size_share_a_part(percent):
    rng = np.random.default_rng(4)
    for size in [*range(5, 60), *range(60, 3000, 97), 20_000]:
        union = rng.integers(0, 2**63, size).astype(np.uint64)
        spare = size - -(-size * percent // 100)
        for cut in {0, spare // 2, spare}:  # the sets lose cut and spare - cut members that the other has
            a, b = union[cut:], union[:size - (spare - cut)]
            assert np.array_equal(a, b) or np.isin(part_keys(a, percent), part_keys(b, percent)).any()


def test_odd_rows(docs, no_docs):
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert sorted(map(tuple, near_groups(docs).collect())) == _expected(rows)
    assert near_groups(no_docs).count() == 0
