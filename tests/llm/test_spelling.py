import random
from itertools import combinations

from runnel.llm.spelling import count_words, spelling_variants


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _plain(counts):
    """Every word compared with every other."""
    near = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if _near(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def test_equals_comparing_every_pair(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abé÷") for _ in range(rng.randrange(1, 8))) for _ in range(400)}
    words |= {"x" * n for n in (3, 63, 64, 65, 66, 5000, 5001)} | {"x" * 64 + "y", "\U0001F600x", "x\U0001F600"}
    counts = {w: rng.choice([3, 3, 6, 7, 12, 30, 100, 1000]) for w in words}
    found = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {tuple(r) for r in found.collect()} == _plain(counts)


def test_counts_words_of_odd_texts(spark, docs, no_docs):
    rows = [(1, "Größe größe GRÖßE naïve×x abcd"), (2, None), (3, ""), (4, "größe " * 3000), (4, "naïve×X,NAïVE×x")]
    found = count_words(spark.createDataFrame(rows, "doc_id long, text string"))
    # Only A-Z change case, so the word in capitals stays apart.
    assert {tuple(r) for r in found.collect()} == {("größe", 3002), ("naïve×x", 3)}
    assert spelling_variants(count_words(docs)).where("word = 'brown'").first()["n"] == 6
    assert spelling_variants(count_words(no_docs)).count() == 0
