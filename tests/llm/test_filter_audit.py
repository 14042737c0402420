import random
from itertools import permutations

from runnel.llm.filter_audit import CORPUS_FILTERS, audit, audit_corpus, corpus_failures, lattice_edges


def _replay(docs, filters):
    """Apply every order of the filters to the documents, one filter after the other."""
    rows = {}
    for part in {d["part"] for d in docs}:
        mine, total = [d for d in docs if d["part"] == part], dict.fromkeys(filters, 0)
        for order in permutations(filters):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [d for d in left if d[f]]
                kept = [d for d in left if not d[f]]
                total[f] += len(gone)
                rows[part, "".join(order), step] = [
                    len(kept), len(gone), sum(d[f] for d in mine) - len(gone),
                    sum(d[f] and sum(d[x] for x in filters) == 1 for d in mine),
                    sum(bool(d["good"]) for d in gone), sum(bool(d["toxic"]) for d in gone)]
                left = kept
        for (p, order, step), values in rows.items():
            if p == part:
                values.append(total[order[step - 1]])
    return rows


def _rows(found):
    return {(r["part"], r["filter_order"], r["step"]): list(r)[3:] for r in found.collect()}


def test_equals_applying_every_order(spark):
    rng = random.Random(3)
    docs = [{"part": rng.choice(["x", "y", ""]), **{f: rng.random() < 0.4 for f in "PQRS"},
             "good": rng.choice([True, False, None]), "toxic": rng.random() < 0.2} for _ in range(300)]
    schema = "part string, P boolean, Q boolean, R boolean, S boolean, good boolean, toxic boolean"
    assert _rows(audit(spark.createDataFrame(docs, schema), "PQRS")) == _replay(docs, "PQRS")


def test_every_order_passes_each_level_once():
    for n in (1, 3, 5):
        for level in range(n):
            orders = sum(uses for state, _, uses in lattice_edges(n) if state.bit_count() == level)
            assert orders == len(list(permutations(range(n))))


def test_corpus_filters_on_odd_rows(spark, docs, no_docs):
    labels = spark.createDataFrame([(1, 1, None), (1, 0, 1), (2, None, 0)], "doc_id long, quality int, toxic int")
    long = " ".join(f"w{i}" for i in range(200))
    # Made up for the test: each text fails the filters that its row names.
    rows = [(1, long, ""), (2, long + " $", "D"), (3, long, "E"), (4, "a b\x0bc", "A"), (5, "a " * 300, "B"),
            (6, long + " " + "A" * 20 + " Ä", "C"), (7, None, "A"), (8, "", "AE"), (9, "a\u00a0a a a", "A")]
    made = spark.createDataFrame([(i, t, None if i % 2 else "s") for i, t, _ in rows], "doc_id long, text string, source string")
    found = corpus_failures(made, labels).collect()
    assert sorted("".join(f for f in CORPUS_FILTERS if r[f]) for r in found) == sorted(x for _, _, x in rows)
    assert {r["part"] for r in found} == {"", "s"} and sum(bool(r["good"]) for r in found) == 1
    assert corpus_failures(docs.withColumn("source", docs["key"]), labels).count() == docs.count()
    assert audit(corpus_failures(no_docs.withColumn("source", docs["key"]), labels), CORPUS_FILTERS).count() == 0


def test_whole_table_against_a_replay(spark, small_root):
    texts = spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "text", "source").collect()
    labels = {r["doc_id"]: r for r in spark.read.parquet(f"{small_root}/labels.parquet").collect()}
    first, docs = {}, []
    for r in sorted(texts, key=lambda r: r["doc_id"]):
        text = r["text"] or ""
        words = text.encode().split()
        label = labels.get(r["doc_id"])
        docs.append({"part": r["source"] or "", "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                     "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": any(c in "#$%&*|" for c in text),
                     "E": first.setdefault(text, r["doc_id"]) < r["doc_id"],
                     "good": label and label["quality"] == 1, "toxic": label and label["toxic"] == 1})
    assert _rows(audit_corpus(spark, small_root)) == _replay(docs, "ABCDE")
