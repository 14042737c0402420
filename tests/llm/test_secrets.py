import hashlib
import random
import string

from pyspark.sql import functions as F

from runnel.llm.secrets import StringModel, known_spans, learn_strings, redact, scan_documents, secret_spans, transitions

# All credentials here are made up for the tests.
KEY = "AKIA" + "ABCDEFGH12345678"


def test_known_forms():
    text = f'😀 API_KEY = "abc12345" token:short {KEY} {"0a" * 16} PassWord: {"f" * 40}'
    found = sorted((text[a:b], kind) for kind, a, b in known_spans(text))
    assert found == sorted([('API_KEY = "abc12345', "assign"), (f"PassWord: {'f' * 40}", "assign"), (KEY, "access"),
                            ("0a" * 16, "hex"), ("f" * 40, "hex")])


def test_random_strings_look_unlike_identifiers():
    rng = random.Random(4)
    draw = lambda: "".join(rng.choices(string.ascii_letters + string.digits, k=32))
    parts = "get set user name value index count table column read write file path open close list of key map".split()
    name = lambda: "_".join(rng.choices(parts, k=6))
    model = StringModel(transitions(draw() for _ in range(500)), transitions(name() for _ in range(500)))
    assert sum(model.score(draw()) > 0.7 for _ in range(200)) > 190
    assert sum(model.score(name()) > 0.7 for _ in range(200)) < 5


def test_redact_masks_every_span_and_keeps_odd_rows(spark, docs, no_docs):
    rows = docs.union(spark.createDataFrame([(99, f"a {KEY} b secret=abcdefgh1", "k", 1, 2, "x")], docs.schema))
    found = {r["doc_id"]: r["text"] for r in redact(rows).collect()}
    assert found.pop(99) == "a [SECRET] b [SECRET]"
    assert found == {r["doc_id"]: r["text"] for r in docs.collect()}
    assert no_docs.select(secret_spans(F.col("text"), learn_strings(no_docs))).count() == 0


def _run_end(text, at, characters):
    while at < len(text) and text[at] in characters:
        at += 1
    return at


def _plain_scan(text):
    """The known forms, found by walking through the text."""
    found, letters = [], string.ascii_letters + string.digits
    for kind, characters, least in (("access", string.ascii_uppercase + string.digits, 16), ("hex", "0123456789abcdef", 32)):
        at = 0
        while at < len(text):
            end = _run_end(text, at, characters) if kind == "hex" or text.startswith("AKIA", at) else at
            if end - at >= least:
                found.append((at, "assign access hex".split().index(kind), kind, end))
            at = max(end, at + 1)
    at = 0
    while at < len(text):
        end = at
        for name in ("password", "passwd", "secret", "token", "apikey", "api_key"):
            if text[at:at + len(name)].lower() == name:
                k = at + len(name)
                k += text[k:k + 1] in ("'", '"') and k < len(text)
                k = _run_end(text, k, " ")
                if text[k:k + 1] in (":", "=") and k < len(text):
                    k = _run_end(text, k + 1, " ")
                    k += text[k:k + 1] in ("'", '"') and k < len(text)
                    end = _run_end(text, k, letters + "+/_.=-")
                    end = end if end > k else at
                    if end - k >= 8:
                        found.append((at, 0, "assign", end))
        at = max(end, at + 1)
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


def test_columns_equal_a_plain_scan(spark, scratch):
    rng = random.Random(8)
    bits = ["password", "Token", "API_key", " ", " ", ":", "=", '"', "\n", "😀", KEY, "0a" * 16, "f" * 31, "abc", "12345678", "AKIA"]
    texts = [None, "", *("".join(rng.choices(bits, k=rng.randrange(40))) for _ in range(400))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = scan_documents(spark, scratch).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = _plain_scan(texts[r["doc_id"]] or "")
        listed = [f"{k}:{a}:{b}" for k, a, b in spans]
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(k == x for k, *_ in spans) for x in ("assign", "access", "hex")]
        assert r["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [s for s in r["spans"].split(",") if s and not s.startswith("markov")] == listed
