import random
import re
from collections import Counter

from runnel.llm.quality_rules import clean_lines, failing_line, measure

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _counts(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(runs)
    repeated = {i + k for i, r in enumerate(runs) if times[r] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))


def test_counts_equal_plain_ones(spark, docs, no_docs):
    rng = random.Random(6)
    texts = [" ".join(rng.choices("abcd", k=n)) for n in (4, 5, 6, 30, 300)] + [("a b c d e f\n" * 80) + "|x| 😀"]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "i long, t string"))
    for r in measure(rows).collect():
        v = r["verdict"]
        counts = _counts(r["text"])
        assert tuple(v)[:5] == counts
        assert v["base_failed"] == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (v["base_failed"] and v["kept"])
    assert measure(no_docs).count() == 0


def test_documents_that_lose_too_much_are_rejected(spark):
    prose = "A plain sentence that says something in quite ordinary words, and then ends."
    frame = "Home | News | Sport | About\nClick here to subscribe to our list of news and offers, and read more"
    other = "Another one follows it, with different words, so that nothing here is said a second time."
    rows = spark.createDataFrame([(1, f"{frame}\n{prose}\n{other}"), (2, f"{frame}\n{frame[::-1]}\nA b c.\n{frame.lower()}")],
                                 "doc_id long, text string")
    found = measure(rows).withColumn("text", clean_lines(rows["text"])).orderBy("doc_id").collect()
    assert [r["verdict"]["kept"] for r in found] == [True, False]
    assert found[0]["text"] == f"{prose}\n{other}"


def test_menu_entries_and_long_boilerplate_fail(spark):
    menu = "\n".join("Home News Sport Weather Travel Food Health Science Games Contact".split())
    notice = "By using this site you accept our cookie policy and our terms of use and may sign in or sign up. " * 4
    story = "They clicked on the link to read more, and then the whole family sat down and talked about it. " + (
        "Nobody in the house had expected such a long and quiet evening, with so many stories told by the fire. " * 3)
    lines = spark.createDataFrame([(menu.split("\n")[0],), (notice,), (story,), ("",), ("He left.",)], "line string")
    assert [r[0] for r in lines.select(failing_line(lines["line"])).collect()] == [True, True, False, False, False]
    assert not measure(spark.createDataFrame([(menu,)], "text string")).first()["verdict"]["kept"]
