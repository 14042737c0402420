import pytest

#: Invented texts for the tests: near copies, repeats, marks, several languages, nothing at all.
PROSE = "the quick brown fox jumps over the lazy dog while seven small birds sing in the old green tree near our house"
TEXTS = [
    PROSE, PROSE, PROSE.replace("seven", "eight"), PROSE.upper(), None, "", " \n\t ", "one", "one two",
    f"first line here\n{PROSE}\nfirst line here", "Größe und Maß, naïve café 😀 " * 3, "word " * 3000, "| menu | home | about |\n# # #",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, one of them twice, with more columns whose names the operators use themselves."""
    rows = [(i, t, "k", 1, 2, "x") for i, t in enumerate(TEXTS)] + [(0, PROSE, "k", 1, 2, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, rank int, component int, words string")


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)
