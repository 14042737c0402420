"""How filters of a corpus interact: what each removes, alone and after others.

A document is described by the set of filters that it fails.  Which documents
a filter removes depends only on the set of filters applied before it, so all
orders of applying them are paths through the lattice of these sets.  Counting
the paths that reach and leave each set gives the number of orders that use
each edge; an edge's removals times that number, summed, is the filter's
Shapley value (times the number of orders).  The steps of every order are read
from the same edges.  Spark reduces the documents to one count per part and
set of failures; everything after works on these counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runnel.llm.common import WORD_GAP, read, stored

#: The corpus filters: few words, repetitive words, many capitals, symbols, copy of an earlier document.
CORPUS_FILTERS = "ABCDE"


def lattice_edges(n: int) -> list[tuple[int, int, int]]:
    """Every edge as (filters applied before, as bits; the filter applied; number of orders that use it)."""
    size = 1 << n
    reach, leave = [1] + [0] * (size - 1), [0] * (size - 1) + [1]
    for state in range(size):
        for f in range(n):
            if not state >> f & 1:
                reach[state | 1 << f] += reach[state]
    for state in reversed(range(size - 1)):
        leave[state] = sum(leave[state | 1 << f] for f in range(n) if not state >> f & 1)
    return [(state, f, reach[state] * leave[state | 1 << f])
            for state in range(size) for f in range(n) if not state >> f & 1]


def audit(failures: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Every step of every order of ``filters``, per part.

    ``failures`` has one row per document: ``part``, a boolean column for each
    filter (true: fails it; null counts as false), ``good`` and ``toxic``.
    The number of orders is the factorial of the number of filters, so more
    than seven are refused.  Returns ``part``, ``filter_order``, ``step`` (from
    1), and for the step's filter: ``kept``, ``removed``, ``redundant`` (fail
    it, but an earlier one removed them), ``unique_fails`` (fail only it),
    ``good_lost``, ``toxic_lost`` and ``shapley`` (its removals summed over all
    orders).  A part without documents has no rows; null parts form one part.
    """
    n = len(filters)
    if not 0 < n <= 7:
        raise ValueError("between one and seven filters can be compared")
    spark = failures.sparkSession
    edges = lattice_edges(n)
    # What a document with each set of failures counts as at each edge: at most 128 * 448 rows.
    roles = [(fails, state, f, int(not fails & (state | 1 << f)), int(fails >> f & 1 and not fails & state),
              int(fails >> f & 1 and bool(fails & state)), int(fails == 1 << f))
             for fails in range(1 << n) for state, f, _ in edges]
    roles = spark.createDataFrame(roles, "fails int, state int, filter int, kept int, removed int, redundant int, alone int")
    steps = []
    for order in permutations(range(n)):
        state = 0
        for step, f in enumerate(order, 1):
            steps.append(("".join(filters[x] for x in order), step, state, f))
            state |= 1 << f
    steps = spark.createDataFrame(steps, "filter_order string, step int, state int, filter int")
    uses = spark.createDataFrame(edges, "state int, filter int, orders long")

    fails = sum((F.when(F.col(name), 1 << i).otherwise(0) for i, name in enumerate(filters)), F.lit(0))
    groups = failures.select("part", fails.cast("int").alias("fails"), "good", "toxic").groupBy("part", "fails").agg(
        F.count("*").alias("n"), F.count_if("good").alias("n_good"), F.count_if("toxic").alias("n_toxic"))
    at_edge = groups.join(F.broadcast(roles), "fails").groupBy("part", "state", "filter").agg(
        *(F.sum(F.col("n") * F.col(role)).alias(name) for role, name in
          (("kept", "kept"), ("removed", "removed"), ("redundant", "redundant"), ("alone", "unique_fails"))),
        F.sum(F.col("n_good") * F.col("removed")).alias("good_lost"),
        F.sum(F.col("n_toxic") * F.col("removed")).alias("toxic_lost"))
    weighed = at_edge.join(F.broadcast(uses), ["state", "filter"]).withColumn(
        "shapley", F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "filter")))
    return weighed.join(F.broadcast(steps), ["state", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        "shapley")


def corpus_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which of the corpus filters each document fails, with its source as ``part`` and its labels.

    ``A``: under 200 words; ``B``: fewer than half of the words are distinct;
    ``C``: more than 2 % of the characters are capitals A-Z; ``D``: holds one
    of ``[#$%&*|]``; ``E``: the text equals that of a document with a smaller
    ``doc_id``.  Null texts are empty, a null id has no smaller one, and a null
    source is the empty part.  A document counts as good or toxic if any row of
    ``labels`` for its id says so.
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text")).withColumn(
        "words", F.array_remove(F.split("text", WORD_GAP), ""))
    n_words = F.size("words")
    flags = stored(words.select(
        "doc_id", "part", F.unhex(F.sha2(F.encode("text", "UTF-8"), 256)).alias("digest"),
        (n_words < 200).alias("A"), (100 * F.size(F.array_distinct("words")) < 50 * n_words).alias("B"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > 2 * F.length("text")).alias("C"),
        F.col("text").rlike(r"[#$%&*|]").alias("D")), "filter-failures")
    # The first document of each text; joined by id, so that no text with very many copies meets in one task.
    firsts = flags.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    labels = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return flags.join(firsts, ["doc_id", "digest"], "left").join(labels, "doc_id", "left").select(
        "part", "A", "B", "C", "D", (F.col("doc_id").isNotNull() & F.col("first").isNull()).alias("E"), "good", "toxic")


def audit_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Audit the corpus filters over all documents, per source."""
    docs = read(spark, root, "documents", ["doc_id", "source", "text"])
    return audit(corpus_failures(docs, read(spark, root, "labels", ["doc_id", "quality", "toxic"])), CORPUS_FILTERS)
