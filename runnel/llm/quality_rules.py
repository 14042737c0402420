"""Judge documents by rules on their lines first, then on the whole text.

Each line is tested for missing punctuation, navigation and boilerplate.
Lines that fail are taken out, and a document that loses too much of its
text that way is rejected.  Counts over the whole text reject documents that
are very short or repeat themselves.  All of it is SQL functions within one
row, so a document of any length or a corpus of any skew needs no shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.common import WORD_GAP, bind, read

#: Phrases that mark a line as part of a page's frame: notices, forms and links.
BOILERPLATE = ("lorem ipsum", "javascript", "cookie policy", "privacy policy", "terms of use", "terms of service",
               "all rights reserved", "sign in", "sign up", "log in", "subscribe to", "click here", "read more",
               "share this", "skip to content")
#: Characters that separate the entries of menus and tables.
SEPARATORS = "|•»›>"
#: Marks with which a sentence, a quotation or an item of a list ends.
CLOSING = ".!?:;,…。！？؟।\"'”’»)]"
#: Symbols that prose rarely holds.
SYMBOLS = "#*$%&|<>"


def words_of(text: Column) -> Column:
    """The words of a text, which white space separates; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")


def count_of(text: Column, characters: str) -> Column:
    """How many of ``characters`` a text holds."""
    return F.size(F.split(text, "[" + re.escape(characters) + "]", -1)) - 1


def failing_line(line: Column) -> Column:
    """Whether a line is navigation, boilerplate or mostly symbols rather than prose.

    A line below 60 characters needs a closing mark at its end.  Navigation has
    a separator for every fifteen characters, a line of symbols one for every
    ten, shouting an exclamation or question mark for every twelve, and
    boilerplate one of its phrases for every two hundred.  An empty line never
    fails.
    """
    length = F.length(line)
    navigation = count_of(line, SEPARATORS) * 15 > length
    no_prose = (count_of(line, SYMBOLS + "{}[]\\^~=_") * 10 > length) | (count_of(line, "!?") * 12 > length)
    # The three tests above can only hold for a line with many marks in all, so one count spares most lines the rest.
    marked = count_of(line, SEPARATORS + SYMBOLS + "{}[]\\^~=_!?") * 15 > length
    phrases = "|".join(BOILERPLATE)
    boilerplate = F.lower(line).rlike(phrases) & ((F.size(F.split(F.lower(line), phrases, -1)) - 1) * 200 > length)
    unclosed = (length < 60) & ~line.rlike("[" + re.escape(CLOSING) + "]\\s*$")
    return (length > 0) & (unclosed | (marked & (navigation | no_prose)) | boilerplate)


def measure(docs: DataFrame, most_lost: float = 0.5) -> DataFrame:
    """``docs`` with the struct ``verdict``: counts over ``text`` and whether it passes.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` count over the whole text; the last counts words in runs
    of five that the text holds elsewhere too, compared by 64-bit hashes.
    ``base_failed`` is true below ten words or if more than a fifth of the
    words are such repeats.  ``kept`` is true if that is not so and failing
    lines hold at most ``most_lost`` of the characters.  A null text counts as
    empty, so it is not kept.  All rows and columns stay; a column named
    ``verdict`` is replaced.
    """
    run, text = 5, F.coalesce(F.col("verdict.text"), F.lit(""))
    starts = F.sequence(F.lit(0), F.size("verdict.hashes") - run)
    run_hash = lambda i: F.xxhash64(*[F.get(F.col("verdict.hashes"), i + k) for k in range(run)])
    same = lambda s, k, x: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
    runs = F.col("verdict.runs")
    twice = bind(F.sort_array(runs), lambda s: F.array_distinct(F.filter(s, lambda h, k: F.get(s, k + 1) == h)))
    # Where the repeated runs start, in order: a few are looked up one by one, many are found side by side once sorted.
    looked_up = lambda few: F.filter(F.transform(runs, lambda h, i: F.when(F.array_contains(few, h), i)),
                                     lambda i: i.isNotNull())
    placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    side_by_side = bind(placed, lambda s: F.sort_array(F.transform(
        F.filter(s, lambda x, k: same(s, k - 1, x) | same(s, k + 1, x)), lambda x: x["i"])))
    repeats = bind(twice, lambda few: F.when(F.size(few) <= 50, looked_up(few)).otherwise(side_by_side))
    # Each repeated run adds its words up to the next one's start.
    covered = bind(repeats, lambda at: F.aggregate(
        F.transform(at, lambda i, k: F.least(F.lit(run), F.coalesce(F.get(at, k + 1) - i, F.lit(run)))),
        F.lit(0), lambda total, n: total + n))
    lines = F.split(text, "\n")
    worded = F.filter(lines, lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    lost = F.aggregate(F.filter(lines, failing_line), F.lit(0), lambda n, line: n + F.length(line))
    found = (docs.withColumn("verdict", F.struct("text", words_of(F.col("text")).alias("words")))
             .withColumn("verdict", F.struct("verdict.text", F.size("verdict.words").alias("n_words"),
                                             F.transform("verdict.words", lambda w: F.xxhash64(w)).alias("hashes")))
             .withColumn("verdict", F.struct("verdict.text", "verdict.n_words", F.when(
                 F.col("verdict.n_words") >= run, F.transform(starts, run_hash)).alias("runs")))
             .withColumn("verdict", F.struct(
                 F.col("verdict.n_words").cast("long").alias("n_words"),
                 F.length(F.regexp_replace(text, WORD_GAP, "")).cast("long").alias("word_chars"),
                 count_of(text, SYMBOLS).cast("long").alias("n_symbols"),
                 (F.size(worded) - F.size(F.array_distinct(worded))).cast("long").alias("n_dup_lines"),
                 F.when(F.size(F.array_distinct(runs)) < F.size(runs), covered).otherwise(0).cast("long")
                 .alias("n_repeat_words"), (lost <= most_lost * F.length(text)).alias("lines_pass"))))
    v = F.col("verdict")
    failed = (v["n_words"] < 10) | (100 * v["n_repeat_words"] > 20 * v["n_words"])
    counts = [v[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return found.withColumn("verdict", F.struct(
        *counts, failed.alias("base_failed"), (~failed & v["lines_pass"]).alias("kept")))


def clean_lines(text: Column) -> Column:
    """``text`` without its failing lines; null stays null."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda line: ~failing_line(line)), "\n")


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts over every document, and whether its lines and its text pass."""
    docs = read(spark, root, "documents", ["doc_id", "text"])
    return measure(docs).select("doc_id", "verdict.*")
