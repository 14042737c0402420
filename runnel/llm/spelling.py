"""Group the words of a corpus that differ by one letter, and find the form each is a variant of.

Comparing every word with every other is out of the question, and writing all
possible edits of every word to a join would shuffle hundreds of rows a word.
Instead, the vocabulary is put into Bloom filters, one for each word length,
small enough to broadcast.  Each word's edits are made up as hashes and looked
up there; only those that a filter knows are sent to an exact join with the
vocabulary, which removes the filters' false positives.  The filters have a
fixed greatest size: beyond it they let more edits through, and the results
stay the same.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.llm.common import stored
from runnel.session import scratch_path, ship_package

#: Letters that words consist of: Latin ones, and the range of accented ones (with two signs in it).
LETTERS = "A-Za-zÀ-ÿ"
#: Words of this length and above share a filter.
LONGEST = 64
#: Words per 64-bit block of a filter, and the most blocks that all filters have together (32 MB).
WORDS_PER_BLOCK, MOST_BLOCKS, LEAST_BLOCKS = 4, 1 << 22, 1 << 10
#: Letters per step of the edit search.
STEP = 1 << 18
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def count_words(docs: DataFrame, min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """How often each word occurs in ``text``, as ``word`` and ``n``.

    Words are maximal runs of ``LETTERS`` with A-Z in lower case; those with
    fewer than ``min_chars`` code points or ``min_count`` occurrences are left
    out.  Null texts have no words.
    """
    ship_package(docs.sparkSession)
    run = re.compile(f"[{LETTERS}]{{{min_chars},}}")  # a run is matched whole, as matches are greedy

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch["text"].dropna():
                found.update(run.findall(text.encode().lower().decode()))
            yield pd.DataFrame({"word": pd.Series(list(found), dtype=object), "n": np.array(list(found.values()), np.int64)})

    counts = docs.select("text").mapInPandas(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> np.ndarray:
    powers = np.full(n, BASE, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers)


def _by_length(words: list[str]) -> Iterator[tuple[list[str], np.ndarray]]:
    """Words of equal length, a bounded number at a time, with their code points as a matrix."""
    groups: dict[int, list[str]] = {}
    for word in words:
        if word:
            groups.setdefault(len(word), []).append(word)
    for length, group in groups.items():
        rows = max(1, STEP // length)
        for at in range(0, len(group), rows):
            part = group[at:at + rows]
            yield part, np.frombuffer("".join(part).encode("utf-32-le"), np.uint32).reshape(-1, length)


class WordFilters:
    """Bloom filters over word hashes, one per word length; each word sets four bits of one 64-bit block."""

    def __init__(self, per_length: dict[int, int]):
        """``per_length`` is the number of words of each length, up to ``LONGEST``."""
        wanted = {k: max(LEAST_BLOCKS, n // WORDS_PER_BLOCK) for k, n in sorted(per_length.items())}
        shrink = min(1.0, MOST_BLOCKS / max(1, sum(wanted.values())))
        self.shards, start = {}, 0
        for length, blocks in wanted.items():
            size = max(1, int(blocks * shrink))
            self.shards[length] = (start, size)
            start += size
        self.blocks = np.zeros(start, np.uint64)

    def places(self, length: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block of each hash, and the bits it sets there."""
        start, size = self.shards[min(length, LONGEST)]
        mixed, one, low = _mix(hashes), np.uint64(1), np.uint64(63)
        bits = (one << (mixed & low)) | (one << (mixed >> np.uint64(6) & low)) \
            | (one << (mixed >> np.uint64(12) & low)) | (one << (mixed >> np.uint64(18) & low))
        return start + (mixed >> np.uint64(24)).astype(np.int64) % size, bits

    def may_hold(self, length: int, hashes: np.ndarray) -> np.ndarray:
        if min(length, LONGEST) not in self.shards:
            return np.zeros(hashes.shape, bool)
        at, bits = self.places(length, hashes)
        return (self.blocks[at] & bits) == bits


def _hashed(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each letter's share of the hash of its word; a word's hash is the sum.  Also the powers by position."""
    powers = _powers(codes.shape[1])
    return _mix(codes.astype(np.uint64) + np.uint64(1)) * powers, powers


def build_filters(vocabulary: DataFrame) -> WordFilters:
    """Filters of all ``word``s; Spark merges the bits, and only the filters reach the driver."""
    lengths = vocabulary.groupBy(F.least(F.length("word"), F.lit(LONGEST)).alias("k")).count().collect()
    filters = WordFilters({r["k"]: r["count"] for r in lengths if r["k"]})

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for words, codes in _by_length(batch["word"].tolist()):
                at, bits = filters.places(codes.shape[1], _hashed(codes)[0].sum(1, dtype=np.uint64))
                yield pd.DataFrame({"block": at, "bits": bits.view(np.int64)})

    blocks = vocabulary.select("word").mapInPandas(place, "block long, bits long").groupBy("block").agg(
        F.bit_or("bits").alias("bits")).toPandas()
    filters.blocks[blocks["block"].to_numpy(np.int64)] = blocks["bits"].to_numpy(np.int64).view(np.uint64)
    return filters


def _known_edits(words: list[str], codes: np.ndarray, alphabet: list[int], filters: WordFilters) -> Iterator[tuple[int, str]]:
    """Edits that the filters know, as (number of the word, edited word).

    Each pair of near words is found from one of them only: by a deletion from
    the longer, or by a replacement with a later letter.
    """
    shares, powers = _hashed(codes)
    ends = np.cumsum(shares, 1, dtype=np.uint64)
    total, length = ends[:, -1:], codes.shape[1]
    deleted = (ends - shares) + (total - ends) * BASE_INVERSE
    known = filters.may_hold(length - 1, deleted)
    known[:, 1:] &= codes[:, 1:] != codes[:, :-1]  # deleting either of two equal letters gives the same word
    for row, at in zip(*np.nonzero(known)):
        yield row, words[row][:at] + words[row][at + 1:]
    rest = total - shares
    for letter in alphabet:
        later = codes < letter
        hashes = (rest + _mix(np.array([letter + 1], np.uint64)) * powers)[later]
        rows, places = np.nonzero(later)
        hit = filters.may_hold(length, hashes)
        for row, at in zip(rows[hit], places[hit]):
            yield row, words[row][:at] + chr(letter) + words[row][at + 1:]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced code point, each in both directions.

    ``vocabulary`` has distinct ``word``s and ``n``.  Returns ``word``, ``near``
    and the near word's ``near_n``.
    """
    spark = vocabulary.sparkSession
    ship_package(spark)
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("c")).where("c != ''").distinct()
    alphabet = sorted(ord(r["c"]) for r in letters.collect())
    filters = spark.sparkContext.broadcast(build_filters(vocabulary))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n = dict(zip(batch["word"], batch["n"]))
            for words, codes in _by_length(batch["word"].tolist()):
                found = [(words[row], n[words[row]], edit)
                         for row, edit in _known_edits(words, codes, alphabet, filters.value)]
                if found:
                    yield pd.DataFrame(found, columns=["a", "a_n", "b"])

    edits = vocabulary.select("word", "n").mapInPandas(probe, "a string, a_n long, b string")
    pairs = edits.join(vocabulary.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b")
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    return pairs.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each ``word`` leads to, for rows with ``word``, ``form`` and ``top`` (the form has none itself).

    Goes from the last forms down, one level at a time.  A form has a bounded
    number of near words, so no join key has many rows, and as a form is at
    least twice as frequent as its variant, the levels grow with the logarithm
    of the counts.
    """
    spark, path = forms.sparkSession, scratch_path(forms.sparkSession, "spelling-roots")
    level, found = forms.where("top").select("word", F.col("form").alias("root")), 0
    schema = level.schema
    while True:
        level.write.parquet(f"{path}/level={found}")
        level = spark.read.schema(schema).parquet(f"{path}/level={found}")
        if level.isEmpty():
            return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
        level = forms.where("NOT top").select("word", "form").join(
            level.select(F.col("word").alias("form"), "root"), "form").select("word", "root")
        found += 1


def spelling_variants(words: DataFrame) -> DataFrame:
    """The likely standard form of each word.

    ``words`` has distinct, non-null ``word``s and how often each occurs,
    ``n``.  A word's ``form`` is its most frequent near word (on a tie the
    first in code-point order), if that is at least twice as frequent; ``root``
    is where following forms ends, the word itself if it has none.  Also
    returns ``n``, the number of near words ``n_near`` and the form's ``form_n``.
    An empty table gives an empty one.
    """
    vocabulary = stored(words.select("word", "n"), "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    is_variant = -F.col("best.minus_n") >= 2 * F.col("n")
    variants = stored(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_variant, F.col("best.near")).alias("form"), F.when(is_variant, -F.col("best.minus_n")).alias("form_n")),
        "spelling-variants")
    forms = variants.where("form IS NOT NULL").select("word", "form")
    tops = variants.where("form IS NULL").select(F.col("word").alias("form"), F.lit(True).alias("top"))
    forms = stored(forms.join(tops, "form", "left").select("word", "form", F.coalesce("top", F.lit(False)).alias("top")), "spelling-forms")
    return variants.join(_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
