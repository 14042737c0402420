"""Tell toxic texts apart with a chain of linear models, one per category.

The categories are predicted one after the other.  Each model sees which
telling beginnings of words a text holds, so that it knows a word in all its
forms, and the probabilities of the categories before it.
While training, those probabilities come from models that have not seen the
text (out-of-fold), so that a later model learns how far to trust an earlier
one on new texts.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.common import labelled_sample, read
from runnel.session import checkpointed, ship_package

WORD = re.compile(r"[^\W\d_]{2,}")
#: Words that tell which kind of toxicity a labelled text has; texts are labelled toxic or not, without a kind.
INSULTS = ("idiot", "moron", "loser", "clown", "stupid")
CONTEMPT = ("trash", "scum", "worthless", "pathetic", "disgusting")
CHAIN = ("insult", "contempt", "toxic")
#: Texts with at least this probability are toxic: a missed one costs more than a clean one that is dropped.
THRESHOLD = 0.2
#: Letters of the beginnings of words that can be telling; a shorter word is its own beginning.
LETTERS = range(3, 9)
#: Words whose telling beginnings a model remembers before it starts anew.
REMEMBERED_WORDS = 100_000
#: Texts whose words are held at once; Arrow batches may be much larger.
SLICE = 250


def words_in(text: str | None) -> set[str]:
    """The distinct words of a text in lower case; none for a null text."""
    return set(WORD.findall(text.lower())) if text else set()


def beginnings(words: set[str]) -> set[str]:
    return {w[:n] for w in words for n in LETTERS}


def fit_linear(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression, the last one its constant, by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - penalty * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
    return weights


def predict_linear(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))


def sketch(words: set[str], hashes: int = 24, seed: int = 5) -> list[int]:
    """Keys of which texts with nearly the same words share most, and others hardly any."""
    if not words:
        return []
    mixed = np.random.default_rng(seed).integers(1, 2**61, hashes, dtype=np.uint64) | np.uint64(1)
    values = np.array([zlib.crc32(w.encode("utf-8", "replace")) + 1 for w in words], np.uint64)
    values = values * np.uint64(0x9E3779B97F4A7C15)
    least = ((values ^ (values >> np.uint64(29)))[:, None] * mixed).min(axis=0)
    return [hash((i, int(least[i]), int(least[i + 1]))) for i in range(0, hashes, 2)]


def without_copies(sketches: list[list[int]]) -> list[int]:
    """Positions of texts that share at most two keys of their sketches with those before them.

    A text copied many times would otherwise make all of its words look telling.
    """
    seen: set[int] = set()
    kept = []
    for at, keys in enumerate(sketches):
        if len(seen.intersection(keys)) <= 2:
            seen.update(keys)
            kept.append(at)
    return kept


@dataclass
class ToxicityChain:
    """Telling beginnings of words and, for each category in turn, the weights of its model."""
    vocabulary: dict[str, int]
    weights: dict[str, np.ndarray] = field(default_factory=dict)
    known: set[str] = field(default_factory=set)
    telling: dict[str, list[int]] = field(default_factory=dict)

    def _presence(self, words: list[set[str]]) -> np.ndarray:
        x = np.zeros((len(words), len(self.vocabulary)))
        for row, own in enumerate(words):
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()
                self.telling.clear()
            new = own - self.known
            self.known |= new
            for w in new:
                if found := beginnings({w}) & self.vocabulary.keys():
                    self.telling[w] = [self.vocabulary[b] for b in found]
            for w in own & self.telling.keys():
                x[row, self.telling[w]] = 1
        return x

    @classmethod
    def fit(cls, vocabulary: list[str], found: list[list[int]], labels: dict[str, np.ndarray],
            folds: int = 5) -> ToxicityChain:
        """Learn the categories of ``labels`` in their order.

        ``found`` holds for each text the places in ``vocabulary`` of the
        beginnings that its words have.
        """
        chain, n = cls({w: i for i, w in enumerate(vocabulary)}), len(found)
        x, fold = np.zeros((n, len(vocabulary))), np.arange(n) % folds
        for row, own in enumerate(found):
            x[row, own] = 1
        for name, y in labels.items():
            if n <= folds:  # too few texts to hold any out
                chain.weights[name] = np.zeros(x.shape[1] + 1)
                chain.weights[name][-1] = -30
                x = np.hstack([x, np.zeros((n, 1))])
                continue
            chain.weights[name] = fit_linear(x, y)
            held_out = np.empty(n)
            for k in range(folds):
                held_out[fold == k] = predict_linear(x[fold == k], fit_linear(x[fold != k], y[fold != k]))
            x = np.hstack([x, held_out[:, None]])
        return chain

    def predict(self, texts) -> pd.DataFrame:
        """Probability of each category for each text."""
        rated, texts = [np.empty((0, len(self.weights)))], list(texts)
        for at in range(0, len(texts), SLICE):
            x = self._presence([words_in(t) for t in texts[at:at + SLICE]])
            for weights in self.weights.values():
                x = np.hstack([x, predict_linear(x, weights)[:, None]])
            rated.append(x[:, len(self.vocabulary):])
        return pd.DataFrame(np.concatenate(rated), columns=list(self.weights))


def telling_beginnings(texts: DataFrame, most: int = 300, least_texts: int = 4,
                       least_difference: float = 20) -> list[str]:
    """Beginnings of words whose presence differs most between toxic and other texts.

    ``texts`` has ``toxic`` and ``words``, each text's distinct words.  A
    beginning is in at least ``least_texts`` texts and has a chi-squared
    statistic of at least ``least_difference``; none is the beginning of another.
    """
    n, n1 = texts.agg(F.count("*"), F.sum("toxic")).first()
    if not n1 or n1 == n:
        return []
    begun = F.array_distinct(F.flatten(F.transform("words", lambda w: F.array(*[F.substring(w, 1, k) for k in LETTERS]))))
    counts = (texts.select("toxic", F.explode(begun).alias("start")).groupBy("start")
              .agg(F.count("*").alias("texts"), F.sum("toxic").alias("hits")).where(F.col("texts") >= least_texts))
    expected = F.col("texts") * F.lit(n1 / n)
    spread = expected * F.lit(1 - n1 / n) * (1 - F.col("texts") / n) + 1e-9
    scored = counts.withColumn("difference", (F.col("hits") - expected) ** 2 / spread)
    best = scored.where(F.col("difference") >= least_difference).orderBy(
        F.desc("difference"), F.desc(F.length("start")), "start").limit(50 * most)
    chosen: list[str] = []
    for row in best.collect():
        if len(chosen) < most and not any(row["start"].startswith(c) or c.startswith(row["start"]) for c in chosen):
            chosen.append(row["start"])
    return chosen


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 8000) -> ToxicityChain:
    """Fit the chain on at most ``rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with nulls are left
    out.  Toxic texts count as insults or as contempt by the words they hold.
    With no labelled text, nothing is toxic.
    """
    ship_package(docs.sparkSession)

    @F.udf("words array<string>, sketch array<long>")
    def describe(text):
        words = words_in(text)
        return sorted(words), sketch(words)

    found = checkpointed(labelled_sample(docs, labels.select("doc_id", "toxic"), rows)
                         .select("doc_id", "toxic", describe("text").alias("x")).select("doc_id", "toxic", "x.*"))
    sketches = found.select("doc_id", "sketch").orderBy("doc_id").collect()
    kept = [(sketches[i]["doc_id"],) for i in without_copies([r["sketch"] for r in sketches])]
    ids = docs.sparkSession.createDataFrame(kept, "doc_id long").distinct()
    texts = found.drop("sketch").join(F.broadcast(ids), "doc_id")
    chain = ToxicityChain({w: i for i, w in enumerate(telling_beginnings(texts))})

    @F.udf("array<int>")
    def places(words):
        return sorted({chain.vocabulary[b] for b in beginnings(set(words)) & chain.vocabulary.keys()})

    holds = lambda terms: (F.arrays_overlap("words", F.array(*map(F.lit, terms))) & (F.col("toxic") > 0)).cast("int")
    rows = texts.select("doc_id", holds(INSULTS).alias("insult"), holds(CONTEMPT).alias("contempt"), "toxic",
                        places("words").alias("places")).orderBy("doc_id").collect()
    return ToxicityChain.fit(list(chain.vocabulary), [r["places"] for r in rows],
                             {name: np.array([float(r[name]) for r in rows]) for name in CHAIN})


def toxicity(text: Column, chain: ToxicityChain) -> Column:
    """A struct with the probability of each category; a null text counts as empty."""
    @F.pandas_udf(", ".join(f"{name} double" for name in chain.weights))
    def score(texts: pd.Series) -> pd.DataFrame:
        return chain.predict(texts)

    return score(text)


def rate_documents(spark: SparkSession, root: str, threshold: float = THRESHOLD) -> DataFrame:
    """The probability of each category for every document, and whether it ``is_toxic``."""
    docs = read(spark, root, "documents", ["doc_id", "text"])
    chain = learn_toxicity(docs, read(spark, root, "labels", ["doc_id", "toxic"]))
    scored = docs.select("doc_id", toxicity(F.col("text"), chain).alias("p")).select("doc_id", "p.*")
    return scored.withColumn("is_toxic", F.col("toxic") >= threshold)
