"""Find credentials in texts by known forms and by how random a string looks.

Known forms are assignments to secret-like names, cloud access keys and long
hexadecimal strings.  Other long strings are judged by two character Markov
models, one of random strings and one of ordinary identifiers: a string whose
characters follow each other as in random strings is reported as ``markov``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.common import read
from runnel.session import ship_package

#: The kinds of findings, in the order in which those with one start are listed.
KINDS = ("assign", "access", "hex", "markov")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Strings that the Markov models judge, and also the shorter ones that they learn from.
STRING = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
ORDINARY = re.compile(r"[A-Za-z0-9+/_=-]{6,}")
SPAN = "array<struct<kind:string,start:int,end:int>>"


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the known forms in one text, end exclusive, in code points."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def _codes(string: str) -> np.ndarray:
    return np.frombuffer(string.encode("ascii", "replace"), np.uint8)


def transitions(strings: Iterable[str]) -> np.ndarray:
    """How often each ASCII character comes right after each other one."""
    counts = np.zeros((128, 128), np.int64)
    for string in strings:
        codes = _codes(string)
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    return counts


class StringModel:
    """Log-likelihood ratio per character between random and ordinary strings, from their ``transitions``."""

    def __init__(self, random: np.ndarray, ordinary: np.ndarray, smoothing: float = 0.5):
        self.ratio = self._log_shares(random + smoothing) - self._log_shares(ordinary + smoothing)

    @staticmethod
    def _log_shares(counts: np.ndarray) -> np.ndarray:
        return np.log(counts / counts.sum(axis=1, keepdims=True))

    def score(self, string: str) -> float:
        codes = _codes(string)
        return float(self.ratio[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0


def learn_strings(docs: DataFrame, sample_docs: int = 4000) -> StringModel:
    """Train the two models on strings labelled by the known forms.

    Values of known credentials are the random strings; all other strings of
    the same characters are ordinary.  Each different string of ``sample_docs``
    texts, chosen by a hash of their id, counts once and whole.  Only counts of
    character pairs reach the driver.  Random strings of the whole alphabet are
    added, so that a corpus with few or no known credentials still has a model.
    """
    ship_package(docs.sparkSession)

    @F.udf("array<struct<random:boolean,string:string>>")
    def labelled(text):
        spans = known_spans(text or "")
        found = {(True, (ASSIGN.fullmatch(text[a:b]) or [0, 0, text[a:b]])[2]) for _, a, b in spans}
        clear = list(text or "")
        for _, a, b in spans:
            clear[a:b] = " " * (b - a)
        return sorted(found | {(False, s) for s in ORDINARY.findall("".join(clear))})

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            pairs = np.stack([transitions(frame["string"][frame["random"] == label]) for label in (False, True)]).ravel()
            at = np.flatnonzero(pairs)
            yield pd.DataFrame({"at": at, "n": pairs[at]})

    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs).distinct()
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    strings = texts.select(F.inline(labelled("text"))).distinct()
    found = strings.mapInPandas(count, "at long, n long").groupBy("at").agg(F.sum("n")).collect()
    pairs = np.zeros(2 * 128 * 128, np.int64)
    for at, n in found:
        pairs[at] = n
    ordinary, random = pairs.reshape(2, 128, 128)
    alphabet = list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-")
    made = np.random.default_rng(7).choice(alphabet, (2000, 40))
    return StringModel(random + transitions("".join(row) for row in made), ordinary)


def secret_spans(text: Column, model: StringModel, threshold: float = 0.7) -> Column:
    """Credentials in ``text`` as an array of ``kind``, ``start`` and ``end``.

    Positions count code points; ``end`` is exclusive.  Spans are ordered by
    start, then as in ``KINDS``.  ``markov`` spans never overlap others.  A
    null or empty text has none.
    """
    @F.pandas_udf(SPAN)
    def scan(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            found = known_spans(text) if text else []
            base = list(found)
            for m in STRING.finditer(text or ""):
                a, b = m.span()
                if all(b <= x or y <= a for _, x, y in base) and model.score(m[0]) > threshold:
                    found.append(("markov", a, b))
            found.sort(key=lambda span: (span[1], KINDS.index(span[0])))
            out.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
        return pd.Series(out, dtype=object)

    return scan(text)


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of the credentials in every document."""
    docs = read(spark, root, "documents", ["doc_id", "text"])
    found = docs.select("doc_id", secret_spans(F.col("text"), learn_strings(docs)).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"] != "markov")
    return found.select("doc_id", *map(count, KINDS), F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))


def redact(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with each credential in ``text`` replaced by ``mask``; all rows and columns stay.

    Spans that overlap are replaced together.
    """
    ship_package(docs.sparkSession)
    spans = secret_spans(F.col("text"), learn_strings(docs))

    @F.pandas_udf("string")
    def masked(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, found):
            parts, at = [], 0
            for span in spans if text else []:
                if span["start"] >= at:
                    parts += [text[at:span["start"]], mask]
                at = max(at, span["end"])
            out.append("".join(parts) + text[at:] if parts else text)
        return pd.Series(out, dtype=object)

    return docs.withColumn("text", masked("text", spans))
