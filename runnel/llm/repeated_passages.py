"""Remove long passages that occur more than once in a corpus, byte by byte.

Within one task, suffix order brings equal passages together: for each place,
the nearest places in that order which lie earlier in the corpus give the
longest earlier match.  A corpus does not fit one task, so places must first be
dealt out such that equal passages meet.  Every stretch of ``length`` bytes is
sent by its anchor, the run of bytes in it with the least hash: equal stretches
have equal anchors.  Neighbouring stretches mostly share their anchor and travel
as one piece, without text at first: a piece whose anchor occurs once cannot
repeat, and of pieces that are equal one stands for all.  Only the rest, pieces
that are alike in part, have their text fetched and are put in suffix order.
Where very many different pieces share an anchor, they are cut again by longer
anchors until the groups are small or the pieces equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.common import read, stored
from runnel.session import ship_package

#: Bytes of the shortest anchor.
ANCHOR = 48
#: Most pieces of one anchor that are compared in one task, and bytes put in suffix order at once.
MOST_PIECES, BLOCK = 4096, 1 << 21
#: Places of one text that are hashed at once; their numbers fit the low bits of a hash.
PLACES = 1 << 20
BASE = 0x9E3779B97F4A7C15
PIECE = "start long, n int, anchor long, content long"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers)


class Pieces:
    """Cuts a text into runs of neighbouring stretches with the same anchor."""

    def __init__(self, length: int, anchor: int):
        self.length, self.anchor = length, anchor
        self.values = _mix(np.arange(1, 257, dtype=np.uint64))
        self.powers = self.inverse = np.ones(0, np.uint64)

    def of(self, text: bytes) -> list[np.ndarray]:
        """Of each piece: first stretch, number of stretches, hash of the anchor, hash of the content."""
        found = [self._cut(np.frombuffer(text, np.uint8)[at:at + PLACES], at)
                 for at in range(0, len(text) - self.length + 1, PLACES - self.length + 1)]
        return [np.concatenate(x) for x in zip(*found)]

    def _cut(self, data: np.ndarray, at: int) -> tuple[np.ndarray, ...]:
        n, width = len(data), self.length - self.anchor + 1
        if len(self.powers) < n:
            self.powers, self.inverse = _powers(BASE, 2 * n), _powers(pow(BASE, -1, 1 << 64), 2 * n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:n], out=sums[1:])
        hashes = _mix((sums[self.anchor:] - sums[:-self.anchor]) * self.inverse[:n - self.anchor + 1])
        # The place in the low bits makes the first of equal hashes the least.
        placed = hashes & np.uint64(~(PLACES - 1) & (1 << 64) - 1) | np.arange(len(hashes), dtype=np.uint64)
        rows = np.full(-(-len(placed) // width) * width, np.iinfo(np.uint64).max, np.uint64)
        rows[:len(placed)] = placed
        rows = rows.reshape(-1, width)
        to_right = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
        least = np.minimum(to_right[:n - self.length + 1], np.minimum.accumulate(rows, 1).ravel()[width - 1:len(placed)])
        start = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        end = np.append(start[1:], len(least))
        content = _mix((sums[end + self.length - 1] - sums[start]) * self.inverse[start])
        anchor = hashes[(least[start] & np.uint64(PLACES - 1)).astype(np.int64)]
        return start + at, (end - start).astype(np.int32), anchor.view(np.int64), content.view(np.int64)


def _pieces(texts: DataFrame, length: int, anchor: int, with_data: bool = False) -> DataFrame:
    """The pieces of each ``data``, counted from its ``start``; ``with_data`` adds the bytes of each piece."""
    cutter = Pieces(length, anchor)
    key = [f for f in texts.schema.fields if f.name in ("doc_id", "text_key")]
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in key)}, {PIECE}{', data binary' if with_data else ''}"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, (first, text) in enumerate(zip(batch["start"].to_pylist(), batch["data"])):
                text = text.as_py()
                if text is not None and len(text) >= length:
                    start, n, *hashes = cutter.of(text)
                    data = [text[s:s + k + length - 1] for s, k in zip(start.tolist(), n.tolist())] if with_data else []
                    rows.append(np.full(len(start), row))
                    found.append((start + first, n, *hashes, np.array(data, object)))
            if rows:
                columns = [np.concatenate(x) for x in zip(*found)][:5 if with_data else 4]
                index = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(index), batch["text_key"].take(index), *(pa.array(x) for x in columns)],
                    names=["doc_id", "text_key", "start", "n", "anchor", "content", "data"][:2 + len(columns)])

    return texts.select("doc_id", "text_key", "start", "data").mapInArrow(cut, schema)


def _settle(pieces: DataFrame, keep_first: bool) -> tuple[DataFrame, DataFrame]:
    """Stretches known to be repeated, and the pieces that still have to be compared.

    Grouping keeps two places of each anchor and content only, the first and
    the last, so frequent ones are no burden.  The groups are stored before
    pieces are joined to them: Spark can then split the join of a frequent one.
    """
    place = F.struct("doc_id", "text_key", "start")
    shared = pieces.groupBy("anchor").agg(F.min(place).alias("a"), F.max(place).alias("b"),
                                          (F.min("content") != F.max("content")).alias("mixed"))
    shared = stored(shared.where("a != b").select("anchor", "mixed"), "shared-anchors")
    shared = stored(pieces.join(shared, "anchor"), "shared-pieces")
    same = stored(shared.groupBy("anchor", "content").agg(F.min(place).alias("first"), F.max(place).alias("last")), "contents")
    known = shared.join(same, ["anchor", "content"]).withColumn("is_first", place.eqNullSafe(F.col("first")))
    known = known.withColumn("copied", F.col("first") != F.col("last"))
    repeated = known.where(F.col("copied") & ~F.col("is_first") if keep_first else F.col("copied"))
    return repeated.select("doc_id", "text_key", "start", "n"), known.where("mixed AND is_first").select(*pieces.columns)


def shared_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next ``depth`` bytes occur at another place too, in suffix order, and the class of equal ones.

    Orders by eight bytes, then doubles the length; places that have become
    unique drop out.
    """
    n, padded = len(data), np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    key, rank, covered = np.zeros(n, np.uint64), np.zeros(n + 1, np.int64), 0
    for i in range(8):
        key |= padded[i:n + i] << np.uint64(56 - 8 * i)
    live = np.arange(n)
    while True:
        order = np.argsort(key)
        live, key = live[order], key[order]
        index, old = np.arange(len(live)), rank[live]
        is_new = np.append(True, key[1:] != key[:-1])[:len(live)]
        first_old = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1])[:len(live)], index, 0))
        new = old + np.maximum.accumulate(np.where(is_new, index, 0)) - first_old
        rank[live] = new
        live = live[~(is_new & np.append(is_new[1:], True)[:len(live)])]
        covered = min(2 * covered or 8, depth)
        if covered == depth or not len(live):
            return live, rank[live]
        step = min(covered, depth - covered)
        key = rank[live] * (n + 2) + np.where(live + step < n, rank[np.minimum(live + step, n)] + 1, 0)


def previous_factors(order: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Length of the longest earlier match of each suffix, as far as ``common`` tells.

    ``order`` has the places in suffix order, ``common`` the bytes that each
    shares with the one before it in that order.  The longest earlier match is
    with the nearest smaller place on either side; both are found by jumping
    over larger ones, and the least of ``common`` on the way is the match.
    """
    best = np.zeros(len(order), np.int64)
    for back in (False, True):
        places = np.append(-1, order[::-1] if back else order)
        match = np.append(0, np.append(0, common[:0:-1]) if back else common)
        before = np.maximum(np.arange(len(places)) - 1, 0)
        open_ = np.flatnonzero((places[before] > places) & (match > 0))
        while len(open_):
            via = before[open_]
            match[open_], before[open_] = np.minimum(match[open_], match[via]), before[via]
            open_ = open_[(places[before[open_]] > places[open_]) & (match[open_] > 0)]
        best = np.maximum(best, match[:0:-1] if back else match[1:])
    return best


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``anchor``, in blocks that hold whole groups and about ``BLOCK`` bytes."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, rows]) if held else rows
        anchors = held["anchor"].to_numpy()
        ends = np.cumsum([len(x) for x in held["data"].to_pylist()])
        done = size = 0
        for group in np.flatnonzero(anchors[1:] != anchors[:-1]) + 1:
            if ends[group - 1] - size >= BLOCK:
                yield held.slice(done, group - done)
                done, size = group, ends[group - 1]
        held = held.slice(done)
    if held:
        yield held


def _compare(pieces: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Stretches of ``pieces`` that others of the same anchor hold too."""
    def repeated(block: pa.Table) -> pa.RecordBatch:
        block = block.sort_by([("doc_id", "ascending"), ("text_key", "ascending"), ("start", "ascending")])
        sizes = np.array([len(x) for x in block["data"].to_pylist()])
        offsets = np.cumsum(sizes) - sizes
        suffixes, classes = shared_suffixes(np.frombuffer(b"".join(block["data"].to_pylist()), np.uint8), length)
        row = np.searchsorted(offsets, suffixes, "right") - 1
        whole = suffixes - offsets[row] <= sizes[row] - length  # the others run over the end of their piece
        suffixes, classes = suffixes[whole], classes[whole]
        common = np.append(0, np.where(classes[1:] == classes[:-1], length, 0))[:len(suffixes)]
        factors = previous_factors(suffixes, common)
        if not keep_first:
            factors = np.maximum(factors, previous_factors(-suffixes, common))
        places = np.sort(suffixes[factors >= length])
        row = np.searchsorted(offsets, places, "right") - 1
        first = np.flatnonzero(np.append(True, (np.diff(places) != 1) | (np.diff(row) != 0))[:len(places)])
        n, row = np.diff(np.append(first, len(places))), pa.array(row[first])
        start = block["start"].to_numpy()[row.to_numpy()] + places[first] - offsets[row.to_numpy()]
        return pa.RecordBatch.from_arrays(
            [block["doc_id"].combine_chunks().take(row), block["text_key"].combine_chunks().take(row),
             pa.array(start, pa.int64()), pa.array(n, pa.int32())], names=["doc_id", "text_key", "start", "n"])

    kind = pieces.schema["doc_id"].dataType.simpleString()
    sorted_ = pieces.repartition("anchor").sortWithinPartitions("anchor")
    return sorted_.mapInArrow(lambda batches: map(repeated, _blocks(batches)),
                              f"doc_id {kind}, text_key long, start long, n int")


def _split_crowds(pieces: DataFrame, length: int, keep_first: bool) -> tuple[list[DataFrame], DataFrame]:
    """Cut pieces of anchors that very many share by longer anchors; returns repeated stretches, and pieces to compare."""
    found, anchor = [], ANCHOR
    while anchor < length:
        crowds = stored(pieces.groupBy("anchor").count().where(F.col("count") > MOST_PIECES).select("anchor"), "crowds")
        if crowds.isEmpty():
            break
        anchor = min(length, (3 * length + anchor) // 4 + 1)
        repeated, rest = _settle(_pieces(pieces.join(crowds, "anchor"), length, anchor, with_data=True), keep_first)
        found.append(repeated)
        pieces = stored(pieces.join(crowds, "anchor", "left_anti").unionByName(rest.drop("n", "content")), "repeat-candidates")
    return found, pieces


def _cut_spans(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    """What is left of each text without the given spans, and the spans merged where they touch."""
    kept, removed = [], []
    for text, start, end in zip(texts, starts, ends):
        merged: list[list[int]] = []
        for s, e in sorted(zip(start, end)) if start is not None else ():
            if merged and s <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], int(e))
            else:
                merged.append([int(s), int(e)])
        edges = [0, *(x for span in merged for x in span), len(text)]
        kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        removed.append([{"start": s, "end": e} for s, e in merged])
    return pd.DataFrame({"kept": kept, "removed": removed})


def without_repeats(docs: DataFrame, length: int = 400, keep_first: bool = True) -> DataFrame:
    """Each document's bytes without passages of ``length`` bytes or more that occur elsewhere.

    ``docs`` has ``doc_id`` and ``text``; texts are UTF-8 and null ones empty.
    Places are ordered by id, then place in the text.  With ``keep_first``, the
    first occurrence of a passage stays; otherwise all go.  Matches never cross
    documents, and are judged on the input, not on what is left.  Rows equal in
    id and text count as one document.  ``length`` is above ``ANCHOR``.  Returns
    ``doc_id``, ``kept`` (bytes: a cut may fall within a character), ``removed``
    (spans of bytes) and ``n_bytes`` of each row.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("data")).select(
        "doc_id", F.xxhash64("data").alias("text_key"), F.lit(0).cast("long").alias("start"), "data")
    pieces = stored(_pieces(texts.where(F.length("data") >= length), length, ANCHOR), "pieces")
    repeated, alike = _settle(pieces, keep_first)
    wanted = alike.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "n", "anchor")).alias("parts"))
    part = F.transform("parts", lambda p: F.struct(
        p["start"].alias("start"), p["anchor"].alias("anchor"),
        F.substring("data", (p["start"] + 1).cast("int"), p["n"] + length - 1).alias("data")))
    ours = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_key"] == b["text_key"])
    fetched = texts.drop("start").join(wanted, ours(texts, wanted)).select(
        texts["doc_id"], texts["text_key"], F.explode(part).alias("part")).select("doc_id", "text_key", "part.*")
    found, rest = _split_crowds(stored(fetched, "repeat-candidates"), length, keep_first)
    for more in [*found, _compare(rest, length, keep_first)]:
        repeated = repeated.unionByName(more)
    spans = repeated.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("start", (F.col("start") + F.col("n") + length - 1).alias("end"))).alias("spans"))
    cut = F.pandas_udf(_cut_spans, "kept binary, removed array<struct<start:long, end:long>>")
    return texts.join(spans, ours(texts, spans), "left").select(
        texts["doc_id"], F.length("data").cast("long").alias("n_bytes"),
        cut("data", "spans.start", "spans.end").alias("cut")).select("doc_id", "cut.kept", "cut.removed", "n_bytes")


def strip_documents(spark: SparkSession, root: str) -> DataFrame:
    """Sizes and checksums of all documents without any passage of 400 bytes that the corpus repeats."""
    left = without_repeats(read(spark, root, "documents", ["doc_id", "text"]), keep_first=False)
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
