"""Group documents whose sets of word n-grams are nearly equal, exactly.

The Jaccard distance of sets is a metric, so a document's distances to a few
pivots tell which others can be near it.  Two texts at random are however at
about the same distance, 1, from any pivot, so pivots alone cannot part a
corpus.  The join therefore first forms regions in which every near pair is
sure to meet: a set is split into more parts than near sets can differ in, and
near sets agree in at least one part.  Within a region, distances do tell
texts apart: each document belongs to its nearest pivot and, if a near one
could lie across the boundary by the triangle inequality, also to others.
That repeats until few enough are left to compare one by one.  Regions too
large for one task are dealt out in pairs of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.common import read
from runnel.llm.components import components
from runnel.llm.subwords import mix
from runnel.session import checkpointed, ship_package

#: Words of an n-gram.
WORDS = 3
#: Two sets are near if 100 times their intersection is at least this many times their union.
PERCENT = 90
#: Documents of a region that one task compares; two such blocks meet in a task if a region has more.
BLOCK = 1500
#: Regions with fewer documents are compared one by one.
FEW = 64
SETS = "doc_id long, n_shingles long, first long, second long, parts array<long>"


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``words``-word n-grams of a text.

    ASCII letters count in lower case, and ASCII white space parts words.  A
    text with fewer words is one n-gram; one without any, or null, has none.
    """
    data = (text or "").encode("utf-8", "replace").lower()
    codes = np.frombuffer(data, np.uint8)
    gap = (codes == 32) | ((codes >= 9) & (codes <= 13))
    edges = np.flatnonzero(np.diff(np.r_[True, gap, True]))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    with np.errstate(over="ignore"):
        # Each byte is weighted by a power of an odd number; dividing by the power of a word's start is a product.
        weights, inverse = powers(len(codes))
        sums = np.r_[np.uint64(0), np.cumsum(mix(codes.astype(np.uint64) + np.uint64(77)) * weights[:len(codes)])]
        hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
        if len(hashes) < words:
            total = np.uint64(len(hashes))
            for h in hashes:
                total = mix(total * np.uint64(3) + h)
            return np.array([total])
        total = np.zeros(len(hashes) - words + 1, np.uint64)
        for k in range(words):
            total = mix(total + hashes[k:len(hashes) - words + 1 + k] + np.uint64(k))
    return np.unique(total)


_POWERS: list[np.ndarray] = []


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2 ** 64, kept for later texts."""
    if not _POWERS or len(_POWERS[0]) < size:
        base = 0x9E3779B97F4A7C15
        with np.errstate(over="ignore"):
            _POWERS[:] = [np.cumprod(np.r_[np.uint64(1), np.full(2 * size, x, np.uint64)])
                          for x in (np.uint64(base), np.uint64(pow(base, -1, 2**64)))]
    return _POWERS[0], _POWERS[1]


def size_levels(largest: int, percent: int = PERCENT) -> np.ndarray:
    """Least sizes of levels such that near sets lie in one level or in two that follow each other."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return np.array(bounds)


@lru_cache
def levels(percent: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """The levels of sizes and, for each, how many parts near sets can differ in and how many to make.

    The smaller of two near sets lies in the level.  As many parts as may be
    empty by chance are added, so that near sets also agree in one that is not.
    """
    bounds, layout = size_levels(10**9, percent), []
    for least, above in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        differ = (above - 1 + (above - 1) * 100 // percent) * (100 - percent) // (100 + percent)
        parts = differ + 3
        for _ in range(20):
            empty = parts * math.exp(-least / parts)
            more = differ + 3 + int(empty + 2 * math.sqrt(empty))
            if not parts < more <= least + 10:
                break
            parts = more
        layout.append((differ, parts))
    return bounds, layout


def part_keys(hashes: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Keys of a set's parts; near but different sets share at least one.

    A set takes part in its own level of sizes and the one below.  Near sets
    agree in all parts but those they can differ in.  Empty parts have a key
    only if there are so many that the agreeing ones could all be empty.
    """
    bounds, layout = levels(percent)
    own, out = int(np.searchsorted(bounds, len(hashes), "right")) - 1, []
    spread = mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    for level in (own, own - 1):
        if level < 0:
            continue
        differ, parts = layout[level]
        if not differ:  # such sets are near only if they are equal
            continue
        part = (spread >> np.uint64(32)).astype(np.int64) % parts
        order = np.argsort(part, kind="stable")
        begin = np.flatnonzero(np.r_[True, np.diff(part[order]) != 0])
        with np.errstate(over="ignore"):
            content = np.add.reduceat(spread[order], begin)
            number = part[order][begin].astype(np.uint64) + np.uint64(level << 32)
            keys = mix(content + mix(number))
            if len(begin) <= differ:
                empty = np.setdiff1d(np.arange(parts), part[order][begin]).astype(np.uint64)
                keys = np.r_[keys, mix(mix(empty + np.uint64(level << 32)))]
        out.append(keys)
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def near(overlap: np.ndarray, sizes: np.ndarray, size: int, percent: int = PERCENT) -> np.ndarray:
    return 100 * overlap >= percent * (sizes + size - overlap)


def region_links(ids: np.ndarray, sets: list[np.ndarray], percent: int = PERCENT,
                 few: int = FEW) -> Iterator[tuple[int, int]]:
    """Links that connect all near sets of one region.

    Pivots split the region: each set goes to its nearest pivot, and to every
    other that is at most twice the near distance further away.  Sets near a
    pivot are linked to it.  Parts no smaller than their region, and those of
    up to ``few`` sets, are compared one by one, but for sets that are
    connected already.
    """
    sizes = np.array([len(s) for s in sets])
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    _, columns, counts = np.unique(values, return_inverse=True, return_counts=True)
    order = np.argsort(columns, kind="stable")
    begins, holders = np.r_[0, np.cumsum(counts)], owner[order]
    edges = np.r_[0, np.cumsum(sizes)]
    group = np.arange(len(sets))

    def overlaps(i: int) -> np.ndarray:
        """How many n-grams set ``i`` shares with each of the region."""
        own = columns[edges[i]:edges[i + 1]]
        own = own[counts[own] > 1]
        runs = [holders[begins[c]:begins[c + 1]] for c in own]
        shared = np.bincount(np.concatenate(runs), minlength=len(sets)) if runs else np.zeros(len(sets), np.int64)
        shared[i] = sizes[i]
        return shared

    def link(i: int, shared: np.ndarray, among: np.ndarray) -> Iterator[tuple[int, int]]:
        for j in among[near(shared[among], sizes[among], sizes[i], percent)]:
            if group[i] != group[j]:
                group[group == group[j]] = group[i]
                yield int(ids[i]), int(ids[j])

    window = 2 * (1 - percent / 100) + 1e-9
    stack = [np.arange(len(sets))]
    while stack:
        members = stack.pop()
        pivots = members[np.linspace(0, len(members) - 1, max(2, min(12, len(members) // few))).astype(int)]
        split = []
        if len(members) > few:
            shared = np.array([overlaps(p) for p in pivots])
            for p, row in zip(pivots, shared):
                yield from link(p, row, members)
            distance = 1 - shared[:, members] / (sizes[members] + sizes[pivots][:, None] - shared[:, members])
            split = [members[d <= distance.min(axis=0) + window] for d in distance]
        if split and sum(map(len, split)) < 0.8 * len(pivots) * len(members) / 2 and max(map(len, split)) < len(members):
            stack += [s for s in split if len(s) > 1]
            continue
        for i in members:
            others = members[(members > i) & (group[members] != group[i])]
            if len(others):
                yield from link(i, overlaps(i), others)


def near_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, block: int = BLOCK) -> DataFrame:
    """The size of each text's set of n-grams of ``words`` words and the group it belongs to.

    ``docs`` has ``doc_id`` and ``text``.  Returns ``doc_id``, ``n_shingles`` and
    ``component_id``: the smallest id reachable through pairs whose sets have at
    least ``percent`` % of their union in common.  A text without words has an empty set
    and is a group of its own; so is a row without an id, whose group is null.
    Repeated rows each come back.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs, names = docs.select("doc_id", "text"), [field.split()[0] for field in SETS.split(", ")]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                for doc_id, text in zip(batch["doc_id"][at:at + 500], batch["text"][at:at + 500]):
                    s = shingles(text.as_py(), words)
                    with np.errstate(over="ignore"):
                        keys = part_keys(s, percent)
                        sums = (s.sum(dtype=np.uint64), mix(s + np.uint64(1)).sum(dtype=np.uint64))
                    rows.append((doc_id.as_py(), len(s), *(int(x.astype(np.int64)) for x in sums), keys.view(np.int64)))
                columns = [*([*c] for c in zip(*rows))]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns[:4]]
                                                 + [pa.array(columns[4], pa.list_(pa.int64()))], names)

    sets = checkpointed(docs.mapInArrow(describe, SETS))
    # Equal sets are one from here on: the smallest id stands for them all.
    same = ["n_shingles", "first", "second"]
    leaders = checkpointed(sets.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("leader"), F.any_value("parts").alias("parts")).withColumn("id", F.xxhash64(*same)))

    # Regions: sets that share a part, directly or through others.
    keys = leaders.select(F.explode("parts").alias("key"), "id").repartition("key")
    shared = keys.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least != most")
    edges = keys.join(shared.select("key", "least").hint("shuffle_hash"), "key").select("id", "least")
    regions = components(edges)
    regions = regions.union(regions.select(F.col("component").alias("id"), "component").distinct())
    placed = checkpointed(leaders.join(regions, "id").select("leader", "component"))

    blocks = placed.groupBy("component").count().withColumn("blocks", F.ceil(F.col("count") / block).cast("int"))
    placed = placed.join(blocks.drop("count"), "component")
    own = F.pmod(F.xxhash64("leader"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = placed.select("leader", "component", own.alias("own"), other.alias("other")).select(
        "leader", "component", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column"))
    texts = docs.withColumnRenamed("doc_id", "leader").join(dealt, "leader")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates("leader").sort_values("leader")
        found = region_links(frame["leader"].to_numpy(), [shingles(t, words) for t in frame["text"]], percent)
        return pd.DataFrame(found, columns=["a", "b"]).astype("int64")

    links = texts.groupBy("component", "row", "column").applyInPandas(compare, "a long, b long")
    groups = components(links).withColumnsRenamed({"id": "leader"})
    members = leaders.join(groups, "leader", "left").select(*same, F.coalesce("component", "leader").alias("group"))
    return sets.drop("parts").join(members, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("component_id"))


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-copy group of every document."""
    return near_groups(read(spark, root, "documents", ["doc_id", "text"]))
