"""Exact search for the vectors with the highest inner product.

Vectors are compared as integers, so scores are exact and equal everywhere.
Each vector is summarised by the means and deviations of its segments, from
one segment over the whole vector to many short ones.  They bound the
distance of two vectors from below, and with the vectors' lengths the inner
product from above.  Coarse summaries discard most vectors, finer ones most of
the rest, and exact scores are only computed for the survivors.

Queries and vectors meet in blocks: each task compares one block of queries
with one block of vectors, both of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runnel.llm.common import read
from runnel.session import ship_package

HITS = "query_id long, vec_id long, score long"


def summaries(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, scaled by the root of the segment's length.

    The dot product of two summaries is at least that of the vectors, since
    within a segment the deviations bound what the means leave out.
    """
    parts = np.array_split(vectors, segments, axis=1)
    means = np.stack([p.mean(axis=1) * np.sqrt(p.shape[1]) for p in parts], axis=1)
    deviations = np.stack([p.std(axis=1) * np.sqrt(p.shape[1]) for p in parts], axis=1)
    return np.hstack([means, deviations])


def best_matches(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 k: int) -> Iterator[tuple[int, int, int]]:
    """The ``k`` best other vectors of each query in this block, as query id, vector id and score.

    A vector with a query's id is not its match.  Equal scores go to smaller ids.
    """
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    floats, dims = vectors.astype(float), vectors.shape[1]
    levels = [(summaries(floats, s), summaries(queries.astype(float), s)) for s in (1, 4, 16) if s <= dims]
    for row, (query, query_id) in enumerate(zip(queries, query_ids)):
        alive = np.flatnonzero(ids != query_id)
        for own, asked in levels:
            if len(alive) <= k:
                break
            bounds = own[alive] @ asked[row]
            # The k-th best exact score among the most promising is what a vector has to reach.
            first = alive[np.argpartition(-bounds, k - 1)[:k]]
            least = (vectors[first] @ query).min()
            alive = alive[bounds * (1 + 1e-9) + 1e-3 + np.abs(bounds) * 1e-9 >= least]
        scores = vectors[alive] @ query
        for at in np.lexsort((ids[alive], -scores))[:k]:
            yield int(query_id), int(ids[alive][at]), int(scores[at])


def usable(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    return vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def top_matches(vectors: DataFrame, is_query: Column, k: int = 10, vectors_per_block: int = 50_000,
                queries_per_block: int = 2_000) -> DataFrame:
    """For each query the ``k`` other vectors with the highest integer inner product.

    ``vectors`` has ``vec_id`` and an array ``vector`` of longs; rows where
    ``is_query`` holds are also queries.  Shorter vectors count as filled up
    with zeros.  Repeated rows of one id count once.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, ties to smaller ids.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.select("vec_id", "vector", is_query.alias("is_query"))
    sizes = vectors.agg(F.count("*").alias("n"), F.count_if("is_query").alias("q"),
                        F.max(F.size("vector")).alias("dims")).first()
    dims = max(1, sizes["dims"] or 1)
    columns, rows = 1 + sizes["n"] // vectors_per_block, 1 + sizes["q"] // queries_per_block
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    share = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    asked = vectors.where("is_query").select(share(rows).alias("row"), every(columns).alias("column"), "vec_id", "vector")
    searched = vectors.select(every(rows).alias("row"), share(columns).alias("column"), "vec_id", "vector")

    def matrix(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        frame = frame.drop_duplicates("vec_id")
        out = np.zeros((len(frame), dims), np.int64)
        for i, v in enumerate(frame["vector"]):
            out[i, :len(v)] = v
        return out, frame["vec_id"].to_numpy()

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        hits = best_matches(*matrix(queries), *matrix(block), k) if len(queries) and len(block) else []
        return pd.DataFrame(hits, columns=["query_id", "vec_id", "score"]).astype("int64")

    hits = asked.groupBy("row", "column").cogroup(searched.groupBy("row", "column")).applyInPandas(search, HITS)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    rows = read(spark, root, "embeddings", ["vec_id", "embedding"]).where(
        F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(1024.0) * x.cast("double")))
    return top_matches(rows.select("vec_id", whole.alias("vector")), F.col("vec_id") % 100 == 0)
