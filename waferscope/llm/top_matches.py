"""Exact nearest vectors by inner product, aggregated from sorted lists without random access.

For each dimension a block of candidates keeps a list of its components in
order. Queries read all lists from their best end, a stretch at a time. What
was read of a candidate, and how long the unread parts of both vectors are,
bound the candidate's score from below and above. Reading stops when no
unread candidate can reach the k-th best lower bound; the few whose upper bound
does are then scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waferscope.llm.tables import saved
from waferscope.llm.vectors import doubles, matrix

#: Candidates of a block, and queries that meet it in one task.
BLOCK_ROWS, QUERY_ROWS = 8192, 2048
_TOGETHER = 64


class SortedLists:
    """Candidates with the place of each component in its dimension's list, in ascending order."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.rows = ids[order], rows[order]
        by_value = np.argsort(self.rows, axis=0, kind="stable")
        self.values = np.take_along_axis(self.rows, by_value, axis=0)
        self.places = np.empty_like(by_value)
        np.put_along_axis(self.places, by_value, np.arange(len(ids))[:, None], axis=0)
        self.squares = (self.rows**2).sum(axis=1)

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its id, and the ids and scores of its ``k`` best candidates other than itself, ties to the smaller id."""
        n = len(self.ids)
        depth = max(k + 1, n // 8)
        while len(queries):
            depth = min(depth, n)
            up, down = np.maximum(queries, 0), np.minimum(queries, 0)
            last, first = (self.places >= n - depth).astype(float), (self.places < depth).astype(float)
            # Of each candidate, what the lists have shown so far: its score, and the squares of both vectors' parts.
            read = up @ (self.rows * last).T + down @ (self.rows * first).T
            query_part = (up**2) @ last.T + (down**2) @ first.T
            row_part = (up > 0).astype(float) @ (self.rows**2 * last).T + (down < 0).astype(float) @ (self.rows**2 * first).T
            unread = np.maximum((queries**2).sum(axis=1)[:, None] - query_part, 0) * np.maximum(self.squares - row_part, 0)
            slack = np.sqrt(unread) * (1 + 1e-9)
            own = self.ids == query_ids[:, None]
            lower, upper = np.where(own, -np.inf, read - slack), np.where(own, -np.inf, read + slack)
            floor = np.partition(lower, n - k, axis=1)[:, n - k] if n > k else np.full(len(queries), -np.inf)
            outside = up @ self.values[n - depth] + down @ self.values[depth - 1]
            left = (upper >= floor[:, None]) & ~own
            done = (depth == n) | ((outside < floor) & (left.sum(axis=1) <= max(64, n // 16)))
            for q in np.flatnonzero(done):
                found = np.flatnonzero(left[q])
                scores = self.rows[found] @ queries[q]
                top = np.lexsort((self.ids[found], -scores))[:k]
                yield int(query_ids[q]), self.ids[found][top], scores[top]
            query_ids, queries = query_ids[~done], queries[~done]
            depth *= 2


def _searched(k: int):
    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates):
            lists = SortedLists(candidates["id"].to_numpy(), matrix(candidates["vector"]))
            query_ids, rows = queries["id"].to_numpy(), matrix(queries["vector"])
            for start in range(0, len(rows), _TOGETHER):
                for query_id, ids, scores in lists.best(query_ids[start : start + _TOGETHER], rows[start : start + _TOGETHER], k):
                    found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores.astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)

    return search


def scaled(row: np.ndarray) -> np.ndarray:
    """Components in whole steps of 1/256, rounded down."""
    return np.floor(256 * row)


def top_matches(vectors: DataFrame, is_query: str, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query the ``k`` other vectors with the highest integer inner product: (query_id, rank, vec_id, score).

    Components are scaled by 256 and rounded down. ``is_query`` is an SQL
    condition on ``id`` that picks the queries. Equal scores rank by id; a query
    with fewer than ``k`` other vectors gets them all. Vectors that are null,
    empty or hold null or non-finite components take no part, and only vectors
    of the same size are compared. Scores are exact below 2^53.
    """
    rows = saved(doubles(vectors, id_col, vector_col, scaled), "vectors")
    queries = rows.where(is_query)
    blocks = rows.count() // BLOCK_ROWS + 1
    groups = queries.count() // QUERY_ROWS + 1
    spread = lambda df, own, parts, other, copies: (
        df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts))).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)).cast("array<bigint>"))))
    keys = ["size", "block", "part"]
    found = spread(queries, "part", groups, "block", blocks).groupBy(*keys).cogroup(
        spread(rows, "block", blocks, "part", groups).groupBy(*keys)).applyInPandas(_searched(k), "query_id long, vec_id long, score long")
    # Each block gives at most k rows for a query.
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all embeddings of each one whose id is divisible by 50."""
    return top_matches(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "id % 50 = 0")
