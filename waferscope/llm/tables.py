"""Shared steps of the operators: saved intermediate tables, Arrow passes over texts, connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waferscope.session import new_work_dir, ship_package

_SLICE_ROWS = 512


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the cluster's shared checkpoint folder and read it back.

    Later steps then neither repeat its work nor depend on the executors that did it.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``function`` to small Arrow batches of ``df``, one after the other, in each task."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _SLICE_ROWS):
                made = function(batch.slice(start, _SLICE_ROWS))
                if made is not None:
                    yield made

    return df.mapInArrow(run, schema)


def _order(node: str, turn: int) -> Column:
    """A random order of the nodes, another one each turn."""
    return F.struct(F.xxhash64(F.col(node), F.lit(turn)), F.col(node).alias("node"))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected ``edges`` (a long, b long) as (id, component), component being its smallest id.

    Every turn each node joins its first neighbour in a random order and edges
    are redrawn between what they joined, until none is left; the number of
    turns grows with the logarithm of the longest chain. Nodes without an edge
    to another node are absent. Null ends are ignored.
    """
    left = saved(edges.select("a", "b").where("a <> b").distinct(), "edges")
    joined: list[DataFrame] = []
    while left.limit(1).count():
        turn = len(joined)
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = both.groupBy("a").agg(F.min(_order("b", turn)).alias("best")).select(
            F.col("a").alias("node"), F.least(_order("a", turn), F.col("best"))["node"].alias("to"))
        joined.append(step := saved(step, "joined"))
        left = saved(
            left.join(step.toDF("a", "to_a"), "a").join(step.toDF("b", "to_b"), "b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).where("a <> b").distinct(), "edges")
    if not joined:
        return left.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = joined[0].toDF("id", "root")
    for step in joined[1:]:
        found = found.join(step.toDF("root", "next"), "root", "left").select("id", F.coalesce("next", "root").alias("root"))
    found = saved(found, "roots")
    return found.join(found.groupBy("root").agg(F.min("id").alias("component")), "root").select("id", "component")
