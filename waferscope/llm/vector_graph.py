"""Near-duplicate vectors by range search in a robust-pruned proximity graph.

Vectors of one label are laid into overlapping shards, each vector into those of
its two nearest centres and of all that are nearly as close as the second. Every shard links its members in a flat graph: robust
pruning keeps a neighbour only if no kept one is much nearer to it, so a few
links lead both across the shard and into every tight group. The lists that a
vector has in several shards are united. A greedy search from the medoid then
leads each vector to its surroundings, and the search goes on from every vector
found in range until the range is exhausted. Every link is checked in double
precision. A shard of any size is cut into parts, and all pairs of parts meet.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferscope.llm.tables import components, map_batches, saved
from waferscope.llm.vectors import doubles, matrix

#: Vectors of a shard on average, vectors of a part at most on average, and centres at most.
SHARD_ROWS, PART_ROWS, MOST_CENTRES = 1000, 2000, 2000
#: Links that pruning keeps, by how much a detour may be longer, and the width of the greedy search.
DEGREE, DETOUR, BEAM = 16, 1.2, 8
_PAIRS = 50_000


def unit_vector(row: np.ndarray) -> np.ndarray | None:
    """``row`` at length one; None for a zero vector."""
    row = row / (np.abs(row).max() or 1)
    length = np.linalg.norm(row)
    return row / length if length else None


def pruned_graph(rows: np.ndarray, seed: int = 0) -> np.ndarray:
    """Neighbours of each row, padded with -1: near and random ones after robust pruning, and reverse links."""
    n = len(rows)
    if n == 1:
        return np.full((1, 1), -1)
    random = np.random.default_rng(seed)
    near = min(3 * DEGREE, n - 1)
    kept = np.full((n, DEGREE), -1)
    for start in range(0, n, 512):
        me = np.arange(start, min(start + 512, n))
        closeness = rows[me] @ rows.T
        closeness[np.arange(len(me)), me] = -2
        pool = np.concatenate([np.argpartition(-closeness, near - 1, axis=1)[:, :near], random.integers(0, n, (len(me), DEGREE))], axis=1)
        distance = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(closeness, pool, axis=1), 0))
        distance[pool == me[:, None]] = np.inf
        for k in range(DEGREE):
            best = distance.argmin(axis=1)
            open_ = np.isfinite(distance[np.arange(len(me)), best])
            if not open_.any():
                break
            chosen = pool[np.arange(len(me)), best]
            kept[me[open_], k] = chosen[open_]
            detour = np.sqrt(np.maximum(2 - 2 * np.einsum("npd,nd->np", rows[pool], rows[chosen]), 0))
            distance[(DETOUR * detour <= distance) | (pool == chosen[:, None])] = np.inf
    source, place = np.nonzero(kept >= 0)
    target = kept[source, place]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    rank = np.arange(len(target)) - np.searchsorted(target, target)
    back = np.full((n, DEGREE), -1)
    back[target[rank < DEGREE], rank[rank < DEGREE]] = source[rank < DEGREE]
    return np.concatenate([kept, back], axis=1)


def in_range(rows: np.ndarray, links: np.ndarray, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) of the pairs with a cosine of at least ``least`` that a search from the medoid finds."""
    q, n = len(queries), len(rows)
    seen = np.zeros((q, n), bool)
    spread = np.zeros((q, n), bool)
    medoid = int(np.argmax(rows @ rows.mean(axis=0)))
    hits: list[np.ndarray] = []

    def visit(who: np.ndarray, what: np.ndarray) -> np.ndarray:
        """Similarity of new pairs; those in range are kept."""
        seen[who, what] = True
        cosine = np.concatenate([np.einsum("pd,pd->p", queries[who[i : i + _PAIRS]], rows[what[i : i + _PAIRS]]) for i in range(0, len(who), _PAIRS)] or [np.empty(0)])
        hits.append(np.stack([who, what])[:, cosine >= least])
        return cosine

    everyone = np.arange(q)
    beam = np.full((q, BEAM), medoid)
    closeness = np.full((q, BEAM), -np.inf)
    closeness[:, 0] = visit(everyone, np.full(q, medoid))
    while True:
        waiting = np.where(spread[everyone[:, None], beam], -np.inf, closeness)
        pick = waiting.argmax(axis=1)
        active = np.flatnonzero(np.isfinite(waiting[everyone, pick]))
        if not len(active):
            break
        node = beam[active, pick[active]]
        spread[active, node] = True
        near = links[node]
        new = (near >= 0) & ~seen[active[:, None], near]
        found = np.full(near.shape, -np.inf)
        row, place = np.nonzero(new)
        found[row, place] = visit(active[row], near[row, place])
        both, values = np.concatenate([beam[active], near], axis=1), np.concatenate([closeness[active], found], axis=1)
        top = np.argpartition(-values, BEAM - 1, axis=1)[:, :BEAM]
        beam[active], closeness[active] = np.take_along_axis(both, top, axis=1), np.take_along_axis(values, top, axis=1)
    at = 0
    while at < len(hits):
        who, what = hits[at]
        at += 1
        fresh = ~spread[who, what]
        who, what = who[fresh], what[fresh]
        spread[who, what] = True
        for start in range(0, len(who), _PAIRS):
            near = links[what[start : start + _PAIRS]]
            row, place = np.nonzero((near >= 0) & ~seen[who[start : start + _PAIRS, None], near])
            if len(row):
                pairs = np.unique(who[start + row] * n + near[row, place])
                visit(pairs // n, pairs % n)
    return tuple(np.concatenate(hits, axis=1))


def _first_shared(a: list[np.ndarray], b: list[np.ndarray], who: np.ndarray, what: np.ndarray) -> np.ndarray:
    """The smallest shard that ``a[who]`` and ``b[what]`` are both in, for each pair."""
    none = np.iinfo(np.int64).max
    width = max(map(len, [*a, *b]))
    left, right = (np.stack([np.pad(row, (0, width - len(row)), mode="edge") for row in rows]) for rows in (a, b))
    shared = np.full(len(who), none)
    for start in range(0, len(who), _PAIRS):
        part = slice(start, start + _PAIRS)
        theirs = right[what[part]]
        for column in left[who[part]].T:
            shared[part] = np.minimum(shared[part], np.where((theirs == column[:, None]).any(axis=1), column, none))
    return shared


def _linked(group: pd.DataFrame) -> pd.DataFrame:
    """The graph of a part as lists of ids."""
    ids = group["id"].to_numpy()
    lists = [ids[row[row >= 0]] for row in pruned_graph(matrix(group["vector"]))]
    return pd.DataFrame({"id": ids, "near": lists})


def _searched(least: float):
    def search(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        """Links that belong to this shard: how many each query has, and a neighbour that leads to its group."""
        if not len(queries) or not len(members):
            return pd.DataFrame({"id": [], "links": [], "leader": []}, dtype=np.int64)
        members = members.sort_values("id")
        ids, mine = members["id"].to_numpy(), queries["id"].to_numpy()
        lists = [np.asarray(near, np.int64) for near in members["near"]]
        links = np.full((len(ids), max(1, max(map(len, lists)))), -1)
        for k, near in enumerate(lists):
            place = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
            place = np.unique(place[ids[place] == near])
            links[k, : len(place)] = place
        who, what = in_range(matrix(members["vector"]), links, matrix(queries["vector"]), least)
        # Two vectors can meet in two shards; the link counts in the first that both are in.
        shard = int(members["shard"].iloc[0])
        good = (_first_shared(list(queries["shards"]), list(members["shards"]), who, what) == shard) & (mine[who] != ids[what])
        who, what = who[good], what[good]
        count = np.bincount(who, members["copies"].to_numpy()[what], len(mine)).astype(np.int64)
        # Equal leaders, spread until nothing changes, stand for all links between these rows.
        lead, own = ids.copy(), mine.copy()
        while True:
            before = own.copy(), lead.copy()
            np.minimum.at(own, who, lead[what])
            np.minimum.at(lead, what, own[who])
            if (own == before[0]).all() and (lead == before[1]).all():
                break
        return pd.concat([pd.DataFrame({"id": mine, "links": count, "leader": own}), pd.DataFrame({"id": ids, "links": 0, "leader": lead})]).query("links > 0 or leader != id")

    return search


def near_vectors(vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``least``, and group them by their links.

    Returns for each row the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable by links) and ``kept`` (whether
    that is its own). A null label, a zero vector, and a vector that is null,
    empty or holds null or non-finite components are linked with nothing.
    Vectors of different sizes are not compared. Rows that repeat an id count as
    vectors of their own and all show the smallest group and the most links
    among them. An empty table gives an empty one. Every link is a true one; a few
    links of vectors that lie between shards can be missed.
    """
    spark = vectors.sparkSession
    source = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).cast("string").alias("label"))
    rows = saved(doubles(source.where("label is not null"), "id", "vector", unit_vector, "label"), "vectors")
    classes = saved(rows.groupBy("label", "size", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "classes")

    centres = min(classes.count() // SHARD_ROWS + 1, MOST_CENTRES)
    sample = classes.orderBy(F.xxhash64("id")).limit(4 * centres).select("size", "vector").collect()
    shared = spark.sparkContext.broadcast(_centres([(row["size"], bytes(row["vector"])) for row in sample], centres, least))

    def assign(batch: pa.RecordBatch) -> pa.RecordBatch:
        chosen = []
        for size, vector in zip(batch.column(2).to_pylist(), batch.column(1).to_pylist(), strict=True):
            points = shared.value.get(size)
            if points is None:
                chosen.append([0])
                continue
            closeness = points @ np.frombuffer(vector)
            # Two vectors in range differ by about this much in their closeness to a centre.
            slack = np.sqrt((2 - 2 * min(least, 1)) / size)
            chosen.append(np.flatnonzero(closeness >= np.sort(closeness)[-2:][0] - slack).tolist())
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(chosen, pa.list_(pa.int64()))], names=[*batch.schema.names, "shards"])

    placed = map_batches(classes.select("id", "vector", "size", "label", "copies"), assign, "id long, vector binary, size int, label string, copies long, shards array<long>")
    placed = saved(placed.withColumn("shard", F.explode(F.array_distinct("shards"))), "shards")
    key = ["label", "size", "shard"]
    parts = placed.groupBy(*key).agg((F.floor(F.count(F.lit(1)) / PART_ROWS) + 1).alias("parts"))
    placed = placed.join(parts, key).withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    lists = placed.groupBy(*key, "part").applyInPandas(_linked, "id long, near array<long>")
    united = saved(lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")), "lists")

    queries = placed.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    members = placed.join(united, "id").withColumnRenamed("part", "other").select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    # New column names' identities, so that both sides of the search can come from the same table.
    members = members.select(*(F.col(name).alias(name) for name in members.columns))
    key += ["part", "other"]
    found = saved(queries.groupBy(*key).cogroup(members.groupBy(*key)).applyInPandas(_searched(least), "id long, links long, leader long"), "links")

    groups = components(found.select(F.col("id").alias("a"), F.col("leader").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = classes.join(groups, "id", "left").join(counts, "id", "left").select(
        "label", "size", "vector", F.coalesce("component", "id").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    linked = rows.join(known, ["label", "size", "vector"]).groupBy("id").agg(F.min("component").alias("component"), F.max("n_links").alias("n_links"))
    return source.select("id").join(linked, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"))


def _centres(sample: list[tuple[int, bytes]], most: int, least: float) -> dict[int, np.ndarray]:
    """Centres for each vector size: sampled vectors that are not near-duplicates of each other."""
    out: dict[int, list[np.ndarray]] = {}
    for size, vector in sample:
        row, chosen = np.frombuffer(vector), out.setdefault(size, [])
        if len(chosen) < most and all(row @ other < least - 0.1 for other in chosen):
            chosen.append(row)
    return {size: np.stack(chosen) for size, chosen in out.items()}


def recall(vectors: DataFrame, links: DataFrame, least: float = 0.98, sample_rows: int = 200, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> float:
    """Share of the true links of at most ``sample_rows`` vectors, linked or not, that ``links`` (of ``near_vectors``) counts, by brute force."""
    source = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).cast("string").alias("label")).where("label is not null")
    rows = doubles(source, "id", "vector", unit_vector, "label")
    sample = rows.orderBy(F.xxhash64("id")).limit(sample_rows).collect()
    if not sample:
        return 1.0
    shared = vectors.sparkSession.sparkContext.broadcast([(row["id"], row["label"], bytes(row["vector"])) for row in sample])

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = batch.to_pydict()
        true = np.zeros(len(shared.value), np.int64)
        for k, (own, label, vector) in enumerate(shared.value):
            same = [v for i, lab, v in zip(values["id"], values["label"], values["vector"], strict=True) if lab == label and i != own and len(v) == len(vector)]
            true[k] = (matrix(same) @ np.frombuffer(vector) >= least).sum() if same else 0
        return pa.RecordBatch.from_arrays([pa.array([row[0] for row in shared.value], pa.int64()), pa.array(true)], names=["id", "true"])

    true = map_batches(rows.select("id", "vector", "label"), count, "id long, true long").groupBy("id").agg(F.sum("true").alias("true"))
    total = true.join(links.select(F.col(id_col).alias("id"), "n_links"), "id").agg(F.sum("n_links"), F.sum("true")).first()
    return total[0] / total[1] if total[1] else 1.0


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings within their label, at a cosine of 0.98."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
