"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold. Candidates come from hash tables whose keys pair
one key of a first collection with one of a second: 2 x 8 short keys give 64
tables, so 48 minhashes do the work of 384. Every candidate is then confirmed
on the full sets.

Documents with equal sets are one class from the start. Within a table's
bucket, members are compared with three leaders and not with each other, so the
number of comparisons grows with the number of documents, however large a group
of copies is. One leader is the member that shares most keys with others: the
one nearest to what the copies were made from. A text that resembles a leader
but stays out of its group may still be linked to another member, or to a text
that stayed out too. Such links are found exactly, by the edits that both texts
share against the group's center, for all texts that lie near a common leader.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferscope.llm.tables import components, map_batches, saved
from waferscope.llm.words import mixed, shingles, texts

#: Keys of each of the two collections, and minhashes in each key.
KEYS, DEPTH = 8, 3
_HASHES = 2 * KEYS * DEPTH
_MULTIPLIERS = mixed(np.arange(1, _HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_BLOCK = 4096


def minhashes(values: np.ndarray) -> np.ndarray:
    """The smallest image of a non-empty set under each of the hash functions."""
    least = np.full(_HASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(values), _BLOCK):
        np.minimum(least, (values[start : start + _BLOCK, None] * _MULTIPLIERS).min(axis=0), out=least)
    return least


def _sketches(words: int):
    def sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, digests, keys, prints = [], [], [], []
        for text in texts(batch.column(1)):
            values = shingles(text.lower(), words)
            sizes.append(len(values))
            if not len(values):
                digests.append(None), keys.append(None), prints.append(None)
                continue
            least = mixed(minhashes(values))
            halves = least.reshape(2 * KEYS, DEPTH)
            digests.append(xxhash.xxh3_128_digest(values.tobytes()))
            keys.append(mixed(halves[:, 0] + np.uint64(3) * halves[:, 1] + np.uint64(5) * halves[:, 2] + np.arange(2 * KEYS, dtype=np.uint64)).view(np.int64))
            prints.append(least.astype(np.uint8).tobytes())
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(prints, pa.binary())],
            names=["id", "n_shingles", "digest", "keys", "print"])

    return sketch


def _sets(words: int):
    def sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = [shingles(text.lower(), words).view(np.int64) for text in texts(batch.column(1))]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.list_(pa.int64()))], names=["id", "values"])

    return sets


def _floor(similarity: float) -> int:
    """Places in which the sketches of two sets of this similarity agree, less four standard deviations."""
    return int(_HASHES * similarity - 4 * (_HASHES * similarity * (1 - similarity)) ** 0.5)


def _alike(floor: int):
    """Keep pairs (a, b, print_a, print_b) whose sketches agree in at least ``floor`` places."""

    def alike(batch: pa.RecordBatch) -> pa.RecordBatch:
        a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, _HASHES) for k in (2, 3))
        return batch.select(["a", "b"]).filter(pa.array((a == b).sum(axis=1) >= floor))

    return alike


def _compared(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that may reach the similarity by the sizes and sketches of their sets."""
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("id").alias(side), F.col("print").alias(f"print_{side}"), F.col("n").alias(f"n_{side}")), side)
    pairs = pairs.where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
    return map_batches(pairs.select("a", "b", "print_a", "print_b"), _alike(_floor(percent / 100)), "a long, b long")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the similarity."""
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.select("a", "b", common.alias("common"), (F.size("set_a") + F.size("set_b") - common).alias("all")).where(
        F.col("common") * 100 >= F.col("all") * percent).select("a", "b")


def _around(pairs: DataFrame, groups: DataFrame, links: DataFrame) -> DataFrame:
    """Texts that lie near each other without being in one group, as (component, center, id, home).

    ``home`` is the group a text belongs to. All that lies near a group is put
    around the largest group among it, ``component``, whose members are listed
    too; ``center`` is the one with most links. A large group so meets its
    surroundings once, and its own members differ little from the center.
    """
    homes = saved(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(groups, "id", "left").select(
        "id", F.coalesce("component", "id").alias("home")), "homes")
    for side in ("a", "b"):
        pairs = pairs.join(homes.toDF(side, f"home_{side}"), side)
    apart = pairs.where("home_a <> home_b")
    near = saved(apart.selectExpr("home_b place", "a id", "home_a home").unionByName(
        apart.selectExpr("home_a place", "b id", "home_b home")).distinct(), "near")
    sizes = homes.groupBy("home").agg(F.count(F.lit(1)).alias("size"))
    met = near.select("place", "home").unionByName(near.select("place", F.col("place").alias("home"))).distinct()
    targets = saved(met.join(sizes, "home").groupBy("place").agg(F.max(F.struct("size", "home"))["home"].alias("component")), "targets")
    rows = near.join(targets, "place").select("component", "id", "home").unionByName(
        homes.join(targets.withColumnRenamed("place", "home"), "home").select("component", "id", "home")).unionByName(
        homes.join(targets.select(F.col("component").alias("home")).distinct(), "home").select(F.col("home").alias("component"), "id", "home")).distinct()
    degrees = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("degree"))
    centers = groups.join(degrees, "id").groupBy("component").agg(F.max(F.struct("degree", "id"))["id"].alias("center"))
    return rows.join(centers, "component", "left").withColumn("center", F.coalesce("center", "component")).where("id <> center")


def _missed(pairs: DataFrame, groups: DataFrame, links: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between a text that lies near a group and the group's members or other texts near it.

    Each text is written as its edits: the shingles in which it differs from
    the group's center. With ``cost`` = ``percent`` for each shingle added and
    100 for each one missing, x and y reach the similarity exactly if
    (100 + percent) * shared edits >= cost(x) + cost(y) - (100 - percent) * size of the center.
    A text that is not linked to the center costs more than that last term, so
    it shares edits with every text it is linked to, and about half of the
    other's. Texts therefore meet in an index of their rarest edits only, and
    members with other edits never do, however large the group is.
    """
    whole = 100 + percent
    rows = _around(pairs, groups, links).join(sets.toDF("center", "base"), "center").join(sets, "id")
    edits = saved(
        rows.withColumn("missing", F.array_except("base", "values")).withColumn("added", F.array_except("values", "base")).select(
            "component", "center", "id", "home", F.concat("missing", "added").alias("edits"),
            (F.size("added") * percent + F.size("missing") * 100).cast("long").alias("cost"),
            (F.size("base") * (100 - percent)).cast("long").alias("free")), "edits")
    direct = edits.where("home <> component and cost <= free").select("id", F.col("center").alias("other"))

    each = edits.select("component", "id", "home", "cost", "free", F.explode("edits").alias("edit"))
    shared = each.groupBy("component", "edit").agg(F.count(F.lit(1)).alias("often"), F.min("home").alias("low"), F.max("home").alias("high")).where(
        "low <> high").select("component", "edit", "often")
    common = saved(each.join(shared, ["component", "edit"]).groupBy("component", "id", "home", "cost", "free").agg(
        F.array_sort(F.collect_list(F.struct("often", "edit")))["edit"].alias("edits")), "shared-edits")

    def rarest(rows: DataFrame, least: str, name: str) -> DataFrame:
        """An index of the edits of which two texts must share one if they share at least ``least`` / ``whole`` in all."""
        kept = rows.withColumn("kept", F.size("edits") - F.ceil(F.expr(least) / whole).cast("int") + 1).where("kept > 0")
        return kept.select("component", F.explode(F.slice("edits", 1, F.col("kept"))).alias("edit"), F.struct(
            "id", "home", "cost", "free", F.size("edits").alias("n")).alias(name))

    near = rarest(common.where("home <> component and cost > free"), f"cost - free + {percent}", "x")
    met = near.join(rarest(common, "cost + 1", "y"), ["component", "edit"]).where(
        f"x.home <> y.home and least(x.n, y.n) * {whole} >= x.cost + y.cost - x.free")
    met = met.select("component", F.col("x.id").alias("id"), F.col("y.id").alias("other"), F.expr("x.cost + y.cost - x.free").alias("least")).distinct()
    found = met.join(common.select("component", "id", "edits"), ["component", "id"]).join(
        common.select("component", F.col("id").alias("other"), F.col("edits").alias("others")), ["component", "other"]).where(
        F.size(F.array_intersect("edits", "others")) * whole >= F.col("least")).select("id", "other")
    return direct.unionByName(found).select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _candidates(classes: DataFrame) -> DataFrame:
    """Pairs (a, b) of classes that share a table's bucket, each member with the bucket's leaders."""
    short = classes.select("id", F.posexplode("keys").alias("place", "key"))
    shared = short.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    crowd = short.join(shared, "key").groupBy("id").agg(
        F.sum("members").alias("crowd"),
        F.collect_list(F.when(F.col("place") < KEYS, F.col("key"))).alias("first"),
        F.collect_list(F.when(F.col("place") >= KEYS, F.col("key"))).alias("second"))
    rows = crowd.select("id", "crowd", F.explode("first").alias("one"), "second").select(
        "id", "crowd", "one", F.explode("second").alias("two")).select("id", "crowd", F.xxhash64("one", "two").alias("table_key"))
    rows = saved(rows, "buckets")
    chance = F.struct(F.xxhash64("id").alias("draw"), "id")
    leaders = rows.groupBy("table_key").agg(
        F.count(F.lit(1)).alias("members"), F.max(F.struct("crowd", "id"))["id"].alias("central"),
        F.min(chance)["id"].alias("low"), F.max(chance)["id"].alias("high")).where("members > 1")
    return (rows.join(leaders, "table_key").select("id", F.explode(F.array("central", "low", "high")).alias("leader"))
            .where("id <> leader").select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100, directly or by a chain.

    Letters A-Z are lower-cased and words are split at ASCII white space. A
    text with fewer than ``words`` words is one shingle; a null, empty or blank
    text has none and is linked with nothing. Returns a row for each input row:
    the id, ``n_shingles``, ``component_id`` (the smallest id of its group) and
    ``kept`` (whether that is its own id). Other columns are not read. Rows
    that repeat an id share its group. A link right at the threshold is found
    with a probability of 0.998 for each leader, higher ones nearly surely.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = saved(map_batches(source, _sketches(words), "id long, n_shingles long, digest binary, keys array<long>, print binary"), "sketches")
    classes = saved(sketches.where("digest is not null and id is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("keys").alias("keys"), F.first("print").alias("print"), F.first("n_shingles").alias("n")), "classes")

    # Two texts that resemble a third one are at most twice as far from each other as from it.
    pairs = saved(_compared(_candidates(classes), classes, max(2 * percent - 100, 0)), "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = saved(map_batches(source.join(wanted.hint("shuffle_hash"), "id", "left_semi"), _sets(words), "id long, values array<long>").dropDuplicates(["id"]), "sets")
    links = saved(_linked(_compared(pairs, classes, percent), sets, percent), "links")
    groups = components(links)
    more = saved(_missed(pairs, groups, links, sets, percent), "more-links")
    if not more.isEmpty():
        groups = components(links.unionByName(more))
    found = classes.join(groups, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    return sketches.join(found, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at a similarity of 0.85, on sets of five-word shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), percent=85)
