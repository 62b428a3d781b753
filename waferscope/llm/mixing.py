"""Mixing of document sources to target amounts of words by weighted sampling without replacement.

A source whose target exceeds its size is first taken whole, as often as it fits.
The rest of the target goes to documents in a random order in which better texts
come earlier: each draws an exponential key, divided by its quality weight, and
the words of the documents with the smallest keys are added up to the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waferscope.llm.tables import saved

WORD = r"[^\x20\x09-\x0D]+"
_MARK = r"[0-9*$%&#@|<>{}\[\]_=+~^/\\!]"
#: A word that the next one repeats.
_REPEATED = r"(?<![^\x20\x09-\x0D])([^\x20\x09-\x0D]++)[\x20\x09-\x0D]++(?=\1(?![^\x20\x09-\x0D]))"
#: Key ranges that a source is cut into, at each of two levels, to find where its budget ends.
_RANGES = 512


def word_count(text: Column) -> Column:
    """Number of words, runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_weight(text: Column, words: Column) -> Column:
    """Quality weight of a text of so many ``words``, 0.1 to 1: high if few characters are digits or marks and few words repeat the one before."""
    marks = F.regexp_count(text, F.lit(_MARK)) / F.nullif(F.length(text), F.lit(0))
    repeats = F.regexp_count(text, F.lit(_REPEATED)) / F.nullif(words, F.lit(0))
    return F.coalesce(F.greatest((1 - marks) * (1 - repeats), F.lit(0.1)), F.lit(0.1))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), percent: int = 150, most: int = 2) -> DataFrame:
    """Target words of each source: (source, source_size, target).

    ``sizes`` has one row per source with its ``source_size``. Sources by code
    point, null last, weigh ``weights`` in turn and share ``percent`` of all
    words; no target exceeds ``most`` times its source's size, and what is cut
    off is shared again by weight among the others.
    """
    # One row per source, so the windows over all of them stay small.
    every = Window.partitionBy(F.lit(0))
    place = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    rows = sizes.select("source", "source_size", weight.alias("weight")).withColumn("limit", F.col("source_size") * float(most))
    # In order of their limits per weight, sources are full until the others' common share no longer reaches the limit.
    order = every.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) * (percent / 100) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    share = left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    rows = rows.withColumn("share", share).withColumn("fits", F.col("share") * F.col("weight") < F.col("limit"))
    first = F.min(F.when(F.col("fits"), F.struct((F.col("limit") / F.col("weight")).alias("ratio"), "share"))).over(every)
    return rows.withColumn("common", first["share"]).select("source", "source_size", F.least("limit", F.coalesce(F.col("common") * F.col("weight"), "limit")).alias("target"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes: (id, size, source_size, target, taken).

    ``taken`` counts repeats: a source with a target of at least its size is
    taken whole once or more, then documents in key order until the budget is
    spent; the last one is taken in part. Keys depend only on id, text and
    ``seed``, so reruns agree, and equal keys rank by id. Documents without words
    take none. A null source is a source of its own. Other columns are not read.
    """
    chance = (F.xxhash64(F.col(id_col), F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col)).alias("size"), F.col(text_col).alias("text"), chance.alias("chance"))
    rows = saved(rows.select("id", "source", "size", (-F.log("chance") / text_weight(F.col("text"), F.col("size"))).alias("key")), "sizes")
    targets = saved(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("epochs", epochs).withColumn("budget", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
    known = rows.join(plan.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")

    # The budget ends in one range of keys, and in one smaller range of that; only its documents are put in order.
    spot = 1 - F.exp(-F.col("key"))
    coarse, fine = F.floor(spot * _RANGES), F.floor(spot * _RANGES * _RANGES) % _RANGES
    known = known.withColumns({"coarse": coarse, "fine": fine, "before": F.lit(0).cast("long")})
    for level, within in (("coarse", []), ("fine", ["coarse"])):
        known = _narrowed(known, level, within)
    order = Window.partitionBy("source", "coarse", "fine").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, -1)
    last = known.where("state = 0").withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(order), F.lit(0)))
    part = F.greatest(F.lit(0), F.least("size", F.col("budget") - F.col("before")))
    result = known.where("state <> 0").withColumn("part", F.when(F.col("state") < 0, F.col("size")).otherwise(0)).unionByName(last.withColumn("part", part))
    return result.select(F.col("id").alias(id_col), "size", "source_size", "target", (F.col("epochs") * F.col("size") + F.col("part")).cast("long").alias("taken"))


def _narrowed(rows: DataFrame, level: str, within: list[str]) -> DataFrame:
    """Set ``state``: -1 for documents in key ranges that the budget covers, 1 for those beyond it, 0 for the range where it ends.

    ``before`` becomes the number of words in the ranges before a document's own.
    """
    if "state" not in rows.columns:
        rows = rows.withColumn("state", F.lit(0))
    group = ["source", *within]
    sums = rows.where("state = 0").groupBy(*group, level).agg(F.sum("size").alias("words"))
    sums = sums.withColumn("ahead", F.sum("words").over(Window.partitionBy(*group).orderBy(level)) - F.col("words"))
    keys = [*group, level]
    named = sums.select(*(F.col(name).alias(f"_{name}") for name in keys), "words", "ahead")
    match = F.lit(True)
    for name in keys:
        match &= F.col(name).eqNullSafe(F.col(f"_{name}"))
    joined = rows.join(named, match, "left")
    start = F.col("before") + F.col("ahead")
    state = F.when(F.col("state") != 0, F.col("state")).when(start + F.col("words") <= F.col("budget"), -1).when(start >= F.col("budget"), 1).otherwise(0)
    return joined.withColumns({"state": state, "before": F.when(F.col("state") == 0, start).otherwise(F.col("before"))}).select(*rows.columns)


def mixed_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as ``mixed_documents`` takes it, all columns kept.

    A document taken in part comes last, with its first words joined by single
    spaces. Rows are told apart by id, source and text, so those without an id
    and different texts under one id have their own amounts. Rows equal in all
    three are one document that may be taken as often as all of them together.
    """
    parts = (F.concat(F.coalesce(F.col(name).cast("string"), F.lit("\0")), F.lit("\n")) for name in ("doc_id", "source", "text"))
    key = F.md5(F.concat(*parts).cast("binary"))
    keyed = docs.withColumn("_key", key)
    counts = mixed_documents(keyed, "_key").groupBy("_key").agg(F.first("size").alias("_size"), F.sum("taken").alias("_taken")).where("_taken > 0")
    rows = keyed.dropDuplicates(["_key"]).join(counts, "_key")
    copies = F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size")))
    rows = rows.withColumn("_copy", F.explode(copies)).withColumn("_left", F.col("_taken") - (F.col("_copy") - 1) * F.col("_size"))
    beginning = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), F.col("_left").cast("int")), " ")
    return rows.withColumn("text", F.when(F.col("_left") < F.col("_size"), beginning).otherwise(F.col("text"))).select(*docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document."""
    return mixed_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
