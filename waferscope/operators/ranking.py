"""Exact row positions within groups without gathering a group in one task.

A window ``row_number() over (partition by g order by o)`` sends each group to
one task, which fails when one group holds a large share of the rows. Here
each group's rows are cut into value buckets of its first order column, with
bucket bounds taken from approximate per-group quantiles. The bounds are
collected once (a few numbers per group), so the bucket of a row is a fixed
function of the row and every branch of the plan sees the same buckets. Rows
are numbered inside each (group, bucket) and shifted by the number of rows of
the same group in lower buckets, from a small table with one row per group
and bucket. A hot group is spread over as many tasks as it has buckets.

When the first order column is not numeric (or a timestamp), the rows are
range-partitioned instead and that partitioning is checkpointed once, since
range bounds come from a random sample.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waferscope.functions.names import ntz_micros
from waferscope.session import materialize

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _sort_key(df: DataFrame, name: str) -> Column | None:
    dtype = df.schema[name].dataType
    if isinstance(dtype, NUMERIC):
        return F.col(name).cast("double")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return ntz_micros(F.col(name)).cast("double")
    return None


def _offsets(counted: DataFrame, group: list[str], unit: str) -> DataFrame:
    before = Window.partitionBy(*group).orderBy(unit).rowsBetween(Window.unboundedPreceding, -1)
    return counted.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")


def positions(df: DataFrame, group: Sequence[str], order: Sequence[str], out: str = "pos",
              partitions: int | None = None) -> DataFrame:
    """Add ``out``: 1-based position of each row in its group, by ``order`` (ties broken by ``order`` only)."""
    group = list(group)
    order_cols = [F.col(o) for o in order]
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = _sort_key(df, order[0])
    if key is None:
        ranged = materialize(df.repartitionByRange(n, *[F.col(g) for g in group], *order_cols).withColumn(
            "_unit", F.spark_partition_id()))
        local_w = Window.partitionBy("_unit", *group).orderBy(*order_cols)
        numbered = ranged.withColumn("_local", F.row_number().over(local_w))
        counts = ranged.groupBy("_unit", *group).agg(F.count(F.lit(1)).alias("_n"))
    else:
        probs = [i / n for i in range(1, n)] or [0.5]
        keyed = df.withColumn("_key", key)
        rows = keyed.groupBy(*group).agg(F.percentile_approx("_key", probs, 10000).alias("_bounds")).collect()
        if group:
            schema = T.StructType([*[df.schema[g] for g in group],
                                   T.StructField("_bounds", T.ArrayType(T.DoubleType()))])
            bounds = spark.createDataFrame([tuple(r) for r in rows], schema)
            # one row per group, collected above, so its size is known
            joined = keyed.join(F.broadcast(bounds), group, "left")
        else:
            edges = rows[0]["_bounds"] if rows and rows[0]["_bounds"] is not None else []
            joined = keyed.withColumn("_bounds", F.array(*[F.lit(float(b)) for b in edges]).cast("array<double>"))
        bucket = F.when(F.col("_key").isNull(), F.lit(-1)).otherwise(
            F.size(F.filter(F.coalesce("_bounds", F.array().cast("array<double>")), lambda b: b < F.col("_key"))))
        bucketed = joined.withColumn("_unit", bucket).drop("_key", "_bounds")
        local_w = Window.partitionBy(*group, "_unit").orderBy(*order_cols)
        numbered = bucketed.withColumn("_local", F.row_number().over(local_w))
        counts = bucketed.groupBy(*group, "_unit").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _offsets(counts, group, "_unit")
    return numbered.join(offsets, [*group, "_unit"]).withColumn(
        out, (F.col("_offset") + F.col("_local")).cast("long")).drop("_unit", "_local", "_offset")


#: Size of the sketches that bracket quantiles; their ranks are off by at most one in so many.
_ACCURACY = 10_000
#: Share of a group's ranks that a bracket spans on each side of its quantile, ten times the sketch's error.
_MARGIN = 10 / _ACCURACY


def _brackets(values: DataFrame, group: list[str], probs: Sequence[float]) -> DataFrame:
    """Number of values ``_n`` of each group and, for each quantile, bounds ``_from`` and ``_to`` that enclose it.

    A group no larger than its sketch lies inside its brackets as a whole.
    """
    low, high = [max(p - _MARGIN, 0.0) for p in probs], [min(p + _MARGIN, 1.0) for p in probs]
    found = values.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", low + high, _ACCURACY).alias("_q"))
    whole = F.col("_n") <= _ACCURACY
    ends = {"_from": [F.when(whole | F.lit(p == 0), float("-inf")).otherwise(F.get("_q", F.lit(i))) for i, p in enumerate(low)],
            "_to": [F.when(whole | F.lit(p == 1), float("inf")).otherwise(F.get("_q", F.lit(len(low) + i))) for i, p in enumerate(high)]}
    return found.select(*group, "_n", *(F.array(*columns).alias(name) for name, columns in ends.items()))


def grouped_quantiles(df: DataFrame, group: Sequence[str], value: str | Column,
                      probs: Sequence[float], few_groups: bool = False) -> DataFrame:
    """Exact quantiles per group with linear interpolation between order statistics.

    The ``p`` quantile of ``n`` sorted values sits at 0-based position
    ``h = p * (n - 1)`` and is ``v[floor(h)] + frac(h) * (v[floor(h) + 1] - v[floor(h)])``.
    A sketch first brackets each quantile. A second pass counts the values
    between the brackets and puts only those inside them in order, about two in
    a thousand of a large group for each quantile, so the sort stays small
    however large a group is, and partial counts are taken before the shuffle.
    With ``few_groups`` the brackets are broadcast; set it only where the number
    of groups is bounded. Returns ``group... , q`` with ``q`` in the order of
    ``probs``. Null and NaN values are ignored, groups without others are
    absent, and a null key is a group of its own.
    """
    group = list(group)
    v = F.col(value) if isinstance(value, str) else value
    values = df.select(*group, v.cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    brackets = _brackets(values, group, probs)
    if group:
        named = brackets.withColumnsRenamed({g: f"_key_{g}" for g in group})
        same = reduce(Column.__and__, [F.col(g).eqNullSafe(F.col(f"_key_{g}")) for g in group])
        known = values.join(F.broadcast(named) if few_groups else named, same)
    else:
        n, low, high = brackets.first()
        if not n:
            return values.select(F.array("_v").alias("q")).where(F.lit(False))
        known = values.withColumns({"_n": F.lit(n).cast("long"), "_from": F.lit(low).cast("array<double>"), "_to": F.lit(high).cast("array<double>")})
    inside = F.exists(F.arrays_zip("_from", "_to"), lambda b: F.col("_v").between(b["_from"], b["_to"]))
    below = F.array_max(F.filter(F.concat("_from", "_to"), lambda b: b < F.col("_v")))
    # Values outside all brackets are only counted, under the bound before them.
    cells = (known.select(*group, "_n", (~inside).alias("_far"), F.when(inside, F.col("_v")).otherwise(F.coalesce(below, F.lit(float("-inf")))).alias("_at"))
             .groupBy(*group, "_n", "_at", "_far").agg(F.count(F.lit(1)).alias("_count")))
    order = Window.partitionBy(*group).orderBy("_at", "_far").rowsBetween(Window.unboundedPreceding, 0)
    placed = cells.withColumn("_last", F.sum("_count").over(order)).withColumn("_first", F.col("_last") - F.col("_count") + 1)

    def at(place: Column) -> Column:
        return F.coalesce(F.max(F.when(place.between(F.col("_first"), F.col("_last")) & ~F.col("_far"), F.col("_at"))),
                          F.raise_error("a quantile lies outside its bracket").cast("double"))

    def quantile(p: float) -> Column:
        h = F.lit(float(p)) * (F.col("_n") - 1)
        low = at(F.floor(h) + 1)
        return low + F.max(h - F.floor(h)) * (at(F.least(F.floor(h) + 2, F.col("_n"))) - low)

    return placed.groupBy(*group).agg(F.array(*map(quantile, probs)).alias("q"))
