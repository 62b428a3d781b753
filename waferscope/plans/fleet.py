"""Watching the fleet: chambers that run apart from their sisters, faulty runs, and what low-yield wafers have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waferscope.functions.stats import f_test_pvalue
from waferscope.operators.ranking import grouped_quantiles
from waferscope.plans.ingest import curate_trace_hour
from waferscope.plans.trace_scores import STATISTICS, step_statistics
from waferscope.session import materialize
from waferscope.sources.tables import run_table, yield_table

TYPE = "equipment_type_structure_name"
_CHAMBER = [TYPE, "equipment_name", "chamber_name"]
#: A spread within groups below this share of the whole is what rounding leaves of none.
_NO_SPREAD = 1e-12


def chamber_curves(ticks: DataFrame) -> DataFrame:
    """Compare each chamber's mean curve of each sensor and step with that of all other chambers of its type.

    Readings are lined up by their place in the step, counted from the run's
    first tick there. ``bias`` and ``gap`` are the mean and the root mean square
    of the difference over the places that both curves have; a chamber without
    such a place is left out. NaN is no reading, and ticks without a step or a
    sequence number do not count.
    """
    placed = ticks.where("step is not null and sequence is not null")
    starts = placed.groupBy("jid", "step").agg(F.min("sequence").alias("first"))
    value = F.col("value")
    readings = placed.join(starts, ["jid", "step"]).select(
        *_CHAMBER, "jid", "step", (F.col("sequence") - F.col("first")).alias("position"), F.explode("sensors").alias("sensor", "value")).where(
        value.isNotNull() & ~F.isnan(value))
    curve = [*_CHAMBER, "step", "sensor"]
    points = readings.groupBy(*curve, "position").agg(F.sum("value").alias("total"), F.count("value").alias("n"))
    fleet = Window.partitionBy(TYPE, "step", "sensor", "position")
    others = points.withColumn("n_others", F.sum("n").over(fleet) - F.col("n")).withColumn("others", F.sum("total").over(fleet) - F.col("total"))
    apart = F.col("total") / F.col("n") - F.col("others") / F.col("n_others")
    compared = others.where("n_others > 0").withColumn("apart", apart).groupBy(*curve).agg(
        F.count(F.lit(1)).alias("positions"), F.avg("apart").alias("bias"), F.sqrt(F.avg(F.col("apart") * F.col("apart"))).alias("gap"))
    runs = readings.select(*curve, "jid").distinct().groupBy(*curve).agg(F.count(F.lit(1)).alias("runs"))
    return compared.join(runs, curve).select(*curve, "runs", "positions", "bias", "gap")


def compare_chambers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor curves of every chamber against its sister chambers, over all cleaned ticks."""
    return chamber_curves(curate_trace_hour(spark, data_dir))


def abnormal_runs(statistics: DataFrame, limit: float = 6.0) -> DataFrame:
    """How far each run's step statistics lie outside the middle half of all runs of the same equipment type.

    A distance counts interquartile ranges beyond the nearer quartile.
    Statistics whose quartiles coincide are not judged. Returns for each run the
    number of statistics judged, of those beyond ``limit``, and the greatest
    distance with the name of its statistic.
    """
    cell = [TYPE, "step", "sensor", "statistic"]
    long = materialize(statistics.select("jid", TYPE, "step", "sensor", F.explode(
        F.create_map(*[x for name in STATISTICS for x in (F.lit(name), F.col(name))])).alias("statistic", "x")).where("x is not null"))
    quartiles = grouped_quantiles(long, cell, "x", [0.25, 0.75]).select(*cell, F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))
    x, q1, q3 = F.col("x"), F.col("q1"), F.col("q3")
    judged = q3 - q1 > 1e-9 * (F.abs(q1) + F.abs(q3))
    distance = F.when(judged, F.greatest(q1 - x, x - q3, F.lit(0.0)) / (q3 - q1))
    name = F.concat(F.lit("step"), "step", F.lit("_"), "sensor", F.lit("_"), "statistic")
    return long.join(quartiles, cell).select("jid", TYPE, distance.alias("distance"), name.alias("name")).groupBy("jid", TYPE).agg(
        F.count("distance").alias("checked"), F.count_if(F.col("distance") > limit + 1e-9).alias("outside"),
        F.max("distance").alias("distance"), F.max_by("name", "distance").alias("worst"))


def flag_abnormal_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of every typed run from the other runs of its process."""
    ticks = curate_trace_hour(spark, data_dir)
    types = ticks.select("jid", TYPE).distinct()
    return abnormal_runs(step_statistics(ticks, run_table(spark, data_dir)).join(types, "jid"))


def common_factors(runs: DataFrame, wafers: DataFrame) -> DataFrame:
    """Compare the yield of wafers that met a tool, module or recipe with that of all other wafers.

    ``runs`` has lotid, slot, tool_chamber and process_recipe, ``wafers`` lot,
    wafer and yield_pct. Wafers without a yield or a run are left out. ``pval``
    is that of a t test with pooled variance; it is null where a group is empty,
    there are fewer than three wafers, or yield varies in neither group.
    """
    levels = F.create_map(
        F.lit("tool"), F.substring_index("tool_chamber", "/", 1), F.lit("module"), F.col("tool_chamber"), F.lit("recipe"), F.col("process_recipe"))
    met = runs.select(F.col("lotid").alias("lot"), F.col("slot").alias("wafer"), F.explode(levels).alias("level", "value")).distinct()
    exposed = materialize(met.join(wafers.where("yield_pct is not null").select("lot", "wafer", "yield_pct"), ["lot", "wafer"]))
    # Every wafer with a run met a tool, so the wafers of that level are all wafers, once each.
    whole = exposed.where("level = 'tool'").dropDuplicates(["lot", "wafer"]).agg(
        F.count(F.lit(1)), F.avg("yield_pct"), F.var_pop("yield_pct")).first()
    count, mean, spread = whole[0], whole[1] or 0.0, (whole[2] or 0.0) * whole[0]
    n, other = F.col("n_exposed"), F.col("n_other")
    found = exposed.groupBy("level", "value").agg(F.count(F.lit(1)).alias("n_exposed"), F.avg(F.col("yield_pct") - mean).alias("above")).withColumn(
        "n_other", F.lit(count) - n).withColumn("below", F.when(other > 0, -F.col("above") * n / other))
    between = n * F.col("above") * F.col("above") + other * F.col("below") * F.col("below")
    within = F.lit(spread) - between
    tested = (other > 0) & F.lit(count >= 3) & (within > _NO_SPREAD * spread)
    return found.select("level", "value", "n_exposed", "n_other", (F.col("above") + mean).alias("yield_exposed"), (F.col("below") + mean).alias("yield_other"),
                        F.when(tested, f_test_pvalue(between, within, F.lit(2), F.lit(count))).alias("pval"))


def yield_commonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tools, modules and recipes of all runs with the yield of the wafers that met them and of those that did not."""
    return common_factors(run_table(spark, data_dir), yield_table(spark, data_dir))
