"""Landed ticks as one table per module and hour, and the runs whose trace never landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferscope.functions.names import chamber_name, clean_sensor_name, equipment_name, hour_partition, trace_file_name
from waferscope.plans.ingest import PARTITIONS, land_trace_hour, traced_runs, unpacked
from waferscope.sources import archives as arc
from waferscope.sources.tables import run_table

SCAN = ["tool_chamber", *PARTITIONS]


def _aligned(ticks: DataFrame, names: DataFrame) -> DataFrame:
    """Give the ticks of each scan one entry per name in its list ``names``, null where a tick has no value."""
    value = lambda name: F.try_element_at("sensors", name)
    columns = F.coalesce("names", F.array().cast("array<string>"))
    return ticks.join(names, SCAN, "left").withColumn("sensors", F.map_from_arrays(columns, F.transform(columns, value))).drop("names")


def scan_ticks_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each module's landed hour as one table: every tick has all sensor columns that the hour's trace headers name.

    Traces of one module can differ in their columns and in the order of them;
    values are aligned by cleaned name and missing ones are null.
    """
    runs = traced_runs(run_table(spark, data_dir))
    runs = runs.select("tool_chamber", F.col("file_name").alias("member"), *[c.alias(n) for n, c in hour_partition(F.col("start_time")).items()])
    headers = arc.header_sensors(unpacked(spark, data_dir, "headers")).select("member", clean_sensor_name(F.col("sensor")).alias("name"))
    names = headers.join(runs, "member").groupBy(*SCAN).agg(F.sort_array(F.collect_set("name")).alias("names"))
    module = F.col("tool_chamber")
    return _aligned(land_trace_hour(spark, data_dir), names).select(
        "jid", "tool_chamber", equipment_name(module).alias("equipment_name"), chamber_name(module).alias("chamber_name"),
        "file_name", "time", "step", "sequence", *PARTITIONS, "sensors")


def without_null_columns(ticks: DataFrame) -> DataFrame:
    """Drop from each module's hour the sensor columns that are null in all of its ticks; every tick stays."""
    filled = ticks.select(*SCAN, F.explode("sensors").alias("name", "value")).where("value is not null")
    return _aligned(ticks, filled.groupBy(*SCAN).agg(F.sort_array(F.collect_set("name")).alias("names")))


def drop_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed ticks with the sensor columns that hold a value somewhere in their module's hour."""
    return without_null_columns(scan_ticks_by_name(spark, data_dir)).select(
        "jid", *SCAN, "time", "step", "sequence", "sensors")


def missing_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs without a landed tick, with the reason, so that their export can be requested again.

    The first reason that applies counts: ``no_name`` (no file name can be
    formed), ``empty`` (the trace arrived without a sensor value), ``damaged``
    (an unreadable archive of the run's module and hour), ``absent``.
    """
    hour = lambda column: F.date_trunc("hour", column).cast("timestamp_ntz")
    name = trace_file_name(F.col("start_time"), F.col("pjid"), F.col("wafer_id"), F.col("load_port"), F.col("slot"))
    runs = run_table(spark, data_dir).where("jid is not null").select("jid", "tool_chamber", hour("start_time").alias("hour"), name.alias("member"))
    missing = runs.join(land_trace_hour(spark, data_dir).select("jid").distinct(), "jid", "left_anti")
    unpack = unpacked(spark, data_dir, "names")
    arrived = arc.members(unpack).select("member").distinct().withColumn("arrived", F.lit(True))
    archives = arc.read_archive_table(spark, data_dir).select("archive_name", "tool_chamber", hour("hour_start").alias("hour"))
    damaged = archives.join(arc.rejects(unpack).select("archive_name"), "archive_name", "left_semi").select(
        "tool_chamber", "hour").distinct().withColumn("damaged", F.lit(True))
    reason = F.when(F.col("member").isNull(), "no_name").when(F.col("arrived"), "empty").when(F.col("damaged"), "damaged").otherwise("absent")
    return missing.join(arrived, "member", "left").join(damaged, ["tool_chamber", "hour"], "left").select(
        "jid", "tool_chamber", "hour", reason.alias("reason"))
