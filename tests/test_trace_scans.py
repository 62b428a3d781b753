"""Ticks aligned by sensor name, and runs without a trace."""

from __future__ import annotations

from pyspark.sql import functions as F

from waferscope.plans import ingest, trace_scans
from waferscope.sources import archives


def test_names_that_clean_alike_become_one(spark):
    rows = spark.createDataFrame([({"Gas Flow": 1.0, "Gas-Flow": 2.0, "RF": 3.0},), ({"Gas-Flow": 4.0},), ({},)], "sensors map<string,double>")
    got = [row[0] for row in rows.select(ingest.clean_sensors(F.col("sensors"))).collect()]
    name = rows.select(ingest.clean_sensor_name(F.lit("Gas Flow"))).first()[0]
    assert [len(row) for row in got] == [2, 1, 0]
    assert got[0][name] == 1.0 and got[1][name] == 4.0


def test_step_numbers_that_are_no_integers_are_missing():
    assert [archives._integer(cell) for cell in ("4", " 4.0 ", "nan", "inf", "x", "")] == [4, 4, None, None, None, None]


def test_scans_hold_the_same_names_and_the_landed_values(spark, small_dir):
    ticks = trace_scans.scan_ticks_by_name(spark, small_dir).cache()
    names = ticks.groupBy(*trace_scans.SCAN).agg(F.count_distinct(F.array_join(F.map_keys("sensors"), ",")).alias("n"))
    assert names.where("n <> 1").count() == 0
    landed = {(r["jid"], r["sequence"]): r["sensors"] for r in ingest.land_trace_hour(spark, small_dir).collect()}
    for rows in (ticks, trace_scans.without_null_columns(ticks)):
        assert {(r["jid"], r["sequence"]): {k: v for k, v in r["sensors"].items() if v is not None} for r in rows.collect()} == landed
    kept = trace_scans.without_null_columns(ticks).select(*trace_scans.SCAN, F.explode("sensors").alias("name", "value"))
    assert kept.groupBy(*trace_scans.SCAN, "name").agg(F.count("value").alias("n")).where("n = 0").count() == 0


def test_every_run_has_landed_or_is_missing(spark, small_dir):
    missing = trace_scans.missing_traces(spark, small_dir).collect()
    landed = {r[0] for r in ingest.land_trace_hour(spark, small_dir).select("jid").distinct().collect()}
    runs = {r[0] for r in ingest.run_table(spark, small_dir).select("jid").distinct().collect()}
    assert len(missing) == len({r["jid"] for r in missing})
    assert {r["jid"] for r in missing} == runs - landed
    assert {r["reason"] for r in missing} <= {"no_name", "empty", "damaged", "absent"}
