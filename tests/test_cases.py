"""Hand-computed cases for fits, scores, classes, weights, bins, fences, names and metrics."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from waferscope.functions import names, stats
from waferscope.operators import binning, scoring


def _fit(spark, pairs, rules):
    df = spark.createDataFrame(pairs, "x double, y double")
    m = df.agg(F.regr_count("y", "x").alias("n"), F.regr_avgx("y", "x").alias("mx"), F.regr_avgy("y", "x").alias("my"),
               F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"),
               F.max(F.abs("x")).alias("xs"), F.max(F.abs("y")).alias("ys"))
    cols = stats.fit_columns("", *[F.col(c) for c in ("n", "mx", "my", "sxx", "syy", "sxy", "xs", "ys")], rules)
    return m.select(*[v.alias(k) for k, v in cols.items()]).first()


def test_linear_fit_example(spark):
    r = _fit(spark, [(1.0, 2.0), (2.0, 4.0), (3.0, 5.0), (4.0, 4.0), (5.0, 5.0), (6.0, None)], "v2")
    assert r["n"] == 5
    assert r["slope"] == pytest.approx(0.6)
    assert r["intercept"] == pytest.approx(2.2)
    assert r["r2"] == pytest.approx(0.6)
    assert r["pval"] == pytest.approx(0.124027, abs=1e-6)
    assert r["df"] == 3


def test_two_points_differ_between_rules(spark):
    v2 = _fit(spark, [(1.0, 1.0), (2.0, 3.0)], "v2")
    assert (v2["slope"], v2["pval"], v2["r2"]) == (0.0, 1.0, 0.0)
    v1 = _fit(spark, [(1.0, 1.0), (2.0, 3.0)], "v1")
    assert v1["slope"] == pytest.approx(2.0) and v1["pval"] == 0.0 and v1["ok"]


def test_constant_inputs(spark):
    v2 = _fit(spark, [(1.0, 1.0), (1.0, 2.0), (1.0, 3.0)], "v2")
    assert v2["slope"] == 0.0 and v2["pval"] is None and v2["r2"] is None
    v1 = _fit(spark, [(1.0, 1.0), (2.0, 1.0), (3.0, 1.0)], "v1")
    assert not v1["ok"]


@pytest.mark.parametrize("style,expect_note", [("v2", "Confounded by A Confounded by B "),
                                              ("v1", " Confounded by A Confounded by B")])
def test_classify(spark, style, expect_note):
    df = spark.createDataFrame([(0.8, 0.1, 0.3), (0.0, 0.9, 0.2)], "b double, m double, p double")
    cls, note = scoring.classify(F.col("b"), [(F.col("m"), "A"), (F.col("p"), "B")], style)
    rows = df.select(cls.alias("c"), note.alias("n"), F.least("b", "m", "p").alias("adj"),
                     F.greatest("b", "m", "p").alias("best")).collect()
    assert rows[0]["c"] == "Strong/Confounded/Confounded" and rows[0]["n"] == expect_note
    assert rows[0]["adj"] == pytest.approx(0.1) and rows[0]["best"] == pytest.approx(0.8)
    assert rows[1]["c"] == "Disguised" and "by A" in rows[1]["n"] and "by B" not in rows[1]["n"]


def test_anova_example(spark):
    groups = [(g, float(v)) for g, vals in (("a", (1, 2, 3)), ("b", (2, 3, 4)), ("c", (6, 7, 8))) for v in vals]
    df = spark.createDataFrame(groups, "g string, v double")
    per = df.groupBy("g").agg(F.count("v").alias("n"), F.avg("v").alias("m"), (F.var_pop("v") * F.count("v")).alias("ss"))
    gm = df.agg(F.avg("v")).first()[0]
    t = per.agg(F.sum(F.col("n") * (F.col("m") - gm) ** 2).alias("ssb"), F.sum("ss").alias("ssw"),
                F.count(F.lit(1)).alias("k"), F.sum("n").alias("N"))
    r = t.select(((F.col("ssb") / (F.col("k") - 1)) / (F.col("ssw") / (F.col("N") - F.col("k")))).alias("f"),
                 stats.f_test_pvalue(F.col("ssb"), F.col("ssw"), F.col("k"), F.col("N")).alias("p")).first()
    assert r["f"] == pytest.approx(21.0)
    assert r["p"] == pytest.approx(0.001953125)


def test_quantile_bins_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (8.0,), (None,)], "v double")
    edges = binning.exact_edges(df, "v")
    lo, inner, hi = edges[None]
    assert inner == pytest.approx([1.75, 3.0, 5.0]) and (lo, hi) == (1.0, 8.0)
    bins = [r[0] for r in df.select(binning.bin_index(F.col("v"), inner)).collect()]
    assert bins == [0, 1, 2, 3, None]


def test_repeated_edges_leave_empty_bins(spark):
    df = spark.createDataFrame([(1.0,)] * 5 + [(2.0,)], "v double")
    _, inner, _ = binning.exact_edges(df, "v")[None]
    bins = sorted({r[0] for r in df.select(binning.bin_index(F.col("v"), inner)).collect()})
    assert bins == [0, 3]


def test_sensor_and_header_names(spark):
    df = spark.createDataFrame([("Step10_ESCA [RF Time]_Avg",), ("GasFlow@",), ("Pressure (mTorr)",)], "s string")
    got = [r[0] for r in df.select(names.clean_sensor_name(F.col("s"))).collect()]
    assert got == ["step10_esca_rf_time_avg", "gas_flow_set", "pressure_m_torr"]
    again = [r[0] for r in spark.createDataFrame([(g,) for g in got], "s string").select(
        names.clean_sensor_name(F.col("s"))).collect()]
    assert again == got
    df = spark.createDataFrame([("Wafer ID",), ("Tool/Chamber",), ("a_b",)], "s string")
    assert [r[0] for r in df.select(names.clean_header(F.col("s"))).collect()] == ["wafer_id", "tool/chamber", "ab"]


def test_trace_file_name_and_parse(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 4, 2, 13, 5, 9), "PJ1/7", "TEL W01", "LP1", "05")],
                               "t timestamp_ntz, pjid string, w string, lp string, slot string")
    name = df.select(names.trace_file_name(*[F.col(c) for c in ("t", "pjid", "w", "lp", "slot")])).first()[0]
    assert name == "tickdata_20250402130509_PJ1_7_TEL W01_LP1_05.csv"
    parts = names.parse_trace_name(F.lit(name), wafer_tag="TEL")
    r = spark.range(1).select(*[c.alias(k) for k, c in parts.items()]).first()
    assert (r["start_time"], r["pjid"], r["wafer_id"], r["load_port"], r["slot"]) == (
        "20250402130509", "PJ1", "W01", "LP1", "05")
    r = spark.range(1).select(*[c.alias(k) for k, c in names.parse_trace_name(F.lit("other.csv")).items()]).first()
    assert all(v is None for v in r)
    nulls = spark.createDataFrame([(None, "PJ1", "W", "LP", "1")], "t timestamp_ntz, pjid string, w string, lp string, "
                                                                    "slot string")
    assert nulls.select(names.trace_file_name(*[F.col(c) for c in ("t", "pjid", "w", "lp", "slot")])).first()[0] is None


def test_naive_timestamp_parsing(spark):
    df = spark.createDataFrame([("2026-03-02 10:00:00",), (" 2026-03-02 10:00:00",), ("N/A",), (None,),
                                ("2026-02-30 10:00:00",)], "s string")
    got = [r[0] for r in df.select(names.parse_naive_timestamp(F.col("s"))).collect()]
    assert got[0] == dt.datetime(2026, 3, 2, 10) and all(v is None for v in got[1:])
