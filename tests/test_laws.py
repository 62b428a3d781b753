"""Laws the jobs' results obey on the small tables: zero-sum residuals, ranges, round trips, shares."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from waferscope.plans import wafer_scoring as ws


def test_residuals_sum_to_zero(spark, small_dir):
    wl = ws.within_lot(spark, small_dir)
    worst = wl.groupBy("parameter", "lot").agg(F.abs(F.sum("x_wl")).alias("s")).agg(F.max("s")).first()[0]
    assert worst < 1e-9
    nf = ws.normalize_by_factor(spark, small_dir)
    worst = nf.groupBy("parameter", "module").agg(F.abs(F.sum("x_norm")).alias("s")).agg(F.max("s")).first()[0]
    assert worst < 1e-9


def test_scores_ignore_row_order_and_rescaling(spark, small_dir, tmp_path):
    base = {r["parameter"]: r["score"] for r in ws.score_frame(spark, small_dir).collect()}
    w = spark.read.parquet(f"{small_dir}/wafer_params.parquet")
    scaled = w.withColumn("step1_chamber_pressure_avg", F.col("step1_chamber_pressure_avg") * 1000.0)
    folder = tmp_path / "scaled"
    folder.mkdir()
    scaled.orderBy(F.rand(5)).repartition(3).write.parquet(str(folder / "wafer_params.parquet"))
    again = {r["parameter"]: r["score"] for r in ws.score_frame(spark, str(folder)).collect()}
    assert again.keys() == base.keys()
    for k in base:
        assert again[k] == pytest.approx(base[k], abs=1e-9), k


def test_rank_is_sorted(spark, small_dir):
    rows = ws.rank_parameters(spark, small_dir).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(r["score"] > 0.5 for r in rows)
    assert all(round(a["score"], 6) >= round(b["score"], 6) for a, b in zip(rows, rows[1:]))


def test_anova_and_profile_shapes(spark, small_dir):
    a = {r["variable"]: r for r in ws.anova(spark, small_dir).collect()}
    assert "target_cd_shift_avg" in a
    assert all(r["pval"] is None or 0.0 <= r["pval"] <= 1.0 for r in a.values())
    prof = {r["parameter"]: r for r in ws.parameter_profile(spark, small_dir).collect()}
    assert any(r["all_missing"] for r in prof.values())
    assert any(r["single_value"] for r in prof.values())
