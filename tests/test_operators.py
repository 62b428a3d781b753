"""Distributed building blocks against direct computations on small rows built here."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from waferscope.operators.longform import PARTITION_VALUES
from waferscope.operators.moments import cell_moments, multilevel_fits
from waferscope.operators.neighbors import influence_fold, pair_statistics, pair_sums
from waferscope.operators.ranking import grouped_quantiles, positions
from waferscope.plans.wafer_scoring import lot_cells


def test_positions_match_row_number_with_a_hot_group(spark):
    rng = random.Random(1)
    rows = [("hot" if rng.random() < 0.6 else f"g{rng.randrange(5)}", rng.randrange(50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, t int, id int")
    got = {r["id"]: r["pos"] for r in positions(df, ["g"], ["t", "id"], partitions=7).collect()}
    w = Window.partitionBy("g").orderBy("t", "id")
    exp = {r["id"]: r["pos"] for r in df.withColumn("pos", F.row_number().over(w)).collect()}
    assert got == exp


def test_pair_sums_match_numpy(spark):
    rng = np.random.default_rng(3)
    n = 200
    x = rng.normal(size=(n, 3)) * [1, 10, 100] + [5, -3, 1000]
    x[rng.random((n, 3)) < 0.2] = np.nan
    y = x[:, 0] * 2 + rng.normal(size=n)
    y[rng.random(n) < 0.1] = np.nan
    rows = [("s", *(None if np.isnan(v) else float(v) for v in x[i]), None if np.isnan(y[i]) else float(y[i]))
            for i in range(n)]
    df = spark.createDataFrame(rows, "pft string, a double, b double, c double, y double").repartition(3)
    stats = {(r["i"], r["j"]): r for r in pair_statistics(
        pair_sums(df, "pft", ["a", "b", "c"], "y", {"a": 5.0, "b": -3.0, "c": 1000.0, "y": 10.0})).collect()}
    for i, ci in enumerate("abc"):
        for j, cj in enumerate("abc"):
            both = ~np.isnan(x[:, i]) & ~np.isnan(x[:, j])
            r = stats[(ci, cj)]
            assert r["n_pair"] == both.sum()
            xi, xj = x[both, i], x[both, j]
            assert r["sp_ij"] == pytest.approx(((xi - xi.mean()) * (xj - xj.mean())).sum(), rel=1e-9, abs=1e-6)
            tri = both & ~np.isnan(y)
            yi, yy = x[tri, i], y[tri]
            assert r["n_triple"] == tri.sum()
            assert r["t_iy"] == pytest.approx(((yi - yi.mean()) * (yy - yy.mean())).sum(), rel=1e-9, abs=1e-6)


def test_influence_fold_skips_non_heads():
    import pandas as pd

    # b takes a as head; c cannot take b (no longer a head) but may take a
    pdf = pd.DataFrame([
        {"grp": "s", "i": "a", "j": None, "rank_i": 1, "rank_j": None, "red": None},
        {"grp": "s", "i": "b", "j": "a", "rank_i": 2, "rank_j": 1, "red": 0.9},
        {"grp": "s", "i": "c", "j": "b", "rank_i": 3, "rank_j": 2, "red": 0.95},
        {"grp": "s", "i": "c", "j": "a", "rank_i": 3, "rank_j": 1, "red": 0.4},
    ])
    out = influence_fold(pdf).set_index("indicator")
    assert out.loc["a", "nebr_infl"] == "a"
    assert out.loc["b", "nebr_infl"] == "a" and out.loc["b", "nebr_infl_red"] == pytest.approx(0.9)
    assert out.loc["c", "nebr_infl"] == "c"


def test_moment_rollup_matches_direct_fits(spark):
    rng = random.Random(7)
    rows = []
    for lot in range(12):
        for w in range(8):
            module = "m1" if lot % 3 else "m2"
            period = w % 2
            x = rng.gauss(lot * 0.3, 1.0) + (5.0 if module == "m2" else 0.0)
            y = 2 * x + rng.gauss(0, 1) if rng.random() > 0.1 else None
            xx = None if rng.random() < 0.1 else x
            rows.append(("p", f"L{lot}", module, period, xx, y))
    long = spark.createDataFrame(rows, "parameter string, lot string, module string, period int, x double, y double")
    fits = multilevel_fits(cell_moments(long, ["parameter"]), ["parameter"], rules="v2").first()
    pdf = long.toPandas()
    pairs = pdf.dropna(subset=["x", "y"])
    slope = np.polyfit(pairs["x"], pairs["y"], 1)[0]
    assert fits["w_slope"] == pytest.approx(slope, rel=1e-9)
    lots = pdf.groupby("lot").agg(lx=("x", "mean"), ly=("y", "mean")).dropna()
    assert fits["l_slope"] == pytest.approx(np.polyfit(lots["lx"], lots["ly"], 1)[0], rel=1e-9)
    m = pdf.merge(pdf.groupby("lot").agg(lx=("x", "mean"), ly=("y", "mean")).reset_index(), on="lot")
    m["wx"], m["wy"] = m["x"] - m["lx"], m["y"] - m["ly"]
    wl = m.dropna(subset=["wx", "wy"])
    assert fits["wl_slope"] == pytest.approx(np.polyfit(wl["wx"], wl["wy"], 1)[0], rel=1e-9)
    assert fits["sigma_w"] == pytest.approx(m["wx"].dropna().std(ddof=1), rel=1e-9)
    assert fits["sigma_l"] == pytest.approx(pdf.groupby("lot")["x"].mean().dropna().std(ddof=1), rel=1e-9)


@pytest.mark.parametrize("few_groups", [False, True])
def test_quantiles_of_groups_equal_numpy(spark, few_groups):
    """Groups on both sides of the sketch's size, one with half of all rows, ties, null keys and missing values."""
    rng = np.random.default_rng(11)
    pdf = pd.DataFrame({"g": rng.choice(["hot", "tied", "a", None], 60_000, p=[0.5, 0.3, 0.1, 0.1]), "v": rng.normal(size=60_000)})
    pdf.loc[pdf["g"] == "tied", "v"] = rng.integers(0, 3, (pdf["g"] == "tied").sum())
    small = pd.DataFrame({"g": [f"s{n}" for n in range(1, 9) for _ in range(n)], "v": rng.normal(size=36)})
    pdf = pd.concat([pdf, small], ignore_index=True)
    df = spark.createDataFrame([(g if isinstance(g, str) else None, float(v)) for g, v in pdf.itertuples(index=False)] + [("a", None), ("a", float("nan")), ("void", None)],
                               "g string, v double").repartition(7)
    probs = [0.0, 0.25, 0.5, 0.9999, 1.0]
    got = {r["g"]: r["q"] for r in grouped_quantiles(df, ["g"], "v", probs, few_groups).collect()}
    want = {g if isinstance(g, str) else None: np.quantile(part["v"], probs) for g, part in pdf.groupby("g", dropna=False)}
    assert got.keys() == want.keys()
    for g, q in want.items():
        assert got[g] == pytest.approx(q, abs=1e-12)
    assert grouped_quantiles(df, [], "v", probs).first()["q"] == pytest.approx(np.quantile(pdf["v"], probs), abs=1e-12)
    assert grouped_quantiles(df.where("false"), [], "v", probs).count() == 0


def test_positions_follow_timestamps(spark):
    rng = random.Random(11)
    t0 = dt.datetime(2026, 3, 2)
    times = spark.createDataFrame([(f"g{i % 3}", t0 + dt.timedelta(minutes=rng.randrange(500)), i) for i in range(600)],
                                  "g string, t timestamp_ntz, id int")
    got = {r["id"]: r["pos"] for r in positions(times, ["g"], ["t", "id"], partitions=5).collect()}
    w = Window.partitionBy("g").orderBy("t", "id")
    assert got == {r["id"]: r["pos"] for r in times.withColumn("pos", F.row_number().over(w)).collect()}


def test_lots_spread_by_the_values_they_are_spelled_out_into(spark):
    """Few bytes are shuffled here, yet partitions must not be merged: the moments of all values need far more memory."""
    wafers = spark.createDataFrame([(f"L{k % 40}", f"W{k}", "M", dt.datetime(2024, 1, 1), k % 3, float(k), float(k * k)) for k in range(200)],
                                   "carrier_id string, wafer_id string, tool_chamber string, start_time timestamp_ntz, period int, step1_a_avg double, target_cd_shift_avg double")
    cells = lot_cells(wafers, ["step1_a_avg"], 5 * PARTITION_VALUES)
    places = cells.select("lot", F.spark_partition_id().alias("place")).distinct().collect()
    assert len(places) == 40 and len({row["place"] for row in places}) == 5
