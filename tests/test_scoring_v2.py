"""Current scoring rules: a table of cases worked out by hand, and the reported lines against NumPy."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.lines import line
from waferscope.operators.scoring import classify, signal_score_v2
from waferscope.plans import wafer_scoring as ws

FIT = "l_slope double, l_pval double, l_r2 double, wl_slope double, wl_pval double, ratio_v2 double"
CASES = [
    # Both levels agree: 1 - ((1 - c) * pL / 0.2 + c * pW / 0.2).
    ((2.0, 0.02, 0.5, 1.0, 0.10, 0.4), 0.74),
    ((2.0, 0.02, 0.5, 1.0, 0.10, 0.9), 1 - (0.1 / 3 + 0.5 * 2 / 3)),
    # Opposite signs: only a wide spread between lots scores, by the within-lot p-value and the lots' R squared.
    ((2.0, 0.02, 0.1, -1.0, 0.05, 0.9), 0.25),
    ((2.0, 0.02, 0.9, -1.0, 0.01, 0.9), 1.0),
    ((2.0, 0.02, 0.9, -1.0, 0.01, 0.5), 0.0),
    ((None, None, None, 1.0, 0.01, 0.9), 0.0),
]


def test_signal_score_cases(spark):
    rows = spark.createDataFrame([(*values, k) for k, (values, _) in enumerate(CASES)], FIT + ", k int")
    got = {row["k"]: row["score"] for row in rows.select("k", signal_score_v2().alias("score")).collect()}
    assert got == {k: pytest.approx(score) for k, (_, score) in enumerate(CASES)}


def test_classes_and_notes(spark):
    cases = [(0.6, 0.6, 0.6, "Strong", ""), (0.6, 0.2, 0.6, "Strong/Confounded", "Confounded by Tool "),
             (0.1, 0.5, 0.0, "Marginal/Disguised/Confounded", "Disguised by Tool Confounded by Time "), (0.0, 0.0, 0.0, "", "")]
    kind, note = classify(F.col("base"), [(F.col("tool"), "Tool"), (F.col("time"), "Time")], "v2")
    rows = spark.createDataFrame(cases, "base double, tool double, time double, want string, want_note string")
    for row in rows.select("want", "want_note", kind.alias("kind"), note.alias("note")).collect():
        assert (row["kind"], row["note"]) == (row["want"], row["want_note"])


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_reported_lines_match_numpy(spark, request, which):
    data_dir = request.getfixturevalue(which)
    wafers, names = ws.wafers_with_period(spark, data_dir)
    table = wafers.toPandas().rename(columns={"target_cd_shift_avg": "y"})
    got = {row["parameter"]: row for row in ws.score_frame(spark, data_dir).collect()}
    assert set(got) == set(names)
    checked = 0
    for name in names:
        both = table[["carrier_id", name, "y"]].astype({name: float, "y": float}).rename(columns={name: "x"})
        lots = both.groupby("carrier_id").transform("mean")
        once = both.groupby("carrier_id")[["x", "y"]].mean()
        want = {"": line(both["x"], both["y"]), "_l": line(once["x"], once["y"]), "_wl": line(both["x"] - lots["x"], both["y"] - lots["y"])}
        if None in want.values():
            continue
        checked += 1
        for level, (slope, p) in want.items():
            assert got[name]["slope" + level] == pytest.approx(slope, rel=1e-6, abs=1e-12), (name, level)
            assert got[name]["pval" + level] == pytest.approx(p, rel=1e-4, abs=1e-9), (name, level)
    assert checked > 40


@pytest.mark.parametrize("which", ["small_dir", "mid_dir"])
def test_split_weights_match_numpy(spark, request, which):
    """Each level's three slopes on values without the factor's offsets, with lot means over all of a lot's rows."""
    data_dir = request.getfixturevalue(which)
    wafers, names = ws.wafers_with_period(spark, data_dir)
    table = wafers.toPandas().rename(columns={"target_cd_shift_avg": "y", "carrier_id": "lot", "tool_chamber": "Tool/Chamber", "period": "time_cut"})
    got = {(row["parameter"], row["factor"]): row for row in ws.split_weight_table(spark, data_dir).collect()}
    several = 0
    for factor in ("Tool/Chamber", "time_cut"):
        rows = table[table[factor].notna()]
        several += (rows.groupby("lot")[factor].nunique() > 1).sum()
        for name in names:
            both = rows[["lot", factor, name, "y"]].astype({name: float, "y": float}).rename(columns={name: "x"})
            both[["x", "y"]] -= both.groupby(factor)[["x", "y"]].transform("mean")
            both[["lx", "ly"]] = both.groupby("lot")[["x", "y"]].transform("mean")
            both["wx"], both["wy"] = both["x"] - both["lx"], both["y"] - both["ly"]
            once = both.drop_duplicates("lot")
            pooled = [line(both["x"], both["y"]), line(once["lx"], once["ly"]), line(both["wx"], both["wy"])]
            slope = 0.0 if None in pooled else pooled[0][0]
            agreements = 0
            for _, level in both.groupby(factor):
                lots = level.drop_duplicates("lot")
                for fit in (line(level["x"], level["y"]), line(level["wx"], level["wy"]), line(lots["lx"], lots["ly"])):
                    agreements += fit is not None and slope * fit[0] > 0 and abs(fit[0]) > 0.05 * abs(slope)
            levels = both[factor].nunique()
            row = got[name, factor]
            assert (row["levels"], row["agreements"]) == (levels, agreements), (name, factor)
            assert row["weight"] == pytest.approx(agreements / (3 * levels))
    assert several > 0


def test_wafers_of_different_lots_may_share_an_id(spark, tmp_path):
    """Each wafer keeps one row and its own period when offsets of both factors are removed."""
    rows = [(f"L{lot}", f"W{k}", "m", dt.datetime(2024, 1, 1), float(4 * k + lot), float(lot)) for lot in range(4) for k in range(4)]
    spark.createDataFrame(rows, "carrier_id string, wafer_id string, tool_chamber string, start_time timestamp_ntz, "
                                "step10_lifetime_rf_hours_avg double, target_cd_shift_avg double").write.parquet(f"{tmp_path}/wafer_params.parquet")
    found = ws.normalize_by_factors(spark, str(tmp_path)).collect()
    assert len(found) == 16
    assert sorted(row["x2"] for row in found) == [-1.5] * 4 + [-0.5] * 4 + [0.5] * 4 + [1.5] * 4
