"""Chamber comparison, abnormal runs and common factors of low yield against plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from waferscope.plans import fleet
from waferscope.plans.ingest import curate_trace_hour
from waferscope.sources.tables import run_table, yield_table


def test_common_factors_worked_out_by_hand(spark):
    # made up for the test: two wafers met tool A, two tool B; one has no yield and one no run
    runs = spark.createDataFrame(
        [("L", "1", "A/1", "r"), ("L", "1", "A/1", "r"), ("L", "2", "A/2", "r"), ("L", "3", "B", "r"), ("L", "4", "B", "r "), ("L", "5", "B", "r")],
        "lotid string, slot string, tool_chamber string, process_recipe string")
    wafers = spark.createDataFrame([("L", "1", 90.0), ("L", "2", 92.0), ("L", "3", 96.0), ("L", "4", 98.0), ("L", "5", None), ("L", "6", 1.0)],
                                   "lot string, wafer string, yield_pct double")
    got = {(r["level"], r["value"]): tuple(r)[2:] for r in fleet.common_factors(runs, wafers).collect()}
    assert got.keys() == {("tool", "A"), ("tool", "B"), ("module", "A/1"), ("module", "A/2"), ("module", "B"), ("recipe", "r"), ("recipe", "r ")}
    t = 6 / math.sqrt(2)  # difference 6, pooled variance 2, two wafers on each side
    assert got["tool", "A"] == pytest.approx((2, 2, 91, 97, 1 - t / math.sqrt(2 + t * t)))
    assert got["recipe", "r"][:4] == pytest.approx((3, 1, 278 / 3, 98))
    alone = fleet.common_factors(runs.where("slot <= '2'"), wafers).collect()
    assert {(r["value"], r["n_other"], r["yield_other"], r["pval"]) for r in alone if r["level"] == "tool"} == {("A", 0, None, None)}
    assert fleet.common_factors(runs.where("false"), wafers).count() == 0
    steady = wafers.selectExpr("lot", "wafer", "if(wafer <= '2', 90.1, 97.3) yield_pct")
    assert {r["pval"] for r in fleet.common_factors(runs, steady).collect() if r["level"] == "tool"} == {None}


def test_common_factors_of_all_runs(spark, small_dir):
    wafers = {(r["lot"], r["wafer"]): r["yield_pct"] for r in yield_table(spark, small_dir).collect() if r["yield_pct"] is not None}
    met = defaultdict(set)
    for r in run_table(spark, small_dir).collect():
        if (key := (r["lotid"], r["slot"])) in wafers:
            for level, value in (("tool", r["tool_chamber"].split("/")[0]), ("module", r["tool_chamber"]), ("recipe", r["process_recipe"])):
                met[level, value].add(key)
    every = set().union(*met.values())
    got = {(r["level"], r["value"]): r for r in fleet.yield_commonality(spark, small_dir).collect()}
    assert got.keys() == met.keys() and got
    for key, keys in met.items():
        assert (got[key]["n_exposed"], got[key]["n_other"]) == (len(keys), len(every - keys))
        assert got[key]["yield_exposed"] == pytest.approx(np.mean([wafers[k] for k in keys]))


def test_chamber_curves(spark, small_dir):
    curves, first, runs = defaultdict(list), {}, defaultdict(set)
    ticks = [r for r in curate_trace_hour(spark, small_dir).collect() if r["step"] is not None and r["sequence"] is not None]
    for r in ticks:
        first[r["jid"], r["step"]] = min(first.get((r["jid"], r["step"]), r["sequence"]), r["sequence"])
    for r in ticks:
        for sensor, value in r["sensors"].items():
            if value is not None and value == value:
                chamber = (r[fleet.TYPE], r["equipment_name"], r["chamber_name"])
                curves[r[fleet.TYPE], r["step"], sensor, r["sequence"] - first[r["jid"], r["step"]]].append((chamber, value))
                runs[*chamber, r["step"], sensor].add(r["jid"])
    apart = defaultdict(list)
    for (_, step, sensor, _), found in curves.items():
        for chamber in {c for c, _ in found}:
            own, others = [v for c, v in found if c == chamber], [v for c, v in found if c != chamber]
            if others:
                apart[*chamber, step, sensor].append(np.mean(own) - np.mean(others))
    got = {tuple(r)[:5]: tuple(r)[5:] for r in fleet.compare_chambers(spark, small_dir).collect()}
    assert got.keys() == apart.keys() and got
    for key, found in apart.items():
        assert got[key] == pytest.approx((len(runs[key]), len(found), np.mean(found), np.sqrt(np.mean(np.square(found)))), rel=1e-6, abs=1e-6)
