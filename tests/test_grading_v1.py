"""Earlier grading rules: cases worked out by hand, among them a lot without a target."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from waferscope.plans import wafer_scoring as ws

FIT = ("l_slope double, l_pval double, l_r2 double, wl_slope double, wl_pval double, wl_r2 double, ratio_v1 double, "
       "x_constant boolean, w_ok boolean, l_ok boolean, wl_ok boolean")
CASES = [
    ((2.0, 0.02, 0.5, 1.0, 0.10, 0.5, 0.5, False, True, True, True), 1 - (0.1 * 0.5 + 0.5 * 0.5)),
    ((2.0, 0.05, 0.3, -1.0, 0.5, 0.1, 0.1, False, True, True, True), 0.3),
    ((2.0, 0.5, 0.3, -1.0, 0.05, 0.1, 0.9, False, True, True, True), 0.25),
    ((2.0, 0.01, 0.9, -1.0, 0.01, 0.9, 0.5, False, True, True, True), 0.0),
    ((2.0, 0.02, 0.5, 1.0, 0.10, 0.5, 0.5, False, True, False, True), 0.0),
    ((2.0, 0.02, 0.5, 1.0, 0.10, 0.5, 0.5, True, True, True, True), 0.0),
]


def test_constant_parameters_have_no_ratio_and_missing_ones_stay_in_the_variance_test(spark, small_dir):
    profile = {row["parameter"]: row for row in ws.parameter_profile(spark, small_dir).collect()}
    ratios = {row["parameter"]: row["ratio_v2"] for row in ws.variance_ratio(spark, small_dir).collect()}
    constant = [name for name, row in profile.items() if row["single_value"]]
    assert constant and all(ratios[name] is None for name in constant)
    tests = {row["variable"]: row for row in ws.anova(spark, small_dir).collect()}
    assert set(tests) == {*profile, "target_cd_shift_avg"}
    assert all((tests[name]["k"], tests[name]["f"]) == (0, None) for name, row in profile.items() if row["all_missing"])


def test_medians_of_normalised_values_are_zero(spark, small_dir):
    table = ws.normalize_by_median(spark, small_dir).groupBy("parameter", "module").agg(F.median("x_norm").alias("x"), F.median("y_norm").alias("y"))
    assert table.where("abs(x) > 1e-9 or abs(y) > 1e-9").count() == 0 and table.count() > 0
