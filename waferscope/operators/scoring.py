"""Parameter scoring (v2 rules): which parameters credibly drive the target.

A parameter is credible when its effect shows both between lots (lot means)
and within lots (residuals from lot means) with the same sign. Confounding is
checked by repeating the score after removing module offsets and time-period
offsets. Everything is computed from the per-cell moments of
``waferscope.operators.moments`` in a fixed number of jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waferscope.functions.stats import agrees
from waferscope.functions.weights import wafer_stat_weight
from waferscope.operators.moments import multilevel_fits
from waferscope.session import materialize

NEUTRAL_REPORT = {
    "pval": 1.0, "r2": 0.0, "slope": 0.0,
    "pval_l": 1.0, "r2_l": 0.0, "slope_l": 0.0,
    "pval_wl": 1.0, "r2_wl": 0.0, "slope_wl": 0.0,
}


def _c(n: str) -> Column:
    return F.col(n)


def neutral_v2() -> Column:
    """A pass is void when a lot or within-lot slope or p-value is undefined."""
    return _c("l_slope").isNull() | _c("l_pval").isNull() | _c("wl_slope").isNull() | _c("wl_pval").isNull()


def signal_score_v2() -> Column:
    """v2 base score in [0, 1] from the lot and within-lot fits and the spread ratio."""
    ratio = _c("ratio_v2")
    c = F.least(F.lit(2 / 3), F.greatest(F.lit(1 / 3), ratio))
    agree = (_c("l_slope") * _c("wl_slope") > 0) & (_c("l_pval") < 0.2) & (_c("wl_pval") < 0.2)
    agreed = F.lit(1.0) - ((F.lit(1.0) - c) * (_c("l_pval") / 0.2) + c * (_c("wl_pval") / 0.2))
    high = F.least(F.lit(1.0), (F.lit(1.0) - F.least(F.lit(1.0), _c("wl_pval") / 0.1)) * 5 * _c("l_r2"))
    return (
        F.when(neutral_v2(), F.lit(0.0))
        .when(agree, agreed)
        .when(ratio > 0.8, high)
        .otherwise(F.lit(0.0))
    )


def reported_fits_v2() -> dict[str, Column]:
    """The wafer, lot and within-lot statistics a score row reports (neutral values when void)."""
    src = {
        "pval": "w_pval", "r2": "w_r2", "slope": "w_slope",
        "pval_l": "l_pval", "r2_l": "l_r2", "slope_l": "l_slope",
        "pval_wl": "wl_pval", "r2_wl": "wl_r2", "slope_wl": "wl_slope",
    }
    neutral = neutral_v2()
    return {k: F.when(neutral, F.lit(NEUTRAL_REPORT[k])).otherwise(_c(v)) for k, v in src.items()}


def score_pass(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fits and v2 score of the values as they are."""
    return multilevel_fits(cells, keys, rules="v2").withColumn("score", signal_score_v2())


def v2_pass_fits(cells: DataFrame, keys: Sequence[str], module: str = "module", period: str = "period") -> DataFrame:
    """All v2 passes in one stacked plan, keyed by ``keys + [pass, level]``.

    ``base``, ``module`` and ``period`` are the scoring passes (level ``*``);
    ``split_module`` and ``split_period`` fit each level of the factor for the
    split weights: on values without the factor's offsets, with lot means over
    all levels that the lot touches.
    """
    passes = [{"name": "base"},
              {"name": "module", "f1": module},
              {"name": "period", "f1": period},
              {"name": "split_module", "f1": module, "level": module},
              {"name": "split_period", "f1": period, "level": period}]
    return multilevel_fits(cells, keys, passes, rules="v2").withColumn("score", signal_score_v2())


def v2_split_weights(keys: Sequence[str], fits: DataFrame) -> DataFrame:
    """Split weight per ``keys + [pass]`` for the module and period passes.

    The pooled slope ``s`` is the factor pass's reported wafer slope (0 when
    the pass is void). Each level has three slopes: over its wafers, over their
    deviations from the lot means, and over the means of its lots. A slope agrees when it has the sign of ``s`` and is not
    negligible. weight = agreements / (3 * levels), 0.75 with no levels.
    """
    pk = [*keys, "pass"]
    per_level = fits.where(_c("pass").startswith("split_")).withColumn("pass", F.substring_index("pass", "_", -1))
    pooled = fits.where(_c("pass").isin("module", "period")).select(
        *pk, F.when(neutral_v2(), F.lit(0.0)).otherwise(_c("w_slope")).alias("s"))
    s = _c("s")
    hits = (agrees(s, _c("w_slope")).cast("int") + agrees(s, _c("wl_slope")).cast("int")
            + agrees(s, _c("l_slope")).cast("int"))
    agg = per_level.join(pooled, pk).groupBy(*pk).agg(
        F.sum(hits).cast("long").alias("agreements"), F.count(F.lit(1)).cast("long").alias("levels"))
    return agg.withColumn(
        "weight", F.when(_c("levels") > 0, _c("agreements") / (3.0 * _c("levels"))).otherwise(F.lit(0.75)))


def classify(base: Column, passes: Sequence[tuple[Column, str]], note_style: str = "v2") -> tuple[Column, Column]:
    """Class and note from the base score and each factor pass's score.

    Starts Strong (> 0.5) or Marginal (> 0); per factor appends Confounded when
    the factor score falls under half the base, or Disguised when it exceeds
    2 * (0.1 + base). The note names each tag's factor: ``"<tag> by <f> "`` (v2)
    or ``" <tag> by <f>"`` (v1).
    """
    start = F.when(base > 0.5, F.lit("Strong")).when(base > 0, F.lit("Marginal"))
    tags, notes = [start], []
    for score, name in passes:
        tag = F.when(score < 0.5 * base, F.lit("Confounded")).when(score > 2 * (0.1 + base), F.lit("Disguised"))
        tags.append(tag)
        notes.append(F.concat(tag, F.lit(f" by {name} ")) if note_style == "v2" else F.concat(F.lit(" "), tag, F.lit(f" by {name}")))
    return F.concat_ws("/", *tags), F.concat_ws("", *notes)


MODULE_NAME, PERIOD_NAME = "Tool/Chamber", "time_cut"


def score_table(cells: DataFrame, keys: Sequence[str] = ("parameter",), module: str = "module",
                period: str = "period", module_name: str = MODULE_NAME, period_name: str = PERIOD_NAME,
                weight_of: Column | None = None) -> DataFrame:
    """The full v2 score table, one row per key.

    The stacked pass fits (a few rows per key and level) are checkpointed
    once, since the score, the classes and the split weights all read them.

    Columns: reported base-pass fits, ``class``, ``note``, ``base_score``,
    ``module_score``, ``period_score``, ``adj_score``, ``best_score``,
    ``w_module``, ``w_period``, ``score_unweighted`` and ``score``.
    """
    keys = list(keys)
    fits = materialize(v2_pass_fits(cells, keys, module, period))
    weights = v2_split_weights(keys, fits)

    def pick(pass_name: str, column: Column) -> Column:
        return F.max(F.when(_c("pass") == pass_name, column))

    report = reported_fits_v2()
    t = fits.groupBy(*keys).agg(
        *[pick("base", v).alias(k) for k, v in report.items()],
        F.coalesce(pick("base", _c("score")), F.lit(0.0)).alias("base_score"),
        F.coalesce(pick("module", _c("score")), F.lit(0.0)).alias("module_score"),
        F.coalesce(pick("period", _c("score")), F.lit(0.0)).alias("period_score"),
    )
    w = weights.groupBy(*keys).agg(
        pick("module", _c("weight")).alias("w_module"), pick("period", _c("weight")).alias("w_period"))
    t = t.join(w, keys, "left").withColumns({
        "w_module": F.coalesce(_c("w_module"), F.lit(0.75)),
        "w_period": F.coalesce(_c("w_period"), F.lit(0.75)),
    })
    b, m, p = _c("base_score"), _c("module_score"), _c("period_score")
    cls, note = classify(b, [(m, module_name), (p, period_name)], "v2")
    best = F.greatest(b, m, p)
    unweighted = F.when(best > 0, F.pow(0.5 + 0.5 * best, 2) * _c("w_module") * _c("w_period")).otherwise(F.lit(0.0))
    weight = weight_of if weight_of is not None else wafer_stat_weight(_c(keys[-1]))
    return t.withColumns({
        "class": cls,
        "note": note,
        "adj_score": F.least(b, m, p),
        "best_score": best,
        "score_unweighted": unweighted,
    }).withColumn("score", _c("score_unweighted") * weight)


SCORE_COLUMNS = [
    "parameter", "score", "pval", "r2", "slope", "pval_l", "r2_l", "slope_l", "pval_wl", "r2_wl",
    "slope_wl", "class", "note", "adj_score", "best_score", "base_score", "score_unweighted",
]
