"""Jobs over the wafer-parameter table: long form, fits, v2 scores and their parts.

Each public function takes ``(spark, data_dir)``, reads ``wafer_params`` (and
``column_mapping`` where stated) from ``data_dir`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waferscope.functions.stats import fit_columns, f_test_pvalue
from waferscope.functions.weights import step_stat, step_stat_weight, wafer_stat, wafer_stat_weight
from waferscope.operators import binning
from waferscope.operators.longform import lots_together, wafer_long
from waferscope.operators.moments import cell_moments, multilevel_fits
from waferscope.operators.scoring import SCORE_COLUMNS, score_pass, score_table, v2_pass_fits, v2_split_weights
from waferscope.session import new_work_dir
from waferscope.sources.tables import columns_with_prefix, read_table, wafer_table

PARAM_PREFIX = ("step",)
TARGET = "target_cd_shift_avg"
PERIOD_SOURCE = "step10_lifetime_rf_hours_avg"
KEYS = ["parameter"]


def wafers_with_period(spark: SparkSession, data_dir: str, approximate: bool = False) -> tuple[DataFrame, list[str]]:
    """Distinct wafer rows with a ``period`` column (quartiles of the RF-lifetime column)."""
    w = wafer_table(spark, data_dir)
    params = columns_with_prefix(w, PARAM_PREFIX)
    return binning.add_period(w, PERIOD_SOURCE, approximate=approximate), params


def lot_cells(wafers: DataFrame, params: list[str], n_rows: int) -> DataFrame:
    """Moments per parameter and cell. The ``n_rows`` wide rows go to their lot's partition once, and all that lots need is found there."""
    together = lots_together(wafers, "carrier_id", n_rows * len(params))
    return cell_moments(wafer_long(together, params, partitioned=True), KEYS)


def wafer_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return lot_cells(*wafers_with_period(spark, data_dir), read_table(spark, data_dir, "wafer_params").count())


def wafer_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per wafer and parameter, missing values as NULL."""
    w = wafer_table(spark, data_dir)
    return wafer_long(w, columns_with_prefix(w, PARAM_PREFIX), with_period=False).select(
        "lot", "wafer_id", "module", "start_time", "parameter", "x", "y")


def lot_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parameter and lot: mean of x and mean of y, each over its own present values."""
    long = wafer_long_form(spark, data_dir).where(F.col("lot").isNotNull())
    return long.groupBy("parameter", "lot").agg(
        F.avg("x").alias("x_mean"), F.count("x").alias("n_x"),
        F.avg("y").alias("y_mean"), F.count("y").alias("n_y"))


def within_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each wafer's x and y as deviations from its lot's means."""
    long = wafer_long_form(spark, data_dir).where(F.col("lot").isNotNull())
    means = long.groupBy("parameter", "lot").agg(F.avg("x").alias("mx"), F.avg("y").alias("my"))
    return long.join(means, ["parameter", "lot"]).select(
        "parameter", "wafer_id", "lot",
        (F.col("x") - F.col("mx")).alias("x_wl"), (F.col("y") - F.col("my")).alias("y_wl"))


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wafer-level fit of the target on each parameter (v2 rules), straight from regr_* aggregates."""
    long = wafer_long_form(spark, data_dir)
    x, y = F.col("x"), F.col("y")
    m = long.groupBy("parameter").agg(
        F.regr_count(y, x).alias("n"), F.regr_avgx(y, x).alias("mx"), F.regr_avgy(y, x).alias("my"),
        F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy"),
        F.max(F.abs(x)).alias("xs"), F.max(F.abs(y)).alias("ys"))
    cols = fit_columns("", F.col("n"), F.col("mx"), F.col("my"), F.col("sxx"), F.col("syy"), F.col("sxy"),
                       F.col("xs"), F.col("ys"), "v2")
    return m.select("parameter", cols["n"].alias("n"), cols["r"].alias("r"), cols["slope"].alias("slope"),
                    cols["intercept"].alias("intercept"), cols["r2"].alias("r2"), cols["pval"].alias("pval"),
                    cols["df"].alias("df"))


def _base_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    return multilevel_fits(wafer_cells(spark, data_dir), KEYS, rules="v2")


def multilevel_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnormalised wafer, lot and within-lot fits per parameter, one row per level."""
    f = _base_fits(spark, data_dir)
    rows = [
        F.struct(F.lit(level).alias("level"), F.col(f"{p}n").alias("n"), F.col(f"{p}slope").alias("slope"),
                 F.col(f"{p}r2").alias("r2"), F.col(f"{p}pval").alias("pval"))
        for level, p in (("wafer", "w_"), ("lot", "l_"), ("within_lot", "wl_"))
    ]
    return f.select("parameter", F.explode(F.array(*rows)).alias("r")).select("parameter", "r.*")


def variance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of lot means against spread within lots, with both ratio forms."""
    return _base_fits(spark, data_dir).select("parameter", "sigma_l", "sigma_w", "ratio_v2", "ratio_v1")


def signal_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """v2 base score from the unnormalised lot and within-lot fits."""
    return score_pass(wafer_cells(spark, data_dir), KEYS).select(
        "parameter", F.col("ratio_v2").alias("ratio"), "score")


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four equal-frequency, right-closed periods of the RF-lifetime column, with bin bounds."""
    w = wafer_table(spark, data_dir)
    edges = binning.exact_edges(w, PERIOD_SOURCE)
    v = F.col(PERIOD_SOURCE)
    if None not in edges:
        return w.select("wafer_id", F.lit(None).cast("int").alias("period"),
                        F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"))
    lo, inner, hi = edges[None]
    period = binning.bin_index(v, inner)
    blo, bhi = binning.bin_bounds(period, lo, inner, hi)
    return w.select("wafer_id", period.alias("period"), blo.alias("lo"), bhi.alias("hi"))


def approx_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four periods of the RF-lifetime column from approximate quantile edges (sketch, no sort)."""
    w = wafer_table(spark, data_dir)
    edges = binning.approx_edges(w, PERIOD_SOURCE)
    if None not in edges:
        return w.select("wafer_id", F.lit(None).cast("int").alias("period"))
    _, inner, _ = edges[None]
    return w.select("wafer_id", binning.bin_index(F.col(PERIOD_SOURCE), inner).alias("period"))


def approx_parameter_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of every parameter in one aggregation over the long form."""
    long = wafer_long_form(spark, data_dir)
    return long.groupBy("parameter").agg(
        F.count("x").alias("n_present"),
        F.percentile_approx("x", [0.25, 0.5, 0.75], accuracy).alias("q"),
    ).select("parameter", "n_present", F.get("q", 0).alias("q1"), F.get("q", 1).alias("median"),
             F.get("q", 2).alias("q3"))


def normalize_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """x and y minus their per-(parameter, module) means; rows without a module leave."""
    long = wafer_long_form(spark, data_dir).where(F.col("module").isNotNull())
    means = long.groupBy("parameter", "module").agg(F.avg("x").alias("mx"), F.avg("y").alias("my"))
    return long.join(means, ["parameter", "module"]).select(
        "parameter", "wafer_id", "module",
        (F.col("x") - F.col("mx")).alias("x_norm"), (F.col("y") - F.col("my")).alias("y_norm"))


def normalize_by_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """x and y minus their per-(parameter, module) medians, which single spikes do not move; rows without a module leave."""
    long = wafer_long_form(spark, data_dir).where(F.col("module").isNotNull())
    medians = long.groupBy("parameter", "module").agg(F.median("x").alias("mx"), F.median("y").alias("my"))
    return long.join(medians, ["parameter", "module"]).select(
        "parameter", "wafer_id", "module",
        (F.col("x") - F.col("mx")).alias("x_norm"), (F.col("y") - F.col("my")).alias("y_norm"))


def normalize_by_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Module means removed, then period means of the residuals removed."""
    t = wafer_long(*wafers_with_period(spark, data_dir)).where(F.col("module").isNotNull())
    for factor in ("module", "period"):
        # A row per parameter and level of the factor, so the long table stays where it is.
        means = t.groupBy("parameter", factor).agg(F.avg("x").alias("mx"), F.avg("y").alias("my"))
        t = t.join(F.broadcast(means), ["parameter", factor]).select(
            "parameter", "wafer_id", "module", "period",
            (F.col("x") - F.col("mx")).alias("x"), (F.col("y") - F.col("my")).alias("y"))
    return t.withColumnsRenamed({"x": "x2", "y": "y2"})


def classify_confounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and confounding note per parameter, with base, module and period scores."""
    t = score_table(wafer_cells(spark, data_dir), KEYS)
    return t.select("parameter", "base_score", "module_score", "period_score", "class", "note",
                    "adj_score", "best_score")


def split_weight_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parameter and factor, the share of per-level slopes agreeing with the pooled slope."""
    cells = wafer_cells(spark, data_dir)
    w = v2_split_weights(KEYS, v2_pass_fits(cells, KEYS))
    factor = F.when(F.col("pass") == "module", F.lit("Tool/Chamber")).otherwise(F.lit("time_cut"))
    return w.select("parameter", factor.alias("factor"), "levels", "agreements", "weight")


def stat_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistic and weight of every wafer parameter (v2 rule) and step indicator (v1 rule)."""
    w = read_table(spark, data_dir, "wafer_params")
    names = [(c,) for c in columns_with_prefix(w, PARAM_PREFIX)]
    wafer = spark.createDataFrame(names, "parameter string").select(
        F.lit("wafer_params").alias("source"), "parameter",
        wafer_stat(F.col("parameter")).alias("stat"), wafer_stat_weight(F.col("parameter")).alias("weight"))
    mapping = read_table(spark, data_dir, "column_mapping").where(F.col("Type") == "indicator")
    steps = mapping.select(F.lit("step_indicators").alias("source"), F.col("columnName").alias("parameter")).select(
        "source", "parameter", step_stat(F.col("parameter")).alias("stat"),
        step_stat_weight(F.col("parameter")).alias("weight"))
    return wafer.unionByName(steps)


def parameter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness per parameter and the all-missing and single-value tests."""
    long = wafer_long_form(spark, data_dir)
    return long.groupBy("parameter").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("x").alias("n_present"),
        F.count_if(F.col("x").isNotNull() & F.col("y").isNotNull()).alias("n_with_target"),
        F.min("x").alias("lo"), F.max("x").alias("hi"),
    ).select("parameter", "n_rows", "n_present", "n_with_target",
             (F.col("n_present") == 0).alias("all_missing"),
             ((F.col("n_present") > 0) & (F.col("lo") == F.col("hi"))).alias("single_value"))


def score_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The v2 score table as a lazy DataFrame (not written)."""
    return score_table(wafer_cells(spark, data_dir), KEYS).select(*SCORE_COLUMNS)


def score_parameters(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Score every parameter against the target (v2) and write the score table as Parquet."""
    path = out_path or new_work_dir(spark, "score_table")
    score_frame(spark, data_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def rank_frame(scores: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Parameters above ``min_score``, ranked by rounded score then name.

    The score table has one row per parameter (bounded by the table's width),
    so a global ordering window is cheap here.
    """
    order = Window.orderBy(F.round("score", 6).desc(), F.col("parameter").asc())
    return scores.where(F.col("score") > min_score).select(
        F.row_number().over(order).cast("int").alias("rank"), "parameter", "score")


def rank_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters scoring above 0.5, best first."""
    return rank_frame(score_frame(spark, data_dir))


def anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of each parameter and the target across modules."""
    w = wafer_table(spark, data_dir).where(F.col("tool_chamber").isNotNull())
    params = columns_with_prefix(w, PARAM_PREFIX) + [TARGET]
    from waferscope.operators.longform import to_long
    long = to_long(w, params, {"module": "tool_chamber"}, None, name_col="variable")
    groups = long.groupBy("variable", "module").agg(
        F.count("x").alias("g_n"), F.avg("x").alias("g_mean"), (F.var_pop("x") * F.count("x")).alias("g_ss"))
    grand = groups.groupBy("variable").agg(
        F.sum("g_n").alias("total"), F.count_if(F.col("g_n") > 0).alias("k"),
        F.try_divide(F.sum(F.col("g_n") * F.col("g_mean")), F.sum("g_n")).alias("grand_mean"))
    dev = F.col("g_mean") - F.col("grand_mean")
    t = groups.join(grand, "variable").groupBy("variable").agg(
        F.first("k").alias("k"), F.first("total").alias("total"),
        F.sum(F.col("g_n") * dev * dev).alias("ssb"), F.sum("g_ss").alias("ssw"))
    k, total = F.col("k"), F.col("total")
    ok = (k >= 2) & (total > k) & (F.col("ssw") > 0)
    fstat = (F.col("ssb") / (k - 1)) / (F.col("ssw") / (total - k))
    return t.select("variable", k.cast("long").alias("k"), total.cast("long").alias("n"),
                    F.when(ok, fstat).alias("f"),
                    F.when(ok, f_test_pvalue(F.col("ssb"), F.col("ssw"), k, total)).alias("pval"))


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per lot: its first wafer by start time (ties by wafer id), fixing the lot's module."""
    w = wafer_table(spark, data_dir)
    first = w.groupBy("carrier_id").agg(
        F.min_by(F.struct("wafer_id", "tool_chamber", "start_time"),
                 F.struct("start_time", "wafer_id")).alias("f"))
    return first.select(F.col("carrier_id").alias("lot"), F.col("f.wafer_id").alias("wafer_id"),
                        F.col("f.tool_chamber").alias("module"), F.col("f.start_time").alias("start_time"))


# ---------------------------------------------------------------------------
# SQL statements (DuckDB) of what the queries above return, for the ones plain SQL can state; tests compare.
# NaN is tested through its text form: DuckDB's isnan misses some NaN bit
# patterns as read from Parquet.

_WAFER_LONG_CTE = """
WITH w AS (SELECT DISTINCT * FROM wafer_params),
u AS (FROM w UNPIVOT INCLUDE NULLS (x FOR parameter IN (COLUMNS('^step'))))
"""

WAFER_LONG_FORM_SQL = _WAFER_LONG_CTE + """
SELECT carrier_id AS lot, wafer_id, tool_chamber AS module, start_time, parameter,
       CASE WHEN (lower(CAST(x AS VARCHAR)) LIKE '%nan') THEN NULL ELSE x END AS x,
       CASE WHEN (lower(CAST(target_cd_shift_avg AS VARCHAR)) LIKE '%nan') THEN NULL ELSE target_cd_shift_avg END AS y
FROM u
"""

LOT_MEANS_SQL = """
WITH l AS (""" + WAFER_LONG_FORM_SQL + """)
SELECT parameter, lot, avg(x) AS x_mean, count(x) AS n_x, avg(y) AS y_mean, count(y) AS n_y
FROM l WHERE lot IS NOT NULL GROUP BY parameter, lot
"""

WITHIN_LOT_SQL = """
WITH l AS (""" + WAFER_LONG_FORM_SQL + """)
SELECT parameter, wafer_id, lot,
       x - avg(x) OVER (PARTITION BY parameter, lot) AS x_wl,
       y - avg(y) OVER (PARTITION BY parameter, lot) AS y_wl
FROM l WHERE lot IS NOT NULL
"""

NORMALIZE_BY_FACTOR_SQL = """
WITH l AS (""" + WAFER_LONG_FORM_SQL + """)
SELECT parameter, wafer_id, module,
       x - avg(x) OVER (PARTITION BY parameter, module) AS x_norm,
       y - avg(y) OVER (PARTITION BY parameter, module) AS y_norm
FROM l WHERE module IS NOT NULL
"""

PARAMETER_PROFILE_SQL = """
WITH l AS (""" + WAFER_LONG_FORM_SQL + """)
SELECT parameter, count(*) AS n_rows, count(x) AS n_present,
       count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n_with_target,
       count(x) = 0 AS all_missing, count(x) > 0 AND min(x) = max(x) AS single_value
FROM l GROUP BY parameter
"""

FIRST_PER_KEY_SQL = """
WITH w AS (SELECT DISTINCT carrier_id, wafer_id, tool_chamber, start_time FROM wafer_params),
r AS (SELECT *, row_number() OVER (PARTITION BY carrier_id ORDER BY start_time, wafer_id) AS rn FROM w)
SELECT carrier_id AS lot, wafer_id, tool_chamber AS module, start_time FROM r WHERE rn = 1
"""

QUANTILE_BINS_SQL = """
WITH w AS (SELECT DISTINCT carrier_id, wafer_id,
                  CASE WHEN (lower(CAST(step10_lifetime_rf_hours_avg AS VARCHAR)) LIKE '%nan') THEN NULL ELSE step10_lifetime_rf_hours_avg END AS v
           FROM wafer_params),
e AS (SELECT quantile_cont(v, [0.25, 0.5, 0.75]) AS q, min(v) AS lo, max(v) AS hi FROM w WHERE v IS NOT NULL),
b AS (SELECT w.wafer_id, w.v, e.q, e.lo, e.hi,
             CASE WHEN w.v IS NULL THEN NULL
                  ELSE (w.v > e.q[1])::INT + (w.v > e.q[2])::INT + (w.v > e.q[3])::INT END AS period
      FROM w, e)
SELECT wafer_id, period::INT AS period,
       [lo, q[1], q[2], q[3], hi][period + 1] AS lo,
       [lo, q[1], q[2], q[3], hi][period + 2] AS hi
FROM b
"""
