"""Redundancy analysis between indicators of one process step.

All three neighbour rules need statistics of *pairs* of indicators on the
rows where both are present. Instead of pairing rows (which would emit every
indicator pair for every wafer), each task multiplies presence masks and
values into small k-by-k sum matrices with NumPy (``mapInPandas``); Spark then
adds the per-task matrices by ``(group, i, j)``. The output has one row per
indicator pair, whatever the number of wafers, and values are shifted by
their column means first so that raw sums stay accurate.

The sequential part of the influence rule (whether a better indicator is still
a head depends on earlier choices) runs per process step on that small pair
table with ``applyInPandas``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waferscope.session import ship_package

PAIR_SUMS = ["n", "si", "sj", "sii", "sjj", "sij", "m", "ti", "tj", "ty", "tii", "tjj", "tyy", "tij", "tiy", "tjy"]

PAIR_SCHEMA = T.StructType(
    [T.StructField("grp", T.StringType()), T.StructField("i", T.StringType()), T.StructField("j", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in PAIR_SUMS]
)


def pair_sums(wide: DataFrame, group: str, columns: Sequence[str], y: str, shifts: dict[str, float]) -> DataFrame:
    """Per group and ordered indicator pair (i, j), sums over rows where both are present.

    ``n, si, sj, sii, sjj, sij`` are over rows with i and j present;
    ``m, ti, tj, ty, tii, tjj, tyy, tij, tiy, tjy`` over rows with i, j and y
    present. Values are shifted by ``shifts`` (one number per column, and y).
    ``wide`` holds ``group``, ``y`` and the indicator ``columns`` (missing = NULL).
    """
    cols = list(columns)
    k = len(cols)
    shift = np.array([shifts.get(c, 0.0) or 0.0 for c in cols], dtype=float)
    yshift = float(shifts.get(y, 0.0) or 0.0)

    def per_partition(batches):
        acc: dict[str, list] = {}
        for pdf in batches:
            for g, part in pdf.groupby(group, sort=False, dropna=False):
                x = part[cols].to_numpy(dtype=float) - shift
                yv = part[y].to_numpy(dtype=float) - yshift
                mx = ~np.isnan(x)
                my = ~np.isnan(yv)
                xv = np.where(mx, x, 0.0)
                yz = np.where(my, yv, 0.0)
                a = mx.astype(float)
                b = a * my[:, None]
                sums = [
                    a.T @ a, xv.T @ a, a.T @ xv, (xv * xv).T @ a, a.T @ (xv * xv), xv.T @ xv,
                    b.T @ b, (xv * b).T @ b, b.T @ (xv * b), (b * yz[:, None]).T @ b,
                    (xv * xv * b).T @ b, b.T @ (xv * xv * b), (b * (yz * yz)[:, None]).T @ b,
                    (xv * b).T @ (xv * b), (xv * b * yz[:, None]).T @ b, b.T @ (xv * b * yz[:, None]),
                ]
                key = "" if g is None or (isinstance(g, float) and np.isnan(g)) else g
                if key in acc:
                    acc[key] = [s0 + s1 for s0, s1 in zip(acc[key], sums)]
                else:
                    acc[key] = sums
        for g, sums in acc.items():
            ii, jj = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
            out = {"grp": [g] * (k * k), "i": [cols[t] for t in ii.ravel()], "j": [cols[t] for t in jj.ravel()]}
            for name, mat in zip(PAIR_SUMS, sums):
                out[name] = mat.ravel()
            yield pd.DataFrame(out)

    ship_package(wide.sparkSession)
    selected = wide.select(F.col(group).cast("string").alias(group), F.col(y).cast("double").alias(y),
                           *[F.col(f"`{c}`").cast("double").alias(c) for c in cols])
    partial = selected.mapInPandas(per_partition, PAIR_SCHEMA)
    return partial.groupBy("grp", "i", "j").agg(*[F.sum(c).alias(c) for c in PAIR_SUMS])


def pair_statistics(sums: DataFrame) -> DataFrame:
    """Correlations and fits from pair sums.

    ``r_ij`` and ``vi``, ``vj`` (variances) over rows with both present;
    ``n_pair`` rows with both present: centred sums ``ss_i, ss_j, sp_ij``;
    ``n_triple`` rows with both and y present: centred ``t_ii, t_jj, t_yy,
    t_ij, t_iy, t_jy``. ``q_*`` and ``u_*`` are the matching shifted raw sums
    of squares, the scale for rounding tolerances.
    """
    n, m = F.col("n"), F.col("m")
    cxx_i = F.col("sii") - F.col("si") * F.col("si") / n
    cxx_j = F.col("sjj") - F.col("sj") * F.col("sj") / n
    cxy = F.col("sij") - F.col("si") * F.col("sj") / n
    tii = F.col("tii") - F.col("ti") * F.col("ti") / m
    tjj = F.col("tjj") - F.col("tj") * F.col("tj") / m
    tyy = F.col("tyy") - F.col("ty") * F.col("ty") / m
    tij = F.col("tij") - F.col("ti") * F.col("tj") / m
    tiy = F.col("tiy") - F.col("ti") * F.col("ty") / m
    tjy = F.col("tjy") - F.col("tj") * F.col("ty") / m
    return sums.select(
        "grp", "i", "j", n.cast("long").alias("n_pair"), m.cast("long").alias("n_triple"),
        F.when(n > 0, cxx_i).alias("ss_i"), F.when(n > 0, cxx_j).alias("ss_j"), F.when(n > 0, cxy).alias("sp_ij"),
        F.when(m > 0, tii).alias("t_ii"), F.when(m > 0, tjj).alias("t_jj"), F.when(m > 0, tyy).alias("t_yy"),
        F.when(m > 0, tij).alias("t_ij"), F.when(m > 0, tiy).alias("t_iy"), F.when(m > 0, tjy).alias("t_jy"),
        F.col("sii").alias("q_i"), F.col("sjj").alias("q_j"),
        F.col("tii").alias("u_ii"), F.col("tjj").alias("u_jj"), F.col("tyy").alias("u_yy"),
    )


def is_flat(ss: str, raw: str):
    """A centred sum of squares that is zero up to rounding of the shifted raw sum."""
    return F.col(ss).isNull() | (F.col(ss) <= F.lit(1e-12) * F.col(raw))


def influence_fold(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sequential head assignment for one process step.

    Input rows: ``grp, i, j, rank_i, rank_j, red`` for every ordered pair with
    ``rank_j < rank_i`` that passed the row and constancy checks (``red`` is
    the R-squared reduction), plus one row per indicator with ``j`` NULL.
    Scanning indicators best first, each takes the first better-ranked
    indicator that is still a head and whose reduction exceeds 0.5.
    """
    grp = pdf["grp"].iloc[0]
    inds = pdf[["i", "rank_i"]].drop_duplicates().sort_values("rank_i")
    pairs = pdf[pdf["j"].notna()]
    by_i = {i: g.sort_values("rank_j") for i, g in pairs.groupby("i")}
    head: dict[str, str] = {}
    red: dict[str, float] = {}
    for i in inds["i"]:
        head[i] = i
        red[i] = None
        cand = by_i.get(i)
        if cand is None:
            continue
        for _, row in cand.iterrows():
            j = row["j"]
            if head.get(j) != j:
                continue
            if row["red"] is not None and not pd.isna(row["red"]) and row["red"] > 0.5:
                head[i] = j
                red[i] = float(row["red"])
                break
    return pd.DataFrame({"grp": grp, "indicator": list(head.keys()), "nebr_infl": list(head.values()),
                         "nebr_infl_red": [red[k] for k in head.keys()]})


FOLD_SCHEMA = "grp string, indicator string, nebr_infl string, nebr_infl_red double"
