"""Moment roll-up: every multi-level fit from one aggregation of the long table.

The scorers fit y on x at three levels (wafer, lot means, within-lot
residuals), after optionally subtracting per-level means of a factor (module,
time period, or module then period). Each such subtraction removes a value
that is constant inside a *cell* ``(keys..., lot, module, period)``. So the
long table is aggregated once into per-cell moments, and every pass is derived
from the cells:

- shifting a cell's values by a constant moves its means and leaves its
  centred sums of squares unchanged;
- cells combine with the parallel formula
  ``Sxy = sum(sxy_c + n_c * (mx_c - MX) * (my_c - MY))``, which stays centred
  (no raw sums of squares, so no cancellation).

The big table is shuffled once; all later work runs on the far smaller cell
table and grows with lots, not with wafers times passes. Grouping keys are the
fit keys (``parameter``, or ``pft`` and ``parameter``), so the number of Spark
jobs does not depend on how many parameters there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from waferscope.functions.stats import fit_columns, is_constant
from waferscope.session import materialize

CELL_FACTORS = ("module", "period")
_PRODUCTS = [("px", "px"), ("py", "py"), ("px", "py"), ("wx", "wx"), ("wy", "wy"), ("wx", "wy")]


def _c(name: str) -> Column:
    return F.col(name)


def cell_moments(long: DataFrame, keys: Sequence[str], factors: Sequence[str] = CELL_FACTORS) -> DataFrame:
    """Aggregate long rows ``(keys..., lot, factors..., x, y)`` into per-cell moments.

    Columns per cell: ``nx, sx, m2x`` (count, mean, centred sum of squares of
    x over rows with x); ``ny, sy`` (count and mean of y over rows with y);
    ``np, pmx, pmy, pxx, pyy, pxy`` (moments of the complete pairs); ``xabs,
    yabs`` (largest magnitudes, the scale for rounding tolerances) and ``rows``.
    Shift columns ``dx, dy`` start at 0.
    """
    x, y = _c("x"), _c("y")
    grouped = long.groupBy(*keys, "lot", *factors).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(x).alias("nx"),
        F.avg(x).alias("sx"),
        (F.coalesce(F.var_pop(x), F.lit(0.0)) * F.count(x)).alias("m2x"),
        F.count(y).alias("ny"),
        F.avg(y).alias("sy"),
        F.regr_count(y, x).alias("np"),
        F.regr_avgx(y, x).alias("pmx"),
        F.regr_avgy(y, x).alias("pmy"),
        F.coalesce(F.regr_sxx(y, x), F.lit(0.0)).alias("pxx"),
        F.coalesce(F.regr_syy(y, x), F.lit(0.0)).alias("pyy"),
        F.coalesce(F.regr_sxy(y, x), F.lit(0.0)).alias("pxy"),
        F.max(F.abs(x)).alias("xabs"),
        F.max(F.abs(y)).alias("yabs"),
    )
    return grouped.withColumns({"dx": F.lit(0.0), "dy": F.lit(0.0)})


def _y_moments(rules: str) -> tuple[str, str]:
    """v2 averages y over every row of a group; v1 only over rows that have x."""
    return ("ny", "sy") if rules == "v2" else ("np", "pmy")


def _wmean(n: str, value: Column) -> Column:
    return F.try_divide(F.sum(_c(n) * value), F.sum(_c(n)))


def normalize(cells: DataFrame, keys: Sequence[str], factor: str, rules: str = "v2") -> DataFrame:
    """Subtract per-(keys, factor level) means of x and y; rows with a NULL level leave.

    Means are of the current (already shifted) values, so calls compose:
    module, then period on the residuals.
    """
    yc, ym = _y_moments(rules)
    c = cells.where(_c(factor).isNotNull())
    level = c.groupBy(*keys, factor).agg(
        _wmean("nx", _c("sx") - _c("dx")).alias("_ax"),
        _wmean(yc, _c(ym) - _c("dy")).alias("_ay"),
    )
    return (
        c.join(level, [*keys, factor])
        .withColumns({
            "dx": _c("dx") + F.coalesce(_c("_ax"), F.lit(0.0)),
            "dy": _c("dy") + F.coalesce(_c("_ay"), F.lit(0.0)),
        })
        .drop("_ax", "_ay")
    )


def stack_passes(cells: DataFrame, passes: Sequence[dict]) -> DataFrame:
    """Replicate cells once per pass so that all passes run in one plan.

    Each pass is a dict with ``name`` and optional ``f1``, ``f2`` (factor
    columns normalised in that order), ``nest`` (factor whose level is nested
    into the lot key) and ``level`` (factor defining per-level fits). Cells
    with a NULL value in a factor the pass uses leave that pass. The added
    string columns are ``pass, f1, f2, nest, level`` (``"*"`` when unused).
    """
    def val(name: str | None) -> Column:
        return F.lit("*") if name is None else _c(name).cast("string")

    specs = F.array(*[
        F.struct(F.lit(p["name"]).alias("pass"), val(p.get("f1")).alias("f1"), val(p.get("f2")).alias("f2"),
                 val(p.get("nest")).alias("nest"), val(p.get("level")).alias("level"))
        for p in passes
    ])
    out = cells.withColumn("_p", F.explode(specs)).withColumns(
        {k: _c(f"_p.{k}") for k in ("pass", "f1", "f2", "nest", "level")}).drop("_p")
    return out.where(_c("f1").isNotNull() & _c("f2").isNotNull() & _c("nest").isNotNull() & _c("level").isNotNull())


def _pass_offsets(cells: DataFrame, keys: Sequence[str], chains: dict[str, dict], rules: str) -> DataFrame:
    """What each chain of factors subtracts from x and y in the cells of ``keys`` and factor levels: one row for each of these.

    The columns are ``<chain>_dx`` and ``<chain>_dy``, NULL where a factor of the chain is.
    An offset depends on the levels alone, so it is found from means per combination of levels.
    """
    yc, ym = _y_moments(rules)
    combined = materialize(cells.groupBy(*keys, *CELL_FACTORS).agg(
        F.sum("nx").alias("nx"), _wmean("nx", _c("sx")).alias("sx"), F.sum(yc).alias(yc), _wmean(yc, _c(ym)).alias(ym),
    ).withColumns({"dx": F.lit(0.0), "dy": F.lit(0.0)}))
    st, pk = stack_passes(combined, [{"name": name, **factors} for name, factors in chains.items()]), [*keys, "pass"]
    for f in ("f1", "f2") if any("f2" in factors for factors in chains.values()) else ("f1",):
        st = normalize(st, pk, f, rules)
    return st.groupBy(*keys, *CELL_FACTORS).agg(*[
        F.max(F.when(_c("pass") == name, _c(d))).alias(f"{name}_{d}") for name in chains for d in ("dx", "dy")])


def pass_moments(cells: DataFrame, keys: Sequence[str], passes: Sequence[dict], rules: str = "v2") -> DataFrame:
    """Moments of the wafer, lot and within-lot fits of every pass, one row per ``keys + [pass, level]``.

    Passes are those of ``stack_passes``; their ``nest`` and ``level`` must be among their ``f1`` and ``f2``.
    With the v2 rules a lot's means span all its rows in the pass, with the v1 rules those of its nest or level.

    Offsets and lot means are put beside the cells before these are repeated for
    each pass, and repeated cells only feed sums of few groups. So cells that are
    partitioned by lot are neither shuffled nor sorted more than once per kind of lot mean.
    """
    chain_of = lambda p: "_".join(["by", *[p[f] for f in ("f1", "f2") if p.get(f)]])
    chains = {chain_of(p): {f: p[f] for f in ("f1", "f2") if p.get(f)} for p in passes}
    offsets = _pass_offsets(cells, keys, chains, rules)
    named = offsets.withColumnsRenamed({k: f"_at_{k}" for k in (*keys, *CELL_FACTORS)})
    same = reduce(Column.__and__, [_c(k).eqNullSafe(_c(f"_at_{k}")) for k in (*keys, *CELL_FACTORS)])
    # One row per key and combination of factor levels, however many wafers there are.
    c = cells.drop("dx", "dy").join(F.broadcast(named), same).drop(*[f"_at_{k}" for k in (*keys, *CELL_FACTORS)])

    yc, ym = _y_moments(rules)
    columns: dict[str, Column] = {}
    stacked = []
    for p in passes:
        chain, part = chain_of(p), p.get("nest") or p.get("level")
        dx, dy = _c(f"{chain}_dx"), _c(f"{chain}_dy")

        def lot(by: str | None, start: int = Window.unboundedPreceding, end: int = Window.unboundedFollowing) -> WindowSpec:
            rest = [f for f in CELL_FACTORS if f != by]
            return Window.partitionBy(*keys, "lot", *([by] if by else [])).orderBy(*rest).rowsBetween(start, end)

        whole = None if rules == "v2" else part
        x_name, y_name, first_name = f"{chain}_{whole}_X", f"{chain}_{whole}_Y", f"{chain}_{part}_first"
        count = lambda n: F.sum(F.when(dx.isNotNull(), _c(n))).over(lot(whole))
        columns[x_name] = F.try_divide(F.sum(_c("nx") * (_c("sx") - dx)).over(lot(whole)), count("nx"))
        columns[y_name] = F.try_divide(F.sum(_c(yc) * (_c(ym) - dy)).over(lot(whole)), count(yc))
        columns[first_name] = dx.isNotNull() & (F.count(dx).over(lot(part, end=Window.currentRow)) == 1)
        level = _c(p["level"]).cast("string") if p.get("level") else F.lit("*")
        removed = F.lit(0.0) if chains[chain] else None
        stacked.append(F.struct(
            F.lit(p["name"]).alias("pass"), level.alias("level"), dx.alias("dx"), dy.alias("dy"), _c(x_name).alias("X"), _c(y_name).alias("Y"),
            _c(first_name).alias("first"), (dx if removed is None else removed).alias("cx"), (dy if removed is None else removed).alias("cy")))
    c = c.withColumns(columns).select(
        *keys, "rows", "nx", "sx", "m2x", "np", "pmx", "pmy", "pxx", "pyy", "pxy", "xabs", "yabs", F.explode(F.array(*stacked)).alias("_p"))
    c = c.select("*", "_p.*").drop("_p").where(_c("dx").isNotNull())

    pair, has_x = _c("np") > 0, _c("nx") > 0
    c = c.withColumns({
        "px": F.when(pair, _c("pmx") - _c("dx")), "py": F.when(pair, _c("pmy") - _c("dy")), "xs": F.when(has_x, _c("sx") - _c("dx")),
        "lx": F.when(_c("first"), _c("X")), "ly": F.when(_c("first"), _c("Y")),
    }).withColumns({"wx": _c("px") - _c("X"), "wy": _c("py") - _c("Y")})
    sums = c.groupBy(*keys, "pass", "level").agg(
        F.sum("np").alias("N"), F.sum("nx").alias("TNX"), F.sum("rows").alias("TROWS"),
        *[_wmean("np", _c(v)).alias(f"_m{v}") for v in ("px", "py", "wx", "wy")], _wmean("nx", _c("xs")).alias("_mxs"),
        *[F.sum(_c("np") * _c(a) * _c(b)).alias(f"_{a}{b}") for a, b in _PRODUCTS],
        *[F.sum(F.when(pair, _c(v))).alias(f"_{v}") for v in ("pxx", "pyy", "pxy")],
        *[(F.max(v) - F.min(v)).alias(f"_r{v}") for v in ("px", "py", "wx", "wy")],
        F.sum(F.when(has_x, _c("m2x") + _c("nx") * (_c("xs") - _c("X")) * (_c("xs") - _c("X")))).alias("SW2"),
        F.sum(F.when(has_x, _c("m2x") + _c("nx") * _c("xs") * _c("xs"))).alias("_xsxs"),
        F.max("xabs").alias("xscale"), F.max("yabs").alias("yscale"), F.max("cx").alias("_cx"), F.max("cy").alias("_cy"),
        # lot-level fit: one point (X, Y) per lot, taken from the lot's first cell
        F.regr_count("ly", "lx").alias("LN"), F.regr_avgx("ly", "lx").alias("LMX"), F.regr_avgy("ly", "lx").alias("LMY"),
        F.regr_sxx("ly", "lx").alias("LXX"), F.regr_syy("ly", "lx").alias("LYY"), F.regr_sxy("ly", "lx").alias("LXY"),
        F.stddev_samp("lx").alias("sigma_l"))

    def centred(v: str, within: str) -> Column:
        """Sum of squares about the mean; the range of the cells' means bounds what rounding leaves of a constant."""
        bound = _c(within) + _c("N") * _c(f"_r{v}") * _c(f"_r{v}")
        return F.least(bound, F.greatest(_c(within), _c(within) + _c(f"_{v}{v}") - _c("N") * _c(f"_m{v}") * _c(f"_m{v}")))

    cross = lambda a, b: _c("_pxy") + _c(f"_{a}{b}") - _c("N") * _c(f"_m{a}") * _c(f"_m{b}")
    return sums.select(
        *keys, "pass", "level", "N", "TNX", "TROWS", (_c("_mpx") + _c("_cx")).alias("MX"), (_c("_mpy") + _c("_cy")).alias("MY"),
        _c("_mwx").alias("MXW"), _c("_mwy").alias("MYW"),
        centred("px", "_pxx").alias("SXX"), centred("py", "_pyy").alias("SYY"), cross("px", "py").alias("SXY"),
        centred("wx", "_pxx").alias("WXX"), centred("wy", "_pyy").alias("WYY"), cross("wx", "wy").alias("WXY"),
        "SW2", (_c("_xsxs") - _c("TNX") * _c("_mxs") * _c("_mxs")).alias("AXX"), "xscale", "yscale",
        "LN", (_c("LMX") + _c("_cx")).alias("LMX"), (_c("LMY") + _c("_cy")).alias("LMY"), "LXX", "LYY", "LXY", "sigma_l")


def multilevel_fits(cells: DataFrame, keys: Sequence[str], passes: Sequence[dict] = ({"name": "base"},), rules: str = "v2") -> DataFrame:
    """Wafer (``w_``), lot (``l_``) and within-lot (``wl_``) fits plus spreads per ``keys + [pass, level]``.

    Adds ``sigma_l`` (sample deviation of lot means of x), ``sigma_w`` (of the
    within-lot residuals of x), ``ratio_v2``, ``ratio_v1`` and ``x_constant``
    (x has a single value over its rows, up to rounding).
    """
    mom = pass_moments(cells, keys, passes, rules)
    xsc, ysc = _c("xscale"), _c("yscale")
    cols = {}
    cols.update(fit_columns("w_", _c("N"), _c("MX"), _c("MY"), _c("SXX"), _c("SYY"), _c("SXY"), xsc, ysc, rules))
    cols.update(fit_columns("l_", _c("LN"), _c("LMX"), _c("LMY"), _c("LXX"), _c("LYY"), _c("LXY"), xsc, ysc, rules))
    cols.update(fit_columns("wl_", _c("N"), _c("MXW"), _c("MYW"), _c("WXX"), _c("WYY"), _c("WXY"), xsc, ysc, rules))
    sigma_w = F.when(_c("TNX") >= 2, F.sqrt(F.greatest(_c("SW2"), F.lit(0.0)) / (_c("TNX") - 1)))
    # A constant x has no spread at all, whatever rounding its means leave.
    constant = is_constant(_c("AXX"), _c("TNX"), xsc)
    level = lambda sigma: F.when(constant & sigma.isNotNull(), F.lit(0.0)).otherwise(sigma)
    out = mom.withColumns(cols).withColumns({"sigma_w": level(sigma_w), "sigma_l": level(_c("sigma_l"))})
    denom = _c("sigma_l") + F.lit(2.0) * _c("sigma_w")
    return out.withColumns({
        "ratio_v2": F.try_divide(F.lit(2.0) * _c("sigma_l"), denom),
        "ratio_v1": F.try_divide(F.lit(2.0) * _c("sigma_w"), denom),
        "x_constant": constant,
        "wl_x_constant": is_constant(_c("SW2"), _c("TNX"), xsc),
        "lot_x_constant": is_constant(_c("LXX"), _c("LN"), xsc),
    })
