"""Equal-frequency bins (time periods) of a numeric or timestamp column.

Edges are metadata: three numbers per group, computed by one aggregate and
turned into literal expressions, so binning the big table needs no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waferscope.functions.names import ntz_micros
from waferscope.operators.ranking import grouped_quantiles

QUARTILES = (0.25, 0.5, 0.75)


def _numeric(c: Column, is_time: bool) -> Column:
    return ntz_micros(c).cast("double") if is_time else c


def exact_edges(df: DataFrame, column: str, probs: Sequence[float] = QUARTILES,
                by: str | None = None, is_time: bool = False) -> dict:
    """Exact quantiles with linear interpolation between order statistics (position p*(n-1)).

    Only values close to an edge are sorted (``grouped_quantiles``). The groups
    must be few, as their edges are collected. Returns ``{group: (min, [edges...], max)}``
    (group ``None`` without ``by``). Groups with no values are absent.
    """
    v = _numeric(F.col(column), is_time)
    keys = [by] if by else []
    base = df.select(*keys, v.alias("_v"))
    probs_all = [0.0, *probs, 1.0]
    rows = grouped_quantiles(base, keys, "_v", probs_all, few_groups=True).collect()
    out = {}
    for r in rows:
        q = list(r["q"])
        out[r[by] if by else None] = (q[0], q[1:-1], q[-1])
    return out


def approx_edges(df: DataFrame, column: str, probs: Sequence[float] = QUARTILES,
                 accuracy: int = 10000, by: str | None = None, is_time: bool = False) -> dict:
    """Approximate quantiles (Greenwald-Khanna sketch, rank error about n/accuracy)."""
    v = _numeric(F.col(column), is_time)
    keys = [by] if by else []
    rows = (
        df.where(v.isNotNull())
        .groupBy(*keys)
        .agg(F.percentile_approx(v, list(probs), accuracy).alias("q"), F.min(v).alias("lo"), F.max(v).alias("hi"))
        .collect()
    )
    return {(r[by] if by else None): (r["lo"], [float(e) for e in r["q"]], r["hi"]) for r in rows}


def bin_index(value: Column, edges: Sequence[float]) -> Column:
    """Right-closed bin: the number of inner edges strictly below the value; NULL stays NULL."""
    count = F.lit(0)
    for e in edges:
        count = count + (value > F.lit(float(e))).cast("int")
    return F.when(value.isNotNull(), count.cast("int"))


def bin_bounds(index: Column, lo: float, edges: Sequence[float], hi: float) -> tuple[Column, Column]:
    """Lower and upper bound of a bin among ``[min, edges..., max]``."""
    bounds = [float(lo), *[float(e) for e in edges], float(hi)]
    arr = F.array(*[F.lit(b) for b in bounds])
    return F.get(arr, index), F.get(arr, index + 1)


def grouped_bin_index(value: Column, group: Column, edges_by_group: dict) -> Column:
    """``bin_index`` with a separate edge list per group (few groups, such as process steps)."""
    expr = F.lit(None).cast("int")
    for key, (_, edges, _) in edges_by_group.items():
        expr = F.when(group == F.lit(key), bin_index(value, edges)).otherwise(expr)
    return expr


def add_period(df: DataFrame, column: str, out: str = "period", is_time: bool = False,
               approximate: bool = False) -> DataFrame:
    """Add four equal-frequency periods of ``column`` (0 to 3) as ``out``."""
    edges = (approx_edges if approximate else exact_edges)(df, column, is_time=is_time)
    v = _numeric(F.col(column), is_time)
    if None not in edges:
        return df.withColumn(out, F.lit(None).cast("int"))
    _, inner, _ = edges[None]
    return df.withColumn(out, bin_index(v, inner))
