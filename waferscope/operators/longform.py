"""Wide wafer tables to long observations ``(parameter, lot, wafer, ..., x, y)``.

Scoring handles every parameter in one plan: the wide table is unpivoted once
and the parameter name becomes a grouping key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def q(name: str) -> str:
    """Backtick-quote a column name (names may hold spaces, slashes, dots)."""
    return "`" + name.replace("`", "``") + "`"


#: Values in a partition of wide rows that are spelled out there: their moments fit a task's memory.
PARTITION_VALUES = 300_000


def lots_together(df: DataFrame, lot: str, n_values: int) -> DataFrame:
    """Bring the wide rows of a lot together, in partitions that suit the ``n_values`` they are to be spelled out into.

    A wide row is small next to its long rows and their moments. So partitions
    sized by what is shuffled would each take more memory than a task has.
    """
    return df.repartition(max(1, math.ceil(n_values / PARTITION_VALUES)), F.col(q(lot)))


def to_long(df: DataFrame, params: Sequence[str], ids: dict[str, str | None], target: str | None,
            name_col: str = "parameter", partitioned: bool = False) -> DataFrame:
    """Unpivot ``params`` into ``(ids..., name_col, x, y)``.

    ``ids`` maps output name to source column (``None`` gives a NULL string).
    NaN in x and y becomes NULL. With ``partitioned`` the optimizer still knows
    how ``df`` was partitioned, which it forgets over an unpivot.
    """
    id_cols = [
        (F.col(q(src)) if src is not None else F.lit(None).cast("string")).alias(out)
        for out, src in ids.items()
    ]
    y = F.col(q(target)).cast("double") if target else F.lit(None).cast("double")
    wide = df.select(*id_cols, F.nanvl(y, F.lit(None).cast("double")).alias("y"),
                     *[F.col(q(p)).cast("double").alias(p) for p in params])
    if partitioned and params:
        values = F.array(*[F.struct(F.lit(p).alias(name_col), F.col(q(p)).alias("x")) for p in params])
        long = wide.select(*ids.keys(), "y", F.inline(values))
    else:
        long = wide.unpivot([*ids.keys(), "y"], list(params), name_col, "x")
    return long.withColumn("x", F.nanvl(F.col("x"), F.lit(None).cast("double"))).select(
        *ids.keys(), name_col, "x", "y")


def wafer_long(df: DataFrame, params: Sequence[str], target: str = "target_cd_shift_avg",
               with_period: bool = True, partitioned: bool = False) -> DataFrame:
    """Long form of the wafer-parameter table: lot, wafer_id, module, start_time[, period]."""
    ids = {"lot": "carrier_id", "wafer_id": "wafer_id", "module": "tool_chamber", "start_time": "start_time"}
    if with_period:
        ids["period"] = "period"
    return to_long(df, params, ids, target, partitioned=partitioned)
