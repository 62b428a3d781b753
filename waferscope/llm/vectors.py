"""Vector columns as rows of doubles in binary form."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferscope.llm.tables import map_batches


def doubles(df: DataFrame, id_col: str, vector_col: str, prepare: Callable[[np.ndarray], np.ndarray | None], *others: str) -> DataFrame:
    """(id long, vector binary, size int) and ``others`` for each usable vector.

    Left out are rows whose id or vector is null or empty, that hold a null or
    non-finite component, or for which ``prepare`` returns None.
    """
    chosen = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), *others).where("id is not null")
    kinds = {field.name: field.dataType.simpleString() for field in chosen.schema}

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        made, sizes = [], []
        for value in batch.column(1):
            row = np.asarray(value.values.to_numpy(zero_copy_only=False), float) if value.is_valid and len(value) else np.full(1, np.nan)
            row = prepare(row) if np.isfinite(row).all() else None
            made.append(None if row is None else row.tobytes())
            sizes.append(0 if row is None else len(row))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.binary()), pa.array(sizes, pa.int32()), *batch.columns[2:]], names=["id", "vector", "size", *others])

    return map_batches(chosen, convert, ", ".join(["id long, vector binary, size int", *(f"`{name}` {kinds[name]}" for name in others)])).where("vector is not null")


def matrix(vectors) -> np.ndarray:
    """Binary vectors of one size as the rows of a matrix."""
    rows = list(vectors)
    return np.frombuffer(b"".join(rows), float).reshape(len(rows), -1)
