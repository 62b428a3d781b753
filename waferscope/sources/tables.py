"""Readers for the landed Parquet tables.

Every reader returns one row per real record: the tables carry identical
repeated rows (re-sent extracts), which are removed on natural keys. Doubles
use NaN and NULL interchangeably for "missing"; readers turn NaN into NULL so
that aggregates skip it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Natural keys of the tables whose repeated rows are exact copies.
TABLE_KEYS = {
    "run_list": ["jid"],
    "trace_archives": ["archive_name"],
    "wafer_params": ["carrier_id", "wafer_id"],
    "step_indicators": ["lot", "wafer"],
    "yield_features": ["lot", "wafer"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The raw table as landed."""
    return spark.read.parquet(table_path(data_dir, name))


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in double columns (all of them by default)."""
    targets = columns if columns is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    ]
    if not targets:
        return df
    return df.withColumns({c: F.nanvl(F.col(f"`{c}`"), F.lit(None).cast("double")) for c in targets})


def distinct_rows(df: DataFrame, keys: list[str] | None) -> DataFrame:
    """Drop repeated copies. With keys, rows equal on the keys are copies.

    ``dropDuplicates`` plans as a hash aggregate with a map-side partial step,
    so a key repeated a huge number of times collapses before the shuffle.
    """
    return df.dropDuplicates(keys) if keys else df.dropDuplicates()


def read_clean(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table with copies removed and NaN turned into NULL."""
    df = read_table(spark, data_dir, name)
    return nan_to_null(distinct_rows(df, TABLE_KEYS.get(name)))


def wafer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_clean(spark, data_dir, "wafer_params")


def step_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_clean(spark, data_dir, "step_indicators")


def yield_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_clean(spark, data_dir, "yield_features")


def run_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_clean(spark, data_dir, "run_list")


def columns_with_prefix(df: DataFrame, prefixes: tuple[str, ...]) -> list[str]:
    """Columns whose name starts with any prefix, in table order."""
    return [c for c in df.columns if c.startswith(prefixes)]


def read_wafer_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A wafer table exported as CSV with a header; NaN becomes NULL.

    Pass ``schema`` (a DDL string) in production: inferring types scans the file twice.
    """
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return nan_to_null(reader.csv(path))


def drop_null_columns(df: DataFrame) -> DataFrame:
    """Drop columns that hold no value (all of them when the frame is empty), in one aggregate."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(str(i)) for i, c in enumerate(df.columns)]).first()
    empty = [c for i, c in enumerate(df.columns) if counts is None or counts[str(i)] == 0]
    return df.drop(*empty)


def union_frames(frames: list[DataFrame]) -> DataFrame:
    """Append frames by column name, keeping duplicates; missing columns become NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
