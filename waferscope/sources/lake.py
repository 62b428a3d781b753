"""Write-once folders for outputs that reruns replace.

Rerunning an hour must replace that hour's rows, and a replayed stream batch
must not add copies, yet a job never deletes what an earlier run wrote. Each
run therefore writes its own folder ``<root>/run=<id>/...`` (ids sort by
time) plus a small index of what it wrote under ``<root>/_index/``; readers
keep, per partition, the rows of the latest run that wrote it. Folders whose
name starts with ``_`` are invisible to Spark's file listing, so the index
never mixes with the data.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferscope.session import checkpoint_root


def new_run_id() -> str:
    """A new id that sorts after every id made before it (UTC time, then a random suffix)."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def by_partition(df: DataFrame, partitions: Sequence[str]) -> DataFrame:
    """Bring the rows of a partition together before they are written.

    Otherwise every task writes a file into every partition, and their number
    grows with both. Partitions too large for one task are split.
    """
    return df.hint("rebalance", *[F.col(p) for p in partitions])


def over_cores(df: DataFrame, partitions: Sequence[str]) -> DataFrame:
    """Deal the rows of many small partitions over all cores before they are written.

    Creating a file takes far longer than writing a few rows, so the number of
    partitions counts and not their size.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *[F.col(p) for p in partitions])


def write_run(df: DataFrame, root: str, run_id: str, partitions: Sequence[str] = (), unit: Sequence[str] = (),
              covers: DataFrame | None = None) -> None:
    """Write ``df`` as run ``run_id`` of ``root`` and index which ``unit`` (else partition) it replaces.

    That is every unit with rows or, if given, every row of ``covers``. A
    covered unit without rows thereby loses the rows that earlier runs wrote.
    The index comes last, so a run that failed half-way stays invisible.
    """
    path = f"{root}/run={run_id}"
    writer = df.write.mode("errorifexists")
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.parquet(path)
    unit = unit or partitions
    if covers is None and unit:
        # Of the rows as written, so that the index and the data cannot differ.
        covers = df.sparkSession.read.schema(df.schema).parquet(path)
    keys = covers.select(*unit).distinct() if unit else df.sparkSession.range(1).select()
    keys.withColumn("run", F.lit(run_id)).write.mode("errorifexists").parquet(f"{root}/_index/run={run_id}")


def read_latest(spark: SparkSession, root: str, schema: str, unit: Sequence[str] = ()) -> DataFrame:
    """Rows of ``root`` from the latest run that replaced their ``unit`` (empty when absent).

    The rows are compared with the list of replaced units alone, which is
    short: it holds what was landed more than once.
    """
    if not exists(spark, f"{root}/_index"):
        return spark.createDataFrame([], schema)
    index = spark.read.parquet(f"{root}/_index")
    data = spark.read.schema(f"{schema}, run string").parquet(root).join(index.select("run").distinct(), "run", "left_semi")
    latest = index.groupBy(*unit).agg(F.max("run").alias("latest"))
    old = (index.join(latest, list(unit)) if unit else index.crossJoin(latest)).where("run < latest").select(*unit, "run")
    return data.join(old, [*unit, "run"], "left_anti").drop("run")


def latest_run(spark: SparkSession, root: str) -> str | None:
    """Id of the latest run written under ``root`` (None when there is none)."""
    if not exists(spark, f"{root}/_index"):
        return None
    return spark.read.parquet(f"{root}/_index").agg(F.max("run")).first()[0]


def read_latest_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The whole output of the latest run of an unpartitioned ``root``."""
    run = latest_run(spark, root)
    return None if run is None else spark.read.parquet(f"{root}/run={run}")


def write_attempt(df: DataFrame, root: str, batch_id: int, attempt: str, partitions: Sequence[str] = ()) -> str:
    """Write one attempt of a stream batch to its own folder (never over an earlier attempt)."""
    path = f"{root}/batch_id={batch_id}/attempt={attempt}"
    writer = df.write.mode("errorifexists")
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.parquet(path)
    return path


def commit_attempt(spark: SparkSession, root: str, batch_id: int, attempt: str) -> None:
    """Mark an attempt complete; readers only see committed attempts."""
    stamp = dt.datetime.now(dt.timezone.utc).isoformat()
    spark.createDataFrame([(stamp,)], "committed_at string").write.mode("errorifexists").parquet(
        f"{root}/_commits/batch_id={batch_id}/attempt={attempt}")


def committed(spark: SparkSession, root: str) -> DataFrame:
    """One committed attempt per batch (the smallest id when a replay committed twice)."""
    path = f"{root}/_commits"
    if not exists(spark, path):
        return spark.createDataFrame([], "batch_id long, attempt string")
    return spark.read.schema("committed_at string, batch_id long, attempt string").parquet(path).groupBy(
        "batch_id").agg(F.min("attempt").alias("attempt"))


def read_committed(spark: SparkSession, commits_root: str, root: str, schema: str,
                   before: int | None = None) -> DataFrame:
    """Rows of the committed attempt of every batch (only batches before ``before`` when given)."""
    chosen = committed(spark, commits_root)
    if before is not None:
        chosen = chosen.where(F.col("batch_id") < before)
    if not exists(spark, root):
        return spark.createDataFrame([], schema)
    data = spark.read.schema(f"{schema}, batch_id long, attempt string").parquet(root)
    return data.join(chosen, ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")


def kept_result(spark: SparkSession, name: str, inputs: object, make: Callable[[str], None]) -> str:
    """The folder that ``make`` filled for these ``inputs``; it runs only if no complete one is there.

    Results lie below the shared work folder, under a name made from ``inputs``
    (anything with a stable ``repr``), so all jobs of an application find them.
    """
    base = f"{checkpoint_root(spark).rstrip('/')}/{name}-{hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]}"
    done = committed(spark, base).first()
    if done is None:
        attempt = new_run_id()
        make(f"{base}/{attempt}")
        commit_attempt(spark, base, 0, attempt)
        done = committed(spark, base).first()
    return f"{base}/{done['attempt']}"


def table_states(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> list[tuple]:
    """Name, size and modification time of each table's files, to tell whether a kept result is still right."""
    jvm, conf, found = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration(), []
    for name in tables:
        path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
        files = path.getFileSystem(conf)
        if files.exists(path):
            found.append((name, files.getFileStatus(path).getModificationTime(), files.getContentSummary(path).getLength()))
    return found
