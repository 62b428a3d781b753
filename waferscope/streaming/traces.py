"""Structured Streaming versions of trace landing and curation.

Archives arrive as Parquet files (the archive table's layout) in a landing
folder. A file stream picks up new files in arrival order; each micro-batch
runs the batch code through ``foreachBatch``:

- progress is kept in the checkpoint, so a restart resumes after the last
  committed batch;
- every output of batch ``N`` goes to a new ``.../batch_id=N/attempt=<id>/``
  folder and the attempt is committed with a marker once all its outputs are
  written; readers take one committed attempt per batch, so replaying a batch
  (``foreachBatch`` is at-least-once) neither adds copies nor deletes files;
- a manifest of landed archive names makes re-sent archives land once: a
  batch skips names landed by any earlier batch;
- ticks land in the partition of their run's start hour, however late the
  archive arrives;
- curation keeps one snapshot of each catalog table per batch (insert-if-absent
  on the previous snapshot), and skips jids written by earlier batches.

``trigger(availableNow=True)`` processes everything available, then stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferscope.operators import catalog as cat
from waferscope.plans import ingest as ig
from waferscope.sources import archives as arc
from waferscope.sources import lake as lake_io

ARCHIVE_SCHEMA = ("archive_name string, tool_chamber string, hour_start timestamp_ntz, landed_at timestamp_ntz, "
                  "content binary")


def _earlier(spark: SparkSession, base: str, name: str, schema: str, batch_id: int) -> DataFrame:
    """Rows of output ``name`` committed by batches before ``batch_id`` (empty when none)."""
    return lake_io.read_committed(spark, base, f"{base}/{name}", schema, before=batch_id)


def land_batch(spark: SparkSession, batch: DataFrame, batch_id: int, runs: DataFrame, lake: str,
               attempt: str) -> DataFrame:
    """Land one micro-batch of archives as one attempt; returns this attempt's landed ticks.

    The attempt is committed by the caller once everything it writes is in place.
    """
    seen = _earlier(spark, lake, "manifest", "archive_name string", batch_id)
    new = batch.dropDuplicates(["archive_name"]).join(seen, "archive_name", "left_anti")
    unpack = arc.unpack_archives(new).persist()
    try:
        landed, rejects = ig.landed_ticks(unpack, runs)
        out = lake_io.write_attempt(landed.select(*ig.RAW_TICK_COLUMNS), f"{lake}/raw_ticks", batch_id, attempt,
                                    ig.PARTITIONS)
        lake_io.write_attempt(rejects, f"{lake}/rejects", batch_id, attempt)
        lake_io.write_attempt(new.select("archive_name"), f"{lake}/manifest", batch_id, attempt)
    finally:
        unpack.unpersist()
    return spark.read.schema(ig.RAW_TICK_SCHEMA).parquet(out)


def read_stream_ticks(spark: SparkSession, lake: str) -> DataFrame:
    """All raw ticks landed by committed stream batches."""
    return lake_io.read_committed(spark, lake, f"{lake}/raw_ticks", ig.RAW_TICK_SCHEMA).select(*ig.RAW_TICK_COLUMNS)


def read_stream_rejects(spark: SparkSession, lake: str) -> DataFrame:
    return lake_io.read_committed(spark, lake, f"{lake}/rejects",
                                  "archive_name string, tool_chamber string, reason string")


def _run_stream(spark: SparkSession, source: str, checkpoint: str, handler: Callable[[DataFrame, int], None],
                max_files: int | None = None) -> None:
    reader = spark.readStream.schema(ARCHIVE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(source)
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def land_stream(spark: SparkSession, source: str, runs: DataFrame, tree_df: DataFrame, groups: DataFrame,
                lake: str, checkpoint: str, max_files: int | None = None) -> None:
    """Land archives from ``source`` as they arrive, into ``lake``."""
    manifest = cat.export_manifest(runs, tree_df, cat.process_sensors(cat.chamber_sensors(tree_df, groups)))
    ig.write_snapshot(cat.sensor_snapshot(manifest), f"{lake}/sensor_snapshot")

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt = lake_io.new_run_id()
        land_batch(spark, batch, batch_id, runs, lake, attempt)
        lake_io.commit_attempt(spark, lake, batch_id, attempt)

    _run_stream(spark, source, checkpoint, handle, max_files)


def _latest_catalog(spark: SparkSession, out: str, batch_id: int) -> dict[str, DataFrame] | None:
    """The catalog snapshot of the latest committed batch before ``batch_id``."""
    chosen = lake_io.committed(spark, out).where(F.col("batch_id") < batch_id).orderBy(
        F.col("batch_id").desc()).first()
    if chosen is None:
        return None
    b, a = chosen["batch_id"], chosen["attempt"]
    return {n: spark.read.parquet(f"{out}/catalog/{n}/batch_id={b}/attempt={a}") for n in ig.CATALOG_NAMES}


def curate_batch(spark: SparkSession, batch: DataFrame, batch_id: int, runs: DataFrame, types: DataFrame,
                 out: str, attempt: str) -> None:
    """Land one micro-batch, apply it to the catalog and write its cleaned ticks, as one attempt."""
    lake = f"{out}/lake"
    landed = land_batch(spark, batch, batch_id, runs, lake, attempt)
    snapshot = ig.read_snapshot(spark, f"{lake}/sensor_snapshot")
    old = _latest_catalog(spark, out, batch_id)
    keep = lambda name, table: spark.read.parquet(lake_io.write_attempt(table, f"{out}/catalog/{name}", batch_id, attempt))
    written = ig.catalog_tables(landed, runs, types, snapshot, old, keep=keep)
    cleaned = ig.cleaned_ticks(landed, runs, written)
    done = _earlier(spark, out, "cleaned_ticks", ig.CLEAN_TICK_SCHEMA, batch_id).select("jid").distinct()
    new = lake_io.by_partition(cleaned.join(done, "jid", "left_anti"), ig.CLEAN_PARTITIONS)
    lake_io.write_attempt(new, f"{out}/cleaned_ticks", batch_id, attempt, ig.CLEAN_PARTITIONS)


def curate_stream(spark: SparkSession, source: str, runs: DataFrame, tree_df: DataFrame, groups: DataFrame,
                  types: DataFrame, out: str, checkpoint: str, max_files: int | None = None) -> None:
    """Land and curate archives from ``source`` as they arrive, into ``out``."""
    manifest = cat.export_manifest(runs, tree_df, cat.process_sensors(cat.chamber_sensors(tree_df, groups)))
    ig.write_snapshot(cat.sensor_snapshot(manifest), f"{out}/lake/sensor_snapshot")

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt = lake_io.new_run_id()
        curate_batch(spark, batch, batch_id, runs, types, out, attempt)
        lake_io.commit_attempt(spark, f"{out}/lake", batch_id, attempt)
        lake_io.commit_attempt(spark, out, batch_id, attempt)

    _run_stream(spark, source, checkpoint, handle, max_files)


def read_stream_cleaned(spark: SparkSession, out: str) -> DataFrame:
    """Cleaned ticks of all committed batches, narrowed to the latest type sensor lists."""
    df = lake_io.read_committed(spark, out, f"{out}/cleaned_ticks", ig.CLEAN_TICK_SCHEMA).select(*ig.CLEAN_TICK_COLUMNS)
    latest = _latest_catalog(spark, out, 1 << 62)
    return ig.restrict_to_type(df, latest["equipment_type_structure"]) if latest else df
