"""Curation of archives in batches, the latest hours first, against the batch job over all of them."""

from __future__ import annotations

from pyspark.sql import functions as F

from waferscope.operators import catalog as cat
from waferscope.plans import ingest
from waferscope.sources import lake
from waferscope.sources.tables import read_table, run_table
from waferscope.streaming import traces

OPEN = {"created_at", "updated_at"}


def _rows(table) -> list[str]:
    columns = sorted(set(table.columns) - OPEN)
    return sorted(str(row) for row in table.select(*columns).collect())


def test_late_archives_give_the_tables_of_the_batch_job(spark, mid_dir, tmp_path):
    out = str(tmp_path / "out")
    runs, types, tree = run_table(spark, mid_dir), read_table(spark, mid_dir, "type_assignments"), ingest.tree(spark, mid_dir)
    archives = read_table(spark, mid_dir, "trace_archives").persist()
    manifest = cat.export_manifest(runs, tree, cat.process_sensors(ingest.chamber_sensor_frame(spark, mid_dir)))
    # One chamber's list grows with every hour, so that bringing back an older one shows.
    hour = F.concat("day", "hour")
    snapshot = cat.sensor_snapshot(manifest).withColumn("sensor_list", F.concat("sensor_list", F.array(F.concat(F.lit("made_up_"), hour))))
    lake.write_run(snapshot, f"{out}/lake/sensor_snapshot", "r1", ingest.PARTITIONS)
    edges = archives.agg(F.percentile(F.unix_seconds(F.col("hour_start").cast("timestamp")), [0.33, 0.66])).first()[0]
    seconds = F.unix_seconds(F.col("hour_start").cast("timestamp"))
    for number, part in enumerate((seconds > edges[1], (seconds > edges[0]) & (seconds <= edges[1]), seconds <= edges[0])):
        traces.curate_batch(spark, archives.where(part), number, runs, types, out, f"a{number}")
        for place in (f"{out}/lake", out):
            lake.commit_attempt(spark, place, number, f"a{number}")
    stream = traces._latest_catalog(spark, out, 1 << 62)
    landed = ingest.land_trace_hour(spark, mid_dir)
    batch = ingest.catalog_tables(landed, runs, types, ingest.read_snapshot(spark, f"{out}/lake/sensor_snapshot"))
    assert set(stream) == set(batch) == set(ingest.CATALOG_NAMES)
    for name in ingest.CATALOG_NAMES:
        assert _rows(stream[name]) == _rows(batch[name]), name
    archives.unpersist()
