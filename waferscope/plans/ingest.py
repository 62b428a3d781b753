"""Ingest jobs: equipment catalog, run selection, trace landing and curation.

Landing turns zipped sensor traces into an hour-partitioned lake of raw ticks
(one row per tick, sensors as a map from cleaned name to value), with a reject
table and a per-chamber sensor snapshot. Curation keeps the equipment catalog
(equipment, chambers, recipes, operation log, equipment structure and type
structure) up to date from the landed ticks and writes cleaned ticks per
equipment type. All hours are processed in one distributed job; the
partitioning by hour gives the hourly semantics (rerunning an hour replaces
exactly that hour).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waferscope.functions.names import (
    chamber_name,
    clean_header,
    clean_sensor_name,
    equipment_name,
    hour_partition,
    module_key,
    parse_trace_name,
    trace_file_name,
)
from waferscope.operators import catalog as cat
from waferscope.session import materialize, new_work_dir
from waferscope.sources import archives as arc
from waferscope.sources import lake as lake_io
from waferscope.sources.lake import kept_result
from waferscope.sources.tables import read_table, run_table

PARTITIONS = ["year", "month", "day", "hour"]
CLEAN_PARTITIONS = ["equipment_type_structure_name", *PARTITIONS]
RAW_TICK_COLUMNS = ["jid", "tool_chamber", "file_name", "time", "step", "sequence", "sensors", *PARTITIONS]
CLEAN_TICK_COLUMNS = ["jid", "wafer_id", "equipment_name", "chamber_name", "system_recipe", "process_recipe",
                      "equipment_type_structure_name", "time", "step", "sequence", *PARTITIONS, "sensors"]
RAW_TICK_SCHEMA = ("jid string, tool_chamber string, file_name string, time double, step int, sequence int, "
                   "sensors map<string,double>, year string, month string, day string, hour string")
SNAPSHOT_SCHEMA = "chamber_id string, sensor_list array<string>, year string, month string, day string, hour string"
CLEAN_TICK_SCHEMA = ("jid string, wafer_id string, equipment_name string, chamber_name string, system_recipe string, "
                     "process_recipe string, time double, step int, sequence int, sensors map<string,double>, "
                     "equipment_type_structure_name string, year string, month string, day string, hour string")


# ---------------------------------------------------------------------------
# Equipment tree, sensor lists and runs


def tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "equipment_tree")


def list_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tools of the equipment tree (type tool or importedtool)."""
    return cat.list_tools(tree(spark, data_dir))


def chamber_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chamber named by its module path ``tool/chamber``."""
    return cat.chamber_paths(tree(spark, data_dir)).select("id", "tool_chamber")


def flatten_sensor_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed sensor-list responses as one row per sensor group with its members."""
    return cat.flatten_sensor_catalog(read_table(spark, data_dir, "sensor_groups"))


def chamber_sensor_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.chamber_sensors(tree(spark, data_dir), read_table(spark, data_dir, "sensor_groups"))


def chamber_sensors(spark: SparkSession, data_dir: str, cache_path: str | None = None) -> DataFrame:
    """Sensor groups copied to every chamber of a tool; saved once and reused when already present."""
    make = lambda path: chamber_sensor_frame(spark, data_dir).write.parquet(path)
    if cache_path and not _exists(spark, cache_path):
        make(cache_path)
    return spark.read.parquet(cache_path or kept_result(
        spark, "chamber_sensors", [data_dir, lake_io.table_states(spark, data_dir, ["equipment_tree", "sensor_groups"])], make))


def process_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each chamber's process sensors to export, in first-seen order."""
    return cat.process_sensors(chamber_sensor_frame(spark, data_dir))


def oes_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each chamber's optical-emission sensors to export."""
    return cat.oes_sensors(chamber_sensor_frame(spark, data_dir))


def _starts_in(hour: dt.datetime) -> Column:
    """Whether a run started in the clock hour that begins at ``hour``."""
    start = F.col("start_time")
    return (start >= F.lit(hour).cast("timestamp_ntz")) & (start < F.lit(hour + dt.timedelta(hours=1)).cast("timestamp_ntz"))


def runs_in_hour(spark: SparkSession, data_dir: str, hour: dt.datetime = dt.datetime(2026, 3, 10, 14)) -> DataFrame:
    """Runs of known chambers that started in the clock hour beginning at ``hour``."""
    runs = run_table(spark, data_dir).where(_starts_in(hour))
    return cat.known_runs(runs, tree(spark, data_dir)).select("jid", "tool_chamber", "start_time", "end_time")


def enrich_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run with the equipment-tree id of its chamber (NULL when the path is unknown)."""
    paths = cat.chamber_paths(tree(spark, data_dir)).where(F.col("tool_chamber").isNotNull()).select(
        "tool_chamber", F.col("id").alias("chamber_node_id"))
    return run_table(spark, data_dir).select("jid", "tool_chamber").join(paths, "tool_chamber", "left").select(
        "jid", "tool_chamber", "chamber_node_id")


def trace_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected trace member name of every run."""
    r = run_table(spark, data_dir)
    return r.select("jid", trace_file_name(F.col("start_time"), F.col("pjid"), F.col("wafer_id"), F.col("load_port"),
                                           F.col("slot")).alias("file_name"))


def hour_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-padded partition values of the hour each run is extracted in (its start hour)."""
    r = run_table(spark, data_dir).where(F.col("start_time").isNotNull())
    return r.select("jid", *[c.alias(n) for n, c in hour_partition(F.col("start_time")).items()])


def module_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Module paths split into equipment and chamber names, with the ``equipment:chamber`` key."""
    m = read_table(spark, data_dir, "run_list").where(F.col("tool_chamber").isNotNull()).select(
        "tool_chamber").distinct()
    tc = F.col("tool_chamber")
    return m.select("tool_chamber", equipment_name(tc).alias("equipment_name"), chamber_name(tc).alias("chamber_name"),
                    module_key(tc).alias("module_key"))


def export_manifest_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tree(spark, data_dir)
    return cat.export_manifest(run_table(spark, data_dir), t, cat.process_sensors(chamber_sensor_frame(spark, data_dir)))


def export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chamber and start hour: runs to export and the chamber's chosen sensors."""
    return export_manifest_frame(spark, data_dir)


def sensor_snapshot_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.sensor_snapshot(export_manifest_frame(spark, data_dir))


def sensor_snapshot(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Each chamber's cleaned sensor list per hour with runs, written partitioned by hour."""
    path = out_path or new_work_dir(spark, "sensor_snapshot")
    write_snapshot(sensor_snapshot_frame(spark, data_dir), path)
    return read_snapshot(spark, path).select("year", "month", "day", "hour", "chamber_id", "sensor_list")


def write_snapshot(snapshot: DataFrame, root: str, run_id: str | None = None) -> None:
    """Write sensor lists partitioned by hour, as a new run."""
    lake_io.write_run(lake_io.over_cores(snapshot, PARTITIONS), root, run_id or lake_io.new_run_id(), PARTITIONS)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A sensor-snapshot folder (partition values stay zero-padded strings); absent means empty."""
    return lake_io.read_latest(spark, path, SNAPSHOT_SCHEMA, PARTITIONS)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column headers of the wafer-level tables, cleaned to plain lower-case names."""
    rows = []
    for name in ("wafer_params", "step_indicators", "yield_features", "run_list"):
        rows += [(name, c) for c in read_table(spark, data_dir, name).columns]
    df = spark.createDataFrame(rows, "table string, column string")
    return df.select("table", "column", clean_header(F.col("column")).alias("cleaned"))


# ---------------------------------------------------------------------------
# Trace archives


def unpacked(spark: SparkSession, data_dir: str, depth: str = "ticks") -> DataFrame:
    return arc.unpack_archives(arc.read_archive_table(spark, data_dir), depth=depth)


def read_trace_archives(spark: SparkSession, data_dir: str, reject_path: str | None = None) -> DataFrame:
    """Every non-empty sensor cell of every readable archive, in long form.

    Unreadable archives are written as a table of their own, to ``reject_path`` or a new folder.
    """
    arc.rejects(unpacked(spark, data_dir, "names")).write.parquet(reject_path or new_work_dir(spark, "unreadable_archives"))
    return arc.sensor_readings(unpacked(spark, data_dir)).select(
        "archive_name", "member", "sequence", "time", "step", "sensor", "value")


def archive_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damaged archives, and the traces in readable ones whose name is no run's; written as a table of its own."""
    archives = arc.read_archive_table(spark, data_dir)
    unpack = arc.unpack_archives(archives, depth="names")
    damaged = arc.rejects(unpack).select("archive_name", F.lit(None).cast("string").alias("member"), F.lit("damaged").alias("reason"))
    names = traced_runs(run_table(spark, data_dir)).select(F.col("file_name").alias("member"))
    unmatched = arc.members(unpack).select("archive_name", "member").distinct().join(names, "member", "left_anti").select(
        "archive_name", "member", F.lit("unmatched").alias("reason"))
    hours = archives.select("archive_name", "tool_chamber", "hour_start").dropDuplicates(["archive_name"])
    path = new_work_dir(spark, "archive_rejects")
    damaged.unionByName(unmatched).join(hours, "archive_name").select(
        "archive_name", "tool_chamber", "hour_start", "member", "reason").write.parquet(path)
    return spark.read.parquet(path)


def parse_trace_names(spark: SparkSession, data_dir: str, wafer_tag: str = "EQ") -> DataFrame:
    """Start time, job, wafer, load port and slot recovered from each distinct member name."""
    members = arc.members(unpacked(spark, data_dir, "names")).select("member").distinct()
    parts = parse_trace_name(F.col("member"), wafer_tag)
    return members.select("member", *[c.alias(n) for n, c in parts.items()])


def drop_empty_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trace member: tick lines, ticks with a sensor value, and ticks dropped as empty."""
    filled = F.filter("ticks", lambda tick: F.exists(tick["cells"], lambda cell: cell.isNotNull()))
    counts = arc.traces(unpacked(spark, data_dir)).select(
        "archive_name", "member", F.size("ticks").cast("long").alias("ticks"), F.size(filled).cast("long").alias("kept"))
    return counts.withColumn("dropped", F.col("ticks") - F.col("kept"))


def normalize_sensor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw sensor names (catalog members and trace headers) with their lake names."""
    catalog_names = cat.flatten_sensor_catalog(read_table(spark, data_dir, "sensor_groups")).select(
        F.explode("sensors").alias("s")).select(F.col("s.name").alias("raw"))
    trace_names = arc.header_sensors(unpacked(spark, data_dir, "headers")).select(F.col("sensor").alias("raw"))
    raw = catalog_names.unionByName(trace_names).where(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", clean_sensor_name(F.col("raw")).alias("cleaned"))


def traced_runs(runs: DataFrame) -> DataFrame:
    """Runs that can have a trace (a ``pjid``), with their expected member name."""
    r = runs.where(F.col("pjid").isNotNull())
    return r.withColumn("file_name", trace_file_name(F.col("start_time"), F.col("pjid"), F.col("wafer_id"),
                                                     F.col("load_port"), F.col("slot"))).where(
        F.col("file_name").isNotNull())


def attach_run_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tick of every member whose name matches a run, with the run's metadata."""
    t = arc.ticks(unpacked(spark, data_dir))
    runs = traced_runs(run_table(spark, data_dir)).select(
        "jid", "tool_chamber", "lotid", "wafer_id", "system_recipe", "process_recipe", "file_name")
    return t.drop("tool_chamber").join(runs, t["member"] == runs["file_name"]).select(
        "jid", "tool_chamber", "lotid", "wafer_id", "system_recipe", "process_recipe", "file_name", "sequence", "time",
        "step")


def live_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors with data in each chamber's first two traced runs of each start hour."""
    t = arc.ticks(unpacked(spark, data_dir))
    runs = traced_runs(run_table(spark, data_dir)).select("jid", "tool_chamber", "start_time", "file_name")
    traced = t.select("member").distinct().join(runs, F.col("member") == F.col("file_name")).select(
        "jid", "tool_chamber", "start_time", "file_name").distinct()
    hour = F.date_trunc("hour", "start_time").cast("timestamp_ntz")
    w = Window.partitionBy("tool_chamber", "hour").orderBy("start_time", "jid")
    first_two = traced.withColumn("hour", hour).withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= 2)
    cells = t.select("member", F.explode("sensors").alias("sensor", "value"))
    return cells.join(first_two, F.col("member") == F.col("file_name")).select(
        "tool_chamber", "hour", "sensor").distinct()


# ---------------------------------------------------------------------------
# Landing


def clean_sensors(sensors: Column) -> Column:
    """A tick's values by cleaned sensor name; of names that clean alike the alphabetically first one with a value counts."""
    names = F.transform(F.map_keys(sensors), clean_sensor_name)
    first = lambda name: F.try_element_at(sensors, F.array_min(F.filter(F.map_keys(sensors), lambda raw: clean_sensor_name(raw) == name)))
    distinct = F.array_distinct(names)
    return F.when(F.size(distinct) == F.size(names), F.map_from_arrays(names, F.map_values(sensors))).otherwise(
        F.map_from_arrays(distinct, F.transform(distinct, first)))


def landed_ticks(unpack: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw ticks joined to their runs (empty ticks dropped) and the reject table.

    Rejects are damaged archives and members whose name matches no run.
    """
    r = traced_runs(runs).select("jid", F.col("tool_chamber").alias("run_module"), "start_time", "file_name")
    traces = arc.traces(unpack)
    parts = hour_partition(F.col("start_time"))
    # Names are cleaned and hours brought together while a trace is still one row.
    matched = lake_io.by_partition(traces.join(r, traces["member"] == r["file_name"]).select(
        "jid", F.col("run_module").alias("tool_chamber"), "file_name", "archive_name", *[c.alias(n) for n, c in parts.items()],
        "names", F.transform("names", clean_sensor_name).alias("cleaned"), "ticks").withColumn(
        "alike", F.size(F.array_distinct("cleaned")) < F.size("cleaned")), PARTITIONS)
    cells = F.col("tick.cells")
    landed = matched.withColumn("tick", F.explode("ticks")).where(F.exists(cells, lambda cell: cell.isNotNull())).select(
        "jid", "tool_chamber", "file_name", "tick.time", "tick.step", "tick.sequence",
        F.when(F.col("alike"), clean_sensors(arc.sensor_map(F.col("names"), cells))).otherwise(
            arc.sensor_map(F.col("cleaned"), cells)).alias("sensors"),
        *PARTITIONS, "archive_name")
    members = arc.members(unpack)
    unmatched = members.join(r, members["member"] == r["file_name"], "left_anti").select(
        "archive_name", "tool_chamber", F.concat(F.lit("no run for member "), F.col("member")).alias("reason"))
    return landed, arc.rejects(unpack).unionByName(unmatched)


#: Landing replaces whole archives: their ticks and their rejects.
ARCHIVE_UNIT = ["archive_name"]


def write_raw_ticks(landed: DataFrame, archives: DataFrame, root: str, run_id: str | None = None) -> None:
    """Write the ticks of ``archives`` partitioned by hour as a new run; readers see each archive's latest run.

    An archive that comes again, late, damaged or without ticks changes its own rows alone.
    """
    lake_io.write_run(landed.select(*RAW_TICK_COLUMNS, *ARCHIVE_UNIT), root, run_id or lake_io.new_run_id(), PARTITIONS,
                      ARCHIVE_UNIT, archives)


def land_traces(spark: SparkSession, archives: DataFrame, runs: DataFrame, tree_df: DataFrame, groups: DataFrame,
                lake: str, hour: dt.datetime | None = None) -> dict[str, str]:
    """Land archives into ``lake``: raw ticks, rejects and the sensor snapshot per chamber (of one ``hour``, if given)."""
    unpack = arc.unpack_archives(archives).persist()
    run_id = lake_io.new_run_id()
    try:
        landed, rejects = landed_ticks(unpack, runs)
        paths = lake_paths(lake)
        write_raw_ticks(landed, archives, paths["raw_ticks"], run_id)
        lake_io.write_run(rejects.hint("rebalance"), paths["rejects"], run_id, unit=ARCHIVE_UNIT, covers=archives)
        started = runs if hour is None else runs.where(_starts_in(hour))
        manifest = cat.export_manifest(started, tree_df, cat.process_sensors(cat.chamber_sensors(tree_df, groups)))
        write_snapshot(cat.sensor_snapshot(manifest), paths["sensor_snapshot"], run_id)
    finally:
        unpack.unpersist()
    return paths


def lake_paths(lake: str) -> dict[str, str]:
    """Folders of the tables that landing writes."""
    return {name: f"{lake}/{name}" for name in ("raw_ticks", "rejects", "sensor_snapshot")}


def land_all(spark: SparkSession, data_dir: str, lake: str | None = None) -> dict[str, str]:
    lake = lake or new_work_dir(spark, "lake")
    return land_traces(spark, arc.read_archive_table(spark, data_dir), run_table(spark, data_dir),
                       tree(spark, data_dir), read_table(spark, data_dir, "sensor_groups"), lake)


def busiest_hour(archives: DataFrame) -> dt.datetime | None:
    """The hour with the most archives, the earliest of equally busy ones."""
    counts = archives.groupBy("hour_start").agg(F.count_distinct("archive_name").alias("n"))
    row = counts.orderBy(F.col("n").desc(), "hour_start").first()
    return row and row["hour_start"]


def land_one_hour(spark: SparkSession, data_dir: str, hour: dt.datetime | None = None, lake: str | None = None) -> DataFrame:
    """Land the traces of the clock hour that begins at ``hour`` (default: the busiest) and return its ticks in the lake.

    Late archives of the hour count too. Other hours, and archives of this
    hour that are not in the archive table, stay as they are; an hour without archives
    changes nothing.
    """
    lake = lake or new_work_dir(spark, "lake")
    archives = arc.read_archive_table(spark, data_dir)
    hour = hour or busiest_hour(archives)
    if hour is None:
        return read_raw_ticks(spark, lake_paths(lake)["raw_ticks"])
    archives = archives.where(F.date_trunc("hour", "hour_start").cast("timestamp_ntz") == F.lit(hour).cast("timestamp_ntz"))
    runs = run_table(spark, data_dir)
    if archives.limit(1).count() and runs.where(_starts_in(hour)).limit(1).count():
        land_traces(spark, archives, runs, tree(spark, data_dir), read_table(spark, data_dir, "sensor_groups"), lake, hour)
    return read_raw_ticks(spark, lake_paths(lake)["raw_ticks"], [{k: f"{getattr(hour, k):02d}" for k in PARTITIONS}])


CATALOG_NAMES = ["equipment", "chamber", "recipe", "wafer_operation_log", "equipment_structure", "equipment_type_structure"]
INGEST_INPUTS = ["trace_archives", "run_list", "equipment_tree", "sensor_groups", "type_assignments"]


def landed_lake(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """The lake of all landed archives of ``data_dir`` (landed once per input state)."""
    return lake_paths(kept_result(spark, "lake", [data_dir, lake_io.table_states(spark, data_dir, INGEST_INPUTS)],
                                  lambda path: land_all(spark, data_dir, path)))


def _exists(spark: SparkSession, path: str) -> bool:
    return lake_io.exists(spark, path)


def read_raw_ticks(spark: SparkSession, root: str, hours: list[dict] | None = None) -> DataFrame:
    """Raw ticks of the lake (optionally some hours); an absent lake or hour is no data."""
    df = lake_io.read_latest(spark, root, f"{RAW_TICK_SCHEMA}, archive_name string", ARCHIVE_UNIT)
    if hours:
        cond = F.lit(False)
        for h in hours:
            cond = cond | ((F.col("year") == h["year"]) & (F.col("month") == h["month"]) & (F.col("day") == h["day"])
                           & (F.col("hour") == h["hour"]))
        df = df.where(cond)
    return df.select(*RAW_TICK_COLUMNS)


def land_trace_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every hour's traces; returns the raw tick lake."""
    paths = landed_lake(spark, data_dir)
    return read_raw_ticks(spark, paths["raw_ticks"])


# ---------------------------------------------------------------------------
# Curation


def _with_run_fields(landed: DataFrame, runs: DataFrame) -> DataFrame:
    r = runs.select("jid", "wafer_id", "system_recipe", "process_recipe")
    return landed.join(r, "jid")


def catalog_tables(landed: DataFrame, runs: DataFrame, types: DataFrame, snapshot: DataFrame,
                   old: dict[str, DataFrame] | None = None, now: Column | None = None,
                   keep: Callable[[str, DataFrame], DataFrame] = lambda name, table: table) -> dict[str, DataFrame]:
    """All catalog tables after applying ``landed`` ticks to ``old`` (empty when None).

    The ticks are read once, for a row per run; all tables come from those
    rows. The result does not depend on the order in which archives land.
    ``keep`` gets each table by name as soon as it is known and may return a
    written copy, from which the next tables then come.
    """
    old = old or {}
    landed = materialize(landed.groupBy("jid", "tool_chamber", *PARTITIONS).agg(F.collect_set("step").alias("steps")))
    meta = _with_run_fields(landed, runs).withColumn("step", F.explode_outer("steps"))
    equipment = keep("equipment", cat.upsert_equipment(landed, types, old.get("equipment")))
    chambers = cat.upsert_chambers(landed, types, snapshot, old.get("chamber"))
    recipes = keep("recipe", cat.upsert_recipes(meta, types, old.get("recipe")))
    log = keep("wafer_operation_log",
               cat.upsert_operation_log(landed, runs, equipment, chambers, recipes, old.get("wafer_operation_log"), now))
    # Of all hours landed so far, since a late archive must not bring back an older list.
    hours = log.select(*[c.alias(n) for n, c in hour_partition(F.col("start_time")).items()]).distinct()
    chambers = keep("chamber", cat.update_chamber_sensors(chambers, snapshot, hours))
    structure = keep("equipment_structure",
                     cat.upsert_equipment_structure(log, equipment, chambers, recipes, old.get("equipment_structure")))
    type_structure = keep("equipment_type_structure",
                          cat.upsert_type_structure(structure, chambers, recipes, old.get("equipment_type_structure"), now))
    return {"equipment": equipment, "chamber": chambers, "recipe": recipes, "wafer_operation_log": log,
            "equipment_structure": structure, "equipment_type_structure": type_structure}


def cleaned_ticks(landed: DataFrame, runs: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Typed ticks with their equipment type structure name (all landed sensors kept).

    The sensor map is narrowed to the type's sensor list when the table is
    read (``restrict_to_type``), so the result does not depend on the order in
    which hours or batches were applied to the catalog.
    """
    routed = cat.route_ticks(_with_run_fields(landed, runs), tables["equipment_structure"],
                             tables["equipment_type_structure"])
    return routed.select(*CLEAN_TICK_COLUMNS)


def restrict_to_type(cleaned: DataFrame, type_structure: DataFrame) -> DataFrame:
    """Keep only the sensors in the tick's type sensor list."""
    lists = type_structure.select(F.col("name").alias("equipment_type_structure_name"),
                                  F.col("sensor_list").alias("type_sensors"))
    j = cleaned.join(lists, "equipment_type_structure_name", "left")
    sensors = F.map_filter("sensors", lambda k, v: F.array_contains(
        F.coalesce(F.col("type_sensors"), F.array().cast("array<string>")), k))
    return j.withColumn("sensors", sensors).select(*CLEAN_TICK_COLUMNS)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The latest snapshot of one catalog table."""
    df = lake_io.read_latest_table(spark, path)
    if df is None:
        raise FileNotFoundError(f"no catalog snapshot under {path}")
    return df


def write_cleaned(cleaned: DataFrame, root: str, spark: SparkSession) -> None:
    """Append cleaned ticks per type and hour, skipping jids already written."""
    if _exists(spark, root):
        done = spark.read.schema(CLEAN_TICK_SCHEMA).parquet(root).select("jid").distinct()
        cleaned = cleaned.join(done, "jid", "left_anti")
    lake_io.by_partition(cleaned, CLEAN_PARTITIONS).write.mode("append").partitionBy(*CLEAN_PARTITIONS).parquet(root)


def curate(spark: SparkSession, raw_root: str, snapshot_root: str, runs: DataFrame, types: DataFrame,
           out: str, hours: list[dict] | None = None) -> dict[str, str]:
    """Update the catalog from landed ticks and write cleaned ticks per equipment type."""
    landed = read_raw_ticks(spark, raw_root, hours)
    snapshot = read_snapshot(spark, snapshot_root)
    paths, run_id = {name: f"{out}/catalog/{name}" for name in CATALOG_NAMES}, lake_io.new_run_id()

    def keep(name: str, table: DataFrame) -> DataFrame:
        lake_io.write_run(table, paths[name], run_id)
        return read_catalog(spark, paths[name])

    written = catalog_tables(landed, runs, types, snapshot, keep=keep)
    write_cleaned(cleaned_ticks(landed, runs, written), f"{out}/cleaned_ticks", spark)
    return paths | {"cleaned_ticks": f"{out}/cleaned_ticks"}


def curated(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Catalog and cleaned ticks from the landed lake (curated once per input state)."""
    def make(path: str) -> None:
        lake = landed_lake(spark, data_dir)
        curate(spark, lake["raw_ticks"], lake["sensor_snapshot"], run_table(spark, data_dir),
               read_table(spark, data_dir, "type_assignments"), path)

    out = kept_result(spark, "curated", [data_dir, lake_io.table_states(spark, data_dir, INGEST_INPUTS)], make)
    return {name: f"{out}/catalog/{name}" for name in CATALOG_NAMES} | {"cleaned_ticks": f"{out}/cleaned_ticks"}


def read_cleaned(spark: SparkSession, root: str, type_structure: DataFrame | None = None) -> DataFrame:
    """Cleaned ticks, narrowed to each type's sensor list when the type structure is given."""
    if not _exists(spark, root):
        return spark.createDataFrame([], CLEAN_TICK_SCHEMA).select(*CLEAN_TICK_COLUMNS)
    df = spark.read.schema(CLEAN_TICK_SCHEMA).parquet(root).select(*CLEAN_TICK_COLUMNS)
    return restrict_to_type(df, type_structure) if type_structure is not None else df


def curate_trace_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and curate every hour; returns the cleaned ticks."""
    paths = curated(spark, data_dir)
    return read_cleaned(spark, paths["cleaned_ticks"], read_catalog(spark, paths["equipment_type_structure"]))


def _catalog_after_landing(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    paths = curated(spark, data_dir)
    return {k: read_catalog(spark, v) for k, v in paths.items() if k != "cleaned_ticks"}


def upsert_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equipment table after applying all landed hours."""
    return _catalog_after_landing(spark, data_dir)["equipment"].select("id", "name", "type")


def upsert_chambers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chamber table after all hours, with each chamber's latest snapshot sensor list."""
    lake = landed_lake(spark, data_dir)
    landed = read_raw_ticks(spark, lake["raw_ticks"])
    snapshot = read_snapshot(spark, lake["sensor_snapshot"])
    return cat.upsert_chambers(landed, read_table(spark, data_dir, "type_assignments"), snapshot).select(
        "id", "name", "equipment_name", "type", "sensor_list")


def update_chamber_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chamber sensor lists after each hour's snapshot replaced those of its chambers."""
    return _catalog_after_landing(spark, data_dir)["chamber"].select("name", "equipment_name", "sensor_list")


def upsert_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipe table after all hours."""
    return _catalog_after_landing(spark, data_dir)["recipe"].select(
        "id", "system_recipe", "process_recipe", "step_list", "alias")


def upsert_operation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wafer operation log: each landed run once with its catalog ids."""
    return _catalog_after_landing(spark, data_dir)["wafer_operation_log"]


def upsert_equipment_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equipment structure: equipment, chamber and recipe combinations with types and alias."""
    return _catalog_after_landing(spark, data_dir)["equipment_structure"]


def upsert_type_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equipment type structure with the union of sensors and steps per type combination."""
    return _catalog_after_landing(spark, data_dir)["equipment_type_structure"].select(
        "id", "equipment_type", "chamber_type", "recipe_alias", "name", "sensor_list", "step_list", "updated_at")


def route_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed ticks with their equipment type structure name; untyped ticks drop out."""
    lake = landed_lake(spark, data_dir)
    paths = curated(spark, data_dir)
    landed = read_raw_ticks(spark, lake["raw_ticks"])
    routed = cat.route_ticks(_with_run_fields(landed, run_table(spark, data_dir)),
                             read_catalog(spark, paths["equipment_structure"]),
                             read_catalog(spark, paths["equipment_type_structure"]))
    return routed.select("jid", "sequence", "equipment_type_structure_name")


def type_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct sensors of each equipment type structure present among routed ticks."""
    paths = curated(spark, data_dir)
    ts = read_catalog(spark, paths["equipment_type_structure"])
    present = read_cleaned(spark, paths["cleaned_ticks"]).select("equipment_type_structure_name").distinct()
    return present.join(ts.select(F.col("name").alias("equipment_type_structure_name"), "sensor_list"),
                        "equipment_type_structure_name").select(
        "equipment_type_structure_name",
        F.array_sort(F.array_distinct(F.filter(F.coalesce("sensor_list", F.array().cast("array<string>")),
                                               lambda s: s.isNotNull()))).alias("sensors"))


# ---------------------------------------------------------------------------
# SQL statements (DuckDB) of what the queries above return, for the ones plain SQL can state; tests compare.

LIST_TOOLS_SQL = """
SELECT text AS tool, id FROM equipment_tree WHERE type IN ('tool', 'importedtool')
"""

CHAMBER_PATHS_SQL = """
SELECT c.id, CASE WHEN t.id IS NULL THEN NULL ELSE t.text || '/' || c.text END AS tool_chamber
FROM equipment_tree c
LEFT JOIN (SELECT * FROM equipment_tree WHERE type IN ('tool', 'importedtool')) t ON c.parent = t.id
WHERE c.type = 'chamber'
"""

ENRICH_RUNS_SQL = """
WITH r AS (SELECT DISTINCT jid, tool_chamber FROM run_list),
p AS (""" + CHAMBER_PATHS_SQL + """)
SELECT r.jid, r.tool_chamber, p.id AS chamber_node_id
FROM r LEFT JOIN p ON r.tool_chamber = p.tool_chamber AND p.tool_chamber IS NOT NULL
"""

TRACE_FILE_NAMES_SQL = """
SELECT DISTINCT jid,
       'tickdata_' || strftime(start_time, '%Y%m%d%H%M%S') || '_' || replace(pjid, '/', '_') || '_' || wafer_id
       || '_' || load_port || '_' || slot || '.csv' AS file_name
FROM run_list
"""

HOUR_PARTITIONS_SQL = """
SELECT DISTINCT jid, strftime(start_time, '%Y') AS year, strftime(start_time, '%m') AS month,
       strftime(start_time, '%d') AS day, strftime(start_time, '%H') AS hour
FROM run_list WHERE start_time IS NOT NULL
"""

MODULE_KEYS_SQL = """
SELECT DISTINCT tool_chamber, split_part(tool_chamber, '/', 1) AS equipment_name,
       split_part(tool_chamber, '/', 2) AS chamber_name,
       split_part(tool_chamber, '/', 1) || ':' || split_part(tool_chamber, '/', 2) AS module_key
FROM run_list WHERE tool_chamber IS NOT NULL
"""

RUNS_IN_HOUR_SQL = """
WITH p AS (""" + CHAMBER_PATHS_SQL + """)
SELECT DISTINCT r.jid, r.tool_chamber, r.start_time, r.end_time
FROM run_list r
WHERE r.start_time >= TIMESTAMP '2026-03-10 14:00:00' AND r.start_time < TIMESTAMP '2026-03-10 15:00:00'
  AND r.tool_chamber IN (SELECT tool_chamber FROM p WHERE tool_chamber IS NOT NULL)
"""
