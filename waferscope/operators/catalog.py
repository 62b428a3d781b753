"""Equipment catalog: tree, sensor lists, run selection and insert-if-absent upserts.

Catalog tables are small dimensions (tools, chambers, recipes, types) next to
large fact tables (runs, ticks). Joins against them are written plainly and
left to the optimizer, which broadcasts them when their measured size is
under the broadcast threshold (adaptive execution re-checks at run time) and
falls back to a shuffle join otherwise.

Upserts are expressed as "insert rows whose key is absent": a ``left_anti``
join against the current table and a union. Ids are hashes of the natural
key, so they are stable across reruns and independent of batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waferscope.functions.names import chamber_name, clean_sensor_name, equipment_name

TOOL_TYPES = ["tool", "importedtool"]

# Name fragments (matched case-sensitively) that exclude a sensor from the process-sensor export.
PROCESS_EXCLUDE = ["10ms", "@", "setting data", "STEP", "LF2 Pulse Frequency"]
# Name fragments that exclude a sensor from the optical-emission export.
OES_EXCLUDE = ["10ms", "@", "setting data"]

GROUP_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("isHSM", T.BooleanType()),
    T.StructField("member", T.ArrayType(T.StructType([
        T.StructField("text", T.StringType()),
        T.StructField("isHSM", T.BooleanType()),
    ]))),
]))


def list_tools(tree: DataFrame) -> DataFrame:
    return tree.where(F.col("type").isin(TOOL_TYPES)).select(F.col("text").alias("tool"), "id")


def chamber_paths(tree: DataFrame) -> DataFrame:
    """Chambers with ``tool_chamber = <tool text>/<chamber text>`` (NULL without a tool parent)."""
    tools = tree.where(F.col("type").isin(TOOL_TYPES)).select(F.col("id").alias("parent"),
                                                              F.col("text").alias("tool_text"))
    ch = tree.where(F.col("type") == "chamber").select("id", "parent", "text")
    return ch.join(tools, "parent", "left").select(
        "id", F.when(F.col("tool_text").isNotNull(), F.concat("tool_text", F.lit("/"), "text")).alias("tool_chamber"),
        "parent")


def flatten_sensor_catalog(groups: DataFrame) -> DataFrame:
    """One row per sensor group of each landed response; bad JSON or ``[]`` gives no rows."""
    parsed = groups.dropDuplicates().select("node_id", F.from_json("body", GROUP_SCHEMA).alias("g"))
    exploded = parsed.select("node_id", F.posexplode("g").alias("group_index", "grp"))
    members = F.coalesce(F.col("grp.member"), F.array().cast(GROUP_SCHEMA.elementType["member"].dataType))
    return exploded.select(
        "node_id", F.col("group_index").cast("int").alias("group_index"),
        F.coalesce(F.col("grp.label"), F.lit("")).alias("label"),
        F.col("grp.isHSM").alias("is_hsm"),
        F.transform(members, lambda m: F.struct(m["text"].alias("name"), m["isHSM"].alias("is_hsm"))).alias("sensors"),
    )


def chamber_sensors(tree: DataFrame, groups: DataFrame) -> DataFrame:
    """Every chamber gets the sensor groups fetched for its tool.

    A tool's list is fetched through its chamber with the smallest id; that
    response is copied to all chambers of the tool.
    """
    paths = chamber_paths(tree).where(F.col("tool_chamber").isNotNull())
    probe = paths.groupBy("parent").agg(F.min("id").alias("node_id"))
    catalog = flatten_sensor_catalog(groups)
    per_tool = probe.join(catalog, "node_id").drop("node_id")
    return paths.join(per_tool, "parent").select("tool_chamber", "group_index", "label", "is_hsm", "sensors")


def _chosen(sensors: DataFrame, keep_group: Column, exclude: list[str]) -> DataFrame:
    g = sensors.where(keep_group)
    m = g.select("tool_chamber", "group_index", F.posexplode("sensors").alias("member_index", "s"))
    bad = F.lit(False)
    for frag in exclude:
        bad = bad | F.col("s.name").contains(frag)
    kept = m.where((F.col("s.is_hsm") == F.lit(False)) & F.col("s.name").isNotNull() & ~bad)
    first = kept.groupBy("tool_chamber", F.col("s.name").alias("sensor")).agg(
        F.min(F.struct("group_index", "member_index")).alias("first"))
    order = Window.partitionBy("tool_chamber").orderBy("first")
    return first.select("tool_chamber", "sensor", (F.row_number().over(order) - 1).cast("int").alias("position"))


def process_sensors(sensors: DataFrame) -> DataFrame:
    """Non-OES, non-high-speed sensors without excluded fragments, in first-seen order."""
    return _chosen(sensors, ~F.col("label").isin("OES", "OES_n"), PROCESS_EXCLUDE)


def oes_sensors(sensors: DataFrame) -> DataFrame:
    """Optical-emission sensors (group ``OES``) that are not high speed and not excluded."""
    return _chosen(sensors, F.col("label") == "OES", OES_EXCLUDE)


def known_runs(runs: DataFrame, tree: DataFrame) -> DataFrame:
    """Runs whose module path is a chamber of the equipment tree."""
    paths = chamber_paths(tree).where(F.col("tool_chamber").isNotNull()).select("tool_chamber").distinct()
    return runs.join(paths, "tool_chamber", "left_semi")


def export_manifest(runs: DataFrame, tree: DataFrame, chosen: DataFrame) -> DataFrame:
    """Per chamber and start hour: the runs to export and the chamber's sensors in order."""
    r = known_runs(runs, tree).select("tool_chamber", "jid", F.date_trunc("hour", "start_time").cast(
        "timestamp_ntz").alias("hour"))
    jobs = r.groupBy("tool_chamber", "hour").agg(F.sort_array(F.collect_set("jid")).alias("jids"))
    sens = chosen.groupBy("tool_chamber").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("position", "sensor"))), lambda s: s["sensor"]).alias(
            "sensors"))
    return jobs.join(sens, "tool_chamber").select("tool_chamber", "hour", "jids", "sensors")


def sensor_snapshot(manifest: DataFrame) -> DataFrame:
    """Each chamber's cleaned sensor list per hour with runs.

    Names are cleaned once for each chamber, however many hours it ran.
    """
    lists = manifest.select("tool_chamber", "sensors").distinct().withColumn("cleaned", F.transform("sensors", clean_sensor_name))
    return manifest.join(lists, ["tool_chamber", "sensors"]).select(
        F.date_format("hour", "yyyy").alias("year"), F.date_format("hour", "MM").alias("month"),
        F.date_format("hour", "dd").alias("day"), F.date_format("hour", "HH").alias("hour"),
        F.col("tool_chamber").alias("chamber_id"),
        F.col("cleaned").alias("sensor_list"))


# ---------------------------------------------------------------------------
# Catalog upserts over landed ticks


def _hour_key() -> Column:
    return F.concat_ws("-", "year", "month", "day", "hour")


def stable_id(*cols: Column) -> Column:
    """A bigint id derived from the natural key: the same on every rerun and batch split."""
    return F.xxhash64(*cols)


def assignments(types: DataFrame, kind: str) -> DataFrame:
    return types.where(F.col("kind") == kind).select("name", "owner", "label").dropDuplicates(["name", "owner"])


def insert_absent(old: DataFrame | None, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new`` whose key is not in ``old``, appended to ``old``."""
    if old is None:
        return new
    return old.unionByName(new.join(old.select(*keys), keys, "left_anti"))


def upsert_equipment(landed: DataFrame, types: DataFrame, old: DataFrame | None = None) -> DataFrame:
    names = landed.select(equipment_name(F.col("tool_chamber")).alias("name")).distinct()
    eq = assignments(types, "equipment").select("name", F.col("label").alias("type"))
    new = names.join(eq, "name", "left").select(stable_id(F.col("name")).alias("id"), "name", "type")
    return insert_absent(old, new, ["name"])


def latest_chamber_lists(snapshot: DataFrame, hours: DataFrame | None = None) -> DataFrame:
    """Each chamber's sensor list from the latest hour that has one (optionally only given hours)."""
    s = snapshot.dropDuplicates()
    if hours is not None:
        s = s.join(hours, ["year", "month", "day", "hour"], "left_semi")
    return s.groupBy("chamber_id").agg(F.max_by("sensor_list", _hour_key()).alias("sensor_list"))


def upsert_chambers(landed: DataFrame, types: DataFrame, snapshot: DataFrame, old: DataFrame | None = None) -> DataFrame:
    pairs = landed.select("tool_chamber").distinct().select(
        chamber_name(F.col("tool_chamber")).alias("name"), equipment_name(F.col("tool_chamber")).alias("equipment_name"),
        "tool_chamber")
    ch = assignments(types, "chamber").select("name", F.col("owner").alias("equipment_name"), F.col("label").alias("type"))
    lists = latest_chamber_lists(snapshot).withColumnRenamed("chamber_id", "tool_chamber")
    new = (pairs.join(ch, ["name", "equipment_name"], "left").join(lists, "tool_chamber", "left")
           .select(stable_id(F.col("equipment_name"), F.col("name")).alias("id"), "name", "equipment_name", "type",
                   "sensor_list"))
    return insert_absent(old, new, ["name", "equipment_name"])


def update_chamber_sensors(chambers: DataFrame, snapshot: DataFrame, hours: DataFrame) -> DataFrame:
    """Replace chamber sensor lists with the latest snapshot among the given hours; others keep theirs."""
    lists = latest_chamber_lists(snapshot, hours).select(
        chamber_name(F.col("chamber_id")).alias("name"), equipment_name(F.col("chamber_id")).alias("equipment_name"),
        F.col("sensor_list").alias("_new"), F.lit(True).alias("_matched"))
    j = chambers.join(lists, ["name", "equipment_name"], "left")
    return j.withColumn("sensor_list", F.when(F.col("_matched"), F.col("_new")).otherwise(F.col("sensor_list"))).drop(
        "_new", "_matched")


def upsert_recipes(landed: DataFrame, types: DataFrame, old: DataFrame | None = None) -> DataFrame:
    """Recipe pairs with the step list of their first hour's first chamber, which ``first_seen`` names.

    What comes later never changes a list. A late archive of an earlier hour
    does, so the table is the same in whatever order archives land.
    """
    seen = F.concat_ws(" ", _hour_key(), "tool_chamber")
    per = landed.groupBy("system_recipe", "process_recipe", seen.alias("first_seen")).agg(
        F.sort_array(F.collect_set(F.col("step").cast("int"))).alias("step_list"))
    al = assignments(types, "recipe").select(F.col("name").alias("process_recipe"),
                                             F.col("owner").alias("system_recipe"), F.col("label").alias("alias"))
    first = per.groupBy("system_recipe", "process_recipe").agg(
        F.min_by(F.struct("first_seen", "step_list"), "first_seen").alias("first")).select("system_recipe", "process_recipe", "first.*")
    new = first.join(al, ["system_recipe", "process_recipe"], "left").select(
        stable_id(F.col("system_recipe"), F.col("process_recipe")).alias("id"), "system_recipe", "process_recipe",
        "step_list", "alias", "first_seen")
    if old is None:
        return new
    row = F.struct(*new.columns)
    return old.unionByName(new).groupBy(F.col("system_recipe").alias("_s"), F.col("process_recipe").alias("_p")).agg(
        F.min_by(row, "first_seen").alias("row")).select("row.*")


def upsert_operation_log(landed: DataFrame, runs: DataFrame, equipment: DataFrame, chambers: DataFrame,
                         recipes: DataFrame, old: DataFrame | None = None, now: Column | None = None) -> DataFrame:
    """One log row per landed jid with its catalog ids; logged jids never change."""
    jids = landed.select("jid").distinct()
    r = runs.join(jids, "jid", "left_semi").select(
        "jid", equipment_name(F.col("tool_chamber")).alias("equipment_name"),
        chamber_name(F.col("tool_chamber")).alias("chamber_name"), "system_recipe", "process_recipe", "cjid", "pjid",
        "carrier_id", "wafer_id", "wafer_type", "recipe_type", "recipe_status", F.col("contents").alias("data_type"),
        "start_time", "end_time")
    eq = equipment.select(F.col("id").alias("equipment_id"), F.col("name").alias("equipment_name"))
    ch = chambers.select(F.col("id").alias("chamber_id"), F.col("name").alias("chamber_name"), "equipment_name")
    rc = recipes.select(F.col("id").alias("recipe_id"), "system_recipe", "process_recipe")
    stamp = now if now is not None else F.localtimestamp()
    new = (r.join(eq, "equipment_name", "left").join(ch, ["chamber_name", "equipment_name"], "left")
           .join(rc, ["system_recipe", "process_recipe"], "left")
           .select("jid", "equipment_id", "equipment_name", "chamber_id", "chamber_name", "recipe_id", "system_recipe",
                   "process_recipe", "cjid", "pjid", "carrier_id", "wafer_id", "wafer_type", "recipe_type",
                   "recipe_status", "data_type", "start_time", "end_time",
                   stamp.cast("timestamp_ntz").alias("created_at")))
    return insert_absent(old, new, ["jid"])


def upsert_equipment_structure(log: DataFrame, equipment: DataFrame, chambers: DataFrame, recipes: DataFrame,
                               old: DataFrame | None = None) -> DataFrame:
    combos = log.select("equipment_id", "chamber_id", "recipe_id", "equipment_name", "chamber_name", "system_recipe",
                        "process_recipe").distinct()
    eq = equipment.select(F.col("name").alias("equipment_name"), F.col("type").alias("equipment_type"))
    ch = chambers.select(F.col("name").alias("chamber_name"), "equipment_name", F.col("type").alias("chamber_type"))
    rc = recipes.select("system_recipe", "process_recipe", F.col("alias").alias("recipe_alias"))
    new = (combos.join(eq, "equipment_name", "left").join(ch, ["chamber_name", "equipment_name"], "left")
           .join(rc, ["system_recipe", "process_recipe"], "left")
           .select("equipment_id", "chamber_id", "recipe_id", "equipment_name", "equipment_type", "chamber_name",
                   "chamber_type", "system_recipe", "process_recipe", "recipe_alias"))
    return insert_absent(old, new, ["equipment_name", "chamber_name", "system_recipe", "process_recipe"])


TYPE_KEYS = ["equipment_type", "chamber_type", "recipe_alias"]


def upsert_type_structure(structure: DataFrame, chambers: DataFrame, recipes: DataFrame,
                          old: DataFrame | None = None, now: Column | None = None) -> DataFrame:
    """Per typed (equipment, chamber, recipe) combination: sorted unions of sensors and steps.

    A key already present is replaced (name, lists, ``updated_at``) and keeps its id.
    """
    s = structure.where(F.col("equipment_type").isNotNull() & F.col("chamber_type").isNotNull()
                        & F.col("recipe_alias").isNotNull())
    ch = chambers.select(F.col("name").alias("chamber_name"), "equipment_name", "sensor_list")
    rc = recipes.select("system_recipe", "process_recipe", "step_list")
    j = s.join(ch, ["chamber_name", "equipment_name"], "left").join(rc, ["system_recipe", "process_recipe"], "left")
    sensors = j.select(*TYPE_KEYS, F.explode_outer("sensor_list").alias("sensor")).groupBy(*TYPE_KEYS).agg(
        F.array_sort(F.collect_set("sensor")).alias("sensor_list"))
    steps = j.select(*TYPE_KEYS, F.explode_outer("step_list").alias("st")).groupBy(*TYPE_KEYS).agg(
        F.array_sort(F.collect_set("st")).alias("step_list"))
    stamp = now if now is not None else F.localtimestamp()
    new = sensors.join(steps, TYPE_KEYS).select(
        *TYPE_KEYS, F.concat_ws("-", *TYPE_KEYS).alias("name"), "sensor_list",
        F.col("step_list").cast("array<int>").alias("step_list"), stamp.cast("timestamp_ntz").alias("updated_at"))
    if old is None:
        return new.select(stable_id(*[F.col(k) for k in TYPE_KEYS]).alias("id"), *new.columns)
    ids = old.select(*TYPE_KEYS, "id")
    kept = old.join(new.select(*TYPE_KEYS), TYPE_KEYS, "left_anti")
    replaced = new.join(ids, TYPE_KEYS, "left").withColumn(
        "id", F.coalesce(F.col("id"), stable_id(*[F.col(k) for k in TYPE_KEYS])))
    return kept.unionByName(replaced.select(*kept.columns))


def route_ticks(landed: DataFrame, structure: DataFrame, type_structure: DataFrame) -> DataFrame:
    """Ticks with the name of their equipment type structure; untyped ticks drop out."""
    st = structure.select("equipment_name", "chamber_name", "system_recipe", "process_recipe", *TYPE_KEYS)
    ts = type_structure.select(*TYPE_KEYS, F.col("name").alias("equipment_type_structure_name"),
                               F.col("sensor_list").alias("type_sensors"))
    routes = st.join(ts, TYPE_KEYS).drop(*TYPE_KEYS)
    t = landed.withColumns({"equipment_name": equipment_name(F.col("tool_chamber")),
                            "chamber_name": chamber_name(F.col("tool_chamber"))})
    return t.join(routes, ["equipment_name", "chamber_name", "system_recipe", "process_recipe"])
