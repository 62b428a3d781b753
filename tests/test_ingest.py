"""Trace archives, sensor catalog rules and catalog upserts on small rows built here."""

from __future__ import annotations

import datetime as dt
import io
import json
import zipfile

from pyspark.sql import functions as F

from waferscope.operators import catalog as cat
from waferscope.sources import lake
from waferscope.plans import ingest
from waferscope.sources import archives as arc

PREAMBLE = "\n".join(f"#line {i}" for i in range(15))


def _member(rows: list[str], header: str = "Time,Step,Sequence,Chamber Pressure,Gas@Flow,Spare") -> str:
    return PREAMBLE + "\n" + header + "\n" + "\n".join(rows) + "\n"


def _zip(members: list[tuple[str, str]]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members:
            zf.writestr(name, text)
    return buf.getvalue()


def _archives(spark):
    good = _zip([
        ("tickdata_20260302100000_PJ1_1_EQ W01_LP1_01.csv", _member(["0.0,1,1,45.5,,", "0.5,1,2,,,", "1.0,2,3,46.0,3,"])),
        ("README.txt", "not a trace"),
    ])
    repeated = _zip([
        ("tickdata_20260302100500_PJ1_1_EQ W02_LP1_02.csv", _member(["0.0,1,1,1.0,1,1"])),
        ("tickdata_20260302100500_PJ1_1_EQ W02_LP1_02.csv", _member(["0.0,1,1,2.0,2,2", "0.5,1,2,3.0,,"])),
    ])
    # made up for the test: bytes that are not a zip archive
    damaged = b"PK\x03\x04 this is not a readable archive"
    ts = dt.datetime(2026, 3, 2, 10)
    rows = [("a_good.zip", "T1/C1", ts, ts, good), ("a_good.zip", "T1/C1", ts, ts, good),
            ("b_repeat.zip", "T1/C1", ts, ts, repeated), ("c_bad.zip", "T1/C1", ts, ts, damaged)]
    return spark.createDataFrame(rows, "archive_name string, tool_chamber string, hour_start timestamp_ntz, "
                                       "landed_at timestamp_ntz, content binary")


def test_unpack_archives(spark):
    u = arc.unpack_archives(_archives(spark)).cache()
    ticks = arc.ticks(u).orderBy("archive_name", "sequence").collect()
    good = [t for t in ticks if t["archive_name"] == "a_good.zip"]
    assert [t["sequence"] for t in good] == [1, 2, 3]
    assert good[0]["sensors"] == {"Chamber Pressure": 45.5}
    assert good[1]["sensors"] == {}
    assert good[2]["sensors"] == {"Chamber Pressure": 46.0, "Gas@Flow": 3.0}
    rep = [t for t in ticks if t["archive_name"] == "b_repeat.zip"]
    assert [t["sensors"]["Chamber Pressure"] for t in rep] == [2.0, 3.0]
    rejects = arc.rejects(u).collect()
    assert [r["archive_name"] for r in rejects] == ["c_bad.zip"]
    readings = arc.sensor_readings(u).where(F.col("archive_name") == "a_good.zip").count()
    assert readings == 3
    u.unpersist()


def test_landed_ticks_join_runs_and_reject_unmatched(spark):
    runs = spark.createDataFrame(
        [("J1", "T1/C1", dt.datetime(2026, 3, 2, 10, 0, 0), "PJ1/1", "EQ W01", "LP1", "01")],
        "jid string, tool_chamber string, start_time timestamp_ntz, pjid string, wafer_id string, load_port string, "
        "slot string")
    landed, rejects = ingest.landed_ticks(arc.unpack_archives(_archives(spark)), runs)
    rows = landed.orderBy("sequence").collect()
    assert [r["sequence"] for r in rows] == [1, 3]
    assert rows[1]["sensors"] == {"chamber_pressure": 46.0, "gas_setflow": 3.0}
    assert (rows[0]["year"], rows[0]["month"], rows[0]["day"], rows[0]["hour"]) == ("2026", "03", "02", "10")
    reasons = sorted(r["archive_name"] for r in rejects.collect())
    assert reasons == ["b_repeat.zip", "c_bad.zip"]


def _groups(spark):
    body = json.dumps([
        {"label": "Pressure", "isHSM": False, "member": [
            {"text": "Chamber Pressure", "isHSM": False}, {"text": "Pressure setting data", "isHSM": False},
            {"text": "RF Forward Power(10ms)", "isHSM": False}, {"text": "Ar/O2 Ratio", "isHSM": False},
            {"text": "Fast", "isHSM": True}]},
        {"label": "OES", "isHSM": False, "member": [{"text": "OES 656nm", "isHSM": False},
                                                     {"text": "Chamber Pressure", "isHSM": False}]},
        {"isHSM": False, "member": [{"text": "STEP count", "isHSM": False}, {"text": "Chamber Pressure", "isHSM": False},
                                    {"text": "Gas1 Flow", "isHSM": False}]},
        {"label": "Empty"},
    ])
    ts = dt.datetime(2026, 3, 1)
    # made up for the test: one valid response, a copy, and a cut-off body
    return spark.createDataFrame([("c1", ts, body), ("c1", ts, body), ("c9", ts, body[:40])],
                                 "node_id string, fetched_at timestamp_ntz, body string")


def _tree(spark):
    rows = [("t1", None, "T1", "tool"), ("c1", "t1", "C1", "chamber"), ("c2", "t1", "C2", "chamber"),
            ("l1", "t1", "LL", "loadlock"), ("c9", "missing", "C9", "chamber"), ("t2", None, "T2", "importedtool")]
    return spark.createDataFrame(rows, "id string, parent string, text string, type string")


def test_sensor_catalog_rules(spark):
    flat = cat.flatten_sensor_catalog(_groups(spark)).orderBy("group_index").collect()
    assert [r["group_index"] for r in flat] == [0, 1, 2, 3]
    assert flat[2]["label"] == "" and flat[3]["sensors"] == []
    sensors = cat.chamber_sensors(_tree(spark), _groups(spark))
    assert sorted({r["tool_chamber"] for r in sensors.collect()}) == ["T1/C1", "T1/C2"]
    proc = cat.process_sensors(sensors).where(F.col("tool_chamber") == "T1/C1").orderBy("position").collect()
    assert [r["sensor"] for r in proc] == ["Chamber Pressure", "Ar/O2 Ratio", "Gas1 Flow"]
    oes = cat.oes_sensors(sensors).where(F.col("tool_chamber") == "T1/C2").orderBy("position").collect()
    assert [r["sensor"] for r in oes] == ["OES 656nm", "Chamber Pressure"]


def test_chamber_paths_keep_orphans(spark):
    rows = {r["id"]: r["tool_chamber"] for r in cat.chamber_paths(_tree(spark)).collect()}
    assert rows == {"c1": "T1/C1", "c2": "T1/C2", "c9": None}
    assert sorted(r["tool"] for r in cat.list_tools(_tree(spark)).collect()) == ["T1", "T2"]


def test_upserts_are_idempotent(spark):
    landed = spark.createDataFrame(
        [("J1", "T1/C1", 1, "2026", "03", "02", "10", "S", "P"), ("J2", "T1/C2", 2, "2026", "03", "02", "11", "S", "P"),
         ("J3", "T1/C1", 3, "2026", "03", "02", "11", "S", "Q")],
        "jid string, tool_chamber string, step int, year string, month string, day string, hour string, "
        "system_recipe string, process_recipe string")
    types = spark.createDataFrame([("equipment", "T1", None, "e"), ("chamber", "C1", "T1", "c"),
                                   ("recipe", "P", "S", "r")], "kind string, name string, owner string, label string")
    eq1 = cat.upsert_equipment(landed, types)
    eq2 = cat.upsert_equipment(landed, types, eq1)
    assert sorted(map(tuple, eq1.collect())) == sorted(map(tuple, eq2.collect()))
    rec = cat.upsert_recipes(landed, types).orderBy("process_recipe").collect()
    assert [(r["process_recipe"], r["step_list"], r["alias"]) for r in rec] == [("P", [1], "r"), ("Q", [3], None)]
    later = spark.createDataFrame([("J4", "T1/C1", 9, "2026", "03", "03", "10", "S", "P")], landed.schema)
    rec2 = cat.upsert_recipes(later, types, cat.upsert_recipes(landed, types))
    assert {r["process_recipe"]: r["step_list"] for r in rec2.collect()}["P"] == [1]


def test_rerun_hour_replaces_and_curation_skips_written_jids(spark, small_dir, tmp_path):
    from waferscope.sources.tables import read_table, run_table

    lake = str(tmp_path / "lake")
    paths = ingest.land_all(spark, small_dir, lake)
    first = ingest.read_raw_ticks(spark, paths["raw_ticks"]).count()
    ingest.land_all(spark, small_dir, lake)
    assert ingest.read_raw_ticks(spark, paths["raw_ticks"]).count() == first
    out = str(tmp_path / "curated")
    runs, types = run_table(spark, small_dir), read_table(spark, small_dir, "type_assignments")
    p1 = ingest.curate(spark, paths["raw_ticks"], paths["sensor_snapshot"], runs, types, out)
    n1 = ingest.read_cleaned(spark, p1["cleaned_ticks"]).count()
    p2 = ingest.curate(spark, paths["raw_ticks"], paths["sensor_snapshot"], runs, types, out)
    assert ingest.read_cleaned(spark, p2["cleaned_ticks"]).count() == n1
    hours = [{"year": "1999", "month": "01", "day": "01", "hour": "00"}]
    assert ingest.read_raw_ticks(spark, paths["raw_ticks"], hours).count() == 0
    assert ingest.read_raw_ticks(spark, str(tmp_path / "absent")).count() == 0


def test_archive_files_source_matches_table(spark, tmp_path):
    folder = tmp_path / "zips"
    folder.mkdir()
    rows = _archives(spark).dropDuplicates(["archive_name"]).collect()
    for r in rows:
        (folder / r["archive_name"]).write_bytes(bytes(r["content"]))
    from_files = arc.unpack_archives(arc.read_archive_files(spark, str(folder)))
    from_table = arc.unpack_archives(_archives(spark))
    cols = ["archive_name", "member", "sequence", "time", "step"]
    assert sorted(map(tuple, arc.ticks(from_files).select(*cols).collect())) == sorted(
        map(tuple, arc.ticks(from_table).select(*cols).collect()))
    assert [r["archive_name"] for r in arc.rejects(from_files).collect()] == ["c_bad.zip"]


def test_table_helpers(spark, tmp_path):
    from waferscope.sources.tables import drop_null_columns, read_wafer_csv, union_frames

    path = tmp_path / "wafers.csv"
    path.write_text("Carrier ID,Wafer ID,Step1_P_Avg,empty\nL1,W1,1.5,\nL1,W2,NaN,\n")
    df = read_wafer_csv(spark, str(path), "`Carrier ID` string, `Wafer ID` string, Step1_P_Avg double, empty double")
    assert [r["Step1_P_Avg"] for r in df.orderBy("`Wafer ID`").collect()] == [1.5, None]
    assert drop_null_columns(df).columns == ["Carrier ID", "Wafer ID", "Step1_P_Avg"]
    a = spark.createDataFrame([(1, "x")], "k int, a string")
    b = spark.createDataFrame([(2, 3.0)], "k int, b double")
    u = union_frames([a, b, a])
    assert u.count() == 3 and set(u.columns) == {"k", "a", "b"}


def test_landing_a_late_archive_keeps_the_other_modules_of_the_hour(spark, tmp_path):
    root = str(tmp_path / "ticks")
    columns = "year string, hour string, tool_chamber string, value int"
    land = lambda rows, run: lake.write_run(spark.createDataFrame(rows, columns), root, run, ["year", "hour"], ["year", "hour", "tool_chamber"])
    land([("2026", "01", "A", 1), ("2026", "01", "B", 2)], "r1")
    land([("2026", "01", "B", 3), ("2026", "01", "C", 4)], "r2")
    found = lake.read_latest(spark, root, columns, ["year", "hour", "tool_chamber"]).collect()
    assert sorted((row["tool_chamber"], row["value"]) for row in found) == [("A", 1), ("B", 3), ("C", 4)]


def test_an_archive_that_lands_again_changes_its_own_rows_alone(spark, tmp_path):
    hour = dt.datetime(2026, 3, 2, 10)
    # made up for the test: two modules' traces of one hour, and one of the hour after
    runs = spark.createDataFrame(
        [(f"J{k}", f"T1/C{k}", hour + dt.timedelta(minutes=5 + 30 * k), "PJ1/1", f"W0{k}", "LP1", "01") for k in (0, 1, 2)],
        "jid string, tool_chamber string, start_time timestamp_ntz, pjid string, wafer_id string, load_port string, slot string")
    name = {k: f"tickdata_20260302{clock}00_PJ1_1_W0{k}_LP1_01.csv" for k, clock in enumerate(("1005", "1035", "1105"))}
    trace = lambda k, value: _zip([(name[k], _member([f"0.0,1,1,{value},,"])), ("other.csv", _member([]))])
    columns = "archive_name string, tool_chamber string, hour_start timestamp_ntz, landed_at timestamp_ntz, content binary"
    groups, lake_dir = _groups(spark), str(tmp_path / "lake")

    def land(*archives) -> tuple[dict, list]:
        rows = [(f"{k}.zip", f"T1/C{k}", hour, hour, content) for k, content in archives]
        paths = ingest.land_traces(spark, spark.createDataFrame(rows, columns), runs, _tree(spark), groups, lake_dir)
        ticks = ingest.read_raw_ticks(spark, paths["raw_ticks"]).collect()
        rejects = lake.read_latest(spark, paths["rejects"], "archive_name string, tool_chamber string, reason string", ["archive_name"]).collect()
        return {r["jid"]: r["sensors"]["chamber_pressure"] for r in ticks}, sorted(r["archive_name"] for r in rejects)

    assert land((0, trace(0, 1.0)), (1, trace(1, 2.0))) == ({"J0": 1.0, "J1": 2.0}, ["0.zip", "1.zip"])
    assert land((2, trace(2, 3.0))) == ({"J0": 1.0, "J1": 2.0, "J2": 3.0}, ["0.zip", "1.zip", "2.zip"])
    assert land((0, trace(0, 4.0))) == ({"J0": 4.0, "J1": 2.0, "J2": 3.0}, ["0.zip", "1.zip", "2.zip"])
    assert land((1, b"damaged")) == ({"J0": 4.0, "J2": 3.0}, ["0.zip", "1.zip", "2.zip"])
    assert land((0, _zip([]))) == ({"J2": 3.0}, ["1.zip", "2.zip"])


def test_one_hour_equals_its_part_of_the_whole_lake(spark, small_dir, tmp_path):
    place = str(tmp_path / "lake")
    whole = ingest.land_trace_hour(spark, small_dir)
    as_set = lambda ticks: sorted((r["jid"], r["sequence"], r["file_name"], sorted(r["sensors"].items())) for r in ticks.collect())
    archives = arc.read_archive_table(spark, small_dir)
    hour = ingest.busiest_hour(archives)
    part = whole.where((F.col("day") == f"{hour.day:02d}") & (F.col("hour") == f"{hour.hour:02d}"))
    first = as_set(ingest.land_one_hour(spark, small_dir, lake=place))
    assert first == as_set(part) and first
    assert as_set(ingest.land_one_hour(spark, small_dir, hour, place)) == first
    assert ingest.land_one_hour(spark, small_dir, dt.datetime(1999, 1, 1), place).count() == 0
    assert as_set(ingest.read_raw_ticks(spark, f"{place}/raw_ticks")) == first
    snapshot = lake.read_latest(spark, f"{place}/sensor_snapshot", ingest.SNAPSHOT_SCHEMA, ingest.PARTITIONS).select(*ingest.PARTITIONS).distinct().collect()
    assert [tuple(r) for r in snapshot] == [tuple(f"{getattr(hour, k):02d}" for k in ingest.PARTITIONS)]


def test_names_and_headers_do_not_need_ticks(spark, small_dir):
    archives = _archives(spark)
    whole = arc.unpack_archives(archives)
    for depth in ("names", "headers"):
        part = arc.unpack_archives(archives, depth=depth)
        assert arc.ticks(part).count() == 0
        assert sorted(map(tuple, arc.members(part).collect())) == sorted(map(tuple, arc.members(whole).collect()))
        assert [r["archive_name"] for r in arc.rejects(part).collect()] == ["c_bad.zip"]
    assert sorted(map(tuple, arc.header_sensors(part).collect())) == sorted(map(tuple, arc.header_sensors(whole).collect()))
    counts = {tuple(r) for r in ingest.drop_empty_ticks(spark, small_dir).collect()}
    ticks = arc.ticks(ingest.unpacked(spark, small_dir)).select("archive_name", "member", F.size("sensors").alias("n")).collect()
    for archive, member, n, kept, dropped in counts:
        sizes = [t["n"] for t in ticks if (t["archive_name"], t["member"]) == (archive, member)]
        assert (n, kept, dropped) == (len(sizes), sum(x > 0 for x in sizes), sizes.count(0))


def test_archives_of_an_hour_share_its_files(spark, tmp_path):
    hour = dt.datetime(2026, 3, 2, 10)
    # made up for the test: twelve modules' traces of one hour
    runs = spark.createDataFrame([(f"J{k}", f"T1/C{k}", hour + dt.timedelta(minutes=k), "PJ1/1", f"W{k}", "LP1", "01") for k in range(12)],
                                 "jid string, tool_chamber string, start_time timestamp_ntz, pjid string, wafer_id string, load_port string, slot string")
    archives = [(f"{k}.zip", f"T1/C{k}", hour, hour, _zip([(f"tickdata_2026030210{k:02d}00_PJ1_1_W{k}_LP1_01.csv", _member([f"0.0,1,1,{k},,"]))])) for k in range(12)]
    columns = "archive_name string, tool_chamber string, hour_start timestamp_ntz, landed_at timestamp_ntz, content binary"
    paths = ingest.land_traces(spark, spark.createDataFrame(archives, columns).repartition(12), runs, _tree(spark), _groups(spark), str(tmp_path / "lake"))
    ticks = ingest.read_raw_ticks(spark, paths["raw_ticks"]).collect()
    assert {r["jid"]: r["sensors"] for r in ticks} == {f"J{k}": {"chamber_pressure": float(k)} for k in range(12)}
    assert len(list((tmp_path / "lake" / "raw_ticks").glob("run=*/**/*.parquet"))) == 1


def test_columns_that_share_a_name_and_texts_that_are_no_number(spark):
    # made up for the test: a repeated column, two names that clean alike, and a cell that says nan
    header = "Time,Step,Sequence,A B,A B,A-B,Flow"
    name = "tickdata_20260302100000_PJ1_1_W1_LP1_01.csv"
    archive = spark.createDataFrame([("a.zip", "T1/C1", _zip([(name, _member(["0,1,1,1,2,3,nan", "1,1,2,4,,5,x", "2,1,3,,,6,"], header))]))],
                                    "archive_name string, tool_chamber string, content binary")
    runs = spark.createDataFrame([("J1", "T1/C1", dt.datetime(2026, 3, 2, 10), "PJ1/1", "W1", "LP1", "01")],
                                 "jid string, tool_chamber string, start_time timestamp_ntz, pjid string, wafer_id string, load_port string, slot string")
    unpack = arc.unpack_archives(archive)
    assert [r["sensors"] for r in arc.ticks(unpack).orderBy("sequence").collect()] == [{"A B": 2.0, "A-B": 3.0, "Flow": None}, {"A B": 4.0, "A-B": 5.0}, {"A-B": 6.0}]
    landed = ingest.landed_ticks(unpack, runs)[0].orderBy("sequence").collect()
    assert [r["sensors"] for r in landed] == [{"a_b": 2.0, "flow": None}, {"a_b": 4.0}, {"a_b": 6.0}]


def test_sensor_lists_of_many_hours_are_written_by_several_tasks(spark, tmp_path):
    rows = [("T1/C1", ["a"], "2026", "03", "02", f"{hour:02}") for hour in range(24)]
    ingest.write_snapshot(spark.createDataFrame(rows, ingest.SNAPSHOT_SCHEMA).coalesce(1), f"{tmp_path}/snapshot")
    files = [path.name for path in tmp_path.glob("snapshot/run=*/**/*.parquet")]
    assert len(files) == 24 and len({name.split("-")[1] for name in files}) > 1
    assert ingest.read_snapshot(spark, f"{tmp_path}/snapshot").count() == 24
