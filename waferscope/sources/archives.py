"""Zipped sensor-trace archives: unpack on executors into one row per trace.

Each archive (one per module and clock hour) is a zip of CSV members, one per
wafer run: a fixed number of preamble lines, a header ``Time,Step,Sequence,
<sensors...>``, then one line per tick. Archives are read as binary content
(the ``binaryFile`` source, or a table with a binary column) and unpacked by
``mapInArrow`` so each task handles whole archives. A trace stays one row with
its sensor names and all its ticks, so that joins and shuffles move each name
once; ``ticks`` spreads it into a row per tick, whose sensors are a map from
raw sensor name to value that holds only non-empty cells. Unreadable archives
become reject rows instead of failing the job.
"""

from __future__ import annotations

import io
import math
import zipfile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waferscope.session import ship_package

PREAMBLE_LINES = 15

UNPACKED_SCHEMA = (
    "archive_name string, tool_chamber string, member string, names array<string>, "
    "ticks array<struct<time: double, step: int, sequence: int, cells: array<double>>>, reason string"
)
_TICK = pa.struct([("time", pa.float64()), ("step", pa.int32()), ("sequence", pa.int32()), ("cells", pa.list_(pa.float64()))])
_UNPACKED = pa.schema([("archive_name", pa.string()), ("tool_chamber", pa.string()), ("member", pa.string()),
                       ("names", pa.list_(pa.string())), ("ticks", pa.list_(_TICK)), ("reason", pa.string())])


def _number(text: str) -> float | None:
    text = text.strip()
    if not text:
        return None
    try:
        return float(text)
    except ValueError:
        return None


def _integer(text: str) -> int | None:
    v = _number(text)
    return int(v) if v is not None and math.isfinite(v) else None


def _parse_ticks(lines: list[str], sensors: list[str], names: list[str]) -> list[dict]:
    """A row per tick line with a cell for each of ``names``; of columns with the same name the last value counts."""
    rows = []
    for line in lines:
        if not line.strip():
            continue
        texts = line.split(",")
        cells = [_number(text) for text in texts[3:3 + len(sensors)]]
        if len(names) < len(sensors):
            values = {s: v for s, v in zip(sensors, cells) if v is not None}
            cells = [values.get(s) for s in names]
        time = _number(texts[0])
        rows.append({"time": None if time is None or math.isnan(time) else time, "step": _integer(texts[1]) if len(texts) > 1 else None,
                     "sequence": _integer(texts[2]) if len(texts) > 2 else None, "cells": cells})
    return rows


def unpack_archive(name: str, module: str, content: bytes, preamble: int = PREAMBLE_LINES, depth: str = "ticks") -> list[dict]:
    """Rows for one archive: one per CSV member with its sensor names and ticks, or one with the ``reason`` why it is unreadable.

    ``depth`` says how far members are parsed: to their ``names``, their ``headers`` or their ``ticks``.
    """
    row = {"archive_name": name, "tool_chamber": module, "member": None, "names": None, "ticks": None, "reason": None}
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        infos = zf.infolist()
        latest = {}
        for info in infos:
            latest[info.filename] = info
        members = [(n, i) for n, i in latest.items() if n.endswith(".csv")]
        texts = [(n, zf.read(i)) for n, i in members]
    except Exception as exc:
        return [row | {"reason": f"unreadable archive: {type(exc).__name__}"}]
    rows = []
    for member, data in texts:
        if depth == "headers":
            data = b"\n".join(data.split(b"\n", preamble + 1)[: preamble + 1])
        lines = data.decode("utf-8", errors="replace").splitlines() if depth != "names" else []
        header = lines[preamble].split(",") if len(lines) > preamble else []
        sensors = header[3:]
        names = list(dict.fromkeys(sensors))
        ticks = _parse_ticks(lines[preamble + 1:], sensors, names) if depth == "ticks" else []
        rows.append(row | {"member": member, "names": names, "ticks": ticks})
    return rows


def unpack_archives(archives: DataFrame, preamble: int = PREAMBLE_LINES, depth: str = "ticks") -> DataFrame:
    """Unpack ``(archive_name, tool_chamber, content)`` rows; identical re-sent archives count once.

    Output (``UNPACKED_SCHEMA``): a row per trace, and one per unreadable archive, which alone has a ``reason``.
    Queries on names or headers pass that as ``depth``, so that no tick is parsed for them.
    """
    ship_package(archives.sparkSession)

    def run(batches):
        for batch in batches:
            for name, module, content in zip(*(batch.column(c) for c in ("archive_name", "tool_chamber", "content"))):
                rows = unpack_archive(name.as_py(), module.as_py(), content.as_py() or b"", preamble, depth)
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, _UNPACKED)

    src = archives.dropDuplicates(["archive_name"]).select("archive_name", "tool_chamber", "content")
    return src.mapInArrow(run, UNPACKED_SCHEMA)


def read_archive_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed archive table (archive_name, tool_chamber, hour_start, landed_at, content)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/trace_archives.parquet")


def read_archive_files(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """Zip files in a folder through the ``binaryFile`` source, in the same layout as the table."""
    raw = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    name = F.element_at(F.split("path", "/"), -1)
    return raw.select(name.alias("archive_name"), F.lit(None).cast("string").alias("tool_chamber"),
                      F.lit(None).cast("timestamp_ntz").alias("hour_start"),
                      F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"), "content")


def sensor_map(names: Column, cells: Column) -> Column:
    """The non-empty ones of a tick's ``cells`` by the name at the same place; a cell that says NaN has its name but no value."""
    found = F.filter(F.arrays_zip(names.alias("name"), cells.alias("value")), lambda cell: cell["value"].isNotNull())
    return F.map_from_arrays(F.transform(found, lambda cell: cell["name"]),
                             F.transform(found, lambda cell: F.nanvl(cell["value"], F.lit(None).cast("double"))))


def traces(unpacked: DataFrame) -> DataFrame:
    """One row per CSV member of each readable archive, with its sensor names and ticks."""
    return unpacked.where(F.col("reason").isNull()).drop("reason")


def ticks(unpacked: DataFrame) -> DataFrame:
    """One row per tick line, with its non-empty cells by raw sensor name."""
    return traces(unpacked).withColumn("tick", F.explode("ticks")).select(
        "archive_name", "tool_chamber", "member", "tick.time", "tick.step", "tick.sequence",
        sensor_map(F.col("names"), F.col("tick.cells")).alias("sensors"))


def members(unpacked: DataFrame) -> DataFrame:
    """One row per CSV member of each readable archive (the later one when a name repeats)."""
    return traces(unpacked).select("archive_name", "tool_chamber", "member")


def header_sensors(unpacked: DataFrame) -> DataFrame:
    """Sensor names as written in each member's header, whether or not they hold values."""
    return traces(unpacked).select("archive_name", "member", F.explode("names").alias("sensor"))


def rejects(unpacked: DataFrame) -> DataFrame:
    return unpacked.where(F.col("reason").isNotNull()).select("archive_name", "tool_chamber", "reason")


def sensor_readings(unpacked: DataFrame) -> DataFrame:
    """One row per non-empty sensor cell: archive, member, tick keys, raw sensor name, value."""
    t = ticks(unpacked)
    return t.select("archive_name", "member", "sequence", "time", "step",
                    F.explode("sensors").alias("sensor", "value"))
