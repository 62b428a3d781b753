"""Column expressions for names, keys, file names and partitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_sensor_name(c: Column) -> Column:
    """Sensor name to the lake's snake_case column name.

    Puts ``_`` before a capital that follows a lower-case ASCII letter or a
    digit, lower-cases, turns ``@`` into ``_set`` and each of space ``-.()[]``
    into ``_``, collapses runs of ``_`` and strips trailing ``_``. ``/`` stays.
    """
    s = F.regexp_replace(c, r"(?<=[a-z0-9])([A-Z])", "_$1")
    s = F.lower(s)
    s = F.replace(s, F.lit("@"), F.lit("_set"))
    s = F.regexp_replace(s, r"[ \-.()\[\]]", "_")
    s = F.regexp_replace(s, r"_{2,}", "_")
    return F.regexp_replace(s, r"_+$", "")


def clean_header(c: Column) -> Column:
    """Header to a plain lower-case name: keep ASCII letters, digits, whitespace and ``/``; space to ``_``."""
    s = F.regexp_replace(c, r"[^A-Za-z0-9\s/]", "")
    s = F.replace(s, F.lit(" "), F.lit("_"))
    return F.lower(s)


def equipment_name(module_path: Column) -> Column:
    """Text before the first ``/`` of a ``tool/chamber`` path."""
    return F.split_part(module_path, F.lit("/"), F.lit(1))


def chamber_name(module_path: Column) -> Column:
    """Text between the first and second ``/`` (empty when there is none)."""
    return F.split_part(module_path, F.lit("/"), F.lit(2))


def module_key(module_path: Column) -> Column:
    """``equipment:chamber`` key used by the step grader."""
    return F.concat(equipment_name(module_path), F.lit(":"), chamber_name(module_path))


def trace_file_name(start_time: Column, pjid: Column, wafer_id: Column, load_port: Column, slot: Column) -> Column:
    """``tickdata_<yyyyMMddHHmmss>_<pjid with / as _>_<wafer>_<port>_<slot>.csv``; NULL if any part is NULL."""
    return F.concat(
        F.lit("tickdata_"), F.date_format(start_time, "yyyyMMddHHmmss"), F.lit("_"),
        F.replace(pjid, F.lit("/"), F.lit("_")), F.lit("_"), wafer_id, F.lit("_"), load_port, F.lit("_"), slot,
        F.lit(".csv"),
    )


TRACE_NAME_PATTERN = r"^tickdata_(\d{{14}})_([A-Za-z0-9.\s]+?)(?:_(\d+))?_{tag} ([^_]+)_([^_]+)_([^_]+)\.csv$"


def parse_trace_name(name: Column, wafer_tag: str = "EQ") -> dict[str, Column]:
    """Start time, job, wafer, load port and slot from a trace member name (all NULL on no match)."""
    pattern = TRACE_NAME_PATTERN.format(tag=wafer_tag)
    ok = name.rlike(pattern)

    def grp(i: int) -> Column:
        return F.when(ok, F.regexp_extract(name, pattern, i))

    return {
        "start_time": grp(1),
        "pjid": F.when(ok, F.replace(F.regexp_extract(name, pattern, 2), F.lit("_"), F.lit("/"))),
        "wafer_id": grp(4),
        "load_port": grp(5),
        "slot": grp(6),
    }


def hour_partition(ts: Column) -> dict[str, Column]:
    """Zero-padded ``year, month, day, hour`` strings of the clock hour containing ``ts``."""
    return {
        "year": F.date_format(ts, "yyyy"),
        "month": F.date_format(ts, "MM"),
        "day": F.date_format(ts, "dd"),
        "hour": F.date_format(ts, "HH"),
    }


def parse_naive_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to TIMESTAMP_NTZ; any other form (or an impossible date) gives NULL."""
    pattern = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
    ok = text.rlike(pattern)

    def part(i: int) -> Column:
        return F.regexp_extract(text, pattern, i).cast("int")

    return F.when(ok, F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6)))


def ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a naive timestamp, independent of the session time zone."""
    epoch = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return F.timestamp_diff("MICROSECOND", epoch, ts.cast("timestamp_ntz"))
