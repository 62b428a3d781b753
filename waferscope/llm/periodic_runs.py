"""Stretches of text that repeat themselves: the same words again and again at a fixed distance.

A run is a stretch of consecutive words in which words ``period`` apart are
equal, the smallest such period counting, and that no neighbouring word
extends. It has to be ``least`` words long and to hold its period twice.

Short periods are found by comparing the text with itself at each distance.
Longer ones are found scale by scale. In every window of words the group of
words with the smallest hash is marked. A run shows its content twice, so the
marks inside come back one period later, and equal marks whose distance fits
the scale are the seeds: hashes of groups of 1, 2, 4, ... words stretch each
seed to both sides as far as the words agree. Where the marked group itself is
periodic, equal marks crowd together; then the first mark of each crowd stands
for the others, so the number of seeds stays in proportion to the text.

All documents of a batch are handled at once. They lie one after the other,
the longest first, with a value between them that occurs nowhere else.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferscope.llm.tables import map_batches
from waferscope.llm.words import mixed, texts, word_hashes

#: Periods below this are found by direct comparison; the first scale starts here.
_FIRST_SCALE = 8
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _groups(words: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Hashes of the groups of 1, 2, 4, ... words, by start, as far as any document is long enough."""
    levels = [words]
    while (size := 1 << len(levels)) <= lengths[0]:
        long = ends[np.count_nonzero(lengths >= size) - 1]
        half = levels[-1]
        levels.append(mixed(half[: long - size + 1] * _FACTOR + half[size // 2 : long - size // 2 + 1]))
    return levels


def _marks(groups: np.ndarray, windows: int) -> np.ndarray:
    """Positions that hold the smallest hash of some ``windows`` consecutive groups; the first one where hashes are equal."""
    least = (mixed(groups + _FACTOR) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(groups), dtype=np.uint64)
    covered = 1
    while covered < windows and len(least):
        step = min(covered, windows - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    found = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return found[np.flatnonzero(np.diff(found, prepend=-1))]


def _between(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every (row, index) with ``starts[row] <= index < ends[row]``."""
    counts = ends - starts
    rows = np.repeat(np.arange(len(starts)), counts)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts - starts, counts)


def _seeds(groups: np.ndarray, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """(position, distance) of equal marks that lie at least ``scale`` and less than twice as far apart."""
    marks = _marks(groups, scale - size + 1)
    marks = marks[np.argsort(groups[marks], kind="stable")]
    values = groups[marks]
    new = np.ones(len(marks), bool)
    new[1:] = values[1:] != values[:-1]
    place = np.cumsum(new) * (len(groups) + 4 * scale) + marks
    new[1:] |= np.diff(marks) > size // 2
    first = np.flatnonzero(new)
    row, later = _between(np.searchsorted(place, place[first] + scale), np.searchsorted(place, place[first] + 2 * scale))
    back, earlier = _between(np.searchsorted(place, place[first] - 2 * scale + 1), np.searchsorted(place, place[first] - scale + 1))
    start = np.concatenate([marks[first[row]], marks[earlier]])
    return start, np.concatenate([marks[later], marks[first[back]]]) - start


def _stretched(levels: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many words from ``at`` on, and how many before it, equal the word one period later."""
    after, before = np.zeros_like(at), np.zeros_like(at)
    for level in range(len(levels) - 1, -1, -1):
        groups, size = levels[level], 1 << level
        for total, start in ((after, at + after), (before, at - before - size)):
            fits = np.flatnonzero((start >= 0) & (start + period < len(groups)))
            total[fits[groups[start[fits]] == groups[start[fits] + period[fits]]]] += size
    return after, before


def find_runs(documents: list[np.ndarray], least: int) -> list[np.ndarray]:
    """For each document, given as hashes of its words, the (start, length, period) of its runs by start, then period."""
    order = sorted(range(len(documents)), key=lambda k: -len(documents[k]))
    lengths = np.array([len(documents[k]) for k in order], np.int64)
    ends = np.cumsum(lengths + 1) - 1
    gaps = mixed(np.arange(1, len(order) + 1, dtype=np.uint64) * _FACTOR)
    words = np.concatenate([part for k, gap in zip(order, gaps, strict=True) for part in (documents[k], gap[None])])
    found = [(np.empty(0, np.int64),) * 3]
    for period in range(1, min(_FIRST_SCALE, len(words))):
        same = np.zeros(len(words) - period + 2, np.int8)
        same[1:-1] = words[:-period] == words[period:]
        start, end = np.flatnonzero(np.diff(same) == 1), np.flatnonzero(np.diff(same) == -1)
        found.append((start, end + period, np.full(len(start), period)))
    levels, scale = _groups(words, ends, lengths), _FIRST_SCALE
    while 2 * scale <= lengths[0]:
        long = ends[np.count_nonzero(lengths >= 2 * scale) - 1]
        size = scale // 4
        at, period = _seeds(levels[size.bit_length() - 1][: long - size + 1], size, scale)
        after, before = _stretched(levels, at, period)
        found.append((at - before, at + after + period, period))
        scale *= 2
    start, end, period = (np.concatenate(x) for x in zip(*found, strict=True))
    enough = end - start >= np.maximum(least, 2 * period)
    start, end, period = start[enough], end[enough], period[enough]
    # A stretch found with several periods has the smallest of them.
    rows = np.lexsort((period, end, start))
    start, end, period = start[rows], end[rows], period[rows]
    new = np.ones(len(rows), bool)
    new[1:] = (np.diff(start) != 0) | (np.diff(end) != 0)
    start, end, period = start[new], end[new], period[new]
    rows = np.lexsort((period, start))
    runs = np.stack([start, end - start, period], 1)[rows]
    cuts = np.searchsorted(runs[:, 0], ends)
    out = [runs[:0]] * len(documents)
    for k, first, last, offset in zip(order, [0, *cuts[:-1]], cuts, ends - lengths, strict=True):
        out[k] = runs[first:last] - [offset, 0, 0]
    return out


def _collapsed(least: int):
    """The runs of each text of a batch, and the text without their repetitions."""

    def collapse(batch: pa.RecordBatch) -> pa.RecordBatch:
        data = list(texts(batch.column(1)))
        hashes = [word_hashes(text) for text in data]
        found = find_runs(hashes, least)
        rest = []
        for text, values, runs in zip(data, hashes, found, strict=True):
            words = text.split()
            if len(runs):
                edges = np.zeros(len(values) + 1, np.int64)
                np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
                np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
                words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            rest.append(b" ".join(words))
        rows = np.concatenate(found)
        fields = pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(3)], ["start", "length", "period"])
        runs = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), fields)
        return pa.RecordBatch.from_arrays([batch.column(0), runs, pa.array(rest, pa.binary()).cast(pa.string())], names=["id", "runs", "collapsed"])

    return collapse


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 12) -> DataFrame:
    """Find the periodic runs of each text and keep each run's first period only.

    Words are split at ASCII white space and compared unchanged. Returns for
    each row the id, ``runs`` (start and length in words, counted from 0, and
    period; by start, then period) and ``collapsed``, the words outside every
    repetition joined by single spaces: a word goes if any run holds it after
    that run's first period.

    A null text counts as empty: no runs, an empty text. Rows are judged one
    by one, so null and repeated ids stay as they are; an empty table gives an
    empty result. Other columns are not read. A text needs memory for about
    eight bytes times its number of words times the logarithm of that number.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return map_batches(source, _collapsed(least), f"id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string").withColumnRenamed("id", id_col)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one (the first of equally long ones), and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r["period"])))
    return collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest")["col2"]).alias("start"),
        F.col("longest")["length"].alias("length"),
        F.col("longest")["period"].alias("period"),
        F.floor(1000 * F.col("longest")["length"] / F.col("longest")["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"])), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
