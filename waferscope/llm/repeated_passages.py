"""Removal of word passages that an earlier document already holds.

A window of consecutive words is a repeat when a document with a smaller id
has it too. Most windows occur once, so a count-min sketch screens them first.
Each partition counts one short anchor per stretch of text (the run of a few
words with the smallest hash inside a window; equal windows have equal
anchors). The merged counts are upper bounds of every window's count, so only
windows whose anchor may occur in several documents are grouped exactly, and no
repeat is lost. The sketch is a bitmap of bounded size; when a corpus outgrows
it, more windows pass the screen, and the result stays the same.

The windows that pass are dealt out once, by their 96-bit hash. Sorted by
document within a hash, all but those of the first document are repeats. A
batch of documents sends a window for its first document only, so a passage
that very many documents share does not fill one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferscope.llm.tables import map_batches
from waferscope.llm.words import mixed, run_hashes, texts, word_hashes
from waferscope.session import ship_package

#: Rows of the sketch, and the bits of one row: at least and at most.
ROWS, LEAST_BITS, MOST_BITS = 2, 20, 30
#: A row of the sketch is merged in two to the power of this many parts.
_PARTS = 8


def anchors(words: np.ndarray, window: int) -> np.ndarray:
    """For each window of words the smallest hash of its runs of half its length."""
    run = (window + 1) // 2
    least = run_hashes(words, run)
    span, covered = window - run + 1, 1
    while covered < span and len(least):
        step = min(covered, span - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return least


def _cells(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """The cell of each value in each row of the sketch."""
    return [(mixed(values + np.uint64(row)) >> np.uint64(64 - bits)).astype(np.int64) for row in range(ROWS)]


def _counted(window: int, bits: int):
    """The sketch of a partition: the cells that hold a document's anchor, twice if they hold several."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.unique(anchors(word_hashes(text), window)) for batch in batches for text in texts(batch.column(0))]
        out: dict[str, list] = {"shard": [], "cells": []}
        for row, cells in enumerate(_cells(np.concatenate(found), bits) if found else ()):
            cells, times = np.unique(cells, return_counts=True)
            cells = np.repeat(cells, np.minimum(times, 2))
            shards = cells >> (bits - _PARTS)
            starts = np.flatnonzero(np.diff(shards, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(cells)], strict=True):
                out["shard"].append((row << 32) + int(shards[start]))
                inside = cells[start:end] & ((1 << (bits - _PARTS)) - 1)
                out["cells"].append(zlib.compress(np.diff(inside, prepend=0).astype(np.uint32).tobytes(), 1))
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([("shard", pa.int64()), ("cells", pa.binary())]))

    return count


def _merged(bits: int):
    """A part's bitmap of the cells counted at least twice."""

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(1 << (bits - _PARTS), np.uint8)
        for cells in group["cells"]:
            values, times = np.unique(np.cumsum(np.frombuffer(zlib.decompress(cells), np.uint32), dtype=np.int64), return_counts=True)
            counts[values] = np.minimum(counts[values] + times, 2)
        return pd.DataFrame({"shard": group["shard"][:1], "bitmap": [zlib.compress(np.packbits(counts > 1).tobytes(), 1)]})

    return merge


def repeated_cells(source: DataFrame, window: int, bits: int) -> np.ndarray:
    """The merged sketch: a bitmap for each row, of the cells that several documents may share."""
    ship_package(source.sparkSession)
    shards = source.select("text").mapInArrow(_counted(window, bits), "shard long, cells binary")
    sketch = np.zeros((ROWS, 1 << (bits - 3)), np.uint8)
    width = 1 << (bits - _PARTS - 3)
    for shard, bitmap in shards.groupBy("shard").applyInPandas(_merged(bits), "shard long, bitmap binary").toLocalIterator():
        at = (shard & 0xFFFFFFFF) * width
        sketch[shard >> 32, at : at + width] = np.frombuffer(zlib.decompress(bitmap), np.uint8)
    return sketch


def _edition(text: bytes) -> int:
    """Tells apart different texts under one id."""
    return zlib.crc32(text) - (1 << 31)


def _parts(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Both parts of the 96-bit hash of each window."""
    return run_hashes(words, window), (run_hashes(mixed(words + np.uint64(1)), window) >> np.uint64(32)).astype(np.uint32)


def _suspects(window: int, bits: int, sketch):
    """The windows that pass the sketch, once per document; ``known`` ones repeat a document of the same batch."""

    def suspects(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = []
        for key, text in zip(batch.column(0).to_pylist(), texts(batch.column(1)), strict=True):
            words = word_hashes(text)
            least = anchors(words, window)
            passed = np.ones(len(least), bool)
            for bitmap, cells in zip(sketch.value, _cells(least, bits), strict=True):
                passed &= (bitmap[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 == 1
            if passed.any():
                high, low = (part[passed] for part in _parts(words, window))
                once = np.unique(high, return_index=True)[1]
                start = np.flatnonzero(passed)[once]
                parts.append((high[once], low[once], np.full(len(once), key), np.full(len(once), _edition(text), np.int32), start.astype(np.int32)))
        high, low, ids, edition, start = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.empty(0, np.uint64),) * 5
        order = np.lexsort((ids, low, high))
        high, low, ids, edition, start = (x[order] for x in (high, low, ids, edition, start))
        known = ids > _first(high, low, ids)
        columns = [high.view(np.int64), low.astype(np.uint32).view(np.int32), ids.astype(np.int64), edition.astype(np.int32), start.astype(np.int32), known]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["high", "low", "id", "edition", "start", "known"])

    return suspects


def _first(high: np.ndarray, low: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row, sorted by hash and id, the id of the first row with its hash."""
    new = np.ones(len(high), bool)
    new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    return ids[np.maximum.accumulate(np.where(new, np.arange(len(high)), 0))] if len(high) else ids


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The known repeats and, of the other windows, sorted by hash and id, those that a smaller id has too."""
    last = None
    for batch in batches:
        known = batch.column("known")
        yield batch.filter(known).select(["id", "edition", "start"])
        batch = batch.filter(pc.invert(known))
        if not batch.num_rows:
            continue
        high, low, ids = (np.asarray(batch.column(k)) for k in range(3))
        if last is not None:
            # The hash that the batch before ended with may go on here.
            high, low, ids = (np.concatenate([[a], b]) for a, b in zip(last, (high, low, ids), strict=True))
        first = _first(high, low, ids)
        later = (ids > first)[last is not None :]
        last = high[-1], low[-1], first[-1]
        yield batch.select(["id", "edition", "start"]).filter(pa.array(later))


def _without(window: int):
    """Drop the words that the windows at the listed places cover, wherever in the text these windows occur."""

    def without(batch: pa.RecordBatch) -> pa.RecordBatch:
        totals, gone, rest = [], [], []
        for text, listed in zip(texts(batch.column(1)), batch.column(2), strict=True):
            hashes = word_hashes(text)
            drop = np.zeros(len(hashes), bool)
            if listed.is_valid:
                windows = run_hashes(hashes, window)
                starts = np.isin(windows, windows[np.asarray(listed.values)])
                edges = np.zeros(len(hashes) + 1, np.int64)
                edges[: len(starts)] += starts
                edges[window : window + len(starts)] -= starts
                drop = np.cumsum(edges[:-1]) > 0
            totals.append(len(drop))
            gone.append(int(drop.sum()))
            words = text.split()
            rest.append(b" ".join(words if not gone[-1] else [words[k] for k in np.flatnonzero(~drop)]))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(totals, pa.int64()), pa.array(gone, pa.int64()), pa.array(rest, pa.binary()).cast(pa.string())],
            names=["id", "n_words", "n_removed", "kept_text"])

    return without


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13) -> DataFrame:
    """Remove from each document every word covered by a window of words that a document with a smaller id holds too.

    Windows are judged on the texts as given, not on what is left of them.
    Words are split at ASCII white space and compared unchanged. Returns for
    each row the id, ``n_words``, ``n_removed`` and ``kept_text``, the words
    left joined by single spaces. A null text counts as empty; texts shorter
    than a window keep all words. Rows with a null id keep their text and do
    not count as anybody's predecessor. Rows that repeat an id count as one
    document. Other columns are not read.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = source.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = min(max(int(size // 4).bit_length(), LEAST_BITS), MOST_BITS)
    sketch = spark.sparkContext.broadcast(repeated_cells(source, window, bits))
    suspects = map_batches(source.where("id is not null"), _suspects(window, bits, sketch),
                           "high long, low int, id long, edition int, start int, known boolean")
    # A known repeat needs no comparison, only the way back to its document; alone under its key it is cheap to carry along.
    place = F.when(F.col("known"), F.xxhash64("id", "start")).otherwise(F.col("high"))
    dealt = suspects.repartition(place).sortWithinPartitions("known", "high", "low", "id")
    found = dealt.mapInArrow(_repeats, "id long, edition int, start int")
    repeats = found.groupBy("id", "edition").agg(F.collect_list("start").alias("starts"))
    marked = map_batches(source, _with_edition, "id long, text string, edition int")
    return map_batches(marked.join(repeats, ["id", "edition"], "left").select("id", "text", "starts"), _without(window),
                       "id long, n_words long, n_removed long, kept_text string").withColumnRenamed("id", id_col)


def _with_edition(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.append_column("edition", pa.array([_edition(text) for text in texts(batch.column(1))], pa.int32()))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and the digest of what is left of every document after removing repeated 13-word passages."""
    return remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
