"""Removal of byte strings that occur earlier in the corpus, found in suffix arrays.

Every window of ``window`` bytes has an anchor: the short byte group with the
smallest hash inside it. Equal windows have equal anchors, so the stretch of
text whose windows share an anchor goes to the shard of that anchor, and each
shard finds its repeats alone:

1. Anchors are counted over the whole corpus. Stretches whose anchor occurs
   once stay where they are. The screen is a bitmap of bounded size; in a
   corpus that outgrows it, more stretches travel and the result is the same.
2. Equal stretches enter a shard once per batch, and its suffix array once.
   Their other copies are repeats as a whole.
3. A shard sorts the suffixes of its different stretches by induction, see
   ``suffix_sorting``. Neighbours that share ``window`` bytes are equal windows, and all but
   the earliest are repeats.

An anchor of very many stretches would make a large shard. There, every single
window becomes a stretch of its own, so no shard outgrows a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferscope.llm.suffix_sorting import sorted_suffixes
from waferscope.llm.tables import map_batches, saved
from waferscope.llm.words import mixed, texts
from waferscope.session import ship_package

#: Bytes of an anchor.
ANCHOR = 24
#: An anchor that occurs more often has its windows dealt out one by one.
MOST = 10_000
#: Bits of the bitmap of repeated anchors: at least and at most.
LEAST_BITS, MOST_BITS = 20, 30
#: Bytes of text handled at once, and bytes of different stretches sorted at once.
_BLOCK, _SHARD = 1 << 20, 1 << 20
_BUCKET_BITS = 15

_TRAVEL = "key long, doc long, edition long, start long, size int, stretch binary"
_SPANS = "doc long, edition long, start long, end long"


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value of each byte, the powers of a factor, and those of its inverse modulo 2**64."""
    factor = 0x9E3779B97F4A7C15
    up, down = np.full(size, factor, np.uint64), np.full(size, pow(factor, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return mixed(np.arange(1, 257, dtype=np.uint64)), np.cumprod(up), np.cumprod(down)


class _Block:
    """Pieces of texts side by side, with the anchors of all windows that lie within one piece."""

    def __init__(self, pieces: list[tuple[int, int, bytes]], window: int) -> None:
        self.data = b"".join(x[2] for x in pieces)
        lengths = np.array([len(x[2]) for x in pieces], np.int64)
        self.row, self.offset = np.array([x[0] for x in pieces], np.int64), np.array([x[1] for x in pieces], np.int64)
        self.at = np.cumsum(lengths) - lengths
        values, up, self._down = _powers(2 * _BLOCK + 2 * window)
        size = len(self.data)
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[np.frombuffer(self.data, np.uint8)] * up[:size], out=self._sums[1:])
        groups = self.hashes(np.arange(size - ANCHOR + 1), ANCHOR)
        least = (groups & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(groups), dtype=np.uint64)
        span, covered = window - ANCHOR + 1, 1
        while covered < span:
            step = min(covered, span - covered)
            least = np.minimum(least[:-step], least[step:])
            covered += step
        anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        for start, length in zip(self.at, lengths, strict=True):
            anchor[start + length - window + 1 : start + length] = -1
        cuts = np.flatnonzero(np.diff(anchor, prepend=-1, append=-1))
        inside = anchor[cuts[:-1]] >= 0
        #: First window of each stretch, its size in bytes, and the hash of its anchor.
        self.first = cuts[:-1][inside]
        self.size = cuts[1:][inside] - self.first + window - 1
        self.anchors = groups[anchor[self.first]]

    def hashes(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Hash of the ``size`` bytes from each ``start`` on."""
        return mixed((self._sums[start + size] - self._sums[start]) * self._down[start] + np.uint64(1))


def _blocks(rows: Iterator[bytes], window: int) -> Iterator[_Block]:
    """The texts in blocks; a long one is cut into pieces, each window whole in one of them."""
    pieces, held = [], 0
    for row, text in enumerate(rows):
        for offset in range(0, max(len(text) - window + 1, 0), _BLOCK):
            pieces.append((row, offset, text[offset : offset + _BLOCK + window - 1]))
            held += len(pieces[-1][2])
            if held >= _BLOCK // 2:
                yield _Block(pieces, window)
                pieces, held = [], 0
    if pieces:
        yield _Block(pieces, window)


def _anchors(window: int):
    def anchors(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [block.anchors for block in _blocks(texts(batch.column(0)), window)]
        lists = pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([lists], names=["anchors"])

    return anchors


def _bitmap(anchors: DataFrame, bits: int) -> np.ndarray:
    """One bit for each possible leading ``bits`` of a hash: whether a hash in ``anchors`` has them."""
    cell = F.shiftrightunsigned("anchor", 64 - bits) + 1
    parts = anchors.groupBy(F.bitmap_bucket_number(cell).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits"))
    out = np.zeros(1 << (bits - 3), np.uint8)
    width = 1 << (_BUCKET_BITS - 3)
    for bucket, part in parts.toLocalIterator():
        out[(bucket - 1) * width : bucket * width] = np.frombuffer(part, np.uint8)
    return out


def _marked(bitmap: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    cells = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    return (bitmap[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1


def _edition(text: bytes) -> int:
    """Tells apart different texts under one id."""
    return xxhash.xxh3_64_intdigest(text) >> 33


def _merged(rows: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of each row, with those that touch or overlap made one; they come by row and start, and later ones end later."""
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (start[1:] > end[:-1])
    first = np.flatnonzero(new)
    return rows[first], start[first], end[np.append(first[1:], len(rows))[: len(first)] - 1]


def _stretches(window: int, bits: int, screen):
    """The stretches that may be repeats, keyed by anchor; copies within a batch are spans already."""

    def stretches(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        batch = batch.sort_by("id")
        ids, data = np.asarray(batch.column(0)), list(texts(batch.column(1)))
        editions = np.array([_edition(text) for text in data], np.int64)
        repeated, frequent = screen.value
        out: list[list] = [[] for _ in range(6)]

        def send(keys, rows, start, size, stretch) -> None:
            for column, values in zip(out, (keys, ids[rows], editions[rows], start, size, stretch), strict=True):
                column.extend(values if isinstance(values, list) else values.tolist())

        for block in _blocks(data, window):
            passed = np.flatnonzero(_marked(repeated, block.anchors, bits))
            many = _marked(frequent, block.anchors[passed], bits)
            first, size, keys = block.first[passed], block.size[passed], block.anchors[passed]
            for group in (~many, many):
                start, length, key = first[group], size[group], keys[group]
                content = block.hashes(start, length)
                fresh = np.zeros(len(start), bool)
                fresh[np.unique(content, return_index=True)[1]] = True
                piece = np.searchsorted(block.at, start, "right") - 1
                row, place = block.row[piece], start - block.at[piece] + block.offset[piece]
                old = ~fresh
                if old.any():
                    rows, begin, end = _merged(row[old], place[old], (place + length)[old])
                    send(mixed(begin.astype(np.uint64)).view(np.int64), rows, begin, end - begin, [None] * len(rows))
                start, length, key, row, place = start[fresh], length[fresh], key[fresh], row[fresh], place[fresh]
                if group is many:
                    counts = length - window + 1
                    shift = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                    start, row, place = np.repeat(start, counts) + shift, np.repeat(row, counts), np.repeat(place, counts) + shift
                    length, key = np.full(len(start), window), block.hashes(start, window)
                send(key.view(np.int64), row, place, length, [block.data[a:b] for a, b in zip(start.tolist(), (start + length).tolist(), strict=True)])
        if not out[0]:
            return None
        types = [pa.int64()] * 4 + [pa.int32(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(out, types, strict=True)], names=["key", "doc", "edition", "start", "size", "stretch"])

    return stretches


def _later_copies(found: list[tuple], window: int) -> list[tuple]:
    """Spans of the windows of different stretches that another of these stretches holds earlier."""
    lengths = np.array([len(x[0]) for x in found], np.int64)
    ends = np.cumsum(lengths + 1)
    at, shared = sorted_suffixes([x[0] for x in found])
    # Of those that share a window with a neighbour, each group of equal windows gets a number.
    follows = shared >= window
    member = follows.copy()
    member[:-1] |= follows[1:]
    group = np.cumsum(~follows)[member]
    at = at[member]
    text = np.searchsorted(ends, at, "right")
    offset = at - (ends - lengths - 1)[text]
    doc, edition, start = (np.array([x[k] for x in found], np.int64)[text] for k in (1, 2, 3))
    order = np.lexsort((start + offset, edition, doc, group))
    later = np.ones(len(order), bool)
    later[:1] = False
    later[1:] = group[order][1:] == group[order][:-1]
    gone = order[later]
    gone = gone[np.argsort(at[gone])]
    if not len(gone):
        return []
    rows, begin, end = _merged(text[gone], offset[gone], offset[gone] + window)
    return [(*found[r][1:3], found[r][3] + a, found[r][3] + b) for r, a, b in zip(rows.tolist(), begin.tolist(), end.tolist(), strict=True)]


def _shards(window: int):
    """Goes through the stretches by key, then content, then place, and yields the spans of repeats."""

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: list[tuple] = []
        waiting: list[tuple] = []
        held, current, out = 0, None, []

        def made() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True)) or [()] * 4
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=["doc", "edition", "start", "end"])

        for batch in batches:
            for key, doc, edition, start, size, stretch in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if stretch is None:
                    out.append((doc, edition, start, start + size))
                elif key == current and stretch == shard[-1][0]:
                    if (doc, edition, start) != shard[-1][1:]:
                        out.append((doc, edition, start, start + size))
                else:
                    if key != current:
                        if len(shard) > 1:
                            waiting += shard
                            held += sum(len(x[0]) for x in shard)
                        if held > _SHARD:
                            out += _later_copies(waiting, window)
                            waiting, held = [], 0
                        shard, current = [], key
                    shard.append((stretch, doc, edition, start))
            yield made()
        if len(shard) > 1:
            waiting += shard
        if waiting:
            out += _later_copies(waiting, window)
        yield made()

    return spans


def _without(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Cut the listed spans out of each text."""
    sizes, gone, runs, rest = [], [], [], []
    for text, spans in zip(texts(batch.column(1)), batch.column(2), strict=True):
        removed = cuts = 0
        if spans.is_valid:
            start, end = (np.asarray(spans.values.field(k)) for k in (0, 1))
            edges = np.zeros(len(text) + 1, np.int64)
            np.add.at(edges, start, 1)
            np.add.at(edges, end, -1)
            drop = np.cumsum(edges[:-1]) > 0
            removed, cuts = int(drop.sum()), int(np.count_nonzero(np.diff(drop, prepend=False) & drop))
            text = np.frombuffer(text, np.uint8)[~drop].tobytes()
        sizes.append(len(text) + removed)
        gone.append(removed)
        runs.append(cuts)
        rest.append(text)
    return pa.RecordBatch.from_arrays(
        [batch.column(0), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()), pa.array(runs, pa.int64()), pa.array(rest, pa.binary())],
        names=["id", "n_bytes", "n_removed", "n_spans", "kept"])


def repeated_spans(source: DataFrame, window: int) -> DataFrame:
    """Spans (doc, edition, start, end) of the table (id, text) whose every byte lies in a window that starts earlier too; they may overlap."""
    if window < ANCHOR:
        raise ValueError(f"window must have at least {ANCHOR} bytes")
    spark = source.sparkSession
    ship_package(spark)
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(int(size // 4).bit_length(), LEAST_BITS), MOST_BITS)
    counts = map_batches(source.select("text"), _anchors(window), "anchors array<long>").select(F.explode("anchors").alias("anchor")).groupBy("anchor").count()
    counts = saved(counts.where("count > 1"), "anchors")
    screen = spark.sparkContext.broadcast((_bitmap(counts, bits), _bitmap(counts.where(F.col("count") > MOST), bits)))
    travelling = map_batches(source, _stretches(window, bits, screen), _TRAVEL)
    return travelling.repartition("key").sortWithinPartitions("key", "stretch", "doc", "edition", "start").mapInArrow(_shards(window), _SPANS)


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 100) -> DataFrame:
    """Remove from each text every byte covered by a string of ``window`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or further up in the same
    one. Texts are compared as UTF-8 bytes, matches may overlap but never
    cross documents, and all are judged on the texts as given. Returns for each
    row the id, ``n_bytes``, ``n_removed``, ``n_spans`` (stretches cut out) and ``kept``, the
    bytes left, which may begin or end inside a character.

    A null text counts as empty. Rows with a null id keep their text and do
    not count as anybody's predecessor. Equal rows are one document and keep
    the same bytes; different texts under one id are different documents.
    An empty table gives an empty result. Other columns are not read.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    spans = repeated_spans(source.where("id is not null"), window).groupBy("doc", "edition").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    marked = map_batches(source, _with_edition, "id long, text string, edition long")
    joined = marked.join(spans.withColumnRenamed("doc", "id"), ["id", "edition"], "left").select("id", "text", "spans")
    return map_batches(joined, _without, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)


def _with_edition(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.append_column("edition", pa.array([_edition(text) for text in texts(batch.column(1))], pa.int64()))


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte counts and the digest of what is left of every document after removing strings of 100 bytes that occur earlier."""
    return remove_repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
