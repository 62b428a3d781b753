"""Secrets in texts: assigned passwords, access keys, hex digests, and random strings by token efficiency.

Text that people write needs few tokens under a byte-pair vocabulary; random
strings need many. A long string with few characters per token is therefore
reported, unless it is a digest of a usual length, a UUID, a time, or an
identifier made of words.
"""

from __future__ import annotations

import base64
import os
import re

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waferscope.llm.tables import map_batches

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: Where an assignment can start, to leave most texts quickly.
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

_LONG = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: From this length on a single run of letters can be a key; shorter ones are too often rare words.
_LETTERS = 20
_KNOWN = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64}|[0-9a-fA-F]{128}|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9]{4}-?[0-9]{2}-?[0-9]{2}T[0-9]{2}(?:-?[0-9]{2}){1,2}Z?)")
#: An identifier: words, each followed by at most a short number, joined by dashes, slashes or underscores.
_IDENTIFIER = re.compile(r"(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4})(?:[-_/=+]+(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4}))*")
#: Fewer characters per token than this look random.
CHARS_PER_TOKEN = 2.2
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_encodings: dict[str, tiktoken.Encoding] = {}


def encoding(path: str) -> tiktoken.Encoding:
    """The byte-pair vocabulary of a rank file, loaded once per process."""
    if path not in _encodings:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        _encodings[path] = tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _encodings[path]


def looks_random(text: str, vocabulary: tiktoken.Encoding) -> bool:
    """Whether a long string with letters is neither a digest or time nor an identifier and needs many tokens."""
    if _KNOWN.fullmatch(text) or not re.search("[A-Za-z]", text):
        return False
    if _IDENTIFIER.fullmatch(text) and not (text.isalpha() and len(text) >= _LETTERS):
        return False
    return len(text) < CHARS_PER_TOKEN * len(vocabulary.encode_ordinary(text))


def find_secrets(text: str, vocabulary: tiktoken.Encoding) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret by start and kind, in code points, end exclusive."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    taken = sorted((start, end) for start, _, end in found)
    for match in _LONG.finditer(text):
        if not any(start < match.end() and match.start() < end for start, end in taken) and looks_random(match[0], vocabulary):
            found.append((match.start(), 3, match.end()))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
_SPANS_SQL = "array<struct<kind: string, start: bigint, end: bigint>>"


def _scanned(path: str, mask: str | None):
    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        vocabulary = encoding(path)
        names = batch.schema.names
        values = [value or "" for value in batch.column("text").to_pylist()]
        spans = [find_secrets(value, vocabulary) for value in values]
        if mask is None:
            made = pa.array([[dict(zip(("kind", "start", "end"), span, strict=True)) for span in row] for row in spans], _SPANS)
            return pa.RecordBatch.from_arrays([*batch.columns[:-1], made], names=[*names[:-1], "spans"])
        made = [masked(value, row, mask) if row else value for value, row in zip(values, spans, strict=True)]
        return batch.set_column(names.index("text"), "text", pa.array(made, pa.string()))

    return scan


def masked(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    """``text`` with every stretch that spans cover replaced by ``mask``."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def secret_spans(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets of every whole text: the id and ``spans``, an array of (kind, start, end), empty if there are none.

    ``vocabulary`` is the path of a tiktoken rank file on every executor. Spans
    of different kinds may overlap, but a random string is reported only where
    no other kind is. A null text counts as empty. Other columns are not read.
    """
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return map_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), _scanned(vocabulary, None), f"id {kind}, spans {_SPANS_SQL}").withColumnRenamed("id", id_col)


def mask_secrets(docs: DataFrame, vocabulary: str, mask: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in its column ``text`` replaced by ``mask``; a null text becomes empty, other columns stay."""
    return map_batches(docs, _scanned(vocabulary, mask), docs.schema)


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents: counts of the pattern kinds, a digest of their spans, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = secret_spans(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
