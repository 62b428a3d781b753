"""Text quality by nearest-neighbour voting among labelled documents in a latent-semantic space.

A text is described by how often each word shape occurs in it (letters, digits
and marks, not the words themselves, so that it works across languages) and how
often a word repeats the one before. A singular value decomposition of a bounded
sample of labelled texts gives the latent space. Every document is compared
with all sample vectors by cosine, in blocks, and the nearest ones vote with
their similarity as weight.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferscope.llm.tables import map_batches
from waferscope.llm.words import pieces, texts

#: Counted shapes (the last one is "repeats the word before"), latent dimensions, and voters.
SHAPES, LATENT, VOTERS = 1024, 24, 15
#: Labelled documents to learn from at most; their vectors go to every task.
SAMPLE_ROWS = 6000
#: Longer words, such as lines of a script without spaces, count as several.
_WORD_BYTES = 200
_PARTS = re.compile(rb"(?s).{1,%d}(?![\x80-\xbf])" % _WORD_BYTES)
_REMEMBERED = 400_000
_RUNS = ((re.compile(r"[^\W\d_]+"), lambda m: "A" if len(m[0]) > 1 and m[0].isupper() else "a"), (re.compile(r"\d+"), lambda m: "0"))


class _Shapes(dict):
    """Number of each word's shape; forgets everything when full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        shape = word.decode("utf-8", "replace")
        for runs, letter in _RUNS:
            shape = runs.sub(letter, shape)
        self[word] = value = xxhash.xxh3_64_intdigest(shape.encode()) % (SHAPES - 1)
        return value


_shapes = _Shapes()


def shape_shares(text: bytes) -> np.ndarray:
    """Square roots of the shares that the shapes have of a text's words; zeros for a text without words."""
    counts, total = np.zeros(SHAPES), 0
    for piece in pieces(text):
        words = piece.split()
        if max(map(len, words), default=0) > _WORD_BYTES:
            words = [part for word in words for part in (_PARTS.findall(word) if len(word) > _WORD_BYTES else [word])]
        total += len(words)
        counts += np.bincount(np.fromiter(map(_shapes.__getitem__, words), np.int64, len(words)), minlength=SHAPES)
        counts[-1] += sum(map(bytes.__eq__, words, words[1:]))
    return np.sqrt(counts / max(total, 1))


@dataclass(frozen=True)
class QualityModel:
    """Latent axes, unit vectors of the labelled sample, their labels, and the share of good ones."""

    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def scores(self, shares: np.ndarray) -> np.ndarray:
        """Share of the nearest neighbours' weight that is good; the sample's share of good ones where nothing is near."""
        out = np.full(len(shares), self.prior)
        latent = unit(shares @ self.axes)
        near = latent @ self.vectors.T
        k = min(VOTERS, near.shape[1])
        if k:
            voters = np.argpartition(-near, k - 1, axis=1)[:, :k]
            weights = np.clip(np.take_along_axis(near, voters, axis=1), 0, None)
            total = weights.sum(axis=1)
            np.divide((weights * self.labels[voters]).sum(axis=1), total, out=out, where=total > 0)
        return np.clip(out, 0, 1)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; zero rows stay."""
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


def _described(batch: pa.RecordBatch) -> pa.RecordBatch:
    shares = [shape_shares(text).astype(np.float32).tobytes() for text in texts(batch.column(0))]
    return pa.RecordBatch.from_arrays([pa.array(shares, pa.binary()), batch.column(1)], names=["shares", "label"])


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from the texts of at most ``sample_rows`` labelled documents, chosen by the hash of their id.

    ``docs`` has (doc_id, text), ``labels`` (doc_id, quality) with quality 1 or
    0; rows without a label are ignored. Without any labelled text every score
    is 0.5.
    """
    chosen = labels.select("doc_id", F.col("quality").cast("int").alias("label")).where("label is not null and doc_id is not null")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows)
    # The limit bounds what is broadcast and what is collected.
    rows = map_batches(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"), _described, "shares binary, label int").collect()
    if not rows:
        return QualityModel(np.zeros((SHAPES, 1)), np.zeros((0, 1)), np.zeros(0), 0.5)
    shares = np.frombuffer(b"".join(bytes(row.shares) for row in rows), np.float32).reshape(-1, SHAPES).astype(float)
    labels_ = np.array([row.label for row in rows], float)
    rarity = np.log((1 + len(rows)) / (1 + (shares > 0).sum(axis=0))) + 1
    values, axes = np.linalg.eigh((shares * rarity).T @ (shares * rarity))
    axes = rarity[:, None] * axes[:, np.argsort(-values)[:LATENT]]
    return QualityModel(axes, unit(shares @ axes), labels_, float(labels_.mean()))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score`` (0 to 1, higher for better) of every whole text; null counts as empty. Other columns are not read."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.select(id_col).schema[0].dataType.simpleString()

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = shared.value.scores(np.stack([shape_shares(text) for text in texts(batch.column(1))]))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["id", "score"])

    return map_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), score, f"id {kind}, score double").withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose column ``text`` scores at least ``least``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(shared.value.scores(np.stack([shape_shares(text) for text in texts(batch.column("text"))])) >= least))

    return map_batches(docs, keep, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels; the other documents are held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = learn_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
