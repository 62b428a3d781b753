"""Packing of tokenised documents into training sequences by multiway differencing.

Each document becomes token ids and an end mark. Whole sequences are cut off long
documents; the rests are dealt to windows by the Karmarkar-Karp method: partial
partitions are merged so that the fullest window of one meets the emptiest of the
other, which leaves windows of nearly equal size. What exceeds a window's capacity
is cut off to fill gaps elsewhere, and the number of windows rises for the remainder.

Each task packs its own documents, a bounded block at a time, so tokens are
never shuffled.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from waferscope.session import ship_package

#: Tokens that a task holds before it packs them.
BLOCK_TOKENS = 2_000_000
_PIECE_CHARS = 1 << 20
#: Words and letters that an encoder remembers since it last set older ones aside, and as many of those.
_REMEMBERED = 500_000
#: Marks that often follow a word.
_MARKS = ".,;:!?*%#$&|"


class WordEncoder:
    """Token ids of texts under a vocabulary that drops white space, as little-endian unsigned 32-bit numbers.

    As no token spans white space, a text's ids are those of its words, which
    are encoded once and remembered. Words that do not return are forgotten
    after a while, so an encoder's memory is bounded and common words stay.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.last[[number for token, number in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}
        self.letters: dict[str, bytes] = {}
        self.older: tuple[dict[str, bytes], dict[str, bytes]] = {}, {}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _learn(self, words: set[str]) -> None:
        """Encode new words: of most, the letters and the marks after them apart, as the vocabulary splits there."""
        known, known_letters = self.older
        back = words & known.keys()
        self.known.update((word, known[word]) for word in back)
        words -= back
        split, rare = {}, []
        for word in words:
            letters = word.rstrip(_MARKS)
            lower = letters.lower()
            if lower.isalpha() and "\u03a3" not in letters:
                split[word] = lower, word[len(letters) :]
            else:
                rare.append(word)
        rare += {marks for _, marks in split.values()}.difference(self.known)
        self.known.update((word, np.array(self._ids(word), "<u4").tobytes()) for word in rare)
        new = {letters for letters, _ in split.values()}.difference(self.letters)
        back = new & known_letters.keys()
        self.letters.update((letters, known_letters[letters]) for letters in back)
        new = list(new - back)
        if new:
            # A run of letters is one word to the vocabulary, and each word's last token is marked as such.
            ids = np.array(self._ids(" ".join(new)), "<u4")
            ends = (np.flatnonzero(self.last[ids]) + 1).tolist()
            if len(ends) == len(new):
                self.letters.update((letters, ids[start:end].tobytes()) for letters, start, end in zip(new, [0, *ends[:-1]], ends, strict=True))
            else:
                # Normalisation splits some letters into a letter and a mark, which end apart.
                self.letters.update((letters, np.array(self._ids(letters), "<u4").tobytes()) for letters in new)
        self.known.update((word, self.letters[letters] + self.known[marks]) for word, (letters, marks) in split.items())

    def encode(self, text: str) -> bytes:
        parts, start = [], 0
        while start < len(text):
            cut = text.find(" ", start + _PIECE_CHARS)
            end = cut if cut >= 0 else len(text)
            words = text[start:end].replace("\n", " ").split(" ")
            if len(self.known) + len(self.letters) > _REMEMBERED:
                self.older = self.known, self.letters
                self.known, self.letters = {}, {}
            ids = list(map(self.known.get, words))
            gaps, at = [], -1
            with suppress(ValueError):
                while True:
                    gaps.append(at := ids.index(None, at + 1))
            if gaps:
                self._learn({words[k] for k in gaps})
                for k in gaps:
                    ids[k] = self.known[words[k]]
            parts += ids
            start = end
        return b"".join(parts)


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, which all tasks of a process share with the words it knows."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def deal(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Karmarkar-Karp differencing: the window of each size.

    A partition is its window sums in descending order with a node per window;
    nodes form a tree whose leaves are the sizes. Sums of zero are left out.
    """
    n = len(sizes)
    left, right = np.full(2 * n, -1), np.full(2 * n, -1)
    made = n
    heap = [(-int(size), k, np.array([size]), np.array([k])) for k, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, a, a_nodes = heapq.heappop(heap)
        _, key, b, b_nodes = heapq.heappop(heap)
        both = max(0, len(a) + len(b) - windows)
        if both:
            # The emptiest windows of a take the fullest of b.
            new = np.arange(made, made + both)
            made += both
            left[new], right[new] = a_nodes[len(a) - both :], b_nodes[:both][::-1]
            sums = np.concatenate([a[: len(a) - both], a[len(a) - both :] + b[:both][::-1], b[both:]])
            nodes = np.concatenate([a_nodes[: len(a) - both], new, b_nodes[both:]])
        else:
            sums, nodes = np.concatenate([a, b]), np.concatenate([a_nodes, b_nodes])
        order = np.argsort(-sums, kind="stable")
        sums, nodes = sums[order], nodes[order]
        heapq.heappush(heap, (-int(sums[0] - (sums[-1] if len(sums) == windows else 0)), key, sums, nodes))
    _, _, _, nodes = heap[0]
    window = np.full(2 * n, -1)
    window[nodes] = np.arange(len(nodes))
    for node in range(made - 1, n - 1, -1):
        window[left[node]] = window[right[node]] = window[node]
    return window[:n]


def placed(sizes: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (item, start, length, window, offset) that put all sizes, each below ``capacity``, into windows.

    The items are dealt to as many windows as they can fill. What exceeds a
    window is cut off and fills the gaps of others, and the rest of it raises
    the number of windows by one.
    """
    windows = max(1, int(sizes.sum()) // capacity)
    used = np.zeros(windows + 1, np.int64)
    pieces, cut = [], []
    for item, window in enumerate(deal(sizes, windows).tolist()):
        size = int(sizes[item])
        length = min(size, capacity - int(used[window]))
        if length:
            pieces.append((item, 0, length, window, int(used[window])))
            used[window] += length
        if length < size:
            cut.append((item, length, size - length))
    gaps = iter(np.flatnonzero(used < capacity).tolist())
    window = next(gaps)
    for item, start, length in cut:
        while length:
            if used[window] == capacity:
                window = next(gaps)
            part = min(length, capacity - int(used[window]))
            pieces.append((item, start, part, window, int(used[window])))
            used[window] += part
            start, length = start + part, length - part
    return pieces


def _packed(path: str, end_id: int, capacity: int):
    end_mark = np.array([end_id], "<u4").tobytes()

    def block(ids: list, tokens: list[bytes], first: int, id_type: pa.DataType) -> tuple[Iterator[pa.RecordBatch], int]:
        """Pieces of the held documents in new sequences that are numbered from ``first``."""
        totals = np.array([len(data) // 4 for data in tokens])
        pieces = [(k, start, capacity, first + i, 0) for i, (k, start) in enumerate(
            (k, start) for k in np.flatnonzero(totals >= capacity).tolist() for start in range(0, int(totals[k]) - capacity + 1, capacity))]
        first += len(pieces)
        rests = totals % capacity
        some = np.flatnonzero(rests)
        if len(some):
            for item, start, length, window, offset in placed(rests[some], capacity):
                k = int(some[item])
                pieces.append((k, int(totals[k] - rests[k]) + start, length, first + window, offset))
            first += int(rests.sum()) // capacity + 1
        kinds = [id_type, *[pa.int64()] * 5, pa.binary()]
        names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]

        def made() -> Iterator[pa.RecordBatch]:
            for i in range(0, len(pieces), 2000):
                rows = [(ids[k], start, length, int(totals[k]), sequence, offset, tokens[k][4 * start : 4 * (start + length)])
                        for k, start, length, sequence, offset in pieces[i : i + 2000]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

        return made(), first

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        following = TaskContext.get().partitionId() << 40
        ids, tokens, held, kind = [], [], 0, pa.int64()
        for batch in batches:
            kind = batch.schema.field(0).type
            for key, text in zip(batch.column(0), batch.column(1), strict=True):
                ids.append(key.as_py())
                tokens.append(encode(text.as_py() or "") + end_mark)
                held += len(tokens[-1]) // 4
                if held >= BLOCK_TOKENS:
                    made, following = block(ids, tokens, following, kind)
                    yield from made
                    ids, tokens, held = [], [], 0
        if ids:
            yield from block(ids, tokens, following, kind)[0]

    return pack


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 2, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack the token ids of every text into sequences of at most ``capacity`` tokens.

    Returns a row per piece: the document's id, ``start`` and ``length`` of the
    piece in the document's ids, ``doc_tokens``, ``sequence_id``, ``offset`` in
    the sequence, and ``token_ids`` (little-endian unsigned 32-bit numbers).
    Every document ends with ``end_id``; a null or empty text is that id alone.
    Rows that repeat an id are packed as often as they occur. ``vocabulary`` is
    the path of a tokenizers file on every executor whose tokens never span
    white space. Other columns are not read.
    """
    ship_package(docs.sparkSession)
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _packed(vocabulary, end_id, capacity),
        f"id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary").withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 4096 tokens, with a checksum of its ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
