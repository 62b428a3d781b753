"""Suffix arrays with common prefixes of many short texts, by induced sorting.

The suffixes that start at a local minimum of the text are sorted first. All
others follow from them: going through sorted suffixes in order, the suffix
that starts one symbol earlier joins the queue of its first symbol, and it
joins in order. So two passes over queues, upwards for suffixes larger than
their successor and downwards for the smaller ones, give the whole order
without comparing texts again. An entry carries the suffix's start and how many
symbols it shares with the entry before it, which is one more than the least
number shared between the two suffixes that led to them.

The queues of all symbols share one memory limit and continue in an unnamed
scratch file of the running task. The operating system frees it when the task
ends in any way.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict, deque

import numpy as np

#: Bytes of queue entries held in memory.
QUEUE_BYTES = 64 << 20
_ENTRY = np.dtype([("at", np.int64), ("shared", np.int32)])


class _Queues:
    """A first-in first-out queue for each symbol, on disk beyond the memory limit."""

    def __init__(self) -> None:
        self._parts: dict[int, deque] = defaultdict(deque)
        self._held = 0
        self._file = None

    def put(self, symbol: int, entries: np.ndarray) -> None:
        if self._held + entries.nbytes > QUEUE_BYTES:
            self._file = self._file or tempfile.TemporaryFile()
            self._parts[symbol].append((self._file.seek(0, 2), len(entries)))
            self._file.write(entries.tobytes())
        else:
            self._parts[symbol].append(entries)
            self._held += entries.nbytes

    def take(self, symbol: int) -> np.ndarray | None:
        parts = self._parts[symbol]
        if not parts:
            return None
        part = parts.popleft()
        if isinstance(part, tuple):
            self._file.seek(part[0])
            return np.frombuffer(bytearray(self._file.read(part[1] * _ENTRY.itemsize)), _ENTRY)
        self._held -= part.nbytes
        return part


class _Pass:
    """Puts the suffixes one symbol before those seen into the queues, with what they share."""

    def __init__(self, text: np.ndarray, falls: np.ndarray) -> None:
        self.text, self.falls, self.queues = text, falls, _Queues()
        self.least = np.zeros(257, np.int32)

    def see(self, entries: np.ndarray) -> None:
        shared = np.append(entries["shared"], np.int32(1 << 30))
        before = entries["at"] - 1
        symbols = np.where(self.falls[before] & (before >= 0), self.text[before], 0)
        least = np.minimum(self.least, shared.min())
        counts = np.bincount(symbols, minlength=257)
        order = np.argsort(symbols, kind="stable")
        ends = np.cumsum(counts)
        for symbol in np.flatnonzero(counts[1:]) + 1:
            rows = order[ends[symbol] - counts[symbol] : ends[symbol]]
            gaps = np.minimum.reduceat(shared, rows + 1)
            made = np.empty(len(rows), _ENTRY)
            made["at"] = before[rows]
            made["shared"][1:] = gaps[:-1]
            made["shared"][0] = min(self.least[symbol], shared[: rows[0] + 1].min())
            made["shared"] += 1
            least[symbol] = gaps[-1]
            self.queues.put(symbol, made)
        self.least = least


def _shared(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols the suffixes at ``a`` and ``b`` have in common, row by row."""
    total, live = np.zeros(len(a), np.int32), np.arange(len(a))
    while len(live):
        x, y = text[a[live] + total[live]], text[b[live] + total[live]]
        live = live[(x == y) & (x > 0)]
        total[live] += 1
    return total


def _entries(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Entries of suffixes given in order."""
    made = np.zeros(len(at), _ENTRY)
    made["at"] = at
    made["shared"][1:] = _shared(text, at[:-1], at[1:])
    return made


def sorted_suffixes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes of the ``texts`` in order, and how many bytes each shares with the one before it.

    Starts count in the texts laid one after the other with one place after
    each. No text may be empty; equal suffixes of different texts may come in either order.
    """
    joined = b"\0".join(texts) + b"\0"
    ends = np.cumsum([len(x) + 1 for x in texts]) - 1
    text = np.frombuffer(joined, np.uint8).astype(np.int16) + 1
    text[ends] = 0
    # A suffix rises if the next different symbol is larger; the place after a text rises by definition.
    change = np.flatnonzero(np.append(np.diff(text) != 0, True))
    after = change[np.searchsorted(change, np.arange(len(text)))]
    rises = text[after] < text[np.minimum(after + 1, len(text) - 1)]
    rises[ends] = True
    low = np.flatnonzero(rises[1:] & ~rises[:-1]) + 1
    ends_of = ends[np.searchsorted(ends, low)]
    keys = [joined[a:b] for a, b in zip(low.tolist(), ends_of.tolist(), strict=True)]
    low = low[np.array(sorted(range(len(low)), key=keys.__getitem__), np.int64)]
    del keys
    cuts = np.searchsorted(text[low], np.arange(258))
    up = _Pass(text, ~rises)
    falling: dict[int, list[np.ndarray]] = {}
    for symbol in range(257):
        done = falling[symbol] = []
        last = None
        while (part := up.queues.take(symbol)) is not None:
            if last is None:
                part["shared"][0] = 0
            done.append(part)
            last = part["at"][-1:]
            up.see(part)
        seeds = _entries(text, low[cuts[symbol] : cuts[symbol + 1]])
        if len(seeds):
            if last is not None:
                seeds["shared"][0] = _shared(text, last, seeds["at"][:1])[0]
            up.see(seeds)
    down = _Pass(text, rises)
    found = []
    for symbol in range(256, 0, -1):
        last = None
        rising = []
        while (part := down.queues.take(symbol)) is not None:
            if last is None:
                part["shared"][0] = 0
            rising.append(part)
            last = part["at"][-1:]
            down.see(part)
        parts = falling[symbol]
        if parts:
            both = np.concatenate(parts)
            back = both[::-1].copy()
            back["shared"][1:] = both["shared"][:0:-1]
            back["shared"][0] = 0 if last is None else _shared(text, last, back["at"][:1])[0]
            down.see(back)
            rising.append(back)
        found.extend(rising)
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int32)
    every = np.concatenate(found)[::-1]
    return every["at"], np.append(np.int32(0), every["shared"][:-1])
