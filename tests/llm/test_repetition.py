"""Repeated byte strings, periodic runs and spelling variants against brute force on small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from waferscope.llm import repeated_bytes, suffix_sorting
from waferscope.llm.periodic_runs import collapse_runs, find_runs
from waferscope.llm.repeated_bytes import remove_repeated_bytes
from waferscope.llm.spelling_variants import letter_runs, spelling_variants
from waferscope.llm.suffix_sorting import sorted_suffixes

DOCS = "doc_id long, text string, spans string, start int"


def without_repeats(texts: dict[int, str], window: int) -> dict[int, bytes]:
    seen, kept = set(), {}
    for key in sorted(texts):
        data, end, rest = texts[key].encode(), 0, bytearray()
        for k in range(len(data)):
            if k + window <= len(data):
                if data[k : k + window] in seen:
                    end = k + window
                seen.add(data[k : k + window])
            if k >= end:
                rest.append(data[k])
        kept[key] = bytes(rest)
    return kept


@pytest.mark.parametrize("limit", [0, 300, 1 << 20])
def test_suffixes_are_sorted_with_what_they_share(monkeypatch, limit):
    monkeypatch.setattr(suffix_sorting, "QUEUE_BYTES", limit)
    chance = random.Random(limit)
    for _ in range(60):
        texts = [bytes(chance.choices([0, 97, 255][: chance.randint(1, 3)], k=chance.randint(1, 40))) for _ in range(chance.randint(1, 5))]
        starts, shared = sorted_suffixes(texts)
        joined = b"".join(x + b"|" for x in texts)
        ends = np.cumsum([len(x) + 1 for x in texts]) - 1
        found = [joined[a : ends[np.searchsorted(ends, a)]] for a in starts]
        assert found == sorted(x[k:] for x in texts for k in range(len(x)))
        for one, other, common in zip(found, found[1:], shared[1:], strict=False):
            assert one[:common] == other[:common] and (len(one) == common or one[common] != other[common])


@pytest.mark.parametrize("most", [10_000, 2])
def test_repeated_bytes_go(spark, monkeypatch, most):
    """The second setting deals out the windows of frequent anchors one by one."""
    monkeypatch.setattr(repeated_bytes, "MOST", most)
    chance = random.Random(7)
    parts = ["".join(chance.choices("abc äß\n", k=chance.randint(20, 130))) for _ in range(12)] + ["x" * 150, "the same line in many texts " * 4]
    texts = {k: "".join(chance.choices(parts, k=chance.randint(0, 6))) for k in range(60)}
    rows = [(k, text, "", 0) for k, text in texts.items()] + [(60, None, "", 0), (None, texts[5], "", 0)]
    got = remove_repeated_bytes(spark.createDataFrame(rows, DOCS).repartition(3), window=40).collect()
    assert len(got) == len(rows)
    expected = without_repeats(texts, 40) | {60: b"", None: texts[5].encode()}
    for row in got:
        assert bytes(row.kept) == expected[row.doc_id]
        assert row.n_bytes - row.n_removed == len(row.kept)


def test_long_texts_are_cut_without_losing_a_window(monkeypatch):
    chance = random.Random(2)
    texts = [bytes(chance.choices(b"ab c", k=n)) for n in (0, 39, 40, 700, 5000)]

    def windows() -> dict:
        found: dict = {}
        for block in repeated_bytes._blocks(texts, 40):
            piece = np.searchsorted(block.at, block.first, "right") - 1
            for k, first, size, anchor in zip(piece, block.first, block.size, block.anchors, strict=True):
                for at in range(first, first + size - 39):
                    place = (block.row[k], at - block.at[k] + block.offset[k])
                    assert place not in found
                    found[place] = anchor
        return found

    whole = windows()
    monkeypatch.setattr(repeated_bytes, "_BLOCK", 300)
    repeated_bytes._powers.cache_clear()
    assert windows() == whole and len(whole) == 1 + 661 + 4961
    repeated_bytes._powers.cache_clear()


def test_repeated_rows_and_empty_tables_of_bytes(spark):
    text, other = "a made-up passage that is longer than one window of forty bytes", "quite another made-up text, which also has more than forty bytes"
    rows = [(1, text, "", 0), (1, text, "", 0), (1, other, "", 0), (2, text, "", 0)]
    got = remove_repeated_bytes(spark.createDataFrame(rows, DOCS), window=40).collect()
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in got) == sorted([(1, text), (1, text), (1, other), (2, "")])
    assert remove_repeated_bytes(spark.createDataFrame([], DOCS)).count() == 0


def slow_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    found: dict = {}
    for period in range(1, len(words) // 2 + 1):
        k = 0
        while k < len(words) - period:
            start = k
            while k < len(words) - period and words[k] == words[k + period]:
                k += 1
            if k + period - start >= max(least, 2 * period) and k > start:
                found.setdefault((start, k + period), period)
            k += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_of_random_and_periodic_words():
    chance = random.Random(11)
    for _ in range(150):
        documents = []
        for _ in range(chance.randint(1, 4)):
            letters, words = chance.choice([1, 2, 3, 40]), []
            for _ in range(chance.randint(0, 4)):
                part = chance.choices(range(letters), k=chance.randint(1, 50))
                part = ([0, 1] * chance.randint(1, 40) + part[:1]) if chance.random() < 0.3 else part
                words += (part * chance.randint(1, 5))[: chance.randint(1, 250)]
            documents.append(words)
        found = find_runs([np.array(x, np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(5) for x in documents], 12)
        assert [[tuple(row) for row in runs.tolist()] for runs in found] == [slow_runs(x, 12) for x in documents]


def test_collapsed_texts(spark):
    rows = [(1, "start " + "one two three " * 5 + "end", "", 0), (2, None, "", 0), (2, "", "", 0), (None, "word " * 20, "", 0), (3, "a b c d", "", 0)]
    got = collapse_runs(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((str(r.doc_id), r.collapsed, [tuple(x) for x in r.runs]) for r in got) == [
        ("1", "start one two three end", [(1, 15, 3)]), ("2", "", []), ("2", "", []), ("3", "a b c d", []), ("None", "word", [(0, 20, 1)])]
    assert collapse_runs(spark.createDataFrame([], DOCS)).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_spelling_variants(spark):
    chance = random.Random(5)
    words = Counter()
    for _ in range(40):
        word = "".join(chance.choices("abÿ", k=chance.randint(6, 13)))
        words[word] += chance.choice([5, 30, 200])
        for _ in range(3):
            at = chance.randrange(len(word) + 1)
            words[word[:at] + chance.choice(["", "a", "c"]) + word[at + chance.randint(0, 1) :]] += chance.choice([3, 5, 6, 40])
    words["short"] = 50
    rows = [(word, 1) for word, n in words.items() for _ in range(n)] + [(None, 1)]
    got = {r.word: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, "word string, n int")).collect()}
    kept = {word: n for word, n in words.items() if len(word) >= 6 and n >= 5}
    near = {word: [x for x in kept if one_edit(word, x)] for word in kept}
    best = {word: min(x, key=lambda y: (-kept[y], y)) for word, x in near.items() if x}
    form = {word: x for word, x in best.items() if kept[x] >= 5 * kept[word]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    assert got == {word: (form.get(word), root(word), n, len(near[word]), kept.get(form.get(word))) for word, n in kept.items()}
    assert any(form.get(x) in form for x in form)


def test_words_of_texts(spark):
    rows = [(1, "Größe ÀB-c3DĀe", "", 0), (2, None, "", 0), (3, "", "", 0)]
    assert [tuple(r) for r in letter_runs(spark.createDataFrame(rows, DOCS)).collect()] == [(1, x) for x in ("größe", "Àb", "c", "d", "e")]
    assert spelling_variants(letter_runs(spark.createDataFrame([], DOCS))).count() == 0
