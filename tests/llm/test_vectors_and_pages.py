"""Operators on vectors, URLs and conversations against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import numpy as np

from waferscope.llm import vector_graph
from waferscope.llm.chats import format_chats, read_turns
from waferscope.llm.top_matches import top_matches
from waferscope.llm.url_rules import judge_urls
from waferscope.llm.vector_graph import near_vectors, recall


def _vectors(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(40, 16))
    rows = np.concatenate([base, np.repeat(base[:8], 10, axis=0) + draw.normal(scale=0.03, size=(80, 16)), base[:3]])
    data = [(k, row.tolist(), k % 40 % 2 if k < 40 else 0) for k, row in enumerate(rows)]
    data += [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, base[0].tolist(), None), (904, [], 0)]
    return spark.createDataFrame(data, "vec_id long, embedding array<double>, label int"), data


def test_top_matches_are_exact(spark):
    table, data = _vectors(spark)
    rows = {k: np.floor(256 * np.array(v)) for k, v, _ in data if v and np.isfinite(v).all()}
    want = []
    for query in (k for k in rows if k % 50 == 0):
        best = sorted((-int(rows[query] @ row), k) for k, row in rows.items() if k != query)[:5]
        want += [(query, place + 1, k, -score) for place, (score, k) in enumerate(best)]
    assert sorted(map(tuple, top_matches(table, "id % 50 = 0").collect())) == sorted(want)


def test_near_vectors_match_all_pairs(spark):
    table, data = _vectors(spark)
    usable = {k: (np.array(v) / np.linalg.norm(v), label) for k, v, label in data if v and np.isfinite(v).all() and np.any(v) and label is not None}
    links = {k: [j for j in usable if j != k and usable[j][1] == label and row @ usable[j][0] >= 0.98] for k, (row, label) in usable.items()}
    got = near_vectors(table)
    rows = {row["vec_id"]: row for row in got.collect()}
    assert {k: row["n_links"] for k, row in rows.items()} == {k: len(links.get(k, [])) for k, _, _ in data}
    assert all(rows[a]["component_id"] == rows[b]["component_id"] for a in links for b in links[a])
    assert recall(table, got) == 1.0


def test_near_vectors_keep_rows_that_repeat_an_id(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [0.0, 1.0], 0), (3, [-1.0, 0.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted(map(tuple, near_vectors(table).collect()))
    assert got == [(1, 1, 1, True)] * 3 + [(2, 1, 1, False), (3, 0, 3, True)]
    assert near_vectors(table.where("false")).count() == 0


def test_near_vectors_meet_among_many_centres(spark, monkeypatch):
    """Pairs just in range, in random directions, with more than 1,000 centres."""
    monkeypatch.setattr(vector_graph, "SHARD_ROWS", 10)
    draw = np.random.default_rng(4)
    unit = lambda rows: rows / np.linalg.norm(rows, axis=1, keepdims=True)
    base, other = unit(draw.normal(size=(5000, 32))), draw.normal(size=(5000, 32))
    aside = unit(other - (other * base).sum(axis=1, keepdims=True) * base)
    rows = np.concatenate([base, 0.981 * base + np.sqrt(1 - 0.981**2) * aside])
    table = spark.createDataFrame([(k, row.tolist(), 0) for k, row in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    links = near_vectors(table).cache()
    assert links.where("n_links > 0").count() > 0.995 * len(rows)
    assert recall(table, links, sample_rows=1000) > 0.995


def test_longest_rule_wins(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("bad.com", "/a/b", "block"), ("x.bad.com", "/a/", "allow")], "host string, path string, verdict string")
    cases = {"http://X.Bad.com/a/bc?q#f": "x.bad.com/a/", "http://bad.com/a/bc": "bad.com/a/b", "https://x.bad.com/a/": "x.bad.com/a/", "http://notbad.com/a/b": "com/", "http://bad.com": None, "no url": None, None: None}
    urls = spark.createDataFrame([(url, 1) for url in cases] * 2, "url string, rule int")
    assert {row["url"]: row["rule"] for row in judge_urls(urls, rules).collect()} == cases


def test_chats_of_every_layout_can_be_read_back(spark):
    odd = "a\\b <|end|> </s>[INST] \\n <<SYS>>\n"
    rows = spark.createDataFrame(
        [(1, [("user", odd), ("assistant", None)], None, None), (2, None, odd, ""), (3, None, None, None), (4, None, "only a prompt", None)],
        "conv_id int, messages array<struct<role: string, content: string>>, prompt string, response string")
    formatted = format_chats(rows)
    got = {row["conv_id"]: [tuple(turn) for turn in row["turns"]] for row in formatted.select("conv_id", read_turns(formatted["formatted"]).alias("turns")).collect()}
    assert got == {1: [("user", odd), ("assistant", "")], 2: [("user", odd), ("assistant", "")], 3: [], 4: [("user", "only a prompt"), ("assistant", "")]}
    turns = spark.createDataFrame([(1, 1, "assistant", "b"), (1, 0, "user", "a")], "conv_id int, turn int, role string, text string")
    row = format_chats(turns).first()
    assert row["formatted"] == "<|turn|>user<|text|>a<|end|><|turn|>assistant<|text|>b<|end|>"
    assert [segment["text"] for segment in row["segments"] if segment["in_loss"]] == ["b"]
