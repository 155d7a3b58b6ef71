"""Ranked search against the scores of every document, as SQL and plain Python state them."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest

import tripyard.llm
from tripyard.llm import queries, search

SQL = (Path(tripyard.llm.__file__).parent / "ranked_documents.sql").read_text(encoding="utf-8")


def by_sql(documents, benchmark):
    with duckdb.connect() as con:
        con.register("documents", documents)
        con.register("benchmark", benchmark)
        return sorted(con.sql(SQL).fetchall())


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_ranks_of_whole_tables(spark, sf001, dataset):
    root = Path(sf001).parent / dataset
    if not root.is_dir():
        pytest.skip(f"no {dataset} data")
    tables = [pd.read_parquet(root / f"{name}.parquet") for name in ("documents", "benchmark")]
    assert sorted(map(tuple, queries.ranked_documents(spark, str(root)).collect())) == by_sql(*tables)


def test_odd_rows(spark):
    # Made-up texts: copies that tie, separators of all kinds, capitals outside ASCII, no terms at all.
    texts = ["Red fox, red FOX!", "red_fox", "É é rouge", None, "", "--- ...", "fox " * 3000, "blue"] + ["red hen"] * 30
    docs = pd.DataFrame({"doc_id": range(len(texts)), "text": texts})
    items = pd.DataFrame({"item_id": [1, 2, 3, 4, 5], "text": ["red red fox", "é É", None, "?", "hen red"]})
    given = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, score int, item string")
    asked = spark.createDataFrame([(1, "red red fox"), (2, "é É"), (3, None), (4, "?"), (5, "hen red"), (5, "hen red")],
                                  "item_id long, text string")
    found = search.ranked(given, asked)
    assert sorted(map(tuple, found.collect())) == by_sql(docs, items)
    nameless = spark.createDataFrame([(None, "red"), (4, "red"), (4, "red"), (9, "hen")], "doc_id long, text string")
    assert [r["doc_id"] for r in search.ranked(nameless, asked.where("item_id = 1")).orderBy("rank").collect()] == [4, 4, None]
    assert search.ranked(given.limit(0), asked).count() == 0
    assert search.ranked(given, asked.limit(0)).count() == 0


def test_tree_finds_what_brute_force_finds():
    random = np.random.default_rng(5)
    vectors = []
    for _ in range(400):
        held = np.unique(random.integers(0, random.choice([5, 60]), random.integers(1, 12)))
        vectors.append((held, random.integers(1, 4, len(held))))
    ids, lengths = random.permutation(400), random.integers(75, 200, 400)
    tree = search.DocumentTree(ids, lengths.copy(), vectors)
    for _ in range(50):
        wanted = np.unique(random.integers(0, 70, 6))
        item = search.Item(wanted, random.integers(0, 900, len(wanted)))
        best = search.Best(20)
        tree.search(item, best)
        weight = dict(zip(wanted.tolist(), item.weights.tolist(), strict=True))
        scores = [
            (-sum(weight.get(t, 0) * (10**9 * tf // (1000 * tf + 12 * m)) for t, tf in zip(*map(np.ndarray.tolist, v), strict=True)), i)
            for v, m, i in zip(vectors, lengths.tolist(), ids.tolist(), strict=True)
        ]
        expected = [(-score, i) for score, i in sorted(scores) if score][:20]
        assert list(zip(best.scores.tolist(), best.ids.tolist(), strict=True)) == expected


def test_unlikely_subtrees_are_passed_over(monkeypatch):
    # A hundred documents hold the rare term 0; all others can only reach a low score.
    vectors = [(np.array([0, 9]) if i < 100 else np.array([i % 7 + 1, 9]), np.array([1, 1])) for i in range(5000)]
    tree = search.DocumentTree(np.arange(5000), np.full(5000, 100), vectors)
    seen = []
    points = search.points
    monkeypatch.setattr(search, "points", lambda tf, m: seen.append(len(m)) or points(tf, m))
    best = search.Best(20)
    tree.search(search.Item(np.array([0, 9]), np.array([900, 1])), best)
    assert best.ids.tolist() == list(range(20)) and sum(seen) < 200
