"""Near-duplicate embeddings against comparing every pair."""

from __future__ import annotations

import numpy as np
import pytest

from tickwise.llm import embedding_graph


def brute(rows: list[tuple], least: float) -> dict:
    """{vec_id: (links, smallest id reachable)} by comparing every pair."""
    sound = [(i, k, np.array(v, float)) for i, k, v in rows
             if k is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    near = {i: set() for i, *_ in rows}
    for i, k, v in sound:
        for j, m, w in sound:
            if i < j and k == m and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= least:
                near[i].add(j)
                near[j].add(i)
    out = {}
    for i in sorted(near):
        reached, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - reached
            reached |= new
            todo += new
        out[i] = (len(near[i]), min(reached))
    return out


def table(seed: int) -> list[tuple]:
    """Vectors of two labels with copies, large and small groups of near copies, and odd ones."""
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(300, 16))
    near = [base[0] + rng.normal(size=16) * 0.1 for _ in range(120)]
    near += [base[i] + rng.normal(size=16) * 0.12 for i in range(60)]
    vectors = [*base, *near, *[base[7]] * 90, base[8] * 3]
    rows = [(1000 - i, i % 7 and 1, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0]]
    return rows + [(i, 1, v) for i, v in enumerate(odd)] + [(20, None, vectors[0].tolist()), (21, None, vectors[0].tolist())]


SCHEMA = "vec_id long, label int, v array<double>"


@pytest.mark.parametrize("size", [4096, 64])
def test_links_equal_comparing_every_pair(spark, size, monkeypatch):
    monkeypatch.setattr(embedding_graph, "ROWS", size)
    rows = table(1)
    got = {r["vec_id"]: r for r in embedding_graph.similar_vectors(
        spark.createDataFrame(rows, SCHEMA).repartition(5), "v").collect()}
    expected = brute(rows, 0.98)
    assert set(got) == set(expected)
    assert all(got[i]["n_links"] <= n for i, (n, _) in expected.items())
    total = sum(n for n, _ in expected.values())
    assert total > 10_000
    assert sum(r["n_links"] for r in got.values()) >= 0.99 * total
    assert got[0]["audited_recall"] >= 0.99
    same = sum(got[i]["component_id"] == c for i, (_, c) in expected.items())
    assert same >= 0.99 * len(expected)


def test_without_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert embedding_graph.similar_vectors(none, "v").count() == 0
    lone = embedding_graph.similar_vectors(spark.createDataFrame([(5, None, None), (6, 1, [1.0])], SCHEMA), "v")
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in lone.collect()) == [(5, 0, 5), (6, 0, 6)]
