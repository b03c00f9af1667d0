"""Connected components of edge tables."""

import random

import pandas as pd

from tickwise.operators.components import connected_components


def test_edges_that_differ_between_evaluations_lose_no_link(spark):
    """Each evaluation hangs a group's nodes onto another of its nodes, as tasks that run again may."""
    def stars(batches):
        for batch in batches:
            for group in batch["id"]:
                nodes = [group * 100 + i for i in range(30)]
                yield pd.DataFrame({"a": nodes, "b": random.SystemRandom().choice(nodes)})

    edges = spark.range(0, 20, 1, 4).mapInPandas(stars, "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {g * 100 + i: g * 100 for g in range(20) for i in range(30)}


def test_chains_and_no_edges(spark):
    chain = spark.range(200).selectExpr("id as a", "id + 1 as b")
    assert {r["component"] for r in connected_components(chain).collect()} == {0}
    assert connected_components(chain.limit(0)).count() == 0
