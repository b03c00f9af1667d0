"""Ranked search against a brute-force ranking."""

from __future__ import annotations

import collections
import math
import re

import numpy as np

from tickwise.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> list[str]:
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def ranked(docs: dict, items: dict, k: int) -> dict:
    """{(item, rank): (document, score)} by scoring every pair."""
    held = {i: collections.Counter(terms(t)) for i, t in docs.items()}
    sizes = {i: sum(c.values()) for i, c in held.items()}
    n, length = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    df = collections.Counter(t for c in held.values() for t in c)
    out = {}
    for item, text in items.items():
        scores = []
        for doc, counts in held.items():
            m = 25 + 75 * sizes[doc] * n // length if length else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms(text) if counts[t])
            if score > 0:
                scores.append((-score, doc))
        for rank, (score, doc) in enumerate(sorted(scores)[:k], 1):
            out[item, rank] = (doc, -score)
    return out


def found(df) -> dict:
    return {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in df.collect()}


def test_search_equals_scoring_every_pair(spark, odd_docs, odd_texts, monkeypatch):
    items = {0: None, 1: "", 2: "??", 3: odd_texts[5][:300], 4: "one TWO two words", 5: "never seen",
             6: odd_texts[13], 7: odd_texts[12]}
    asked = spark.createDataFrame([(i, t, 1) for i, t in items.items()] + [(4, items[4], 1)],
                                  "item_id long, text string, score int")
    expected = ranked(odd_texts, items, 3)
    assert len(expected) == 9
    assert found(lexical_search.search(odd_docs, asked, k=3)) == expected
    # Many passes and small tiles give the same result.
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 100_000)
    monkeypatch.setattr(lexical_search, "TERMS", 7)
    monkeypatch.setattr(lexical_search, "DOCUMENTS", 4)
    assert found(lexical_search.search(odd_docs, asked, k=3)) == expected


def test_ties_go_to_the_smaller_document(spark):
    docs = spark.createDataFrame([(i, "same words here") for i in range(40, 0, -1)] + [(99, "other")],
                                 "doc_id long, text string").repartition(5)
    items = spark.createDataFrame([("a", "Words")], "item_id string, text string")
    got = lexical_search.search(docs, items, k=10).orderBy("rank").collect()
    assert [r["doc_id"] for r in got] == list(range(1, 11))


def test_search_without_rows(spark, odd_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert lexical_search.search(odd_docs, none).count() == 0
    assert lexical_search.search(odd_docs.limit(0), none.unionByName(
        spark.createDataFrame([(1, "text")], "item_id long, text string"))).count() == 0


def test_tiles_keep_every_sum_exact():
    rng = np.random.default_rng(3)
    item, term = rng.integers(0, 700, 5000), rng.integers(0, 9000, 5000)
    pairs = np.unique(item * 9000 + term)
    item, term = pairs // 9000, pairs % 9000
    weight = rng.integers(1, lexical_search.EXACT // lexical_search.IMPACT * 2, len(item))
    total = collections.Counter()
    for low, width, terms, rows, columns, weights in lexical_search.weight_tiles(item, term, weight):
        cells = np.zeros((len(terms), width))
        np.add.at(cells, (rows, columns), weights)
        assert (cells.sum(axis=0) * lexical_search.IMPACT < lexical_search.EXACT).all()
        assert len(np.unique(rows * width + columns)) == len(rows)
        for r, c, w in zip(rows, columns, weights, strict=True):
            total[c + low, terms[r]] += w
    assert total == {(i, t): w for i, t, w in zip(item, term, weight, strict=True)}
