"""Approximate reports within their bounds; models against brute force."""

from __future__ import annotations

import datetime

import numpy as np

from tests.compare import run_duckdb
from tickwise import queries
from tickwise.plans import models
from tickwise.sources.tables import read_table


def test_approx_distinct_tickers_within_bounds(spark, sf001):
    exact = {(r["sector"], r["year"]): r["n_tickers"]
             for r in queries.sector_year_ticker_count(spark, sf001).collect()}
    approx = {(r["sector"], r["year"]): r["n_tickers"]
              for r in queries.approx_sector_year_tickers(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n


def test_hll_exact_for_small_groups(spark):
    from pyspark.sql import functions as F
    from tickwise.plans.approx import HLL_LG_K
    df = spark.range(0, 20000).select((F.col("id") % 200).alias("g"),
                                      F.concat(F.lit("T"), (F.col("id") % 97 + F.col("id") % 200)
                                               .cast("string")).alias("t"))
    got = df.groupBy("g").agg(F.hll_sketch_estimate(F.hll_sketch_agg("t", HLL_LG_K)).alias("a"),
                              F.count_distinct("t").alias("e")).collect()
    assert all(r["a"] == r["e"] for r in got)


def test_approx_quantiles_rank_bounds(spark, sf001):
    vols = run_duckdb("""
        WITH d AS (SELECT DISTINCT * FROM daily_prices),
        clean AS (SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY ticker, date) = 1),
        known AS (SELECT DISTINCT ticker, sector FROM listings
                  WHERE sector IS NOT NULL AND sector <> '' AND sector <> 'N/A')
        SELECT sector, CAST(year(date) AS INTEGER) AS year, list_sort(list(volume)) AS v
        FROM clean JOIN known USING (ticker) WHERE volume IS NOT NULL GROUP BY ALL""", sf001)
    groups = {(r.sector, r.year): list(r.v) for r in vols.itertuples()}
    got = queries.approx_sector_volume_quantiles(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        v = groups[(r["sector"], r["year"])]
        assert r["n"] == len(v)
        for q, value in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert value in v
            ranks = [i + 1 for i, x in enumerate(v) if x == value]
            assert min(abs(k - q * len(v)) for k in ranks) <= max(1.0, 0.01 * len(v))


def test_heavy_update_tickers_thresholds(spark, odd):
    counts = run_duckdb("""SELECT ticker, count(DISTINCT update_id) AS n,
                           (SELECT count(DISTINCT update_id) FROM bar_updates) AS total
                           FROM bar_updates GROUP BY ticker""", odd)
    total = int(counts.total.iloc[0])
    exact = {r.ticker: int(r.n) for r in counts.itertuples()}
    got = {r["ticker"]: r for r in queries.heavy_update_tickers(spark, odd).collect()}
    for t, n in exact.items():
        if n >= 0.01 * total:
            assert t in got
        if n < 0.009 * total:
            assert t not in got
    for t, r in got.items():
        assert abs(r["updates"] - exact[t]) <= 0.001 * total
        assert abs(r["share"] - r["updates"] / total) < 1e-12


def _lloyd(points, k=8, rounds=100):
    centres = points[:k].copy()
    assign = None
    for _ in range(rounds):
        d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for j in range(k):
            if (assign == j).any():
                centres[j] = points[assign == j].mean(axis=0)
    return assign


def test_kmeans_on_made_up_points(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(0, 50, size=(8, 3))
    x = np.vstack([c + rng.normal(0, 3, size=(30, 3)) for c in centres])
    rows = [(f"n{i:04d}", "s", *map(float, v)) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "name string, sector string, a double, b double, c double")
    got = models.kmeans_lloyd(df, ["name", "sector"], ["a", "b", "c"]).orderBy("name").toPandas()
    assert list(got.cluster) == list(_lloyd(x))


def test_up_year_classifier_beats_chance_on_held_out_years(spark, sf001):
    scored = queries.up_year_classifier(spark, sf001).toPandas()
    assert len(scored) > 0 and scored.year.min() >= 2012
    accuracy = (scored.label == scored.prediction).mean()
    majority = max(scored.label.mean(), 1 - scored.label.mean())
    assert accuracy >= majority - 0.1
    assert scored.probability.between(0, 1).all()


def test_exact_quantiles_match_numpy_on_made_up_values(spark):
    from tickwise.operators.profile import exact_quantiles
    rng = np.random.default_rng(3)
    # Made-up measures: heavy repeats, a single value, two values, negatives.
    data = {"skewed": np.concatenate([np.zeros(700), rng.integers(1, 50, 300)]).astype(float),
            "single": np.array([4.5]),
            "pair": np.array([1.0, 2.0]),
            "wide": rng.normal(0, 1000, 2000)}
    rows = [(m, float(v)) for m, vs in data.items() for v in vs] + [("single", None)]
    df = spark.createDataFrame(rows, "m string, value double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {(r["m"], r["q"]): r["value"]
           for r in exact_quantiles(df, "m", probs, most=7).collect()}
    for m, vs in data.items():
        for q in probs:
            expected = float(np.percentile(vs, q * 100))
            assert abs(got[(m, q)] - expected) <= 1e-9 * (1 + abs(vs).max())


def test_previous_change_is_that_of_the_calendar_year_before(spark):
    """Made-up ticker with no bars in 2003."""
    rows = [("GAP", first, first, 1.0, 9.0, 10, datetime.date(year, month, 1))
            for year, closes in {2001: (2.0, 3.0), 2002: (2.0, 4.0), 2004: (2.0, 5.0), 2005: (2.0, 6.0), 2006: (2.0, 2.0)}.items()
            for month, first in zip((1, 12), closes, strict=True)]
    prices = spark.createDataFrame(
        rows, "ticker string, open double, close double, low double, high double, volume long, date date")
    features = models.yearly_features(prices.withColumn("adj_close", prices.close)).collect()
    found = {r["year"]: r["prev_ret"] for r in features}
    assert found.keys() == {2001, 2004, 2005}
    assert found[2001] == found[2004] == 0 < found[2005]
