"""Correlated tickers across blocks and publication delays, on small made-up tables and by brute force."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from tests.compare import run_duckdb
from tickwise import queries, schemas
from tickwise.plans import signals

# Prices made up for these tests: 36 months after a first one, one close each.
MONTHS = [dt.date(2015, 12, 15)] + [dt.date(y, m, 15) for y in (2016, 2017, 2018) for m in range(1, 13)]


def _prices(spark, closes):
    rows = [(t, c, c, c, c, c, 1, d) for t, series in closes.items() for d, c in zip(MONTHS, series) if c is not None]
    return spark.createDataFrame(rows, schemas.PRICES)


def test_equal_means_keep_the_state(spark):
    closes = {"A": [1.0, 1.0, 1.0, 5.0, 5.0, 5.0, 5.0, 1.0, 1.0, 1.0, 1.0, 5.0]}
    found = signals.moving_average_crossovers(_prices(spark, closes), short=1, long=3).orderBy("date").collect()
    assert [(r.date, r.signal) for r in found] == [(MONTHS[7], "death"), (MONTHS[11], "golden")]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_publisher_delays(spark, request, folder):
    root = request.getfixturevalue(folder)
    delays = run_duckdb(f"""
        WITH u AS (SELECT * FROM bar_updates QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY received_at) = 1),
        p AS (SELECT DISTINCT update_id, publisher FROM read_parquet('{root}/update_publishers.parquet'))
        SELECT publisher, (epoch_us(published_at) // 3600000000) % 24 AS hour,
               list((epoch_us(received_at) - epoch_us(published_at)) / 1e6) AS delays
        FROM u JOIN p USING (update_id) GROUP BY ALL""", root)
    expected = {(r.publisher, r.hour): np.sort(r.delays) for r in delays.itertuples()}
    found = {(r.publisher, r.hour): r for r in queries.feed_publisher_lag(spark, root).collect()}
    assert found.keys() == expected.keys() and found
    for key, row in found.items():
        values, n = expected[key], len(expected[key])
        assert (row.updates, row.min_delay, row.max_delay) == (n, values[0], values[-1])
        assert math.isclose(row.mean_delay, values.mean(), rel_tol=1e-9, abs_tol=1e-9)
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            first, last = np.searchsorted(values, value, "left") + 1, np.searchsorted(values, value, "right")
            rank = math.ceil(round(q * n, 9))
            assert first <= last and first - 0.001 * n <= rank <= last + 0.001 * n
