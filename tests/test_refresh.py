"""Deliveries merged into the year-partitioned history, and the figures they change."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from tickwise import jobs, queries, schemas
from tickwise.sources.partitioned import partition_by_year


def _bar(ticker, year, close):
    return (ticker, close, close, close, close, close, 1, dt.date(year, 5, 2))


def test_merge_jobs_leave_other_years_untouched(spark, tmp_path):
    history, lines = str(tmp_path / "history"), tmp_path / "lines"
    partition_by_year(spark.createDataFrame([_bar("A", 2016, 1.0), _bar("A", 2017, 2.0)], schemas.PRICES), history)
    untouched = sorted(p.name for p in Path(history, "year=2016").glob("*.parquet"))
    lines.mkdir()
    (lines / "day.csv").write_text("A,5,5,5,5,5,1,2017-05-02\nA,broken\n")  # made-up delivery
    jobs.run_merge_lines(spark, history, str(lines), str(tmp_path / "out"))
    assert {(r.year, r.close) for r in spark.read.parquet(history).collect()} == {(2016, 1.0), (2017, 5.0)}
    assert sorted(p.name for p in Path(history, "year=2016").glob("*.parquet")) == untouched
    assert spark.read.parquet(str(tmp_path / "out/delivery/quarantine")).count() == 1
