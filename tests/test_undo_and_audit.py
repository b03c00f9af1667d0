"""Deliveries taken back out of the history, stored yearly figures and the audit of delivered files.

All bars and lines are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tickwise import schemas
from tickwise.operators.cleaning import clean_prices
from tickwise.plans import delivery, figures, refresh
from tickwise.sources.partitioned import partition_by_year


def _bar(ticker, date, close):
    return (ticker, close, close, close, close, close, 1, dt.date.fromisoformat(date))


def _lines(spark, files):
    return spark.createDataFrame([(file, number, line) for file, lines in files.items()
                                  for number, line in enumerate(lines, 1)], schemas.PRICE_LINES)


def _line(ticker, date, close):
    return f"{ticker},{close},{close},{close},{close},{close},1,{date}"


def _closes(spark, history):
    return {(r.ticker, str(r.date)): r.close for r in spark.read.parquet(history).collect()}


def test_stored_yearly_figures_follow_every_merge(spark, tmp_path):
    history = str(tmp_path / "history")
    partition_by_year(spark.createDataFrame([_bar("A", "2016-01-04", 1.0), _bar("A", "2016-12-30", 2.0),
                                             _bar("B", "2016-12-30", 4.0), _bar("B", "2017-03-01", 5.0)],
                                            schemas.PRICES), history)

    def same_as_anew():
        stored = figures.stored_ticker_years(spark, history)
        anew = figures.ticker_years(clean_prices(spark.read.parquet(history))).select(stored.columns)
        assert sorted(map(str, stored.collect())) == sorted(map(str, anew.collect()))
        return stored

    first = same_as_anew()
    report = figures.group_years(first.selectExpr("*", "'all' AS market"), "market")
    assert {tuple(r) for r in report.collect()} == {("all", 2016, 3, 20.0, 3.5), ("all", 2017, 1, 0.0, 5.0)}
    untouched = {p.name for p in (tmp_path / "history/_ticker_years/year=2016").glob("*.parquet")}
    refresh.merge_into_history(spark, history, spark.createDataFrame(
        [_bar("B", "2017-03-02", 6.0), _bar("C", "2018-03-01", 7.0)], schemas.PRICES))
    same_as_anew()
    assert {p.name for p in (tmp_path / "history/_ticker_years/year=2016").glob("*.parquet")} == untouched
    gone = spark.createDataFrame([(*_bar("C", "2018-03-01", 7.0), False)], schemas.PRICES.simpleString()[7:-1] + ",held:boolean")
    refresh.replace_in_history(spark, history, gone)
    assert same_as_anew().where("ticker = 'C'").isEmpty()


def test_audit_of_delivered_files(spark):
    lines = {"a.csv": [schemas.PRICE_CSV_HEADER, _line("A", "2017-05-02", 5), _line("A", "2017-05-02", 6),
                       _line("X", "2017-05-03", 6), "", "A,1", "B,2"],
             "b.csv": [_line("A", "2017-05-02", 5), "A,1"], "c.csv": [_line("A", "2017-05-02", 5), "A,1"],
             "d.csv": ["A,1", _line("A", "2017-05-02", 5)], "e.csv": [""]}
    prices = spark.createDataFrame([_bar("A", "2017-05-02", 1.0)] * 2, schemas.PRICES)
    listings = spark.createDataFrame([("A", "N", "a", "s", "i")] * 2, schemas.LISTINGS)
    got = {r.file: (*r[1:5], [tuple(x) for x in r.reasons], *r[6:])
           for r in delivery.delivery_audit(_lines(spark, lines), prices, listings).collect()}
    assert got == {"a.csv": (7, 1, 3, 3, [("empty", 1), ("field_count", 2)], 1, 1, 1, None),
                   "b.csv": (2, 0, 1, 1, [("field_count", 1)], 0, 0, 1, None),
                   "c.csv": (2, 0, 1, 1, [("field_count", 1)], 0, 0, 1, "b.csv"),
                   "d.csv": (2, 0, 1, 1, [("field_count", 1)], 0, 0, 1, None),
                   "e.csv": (1, 0, 0, 1, [("empty", 1)], 0, 0, 0, None)}
