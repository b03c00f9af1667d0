"""Delivered-line parsing on hand-made lines; write/read round trips."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tickwise.operators.cleaning import clean_listings
from tickwise.operators.ingest import parse_price_lines, rejected_price_lines
from tickwise.sources import partitioned, reports, tables
from tickwise.schemas import PRICE_COLUMNS

# Made-up delivered lines covering each rule (not real market data).
LINES = [
    ("a.csv", 1, "ticker,open,close,adj_close,low,high,volume,date"),
    ("a.csv", 2, "AAA,1.5,2,2.0,1,2.5,100,2018-07-16"),
    ("a.csv", 3, " BBB , 1e1 ,+2.,.5,-1,3,9999999999,2018-07-17\r"),
    ("a.csv", 4, "  ticker,open,close,adj_close,low,high,volume,date  "),
    ("a.csv", 5, ""),
    ("a.csv", 6, "   \r"),
    ("a.csv", 7, "CCC,1,2,3,4,5,6"),
    ("a.csv", 8, "CCC,1,2,3,4,5,6,2018-07-16,"),
    ("a.csv", 9, ",1,2,3,4,5,6,2018-07-16"),
    ("a.csv", 10, "DDD,zz,2,3,4,5,6,2018-07-16"),
    ("a.csv", 11, "DDD,1.2.3,2,3,4,5,6,2018-07-16"),
    ("a.csv", 12, "DDD,1,2,3,4,5,1.5,2018-07-16"),
    ("a.csv", 13, "DDD,1,2,3,4,5,99999999999999999999,2018-07-16"),
    ("a.csv", 14, "DDD,1,2,3,4,5,,2018-07-16"),
    ("a.csv", 15, "EEE,1,2,3,4,5,6,2018-02-30"),
    ("a.csv", 16, "EEE,1,2,3,4,5,6,07/20/2018"),
    ("a.csv", 17, "EEE,1,2,3,4,5,6,2018-13-40"),
    ("a.csv", 18, "FFF,1,2,3,4,5,6,2018-07-16\r\r"),
    ("a.csv.retry", 2, "AAA,1.5,2,2.0,1,2.5,100,2018-07-16"),
    ("a.csv", 19, "GGG,-,2,3,4,5,6,2018-07-16"),
    ("a.csv", 20, "GGG,N/A,2,3,4,5,6,2018-07-16"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "file string, line_no long, line string")


def test_valid_lines(lines):
    got = {(r["file"], r["line_no"]): r for r in parse_price_lines(lines).collect()}
    assert set(got) == {("a.csv", 2), ("a.csv", 3), ("a.csv.retry", 2)}
    b = got[("a.csv", 3)]
    assert (b["ticker"], b["open"], b["close"], b["adj_close"], b["low"], b["high"],
            b["volume"], b["date"]) == ("BBB", 10.0, 2.0, 0.5, -1.0, 3.0, 9999999999,
                                        dt.date(2018, 7, 17))


def test_rejected_lines_and_reasons(lines):
    got = {r["line_no"]: r["reason"] for r in rejected_price_lines(lines).collect()
           if r["file"] == "a.csv"}
    assert got == {5: "empty", 6: "empty", 7: "field_count", 8: "field_count",
                   9: "bad_ticker", 10: "bad_number", 11: "bad_number", 12: "bad_number",
                   13: "bad_number", 14: "bad_number", 15: "bad_date", 16: "bad_date",
                   17: "bad_date", 18: "bad_date", 19: "bad_number", 20: "bad_number"}


def test_every_non_header_line_lands_once(lines):
    valid = {(r[0], r[1]) for r in parse_price_lines(lines).select("file", "line_no").collect()}
    bad = {(r[0], r[1]) for r in rejected_price_lines(lines).select("file", "line_no").collect()}
    assert not valid & bad
    assert len(valid | bad) == len(LINES) - 2


def test_listings_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="tickwise-csv-")
    path = os.path.join(folder, "listings.csv")
    # Made-up listing rows with quoted commas, doubled quotes and the N/A marker.
    with open(path, "w") as fh:
        fh.write("ticker,exchange,name,sector,industry\n")
        fh.write('AAA,NYSE,"ACME, INC.",TECHNOLOGY,N/A\n')
        fh.write('BBB,NASDAQ,"THE ""BEST"" CO &amp; SONS",N/A,Water\n')
        fh.write('N/A,NYSE,N/A,ENERGY,Oil\n')
    got = {r["ticker"]: r for r in tables.read_listings_csv(spark, path).collect()}
    assert got["AAA"]["name"] == "ACME, INC." and got["AAA"]["industry"] == "N/A"
    assert got["BBB"]["name"] == 'THE "BEST" CO &amp; SONS'
    assert (got["N/A"]["ticker"], got["N/A"]["name"]) == ("N/A", "N/A")
    clean = {r["ticker"]: r for r in clean_listings(tables.read_listings_csv(spark, path)).collect()}
    assert clean["AAA"]["industry"] is None and clean["BBB"]["sector"] is None and clean["N/A"]["name"] == "N/A"


def test_tsv_and_single_file_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="tickwise-tsv-")
    df = spark.createDataFrame([("b", 2, None), ("a", 1, 1.5), ("c", 3, 26220750.07)],
                               "k string, n int, x double")
    reports.write_tsv(df, f"{folder}/tsv")
    back = spark.read.option("sep", "\t").schema("k string, n int, x double").csv(f"{folder}/tsv")
    assert sorted(back.collect()) == sorted(df.collect())
    reports.write_single_file(df, f"{folder}/one", order=["k"])
    parts = [p for p in os.listdir(f"{folder}/one") if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(folder, "one", parts[0])) as fh:
        assert fh.read().splitlines() == ["a\t1\t1.5", "b\t2\t", "c\t3\t26220750.07"]


def test_year_partitions_and_pruning(spark, sf001):
    folder = tempfile.mkdtemp(prefix="tickwise-years-")
    prices = tables.read_table(spark, sf001, "daily_prices")
    partitioned.partition_by_year(prices, folder, 1998, table="prices_by_year_test")
    years = sorted(int(p.split("=")[1]) for p in os.listdir(folder) if p.startswith("year="))
    assert years[0] >= 1998
    sub = partitioned.read_year_range(spark, folder, 2016, 2018)
    plan = sub._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan
    # Overwriting with one year's rows keeps the other years.
    before = spark.read.parquet(folder).count()
    partitioned.partition_by_year(prices.where(F.year("date") == 2017), folder, 1998)
    assert spark.read.parquet(folder).count() == before
    assert spark.table("prices_by_year_test").count() == before
    assert spark.read.parquet(folder).columns[:8] == PRICE_COLUMNS


def test_catalog_helpers_never_drop_managed_data(spark):
    folder = tempfile.mkdtemp(prefix="tickwise-cat-")
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    df.write.mode("overwrite").parquet(f"{folder}/t")
    tables.external_table(spark, "ext_test_table", f"{folder}/t")
    tables.register_view(df, "view_test")
    assert spark.table("ext_test_table").count() == 1
    tables.drop_tables(spark, ["ext_test_table", "view_test"])
    assert not spark.catalog.tableExists("ext_test_table")
    assert not spark.catalog.tableExists("view_test")
    assert spark.read.parquet(f"{folder}/t").count() == 1


def test_delivered_files_read_as_numbered_lines(spark):
    from tickwise.jobs import run_ingest_lines
    from tickwise.sources.lines import read_delivered_lines
    folder = tempfile.mkdtemp(prefix="tickwise-files-")
    os.makedirs(f"{folder}/eod")
    # Made-up delivered files: one with CRLF endings, one retried copy without a final newline.
    with open(f"{folder}/eod/px_1.csv", "w", newline="") as fh:
        fh.write("ticker,open,close,adj_close,low,high,volume,date\r\n"
                 "AAA,1,2,3,1,3,10,2018-07-16\r\nBBB,1,zz,3,1,3,10,2018-07-16\r\n")
    with open(f"{folder}/eod/px_1.csv.retry", "w", newline="") as fh:
        fh.write("ticker,open,close,adj_close,low,high,volume,date\nAAA,1,2,3,1,3,10,2018-07-16")
    got = sorted(tuple(r) for r in read_delivered_lines(spark, folder, prefix=folder).collect())
    assert got == [
        ("eod/px_1.csv", 1, "ticker,open,close,adj_close,low,high,volume,date\r"),
        ("eod/px_1.csv", 2, "AAA,1,2,3,1,3,10,2018-07-16\r"),
        ("eod/px_1.csv", 3, "BBB,1,zz,3,1,3,10,2018-07-16\r"),
        ("eod/px_1.csv.retry", 1, "ticker,open,close,adj_close,low,high,volume,date"),
        ("eod/px_1.csv.retry", 2, "AAA,1,2,3,1,3,10,2018-07-16")]
    out = tempfile.mkdtemp(prefix="tickwise-ingest-")
    run_ingest_lines(spark, folder, out)
    valid = spark.read.parquet(f"{out}/prices")
    bad = spark.read.parquet(f"{out}/quarantine")
    assert sorted((r["file"], r["line_no"]) for r in valid.collect()) == \
        [("eod/px_1.csv", 2), ("eod/px_1.csv.retry", 2)]
    assert [(r["line_no"], r["reason"]) for r in bad.collect()] == [(3, "bad_number")]
    # A rerun over the same files gives the same tables.
    run_ingest_lines(spark, folder, out)
    assert spark.read.parquet(f"{out}/prices").count() == 2


def test_line_numbers_across_many_blocks(spark):
    from tickwise.sources.lines import read_delivered_lines
    folder = tempfile.mkdtemp(prefix="tickwise-blocks-")
    # Made-up delivered files, large enough to be split into many small blocks.
    texts = {
        "big.csv": "".join(f"T{i},1,2,3,1,3,{i},2018-07-16\r\n" for i in range(500)) + "\n\nend",
        "small.csv": ("ticker,open,close,adj_close,low,high,volume,date\n\n"
                      "A,1,1,1,1,1,1,2018-07-16\n"),
    }
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write(text)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes",
                                             "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        rows = read_delivered_lines(spark, folder, prefix=folder).collect()
        got = sorted(tuple(r) for r in rows)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    expected = []
    for name, text in texts.items():
        body = text[:-1] if text.endswith("\n") else text
        expected += [(name, i + 1, line) for i, line in enumerate(body.split("\n"))]
    assert got == sorted(expected)
