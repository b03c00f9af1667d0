"""The streaming command line over a landing folder, stopped and restarted."""

from __future__ import annotations

import tempfile

from tests.compare import assert_same, result_sql, run_duckdb
from tickwise.sources.tables import read_table, table_path
from tickwise.streaming.__main__ import main


def test_merge_feed_command_seeds_and_merges(spark, sf001):
    work = tempfile.mkdtemp(prefix="tickwise-stream-cli-")
    read_table(spark, sf001, "bar_updates").coalesce(1).write.parquet(f"{work}/landing")
    main(["merge-feed", "--landing", f"{work}/landing", "--history", f"{work}/history",
          "--checkpoint", f"{work}/ckpt", "--seed", table_path(sf001, "daily_prices"),
          "--granularity", "month"])
    got = spark.read.parquet(f"{work}/history").select(
        "ticker", "open", "close", "adj_close", "low", "high", "volume", "date")
    assert_same(got, run_duckdb(result_sql("merge_bar_updates"), sf001))


def test_ingest_lines_command_processes_each_file_once(spark):
    import os
    work = tempfile.mkdtemp(prefix="tickwise-stream-cli-")
    landing = f"{work}/landing"
    os.makedirs(landing)
    # Made-up delivered files: a good line, a bad one, and later a retried copy.
    with open(f"{landing}/px_1.csv", "w", newline="") as fh:
        fh.write("ticker,open,close,adj_close,low,high,volume,date\r\n"
                 "AAA,1,2,2,1,3,10,2018-07-16\r\nBBB,1,zz,2,1,3,10,2018-07-16\r\n")
    args = ["ingest-lines", "--landing", landing, "--sink", f"{work}/valid",
            "--quarantine", f"{work}/bad", "--checkpoint", f"{work}/ckpt"]
    main(args)
    with open(f"{landing}/px_1.csv.retry", "w", newline="") as fh:
        fh.write("ticker,open,close,adj_close,low,high,volume,date\nAAA,1,2,2,1,3,10,2018-07-16\n")
    main(args)
    main(args)
    valid = sorted((r["file"], r["line_no"], r["ticker"], r["close"])
                   for r in spark.read.parquet(f"{work}/valid").collect())
    bad = sorted((r["file"], r["line_no"], r["reason"])
                 for r in spark.read.parquet(f"{work}/bad").collect())
    assert valid == [("px_1.csv", 2, "AAA", 2.0), ("px_1.csv.retry", 2, "AAA", 2.0)]
    assert bad == [("px_1.csv", 3, "bad_number")]
