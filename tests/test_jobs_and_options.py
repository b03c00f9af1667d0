"""Command-line jobs, publishing, single-company checks and report options."""

from __future__ import annotations

import os
import tempfile

from tests.compare import run_duckdb
from tickwise import jobs, queries
from tickwise.plans import growth, sectors
from tickwise.sources.tables import read_table, table_path


def _part_lines(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name)) as fh:
                out += fh.read().splitlines()
    return out


def test_top_growth_job_writes_report_and_conflicts(spark, sf001):
    out = tempfile.mkdtemp(prefix="tickwise-job-")
    jobs.run_top_growth(spark, table_path(sf001, "daily_prices"), out)
    lines = _part_lines(f"{out}/report")
    ranked = queries.growth_report_lines(spark, sf001).orderBy("rank").collect()
    expected = [r["line"] for r in ranked]
    assert lines == expected
    conflicts = _part_lines(f"{out}/conflicting_keys")
    n = run_duckdb("""SELECT count(*) AS n FROM (SELECT ticker, date FROM daily_prices
                      GROUP BY ALL HAVING count(DISTINCT (open, close, adj_close, low, high,
                      volume)) > 1)""", sf001).n.iloc[0]
    assert len(conflicts) == n


def test_sector_trend_job_is_ordered(spark, sf001):
    out = tempfile.mkdtemp(prefix="tickwise-job-")
    jobs.main(["sector-trend", "--prices", table_path(sf001, "daily_prices"),
               "--listings", table_path(sf001, "listings"), "--out", out])
    lines = _part_lines(f"{out}/report")
    keys = [(ln.split("\t")[0], int(ln.split("\t")[1])) for ln in lines]
    assert keys == sorted(keys) and len(lines) == queries.sector_trend(spark, sf001).count()


def test_sector_trend_agrees_with_unrounded_change(spark, sf001):
    prices = read_table(spark, sf001, "daily_prices")
    listings = read_table(spark, sf001, "listings")
    frac = {(r["sector"], r["year"]): r["pct_change"]
            for r in sectors.sector_trend(prices, listings, percent=False, digits=None).collect()}
    change = {(r["sector"], r["year"]): r["change"]
              for r in sectors.sector_yearly_change(prices, listings).collect()}
    for k, v in frac.items():
        assert (v is None and change[k] is None) or abs(v - change[k]) <= 1e-12


def test_growth_fraction_option(spark, sf001):
    prices = read_table(spark, sf001, "daily_prices")
    pct = {r["ticker"]: r["pct_change"] for r in growth.top_growth(prices).collect()}
    frac = {r["ticker"]: r["pct_change"]
            for r in growth.top_growth(prices, percent=False).collect()}
    for t, v in pct.items():
        assert abs(frac[t] * 100 - v) <= 1e-9 * max(1.0, abs(v))


def test_shuffle_sizing_follows_input(spark, sf001):
    from tickwise.session import input_bytes, size_shuffles
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        size = input_bytes(spark, [table_path(sf001, "daily_prices")])
        assert size == os.path.getsize(table_path(sf001, "daily_prices"))
        assert size_shuffles(spark, [table_path(sf001, "daily_prices")], minimum=8) == 8
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_explain_prints_the_plan_without_writing(spark, sf001, capsys):
    out = tempfile.mkdtemp(prefix="tickwise-explain-") + "/never"
    jobs.main(["top-growth", "--prices", table_path(sf001, "daily_prices"), "--out", out,
               "--explain", "--shuffle-partitions", "8"])
    printed = capsys.readouterr().out
    assert "PushedFilters" in printed and "TakeOrderedAndProject" in printed
    assert not os.path.exists(out)


def test_checkpoint_folder_rules():
    import pytest
    from tickwise.session import checkpoint_dir

    class Missing:
        def isDefined(self):
            return False

    class Stub:
        # Stand-ins for a session's conf and context; no cluster is involved.
        def __init__(self, master, configured):
            self.conf = type("Conf", (), {"get": lambda _, k, d=None: configured})()
            core = type("Core", (), {"getCheckpointDir": lambda _: Missing()})()
            jsc = type("Jsc", (), {"sc": lambda _: core})()
            self.sparkContext = type("Ctx", (), {"master": master, "_jsc": jsc})()

    assert checkpoint_dir(Stub("yarn", "hdfs:///shared/ckpt/")) == "hdfs:///shared/ckpt"
    with pytest.raises(RuntimeError):
        checkpoint_dir(Stub("yarn", None))
