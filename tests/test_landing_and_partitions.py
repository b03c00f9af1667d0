"""Landed files, leftovers of stopped streams, dirty CSV input and year partitions."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import tempfile

import pytest

from tickwise import jobs
from tickwise.operators.ingest import parse_price_lines
from tickwise.plans import sectors
from tickwise.schemas import PRICE_CSV_HEADER
from tickwise.sources.partitioned import partition_by_year
from tickwise.sources.tables import read_table
from tickwise.streaming.lines import start_price_line_ingest

# Made-up delivered lines.
GOOD = "AAA,1.0,2.0,2.0,0.5,2.5,100,2018-07-16"


def write(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as file:
        file.write("\n".join(lines) + "\n")


@pytest.mark.parametrize("field", [1, 6, 7])
def test_a_carriage_return_inside_a_field_is_no_number(spark, field):
    parts = GOOD.split(",")
    parts[field] += "\r"
    lines = spark.createDataFrame([("f", 1, ",".join(parts) + " ")], "file string, line_no long, line string")
    assert parse_price_lines(lines).count() == 0


def test_files_in_subfolders_are_ingested_once(spark):
    folder = tempfile.mkdtemp(prefix="tickwise-landing-")
    write(folder, "in/a.csv", [PRICE_CSV_HEADER, GOOD])
    write(folder, "in/late/more/b.csv", [GOOD.replace("AAA", "BBB")])
    for _ in range(2):
        start_price_line_ingest(spark, f"{folder}/in", f"{folder}/valid", f"{folder}/bad", f"{folder}/checkpoint",
                                prefix=f"{folder}/in").awaitTermination()
    got = spark.read.parquet(f"{folder}/valid")
    assert sorted((r["file"], r["ticker"]) for r in got.collect()) == [("a.csv", "AAA"), ("late/more/b.csv", "BBB")]


def test_a_second_stream_adds_to_the_sink_of_the_first(spark):
    folder = tempfile.mkdtemp(prefix="tickwise-two-streams-")
    for name in ("first", "second"):
        write(folder, f"{name}/in/day.csv", [f"{name},1,1,1,1,1,10,2018-01-05"])
        start_price_line_ingest(spark, f"{folder}/{name}/in", f"{folder}/valid", f"{folder}/bad",
                                f"{folder}/{name}/checkpoint").awaitTermination()
    assert sorted(r["ticker"] for r in spark.read.parquet(f"{folder}/valid").collect()) == ["first", "second"]


def test_a_report_runs_over_dirty_csv_files(spark):
    folder = tempfile.mkdtemp(prefix="tickwise-dirty-")
    write(folder, "csv/one.csv", [PRICE_CSV_HEADER, "AAA,1,1,1,1,1,10,1998-01-05", "AAA,broken", PRICE_CSV_HEADER])
    write(folder, "csv/two.csv", ["AAA,1,3,3,1,3,10,2018-01-05", "AAA,zz,3,3,1,3,10,2018-01-08"])
    jobs.run_top_growth(spark, f"{folder}/csv", f"{folder}/out")
    rows = [r["value"] for r in spark.read.text(f"{folder}/out/rows").collect()]
    assert len(rows) == 1 and "AAA" in rows[0] and "%" not in rows[0]
