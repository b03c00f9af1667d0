"""Catalog tables that are replaced as a whole, and the reports built on them."""

from __future__ import annotations

import datetime as dt

import pytest
from tickwise.schemas import PRICE_CSV_HEADER
from tickwise.sources import tables


def values(df) -> list:
    return sorted(r[0] for r in df.collect())


def test_readers_see_the_old_rows_or_the_new_ones(spark, tmp_path):
    root = str(tmp_path)
    tables.load_table(spark, spark.range(3), "loaded_ids", root)
    reader = spark.table("loaded_ids")
    first = tables.table_version(spark, "loaded_ids")

    def fail(batches):
        yield from batches
        raise RuntimeError("made up: the load stops half way")

    with pytest.raises(Exception, match="half way"):
        tables.load_table(spark, spark.range(9).mapInArrow(fail, "id long"), "loaded_ids", root)
    assert values(spark.table("loaded_ids")) == [0, 1, 2]
    tables.load_table(spark, spark.range(5, 7), "loaded_ids", root)
    assert tables.table_version(spark, "loaded_ids") != first
    assert values(spark.table("loaded_ids")) == [5, 6] and values(reader) == [0, 1, 2]
    tables.drop_tables(spark, ["loaded_ids"])
    assert not spark.catalog.tableExists("loaded_ids")


def test_results_are_built_once_for_each_state_of_their_inputs(spark, tmp_path):
    root, built = str(tmp_path), []
    tables.load_table(spark, spark.range(4), "input_ids", root)

    def double():
        built.append(1)
        return spark.table("input_ids").selectExpr("id * 2 AS id")

    for _ in range(3):
        assert values(tables.materialize_table(spark, double, "doubled_ids", root, ["input_ids"])) == [0, 2, 4, 6]
    assert len(built) == 1
    tables.load_table(spark, spark.range(10, 11), "input_ids", root)
    assert values(tables.materialize_table(spark, double, "doubled_ids", root, ["input_ids"])) == [20]
    assert len(built) == 2
    with pytest.raises(ValueError, match="absent_ids"):
        tables.materialize_table(spark, double, "doubled_ids", root, ["absent_ids"])
    tables.drop_tables(spark, ["input_ids", "doubled_ids"])


def delivered(spark, rows: list[str]):
    # Made-up delivered lines, two of them bad.
    lines = [PRICE_CSV_HEADER, "AAA,zz,1,1,1,1,1,2018-01-02", "", *rows]
    return spark.createDataFrame([("f.csv", i, line) for i, line in enumerate(lines, 1)],
                                 "file string, line_no long, line string")
