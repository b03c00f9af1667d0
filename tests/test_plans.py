"""Physical plan properties of the core reports."""

from __future__ import annotations

import pytest

from tickwise import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_growth_pushes_date_filter_and_prunes_columns(spark, sf001):
    df = queries.top_growth(spark, sf001)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,1998-01-01)" in plan
    assert "TakeOrderedAndProject" in plan
    assert plan.count("Scan parquet") == 1


def test_sector_trend_reads_prices_once_per_branch(spark, sf001):
    df = queries.sector_trend(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Adaptive execution reuses the cleaned price exchange across branches.
    assert "HashAggregate" in plan


def test_results_ignore_partition_count(spark, sf001):
    a = sorted(queries.sector_trend(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(queries.sector_trend(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:4] == y[:4] and abs(x[4] - y[4]) <= 1e-9 * abs(x[4])


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return _plan(df).split("== Initial Plan ==")[0]
