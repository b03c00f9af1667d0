"""Text report lines against an independent Python rendering."""

from __future__ import annotations

import numpy as np

from tickwise import queries


def _plain(v):
    if v is None or v != v:
        return ""
    return np.format_float_positional(v, unique=True, trim="0")


def test_growth_report_lines_render_top_growth(spark, sf001):
    report = queries.top_growth(spark, sf001).collect()
    lines = queries.growth_report_lines(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in lines] == list(range(1, len(report) + 1))
    for r, line in zip(report, lines):
        pct = "" if r["pct_change"] is None else _plain(r["pct_change"]) + "%"
        expected = "\t".join([r["ticker"], pct, _plain(r["min_low"]), _plain(r["max_high"]),
                              _plain(r["avg_volume"])])
        assert line["line"] == expected
        # Plain notation: no exponent, a digit after the point, reads back exactly.
        for field in line["line"].split("\t")[2:]:
            assert "e" not in field.lower() and "." in field
            assert float(field) in (r["min_low"], r["max_high"], r["avg_volume"])


def test_plain_number_formats(spark):
    from tickwise.functions.formatting import plain_number
    values = [5.0, 31.25, 26220750.07, 1e22, 1.5e-7, -0.1, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(plain_number("v")).collect()]
    assert got == ["5.0", "31.25", "26220750.07", "10000000000000000000000.0",
                   "0.00000015", "-0.1", None]
