"""Property tests of the core primitives against brute force on small,
generated tables (made up for the tests) full of copies, restatements and
NULLs."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings, strategies as st

from tickwise import schemas
from tickwise.operators.cleaning import clean_prices
from tickwise.operators.merge import upsert_history

DATES = [dt.date(2018, 7, 2), dt.date(2018, 7, 3)]
VALUE = st.sampled_from([None, 0.0, 1.0, 2.5])
VOLUME = st.sampled_from([None, 0, 10])
ROW = st.tuples(st.sampled_from(["A", "B"]), VALUE, VALUE, VALUE, VALUE, VALUE, VOLUME,
                st.sampled_from(DATES))
ROWS = st.lists(ROW, max_size=12)


def _expected_clean(rows):
    by_key = {}
    for r in rows:
        by_key.setdefault((r[0], r[7]), set()).add(r)
    return [next(iter(v)) for v in by_key.values() if len(v) == 1]


def _key(r):
    return tuple((x is None, str(x)) for x in r)


@settings(max_examples=25, deadline=None)
@given(rows=ROWS)
def test_clean_prices_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, schemas.PRICES)
    got = sorted((tuple(r) for r in clean_prices(df).collect()), key=_key)
    assert got == sorted(_expected_clean(rows), key=_key)


@settings(max_examples=25, deadline=None)
@given(history=ROWS, incoming=ROWS)
def test_upsert_matches_brute_force(spark, history, incoming):
    latest = {}
    for r in incoming:
        latest[(r[0], r[7])] = r
    new_rows = list(latest.values())
    expected = {(r[0], r[7]): r for r in _expected_clean(history)}
    expected.update({(r[0], r[7]): r for r in new_rows})
    got = upsert_history(spark.createDataFrame(history, schemas.PRICES),
                         spark.createDataFrame(new_rows, schemas.PRICES)).collect()
    assert sorted((tuple(r) for r in got), key=_key) == sorted(expected.values(), key=_key)


COMPANY = st.tuples(st.sampled_from(["n1", "n2", "n3", "n4", "n5"]),
                    st.sampled_from(["s1", "s2", "s3"]),
                    st.integers(-1, 1), st.integers(-1, 1), st.integers(0, 1))


@settings(max_examples=8, deadline=None)
@given(values=st.dictionaries(st.sampled_from(["a", "b", "c"]),
                              st.lists(st.integers(-5, 5), min_size=1, max_size=30),
                              min_size=1),
       most=st.integers(1, 9))
def test_exact_quantiles_match_numpy(spark, values, most):
    import numpy as np
    from tickwise.operators.profile import exact_quantiles
    rows = [(m, float(v)) for m, vs in values.items() for v in vs]
    df = spark.createDataFrame(rows, "m string, value double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {(r["m"], r["q"]): r["value"]
           for r in exact_quantiles(df, "m", probs, most=most).collect()}
    for m, vs in values.items():
        for q in probs:
            assert abs(got[(m, q)] - float(np.percentile(vs, q * 100))) < 1e-9


HEADER = "ticker,open,close,adj_close,low,high,volume,date"
TICKERS = st.sampled_from(["AAA", "", " BB ", "C.D"])
NUMBERS = st.sampled_from(["1", "-2.5", "1e3", "1.", ".5", "+4.25E-2", "zz", "N/A", "1.2.3",
                           "-", "", " 3 ", "7.125"])
VOLUMES = st.sampled_from(["10", "-5", "+7", "9223372036854775807", "9223372036854775808",
                           "1.5", "", " 42"])
DATES_TXT = st.sampled_from(["2018-07-16", "2018-02-30", "2018-13-40", "07/20/2018",
                             "2020-02-29", "2019-02-29", " 2018-07-17 ", "2018-7-16"])


@st.composite
def delivered_line(draw):
    fields = [draw(TICKERS), *[draw(NUMBERS) for _ in range(5)], draw(VOLUMES), draw(DATES_TXT)]
    kind = draw(st.sampled_from(["ok", "short", "long", "header", "blank"]))
    if kind == "short":
        fields = fields[:draw(st.integers(1, 7))]
    elif kind == "long":
        fields = fields + ["x"]
    text = ",".join(fields)
    if kind == "header":
        text = draw(st.sampled_from([HEADER, " " + HEADER + " "]))
    elif kind == "blank":
        text = draw(st.sampled_from(["", "   "]))
    return text + draw(st.sampled_from(["", "\r", "\r\r"]))


def _python_reason(line):
    import re
    text = line[:-1] if line.endswith("\r") else line
    if text.strip(" ") == HEADER:
        return "header"
    if text.strip(" ") == "":
        return "empty"
    f = [x.strip(" ") for x in text.split(",")]
    if len(f) != 8:
        return "field_count"
    if f[0] == "":
        return "bad_ticker"
    number = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    if not all(re.fullmatch(number, x) for x in f[1:6]):
        return "bad_number"
    if not re.fullmatch(r"[+-]?[0-9]+", f[6]) or not -2 ** 63 <= int(f[6]) < 2 ** 63:
        return "bad_number"
    try:
        dt.datetime.strptime(f[7], "%Y-%m-%d")
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", f[7]):
            return "bad_date"
    except ValueError:
        return "bad_date"
    return None


@settings(max_examples=10, deadline=None)
@given(lines=st.lists(delivered_line(), min_size=1, max_size=25))
def test_line_validation_matches_python_rules(spark, lines):
    from tickwise.operators.ingest import parse_price_lines, rejected_price_lines
    df = spark.createDataFrame([("f.csv", i + 1, t) for i, t in enumerate(lines)],
                               "file string, line_no long, line string")
    valid = {r["line_no"] for r in parse_price_lines(df).collect()}
    bad = {r["line_no"]: r["reason"] for r in rejected_price_lines(df).collect()}
    for i, t in enumerate(lines, start=1):
        reason = _python_reason(t)
        if reason == "header":
            assert i not in valid and i not in bad
        elif reason is None:
            assert i in valid and i not in bad, t
        else:
            assert bad.get(i) == reason, (t, bad.get(i), reason)


TREND_ROW = st.tuples(st.sampled_from(["T1", "T2", "T3"]),
                      st.sampled_from([dt.date(2017, 1, 3), dt.date(2017, 6, 1),
                                       dt.date(2017, 12, 29), dt.date(2018, 3, 1)]),
                      st.sampled_from([1.0, 2.5, 4.0, 0.0]),
                      st.sampled_from([None, 5, 100]))


@settings(max_examples=10, deadline=None)
@given(rows=st.lists(TREND_ROW, min_size=1, max_size=14, unique_by=lambda r: (r[0], r[1])))
def test_group_trend_matches_brute_force(spark, rows):
    from decimal import ROUND_HALF_UP, Decimal
    from tickwise.operators.endpoints import group_trend
    sector = {"T1": "S1", "T2": "S1", "T3": "S2"}
    df = spark.createDataFrame([(t, d, c, v, sector[t]) for t, d, c, v in rows],
                               "ticker string, date date, close double, volume long, g string")
    got = {(r["g"], r["year"]): r for r in group_trend(df, "g").collect()}
    expected = {}
    for g, year in {(sector[t], d.year) for t, d, _, _ in rows}:
        sub = [r for r in rows if sector[r[0]] == g and r[1].year == year]
        vols = [r[3] for r in sub if r[3] is not None]
        first = sum(min((r for r in sub if r[0] == t), key=lambda r: r[1])[2]
                    for t in {r[0] for r in sub})
        last = sum(max((r for r in sub if r[0] == t), key=lambda r: r[1])[2]
                   for t in {r[0] for r in sub})
        pct = None if first == 0 else float(
            Decimal(repr((last - first) / first * 100)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        days = {r[1] for r in sub}
        daily = [sum(r[2] for r in sub if r[1] == d) for d in days]
        expected[(g, year)] = (sum(vols) if vols else None, pct, sum(daily) / len(daily))
    assert set(got) == set(expected)
    for k, (vol, pct, avg) in expected.items():
        r = got[k]
        assert r["total_volume"] == vol
        assert (r["pct_change"] is None and pct is None) or abs(r["pct_change"] - pct) < 1e-9
        assert abs(r["avg_daily_close"] - avg) < 1e-9
