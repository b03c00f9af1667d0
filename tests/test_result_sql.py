"""Every batch query against its DuckDB result SQL, on two table folders."""

from __future__ import annotations

import pytest

from tests.compare import SQL_DIR, assert_same, result_sql, run_duckdb
from tickwise import queries

# Queries whose SQL states an ordered result.
ORDERED = {"top_growth", "top_decline", "preview_prices"}
BATCH = sorted(p.stem for p in SQL_DIR.glob("*.sql") if hasattr(queries, p.stem))


@pytest.mark.parametrize("name", BATCH)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_result_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    result = getattr(queries, name)(spark, root)
    expected = run_duckdb(result_sql(name), root)
    assert_same(result, expected, ordered=name in ORDERED)
