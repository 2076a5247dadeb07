"""Every job with a DuckDB statement returns the same rows as DuckDB."""

import pytest

from keytrail import duckdb_sql, jobs

from .compare import assert_same, duck

NAMES = sorted(n for n in duckdb_sql.available() if hasattr(jobs, n))


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb(spark, sf_mid, name):
    expected = duck(sf_mid, duckdb_sql.statement(name))
    assert_same(getattr(jobs, name)(spark, sf_mid), expected)


@pytest.mark.parametrize("name", [n for n in NAMES if n in {
    "segment_ids", "burst_runs", "pause_features", "production_bursts", "revision_bursts", "event_counts",
    "numeric_profile", "distinct_counts", "burst_table", "segment_table",
}])
def test_matches_duckdb_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    expected = duck(odd, duckdb_sql.statement(name))
    assert_same(getattr(jobs, name)(spark, odd), expected)
