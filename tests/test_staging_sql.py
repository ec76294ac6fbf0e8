"""Staging sinks and missing lake days compared with their reference SQL run by DuckDB."""

import os

import duckdb
import pytest

from pricevault.plans import feed_queries as fq

CASES = [
    (fq.sink_staging_append, fq.STAGED_RATES_AS_TEXT_SQL),
    (fq.upsert_staged_rates, fq.LAST_STAGED_RATE_SQL),
    (fq.sink_upsert, fq.LAST_STAGED_METAL_SQL),
    (fq.sink_insert_if_absent, fq.FIRST_STAGED_RATE_SQL),
    (fq.join_missing_days, fq.MISSING_DAYS_SQL),
]


def _duck(folder, sql):
    con = duckdb.connect()
    for table in ("rate_staging", "metal_staging", "lake_files"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con.execute(sql).fetchall()


def _key(row):
    return tuple("\0" if v is None else str(v) for v in row)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, query, sql):
    path = os.path.normpath(os.path.join(data_root, folder))
    if not os.path.isdir(path):
        pytest.skip(f"no table set {path}")
    got = sorted(_key(r) for r in query(spark, path).collect())
    want = sorted(_key(r) for r in _duck(path, sql))
    assert got == want


def test_upsert_in_batches_equals_one_batch(spark, small):
    one = sorted(_key(r) for r in fq.sink_upsert(spark, small).collect())
    three = sorted(_key(r) for r in fq.sink_upsert(spark, small, batches=3).collect())
    assert one == three


def test_insert_if_absent_in_batches_equals_one_load(spark, small):
    one = sorted(_key(r) for r in fq.sink_insert_if_absent(spark, small).collect())
    three = sorted(_key(r) for r in fq.sink_insert_if_absent(spark, small, batches=3).collect())
    assert one == three
