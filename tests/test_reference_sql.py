"""Jobs compared with their reference SQL run by DuckDB over the same Parquet tables."""

import os

import duckdb
import pytest

from quotestar.operators import transform
from quotestar.plans import audits, jobs

TABLES = ["price_bars", "ticker_universe", "ticker_names", "ticker_sectors"]
CASES = [
    ("distinct_universe", transform.DISTINCT_UNIVERSE_SQL),
    ("resolve_lookups", transform.RESOLVE_LOOKUPS_SQL),
    ("present_tickers", audits.PRESENT_TICKERS_SQL),
    ("lookup_conflicts", audits.LOOKUP_CONFLICTS_SQL),
    ("frequent_landed_tickers", audits.FREQUENT_LANDED_TICKERS_SQL),
]


def _norm(rows):
    return sorted(tuple("<null>" if v is None else (int(v) if isinstance(v, bool) else v) for v in r) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES)
def test_job_matches_reference_sql(spark, data_dir, scale, name, sql):
    folder = os.path.join(data_dir, scale)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = con.execute(sql).fetchall()
    got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    assert _norm(got) == _norm(want)
