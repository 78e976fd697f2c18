"""Jobs that SQL can state exactly, compared with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from logaudit.plans import ledger, monitoring

CASES = [
    ("redelivered_lines", monitoring.redelivered_lines, monitoring.REDELIVERED_LINES_SQL, ["log_lines"]),
    ("host_onboarding_coverage", monitoring.host_onboarding_coverage, monitoring.HOST_ONBOARDING_COVERAGE_SQL,
     ["log_lines", "monitored_hosts"]),
    ("ledger_digest", ledger.ledger_digest, ledger.LEDGER_DIGEST_SQL, ["ledger_lines"]),
    ("ledger_root_digest", ledger.ledger_root_digest, ledger.LEDGER_ROOT_DIGEST_SQL, ["ledger_lines"]),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc) if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,tables", CASES, ids=[c[0] for c in CASES])
def test_job_equals_sql(spark, data_root, folder, name, job, sql, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    exp = sorted(tuple(_norm(v) for v in row) for row in rel.fetchall())
    got = sorted(tuple(_norm(r[c]) for c in cols) for r in job(spark, f"{data_root}/{folder}").collect())
    assert got == exp
