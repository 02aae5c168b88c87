"""Each job with DuckDB SQL returns the same rows as that SQL, on the test tables."""

from __future__ import annotations

import pytest

from finmart.jobs import JOBS
from finmart.plans.oracles import ORACLE_SQL

from table_helpers import duckdb_over, normalise_rows


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, folder, sf001):
    base = sf001.rsplit("/", 1)[0] + "/" + folder
    df = JOBS[name](spark, base)
    got = df.collect()
    con = duckdb_over(base)
    rel = con.execute(ORACLE_SQL[name])
    cols = [d[0] for d in rel.description]
    want = rel.fetchall()
    assert cols == df.columns
    assert len(got) == len(want)
    assert normalise_rows(got) == normalise_rows(want)
