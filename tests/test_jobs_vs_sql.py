"""Every job that has reference SQL gives the same rows as DuckDB on the same tables."""

import math
from collections import Counter

import duckdb
import pytest

from givenstats.plans import jobs
from givenstats.plans.oracle import oracle_queries

TABLES = ("feed_lines", "name_codes", "registry_facts", "map_vertices", "report_requests")
ALIASES = {"build_star_schema": "build_star_schema_job", "encode_state_rows": "encode_state_rows_job"}
SQL = {k: v for k, v in oracle_queries().items() if k != "stream_feed_ingest"}


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    return v


def duck_rows(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], Counter(tuple(norm(v) for v in r) for r in cur.fetchall())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = str(data_root / folder)
    if not (data_root / folder).exists():
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, ALIASES.get(name, name))(spark, data_dir)
    cols, expected = duck_rows(data_dir, SQL[name])
    assert df.columns == cols
    assert Counter(tuple(norm(v) for v in r) for r in df.collect()) == expected
