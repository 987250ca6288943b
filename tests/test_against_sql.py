"""Every query that has reference SQL returns exactly the SQL's rows at sf0.01."""

import os

import pytest

from starforge.plans.oracle import OPEN_COLUMNS, oracle_queries
from tests.compare import diff, duckdb_for
from tests.conftest import data_dir
from tests.queries import resolve

# Queries whose registered form first writes input files (streaming); they are
# checked elsewhere against the same SQL.
STREAMING = {"load_music_incremental", "upsert_users_incremental", "load_arrivals_incremental"}

# Serial ids follow an order whose exact ties may be numbered either way: the
# rows are compared without the id, and the id against the visible order columns.
TIE_ORDERED = {
    "songplays_keyed": ("songplay_id", ["start_time", "session_id"]),
    "songplays_wide": ("songplay_id", ["start_time", "session_id"]),
}

CASES = sorted(n for n in oracle_queries(include_open=True) if n not in STREAMING)


# sf0.01: the regular tables; odd: a small copy with NULLs, repeated rows and repeated keys.
@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(data_dir(), request.param)


@pytest.fixture(scope="module")
def con(root):
    return duckdb_for(root)


def pick(rows, idx):
    return [tuple(r[i] for i in idx) for r in rows]


@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql(spark, root, con, name):
    df = resolve(name)(spark, root)
    open_cols = OPEN_COLUMNS.get(name, [])
    df = df.drop(*open_cols)
    got = [tuple(r) for r in df.collect()]
    sql = oracle_queries(include_open=True)[name]
    want = con.execute(sql).fetchall()
    assert list(df.columns) == [d[0] for d in con.execute(sql).description], "column names differ"
    if name in TIE_ORDERED:
        key, order = TIE_ORDERED[name]
        cols = list(df.columns)
        rest = [i for i, c in enumerate(cols) if c != key]
        keyed = [cols.index(c) for c in [key, *order]]
        assert not diff(pick(got, rest), pick(want, rest)), diff(pick(got, rest), pick(want, rest))
        assert not diff(pick(got, keyed), pick(want, keyed)), diff(pick(got, keyed), pick(want, keyed))
        return
    problem = diff(got, want)
    assert not problem, problem
