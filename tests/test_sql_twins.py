"""Every query with a DuckDB statement returns exactly the rows that statement states,
over the sf0.01 tables and over the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from cartwheel import jobs
from cartwheel.sql_twins import duckdb_queries
from tests.compare import diff, duckdb_over, multiset
from tests.conftest import data_root

TWINS = duckdb_queries()


FOLDERS = ["sf0.01", "odd"]
_CONNECTIONS: dict[str, object] = {}


def duck_for(folder: str):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duckdb_over(folder)
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("name", sorted(TWINS))
@pytest.mark.parametrize("which", FOLDERS)
def test_query_matches_sql(spark, name, which):
    folder = str(data_root() / which)
    df = getattr(jobs, name)(spark, folder)
    got = df.collect()
    cursor = duck_for(folder).execute(TWINS[name])
    want = cursor.fetchall()
    assert [c[0] for c in cursor.description] == df.columns
    assert multiset(got) == multiset(want), diff(got, want)
