"""Robustness on the small copy of the tables with nulls, repeated rows and repeated keys:
every analysis with reference SQL still agrees with it there."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.conftest import TABLES, assert_matches_sql
from tests.test_reference_sql import CASES, _query


@pytest.fixture(scope="module")
def odd_dir(data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return folder


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_dir}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_match_reference_sql(spark, odd_dir, odd_duck, name, reference):
    assert_matches_sql(_query(name)(spark, odd_dir), odd_duck, reference)
