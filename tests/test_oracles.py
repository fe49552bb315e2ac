"""Each job equals its DuckDB statement over the same tables."""

import os

import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_root, sf_dir
from tests.registry import STREAMS_WITH_SQL, WITH_SQL


@pytest.fixture(scope="module")
def base():
    return sf_dir("0.01")


@pytest.fixture(scope="module")
def con(base):
    return duck(base)


@pytest.mark.parametrize("name", sorted(WITH_SQL))
def test_batch_job_matches_sql(spark, base, con, name):
    fn, sql = WITH_SQL[name]
    assert_same(fn(spark, base), con, sql)


@pytest.mark.parametrize("name", sorted(STREAMS_WITH_SQL))
def test_stream_final_state_matches_sql(spark, base, con, name):
    fn, sql = STREAMS_WITH_SQL[name]
    assert_same(fn(spark, base), con, sql)


@pytest.mark.parametrize("name", sorted(WITH_SQL))
def test_batch_job_on_odd_rows(spark, name):
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    fn, sql = WITH_SQL[name]
    assert_same(fn(spark, odd), duck(odd), sql)


@pytest.mark.parametrize("name", sorted(STREAMS_WITH_SQL))
def test_stream_final_state_on_odd_rows(spark, name):
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    fn, sql = STREAMS_WITH_SQL[name]
    assert_same(fn(spark, odd), duck(odd), sql)
