"""Parity tests: every query with DuckDB reference SQL must return the same columns and rows as that SQL."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.crowded import write_key_collision_tables
from tests.support import LARGE_DATA_CONF, assert_matches_sql, write_tables
from wardpost.catalog import QUERIES
from wardpost.session import session_settings


def get_reference_sql(name: str) -> str | None:
    """Return the constant named after the query from its sibling `sql` module, or None if there is none."""
    module_name = QUERIES[name].__module__.removesuffix("queries") + "sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
# These queries return a fixed set of rows even when the input tables are empty.
EMPTY_INPUT_ROW_COUNTS = {
    "pending_counts": 2,
    "check_constraints": 35,
    "ledger_monthly_totals": 1,
    "ingestion_run_log": 2,
}


@pytest.fixture(scope="class")
def result_of(request, spark, folder):
    """Yield a result lookup by query name. Jobs on tiny tables mostly wait, so selected queries run concurrently up front."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    futures = {
        name: pool.submit(lambda query: query(spark, folder).toArrow(), QUERIES[name])
        for name in query_names
    }
    yield lambda name: futures[name].result()
    pool.shutdown(cancel_futures=True)


class TestOnSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, data_dir):
        return data_dir

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_sql(self, result_of, folder, name):
        assert_matches_sql(result_of(name), get_reference_sql(name), folder)


class TestOnCollidingRowsWithHotKeysSplit:
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, spark, tmp_path_factory):
        with session_settings(spark, LARGE_DATA_CONF):
            yield write_key_collision_tables(tmp_path_factory.mktemp("crowded"), seed=1)

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_sql(self, result_of, folder, name):
        assert_matches_sql(result_of(name), get_reference_sql(name), folder)


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, tmp_path_factory):
        return write_tables(tmp_path_factory.mktemp("empty"))

    @pytest.mark.parametrize("name", QUERIES)
    def test_returns_expected_row_count(self, result_of, name):
        assert result_of(name).num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
