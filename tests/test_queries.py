"""Check catalog queries against their reference SQL and on empty tables."""

from functools import cache

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_table, run_queries_concurrently, run_sql
from tickertone.operators import joins
from tickertone.queries import catalog
from tickertone.schemas import TABLES
from tickertone.session import SQL_SETTINGS

QUERIES = catalog()
STATED_IN_SQL = [name for name, query in QUERIES.items() if query.sql]

# Override the library's defaults and disable automatic broadcast joins and adaptive execution.
NON_DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.sql.shuffle.partitions": "3",
}

expected_result = cache(run_sql)


@pytest.fixture(scope="module", params=["usual", "unusual"])
def results(request, spark, data_dir) -> dict:
    """Run queries that have reference SQL. The "unusual" run also forces large-table code paths."""
    runs = {name: (QUERIES[name].run, data_dir) for name in STATED_IN_SQL}
    if request.param == "usual":
        return run_queries_concurrently(spark, runs, SQL_SETTINGS)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
        patch.setattr(joins, "MAX_FILTER_WORDS", 16)
        return run_queries_concurrently(spark, runs, NON_DEFAULT_CONF)


@pytest.fixture(scope="module")
def results_on_empty_tables(spark, data_root, tmp_path_factory) -> dict:
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        schema = pq.read_schema(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return run_queries_concurrently(
        spark, {name: (QUERIES[name].run, str(folder)) for name in QUERIES}
    )


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_query_matches_reference_sql(results, data_dir, name):
    assert_same_table(
        results[name].result(), expected_result(data_dir, QUERIES[name].sql)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_on_empty_tables(results_on_empty_tables, name):
    assert results_on_empty_tables[name].result().num_rows == 0
