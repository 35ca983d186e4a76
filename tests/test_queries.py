"""Compare catalog queries with their DuckDB reference SQL on sample and edge-case tables."""

import pyarrow as pa
import pytest

from platterwatch.plans import results
from platterwatch.plans.catalog import all_queries
from platterwatch.plans.sql import list_statement_names
from tests import awkward
from tests.comparing import assert_same_rows, run_statement
from tests.parallel import run_ahead

QUERIES = all_queries()
SQL_QUERY_NAMES = [name for name in QUERIES if name in list_statement_names()]


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": f"{data_root}/sf0.01",
        "awkward": awkward.write_tables(tmp_path_factory.mktemp("awkward")),
        "empty": awkward.write_empty_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def result_of(request, spark, folders):
    def run_query(name: str, tables: str) -> pa.Table:
        return QUERIES[name](spark, folders[tables]).toArrow()

    with run_ahead(request, run_query, "name", "tables") as get_result:
        yield get_result


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_query_matches_reference_sql(result_of, folders, tables, name):
    assert (
        assert_same_rows(result_of(name, tables), run_statement(name, folders[tables]))
        > 0
    )


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["empty"])
def test_query_runs_on_empty_tables(result_of, tables, name):
    fixed_row_counts = {
        "lateness_losses": 12,
        "failure_odds_model": 5,
        "stream_evaluation_metrics": 6,
    }
    assert result_of(name, tables).num_rows == fixed_row_counts.get(name, 0)
