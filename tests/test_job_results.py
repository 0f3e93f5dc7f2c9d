"""Compare each built-in job with its pure-Python reference implementation and its SQL equivalent, if any."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from recordlift.jobs import ready_made_jobs, get_sql_statements
from recordlift.tables import SCHEMAS
from tests.brute_force import fields, fleet, loading, sources, syncing, tracking
from tests.brute_force.basics import Tables
from tests.helpers import assert_same_rows

JOBS = ready_made_jobs()
SQL_STATEMENTS = get_sql_statements()
REFERENCE_IMPLEMENTATIONS = {
    name: function
    for module in (fields, fleet, loading, sources, syncing, tracking)
    for name, function in inspect.getmembers(module, inspect.isfunction)
}

parametrize_tables = pytest.mark.parametrize("tables", ["awkward", "realistic"])


@pytest.fixture(scope="module")
def folders(awkward_dir, data_root):
    return {"awkward": awkward_dir, "realistic": f"{data_root}/sf0.01"}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the collected rows of each selected job, keyed by (job name, dataset).

    Jobs run concurrently because a single small job leaves most cores idle.
    """
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, tables): pool.submit(
                lambda job, data_dir: job(spark, data_dir).collect(),
                JOBS[name],
                folders[tables],
            )
            for name, tables in dict.fromkeys(
                (params["name"], params["tables"]) for params in selected_params
            )
        }
        pool.shutdown(cancel_futures=True)


@parametrize_tables
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_implementation(results, folders, name, tables):
    expected = list(REFERENCE_IMPLEMENTATIONS[name](Tables(folders[tables])))
    assert expected, "the tables give this job nothing to do"
    assert_same_rows(results[name, tables].result(), expected)


@parametrize_tables
@pytest.mark.parametrize("name", sorted(SQL_STATEMENTS))
def test_job_matches_sql_equivalent(results, folders, name, tables):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{folders[tables]}/{table}.parquet'"
            )
        expected = connection.sql(SQL_STATEMENTS[name])
        actual = results[name, tables].result()
        assert list(actual[0].asDict()) == expected.columns
        assert_same_rows(actual, expected.fetchall())
