"""Tests that every job with a reference ``.sql`` file returns the same rows as that query."""

import importlib
import pkgutil
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import LARGE_DATA_CONF, assert_matches_sql
from widthwise.expected import PACKAGE_DIR, load_expected_sql

SQL_STATEMENTS = sorted(
    f"{path.parent.name}/{path.stem}" for path in PACKAGE_DIR.glob("*/*.sql")
)

# Spark conf overrides to run the jobs with, keyed by dataset fixture name.
CONF_BY_DATASET = {"sample_dir": {}, "odd_dir": LARGE_DATA_CONF, "empty_dir": {}}


def get_job_for_statement(statement: str) -> Callable:
    """Return the job function with the same package and name as the SQL statement."""
    package, job_name = statement.split("/")
    for module_info in pkgutil.iter_modules([str(PACKAGE_DIR / package)]):
        module = importlib.import_module(f"widthwise.{package}.{module_info.name}")
        if callable(job := getattr(module, job_name, None)):
            return job
    raise LookupError(f"no job for {statement}.sql")


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def run_comparison(job: Callable, statement: str, data_dir: str, conf: dict) -> int:
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, str(value))
        return assert_matches_sql(
            job(session, data_dir), load_expected_sql(statement), data_dir
        )

    pool, futures = ThreadPoolExecutor(4), {}
    for item in request.session.items:
        if item.module is request.module:
            statement, dataset = (
                item.callspec.params["statement"],
                item.callspec.params["tables"],
            )
            args = (
                get_job_for_statement(statement),
                statement,
                request.getfixturevalue(dataset),
                CONF_BY_DATASET[dataset],
            )
            futures[statement, dataset] = pool.submit(run_comparison, *args)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", CONF_BY_DATASET)
@pytest.mark.parametrize("statement", SQL_STATEMENTS)
def test_job_output_matches_reference_sql(comparisons, statement, tables):
    matched_row_count = comparisons[statement, tables].result()
    assert matched_row_count > 0 or tables == "empty_dir"
