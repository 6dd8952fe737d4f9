"""Tests that each job with a reference SQL statement returns exactly the same result as the SQL."""

import pytest

from chartlab.catalog import find_jobs
from chartlab.statements import STATEMENT_FILES, load_statement
from tests.helpers import simulate_cluster, assert_matches_sql

JOBS = {name: job for name, job in find_jobs().items() if name in STATEMENT_FILES}

pytestmark = pytest.mark.parametrize("name", JOBS)


def test_matches_sql_on_realistic_tables(spark, small_dir, name):
    assert_matches_sql(JOBS[name](spark, small_dir), load_statement(name), small_dir)


def test_matches_sql_on_edge_cases_across_many_partitions(spark, awkward_dir, name):
    with simulate_cluster(spark):
        assert_matches_sql(
            JOBS[name](spark, awkward_dir), load_statement(name), awkward_dir
        )


def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), load_statement(name), empty_dir)
