"""Every job that has a reference statement returns exactly its rows."""

import os

import pytest

from helpwise.plans.catalog import BATCH_JOBS
from helpwise.plans.reference_sql import reference_sql
from tests.compare import assert_same, duck

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference(spark, sf001, name):
    con = duck(sf001)
    assert_same(BATCH_JOBS[name](spark, sf001), con, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_on_odd_rows(spark, data_dir, name):
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    folder = os.path.join(data_dir, "odd")
    assert_same(BATCH_JOBS[name](spark, folder), duck(folder), SQL[name])
