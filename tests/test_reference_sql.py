"""Every query that has reference SQL gives the same rows as DuckDB."""

import os

import pytest

from auditflow.plans import queries, runs
from auditflow.plans.reference_sql import REFERENCE_SQL
from tests.compare import diff, duck
from tests.conftest import data_dir


def _function(name):
    return getattr(queries, name, None) or getattr(runs, name)


FOLDERS = ["sf0.001"]
SLOW = {"daily_incremental_runs", "weekly_runs_per_index", "event_store_loads"}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, folder, name):
    path = os.path.join(data_dir(), folder)
    assert diff(_function(name)(spark, path), duck(path), REFERENCE_SQL[name]) is None


ODD = os.path.join(data_dir(), "odd")


@pytest.mark.skipif(not os.path.isdir(ODD), reason="no odd tables in the test data folder")
@pytest.mark.parametrize("name", sorted(set(REFERENCE_SQL) - SLOW))
def test_query_matches_reference_sql_on_odd_rows(spark, name):
    assert diff(_function(name)(spark, ODD), duck(ODD), REFERENCE_SQL[name]) is None
