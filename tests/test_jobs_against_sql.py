"""Every job that has a SQL statement returns exactly that statement's rows."""

import pytest

from tripyard import jobs
from tripyard.plans.sql import available, statement
from tripyard.plans.star import DuplicateRideIdError
from tests.sql_compare import assert_same, duckdb_for

# Jobs that stop when cleaned trips repeat a ride ID (the odd tables hold null ride IDs).
GATED = {"trip_star_etl", "warehouse_reload", "incremental_trip_upsert", "fact_reconciliation"}


@pytest.mark.parametrize("name", available())
def test_small_tables(spark, small_folder, name):
    assert_same(jobs.JOBS[name](spark, small_folder), duckdb_for(small_folder), statement(name))


@pytest.mark.parametrize("name", available())
def test_odd_tables(spark, odd_folder, name):
    if name in GATED:
        with pytest.raises(DuplicateRideIdError):
            jobs.JOBS[name](spark, odd_folder).collect()
        return
    assert_same(jobs.JOBS[name](spark, odd_folder), duckdb_for(odd_folder), statement(name))
