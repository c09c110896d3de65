"""The monthly load against the same merges done one by one, and after a stop in the middle."""

import pytest

from pyspark.sql import functions as F

from tripyard import jobs
from tripyard.plans import merge
from tripyard.plans.categories import dimension_table
from tripyard.plans.star import TripBuild
from tripyard.schemas import FACT_COLUMNS
from tripyard.sources.snapshots import SnapshotWarehouse
from tests.sql_compare import rows_of


def merged_one_by_one(spark, folder):
    read = {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in
            ("trip_records", "landing_files", "fact_trips", "dim_members", "dim_rideable")}
    members, rideable, trips = read["dim_members"], read["dim_rideable"], read["fact_trips"]
    month = F.date_format("modified_at", "yyyy-MM")
    for m in sorted(r[0] for r in read["landing_files"].select(month).distinct().collect()):
        b = TripBuild(read["trip_records"], read["landing_files"].where(month == m))
        if b.manifest.where("accepted").count():
            codes = merge.category_code_merge(members, rideable, b.categories)
            trips = merge.incremental_trip_upsert(merge.recode_fact(b.fact_with_lineage, codes), trips)
            members, rideable, trips = (spark.createDataFrame(df.collect(), df.schema) for df in (
                dimension_table(codes, "members"), dimension_table(codes, "rideable"), trips))
    return rows_of(trips.select(*FACT_COLUMNS).collect())


def test_monthly_load_continues_after_a_stop(spark, small_folder, scratch, monkeypatch):
    write, seen = SnapshotWarehouse.write, []

    def stop_between_tables(self, rows, table, part_col=None):
        seen.append(table)
        if len(seen) == 7:
            raise RuntimeError("stopped on purpose")
        return write(self, rows, table, part_col)

    monkeypatch.setattr(SnapshotWarehouse, "write", stop_between_tables)
    with pytest.raises(RuntimeError, match="on purpose"):
        jobs.monthly_warehouse_load(spark, small_folder, scratch)
    after_one = SnapshotWarehouse(spark, scratch).current()
    assert after_one.number == 1 and set(after_one.paths) == {"trips", "stations", "members", "rideable"}
    monkeypatch.undo()
    trips = rows_of(jobs.monthly_warehouse_load(spark, small_folder, scratch).collect())
    assert trips == merged_one_by_one(spark, small_folder)
    assert rows_of(jobs.monthly_warehouse_load(spark, small_folder, scratch).collect()) == trips
