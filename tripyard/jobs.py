"""Entry points: one function per job, each taking a Spark session and a table folder.

A folder holds the trip tables as Parquet (``trip_records``, ``landing_files``,
``load_runs``, ``fact_trips``, ``dim_stations``, ``dim_members``,
``dim_rideable``). Each function returns a DataFrame; nothing is collected.
Functions that write (the star-schema build, the warehouse load, the merges)
write under the session's checkpoint folder unless given an output folder.
"""

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripyard.operators.lookup import materialize, scratch_folder
from tripyard.plans import (
    approx, classifier, fleet, forecast, measures, merge, network, quality, rebalancing, reports, station_audit,
    station_names,
)
from tripyard.plans.categories import dimension_table
from tripyard.plans.daily_measures import DailyMeasures, window_measures
from tripyard.plans.etl import run_trip_star_etl, storage_reduction as etl_storage_reduction
from tripyard.plans.monthly import MonthlyLoad
from tripyard.plans.nearest import nearest_stations
from tripyard.plans.star import ENRICHED_COLUMNS, TripBuild
from tripyard.plans.stations import has_both_endpoints, station_alias_report
from tripyard.schemas import FACT_COLUMNS, FACT_SCHEMA, LINEAGE_COLUMNS, RAW_COLUMNS, UNKNOWN_STATION
from tripyard.sources.csv_files import (
    MISSING_VALUE_TOKENS, landing_listing, parse_accepted, read_trip_csv, text_listing,
)
from tripyard.sources.landing import accepted_paths, manifest_summary as summarize_manifest
from tripyard.sources.snapshots import SnapshotWarehouse
from tripyard.sources.tables import read_table
from tripyard.sources.warehouse import create_star_schema, load_star_schema, publish_table, read_star_files


def _build(spark: SparkSession, source: str | TripBuild) -> TripBuild:
    """The build over a folder; a caller who runs several jobs over the same tables can pass one build to all."""
    return source if isinstance(source, TripBuild) else TripBuild.from_folder(spark, source)


# -- files -------------------------------------------------------------------
def file_manifest(spark, folder) -> DataFrame:
    return _build(spark, folder).manifest


def manifest_summary(spark, folder) -> DataFrame:
    return summarize_manifest(_build(spark, folder).manifest)


def late_arrival_report(spark, folder) -> DataFrame:
    b = _build(spark, folder)
    return quality.late_arrival_report(b.manifest, b.trip_records)


def column_null_profile(spark, folder) -> DataFrame:
    return quality.column_null_profile(read_table(spark, folder, "trip_records"))


def duplicate_ride_report(spark, folder) -> DataFrame:
    return quality.duplicate_ride_report(read_table(spark, folder, "trip_records"))


# -- cleaning steps ----------------------------------------------------------
def category_dimension(spark, folder) -> DataFrame:
    return _build(spark, folder).categories


def drop_empty_endpoints_job(spark, folder) -> DataFrame:
    return _build(spark, folder).kept.select("source_file", "line_no", "ride_id")


def recover_station_info(spark, folder) -> DataFrame:
    return _build(spark, folder).recovered.select(
        "source_file", "line_no", "ride_id", "start_station_name", "start_station_id",
        "end_station_name", "end_station_id")


def station_dimension(spark, folder) -> DataFrame:
    return _build(spark, folder).stations


def fill_station_ids(spark, folder) -> DataFrame:
    return _build(spark, folder).resolved.select(
        "source_file", "line_no", "ride_id", "start_station_id", "end_station_id")


def _relocation_build(spark: SparkSession, folder: str) -> TripBuild:
    """The build over the relocation trips, which are all fit to load."""
    trips = read_table(spark, folder, "relocation_trips")
    b = TripBuild(trips, None, coord_policy="fallback")
    b.accepted = trips.select(*RAW_COLUMNS, *LINEAGE_COLUMNS)
    return b


def coord_policy_fallback_fact(spark, folder) -> DataFrame:
    """The trip fact of the relocation trips, with positions used only for ends without a station ID.

    Stations that replaced others on the same spot keep the IDs delivered for them.
    """
    b = _relocation_build(spark, folder)
    b.check_unique_ride_ids()
    return b.fact


def trip_star_etl(spark, folder, out_dir: str | None = None) -> DataFrame:
    """Build and write the star schema, then return the written trip fact.

    Fails before writing on a repeated ride ID; writes nothing and returns no
    rows when no landing file is accepted.
    """
    run = run_trip_star_etl(_build(spark, folder), out_dir or scratch_folder(spark, "star"))
    if not run.written:
        return spark.createDataFrame([], FACT_SCHEMA)
    return read_star_files(spark, run.out_dir)["trips"]


def _csv_build(spark: SparkSession, records: DataFrame, listing: DataFrame) -> TripBuild:
    """A build over parsed CSV records, stored first because several cleaning steps read them."""
    path = f"{scratch_folder(spark, 'csv-records')}/records"
    records.write.parquet(path)
    return TripBuild(spark.read.schema(records.schema).parquet(path), listing)


def star_from_csv_folder(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Turn a landing folder of delivered CSV files into the star schema under ``out_dir``; see ``trip_star_etl``."""
    listing = materialize(landing_listing(spark, root))
    records = read_trip_csv(spark, root, listing, missing_tokens=MISSING_VALUE_TOKENS)
    return trip_star_etl(spark, _csv_build(spark, records, listing), out_dir)


def _csv_table(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Records and listing of the files in ``trip_csv_files``, a table of paths and texts."""
    files = read_table(spark, folder, "trip_csv_files")
    listing = text_listing(files)
    return parse_accepted(files, listing, missing_tokens=MISSING_VALUE_TOKENS), listing


def csv_trip_scan(spark, folder) -> DataFrame:
    """Every trip record of the accepted files in ``trip_csv_files``, whatever their layout."""
    return _csv_table(spark, folder)[0].drop("line_no")


def csv_folder_star_etl(spark, folder, out_dir: str | None = None) -> DataFrame:
    """Build and write the star schema from the files in ``trip_csv_files``, then return its trip fact."""
    return trip_star_etl(spark, _csv_build(spark, *_csv_table(spark, folder)), out_dir)


def warehouse_reload(spark, folder, out_dir: str | None = None, database: str = "tripyard_warehouse") -> DataFrame:
    """Write the star schema, recreate the warehouse tables, load them, and return the loaded trips."""
    out_dir = out_dir or scratch_folder(spark, "star")
    run = run_trip_star_etl(_build(spark, folder), out_dir)
    if run.written:
        written = read_star_files(spark, out_dir)
        quality.check_warehouse_types(written["trips"], written["stations"], written["members"], written["rideable"])
    create_star_schema(spark, database, location=f"{out_dir}/_warehouse")
    if run.written:
        load_star_schema(spark, out_dir, database)
    return spark.table(f"{database}.trips")


def storage_reduction(spark, folder, out_dir: str | None = None) -> DataFrame:
    """Sizes of the accepted input files and of the written star-schema tables, and the saving."""
    b = _build(spark, folder)
    run = run_trip_star_etl(b, out_dir or scratch_folder(spark, "star"))
    return etl_storage_reduction(b, run.out_dir)


def enriched_trips(spark, folder) -> DataFrame:
    return _build(spark, folder).enriched.select(*ENRICHED_COLUMNS)


# -- quality -----------------------------------------------------------------
def duplicate_station_names(spark, folder) -> DataFrame:
    return quality.duplicate_station_names(_build(spark, folder).stations)


def ride_id_uniqueness(spark, folder) -> DataFrame:
    return _build(spark, folder).repeated_ride_ids


def row_drop_summary(spark, folder) -> DataFrame:
    return quality.row_drop_summary(_build(spark, folder).accepted, has_both_endpoints())


def duration_outlier_report(spark, folder) -> DataFrame:
    return quality.duration_outlier_report(_build(spark, folder).trips)


def unknown_station_rate(spark, folder) -> DataFrame:
    return quality.unknown_station_rate(_build(spark, folder).fact)


def table_row_counts(spark, folder) -> DataFrame:
    b = _build(spark, folder)
    return quality.table_row_counts({"trips": b.fact, "stations": b.stations,
                                     "members": b.members, "rideable": b.rideable})


def warehouse_type_validation(spark, folder) -> DataFrame:
    b = _build(spark, folder)
    return quality.warehouse_type_violations(b.fact, b.stations, b.members, b.rideable)


# -- station audits ----------------------------------------------------------
def station_alias_report_job(spark, folder) -> DataFrame:
    b = _build(spark, folder)
    return station_alias_report(b.recovered, b.stations)


def station_alias_groups(spark, folder) -> DataFrame:
    b = _build(spark, folder)
    return station_audit.station_alias_groups(b.stations, station_alias_report(b.recovered, b.stations))


def station_coordinate_spread(spark, folder) -> DataFrame:
    return station_audit.station_coordinate_spread(_build(spark, folder).recovered)


def station_name_history(spark, folder) -> DataFrame:
    return station_audit.station_name_history(_build(spark, folder).recovered)


def station_id_fixpoint(spark, folder) -> DataFrame:
    return station_audit.station_id_fixpoint(read_table(spark, folder, "trip_records"))


# -- measures ----------------------------------------------------------------
def total_rides(spark, folder) -> DataFrame:
    return measures.total_rides(_build(spark, folder).trips)


def avg_trip_duration(spark, folder) -> DataFrame:
    return measures.avg_trip_duration(_build(spark, folder).trips)


def member_ride_share(spark, folder) -> DataFrame:
    return measures.member_ride_share(_build(spark, folder).trips)


def station_view(spark, folder) -> DataFrame:
    b = _build(spark, folder)
    return measures.station_view(b.enriched, b.stations)


def station_view_by_end(spark, folder) -> DataFrame:
    """The three station views, ranked by the rides that end at a station."""
    b = _build(spark, folder)
    return measures.station_view(b.enriched, b.stations, endpoint="end")


def busiest_station_share(spark, folder) -> DataFrame:
    b = _build(spark, folder)
    return measures.busiest_station_share(b.enriched, b.stations)


def station_volume_spread(spark, folder) -> DataFrame:
    b = _build(spark, folder)
    return measures.station_volume_spread(b.enriched, b.stations)


def station_rank_by_rider_type(spark, folder) -> DataFrame:
    return measures.station_rank_by_rider_type(_build(spark, folder).enriched)


# -- reports -----------------------------------------------------------------
def _enriched_report(fn):
    def job(spark, folder) -> DataFrame:
        return fn(_build(spark, folder).enriched)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def _trip_report(fn):
    """A report that needs no station."""
    def job(spark, folder) -> DataFrame:
        return fn(_build(spark, folder).trips)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


rides_by_rider_type = _trip_report(reports.rides_by_rider_type)
duration_by_rider_type = _trip_report(reports.duration_by_rider_type)
weekday_duration_gap = _trip_report(reports.weekday_duration_gap)
weekday_minutes_share = _trip_report(reports.weekday_minutes_share)
rides_by_hour = _trip_report(reports.rides_by_hour)
rides_by_weekday = _trip_report(reports.rides_by_weekday)
hour_weekday_heatmap = _trip_report(reports.hour_weekday_heatmap)
monthly_ride_trend = _trip_report(reports.monthly_ride_trend)
daily_ride_counts = _trip_report(reports.daily_ride_counts)
duration_percentiles = _trip_report(reports.duration_percentiles)
duration_histogram = _trip_report(reports.duration_histogram)
round_trip_share = _enriched_report(reports.round_trip_share)
route_counts = _enriched_report(reports.route_counts)
bike_type_mix_by_station = _enriched_report(reports.bike_type_mix_by_station)
casual_share_by_station = _enriched_report(reports.casual_share_by_station)
peak_hour_by_station = _enriched_report(reports.peak_hour_by_station)
approx_distinct_stations_by_month = _enriched_report(approx.approx_distinct_stations_by_month)
approx_duration_quantiles = _trip_report(approx.approx_duration_quantiles)
approx_top_start_stations = _enriched_report(approx.approx_top_start_stations)


def top_routes(spark, folder) -> DataFrame:
    b = _build(spark, folder)
    return reports.top_routes(reports.route_counts(b.enriched), b.stations, station_rows=b.station_rows)


def station_daily_net_flow(spark, folder) -> DataFrame:
    return reports.station_daily_net_flow(_build(spark, folder).fact)


def station_stock_needs(spark, folder) -> DataFrame:
    return reports.station_stock_needs(_build(spark, folder).fact)


def overnight_rebalancing_plan(spark, folder) -> DataFrame:
    b = _build(spark, folder)
    return rebalancing.overnight_rebalancing_plan(reports.station_daily_net_flow(b.fact), b.stations)


def dashboard_measure_cube(spark, folder) -> DataFrame:
    return measures.measure_cube(_build(spark, folder).trips)


def rebalancing_hotspots(spark, folder) -> DataFrame:
    return reports.rebalancing_hotspots(reports.station_daily_net_flow(_build(spark, folder).fact))


def idle_stations(spark, folder) -> DataFrame:
    b = _build(spark, folder)
    return reports.idle_stations(b.stations, b.fact)


def station_count(spark, folder) -> DataFrame:
    return reports.station_count(_build(spark, folder).stations)


# -- models ------------------------------------------------------------------
def rider_type_classifier(spark, folder, model_path: str | None = None) -> DataFrame:
    """Train on trips before June 2024, store the model, and score June trips."""
    path = model_path or scratch_folder(spark, "rider-type-model")
    return classifier.rider_type_classifier(_build(spark, folder).enriched, model_path=path)


def station_demand_forecast(spark, folder) -> DataFrame:
    return forecast.station_demand_forecast(_build(spark, folder).fact)


# -- stored results, names over time, positions, the route network ------------
def trailing_28_day_measures(spark, folder, store: str | None = None) -> DataFrame:
    """The dashboard's measures over the 28 days up to each date, answered from daily results under ``store``.

    A later call with the same store counts only those days again that new or changed files touch.
    """
    b = _build(spark, folder)
    daily = DailyMeasures(SnapshotWarehouse(spark, store or scratch_folder(spark, "daily-measures")))
    paths = accepted_paths(b.landing_files)
    daily.refresh(b.kept, b.landing_files.withColumnRenamed("file_path", "source_file").join(paths, "source_file", "left_semi"))
    return window_measures(daily.days())


def trips_with_names_of_the_day(spark, folder, out_dir: str | None = None) -> DataFrame:
    """Every trip with the names its stations had on that day; the names' periods are written to ``out_dir``."""
    b = _build(spark, folder)
    b.check_unique_ride_ids()
    periods = station_names.stored_periods(b.kept, f"{out_dir or scratch_folder(spark, 'station-names')}/name_periods")
    return station_names.with_names_of_the_day(b.fact, periods.df, periods.rows)


def similar_station_names(spark, folder) -> DataFrame:
    """Names that one or two edits turn into each other, to find stations split by a misspelling."""
    return station_names.similar_names(materialize(station_name_history(spark, folder)))


def nearest_station_for_unknown_ends(spark, folder) -> DataFrame:
    """The nearest station to every relocation trip end that has a position but could not be given a station."""
    b = _relocation_build(spark, folder)
    ends = materialize(b.resolved.select("ride_id", F.inline(F.array(*(
        F.struct(F.lit(side).alias("side"), F.col(f"{side}_station_id").alias("id"), F.col(f"{side}_lat").alias("lat"),
                 F.col(f"{side}_lng").alias("lng")) for side in ("start", "end"))))).where(F.col("id") == UNKNOWN_STATION))
    return ends.join(nearest_stations(ends, b.stations), ["lat", "lng"]).select("ride_id", "side", "station_id", "distance_km")


def station_importance(spark, folder) -> DataFrame:
    """How much the route network depends on each station."""
    return network.station_importance(route_counts(spark, folder))


def bikes_in_use_peak(spark, folder) -> DataFrame:
    """The most bikes of each type on the road at once, per date, to size the fleet."""
    return fleet.bikes_in_use_peak(_build(spark, folder).trips)


# -- incremental maintenance -------------------------------------------------
def _stored(spark, folder, database: str | None, table: str, seed: str) -> DataFrame:
    """A warehouse table as the last merge left it, or the folder's table before the first merge."""
    name = f"{database}.{table}"
    return spark.table(name) if database and spark.catalog.tableExists(name) else read_table(spark, folder, seed)


def _warehouse(spark, database: str | None) -> tuple[str, str]:
    """A database, created under the checkpoint folder when it does not exist, and a root for new table versions."""
    root = scratch_folder(spark, "warehouse")
    database = database or f"tripyard_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/_db'")
    return database, root


def _merged_codes(spark, folder, database: str | None, build: TripBuild) -> DataFrame:
    return merge.category_code_merge(_stored(spark, folder, database, "members", "dim_members"),
                                     _stored(spark, folder, database, "rideable", "dim_rideable"), build.categories)


def category_code_merge(spark, folder, database: str | None = None) -> DataFrame:
    """Extend the stored rider-type and bike-type code tables with new labels, and publish both.

    Like the other merges, this one continues from what ``database`` holds; its first
    merge starts from the folder's tables. Without a name it fills a new database.
    """
    merged = materialize(_merged_codes(spark, folder, database, _build(spark, folder)))
    database, root = _warehouse(spark, database)
    publish_table(spark, dimension_table(merged, "members"), f"{database}.members", root)
    publish_table(spark, dimension_table(merged, "rideable"), f"{database}.rideable", root)
    return merged


def station_dimension_merge(spark, folder, database: str | None = None) -> DataFrame:
    """Upsert the stored stations with the fresh station dimension, and publish the result."""
    b = _build(spark, folder)
    quality.check_warehouse_types(b.fact_with_lineage.limit(0), b.stations, b.members, b.rideable)
    merged = merge.station_dimension_merge(_stored(spark, folder, database, "stations", "dim_stations"), b.stations)
    database, root = _warehouse(spark, database)
    publish_table(spark, merged, f"{database}.stations", root)
    return spark.table(f"{database}.stations")


def incremental_trip_upsert(spark, folder, database: str | None = None) -> DataFrame:
    """Extend the code tables, then replace the stored fact by the merged one in one catalog switch.

    Fails before writing anything when a ride ID repeats among the fresh trips.
    """
    b = _build(spark, folder)
    b.check_unique_ride_ids()
    database, root = _warehouse(spark, database)
    codes = materialize(_merged_codes(spark, folder, database, b))
    fresh = materialize(merge.recode_fact(b.fact_with_lineage, codes))
    quality.check_warehouse_types(fresh, b.stations.limit(0), b.members, b.rideable)
    merged = merge.incremental_trip_upsert(fresh, _stored(spark, folder, database, "trips", "fact_trips"))
    for table, rows in (("members", dimension_table(codes, "members")), ("rideable", dimension_table(codes, "rideable")),
                        ("trips", merged)):
        publish_table(spark, rows, f"{database}.{table}", root)
    return spark.table(f"{database}.trips")


def monthly_warehouse_load(spark, folder, warehouse_dir: str | None = None) -> DataFrame:
    """Load the accepted files month by month into the warehouse under ``warehouse_dir`` and return its trips.

    Without a folder the load fills a new warehouse that starts from the folder's tables. A
    load that stopped continues with the month it did not finish.
    """
    warehouse = SnapshotWarehouse(spark, warehouse_dir or scratch_folder(spark, "monthly-warehouse"))
    seed = {name: read_table(spark, folder, table) for name, table in
            (("trips", "fact_trips"), ("stations", "dim_stations"), ("members", "dim_members"), ("rideable", "dim_rideable"))}
    return MonthlyLoad(warehouse, read_table(spark, folder, "trip_records"), read_table(spark, folder, "landing_files"),
                       seed).run()


def fact_reconciliation(spark, folder) -> DataFrame:
    b = _build(spark, folder)
    b.check_unique_ride_ids()
    fresh = merge.recode_fact(b.fact_with_lineage, _merged_codes(spark, folder, None, b))
    return merge.fact_reconciliation(fresh, read_table(spark, folder, "fact_trips"))


def resume_unfinished_loads(spark, folder, database: str | None = None) -> DataFrame:
    """Load every accepted file that still needs it, record the attempts, and return the files that were pending.

    Trips, codes and attempts continue from what ``database`` holds, or start from the
    folder's tables. Files that share a ride ID, or repeat one, are recorded as failed and not loaded. A
    second call on the same database finds only those.
    """
    b = _build(spark, folder)
    codes = materialize(_merged_codes(spark, folder, database, b))
    runs = _stored(spark, folder, database, "load_runs", "load_runs")
    trips = _stored(spark, folder, database, "trips", "fact_trips")
    pending = materialize(merge.unfinished_loads(b.manifest, b.landing_files, runs))
    fresh = materialize(merge.recode_fact(b.fact_with_lineage, codes, keep=("source_file",))
                        .join(pending.select(F.col("file_path").alias("source_file")), "source_file", "left_semi"))
    quality.check_warehouse_types(fresh, b.stations.limit(0), b.members, b.rideable)
    database, root = _warehouse(spark, database)
    for name, df in (("load_runs", runs), ("trips", trips.select(*FACT_COLUMNS)),
                     ("members", dimension_table(codes, "members")), ("rideable", dimension_table(codes, "rideable"))):
        if name in ("members", "rideable") or not spark.catalog.tableExists(f"{database}.{name}"):
            publish_table(spark, df, f"{database}.{name}", root)
    merge.load_pending_files(spark, pending, fresh, f"{database}.trips", f"{database}.load_runs",
                             datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None), root)
    return pending


# Job name -> function of (spark, folder), for command-line use and tests.
JOBS = {
    "file_manifest": file_manifest,
    "manifest_summary": manifest_summary,
    "trip_star_etl": trip_star_etl,
    "warehouse_reload": warehouse_reload,
    "storage_reduction": storage_reduction,
    "enriched_trips": enriched_trips,
    "station_view": station_view,
    "station_view_by_end": station_view_by_end,
    "coord_policy_fallback_fact": coord_policy_fallback_fact,
    "category_code_merge": category_code_merge,
    "station_dimension_merge": station_dimension_merge,
    "incremental_trip_upsert": incremental_trip_upsert,
    "monthly_warehouse_load": monthly_warehouse_load,
    "trailing_28_day_measures": trailing_28_day_measures,
    "trips_with_names_of_the_day": trips_with_names_of_the_day,
    "similar_station_names": similar_station_names,
    "nearest_station_for_unknown_ends": nearest_station_for_unknown_ends,
    "station_importance": station_importance,
    "bikes_in_use_peak": bikes_in_use_peak,
    "resume_unfinished_loads": resume_unfinished_loads,
    "warehouse_type_validation": warehouse_type_validation,
    "total_rides": total_rides,
    "avg_trip_duration": avg_trip_duration,
    "member_ride_share": member_ride_share,
    "rides_by_rider_type": rides_by_rider_type,
    "duration_by_rider_type": duration_by_rider_type,
    "weekday_duration_gap": weekday_duration_gap,
    "busiest_station_share": busiest_station_share,
    "station_count": station_count,
    "weekday_minutes_share": weekday_minutes_share,
    "station_volume_spread": station_volume_spread,
    "rides_by_hour": rides_by_hour,
    "rides_by_weekday": rides_by_weekday,
    "late_arrival_report": late_arrival_report,
    "column_null_profile": column_null_profile,
    "duplicate_ride_report": duplicate_ride_report,
    "station_alias_report": station_alias_report_job,
    "station_coordinate_spread": station_coordinate_spread,
    "station_name_history": station_name_history,
    "fact_reconciliation": fact_reconciliation,
    "station_id_fixpoint": station_id_fixpoint,
    "station_alias_groups": station_alias_groups,
    "category_dimension": category_dimension,
    "drop_empty_endpoints": drop_empty_endpoints_job,
    "recover_station_info": recover_station_info,
    "station_dimension": station_dimension,
    "fill_station_ids": fill_station_ids,
    "duplicate_station_names": duplicate_station_names,
    "ride_id_uniqueness": ride_id_uniqueness,
    "row_drop_summary": row_drop_summary,
    "unknown_station_rate": unknown_station_rate,
    "duration_outlier_report": duration_outlier_report,
    "table_row_counts": table_row_counts,
    "approx_distinct_stations_by_month": approx_distinct_stations_by_month,
    "approx_duration_quantiles": approx_duration_quantiles,
    "approx_top_start_stations": approx_top_start_stations,
    "station_rank_by_rider_type": station_rank_by_rider_type,
    "route_counts": route_counts,
    "top_routes": top_routes,
    "station_daily_net_flow": station_daily_net_flow,
    "station_stock_needs": station_stock_needs,
    "overnight_rebalancing_plan": overnight_rebalancing_plan,
    "dashboard_measure_cube": dashboard_measure_cube,
    "csv_trip_scan": csv_trip_scan,
    "csv_folder_star_etl": csv_folder_star_etl,
    "rebalancing_hotspots": rebalancing_hotspots,
    "bike_type_mix_by_station": bike_type_mix_by_station,
    "casual_share_by_station": casual_share_by_station,
    "peak_hour_by_station": peak_hour_by_station,
    "hour_weekday_heatmap": hour_weekday_heatmap,
    "monthly_ride_trend": monthly_ride_trend,
    "daily_ride_counts": daily_ride_counts,
    "duration_percentiles": duration_percentiles,
    "duration_histogram": duration_histogram,
    "round_trip_share": round_trip_share,
    "idle_stations": idle_stations,
    "rider_type_classifier": rider_type_classifier,
    "station_demand_forecast": station_demand_forecast,
}
