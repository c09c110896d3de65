"""The star-schema build as a job: check, write, report.

``run_trip_star_etl`` reads accepted landing files (through a :class:`TripBuild`),
fails before writing anything when a ride ID repeats, writes the four tables,
warns about station names shared by several stations, and returns a report
of dropped rows, unknown stations, table row counts and sizes. The list of all
files, with the columns that rejected ones lack, is written next to the tables. With no
accepted file it writes nothing.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, functions as F

from tripyard.operators import SmallTable
from tripyard.plans import quality
from tripyard.plans.star import TripBuild
from tripyard.plans.stations import has_both_endpoints
from tripyard.sources.warehouse import TRIP_PART_ROWS, folder_sizes, read_star_files, write_star_files

log = logging.getLogger(__name__)

_MIB = 1024 * 1024


@dataclass
class StarRun:
    """Outcome of a star-schema build."""

    written: bool
    out_dir: str | None
    report: dict
    files: DataFrame  # every landing file with its profile; rejected ones with the columns they lack


def run_trip_star_etl(build: TripBuild, out_dir: str, max_rows_per_file: int = TRIP_PART_ROWS) -> StarRun:
    """Build and write the star schema under ``out_dir``; see the module docstring."""
    files = SmallTable(build.manifest).df  # one row per file
    verdicts = files.agg(F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected")).first()
    if verdicts.rejected:
        log.warning("%d of %d files are rejected; the run's file list names the columns they lack", verdicts.rejected,
                    verdicts.accepted + verdicts.rejected)
    if not verdicts.accepted:
        log.error("no landing file has the required columns; nothing written")
        return StarRun(False, None, {"files": verdicts.asDict()}, files)
    build.check_unique_ride_ids()

    shared = quality.duplicate_station_names(build.stations).select("station_name").distinct().count()
    if shared:
        log.warning("%d names are shared by several stations; duplicate_station_names lists them", shared)

    write_star_files({"trips": build.fact, "stations": build.stations,
                      "members": build.members, "rideable": build.rideable}, out_dir, max_rows_per_file)
    files.write.mode("overwrite").parquet(f"{out_dir}/files")
    report = {"files": verdicts.asDict()} | star_report(build, out_dir)
    for key, value in report.items():
        log.info("%s: %s", key, value)
    return StarRun(True, out_dir, report, files)


def star_report(build: TripBuild, out_dir: str) -> dict:
    """Rows dropped, unknown-station rate, table row counts and sizes of a written build.

    Fact figures are computed from the written files, so reporting does not
    rebuild the fact.
    """
    written = read_star_files(build.spark, out_dir)
    drops = quality.row_drop_summary(build.accepted, has_both_endpoints()).first().asDict()
    unknown = quality.unknown_station_rate(written["trips"]).first().asDict()
    counts = {"trips": unknown["trips"], "stations": build.station_rows,
              "members": build.members.count(), "rideable": build.rideable.count()}
    sizes = {r.table_name: r.size_bytes for r in storage_sizes(build, out_dir).collect()}
    return {"rows": drops, "unknown_stations": unknown, "row_counts": counts, "size_bytes": sizes}


def storage_sizes(build: TripBuild, out_dir: str | None) -> DataFrame:
    """Bytes per written table, 0 when nothing was written, plus the accepted input files' bytes (from the listing)."""
    tables = ("trips", "stations", "members", "rideable")
    written = (folder_sizes(build.spark, {t: f"{out_dir}/{t}" for t in tables}) if out_dir else
               build.spark.createDataFrame([(t, 0, 0) for t in tables], "table_name string, files long, size_bytes long"))
    accepted = build.manifest.where("accepted").select("file_path")
    inputs = (build.landing_files.join(accepted, "file_path", "left_semi")
              .agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("size_bytes"))
              .select(F.lit("input").alias("table_name"), "files", "size_bytes"))
    return inputs.unionByName(written)


def storage_reduction(build: TripBuild, out_dir: str | None) -> DataFrame:
    """Input size against the written tables: MiB per table (fact parts summed before rounding),
    the output total, and the percentage saved (0 when the input is empty)."""
    sizes = storage_sizes(build, out_dir)
    outputs = sizes.where(F.col("table_name") != "input")
    total_row = outputs.agg(F.sum("files").alias("files"), F.sum("size_bytes").alias("size_bytes")).select(
        F.lit("output").alias("table_name"), "files", "size_bytes")
    rows = sizes.unionByName(total_row)
    every = Window.partitionBy()
    size_in = F.max(F.when(F.col("table_name") == "input", F.col("size_bytes"))).over(every)
    size_out = F.max(F.when(F.col("table_name") == "output", F.col("size_bytes"))).over(every)
    pct = F.when(size_in > 0, F.lit(100.0) * (size_in - size_out) / size_in).otherwise(F.lit(0.0))
    return rows.select(
        "table_name", F.col("files").cast("bigint"), F.col("size_bytes").cast("bigint"),
        F.bround(F.col("size_bytes") / F.lit(float(_MIB)), 2).alias("size_mb"), pct.alias("reduction_pct"))
