"""Incremental warehouse maintenance: merge codes, stations and trips into what an earlier run loaded."""

from pyspark.sql import DataFrame, Window, functions as F

from tripyard.operators import materialize, sized_broadcast
from tripyard.plans.categories import merge_category_codes, stack_dimensions
from tripyard.plans.star import repeated_ride_ids
from tripyard.schemas import FACT_COLUMNS
from tripyard.sources.warehouse import publish_table


def category_code_merge(dim_members: DataFrame, dim_rideable: DataFrame, categories: DataFrame) -> DataFrame:
    """Existing rider-type and bike-type codes plus new labels numbered above them."""
    return merge_category_codes(stack_dimensions(dim_members, dim_rideable), categories)


def station_dimension_merge(dim_stations: DataFrame, stations: DataFrame) -> DataFrame:
    """Upsert stations by ID: fresh stations replace or join the earlier ones; lat/lng as decimal(7,4)."""
    fresh = stations.select("station_id", "station_name",
                            F.col("lat").cast("decimal(7,4)").alias("lat"),
                            F.col("lng").cast("decimal(7,4)").alias("lng"))
    kept = dim_stations.join(fresh.select("station_id"), "station_id", "left_anti").select(
        "station_id", "station_name", F.col("lat").cast("decimal(7,4)").alias("lat"),
        F.col("lng").cast("decimal(7,4)").alias("lng"))
    return fresh.unionByName(kept)


def recode_fact(fact_with_labels: DataFrame, codes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Replace both category codes by the merged warehouse codes of the row's labels (null stays null).

    Returns the fact columns and those in ``keep``.
    """
    out = fact_with_labels
    for dim, label_col, code_col in (("rideable", "rideable_type", "rideable_type_id"),
                                     ("members", "member_casual", "member_type_id")):
        table = sized_broadcast(codes.where(F.col("dimension") == dim).select(
            F.col("label").alias(f"_{dim}"), F.col("code").alias(f"_{dim}_code")))
        out = (out.join(table, out[label_col] == table[f"_{dim}"], "left")
               .withColumn(code_col, F.col(f"_{dim}_code").cast("int")).drop(f"_{dim}", f"_{dim}_code"))
    return out.select(*FACT_COLUMNS, *keep)


def incremental_trip_upsert(new_fact: DataFrame, old_fact: DataFrame) -> DataFrame:
    """Every new row plus each distinct old row whose ride ID is not among the new rows.

    Null ride IDs equal each other. Merging the same rows again changes nothing.
    """
    old = old_fact.select(*FACT_COLUMNS).dropDuplicates()
    new = new_fact.select(*FACT_COLUMNS)
    replaced = new.select(F.col("ride_id").alias("_new_id"))
    return new.unionByName(old.join(replaced, F.col("ride_id").eqNullSafe(F.col("_new_id")), "left_anti"))


def fact_reconciliation(new_fact: DataFrame, old_fact: DataFrame) -> DataFrame:
    """Per ride ID in either fact: new, only_old, unchanged or changed, with the differing columns.

    One full outer join on ride ID (nulls equal), then one aggregate per ride ID;
    a column counts as changed when the new row differs from any old row.
    """
    old = old_fact.select(*FACT_COLUMNS).dropDuplicates()
    n = new_fact.select(*[F.col(c).alias(f"n_{c}") for c in FACT_COLUMNS], F.lit(True).alias("_has_new"))
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in FACT_COLUMNS], F.lit(True).alias("_has_old"))
    j = n.join(o, n["n_ride_id"].eqNullSafe(o["o_ride_id"]), "full_outer")
    diffs = [F.max(F.when(F.col("_has_new") & F.col("_has_old") & ~F.col(f"n_{c}").eqNullSafe(F.col(f"o_{c}")),
                          F.lit(1)).otherwise(F.lit(0))).alias(f"_d_{c}") for c in FACT_COLUMNS]
    per = j.groupBy(F.coalesce(F.col("n_ride_id"), F.col("o_ride_id")).alias("ride_id")).agg(
        F.max(F.coalesce(F.col("_has_new"), F.lit(False)).cast("int")).alias("_new"),
        F.max(F.coalesce(F.col("_has_old"), F.lit(False)).cast("int")).alias("_old"), *diffs)
    changed = F.filter(F.array(*[F.when(F.col(f"_d_{c}") == 1, F.lit(c)) for c in FACT_COLUMNS]),
                       lambda x: x.isNotNull())
    status = (F.when((F.col("_new") == 1) & (F.col("_old") == 0), F.lit("new"))
              .when(F.col("_new") == 0, F.lit("only_old"))
              .when(F.size(changed) == 0, F.lit("unchanged")).otherwise(F.lit("changed")))
    return per.select("ride_id", status.alias("status"),
                      F.when(status == "changed", changed).otherwise(F.array().cast("array<string>"))
                      .alias("changed_columns"))


def unfinished_loads(manifest: DataFrame, landing_files: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Accepted files without a successful load attempt started at or after the file's last change.

    ``attempts`` counts all attempts, ``last_status`` is that of the latest attempt
    (larger run ID on a tie). Everything here is one row per file or attempt.
    """
    files = (manifest.where(F.col("accepted")).select("file_path", "rows")
             .join(landing_files.select("file_path", "modified_at"), "file_path"))
    runs = load_runs.join(files.select("file_path", "modified_at"), "file_path")
    per = runs.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("_attempts"),
        F.max_by(F.col("status"), F.struct("started_at", "run_id")).alias("last_status"),
        F.count_if((F.col("status") == "succeeded") & (F.col("started_at") >= F.col("modified_at"))).alias("_ok"))
    out = files.join(per, "file_path", "left").where(F.coalesce(F.col("_ok"), F.lit(0)) == 0)
    return out.select("file_path", "modified_at", F.coalesce(F.col("_attempts"), F.lit(0)).cast("bigint")
                      .alias("attempts"), "last_status", "rows")


def load_pending_files(spark, pending: DataFrame, fact_rows: DataFrame, trips_table: str,
                       runs_table: str, started_at, root: str) -> DataFrame:
    """Load the fact rows of each pending file into ``trips_table`` and record one attempt per file.

    ``fact_rows`` carries ``source_file`` next to the fact columns. The rows replace
    stored ones with the same ride ID in a new version of the table under ``root``, so
    a load that stopped before its attempt was recorded, or a file that changed
    since its last load, can be loaded again without doubling trips. Files with a ride ID that
    repeats among the pending rows (nulls equal each other) are not loaded. Attempts
    get run IDs above the largest recorded one, status ``succeeded`` with the rows
    loaded, or ``failed``. Returns the recorded attempts.
    """
    files = pending.select(F.col("file_path").alias("source_file"))
    wanted = materialize(fact_rows.join(sized_broadcast(files), "source_file", "left_semi"))
    again = repeated_ride_ids(wanted).select(F.col("ride_id").alias("_again"))
    bad = materialize(wanted.join(again, F.col("ride_id").eqNullSafe(F.col("_again")), "left_semi")
                      .select("source_file").distinct())
    rows = wanted.join(sized_broadcast(bad), "source_file", "left_anti")
    publish_table(spark, incremental_trip_upsert(rows, spark.table(trips_table)), trips_table, root)
    loaded = rows.groupBy(F.col("source_file").alias("file_path")).agg(F.count(F.lit(1)).alias("rows_loaded"))
    base = spark.table(runs_table).agg(F.coalesce(F.max("run_id"), F.lit(0)).alias("_base")).first()._base
    attempts = materialize(
        pending.select("file_path").join(loaded, "file_path", "left")
        .join(bad.select(F.col("source_file").alias("file_path"), F.lit(True).alias("_bad")), "file_path", "left")
        .withColumn("run_id", (F.lit(base) + F.row_number().over(Window.orderBy("file_path"))).cast("bigint"))
        .select("run_id", "file_path", F.lit(started_at).cast("timestamp_ntz").alias("started_at"),
                F.lit(started_at).cast("timestamp_ntz").alias("finished_at"),
                F.when(F.col("_bad"), F.lit("failed")).otherwise(F.lit("succeeded")).alias("status"),
                F.when(F.col("_bad").isNull(), F.coalesce(F.col("rows_loaded"), F.lit(0))).cast("bigint").alias("rows_loaded")))
    attempts.write.insertInto(runs_table)
    return attempts
