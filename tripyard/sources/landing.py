"""Landing-file manifest: which delivered files the trip load may read.

A file is accepted when it lies directly in the landing folder (no ``/`` in its
relative path), ends in ``.csv`` (case matters), is not empty, and its header
holds all 13 raw column names. The header is read as CSV: one leading byte-order
mark is dropped, names are split on commas and lose one pair of surrounding
double quotes; names then match exactly, in any order, extra names ignored.
Rejected files are listed with the names they lack instead of failing the run.
"""

from pyspark.sql import Column, DataFrame, functions as F

from tripyard.operators import sized_broadcast
from tripyard.schemas import RAW_COLUMNS

_BYTES_PER_MIB = 1024 * 1024


def header_names(header: Column) -> Column:
    """Column names of a header line, as an array of strings (null for a null header)."""
    no_bom = F.regexp_replace(header, "^\ufeff", "")
    return F.transform(F.split(no_bom, ",", -1), lambda n: F.regexp_replace(n, r'^"(.*)"$', "$1"))


def missing_columns(header: Column) -> Column:
    """Required raw names absent from the header, in standard order; all 13 for a null header."""
    found = F.coalesce(header_names(header), F.array().cast("array<string>"))
    required = F.array(*[F.lit(c) for c in RAW_COLUMNS])
    return F.filter(required, lambda name: ~F.array_contains(found, name))


def file_manifest(landing_files: DataFrame, trip_records: DataFrame) -> DataFrame:
    """One row per landing file: acceptance, missing names, size in MiB and data rows.

    ``rows`` counts delivered rows of accepted files (0 when none) and is null
    for rejected ones. The row counts are one aggregate over the trip rows, which
    Spark combines per partition before a shuffle of one row per file.
    """
    missing = missing_columns(F.col("header"))
    listing = landing_files.select(
        "file_path", "file_name",
        (~F.col("file_path").contains("/")
         & F.col("file_path").endswith(".csv")
         & (F.col("size_bytes") > 0)
         & (F.size(missing) == 0)).alias("accepted"),
        missing.alias("missing"),
        F.bround(F.col("size_bytes") / F.lit(float(_BYTES_PER_MIB)), 2).alias("size_mb"),
    )
    counts = trip_records.groupBy(F.col("source_file").alias("file_path")).agg(
        F.count(F.lit(1)).alias("_rows"))
    return (listing.join(counts, "file_path", "left")
            .select("file_path", "file_name", "accepted", "missing", "size_mb",
                    F.when(F.col("accepted"), F.coalesce(F.col("_rows"), F.lit(0)))
                    .cast("bigint").alias("rows")))


def manifest_summary(manifest: DataFrame) -> DataFrame:
    """One row over accepted files: count, data rows and total MiB (sum of rounded sizes, rounded again)."""
    acc = manifest.where(F.col("accepted"))
    return acc.agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.bround(F.sum("size_mb"), 2), F.lit(0.0)).cast("double").alias("total_size_mb"),
    )


def accepted_paths(landing_files: DataFrame) -> DataFrame:
    """Paths of accepted files, computed from the listing alone (no trip rows needed)."""
    missing = missing_columns(F.col("header"))
    return landing_files.where(
        ~F.col("file_path").contains("/")
        & F.col("file_path").endswith(".csv")
        & (F.col("size_bytes") > 0)
        & (F.size(missing) == 0)
    ).select(F.col("file_path").alias("source_file")).distinct()


def accepted_trip_rows(trip_records: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Delivered rows of accepted files only.

    The accepted-path list has one row per file; it is broadcast when small
    enough (checked), so the trip rows are filtered where they are read.
    """
    paths = sized_broadcast(accepted_paths(landing_files))
    return trip_records.join(paths, "source_file", "left_semi")
