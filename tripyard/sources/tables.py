"""Read the trip tables stored as Parquet, one dataset per table name in a folder."""

from pyspark.sql import DataFrame, SparkSession

# Tables of a trip folder: delivered rows, the landing listing, earlier load
# attempts, and the warehouse as the previous run left it.
TABLE_NAMES = [
    "trip_records", "landing_files", "load_runs",
    "fact_trips", "dim_stations", "dim_members", "dim_rideable",
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read ``<folder>/<name>.parquet``; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
