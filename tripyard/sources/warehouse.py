"""Star-schema files and warehouse tables.

The build writes one folder per table: ``trips`` as CSV parts of at most
1,000,000 rows, and ``stations``, ``members`` and ``rideable`` as one CSV file
each, all with a header. CSV options are chosen so that a write followed by a
read is lossless: white space around text is kept, an empty string stays an
empty string and differs from null, quotes are doubled (the PostgreSQL CSV
convention), and timestamps carry microseconds.

The warehouse is four catalog tables whose column types (``VARCHAR(n)``,
``DECIMAL(7,4)``, ``TIMESTAMP_NTZ``) Spark enforces on insert, so an over-long
value fails that table's load. Loading replaces the previous contents.
"""

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tripyard.schemas import (
    FACT_SCHEMA, MEMBERS_SCHEMA, RIDEABLE_SCHEMA, STATION_SCHEMA, WAREHOUSE_DDL,
)

log = logging.getLogger(__name__)

TRIP_PART_ROWS = 1_000_000
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
STAR_TABLES = ["trips", "stations", "members", "rideable"]
STAR_SCHEMAS = {"trips": FACT_SCHEMA, "stations": STATION_SCHEMA,
                "members": MEMBERS_SCHEMA, "rideable": RIDEABLE_SCHEMA}

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Null is written as an unquoted empty field and an empty string as "". On
# read, a marker that cannot occur in the text stands in for the null token so
# that "" stays an empty string while an unquoted empty field still reads as null.
_READ_NULL_MARKER = "\u0000"


def write_csv_table(df: DataFrame, path: str, max_rows_per_file: int | None = None,
                    single_file: bool = False) -> None:
    """Write ``df`` as headed CSV into folder ``path``, replacing what was there."""
    out = df.coalesce(1) if single_file else df
    writer = (out.write.mode("overwrite").options(**_CSV_OPTIONS)
              .option("nullValue", "").option("emptyValue", '""'))
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    writer.csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType, strict: bool = True) -> DataFrame:
    """Read a headed CSV folder with a fixed schema; ``strict`` fails on a malformed value."""
    return (spark.read.schema(schema).options(**_CSV_OPTIONS).option("multiLine", "true")
            .option("nullValue", _READ_NULL_MARKER).option("emptyValue", "")
            .option("mode", "FAILFAST" if strict else "PERMISSIVE").csv(path))


def write_star_files(tables: dict[str, DataFrame], out_dir: str,
                     max_rows_per_file: int = TRIP_PART_ROWS) -> None:
    """Write the four star-schema tables under ``out_dir``; trips in parts of at most ``max_rows_per_file``."""
    for name in STAR_TABLES:
        df = tables[name].select(*STAR_SCHEMAS[name].fieldNames())
        if name == "trips":
            write_csv_table(df, f"{out_dir}/{name}", max_rows_per_file=max_rows_per_file)
        else:
            write_csv_table(df, f"{out_dir}/{name}", single_file=True)


def read_star_files(spark: SparkSession, star_dir: str) -> dict[str, DataFrame]:
    """The four tables of a star-schema folder, typed."""
    return {name: read_csv_table(spark, f"{star_dir}/{name}", STAR_SCHEMAS[name]) for name in STAR_TABLES}


def create_star_schema(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Drop and recreate the four warehouse tables (fact first when dropping).

    With ``location``, each table is created empty in a new folder under it, so
    recreating never collides with files of an earlier version and dropping a
    table never deletes data other readers may hold; without it the tables are
    managed by the catalog.
    """
    import uuid
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}" + (f" LOCATION '{location}/_db'" if location else ""))
    for name in reversed(list(WAREHOUSE_DDL)):
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
    for name, columns in WAREHOUSE_DDL.items():
        loc = f" LOCATION '{location.rstrip('/')}/{name}/v-{uuid.uuid4().hex}'" if location else ""
        spark.sql(f"CREATE TABLE {database}.{name} ({columns}) USING parquet{loc}")


def load_star_schema(spark: SparkSession, star_dir: str, database: str) -> None:
    """Replace the contents of the four tables with the files of ``star_dir``.

    Every table is emptied and loaded by column position from its typed CSV
    read; all fact parts are appended in one write. A value that does not fit
    its column type fails that table's load.
    """
    tables = read_star_files(spark, star_dir)
    for name in ("members", "rideable", "stations", "trips"):
        tables[name].write.insertInto(f"{database}.{name}", overwrite=True)


def folder_sizes(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Data files and bytes under each named folder (files starting with ``_`` or ``.`` are skipped)."""
    parts = []
    for name, path in paths.items():
        listing = spark.read.format("binaryFile").load(path).select("length")
        parts.append(listing.agg(F.count(F.lit(1)).alias("files"),
                                 F.coalesce(F.sum("length"), F.lit(0)).alias("size_bytes"))
                     .select(F.lit(name).alias("table_name"), "files", "size_bytes"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_table(spark: SparkSession, df: DataFrame, table: str, root: str) -> str:
    """Replace the contents of catalog table ``table`` with ``df``, atomically for readers.

    The rows are written as a new version folder under ``root``; only then is
    the table pointed at it (one catalog update), so a reader sees either the
    old version or the new one, never a partial write. Earlier versions stay
    in place for readers that already hold them.
    """
    import uuid
    version = f"{root.rstrip('/')}/{table.replace('.', '_')}/v-{uuid.uuid4().hex}"
    df.write.parquet(version)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{version}'")
    return version
