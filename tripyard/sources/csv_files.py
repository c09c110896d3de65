"""Read a landing folder of raw trip CSV files.

``landing_listing`` lists every file under the folder (subfolders included,
empty files too) with its size, modification time and header line, in the
layout of the ``landing_files`` table, so :func:`file_manifest` decides which
files the load may read. ``read_trip_csv`` reads the accepted files into the
``trip_records`` layout with Spark's own CSV reader, once for each header layout.
``text_listing`` and ``parse_trip_csv`` do the same for files that a table holds as texts.

A file is read by one task, because a quoted value may hold line breaks and only
a reader that starts at the top can tell those from the ends of records. It is
streamed, so files may be larger than memory.
"""

import csv
import io

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from tripyard.schemas import LINEAGE_COLUMNS, RAW_COLUMNS, RAW_SCHEMA
from tripyard.sources.landing import accepted_paths, header_names
from tripyard.sources.landing_folder import LandingFolder

_BATCH_RECORDS = 10_000

# Text values read as missing, as pandas' CSV reader does by default.
MISSING_VALUE_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def _relative(path: Column, root: str) -> Column:
    """A file's path below ``root``, from the URL-encoded path that Spark reports."""
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    folder = root.rstrip("/").removeprefix("file://").removeprefix("file:") + "/"
    return F.substr(plain, F.locate(folder, plain) + F.lit(len(folder)))


def landing_listing(spark: SparkSession, root: str) -> DataFrame:
    """The ``landing_files`` table of a folder: path below it, name, size, modification time and first line of every file."""
    spark.dataSource.register(LandingFolder)
    files = spark.read.format(LandingFolder.name()).option("path", root).load()
    changed = F.to_timestamp_ntz(F.from_unixtime(F.col("mtime_ms") / 1000, "yyyy-MM-dd HH:mm:ss"))
    return files.select("file_path", "file_name", "size_bytes", changed.alias("modified_at"), "header")


def text_listing(files: DataFrame) -> DataFrame:
    """The ``landing_files`` table of files given as rows of (file_path, content); their landing time is unknown."""
    first_line = F.regexp_replace(F.substring_index("content", "\n", 1), "\r$", "")
    return files.select(
        "file_path", F.substring_index("file_path", "/", -1).alias("file_name"),
        F.coalesce(F.octet_length("content"), F.lit(0)).cast("bigint").alias("size_bytes"),
        F.lit(None).cast("timestamp_ntz").alias("modified_at"),
        F.when(F.length("content") > 0, first_line).alias("header"))


def csv_records(text: str) -> Iterator[list[str]]:
    """The records of a CSV text, its header first; lines of white space between records are skipped."""
    between = True

    def lines() -> Iterator[str]:
        nonlocal between
        for line in io.StringIO(text.removeprefix("\ufeff"), newline="\n"):
            if not between or line.strip():
                between = False
                yield line

    csv.field_size_limit(2**31 - 1)
    for record in csv.reader(lines()):
        yield record
        between = True


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("file_path").to_pylist(), batch.column("content")):
            records = csv_records(content.as_py())
            header = next(records)
            places, first = [header.index(c) for c in RAW_COLUMNS], 2
            for part in batched(records, _BATCH_RECORDS):
                columns = [pa.array([r[at] if at < len(r) else None for r in part], pa.string()) for at in places]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array([path] * len(part), pa.string()),
                     pa.array(range(first, first + len(part)), pa.int64())],
                    [*RAW_COLUMNS, "source_file", "line_no"])
                first += len(part)


def parse_trip_csv(files: DataFrame, strict: bool = True, missing_tokens: list[str] | None = None) -> DataFrame:
    """Typed records of accepted files given as (file_path, content), with ``source_file`` and ``line_no``.

    ``line_no`` numbers a file's records, the header being 1. Fields that a short
    record lacks are null, surplus ones are ignored. Empty values and those equal
    to one of ``missing_tokens`` (:data:`MISSING_VALUE_TOKENS` reproduces pandas)
    are null, quoted or not. ``strict`` fails on a time or number that does not
    parse; otherwise it becomes null.
    """
    schema = ", ".join(f"{c} string" for c in [*RAW_COLUMNS, "source_file"]) + ", line_no bigint"
    return files.select("file_path", "content").mapInArrow(_parse, schema).select(
        *[_typed(c, strict, missing_tokens or [""]) for c in RAW_COLUMNS], "source_file", "line_no")


def parse_accepted(files: DataFrame, listing: DataFrame, strict: bool = True,
                   missing_tokens: list[str] | None = None) -> DataFrame:
    """:func:`parse_trip_csv` for those of the files that the listing shows to be fit to load."""
    accepted = accepted_paths(listing).withColumnRenamed("source_file", "file_path")
    return parse_trip_csv(files.join(accepted, "file_path", "left_semi"), strict, missing_tokens)


def _literal(path: str) -> str:
    """A path that Spark's readers take as it is, whatever signs of a pattern its name holds."""
    return "".join(f"\\{c}" if c in "\\{}[]*?" else c for c in path)


def _read_layout(spark: SparkSession, root: str, names: list[str], paths: list[str]) -> DataFrame:
    """All records of files whose headers list the same names in the same order, as text.

    Lines end in LF, which leaves line breaks in quoted values as they are. A carriage return
    at the end of a record's last value is taken as part of the line end.
    """
    places = [f"c{at}" for at in range(len(names))]
    schema = T.StructType([T.StructField(name, T.StringType()) for name in [*places, "_line"]])
    rows = (spark.read.schema(schema).options(
        header=True, multiLine=True, lineSep="\n", quote='"', escape='"', emptyValue="", columnNameOfCorruptRecord="_line",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv([_literal(f"{root.rstrip('/')}/{path}") for path in paths]))

    def value(name: str) -> Column:
        at = names.index(name)
        last = F.coalesce(*places[at + 1:]).isNull() if at + 1 < len(places) else F.lit(True)
        return F.when(last, F.regexp_replace(places[at], "\r$", "")).otherwise(F.col(places[at])).alias(name)

    # lines of the wrong length carry their text in _line; those without any text are no records
    is_record = F.col("_line").isNull() | F.col("_line").rlike(r"\S") | F.col("c0").rlike(r"\S")
    return rows.where(is_record).select(
        *map(value, RAW_COLUMNS), _relative(F.col("_metadata.file_path"), root).alias("source_file"),
        F.monotonically_increasing_id().alias("line_no"))


def read_trip_csv(spark: SparkSession, root: str, listing: DataFrame, strict: bool = True,
                  missing_tokens: list[str] | None = None) -> DataFrame:
    """Delivered records of the accepted files of a folder and its ``landing_listing``.

    Values are typed as in :func:`parse_trip_csv`; ``line_no`` grows with the position in the file, with gaps. The
    driver sees one row per header layout, with the paths that Spark's reader is given.
    """
    accepted = listing.join(accepted_paths(listing).withColumnRenamed("source_file", "file_path"), "file_path", "left_semi")
    layouts = accepted.groupBy(header_names(F.col("header")).alias("names")).agg(F.sort_array(F.collect_list("file_path")).alias("paths"))
    parts = [_read_layout(spark, root, r["names"], r["paths"]) for r in layouts.collect()]
    if not parts:
        return spark.createDataFrame([], T.StructType([*RAW_SCHEMA, *T.StructType.fromDDL("source_file string, line_no bigint")]))
    return reduce(DataFrame.unionByName, parts).select(
        *(_typed(c, strict, missing_tokens or [""]) for c in RAW_COLUMNS), *LINEAGE_COLUMNS)


def _typed(name: str, strict: bool, missing_tokens: list[str]) -> Column:
    target = RAW_SCHEMA[name].dataType
    c = F.when(~F.col(name).isin(missing_tokens), F.col(name))
    if isinstance(target, T.StringType):
        return c.alias(name)
    type_name = "timestamp_ntz" if isinstance(target, T.TimestampNTZType) else "double"
    return (c.cast(type_name) if strict else c.try_cast(type_name)).alias(name)
