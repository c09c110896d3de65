"""A warehouse whose tables change together: each commit is one snapshot that names the current files of every table.

New files are written first and touch nothing that readers see. The snapshot is then
added as one small file, whose appearance is the commit: a load that stops
before it leaves the previous snapshot in force for all tables. A table may
consist of parts, so that a change rewrites only some of them. One writer at a time.
"""

import uuid

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_SCHEMA = "snapshot long, label string, table_name string, part string, path string"


@dataclass
class Snapshot:
    """``label`` says what was loaded last; ``paths`` maps each table to its parts' folders."""

    number: int
    label: str | None
    paths: dict[str, dict[str, str]]


class SnapshotWarehouse:
    """Tables under ``root``, a path that all executors share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def current(self) -> Snapshot:
        """The latest snapshot; number 0 without tables before the first commit."""
        try:
            log = self.spark.read.schema(_SCHEMA).parquet(f"{self.root}/snapshots")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return Snapshot(0, None, {})
        last = log.agg({"snapshot": "max"}).first()[0]
        found = Snapshot(last or 0, None, {})
        for row in log.where(log.snapshot == last).collect():  # one row per table and part
            found.label = row.label
            found.paths.setdefault(row.table_name, {})[row.part] = row.path
        return found

    def read(self, paths: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write(self, rows: DataFrame, table: str, part_col: str | None = None) -> dict[str, str]:
        """Write new files of a table and return their folders, one for each value of ``part_col``."""
        path = f"{self.root}/{table}/{uuid.uuid4().hex}"
        if part_col is None:
            rows.write.parquet(path)
            return {"": path}
        parts = [r[0] for r in rows.select(part_col).distinct().collect()]
        rows.write.partitionBy(part_col).parquet(path)
        return {part: f"{path}/{part_col}={part}" for part in parts}

    def commit(self, label: str, paths: dict[str, dict[str, str]]) -> Snapshot:
        """Make these the current files of all tables, in one step."""
        number = self.current().number + 1
        rows = [(number, label, table, part, path) for table, parts in paths.items() for part, path in parts.items()]
        self.spark.createDataFrame(rows, _SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/snapshots")
        return Snapshot(number, label, paths)
