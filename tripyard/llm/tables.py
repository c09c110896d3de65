"""Read document tables, keep intermediate tables in the cluster's shared folder, and map texts in batches."""

import uuid

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from tripyard.operators import checkpoint_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path under ``spark.checkpoint.dir``, which the whole cluster shares."""
    return f"{checkpoint_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps neither recompute it nor depend on live executors.

    Its shuffle files go as soon as it is written; otherwise those of all steps would fill the disks together.
    """
    return _written_to(new_folder(df.sparkSession, name), df)


@contextmanager
def passing(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` as by ``written`` for the steps of a ``with`` block, which must write what they make of it; then its files go."""
    path, spark = new_folder(df.sparkSession, name), df.sparkSession
    try:
        yield _written_to(path, df)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def _written_to(path: str, df: DataFrame) -> DataFrame:
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Just (id, text); a null text reads as empty."""
    return documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


class Shared:
    """One object that the tasks of a worker process share, such as a loaded tokenizer.

    It goes when a task asks for another or maps texts without it, so that idle workers stay small.
    """

    key = value = None
    used = False

    @classmethod
    def get(cls, key: str, make: Callable[[], object]) -> object:
        if cls.key != key:
            cls.value = None
            cls.key, cls.value = key, make()
        cls.used = True
        return cls.value


def map_texts(docs: DataFrame, make: Callable[[], Callable[[str], tuple]], schema: str) -> DataFrame:
    """(doc_id, text) to (doc_id, *values) by a function of one text.

    ``make`` runs once per task and returns that function, so tables it builds are shared by the task's rows.
    """
    fields = StructType.fromDDL(schema).names
    kind = docs.schema["doc_id"].dataType.simpleString()
    out_schema = f"doc_id {kind}, {schema}"
    arrow = docs.sparkSession.createDataFrame([], out_schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        Shared.used = False
        values_of = make()
        if not Shared.used:
            Shared.key = Shared.value = None
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                columns = list(zip(*(values_of(t.as_py()) for t in part.column("text")))) or [[]] * len(fields)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, f.type) for c, f in zip(columns, list(arrow)[1:]))],
                    schema=arrow)
        pa.default_memory_pool().release_unused()

    return docs.select("doc_id", "text").mapInArrow(run, out_schema)
