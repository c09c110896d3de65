"""A landing folder as a Spark data source: one row per file, of whose text only the first line is read."""

import os

from collections.abc import Iterator

from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FILES_PER_TASK = 200
_PIECE = 1 << 14


def open_folder(root: str) -> tuple[FileSystem, str]:
    """The file system and the path in it of a URI or an absolute path."""
    if "://" in root and not root.startswith("file:"):
        files, path = FileSystem.from_uri(root)
    else:
        files, path = LocalFileSystem(), root.removeprefix("file://").removeprefix("file:")
    return files, path.rstrip("/")


def first_line(files: FileSystem, path: str) -> str | None:
    """A file's first line without its end; None for an empty file."""
    found = b""
    with files.open_input_file(path) as file:
        while b"\n" not in found and (piece := file.read(_PIECE)):
            found += piece
    line = found.split(b"\n", 1)[0]
    return line.removesuffix(b"\r").decode("utf-8", "replace") if found else None


class Share(InputPartition):
    """Files of the folder itself, or one subfolder with all that lies below it."""

    def __init__(self, files: list[tuple], folder: str | None = None):
        self.files, self.folder = files, folder


def _described(info: FileInfo) -> tuple:
    return info.path, info.size, (info.mtime_ns or 0) // 1_000_000


class LandingReader(DataSourceReader):
    def __init__(self, root: str):
        self.root = root

    def partitions(self) -> list[InputPartition]:
        """The driver lists one level; tasks list the subfolders and read the first lines."""
        files, path = open_folder(self.root)
        entries = files.get_file_info(FileSelector(path))
        own = [_described(e) for e in entries if e.type == FileType.File]
        return ([Share(own[at:at + FILES_PER_TASK]) for at in range(0, len(own), FILES_PER_TASK)]
                + [Share([], e.path) for e in entries if e.type == FileType.Directory]) or [Share([])]

    def read(self, partition: Share) -> Iterator[tuple]:
        files, path = open_folder(self.root)
        below = files.get_file_info(FileSelector(partition.folder, recursive=True)) if partition.folder else []
        for name, size, changed in [*partition.files, *(_described(e) for e in below if e.type == FileType.File)]:
            yield name[len(path) + 1:], os.path.basename(name), size, changed, first_line(files, name) if size else None


class LandingFolder(DataSource):
    """``spark.read.format("landing_folder").option("path", folder)``.

    ``folder`` is local, or on HDFS, S3 or GCS.
    """

    @classmethod
    def name(cls) -> str:
        return "landing_folder"

    def schema(self) -> str:
        return "file_path string, file_name string, size_bytes bigint, mtime_ms bigint, header string"

    def reader(self, schema) -> DataSourceReader:
        return LandingReader(self.options["path"])
