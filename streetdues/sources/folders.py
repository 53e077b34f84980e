"""Hadoop FileSystem and file streaming helpers for local, HDFS and object store paths."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader


class Folder:
    """A directory on any file system accessible to Spark."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._hadoop_path(location)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self.location: str = self._path.toString()

    def exists(self, child: str = ".") -> bool:
        return self._files.exists(self._hadoop_path(self._path, child))

    def is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def size(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def move_to(self, destination: str) -> None:
        """Atomically rename this file or directory, overwriting any file at ``destination``."""
        # A local rename overwrites by default. Other file systems need the explicit OVERWRITE option.
        if self.location.startswith("file:") and self._files.rename(
            self._path, self._hadoop_path(destination)
        ):
            return
        hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
        rename_options = self._spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
        file_context = hadoop_fs.FileContext.getFileContext(
            self._path.toUri(), self._files.getConf()
        )
        file_context.rename(self._path, self._hadoop_path(destination), rename_options)

    def read(self, file_name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._hadoop_path(self._path, file_name))
        try:
            return stream.readAllBytes()
        finally:
            stream.close()

    def put(self, file_name: str, content: bytes) -> None:
        """Write a small file atomically, so readers see either the old or the new content."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.create(temp_name, content)
        Folder(self._spark, f"{self.location}/{temp_name}").move_to(
            f"{self.location}/{file_name}"
        )

    def create(self, file_name: str, content: bytes = b"") -> None:
        """Create a small file. Raises if the file already exists."""
        stream = self._files.create(self._hadoop_path(self._path, file_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()


def read_file_stream(
    spark: SparkSession, reader: DataStreamReader, location: str
) -> DataFrame:
    """Stream files from ``location``. Spark only monitors directories, so a single file needs a glob filter."""
    source = Folder(spark, location)
    if not source.is_file():
        return reader.option("recursiveFileLookup", True).load(location)
    parent_dir, _, file_name = source.location.rpartition("/")
    return reader.option("pathGlobFilter", file_name).load(parent_dir)
