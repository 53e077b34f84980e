"""Direct binary file I/O from tasks, on any filesystem supported by Arrow.

Each task attempt writes to a unique filename and reports it in its output rows. Only rows from the
attempt that Spark commits reach the index table. Readers locate files through that table, so files
orphaned by failed or speculative attempts are never read.
"""

from __future__ import annotations

import uuid
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from streetdues.sources.folders import Folder


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI, so that it resolves identically in every task."""
    return Folder(spark, location).location


def make_attempt_filename(suffix: str) -> str:
    return f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:16]}{suffix}"


def create(location: str, filename: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(location, filename)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None)


def open_for_seeking(location: str, filename: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(location, filename)
    return filesystem.open_input_file(path)


def _resolve_filesystem(location: str, filename: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(location).scheme == "file":
        return fs.LocalFileSystem(), f"{location.removeprefix('file:')}/{filename}"
    # Hadoop and Arrow use different URI schemes for S3.
    return fs.FileSystem.from_uri(
        f"{location}/{filename}".replace("s3a://", "s3://", 1)
    )
