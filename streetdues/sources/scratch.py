"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from streetdues.session import is_local, run_concurrently
from streetdues.sources.folders import Folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("to_release", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not checkpoint_dir and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="streetdues-"))
    return (checkpoint_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/streetdues/{prefix}-{uuid.uuid4().hex}"


def is_scratch_path(location: str) -> bool:
    """Return whether ``location`` is at or under a path generated by ``new_scratch_path`` in any run."""
    return re.search(r"/streetdues/[\w-]+-[0-9a-f]{32}(/|$)", location) is not None


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a reliable checkpoint. Use for results that are read multiple times."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to Parquet so that downstream joins get accurate size statistics.

    A checkpoint inherits its plan's size estimate, and iterative joins compound that estimate on each
    iteration. Files report their actual size, so Spark broadcasts them exactly when they are small.
    """
    return _round_trip_parquet(rows, new_scoped_scratch_path(rows.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame], **options: int
) -> DataFrame:
    """Materialize the result of ``build_df`` to Parquet, then delete its intermediate scratch directories.

    ``options`` are passed to the Parquet writer.
    """
    folder = new_scoped_scratch_path(spark)
    with releasing_work():
        return _round_trip_parquet(build_df(), folder, **options)


def new_scoped_scratch_path(spark: SparkSession) -> str:
    """Return a new path, deleted when the innermost ``releasing_work`` block exits or kept if there is none."""
    stack = _cleanup_stack.get()
    return (
        new_scratch_path(spark, "pass")
        if stack is None
        else stack.enter_context(temporary_folder(spark))
    )


@contextmanager
def releasing_work() -> Iterator[None]:
    """Delete the scoped scratch directories created in this block on exit, even if it fails.

    DataFrames returned by operators read from these directories, so write or collect them inside the block.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query in this block, unless the session already configures it.

    Otherwise, shuffle files remain until garbage collection and accumulate across steps.
    """
    with ExitStack() as stack:
        if spark.conf.get(_SHUFFLE_CLEANUP, None) is None:
            spark.conf.set(_SHUFFLE_CLEANUP, True)
            stack.callback(spark.conf.unset, _SHUFFLE_CLEANUP)
        yield


@contextmanager
def staged(rows: DataFrame, reader: SparkSession | None = None) -> Iterator[DataFrame]:
    """Materialize ``rows`` to a temporary Parquet directory that is deleted on exit.

    If ``reader`` is given, operations on the result use that session and its configuration.
    """
    with temporary_folder(rows.sparkSession) as folder:
        yield _round_trip_parquet(rows, folder, reader)


@contextmanager
def temporary_folder(spark: SparkSession, inside: str | None = None) -> Iterator[str]:
    """Yield a new scratch path, or a hidden path under ``inside`` if given, and delete it on exit."""
    folder = (
        f"{inside}/_draft-{uuid.uuid4().hex}"
        if inside
        else new_scratch_path(spark, "stage")
    )
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _round_trip_parquet(
    rows: DataFrame, folder: str, reader: SparkSession | None = None, **options: int
) -> DataFrame:
    # Small row groups limit writer buffer sizes and let a file be split across many tasks.
    rows.write.option("parquet.block.size", 16 << 20).options(**options).parquet(
        folder, compression="zstd"
    )
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(folder)


@contextmanager
def staged_apart(rows: DataFrame, part: Column) -> Iterator[dict[str, str]]:
    """Stage ``rows`` in one pass as Parquet partitioned by ``part``, and delete the files on exit.

    Yields a mapping from partition value to path, so each partition can be read independently.
    ``part`` should have low-cardinality, path-safe values, such as quarters.
    """
    with temporary_folder(rows.sparkSession) as folder:
        rows.withColumn("part", part).write.partitionBy("part").parquet(folder)
        names = sorted(Folder(rows.sparkSession, folder).children())
        yield {
            name.removeprefix("part="): f"{folder}/{name}"
            for name in names
            if name.startswith("part=")
        }
