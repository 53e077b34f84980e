"""Distribute this package to executors for the few steps that run Python code in tasks."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from streetdues.sources.folders import Folder
from streetdues.sources.scratch import new_scratch_path

_distribution_lock = threading.Lock()
_distributed_app_ids: set[str] = set()


def distribute_package(spark: SparkSession) -> None:
    """Zip and distribute this package once per application, so executors do not need it installed."""
    with _distribution_lock:
        if spark.sparkContext.applicationId in _distributed_app_ids:
            return
        package_dir = Path(__file__).parents[1]
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module_path.relative_to(package_dir.parent)),
                    module_path.read_bytes(),
                )
        staging_dir = Folder(spark, new_scratch_path(spark, "code"))
        staging_dir.create("streetdues-tasks.zip", zip_buffer.getvalue())
        spark.sparkContext.addPyFile(f"{staging_dir.location}/streetdues-tasks.zip")
        _distributed_app_ids.add(spark.sparkContext.applicationId)
