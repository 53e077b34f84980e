"""Versioned outputs with atomic publishing.

Overwriting in place exposes partial results and loses the previous output if the job fails. Instead,
each write goes to a new directory and is committed by updating a small pointer file. Nothing is deleted,
so running queries can still read their files; storage retention policies can expire old versions.
"""

from __future__ import annotations

import json
import uuid
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import SparkSession

from streetdues.sources.folders import Folder

_POINTER_FILE = "_CURRENT"


class TableVersion(NamedTuple):
    """Metadata for one version of an output. Paths are relative to the output's location.

    Attributes:
        folder: The directory this version was written to.
        parts: The directory of each partition. Unchanged partitions point to earlier versions.
        run: The ID of the run that last wrote the output in full.
        schema: The schema, if the output is a table.
        buckets: The number of buckets, if the output is bucketed by key.
    """

    folder: str
    parts: dict[str, str]
    run: str
    schema: str | None = None
    buckets: int | None = None

    @classmethod
    def whole(
        cls, folder: str, run_id: str | None = None, schema: str | None = None
    ) -> TableVersion:
        return cls(folder, {"whole": folder}, run_id or folder, schema)


class VersionStore:
    """Tracks the versions of one output. Supports a single writer and multiple concurrent readers."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.location

    @staticmethod
    def draft() -> str:
        """Generate a unique directory name for the next version. Names sort chronologically."""
        return f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:6]}"

    def current(self) -> TableVersion | None:
        return (
            TableVersion(**json.loads(self._folder.read(_POINTER_FILE)))
            if self._folder.exists(_POINTER_FILE)
            else None
        )

    def required(self) -> TableVersion:
        if not (version := self.current()):
            raise FileNotFoundError(f"nothing is published at {self.location}")
        return version

    def switch_to(self, version: TableVersion) -> None:
        self._folder.put(
            _POINTER_FILE, json.dumps(version._asdict(), indent=1).encode()
        )

    def superseded(self) -> list[str]:
        """List directories from earlier writes that the current version no longer references."""
        if not (version := self.current()):
            return []
        referenced = set(version.parts.values())
        partially_referenced = {
            path.partition("/")[0] for path in referenced
        } - referenced
        candidates = []
        for name in self._folder.children():
            if name in partially_referenced:
                children = Folder(self._spark, f"{self.location}/{name}").children()
                candidates += (
                    f"{name}/{child}" for child in children if not child.startswith("_")
                )
            elif name[0].isdigit() and name < version.folder:
                candidates.append(name)
        return sorted(
            f"{self.location}/{path}" for path in candidates if path not in referenced
        )
