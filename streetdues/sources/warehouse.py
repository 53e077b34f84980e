"""Warehouse tables stored as Parquet directories under one root and registered in the Spark catalog.

Full and partition-level overwrites always write to a new directory (see ``editions``), so readers
never see a partial write and a job can read the table it is overwriting. Tables are partitioned
by year, batch or hash bucket of a key; an update reads and rewrites only the affected buckets.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from streetdues.operators.joins import lookup
from streetdues.operators.sieve import (
    SplitFn,
    build_bloom_filter,
    split_by_bloom_filter,
)
from streetdues.session import (
    input_bytes,
    run_concurrently,
    target_partition_bytes,
    num_partitions_for_size,
)
from streetdues.sources import catalog
from streetdues.sources.editions import TableVersion, VersionStore
from streetdues.sources.folders import Folder
from streetdues.sources.scratch import is_scratch_path, new_scratch_path, staged

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")
MIN_BUCKETS = 16
MAX_FILES_PER_BUCKET = 8

_PART_NAME_PATTERN = re.compile(r"[A-Za-z0-9][\w.-]*", re.ASCII)
# Sentinel bucket ID for staging rows that a merge may change. It is never published as part of the table.
_PENDING = -1


@dataclass(frozen=True)
class Table:
    """The identifier and storage layout of a warehouse table.

    Attributes:
        bucket_by: The key column for lookups and upserts, for tables that are updated incrementally.
        partition_by: An integer partition column, for tables that are overwritten by partition.
        listed: Whether to register the table in the catalog. False for a job's internal tables.
    """

    layer: str
    name: str
    bucket_by: str | None = None
    partition_by: str | None = None
    listed: bool = True


@dataclass(frozen=True)
class Buckets:
    """The existing ``rows`` of selected table buckets, with a single-use callback to ``replace`` them atomically.

    Attributes:
        replace: Takes the new rows and, optionally, a staging directory from ``copy_unflagged`` to append them to.
        copy_unflagged: Takes ``rows`` with a flag column and stages the unflagged rows without a shuffle.
            Returns the flagged rows and the staging directory.
        worth_sifting: Whether a merge uses a Bloom filter to avoid shuffling unaffected rows, at the cost of
            an extra file per bucket.
    """

    key: str
    rows: DataFrame
    replace: Callable[..., None]
    copy_unflagged: SplitFn
    worth_sifting: bool = False

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the existing rows whose key appears in ``df``, using a null-safe semi join."""
        return lookup(
            self.rows, df.select(self.key), [self.key], "left_semi", null_safe=True
        )

    def upsert(self, updates_df: DataFrame, matched: DataFrame | None = None) -> None:
        """Insert ``updates_df``, replacing any existing rows with the same keys.

        If the keys of ``matching(updates_df)`` are already known, pass them as ``matched`` to skip a lookup.
        """
        keys = (updates_df if matched is None else matched).select(self.key)

        def apply_updates(existing_df: DataFrame) -> DataFrame:
            return lookup(
                existing_df, keys, [self.key], "left_anti", null_safe=True
            ).unionByName(updates_df)

        self.merge(keys, apply_updates, all_stored=matched is not None)

    def merge(
        self,
        keys: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        all_stored: bool = False,
    ) -> None:
        """Replace the existing rows that match ``keys`` with the output of ``merge_fn``, which may add new rows.

        ``merge_fn`` may also receive rows with other keys and must return those unchanged.
        Set ``all_stored`` to skip the key lookup when every key is known to exist in the table.
        """
        if not self.worth_sifting:
            self.replace(merge_fn(self.rows))
            return
        affected_keys = (
            keys
            if all_stored
            else self.rows.select(self.key).intersect(keys.select(self.key).distinct())
        )
        with staged(build_bloom_filter(affected_keys, self.key)) as bloom_filter:
            candidates_df, staging_dir = split_by_bloom_filter(
                self.rows, self.key, bloom_filter, split=self.copy_unflagged
            )
        self.replace(merge_fn(candidates_df), staging_dir)


class Warehouse:
    """Reads and writes the tables under ``root``.

    Args:
        root: A directory on shared storage. If omitted, published tables are overwritten at their current
            location and other tables are written to a new directory under ``spark.checkpoint.dir``.
        namespace_prefix: Prefix for the layer names in the catalog, used to isolate environments. It may
            start with a catalog name. None disables catalog registration.
        file_format: Any self-describing Spark file format, such as ``parquet`` or ``orc``.
        buckets: The bucket count for incrementally updated tables. A table with a different count is
            rebucketed on its next update. By default the count is based on the size of the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        namespace_prefix: str | None = "",
        file_format: str = "parquet",
        buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root or new_scratch_path(spark, "warehouse")).location
        self.namespace_prefix = namespace_prefix
        self.file_format = file_format
        self.buckets = buckets
        self._has_root = bool(root)
        self._locations: dict[Table, str] = {}
        self._entries_before_write: dict[Table, catalog.CatalogEntry | None] = {}

    @classmethod
    def private_unless_at(
        cls, spark: SparkSession, root: str | None, namespace_prefix: str = ""
    ) -> Warehouse:
        """Return the warehouse at ``root`` or, without a root, an empty one isolated from published tables."""
        return cls(spark, root, namespace_prefix if root else None)

    def location(self, table: Table) -> str:
        if table not in self._locations:
            path_suffix = f"/{table.layer}/{table.name}"
            entry = None if self._has_root else self._entry(table)
            root, found, _ = (entry.location if entry else "").rpartition(
                f"{path_suffix}/"
            )
            self._locations[table] = (
                root if found and not is_scratch_path(root) else self.root
            ) + path_suffix
        return self._locations[table]

    def is_listed(self, table: Table) -> bool:
        return table.listed and self.namespace_prefix is not None

    def catalog_name(self, table: Table) -> str:
        return f"{self.namespace_prefix or ''}{table.layer}.{table.name}"

    def last_edition(self, table: Table) -> TableVersion | None:
        """Return the latest committed table version, or None if there is none yet."""
        return self._editions(table).current()

    def exists(self, table: Table) -> bool:
        return self.last_edition(table) is not None

    def read_table(self, table: Table) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        version = self._editions(table).required()
        return self._read(table, version, version.parts)

    def overwrite_table(
        self, df: DataFrame, table: Table, run: str | None = None
    ) -> DataFrame:
        """Like ``replace_table``, but reject a schema that differs from the stored or catalog schema."""
        return self.replace_table(self._conform(df, table), table, run)

    def replace_table(
        self, df: DataFrame, table: Table, run: str | None = None
    ) -> DataFrame:
        """Replace the table's data and schema, unless ``run`` is already committed, and return the stored rows."""
        version = self.last_edition(table) if run else None
        if version and version.run == run:
            log.info("%s is already finished", self.catalog_name(table))
        else:
            version = TableVersion.whole(VersionStore.draft(), run, df.schema.json())
            self._save(df, table, version.folder)
        self.publish(table, version)
        return self._read(table, version, version.parts)

    def overwrite_parts(
        self, partitions: Mapping[str | int, DataFrame], table: Table
    ) -> DataFrame:
        """Add or overwrite only the given partitions and return their stored rows."""
        if table.partition_by:
            partitions = {
                name: df.select(lit(name).alias(table.partition_by), "*")
                for name, df in partitions.items()
            }
        partitions = {
            _validate_part_name(name): self._conform(df, table)
            for name, df in partitions.items()
        }
        staging_dir = VersionStore.draft()
        folders = {name: f"{staging_dir}/{name}" for name in partitions}
        run_concurrently(
            self.spark,
            *(
                partial(self._save, partitions[name], table, folders[name])
                for name in partitions
            ),
        )
        base_version = self.last_edition(table) or TableVersion(
            staging_dir, {}, staging_dir, next(iter(partitions.values())).schema.json()
        )
        version = base_version._replace(
            folder=staging_dir, parts=base_version.parts | folders
        )
        self.publish(table, version)
        return self._read(table, version, partitions)

    def append_batch(self, df: DataFrame, table: Table, batch_id: int) -> None:
        """Idempotently append a micro-batch to a table that contains only micro-batches."""
        location = self.location(table)
        staging_dir = VersionStore.draft()
        if not Folder(self.spark, location).exists(f"batch-{batch_id}"):
            self._save(self._conform(df, table), table, staging_dir)
            Folder(self.spark, f"{location}/{staging_dir}").move_to(
                f"{location}/batch-{batch_id}"
            )
        self.publish(
            table,
            TableVersion(
                staging_dir, {"batches": "batch-*"}, staging_dir, df.schema.json()
            ),
        )

    def replace_buckets(self, df: DataFrame, table: Table, run: str) -> None:
        """Bucket ``df`` and overwrite the whole table with it, unless ``run`` is already committed."""
        version = self.last_edition(table)
        if not version or version.run != run:
            self._write_buckets(table, {}, run, self._bucket_count(df), df)

    def open_buckets(
        self,
        table: Table,
        keys: DataFrame,
        like: DataFrame | None = None,
        more_keys: DataFrame | None = None,
        new_run: str | None = None,
    ) -> Buckets:
        """Open the buckets that the ``bucket_by`` values of ``keys`` and ``more_keys`` hash to.

        A missing table is treated as empty, with the schema of ``like`` if given and otherwise of ``keys``.
        An unbucketed table is treated as a single bucket and is bucketed when replaced.
        ``more_keys`` is not read if ``keys`` already covers every bucket.
        With ``new_run``, the table is treated as missing and fully overwritten under that run ID.
        """
        version = None if new_run else self.last_edition(table)
        if version and version.buckets and self.buckets in (None, version.buckets):
            num_buckets = version.buckets
            selected_buckets = _collect_bucket_names(keys, table, num_buckets)
            if more_keys is not None and len(selected_buckets) < num_buckets:
                selected_buckets |= _collect_bucket_names(more_keys, table, num_buckets)
            existing_df = self._read(
                table, version, selected_buckets & version.parts.keys()
            )
            unopened_buckets = {
                name: folder
                for name, folder in version.parts.items()
                if name not in selected_buckets
            }
            use_bloom_filter = _should_avoid_full_shuffle(
                existing_df, len(version.parts) - len(unopened_buckets)
            )
        else:
            template_df = keys if like is None else like
            existing_df = (
                self._read(table, version, version.parts)
                if version
                else template_df.limit(0)
            )
            num_buckets = self._bucket_count(existing_df if version else template_df)
            unopened_buckets = {}
            use_bloom_filter = False
        write = partial(
            self._write_buckets,
            table,
            unopened_buckets,
            version.run if version else new_run or VersionStore.draft(),
            num_buckets,
        )

        def replace(new_df: DataFrame, staging_dir: str | None = None) -> None:
            write(self._conform(new_df, table), staging_dir)

        return Buckets(
            table.bucket_by,
            existing_df,
            replace,
            partial(self._copy_unflagged, table, num_buckets),
            use_bloom_filter,
        )

    def superseded_folders(self) -> Iterator[str]:
        """Yield directories that no table references. They can be deleted once no running query reads them."""
        for layer in LAYERS:
            for name in sorted(Folder(self.spark, f"{self.root}/{layer}").children()):
                yield from VersionStore(
                    self.spark, f"{self.root}/{layer}/{name}"
                ).superseded()

    def publish(self, table: Table, version: TableVersion) -> None:
        """Commit a fully written version as the current one. Subclasses can audit it first."""
        self._editions(table).switch_to(version)
        if self.is_listed(table):
            self._register(table, version)
            del self._entries_before_write[table]

    def _register(self, table: Table, version: TableVersion) -> None:
        """Point the catalog entry at the version's files, or copy the rows if the entry cannot be relocated."""
        name = self.catalog_name(table)
        location = self.location(table)
        entry = self._entry(table)
        register_args = (self.spark, name, _parse_schema(version), self.file_format)
        if entry and not self._may_move(entry, location):
            catalog.replace_table(
                self._read(table, version, version.parts), name, entry.file_format
            )
        elif table.partition_by:
            folders = {
                value: f"{location}/{folder}" for value, folder in version.parts.items()
            }
            catalog.register_partitioned_table(
                *register_args, location, table.partition_by, folders
            )
        else:
            folders = ",".join(version.parts.values()) or version.folder
            catalog.register_table(
                *register_args,
                (
                    f"{location}/{{{folders}}}"
                    if "," in folders
                    else f"{location}/{folders}"
                ),
            )

    def _may_move(self, entry: catalog.CatalogEntry, location: str) -> bool:
        is_warehouse_owned = entry.location.startswith(location) or is_scratch_path(
            entry.location
        )
        return entry.kind != "MANAGED" and (self._has_root or is_warehouse_owned)

    def _entry(self, table: Table) -> catalog.CatalogEntry | None:
        if self.is_listed(table) and table not in self._entries_before_write:
            self._entries_before_write[table] = catalog.describe_table(
                self.spark, self.catalog_name(table)
            )
        return self._entries_before_write.get(table)

    def _editions(self, table: Table) -> VersionStore:
        return VersionStore(self.spark, self.location(table))

    def _conform(self, df: DataFrame, table: Table) -> DataFrame:
        self._entries_before_write.pop(table, None)
        if entry := self._entry(table):
            catalog.enforce_schema(df, entry.columns, self.catalog_name(table))
        if version := self.last_edition(table):
            df = catalog.enforce_schema(
                df,
                catalog.column_types(_parse_schema(version)),
                self.catalog_name(table),
            )
        return df

    def _read(
        self, table: Table, version: TableVersion, partitions: Iterable[str]
    ) -> DataFrame:
        if folders := [
            f"{self.location(table)}/{version.parts[name]}"
            for name in sorted(partitions)
        ]:
            return self.spark.read.load(
                folders, self.file_format, _parse_schema(version)
            )
        return self.spark.createDataFrame([], _parse_schema(version)).limit(0)

    def _save(
        self,
        df: DataFrame,
        table: Table,
        folder: str,
        *partition_by: str,
        mode: str | None = None,
    ) -> None:
        df.write.save(
            f"{self.location(table)}/{folder}",
            self.file_format,
            mode,
            list(partition_by),
        )

    def _add_to_draft(
        self, df: DataFrame, table: Table, staging_dir: str
    ) -> dict[str, str]:
        """Append ``df`` to ``staging_dir``, partitioned by ``bucket``, and return the path of every staged bucket."""
        self._save(
            df.sortWithinPartitions("bucket", table.bucket_by),
            table,
            staging_dir,
            "bucket",
            mode="append",
        )
        staged_names = Folder(
            self.spark, f"{self.location(table)}/{staging_dir}"
        ).children()
        return {
            name: f"{staging_dir}/{name}"
            for name in staged_names
            if name.startswith("bucket=")
        }

    def _copy_unflagged(
        self, table: Table, num_buckets: int, df: DataFrame, flag_col: str
    ) -> tuple[DataFrame, str | None]:
        """Split ``df`` in a single write; return the flagged rows and the staging directory of the rest, if any."""
        bucket = when(col(flag_col), _PENDING).otherwise(_bucket_id(table, num_buckets))
        staging_dir = VersionStore.draft()
        pending_buckets = {f"bucket={_PENDING}"}
        bucket_dirs = self._add_to_draft(
            df.withColumn("bucket", bucket).drop(flag_col), table, staging_dir
        )
        flagged_df = self._read(
            table,
            TableVersion(
                staging_dir, bucket_dirs, staging_dir, df.drop(flag_col).schema.json()
            ),
            pending_buckets & bucket_dirs.keys(),
        )
        return flagged_df, (
            staging_dir if bucket_dirs.keys() - pending_buckets else None
        )

    def _bucket_count(self, df: DataFrame) -> int:
        return self.buckets or max(
            MIN_BUCKETS, num_partitions_for_size(df.sparkSession, input_bytes(df))
        )

    def _write_buckets(
        self,
        table: Table,
        unopened_buckets: dict[str, str],
        run: str,
        num_buckets: int,
        df: DataFrame,
        staging_dir: str | None = None,
    ) -> None:
        bucketed_df = _repartition_by_bucket(
            df.withColumn("bucket", _bucket_id(table, num_buckets)),
            num_buckets - len(unopened_buckets),
        )
        staging_dir = staging_dir or VersionStore.draft()
        bucket_dirs = self._add_to_draft(bucketed_df, table, staging_dir)
        bucket_dirs.pop(f"bucket={_PENDING}", None)
        if unexpected_buckets := sorted(bucket_dirs.keys() & unopened_buckets.keys()):
            raise ValueError(
                f"{table.name}: rows were given for {unexpected_buckets[0]}, which was not opened"
            )
        self.publish(
            table,
            TableVersion(
                staging_dir,
                unopened_buckets | bucket_dirs,
                run,
                df.schema.json(),
                num_buckets,
            ),
        )


def _bucket_id(table: Table, num_buckets: int) -> Column:
    # Shuffles use a different hash function, so rows from a few buckets still spread across all join tasks.
    return pmod(xxhash64(table.bucket_by), lit(num_buckets))


def _collect_bucket_names(keys: DataFrame, table: Table, num_buckets: int) -> set[str]:
    return {
        f"bucket={bucket_id}"
        for (bucket_id,) in keys.select(_bucket_id(table, num_buckets))
        .distinct()
        .collect()
    }


def _repartition_by_bucket(df: DataFrame, buckets: int) -> DataFrame:
    """Repartition by bucket to limit the file count, while splitting skewed buckets across tasks."""
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return df.hint("rebalance", col("bucket"))
    # Spark ignores the rebalance hint when AQE is disabled, as in the micro-batches of a stateful stream.
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return df.repartitionByRange(max(1, buckets), "bucket", F.hash(*hashable_cols))


def _should_avoid_full_shuffle(existing_df: DataFrame, buckets: int) -> bool:
    """Return True unless the buckets are small or have enough files to need compaction by a full shuffle."""
    size_bytes = input_bytes(existing_df) or 0
    partition_bytes = target_partition_bytes(existing_df.sparkSession)
    return size_bytes > partition_bytes / 4 and len(
        existing_df.inputFiles()
    ) < MAX_FILES_PER_BUCKET * max(buckets, size_bytes // partition_bytes)


def _parse_schema(version: TableVersion) -> StructType:
    return StructType.fromJson(json.loads(version.schema))


def _validate_part_name(name: str | int) -> str:
    if not _PART_NAME_PATTERN.fullmatch(str(name)):
        raise ValueError(
            f"the name of a part may hold only letters, digits, '_', '.' and '-': {name!r}"
        )
    return str(name)
