"""Read, write and register Spark catalog tables using two- or three-part names.

``read_table``, ``overwrite_table`` and ``replace_table`` work on regular tables, including those created
elsewhere. The ``register_`` functions define external tables over existing files and only change metadata.
"""

from __future__ import annotations

import threading
from collections.abc import Mapping
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Job branches run in separate threads and may access the same namespace concurrently.
_CATALOG_LOCK = threading.RLock()


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's schema does not match the target table's."""


class CatalogEntry(NamedTuple):
    """Catalog metadata for a table or view. ``kind`` is ``MANAGED``, ``EXTERNAL`` or ``VIEW``."""

    columns: dict[str, str]
    kind: str | None
    file_format: str | None
    location: str


def describe_table(spark: SparkSession, table_name: str) -> CatalogEntry | None:
    with _CATALOG_LOCK:
        if not spark.catalog.tableExists(table_name):
            return None
        rows = [
            row[:2]
            for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table_name}").collect()
        ]
    columns = dict(takewhile(lambda row: row[1], rows))
    metadata = dict(rows)
    return CatalogEntry(
        columns,
        metadata.get("Type"),
        metadata.get("Provider"),
        metadata.get("Location", ""),
    )


def read_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Refresh and read a table, picking up writes from other applications. Raises if the table is missing."""
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)


def ensure_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create a layer's namespace if it does not exist."""
    with _CATALOG_LOCK:
        if not spark.catalog.databaseExists(namespace):
            location_clause = (
                f"LOCATION {_sql_string_literal(location)}" if location else ""
            )
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace} {location_clause}")


def overwrite_table(
    df: DataFrame, table_name: str, file_format: str = "parquet"
) -> DataFrame:
    """Create a managed table or overwrite its data, and return the saved table. Rejects schema changes."""
    entry = describe_table(df.sparkSession, table_name)
    return replace_table(
        enforce_schema(df, entry.columns, table_name) if entry else df,
        table_name,
        file_format,
    )


def replace_table(
    df: DataFrame, table_name: str, file_format: str = "parquet"
) -> DataFrame:
    """Create a managed table or overwrite its data and schema, and return the saved table."""
    ensure_namespace(df.sparkSession, _namespace(table_name))
    df.write.saveAsTable(table_name, file_format, "overwrite", overwriteSchema=True)
    return df.sparkSession.table(table_name)


def enforce_schema(
    df: DataFrame, expected_types: Mapping[str, str], table_name: str
) -> DataFrame:
    """Validate column names and types, and return ``df`` in the table's column order."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{column} is {expected_types.get(column, 'absent')} in the table but {actual_types.get(column, 'absent')} here"
        for column in {**expected_types, **actual_types}
        if expected_types.get(column) != actual_types.get(column)
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(mismatches)}")
    return df if df.columns == list(expected_types) else df.select(*expected_types)


def column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def register_table(
    spark: SparkSession,
    table_name: str,
    schema: StructType,
    file_format: str,
    location: str,
) -> None:
    """Register an external table at ``location``. The update is atomic if schema and format are unchanged."""
    with _CATALOG_LOCK:
        entry = describe_table(spark, table_name)
        schema_matches = entry and list(entry.columns.items()) == list(
            column_types(schema).items()
        )
        if schema_matches and (entry.kind, entry.file_format) == (
            "EXTERNAL",
            file_format,
        ):
            spark.sql(
                f"ALTER TABLE {table_name} SET LOCATION {_sql_string_literal(location)}"
            )
        else:
            _recreate_table(
                spark,
                table_name,
                entry,
                schema,
                f"{file_format} LOCATION {_sql_string_literal(location)}",
            )


def register_partitioned_table(
    spark: SparkSession,
    table_name: str,
    schema: StructType,
    file_format: str,
    location: str,
    partition_col: str,
    partition_paths: Mapping[str, str],
) -> None:
    """Register an external table partitioned by ``partition_col`` and set each partition's location."""
    with _CATALOG_LOCK:
        entry = describe_table(spark, table_name)
        if not entry or entry.location != location:
            using_clause = f"{file_format} PARTITIONED BY ({partition_col}) LOCATION {_sql_string_literal(location)}"
            _recreate_table(spark, table_name, entry, schema, using_clause)
        for value, path in partition_paths.items():
            partition_spec = f"PARTITION ({partition_col} = {value})"
            spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_spec} LOCATION {_sql_string_literal(path)}"
            )
            spark.sql(
                f"ALTER TABLE {table_name} {partition_spec} SET LOCATION {_sql_string_literal(path)}"
            )


def _recreate_table(
    spark: SparkSession,
    table_name: str,
    entry: CatalogEntry | None,
    schema: StructType,
    using_clause: str,
) -> None:
    if entry and entry.kind == "MANAGED":
        raise ValueError(
            f"{table_name} is a managed table; pointing it elsewhere would delete its files"
        )
    if entry:
        spark.sql(f"DROP {'VIEW' if entry.kind == 'VIEW' else 'TABLE'} {table_name}")
    ensure_namespace(spark, _namespace(table_name))
    spark.sql(
        f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING {using_clause}"
    )


def _namespace(table_name: str) -> str:
    namespace = table_name.rpartition(".")[0]
    if not namespace:
        raise ValueError(f"a table name needs a namespace: {table_name!r}")
    return namespace


def _sql_string_literal(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
