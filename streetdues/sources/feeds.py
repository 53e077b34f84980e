"""Schemas and Parquet input tables for the closure and business feeds.

Arrival timestamps are stored without a time zone. Declaring them as ``timestamp`` reads them as UTC.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from streetdues.functions.utc import start_of_day
from streetdues.sources.folders import read_file_stream

# Closure feed columns, in CSV header order.
CLOSURE_FIELDS = (
    "ID",
    "id_rechov",
    "me_k_rechov",
    "me_shem_rechov",
    "ad_k_rechov",
    "ad_shem_rechov",
    "tr_from",
    "tr_to",
    "k_sug",
    "t_sug",
    "k_sgira",
    "shaot",
    "sw_laila",
)

# Field names and types of a feature in the business register.
BUSINESS_ATTRIBUTES = {
    "OBJECTID": "bigint",
    "date_import": "string",
    "id_esek": "bigint",
    "ms_bayit": "string",
    "ms_mezahe_machzik_rashi": "string",
    "shem_machzik_rashi": "string",
    "shem_rechov": "string",
    "shetach": "double",
    "shimush": "string",
    "sw_taun_rishui": "bigint",
    "tr_hakama": "bigint",
    "x_coord": "double",
    "y_coord": "double",
}
BUSINESS_GEOMETRY = {"x": "double", "y": "double"}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


@dataclass(frozen=True)
class InputTable:
    """A Parquet table stored as ``<name>.parquet`` in a data directory."""

    name: str
    schema: str

    def location(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.location(data_dir))


@dataclass(frozen=True)
class Feed(InputTable):
    """An append-only input table. ``arrival`` names its arrival timestamp column."""

    arrival: str

    def read_stream(
        self, spark: SparkSession, data_dir: str, **options: str
    ) -> DataFrame:
        """Read the table as a file stream. Use ``options`` to limit the micro-batch size."""
        reader = (
            spark.readStream.format("parquet").schema(self.schema).options(**options)
        )
        return read_file_stream(spark, reader, self.location(data_dir))

    def arrived_before(self, cutoff_date: date) -> Column:
        return col(self.arrival) < start_of_day(cutoff_date)


_FEATURE_SCHEMA = f"attributes struct<{to_ddl(BUSINESS_ATTRIBUTES)}>, geometry struct<{to_ddl(BUSINESS_GEOMETRY)}>"

CLOSURE_LINE_SCHEMA = to_ddl(dict.fromkeys(CLOSURE_FIELDS, "string"))
ARCHIVE_SCHEMA = "file_id bigint, file_name string, landed_at timestamp, body string"

RAW_CLOSURES = Feed(
    "raw_closures", f"{CLOSURE_LINE_SCHEMA}, landed_at timestamp", "landed_at"
)
BUSINESS_PAGES = Feed(
    "business_pages",
    "page_id bigint, pull_id bigint, page_no int, fetched_at timestamp, more_pages boolean,"
    f" features array<struct<{_FEATURE_SCHEMA}>>",
    "fetched_at",
)
CLOSURE_FILES = Feed("closure_files", ARCHIVE_SCHEMA, "landed_at")
BUSINESS_FILES = Feed("business_files", ARCHIVE_SCHEMA, "landed_at")
COMPENSATION_POLICIES = InputTable(
    "compensation_policies",
    "policy_id bigint, policy_name string, first_day date, last_day date, area_rate double,"
    " daily_cap double, whole_last_day boolean, pay_unknown_area boolean, drop_inverted boolean,"
    " all_periods boolean",
)
OPENING_HOURS = InputTable(
    "opening_hours",
    "span_id bigint, usage_name string, weekday int, open_minute int, close_minute int",
)


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw closure records and business register pages from ``data_dir``."""
    return RAW_CLOSURES.read(spark, data_dir), BUSINESS_PAGES.read(spark, data_dir)
