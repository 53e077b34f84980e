"""Builders for small test feeds. All streets, businesses and owners in the tests are fictional."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streetdues.plans.silver import SilverTables, clean_businesses, clean_closures
from streetdues.sources.feeds import (
    BUSINESS_ATTRIBUTES,
    BUSINESS_PAGES,
    CLOSURE_FIELDS,
    RAW_CLOSURES,
)

_ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}
_TIMESTAMP_TYPE = pa.timestamp("us")
_FEATURE_TYPE = pa.struct(
    {
        "attributes": pa.struct(
            {name: _ARROW_TYPES[dtype] for name, dtype in BUSINESS_ATTRIBUTES.items()}
        ),
        "geometry": pa.struct({"x": pa.float64(), "y": pa.float64()}),
    }
)
_ARCHIVE_FIELDS = {
    "file_id": pa.int64(),
    "file_name": pa.string(),
    "landed_at": _TIMESTAMP_TYPE,
    "body": pa.string(),
}
_POLICY_FLAGS = ("whole_last_day", "pay_unknown_area", "drop_inverted", "all_periods")

ARROW_SCHEMAS = {
    "raw_closures": {
        **dict.fromkeys(CLOSURE_FIELDS, pa.string()),
        "landed_at": _TIMESTAMP_TYPE,
    },
    "business_pages": {
        "page_id": pa.int64(),
        "pull_id": pa.int64(),
        "page_no": pa.int32(),
        "fetched_at": _TIMESTAMP_TYPE,
        "more_pages": pa.bool_(),
        "features": pa.list_(_FEATURE_TYPE),
    },
    "closure_files": _ARCHIVE_FIELDS,
    "business_files": _ARCHIVE_FIELDS,
    "compensation_policies": {
        "policy_id": pa.int64(),
        "policy_name": pa.string(),
        "first_day": pa.date32(),
        "last_day": pa.date32(),
        "area_rate": pa.float64(),
        "daily_cap": pa.float64(),
        **dict.fromkeys(_POLICY_FLAGS, pa.bool_()),
    },
}


def make_closure(closure_id, street, start, end, to=None, **overrides) -> dict:
    """Build a raw closure record. Timestamps given as ``dd/MM`` or ``dd/MM H:mm`` default to the year 2023."""

    def expand_timestamp(value):
        return (
            value
            if value is None or len(value) > 11
            else f"{value[:5]}/2023 {value[6:] or '9:00'}"
        )

    return {
        "ID": "1",
        "id_rechov": None if closure_id is None else str(closure_id),
        "me_k_rechov": "1",
        "me_shem_rechov": street,
        "ad_k_rechov": "2",
        "ad_shem_rechov": to or street,
        "tr_from": expand_timestamp(start),
        "tr_to": expand_timestamp(end),
        "landed_at": datetime(2023, 1, 1),
        **overrides,
    }


def to_csv_text(*closures: dict) -> str:
    records = (
        [closure.get(name) or "" for name in CLOSURE_FIELDS] for closure in closures
    )
    return "\n".join(map(",".join, (CLOSURE_FIELDS, *records)))


def make_feature(business_id, street, area, version=1, **attributes) -> dict:
    """Build a business register record. A higher ``version`` gives a later import date."""
    defaults = {
        "OBJECTID": version,
        "id_esek": business_id,
        "date_import": f"{version:02d}/01/2022 03:00:00",
        "shem_rechov": street,
        "shetach": area,
    }
    return {"attributes": {**defaults, **attributes}, "geometry": None}


def make_page(features, page_number=1, **overrides) -> dict:
    defaults = {
        "page_id": page_number,
        "pull_id": 1,
        "page_no": page_number,
        "fetched_at": datetime(2023, 1, 1),
    }
    return {**defaults, "features": features, **overrides}


def make_archive_rows(bodies: Iterable[str]) -> list[dict]:
    return [
        {
            "file_id": n,
            "file_name": f"file{n}",
            "landed_at": datetime(2023, n % 12 + 1, 1),
            "body": body,
        }
        for n, body in enumerate(bodies, 1)
    ]


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(ARROW_SCHEMAS[table_name]))


def append_input_file(data_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append ``rows`` as a single Parquet file to an input table in ``data_dir``."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and then rename it, so a running stream never reads a partial file.
    pq.write_table(make_arrow_table(table_name, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows`` via Arrow, so reading it does not start a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def raw_closures(spark: SparkSession, closures: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table("raw_closures", closures), RAW_CLOSURES.schema
    )


def make_pages_df(spark: SparkSession, features: Iterable[dict]) -> DataFrame:
    pages_table = make_arrow_table("business_pages", [make_page(list(features))])
    return spark.createDataFrame(pages_table, BUSINESS_PAGES.schema)


def make_silver(
    spark: SparkSession, closures: Iterable[dict], features: Iterable[dict]
) -> SilverTables:
    return SilverTables(
        clean_businesses(make_pages_df(spark, features)),
        clean_closures(raw_closures(spark, closures)),
    )
