"""Silver layer: clean closures and businesses by renaming columns, casting types and nulling sentinel values."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode_outer, greatest, xxhash64

from streetdues.functions import parsing
from streetdues.operators import cleaning
from streetdues.operators.intervals import find_inverted_intervals
from streetdues.operators.nested import explode_features, flatten_features
from streetdues.operators.ranking import latest_per_key
from streetdues.plans import tables
from streetdues.policy import Period
from streetdues.session import run_concurrently
from streetdues.sources.warehouse import Warehouse

START = "ClosureStartTimestamp"
END = "ClosureEndTimestamp"
STREET_NAMES = ("FromStreetName", "ToStreetName")


class ClosureColumn(NamedTuple):
    """Mapping from a closure feed field to its silver column name and logical type."""

    field: str
    name: str
    kind: str

    @property
    def is_text(self) -> bool:
        return self.kind in ("text", "street name")

    @property
    def is_street(self) -> bool:
        return self.kind in ("street code", "street name")

    def parsed(self, strict: bool = False) -> Column:
        """Parse the raw field to its target type. Malformed values become null unless ``strict`` is set."""
        raw_col = col(self.field)
        if self.kind == "time":
            return parsing.parse_timestamp(raw_col, parsing.CLOSURE_TIME_FORMAT, strict)
        return raw_col if self.is_text else parsing.parse_integer(raw_col, strict)

    def conformed(self, strict: bool = False) -> Column:
        """Parse the field and replace the missing-street sentinel (0) with null."""
        value = self.parsed(strict)
        if self.kind == "street code":
            return parsing.null_numeric_sentinel(value)
        return (
            parsing.null_text_sentinel(value) if self.kind == "street name" else value
        )


# Source-to-silver column mapping for the closure feed.
CLOSURE_COLUMNS = (
    ClosureColumn("id", "ObjectId", "integer"),
    ClosureColumn("id_rechov", "StreetClosureId", "integer"),
    ClosureColumn("me_k_rechov", "FromStreetCode", "street code"),
    ClosureColumn("me_shem_rechov", "FromStreetName", "street name"),
    ClosureColumn("ad_k_rechov", "ToStreetCode", "street code"),
    ClosureColumn("ad_shem_rechov", "ToStreetName", "street name"),
    ClosureColumn("tr_from", START, "time"),
    ClosureColumn("tr_to", END, "time"),
    ClosureColumn("k_sug", "ClosureTypeId", "integer"),
    ClosureColumn("t_sug", "ClosureTypeName", "text"),
    ClosureColumn("k_sgira", "ClosureCode", "integer"),
    ClosureColumn("shaot", "ClosureDescription", "text"),
    ClosureColumn("sw_laila", "NightClosureRaw", "text"),
)
STREET_COLUMNS = tuple(column for column in CLOSURE_COLUMNS if column.is_street)
REQUIRED_CLOSURE_COLUMNS = tuple(column.name for column in STREET_COLUMNS)

# Source-to-silver column mapping for business register features.
BUSINESS_COLUMNS = {
    "OBJECTID": "ObjectId",
    "date_import": "ImportDate",
    "id_esek": "BusinessId",
    "ms_bayit": "HouseNumber",
    "ms_mezahe_machzik_rashi": "MainOwnerId",
    "shem_machzik_rashi": "MainOwnerName",
    "shem_rechov": "StreetName",
    "shetach": "Area",
    "shimush": "Usage",
    "sw_taun_rishui": "RequiresLicense",
    "tr_hakama": "EstablishmentDate",
    "x_coord": "XCoordinate",
    "y_coord": "YCoordinate",
    "geometry_x": "GeometryX",
    "geometry_y": "GeometryY",
}
BUSINESS_ID_COLUMNS = ("ObjectId", "BusinessId", "MainOwnerId")
BUSINESS_ATTRIBUTE_COLUMNS = tuple(
    name for name in BUSINESS_COLUMNS.values() if name not in BUSINESS_ID_COLUMNS
)
VERSION_ORDER_COLUMNS = ("ImportDate", "ObjectId")


class SilverTables(NamedTuple):
    """The two silver tables used as input to all compensation calculations.

    Attributes:
        addresses: Optional lightweight projection with one ``StreetName`` per record, used to
            detect skewed join keys when ``businesses`` is expensive to read.
    """

    businesses: DataFrame
    closures: DataFrame
    addresses: DataFrame | None = None


def conform_closures(
    raw_df: DataFrame, keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Cast raw closures to the silver schema, with the ``keep`` columns first. No rows are dropped.

    Strings are trimmed and blanks become null. A missing end timestamp defaults to the start timestamp.
    """
    return (
        _cast_columns(raw_df, CLOSURE_COLUMNS, keep, strict)
        .transform(cleaning.compute_once, [*REQUIRED_CLOSURE_COLUMNS, START, END])
        .transform(cleaning.fill_from, END, START)
    )


def clean_closures(
    raw_df: DataFrame, keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Conform closures and drop rows missing either street's code or name. Duplicates are retained.

    Malformed numbers and timestamps become null, or fail the job if ``strict`` is set.
    """
    return cleaning.drop_if_any_null(
        conform_closures(raw_df, keep, strict), REQUIRED_CLOSURE_COLUMNS
    )


def clean_closure_streets(raw_df: DataFrame) -> DataFrame:
    """Return only the street codes and names of ``clean_closures``, avoiding the cost of timestamp parsing."""
    streets_df = cleaning.compute_once(
        _cast_columns(raw_df, STREET_COLUMNS), REQUIRED_CLOSURE_COLUMNS
    )
    return cleaning.drop_if_any_null(streets_df, REQUIRED_CLOSURE_COLUMNS)


def prefilter_by_year(raw_df: DataFrame, period: Period) -> DataFrame:
    """Filter out raw closures whose start and end years cannot overlap ``period``.

    Timestamp parsing is the most expensive cleaning step, and a feed spans many years. Comparing
    four-character year strings skips it for most rows and never drops an eligible closure.
    """
    start_year = parsing.extract_year_text("tr_from")
    end_year = parsing.extract_year_text("tr_to")
    first_year, last_year = (
        f"{day.year:04d}" for day in (period.first_day, period.last_day)
    )
    return raw_df.filter(
        (start_year <= last_year) & (greatest(start_year, end_year) >= first_year)
    )


def find_inverted_closures(closures_df: DataFrame) -> DataFrame:
    """Return closures that end before they start. These are reported but not removed from the table."""
    return find_inverted_intervals(closures_df, START, END)


def conform_businesses(
    flattened_df: DataFrame, keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Rename and cast flattened feature columns. Strings are trimmed and blanks remain empty strings."""
    conformed_df = flattened_df.selectExpr(
        *keep, *(f"{field} AS {name}" for field, name in BUSINESS_COLUMNS.items())
    )
    conformed_df = conformed_df.withColumns(
        {
            "ImportDate": parsing.parse_timestamp(
                col("ImportDate"), parsing.REGISTER_TIME_FORMAT, strict
            ),
            "RequiresLicense": col("RequiresLicense").try_cast("int"),
            "EstablishmentDate": parsing.epoch_millis_to_date(col("EstablishmentDate")),
        }
    )
    string_columns = [
        name
        for name, dtype in conformed_df.dtypes
        if dtype == "string" and name not in keep
    ]
    return cleaning.trim_columns(conformed_df, string_columns)


def parse_business_records(documents_df: DataFrame, strict: bool = False) -> DataFrame:
    """Explode each document's ``features`` array into one typed row per feature."""
    return conform_businesses(
        flatten_features(explode_features(documents_df)), strict=strict
    )


def extract_business_versions(
    documents_df: DataFrame, strict: bool = False
) -> DataFrame:
    """Return business records with at least one non-null attribute besides their IDs."""
    return cleaning.drop_if_all_null(
        parse_business_records(documents_df, strict), BUSINESS_ATTRIBUTE_COLUMNS
    )


def extract_register_addresses(documents_df: DataFrame) -> DataFrame:
    """Extract each record's ``StreetName`` without reading any other fields."""
    streets_df = documents_df.select(
        explode_outer("features.attributes.shem_rechov").alias("StreetName")
    )
    return cleaning.trim_columns(streets_df, streets_df.columns)


def version_order() -> list[Column]:
    """Return the sort keys for business versions; the highest identifies the latest version.

    A content hash breaks ties on import date and object ID, so the result is deterministic
    regardless of input order or task retries.
    """
    return [*map(col, VERSION_ORDER_COLUMNS), xxhash64(*BUSINESS_COLUMNS.values())]


def get_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return the latest record per ``BusinessId``. All null IDs are treated as a single business."""
    return latest_per_key(versions_df, ["BusinessId"], version_order())


def clean_businesses(documents_df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the documents and return the latest version of each business."""
    return get_latest_versions(extract_business_versions(documents_df, strict))


def read_silver(warehouse: Warehouse) -> SilverTables:
    """Read both silver tables from the warehouse."""
    return SilverTables(
        *map(warehouse.read_table, (tables.SILVER_BUSINESSES, tables.SILVER_CLOSURES))
    )


def publish_closures(
    warehouse: Warehouse,
    raw_df: DataFrame,
    run_id: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the silver closure table, rejecting schema changes."""
    return warehouse.overwrite_table(
        clean_closures(raw_df, strict=strict), tables.SILVER_CLOSURES, run_id
    )


def publish_businesses(
    warehouse: Warehouse,
    documents_df: DataFrame,
    run_id: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Replace the data and schema of the silver business table."""
    return warehouse.replace_table(
        clean_businesses(documents_df, strict), tables.SILVER_BUSINESSES, run_id
    )


def publish_silver(
    warehouse: Warehouse, raw_closures_df: DataFrame, documents_df: DataFrame
) -> None:
    """Overwrite both silver tables concurrently."""
    run_concurrently(
        warehouse.spark,
        lambda: publish_closures(warehouse, raw_closures_df),
        lambda: publish_businesses(warehouse, documents_df),
    )


def report_inverted_closures(warehouse: Warehouse, run_id: str | None = None) -> None:
    """Write silver closures that end before they start to a separate table, and warn if any exist."""
    inverted_df = find_inverted_closures(warehouse.read_table(tables.SILVER_CLOSURES))
    warehouse.replace_table(inverted_df, tables.INVERTED_CLOSURES, run_id)
    tables.warn_if_not_empty(
        warehouse, tables.INVERTED_CLOSURES, "closures end before they start"
    )


def _cast_columns(
    raw_df: DataFrame,
    columns: Sequence[ClosureColumn],
    keep: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    typed_df = raw_df.select(
        *keep, *(column.conformed(strict).alias(column.name) for column in columns)
    )
    return cleaning.blank_to_null(
        typed_df, [column.name for column in columns if column.is_text]
    )
