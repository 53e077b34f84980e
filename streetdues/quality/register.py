"""Record-level validation for the business register."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    isnan,
    isnotnull,
    isnull,
    lit,
    when,
)

from streetdues.functions.money import is_positive_finite
from streetdues.geo.locations import is_located
from streetdues.operators.cleaning import any_not_null, compute_once
from streetdues.operators.nested import explode_features, flatten_features
from streetdues.plans.silver import BUSINESS_ATTRIBUTE_COLUMNS, conform_businesses
from streetdues.sources.warehouse import Table

QUARANTINED_BUSINESSES = Table("silver", "business_quarantine")

# Maximum distance at which a record's geometry and its coordinate attributes count as the same location.
LOCATION_TOLERANCE_METRES = 10.0


def find_invalid_records(pages_df: DataFrame) -> DataFrame:
    """Return register records that fail the checks needed for matching, pricing or geolocation.

    Each row contains the original ``feature``, its page ID, its position in the page and the failure
    ``Reasons``. Records that contain only IDs get the single reason ``no_data``.
    """
    lineage_columns = ["page_id", "Position", "feature"]
    records_df = conform_businesses(
        flatten_features(explode_features(pages_df, ["page_id"]), lineage_columns),
        lineage_columns,
    )
    failures = array_compact(
        array(
            *(
                when(condition, reason)
                for reason, condition in _validation_checks().items()
            )
        )
    )
    reasons = when(any_not_null(BUSINESS_ATTRIBUTE_COLUMNS), failures).otherwise(
        lit(["no_data"])
    )
    checked_df = compute_once(
        records_df.select(*lineage_columns, reasons.alias("Reasons")), ["Reasons"]
    )
    return checked_df.filter("size(Reasons) > 0")


def explode_reasons(invalid_df: DataFrame) -> DataFrame:
    """Explode the output of ``find_invalid_records`` to one row per reason, for reporting to the register."""
    return invalid_df.selectExpr(
        "page_id AS PageId",
        "Position",
        "feature.attributes.OBJECTID AS ObjectId",
        "feature.attributes.id_esek AS BusinessId",
        "explode(Reasons) AS Reason",
    )


def _validation_checks() -> dict[str, Column]:
    raw_attributes = col("feature.attributes")
    distance = expr("hypot(GeometryX - XCoordinate, GeometryY - YCoordinate)")
    return {
        "missing_id": isnull("BusinessId"),
        "missing_time": isnull(raw_attributes["date_import"]),
        "bad_time": isnotnull(raw_attributes["date_import"]) & isnull("ImportDate"),
        "missing_street": isnull("StreetName") | (col("StreetName") == ""),
        "missing_area": isnull("Area"),
        "bad_area": isnotnull("Area") & ~is_positive_finite(col("Area")),
        "bad_flag": ~raw_attributes["sw_taun_rishui"].isin(0, 1),
        "missing_position": ~is_located(),
        "point_elsewhere": is_located()
        & ~isnan(distance)
        & (distance > LOCATION_TOLERANCE_METRES),
    }
