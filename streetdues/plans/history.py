"""Change history (SCD Type 2) of each business's street, area, usage and owner."""

from __future__ import annotations

from pyspark.sql import DataFrame

from streetdues.operators.cleaning import drop_if_any_null
from streetdues.operators.history import build_change_history
from streetdues.operators.ranking import latest_per_key
from streetdues.plans.silver import version_order

TRACKED_COLUMNS = ("StreetName", "Area", "Usage", "MainOwnerId")


def build_business_history(versions: DataFrame) -> DataFrame:
    """Return one numbered ``Revision`` per change to the tracked columns, valid from its import time.

    Versions with a null ID or import time cannot be sequenced and are dropped.
    """
    version_keys = ["BusinessId", "ImportDate"]
    deduplicated = latest_per_key(
        drop_if_any_null(versions, version_keys), version_keys, version_order()
    )
    return build_change_history(
        deduplicated, "BusinessId", "ImportDate", TRACKED_COLUMNS
    )
