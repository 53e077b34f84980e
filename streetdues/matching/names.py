"""Unmatched street names, and the matches that normalization or fuzzy matching would recover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    lit,
    lower,
    regexp_replace,
    translate,
    trim,
    zeroifnull,
)

from streetdues.functions.daysets import DaySets
from streetdues.operators.joins import salted_join
from streetdues.operators.typos import join_on_single_edit
from streetdues.plans.calendars import build_street_calendars
from streetdues.plans.gold import price_businesses, street_exposure
from streetdues.plans.silver import STREET_NAMES, SilverTables
from streetdues.policy import STANDARD, Policy
from streetdues.sources.scratch import materialize

# Direction marks: left-to-right and right-to-left. Separators: space, tab, no-break space and hyphen.
_DIRECTION_MARKS = "\u200e\u200f"
_SEPARATORS = "[ \t\u00a0-]+"


def normalize_name(name: Column | str) -> Column:
    """Lowercase and trim a name, remove direction marks and collapse separators to single spaces."""
    cleaned = regexp_replace(translate(name, _DIRECTION_MARKS, ""), _SEPARATORS, " ")
    return lower(trim(cleaned))


def unmatched_streets(silver: SilverTables, policy: Policy = STANDARD) -> DataFrame:
    """Return streets with closures but no businesses, and streets with businesses but no closures."""
    joined = build_street_calendars(silver.closures, policy).join(
        street_exposure(silver.businesses, policy), "StreetName", "full"
    )
    return joined.filter("ClosedDays IS NULL OR Businesses IS NULL").selectExpr(
        "StreetName",
        "IF(Businesses IS NULL, 'closures_only', 'businesses_only') AS Side",
        "zeroifnull(ClosedDays) AS ClosedDays",
        "zeroifnull(Businesses) AS Businesses",
    )


def normalized_match_recovery(
    silver: SilverTables, policy: Policy = STANDARD
) -> DataFrame:
    """Return the businesses that would gain compensated days from a join on normalized street names."""
    day_sets = DaySets(policy.period)
    exact_calendars = materialize(build_street_calendars(silver.closures, policy))
    normalized_days = (
        exact_calendars.groupBy(normalize_name("StreetName").alias("NormalizedName"))
        .agg(day_sets.union("Calendar").alias("Merged"))
        .filter("NormalizedName != ''")
        .select("NormalizedName", day_sets.count("Merged").alias("NormalizedDays"))
    )
    businesses = price_businesses(
        silver.businesses, exact_calendars, policy, "left", silver.addresses
    ).withColumns(
        {
            "NormalizedName": normalize_name("StreetName"),
            "ExactDays": zeroifnull("CompensatedDays"),
        }
    )
    addresses = silver.businesses if silver.addresses is None else silver.addresses
    normalized_names = addresses.select(
        normalize_name("StreetName").alias("NormalizedName")
    )
    return (
        salted_join(
            businesses,
            normalized_days,
            ["NormalizedName"],
            ["BusinessId"],
            census=normalized_names,
        )
        .filter("NormalizedDays > ExactDays")
        .selectExpr(
            "BusinessId",
            "StreetName",
            "NormalizedName",
            "ExactDays",
            "NormalizedDays",
            "(NormalizedDays - ExactDays) * DailyCompensation AS ExtraCompensation",
        )
    )


def street_name_suggestions(businesses: DataFrame, closures: DataFrame) -> DataFrame:
    """For each business street absent from the closure feed, return the closure streets at edit distance 1."""
    closure_names = closures.select(
        explode(array_distinct(array(*STREET_NAMES))).alias("Name"),
        lit(True).alias("Closure"),
    )
    register_names = businesses.filter("StreetName != ''").select(
        "StreetName", lit(False)
    )
    name_counts = materialize(
        closure_names.union(register_names)
        .groupBy("Name")
        .agg(
            count_if(~col("Closure")).alias("Businesses"),
            count_if("Closure").alias("Closures"),
        )
    )
    unmatched = name_counts.filter("Closures = 0").selectExpr(
        "Name AS StreetName", "Businesses"
    )
    candidates = name_counts.filter("Closures > 0").selectExpr(
        "Name AS SuggestedName", "Closures"
    )
    suggestions = join_on_single_edit(
        unmatched, "StreetName", candidates, "SuggestedName"
    )
    return suggestions.select("StreetName", "SuggestedName", "Businesses", "Closures")
