"""Tests for physical plan properties that matter on a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from streetdues.operators.joins import lookup
from streetdues.plans import calendars, gold
from tests.building import make_closure, make_silver
from tests.comparing import collect_rows


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def main_road(spark, settings):
    """Return skewed businesses (a third on one street) and street calendars, with auto-broadcast disabled."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    businesses = spark.range(60_000, numPartitions=8).selectExpr(
        "id AS BusinessId",
        "string(IF(id % 3 = 0, 1, id % 500 + 1)) AS StreetName",
        "rand(1) AS Area",
    )
    closures = make_silver(
        spark, [make_closure(n, str(n), "01/03", None) for n in range(1, 501)], []
    ).closures
    return businesses, calendars.build_street_calendars(closures)


def test_pricing_splits_skewed_key_without_aqe(main_road, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    partition_counts = collect_rows(
        gold.price_businesses(*main_road).groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(count for (count,) in partition_counts) == 60_000
    assert max(partition_counts) < (6_000,)


def test_aqe_splits_skewed_join_between_two_aggregations(main_road, settings, plan_of):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    streets = (
        lookup(*main_road, ["StreetName"])
        .groupBy("StreetName")
        .agg(F.sum("ClosedDays"), F.sum("Area"))
    )
    assert sum(street[1] for street in streets.collect()) == 60_000
    assert "skew=true" in plan_of(streets)
