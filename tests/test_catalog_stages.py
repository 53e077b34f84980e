"""Tests for pipeline stages on plain catalog tables and schema enforcement on published tables."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from streetdues.plans import jobs, stages, tables
from streetdues.policy import STANDARD
from streetdues.sources import catalog
from streetdues.sources.catalog import SchemaMismatchError
from tests.building import (
    make_closure,
    append_input_file,
    make_feature,
    make_page,
    make_pages_df,
    raw_closures,
    make_silver,
)
from tests.comparing import assert_rows

CLOSURES = [make_closure(1, "Alder", "01/03", "03/03")]
BUSINESSES = [
    make_feature(1, "Alder", 20),
    make_feature(None, "Alder", 5),
    make_feature(2, "Birch", 30),
]
GOLD_STREETS = tables.gold_streets(STANDARD.period)


@pytest.fixture
def own(spark, warehouse):
    """Create a user-owned namespace and return its fully qualified name."""
    catalog.ensure_namespace(spark, f"{warehouse.namespace_prefix}own")
    return f"spark_catalog.{warehouse.namespace_prefix}own"


@pytest.fixture
def data_dir(tmp_path):
    append_input_file(tmp_path / "feeds", "raw_closures", CLOSURES)
    append_input_file(tmp_path / "feeds", "business_pages", [make_page(BUSINESSES)])
    return str(tmp_path / "feeds")


def test_jobs_read_externally_written_silver_tables_from_catalog(spark, warehouse):
    prefix = warehouse.namespace_prefix
    catalog.ensure_namespace(spark, f"{prefix}silver")
    for df, table in zip(
        make_silver(spark, CLOSURES, BUSINESSES),
        (tables.SILVER_BUSINESSES, tables.SILVER_CLOSURES),
    ):
        df.write.saveAsTable(warehouse.catalog_name(table))
    payouts_df = jobs.gold_business_compensation(
        spark, f"catalog:{prefix}", namespace_prefix=prefix
    )
    assert_rows(
        payouts_df.select("BusinessId", "TotalCompensation"),
        [(1, 6_000), (None, 1_500)],
    )


def test_only_business_stage_overwrites_schema(spark, own):
    silver = make_silver(spark, CLOSURES, BUSINESSES)
    inputs = {
        "lines": raw_closures(spark, CLOSURES),
        "pages": make_pages_df(spark, BUSINESSES),
        **silver._asdict(),
    }
    for name in ("lines", "pages", "closures", "businesses"):
        inputs[name].write.saveAsTable(f"{own}.{name}")
    spark.range(1).write.saveAsTable(f"{own}.other")

    with pytest.raises(SchemaMismatchError):
        stages.closure_stage(spark, f"{own}.lines", f"{own}.other")
    with pytest.raises(SchemaMismatchError):
        stages.gold_stage(
            spark,
            f"{own}.closures",
            f"{own}.businesses",
            f"{own}.payouts",
            f"{own}.other",
        )
    with pytest.raises(AnalysisException, match="missing"):
        stages.gold_stage(
            spark,
            f"{own}.missing",
            f"{own}.businesses",
            f"{own}.payouts",
            f"{own}.streets",
        )
    assert_rows(spark.table(f"{own}.other"), [(0,)])
    assert not spark.catalog.tableExists(f"{own}.payouts")
    assert_rows(
        stages.business_stage(spark, f"{own}.pages", f"{own}.other"), silver.businesses
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.silver_closures, tables.SILVER_CLOSURES),
        (jobs.gold_business_compensation, tables.gold_businesses(STANDARD.period)),
        (jobs.gold_street_compensation, GOLD_STREETS),
    ],
)
def test_job_raises_on_published_table_schema_mismatch(
    spark, warehouse, data_dir, tmp_path, job, table
):
    name = warehouse.catalog_name(table)
    catalog.ensure_namespace(spark, name.partition(".")[0])
    spark.range(1).write.saveAsTable(name, path=str(tmp_path / "theirs"))
    with pytest.raises(SchemaMismatchError):
        job(spark, data_dir, namespace_prefix=warehouse.namespace_prefix)
    assert_rows(spark.table(name), [(0,)])
