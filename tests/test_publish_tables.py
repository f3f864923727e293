"""The written marts and publish tables, and the catalog and landing jobs run twice."""

from __future__ import annotations

from repolens import schemas as S
from repolens.plans import ingest
from repolens.plans.refresh import MART_TABLES, PUBLISH_TABLES, refresh_marts
from repolens.plans.warehouse import Warehouse, publish_order
from repolens.session import new_work_dir


def test_every_table_is_written(spark, tiny):
    out = new_work_dir(spark, "t-marts")
    refresh_marts(Warehouse(spark, tiny), out)
    for name in MART_TABLES + PUBLISH_TABLES:
        assert spark.read.parquet(f"{out}/{name}").count() > 0
    for contract in S.CONTRACTS.values():
        written = spark.read.parquet(f"{out}/{contract.table}")
        assert written.collect() == written.orderBy(*publish_order(contract.table)).collect()


def test_second_discovery_adds_nothing(spark, tiny):
    out = new_work_dir(spark, "t-catalog") + "/urls"
    first = ingest.discovery_refresh(spark, tiny, catalog_out=out)
    report = spark.read.parquet(f"{out}_report").first()
    assert report.found == report.added + report.existed
    assert first.where("origin = 'added'").count() == report.added > 0
    again = ingest.discovery_refresh(spark, tiny, catalog_out=out)
    assert spark.read.parquet(f"{out}_report").first().added == 0
    assert again.count() == first.count() == spark.read.parquet(out).count()


def test_restarted_landing_counts_what_is_left(spark, tiny):
    folder = new_work_dir(spark, "t-land") + "/landing"
    landed = ingest.land(spark, tiny, folder).count()
    first = spark.read.parquet(f"{folder}_report").first()
    assert first.saved == landed > 0
    assert ingest.land(spark, tiny, folder).count() == landed
    second = spark.read.parquet(f"{folder}_report").first()
    assert (second.saved, second.skipped) == (0, first.skipped + landed)
