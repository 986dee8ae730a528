"""Plan shape checks: pushed-down filters, pruned scans, bounded broadcasts."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from salesframe.operators import audit, kpis, normalize
from salesframe.plans.ingest import run_ingest
from salesframe.sources.tables import WorkbookTables


@pytest.fixture(scope="module")
def run(spark, small_dir):
    return run_ingest(spark, small_dir)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan_and_columns_are_pruned(run):
    plan = plan_of(kpis.kpis(run.sales.where(F.col("brand") == "X"), measures=["net"]))
    assert "PushedFilters: [IsNotNull(brand), EqualTo(brand,X)]" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "description" not in scan and "net" in scan


def test_small_sheet_side_is_broadcast(spark, small_dir, run):
    tables = WorkbookTables.read(spark, small_dir)
    plan = plan_of(normalize.parsed_rows(tables.rows, run.admission))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_large_side_falls_back_to_a_shuffle_join(spark, small_dir, run):
    tables = WorkbookTables.read(spark, small_dir)
    imported = run.admission.where("status = 'Imported'")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        joined = normalize.non_blank(tables.rows).join(imported.select("sheet_id"), "sheet_id")
        assert "SortMergeJoin" in plan_of(joined) or "ShuffledHashJoin" in plan_of(joined)
        assert joined.count() == run.parsed.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_audit_counts_without_sorting_the_rows(run):
    counters = audit.invalid_value_counters() + audit.relation_counters() + audit.value_rule_counters()
    for issues in (audit.count_issues(run.parsed, run.manifest, counters), audit.repeated_invoices(run.accepted)):
        assert "HashAggregate" in plan_of(issues) and "SortAggregate" not in plan_of(issues)
