"""The Spark ingest against the plain-Python model, on whole small tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from model import Model
from salesframe.plans.ingest import run_ingest
from salesframe.schema import FIELD_KINDS, FIELDS


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark, small_dir, odd_dir):
    folder = small_dir if request.param == "small" else odd_dir
    return Model(folder), run_ingest(spark, folder)


def test_sheet_admission(case):
    model, run = case
    got = {r.sheet_id: (r.status, r.reason, r.rows) for r in run.admission.collect()}
    counts = {}
    for r in model.parsed:
        counts[r["sheet_id"]] = counts.get(r["sheet_id"], 0) + 1
    want = {k: (v[3], v[4], counts.get(k, 0) if v[3] == "Imported" else None) for k, v in model.status.items()}
    assert got == want


def test_manifest(case):
    model, run = case
    got = {r.file_id: r.asDict() for r in run.manifest.collect()}
    assert set(got) == set(model.manifest)
    for file_id, want in model.manifest.items():
        row = got[file_id]
        for key, value in want.items():
            assert row[key] == value, (file_id, key, row[key], value)


def test_registry(case):
    model, run = case
    got = {r.file_id: r.loaded_at for r in run.registry.collect()}
    want = {k: v.to_pydatetime() if hasattr(v, "to_pydatetime") else v for k, v in model.loaded.items()}
    assert got == want


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b))
    return a == b


def test_sales_rows_field_by_field(case):
    model, run = case
    got = {r.row_id: r for r in run.sales.collect()}
    want = {r["row_id"]: r for r in model.sales}
    assert set(got) == set(want)
    for row_id, expected in want.items():
        row = got[row_id]
        for f in FIELDS:
            value = expected[f]
            if FIELD_KINDS[f] == "date" and value is not None:
                value = value.replace(tzinfo=None)
            assert _same(row[f], value), (row_id, f, row[f], value)
        assert tuple((e.name, e.value) for e in row.extra) == expected["extra"]


def test_rejected_rows(case):
    model, run = case
    got = {r.row_id: list(r.failed) for r in run.parsed.where("rejected").collect()}
    want = {r["row_id"]: r["failed"] for r in model.parsed if r["failed"]}
    assert got == want


def test_processed_identity(case):
    _, run = case
    facts = run.manifest.where("processed is not null").select(
        F.sum("processed").alias("p"), F.sum("rejected").alias("r"), F.sum("rows").alias("k")).first()
    assert facts.p - facts.r == facts.k
