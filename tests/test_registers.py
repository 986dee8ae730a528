"""Action log, user rules, registers, metadata and report against the plain-Python model."""

from __future__ import annotations

import os
import subprocess
import sys
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from model import Model
from salesframe.operators import audit, kpis
from salesframe.plans import catalog, report
from salesframe.plans.ingest import run_ingest
from salesframe.sources import registry


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark, small_dir, odd_dir):
    folder = small_dir if request.param == "small" else odd_dir
    return Model(folder), run_ingest(spark, folder), folder


def off(residual: Decimal) -> bool:
    return abs(residual.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) > Decimal("0.02")


def test_user_relations(case):
    model, run, _ = case
    operands = {"Gross amount formula mismatch": ("gross_tax", "net", "cgst", "sgst", "igst", "utgst"),
                "Discount rate formula mismatch": ("discount_source", "gross", "discount_rate")}
    residual = {"Gross amount formula mismatch": lambda total, *parts: total - sum(parts),
                "Discount rate formula mismatch": lambda stated, gross, rate: stated + gross * rate / 100}
    broken = defaultdict(list)
    for r in sorted(model.sales, key=lambda r: (r["sheet_index"], r["row_number"])):
        for title, names in operands.items():
            values = [r[f"exact_{f}"] for f in names]
            if None not in values and off(residual[title](*values)):
                broken[r["file_id"], title].append(r["row_id"])
    accepted = run.accepted.join(run.registry.select("file_id"), "file_id", "left_semi")
    got = {(r.file_id, r.kind): (r["count"], r.examples) for r in audit.relation_issues(accepted, run.manifest, audit.USER_RELATIONS).collect()}
    assert got == {key: (len(rows), rows[:5]) for key, rows in broken.items()}


def test_built_in_relations_given_as_data_count_the_same(case):
    _, run, _ = case
    given = [audit.Relation("Gross sales formula mismatch", (("1", "gross"), ("-1", "quantity", "rate_before"))),
             audit.Relation("Discount formula mismatch", (("1", "discount_source"), ("-1", "net"), ("1", "gross"))),
             audit.Relation("SGST formula mismatch", (("1", "sgst"), ("-0.01", "net", "sgst_rate")))]
    want = {(r.file_id, r.kind): r["count"] for r in audit.relations(run.accepted, run.manifest).collect()}
    got = {(r.file_id, r.kind): r["count"] for r in audit.relation_issues(run.accepted, run.manifest, given).collect()}
    assert got == {key: n for key, n in want.items() if key[1] in {g.title for g in given}}


def test_relations_are_exact_at_the_limit(spark):
    # Made-up amounts whose residual lies just at or below the limit, far behind the point.
    long = "123456789012345.123456789012345678"
    rows = [(1, "0.025", "1", "0"), (2, "0.024999999999999999", "1", "0"), (3, "-0.025", "1", "0"), (4, long, long, "1"),
            (5, "0.000000000000000001", "0.025", "1"), (6, "999999999999999", "-999999999999999", "999999999999999")]
    table = spark.createDataFrame(rows, "id int, a string, b string, c string").select(
        "id", *[F.col(x).cast("decimal(33,18)").alias(f"exact_{f}") for x, f in (("a", "gross"), ("b", "net"), ("c", "quantity"))])
    relation = audit.Relation("r", (("1", "gross"), ("-1", "net", "quantity")))
    percent = audit.Relation("p", (("1", "gross"), ("-0.01", "net", "quantity")))
    got = {r.id: (r.r, r.p) for r in table.select("id", relation.broken().alias("r"), percent.broken().alias("p")).collect()}
    values = {i: [Decimal(v) for v in row] for i, *row in rows}
    assert got == {i: (abs(a - b * c) >= Decimal("0.025"), abs(a - b * c / 100) >= Decimal("0.025")) for i, (a, b, c) in values.items()}
    with pytest.raises(ValueError):
        audit.Relation("text", (("1", "invoice"),))


def test_another_application_opens_the_stored_data(case):
    _, run, folder = case
    code = ("import sys; from salesframe.session import build_session; from salesframe.plans.catalog import open_dataset, workbook_totals\n"
            "spark = build_session('local[2]', 2, extra={'spark.checkpoint.dir': sys.argv[2]})\n"
            "data = open_dataset(spark, sys.argv[1]); print('TOTALS', data.path, sorted(map(tuple, workbook_totals(data).collect())), data.sales.schema.simpleString())")
    work = os.path.dirname(run.path)
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-c", code, folder, work], capture_output=True, text=True, timeout=600, cwd=root,
                         env={**os.environ, "PYTHONPATH": root})
    found = [line for line in out.stdout.splitlines() if line.startswith("TOTALS")]
    assert found, out.stderr[-2000:]
    totals = run.sales.groupBy("file_id").agg(F.count("*"), F.sum("net"), F.min("date"), F.max("date"))
    want = sorted(map(tuple, run.registry.select("file_id", "file_name", "loaded_at").join(totals, "file_id").collect()))
    assert found[0] == f"TOTALS {run.path} {want} {run.sales.schema.simpleString()}"


def test_missing_part_of_a_stored_table_is_not_ignored(spark, odd_dir):
    run = run_ingest(spark, odd_dir)
    data = catalog.open_dataset(spark, odd_dir)
    assert data.path == run.path
    schema, rows = data.tables["sales"]
    data.tables["sales"] = (schema, rows + 1)  # as if a file with one row had been lost
    with pytest.raises(ValueError, match="instead of"):
        data.sales
    with pytest.raises(ValueError, match="No finished ingest"):
        catalog.open_dataset(spark, "/never/ingested")


def same(got, want):
    """Rows of equal length and values; floats may differ in the last digits."""
    assert len(got) == len(want)
    for a, b in zip(sorted(got, key=str), sorted(want, key=str)):
        assert a == pytest.approx(b, rel=1e-9, abs=1e-6) if all(isinstance(x, (int, float)) for x in a) else all(
            x == pytest.approx(y, rel=1e-9, abs=1e-6) if isinstance(x, float) and y is not None else x == y for x, y in zip(a, b)), (a, b)


def test_printed_report(case, tmp_path):
    model, run, _ = case
    folder = str(tmp_path / "report")
    charts = defaultdict(list)
    for r in report.printed_report(run.sales, registry=run.registry, out_dir=folder).orderBy("page", "chart", "position").collect():
        charts[r.page, r.chart].append((r.name, r.value))
        assert r.position == len(charts[r.page, r.chart]) and (r.text is None) == (r.chart > 0)
    shelf = defaultdict(list)
    for r in model.sales:
        if r["brand"] is not None and r["expiry_date"] is not None:
            shelf[r["brand"]].append((r["expiry_date"] - r["date"]).days)
    shortest = sorted((sum(days) / len(days), brand) for brand, days in shelf.items())[:8]
    assert charts["pharma-risk", 4] == [(brand, pytest.approx(days)) for days, brand in shortest]
    plants = Counter()
    for r in model.sales:
        plants[r["plant_name"]] += r["net"]
    leading = [p for p in sorted(plants, key=lambda p: (-plants[p], p or "\U0010ffff"))[:15] if p is not None][:8]
    assert charts["geography", 2] == [(p, pytest.approx(plants[p] / 100)) for p in leading]
    assert [n for n, _ in charts["overview", 0]] == report.HEADLINES and dict(charts["tax", 0])["net"] == kpis.kpis(run.sales).first().net
    assert all(name is not None and value is not None for (_, chart), own in charts.items() if chart for name, value in own)
    read = run.spark.read.parquet
    assert [r.number for r in read(f"{folder}/headings").orderBy("number").collect()] == list(range(1, 10))
    assert read(f"{folder}/workbooks").count() == 9 * run.registry.count()
