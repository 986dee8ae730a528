"""Audit rules against brute-force Python over the model's parsed rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from model import Model
from salesframe.operators import audit
from salesframe.plans.ingest import run_ingest
from salesframe.schema import FIELD_KINDS, FIELDS, MASTER_ATTRIBUTES


@pytest.fixture(scope="module")
def env(spark, odd_dir):
    model = Model(odd_dir)
    run = run_ingest(spark, odd_dir)
    admissible = {f for f, m in model.manifest.items() if m["admissible"]}
    accepted = [r for r in model.parsed if not r["failed"] and r["file_id"] in admissible]
    return model, run, admissible, accepted


def content(r, with_extra=True):
    key = tuple(r["exact_" + f] if FIELD_KINDS[f] in ("money", "number") else r[f] for f in FIELDS)
    return key + (r["extra"],) if with_extra else key


def test_duplicates(env):
    _, run, _, accepted = env
    want = Counter()
    seen = defaultdict(set)
    for r in accepted:
        c = content(r)
        if c in seen[r["file_id"]]:
            want[r["file_id"]] += 1
        seen[r["file_id"]].add(c)
    got = {r.file_id: r["count"] for r in audit.duplicate_counts(run.accepted).collect()}
    assert got == {k: v for k, v in want.items() if v}


def test_repeated_invoices(env):
    _, run, _, accepted = env
    per_file = defaultdict(list)
    for r in accepted:
        per_file[r["file_id"]].append(r["invoice"])
    want = {f: len(v) - len(set(v)) for f, v in per_file.items() if len(v) > len(set(v))}
    got = {r.file_id: r["count"] for r in audit.repeated_invoices(run.accepted).collect()}
    assert got == want


def test_value_rules_and_dates(env):
    model, run, _, accepted = env
    want = Counter()
    for r in accepted:
        f = r["file_id"]
        fields = set(model.manifest[f]["fields"])
        for c in ("quantity", "gross", "net"):
            if r["exact_" + c] is not None and r["exact_" + c] < 0:
                want[(f, "Negative values retained for review", c)] += 1
        if {"mrp", "rate_before"} <= fields and r["exact_mrp"] is not None and r["exact_rate_before"] is not None \
                and r["exact_mrp"] < r["exact_rate_before"]:
            want[(f, "MRP below pre-discount rate", None)] += 1
        if r["expiry_date"] is not None and r["mfg_date"] is not None and r["expiry_date"] < r["mfg_date"]:
            want[(f, "Expiry before manufacture", None)] += 1
    got = {(r.file_id, r.kind, r.field): r["count"] for r in audit.value_rules(run.accepted, run.manifest).collect()}
    assert got == dict(want)


def test_invalid_values(env):
    model, run, admissible, _ = env
    want = Counter()
    kinds = {"money": "Missing or invalid numeric values", "number": "Missing or invalid numeric values",
             "date": "Missing or invalid dates", "text": "Missing values"}
    for r in model.parsed:
        f = r["file_id"]
        if f not in admissible:
            continue
        for field in FIELDS:
            if field in model.manifest[f]["fields"] and r[field] is None:
                want[(f, kinds[FIELD_KINDS[field]], field)] += 1
        if r["failed"]:
            want[(f, "Required values missing; rows rejected", None)] += 1
    got = {(r.file_id, r.kind, r.field): r["count"]
           for r in audit.invalid_values(run.parsed, run.manifest).collect()}
    assert got == dict(want)


def test_master_conflicts(env):
    model, run, _, _ = env
    values = defaultdict(set)
    for r in model.sales:
        for a in MASTER_ATTRIBUTES:
            if r[a] is not None:
                values[(a, r["material"])].add(r[a])
    want = defaultdict(list)
    for (a, m), vs in values.items():
        if len(vs) > 1:
            want[a].append(m)
    got = {r.field: (r["count"], list(r.examples)) for r in audit.master_conflicts(run.sales).collect()}
    assert got == {a: (len(ms), sorted(ms)[:8]) for a, ms in want.items()}


def test_overlap(env):
    _, run, _, accepted = env
    files_by_content = defaultdict(set)
    for r in accepted:
        files_by_content[content(r, with_extra=False)].add(r["file_id"])
    want = Counter()
    for files in files_by_content.values():
        ordered = sorted(files)
        for i, a in enumerate(ordered):
            for b in ordered[i + 1:]:
                want[(a, b)] += 1
    got = {(r.file_a, r.file_b): r.shared for r in audit.overlap(run.accepted).collect()}
    assert got == dict(want)


def test_repeated_rows_are_found_by_their_stored_signature(env):
    _, run, _, _ = env
    computed = audit.duplicate_candidates(run.accepted.drop(*audit.STORED_SIGNATURE))
    stored = audit.duplicate_candidates(run.accepted)
    ids = sorted(r.row_id for r in stored.select("row_id").collect())
    assert ids and ids == sorted(r.row_id for r in computed.select("row_id").collect())
    # Looking for repeated signatures reads no cell.
    signatures = audit.with_signature(run.parsed).groupBy("file_id", "sig_a", "sig_b").count()
    plan = signatures._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<file_id:bigint,content_sig_a:bigint,content_sig_b:int>" in plan


def test_duplicate_flags(env):
    model, run, _, _ = env
    first = {}
    want = {}
    for r in sorted(model.sales, key=lambda r: (r["file_id"], r["sheet_index"], r["row_number"], r["row_id"])):
        key = (r["file_id"], content(r))
        if key in first:
            want[r["row_id"]] = first[key]
        else:
            first[key] = r["row_id"]
    loaded = run.parsed.where("not rejected").join(run.registry.select("file_id"), "file_id", "left_semi")
    got = {r.row_id: r.first_row_id for r in audit.duplicate_flags(loaded).collect()}
    assert got == want


def test_source_year_and_date_order(env):
    _, run, _, accepted = env
    want = Counter()
    for r in accepted:
        d = r["date"]
        fy = d.year - (1 if d.month < 4 else 0)
        label = f"{fy}-{(fy + 1) % 100:02d}"
        if r["source_year"] is not None and r["source_year"] != label:
            want[r["file_id"]] += 1
    got = {r.file_id: r["count"] for r in audit.source_year(run.accepted).collect()}
    assert got == dict(want)
    order = {(r.file_id, r.field): r["count"] for r in audit.date_order(run.accepted).collect()}
    pairs = {"po_days": ("date", "po_date"), "delivery_days": ("delivery_date", "order_date"),
             "lr_days": ("lr_date", "date"), "age_days": ("date", "mfg_date"), "shelf_days": ("expiry_date", "date")}
    want_order = Counter()
    for r in accepted:
        for name, (end, start) in pairs.items():
            if r[end] is not None and r[start] is not None and r[end] < r[start]:
                want_order[(r["file_id"], name)] += 1
    assert order == dict(want_order)


def test_one_pass_issues_equal_the_separate_rules(env):
    _, run, _, _ = env
    combined = sorted(tuple(r) for r in audit.file_issues(run.accepted, run.parsed, run.manifest).collect())
    parts = [audit.missing_fields(run.manifest), audit.invalid_values(run.parsed, run.manifest),
             audit.duplicate_counts(run.accepted), audit.repeated_invoices(run.accepted),
             audit.relations(run.accepted, run.manifest), audit.value_rules(run.accepted, run.manifest),
             audit.source_year(run.accepted), audit.date_order(run.accepted)]
    separate = sorted(tuple(r) for p in parts for r in p.collect())
    assert combined == separate


def test_relations_are_exact(spark):
    # Stated amount, quantity, rate and whether they disagree by 0.025 or more.
    examples = [("0.1", "0.0001", "750.000004", False),  # 0.0249999996
                ("0.1", "0.0001", "750", True),
                ("-0.1", "-0.0001", "750", True),
                ("999999999999999", "999999999999999", "999999999999999", True),
                ("12.5", "2.5", "5", False)]
    rows = [(*map(Decimal, e[:3]), e[3]) for e in examples]
    df = spark.createDataFrame(rows, "exact_gross decimal(38,18), exact_quantity decimal(38,18), "
                                     "exact_rate_before decimal(38,18), off boolean")
    _, off = audit.relation_rules()["Gross sales formula mismatch"]
    assert df.where(off != F.col("off")).count() == 0


def test_only_repeated_rows_are_shuffled(spark):
    """Even where nothing may be broadcast by size, wide rows that repeat nothing stay where they are."""
    # Contents made up for the test: every hundredth is there twice.
    signed = spark.range(0, 2000).select(
        F.when(F.col("id") % 100 == 1, F.col("id") - 1).otherwise(F.col("id")).alias("content"), F.col("id").alias("row_id")) \
        .select("*", F.xxhash64("content").alias("sig_a"), F.hash("content").alias("sig_b"))
    group = ["sig_a", "sig_b"]
    repeated = signed.groupBy(*group).count().where("count > 1").select(*group)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = audit.with_repeated_signature(signed, repeated, group)
        assert sorted(r.row_id for r in found.collect()) == sorted(i for n in range(0, 2000, 100) for i in (n, n + 1))
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "getbit" in plan and plan.index("SortMergeJoin") < plan.index("BroadcastHashJoin")
