"""A plain-Python model of the ingest rules, used as a brute-force check.

It reads the raw tables with pandas and applies the rules row by row with
the standard library (``decimal``, ``datetime.strptime``, ``str.casefold``)
— deliberately a different route from the Spark jobs, so the tests compare
two independent implementations on small inputs.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd

REQUIRED = ["date", "invoice", "customer", "material", "quantity", "gross", "net"]
LABELS = {"date": "Invoice Date", "invoice": "Invoice Number", "customer": "Payer", "material": "Material",
          "quantity": "Quantity", "gross": "Sale Value", "net": "Net Amount"}


def normalise(heading):
    if heading is None:
        return None
    return re.sub(r"\s+", " ", heading.strip()).casefold()


def amount(text):
    if text is None or text.strip() == "":
        return None
    t = text.strip().replace(",", "")
    if t.startswith("(") and t.endswith(")"):
        t = "-" + t[1:-1]
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    try:
        value = Decimal(t)
        if not value.is_finite() or abs(value) >= Decimal("1e15"):
            return None
    except (InvalidOperation, ArithmeticError):
        return None
    return value


def paise(value):
    return None if value is None else int((value * 100).quantize(Decimal("1"), rounding=ROUND_HALF_UP))


def date(text):
    if text is None:
        return None
    t = text.strip()
    if re.fullmatch(r"[0-9]+", t):
        n = int(t)
        if 1 < n < 100000:
            return dt.datetime(1899, 12, 30) + dt.timedelta(days=n)
        return None
    for fmt in ("%d-%m-%Y", "%Y-%m-%d", "%d/%m/%Y", "%Y-%m-%d %H:%M:%S"):
        try:
            return dt.datetime.strptime(t, fmt)
        except ValueError:
            pass
    return None


def clean(text):
    if text is None:
        return None
    t = text.strip()
    return t or None


class Model:
    """Raw tables of one folder, modelled in memory."""

    def __init__(self, folder: str):
        def read(name):
            return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))
        self.files = read("workbook_files")
        self.sheets = read("workbook_sheets")
        self.rows = read("sheet_rows")
        self.actions = read("file_actions")
        vocab = read("field_vocabulary")
        self.kinds = dict(zip(vocab["field"], vocab["kind"]))
        self.alias = {normalise(h): f for h, f in zip(vocab["heading"], vocab["field"])}
        self.fields = list(dict.fromkeys(vocab["field"]))
        self._admit()
        self._parse()
        self._manifest()
        self._registry()

    def _admit(self):
        self.status = {}
        for s in self.sheets.itertuples():
            headings = list(s.headings)
            fields = [self.alias.get(normalise(h), "source:" + str(h)) for h in headings]
            missing = [LABELS[f] for f in REQUIRED if f not in fields]
            if missing:
                st = ("Skipped", "Missing required fields: " + ", ".join(missing))
            elif len(set(fields)) != len(fields):
                st = ("Rejected", "Multiple headings map to the same field.")
            else:
                st = ("Imported", None)
            self.status[s.sheet_id] = (s.file_id, s.sheet_index, s.sheet_name, st[0], st[1], fields)

    def _parse(self):
        out = []
        for r in self.rows.itertuples():
            file_id, index, name, status, _, fields = self.status[r.sheet_id]
            cells = list(r.cells)
            if status != "Imported" or all(c is None for c in cells):
                continue
            raw = dict(zip(fields, cells))
            rec = {"row_id": r.row_id, "sheet_id": r.sheet_id, "file_id": file_id, "sheet_index": index,
                   "sheet_name": name, "row_number": r.row_number}
            for f in self.fields:
                kind = self.kinds[f]
                value = raw.get(f)
                if kind == "text":
                    rec[f] = clean(value)
                elif kind == "date":
                    rec[f] = date(value)
                else:
                    exact = amount(value)
                    rec["exact_" + f] = exact
                    rec[f] = paise(exact) if kind == "money" else (None if exact is None else float(exact))
            rec["extra"] = tuple(sorted((k, clean(v)) for k, v in raw.items()
                                        if k.startswith("source:") and clean(v) is not None))
            rec["failed"] = [f for f in REQUIRED if rec[f] is None]
            out.append(rec)
        self.parsed = out

    def _manifest(self):
        self.manifest = {}
        for f in self.files.itertuples():
            sheets = sorted((v for v in self.status.values() if v[0] == f.file_id), key=lambda v: v[1])
            imported = [v for v in sheets if v[3] == "Imported"]
            rows = [r for r in self.parsed if r["file_id"] == f.file_id]
            processed = len(rows) if imported else None
            rejected = sum(1 for r in rows if r["failed"]) if imported else None
            if not f.file_name.lower().endswith(".xlsx"):
                reason = "Only .xlsx workbooks are supported."
            elif not imported:
                reason = "Dataset cannot be analyzed. " + "; ".join(f"{v[2]}: {v[4]}" for v in sheets)
            elif processed - rejected == 0:
                reason = ("Dataset cannot be analyzed: every transaction has missing or invalid "
                          "required values.")
            else:
                reason = None
            fields = sorted({x for v in imported for x in v[5]})
            self.manifest[f.file_id] = dict(
                admissible=reason is None, reason=reason, imported_sheets=len(imported), processed=processed,
                rejected=rejected, rows=None if processed is None else processed - rejected, fields=fields)

    def _registry(self):
        files = {f.file_id: f for f in self.files.itertuples()}
        acts = self.actions.sort_values("action_id").drop_duplicates(["file_id", "action", "acted_at"])
        acts = acts[acts["file_id"].isin(list(files))].sort_values(["acted_at", "action_id"])
        loaded: dict[int, object] = {}
        for a in acts.itertuples():
            f = files[a.file_id]
            ok = self.manifest[a.file_id]["admissible"]
            same = [k for k in loaded if files[k].content_sha256 == f.content_sha256]
            if a.action == "upload":
                if ok and a.file_id not in loaded and not same:
                    loaded[a.file_id] = a.acted_at
            elif a.action == "replace":
                if ok:
                    for k in same:
                        del loaded[k]
                    loaded[a.file_id] = a.acted_at
            elif a.action == "remove":
                loaded.pop(a.file_id, None)
        self.loaded = loaded
        self.sales = [r for r in self.parsed if not r["failed"] and r["file_id"] in loaded]

    def sales_frame(self) -> pd.DataFrame:
        return pd.DataFrame(self.sales)
