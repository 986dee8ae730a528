"""Builders of small raw workbook tables for tests.

All workbooks are made up for the tests: two invoice lines, one sold within a
state and one across states, with totals that are easy to check by hand (gross
610, net 524, GST 68.32).
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from salesframe.sources.tables import SCHEMAS

# Column by column: heading, value of the local line, value of the distant one.
# {y} is the year of the sheet, {z} the next one.
COLUMNS = [
    ("Payer", "0007", "0031"), ("Payer Name", "Corner Pharmacy", "Hill Clinic"), ("Plant", "North", "South"),
    ("Invoice Number", "INV-70", "INV-71"), ("Invoice Date", "07-06-{y}", "19-06-{y}"),
    ("Material", "MAT-5", "MAT-6"), ("Mat Brand", "{brand}", "Zelora"), ("Mat Therapy", "Pain", "Skin"),
    ("Quantity", "5", "3"), ("Rate Before Discount", "50", "120"), ("Rate After Discount", "40", "108"),
    ("Sale Value", "250.00", "360.00"), ("Discount Value", "-50", "-36"), ("Net Amount", "200.00", "324.00"),
    ("CGST RATE", "2.5", "0"), ("CGST Amount", "5", "0"), ("SGST RATE", "2.5", "0"), ("SGST Amount", "5", "0"),
    ("IGST RATE", "0", "18"), ("IGST Amount(INR)", "0", "58.32"), ("UTGST RATE", "0", "0"), ("UTGST Amount", "0", "0"),
    ("P.O date", "01-06-{y}", "15-06-{y}"), ("Sales order date", "03-06-{y}", "16-06-{y}"),
    ("LR Date", "08-06-{y}", "20-06-{y}"), ("Delivery Date", "09-06-{y}", "24-06-{y}"),
    ("Mfg. Date", "01-02-{y}", "01-03-{y}"), ("Expiry Date", "07-06-{z}", "01-03-{z}"),
]
HEADINGS = [heading for heading, _, _ in COLUMNS]
# Columns of a workbook that carries only what every sheet needs.
BASIC = [HEADINGS.index(h) for h in ("Payer", "Invoice Number", "Invoice Date", "Material", "Quantity", "Sale Value",
                                     "Net Amount", "Mat Brand", "Mat Therapy", "Plant", "Payer Name")]


def golden_rows(year: int, brand: str = "Amvira") -> list[list[str]]:
    """The two made-up invoice lines of a workbook for one year."""
    return [[line[i].format(y=year, z=year + 1, brand=brand) for line in COLUMNS] for i in (1, 2)]


def _write(folder: str, name: str, rows: list[dict]) -> None:
    schema = pa.schema([(f.name, _arrow(f.dataType)) for f in SCHEMAS[name].fields])
    table = pa.Table.from_pylist(rows, schema=schema)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def _arrow(dtype):
    name = dtype.typeName()
    if name == "long":
        return pa.int64()
    if name == "integer":
        return pa.int32()
    if name == "string":
        return pa.string()
    if name == "boolean":
        return pa.bool_()
    if name == "timestamp_ntz":
        return pa.timestamp("us")
    if name == "array":
        return pa.list_(_arrow(dtype.elementType))
    if name == "struct":
        return pa.struct([(f.name, _arrow(f.dataType)) for f in dtype.fields])
    raise ValueError(name)


class Workbooks:
    """Accumulates made-up workbooks and writes the raw tables to a folder."""

    def __init__(self):
        self.files, self.sheets, self.rows, self.actions = [], [], [], []
        self._ids = 1000

    def _id(self) -> int:
        self._ids += 1
        return self._ids

    def add(self, name: str, sheets: list[tuple[str, list, list[list]]], sha: str | None = None,
            actions: tuple[str, ...] = ("upload",), at: dt.datetime | None = None) -> int:
        file_id = self._id()
        at = at or dt.datetime(2026, 5, 1) + dt.timedelta(hours=file_id)
        self.files.append({"file_id": file_id, "file_name": name, "content_sha256": sha or f"sha-{file_id}",
                           "size_bytes": 1000, "uploaded_at": at})
        for index, (sheet_name, headings, rows) in enumerate(sheets):
            sheet_id = self._id()
            self.sheets.append({"sheet_id": sheet_id, "file_id": file_id, "sheet_index": index,
                                "sheet_name": sheet_name, "headings": headings})
            for number, cells in enumerate(rows, start=2):
                self.rows.append({"row_id": self._id(), "sheet_id": sheet_id, "row_number": number,
                                  "cells": cells})
        for k, action in enumerate(actions):
            self.actions.append({"action_id": self._id(), "file_id": file_id, "action": action,
                                 "acted_at": at + dt.timedelta(minutes=k)})
        return file_id

    def write(self, folder: str, vocabulary_from: str) -> str:
        os.makedirs(folder, exist_ok=True)
        _write(folder, "workbook_files", self.files)
        _write(folder, "workbook_sheets", self.sheets)
        _write(folder, "sheet_rows", self.rows)
        _write(folder, "file_actions", self.actions)
        vocab = pq.read_table(os.path.join(vocabulary_from, "field_vocabulary.parquet"))
        pq.write_table(vocab, os.path.join(folder, "field_vocabulary.parquet"))
        return folder
