"""Readers for the raw workbook tables, each with a declared schema.

Workbooks arrive already split into four tables: one row per uploaded file,
one per sheet (with its heading row), one per sheet row (cells as text) and
the upload / replace / remove actions.  Declared schemas keep scans free of
inference and let Spark prune columns at the Parquet reader.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salesframe.session import configure

WORKBOOK_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("content_sha256", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
])

WORKBOOK_SHEETS = T.StructType([
    T.StructField("sheet_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("sheet_index", T.IntegerType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("headings", T.ArrayType(T.StringType())),
])

SHEET_ROWS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("sheet_id", T.LongType()),
    T.StructField("row_number", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

FILE_ACTIONS = T.StructType([
    T.StructField("action_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("acted_at", T.TimestampNTZType()),
])

FIELD_VOCABULARY = T.StructType([
    T.StructField("field", T.StringType()),
    T.StructField("heading", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("preferred", T.BooleanType()),
    T.StructField("required", T.BooleanType()),
    T.StructField("recommended", T.BooleanType()),
    T.StructField("dimension", T.BooleanType()),
])

VIEW_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("page", T.StringType()),
    T.StructField("filters", T.ArrayType(T.StructType([
        T.StructField("dimension", T.StringType()),
        T.StructField("members", T.ArrayType(T.StringType())),
    ]))),
    T.StructField("exclude_partial", T.BooleanType()),
    T.StructField("shelf_thresholds", T.ArrayType(T.IntegerType())),
    T.StructField("search", T.StringType()),
    T.StructField("sort_field", T.StringType()),
    T.StructField("descending", T.BooleanType()),
    T.StructField("page_number", T.IntegerType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("compare_years", T.ArrayType(T.StringType())),
])

SCHEMAS = {
    "workbook_files": WORKBOOK_FILES,
    "workbook_sheets": WORKBOOK_SHEETS,
    "sheet_rows": SHEET_ROWS,
    "file_actions": FILE_ACTIONS,
    "field_vocabulary": FIELD_VOCABULARY,
    "view_requests": VIEW_REQUESTS,
}


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


@dataclass(frozen=True)
class WorkbookTables:
    """The raw inputs of one ingest: files, sheets, rows, actions, vocabulary."""

    files: DataFrame
    sheets: DataFrame
    rows: DataFrame
    actions: DataFrame
    vocabulary: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "WorkbookTables":
        configure(spark)
        return cls(
            files=read_table(spark, source_dir, "workbook_files"),
            sheets=read_table(spark, source_dir, "workbook_sheets"),
            rows=read_table(spark, source_dir, "sheet_rows"),
            actions=read_table(spark, source_dir, "file_actions"),
            vocabulary=read_table(spark, source_dir, "field_vocabulary"),
        )
