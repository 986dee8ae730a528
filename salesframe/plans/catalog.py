"""Stored data sets: finished ingest runs that any later application can open.

A finished run leaves one row in a catalogue in the shared folder, written last:
where its tables are, their schemas and how many rows they hold.  A run without
that row was never finished, and a table with other than its number of rows is
never opened.
"""

from __future__ import annotations

import json
import os
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesframe.session import configure, work_dir

CATALOG_SCHEMA = "source string, run string, finished bigint, tables array<struct<name: string, schema: string, rows: bigint>>"


def _catalog(spark: SparkSession) -> str:
    return os.path.join(work_dir(spark), "datasets")


@dataclass
class StoredDataset:
    """The tables of a finished run, read from storage alone."""

    spark: SparkSession
    path: str
    tables: dict[str, tuple[StructType, int]]

    def table(self, name: str) -> DataFrame:
        """A stored table with its declared types; fails if rows are missing."""
        schema, rows = self.tables[name]
        table = self.spark.read.schema(schema).parquet(os.path.join(self.path, name))
        found = table.count()
        if found != rows:
            raise ValueError(f"{self.path}/{name} holds {found} rows instead of {rows}")
        return table

    @property
    def sales(self) -> DataFrame:
        return self.table("sales")

    @property
    def registry(self) -> DataFrame:
        return self.table("registry")


def mark_finished(spark: SparkSession, source_dir: str, path: str, schemas: dict[str, StructType]) -> None:
    """Enter a run whose tables are all written into the catalogue."""
    tables = [(name, schema.json(), spark.read.schema(schema).parquet(os.path.join(path, name)).count())
              for name, schema in schemas.items()]
    row = spark.createDataFrame([(source_dir.rstrip("/"), path, time.time_ns(), tables)], CATALOG_SCHEMA)
    row.coalesce(1).write.mode("append").json(_catalog(spark))


def open_dataset(spark: SparkSession, source_dir: str) -> StoredDataset:
    """The data set that the last finished ingest of ``source_dir`` stored.

    No workbook table is read and no cell parsed.
    """
    configure(spark)
    last = spark.read.schema(CATALOG_SCHEMA).json(_catalog(spark)) \
        .where(F.col("source") == source_dir.rstrip("/")).orderBy(F.desc("finished")).first()
    if last is None:
        raise ValueError(f"No finished ingest of {source_dir}")
    return StoredDataset(spark, last.run, {t.name: (StructType.fromJson(json.loads(t.schema)), t.rows) for t in last.tables})


def workbook_totals(dataset: StoredDataset) -> DataFrame:
    """Per loaded workbook of a stored data set: its rows, net in paise and first and last date."""
    totals = dataset.sales.groupBy("file_id").agg(
        F.count("*").alias("rows"), F.sum("net").alias("net"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return dataset.registry.join(totals, "file_id", "left").select(
        "file_id", "file_name", "loaded_at", F.coalesce("rows", F.lit(0)).alias("rows"), "net", "first_date", "last_date")
