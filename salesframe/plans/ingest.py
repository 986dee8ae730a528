"""The ingest job: raw workbook tables in, audited sales table out.

Steps, each a DataFrame stage written to the shared working folder:

1. resolve headings and admit sheets from their heading rows;
2. parse and type every non-blank row of imported sheets, quarantining rows
   with missing or invalid required values (``parsed``, in the order of the
   raw rows, each with a signature of its content), then count each sheet's
   rows from them (``sheets``) — the raw rows are scanned once;
3. the manifest facts per workbook (admissible, processed, rejected, fields);
4. replay the upload / replace / remove actions into the file registry
   (``registry``);
5. the sales table S: accepted rows of loaded files (``sales``, partitioned
   by file);
6. audit issues per admissible workbook (``issues``) and the quality
   report of the loaded set (``quality_report``);
7. the manifest, then the run's entry in the catalogue of stored data sets,
   written last: a reader that finds the entry finds a finished run.

Writing the parsed rows once cuts the lineage: every later stage (audits,
registry, S) reads the written table instead of re-parsing the cells.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesframe.operators.normalize import parsed_rows, sales_columns
from salesframe.plans.catalog import mark_finished
from salesframe.session import configure, new_run_dir
from salesframe.sources.headings import sheet_status, with_row_counts
from salesframe.sources.registry import loaded_files
from salesframe.sources.tables import WorkbookTables

NOT_XLSX = "Only .xlsx workbooks are supported."
NOT_ANALYZABLE = "Dataset cannot be analyzed. "
ALL_REJECTED = "Dataset cannot be analyzed: every transaction has missing or invalid required values."


def file_manifest(files: DataFrame, admission: DataFrame, parsed: DataFrame) -> DataFrame:
    """One manifest line per workbook.

    Columns: file_id, admissible, reason, imported_sheets, processed,
    rejected, rows, fields.  Processed rows are the non-blank rows of
    imported sheets; rows = processed - rejected; the three counts are null
    unless some sheet was imported.
    """
    imported = F.col("status") == "Imported"
    # Reasons are only needed (and only listed) when no sheet is imported.
    sheet_facts = admission.groupBy("file_id").agg(
        F.count_if(imported).cast("int").alias("imported_sheets"),
        F.array_join(F.transform(
            F.array_sort(F.collect_list(F.when(~imported, F.struct("sheet_index", "sheet_name", "reason")))),
            lambda s: F.concat(s["sheet_name"], F.lit(": "), s["reason"])), "; ").alias("sheet_reasons"),
    )
    # Fields are de-duplicated per file before collecting, so the list is
    # bounded by the distinct fields, not by the number of sheets.
    file_fields = (admission.where(imported).select("file_id", F.explode("fields").alias("field"))
                   .distinct().groupBy("file_id")
                   .agg(F.array_sort(F.collect_list("field")).alias("fields")))
    sheet_facts = sheet_facts.join(file_fields, "file_id", "left")
    counts = parsed.groupBy("file_id").agg(
        F.count("*").alias("processed"), F.count_if("rejected").alias("rejected"))
    base = (files.select("file_id", "file_name")
            .join(sheet_facts, "file_id", "left")
            .join(counts, "file_id", "left"))
    any_imported = F.coalesce(F.col("imported_sheets"), F.lit(0)) > 0
    processed = F.when(any_imported, F.coalesce(F.col("processed"), F.lit(0)))
    rejected = F.when(any_imported, F.coalesce(F.col("rejected"), F.lit(0)))
    is_xlsx = F.lower(F.col("file_name")).endswith(".xlsx")
    reason = (F.when(~is_xlsx, F.lit(NOT_XLSX))
              .when(~any_imported, F.concat(F.lit(NOT_ANALYZABLE), F.coalesce(F.col("sheet_reasons"), F.lit(""))))
              .when(processed - rejected == 0, F.lit(ALL_REJECTED)))
    return base.select(
        "file_id",
        reason.isNull().alias("admissible"),
        reason.alias("reason"),
        F.coalesce(F.col("imported_sheets"), F.lit(0)).cast("int").alias("imported_sheets"),
        processed.cast("bigint").alias("processed"),
        rejected.cast("bigint").alias("rejected"),
        (processed - rejected).cast("bigint").alias("rows"),
        F.coalesce(F.col("fields"), F.array().cast("array<string>")).alias("fields"),
    )


def accepted_rows(parsed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Accepted rows (not rejected) of admissible workbooks."""
    admissible = manifest.where("admissible").select("file_id")
    return parsed.where(~F.col("rejected")).join(admissible, "file_id", "left_semi")


def sales_rows(parsed: DataFrame, registry: DataFrame) -> DataFrame:
    """S: accepted rows of the loaded workbooks, in the sales table layout."""
    loaded = registry.select("file_id")
    return sales_columns(parsed.where(~F.col("rejected")).join(loaded, "file_id", "left_semi"))


@dataclass
class IngestRun:
    """Handles on the tables one ingest run wrote."""

    spark: SparkSession
    path: str
    tables: WorkbookTables
    schemas: dict[str, StructType]

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schemas[name]).parquet(os.path.join(self.path, name))

    @property
    def admission(self) -> DataFrame:
        return self.table("sheets")

    @property
    def parsed(self) -> DataFrame:
        return self.table("parsed")

    @property
    def manifest(self) -> DataFrame:
        return self.table("manifest")

    @property
    def registry(self) -> DataFrame:
        return self.table("registry")

    @property
    def sales(self) -> DataFrame:
        return self.table("sales")

    @property
    def accepted(self) -> DataFrame:
        return accepted_rows(self.parsed, self.manifest)

    @property
    def issues(self) -> DataFrame:
        return self.table("issues")

    @property
    def quality_report(self) -> DataFrame:
        return self.table("quality_report")


def run_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> IngestRun:
    """Run the whole ingest over the raw tables in ``source_dir``.

    Output tables go to ``out_dir`` (a fresh folder under the shared working
    folder by default), which must not exist yet.
    """
    from salesframe.operators.audit import file_issues, quality_report, with_stored_signature

    configure(spark)
    out = out_dir or new_run_dir(spark, "ingest")
    tables = WorkbookTables.read(spark, source_dir)
    schemas: dict[str, StructType] = {}

    def write(df: DataFrame, name: str, partition: str | None = None) -> DataFrame:
        # Read back with the declared schema: a table without rows has no file
        # to infer it from, and partition values would lose their type.
        schemas[name] = df.schema
        writer = df.write.mode("errorifexists")
        if partition:
            writer = writer.partitionBy(partition)
        writer.parquet(os.path.join(out, name))
        return spark.read.schema(df.schema).parquet(os.path.join(out, name))

    status = write(sheet_status(tables.sheets, tables.vocabulary), "sheet_status")
    parsed = write(with_stored_signature(parsed_rows(tables.rows, status)), "parsed")
    admission = write(with_row_counts(status, parsed), "sheets")
    manifest = file_manifest(tables.files, admission, parsed).cache()
    registry = write(loaded_files(tables.actions, tables.files, manifest), "registry")
    sales = write(sales_rows(parsed, registry), "sales", "file_id")
    issues = write(file_issues(accepted_rows(parsed, manifest), parsed, manifest, admission), "issues")
    write(quality_report(issues, registry, sales), "quality_report")
    write(manifest, "manifest")
    manifest.unpersist()
    mark_finished(spark, source_dir, out, schemas)
    return IngestRun(spark, out, tables, schemas)


_RUNS: dict[tuple, IngestRun] = {}


def open_ingest(spark: SparkSession, source_dir: str) -> IngestRun:
    """The ingest run of ``source_dir`` for this application, repeated only when its input files change."""
    tables = WorkbookTables.read(spark, source_dir)
    inputs = [file for table in (tables.files, tables.sheets, tables.rows, tables.actions, tables.vocabulary)
              for file in sorted(table.inputFiles())]
    key = (spark.sparkContext.applicationId, *inputs)
    run = _RUNS.get(key)
    if run is None:
        run = run_ingest(spark, source_dir)
        _RUNS[key] = run
    return run


def open_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """S for the raw tables in ``source_dir`` (ingesting them on first use)."""
    return open_ingest(spark, source_dir).sales
