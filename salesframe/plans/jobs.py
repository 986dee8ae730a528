"""Ready-to-run jobs: each takes a session and the folder of raw workbook
tables and returns a DataFrame.

The ingest runs once per application and folder (``open_ingest``); every
job below reads the tables that run wrote — the sales table S, the parsed
rows, the manifest and the registry — so repeated jobs never re-parse the
cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.functions.derived import calendar_columns
from salesframe.operators import (
    audit, cells, charts, commercial, compare, distributions, explorer, kpis as kpi_ops,
    matrix, metadata, registers, tax, trend)
from salesframe.plans import pages, report
from salesframe.plans import requests as view_requests
from salesframe.plans.catalog import open_dataset, workbook_totals
from salesframe.plans.ingest import IngestRun, open_ingest, open_sales
from salesframe.session import new_run_dir, stored
from salesframe.schema import CALENDAR_COLUMNS, INTERVALS
from salesframe.sources import headings, registry
from salesframe.sources.tables import WorkbookTables, read_table
from salesframe.streaming.incremental import open_incremental


# Ingest and registry

def resolve_headings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every heading cell of every sheet mapped to a canonical field."""
    t = WorkbookTables.read(spark, source_dir)
    return headings.resolve_headings(t.sheets, t.vocabulary)


def sheet_admission(spark: SparkSession, source_dir: str) -> DataFrame:
    """Imported / Skipped / Rejected verdict of every sheet with its rows."""
    return open_ingest(spark, source_dir).admission.select(
        "sheet_id", "file_id", "sheet_name", "status", "reason", "rows")


def parse_amount_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money cells of imported sheets as exact paise."""
    t = WorkbookTables.read(spark, source_dir)
    return cells.amount_cells(t.rows, open_ingest(spark, source_dir).admission)


def parse_number_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity, price and rate cells of imported sheets as doubles."""
    t = WorkbookTables.read(spark, source_dir)
    return cells.number_cells(t.rows, open_ingest(spark, source_dir).admission)


def parse_date_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date cells of imported sheets as timestamps."""
    t = WorkbookTables.read(spark, source_dir)
    return cells.date_cells(t.rows, open_ingest(spark, source_dir).admission)


def rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows quarantined for missing or invalid required values."""
    return cells.rejected_rows(open_ingest(spark, source_dir).parsed)


def ingest_workbooks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The manifest line of every uploaded workbook."""
    return open_ingest(spark, source_dir).manifest


def loaded_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Workbooks loaded after replaying upload / replace / remove actions."""
    return open_ingest(spark, source_dir).registry


def action_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every upload, replacement and removal, and what was loaded after it."""
    run = open_ingest(spark, source_dir)
    return registry.action_log(run.tables.actions, run.tables.files, run.manifest)


def file_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uploads whose bytes repeat an earlier upload."""
    return registry.file_dedup(WorkbookTables.read(spark, source_dir).files)


def sales_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """S: the accepted rows of loaded workbooks (key columns)."""
    return open_sales(spark, source_dir).select(
        "row_id", "file_id", "sheet_name", "row_number", "invoice", "customer", "material",
        "date", "quantity", "gross", "net")


def sales_table_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """S with every canonical, derived and lineage column."""
    return open_sales(spark, source_dir)


def calendar_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar and fiscal labels of every sales row."""
    s = open_sales(spark, source_dir)
    derived = calendar_columns(F.col("date"))
    return s.select("row_id", *[derived[c].alias(c) for c in CALENDAR_COLUMNS])


def day_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five lead-time and shelf-life intervals of every sales row."""
    return open_sales(spark, source_dir).select("row_id", *INTERVALS)


def row_tax_discount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discount cost and strict GST total of every sales row, in paise."""
    return open_sales(spark, source_dir).select("row_id", "discount", "tax")


def shelf_bucket_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shelf-life bucket and cold-chain flag of every sales row."""
    return distributions.shelf_bucket_rows(open_sales(spark, source_dir))


def duplicate_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales rows repeating an earlier row of their workbook."""
    run = open_ingest(spark, source_dir)
    rows = run.parsed.where(~F.col("rejected")).join(run.registry.select("file_id"), "file_id", "left_semi")
    return audit.duplicate_flags(rows)


# Audit

def audit_missing_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required or recommended fields a workbook lacks entirely."""
    return audit.missing_fields(open_ingest(spark, source_dir).manifest)


def audit_invalid_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing or invalid values per field and rejected rows, per workbook."""
    run = open_ingest(spark, source_dir)
    return audit.invalid_values(run.parsed, run.manifest)


def audit_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted rows repeating an earlier row of the same workbook."""
    return audit.duplicate_counts(open_ingest(spark, source_dir).accepted).select("file_id", "kind", "count")


def audit_repeat_invoice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted rows whose invoice number already appeared in the workbook."""
    return audit.repeated_invoices(open_ingest(spark, source_dir).accepted)


def audit_relations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking the seven money relations beyond two paise."""
    run = open_ingest(spark, source_dir)
    return audit.relations(run.accepted, run.manifest).select("file_id", "kind", "count")


def audit_relation_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """First five offending rows per workbook and relation."""
    run = open_ingest(spark, source_dir)
    return audit.relation_examples(run.accepted, run.manifest)


def audit_user_rules(spark: SparkSession, source_dir: str,
                     relations: Sequence[audit.Relation] = audit.USER_RELATIONS) -> DataFrame:
    """Rows of loaded workbooks that break money relations given by the user.

    The issues are written with those of the ingest as an extended quality report.
    """
    run = open_ingest(spark, source_dir)
    accepted = run.accepted.join(run.registry.select("file_id"), "file_id", "left_semi")
    issues = stored(audit.relation_issues(accepted, run.manifest, relations), "user-issues")
    named = issues.join(run.registry.select("file_id", "file_name"), "file_id") \
        .select("file_id", "file_name", "kind", F.lit(None).cast("string").alias("field"), "count")
    stored(run.quality_report.unionByName(named), "quality-report")
    return issues


def audit_value_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Negative values, MRP below rate and expiry before manufacture."""
    run = open_ingest(spark, source_dir)
    return audit.value_rules(run.accepted, run.manifest)


def audit_source_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose stated fiscal year disagrees with the invoice date."""
    return audit.source_year(open_ingest(spark, source_dir).accepted).select("file_id", "kind", "count")


def audit_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose date pairs run backwards, per interval."""
    return audit.date_order(open_ingest(spark, source_dir).accepted)


def audit_master_conflict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materials described inconsistently across the loaded data."""
    return audit.master_conflicts(open_sales(spark, source_dir))


def audit_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of workbooks sharing identical transaction rows."""
    return audit.overlap(open_ingest(spark, source_dir).accepted)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Issues of the loaded workbooks plus material-master conflicts (the
    table the ingest wrote)."""
    return open_ingest(spark, source_dir).quality_report


def quality_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed, rejected and kept rows over the loaded workbooks."""
    run = open_ingest(spark, source_dir)
    return audit.quality_totals(run.manifest, run.registry, run.sales)


def reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact control totals from cell text against the engine totals."""
    run = open_ingest(spark, source_dir)
    return cells.reconcile(run.parsed, run.registry)


def reopen_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded workbooks and their totals, from the data set that the last ingest stored."""
    open_ingest(spark, source_dir)
    return workbook_totals(open_dataset(spark, source_dir))


# Registers

def batch_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of every production batch, with its expiry date."""
    return registers.batch_trace(open_sales(spark, source_dir))


def material_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """One clean record per material, with the attributes that the workbooks contradict each other in."""
    return registers.material_master(open_sales(spark, source_dir))


def invoice_register(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices put together from their lines over all workbooks."""
    return registers.invoice_register(open_sales(spark, source_dir), duplicate_flags(spark, source_dir))


def price_volume_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume, price and range effects between two fiscal years, by material."""
    return registers.price_volume_bridge(open_sales(spark, source_dir))


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by month of first purchase and their purchases in later months."""
    return registers.customer_cohorts(open_sales(spark, source_dir))


# Measures, rankings and trends

def kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifteen-measure KPI bundle over S."""
    return kpi_ops.kpis(open_sales(spark, source_dir))


def kpis_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """The KPI bundle with sketch-based distinct counts."""
    return kpi_ops.kpis(open_sales(spark, source_dir), approx=True)


def rank_dimension(spark: SparkSession, source_dir: str, dimension: str = "therapy",
                   metric: str = "net", k: int = 15) -> DataFrame:
    """Top-k members of one dimension with the full bundle."""
    return kpi_ops.rank_dimension(open_sales(spark, source_dir), dimension, metric, k)


def rank_all_dims(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    """Top-k rankings of all twenty-two dashboard dimensions in one pass."""
    return kpi_ops.rank_all_dims(open_sales(spark, source_dir), k)


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly trend with month-over-month, year-over-year and rolling net."""
    return trend.monthly_trend(open_sales(spark, source_dir))


def year_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bundle per calendar year and month."""
    return trend.year_months(open_sales(spark, source_dir))


def fiscal_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bundle per April-start fiscal year."""
    return trend.fiscal_totals(open_sales(spark, source_dir))


def peak_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The month with the highest net sales."""
    return trend.peak_month(open_sales(spark, source_dir))


def top_contributor(spark: SparkSession, source_dir: str, page: str = "overview") -> DataFrame:
    """Share of net held by the leader of a page's first ranking."""
    return charts.top_contributor(open_sales(spark, source_dir), page)


def partial_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest month when it is only partly covered."""
    return trend.partial_month(open_sales(spark, source_dir))


def coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count with first and last invoice dates."""
    return metadata.coverage(open_sales(spark, source_dir))


def dimension_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct filter options of every dimension."""
    return metadata.dimension_options(open_sales(spark, source_dir))


def constant_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canonical fields holding a single value across S."""
    return metadata.constant_fields(open_sales(spark, source_dir))


def revenue_matrix(spark: SparkSession, source_dir: str, x: str = "customer_name",
                   y: str = "therapy") -> DataFrame:
    """Top 150 cells of a two-dimension net revenue matrix."""
    return matrix.revenue_matrix(open_sales(spark, source_dir), x, y)


def district_therapy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net, quantity and invoices per district and therapy."""
    return matrix.district_therapy(open_sales(spark, source_dir))


def product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members and net at each product hierarchy level."""
    return matrix.product_hierarchy(open_sales(spark, source_dir))


def duration_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact mean, median, p90 and valid count of the five intervals."""
    return distributions.duration_stats(open_sales(spark, source_dir))


def duration_stats_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based median and p90 of the five intervals."""
    return distributions.duration_stats(open_sales(spark, source_dir), approx=True)


def duration_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Thirty-day histograms of the five intervals."""
    return distributions.duration_histogram(open_sales(spark, source_dir))


def discount_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per five-point discount-rate band."""
    return distributions.discount_histogram(open_sales(spark, source_dir))


def shelf_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net and quantity by shelf-life bucket."""
    return distributions.shelf_exposure(open_sales(spark, source_dir))


def risk_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-expiry and cold-chain revenue with their shares."""
    return distributions.risk_summary(open_sales(spark, source_dir))


def brand_shelf(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average shelf life and net per brand."""
    return distributions.brand_shelf(open_sales(spark, source_dir))


def expiry_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net at expiry risk per brand."""
    return distributions.expiry_matrix(open_sales(spark, source_dir))


def weighted_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity-weighted MRP and rates."""
    return commercial.weighted_prices(open_sales(spark, source_dir))


def brand_quadrants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leading brands in sales-versus-discount quadrants."""
    return commercial.brand_quadrants(open_sales(spark, source_dir))


def discount_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """End points of the discount-on-quantity trend line."""
    return commercial.discount_regression(open_sales(spark, source_dir))


def tax_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null-strict GST totals by component."""
    return tax.tax_components(open_sales(spark, source_dir))


def monthly_tax(spark: SparkSession, source_dir: str) -> DataFrame:
    """GST components per month with a strict total."""
    return tax.monthly_tax(open_sales(spark, source_dir))


def plant_tax(spark: SparkSession, source_dir: str) -> DataFrame:
    """GST components per plant location with a strict total."""
    return tax.plant_tax(open_sales(spark, source_dir))


def customer_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drill-down of the busiest customer name."""
    return charts.customer_detail(open_sales(spark, source_dir))


def pareto(spark: SparkSession, source_dir: str, dimension: str = "brand", measure: str = "net") -> DataFrame:
    """Pareto curve over the brand ranking."""
    return charts.pareto(open_sales(spark, source_dir), dimension, measure)


def composition(spark: SparkSession, source_dir: str, dimension: str = "portfolio") -> DataFrame:
    """Net composition by portfolio."""
    return charts.composition(open_sales(spark, source_dir), dimension)


def waterfall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross-to-net waterfall steps."""
    return charts.waterfall(open_sales(spark, source_dir))


def kpi_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled, formatted KPI table."""
    return charts.kpi_table(open_sales(spark, source_dir))


def chart_top10(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten bars of the brand discount chart."""
    return charts.chart_top10(open_sales(spark, source_dir))


def fy_shared_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-days with sales in both compared fiscal years."""
    return compare.fy_shared_days(open_sales(spark, source_dir))


def fy_compare_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bundle of both fiscal years on shared days."""
    return compare.fy_compare_values(open_sales(spark, source_dir))


def fy_compare_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Second-minus-first variance on matched days."""
    return compare.fy_compare_variance(open_sales(spark, source_dir))


def fy_compare_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily net of both years on shared days."""
    return compare.fy_compare_trend(open_sales(spark, source_dir))


def explorer_page(spark: SparkSession, source_dir: str, search: str | None = None, sort: str = "date",
                  descending: bool = True, page: int = 0, size: int = 50) -> DataFrame:
    """One explorer page with positions and the total match count."""
    return explorer.explorer_page(open_sales(spark, source_dir), search, sort, descending, page, size)


def export_rows(spark: SparkSession, source_dir: str, search: str | None = None, sort: str = "date",
                descending: bool = True) -> DataFrame:
    """Write the spreadsheet-safe CSV export and return its rows."""
    export = explorer.sorted_export(open_sales(spark, source_dir), search, sort, descending)
    explorer.write_csv(export, new_run_dir(spark, "export"))
    return explorer.export_rows(export)


def export_rows_csv(spark: SparkSession, source_dir: str, search: str | None = None, sort: str = "date",
                    descending: bool = True) -> DataFrame:
    """Write the CSV export and return every record that its files hold."""
    export = explorer.sorted_export(open_sales(spark, source_dir), search, sort, descending)
    return explorer.read_csv(spark, explorer.write_csv(export, new_run_dir(spark, "export")))


# Dashboard requests in batch

def _requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "view_requests")


def validate_view_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity and first error of every dashboard request; the rejected
    requests are written with their error."""
    verdicts = view_requests.validate_view_requests(_requests(spark, source_dir))
    folder = new_run_dir(spark, "requests")
    verdicts.where(~F.col("valid")).write.mode("errorifexists").parquet(f"{folder}/rejected_requests")
    return verdicts


def batch_view_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """KPI bundle of every valid request's filter context."""
    return view_requests.batch_view_kpis(open_sales(spark, source_dir), _requests(spark, source_dir))


def batch_view_rankings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ranking every valid request's page shows."""
    return view_requests.batch_view_rankings(open_sales(spark, source_dir), _requests(spark, source_dir))


def batch_explorer_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The requested explorer page of every valid explorer request."""
    return view_requests.batch_explorer_pages(open_sales(spark, source_dir), _requests(spark, source_dir))


def batch_fy_compare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matched-day fiscal-year comparison of every request asking for one."""
    return view_requests.batch_fy_compare(open_sales(spark, source_dir), _requests(spark, source_dir))


# Incremental (streaming) ingest

def incremental_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded files and their sales row counts after streaming all input."""
    return open_incremental(spark, source_dir).loaded()


def streaming_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """The KPI bundle kept current by the incremental ingest."""
    return open_incremental(spark, source_dir).kpis()


def streaming_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly trend kept current by the incremental ingest."""
    return open_incremental(spark, source_dir).monthly_trend()


def streaming_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality report kept current by the incremental ingest."""
    return open_incremental(spark, source_dir).quality_report()


# Pages, snapshots and reports

def page_bundle(spark: SparkSession, source_dir: str, page: str = "overview") -> DataFrame:
    """Every table of one dashboard page, one JSON record per row."""
    return pages.as_records(pages.page_bundle(open_sales(spark, source_dir), page), page)


def _workbooks(run: IngestRun) -> DataFrame:
    return metadata.workbook_facts(run.registry, run.tables.files, run.manifest, run.quality_report)


def snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write an atomic snapshot of the nine analytic pages and the metadata; its manifest."""
    run = open_ingest(spark, source_dir)
    return pages.snapshot(run.sales, workbooks=_workbooks(run))


def dataset_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coverage, partial month, constant fields, filter options and workbooks of the loaded data."""
    run = open_ingest(spark, source_dir)
    return metadata.as_fields(metadata.metadata_tables(run.sales, _workbooks(run)))


def printed_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the printed report of all pages; the points of its charts."""
    run = open_ingest(spark, source_dir)
    return report.printed_report(run.sales, registry=run.registry)


def report_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four printed-report tables of every page with their top rows."""
    return pages.report_tables(open_sales(spark, source_dir))
