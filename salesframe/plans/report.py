"""The printed report: headline figures and up to four charts for every page.

All points of all charts form one long table, computed from one stored view of
the sales rows.  Rankings of all pages come from one pass over it.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesframe.operators import charts, distributions, kpis, metadata, tax, trend
from salesframe.plans.pages import apply_filters
from salesframe.schema import ANALYTIC_PAGES, DEFAULT_SHELF_THRESHOLDS, PAGE_DIMENSIONS, page_depth
from salesframe.session import new_run_dir, stored

HEADLINES = ["net", "gross", "discount", "quantity", "invoices", "discount_pct"]
# Points that a chart has room for: months and bands along an axis, or bars with names.
AXIS, BARS = 40, 8
# Charts of the pages that show more than their trend and first three rankings: (table, measure).
CHARTS = {
    "trends": [("months", "net"), ("months", "mom"), ("months", "quantity"), ("months", "discount_pct")],
    "pharma-risk": [("shelf", "net"), ("storage", "net"), ("days", "rows"), ("brands", "days")],
    "tax": [("taxes", "amount"), ("payment", "net"), ("plant_name", "tax"), ("months", "net")],
}


def page_charts(page: str) -> list[tuple[str, str]]:
    """(table, measure) of the charts of a page; a ranking is named by its dimension."""
    measure = "discount" if page == "commercial" else "net"
    return CHARTS.get(page) or [("months", "net"), *((d, measure) for d in PAGE_DIMENSIONS[page][:3])]


def _points(rows: DataFrame, table: Column, place: Column, name: Column, measures: Sequence[str]) -> DataFrame:
    """A table with one column per measure as points (table, place, name, measure, value)."""
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    return rows.select(table.alias("table"), place.cast("double").alias("place"), name.cast("string").alias("name"), F.inline(values))


def _among(column: str, names: Sequence[str]) -> Column:
    """The place of a name in a list."""
    return F.array_position(F.array(*map(F.lit, names)), F.col(column))


def chart_points(view: DataFrame, thresholds=DEFAULT_SHELF_THRESHOLDS) -> DataFrame:
    """The points of every table that some page draws."""
    dimensions = sorted({table for page in ANALYTIC_PAGES for table, _ in page_charts(page) if table in view.columns})
    ranked = kpis.rank_all_dims(view, max(map(page_depth, ANALYTIC_PAGES)), dimensions, ["net", "discount", "tax"])
    days = distributions.duration_histogram(view).where("interval = 'shelf_days'")
    brands = distributions.brand_shelf(view.where("brand is not null")).where("days is not null").limit(BARS)
    none = F.lit(None)
    parts = [
        _points(trend.monthly_trend(view), F.lit("months"), none, F.col("period"), ["net", "mom", "quantity", "discount_pct"]),
        _points(ranked, F.col("dimension"), F.col("rank"), F.col("name"), ["net", "discount", "tax"]),
        _points(distributions.shelf_exposure(view, thresholds), F.lit("shelf"), _among("bucket", distributions.bucket_labels(thresholds)),
                F.col("bucket"), ["net"]),
        _points(days, F.lit("days"), F.col("band"), F.col("band").cast("bigint"), ["rows"]),
        _points(brands, F.lit("brands"), F.col("days"), F.col("brand"), ["days"]),
        _points(tax.tax_components(view), F.lit("taxes"), _among("component", tax.COMPONENTS), F.col("component"), ["amount"]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def printed_report(sales: DataFrame, pages: Sequence[str] = tuple(ANALYTIC_PAGES), filters: dict[str, list[str]] | None = None,
                   exclude_partial: bool = False, thresholds=DEFAULT_SHELF_THRESHOLDS, registry: DataFrame | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Write the report and return its points.

    Chart 0 of a page holds its headline figures with their text.  Other charts
    leave out points without name or value and then keep the first that they have
    room for.  Beside the ``points`` the report's folder holds ``headings`` (per
    page its number, date coverage, filters and the creation time) and, if the
    ``registry`` is given, ``workbooks`` (the loaded ones, named on every page).
    Columns: page, chart, position (from 1), name, value, text.
    """
    unknown = [p for p in pages if p not in ANALYTIC_PAGES]
    if unknown:
        raise ValueError(f"Unknown dashboard page: {unknown[0]}")
    spark = sales.sparkSession
    folder = out_dir or new_run_dir(spark, "report")
    view = stored(apply_filters(sales, filters, exclude_partial), "report-rows")

    wanted = spark.createDataFrame(
        [(page, chart, table, measure, page_depth(page), AXIS if table in ("months", "days") else BARS)
         for page in pages for chart, (table, measure) in enumerate(page_charts(page), 1)],
        "page string, chart int, table string, measure string, depth int, room int")
    # The charts of nine pages at most.
    shown = chart_points(view, thresholds).where("name is not null and value is not null").join(F.broadcast(wanted), ["table", "measure"]) \
        .where(~F.col("table").isin(*sales.columns) | (F.col("place") <= F.col("depth")))
    position = F.row_number().over(Window.partitionBy("page", "chart").orderBy("place", "name"))
    drawn = shown.withColumn("position", position).where("position <= room") \
        .select("page", "chart", "position", "name", "value", F.lit(None).cast("string").alias("text"))
    headlines = charts.kpi_table(view).where(F.col("measure").isin(*HEADLINES)) \
        .select(F.explode(F.array(*map(F.lit, pages))).alias("page"), F.lit(0).alias("chart"),
                _among("measure", HEADLINES).cast("int").alias("position"), F.col("measure").alias("name"), "value", "text")
    points = headlines.unionByName(drawn)
    points.write.parquet(os.path.join(folder, "points"))

    numbered = F.posexplode(F.array(*map(F.lit, pages))).alias("number", "page")
    created = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M UTC")
    metadata.coverage(view).select(numbered, "start", "end", F.lit(json.dumps(filters or {}, sort_keys=True)).alias("filters"),
                                   F.lit(exclude_partial).alias("exclude_partial"), F.lit(created).alias("created")) \
        .withColumn("number", F.col("number") + 1).write.parquet(os.path.join(folder, "headings"))
    if registry is not None:
        registry.select(numbered, "file_id", "file_name").drop("number").write.parquet(os.path.join(folder, "workbooks"))
    return spark.read.schema(points.schema).parquet(os.path.join(folder, "points"))
