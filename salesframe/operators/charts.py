"""Chart-ready shapes: Pareto curves, compositions, top bars, waterfall,
formatted KPI table, headline insight and the customer drill-down.

Each one starts from a ranking (already limited to at most a hundred rows)
or the one-row KPI bundle, so their windows run over a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesframe.functions.formatting import format_kpi
from salesframe.functions.measures import BUNDLE
from salesframe.operators.kpis import attach_total, kpis, rank_dimension
from salesframe.schema import PAGE_DIMENSIONS

KPI_LABELS = {
    "net": "Net sales", "gross": "Gross sales", "discount": "Discount cost",
    "quantity": "Quantity sold", "invoices": "Invoices", "customers": "Active customers",
    "materials": "Materials", "brands": "Brands", "therapies": "Therapies",
    "shipments": "Shipments", "tax": "Total GST", "discount_pct": "Weighted discount",
    "avg_invoice": "Average invoice value", "realized_price": "Realized price",
}


def _positions(df: DataFrame, order: Column) -> DataFrame:
    return df.withColumn("position", F.row_number().over(Window.orderBy(order)).cast("int"))


def pareto(sales: DataFrame, dimension: str = "brand", measure: str = "net", k: int = 100) -> DataFrame:
    """Each member's value with the cumulative share of the shown total.

    Members come from the net ranking (top ``k``), in its order, without
    null names or values.  Columns: position, name, value, cumulative_pct.
    """
    if measure not in ("net", "discount"):
        raise ValueError(f"Unknown Pareto measure: {measure}")
    ranked = (rank_dimension(sales, dimension, "net", k, measures=["net", measure] if measure != "net" else ["net"])
              .where(F.col("name").isNotNull() & F.col(measure).isNotNull()))
    shown = _positions(ranked, F.col("rank")).select("position", "name", F.col(measure).alias("value"))
    running = F.sum("value").over(Window.orderBy("position").rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("value").over(Window.partitionBy())
    return shown.select("position", "name", "value",
                        F.when(total != 0, F.lit(100.0) * running / total).alias("cumulative_pct"))


def composition(sales: DataFrame, dimension: str = "portfolio", k: int = 100) -> DataFrame:
    """Net share of each non-null member of a ranking over the total net."""
    if dimension not in ("portfolio", "manufacturing"):
        raise ValueError(f"Unknown composition dimension: {dimension}")
    ranked = rank_dimension(sales, dimension, "net", k, measures=["net"]).where(F.col("name").isNotNull())
    total = kpis(sales, measures=["net"])
    with_total = attach_total(ranked, total, "net", "total")
    return with_total.select("name", "net",
                             F.when(F.col("total") != 0, F.lit(100.0) * F.col("net") / F.col("total")).alias("pct"))


def chart_top10(sales: DataFrame, dimension: str = "brand", measure: str = "discount_pct",
                k: int = 15, bars: int = 10) -> DataFrame:
    """The bars a ranking chart shows: the first ``bars`` members of the net
    ranking (top ``k``) that have a name and a value for ``measure``."""
    if measure not in BUNDLE:
        raise ValueError(f"Unknown measure: {measure}")
    ranked = rank_dimension(sales, dimension, "net", k).where(
        F.col("name").isNotNull() & F.col(measure).isNotNull())
    return (_positions(ranked, F.col("rank")).where(F.col("position") <= bars)
            .select("position", "name", F.col(measure).cast("double").alias("value")))


def waterfall(sales: DataFrame) -> DataFrame:
    """Gross -> discount -> net steps, the discount bar floating on net."""
    def step(number: int, label: str, value: Column, base: Column) -> Column:
        return F.struct(F.lit(number).alias("step_number"), F.lit(label).alias("step"),
                        value.alias("value"), base.cast("double").alias("base"))

    steps = F.array(
        step(1, "Gross sales", F.col("gross"), F.lit(0.0)),
        step(2, "Discount", F.col("discount"), F.col("net")),
        step(3, "Net sales", F.col("net"), F.lit(0.0)),
    )
    return kpis(sales, measures=["net", "gross", "discount"]).select(F.inline(steps))


def kpi_table(sales: DataFrame) -> DataFrame:
    """Labelled KPI table with Indian-unit text (₹ Cr / L, grouped digits)."""
    measures = [m for m in BUNDLE if m != "rows"]
    entries = F.array(*[F.struct(F.lit(m).alias("measure"), F.lit(KPI_LABELS[m]).alias("label"),
                                 F.col(m).cast("double").alias("value"),
                                 format_kpi(F.col(m).cast("double"), m).alias("text"))
                        for m in measures])
    return kpis(sales).select(F.inline(entries))


def top_contributor(sales: DataFrame, page: str = "overview") -> DataFrame:
    """Share of total net held by the leader of a page's first ranking."""
    dims = PAGE_DIMENSIONS.get(page) or []
    if not dims:
        raise ValueError(f"Page without rankings: {page}")
    dimension = dims[0]
    leader = rank_dimension(sales, dimension, "net", 1, measures=["net"])
    total = kpis(sales, measures=["net"])
    with_total = attach_total(leader, total, "net", "total")
    return (with_total.where(F.col("total").isNotNull() & (F.col("total") != 0))
            .select(F.lit(dimension).alias("dimension"),
                    F.coalesce(F.col("name"), F.lit("Unspecified")).alias("name"),
                    (F.lit(100.0) * F.col("net") / F.col("total")).alias("share_pct")))


def busiest_customer(sales: DataFrame) -> DataFrame:
    """The customer name with the most rows (smallest name on ties)."""
    return (sales.where(F.col("customer_name").isNotNull())
            .groupBy("customer_name").count()
            .orderBy(F.col("count").desc(), F.col("customer_name").asc()).limit(1)
            .select("customer_name"))


def only_customer(sales: DataFrame) -> DataFrame:
    """The customer name of ``sales`` if all rows that have one share it, else no row."""
    names = sales.agg(F.min("customer_name").alias("customer_name"), F.max("customer_name").alias("last"))
    return names.where(F.col("customer_name") == F.col("last")).select("customer_name")


def _leader(rows: DataFrame, key: str, dimension: str, alias: str) -> DataFrame:
    """Per ``key``: the member of ``dimension`` ranked first by net."""
    per_member = rows.groupBy(key, dimension).agg(F.sum("net").alias("net"))
    order = Window.partitionBy(key).orderBy(F.col("net").desc_nulls_last(), F.col(dimension).asc_nulls_last())
    return (per_member.withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") == 1).select(key, F.col(dimension).alias(alias)))


def customer_detail(sales: DataFrame, customer_name: str | DataFrame | None = None) -> DataFrame:
    """Payer codes and leading brand, therapy and plant of one customer name.

    The name may also be given as a table of at most one row.  Without a name, the
    customer name with the most rows is used.  The
    selection is a semi join with a one-row frame, so the name never passes
    through the driver; the leaders are keyed by the customer name and
    joined on it.  Columns: customer_name, customer_ids, top_brand,
    top_therapy, top_plant.
    """
    chosen = (busiest_customer(sales) if customer_name is None
              else customer_name if isinstance(customer_name, DataFrame)
              else sales.sparkSession.range(1).select(F.lit(customer_name).alias("customer_name")))
    rows = sales.join(F.broadcast(chosen), "customer_name", "left_semi")
    out = rows.groupBy("customer_name").agg(
        F.array_sort(F.collect_set("customer")).alias("customer_ids"))
    for dim, alias in (("brand", "top_brand"), ("therapy", "top_therapy"), ("plant_name", "top_plant")):
        out = out.join(_leader(rows, "customer_name", dim, alias), "customer_name", "left")
    return out.select("customer_name", "customer_ids", "top_brand", "top_therapy", "top_plant")
