"""KPI bundle and rankings over the sales table.

Rankings aggregate first and sort second: ``orderBy(...).limit(k)`` plans as
a per-partition top-k followed by a merge, so no single task ever sorts all
members of a dimension.  Windows run only over already-limited results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesframe.functions.measures import BUNDLE, DISTINCT_MEASURES, bundle, finish
from salesframe.schema import DIMENSIONS, RANKED_DIMENSIONS

METRICS = ("net", "quantity", "invoices")


def kpis(sales: DataFrame, approx: bool = False, measures: list[str] | None = None) -> DataFrame:
    """One row: the KPI bundle over every row of ``sales``.

    With ``approx=True`` the distinct counts of the identifier columns
    (invoices, customers, materials, shipments) use HyperLogLog++ sketches
    (1 % relative standard deviation); brands, therapies and every other
    measure stay exact.
    """
    aggs, final = bundle(measures, approx)
    return sales.agg(*aggs).select(*final)


def grouped(sales: DataFrame, keys: list[str | Column], measures: list[str] | None = None) -> DataFrame:
    """The bundle per group; null keys form their own group."""
    aggs, final = bundle(measures)
    names = [k if isinstance(k, str) else k for k in keys]
    out = sales.groupBy(*names).agg(*aggs)
    key_cols = [c for c in out.columns if not c.startswith("_")]
    return out.select(*key_cols, *final)


def ranking_order(metric: str, name: str = "name") -> list[Column]:
    """Metric descending with nulls last, then name ascending with nulls last."""
    return [F.col(metric).desc_nulls_last(), F.col(name).asc_nulls_last()]


def check_dimension(dimension: str) -> None:
    if dimension not in DIMENSIONS:
        raise ValueError(f"Unknown filter: {dimension}")


def rank_dimension(sales: DataFrame, dimension: str, metric: str = "net", k: int = 15,
                   measures: list[str] | None = None) -> DataFrame:
    """Top-k members of one dimension by a measure, each with the bundle.

    Columns: name, rank, then the bundle measures.
    """
    check_dimension(dimension)
    if metric not in METRICS:
        raise ValueError(f"Unknown ranking measure: {metric}")
    wanted = list(measures or BUNDLE)
    if metric not in wanted:
        wanted.append(metric)
    per_member = grouped(sales.select(F.col(dimension).alias("name"), *_inputs()), ["name"], wanted)
    top = per_member.orderBy(*ranking_order(metric)).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*ranking_order(metric))).cast("int"))
    return ranked.select("name", "rank", *(measures or BUNDLE))


def _inputs() -> list[str]:
    from salesframe.functions.measures import BUNDLE_INPUTS
    return BUNDLE_INPUTS


ALL_DIMS_MEASURES = ["rows", "net", "quantity", "invoices", "discount_pct"]

# Measures that need no distinct count but that of invoices.
INVOICE_MEASURES = set(BUNDLE) - (set(DISTINCT_MEASURES) - {"invoices"}) - {"tax"}

# Sales rows that a task ranks at once: it holds an entry per dimension for each of their invoices.
ROWS_PER_TASK = 50_000


def _per_member(sales: DataFrame, dims: list[str], measures: list[str]) -> DataFrame:
    """The measures per (dimension, member), where invoices are the only distinct count.

    Sales rows meet by invoice before they are unpivoted, in partitions whose
    number follows the rows.  Each partition therefore adds up its invoices on
    its own, and only its totals per member are moved.
    """
    partitions = max(sales.sparkSession.sparkContext.defaultParallelism, -(-sales.count() // ROWS_PER_TASK))
    sums = ["net", "gross", "discount", "quantity"]
    entries = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("name")) for d in dims])
    by_invoice = (sales.select(*dict.fromkeys(["invoice", *sums, *dims]))
                  .repartition(partitions, "invoice")
                  .select("invoice", *[F.col(c).alias(f"_{c}") for c in sums], F.inline(entries))
                  .groupBy("dimension", "name", "invoice")
                  .agg(F.count("*").alias("_rows"), *[F.sum(f"_{c}").alias(f"_{c}") for c in sums]))
    return (by_invoice.groupBy("dimension", "name")
            .agg(*[F.sum(f"_{c}").alias(f"_{c}") for c in ["rows", *sums]], F.count("invoice").alias("_invoices"))
            .select("dimension", "name", *finish(measures)))


def rank_all_dims(sales: DataFrame, k: int = 15, dimensions: list[str] | None = None,
                  measures: list[str] | None = None) -> DataFrame:
    """Top-k rankings of many dimensions from one pass over ``sales``.

    Each row is unpivoted into one (dimension, member) entry per dimension;
    aggregation collapses them before the shuffle, and the per-dimension top-k
    is a window group limit applied map-side before the final sort.  Columns: dimension, rank, name and the
    selected measures (net ranking, null members form a group).
    """
    dims = dimensions or RANKED_DIMENSIONS
    wanted = measures or ALL_DIMS_MEASURES
    if set(wanted) <= INVOICE_MEASURES and {"invoices", "avg_invoice"} & set(wanted):
        per_member = _per_member(sales, dims, wanted)
    else:
        aggs, final = bundle(wanted)
        entries = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("name")) for d in dims])
        long = sales.select(F.inline(entries), *_inputs())
        per_member = long.groupBy("dimension", "name").agg(*aggs).select("dimension", "name", *final)
    order = Window.partitionBy("dimension").orderBy(*ranking_order("net"))
    return (per_member.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select("dimension", "rank", "name", *wanted))


def attach_total(rows: DataFrame, total: DataFrame, column: str, alias: str) -> DataFrame:
    """Attach a one-row total to a small, already-limited result.

    The total row is unioned in and spread with a window over the handful
    of rows, so no join is needed.
    """
    marker = "__is_total"
    both = (rows.withColumn(marker, F.lit(False))
            .unionByName(total.select(F.col(column).alias("__total_value")).withColumn(marker, F.lit(True)),
                         allowMissingColumns=True))
    spread = both.withColumn(alias, F.max(F.when(F.col(marker), F.col("__total_value"))).over(Window.partitionBy()))
    return spread.where(~F.col(marker)).drop(marker, "__total_value")
