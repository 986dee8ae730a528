"""The KPI bundle: fifteen measures over any set of sales rows.

Money stays in integer paise until the final division, so sums are exact
and independent of partitioning; ratios divide the already aggregated sums
and are null when their divisor is zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUNDLE = ["rows", "net", "gross", "discount", "quantity", "invoices", "customers",
          "materials", "brands", "therapies", "shipments", "tax", "discount_pct",
          "avg_invoice", "realized_price"]

DISTINCT_MEASURES = {
    "invoices": "invoice", "customers": "customer", "materials": "material",
    "brands": "brand", "therapies": "therapy", "shipments": "delivery_document",
}

# Distinct counts that stay exact even in approximate mode: master
# attributes with small domains, where one sketch-register collision would
# already be a large relative error, and whose exact count is cheap.
SMALL_DOMAIN_MEASURES = {"brands", "therapies"}

# Columns of S the bundle reads.
BUNDLE_INPUTS = ["net", "gross", "discount", "quantity", "tax"] + list(DISTINCT_MEASURES.values())


def rupees(paise_sum: Column) -> Column:
    """Summed paise as rupees (double)."""
    return paise_sum.cast("double") / F.lit(100.0)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when the denominator is zero or null."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def partial_aggregates(measures: list[str] | None = None, approx: bool = False,
                       rsd: float = 0.01) -> list[Column]:
    """Aggregate expressions feeding :func:`finish` (prefixed ``_``).

    Only the inputs of the requested measures are aggregated, so a consumer
    that shows four measures does not pay for six distinct counts.
    """
    wanted = set(measures or BUNDLE)
    need = set(wanted)
    if "discount_pct" in wanted:
        need |= {"discount", "gross"}
    if "avg_invoice" in wanted:
        need |= {"net", "invoices"}
    if "realized_price" in wanted:
        need |= {"net", "quantity"}
    aggs = [F.count("*").alias("_rows")]
    for m in ("net", "gross", "discount"):
        if m in need:
            aggs.append(F.sum(m).alias(f"_{m}"))
    if "quantity" in need:
        aggs.append(F.sum("quantity").alias("_quantity"))
    for m, col in DISTINCT_MEASURES.items():
        if m in need:
            if approx and m not in SMALL_DOMAIN_MEASURES:
                aggs.append(F.approx_count_distinct(col, rsd).alias(f"_{m}"))
            else:
                aggs.append(F.count_distinct(col).alias(f"_{m}"))
    if "tax" in need:
        aggs.append(F.sum("tax").alias("_tax"))
        aggs.append(F.count("tax").alias("_tax_known"))
    return aggs


def finish(measures: list[str] | None = None) -> list[Column]:
    """Final measure columns from the ``_`` aggregates, in bundle order."""
    wanted = measures or BUNDLE
    out = []
    for m in wanted:
        if m == "rows":
            out.append(F.col("_rows").cast("bigint").alias("rows"))
        elif m in ("net", "gross", "discount"):
            out.append(rupees(F.col(f"_{m}")).alias(m))
        elif m == "quantity":
            out.append(F.col("_quantity").cast("double").alias("quantity"))
        elif m in DISTINCT_MEASURES:
            out.append(F.col(f"_{m}").cast("bigint").alias(m))
        elif m == "tax":
            out.append(F.when(F.col("_tax_known") == F.col("_rows"), rupees(F.col("_tax"))).alias("tax"))
        elif m == "discount_pct":
            out.append(ratio(F.lit(100.0) * F.col("_discount").cast("double"), F.col("_gross"))
                       .alias("discount_pct"))
        elif m == "avg_invoice":
            out.append(ratio(rupees(F.col("_net")), F.col("_invoices")).alias("avg_invoice"))
        elif m == "realized_price":
            out.append(ratio(rupees(F.col("_net")), F.col("_quantity")).alias("realized_price"))
    return out


def bundle(measures: list[str] | None = None, approx: bool = False) -> tuple[list[Column], list[Column]]:
    """(aggregates, finishing projections) of the requested measures."""
    return partial_aggregates(measures, approx), finish(measures)
