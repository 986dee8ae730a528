"""GST roll-ups.  A missing component is never taken as zero."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.functions.measures import rupees

COMPONENTS = ["cgst", "sgst", "igst", "utgst"]


def tax_components(sales: DataFrame) -> DataFrame:
    """Four rows (cgst, sgst, igst, utgst): totals only when every row knows
    the component; null otherwise and on an empty table."""
    facts = sales.agg(
        F.count("*").alias("rows"),
        *[F.sum(c).alias(f"sum_{c}") for c in COMPONENTS],
        *[F.count(c).alias(f"n_{c}") for c in COMPONENTS])
    entries = F.array(*[F.struct(
        F.lit(c).alias("component"),
        F.when((F.col(f"n_{c}") == F.col("rows")) & (F.col("rows") > 0), rupees(F.col(f"sum_{c}"))).alias("amount"))
        for c in COMPONENTS])
    return facts.select(F.inline(entries))


def _component_totals(sales: DataFrame, key: str) -> DataFrame:
    sums = sales.groupBy(key).agg(*[rupees(F.sum(c)).alias(c) for c in COMPONENTS])
    total = F.col("cgst") + F.col("sgst") + F.col("igst") + F.col("utgst")
    return sums.select(key, *COMPONENTS, total.alias("total"))


def monthly_tax(sales: DataFrame) -> DataFrame:
    """Per period: each component's known values summed, and a strict total."""
    return _component_totals(sales.where(F.col("period").isNotNull()), "period")


def plant_tax(sales: DataFrame) -> DataFrame:
    """Per plant location: component sums and a strict total."""
    return _component_totals(sales, "plant_name")
