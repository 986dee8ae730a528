"""Two-dimension revenue matrices and the product hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesframe.functions.measures import rupees

MATRIX_PAIRS = {
    ("customer_name", "therapy"),
    ("plant_name", "ship_city"),
    ("transporter", "storage"),
}

HIERARCHY = ["therapy", "therapy1", "material_group", "classification",
             "mother_brand", "brand", "product", "material"]


def revenue_matrix(sales: DataFrame, x: str = "customer_name", y: str = "therapy",
                   cells: int = 150) -> DataFrame:
    """Top cells of net revenue by (x, y) with heat intensity.

    The top-k sort keeps ``cells`` rows per partition before merging; the
    intensity window then spans only the kept cells.  Columns: x, y, net,
    intensity (net / largest kept net; null when that is not positive).
    """
    if (x, y) not in MATRIX_PAIRS:
        raise ValueError(f"Unknown matrix pair: {x}, {y}")
    grid = (sales.groupBy(F.col(x).alias("x"), F.col(y).alias("y"))
            .agg(rupees(F.sum("net")).alias("net")))
    top = grid.orderBy(F.col("net").desc_nulls_last(), F.col("x").asc_nulls_last(),
                       F.col("y").asc_nulls_last()).limit(cells)
    peak = F.max("net").over(Window.partitionBy())
    return top.select("x", "y", "net", F.when(peak > 0, F.col("net") / peak).alias("intensity"))


def district_therapy(sales: DataFrame) -> DataFrame:
    """Net, quantity and distinct invoices for every district and therapy."""
    return (sales.groupBy("district", "therapy")
            .agg(rupees(F.sum("net")).alias("net"), F.sum("quantity").alias("quantity"),
                 F.count_distinct("invoice").alias("invoices")))


def product_hierarchy(sales: DataFrame, levels: list[str] | None = None) -> DataFrame:
    """Members, rows and net at each product hierarchy level.

    All levels come from one scan: each row is unpivoted into one entry per
    level and aggregated with partial aggregation before the shuffle.
    """
    names = levels or HIERARCHY
    entries = F.array(*[F.struct(F.lit(level).alias("level"), F.lit(i + 1).alias("level_number"),
                                 F.col(level).alias("name")) for i, level in enumerate(names)])
    return (sales.select(F.inline(entries), "net").where(F.col("name").isNotNull())
            .groupBy("level", "level_number", "name")
            .agg(F.count("*").alias("rows"), rupees(F.sum("net")).alias("net"))
            .select("level", F.col("level_number").cast("int"), "name", "rows", "net"))
