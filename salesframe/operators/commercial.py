"""Commercial page: weighted prices, brand quadrants and the discount trend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesframe.operators.kpis import rank_dimension

PRICE_COLUMNS = {"mrp": "mrp", "before": "rate_before", "after": "rate_after"}


def weighted_prices(sales: DataFrame) -> DataFrame:
    """Quantity-weighted MRP, pre- and post-discount rates.

    Each numerator sums price * quantity over rows where both are known; the
    shared divisor sums quantity over every row with a quantity.
    """
    divisor = F.sum("quantity")
    return sales.agg(*[
        F.when(divisor != 0, F.sum(F.col(col) * F.col("quantity")) / divisor).alias(name)
        for name, col in PRICE_COLUMNS.items()])


def price_bridge(sales: DataFrame) -> DataFrame:
    """The weighted prices as a three-step bridge MRP -> before -> after."""
    labels = [("MRP", "mrp"), ("Rate before discount", "before"), ("Rate after discount", "after")]
    entries = F.array(*[F.struct(F.lit(i + 1).alias("step_number"), F.lit(label).alias("step"),
                                 F.col(col).alias("value")) for i, (label, col) in enumerate(labels)])
    return weighted_prices(sales).select(F.inline(entries))


def quadrant_points(sales: DataFrame, k: int = 100) -> DataFrame:
    """Leading brands (net ranking) with known net and discount share."""
    ranked = rank_dimension(sales, "brand", "net", k,
                            measures=["rows", "net", "quantity", "discount_pct"])
    return ranked.where(F.col("net").isNotNull() & F.col("discount_pct").isNotNull())


def brand_quadrants(sales: DataFrame, k: int = 100) -> DataFrame:
    """Brands in sales-versus-discount quadrants split at the medians.

    The medians run over at most ``k`` ranked points, so the window over
    all of them is small.  Columns: name, net, quantity, discount_pct,
    quadrant, sales_median, discount_median.
    """
    points = quadrant_points(sales, k)
    everything = Window.partitionBy()
    with_medians = (points
                    .withColumn("sales_median", F.median("net").over(everything).cast("double"))
                    .withColumn("discount_median", F.median("discount_pct").over(everything).cast("double")))
    quadrant = F.concat(
        F.when(F.col("net") >= F.col("sales_median"), F.lit("High")).otherwise(F.lit("Low")),
        F.lit(" sales / "),
        F.when(F.col("discount_pct") >= F.col("discount_median"), F.lit("high")).otherwise(F.lit("low")),
        F.lit(" discount"))
    return with_medians.select("name", "net", "quantity", "discount_pct", quadrant.alias("quadrant"),
                               "sales_median", "discount_median")


def discount_regression(sales: DataFrame, k: int = 100) -> DataFrame:
    """End points of the least-squares line of discount_pct on quantity.

    Two rows (at the smallest and largest quantity) when there are at least
    two points with spread in quantity, else none.  It shows association
    only.  Columns: name, quantity, discount_pct.
    """
    points = quadrant_points(sales, k)
    fit = points.agg(
        F.count("*").alias("n"),
        F.min("quantity").alias("lo"), F.max("quantity").alias("hi"),
        F.regr_slope("discount_pct", "quantity").alias("slope"),
        F.regr_intercept("discount_pct", "quantity").alias("intercept"),
    ).where((F.col("n") >= 2) & (F.col("hi") > F.col("lo")))
    ends = F.array(F.col("lo"), F.col("hi"))
    return (fit.select(F.explode(ends).alias("quantity"), "slope", "intercept")
            .select(F.lit("Trend").alias("name"), F.col("quantity").cast("double"),
                    (F.col("slope") * F.col("quantity") + F.col("intercept")).alias("discount_pct")))
