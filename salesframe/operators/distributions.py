"""Lead-time, shelf-life and discount distributions, and expiry risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesframe.functions.measures import rupees
from salesframe.schema import DEFAULT_SHELF_THRESHOLDS, INTERVAL_ORDER

EXPIRED = "Expired at sale"
UNAVAILABLE = "Unavailable"
EN_DASH = "–"


def check_thresholds(thresholds) -> tuple[int, int, int]:
    a, b, c = (int(x) for x in thresholds)
    if not 0 < a < b < c:
        raise ValueError("Shelf-life thresholds must increase and be positive.")
    return a, b, c


def bucket_labels(thresholds=DEFAULT_SHELF_THRESHOLDS) -> list[str]:
    """The labels of all shelf-life buckets, from expired to unknown."""
    a, b, c = check_thresholds(thresholds)
    return [EXPIRED, f"< {a} days", f"{a}{EN_DASH}{b} days", f"{b + 1}{EN_DASH}{c} days", f"{c + 1}+ days", UNAVAILABLE]


def shelf_bucket(shelf_days: Column, thresholds=DEFAULT_SHELF_THRESHOLDS) -> Column:
    """Shelf-life bucket label ('< 180 days', '180–365 days', ...)."""
    a, b, c = check_thresholds(thresholds)
    expired, near, soon, later, far, unknown = map(F.lit, bucket_labels(thresholds))
    return (F.when(shelf_days.isNull(), unknown).when(shelf_days < 0, expired).when(shelf_days < a, near)
            .when(shelf_days <= b, soon).when(shelf_days <= c, later).otherwise(far))


def cold_chain(storage: Column) -> Column:
    """True when the storage text names refrigeration or 2-8 degrees."""
    lowered = F.lower(storage)
    return F.coalesce(lowered.contains("refrigerat") | lowered.contains("2-8"), F.lit(False))


def band(value: Column, width: int) -> Column:
    """Fixed-width band floor(value / width) * width, as double."""
    return (F.floor(value / F.lit(float(width))) * F.lit(float(width))).cast("double")


def discount_rate(sales_discount: Column, gross: Column) -> Column:
    """Row discount rate in percent of gross; null when gross is 0 or null."""
    return F.when(gross != 0, (F.lit(100.0) * sales_discount.cast("double")) / gross.cast("double"))


def shelf_bucket_rows(sales: DataFrame, thresholds=DEFAULT_SHELF_THRESHOLDS) -> DataFrame:
    """Every sales row with its shelf-life bucket and cold-chain flag."""
    return sales.select("row_id", shelf_bucket(F.col("shelf_days"), thresholds).alias("bucket"),
                        cold_chain(F.col("storage")).alias("cold"))


def _interval_entries(value_of) -> Column:
    return F.array(*[F.struct(F.lit(i).alias("interval"), value_of(i).alias("value")) for i in INTERVAL_ORDER])


def duration_stats(sales: DataFrame, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Mean, median, 90th percentile and valid count of the five intervals.

    Exact quantiles interpolate linearly between neighbours; intervals are
    whole days, so the exact percentile keeps one counter per distinct day
    value.  ``approx=True`` uses the Greenwald-Khanna sketch instead.
    One global aggregate (always one row) is unpivoted into five rows.
    """
    stats = []
    for i in INTERVAL_ORDER:
        if approx:
            med = F.percentile_approx(i, 0.5, accuracy)
            p90 = F.percentile_approx(i, 0.9, accuracy)
        else:
            med = F.percentile(i, 0.5)
            p90 = F.percentile(i, 0.9)
        stats.append(F.struct(
            F.lit(i).alias("interval"), F.avg(i).alias("average"), med.cast("double").alias("median"),
            p90.cast("double").alias("p90"), F.count(i).cast("bigint").alias("valid")).alias(i))
    return sales.agg(*stats).select(F.inline(F.array(*[F.col(i) for i in INTERVAL_ORDER])))


def duration_histogram(sales: DataFrame, width: int = 30) -> DataFrame:
    """Thirty-day bands of each interval with rows and net sales."""
    entries = _interval_entries(lambda i: F.col(i))
    long = sales.select(F.inline(entries), "net").where(F.col("value").isNotNull())
    return (long.groupBy("interval", band(F.col("value"), width).alias("band"))
            .agg(F.count("*").alias("rows"), rupees(F.sum("net")).alias("net")))


def discount_histogram(sales: DataFrame, width: int = 5) -> DataFrame:
    """Rows per five-point band of the row discount rate (null band kept)."""
    rate = discount_rate(F.col("discount"), F.col("gross"))
    return sales.groupBy(band(rate, width).alias("band")).agg(F.count("*").alias("rows"))


def shelf_exposure(sales: DataFrame, thresholds=DEFAULT_SHELF_THRESHOLDS) -> DataFrame:
    """Net sales and quantity by shelf-life bucket at the time of sale."""
    return (sales.groupBy(shelf_bucket(F.col("shelf_days"), thresholds).alias("bucket"))
            .agg(rupees(F.sum("net")).alias("net"), F.sum("quantity").alias("quantity")))


def risk_summary(sales: DataFrame, near_days: int = DEFAULT_SHELF_THRESHOLDS[0]) -> DataFrame:
    """Near-expiry and cold-chain revenue with shares and the storage mix."""
    near = F.col("shelf_days") < near_days
    cold = cold_chain(F.col("storage"))
    facts = sales.agg(
        rupees(F.sum(F.when(near, F.col("net")))).alias("near_expiry"),
        F.sum(F.when(near, F.col("quantity"))).alias("near_quantity"),
        rupees(F.sum(F.when(cold, F.col("net")))).alias("cold_revenue"),
        rupees(F.sum("net")).alias("total"),
    )

    def share(part: Column) -> Column:
        return F.when(part.isNotNull() & (F.col("total") != 0), F.lit(100.0) * part / F.col("total"))

    return facts.select(
        "near_expiry", "near_quantity", "cold_revenue",
        share(F.col("cold_revenue")).alias("cold_pct"),
        share(F.col("near_expiry")).alias("near_pct"),
        F.when(F.col("cold_revenue").isNotNull(), F.col("total") - F.col("cold_revenue")).alias("other_revenue"),
    )


def brand_shelf(sales: DataFrame) -> DataFrame:
    """Average shelf life and net per brand, shortest shelf life first."""
    return (sales.groupBy("brand")
            .agg(F.avg("shelf_days").alias("days"), rupees(F.sum("net")).alias("net"))
            .orderBy(F.col("days").asc_nulls_last(), F.col("brand").asc_nulls_last()))


def expiry_matrix(sales: DataFrame, near_days: int = DEFAULT_SHELF_THRESHOLDS[0]) -> DataFrame:
    """Per brand: net at expiry risk, total net and average shelf life."""
    near = F.col("shelf_days") < near_days
    return (sales.groupBy("brand")
            .agg(rupees(F.sum(F.when(near, F.col("net")).otherwise(F.lit(0)))).alias("risk"),
                 rupees(F.sum("net")).alias("net"),
                 F.avg("shelf_days").alias("days"))
            .orderBy(F.col("risk").desc_nulls_last(), F.col("brand").asc_nulls_last()))
