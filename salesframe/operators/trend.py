"""Time series over the sales table: monthly trend with growth, calendar
and fiscal breakdowns, peak month and partial-month detection.

Everything aggregates to one row per month first; the growth windows then
run over that month table (hundreds of rows), ordered by a month index so
calendar gaps are respected (range frames, not row offsets).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesframe.operators.kpis import grouped

TREND_MEASURES = ["rows", "net", "quantity", "invoices", "discount_pct"]


def month_index(period_col: str = "period") -> F.Column:
    """Months since year 0 of a 'yyyy-MM' period, for calendar-aware frames."""
    return (F.substring(period_col, 1, 4).cast("int") * 12 + F.substring(period_col, 6, 2).cast("int"))


def _growth(net: F.Column, base: F.Column) -> F.Column:
    return F.when(base.isNotNull() & (base != 0), F.lit(100.0) * (net / base - F.lit(1.0)))


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Per period: rows, net, quantity, invoices, discount_pct, mom, yoy, rolling.

    mom / yoy compare with the previous calendar month / the same month a
    year earlier when that month is present with non-zero net; rolling sums
    this and the two preceding calendar months only when all three exist.
    """
    months = grouped(sales.where(F.col("period").isNotNull()), ["period"], TREND_MEASURES)
    return month_growth(months)


def month_growth(months: DataFrame) -> DataFrame:
    """Growth columns over a month table (period and TREND_MEASURES)."""
    m = month_index()
    line = Window.orderBy("m")
    prev = F.sum("net").over(line.rangeBetween(-1, -1))
    year_ago = F.sum("net").over(line.rangeBetween(-12, -12))
    span = line.rangeBetween(-2, 0)
    rolling = F.when(F.count("net").over(span) == 3, F.sum("net").over(span))
    return (months.withColumn("m", m)
            .select("period", *TREND_MEASURES,
                    _growth(F.col("net"), prev).alias("mom"),
                    _growth(F.col("net"), year_ago).alias("yoy"),
                    rolling.alias("rolling")))


def year_months(sales: DataFrame) -> DataFrame:
    """Bundle per calendar year and month number, with the month name."""
    measures = ["rows", "net", "quantity", "invoices", "discount_pct", "avg_invoice"]
    return grouped(sales.where(F.col("date").isNotNull()), ["year", "month_number", "month"], measures)


def fiscal_totals(sales: DataFrame) -> DataFrame:
    """The full bundle per April-start fiscal year."""
    return grouped(sales.where(F.col("fiscal_year").isNotNull()), ["fiscal_year"])


def peak_month(sales: DataFrame) -> DataFrame:
    """The period with the highest net (earliest on ties); none when empty."""
    months = grouped(sales.where(F.col("period").isNotNull()), ["period"], ["net"])
    return months.orderBy(F.col("net").desc_nulls_last(), F.col("period").asc()).limit(1)


def partial_month(sales: DataFrame, share: float = 0.75) -> DataFrame:
    """The latest month when it is only partly covered (else no row).

    The latest period P (holding the latest date L) is partial when L falls
    before the month's last day and either P is the only period, or its
    rows or active days are below ``share`` times the median of the other
    periods.  Always computed over all of ``sales``, ignoring filters.
    Columns: period, last_date ('dd MMM yyyy'), active_days, rows.
    """
    months = (sales.where(F.col("date").isNotNull())
              .groupBy("period")
              .agg(F.count("*").alias("rows"),
                   F.count_distinct(F.to_date("date")).alias("days"),
                   F.max("date").alias("last")))
    flagged = months.withColumn("is_last", F.col("period") == F.max("period").over(Window.partitionBy()))
    facts = flagged.agg(
        F.max(F.when(F.col("is_last"), F.col("period"))).alias("period"),
        F.max(F.when(F.col("is_last"), F.col("last"))).alias("last"),
        F.max(F.when(F.col("is_last"), F.col("rows"))).alias("rows"),
        F.max(F.when(F.col("is_last"), F.col("days"))).alias("days"),
        F.median(F.when(~F.col("is_last"), F.col("rows"))).alias("median_rows"),
        F.median(F.when(~F.col("is_last"), F.col("days"))).alias("median_days"),
        F.count("*").alias("periods"),
    )
    before_end = F.to_date("last") < F.last_day("last")
    thin = ((F.col("periods") == 1)
            | (F.col("rows") < F.lit(share) * F.col("median_rows"))
            | (F.col("days") < F.lit(share) * F.col("median_days")))
    return (facts.where(F.col("period").isNotNull() & before_end & thin)
            .select("period", F.date_format("last", "dd MMM yyyy").alias("last_date"),
                    F.col("days").cast("int").alias("active_days"), F.col("rows").cast("bigint")))


def exclude_partial(sales: DataFrame) -> DataFrame:
    """Drop the rows of the partial latest month, if there is one.

    The partial month is a zero- or one-row DataFrame; the anti join is
    broadcast, so nothing is collected to the driver.
    """
    partial = partial_month(sales).select("period")
    return sales.join(F.broadcast(partial), "period", "left_anti")
