"""Derived sales columns: calendar labels, day intervals, discount, tax."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesframe.schema import INTERVALS

MICROS_PER_DAY = 86_400_000_000


def fiscal_year_start(date: Column) -> Column:
    """Calendar year in which the April-start fiscal year of ``date`` begins."""
    return F.year(date) - F.when(F.month(date) < 4, 1).otherwise(0)


def fiscal_year(date: Column) -> Column:
    """April-start fiscal year label 'YYYY-YY' ('2026-27')."""
    start = fiscal_year_start(date)
    return F.when(date.isNotNull(), F.format_string("%d-%02d", start, F.pmod(start + 1, F.lit(100))))


def calendar_columns(date: Column) -> dict[str, Column]:
    """Calendar and fiscal labels of an invoice date."""
    return {
        "year": F.year(date).cast("string"),
        "fiscal_year": fiscal_year(date),
        "month": F.date_format(date, "MMMM"),
        "month_number": F.month(date),
        "period": F.date_format(date, "yyyy-MM"),
        "quarter": F.concat(F.lit("Q"), F.quarter(date).cast("string")),
        "fiscal_quarter": F.concat(
            F.lit("Q"), (F.floor(F.pmod(F.month(date) - 4, F.lit(12)) / 3) + 1).cast("string")),
    }


def whole_days(later: Column, earlier: Column) -> Column:
    """later - earlier in days, rounded down for partial days, as double.

    The difference is taken between the wall-clock (time-zone-free)
    timestamps in microseconds, so no session time zone or daylight-saving
    shift can move a day boundary.
    """
    micros = F.timestamp_diff("MICROSECOND", earlier, later)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("double")


def raw_interval(name: str) -> Column:
    later, earlier = INTERVALS[name]
    return whole_days(F.col(later), F.col(earlier))


def interval_columns() -> dict[str, Column]:
    """The five intervals; negative values are nulled except shelf_days."""
    out = {}
    for name in INTERVALS:
        raw = raw_interval(name)
        out[name] = raw if name == "shelf_days" else F.when(raw >= 0, raw)
    return out


def discount_cost(gross: Column, net: Column) -> Column:
    """Discount cost in paise: gross - net (positive when net is lower)."""
    return gross - net


def strict_tax(*parts: Column) -> Column:
    """Sum of the GST parts, null unless every part is known."""
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total
