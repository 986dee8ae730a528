"""Typing, cleaning and rejection of sheet rows.

``parsed_rows`` turns the text cells of every non-blank row of every
imported sheet into typed canonical columns in one narrow projection: the
sheet's field map says which cell feeds which field, so no row is exploded
into cells and nothing is shuffled besides the join with the (small,
per-sheet) field maps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesframe.functions.derived import (
    calendar_columns, discount_cost, interval_columns, strict_tax)
from salesframe.functions import sqltext as sql
from salesframe.functions.text import clean_text
from salesframe.schema import (
    DATE, FIELD_KINDS, FIELDS, MONEY, NUMBER, REQUIRED, SALES_COLUMNS, TEXT)


def cell(field: str) -> Column:
    """Raw text of the cell under ``field`` (null when the sheet lacks it)."""
    return F.get(F.col("cells"), F.col("positions")[field])


def exact_column(field: str) -> str:
    return f"exact_{field}"


def non_blank(rows: DataFrame) -> DataFrame:
    """Rows with at least one non-null cell."""
    return rows.where(F.exists("cells", lambda c: c.isNotNull()))


def imported_rows(rows: DataFrame, admission: DataFrame, with_layout: bool = False) -> DataFrame:
    """Non-blank rows of imported sheets joined with their sheet facts.

    The sheet side has one narrow row per imported sheet (ids, name, the
    struct of field positions, the unknown-heading positions).  Spark
    broadcasts it when its measured size is small, so the raw rows are not
    shuffled; beyond that the join shuffles on sheet_id and adaptive
    execution splits a hot sheet across tasks.
    """
    columns = ["sheet_id", "file_id", "sheet_index", "sheet_name", "positions", "extras"]
    if with_layout:
        columns.append("layout")
    imported = admission.where(F.col("status") == "Imported").select(*columns)
    return non_blank(rows).join(imported, "sheet_id")


def stripped_column(field: str) -> str:
    return f"stripped_{field}"


def signed_column(field: str) -> str:
    return f"signed_{field}"


def parsed_rows(rows: DataFrame, admission: DataFrame) -> DataFrame:
    """Typed rows of imported sheets with their rejection verdict.

    Columns: lineage (row_id, sheet_id, file_id, sheet_index, sheet_name,
    row_number), every canonical field typed (money as paise, numbers as
    double, dates as timestamp_ntz, text cleaned), ``exact_<f>`` decimals of
    money and number fields, ``extra`` (cleaned ``source:`` cells), the
    derived calendar, interval, discount and tax columns, ``failed`` (the
    required fields that are missing or invalid) and ``rejected``.

    The work is staged in narrow projections — stripped cell text, signed
    numeric text, exact values, typed values, derived columns — so each
    intermediate is computed once per row even where whole-stage code
    generation is off for such a wide schema.  The wide stages are written
    as SQL text: one expression per column keeps plan construction cheap.
    """
    base = imported_rows(rows, admission)
    lineage = ["row_id", "sheet_id", "file_id", "sheet_index", "sheet_name", "row_number"]
    numeric = [f for f in FIELDS if FIELD_KINDS[f] in (MONEY, NUMBER)]
    q = sql.ident
    extra = F.array_sort(F.filter(
        F.transform("extras", lambda e: F.struct(
            e["name"].alias("name"), clean_text(F.get(F.col("cells"), e["pos"])).alias("value"))),
        lambda e: e["value"].isNotNull()))
    plain = base.select(*lineage, extra.alias("extra"), F.expr(sql.plain_cells("cells")).alias("cells"), "positions")
    stripped = plain.selectExpr(*lineage, "extra", *[f"trim({sql.cell(f)}) AS {q(stripped_column(f))}" for f in FIELDS])
    keep_stripped = [q(stripped_column(f)) for f in FIELDS if f not in numeric]
    signed = stripped.selectExpr(
        *lineage, "extra", *keep_stripped,
        *[f"{sql.signed(q(stripped_column(f)))} AS {q(signed_column(f))}" for f in numeric])
    exact = signed.selectExpr(
        *lineage, "extra", *keep_stripped,
        *[q(signed_column(f)) for f in numeric if FIELD_KINDS[f] == NUMBER],
        *[f"{sql.exact(q(signed_column(f)))} AS {q(exact_column(f))}" for f in numeric])
    typed: list[str] = []
    for f in FIELDS:
        kind = FIELD_KINDS[f]
        if kind == TEXT:
            expr = sql.text_value(q(stripped_column(f)))
        elif kind == DATE:
            expr = sql.date_value(q(stripped_column(f)))
        elif kind == MONEY:
            expr = sql.paise(q(exact_column(f)))
        else:
            expr = sql.number(q(exact_column(f)), q(signed_column(f)))
        typed.append(f"{expr} AS {q(f)}")
    typed_df = exact.selectExpr(*lineage, "extra", *typed, *[q(exact_column(f)) for f in numeric])
    failed = F.filter(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in REQUIRED]),
                      lambda x: x.isNotNull())
    derived = {**calendar_columns(F.col("date")), **interval_columns()}
    return typed_df.select(
        "*",
        *[c.alias(n) for n, c in derived.items()],
        discount_cost(F.col("gross"), F.col("net")).alias("discount"),
        strict_tax(F.col("cgst"), F.col("sgst"), F.col("igst"), F.col("utgst")).alias("tax"),
        failed.alias("failed"),
    ).withColumn("rejected", F.size("failed") > 0)


def sales_columns(df: DataFrame) -> DataFrame:
    """Project parsed rows onto the sales table layout."""
    return df.select(*SALES_COLUMNS)
