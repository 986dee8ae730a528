"""Cell parsers on odd texts, against the plain-Python model rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from model import amount, clean, date, normalise, paise
from salesframe.functions import sqltext as sql
from salesframe.functions.text import clean_text, normalise_heading

AMOUNTS = ["1234.50", "1,234.50", "-16.29", "(16.29)", "1,200", "n/a", "abc", "NaN", "inf", "1e16", "--",
           "1.2.3", "", "   ", None, "1e3", ".5", "5.", "+7", "0.005", "-0.005", "0.015", "999999999999999.99",
           "1000000000000000", " 12.345 ", " 12\t", "(3)", "()", "1_000", "2.675", "12e-2",
           "1e", "e1", "+.5", "-.", "1e+-5", "++5", "5e05", "1E+5", "00.5", "1-2", "1.2e3.4", ".", "+",
           "1e999999999999", "１２", "١٢", "0x10", "1,2,3", "(1,000.50)", "- 5", "5 -"]
DATES = ["03/04/2025", "3-4-2026", "2026-04-01", "2026-4-1", "2026-04-01 00:00:00", "2026-04-01 7:5:9",
         "2026-04-01  10:00:00", "46113", "1", "2", "99999", "100000", "31-02-2026", "TBD", "2026/13/01",
         "00-00-0000", "29-02-2024", "29-02-2025", " 01-04-2026 ", "1-1-20260", "", None, "2026-02-30",
         "12/31/2025", "01-13-2025", "2026-04-01 24:00:00", "2026-04-01 23:59:60"]
TEXTS = ["  Alpha ", " Beta\t", "", "   ", None, "in  ner", " x　", "=SUM(A1)"]


def test_amounts_and_paise(spark):
    df = spark.createDataFrame([(t,) for t in AMOUNTS], "t string")
    exact = sql.exact(sql.signed(sql.strip("t")))
    got = df.selectExpr("t", f"{exact} AS x", f"{sql.paise(exact)} AS p",
                        f"{sql.number(exact, sql.signed(sql.strip('t')))} AS v").collect()
    for r in got:
        want = amount(r.t)
        assert (r.x is None) == (want is None), r.t
        if want is not None:
            assert r.x == want, r.t
            assert r.p == paise(want), r.t
            assert r.v == float(want), r.t


def test_dates(spark):
    df = spark.createDataFrame([(t,) for t in DATES], "t string")
    got = df.selectExpr("t", f"{sql.date_value(sql.strip('t'))} AS d").collect()
    for r in got:
        assert r.d == date(r.t), (r.t, r.d, date(r.t))


def test_text_cleaning(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    got = df.select("t", clean_text(F.col("t")).alias("c")).collect()
    for r in got:
        assert r.c == clean(r.t), r.t


def test_heading_normalisation_folds_case_fully(spark):
    headings = ["Invoice  Date", "NET AMOUNT ", "Payer Name", "Rate\tBefore Discount", "STRASSE", "Straße", None]
    df = spark.createDataFrame([(h,) for h in headings], "h string")
    got = df.select("h", normalise_heading("h").alias("n")).collect()
    for r in got:
        assert r.n == normalise(r.h)


@pytest.mark.parametrize("text", ["1,234.567", "(1,000)"])
def test_number_parser_agrees(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    exact = sql.exact(sql.signed(sql.strip("t")))
    r = df.selectExpr(f"{sql.number(exact, sql.signed(sql.strip('t')))} AS v").first()
    assert r.v == float(amount(text))


def test_day_intervals_ignore_the_session_time_zone(spark):
    from salesframe.functions.derived import whole_days
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT timestamp_ntz'2026-03-09 00:00:00' a, timestamp_ntz'2026-03-07 00:00:00' b, "
                       "timestamp_ntz'2026-03-08 22:00:00' c")
        r = df.select(whole_days(F.col("a"), F.col("b")).alias("ab"), whole_days(F.col("c"), F.col("a")).alias("ca"),
                      whole_days(F.col("a"), F.col("c")).alias("ac")).first()
        assert (r.ab, r.ca, r.ac) == (2.0, -1.0, 0.0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_cells_lose_all_white_space_whatever_their_row_holds(spark):
    # Made-up rows: plain ASCII, letters beyond it, and rarer white space in one cell only.
    rows = [[" a b ", None, "", "  "], [" é ", "x  "], [" a ", "\tb \u00a0", " \u2003", "c\td "], [None], []]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i int, cells array<string>")
    got = df.selectExpr("i", f"transform({sql.plain_cells('cells')}, c -> trim(c)) AS cells").collect()
    assert {r.i: r.cells for r in got} == {i: [c if c is None else c.strip() for c in r] for i, r in enumerate(rows)}
