"""Text cleaning and heading normalisation as Column expressions."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Every character Python's str.strip() removes: the Unicode White_Space
# set plus the four information separators U+001C..U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Java regex class for the same set (for leading-white-space tests).
WHITESPACE_CLASS = "[\\s\\x1c-\\x1f]"


def strip_ws(col: Column) -> Column:
    """Remove surrounding Unicode white space, keeping inner spacing and case."""
    return F.trim(col, F.lit(WHITESPACE))


def clean_text(col: Column) -> Column:
    """Stripped text, or null when nothing but white space remains."""
    stripped = strip_ws(col)
    return F.when(stripped != F.lit(""), stripped)


def ltrim_ws(col: Column) -> Column:
    return F.ltrim(col, F.lit(WHITESPACE))


_INNER_WS = re.compile(r"\s+")


def _normalise_heading(value):
    if value is None:
        return None
    return _INNER_WS.sub(" ", value.strip()).casefold()


@F.pandas_udf(T.StringType())
def normalise_heading(headings: pd.Series) -> pd.Series:
    """Strip, collapse inner white-space runs to one space and case-fold.

    Full Unicode case folding (``ß`` -> ``ss``, ``ſ`` -> ``s``) has no JVM
    built-in, so this small Arrow-batched helper runs on distinct heading
    texts only.
    """
    return headings.map(_normalise_heading)
