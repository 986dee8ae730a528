"""Rules and constants of the cell parsers.

The parsers themselves are SQL expressions in
:mod:`salesframe.functions.sqltext`, so the whole row projection is built
with one JVM call per column; this module holds the values they share.
"""

from __future__ import annotations

# Exact decimal representation of a parsed amount: 20 integer digits cover
# the accepted range (below 10^15) and 18 fractional digits keep sub-paisa
# precision for the relation checks.
EXACT = "decimal(38,18)"
# Amounts must stay strictly below 10^15 in absolute value: 15 integer digits.
WITHIN_LIMIT = "decimal(33,18)"

# Spreadsheet day numbers count days after 1899-12-30.
SERIAL_EPOCH = "1899-12-30 00:00:00"

# Text forms of a date, tried in this order: day-month-year with '-',
# year-month-day with '-', day/month/year with '/', and
# 'year-month-day hours:minutes:seconds'.  Day, month, hours, minutes and
# seconds take one or two digits, the year exactly four.  The regular
# expression fixes the shape; the cast of the year-month-day text then rejects
# impossible calendar dates (31-02-2026).  Forms that start with the day come
# with their separator, so that their parts can be turned round.
_D = r"(3[01]|[12][0-9]|0[1-9]|[1-9])"
_M = r"(1[0-2]|0[1-9]|[1-9])"
_Y = r"[0-9]{4}"
_T = r"(2[0-3]|[01][0-9]|[0-9]):([0-5][0-9]|[0-9]):([0-5][0-9]|[0-9])"
DATE_FORMS = [
    (f"^{_D}-{_M}-{_Y}$", "-"),
    (f"^{_Y}-{_M}-{_D}$", None),
    (f"^{_D}/{_M}/{_Y}$", "/"),
    (f"^{_Y}-{_M}-{_D} {_T}$", None),
]
