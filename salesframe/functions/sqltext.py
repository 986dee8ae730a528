"""SQL-text forms of the cell parsers, for wide projections.

Building a projection of ~60 typed fields from nested Column calls costs
thousands of JVM round trips before any data moves; the same expressions
written as SQL text take one call per column.  Semantics are identical to
:mod:`salesframe.functions.values` and :mod:`salesframe.functions.text`.
"""

from __future__ import annotations

from salesframe.functions.text import WHITESPACE
from salesframe.functions.values import DATE_FORMS, EXACT, SERIAL_EPOCH, WITHIN_LIMIT


def literal(text: str) -> str:
    """A Spark SQL string literal (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _unicode_literal(text: str) -> str:
    return "'" + "".join(f"\\u{ord(c):04x}" for c in text) + "'"


WS = _unicode_literal(WHITESPACE)


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def strip(expr: str) -> str:
    """Remove surrounding Unicode white space."""
    return f"trim(BOTH {WS} FROM {expr})"


def plain_cells(cells: str) -> str:
    """The cells of a row without surrounding white space other than ASCII spaces.

    Only rows that hold such white space anywhere pay for looking for it at both
    ends of every cell; ``trim`` then removes the spaces of any row cheaply.
    """
    rare = _unicode_literal("[" + WHITESPACE.replace(" ", "") + "]")
    text = f"array_join({cells}, '')"
    # The first test is the cheaper one, and enough for rows of printable ASCII.
    return (f"CASE WHEN {text} RLIKE '[^ -~]' AND {text} RLIKE {rare} "
            f"THEN transform({cells}, c -> {strip('c')}) ELSE {cells} END")


def cell(field: str) -> str:
    """The cell under ``field`` on a row with ``cells`` and ``positions``."""
    return f"get(cells, positions.{ident(field)})"


def signed(stripped: str) -> str:
    """Numeric text without commas, with (x) written as -x."""
    text = f"replace({stripped}, ',', '')"
    return (f"CASE WHEN startswith({text}, '(') AND endswith({text}, ')') AND length({text}) > 1 "
            f"THEN concat('-', substr({text}, 2, length({text}) - 2)) "
            f"ELSE {text} END")


def exact(signed_text: str) -> str:
    """Exact decimal, null unless a plain number strictly inside +-10^15.

    A text made only of ASCII digits, signs, points and exponent letters
    that the strict decimal parser accepts is exactly a plain decimal
    number (sign, digits, optional point, optional exponent); the
    character test is a cheap stand-in for the full pattern match.  The
    type of the first cast has no room for values beyond the limit.
    """
    return (f"CASE WHEN {signed_text} RLIKE '^[0-9+.eE-]+$' "
            f"THEN CAST(try_cast({signed_text} AS {WITHIN_LIMIT}) AS {EXACT}) END")


def paise(exact_value: str) -> str:
    return f"CAST(round({exact_value} * 100, 0) AS BIGINT)"


def number(exact_value: str, signed_text: str) -> str:
    return f"CASE WHEN {exact_value} IS NOT NULL THEN try_cast({signed_text} AS DOUBLE) END"


def text_value(stripped: str) -> str:
    return f"CASE WHEN {stripped} != '' THEN {stripped} END"


def date_value(stripped: str) -> str:
    """Timestamp of a stripped date cell (serial day number or text form)."""
    serial = f"try_cast({stripped} AS BIGINT)"
    serial_value = (f"CASE WHEN {serial} > 1 AND {serial} < 100000 THEN "
                    f"timestampadd(DAY, CAST({serial} AS INT), TIMESTAMP_NTZ {literal(SERIAL_EPOCH)}) END")
    spaced = f"regexp_replace({stripped}, {literal(chr(92) + 's+')}, ' ')"
    forms = []
    for pattern, separator in DATE_FORMS:
        shaped = source = spaced if " " in pattern else stripped
        if separator:  # day, month, year: turned round
            day, year = (f"substring_index({source}, '{separator}', {i})" for i in (1, -1))
            month = f"substring_index(substring_index({source}, '{separator}', 2), '{separator}', -1)"
            source = f"concat({year}, '-', {month}, '-', {day})"
        forms.append(f"CASE WHEN {shaped} RLIKE {literal(pattern)} THEN try_cast({source} AS TIMESTAMP_NTZ) END")
    return (f"CASE WHEN {stripped} RLIKE '^[0-9]+$' THEN {serial_value} "
            f"ELSE coalesce({', '.join(forms)}) END")
