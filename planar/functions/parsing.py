"""Cleaning and validation rules for delivered text lines, as Spark column expressions.

Every rule here is a built-in expression (regex, split, trim, cast), so parsing
stays inside whole-stage code generation and never calls back into Python.
``trim`` in Spark removes only ASCII spaces (U+0020), which is exactly the
trimming the line formats call for; tabs and other white space are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every pattern ends in \z: $ would also match before a final line terminator.
# A cluster id: optional sign and ASCII digits; range is checked by the INT cast.
INTEGER_ANY = r"^[+-]?[0-9]+\z"
# A decimal number: optional sign, digits with at most one point and at least one
# digit, then an optional exponent. NaN, Infinity and full-width digits never match.
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Whole-line forms. Each rule is one anchored regex over the cleaned line, so the
# validity test stays a single small expression wherever the optimizer inlines it.
_INT = r"[+-]?[0-9]{1,18}"
_DEC = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_REST = r"(?:,.*)?"
INTEGER_POINT_LINE = rf"(?s)^ *{_INT} *, *{_INT} *{_REST}\z"
DECIMAL_POINT_LINE = rf"(?s)^ *{_DEC} *, *{_DEC} *{_REST}\z"
RECT_CORNERS = rf"(?s)^[^,]*,(?: *{_INT} *,){{3}} *{_INT} *{_REST}\z"
BLANK_LINE = r"^ *\z"

# Quarantine reasons, in order of precedence.
BLANK = "blank"
TOO_FEW_FIELDS = "too_few_fields"
EMPTY_ID = "empty_id"
BAD_NUMBER = "bad_number"


def clean_line(line: Column) -> Column:
    """Drop one leading byte-order mark (U+FEFF) and one trailing carriage return.

    Most lines carry neither, so the regex replacement only runs on those that do.
    """
    dirty = line.startswith("\ufeff") | line.endswith("\r")
    return F.when(dirty, F.regexp_replace(line, "^\ufeff|\r\\z", "")).otherwise(line)


def nth_piece(text: Column, n: int) -> Column:
    """The n-th (0-based) comma piece of ``text``, trimmed of ASCII spaces.

    Only meaningful when ``text`` has more than ``n`` pieces (callers check the
    line form first); uses ``substring_index`` rather than a regex.
    """
    upto = F.substring_index(text, ",", n + 1)
    return F.trim(upto if n == 0 else F.substring_index(upto, ",", -1))


def pieces(text: Column, separator: str = ",") -> Column:
    """All pieces of ``text`` split on a regex separator, keeping empty trailing pieces."""
    return F.split(text, separator, -1)


def is_blank(text: Column) -> Column:
    """True when nothing but ASCII spaces remains."""
    return text.rlike(BLANK_LINE)


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failing check, or null when every check passes.

    Each check is ``(condition_that_rejects, reason)``; earlier checks win.
    """
    expr = None
    for rejects, reason in reversed(checks):
        expr = F.when(rejects, F.lit(reason)) if expr is None else F.when(rejects, F.lit(reason)).otherwise(expr)
    return expr
