"""Scalar column expressions shared by the operators.

All of them compile to Catalyst expressions, so they stay inside whole-stage
code generation and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space a number may be surrounded by (Java's and RE2's \s).
WHITE_SPACE = " \t\n\x0b\f\r"
# Characters a whole number may hold; a plain decimal may also hold a point.
WHOLE_CHARS = "0123456789+-" + WHITE_SPACE
DECIMAL_CHARS = WHOLE_CHARS + "."


def _only_chars(c: Column, allowed: str) -> Column:
    return F.translate(c, allowed, "") == F.lit("")


def parse_whole(c: str | Column, to: str = "int") -> Column:
    """Text to a whole number: an optional sign and digits, surrounded by optional white space.

    Anything else is NULL: '25.0', '1e2', 'NA', '', and values that do not
    fit the target type. A character check rules out forms the cast would
    otherwise accept; the cast itself rejects misplaced signs or inner spaces.
    """
    col = _col(c)
    return F.when(_only_chars(col, WHOLE_CHARS), col.try_cast(to))


def parse_decimal(c: str | Column, to: str = "double") -> Column:
    """Text to a fractional number; only plain decimals such as '72.5', '100' or '.5' parse.

    Exponents, 'NaN', 'Infinity' and type suffixes, which a cast to double
    would accept, are NULL.
    """
    col = _col(c)
    return F.when(_only_chars(col, DECIMAL_CHARS), col.try_cast(to))


def text_equals(c: str | Column, value: str) -> Column:
    """True where the column, read as text, equals value exactly; never NULL.

    Numeric columns are cast to text first, so the comparison cannot raise
    under ANSI mode.
    """
    return F.coalesce(_col(c).cast("string") == F.lit(value), F.lit(False))


def renders_as(data_type: T.DataType, text: str) -> bool:
    """Whether some value of data_type, cast to text, could equal `text`.

    Numbers render as digits, signs, points, exponents, 'NaN' or 'Infinity'
    and booleans as 'true' or 'false', so a sentinel such as '' or 'NA' can
    never match them; other types are assumed to be able to.
    """
    if isinstance(data_type, T.BooleanType):
        return text in ("true", "false")
    if isinstance(data_type, T.NumericType):
        try:
            float(text)
        except ValueError:
            return False
        return text.strip() == text
    return True


def missing_or_equal(c: str | Column, sentinel: str | None, data_type: T.DataType | None = None) -> Column:
    """True where the value is NULL or, as text, equals the sentinel.

    With the column's data type, a comparison that can never be true (a
    number against 'NA') is left out, which saves a cast per row.
    """
    col = _col(c)
    if sentinel is None or (data_type is not None and not renders_as(data_type, sentinel)):
        return col.isNull()
    return col.isNull() | text_equals(col, sentinel)


def first_match(rules: Sequence[tuple[Column, object]], otherwise: Column) -> Column:
    """Searched CASE: the value of the first rule whose predicate is true.

    A NULL predicate counts as false, as in SQL's CASE WHEN.
    """
    expr = None
    for predicate, value in rules:
        value_col = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(predicate, value_col) if expr is None else expr.when(predicate, value_col)
    return otherwise if expr is None else expr.otherwise(otherwise)


def composite_key(columns: Iterable[str | Column], sep: str = "_") -> Column:
    """Join the parts' text with a separator; NULL when any part is NULL.

    Unlike concat_ws, which skips NULL parts, a missing part makes the whole
    key missing, so two different rows can never share a key by accident.
    """
    parts: list[Column] = []
    for i, c in enumerate(columns):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c).cast("string"))
    return F.concat(*parts)


def plain_name(column: str) -> Column:
    """A name in lower case, without white space at its ends and with single spaces inside."""
    return F.trim(F.regexp_replace(F.lower(column), r"(?U)\s+", " "))
