"""Parsing of exported text fields, leniently (defaults) or strictly (violations).

Every function maps a string Column to a typed Column with built-in
expressions, so parsing stays inside whole-stage code generation. Values in the
usual spelling are told by a cheap test; the others take the full rules, which
read the usual spelling alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() sees it (Java's (?U)\s plus the
# four ASCII information separators).
_WS_CLASS = r"[\s\x{1c}-\x{1f}]"
_BLANK = rf"(?U)^{_WS_CLASS}*$"
_EDGE_WS = rf"(?U)^{_WS_CLASS}+|{_WS_CLASS}+$"

# A float as Python's float() spells it: sign, digits with single underscores,
# optional point and fraction, optional exponent. Possessive, so that very long
# numbers need no backtracking.
_DIGITS = r"[0-9]++(?:_[0-9]++)*+"
_NAN = r"(?i)^[+-]?nan$"
_INF = r"(?i)^\+?inf(?:inity)?$"
_NEG_INF = r"(?i)^-inf(?:inity)?$"


def strip_ws(c: Column) -> Column:
    """Remove surrounding Unicode white space."""
    return F.regexp_replace(c, _EDGE_WS, "")


def is_blank(c: Column) -> Column:
    """True for NULL, '' and text made only of Unicode white space."""
    return c.isNull() | c.rlike(_BLANK)


def clean_string(c: Column) -> Column:
    """Blank text becomes ''; any other text is kept exactly, untrimmed."""
    visible_start = (c >= "!") & (c < "\x7f")
    return F.when(visible_start, c).when(is_blank(c), F.lit("")).otherwise(c)


def _usual(c: Column, kind: str, otherwise: Column) -> Column:
    """The number that ``c`` spells if Spark writes it in the same way, else ``otherwise``."""
    number = c.try_cast(kind)
    return F.when(number.cast("string") == c, number).otherwise(otherwise)


_PADDED_FLOAT = rf"(?U)^{_WS_CLASS}*[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?{_WS_CLASS}*$"
_WS_OR_UNDERSCORE = rf"(?U){_WS_CLASS}|_"


def lenient_float(c: Column) -> Column:
    """The double a text spells, or NULL when it spells none.

    Accepts what Python's float() accepts: surrounding white space, single
    underscores between digits, exponents, and nan / inf / infinity in any case.
    The common case costs one match and one replacement.
    """
    return (F.when(c.rlike(_PADDED_FLOAT), F.regexp_replace(c, _WS_OR_UNDERSCORE, "").try_cast("double"))
            .when(strip_ws(c).rlike(_NAN), F.lit(float("nan")))
            .when(strip_ws(c).rlike(_INF), F.lit(float("inf")))
            .when(strip_ws(c).rlike(_NEG_INF), F.lit(float("-inf"))))


def clean_float(c: Column) -> Column:
    """Lenient number: the float the text spells, 0.0 for blank or junk."""
    return F.coalesce(lenient_float(c), F.lit(0.0))


def clean_int(c: Column) -> Column:
    """Lenient integer: the float truncated toward zero; 0 for junk, NaN, infinity or overflow.

    NaN, infinities and out-of-range values fail the casts, so the parse is
    written once.
    """
    return _usual(c, "int", F.coalesce(lenient_float(c).try_cast("long").try_cast("int"), F.lit(0)))


def clean_decimal(c: Column, precision: int, scale: int) -> Column:
    """Lenient decimal: the float rounded half away from zero to the scale; 0 when unrepresentable."""
    kind = f"decimal({precision},{scale})"
    parsed = F.coalesce(lenient_float(c).try_cast(kind), F.lit(0).cast(kind))
    # A double holds any decimal of 15 digits.
    return _usual(c, kind, parsed) if precision <= 15 else parsed


def _ymd_date(y: Column, m: Column, d: Column) -> Column:
    """A real calendar date from year, month and day texts, else NULL."""
    text = F.concat_ws("-", F.lpad(y, 4, "0"), F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


_USUAL_DATE = r"(?s)^(?:([0-9]{1,2})/([0-9]{1,2})/([1-9][0-9]{3})|.*)\z"


def _usual_date(c: Column) -> Column:
    """The date of a text M/d/yyyy, else NULL; other texts leave only the dashes."""
    return F.regexp_replace(c, _USUAL_DATE, "$3-$1-$2").try_cast("date")


# \z is the very end of the text; $ would also match before a final line break.
_MDY4 = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_YMD = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
_MDY2 = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"


def _group(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx)


def clean_date(c: Column) -> Column:
    """Lenient date: the first of M/d/yyyy, yyyy-M-d, d/M/yyyy, M/d/yy that reads a real date.

    The whole text must match (no surrounding spaces). Two-digit years 69-99
    are 1969-1999 and 00-68 are 2000-2068.
    """
    mdy4 = F.when(c.rlike(_MDY4), _ymd_date(_group(c, _MDY4, 3), _group(c, _MDY4, 1), _group(c, _MDY4, 2)))
    ymd = F.when(c.rlike(_YMD), _ymd_date(_group(c, _YMD, 1), _group(c, _YMD, 2), _group(c, _YMD, 3)))
    dmy4 = F.when(c.rlike(_MDY4), _ymd_date(_group(c, _MDY4, 3), _group(c, _MDY4, 2), _group(c, _MDY4, 1)))
    yy = _group(c, _MDY2, 3).cast("int")
    year2 = F.when(yy >= 69, yy + 1900).otherwise(yy + 2000).cast("string")
    mdy2 = F.when(c.rlike(_MDY2), _ymd_date(year2, _group(c, _MDY2, 1), _group(c, _MDY2, 2)))
    return F.coalesce(_usual_date(c), mdy4, ymd, dmy4, mdy2)


# Strict parsing: what the strictly typed store accepts. Surrounding spaces are allowed.
_STRICT_INT = r"^[+-]?[0-9]+\z"
_STRICT_DEC = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
_STRICT_MDY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def _trim_spaces(c: Column) -> Column:
    return F.btrim(c, F.lit(" \t\n\x0b\f\r"))


def strict_int_ok(c: Column) -> Column:
    """True when the text is an integer literal (sign and digits)."""
    return _trim_spaces(c).rlike(_STRICT_INT)


def strict_int(c: Column) -> Column:
    """The 32-bit integer of a valid literal; NULL when unreadable or out of range."""
    return _usual(c, "int", F.when(strict_int_ok(c), _trim_spaces(c).try_cast("decimal(38,0)").try_cast("int")))


def strict_decimal_ok(c: Column) -> Column:
    """True when the text is a plain decimal literal."""
    return _trim_spaces(c).rlike(_STRICT_DEC)


def strict_decimal(c: Column, precision: int, scale: int) -> Column:
    """The decimal of a valid literal rounded half away from zero; NULL when out of range."""
    t = _trim_spaces(c)
    exact = F.when(t.rlike(_STRICT_DEC), t.try_cast("decimal(38,18)"))
    kind = f"decimal({precision},{scale})"
    return _usual(c, kind, F.round(exact, scale).try_cast(kind))


def strict_date(c: Column) -> Column:
    """Date written M/d/yyyy or yyyy-M-d (a real calendar date), else NULL."""
    t = _trim_spaces(c)
    mdy = F.when(t.rlike(_STRICT_MDY), _ymd_date(_group(t, _STRICT_MDY, 3), _group(t, _STRICT_MDY, 1),
                                                 _group(t, _STRICT_MDY, 2)))
    ymd = F.when(t.rlike(_YMD), _ymd_date(_group(t, _YMD, 1), _group(t, _YMD, 2), _group(t, _YMD, 3)))
    return F.coalesce(_usual_date(c), mdy, ymd)


def decode_utf8(c: Column) -> Column:
    """Bytes to text; each invalid UTF-8 sequence becomes U+FFFD."""
    return F.make_valid_utf8(c.cast("string"))


def encode_utf8(c: Column) -> Column:
    """Text to its UTF-8 bytes."""
    return F.encode(c, "UTF-8")
