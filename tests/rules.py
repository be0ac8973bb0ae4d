"""Plain-Python statements of the parsing rules, used as brute-force references in tests."""

from __future__ import annotations

import datetime
import decimal
import math
import re

INT32 = (-(2 ** 31), 2 ** 31 - 1)


def lenient_float(raw):
    if raw is None or not raw.strip():
        return None
    try:
        return float(raw)
    except ValueError:
        return None


def clean_float(raw):
    v = lenient_float(raw)
    return 0.0 if v is None else v


def clean_int(raw):
    v = lenient_float(raw)
    if v is None or math.isnan(v) or math.isinf(v):
        return 0
    i = int(v)
    return i if INT32[0] <= i <= INT32[1] else 0


def clean_string(raw):
    return raw if raw is not None and raw.strip() else ""


def clean_date(raw):
    if raw is None or raw != raw.strip() or " " in raw:
        return None
    for fmt in ("%m/%d/%Y", "%Y-%m-%d", "%d/%m/%Y", "%m/%d/%y"):
        try:
            return datetime.datetime.strptime(raw, fmt).date()
        except ValueError:
            continue
    return None


def clean_decimal(raw, scale, precision):
    v = clean_float(raw)
    if math.isnan(v) or math.isinf(v):
        return decimal.Decimal(0)
    d = decimal.Decimal(repr(v)).quantize(decimal.Decimal(1).scaleb(-scale), rounding=decimal.ROUND_HALF_UP)
    return d if abs(d) < decimal.Decimal(10) ** (precision - scale) else decimal.Decimal(0)


_STRICT_INT = re.compile(r"[+-]?[0-9]+")
_STRICT_DEC = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)")


def strict_int(raw):
    """(value, violation) for an integer field."""
    if raw is None:
        return None, None
    t = raw.strip()
    if not _STRICT_INT.fullmatch(t):
        return None, "bad_integer"
    v = int(t)
    return (v, None) if INT32[0] <= v <= INT32[1] else (None, "out_of_range")


def strict_decimal(raw, precision, scale):
    if raw is None:
        return None, None
    t = raw.strip()
    if not _STRICT_DEC.fullmatch(t):
        return None, "bad_decimal"
    d = decimal.Decimal(t).quantize(decimal.Decimal(1).scaleb(-scale), rounding=decimal.ROUND_HALF_UP)
    return (d, None) if abs(d) < decimal.Decimal(10) ** (precision - scale) else (None, "out_of_range")


def strict_date(raw):
    if raw is None:
        return None, None
    t = raw.strip()
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t)
    parts = (m.group(3), m.group(1), m.group(2)) if m else None
    if not m:
        m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", t)
        parts = (m.group(1), m.group(2), m.group(3)) if m else None
    if parts:
        try:
            return datetime.date(int(parts[0]), int(parts[1]), int(parts[2])), None
        except ValueError:
            pass
    return None, "bad_date"
