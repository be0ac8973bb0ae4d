"""Loading export records into the two staging tables.

Files are routed by name (see ``sources.files``). Source 1 is loaded strictly:
every number and date must be readable and every text within its limit, and
the first bad file (in file-name order) stops the load; files before it stay
loaded. Source 2 is loaded leniently: unreadable values become defaults
(0, 0.00, '' and NULL dates). ``csv_rows`` carries every record's fields as
text bound by header name; NULL means the field is absent or the record
ended before it.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import cleaning as C
from salesmart.schema import DATE_FIELDS, DECIMAL_FIELDS, FIELDS, INT_FIELDS, TEXT_FIELDS, text_limit
from salesmart.sources.files import route


class StrictLoadError(RuntimeError):
    """A source-1 file breaks the strict typing rules; files before it were loaded."""

    def __init__(self, file_name: str):
        super().__init__(f"strict load stopped at bad file: {file_name}")
        self.file_name = file_name


class StrictLoadWarning(UserWarning):
    """The strict load stopped early; the message names the bad file."""


# Typing ------------------------------------------------------------------

def strict_value(field: str) -> Column:
    """The strictly typed value of a text field (NULL stays NULL)."""
    c = F.col(field)
    if field in INT_FIELDS:
        return C.strict_int(c)
    if field in DECIMAL_FIELDS:
        return C.strict_decimal(c, *DECIMAL_FIELDS[field])
    if field in DATE_FIELDS:
        return C.strict_date(c)
    return c


def lenient_value(field: str) -> Column:
    """The leniently typed value of a text field, with defaults for missing or junk values."""
    c = F.col(field)
    if field in INT_FIELDS:
        return C.clean_int(c)
    if field in DECIMAL_FIELDS:
        return C.clean_decimal(c, *DECIMAL_FIELDS[field])
    if field in DATE_FIELDS:
        return C.clean_date(c)
    return C.clean_string(c)


def strict_violation(field: str) -> Column:
    """Why a field's text would stop a strict load ('bad_integer', ..., 'too_long'), or NULL.

    A readable value is no violation, so only the others are looked at again.
    """
    c = F.col(field)
    if field in TEXT_FIELDS:
        limit = text_limit(field)
        return F.lit(None).cast("string") if limit is None else F.when(F.length(c) > limit, "too_long")
    fine = F.when(c.isNull() | strict_value(field).isNotNull(), None)
    if field in DATE_FIELDS:
        return fine.otherwise("bad_date")
    if field in INT_FIELDS:
        return fine.when(C.strict_int_ok(c), "out_of_range").otherwise("bad_integer")
    return fine.when(C.strict_decimal_ok(c), "out_of_range").otherwise("bad_decimal")


# Routing and validation --------------------------------------------------

def strict_violations(files: DataFrame, records: DataFrame, sources: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Every value of a routed file that a strict load would reject, with how many records carry it.

    Each record is checked field by field in one projection; only its
    violations become rows.
    """
    chosen = files.where(route(F.col("file_name")).isin(*sources)).select("file_name", "header")
    recs = records.where(route(F.col("file_name")).isin(*sources))
    checks = F.array(*(F.when(strict_violation(f).isNotNull(), F.struct(
        F.lit(f).alias("column_name"), F.col(f).alias("value"), strict_violation(f).alias("reason"))) for f in FIELDS))
    # The inner explode would add a filter that checks every field a second time.
    values = (recs.select("file_name", F.explode_outer(checks).alias("v")).where(F.col("v").isNotNull())
              .groupBy("file_name", F.col("v.column_name").alias("column_name"), F.col("v.value").alias("value"),
                       F.col("v.reason").alias("reason"))
              .agg(F.count(F.lit(1)).alias("records")))
    per_file = recs.groupBy("file_name").agg(F.count(F.lit(1)).alias("_n"))
    missing = (chosen.select("file_name", F.explode(F.array_except(F.array(*[F.lit(f) for f in FIELDS]),
                                                                   F.col("header"))).alias("column_name"))
               .join(per_file, "file_name", "left")
               .select("file_name", "column_name", F.lit(None).cast("string").alias("value"),
                       F.lit("missing_column").alias("reason"),
                       F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("records")))
    return values.unionByName(missing).orderBy("file_name", "column_name", "reason", "value")


def breaks_strict_rules() -> Column:
    """Whether any field of a record would stop a strict load."""
    return reduce(operator.or_, (strict_violation(f).isNotNull() for f in FIELDS))


def lacks_fields() -> Column:
    """Whether a file's header lacks one of the fields."""
    return F.size(F.array_except(F.array(*[F.lit(f) for f in FIELDS]), F.col("header"))) > 0


def bad_source1_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """Names of the source-1 files that break the strict rules; a name may repeat."""
    source1 = route(F.col("file_name")) == 1
    return (records.where(source1 & breaks_strict_rules()).select("file_name")
            .unionAll(files.where(source1 & lacks_fields()).select("file_name")))


def first_bad_source1_file(files: DataFrame, records: DataFrame) -> str | None:
    """Name of the first source-1 file (in name order) that breaks the strict rules, if any.

    Only the smallest name leaves each task, so nothing but names is shuffled.
    """
    return bad_source1_files(files, records).agg(F.min("file_name")).first()[0]


def load_source1_strict(files: DataFrame, records: DataFrame) -> tuple[DataFrame, str | None]:
    """Typed rows of every source-1 file before the first bad one, and that file's name (or None)."""
    first_bad = first_bad_source1_file(files, records)
    rows = records.where(route(F.col("file_name")) == 1)
    if first_bad is not None:
        rows = rows.where(F.col("file_name") < F.lit(first_bad))
    return rows.select(*[strict_value(f).alias(f) for f in FIELDS]), first_bad


def load_source2_lenient(records: DataFrame) -> DataFrame:
    """Typed rows of every source-2 file, missing or junk values replaced by defaults."""
    return records.where(route(F.col("file_name")) == 2).select(*[lenient_value(f).alias(f) for f in FIELDS])


# Cleaner reports: one row per distinct raw value --------------------------

def _distinct_raw(records: DataFrame, fields: list[str]) -> DataFrame:
    return records.select(F.explode(F.array(*[F.col(f) for f in fields])).alias("raw")).distinct()


def clean_dates(records: DataFrame) -> DataFrame:
    """Each distinct raw date text and the date the lenient parser reads from it."""
    return _distinct_raw(records, DATE_FIELDS).select("raw", C.clean_date(F.col("raw")).alias("parsed"))


def clean_floats(records: DataFrame) -> DataFrame:
    """Each distinct raw decimal text and the float the lenient parser reads (0.0 for junk)."""
    return _distinct_raw(records, list(DECIMAL_FIELDS)).select("raw", C.clean_float(F.col("raw")).alias("value"))


def clean_ints(records: DataFrame) -> DataFrame:
    """Each distinct raw integer text and the integer the lenient parser reads (0 for junk)."""
    return _distinct_raw(records, INT_FIELDS).select("raw", C.clean_int(F.col("raw")).alias("value"))


def clean_strings(records: DataFrame) -> DataFrame:
    """Each distinct raw text value and its lenient form ('' for blank, else unchanged)."""
    return _distinct_raw(records, TEXT_FIELDS).select("raw", C.clean_string(F.col("raw")).alias("value"))


# Per-file lateness -------------------------------------------------------

LATE_AFTER_DAYS = 60


def late_records_per_file(files: DataFrame, records: DataFrame) -> DataFrame:
    """Per file: records, readable sale dates, dates over 60 days before the file, and dates after it."""
    # The calendar date in UTC, whatever the session's time zone.
    days = F.floor(F.unix_micros("modified_at") / F.lit(86_400_000_000)).cast("int")
    written = files.select("file_name", F.date_add(F.lit("1970-01-01").cast("date"), days).alias("_written"))
    r = records.select("file_name", C.clean_date(F.col("sale_date")).alias("_d")).join(written, "file_name")
    per_file = r.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"), F.count("_d").alias("dated"),
        F.count(F.when(F.col("_d") < F.date_sub(F.col("_written"), LATE_AFTER_DAYS), F.lit(1))).alias("late"),
        F.count(F.when(F.col("_d") > F.col("_written"), F.lit(1))).alias("future"))
    out = files.select("file_name").join(per_file, "file_name", "left")
    return out.select("file_name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                     for c in ("records", "dated", "late", "future")]).orderBy("file_name")
