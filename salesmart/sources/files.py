"""Export files: routing to a source, and header-bound CSV reading.

An export is a UTF-8 CSV file with a header line. Fields are addressed by
header name, so files may list them in any order or lack some.
"""

from __future__ import annotations

import re
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.schema import FIELDS
from salesmart.session import saved

# Routing rules. A file takes part only if its base name starts with this prefix
# and ends with this suffix (case matters).
EXPORT_PREFIX = "MOCK_DATA"
EXPORT_SUFFIX = ".csv"
# The base name that always goes to source 1.
SOURCE1_PLAIN_NAME = "MOCK_DATA.csv"
# Copy-number markers routed to source 1 and to source 2.
SOURCE1_MARKERS = [" (1).csv", " (2).csv", " (3).csv", " (4).csv"]
SOURCE2_MARKERS = [" (5).csv", " (6).csv", " (7).csv", " (8).csv", " (9).csv"]


def base_name(path: Column) -> Column:
    """The text after the last '/'."""
    return F.substring_index(path, "/", -1)


def route(path: Column) -> Column:
    """Source tag (1 or 2) a file name is routed to, or NULL when it is ignored."""
    base = base_name(path)
    candidate = base.startswith(EXPORT_PREFIX) & base.endswith(EXPORT_SUFFIX)
    to1 = (base == SOURCE1_PLAIN_NAME)
    for m in SOURCE1_MARKERS:
        to1 = to1 | base.contains(m)
    to2 = F.lit(False)
    for m in SOURCE2_MARKERS:
        to2 = to2 | base.contains(m)
    return (F.when(candidate & to1, F.lit(1))
            .when(candidate & to2, F.lit(2))
            .otherwise(F.lit(None)).cast("int"))


def route_files(files: DataFrame) -> DataFrame:
    """One row per file: its name and the source it feeds (NULL: ignored)."""
    return files.select("file_name", route(F.col("file_name")).alias("source"))


# Header-bound CSV reading -------------------------------------------------

_NULL_MARK = "\u0000"

# One field of a raw CSV record: quoted (quotes inside are doubled) or plain.
# Possessive, so that long quoted texts need no backtracking.
_FIELD = r'(?:^|,)("(?:[^"]++|"")*+"|[^,]*+)'


class HeaderWarning(UserWarning):
    """Some export files name fields that are not known, lack some, or name one twice."""


def _raw_fields(raw: Column) -> Column:
    """The fields of a raw CSV record as an array of texts."""
    return F.transform(F.regexp_extract_all(raw, F.lit(_FIELD), F.lit(1)), lambda cell: F.when(
        cell.startswith('"'), F.replace(F.substring(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')))
        .otherwise(cell))


def _field_count(raw: Column) -> Column:
    """Number of fields in a raw CSV record: unquoted commas plus one."""
    unquoted = F.regexp_replace(raw, r'"(?:[^"]++|"")*+"', "")
    return F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1


def _scan(spark: SparkSession, path: str | list[str], width: int, skip_header: bool) -> DataFrame:
    """CSV records by position in ``width`` slots; ``_raw`` holds those with more or fewer fields."""
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)]
                          + [T.StructField("_raw", T.StringType())])
    return (spark.read.schema(schema)
            .option("header", skip_header).option("multiLine", True)
            .option("escape", '"').option("quote", '"')
            .option("nullValue", _NULL_MARK).option("encoding", "UTF-8")
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_raw")
            .option("maxColumns", max(20_480, width + 1))
            .option("recursiveFileLookup", True)
            .csv(path))


def read_headers(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per CSV file: its URI, its header's field names and its modification time.

    Files are not split (a quoted field may hold line breaks), so the record with
    the lowest position is the header. No other record leaves its task.
    """
    records = _scan(spark, path, 1, skip_header=False).select(
        F.monotonically_increasing_id().alias("_at"), "_c0", "_raw", F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"))
    firsts = records.groupBy("_path", "modified_at").agg(F.min_by(F.struct("_c0", "_raw"), "_at").alias("_first"))
    return firsts.select("_path", "modified_at", F.coalesce(
        _raw_fields(F.col("_first._raw")), F.array("_first._c0")).alias("header"))


def header_faults(files: DataFrame) -> DataFrame:
    """The files whose header differs from the field list, with the names it lacks, adds and repeats."""
    known, header = F.array(*map(F.lit, FIELDS)), F.col("header")
    repeated = F.filter(F.array_distinct(header), lambda name: F.size(F.filter(header, lambda other: other == name)) > 1)
    return (files.select("file_name", F.array_except(known, header).alias("missing"),
                         F.array_except(header, known).alias("unknown"), repeated.alias("repeated"))
            .where((F.size("missing") > 0) | (F.size("unknown") > 0) | (F.size("repeated") > 0)))


def _warn_of_faults(files: DataFrame) -> None:
    faults = header_faults(files)
    count, first = faults.agg(F.count(F.lit(1)), F.min(F.struct(*faults.columns))).first()
    if count:
        names = "; ".join(f"{kind}: {', '.join(first[kind])}" for kind in ("missing", "unknown", "repeated") if first[kind])
        warnings.warn(f"{count} files differ from the field list, first {first['file_name']} ({names})",
                      HeaderWarning, stacklevel=3)


def read_exports(spark: SparkSession, path: str, with_files: bool = False,
                 only: list[str] | None = None) -> DataFrame | tuple[DataFrame, DataFrame]:
    """Read headed CSV export files and bind every record's fields by header name.

    Spark's CSV reader binds by position. So the headers are read first, into a
    table with one row per file that says where each field stands; the records
    are then read once, as wide as the longest header, and joined to it. Files may
    have their fields in any order; a ``HeaderWarning`` tells of unknown, missing and
    repeated names. An empty field reads as '' and fields after a record's end as
    NULL: a record of another length keeps its raw text, which gives its field count.

    The records are saved under the shared working folder, so jobs that use them
    several times parse the files once. Returns them (``file_name`` relative to
    ``path`` plus 50 text fields), and with ``with_files`` also one row per file with
    its header and modification time. ``only`` names the files to read, instead of
    all below ``path``.
    """
    found = path if only is None else [re.sub(r"([\\{}\[\]*?])", r"\\\1", name) for name in only]
    root = _plain_path(path).rstrip("/") + "/"
    name = F.regexp_replace(_decoded_path(F.col("_path")), "^" + _quote_regex(root), "")
    places = F.array(*(F.array_position("header", f).cast("int") - 1 for f in FIELDS))
    files = saved(read_headers(spark, found).select("*", name.alias("file_name"), places.alias("_places")), "export-headers")
    _warn_of_faults(files)

    width = files.agg(F.max(F.size("header"))).first()[0] or 1
    slots = F.array(*(f"_c{i}" for i in range(width)))
    held = F.when(F.col("_raw").isNull(), width).otherwise(F.least(F.lit(width), _field_count(F.col("_raw"))))
    cells = F.transform(F.slice(slots, F.lit(1), held), lambda cell: F.coalesce(cell, F.lit("")))
    records = (_scan(spark, found, width, skip_header=True)
               .select(F.col("_metadata.file_path").alias("_path"), cells.alias("_cells"))
               .join(files.select("_path", "file_name", "_places"), "_path")
               .select("file_name", *(F.get("_cells", F.get("_places", F.lit(i))).alias(f) for i, f in enumerate(FIELDS))))
    records = saved(records, "export-records")
    return (records, files.select("file_name", "header", "modified_at")) if with_files else records


def _plain_path(path: str) -> str:
    for scheme in ("file://", "file:"):
        if path.startswith(scheme):
            return path[len(scheme):]
    return path


def _decoded_path(uri: Column) -> Column:
    """A file URI from the scan metadata as a plain path (percent-escapes decoded, '+' kept)."""
    plain = F.regexp_replace(uri, r"^file:(//)?", "")
    return F.try_url_decode(F.regexp_replace(plain, r"\+", "%2B"))


def _quote_regex(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)
