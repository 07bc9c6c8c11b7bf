"""Ingest uploaded CSV files stored one text line per row.

Everything is a column expression over the lines joined to a per-upload header table, so the
work is one pass over the lines whatever the number or size of the files:

* Only the latest upload of each file name counts (later ``uploaded_at``, then larger id).
* Line 1 is the header: a leading byte-order mark and one trailing carriage return are dropped,
  and names must match exactly. A file without lines, or lacking a required column, is refused
  with the missing names listed in ascending order.
* Data lines drop one trailing carriage return; blank lines are skipped. Fields split on commas
  outside double quotes; a quoted field loses its quotes. A line whose field count differs from
  the header's, or whose reading cell (other than the unit key) is neither a number nor a
  missing-value token, is quarantined with its reason. Columns bind by name; extras are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelife.session import materialize
from cyclelife.sources.readings import MISSING_TOKENS
from cyclelife.spec import BATTERY, ReadingSpec

# One field and the comma before it; the first field gets one too, as a match that takes up no text
# would skip the comma after an empty first field. Only a quote at the start of a field opens a
# quoted one, which ends at a quote before a comma or the line's end; any other quote is text.
FIELD = r',("(?:[^"]|"")*+"(?=,|$)|[^,]*+)'
DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
INTEGER = r"^[+-]?\d+$"
BOM = "\ufeff"


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\\r\\z", "")


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, 1 << 30), '"$', "")
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def latest_uploads(uploads: DataFrame) -> DataFrame:
    """upload_id of the latest upload of every file name; earlier uploads are superseded.

    A grouped ``max_by`` combines map-side, so one file re-uploaded many times is no hot key.
    """
    order = F.struct(F.col("uploaded_at"), F.col("upload_id"))
    return uploads.groupBy("file_name").agg(F.max_by("upload_id", order).alias("upload_id")).select("upload_id")


def upload_headers(uploads: DataFrame, lines: DataFrame, spec: ReadingSpec = BATTERY) -> DataFrame:
    """Per upload: header names, missing required columns (sorted) and whether it is accepted."""
    header = lines.where(F.col("line_no") == 1).select(
        "upload_id",
        F.split(_strip_cr(F.regexp_replace(F.col("line"), f"^{BOM}", "")), ",", -1).alias("header"),
    )
    required = F.array(*[F.lit(c) for c in sorted(spec.required)])
    with_header = uploads.select("upload_id").join(header, "upload_id", "left")
    missing = F.when(F.col("header").isNull(), required).otherwise(
        F.filter(required, lambda c: ~F.array_contains(F.col("header"), c))
    )
    return with_header.select(
        "upload_id",
        "header",
        F.col("header").isNull().alias("_empty"),
        missing.alias("Missing_Columns"),
    ).withColumn("Accepted", F.size("Missing_Columns") == 0)


def conform_uploads(uploads: DataFrame, lines: DataFrame, spec: ReadingSpec = BATTERY) -> DataFrame:
    """Header check of every upload: (upload_id, Accepted, Missing_Columns)."""
    return upload_headers(uploads, lines, spec).select("upload_id", "Accepted", "Missing_Columns")


def _cell(fields: Column, header: Column, name: str) -> Column:
    raw = _unquote(F.try_element_at(fields, F.array_position(header, name).cast("int")))
    return F.when(raw.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(raw)


def _current_headers(uploads: DataFrame, lines: DataFrame, spec: ReadingSpec) -> DataFrame:
    return upload_headers(uploads.join(latest_uploads(uploads), "upload_id", "left_semi"), lines, spec)


def parse_lines(
    uploads: DataFrame, lines: DataFrame, spec: ReadingSpec = BATTERY, current: DataFrame | None = None
) -> DataFrame:
    """Data lines of accepted, current uploads with their parsed cells and a ``Reason``
    (NULL for a loadable line, else 'field_count' or 'bad_number')."""
    current = current if current is not None else _current_headers(uploads, lines, spec)
    accepted = current.where(F.col("Accepted")).select("upload_id", "header")
    text = _strip_cr(F.col("line"))
    data = lines.where((F.col("line_no") > 1) & (F.trim(text) != "")).select(
        "upload_id", "line_no", F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), F.lit(1)).alias("_fields")
    )
    joined = data.join(accepted, "upload_id")
    # Each stage is its own projection so every cell expression is evaluated once.
    names = list(spec.required)
    cells = joined.select(
        "upload_id",
        "line_no",
        (F.size("_fields") != F.size("header")).alias("_count_bad"),
        *[_cell(F.col("_fields"), F.col("header"), c).alias(f"_c{i}") for i, c in enumerate(names)],
    )
    bad = F.lit(False)
    for i, c in enumerate(names):
        if c == spec.unit:
            continue
        pattern = INTEGER if c == spec.cycle else DECIMAL
        cell = F.col(f"_c{i}")
        # A number may have the right form and still not fit its type.
        fits = cell.try_cast("bigint" if c == spec.cycle else "double").isNotNull()
        bad = bad | (cell.isNotNull() & ~(cell.rlike(pattern) & fits))
    reasoned = cells.withColumn(
        "Reason",
        F.when(F.col("_count_bad"), F.lit("field_count")).when(bad, F.lit("bad_number")),
    )
    ok = F.col("Reason").isNull()
    typed = []
    for i, c in enumerate(names):
        cell = F.col(f"_c{i}")
        if c == spec.unit:
            typed.append(cell.alias(c))
        else:
            typed.append(F.when(ok, cell.try_cast("bigint" if c == spec.cycle else "double")).alias(c))
    return reasoned.select("upload_id", "line_no", *typed, "Reason")


def _loaded(parsed: DataFrame, spec: ReadingSpec) -> DataFrame:
    return parsed.where(F.col("Reason").isNull()).select("upload_id", "line_no", *spec.required)


def _refused(current: DataFrame, parsed: DataFrame) -> DataFrame:
    refused = current.where(~F.col("Accepted")).select(
        "upload_id",
        F.lit(None).cast("bigint").alias("line_no"),
        F.when(F.col("_empty"), F.lit("empty")).otherwise(F.lit("missing_columns")).alias("Reason"),
        "Missing_Columns",
    )
    bad_lines = parsed.where(F.col("Reason").isNotNull()).select("upload_id", "line_no", "Reason")
    return refused.unionByName(bad_lines, allowMissingColumns=True)


def ingest(uploads: DataFrame, lines: DataFrame, spec: ReadingSpec = BATTERY) -> DataFrame:
    """Loaded readings: one row per readable data line of an accepted, current upload."""
    return _loaded(parse_lines(uploads, lines, spec), spec)


def rejects(uploads: DataFrame, lines: DataFrame, spec: ReadingSpec = BATTERY) -> DataFrame:
    """What ingestion refuses: current uploads that are empty or lack required columns
    (line_no NULL), and quarantined data lines of accepted uploads."""
    current = _current_headers(uploads, lines, spec)
    return _refused(current, parse_lines(uploads, lines, spec, current)).drop("Missing_Columns")


def ingest_with_rejects(
    uploads: DataFrame, lines: DataFrame, spec: ReadingSpec = BATTERY
) -> tuple[DataFrame, DataFrame]:
    """(loaded readings, rejects) from a single parse of the lines, which is checkpointed so
    that writing both outputs reads the lines once. The rejects name each refused upload's missing
    columns, sorted."""
    current = materialize(_current_headers(uploads, lines, spec))
    parsed = materialize(parse_lines(uploads, lines, spec, current))
    return _loaded(parsed, spec), _refused(current, parsed)
