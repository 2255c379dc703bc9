"""Parsing delivered monthly CSV files held as one row per physical line.

Each line is split, unquoted, validated and typed with native expressions, so
parsing runs inside whole-stage code generation on every executor; no Python
touches a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolap import schemas
from aerolap.operators.joins import bounded_broadcast
from aerolap.operators.partitioning import spread

# A double-quoted section of a line (doubled quotes inside it split it in two,
# which leaves the commas outside quotes unchanged).
_QUOTED = r'"[^"]*"'
# Every field read as text by Spark's CSV parser; a doubled quote inside quotes is one quote.
_TEXT_DDL = ", ".join(f"`{c}` STRING" for c in schemas.FLIGHT_COLUMNS)
_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}
# A decimal number such as 12, -7, 1652.00 or .5.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

LINE_KINDS = ("header", "empty", "valid", "rejected")


def _clean_text(line: Column) -> Column:
    """Line without trailing carriage returns and without surrounding spaces."""
    return F.regexp_replace(line, r"^ +|[ \r]+$", "")


def _to_int(text: Column) -> Column:
    """Decimal text to INT, truncated toward zero."""
    return text.try_cast("double").try_cast("int")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Adds ``kind`` (header, empty, valid or rejected), ``reason`` and the 31 typed columns.

    A line is valid when, trimmed, it is neither empty nor the header, has
    balanced quotes, splits into exactly 31 fields on commas outside double
    quotes, every numeric field is empty or a decimal number, and its date
    parts form a real date.  ``reason`` names the first failed check of a
    rejected line.  Typed columns are filled only for valid lines: empty
    fields are NULL, numbers are INT truncated toward zero and text is kept as
    written.

    Fields are counted on the line with its quoted sections removed and read
    by Spark's CSV parser (``from_csv``); every step is linear in the line
    length.  The parse is produced by a generator (``inline`` of a one-element
    array), which filters cannot be pushed beneath, so each line is parsed once
    even when callers filter on ``kind``, and the plan stays within whole-stage
    code generation.
    """
    lines = spread(lines)
    text = _clean_text(F.col("line"))
    unquoted = F.regexp_replace(text, _QUOTED, "")
    nfields = (F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1).cast("int")
    quotes = F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))
    parsed = lines.select(*lines.columns, F.inline(F.array(F.struct(
        text.alias("_text"), F.from_csv(text, _TEXT_DDL, _CSV_OPTIONS).alias("_p"),
        nfields.alias("_n"), (quotes % 2 == 0).alias("_balanced")))))

    def field(c: str) -> Column:
        return F.col("_p").getField(c)

    bad_number = None
    for c in schemas.FLIGHT_COLUMNS:
        if c in schemas.STRING_COLUMNS:
            continue
        cond = field(c).isNotNull() & ~field(c).rlike(_DECIMAL)
        msg = F.lit(f"not a number in {c}")
        bad_number = F.when(cond, msg) if bad_number is None else bad_number.when(cond, msg)
    y, m, d = (_to_int(field(c)) for c in ("YEAR", "MONTH", "DAY_OF_MONTH"))
    month_ok = y.between(1, 9999) & m.between(1, 12) & (d >= 1)
    real_date = F.when(month_ok, d <= F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))).otherwise(F.lit(False))
    failed = F.coalesce(
        F.when(~F.col("_balanced"), F.lit("unbalanced quotes"))
        .when(F.col("_n") != len(schemas.FLIGHT_COLUMNS),
              F.concat(F.lit("expected 31 fields, found "), F.col("_n").cast("string"))),
        bad_number,
        F.when(~real_date, F.lit("impossible date")),
    )
    t = F.col("_text")
    kind = (F.when(t == "", F.lit("empty")).when(t == schemas.CSV_HEADER, F.lit("header"))
            .when(F.col("_failed").isNotNull(), F.lit("rejected")).otherwise(F.lit("valid")))
    out = parsed.withColumn("_failed", failed).withColumn("kind", kind)
    valid = F.col("kind") == "valid"
    typed = {
        c: F.when(valid, field(c) if c in schemas.STRING_COLUMNS else _to_int(field(c))).cast(
            "string" if c in schemas.STRING_COLUMNS else "int")
        for c in schemas.FLIGHT_COLUMNS
    }
    out = out.withColumn("reason", F.when(F.col("kind") == "rejected", F.col("_failed"))).withColumns(typed)
    return out.select(*lines.columns, "kind", "reason", *schemas.FLIGHT_COLUMNS)


def newest_versions(lines: DataFrame) -> DataFrame:
    """(file_name, delivered_at) of the latest delivery of each file; one row per file."""
    return lines.groupBy("file_name").agg(F.max("delivered_at").alias("delivered_at"))


def newest_version_lines(lines: DataFrame) -> DataFrame:
    """Lines of the latest delivery of each file only.

    The per-file table is checked for size before it is broadcast into a
    semi-join, so the lines are never shuffled by file, and a file holding a
    third of all lines cannot skew a task.
    """
    return lines.join(bounded_broadcast(newest_versions(lines)), ["file_name", "delivered_at"], "left_semi")


def typed_flights(classified: DataFrame) -> DataFrame:
    """Valid lines as typed flight rows carrying file_name and line_no."""
    return classified.where(F.col("kind") == "valid").select("file_name", "line_no", *schemas.FLIGHT_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Non-empty, non-header lines that are not valid, with their original text and a reason."""
    return classified.where(F.col("kind") == "rejected").select(
        "file_name", "delivered_at", "line_no", "line", "reason")
