"""Repair of damaged review CSV exports, one physical line at a time.

Exports arrive with records wrapped whole in quotes, unquoted commas inside
comments and records split over lines. Each line is parsed on its own as a CSV
record by JVM regular expressions (no Python per row):

* a field starting with a double quote is quoted; doubled quotes inside stand
  for one quote; text after the closing quote is appended as is
  (``"so"so`` gives ``soso``); an unclosed quote runs to the end of the line;
* an empty line has no fields;
* a line that parses to exactly one field was wrapped whole in quotes, so that
  field's value is parsed again, once;
* the line is kept when it then has exactly five fields and is not the header.

A record broken over two physical lines is therefore lost, by design.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeframe.schemas import REVIEW_COLUMNS

# One field after a separator: an optional quoted part (doubled quotes
# allowed, closing quote optional), then any unquoted text up to the next comma.
FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+"?)?[^,]*+)'
# A quoted field: its quoted content, then the text after the closing quote.
QUOTED_PATTERN = r'(?s)^"((?:[^"]++|"")*+)"?(.*)$'


def csv_fields(text: Column) -> Column:
    """The field values of one CSV line, as an array of strings (empty line: no fields)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)
    values = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.concat(
                F.regexp_replace(F.regexp_extract(f, QUOTED_PATTERN, 1), '""', '"'),
                F.regexp_extract(f, QUOTED_PATTERN, 2),
            ),
        ).otherwise(f),
    )
    return F.when(text == "", F.array().cast("array<string>")).otherwise(values)


def repaired_fields(line: Column) -> Column:
    """Fields of a physical line after trailing CR/LF removal and one unwrap of whole-line quoting."""
    stripped = F.regexp_replace(line, r"[\r\n]+$", "")
    first = csv_fields(stripped)
    return F.when(F.size(first) == 1, csv_fields(first[0])).otherwise(first)


def _with_fields(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    fields = repaired_fields(F.col("line"))
    header = F.array(*[F.lit(c) for c in columns])
    return lines.select(
        "file_name",
        "line_no",
        fields.alias("_fields"),
    ).withColumn("_complete", F.size("_fields") == len(columns)).withColumn(
        "_header", F.col("_fields") == header
    )


def repair_csv(lines: DataFrame, columns: Sequence[str] = REVIEW_COLUMNS) -> DataFrame:
    """Kept records of export lines: one row per line with exactly ``len(columns)`` fields, header excluded.

    ``lines`` holds (file_name, line_no, line). Empty fields are empty
    strings, never NULL.
    """
    return (
        _with_fields(lines, columns)
        .filter(F.col("_complete") & ~F.col("_header"))
        .select("file_name", "line_no", *[F.col("_fields")[i].alias(c) for i, c in enumerate(columns)])
    )


def unreadable_lines(lines: DataFrame, columns: Sequence[str] = REVIEW_COLUMNS) -> DataFrame:
    """Place (file_name, line_no) of every line that is not empty and that :func:`repair_csv` cannot read."""
    written = lines.filter(F.regexp_replace("line", r"[\r\n]+$", "") != "")
    return _with_fields(written, columns).filter(~F.col("_complete")).select("file_name", "line_no")


def repair_report(lines: DataFrame, columns: Sequence[str] = REVIEW_COLUMNS) -> DataFrame:
    """Per export file: lines kept (complete records, header lines included) and lines skipped."""
    return (
        _with_fields(lines, columns)
        .groupBy("file_name")
        .agg(
            F.count_if(F.col("_complete")).alias("kept"),
            F.count_if(~F.col("_complete")).alias("skipped"),
        )
    )
