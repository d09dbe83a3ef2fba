"""CSV sources and sinks: typed load with inference, tolerant load, minimal-quoting write.

All three use Spark's CSV data source with options chosen for the exports:
double-quote quoting with doubled inner quotes, records that may span lines
(``multiLine``), and no trimming of values.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeframe.schemas import REVIEWS_SCHEMA

# Timestamps in exports are ISO text with microseconds and a zone offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def _reader(spark: SparkSession, header: bool = True):
    return (
        spark.read.option("header", header)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("timestampFormat", TIMESTAMP_FORMAT)
    )


def load_csv(spark: SparkSession, path: str, column_types: Mapping[str, T.DataType],
             sampling_ratio: float = 1.0) -> DataFrame:
    """Load headed CSV files, inferring column types except the declared ``column_types``.

    Inference reads the data once (``sampling_ratio`` of it); the files are
    then read with the inferred schema patched by the declared types, so a
    declared column is never inferred wrongly from odd values. When every
    column of the header is declared, inference is skipped. Empty fields are
    NULL.
    """
    header = _reader(spark).csv(path).columns
    if all(name in column_types for name in header):
        fields = [T.StructField(name, column_types[name], True) for name in header]
    else:
        inferred = _reader(spark).option("inferSchema", True).option("samplingRatio", sampling_ratio).csv(path)
        fields = [T.StructField(f.name, column_types.get(f.name, f.dataType), True) for f in inferred.schema.fields]
    return _reader(spark).schema(T.StructType(fields)).option("mode", "FAILFAST").csv(path)


def load_csv_tolerant(spark: SparkSession, path: str, schema: T.StructType = REVIEWS_SCHEMA,
                      header: bool = True, recursive: bool = False) -> DataFrame:
    """Load CSV files as text columns, skipping records whose field count differs from ``schema``.

    Malformed records (too few or too many fields, a whole line wrapped in
    quotes) are dropped without failing the load. A carriage return before a
    line end belongs to the line end, and an empty unquoted field is NULL.
    """
    spark.conf.set("spark.sql.csv.parser.columnPruning.enabled", "false")
    reader = _reader(spark, header).schema(schema).option("mode", "DROPMALFORMED")
    df = reader.option("recursiveFileLookup", recursive).csv(path)
    last = schema.fieldNames()[-1]
    without_cr = F.regexp_replace(F.col(last), r"\r$", "")
    return df.withColumn(last, F.when(without_cr == "", F.lit(None)).otherwise(without_cr))


def csv_field(name: str, kind: T.DataType) -> Column:
    """One value as CSV text: quoted only when it holds a comma, a double quote, CR or LF; NULL is empty."""
    value = F.date_format(name, TIMESTAMP_FORMAT) if isinstance(kind, T.TimestampType) else F.col(name).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(value.rlike('[,"\r\n]'), quoted).otherwise(value), F.lit(""))


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed UTF-8 CSV files with CRLF line ends into a new folder.

    A value is quoted only when it holds a comma, a double quote, CR or LF;
    inner quotes are doubled; spaces and line breaks inside a value stay as they are; an
    empty string is an empty field. A table without rows gives no header. Fails
    rather than overwrite an existing folder.
    """
    line = F.concat_ws(",", *[csv_field(f"`{f.name}`", f.dataType) for f in df.schema.fields])
    row_in_file = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)  # the low bits count a partition's rows
    headed = F.when(row_in_file == 0, F.concat(F.lit(",".join(df.columns) + "\r\n"), line)).otherwise(line)
    df.select(headed.alias("value")).write.mode("errorifexists").option("lineSep", "\r\n").text(path)


def read_csv_text(spark: SparkSession, path: str, schema: T.StructType = REVIEWS_SCHEMA) -> DataFrame:
    """Read a folder written by :func:`write_csv` back as text, empty fields as empty strings."""
    df = _reader(spark).schema(schema).option("mode", "FAILFAST").csv(path)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in schema.fieldNames()])
