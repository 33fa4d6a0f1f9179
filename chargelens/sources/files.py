"""CSV, raw text, JSON-lines and JDBC readers and writers."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargelens import schemas

log = logging.getLogger(__name__)

BOM = "﻿"
NULL_TEXT = "\\N"


# ---------------------------------------------------------------- CSV


def export_csv(df: DataFrame, path: str, headers: list[str] | None = None, bom: bool = True) -> None:
    """Write quoted CSV with one header line and a byte order mark, replacing ``path``.

    Fields holding a comma, quote or line break are quoted, inner quotes are
    doubled, NULL and empty strings are written as empty fields.  The byte
    order mark is written as the first character of the first header name,
    so every part file starts with it.
    """
    names = list(headers or df.columns)
    if bom:
        names[0] = BOM + names[0]
    out = df.toDF(*names)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def files_with_broken_rows(spark: SparkSession, path: str) -> list[str]:
    """The text files in which a quoted field runs over a line's end, so that a line holds an odd number of quotes."""
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    lines = spark.read.text(path).where(F.contains("value", F.lit('"')) & (quotes % 2 == 1))
    return [r[0] for r in lines.select("_metadata.file_path").distinct().collect()]


def load_csv_typed(spark: SparkSession, path: str, schema: T.StructType, null_value: str = NULL_TEXT) -> DataFrame:
    """Load quoted CSV with a header line into a fixed schema, mapping fields by position.

    Several tasks share a large file whose rows are one line each.  A file with
    a line break inside a field can't be divided at lines: one task reads it.
    """
    broken = files_with_broken_rows(spark, path)
    by_line = _typed_csv(spark, path, schema, null_value, multi_line=False)
    if not broken:
        return by_line
    whole = F.col("_metadata.file_path").isin(broken)
    return by_line.where(~whole).unionByName(_typed_csv(spark, path, schema, null_value, multi_line=True).where(whole))


def _typed_csv(spark: SparkSession, path: str, schema: T.StructType, null_value: str, multi_line: bool) -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("enforceSchema", True)
        .option("quote", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("nullValue", null_value)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .schema(schema)
        .csv(path)
    )


def load_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Load CSV with names from the header (byte order mark stripped) and inferred types."""
    df = (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("quote", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("multiLine", True)
        .option("preferDate", False)
        .csv(path)
    )
    return df.toDF(*[c.lstrip(BOM) for c in df.columns])


def drop_unnamed_columns(df: DataFrame) -> DataFrame:
    """Drop columns whose header was blank (named ``Unnamed...`` by spreadsheet exports), whatever they hold."""
    return df.drop(*[c for c in df.columns if c.startswith("Unnamed")])


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    return df.select(
        [
            F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


# ---------------------------------------------------------------- raw text


def double_text(c: Column) -> Column:
    """Shortest round-tripping decimal text with ``.0`` for whole numbers, never exponent form
    in [1e-4, 1e16) (Python's ``repr`` style)."""
    s = c.cast("string")
    plain = F.regexp_replace(F.regexp_replace(c.try_cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ".0")
    mag = F.abs(c)
    return F.when(c.isNull(), F.lit(None)).when(
        s.contains("E") & (mag >= 1e-4) & (mag < 1e16), plain
    ).otherwise(s)


def timestamp_text(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.S`` with as many fraction digits as needed, at least one."""
    frac = F.regexp_replace(F.date_format(c, "SSSSSS"), "0+$", "")
    return F.concat(
        F.date_format(c, "yyyy-MM-dd HH:mm:ss"), F.lit("."), F.when(frac == "", F.lit("0")).otherwise(frac)
    )


def field_text(df: DataFrame, name: str) -> Column:
    dt = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        text = double_text(c)
    elif isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        text = timestamp_text(c)
    elif isinstance(dt, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_TEXT))


def to_raw_lines(df: DataFrame) -> DataFrame:
    """One headerless, unquoted, comma-joined line per row; NULL as ``\\N``."""
    return df.select(F.concat_ws(",", *[field_text(df, c) for c in df.columns]).alias("line"))


def export_raw_text(df: DataFrame, path: str) -> None:
    """Write the raw-extract line format as a text folder, replacing it."""
    to_raw_lines(df).write.mode("overwrite").text(path)


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The text files in ``path/extract_date=D/`` folders, one row per line: source_file, extract_date, value.

    A line's place in its file is not known, so ``line_no`` is NULL.
    """
    lines = spark.read.schema("value string, extract_date date").option("lineSep", "\n").text(path)
    return lines.select(F.col("_metadata.file_path").alias("source_file"), F.lit(None).cast("bigint").alias("line_no"), "extract_date", "value")


# ---------------------------------------------------------------- JSON


def export_json_lines(df: DataFrame, path: str) -> None:
    """JSON-lines folder with NULL fields written as null, replacing ``path``."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def json_records(df: DataFrame, fields: list[tuple[str, str]]) -> Column:
    """A JSON object per row with the given (json name, column) fields in order; NULL kept."""
    return F.to_json(F.struct(*[F.col(c).alias(j) for j, c in fields]), {"ignoreNullFields": "false"})


# ---------------------------------------------------------------- JDBC


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                    num_partitions: int = 1) -> DataFrame:
    """Read a whole table, optionally split into ranges of a numeric column across tasks."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None, writers: int = 8) -> None:
    """Replace a database table over at most ``writers`` connections; the rows are computed at full width first."""
    df.repartition(writers).write.jdbc(url, table, mode="overwrite", properties=dict(properties or {}))


def _column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None):
    """(min, max) of a numeric column, computed by the database in a one-row query."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties or {})).first()
    return row["lo"], row["hi"]


def import_jdbc_tables(spark: SparkSession, url: str, tables: list[str], base: str,
                       properties: dict | None = None, split_columns: dict[str, str] | None = None,
                       num_partitions: int = 64) -> DataFrame:
    """Copy each whole table to ``base/NAME`` as raw extract text; report success per table.

    Tables named in ``split_columns`` are read in ``num_partitions`` parallel
    range queries over that numeric column (bounds from one MIN/MAX query;
    rows outside them still land in the first or last range, so nothing is
    lost).  Other tables are read in one query.  A missing or failing table
    is reported with ``ok`` false and the remaining tables still run.  The
    report is a handful of rows, one per requested table.
    """
    results = []
    for name in tables:
        try:
            column = (split_columns or {}).get(name)
            if column:
                lo, hi = _column_bounds(spark, url, name, column, properties)
                df = (read_jdbc_table(spark, url, name, properties, column, int(lo), int(hi), num_partitions)
                      if lo is not None else read_jdbc_table(spark, url, name, properties))
            else:
                df = read_jdbc_table(spark, url, name, properties)
            export_raw_text(df, f"{base.rstrip('/')}/{name}")
            results.append((name, True))
        except Exception as exc:
            log.warning("copy of table %s failed: %s", name, exc)
            results.append((name, False))
    return spark.createDataFrame(results, "table_name string, ok boolean")
