"""Export and import jobs: CSV, raw text, JSON reports and workbooks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelens import schemas, session
from chargelens.operators import cleaning, history, reports
from chargelens.operators import warehouse as wh_ops
from chargelens.plans.warehouse import publish_warehouse, warehouse_from_tables
from chargelens.sources import files, workbooks
from chargelens.sources.parquet_tables import read_published, replace_table
from chargelens.sources.tables import load_inputs, read_table

log = logging.getLogger(__name__)


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a registry CSV with Korean headers back into the canonical typed table."""
    raw = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", "")
        .csv(path)
    )
    raw = raw.toDF(*[c.lstrip(files.BOM) for c in raw.columns])
    named = cleaning.normalize_headers(raw, "charge_stations")
    return files.empty_strings_to_null(
        named.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schemas.STATIONS.fields])
    )


def export_registry_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the registry as BOM-prefixed CSV with Korean headers, then read it back."""
    path = session.output_path(spark, data_dir, "exports", "registry_csv")
    files.export_csv(read_table(spark, data_dir, "charge_stations"), path, schemas.STATION_HEADERS)
    return read_registry_csv(spark, path)


def load_registry_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Registry CSV with inferred types, Korean headers renamed to canonical names."""
    return cleaning.normalize_headers(files.load_csv_inferred(spark, path), "charge_stations")


def load_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """Charge-log CSV with a header, typed by position, ``\\N`` as NULL, zone-less timestamps."""
    return files.load_csv_typed(spark, path, schemas.LOGS)


def export_raw_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the three staged tables to raw text folders and return their lines.

    Each table is written on its own; a failure is logged and recorded in the
    status table without stopping the others.
    """
    base = session.output_path(spark, data_dir, "raw_export")
    status = []
    out = None
    for table, folder in schemas.RAW_FOLDERS.items():
        path = f"{base}/{folder}"
        try:
            files.export_raw_text(read_table(spark, data_dir, table), path)
            ok = True
        except Exception as exc:
            log.warning("export of %s failed: %s", table, exc)
            ok = False
        status.append((table, ok))
        if ok:
            lines = spark.read.text(path).select(F.lit(table).alias("table_name"), F.col("value").alias("line"))
            out = lines if out is None else out.unionByName(lines)
    spark.createDataFrame(status, "table_name string, ok boolean").coalesce(1).write.mode("overwrite").parquet(
        f"{base}/_status"
    )
    if out is None:
        return spark.createDataFrame([], "table_name string, line string")
    return out


REPORT_BUILDERS = {
    "by-gu": reports.stats_by_district,
    "by-hour": reports.stats_by_hour,
    "by-hour-type": reports.stats_by_hour_type,
    "by-charger-type": reports.stats_by_charger_type,
    "by-charger-type-gu": reports.stats_by_district_type,
    "map-stations": reports.station_map,
}


def publish_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each standard report as a JSON-lines folder with camelCase fields; return all records."""
    # The six tables are built once into a run folder; every report reads them from there.
    scratch = session.run_path(spark, "warehouse")
    wh = wh_ops.Warehouse(**publish_warehouse(spark, warehouse_from_tables(spark, data_dir), scratch))
    base = session.output_path(spark, data_dir, "reports_json")
    out = None
    for report, build in REPORT_BUILDERS.items():
        fields = schemas.REPORT_FIELDS[report]
        df = build(wh).select(*[F.col(c).alias(j) for j, c in fields])
        path = f"{base}/{report}"
        files.export_json_lines(df, path)
        written = spark.read.schema(df.schema).json(path)
        rec = written.select(F.lit(report).alias("report"), files.json_records(written, [(j, j) for j, _ in fields]).alias("record"))
        out = rec if out is None else out.unionByName(rec)
    session.remove_run_path(spark, scratch)
    return out


def ingest_usage_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode uploaded workbooks into daily summaries and export them as BOM-prefixed CSV."""
    uploads = read_table(spark, data_dir, "workbooks")
    rows = workbooks.daily_rows(uploads)
    staged = session.output_path(spark, data_dir, "uploads", "daily_from_workbooks")
    replace_table(rows, staged)
    typed = read_published(spark, staged)
    files.export_csv(typed.drop("source_path"), session.output_path(spark, data_dir, "uploads", "daily_from_workbooks_csv"))
    return typed


def backfill_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the days that only uploaded workbooks have to the daily fact; return the whole history by month."""
    inp = load_inputs(spark, data_dir)
    uploaded = workbooks.daily_rows(read_table(spark, data_dir, "workbooks"))
    path = session.output_path(spark, data_dir, "daily_history")
    replace_table(history.extended_daily_fact(inp.daily, uploaded, inp.stations), path)
    return history.monthly_history(read_published(spark, path), wh_ops.dim_stations(inp.stations))
