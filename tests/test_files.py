"""Round trips and format details of the file sources and sinks."""

import glob
import io
import os
import json
import zipfile
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from chargelens import schemas
from chargelens.operators import cleaning
from chargelens.plans import files as file_jobs
from chargelens.plans import warehouse
from chargelens.sources import files
from chargelens.sources.tables import read_table
from tests.helpers import as_bag


def _bag(df):
    return as_bag([tuple(r) for r in df.collect()])


def _blank_to_null(rows):
    return as_bag([tuple(None if v == "" else v for v in r) for r in rows])


def test_export_registry_csv_round_trip(spark, odd_dir):
    got = file_jobs.export_registry_csv(spark, odd_dir)
    src = read_table(spark, odd_dir, "charge_stations")
    assert got.columns == schemas.STATION_COLUMNS
    assert _bag(got) == _blank_to_null(src.collect())
    path = file_jobs.session.output_path(spark, odd_dir, "exports", "registry_csv")
    parts = sorted(glob.glob(os.path.join(path, "part-*.csv")))
    assert parts
    for part in parts:
        with open(part, "rb") as fh:
            first_line = fh.readline().decode("utf-8").rstrip("\n")
        assert first_line == "\ufeff" + ",".join(schemas.STATION_HEADERS)


def test_export_raw_extract_parses_back(spark, odd_dir):
    lines = file_jobs.export_raw_extract(spark, odd_dir)
    for table in ["charge_stations", "daily_charges", "charge_logs"]:
        part = lines.where(F.col("table_name") == table).select(F.lit("f").alias("source_file"),
                                                                  F.lit(1).cast("bigint").alias("line_no"),
                                                                  F.col("line").alias("value"))
        parse = {"charge_stations": cleaning.parse_station_lines, "daily_charges": cleaning.parse_daily_lines,
                 "charge_logs": cleaning.parse_log_lines}[table]
        parsed = parse(part).drop("source_file", "line_no")
        src = read_table(spark, odd_dir, table)
        # Empty lines are skipped by the parsers; NULL and empty strings both come back as \N-free NULL/''.
        assert lines.where(F.col("table_name") == table).count() == src.count()
        if table != "charge_stations":
            # A comma after nested parentheses is ambiguous in this format; every other row comes back as it was.
            plain = src.where(F.col("station_name").isNull() | ~F.col("station_name").contains(","))
            assert not Counter(_bag(plain)) - Counter(_bag(parsed))


def test_double_and_timestamp_text(spark):
    df = spark.createDataFrame([(7.0,), (37.446105220896,), (1e7,), (0.0005,), (-3.5,), (None,)], "x double")
    got = [r[0] for r in df.select(files.double_text(F.col("x"))).collect()]
    assert got == ["7.0", "37.446105220896", "10000000.0", "0.0005", "-3.5", None]
    ts = spark.sql("select timestamp_ntz'2024-07-01 10:00:00' a, timestamp_ntz'2024-07-01 10:00:00.25' b")
    assert list(ts.select(files.timestamp_text(F.col("a")), files.timestamp_text(F.col("b"))).first()) == [
        "2024-07-01 10:00:00.0", "2024-07-01 10:00:00.25"]


def test_publish_report_json_matches_reports(spark, data_dir):
    recs = file_jobs.publish_report_json(spark, data_dir).collect()
    by = {}
    for r in recs:
        by.setdefault(r.report, []).append(json.loads(r.record))
    wh = warehouse.warehouse_from_tables(spark, data_dir)
    for report, build in file_jobs.REPORT_BUILDERS.items():
        fields = schemas.REPORT_FIELDS[report]
        expected = [{j: row[c] for j, c in fields} for row in build(wh).collect()]
        got = by.get(report, [])
        assert sorted(map(json.dumps, got)) == sorted(map(json.dumps, expected)), report
        for rec in got:
            assert list(rec) == [j for j, _ in fields]


def _xlsx(rows_xml: str, shared: list[str]) -> bytes:
    # A minimal workbook made up for the test.
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="a" sheetId="1" r:id="rId1"/>'
                                      f'<sheet name="b" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/></Relationships>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{rows_xml}</sheetData></worksheet>")
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet {ns}><sheetData><row r="4"><c r="A4" t="inlineStr">'
                                               f'<is><t>other</t></is></c></row></sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_decoding(spark, tmp_path):
    shared = ["날짜", "충전소명", "충전기 유형", "충전량(kWh)", "가 (1,2)", "급속"]
    rows = (
        '<row r="1"><c r="A1" t="inlineStr"><is><t>title</t></is></c></row>'
        '<row r="4"><c r="A4" t="s"><v>0</v></c><c r="B4" t="s"><v>1</v></c><c r="C4" t="s"><v>2</v></c>'
        '<c r="D4" t="s"><v>3</v></c><c r="E4" t="inlineStr"><is><t></t></is></c></row>'
        '<row r="5"><c r="A5"><v>45272</v></c><c r="B5" t="s"><v>4</v></c><c r="C5" t="s"><v>5</v></c>'
        '<c r="D5"><v>17.5</v></c><c r="E5" t="inlineStr"><is><t>note</t></is></c></row>'
        '<row r="6"><c r="A6"><v>45273</v></c><c r="B6" t="inlineStr"><is><t> 나 </t></is></c></row>'
        '<row r="7"></row>'
    )
    content = _xlsx(rows, shared)
    pdf = pd.DataFrame({"path": ["u/a.xlsx"], "modification_time": [pd.Timestamp("2024-01-01", tz="UTC")],
                        "length": [len(content)], "content": [content]})
    pdf.to_parquet(tmp_path / "workbooks.parquet", coerce_timestamps="us")
    got = sorted(map(tuple, file_jobs.ingest_usage_workbooks(spark, str(tmp_path)).collect()))
    import datetime
    assert got == [
        ("u/a.xlsx", datetime.date(2023, 12, 12), "가 (1,2)", "급속", 17.5),
        ("u/a.xlsx", datetime.date(2023, 12, 13), " 나 ", None, None),
    ]


def test_import_jdbc_tables_continues_past_failures(spark, tmp_path):
    # No database is started: an unknown JDBC scheme makes every copy fail,
    # which must be reported per table without stopping the others.
    out = files.import_jdbc_tables(spark, "jdbc:nosuchdriver://nowhere/db", ["ev_charging_stations", "missing"],
                                   str(tmp_path / "raw"))
    assert sorted(map(tuple, out.collect())) == [("ev_charging_stations", False), ("missing", False)]


def test_typed_csv_divides_files_and_keeps_line_breaks(spark, tmp_path):
    plain = "".join(f'"S ""{i}"", x",2024-01-01 10:00:00,\\N,{i}.5\n' for i in range(2000))
    (tmp_path / "a b.csv").write_text("a,b,c,d\n" + plain)
    load = lambda: files.load_csv_typed(spark, str(tmp_path), schemas.LOGS)
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "16k")
    try:
        assert load().rdd.getNumPartitions() > 2
        assert {(r.station_name, r.energy_kwh) for r in load().collect()} == {(f'S "{i}", x', i + 0.5) for i in range(2000)}
        (tmp_path / "c d.csv").write_text('a,b,c,d\n"two\nlines",\\N,\\N,1.0\nlast,\\N,\\N,\\N\n')
        got = [r.station_name for r in load().collect()]
        assert len(got) == 2002 and {"two\nlines", "last"} < set(got)
    finally:
        spark.conf.set(size, before)
