"""Edge cases of the column functions (all inputs made up for the test)."""

import datetime

from pyspark.sql import functions as F

from chargelens.functions import districts, keys, text


def test_district_rules(spark):
    rows = [
        ("대구 수성구 길 1",),
        ("서울　가온구　한울로 3",),      # full-width spaces
        ("  서울   누리구  샘물로 5  ",),  # leading, doubled and trailing spaces
        ("세종",),
        ("서울 바람로 입구 3",),
        ("",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "address string")
    got = [tuple(r) for r in df.select(districts.district_by_pattern("address"), districts.district_by_token("address")).collect()]
    assert got == [
        ("대구", "수성구"),
        ("가온구", "가온구"),
        ("누리구", "누리구"),
        ("", None),
        ("입구", "바람로"),
        ("", None),
        (None, None),
    ]


def test_number_and_time_parsing(spark):
    df = spark.createDataFrame(
        [("2.0",), ("abc",), ("",), (" 7 ",), ("-2.7",), ("N/A",), ("\\N",), ("1.5d",), ("99999999999",)], "v string")
    got = [tuple(r) for r in df.select(text.parse_decimal("v"), text.parse_count("v")).collect()]
    assert got == [(2.0, 2), (None, None), (None, None), (7.0, 7), (-2.7, -2), (None, None), (None, None),
                   (None, None), (99999999999.0, None)]
    ts = spark.createDataFrame([("2025-01-01 09:00:00.0",), ("2025-01-01 09:00:00",), ("2025-01-01T09:00:00",),
                                ("2025-02-30 09:00:00",), ("2025/01/01",), ("2025-01-01",)], "v string")
    got = [tuple(r) for r in ts.select(text.parse_timestamp("v"), text.parse_date("v")).collect()]
    t = datetime.datetime(2025, 1, 1, 9)
    assert got == [(t, None), (t, None), (None, None), (None, None), (None, None), (None, datetime.date(2025, 1, 1))]


def test_stable_ids(spark):
    df = spark.createDataFrame([("A",), ("A",), ("B",), (None,)], "v string")
    ids = [r[0] for r in df.select(keys.stable_id("v")).collect()]
    assert ids[0] == ids[1] and ids[0] != ids[2] and ids[3] == -1 and all(i >= 0 for i in ids[:3])
    d = spark.createDataFrame([(datetime.date(2024, 3, 15),), (None,)], "d date")
    assert [r[0] for r in d.select(keys.date_key("d")).collect()] == [20240315, -1]


def test_null_marker_keeps_other_text(spark):
    df = spark.createDataFrame([("\\N",), (" \\N",), ("x",)], "v string")
    assert [r[0] for r in df.select(text.null_marker(F.col("v"))).collect()] == [None, " \\N", "x"]
