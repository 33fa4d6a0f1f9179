"""Canonical schemas, header names and field names."""

from pyspark.sql import types as T

STATION_COLUMNS = [
    "station_name",
    "address",
    "latitude",
    "longitude",
    "capacity_kw",
    "total_chargers",
    "slow_chargers",
    "fast_chargers",
    "outlet_chargers",
]
DAILY_COLUMNS = ["charge_date", "station_name", "charger_type", "energy_kwh"]
LOG_COLUMNS = ["station_name", "start_time", "end_time", "energy_kwh"]

STATIONS = T.StructType(
    [
        T.StructField("station_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("capacity_kw", T.DoubleType()),
        T.StructField("total_chargers", T.IntegerType()),
        T.StructField("slow_chargers", T.IntegerType()),
        T.StructField("fast_chargers", T.IntegerType()),
        T.StructField("outlet_chargers", T.IntegerType()),
    ]
)
DAILY = T.StructType(
    [
        T.StructField("charge_date", T.DateType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("charger_type", T.StringType()),
        T.StructField("energy_kwh", T.DoubleType()),
    ]
)
LOGS = T.StructType(
    [
        T.StructField("station_name", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("energy_kwh", T.DoubleType()),
    ]
)
RAW_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

TABLE_SCHEMAS = {"charge_stations": STATIONS, "daily_charges": DAILY, "charge_logs": LOGS}

# Korean source headers of the three staged tables, in column order.
STATION_HEADERS = ["충전소명", "주소", "위도", "경도", "충전소 용량(kW)", "전체", "완속", "급속", "콘센트"]
DAILY_HEADERS = ["날짜", "충전소명", "충전기 유형", "충전량(kWh)"]
LOG_HEADERS = ["충전소명", "충전시작시간", "충전종료시간", "충전량(kW)"]

HEADER_MAPS = {
    "charge_stations": dict(zip(STATION_HEADERS, STATION_COLUMNS)),
    "daily_charges": dict(zip(DAILY_HEADERS, DAILY_COLUMNS)),
    "charge_logs": dict(zip(LOG_HEADERS, LOG_COLUMNS)),
}
# The log's source header says kW although the readings are kWh.
LEGACY_RENAMES = {"energy_kw": "energy_kwh"}

# Charger type values as stored by the usage sources.
FAST = "급속"
SLOW = "완속"

# Folder names of the raw text zone, per staged table.
RAW_FOLDERS = {
    "charge_stations": "ev_charging_stations",
    "daily_charges": "ev_charging_sessions",
    "charge_logs": "ev_charging_times",
}

# Report names and their JSON field names, in output order.
REPORT_FIELDS = {
    "by-gu": [("gu", "gu"), ("stationCount", "station_count"), ("totalKwh", "total_kwh"),
              ("avgKwhPerStation", "avg_kwh_per_station")],
    "by-hour": [("hour", "hour"), ("totalKwh", "total_kwh")],
    "by-hour-type": [("hour", "hour"), ("chargerType", "charger_type"), ("sessionCount", "total_sessions")],
    "by-charger-type": [("chargerType", "charger_type"), ("totalEnergy", "total_energy"),
                        ("totalSessions", "total_sessions")],
    "by-charger-type-gu": [("gu", "gu"), ("chargerType", "charger_type"), ("totalKwh", "total_kwh")],
    "map-stations": [("stationName", "station_name"), ("gu", "gu"), ("latitude", "latitude"),
                     ("longitude", "longitude"), ("capacityKw", "capacity_kw"),
                     ("totalChargers", "total_chargers")],
}
