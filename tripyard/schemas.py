"""Required columns and table schemas."""

from pyspark.sql import types as T

# The 13 column names every accepted trip file must carry, in their standard order.
RAW_COLUMNS = [
    "ride_id", "rideable_type", "started_at", "ended_at",
    "start_station_name", "start_station_id",
    "end_station_name", "end_station_id",
    "start_lat", "start_lng", "end_lat", "end_lng",
    "member_casual",
]

TEXT_COLUMNS = [
    "ride_id", "rideable_type", "start_station_name", "start_station_id",
    "end_station_name", "end_station_id", "member_casual",
]

RAW_SCHEMA = T.StructType([
    T.StructField("ride_id", T.StringType()),
    T.StructField("rideable_type", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("start_station_name", T.StringType()),
    T.StructField("start_station_id", T.StringType()),
    T.StructField("end_station_name", T.StringType()),
    T.StructField("end_station_id", T.StringType()),
    T.StructField("start_lat", T.DoubleType()),
    T.StructField("start_lng", T.DoubleType()),
    T.StructField("end_lat", T.DoubleType()),
    T.StructField("end_lng", T.DoubleType()),
    T.StructField("member_casual", T.StringType()),
])

# Lineage columns that identify a delivered row: its file and its line there.
LINEAGE_COLUMNS = ["source_file", "line_no"]

# Columns of the trip fact, in warehouse order.
FACT_COLUMNS = [
    "ride_id", "rideable_type_id", "member_type_id", "started_at", "ended_at",
    "start_station_id", "end_station_id",
]

FACT_SCHEMA = T.StructType([
    T.StructField("ride_id", T.StringType()),
    T.StructField("rideable_type_id", T.IntegerType()),
    T.StructField("member_type_id", T.IntegerType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("start_station_id", T.StringType()),
    T.StructField("end_station_id", T.StringType()),
])

STATION_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
])

MEMBERS_SCHEMA = T.StructType([
    T.StructField("member_casual", T.StringType()),
    T.StructField("member_type_id", T.IntegerType()),
])

RIDEABLE_SCHEMA = T.StructType([
    T.StructField("rideable_type", T.StringType()),
    T.StructField("ride_type_id", T.IntegerType()),
])

# Warehouse column limits: (table, column) -> maximum characters.
WAREHOUSE_TEXT_LIMITS = {
    ("trips", "ride_id"): 50,
    ("trips", "start_station_id"): 20,
    ("trips", "end_station_id"): 20,
    ("stations", "station_id"): 20,
    ("stations", "station_name"): 100,
    ("members", "member_casual"): 20,
    ("rideable", "rideable_type"): 20,
}

# Warehouse table definitions, in the order they are created.
WAREHOUSE_DDL = {
    "members": "member_casual VARCHAR(20), member_type_id INT",
    "rideable": "rideable_type VARCHAR(20), ride_type_id INT",
    "stations": ("station_id VARCHAR(20), station_name VARCHAR(100), "
                 "lat DECIMAL(7,4), lng DECIMAL(7,4)"),
    "trips": ("ride_id VARCHAR(50), rideable_type_id INT, member_type_id INT, "
              "started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, "
              "start_station_id VARCHAR(20), end_station_id VARCHAR(20)"),
}

UNKNOWN_STATION = "-1"
