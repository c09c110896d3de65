"""A hand-worked set of seven trips covering each cleaning rule (rows invented for the tests)."""

import datetime as dt

from tripyard.schemas import RAW_COLUMNS

HEADER = ",".join(RAW_COLUMNS)
FILE = "202401-tripdata-00000.csv"

# ride_id, rideable_type, started_at, ended_at, start name, start id, end name, end id,
# start lat, start lng, end lat, end lng, member_casual
TRIPS = [
    ("r1", "classic_bike", "2024-01-07 08:00:00", "2024-01-07 08:10:00", "Alpha", "100.0", "Beta", "200",
     40.7, -74.0, 40.710037, -74.01, "member"),
    ("r2", "electric_bike", "2024-01-07 09:00:00", "2024-01-07 09:20:00", None, None, None, "200",
     40.7, -74.0, 40.710037, -74.01, "casual"),
    ("r3", "docked_bike", "2024-01-07 10:00:00", "2024-01-07 10:05:00", "Alpha", "100", None, None,
     40.7, -74.0, None, None, "casual"),
    ("r4", "classic_bike", "2024-01-08 07:00:00.900", "2024-01-08 07:01:00.100", "Beta", "200_", "Gamma", "300",
     40.710037, -74.01, 40.72, -74.02, "member"),
    ("r5", "classic_bike", "2024-01-08 08:00:00", "2024-01-08 08:00:59", "Beta", None, None, None,
     40.8, -73.8, 40.72, -74.02, "member"),
    ("r6", "electric_bike", "2024-01-08 17:00:00", "2024-01-09 17:00:00", None, None, "Beta", "201",
     40.9, -73.9, 40.710037, -74.01, "casual"),
    ("r7", "classic_bike", "2024-01-09 23:00:00", "2024-01-10 23:00:01", "Delta", "400", "Alpha", "100",
     40.72, -74.02, 40.7, -74.0, "member"),
]

TRIP_RECORDS_SCHEMA = (
    "ride_id string, rideable_type string, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "start_station_name string, start_station_id string, end_station_name string, end_station_id string, "
    "start_lat double, start_lng double, end_lat double, end_lng double, member_casual string, "
    "source_file string, line_no bigint"
)
LANDING_SCHEMA = "file_path string, file_name string, size_bytes bigint, modified_at timestamp_ntz, header string"


def trip_records(spark, trips=TRIPS, file=FILE):
    rows = []
    for i, t in enumerate(trips):
        t = list(t)
        t[2] = dt.datetime.fromisoformat(t[2]) if t[2] else None
        t[3] = dt.datetime.fromisoformat(t[3]) if t[3] else None
        rows.append(tuple(t) + (file, i + 2))
    return spark.createDataFrame(rows, TRIP_RECORDS_SCHEMA)


def landing_files(spark, files=((FILE, HEADER, 1000),)):
    when = dt.datetime(2024, 2, 1, 12, 0, 0)
    return spark.createDataFrame([(p, p.split("/")[-1], size, when, h) for p, h, size in files], LANDING_SCHEMA)
