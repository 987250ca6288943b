"""Declared schemas of the raw inputs and of the modelled tables.

Raw inputs are always read with these schemas (never inferred), so a type
change in the files shows up as a read error or a conversion reject instead of
silently shifting values.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "STRING": StringType(),
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "DOUBLE": DoubleType(),
    "DATE": DateType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
    "BOOLEAN": BooleanType(),
}


def _type(name: str) -> DataType:
    m = re.fullmatch(r"DECIMAL\((\d+),(\d+)\)", name)
    return DecimalType(int(m.group(1)), int(m.group(2))) if m else _TYPES[name]


def schema(columns: str) -> StructType:
    """A flat, all-nullable schema from ``"name TYPE, name TYPE, ..."``."""
    fields = []
    for item in re.split(r",\s*(?![^()]*\))", columns.strip()):
        name, typ = item.split()
        fields.append(StructField(name, _type(typ), True))
    return StructType(fields)

# Raw song catalogue records (one JSON object per line, usually one per file).
SONG_DATA = schema(
    "num_songs BIGINT, artist_id STRING, artist_latitude DOUBLE, artist_longitude DOUBLE, "
    "artist_location STRING, artist_name STRING, song_id STRING, title STRING, duration DOUBLE, "
    "year BIGINT, file_path STRING, line_no BIGINT"
)

# Raw listening-app events (JSON lines, many per hourly file).
LOG_EVENTS = schema(
    "artist STRING, auth STRING, firstName STRING, gender STRING, itemInSession BIGINT, "
    "lastName STRING, length DOUBLE, level STRING, location STRING, method STRING, page STRING, "
    "registration DOUBLE, sessionId BIGINT, song STRING, status BIGINT, ts BIGINT, "
    "userAgent STRING, userId STRING, file_path STRING"
)

# Raw arrival records (monthly record files; numbers arrive as doubles).
ARRIVALS = schema(
    "cicid DOUBLE, i94yr DOUBLE, i94mon DOUBLE, i94cit DOUBLE, i94res DOUBLE, i94port STRING, "
    "arrdate DOUBLE, i94mode DOUBLE, i94addr STRING, depdate DOUBLE, i94bir DOUBLE, "
    "i94visa DOUBLE, count DOUBLE, dtadfile STRING, visapost STRING, occup STRING, "
    "entdepa STRING, entdepd STRING, entdepu STRING, matflag STRING, biryear DOUBLE, "
    "dtaddto STRING, gender STRING, insnum STRING, airline STRING, admnum DOUBLE, "
    "fltno STRING, visatype STRING, source_file STRING"
)

# Raw monthly city temperatures (every field text).
TEMPERATURES = schema(
    "dt STRING, average_temperature STRING, average_temperature_uncertainty STRING, "
    "city STRING, country STRING, latitude STRING, longitude STRING"
)

# Raw city demographics by race and survey year (every field text).
DEMOGRAPHICS = schema(
    "city STRING, state STRING, median_age STRING, male_population STRING, "
    "female_population STRING, total_population STRING, number_of_veterans STRING, "
    "foreign_born STRING, average_household_size STRING, state_code STRING, race STRING, "
    "race_count STRING, survey_year STRING"
)

# The code-list description file, one row per line.
LABEL_LINES = schema("file_name STRING, line_no BIGINT, line STRING")

RAW_TABLES = {
    "song_data": SONG_DATA,
    "log_events": LOG_EVENTS,
    "arrivals": ARRIVALS,
    "temperatures": TEMPERATURES,
    "demographics": DEMOGRAPHICS,
    "label_lines": LABEL_LINES,
}

# Keyed music star (the row-at-a-time profile and the lake).
SONGPLAYS = schema(
    "songplay_id BIGINT, start_time TIMESTAMP_NTZ, user_id INT, level STRING, song_id STRING, "
    "artist_id STRING, session_id INT, location STRING, user_agent STRING"
)
USERS = schema(
    "user_id INT, first_name STRING, last_name STRING, gender STRING, level STRING"
)
SONGS = schema(
    "song_id STRING, title STRING, artist_id STRING, year INT, duration DOUBLE"
)
ARTISTS = schema(
    "artist_id STRING, name STRING, location STRING, latitude DOUBLE, longitude DOUBLE"
)
TIME = schema(
    "start_time TIMESTAMP_NTZ, hour INT, day INT, week INT, month INT, year INT, weekday STRING"
)

# Staging tables of the bulk-staged profile.
STAGING_EVENTS = schema(
    "artist STRING, auth STRING, firstName STRING, gender STRING, itemInSession INT, "
    "lastName STRING, length DECIMAL(18,0), level STRING, location STRING, method STRING, "
    "page STRING, registration STRING, sessionId INT, song STRING, status INT, "
    "ts TIMESTAMP_NTZ, userAgent STRING, userId INT"
)
STAGING_SONGS = schema(
    "num_songs INT, artist_id STRING, artist_latitude DECIMAL(18,0), "
    "artist_longitude DECIMAL(18,0), artist_location STRING, artist_name STRING, "
    "song_id STRING, title STRING, duration DECIMAL(18,0), year INT"
)
STAGING_TEMPERATURES = schema(
    "dt DATE, average_temperature DOUBLE, average_temperature_uncertainty DOUBLE, city STRING, "
    "country STRING, latitude STRING, longitude STRING"
)

# Arrivals lake.
F_IMMI = schema(
    "case_id BIGINT, cic_id BIGINT, year INT, month INT, city_code STRING, state_code STRING, "
    "arrival_date DATE, departure_date DATE, mode INT, visa_type_code INT"
)

MUSIC_KEYED_TABLES = {
    "songs": SONGS,
    "artists": ARTISTS,
    "users": USERS,
    "time": TIME,
    "songplays": SONGPLAYS,
}

# Declared keys of the keyed music tables.
MUSIC_KEYS = {
    "songs": "song_id",
    "artists": "artist_id",
    "users": "user_id",
    "time": "start_time",
    "songplays": "songplay_id",
}
