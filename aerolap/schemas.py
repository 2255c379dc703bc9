"""Column names and schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The 31 columns of the monthly on-time files, in file order.
FLIGHT_COLUMNS = [
    "YEAR", "MONTH", "DAY_OF_MONTH", "DAY_OF_WEEK", "OP_UNIQUE_CARRIER",
    "ORIGIN_AIRPORT_ID", "ORIGIN_CITY_MARKET_ID", "ORIGIN", "ORIGIN_CITY_NAME",
    "ORIGIN_STATE_ABR", "ORIGIN_STATE_NM", "DEST_AIRPORT_ID", "DEST_CITY_MARKET_ID",
    "DEST", "DEST_CITY_NAME", "DEST_STATE_ABR", "DEST_STATE_NM", "CRS_DEP_TIME",
    "DEP_TIME", "DEP_DELAY", "CRS_ARR_TIME", "ARR_TIME", "ARR_DELAY", "CANCELLED",
    "CANCELLATION_CODE", "DIVERTED", "CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY",
    "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY",
]

STRING_COLUMNS = {
    "OP_UNIQUE_CARRIER", "ORIGIN", "ORIGIN_CITY_NAME", "ORIGIN_STATE_ABR",
    "ORIGIN_STATE_NM", "DEST", "DEST_CITY_NAME", "DEST_STATE_ABR", "DEST_STATE_NM",
    "CANCELLATION_CODE",
}

# Whole-number identifiers and date parts (BIGINT in the raw Parquet copy).
KEY_COLUMNS = [
    "YEAR", "MONTH", "DAY_OF_MONTH", "DAY_OF_WEEK", "ORIGIN_AIRPORT_ID",
    "ORIGIN_CITY_MARKET_ID", "DEST_AIRPORT_ID", "DEST_CITY_MARKET_ID",
]

# Clock, delay and flag readings (DOUBLE holding whole numbers in the raw copy).
MEASURE_COLUMNS = [
    c for c in FLIGHT_COLUMNS if c not in STRING_COLUMNS and c not in KEY_COLUMNS
]

CLOCK_COLUMNS = ["CRS_DEP_TIME", "DEP_TIME", "CRS_ARR_TIME", "ARR_TIME"]

CAUSE_COLUMNS = [
    ("carrier", "CARRIER_DELAY"),
    ("weather", "WEATHER_DELAY"),
    ("nas", "NAS_DELAY"),
    ("security", "SECURITY_DELAY"),
    ("late_aircraft", "LATE_AIRCRAFT_DELAY"),
]

# The 13 columns of the analysis table every report starts from.
ANALYSIS_COLUMNS = [
    "YEAR", "MONTH", "DAY_OF_MONTH", "DAY_OF_WEEK", "OP_UNIQUE_CARRIER", "ORIGIN",
    "DEST", "DEP_TIME", "ARR_TIME", "DEP_DELAY", "ARR_DELAY", "CANCELLED", "DIVERTED",
]

# Declared types of the analysis table: integers except the two delays.
ANALYSIS_SCHEMA = T.StructType(
    [
        T.StructField(c, T.StringType() if c in STRING_COLUMNS
                      else T.DoubleType() if c in ("DEP_DELAY", "ARR_DELAY")
                      else T.IntegerType())
        for c in ANALYSIS_COLUMNS
    ]
)

# Raw flight records as first copied to Parquet.
RAW_FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField(c, T.StringType() if c in STRING_COLUMNS
                      else T.LongType() if c in KEY_COLUMNS else T.DoubleType())
        for c in FLIGHT_COLUMNS
    ]
)

# Flights with stable integer types, as written by the Parquet conversion and
# produced by the CSV ingestion.
TYPED_FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField(c, T.StringType() if c in STRING_COLUMNS else T.IntegerType())
        for c in FLIGHT_COLUMNS
    ]
)

# Every CSV field read as text; types are applied after validation.
TEXT_FLIGHT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in FLIGHT_COLUMNS])

# The header line of a delivered file.
CSV_HEADER = ",".join(FLIGHT_COLUMNS)

# Analysis window of the punctuality reports.
FIRST_ANALYSIS_YEAR = 2011
LAST_ANALYSIS_YEAR = 2021

FLIGHT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
