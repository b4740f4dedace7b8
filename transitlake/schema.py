"""Column names and table schemas of the three layers."""

from __future__ import annotations

from pyspark.sql import types as T

VEHICLE = "id_veiculo"
FIX_TIME = "timestamp_posicao"
LAT = "latitude"
LON = "longitude"
SPEED = "velocidade"
HEADING = "direcao"
LINE = "id_linha"
LINE_NAME = "nome_linha"
INGEST_TIME = "data_ingestao"
INGEST_DATE = "ingest_date"
RECORD_ID = "record_id"
FIX_DAY = "data_posicao"
STATUS = "status"

FIX_KEY = (VEHICLE, FIX_TIME)

# The eight fields a feed record carries besides its own id, in feed order.
PAYLOAD_FIELDS = (VEHICLE, FIX_TIME, LAT, LON, SPEED, HEADING, LINE, LINE_NAME)
NUMERIC_FIELDS = (LAT, LON, SPEED, HEADING)
TEXT_FIELDS = (VEHICLE, LINE, LINE_NAME)

BRONZE_SCHEMA = T.StructType(
    [T.StructField(RECORD_ID, T.LongType())]
    + [T.StructField(f, T.StringType()) for f in PAYLOAD_FIELDS]
    + [
        T.StructField(INGEST_TIME, T.TimestampType()),
        T.StructField(INGEST_DATE, T.DateType()),
    ]
)

_TYPED_PAYLOAD = [
    T.StructField(VEHICLE, T.StringType()),
    T.StructField(FIX_TIME, T.TimestampType()),
    T.StructField(LAT, T.DoubleType()),
    T.StructField(LON, T.DoubleType()),
    T.StructField(SPEED, T.DoubleType()),
    T.StructField(HEADING, T.DoubleType()),
    T.StructField(LINE, T.StringType()),
    T.StructField(LINE_NAME, T.StringType()),
]

# Bronze after the fixed nine-field types; the reject tables keep this shape.
TYPED_SCHEMA = T.StructType(
    [T.StructField(RECORD_ID, T.LongType())]
    + _TYPED_PAYLOAD
    + [
        T.StructField(INGEST_TIME, T.TimestampType()),
        T.StructField(INGEST_DATE, T.DateType()),
    ]
)

SILVER_SCHEMA = T.StructType(
    [T.StructField(RECORD_ID, T.LongType())]
    + _TYPED_PAYLOAD
    + [
        T.StructField(INGEST_TIME, T.TimestampType()),
        T.StructField(FIX_DAY, T.StringType()),
    ]
)

TYPED_COLUMNS = tuple(f.name for f in TYPED_SCHEMA.fields)
SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)
BRONZE_COLUMNS = tuple(f.name for f in BRONZE_SCHEMA.fields)

# Status names of the ordered Silver rules, in rule order.
MISSING_FIELD = "missing_field"
OFF_GRID = "off_grid"
SPEED_OUTLIER = "speed_outlier"
MISSING_SPEED = "missing_speed"
SUPERSEDED = "superseded"
SILVER = "silver"
STATUSES = (MISSING_FIELD, OFF_GRID, SPEED_OUTLIER, MISSING_SPEED, SUPERSEDED, SILVER)
