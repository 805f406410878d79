"""Weather observation schemas and constants for commonly used column names.

The nested API response schema is the single source of truth for the fields. The message schema, the
table DDL and the column list in the LLM prompt are all derived from it.
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from skyledger.operators.flatten import flat_schema

STRING = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
BIGINT = LongType()


def struct_of(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Schema of the API response. Field order determines the table's column order.
DOCUMENT_SCHEMA = struct_of(
    location=struct_of(
        name=STRING,
        region=STRING,
        country=STRING,
        lat=DOUBLE,
        lon=DOUBLE,
        tz_id=STRING,
        localtime_epoch=BIGINT,
        localtime=STRING,
    ),
    current=struct_of(
        last_updated_epoch=BIGINT,
        last_updated=STRING,
        temp_c=DOUBLE,
        temp_f=DOUBLE,
        is_day=INT,
        condition=struct_of(text=STRING, icon=STRING, code=INT),
        wind_mph=DOUBLE,
        wind_kph=DOUBLE,
        wind_degree=INT,
        wind_dir=STRING,
        pressure_mb=DOUBLE,
        pressure_in=DOUBLE,
        precip_mm=DOUBLE,
        precip_in=DOUBLE,
        humidity=INT,
        cloud=INT,
        feelslike_c=DOUBLE,
        feelslike_f=DOUBLE,
        windchill_c=DOUBLE,
        windchill_f=DOUBLE,
        heatindex_c=DOUBLE,
        heatindex_f=DOUBLE,
        dewpoint_c=DOUBLE,
        dewpoint_f=DOUBLE,
        vis_km=DOUBLE,
        vis_miles=DOUBLE,
        uv=DOUBLE,
        gust_mph=DOUBLE,
        gust_kph=DOUBLE,
        air_quality=struct_of(
            co=DOUBLE,
            no2=DOUBLE,
            o3=DOUBLE,
            so2=DOUBLE,
            pm2_5=DOUBLE,
            pm10=DOUBLE,
            us_epa_index=INT,
            gb_defra_index=INT,
        ),
    ),
)

NAME = "location_name"
REGION = "location_region"
COUNTRY = "location_country"
LAT = "location_lat"
LON = "location_lon"
TIME_ZONE = "location_tz_id"
POLL_EPOCH = "location_localtime_epoch"
EPOCH = "current_last_updated_epoch"
TEMP = "current_temp_c"
CONDITION_TEXT = "current_condition_text"
WIND = "current_wind_kph"
WIND_DEGREE = "current_wind_degree"
GUST = "current_gust_kph"
PRESSURE = "current_pressure_mb"
PRECIP = "current_precip_mm"
HUMIDITY = "current_humidity"
CLOUD = "current_cloud"
FEELS_LIKE = "current_feelslike_c"
DEW_POINT = "current_dewpoint_c"
TIMESTAMP_COLUMN = "timestamp"

POLLUTANTS = {
    name: f"current_air_quality_{name}"
    for name in ("co", "no2", "o3", "so2", "pm2_5", "pm10")
}
PM25 = POLLUTANTS["pm2_5"]

# Place names are not unique across regions and countries, so the key needs all three columns.
PLACE_KEY = (NAME, REGION, COUNTRY)

# Composite key of an observation. The epoch comes first because Spark sorts fastest when the leading key resolves
# most comparisons.
OBSERVATION_KEY = (EPOCH, *PLACE_KEY)

WEATHER_SCHEMA = flat_schema(DOCUMENT_SCHEMA).add(TIMESTAMP_COLUMN, STRING)
WEATHER_COLUMNS = tuple(WEATHER_SCHEMA.names)

ENVELOPE_SCHEMA = struct_of(
    msg_offset=BIGINT,
    msg_partition=INT,
    topic=STRING,
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    record_time=TimestampType(),
    record_time_type=INT,
)

# Composite key of a message in the log.
POSITION_KEY = ("topic", "msg_partition", "msg_offset")


def weather_fields(*names: str) -> StructType:
    """Return a subset of the weather schema, for jobs that only need to parse a few fields."""
    return StructType([WEATHER_SCHEMA[name] for name in names])
