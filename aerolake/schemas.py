"""Declared schemas of every dataset, so no job infers types from data.

Inference drifts with the data (whole numbers become integers, an all-null
field becomes a string, an empty feed has no columns), so each layer is read
and written with the types below.
"""

from pyspark.sql import types as T

S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


AIR_CURRENT_UNITS = _struct(("time", S), ("interval", S), ("pm10", S), ("pm2_5", S))
AIR_CURRENT = _struct(("time", S), ("interval", I), ("pm10", D), ("pm2_5", D))
WEATHER_CURRENT_WEATHER = _struct(("time", S), ("interval", I), ("temperature", D),
                                  ("windspeed", D), ("winddirection", I), ("is_day", I),
                                  ("weathercode", I))
WEATHER_CURRENT = _struct(("time", S), ("interval", I), ("precipitation", D), ("rain", D))

_SERVICE_FIELDS = (("latitude", D), ("longitude", D), ("generationtime_ms", D),
                   ("utc_offset_seconds", I), ("timezone", S),
                   ("timezone_abbreviation", S), ("elevation", D))

AIR_RAW = _struct(("ds", T.DateType()), ("city_name", S), *_SERVICE_FIELDS,
                  ("current_units", AIR_CURRENT_UNITS), ("current", AIR_CURRENT))

WEATHER_RAW = _struct(("ds", T.DateType()), ("city_name", S), *_SERVICE_FIELDS,
                      ("current_weather", WEATHER_CURRENT_WEATHER),
                      ("current", WEATHER_CURRENT))

LOCATIONS = _struct(("loc_id", L), ("name", S), ("lat", D), ("lon", D), ("country", S))

FEEDS = _struct(("feed", S), ("endpoint", S), ("params", S))

FETCHES = _struct(("fetch_id", L), ("feed", S), ("loc_id", L), ("name", S),
                  ("ds", T.DateType()), ("fetched_at", T.TimestampType()),
                  ("status", I), ("body", S))

FORMATTED_AIR = _struct(("ds", T.DateType()), ("city_name", S), ("latitude", D),
                        ("longitude", D), ("value", D), ("pm10", D),
                        ("timestamp_utc", T.TimestampType()))

FORMATTED_WEATHER = _struct(("ds", T.DateType()), ("city_name", S), ("temperature", D),
                            ("windspeed", D), ("weather_time", S))

COMBINED = _struct(("ds", T.DateType()), ("city_name", S), ("latitude", D), ("longitude", D),
                   ("value", D), ("pm10", D), ("timestamp_utc", T.TimestampType()),
                   ("temperature", D), ("windspeed", D), ("weather_time", S),
                   ("prediction", D))

JOINED = T.StructType([f for f in COMBINED.fields if f.name != "prediction"])

# Columns of the combined (scored) layer in their published order.
COMBINED_COLUMNS = [f.name for f in COMBINED.fields]
JOINED_COLUMNS = COMBINED_COLUMNS[:-1]
AIR_COLUMNS = [f.name for f in FORMATTED_AIR.fields]
WEATHER_COLUMNS = [f.name for f in FORMATTED_WEATHER.fields]

TABLE_SCHEMAS = {
    "air_raw": AIR_RAW,
    "weather_raw": WEATHER_RAW,
    "locations": LOCATIONS,
    "feeds": FEEDS,
    "fetches": FETCHES,
}
