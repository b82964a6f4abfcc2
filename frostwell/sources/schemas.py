"""Declared schemas of the input tables and the written outputs.

Readers select these columns in this order, so a scan reads only what a job
uses and a job never depends on inferred types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 hourly measures of the vendor's site weather, in file order.
SITE_MEASURES = [
    "temp_f", "dewpt_f", "wet_bulb_f", "rh_pct", "sfc_press_mb", "wind_speed_mph",
    "wind_dir_deg", "cloud_cover_pct", "precip_prev_hour_in", "direct_normal_irrad",
    "downward_solar_rad", "diffuse_horiz_rad", "wind_chill_f", "apparent_temp_f",
    "heat_index_f", "snowfall_in", "mslp_mb", "wind_gusts_mph",
]

# Daily production measures of a well, in fact-table order.
PRODUCTION_MEASURES = ["oil", "gas", "water", "line_pressure", "tubing_pressure", "casing_pressure"]

# Field daily weather doubles, in file order (mean_temperature and
# precipitationin arrive as text and are typed separately).
FIELD_WEATHER_DOUBLES = [
    "max_temperature", "min_temperature", "max_dew_point", "meandew_point", "min_dewpoint",
    "max_humidity", "mean_humidity", "min_humidity", "max_sea_level_pressurein",
    "mean_sea_level_pressurein", "min_sea_level_pressurein", "max_wind_speedmph",
    "mean_wind_speedmph",
]

# Raw column names of the airport station export.
STATION_EXPORT_COLUMNS = [
    "STATION", "STATION_NAME", "ELEVATION", "LATITUDE", "LONGITUDE", "DATE", "REPORTTPYE",
    "HOURLYDRYBULBTEMPF", "HOURLYRelativeHumidity", "HOURLYWindSpeed",
    "DAILYMaximumDryBulbTemp", "DAILYMinimumDryBulbTemp", "DAILYAverageDryBulbTemp",
    "DAILYDeptFromNormalAverageTemp", "DAILYHeatingDegreeDays", "DAILYCoolingDegreeDays",
    "DAILYSunrise", "DAILYSunset", "DAILYWeather", "DAILYPrecip", "DAILYSnowfall",
    "DAILYAverageSeaLevelPressure", "DAILYPeakWindSpeed", "PeakWindDirection",
    "MonthlyMeanTemp", "MonthlyTotalPrecip",
]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


D, L, S = T.DoubleType(), T.LongType(), T.StringType()

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "well_header": _struct([
        ("well_key", L), ("well_id", L), ("well_name", S), ("api", S), ("business_unit", S),
        ("facility_key", L), ("latitude", D), ("longitude", D),
    ]),
    "facility": _struct([("facility_key", L), ("facility_name", S)]),
    "well_roster": _struct([("api", S), ("well_name", S), ("functioning_date", S)]),
    "well_daily": _struct(
        [("well_key", L), ("date", T.DateType())]
        + [(m, D) for m in PRODUCTION_MEASURES]
        + [("loaded_at", T.TimestampNTZType())]
    ),
    "site_weather": _struct(
        [("site", S), ("observed_at", T.TimestampNTZType())] + [(m, D) for m in SITE_MEASURES]
    ),
    "site_wells": _struct([("site", S), ("api", S)]),
    "station_export": _struct([(c, S) for c in STATION_EXPORT_COLUMNS]),
    "field_weather_daily": _struct(
        [("date", T.DateType()), ("max_temperature", D), ("mean_temperature", S)]
        + [(c, D) for c in FIELD_WEATHER_DOUBLES if c != "max_temperature"]
        + [("precipitationin", S)]
    ),
    "field_volumes": _struct([("volume_date", S), ("volume", D)]),
}

# The field feature table as written to and read back from its CSV folder.
FEATURE_TABLE_SCHEMA = _struct(
    [("date", T.DateType()), ("production", D), ("day_count", T.IntegerType())]
    + [(c, D) for c in FIELD_WEATHER_DOUBLES]
    + [("mean_temperature", T.IntegerType()), ("precipitationin", S),
       ("temp_trend", D), ("temp_diff", D), ("prod_diff", D)]
)

# Typed daily summaries of the station export.
STATION_DAILY_SCHEMA = _struct(
    [("date", T.DateType())]
    + [(c, D) for c in [
        "maximumdrybulbtemp", "minimumdrybulbtemp", "averagedrybulbtemp",
        "deptfromnormalaveragetemp", "heatingdegreedays", "coolingdegreedays", "precip",
        "snowfall", "peakwindspeed", "peakwinddirection",
    ]]
)

# Site weather with coordinates and paired well, as stored partitioned by site.
SITE_WEATHER_LINKED_SCHEMA = _struct(
    [("site", S), ("api", S), ("latitude", D), ("longitude", D),
     ("observed_at", T.TimestampNTZType())]
    + [(m, D) for m in SITE_MEASURES]
)
