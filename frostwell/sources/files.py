"""File and database scans for inputs that arrive as CSV exports or SQL tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frostwell.sources.schemas import SITE_MEASURES

# Vendor headers of the hourly site files, in file order, with the column
# each becomes.
VENDOR_HEADERS = {
    "Date and Time (GMT)": "observed_at",
    "Mean 2-m Temp (F)": "temp_f",
    "DewPt Temp (F)": "dewpt_f",
    "Wet Bulb Temp (F)": "wet_bulb_f",
    "RH %": "rh_pct",
    "Sfc Press (mb)": "sfc_press_mb",
    "10-m Wind Speed (mph)": "wind_speed_mph",
    "Wind Dir (deg)": "wind_dir_deg",
    "Cloud Coverage (%)": "cloud_cover_pct",
    "Prev Hour Precip (in)": "precip_prev_hour_in",
    "Direct Normal Irrad (W/m2)": "direct_normal_irrad",
    "Downward Solar Rad (W/m2)": "downward_solar_rad",
    "Diffuse Horiz Rad (W/m2)": "diffuse_horiz_rad",
    "Wind Chill (F)": "wind_chill_f",
    "Apparent Temp (F)": "apparent_temp_f",
    "Heat Index (F)": "heat_index_f",
    "Snowfall (in)": "snowfall_in",
    "MSLP (mb)": "mslp_mb",
    "Wind Gusts (mph)": "wind_gusts_mph",
}


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             encoding: str = "UTF-8", infer: bool = True) -> DataFrame:
    """Headered CSV; declared schema when given, else inferred types."""
    reader = spark.read.option("header", True).option("encoding", encoding)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", infer).csv(path)


def csv_scan_strings(spark: SparkSession, path: str, encoding: str = "UTF-8",
                     multiline: bool = False) -> DataFrame:
    """Headered CSV with every column as text, so quality flags survive the read.

    Quotes inside a field are doubled.  ``multiline`` also allows line breaks
    there; each file is then read by one task.
    """
    return (spark.read.option("header", True).option("encoding", encoding).option("escape", '"')
            .option("multiLine", multiline).option("inferSchema", False).csv(path))


def site_file_scan(spark: SparkSession, path_glob: str, sites: DataFrame | None = None,
                   timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """All vendor site files in one scan, one file or folder per ``lat,lon`` site.

    The site comes from the file name (``<lat>,<lon>_...``), or from the
    folder where each site has one named ``site=<lat>,<lon>``; headers become
    snake-case measure names.  ``sites`` (``site, api``) pairs each site with
    its well; a site without a pairing keeps a null ``api``.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .csv(path_glob).select("*", "_metadata.file_name"))
    from_name = F.regexp_extract("file_name", r"^([-0-9.]+,[-0-9.]+)_", 1)
    cols = [F.col("site").cast("string") if "site" in raw.columns else from_name.alias("site")]
    for header, name in VENDOR_HEADERS.items():
        if name == "observed_at":
            cols.append(F.to_timestamp_ntz(F.col(f"`{header}`"), F.lit(timestamp_format)).alias(name))
        else:
            cols.append(F.col(f"`{header}`").try_cast("double").alias(name))
    df = raw.select(*cols)
    if sites is not None:
        df = df.join(sites.select("site", "api"), "site", "left")
    return df.select(*(["site", "api"] if sites is not None else ["site"]), "observed_at", *SITE_MEASURES)


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
              column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              predicates: Sequence[str] | None = None) -> DataFrame:
    """A database table or query as a DataFrame, read in parallel slices.

    Either a numeric ``column`` with bounds and a partition count, or explicit
    ``predicates`` (one slice each).  Filters and projections on the result
    are pushed into the database query.
    """
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    if column is not None:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)
