"""A few types of weather that the days at the weather sites fall into."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostwell.operators.windows import rolling_mean, rolling_min
from frostwell.session import written

FEATURES = ["max_temp_f", "mean_temp_f", "min_temp_f", "max_dewpt_f", "mean_dewpt_f", "min_dewpt_f", "max_temp_wind", "mean_temp_wind"]


def day_features(site_weather: DataFrame) -> DataFrame:
    """Per site and GMT day the highest, mean and lowest temperature and dew point, and five-day windows of temperature.

    A re-sent reading counts once.  Days that lack any of these are left out.
    """
    readings = site_weather.select("site", "observed_at", "temp_f", "dewpt_f").dropDuplicates(["site", "observed_at"])
    measures = [fn(f"{name}_f").alias(f"{kind}_{name}_f") for name in ("temp", "dewpt")
                for kind, fn in (("max", F.max), ("mean", F.avg), ("min", F.min))]
    days = readings.groupBy("site", F.to_date("observed_at").alias("date")).agg(*measures)
    days = rolling_min(days, "max_temp_f", keys=["site"])
    return rolling_mean(days, "mean_temp_f", keys=["site"]).dropna(subset=FEATURES)


def site_gas(history: DataFrame, site_wells: DataFrame) -> DataFrame:
    """Gas per site and day of the wells that the site stands for."""
    gas = history.groupBy("api", "date").agg(F.sum("gas").alias("gas"))
    return site_wells.select("site", "api").distinct().join(gas, "api").groupBy("site", "date").agg(F.sum("gas").alias("gas"))


def _distances(names: list[str], centres: list[list[float]]) -> Column:
    """Squared distances of a row to every centre."""
    return F.array(*[sum(((F.col(n) - F.lit(float(c))) ** 2 for n, c in zip(names, centre)), F.lit(0.0)) for centre in centres])


def _nearest(names: list[str], centres: list[list[float]]) -> Column:
    """Number, from 1, of the centre that is nearest; the first of equals."""
    distances = _distances(names, centres)
    return F.array_position(distances, F.array_min(distances)).cast("int")


def group_rows(rows: DataFrame, features: list[str], k: int, order: str, astray: float = 0.01, seed: int = 7) -> DataFrame:
    """Adds ``day_type``: k-means over the standardized ``features``, numbered from 1 by rising mean of ``order``.

    At most the share ``astray`` of the rows lies nearer to the mean of another type than to that of its own.  No type is empty
    unless there are fewer than ``k`` different rows.  ``rows`` are read several times, so they should be a written table;
    only means and counts per type reach the Spark driver.
    """
    stats = rows.agg(*[F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("deviation")).alias(c) for c in features]).first()
    if stats[features[0]].mean is None:
        return rows.withColumn("day_type", F.lit(None).cast("int"))
    names = [f"_z{i}" for i in range(len(features))]
    scaled = rows.select("*", *[((F.col(c) - F.lit(stats[c].mean)) / F.lit(stats[c].deviation)).alias(n) if stats[c].deviation
                                else F.lit(0.0).alias(n) for c, n in zip(features, names)])
    vectors = VectorAssembler(inputCols=names, outputCol="_vector").transform(scaled.select(*names))
    # Spark's block solver fails if the rows give fewer than k first centres.
    model = KMeans(featuresCol="_vector", k=k, seed=seed, maxIter=50, solver="row").fit(vectors)
    centres = [list(c) for c in model.clusterCenters()]

    while True:
        typed = scaled.withColumn("day_type", _nearest(names, centres))
        away = F.struct(F.array_min(_distances(names, centres)).alias("distance"), *names)
        found = typed.groupBy("day_type").agg(F.count(F.lit(1)).alias("n"), F.avg(order).alias("order"), F.max(away).alias("away"),
                                              *[F.avg(n).alias(n) for n in names]).orderBy("day_type").collect()
        means = [[row[n] for n in names] for row in found]
        farthest = max(row.away for row in found)
        if len(found) < k and farthest.distance > 1e-12:  # an empty type starts again from the row that fits worst
            centres = [*means, list(farthest[1:])]
            continue
        own = F.element_at(F.create_map(*[F.lit(x) for i, row in enumerate(found, 1) for x in (row.day_type, i)]), F.col("day_type"))
        moved = typed.where(_nearest(names, means) != own).count()
        if moved <= astray * sum(row.n for row in found):
            break
        centres = means
    ranks = [F.lit(x) for i, row in enumerate(sorted(found, key=lambda row: row.order), 1) for x in (row.day_type, i)]
    return typed.withColumn("day_type", F.element_at(F.create_map(*ranks), F.col("day_type"))).drop(*names)


def weather_day_types(site_weather: DataFrame, site_wells: DataFrame, history: DataFrame, k: int = 4) -> DataFrame:
    """Every day at a site with its weather, its type of weather (1 is the coldest) and the gas of the site's well."""
    days = day_features(site_weather).join(site_gas(history, site_wells), ["site", "date"], "left")
    days = written(days.select("site", "date", *FEATURES, "gas"), "site-day-features")
    return group_rows(days, FEATURES, k, "mean_temp_f")
