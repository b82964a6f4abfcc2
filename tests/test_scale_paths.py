"""Forms of a step that keep large groups apart give what the plain form gives."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from frostwell.operators import ordering, stats
from frostwell.plans import jobs, modeling, sites
from frostwell.plans import winterization as wz
from frostwell.sources.schemas import PRODUCTION_MEASURES, SITE_MEASURES


def test_weighted_welch_equals_repeated_rows(spark):
    rows = [("a", g, n, s) for s in (0, 1) for g, n in ((1.0, 3), (4.0, 1), (2.5 + s, 2), (None, 5))]
    rows += [("b", 1.0, 1, 0), ("c", None, 2, 1)]
    df = spark.createDataFrame(rows, "api string, gas double, n long, side int")
    repeated = df.withColumn("i", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))))
    a, b = F.col("side") == 0, F.col("side") == 1
    for nulls in ("omit", "propagate"):
        want = stats.welch_test(repeated, ["api"], "gas", a, b, nulls).orderBy("api").collect()
        got = stats.welch_test(df, ["api"], "gas", a, b, nulls, weight="n").orderBy("api").collect()
        assert [tuple(r) for r in got] == [pytest.approx(tuple(r), nan_ok=True) for r in want]


def test_positions_run_through_all_ranges(spark):
    df = spark.range(1000, numPartitions=7).selectExpr("id as well_id", "if(id % 10 = 0, null, cast(id * 7919 % 101 as double)) as change")
    found = ordering.rank_changes(df, "change").orderBy("position").collect()
    assert [r.position for r in found] == list(range(1000))
    order = [(r.change is None, r.change or 0.0, r.well_id) for r in found]
    assert order == sorted(order)


def test_only_freezing_days_reach_the_deduplication(spark, data_dir):
    plan = jobs.cold_day_cohorts(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [well_key") < plan.index("LeftSemi, (date")


def test_hourly_readings_are_shuffled_once(spark, capsys):
    at = dt.datetime(2017, 1, 2, 5)
    readings = [("1,2", at, 3.0), ("1,2", at, 3.0), ("1,2", at.replace(hour=6), None), ("1,2", at.replace(day=3), 4.0),
                ("1,3", at, 5.0), ("1,4", at, 6.0)]  # made up: one sent twice, one without production, one of a site without a well
    readings = spark.createDataFrame(readings, "site string, observed_at timestamp_ntz, temp_f double")
    readings = readings.select("*", *[F.lit(1.0).alias(m) for m in SITE_MEASURES if m != "temp_f"])
    pairs = spark.createDataFrame([("1,2", "01"), ("1,3", "01")], "site string, api string")
    history = spark.createDataFrame([("01", at.date(), 7)], "api string, date date, well_id long")
    history = history.select("*", *[F.lit(8.0).alias(m) for m in PRODUCTION_MEASURES])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        linked = sites.link_hourly_weather(readings, pairs, history)
        linked.explain("formatted")
        found = [(r.api, r.well_id, r.observed_at, r.temp_f, r.gas) for r in linked.collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(found, key=str) == sorted(
        [("01", 7, at, 3.0, 8.0), ("01", 7, at.replace(hour=6), None, 8.0), ("01", 7, at, 5.0, 8.0)], key=str)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert sum("temp_f" in columns for columns in shuffled) == 1


def test_forest_score_does_not_depend_on_the_layout(spark, data_dir):
    rows = jobs.production_model_features(spark, os.path.join(data_dir, "sf0.001"))
    scores = {modeling.production_model_forest(spark, rows.repartition(n), max_depth=5).first()["r2"] for n in (4, 16)}
    assert max(scores) - min(scores) < 1e-9


def test_trace_and_missing_values_of_the_station(spark, scratch):
    header = ("DATE,HOURLYDRYBULBTEMPF," + ",".join("DAILY" + c for c in wz.STATION_DAILY_MEASURES if c != "peakwinddirection")
              + ",PeakWindDirection")
    names = header.split(",")

    def line(**values):
        return ",".join(values.get(n.replace("DAILY", "").lower(), "") for n in names)

    path = os.path.join(scratch, "station.csv")
    with open(path, "w") as out:
        day = {"date": "2017-01-02 23:59", "averagedrybulbtemp": "20s"}
        out.write("\n".join([header, line(**day, precip="Ts", snowfall="T"), line(**day, precip="M", deptfromnormalaveragetemp="x")]) + "\n")
    found = [(r.date, r.precip, r.snowfall, r.deptfromnormalaveragetemp) for r in wz.load_station_file(spark, path).collect()]
    day = dt.date(2017, 1, 2)
    assert sorted(found, key=str) == sorted([(day, 0.0, None, 0.0), (day, None, None, None)], key=str)
