"""Round trips of the written outputs, in fresh folders."""

import datetime as dt
import os

from pyspark.sql import functions as F

import oracle

from frostwell.plans import field, jobs, winterization
from frostwell.sources import sinks
from frostwell.sources.files import csv_scan, csv_scan_strings, site_file_scan
from frostwell.sources.tables import Tables


def test_feature_table_round_trip(spark, data_dir, scratch):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    features = field.field_feature_table(field.field_daily_table(t.field_volumes, t.field_weather_daily))
    path = os.path.join(scratch, "features")
    sinks.write_feature_table(features, path)
    back = sinks.read_feature_table(spark, path)
    assert back.schema == features.schema
    assert sorted(back.collect()) == sorted(features.collect())
    with open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]) as fh:
        assert fh.readline().startswith("date,production,day_count")


def test_reports_append_and_reset(spark, scratch):
    tests = spark.createDataFrame(
        [("t1", 1, "Well A", 2.5, 0.01, -2.5), ("t1", 2, "Well B", None, None, None),
         ("t2", 1, "Well A", 0.5, 0.6, -0.5)],
        "test_name string, well_id long, well_name string, t double, p_two_sided double, t_cal double")
    records = winterization.test_report_records(tests)
    root = os.path.join(scratch, "reports")
    sinks.write_test_reports(records, root, "append")
    sinks.write_test_reports(records.where("test_name = 't1'"), root, "append")
    text = {r.test_name: r.value for r in sinks.read_test_reports(spark, root).collect()}
    got = spark.read.text(root).groupBy("test_name").count().collect()
    assert {r.test_name: r[1] for r in got}["t1"] > {r.test_name: r[1] for r in got}["t2"]
    sinks.write_test_reports(records.where("test_name = 't1'"), root, "reset")
    current = sinks.read_test_reports(spark, root).collect()
    t1 = "".join(r.value for r in current if r.test_name == "t1")
    assert t1.count("Results for WellFlac: 1 (Well A)") == 1
    assert "Significant p-value!" in t1 and "Resulting t-value: nan" in t1
    assert "t2" in text


def test_record_format(spark):
    tests = spark.createDataFrame([("t", 7, "W", 2.0, 0.04, -2.0), ("t", 8, "V", 1.0, 0.5, -1.0)],
                                  "test_name string, well_id long, well_name string, t double, "
                                  "p_two_sided double, t_cal double")
    recs = {r.well_id: r.record for r in winterization.test_report_records(tests).collect()}
    assert recs[7] == ("Results for WellFlac: 7 (W)\nResulting t-value: 2.0\nand p-value: 0.04\n"
                       "and calculated t: -2.0\nSignificant p-value!\n\n")
    assert recs[8] == ("Results for WellFlac: 8 (V)\nResulting t-value: 1.0\nand p-value: 0.5\n"
                       "and calculated t: -1.0\n\n\n")


def test_significant_wells_text(spark, scratch):
    names = spark.createDataFrame([("t1", "A"), ("t1", "B"), ("t2", "A")], "test_name string, well_name string")
    path = os.path.join(scratch, "sig")
    sinks.write_significant_wells(names, path)
    back = spark.read.text(path).select("test_name", F.col("value").alias("well_name"))
    assert sorted(back.collect()) == sorted(names.collect())


def test_site_weather_partitioned_round_trip(spark, data_dir, scratch):
    from frostwell.plans.sites import site_weather_linked

    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    linked = site_weather_linked(t.site_weather, t.site_wells)
    path = os.path.join(scratch, "site")
    sinks.write_site_weather(linked, path)
    assert any(d.startswith("site=") for d in os.listdir(path))
    back = sinks.read_site_weather(spark, path)
    assert back.columns == linked.columns
    assert oracle.canonical(back.collect()) == oracle.canonical(linked.collect())


def test_station_csv_scan_as_text(spark, scratch):
    # Made-up export rows with a flagged value and trace rain.
    path = os.path.join(scratch, "station.csv")
    with open(path, "w") as fh:
        fh.write("STATION,DATE,HOURLYDRYBULBTEMPF,DAILYAverageDryBulbTemp,DAILYPrecip\n")
        fh.write("S1,2017-01-01 06:00,20,,\nS1,2017-01-01 23:59,,18s,T\n")
    raw = csv_scan_strings(spark, path)
    assert all(f.dataType.simpleString() == "string" for f in raw.schema.fields)
    rows = raw.where(F.col("HOURLYDRYBULBTEMPF").isNull()).collect()
    assert rows[0].DAILYAverageDryBulbTemp == "18s"
    typed = csv_scan(spark, path)
    assert typed.count() == 2


def test_site_file_scan_reads_all_sites(spark, scratch):
    # Two made-up vendor files, one per site.
    from frostwell.sources.files import VENDOR_HEADERS

    folder = os.path.join(scratch, "vendor")
    os.makedirs(folder)
    header = ",".join(f'"{h}"' if "," in h else h for h in VENDOR_HEADERS)
    for site, temp in (("12.125,-34.250", 10), ("12.375,-34.500", 20)):
        with open(os.path.join(folder, f"{site}_readings.csv"), "w") as fh:
            fh.write(header + "\n")
            fh.write("2017-01-01 01:00:00," + ",".join([str(temp)] + ["1"] * 17) + "\n")
    sites = spark.createDataFrame([("12.125,-34.250", "4900000001")], "site string, api string")
    df = site_file_scan(spark, os.path.join(folder, "*.csv"), sites)
    got = {r.site: (r.api, r.temp_f, r.observed_at) for r in df.collect()}
    assert got["12.125,-34.250"] == ("4900000001", 10.0, dt.datetime(2017, 1, 1, 1))
    assert got["12.375,-34.500"][0] is None


def test_jdbc_scan_in_process_database(spark, scratch):
    from frostwell.sources.files import jdbc_scan

    url = "jdbc:derby:memory:frostwell_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    df = spark.createDataFrame([(i, float(i) * 2) for i in range(10)], "well_key int, gas double")
    df.write.jdbc(url, "production", properties=props)
    back = jdbc_scan(spark, url, "production", props, column="well_key", lower_bound=0,
                     upper_bound=10, num_partitions=3)
    assert back.rdd.getNumPartitions() == 3
    assert sorted(back.where("gas > 4").collect()) == sorted(df.where("gas > 4").collect())


def test_year_over_year_report_records(spark, scratch):
    from frostwell.plans import sites

    tests = spark.createDataFrame(
        [("4900000001", 2.5, -2.5, 0.03), ("4900000002", None, 1.0, None)],
        "api string, t double, t_cal double, p_two_sided double")
    records = sites.year_over_year_report(tests)
    got = {r.api: r.record for r in records.collect()}
    assert got["4900000001"] == ("Results for API: 4900000001\nResulting t-value: 2.5\n"
                                 "and p-value: 0.03\nand calculated t: -2.5\n\n")
    assert got["4900000002"] == ("Results for API: 4900000002\nResulting t-value: nan\n"
                                 "and p-value: nan\nand calculated t: 1.0\n\n")
    assert {r.test_name for r in records.collect()} == {sites.YOY_TEST_NAME}
    sinks.write_test_reports(records, scratch + "/reports", "append")
    text = "".join(r.value for r in sinks.read_test_reports(spark, scratch + "/reports").collect())
    assert text.count("Results for API: ") == 2


def test_year_over_year_report_job_covers_every_tested_well(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    records = jobs.year_over_year_report_text(spark, folder)
    tests = jobs.year_over_year_test(spark, folder)
    assert records.count() == tests.count()
    assert records.select("api").distinct().count() == tests.select("api").distinct().count()


def test_written_report_is_its_records_byte_for_byte(spark, scratch):
    # Made-up results with and without a significant p-value.
    tests = spark.createDataFrame([("cold", i, "W\u00e9ll", 2.0, p, -2.0) for i, p in enumerate([0.01, 0.5, None])],
                                  "test_name string, well_id long, well_name string, t double, p_two_sided double, t_cal double")
    records = winterization.test_report_records(tests.coalesce(1))
    root = os.path.join(scratch, "reports")
    sinks.write_test_reports(records, root)
    found = b""
    for folder, _, names in sorted(os.walk(root)):
        for name in sorted(names):
            if name.startswith("part-"):
                with open(os.path.join(folder, name), "rb") as file:
                    found += file.read()
    assert found == "".join(r.record for r in records.orderBy("well_id").collect()).encode()


def test_feature_table_keeps_blanks_around_text(spark, scratch):
    path = os.path.join(scratch, "features")
    sinks.write_feature_table(spark.createDataFrame([(" T ",)], "precipitationin string"), path)
    assert spark.read.option("header", True).csv(path).first()[0] == " T "
