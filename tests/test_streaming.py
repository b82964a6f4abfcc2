"""The streaming merge equals the batch result, whatever the batches and restarts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from frostwell.operators.joins import current_production
from frostwell.sources.schemas import TABLE_SCHEMAS
from frostwell.streaming import production_upsert as up
from frostwell.streaming import site_days, versions


def _loads(spark):
    t = dt.datetime
    d = dt.date(2017, 1, 1)
    rows = [
        (1, d, 1.0, 10.0, 1.0, 1.0, 1.0, 1.0, t(2017, 1, 2)),
        (1, d, 1.0, 12.0, 1.0, 1.0, 1.0, 1.0, t(2017, 1, 20)),   # corrected re-load
        (1, d, 1.0, 12.0, 1.0, 1.0, 1.0, 1.0, t(2017, 1, 20)),   # exact re-send
        (2, d, None, None, None, None, None, None, t(2017, 1, 2)),
        (2, d, 0.0, -3.0, None, None, None, None, t(2017, 1, 2)),  # tie on load time
        (3, d, 2.0, 0.0, 0.0, 0.0, 0.0, 0.0, t(2017, 1, 2)),
        (99, d, 1.0, 5.0, 1.0, 1.0, 1.0, 1.0, t(2017, 1, 3)),    # unknown well is kept
        (1, d + dt.timedelta(days=1), 1.0, 11.0, 1.0, 1.0, 1.0, 1.0, t(2017, 1, 3)),
    ]
    schema = ("well_key long, date date, oil double, gas double, water double, line_pressure double, "
              "tubing_pressure double, casing_pressure double, loaded_at timestamp_ntz")
    return spark.createDataFrame(rows, schema)


def _write_chunks(df, folder, n):
    rows = df.orderBy(F.desc("loaded_at")).collect()
    for i in range(n):
        part = rows[i::n]
        df.sparkSession.createDataFrame(part, df.schema).coalesce(1).write.parquet(
            os.path.join(folder, f"load{i}"))


def test_merge_equals_batch_with_restart(spark, scratch):
    loads = _loads(spark)
    source = os.path.join(scratch, "incoming")
    os.makedirs(source)
    table = os.path.join(scratch, "table")
    ckpt = os.path.join(scratch, "ckpt")
    _write_chunks(loads, os.path.join(source, "a"), 2)
    q = up.start_upsert(spark, os.path.join(source, "a", "*"), table, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    first = up.read_current(spark, table).count()
    q = up.start_upsert(spark, os.path.join(source, "a", "*"), table, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    assert up.read_current(spark, table).count() == first
    want = sorted(current_production(loads).collect())
    assert sorted(up.read_current(spark, table).collect()) == want
    got = {(r.well_key, r.date.day): r.gas for r in up.read_current(spark, table).collect()}
    assert got[(1, 1)] == 12.0 and got[(2, 1)] == -3.0 and got[(99, 1)] == 5.0


def test_replayed_batch_changes_nothing(spark, scratch):
    loads = _loads(spark)
    table = os.path.join(scratch, "table")
    merge = up.merge_batch(table)
    merge(loads, 0)
    merge(loads, 0)
    merge(loads.where("well_key = 1"), 1)
    assert sorted(up.read_current(spark, table).collect()) == sorted(current_production(loads).collect())


def test_a_new_checkpoint_continues_the_table(spark, scratch):
    loads = _loads(spark)
    table = os.path.join(scratch, "table")
    early, late = loads.where("loaded_at < '2017-01-10'"), loads.where("loaded_at >= '2017-01-10'")
    for name, part in (("early", early), ("more", early.limit(2)), ("late", late)):
        part.coalesce(1).write.parquet(os.path.join(scratch, name))
        up.start_upsert(spark, os.path.join(scratch, name), table, os.path.join(scratch, f"checkpoint-{name}")).awaitTermination()
    assert sorted(up.read_current(spark, table).collect()) == sorted(current_production(loads).collect())
    old = versions.superseded_versions(spark, table).collect()
    assert len(old) == 2 and all(os.path.isdir(os.path.join(table, r.version, f"month={r.month}")) for r in old)


def test_job_reads_a_table_folder(spark, scratch):
    from frostwell.plans import jobs

    loads = _loads(spark)
    folder = os.path.join(scratch, "tables")
    loads.repartition(3).write.parquet(os.path.join(folder, "well_daily.parquet"))
    got = jobs.production_load_upsert(spark, folder)
    assert sorted(got.collect()) == sorted(current_production(loads).collect())


def _readings(spark):
    t = dt.datetime
    rows = [("1,2", t(2017, 1, 1, h), 20.1 + h, None if h else -3.0, 5.0) for h in range(8)]
    rows += [("1,2", t(2017, 1, 31, 23, 59), None, None, None), ("1,2", t(2017, 2, 1), 0.1, None, 9.0), ("1,2", t(2017, 2, 1, 5), 0.2, None, 8.0)]
    rows += [("3,4", t(2017, 1, 1, h % 4), 1.5, None, None) for h in range(12)]  # re-sent readings
    names = {"temp_f": 2, "wind_chill_f": 3, "wind_gusts_mph": 4}
    schema = TABLE_SCHEMAS["site_weather"]
    return [tuple(r[:2]) + tuple(r[names[f.name]] if f.name in names else None for f in schema.fields[2:]) for r in rows], schema


def test_site_days_do_not_depend_on_arrival(spark, scratch):
    rows, schema = _readings(spark)
    wanted = None
    for k, order in enumerate((rows, rows[::-1], rows[1::2] + rows[::2] + rows)):
        table, source = os.path.join(scratch, f"table{k}"), os.path.join(scratch, f"in{k}")
        for part in range(k + 1):
            # Each further file arrives after a stop; the last round starts with a new checkpoint, too.
            spark.createDataFrame(order[part :: k + 1], schema).coalesce(1).write.mode("append").parquet(source)
            checkpoint = os.path.join(scratch, f"checkpoint{k}-{part // 2}")
            site_days.start_site_days(spark, source, table, checkpoint, max_files_per_trigger=1).awaitTermination()
        found = sorted(site_days.read_site_days(spark, table).collect())
        wanted = wanted or found
        assert found == wanted
    days = {(r.site, r.date.isoformat()): r for r in wanted}
    assert len(days) == 4 and sum(r.n_readings for r in wanted) == 8 + 3 + 4
    first = days["1,2", "2017-01-01"]
    assert (first.min_temp_f, first.max_temp_f, first.min_wind_chill_f, first.max_wind_gusts_mph) == (20.1, 27.1, -3.0, 5.0)
    assert abs(first.mean_temp_f - 23.6) < 1e-12
    assert days["1,2", "2017-01-31"][2:] == (1, None, None, None, None, None)


def test_compacting_changes_no_day(spark, scratch):
    rows, schema = _readings(spark)
    table = os.path.join(scratch, "table")
    merge = site_days.merge_readings(table)
    for part in range(4):
        merge(spark.createDataFrame(rows[part::4], schema), part)
    before = sorted(site_days.read_site_days(spark, table).collect())
    site_days.compact_readings(spark, table, most=2)
    assert max(map(len, versions.month_versions(spark, table).values())) <= 2
    merge(spark.createDataFrame(rows, schema), 0)
    assert sorted(site_days.read_site_days(spark, table).collect()) == before
