"""The remaining generic operators, on small rows built here."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from frostwell.functions.dates import month_index
from frostwell.operators import aggregates, cleaning, joins, ordering, sets, stats, windows

D = dt.date


def test_drop_empty_columns(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, None, None)], "a int, b string, c string")
    assert cleaning.drop_empty_columns(df).columns == ["a", "c"]


def test_drop_columns_by_name_and_substring(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "station int, hourlyx int, monthlyy int, daily int")
    assert cleaning.drop_columns(df, ["STATION"], containing=["hourly", "monthly"]).columns == ["daily"]


def test_clip_to_span(spark):
    df = spark.createDataFrame([(D(2017, 1, d),) for d in (1, 5, 9)], "date date")
    other = spark.createDataFrame([(D(2017, 1, 4),), (D(2017, 1, 6),)], "date date")
    assert [r.date.day for r in joins.clip_to_span(df, other).collect()] == [5]
    assert sorted(r.date.day for r in joins.clip_to_span(df, other, upper=False).collect()) == [5, 9]


def test_pair_cohorts_needs_both(spark):
    a = spark.createDataFrame([(1, 10.0), (2, 20.0)], "well_id int, pre_gas double")
    b = spark.createDataFrame([(2, 25.0), (3, 30.0)], "well_id int, gas double")
    assert [tuple(r) for r in joins.pair_cohorts(a, b, ["well_id"]).collect()] == [(2, 20.0, 25.0)]


def test_roster_semi_join_does_not_multiply(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "api string, v int")
    roster = spark.createDataFrame([("a",), ("a",), ("z",)], "api string")
    assert [r.v for r in joins.roster_semi_join(df, roster).collect()] == [1]


def test_forward_and_backward_fill(spark):
    df = spark.createDataFrame([(0, None), (1, 10), (2, None), (3, 14), (4, None)], "i int, v int")
    ff = windows.forward_fill(df, ["v"], order=["i"])
    assert [r.v for r in ff.orderBy("i").collect()] == [None, 10, 10, 14, 14]
    bf = windows.backward_fill(ff, ["v"], order=["i"])
    assert [r.v for r in bf.orderBy("i").collect()] == [10, 10, 10, 14, 14]


def test_rolling_min_and_mean(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([5, 3, 8, 1, 9, 4])], "i int, v double")
    out = windows.rolling_mean(windows.rolling_min(df, "v", 5, order=["i"]), "v", 5, order=["i"])
    rows = out.orderBy("i").collect()
    assert [r.max_temp_wind for r in rows] == [None, None, None, None, 1.0, 1.0]
    assert rows[5].mean_temp_wind == pytest.approx(5.0)


def test_day_index_and_group_mean(spark):
    df = spark.createDataFrame([("a", D(2017, 1, 3)), ("a", D(2017, 1, 10)), ("b", D(2017, 2, 1))],
                               "k string, date date")
    whole = {r.date.day: r.day_count for r in windows.day_index(df).collect()}
    assert whole[3] == 0 and whole[10] == 7
    keyed = {(r.k, r.date.day): r.day_count for r in windows.day_index(df, keys=["k"]).collect()}
    assert keyed[("b", 1)] == 0
    vals = spark.createDataFrame([("a", 1.0), ("a", 3.0)], "k string, x double")
    out = {r.k: r.m for r in windows.attach_group_mean(df, vals, "x", ["k"], "m").collect()}
    assert out == {"a": 2.0, "b": None}


def test_unstack_matrix(spark):
    m = spark.createDataFrame([("a", 1.0, 0.5), ("b", 0.5, 1.0)], "x string, a double, b double")
    got = {(r.x, r.y): r.r for r in stats.unstack_matrix(m).collect()}
    assert got == {("a", "a"): 1.0, ("a", "b"): 0.5, ("b", "a"): 0.5, ("b", "b"): 1.0}


def test_sentinels_and_strict_casts(spark):
    df = spark.createDataFrame([(" - ",), ("54",), ("0.0T",)], "v string")
    whole = cleaning.replace_sentinels(df, "v", {"-": None})
    assert [r.v for r in whole.collect()] == [None, "54", "0.0T"]
    sub = cleaning.replace_sentinels(df, "v", {"T": "0"}, substring=True)
    assert [r.v for r in sub.collect()][2] == "0.00"
    good = spark.createDataFrame([(" 12 ",)], "v string")
    assert cleaning.cast_strict(good, {"v": "int"}).first().v == 12
    bad = spark.createDataFrame([("1x",)], "v string")
    with pytest.raises(PySparkException):
        cleaning.cast_strict(bad, {"v": "int"}).collect()


def test_fill_constant_and_coerce(spark):
    df = spark.createDataFrame([("1", None), ("x", "2.5")], "a string, b string")
    out = cleaning.fill_constant(cleaning.coerce_numeric(df), "a", 0.0).collect()
    assert [(r.a, r.b) for r in out] == [(1.0, None), (0.0, 2.5)]


def test_parse_dates_and_month_index(spark):
    df = spark.createDataFrame([("2017-03-05 23:59",)], "d string")
    day = cleaning.parse_dates(df, "d", "yyyy-MM-dd HH:mm").first().d
    assert day == D(2017, 3, 5)
    mi = spark.createDataFrame([(D(2015, 1, 1),), (D(2016, 3, 1),)], "m date").select(
        month_index("m").alias("i"))
    assert [r.i for r in mi.collect()] == [0, 14]


def test_filters(spark):
    df = spark.createDataFrame([(D(2017, m, 1), float(g)) for m, g in ((1, 0), (4, 5), (12, -1))]
                               + [(D(2017, 2, 1), None)], "date date, gas double")
    assert cleaning.producing_days(df).count() == 3
    assert cleaning.season_filter(df).count() == 3
    assert cleaning.period_filter(df, "date", "2017-02-01", "2017-04-01", end_inclusive=False).count() == 1
    assert cleaning.drop_null_rows(df).count() == 3


def test_rank_and_worst(spark):
    df = spark.createDataFrame([(1, 2.0, "b"), (2, -1.0, "a"), (3, None, "c"), (4, -1.0, "d")],
                               "well_id int, difference double, facility_name string")
    pos = {r.well_id: r.position for r in ordering.rank_changes(df, "difference").collect()}
    assert pos == {2: 0, 4: 1, 1: 2, 3: 3}
    worst = ordering.worst_facility(df, "difference", "facility_name").collect()
    assert [r.facility_name for r in worst] == ["a"]


def test_union_results_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "well_id int, test_name string")
    b = spark.createDataFrame([("y", 2, 0.5)], "test_name string, well_id int, t double")
    out = sets.union_results(a, b).orderBy("well_id").collect()
    assert [(r.well_id, r.test_name, r.t) for r in out] == [(1, "x", None), (2, "y", 0.5)]


def test_monthly_and_cohort_aggregates(spark):
    df = spark.createDataFrame([(1, D(2015, 2, 3), 10.0, "baseline"), (1, D(2015, 2, 9), None, "baseline"),
                                (1, D(2015, 3, 1), None, "treatment")],
                               "well_id int, date date, gas double, cohort string")
    monthly = aggregates.monthly_mean(df, ["well_id"], "gas").collect()
    assert [(r.month_index, r.mean_gas) for r in monthly] == [(1, 10.0)]
    moments = {r.cohort: r for r in aggregates.cohort_moments(df, ["well_id"]).collect()}
    assert moments["baseline"].n_rows == 2 and moments["baseline"].n_gas == 1
    assert moments["treatment"].mean_gas is None
    means = {r.cohort: r.mean_gas for r in aggregates.cohort_means(df, ["well_id"]).collect()}
    assert means == {"baseline": 10.0, "treatment": None}


def test_fit_line_per_key(spark):
    df = spark.createDataFrame([("a", 0.0, 1.0), ("a", 1.0, 3.0), ("b", 2.0, 5.0)], "k string, x double, y double")
    out = {r.k: (r.slope, r.intercept, r.fitted) for r in stats.fit_line(df, "x", "y", ["k"]).collect()}
    assert out["a"][:2] == (pytest.approx(2.0), pytest.approx(1.0))
    assert out["b"] == (None, None, None)
    whole = stats.fit_line(df, "x", "y").first()
    assert whole.slope == pytest.approx(2.0)


def test_period_cut_keeps_wells_outside_the_periods(spark):
    import oracle
    from frostwell.plans import winterization as wz

    d = dt.date
    rows = [
        (1, 10, d(2016, 12, 5), 100.0, 20.0), (1, 10, d(2016, 12, 6), 104.0, 25.0),
        (1, 10, d(2016, 12, 7), 98.0, 22.0), (1, 10, d(2017, 1, 9), 101.0, 30.0),
        (1, 10, d(2017, 12, 5), 90.0, 10.0), (1, 10, d(2017, 12, 6), 85.0, 12.0),
        (1, 10, d(2017, 12, 7), 88.0, 15.0), (1, 10, d(2018, 2, 10), 80.0, 12.0),
        (1, 10, d(2018, 2, 11), 82.0, 14.0), (1, 10, d(2018, 7, 1), 70.0, 80.0),
        # Only after every period: still one row, with zero counts.
        (2, 20, d(2018, 6, 1), 50.0, 20.0),
        # Inside the periods but never freezing.
        (3, 30, d(2017, 1, 5), 40.0, 45.0),
    ]
    panel = spark.createDataFrame(
        rows, "well_id long, well_key long, date date, gas double, maximumdrybulbtemp double")
    wells = spark.createDataFrame([(10, 1, "A 1", "0001"), (20, 2, "B 2", "0002"), (30, 3, "C 3", "0003")],
                                  "well_key long, well_id long, well_name string, api string")
    ids = spark.createDataFrame([(1,), (2,), (3,)], "well_id long")
    for fn in (wz.cold_day_test, wz.cold_spell_test):
        whole = oracle.canonical([tuple(r) for r in fn(panel, wells).collect()])
        cut = oracle.canonical([tuple(r) for r in fn(panel, wells, panel_wells=ids).collect()])
        assert whole == cut and len(cut) == 3, fn.__name__
    got = {r.well_id: r for r in wz.cold_day_test(panel, wells, panel_wells=ids).collect()}
    assert (got[2].n_baseline, got[2].n_treatment, got[2].t, got[2].significant) == (0, 0, None, "no")
    assert got[1].n_baseline == 4 and got[1].n_treatment == 2
