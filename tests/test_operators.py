"""Hand-worked cases for the operators, on small rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from frostwell.functions.text import decimal_or_null, normalize_api, strip_trailing
from frostwell.operators import aggregates, cleaning, joins, stats, windows

D = dt.date


def _col(df, name, order="i"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_flags_then_numbers(spark):
    df = spark.createDataFrame([(1, "31s"), (2, "T"), (3, "-4"), (4, "32F"), (5, "0.25ss"),
                                (6, None), (7, " 12 "), (8, "NaN"), (9, "1e5")], "i int, v string")
    out = df.select("i", decimal_or_null(strip_trailing("v")).alias("x"))
    assert _col(out, "x") == [31.0, None, -4.0, None, 0.25, None, 12.0, None, None]


def test_roster_as_of_dates_and_padding(spark):
    rows = [("9800700001", "1/5/2018"), ("9800700002", "01/06/2018"), ("9800700003", "TBD"),
            ("700004", "1/1/2018"), ("9800700005 ", "2/30/2017"), ("9800700006", None),
            ("700004", "12/1/2017"), ("700004", "12/1/2017"), ("12345678901", "1/1/2018")]
    roster = spark.createDataFrame(rows, "api string, functioning_date string")
    got = {r.api: r.functioning_date for r in cleaning.roster_as_of(roster, "2018-01-05").collect()}
    assert got == {"9800700001": D(2018, 1, 5), "0000700004": D(2017, 12, 1),
                   "12345678901": D(2018, 1, 1)}


def test_normalize_api_keeps_long_values(spark):
    df = spark.createDataFrame([(" 700013",), ("0000700013",), ("123456789012",)], "a string")
    assert [r[0] for r in df.select(normalize_api("a")).collect()] == [
        "0000700013", "0000700013", "123456789012"]


def test_rolling_max_needs_full_frames(spark):
    vals = [30, 35, 31, 29, 28, None, 20]
    df = spark.createDataFrame([(i, float(v) if v is not None else None) for i, v in enumerate(vals)],
                               "i int, v double")
    out = windows.rolling_max(df, "v", (3,), order=["i"])
    assert _col(out, "max_3_day") == [None, None, 35.0, 35.0, 31.0, None, None]


def test_fill_gaps(spark):
    vals = [None, 10, None, 14, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v int")
    assert _col(windows.fill_gaps(df, ["v"], order=["i"]), "v") == [10, 10, 10, 14, 14]
    empty = spark.createDataFrame([(0, None), (1, None)], "i int, v int")
    assert _col(windows.fill_gaps(empty, ["v"], order=["i"]), "v") == [None, None]


def test_differences_and_slope(spark):
    df = spark.createDataFrame([(0, 0, 10, 100.0), (1, 1, 14, 110.0), (2, 4, 8, 105.0),
                                (3, 5, 8, 120.0)], "i int, day int, t int, p double")
    out = windows.first_difference(df, "t", "d", order=["i"])
    out = windows.lagged_difference(out, "p", "pd", order=["i"])
    out = windows.rolling_slope(out, "t", "day", "s", order=["i"])
    assert _col(out, "d") == [None, 4.0, -6.0, 0.0]
    assert _col(out, "pd") == [None, None, 10.0, -5.0]
    assert _col(out, "s") == [0.0, 4.0, -2.0, 0.0]


def test_welch_hand_case_and_swap(spark):
    rows = [("w", "a", 11.0), ("w", "a", 13.0), ("w", "b", 1.0), ("w", "b", 3.0)]
    df = spark.createDataFrame(rows, "k string, g string, v double")
    a, b = F.col("g") == "a", F.col("g") == "b"
    r = stats.significance_verdict(stats.welch_test(df, ["k"], "v", a, b)).first()
    assert r.t == pytest.approx(7.071068, abs=1e-6)
    assert r.dof == pytest.approx(2.0)
    assert r.p_two_sided == pytest.approx(0.019419, abs=1e-6)
    assert r.p_value == pytest.approx(0.009710, abs=1e-6)
    assert r.significant == "yes"
    s = stats.significance_verdict(stats.welch_test(df, ["k"], "v", b, a)).first()
    assert s.t == pytest.approx(-r.t) and s.p_two_sided == pytest.approx(r.p_two_sided)
    assert s.significant == "no"


def test_welch_null_handling(spark):
    # Baseline has a null reading; one well has a single treatment row.
    rows = [("w", "a", 11.0), ("w", "a", 13.0), ("w", "a", None), ("w", "b", 1.0), ("w", "b", 3.0),
            ("x", "a", 1.0), ("x", "a", 2.0), ("x", "b", 5.0), ("y", "c", 1.0)]
    df = spark.createDataFrame(rows, "k string, g string, v double")
    a, b = F.col("g") == "a", F.col("g") == "b"
    prop = {r.k: r for r in stats.welch_test(df, ["k"], "v", a, b, "propagate").collect()}
    assert prop["w"].t is None and prop["w"].p_two_sided is None and prop["w"].n_baseline == 3
    u = (2.0 / 3) + (2.0 / 2)
    assert prop["w"].t_cal == pytest.approx((2.0 - 12.0) / math.sqrt(u))
    assert prop["x"].t is None and prop["x"].t_cal is None
    assert prop["y"].n_baseline == 0 and prop["y"].t is None
    omit = {r.k: r for r in stats.welch_test(df, ["k"], "v", a, b, "omit").collect()}
    assert omit["w"].t == pytest.approx(7.071068, abs=1e-6) and omit["w"].t_cal == -omit["w"].t


def test_zero_standard_error_gives_nulls(spark):
    rows = [("w", "a", 5.0), ("w", "a", 5.0), ("w", "b", 5.0), ("w", "b", 5.0)]
    df = spark.createDataFrame(rows, "k string, g string, v double")
    r = stats.welch_test(df, ["k"], "v", F.col("g") == "a", F.col("g") == "b").first()
    assert r.t is None and r.t_cal is None and r.p_two_sided is None


def test_decline_curve_and_decay(spark):
    from frostwell.plans.winterization import decay_by_well

    monthly = spark.createDataFrame(
        [(1, D(2015, 2, 1), 1, 100.0), (1, D(2015, 3, 1), 2, 90.0), (1, D(2015, 5, 1), 4, 80.0),
         (1, D(2015, 1, 1), 0, 500.0), (2, D(2016, 1, 1), 12, 70.0)],
        "well_id int, month date, month_index int, mean_gas double")
    curves = stats.fit_decline_curve(monthly)
    c1 = curves.where("well_id = 1").first()
    assert c1.intercept == pytest.approx(100.0) and c1.slope == pytest.approx(-14.426950, abs=1e-6)
    c2 = curves.where("well_id = 2").first()
    assert c2.slope == 0.0 and c2.intercept == 70.0 and c2.fitted == 70.0
    assert curves.count() == 4
    decay = {r.well_id: r.decay for r in decay_by_well(curves).collect()}
    assert decay[1] == pytest.approx(0.105556, abs=1e-6) and decay[2] is None


def test_decline_adjusted_change(spark):
    df = spark.createDataFrame([(100.0, 90.0, 0.1), (100.0, 90.0, -0.1), (0.0, 5.0, 0.1)],
                               "pre double, gas double, decay double")
    d = F.when(F.col("decay") < 0, 0.0).otherwise(F.col("decay"))
    out = df.select(F.try_divide(F.col("gas") * (1 + d) - F.col("pre"), F.col("pre")).alias("c"))
    assert [r.c for r in out.collect()] == [pytest.approx(-0.01), pytest.approx(-0.1), None]


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([(1, 1.0, 7.0), (2, 2.0, 7.0), (3, 3.0, 7.0), (4, None, 7.0)],
                               "i int, a double, c double")
    out = stats.standardize(df, ["a", "c"])
    assert _col(out, "a") == [pytest.approx(-1.224745, abs=1e-6), 0.0,
                              pytest.approx(1.224745, abs=1e-6), None]
    assert _col(out, "c") == [0.0, 0.0, 0.0, 0.0]


def test_pairwise_correlation(spark):
    xs = [1, 2, 4, 9, None]
    ys = [1, 3, 4, None, 7]
    df = spark.createDataFrame([(float(x) if x else None, float(y) if y else None)
                                for x, y in zip(xs, ys)], "x double, y double")
    got = {(r.x, r.y): (r.r, r.n) for r in stats.correlation_pairwise(df, ["x", "y"]).collect()}
    assert got[("x", "y")][0] == pytest.approx(0.928571, abs=1e-6) and got[("x", "y")][1] == 3
    assert got[("y", "x")] == got[("x", "y")]
    assert got[("x", "x")] == (pytest.approx(1.0), 4)
    assert len(got) == 4


def test_listwise_correlation_drops_empty_columns_per_key(spark):
    # Key k2 has no value of c at all, so c is dropped for k2 only.
    rows = [("k1", 1.0, 2.0, 1.0), ("k1", 2.0, 4.0, None), ("k1", 3.0, 7.0, 2.0), ("k1", 4.0, 1.0, 5.0),
            ("k2", 1.0, 1.0, None), ("k2", 2.0, 3.0, None), ("k2", 3.0, 2.0, None)]
    df = spark.createDataFrame(rows, "k string, a double, b double, c double")
    got = {(r.k, r.x, r.y): (r.r, r.n) for r in
           stats.correlation_listwise(df, ["a", "b", "c"], ["k"]).collect()}
    assert got[("k1", "a", "b")][1] == 3 and got[("k2", "a", "b")][1] == 3
    assert ("k2", "a", "c") not in got and ("k1", "a", "c") in got
    assert len([k for k in got if k[0] == "k1"]) == 9 and len([k for k in got if k[0] == "k2"]) == 4


def test_scatter_bins_edges(spark):
    df = spark.createDataFrame([(0.0, 5.0), (5.0, 5.0), (10.0, 5.0), (None, 5.0)], "a double, b double")
    got = {(r.x, r.x_bin, r.y_bin): r.n for r in stats.scatter_bins(df, ["a", "b"], 10).collect()
           if r.x == "a"}
    assert got == {("a", 1, 1): 1, ("a", 6, 1): 1, ("a", 10, 1): 1}


def test_kernel_density_matches_formula(spark):
    vals = [1.0, 2.0, 2.0, 4.0]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "a double")
    out = {r.point: (r.x, r.density) for r in stats.kernel_density(df, ["a"], 11).collect()}
    n = len(vals)
    mean = sum(vals) / n
    s = math.sqrt(sum((v - mean) ** 2 for v in vals) / (n - 1))
    h = s * n ** -0.2
    for i in (0, 5, 10):
        x = 1.0 + i * 0.3
        want = sum(math.exp(-(x - v) ** 2 / (2 * h * h)) for v in vals) / (n * h * math.sqrt(2 * math.pi))
        assert out[i][0] == pytest.approx(x) and out[i][1] == pytest.approx(want, rel=1e-12)
    const = spark.createDataFrame([(3.0,), (3.0,)], "a double")
    assert stats.kernel_density(const, ["a"], 11).count() == 0


def test_current_production_latest_load_wins(spark):
    t = dt.datetime
    rows = [(1, D(2017, 1, 1), 1.0, 10.0, t(2017, 1, 2)), (1, D(2017, 1, 1), 1.0, 12.0, t(2017, 1, 9)),
            (1, D(2017, 1, 1), 1.0, 12.0, t(2017, 1, 9)), (2, D(2017, 1, 1), None, None, t(2017, 1, 2)),
            (2, D(2017, 1, 1), 0.0, 5.0, t(2017, 1, 2)), (3, D(2017, 1, 1), 1.0, None, t(2017, 1, 2))]
    df = spark.createDataFrame(rows, "well_key int, date date, oil double, gas double, loaded_at timestamp_ntz")
    for m in ("water", "line_pressure", "tubing_pressure", "casing_pressure"):
        df = df.withColumn(m, F.lit(None).cast("double"))
    got = {r.well_key: r.gas for r in joins.current_production(df).collect()}
    assert got == {1: 12.0, 2: 5.0, 3: None}


def test_change_range_single_row(spark):
    df = spark.createDataFrame([(-2.0,), (6.0,), (None,)], "change_sum double")
    r = aggregates.change_range(df).first()
    assert (r.min_change, r.max_change, r.range, r.zero_position) == (-2.0, 6.0, 8.0, 0.25)
    empty = aggregates.change_range(df.where("false")).collect()
    assert len(empty) == 1 and empty[0].range is None


def test_key_filter_keeps_nulls_on_exclusion(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "f string")
    assert sorted(r.f or "" for r in cleaning.key_filter(df, "f", exclude=["a"]).collect()) == ["", "b"]


def test_normalize_headers_character_set(spark):
    df = spark.createDataFrame([(1, 2)], "`Max Temperature (°F)` int, `Mean Humidity` int")
    assert cleaning.normalize_headers(df, strip_chars="_(°f)").columns == ["max_temperature", "mean_humidity"]
