"""Properties of the per-key statistics, on generated rows."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import oracle
from frostwell.operators import stats

values = st.one_of(st.none(), st.integers(-50, 50).map(float))
rows = st.lists(st.tuples(st.sampled_from(["w1", "w2", "w3"]), st.sampled_from(["a", "b", "c"]), values),
                min_size=0, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
SCHEMA = "k string, g string, v double"


def _test(df, a="a", b="b", nulls="propagate"):
    return stats.welch_test(df, ["k"], "v", F.col("g") == a, F.col("g") == b, nulls)


@SETTINGS
@given(rows)
def test_welch_ignores_partitioning_and_order(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    one = oracle.canonical(_test(df.coalesce(1)).collect())
    many = oracle.canonical(_test(df.repartition(5).orderBy(F.rand(3))).collect())
    assert one == many


@SETTINGS
@given(rows)
def test_swapping_cohorts_negates_t(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    ab = {r.k: r for r in _test(df, nulls="omit").collect()}
    ba = {r.k: r for r in _test(df, "b", "a", nulls="omit").collect()}
    assert ab.keys() == ba.keys()
    for k in ab:
        if ab[k].t is None:
            assert ba[k].t is None
        else:
            assert math.isclose(ab[k].t, -ba[k].t, rel_tol=1e-12)
            assert math.isclose(ab[k].p_two_sided, ba[k].p_two_sided, rel_tol=1e-9)
            assert 0.0 <= ab[k].p_two_sided <= 1.0


@SETTINGS
@given(rows)
def test_one_well_cannot_change_another(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    full = {r.k: tuple(r) for r in _test(df).collect()}
    alone = {r.k: tuple(r) for r in _test(df.where("k = 'w1'")).collect()}
    assert oracle.canonical(alone.values()) == oracle.canonical(
        [v for k, v in full.items() if k == "w1"])


@SETTINGS
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=3, max_size=30),
       st.floats(0.5, 1000), st.floats(-100, 100))
def test_correlation_survives_affine_scaling(spark, pts, scale, shift):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in pts], "x double, y double")
    scaled = df.select((F.col("x") * scale + shift).alias("x"), "y")
    r1 = {(r.x, r.y): r.r for r in stats.correlation_pairwise(df, ["x", "y"]).collect()}
    r2 = {(r.x, r.y): r.r for r in stats.correlation_pairwise(scaled, ["x", "y"]).collect()}
    for key, v in r1.items():
        if v is None or r2[key] is None:
            continue
        assert math.isclose(v, r2[key], rel_tol=1e-7, abs_tol=1e-9)
