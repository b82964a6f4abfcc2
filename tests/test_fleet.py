"""Nearest sites, adjusted p-values and the roster's account, on small tables made up for the tests."""

import datetime as dt
import math
import random

import pytest

from frostwell.operators import nearest
from frostwell.operators.ordering import false_discovery_rates
from frostwell.plans import fleet


def _km(a, b):
    (la, oa), (lb, ob) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_nearest_sites_match_all_pairs(spark):
    rng = random.Random(4)
    sites = [(rng.uniform(30, 32), rng.uniform(-102, -100)) for _ in range(40)] + [(89.9, 10.0), (-60.0, 179.9)]
    points = [(rng.uniform(29, 33), rng.uniform(-103, -99)) for _ in range(60)]
    points += [(89.95, -170.0), (-60.0, -179.9), (0.0, 0.0), (45.0, 80.0)] + sites[:2]
    named = [(f"{lat},{lon}", lat, lon) for lat, lon in sites]
    frame = spark.createDataFrame(points + points[:3], "latitude double, longitude double")
    found = nearest.nearest_sites(frame, spark.createDataFrame(named, "site string, latitude double, longitude double")).collect()
    assert len(found) == len(set(points))
    for row in found:
        distance, site = min((_km((row.latitude, row.longitude), (lat, lon)), name) for name, lat, lon in named)
        assert row.site == site and math.isclose(row.distance_km, distance, abs_tol=1e-6)


def test_ties_and_missing_coordinates(spark):
    sites = spark.createDataFrame([("b", 10.0, 21.0), ("a", 10.0, 19.0), ("c", None, 20.0)], "site string, latitude double, longitude double")
    points = spark.createDataFrame([(10.0, 20.0), (None, 20.0), (10.0, float("nan"))], "latitude double, longitude double")
    assert [(r.site, r.latitude) for r in nearest.nearest_sites(points, sites).collect()] == [("a", 10.0)]
    assert nearest.nearest_sites(points, sites.where("site = 'c'")).collect() == []


def test_far_locations_meet_few_sites(spark):
    rng = random.Random(6)
    sites = [(f"s{i}", 40.5 + rng.random() / 5, -108 + rng.random()) for i in range(400)]
    points = [(41.3 + rng.random() / 2, -108 + rng.random()) for _ in range(400)]
    pairs = nearest.near_pairs(spark.createDataFrame(points, "latitude double, longitude double"),
                               spark.createDataFrame(sites, "site string, latitude double, longitude double"))
    assert 400 <= pairs.count() < 4000


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_false_discovery_rates_match_all_pairs(spark, partitions):
    rng = random.Random(5)
    rows = [(group, i, rng.choice([None, 0.0, 0.01, 0.04, 0.04, 1.0, rng.random() ** 3])) for group in ("a", "b") for i in range(150)]
    rows += [("c", 0, None), ("d", 0, 0.2)]
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    found = false_discovery_rates(spark.createDataFrame(rows, "test string, id int, p double"), "test", "p").collect()
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(found) == len(rows)
    for row in found:
        own = [p for group, _, p in rows if group == row.test and p is not None]
        rate = None if row.p is None else min(len(own) * p / sum(q <= p for q in own) for p in own if p >= row.p)
        assert row.q_value is None if rate is None else math.isclose(row.q_value, rate, rel_tol=1e-12)
        assert row.p is None or row.p <= row.q_value <= 1


def test_every_status_of_the_roster(spark):
    began = "1/5/2018"
    roster = spark.createDataFrame(
        [("1", "TBD"), ("2", began), ("3", began), ("4", began), ("5", began), ("6", began), (" 7 ", began), ("7", "01/06/2018")],
        "api string, functioning_date string")
    wells = spark.createDataFrame(
        [(k, f"{k:010d}", "Basin" if k == 3 else " upland", None if k == 4 else 1) for k in (1, 3, 4, 5, 6, 7)],
        "well_id long, api string, business_unit string, facility_key long")
    wells = wells.selectExpr("well_id as well_key", "*", "'w' as well_name", "0d as latitude", "0d as longitude")
    facilities = spark.createDataFrame([(1, "f")], "facility_key long, facility_name string")
    production = spark.createDataFrame([(f"{k:010d}", k) for k in (6, 7, 7)], "api string, well_id long")
    tests = spark.createDataFrame([(6, None), (7, 0.5)], "well_id long, p_two_sided double")
    found = {r.api[-1]: r for r in fleet.roster_reconciliation(production, tests, wells, facilities, roster).collect()}
    wanted = ["not_functioning", "unknown_well", "other_unit", "no_facility", "no_production", "untested", "tested"]
    assert [found[str(k)].status for k in range(1, 8)] == wanted
    assert [found[str(k)].n_days for k in range(1, 8)] == [0, 0, 0, 0, 0, 1, 2]
    assert found["7"].functioning_date == dt.date(2018, 1, 5)
