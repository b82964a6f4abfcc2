"""Cold spells, forecasts, delayed responses and types of days, on small tables made up for the tests."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from frostwell.operators import nearest
from frostwell.plans import cold_spells, day_types, local_weather
from frostwell.sources.schemas import PRODUCTION_MEASURES

DAY = dt.timedelta(days=1)


def _dates(spark, days):
    return spark.createDataFrame([(d,) for d in days], "date date")


def test_cold_spells_end_at_a_gap(spark):
    first = dt.date(2016, 12, 30)
    found = cold_spells.cold_spells(_dates(spark, [first + i * DAY for i in (0, 1, 2, 3, 5, 6, 8, 9, 10)])).collect()
    assert sorted((r.spell_start, r.spell_end, r.spell_days) for r in found) == [
        (first, first + 3 * DAY, 4), (first + 8 * DAY, first + 10 * DAY, 3)]


def test_recovery_counts_from_the_spell_and_ignores_frost_before_it(spark):
    first = dt.date(2017, 1, 20)
    frost = [first + i * DAY for i in (-3, 0, 1, 2, 5, 6, 7)]
    gas = {1: {-15: 9.0, -14: 100.0, -3: 1.0, -1: 100.0, 0: 50.0, 1: None, 2: 70.0, 3: 89.0, 6: 90.0},
           2: {-1: 10.0, 0: 12.0, 2: 3.0, 3: 8.0},  # never back, and no gas in the second spell
           3: {-1: 0.0, 0: 5.0}, 4: {0: 5.0}, 5: {-1: 5.0}}
    rows = [(well, first + i * DAY, g) for well, own in gas.items() for i, g in own.items()]
    production = spark.createDataFrame(rows, "well_key long, date date, gas double")
    found = {(r.well_key, r.spell_start): r for r in cold_spells.cold_spell_recovery(production, _dates(spark, frost + frost)).collect()}
    assert set(found) == {(1, first), (1, first + 5 * DAY), (2, first)}
    own = found[1, first]
    assert (own.normal_gas, own.n_days, own.lost_gas) == (100.0, 2, 80.0)
    assert (own.recovered_on, own.recovery_days) == (first + 6 * DAY, 4)
    own = found[2, first]
    assert (own.n_days, own.lost_gas, own.recovered_on, own.recovery_days) == (2, 5.0, None, None)


def test_forecast_follows_decline_and_temperature(spark):
    rng = random.Random(3)
    rows = []
    for i in range(0, 1000, 3):
        date, t = dt.date(2015, 2, 1) + i * DAY, rng.uniform(-10, 90)
        m = 12 * (date.year - 2015) + date.month - 1
        late = date >= dt.date(2017, 10, 1)
        rows.append((1, date, 500 - 80 * math.log(m) + 0.5 * t + (7 if late else 0), t))
        if late or date < dt.date(2015, 3, 1):
            rows.append((2, date, 5.0 + t, t))  # a single month to learn from
        if late or len(rows) < 4:
            rows.append((3, date, 5.0, t))
    rows += [(1, dt.date(2017, 10, 2), None, 5.0), (1, dt.date(2017, 10, 2), 5.0, None), (1, dt.date(2015, 1, 2), 1e9, 5.0)]
    panel = spark.createDataFrame(rows, "well_key long, date date, gas double, mean_temp_f double")
    found = local_weather.winter_output_forecast(panel).collect()
    assert {r.well_key for r in found} == {1, 2, 3}
    for r in found:
        if r.well_key == 1:
            assert math.isclose(r.temp_effect, 0.5, rel_tol=1e-9) and math.isclose(r.forecast_gas, r.actual_gas - 7 * r.n_days, rel_tol=1e-9)
        else:
            assert r.forecast_gas is None and r.temp_effect is None and r.n_days > 0


def test_response_is_found_at_its_lag(spark):
    rng = random.Random(5)
    first = dt.date(2016, 11, 1)
    temps = [rng.uniform(0, 60) for _ in range(150)]
    weather = [("10.0,20.0", dt.datetime.combine(first + i * DAY, dt.time(h)), t) for i, t in enumerate(temps) for h in (1, 1, 7)]
    weather = spark.createDataFrame(weather, "site string, observed_at timestamp_ntz, temp_f double").selectExpr(
        "*", "temp_f as wind_chill_f", "0d as wind_gusts_mph")
    gas = [(1, first + i * DAY, 100 + 2 * temps[i - 3]) for i in range(3, 150)] + [(2, first + i * DAY, 0.1 * i) for i in range(150)]
    gas = spark.createDataFrame(gas, "well_key long, date date, gas double").selectExpr(
        "*", *[f"0d as {c}" for c in ("oil", "water", "line_pressure", "tubing_pressure", "casing_pressure")], "timestamp'2018-01-01' as loaded_at")
    wells = spark.createDataFrame([(1, 10.0, 20.0), (2, 11.0, 20.0), (3, 10.0, 21.0), (4, None, 20.0)],
                                  "well_key long, latitude double, longitude double")
    found = {(r.well_key, r.lag): r for r in local_weather.temperature_lag_response(gas, wells, weather).collect()}
    assert set(found) == {(well, lag) for well in (1, 2, 3) for lag in range(8)}
    assert [lag for lag in range(8) if found[1, lag].strongest] == [3] and math.isclose(found[1, 3].r, 1)
    winter = [i for i in range(150) if (first + i * DAY).month != 11]
    assert found[1, 7].n == len(winter) == found[2, 0].n
    assert all(found[2, lag].r is None and found[3, lag].n == 0 for lag in range(8))
    assert not any(r.strongest for (well, _), r in found.items() if well != 1)


@pytest.mark.parametrize("points", [
    [(float(x), float(y)) for x, y in np.random.default_rng(1).normal(size=(400, 2))],
    [(0.0, 1.0)] * 300 + [(1.0, 1.0), (2.0, 1.0), (50.0, 1.0)],
    [(0.0, 1.0)] * 5 + [(1.0, 2.0)] * 5,
    [(3.0, 3.0)],
    [],
], ids=["cloud", "repeated", "two", "one", "none"])
def test_rows_lie_nearest_to_their_own_type(spark, points):
    rows = spark.createDataFrame(points, "a double, b double")
    found = day_types.group_rows(rows, ["a", "b"], 4, "a").collect()
    assert sorted((r.a, r.b) for r in found) == sorted(points)
    if not found:
        return
    values, types = np.array([(r.a, r.b) for r in found]), np.array([r.day_type for r in found])
    number = min(4, len(set(points)))
    assert sorted(set(types)) == list(range(1, number + 1))
    deviation = values.std(axis=0)
    scaled = (values - values.mean(axis=0)) / np.where(deviation > 0, deviation, 1)
    centres = np.array([scaled[types == i].mean(axis=0) for i in range(1, number + 1)])
    distances = ((scaled[:, None] - centres) ** 2).sum(axis=2)
    assert (distances.min(axis=1) < distances[np.arange(len(types)), types - 1] - 1e-9).mean() <= 0.01
    means = [values[types == i, 0].mean() for i in range(1, number + 1)]
    assert means == sorted(means)


def _far_field(spark, monkeypatch, days):
    """Made-up tables of 40 wells far from 40 sites, where gas follows the temperature at the nearest site, and the search's arguments."""
    rng = random.Random(8)
    sites = {f"{40 + rng.random() / 5:.4f},{rng.random():.4f}": [rng.uniform(0, 50) for _ in days] for _ in range(40)}
    wells = [(i, 42 + rng.random() / 2, rng.random()) for i in range(40)]
    own = {key: min(sites, key=lambda s: math.dist(_place(lat, lon), _place(*map(float, s.split(","))))) for key, lat, lon in wells}
    weather = [(s, dt.datetime.combine(d, dt.time(6)), t, None, None) for s, temps in sites.items() for d, t in zip(days, temps, strict=True)]
    gas = [(key, d, 100 + 2 * t) for key, s in own.items() for d, t in zip(days, sites[s], strict=True)]
    daily = spark.createDataFrame(gas, "well_key long, date date, gas double").selectExpr(
        "*", "timestamp(date) as loaded_at", *[f"double(null) as {m}" for m in PRODUCTION_MEASURES if m != "gas"])
    searched = []
    monkeypatch.setattr(local_weather, "nearest_sites", lambda *tables: searched.append(tables) or nearest.nearest_sites(*tables))
    return (daily, spark.createDataFrame(wells, "well_key long, latitude double, longitude double"),
            spark.createDataFrame(weather, "site string, observed_at timestamp_ntz, temp_f double, wind_chill_f double, wind_gusts_mph double")), searched


def _place(lat, lon):
    lat, lon = math.radians(lat), math.radians(lon)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)


def test_lag_response_of_wells_far_from_all_sites(spark, monkeypatch):
    tables, searched = _far_field(spark, monkeypatch, [dt.date(2017, 1, 1) + i * DAY for i in range(6)])
    found = [r for r in local_weather.temperature_lag_response(*tables).collect() if r.lag == 0]
    assert len(found) == 40 and all(r.n == 5 and r.r == pytest.approx(1) for r in found)
    assert nearest.near_pairs(*searched[0]).count() < 200


def test_forecast_of_wells_far_from_all_sites(spark, monkeypatch):
    tables, searched = _far_field(spark, monkeypatch, [dt.date(2017, month, day) for month in range(1, 11) for day in (3, 17)])
    found = local_weather.winter_output_forecast(local_weather.local_weather_panel(*tables)).collect()
    assert len(found) == 40 and all(r.n_days == 2 and r.forecast_gas == pytest.approx(r.actual_gas) for r in found)
    assert nearest.near_pairs(*searched[0]).count() < 200
