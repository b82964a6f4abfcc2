"""Every job with reference SQL returns what the SQL returns, on clean and on dirty tables."""

import os

import pytest

import oracle
from frostwell.plans import field_sql, fleet_sql, jobs, sites_sql, winterization_sql

CASES = sorted(
    (name[:-4].lower(), getattr(mod, name))
    for mod in (winterization_sql, field_sql, sites_sql, fleet_sql)
    for name in dir(mod) if name.endswith("_SQL") and not (mod is fleet_sql and hasattr(sites_sql, name))
)

# Dirty copy of the tables (nulls, repeated rows and keys) beside the scale folders.
ODD = "odd"


def _folder(data_dir: str, name: str) -> str:
    path = os.path.join(data_dir, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir), name)
    return path


@pytest.fixture(scope="module")
def odd_con(data_dir):
    return oracle.duck(_folder(data_dir, ODD))


@pytest.fixture(scope="module")
def sf_con(data_dir):
    return oracle.duck(_folder(data_dir, "sf0.01"))


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_on_dirty_tables(spark, data_dir, odd_con, name, sql):
    df = getattr(jobs, name)(spark, _folder(data_dir, ODD))
    assert oracle.compare(df, odd_con, sql) == []


FLAGSHIP = ["cold_day_test", "cold_spell_test", "facility_impact", "site_correlation",
            "winter_correlation", "field_feature_table", "site_daily_weather", "local_weather_panel",
            "winterization_discoveries", "winterization_control_study", "winterization_candidates",
            "winterization_savings", "roster_reconciliation"]


@pytest.mark.parametrize("name", FLAGSHIP)
def test_matches_reference_at_sf001(spark, data_dir, sf_con, name):
    sql = dict(CASES)[name]
    df = getattr(jobs, name)(spark, _folder(data_dir, "sf0.01"))
    assert oracle.compare(df, sf_con, sql) == []
