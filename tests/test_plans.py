"""Plan shape: no Python in the hot path, pruned scans, partitioned panel windows."""

import contextlib
import io
import os

from frostwell.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_no_python_udfs(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for name in ["cold_day_test", "cold_spell_test", "facility_impact", "winterization_candidates",
                 "winter_correlation", "feature_density", "field_daily_table"]:
        plan = _plan(getattr(jobs, name)(spark, folder))
        assert not any(op in plan for op in ("EvalPython", "MapInPandas", "MapInArrow", "PythonUDF")), name


def test_scan_prunes_columns(spark, data_dir):
    df = jobs.cold_day_test(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    scans = [line for line in plan.splitlines() if "station_export" in line and "ReadSchema" in line]
    assert scans
    for scan in scans:
        schema = scan.split("ReadSchema:")[1]
        assert "DAILYMaximumDryBulbTemp" in schema
        assert "DAILYSunrise" not in schema and "MonthlyMeanTemp" not in schema
        assert "DAILYSnowfall" not in schema


def test_panel_windows_are_partitioned(spark, data_dir):
    df = jobs.cold_spell_flags(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("well_key" in w.split("],")[-1] or "well_key" in w for w in windows)
    assert "SinglePartition" not in plan


def test_table_statistics_run_once(spark, data_dir):
    # Each column's bin range is read in several expressions; the range
    # aggregate must still be planned once.
    df = jobs.feature_scatter_bins(spark, os.path.join(data_dir, "sf0.001"))
    text = _formatted(df)
    assert text.count("Subquery:") == 1


def test_facility_flag_reads_the_panel_once(spark, data_dir):
    df = jobs.facility_impact(spark, os.path.join(data_dir, "sf0.001"))
    text = _formatted(df)
    assert "Subquery:" not in text
    scans = [line for line in text.splitlines() if line.startswith("(") and "Scan parquet" in line]
    assert len(scans) <= 2
