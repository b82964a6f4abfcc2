"""Projections, filters, predicates and per-column cleaning of whole tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostwell.functions.dates import as_date, in_months, parse_month_day_year
from frostwell.functions.text import decimal_or_null, normalize_api


def normalize_headers(df: DataFrame, strip_chars: str = "", remove: Iterable[str] = ()) -> DataFrame:
    """Lower-cases names, turns spaces into ``_``, strips trailing characters of
    the set ``strip_chars`` and removes the given substrings.

    ``strip_chars`` is a character set, not a suffix: ``'_(°f)'`` also removes
    a final ``f`` or ``)`` of other names.  Two names that collide raise.
    """
    names = []
    for name in df.columns:
        new = name.lower().replace(" ", "_")
        if strip_chars:
            new = new.rstrip(strip_chars)
        for part in remove:
            new = new.replace(part, "")
        names.append(new)
    if len(set(names)) != len(names):
        raise ValueError(f"normalized column names collide: {names}")
    return df.toDF(*names)


def drop_columns(df: DataFrame, names: Iterable[str] = (), containing: Iterable[str] = ()) -> DataFrame:
    """Drops columns by exact name (case-insensitive) or by substring."""
    exact = {n.lower() for n in names}
    parts = [p.lower() for p in containing]
    doomed = [c for c in df.columns if c.lower() in exact or any(p in c.lower() for p in parts)]
    return df.drop(*doomed)


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drops columns that hold no value at all (one counting pass, then a select)."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns]).first()
    keep = [c for c in df.columns if counts[c] > 0]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def drop_null_rows(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Keeps rows complete in every column, or in the named ones."""
    return df.na.drop(how="any", subset=list(subset) if subset is not None else None)


def daily_summary_rows(df: DataFrame, hourly_col: str, daily_col: str) -> DataFrame:
    """Rows of a mixed export that are daily summaries: no hourly reading, a daily value."""
    return df.where(F.col(hourly_col).isNull() & F.col(daily_col).isNotNull())


def roster_as_of(roster: DataFrame, cutoff, api_width: int = 10) -> DataFrame:
    """Winterized wells functioning on or before ``cutoff``: ``(api, functioning_date)``.

    The sheet's dates are month/day/year; ``TBD``, blanks and impossible dates
    never qualify.  The well number is restored to its stored zero-padded
    form, and an api listed several times keeps its earliest qualifying date.
    """
    parsed = parse_month_day_year("functioning_date")
    return (
        roster.select(normalize_api("api", api_width).alias("api"), parsed.alias("functioning_date"))
        .where(F.col("functioning_date") <= as_date(cutoff))
        .groupBy("api")
        .agg(F.min("functioning_date").alias("functioning_date"))
    )


def period_filter(df: DataFrame, col: str, start=None, end=None, end_inclusive: bool = True) -> DataFrame:
    """Rows dated in ``[start, end]`` (or ``[start, end)``); either end may be open."""
    d = F.col(col)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (d >= as_date(start))
    if end is not None:
        cond = cond & ((d <= as_date(end)) if end_inclusive else (d < as_date(end)))
    return df.where(cond)


def season_filter(df: DataFrame, col: str = "date", months=(12, 1, 2, 3)) -> DataFrame:
    """Rows whose date falls in the given calendar months of any year (default December-March)."""
    return df.where(in_months(col, months))


def key_filter(df: DataFrame, col: str, include: Iterable | None = None,
               exclude: Iterable | None = None) -> DataFrame:
    """Membership filters; exclusion keeps nulls (a missing key is not an excluded one)."""
    c = F.col(col)
    if include is not None:
        df = df.where(c.isin(list(include)))
    if exclude:
        df = df.where(c.isNull() | ~c.isin(list(exclude)))
    return df


def producing_days(df: DataFrame, col: str = "gas") -> DataFrame:
    """Removes zero-output days; null and negative values stay."""
    return df.where(~F.col(col).eqNullSafe(F.lit(0.0)))


def replace_sentinels(df: DataFrame, col: str, mapping: Mapping[str, str | None],
                      substring: bool = False) -> DataFrame:
    """Whole-value (or substring) replacement; a ``None`` target means null."""
    c = F.col(col)
    for old, new in mapping.items():
        if substring and new is not None:
            c = F.replace(c, F.lit(old), F.lit(new))
        elif new is None:
            c = F.when(F.trim(c) != F.lit(old), c)
        else:
            c = F.when(F.trim(c) == F.lit(old), F.lit(new)).otherwise(c)
    return df.withColumn(col, c)


def fill_constant(df: DataFrame, col: str, value=0) -> DataFrame:
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value)))


def coerce_numeric(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Makes every column but ``exclude`` a double; text that is not a plain number becomes null."""
    skip = set(exclude)
    return df.withColumns({c: decimal_or_null(c) for c in df.columns if c not in skip})


def cast_strict(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """ANSI casts: unreadable text fails the job instead of turning into null."""
    return df.withColumns({c: F.trim(F.col(c)).cast(t) if t != "string" else F.col(c).cast(t)
                           for c, t in types.items()})


def parse_dates(df: DataFrame, col: str, fmt: str, to_day: bool = True, out: str | None = None) -> DataFrame:
    """Parses text to a zone-less timestamp, optionally floored to its day."""
    ts = F.to_timestamp_ntz(F.col(col), F.lit(fmt))
    return df.withColumn(out or col, F.to_date(ts) if to_day else ts)
