"""Window operators over ordered series.

Every operator takes partition ``keys`` and an explicit ``order``; rows are
never ordered by arrival.  Panel data is always partitioned (by well), and a
well contributes at most a few rows per calendar day, so each window
partition is bounded by the calendar, not by the size of the data.  With no
keys, the window covers a single daily series (one row per day).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _spec(keys: Sequence[str], order: Sequence[str | Column]):
    return Window.partitionBy(*keys).orderBy(*order)


def rolling(df: DataFrame, col: str, n: int, how: str, out: str,
            keys: Sequence[str] = (), order: Sequence[str | Column] = ("date",)) -> DataFrame:
    """Trailing ``how`` (max, min, avg) over this row and the ``n-1`` before it.

    Null unless the frame holds ``n`` rows and none of them is null.
    """
    w = _spec(keys, order).rowsBetween(-(n - 1), 0)
    fn = {"max": F.max, "min": F.min, "avg": F.avg, "mean": F.avg}[how]
    return df.withColumn(out, F.when(F.count(col).over(w) == n, fn(col).over(w)))


def rolling_max(df: DataFrame, col: str, sizes: Sequence[int] = (3, 5), keys: Sequence[str] = (),
                order: Sequence[str | Column] = ("date",), name: str = "max_{n}_day") -> DataFrame:
    """Trailing maxima of ``col`` for each window size, as ``max_3_day``, ``max_5_day``."""
    for n in sizes:
        df = rolling(df, col, n, "max", name.format(n=n), keys, order)
    return df


def rolling_min(df: DataFrame, col: str, n: int = 5, out: str = "max_temp_wind",
                keys: Sequence[str] = (), order: Sequence[str | Column] = ("date",)) -> DataFrame:
    """Trailing minimum (the historical name of the output says max)."""
    return rolling(df, col, n, "min", out, keys, order)


def rolling_mean(df: DataFrame, col: str, n: int = 5, out: str = "mean_temp_wind",
                 keys: Sequence[str] = (), order: Sequence[str | Column] = ("date",)) -> DataFrame:
    return rolling(df, col, n, "avg", out, keys, order)


def fill_gaps(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = (),
              order: Sequence[str | Column] = ("date",)) -> DataFrame:
    """Forward fill, then backward fill of the gaps left at the start.

    A null takes the latest earlier non-null value of its column; leading nulls
    take the first non-null value of the partition.  The backward step uses a
    whole-partition frame (computed once) instead of an unbounded-following
    frame, which Spark would re-evaluate per row.
    """
    before = _spec(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    whole = _spec(keys, order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumns({
        c: F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(before),
                      F.first(c, ignorenulls=True).over(whole))
        for c in cols
    })


def forward_fill(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = (),
                 order: Sequence[str | Column] = ("date",)) -> DataFrame:
    before = _spec(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(before) for c in cols})


def backward_fill(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = (),
                  order: Sequence[str | Column] = ("date",)) -> DataFrame:
    """Fills from the next value, as a forward fill in reversed order."""
    rev = [(F.col(o) if isinstance(o, str) else o).desc() for o in order]
    after = Window.partitionBy(*keys).orderBy(*rev).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(after) for c in cols})


def first_difference(df: DataFrame, col: str, out: str, keys: Sequence[str] = (),
                     order: Sequence[str | Column] = ("date",)) -> DataFrame:
    """``x[t] - x[t-1]``; null on the first row."""
    w = _spec(keys, order)
    return df.withColumn(out, (F.col(col) - F.lag(col, 1).over(w)).cast("double"))


def lagged_difference(df: DataFrame, col: str, out: str, lag: int = 1, keys: Sequence[str] = (),
                      order: Sequence[str | Column] = ("date",)) -> DataFrame:
    """``x[t-lag] - x[t-lag-1]``: the change ``lag`` rows before this one."""
    w = _spec(keys, order)
    return df.withColumn(out, (F.lag(col, lag).over(w) - F.lag(col, lag + 1).over(w)).cast("double"))


def rolling_slope(df: DataFrame, y: str, x: str, out: str, n: int = 2, keys: Sequence[str] = (),
                  order: Sequence[str | Column] = ("date",)) -> DataFrame:
    """Least-squares slope of ``y`` on ``x`` over this row and the ``n-1`` before it.

    0 on the first ``n-1`` rows.  For two rows the slope is the difference
    quotient, computed directly.
    """
    w = _spec(keys, order)
    if n == 2:
        slope = F.try_divide((F.col(y) - F.lag(y, 1).over(w)).cast("double"),
                             (F.col(x) - F.lag(x, 1).over(w)).cast("double"))
    else:
        slope = F.regr_slope(F.col(y).cast("double"), F.col(x).cast("double")).over(
            w.rowsBetween(-(n - 1), 0))
    return df.withColumn(out, F.when(F.row_number().over(w) < n, F.lit(0.0)).otherwise(slope))


def relative_decay(df: DataFrame, col: str, out: str = "step", keys: Sequence[str] = (),
                   order: Sequence[str | Column] = ("month",)) -> DataFrame:
    """``(previous - current) / previous``; null on the first row and for a zero previous."""
    prev = F.lag(col, 1).over(_spec(keys, order))
    return df.withColumn(out, F.try_divide(prev - F.col(col), prev))


def attach_group_mean(panel: DataFrame, values: DataFrame, col: str, keys: Sequence[str],
                      out: str) -> DataFrame:
    """Puts each key's mean of ``col`` (from ``values``) on every row of ``panel``."""
    means = values.groupBy(*keys).agg(F.avg(col).alias(out))
    return panel.join(means, list(keys), "left")


def day_index(df: DataFrame, date: str = "date", out: str = "day_count",
              keys: Sequence[str] = ()) -> DataFrame:
    """Whole days since the earliest date (of the key, or of the table)."""
    if keys:
        first = F.min(date).over(Window.partitionBy(*keys))
    else:
        first = df.select(F.min(date)).scalar()
    return df.withColumn(out, F.datediff(F.col(date), first).cast("int"))
