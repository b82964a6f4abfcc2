"""Statistics as distributed aggregates.

Tests, line fits, z-scores and correlations are all computed from grouped
moments (count, mean, centred sums of squares and cross products, which
Spark's ``var_*``, ``covar_*`` and ``regr_*`` aggregates keep in a
numerically stable form).  Group statistics are joined back on their keys or,
for a whole table, read as scalar subqueries; no group's rows are ever
collected in one place.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostwell.functions.stats import two_sided_t_p, welch_columns

# How the co-moments of many tasks and keys are merged, see ``comoments``.
MERGE_PARTS = 256
HELD_KEYS = 1000

TEST_COLUMNS = ["n_baseline", "n_treatment", "t", "t_cal", "dof", "p_two_sided"]


def with_table_statistics(df: DataFrame, stats: Sequence[Column], name: str = "_stats") -> DataFrame:
    """Adds whole-table aggregates of ``df`` as one struct column ``name``.

    The aggregate is a single scalar subquery projected once; expressions
    then read its fields from the column.  Referencing the subquery itself in
    many expressions would plan (and run) it once per reference.
    """
    return df.withColumn(name, df.select(F.struct(*stats)).scalar())


def _weighted_moments(df: DataFrame, keys: Sequence[str], weight: Column,
                      samples: dict[str, tuple[Column, Column, str]]) -> DataFrame:
    """Row count, value count, mean and variance of each sample of ``(inside, value, count name)``."""
    each, means, aggs = Window.partitionBy(*keys), {}, []
    for s, (inside, v, count) in samples.items():
        w = F.when(v.isNotNull(), weight)
        means[f"_m_{s}"] = F.try_divide(F.sum(w * v).over(each), F.sum(w).over(each))
        n = F.coalesce(F.sum(w), F.lit(0))
        aggs += [F.coalesce(F.sum(F.when(inside, weight)), F.lit(0)).alias(count), n.alias(f"_g_{s}"),
                 F.first(f"_m_{s}").alias(f"_m_{s}"),
                 F.when(n > 1, F.sum(w * F.pow(v - F.col(f"_m_{s}"), 2)) / (n - 1)).alias(f"_v_{s}")]
    return df.withColumns(means).groupBy(*keys).agg(*aggs)


def welch_test(df: DataFrame, keys: Sequence[str], value: str, in_baseline: Column,
               in_treatment: Column, nulls: str = "propagate", weight: str | None = None) -> DataFrame:
    """Per key, Welch's t-test of ``value`` in the baseline rows against the treatment rows.

    One grouped aggregate computes both samples' moments.  ``t`` is baseline
    minus treatment.  With ``nulls='propagate'`` a null value in a sample
    makes ``t``, ``dof`` and ``p_two_sided`` null, and ``t_cal`` (treatment
    minus baseline) uses the non-null moments with counts that include the
    null rows.  With ``nulls='omit'`` null values leave the samples first and
    ``t_cal = -t``.  Fewer than two rows or a zero standard error give null
    statistics.  Every key of ``df`` gets a row.

    ``weight`` names a column with the number of equal rows that each row
    stands for.  The weighted variance is taken around the mean, which a
    window per key puts beside the rows.
    """
    v = F.col(value)
    a_in = F.coalesce(in_baseline, F.lit(False))
    b_in = F.coalesce(in_treatment, F.lit(False))
    if nulls == "omit":
        a_in = a_in & v.isNotNull()
        b_in = b_in & v.isNotNull()
    elif nulls != "propagate":
        raise ValueError("nulls must be 'propagate' or 'omit'")
    a, b = F.when(a_in, v), F.when(b_in, v)
    if weight is None:
        moments = df.groupBy(*keys).agg(
            F.count_if(a_in).alias("n_baseline"), F.count(a).alias("_g_a"),
            F.avg(a).alias("_m_a"), F.var_samp(a).alias("_v_a"),
            F.count_if(b_in).alias("n_treatment"), F.count(b).alias("_g_b"),
            F.avg(b).alias("_m_b"), F.var_samp(b).alias("_v_b"),
        )
    else:
        moments = _weighted_moments(df, keys, F.col(weight), {
            "a": (a_in, a, "n_baseline"), "b": (b_in, b, "n_treatment")})
    n_a, n_b = F.col("n_baseline"), F.col("n_treatment")
    m_a, m_b, v_a, v_b = (F.col(c) for c in ("_m_a", "_m_b", "_v_a", "_v_b"))
    complete = (F.col("_g_a") == n_a) & (F.col("_g_b") == n_b)
    w = welch_columns(n_a, m_a, v_a, n_b, m_b, v_b)
    t = F.when(complete, w["t"])
    dof = F.when(complete, w["dof"])
    t_cal = F.try_divide(m_b - m_a, w["se"])
    out = moments.select(*keys, n_a.alias("n_baseline"), n_b.alias("n_treatment"),
                         t.alias("t"), t_cal.alias("t_cal"), dof.alias("dof"))
    return out.withColumn("p_two_sided", two_sided_t_p(F.col("t"), F.col("dof")))


def significance_verdict(tests: DataFrame, alpha: float = 0.05, direction: str = "decrease") -> DataFrame:
    """Adds ``p_value = p_two_sided / 2`` and ``significant`` (``yes``/``no``).

    ``yes`` needs ``p_two_sided <= alpha`` and a baseline-minus-treatment ``t``
    of the chosen sign: positive for ``decrease`` (output fell), negative for
    ``increase``.
    """
    sign = F.col("t") > 0 if direction == "decrease" else F.col("t") < 0
    cond = F.coalesce((F.col("p_two_sided") <= F.lit(alpha)) & sign, F.lit(False))
    return tests.withColumns({
        "p_value": F.col("p_two_sided") / F.lit(2.0),
        "significant": F.when(cond, F.lit("yes")).otherwise(F.lit("no")),
    })


def _line_coefficients(x: Column, y: Column):
    n = F.regr_count(y, x)
    sxx = F.regr_sxx(y, x)
    ok = (n >= 2) & (sxx > 0)
    return F.when(ok, F.regr_slope(y, x)), F.when(ok, F.regr_intercept(y, x))


def fit_line(df: DataFrame, x: str, y: str, keys: Sequence[str] = ()) -> DataFrame:
    """Least-squares line of ``y`` on ``x``: adds ``slope``, ``intercept`` and ``fitted``.

    Per key the coefficients are a grouped aggregate joined back on the keys;
    for a whole table they are one scalar subquery.  Null when fewer than two
    points remain or ``x`` is constant.
    """
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    slope, intercept = _line_coefficients(xc, yc)
    if keys:
        coef = df.groupBy(*keys).agg(slope.alias("slope"), intercept.alias("intercept"))
        out = df.join(coef, list(keys), "left")
    else:
        out = with_table_statistics(df, [slope.alias("slope"), intercept.alias("intercept")])
        out = out.withColumns({"slope": F.col("_stats.slope"),
                               "intercept": F.col("_stats.intercept")}).drop("_stats")
    return out.withColumn("fitted", F.col("slope") * xc + F.col("intercept"))


def fit_decline_curve(monthly: DataFrame, keys: Sequence[str] = ("well_id",),
                      index: str = "month_index", value: str = "mean_gas") -> DataFrame:
    """Per key, unweighted ``value = a + b * ln(index)`` over the months with ``index > 0``.

    Months at or before the origin have no finite log and are left out.  One
    distinct month gives ``b = 0`` and ``a`` its mean.  Adds ``fitted``,
    ``slope`` and ``intercept``.  The window spans one well's months, which
    the calendar bounds.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*keys)
    rows = monthly.where(F.col(index) > 0)
    lx = F.ln(F.col(index).cast("double"))
    y = F.col(value)
    n = F.regr_count(y, lx).over(w)
    sxx = F.regr_sxx(y, lx).over(w)
    ok = (n >= 2) & (sxx > 0)
    slope = F.when(ok, F.regr_slope(y, lx).over(w)).otherwise(F.lit(0.0))
    intercept = F.when(ok, F.regr_intercept(y, lx).over(w)).otherwise(F.avg(y).over(w))
    out = rows.withColumns({"slope": slope, "intercept": intercept})
    return out.withColumn("fitted", F.col("intercept") + F.col("slope") * lx)


def decline_coefficients(index: Column, value: Column) -> tuple[Column, Column]:
    """Aggregates for the curve of :func:`fit_decline_curve`: its intercept and slope over a group's months."""
    x = F.ln(F.when(index > 0, index.cast("double")))
    slope, intercept = _line_coefficients(x, value)
    return F.coalesce(intercept, F.avg(F.when(x.isNotNull(), value))), F.coalesce(slope, F.lit(0.0))


def join_summary(df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner",
                 spread: int = 32) -> DataFrame:
    """Rows joined to the one ``summary`` row of their key, each key's rows spread over ``spread`` parts.

    If the summary is too large to broadcast, the join shuffles by key and
    part, so a key that holds a large share of the rows fills many tasks.
    """
    part = F.pmod(F.xxhash64(*df.columns), F.lit(spread))
    parts = summary.withColumn("_part", F.explode(F.expr(f"sequence(0L, {spread - 1}L)")))
    return df.withColumn("_part", part).join(parts, [*keys, "_part"], how).drop("_part")


def _moments_struct(cols: Sequence[str]) -> list[Column]:
    out = []
    for c in cols:
        v = F.col(c).cast("double")
        out += [F.avg(v).alias(f"{c}__mean"), F.stddev_pop(v).alias(f"{c}__sd")]
    return out


def standardize(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = (),
                suffix: str = "") -> DataFrame:
    """Z-scores with the population deviation, over each column's non-null values.

    A column with zero deviation scores 0; null values stay null.  Statistics
    are a grouped aggregate joined back on the keys, or one scalar subquery.
    """
    stats_cols = _moments_struct(cols)
    if keys:
        stats = df.groupBy(*keys).agg(*stats_cols)
        base = join_summary(df, stats, keys, "left")
        mean = {c: F.col(f"{c}__mean") for c in cols}
        sd = {c: F.col(f"{c}__sd") for c in cols}
    else:
        base = with_table_statistics(df, stats_cols)
        mean = {c: F.col("_stats").getField(f"{c}__mean") for c in cols}
        sd = {c: F.col("_stats").getField(f"{c}__sd") for c in cols}
    z = {}
    for c in cols:
        v = F.col(c).cast("double")
        z[c + suffix] = F.when(v.isNull(), None).when(sd[c] == 0, F.lit(0.0)).otherwise(
            (v - mean[c]) / sd[c])
    out = base.withColumns(z)
    if keys:
        return out.drop(*[f"{c}__{k}" for c in cols for k in ("mean", "sd")])
    return out.drop("_stats")


def _pairs(cols: Sequence[str], diagonal: bool = True) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(cols) for b in cols[i + (0 if diagonal else 1):]]


def _upper_pairs(p: int) -> Column:
    """Indices ``k = i * p + j`` of the pairs ``j >= i`` of ``p`` columns, built inside Spark."""
    return F.expr(f"filter(sequence(0, {p * p - 1}), k -> k % {p} >= k div {p})")


def _names(cols: Sequence[str]) -> Column:
    return F.array(*[F.lit(c) for c in cols])


def pair_moments(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Co-moments of every unordered pair of columns (diagonal included), per key.

    Each row is expanded into one ``(x, y, xv, yv)`` record per pair inside
    its task and immediately partially aggregated, so the shuffle carries at
    most one buffer per task, key and pair.  Output: ``keys, x, y, n, sxy,
    sxx, syy, mean_x, mean_y`` over the rows where both values are present.
    """
    p = len(cols)
    vals = F.array(*[F.col(c).cast("double") for c in cols]).alias("_v")
    expanded = df.select(*keys, vals, _names(cols).alias("_c"),
                         F.explode(_upper_pairs(p)).alias("_k"))
    i = (F.col("_k") / p).cast("int")
    j = F.col("_k") % p
    long = expanded.select(*keys, F.col("_c")[i].alias("x"), F.col("_c")[j].alias("y"),
                           F.col("_v")[i].alias("xv"), F.col("_v")[j].alias("yv"))
    xv, yv = F.col("xv"), F.col("yv")
    return long.groupBy(*keys, "x", "y").agg(
        F.regr_count(yv, xv).alias("n"),
        F.regr_sxy(yv, xv).alias("sxy"),
        F.regr_sxx(yv, xv).alias("sxx"),
        F.regr_syy(yv, xv).alias("syy"),
        F.regr_avgx(yv, xv).alias("mean_x"),
        F.regr_avgy(yv, xv).alias("mean_y"),
    )


def _pearson(n: Column, sxy: Column, sxx: Column, syy: Column) -> Column:
    ok = (n >= 2) & (sxx > 0) & (syy > 0)
    return F.when(ok, F.try_divide(sxy, F.sqrt(sxx * syy)))


def _mirror(upper: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upper triangle -> both orders of every pair, diagonal once."""
    both = F.array(
        F.struct(F.col("x").alias("x"), F.col("y").alias("y")),
        F.struct(F.col("y").alias("x"), F.col("x").alias("y")),
    )
    flipped = upper.select(*keys, "r", "n", F.explode(F.array_distinct(both)).alias("p"))
    return flipped.select(*keys, F.col("p.x").alias("x"), F.col("p.y").alias("y"), "r", "n")


def correlation_pairwise(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Pearson correlation of every ordered pair, each pair over its own complete rows.

    ``r`` is null when fewer than two rows remain or either column is constant
    over them; ``n`` is the pair's row count.
    """
    m = pair_moments(df, cols, keys)
    upper = m.select(*keys, "x", "y", _pearson(F.col("n"), F.col("sxy"), F.col("sxx"),
                                               F.col("syy")).alias("r"), "n")
    return _mirror(upper, keys)


def listwise_rows(df: DataFrame, cols: Sequence[str], keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Per key: drop the columns that are null in every row, then the incomplete rows.

    Returns ``(rows, present)``: the complete rows, and one row per key with a
    boolean ``<col>__present`` per column.  Presence is a grouped count joined
    back on the keys (one small row per key), never a per-key window, so a
    key holding a large share of the rows stays spread over many tasks.
    """
    present = df.groupBy(*keys).agg(*[(F.count(c) > 0).alias(f"{c}__present") for c in cols])
    joined = join_summary(df, present, keys)
    keep = F.lit(True)
    for c in cols:
        keep = keep & (F.col(c).isNotNull() | ~F.col(f"{c}__present"))
    rows = joined.where(keep).drop(*[f"{c}__present" for c in cols])
    return rows, present


def comoments(df: DataFrame, cols: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Per key: row count, means, centred co-moment matrix, minima and maxima of ``cols``.

    Each task reduces its rows to one small summary per key with NumPy (exact
    two-pass moments per Arrow batch, merged with Chan's update); the shuffle
    then carries small summaries only, which merge in two steps: first within
    each of ``MERGE_PARTS`` parts of the map tasks, then per key.  A task sends
    its summaries on once it holds ``HELD_KEYS`` of them.  Nulls must already be removed from present
    columns; a wholly absent column yields meaningless numbers that callers
    drop.  ``m2`` is the row-major flattened p x p matrix.
    """
    import numpy as np
    import pandas as pd
    from pyspark import TaskContext

    # Nested so that the functions below ship to executors by value and need
    # no copy of this package there.
    def _combine(a, b):
        """Chan's pairwise update of ``(n, mean, m2, min, max)`` summaries."""
        n_a, m_a, s_a, lo_a, hi_a = a
        n_b, m_b, s_b, lo_b, hi_b = b
        n = n_a + n_b
        d = m_b - m_a
        return (n, m_a + d * (n_b / n), s_a + s_b + np.outer(d, d) * (n_a * n_b / n),
                np.minimum(lo_a, lo_b), np.maximum(hi_a, hi_b))

    cols = list(cols)
    keys = list(keys)
    key_fields = [df.schema[k].simpleString().split(":", 1)[1] for k in keys]
    schema = ", ".join([f"`{k}` {t}" for k, t in zip(keys, key_fields)]
                       + ["part int", "n long", "mean array<double>", "m2 array<double>",
                          "lo array<double>", "hi array<double>"])

    merge_parts, held_keys = MERGE_PARTS, HELD_KEYS

    def emit(acc, part=0):
        rows = {k: [key[i] for key in acc] for i, k in enumerate(keys)}
        vals = list(acc.values())
        rows.update(part=part, n=[int(v[0]) for v in vals], mean=[v[1] for v in vals],
                    m2=[v[2].ravel() for v in vals], lo=[v[3] for v in vals], hi=[v[4] for v in vals])
        return pd.DataFrame(rows)

    def partial(batches):
        part = TaskContext.get().partitionId() % merge_parts
        acc = {}
        for pdf in batches:
            for key, g in pdf.groupby(keys, sort=False, dropna=False):
                key = key if isinstance(key, tuple) else (key,)
                x = np.nan_to_num(g[cols].to_numpy(dtype=float))
                m = x.mean(axis=0)
                d = x - m
                summary = (float(len(x)), m, d.T @ d, x.min(axis=0), x.max(axis=0))
                acc[key] = _combine(acc[key], summary) if key in acc else summary
            if len(acc) >= held_keys:
                yield emit(acc, part)
                acc = {}
        if acc:
            yield emit(acc, part)

    def merge(pdf):
        p = len(cols)
        acc = None
        for r in pdf.itertuples(index=False):
            summary = (float(r.n), np.asarray(r.mean), np.asarray(r.m2).reshape(p, p),
                       np.asarray(r.lo), np.asarray(r.hi))
            acc = summary if acc is None else _combine(acc, summary)
        key = tuple(pdf.iloc[0][k] for k in keys)
        return emit({key: acc})

    parts = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in cols]).mapInPandas(partial, schema)
    merged = parts.groupBy(*keys, "part").applyInPandas(merge, schema)
    return merged.groupBy(*keys).applyInPandas(merge, schema).drop("part")


def correlation_listwise(df: DataFrame, cols: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Per key, Pearson correlation over complete rows after dropping wholly empty columns.

    One row per key and ordered pair of the key's remaining columns, diagonal
    included; ``n`` is the number of complete rows.  The co-moments come from
    :func:`comoments` (map-side partial summaries, merged per key); a column
    whose minimum equals its maximum is constant and gives a null ``r``.
    """
    cols = list(cols)
    p = len(cols)
    rows, present = listwise_rows(df, cols, keys)
    mom = comoments(rows, cols, keys)
    wide = present.join(mom, list(keys), "left").select(
        *keys, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "m2", "lo", "hi",
        F.array(*[F.col(f"{c}__present") for c in cols]).alias("_pres"),
        _names(cols).alias("_c"), F.explode(_upper_pairs(p)).alias("_k"))
    i = (F.col("_k") / p).cast("int")
    j = F.col("_k") % p
    m2, lo, hi, pres = F.col("m2"), F.col("lo"), F.col("hi"), F.col("_pres")
    sxy, sxx, syy = m2[F.col("_k")], m2[i * p + i], m2[j * p + j]
    const = (lo[i] == hi[i]) | (lo[j] == hi[j])
    ok = (F.col("n") >= 2) & ~F.coalesce(const, F.lit(True)) & (sxx > 0) & (syy > 0)
    upper = wide.where(pres[i] & pres[j]).select(
        *keys, F.col("_c")[i].alias("x"), F.col("_c")[j].alias("y"),
        F.when(ok, sxy / F.sqrt(sxx * syy)).alias("r"), "n")
    return _mirror(upper, keys)


def unstack_matrix(matrix: DataFrame, index: str = "x", name: str = "y", value: str = "r") -> DataFrame:
    """Square matrix (one row per ``index``, one column per name) -> ``(x, y, r)`` rows."""
    cols = [c for c in matrix.columns if c != index]
    return matrix.unpivot(index, cols, name, value)


def scatter_bins(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Joint distribution of each ordered pair of different columns as binned counts.

    Each column is cut into ``bins`` equal-width intervals from its minimum to
    its maximum (the maximum in the last bin; a constant column in bin 1).
    Only non-empty cells appear.
    """
    df = with_table_statistics(df, [f for c in cols for f in (
        F.min(F.col(c).cast("double")).alias(f"{c}__lo"),
        F.max(F.col(c).cast("double")).alias(f"{c}__hi"))])
    rng = F.col("_stats")
    binned = {}
    for c in cols:
        v = F.col(c).cast("double")
        lo, hi = rng.getField(f"{c}__lo"), rng.getField(f"{c}__hi")
        raw = F.floor(F.lit(float(bins)) * (v - lo) / (hi - lo)) + 1
        binned[c] = F.when(v.isNull(), None).when(hi > lo, F.least(raw, F.lit(bins))).otherwise(
            F.lit(1)).cast("int")
    recs = F.array(*[
        F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"),
                 binned[a].alias("x_bin"), binned[b].alias("y_bin"))
        for a in cols for b in cols if a != b
    ])
    long = df.select(F.inline(recs)).where(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
    return long.groupBy("x", "y", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n"))


def kernel_density(df: DataFrame, cols: Sequence[str], points: int = 1000) -> DataFrame:
    """Gaussian kernel density of each column on an even grid from its min to its max.

    Bandwidth ``h = s * n^(-1/5)`` (Scott's rule, ``s`` the sample deviation).
    Repeated values are counted first, then each distinct value adds its
    weighted kernel to every grid point inside its task; the sum per grid
    point is a partial aggregate.  Columns with fewer than two values or no
    spread have no rows.  Output: ``column, point, x, density``.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in cols
    ])).alias("r")).select("r.column", "r.v").where(F.col("v").isNotNull())
    stats = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
        F.min("v").alias("lo"), F.max("v").alias("hi"),
    ).where((F.col("n") >= 2) & (F.col("hi") > F.col("lo")) & (F.col("s") > 0))
    weights = long.groupBy("column", "v").agg(F.count(F.lit(1)).alias("w"))
    # One row per column: broadcasting it is bounded by the number of columns.
    grid = weights.join(F.broadcast(stats), "column", "inner").select(
        "column", "v", "w", "n", "s", "lo", "hi",
        F.posexplode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point", "_i"))
    h = F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    step = (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    x = F.when(F.col("point") == points - 1, F.col("hi")).otherwise(
        F.col("point").cast("double") * step + F.col("lo"))
    contrib = grid.select("column", "point", x.alias("x"), h.alias("h"), "n", "w", "v")
    k = F.col("w") * F.exp(-F.pow(F.col("x") - F.col("v"), 2) / (F.lit(2.0) * F.col("h") * F.col("h")))
    dens = contrib.groupBy("column", "point").agg(
        F.first("x").alias("x"), F.sum(k).alias("_k"), F.first("n").alias("n"), F.first("h").alias("h"))
    norm = F.col("n").cast("double") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    return dens.select("column", F.col("point").cast("int").alias("point"), "x",
                       (F.col("_k") / norm).alias("density"))
