"""Mixing sources to target weights by pivotal dependent rounding, in DataFrame functions only.

Every source gets a target number of words and every document of it the same expected
number of copies. The whole copies are certain; the fractional rest is rounded by the
pivotal method: two documents trade expected words until one of them holds a whole number,
and the other goes on to the next pair. Trading words, not probabilities, keeps a source's
expected words unchanged at each step, so only the last open document moves a source off
its target. Pairs are formed inside small groups, and what each group leaves open meets
again in the next level of a reduction tree. Documents longer than their source's mean are
rounded first and the shorter ones make up what that missed, so the last open one is short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostwell.llm.host_quality import word_count
from frostwell.llm.row_marks import split_marked
from frostwell.session import written

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_COPIES = 2
GROUP_SIZE = 64


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, max_copies: int = MAX_COPIES
) -> DataFrame:
    """``source``, ``source_size``, ``source_docs`` and ``target`` words of each source.

    Sources, ordered by code point with null last, take the weights in turn. The total is
    ``share`` of all words; a target stops at ``max_copies`` times its source's size and the
    excess goes to the others by weight. Expects ``source`` and ``size``; its window runs
    over the sources, one row each.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(in_turn) - 1) % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight.cast("double")).withColumn("cap", F.col("source_size") * float(max_copies))
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = by_room.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    words = F.sum("source_size").over(everything) * F.lit(share)
    # Of the sources from this one on, each unit of weight gets this many words if all smaller ones are full.
    level = (words - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    sources = sources.withColumn("level", level).withColumn("full", F.col("cap") <= F.col("level") * F.col("weight"))
    open_level = F.min(F.when(~F.col("full"), F.struct(F.col("cap") / F.col("weight"), F.col("level").alias("level")))).over(everything)
    target = F.when(F.col("full"), F.col("cap")).otherwise(open_level["level"] * F.col("weight"))
    return sources.select("source", "source_size", "source_docs", target.alias("target"))


def _with_source(rows: DataFrame, per_source: DataFrame, how: str = "inner", spread: int = 32) -> DataFrame:
    """``rows`` with the columns of ``per_source`` (by ``_source``); each source's rows go to ``spread`` parts, so that a large one fills many tasks."""
    rows = rows.withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(spread)))
    per_source = per_source.withColumn("_of_part", F.explode(F.expr(f"sequence(0L, {spread - 1}L)")))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_of_part"))
    return rows.join(per_source, same, how).drop("_source", "_part", "_of_part")


def _trade(draw: Column, left: Column, right: Column, done: Column) -> Column:
    """One pivotal step of two open documents; the closed one joins ``done``."""
    to_left = F.least((1 - left["share"]) * left["size"], right["share"] * right["size"])
    to_right = F.least(left["share"] * left["size"], (1 - right["share"]) * right["size"])
    up = draw * (to_left + to_right) < to_right
    left_closes = F.when(up, to_left == (1 - left["share"]) * left["size"]).otherwise(to_right == left["share"] * left["size"])
    moved = F.when(up, to_left).otherwise(-to_right)

    def held(row: Column, change: Column) -> Column:
        share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), row["share"] + change / row["size"]))
        return F.struct(row["doc_id"].alias("doc_id"), row["size"].alias("size"), share.alias("share"))

    def closed(row: Column, extra: Column) -> Column:
        return F.array(F.struct(row["doc_id"].alias("doc_id"), extra.cast("int").alias("extra")))

    return F.struct(
        F.when(left_closes, held(right, -moved)).otherwise(held(left, moved)).alias("open"),
        F.concat(done, F.when(left_closes, closed(left, up)).otherwise(closed(right, ~up))).alias("done"),
    )


def _draw(left: Column, right: Column, seed: int) -> Column:
    """A number in [0, 1) that depends on the pair and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(left["doc_id"], right["doc_id"], F.lit(seed)), 11) / F.lit(float(1 << 53))


def round_copies(shares: DataFrame, seed: int = 0, group_size: int = GROUP_SIZE) -> DataFrame:
    """``source``, ``doc_id`` and ``extra`` (0 or 1) for documents with an expected ``share`` of a copy in (0, 1).

    Expects one row for each source and doc_id, with ``size`` above zero. Documents are dealt by
    hash into as many groups as the whole table needs, so that no source, however large, has
    much more than ``group_size`` rows in one. Every level has that many times fewer groups,
    down to a single one, in which a source has a row for each group of the level before.
    """
    rounded, level = None, 0
    rest = shares.select("source", F.struct("doc_id", F.col("size").cast("double").alias("size"), "share").alias("open"))
    groups = rest.count()
    while level == 0 or groups > 1:
        groups = groups // group_size + 1
        level += 1
        spread = rest.withColumn("part", F.pmod(F.xxhash64("open.doc_id", F.lit(seed + 7 * level)), F.lit(groups)))
        order = F.struct(F.xxhash64("open.doc_id", F.lit(seed)).alias("turn"), F.col("open.doc_id"), F.col("open").alias("open"))
        folded = spread.groupBy("source", "part").agg(F.transform(F.array_sort(F.collect_list(order)), lambda x: x["open"]).alias("rows"))
        none = F.array().cast("array<struct<doc_id:bigint,extra:int>>")
        folded = folded.withColumn("first", F.struct(F.col("rows")[0].alias("open"), none.alias("done")))
        folded = folded.select(
            "source",
            F.aggregate(
                F.slice("rows", 2, F.greatest(F.size("rows") - 1, F.lit(0))),
                F.col("first"),
                lambda state, row: _trade(_draw(state["open"], row, seed), state["open"], row, state["done"]),
            ).alias("state"),
        )
        folded = written(folded, "pivotal-level")
        closed = folded.select("source", F.inline("state.done"))
        rounded = closed if rounded is None else rounded.unionByName(closed)
        rest = folded.select("source", "state.open")
    last = F.shiftrightunsigned(F.xxhash64("open.doc_id", F.lit(seed + 1)), 11) / F.lit(float(1 << 53)) < F.col("open.share")
    return rounded.unionByName(rest.select("source", "open.doc_id", last.cast("int").alias("extra")))


def plan_mixture(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = SHARE,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """``source``, ``doc_id``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` words of every document.

    Size is the number of words; a null text has none and is never taken. Rows that share
    source and doc_id are one document and are copied together. The same rows and seed give
    the same plan in any layout.
    """
    sizes = docs.select("source", "doc_id", word_count(F.col("text")).alias("size"))
    sizes = written(sizes.groupBy("source", "doc_id").agg(F.sum("size").alias("size")), "document-sizes")
    targets = source_targets(sizes, weights, share, max_copies)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = written(
        _with_source(sizes, targets.withColumnRenamed("source", "_source"))
        .withColumn("expected", expected)
        .withColumn("long", F.col("size") * F.col("source_docs") > F.col("source_size")),
        "expected-copies",
    )
    long = _with_copies(planned.where("long"), seed)
    missed = long.groupBy(F.col("source").alias("_source")).agg(F.sum((F.col("expected") - F.col("copies")) * F.col("size")).alias("missed"))
    room = planned.where("not long").groupBy(F.col("source").alias("_source")).agg(F.sum("size").alias("room"))
    change = missed.join(room, missed["_source"].eqNullSafe(room["_source"])).select(missed["_source"], (F.col("missed") / F.col("room")).alias("change"))
    made_up = F.col("expected") + F.coalesce("change", F.lit(0.0))
    short = (
        _with_source(planned.where("not long"), change, "left")
        .withColumn("expected", F.greatest(F.lit(0.0), F.least(F.lit(float(max_copies)), made_up)))
        .select(*planned.columns)
    )
    return long.unionByName(_with_copies(short, seed)).select(
        "source", "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def _with_copies(planned: DataFrame, seed: int) -> DataFrame:
    """``planned`` with its ``expected`` copies rounded to whole ``copies``; a document without words gets none."""
    planned = planned.withColumn("whole", F.floor("expected").cast("int")).withColumn("share", F.col("expected") - F.col("whole"))
    extra = round_copies(planned.where("size > 0 and share > 0"), seed).select(
        F.col("source").alias("_source"), F.col("doc_id").alias("_doc"), "extra"
    )
    same = F.col("source").eqNullSafe(F.col("_source")) & F.col("doc_id").eqNullSafe(F.col("_doc"))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce("extra", F.lit(0))).otherwise(0)
    return written(planned.join(extra, same, "left").withColumn("copies", copies).drop("whole", "share", "extra", "_source", "_doc"), "rounded-copies")


def mix(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, each as often as ``plan_mixture`` (with its options) takes it.

    Most documents of a source are taken equally often. Only those taken more or less often
    meet their plan by a shuffle.
    """
    key = F.xxhash64("source", "doc_id").alias("_key")
    usual = F.coalesce(F.round(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    plan = plan_mixture(docs, **options).select("source", "doc_id", "copies", usual.alias("usual"), key)
    sources = plan.groupBy(F.col("source").alias("_source")).agg(F.max("usual").alias("_copies"))
    rows = docs.select(F.struct(*docs.columns).alias("_row"), "source", "doc_id", key)
    others = plan.where("copies <> usual")
    changed, rest = split_marked(rows, "_key", others, "_key")
    exact = plan.select(F.col("source").alias("_source"), F.col("doc_id").alias("_doc"), F.col("copies").alias("_copies"))
    same = F.col("source").eqNullSafe(F.col("_source")) & F.col("doc_id").eqNullSafe(F.col("_doc"))
    taken = _with_source(rest, sources).select("_row", "_copies").union(changed.join(exact, same).select("_row", "_copies"))
    return taken.where("_copies > 0").select("_row", F.explode(F.sequence(F.lit(1), "_copies"))).select("_row.*")
