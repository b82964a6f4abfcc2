"""Quality rules per document and per host, in DataFrame functions only.

Each document gets whole-text measures and fails when it is short or mostly repeats
itself, or when it breaks one of the looser method rules. Failures are summed per host and
the host's rate is shrunk towards the rate of all hosts: a beta distribution is fitted
to the hosts' rates by moments, so a host with two documents is judged mildly and one with
thousands by its own record. Documents of rejected hosts go with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostwell.session import written

SPACES = "\t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: A host goes when its shrunk failure rate is above this.
MAX_HOST_RATE = 0.7

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def word_array(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")


def word_count(text: Column) -> Column:
    return F.when(text.isNull(), 0).otherwise(F.size(word_array(text))).cast("long")


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (long).

    A null text counts as empty and gives zeros. ``n_dup_lines`` counts lines with a word
    that equal an earlier line; ``n_repeat_words`` the words inside three-word windows that
    stand in the text more than once. Columns of these names in ``docs`` are replaced.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    letters = F.char_length(F.translate(whole, " " + SPACES, ""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.drop(*MEASURES)
        .withColumn("_hashes", F.transform(word_array(whole), lambda word: F.xxhash64(word)))
        .withColumn("_lines", lines)
        .withColumn(
            "_windows",
            F.expr(
                "transform(slice(_hashes, 1, greatest(size(_hashes) - 2, 0)),"
                " (h, i) -> xxhash64(h, get(_hashes, i + 1), get(_hashes, i + 2)))"
            ),
        )
        .withColumn(
            "_ordered",
            F.when(
                F.size(F.array_distinct("_windows")) < F.size("_windows"),
                F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
            ),
        )
        .withColumn(
            "_repeats",
            F.when(F.col("_ordered").isNotNull(), F.expr(
                """transform(filter(transform(_ordered, (w, i) -> struct(w.at as at,
                     w.hash <=> get(_ordered, i - 1).hash or w.hash <=> get(_ordered, i + 1).hash as twice)),
                     w -> w.twice), w -> w.at)""")),
        )
        .withColumn("n_words", F.size("_hashes").cast("long"))
        .withColumn("word_chars", letters.cast("long"))
        .withColumn("n_symbols", (F.char_length(whole) - F.char_length(F.translate(whole, SYMBOLS, ""))).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn(
            "n_repeat_words",
            F.coalesce(
                F.expr(
                    """aggregate(array_sort(_repeats), struct(-3 as last, 0L as covered),
                         (s, at) -> struct(at as last, s.covered + least(3, at - s.last) as covered), s -> s.covered)"""
                ),
                F.lit(0),
            ).cast("long"),
        )
        .drop("_hashes", "_lines", "_windows", "_ordered", "_repeats")
    )


def base_failure() -> Column:
    """Too short, or more than half of the words stand in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def rule_failure() -> Column:
    """The failures that count against a host: the base rule, many symbols, odd word lengths or many repeated lines."""
    words = F.col("n_words")
    return (
        base_failure()
        | (10 * F.col("n_symbols") > 5 * words)
        | (F.col("word_chars") > 20 * words)
        | (F.col("word_chars") < 2 * words)
        | (5 * F.col("n_dup_lines") > words)
    )


def host_verdicts(measured: DataFrame, host: str, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per host: ``host``, ``host_docs``, ``host_failures``, ``host_rate`` (shrunk) and ``host_kept``.

    The prior's mean is the failure rate of all documents and its strength comes from how
    far the hosts' own rates scatter beyond what their sizes explain; hosts that scatter no
    more than that share one rate. A null host is a host of its own. No rows give no hosts.
    """
    hosts = measured.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("host_docs"), F.sum(rule_failure().cast("long")).alias("host_failures")
    )
    hosts = written(hosts, "host-failures")
    rate = F.col("host_failures") / F.col("host_docs")
    total = hosts.agg(F.sum("host_failures").alias("f"), F.sum("host_docs").alias("n"), F.count("*").alias("k")).first()
    mean = total.f / total.n if total.n else 0.0
    # Spread of the rates, and the part of it that binomial draws from one rate would show.
    spread = hosts.agg(
        F.sum(F.col("host_docs") * F.pow(rate - mean, 2)).alias("seen"),
        F.sum(F.pow("host_docs", F.lit(2))).alias("squares"),
    ).first()
    within = mean * (1 - mean)
    between = 0.0
    if total.k > 1 and within > 0:
        between = max(0.0, (spread.seen - (total.k - 1) * within) / (total.n - spread.squares / total.n))
    strength = within / between - 1 if between > within * 1e-6 else 1e6
    strength = max(strength, 1.0)
    shrunk = (F.col("host_failures") + F.lit(mean * strength)) / (F.col("host_docs") + F.lit(strength))
    return hosts.withColumn("host_rate", shrunk).withColumn("host_kept", F.col("host_rate") <= max_rate)


def _packed(docs: DataFrame, columns: list[str], host: str, text: str) -> DataFrame:
    """``docs`` with the given columns as one, so that their names can't meet those of working columns."""
    return docs.select(F.struct(*columns).alias("_row"), F.col(host).alias("_host"), F.col(text).alias("_text"))


def judge_documents(docs: DataFrame, host: str = "source", text: str = "text", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """``docs`` without its text, with the measures, ``base_failed``, ``host_rate`` and ``kept``.

    ``kept`` is false for documents that fail the base rule and for documents of rejected
    hosts. Repeated rows are judged alike and each stays a row; an empty table gives none. Columns
    of ``docs`` with the names of the added ones are replaced.
    """
    columns = [c for c in docs.columns if c not in (text, "base_failed", "host_rate", "kept", *MEASURES)]
    measured = text_measures(_packed(docs, columns, host, text), "_text").select("_row", "_host", *MEASURES)
    measured = written(measured.withColumn("base_failed", base_failure()), "text-measures")
    hosts = host_verdicts(measured, "_host", max_rate).select("host", "host_rate", "host_kept")
    return measured.join(hosts, F.col("_host").eqNullSafe(F.col("host")), "left").select(
        "_row.*", *MEASURES, "base_failed", "host_rate", (~F.col("base_failed") & F.col("host_kept")).alias("kept")
    )


def keep_good(docs: DataFrame, host: str = "source", text: str = "text", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """The rows of ``docs``, unchanged, that ``judge_documents`` keeps.

    Texts are measured twice, for their hosts' verdicts and for their own, so that no row is
    written or shuffled.
    """
    rows = _packed(docs, docs.columns, host, text)
    rejected = host_verdicts(text_measures(rows, "_text").select("_host", *MEASURES), "_host", max_rate).where(~F.col("host_kept"))
    # As a generator the rule runs once for each row; a filter would repeat its steps for every mention.
    passed = text_measures(rows, "_text").select("_host", F.explode(F.when(~base_failure(), F.array("_row"))).alias("_row"))
    return passed.join(rejected.select("host"), F.col("_host").eqNullSafe(F.col("host")), "left_anti").select("_row.*")
