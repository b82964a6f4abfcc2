"""The corpus operators applied to a folder of tables; each function takes (spark, folder)."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostwell.llm import (
    chat_format,
    decontamination,
    host_quality,
    mixture,
    near_duplicates,
    page_text,
    repeated_text,
    secrets,
    source_divergence,
    token_shards,
    toxicity,
    whitening,
)
from frostwell.llm.samples import held_out
from frostwell.session import written


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def host_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and verdict of every document, hosts being the documents' sources."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    judged = host_quality.judge_documents(docs)
    return judged.select("doc_id", *host_quality.MEASURES, "base_failed", "kept", "source", "host_rate")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is taken to bring the sources to their target weights."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixture.plan_mixture(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(docs, _table(spark, folder, "labels"))
    scored = toxicity.score_documents(docs, model)
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"), "sentence")


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into compressed shards and read every document back from them."""
    path = token_shards.write_shards(_table(spark, folder, "documents"), tokenizer_file())
    return token_shards.read_index(spark, path)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of the secrets in every document; the checksum covers the spans of the fixed patterns."""
    found = secrets.scan_documents(_table(spark, folder, "documents"))

    def joined(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    counts = [f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as long) as n_{kind}" for kind in ("assign", "access", "hex")]
    fixed = joined("filter(secrets, s -> s.kind <> 'literal')")
    return found.selectExpr("doc_id", *counts, f"sha2({fixed}, 256) as base_sha256", f"{joined('secrets')} as spans")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_pages(_table(spark, folder, "pages"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_duplicates.group_documents(_table(spark, folder, "documents"), width=4)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that cover benchmark items, with the items."""
    return decontamination.contaminations(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that stand more than once in the corpus.

    ``text`` is the rest as text, where a character that lost some of its bytes shows as a replacement mark.
    """
    left = repeated_text.remove_repeats(_table(spark, folder, "documents"), keep_first=False)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def source_terms(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms each source uses more than its language."""
    return source_divergence.audit_sources(_table(spark, folder, "documents"))


WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on the eight components of largest variance, each scaled to variance one."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", whitening.fixed_point(F.col("embedding"), 1024, 100_000).alias("vector"))
    vectors = written(whitening.usable_vectors(vectors, "vector"), "fixed-vectors")
    model = whitening.fit_whitening(vectors, "vector", components=8)
    if model is None:
        return spark.createDataFrame([], WHITENED)
    shares = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances))
    found = whitening.whiten(vectors, "vec_id", "vector", model)
    found = found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return found.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


class _ChatDigest:
    """Running digests of one conversation."""

    def __init__(self) -> None:
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def add(self, text: str, loss: list[dict], template: chat_format.Template) -> None:
        for role, said in template.turns(text):
            self.turns.update(f"{role}\n{said}\n".encode())
            self.n_turns += 1
        for span in loss:
            learned = template.unescape(text[span["start"] : span["end"]])
            self.loss.update(learned.encode())
            self.loss_chars += len(learned)
        self.chars += len(text)

    def row(self, conv_id: object) -> dict:
        digests = {"turns_sha256": self.turns.hexdigest(), "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest()}
        return {"conv_id": conv_id, "n_turns": self.n_turns, **digests, "formatted_chars": self.chars}


def chat_digests(turns: DataFrame, template: chat_format.Template = chat_format.Template()) -> DataFrame:
    """Format the turns, write them, and read every conversation back from the written text and its loss mask.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn; ``loss_sha256`` and
    ``loss_chars`` the masked text without its escapes. A long conversation's parts are
    read one after the other.
    """
    formatted = written(chat_format.format_conversations(turns, template), "formatted-chats")
    rows = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part").select("conv_id", "text", "loss")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != current:
                    if state is not None:
                        done.append(state.row(current))
                    current, state = row["conv_id"], _ChatDigest()
                state.add(row["text"], row["loss"], template)
            if done:
                yield pa.RecordBatch.from_pylist(done)
        if state is not None:
            yield pa.RecordBatch.from_pylist([state.row(current)])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(
        read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
