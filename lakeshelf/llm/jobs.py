"""The operators of this package applied to the tables of a folder.

Each job takes a session and a folder that holds the tables as ``<name>.parquet``, and returns one
DataFrame over all rows and whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm.language_model import text_likelihoods
from lakeshelf.llm.line_dedup import remove_repeats
from lakeshelf.llm.mixing import mix_to_targets
from lakeshelf.llm.near_duplicates import near_duplicate_classes
from lakeshelf.llm.neighbours import nearest_vectors
from lakeshelf.llm.packing import pack_documents
from lakeshelf.llm.quality_model import LEAST_SCORE, quality_scores
from lakeshelf.llm.quality_rules import judge_quality
from lakeshelf.llm.secret_scan import find_secrets
from lakeshelf.llm.simhash import simhash_components
from lakeshelf.llm.tables import remainder
from lakeshelf.llm.toxicity import toxicity_scores
from lakeshelf.llm.whitening import whiten


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicate_classes(table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of up to 1024 tokens, with a
    checksum of its ids."""
    return pack_documents(table(spark, folder, "documents")).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts of the three basic kinds, a digest of their spans, and
    all spans."""
    def kinds(*names: str):
        return F.filter("spans", lambda span: span.kind.isin(*names))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    counts = [F.size(kinds(name)).cast("long").alias(f"n_{name}") for name in ("assign", "access", "hex")]
    return find_secrets(table(spark, folder, "documents")).select(
        "doc_id", *counts, F.sha2(listed(kinds("assign", "access", "hex")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic; a fifth of the documents is held out."""
    scored = toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return scored.select("doc_id", (remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality; a quarter of them is held out."""
    scored = quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return scored.select("doc_id", (remainder(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts over every document, and whether it passes the limits of its language and source."""
    judged = judge_quality(table(spark, folder, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *(c for c in judged.columns if c not in first))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without the passages that an earlier one (or an earlier place) holds."""
    return remove_repeats(table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn for the training mix, with their raked weights and probabilities."""
    return mix_to_targets(table(spark, folder, "documents")).select(
        "doc_id", "source", "lang", *(f"_mix.{c}" for c in ("topic", "tokens", "weight", "probability")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings for every fiftieth one."""
    return nearest_vectors(table(spark, folder, "embeddings"), F.col("id") % 50 == 0)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document; a fifth of the documents is held out."""
    scored = text_likelihoods(table(spark, folder, "documents"))
    return scored.select("doc_id", (remainder(F.col("doc_id"), 5) == 1).alias("held_out"), *(c for c in scored.columns if c != "doc_id"))


def fingerprint_components(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the component it is linked to."""
    return simhash_components(table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading whitened components of every embedding."""
    return whiten(table(spark, folder, "embeddings"))
