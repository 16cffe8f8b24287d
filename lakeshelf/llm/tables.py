"""Intermediate tables, and columns that split rows for learning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshelf.session import new_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows as a Parquet table in a new folder of the shared scratch location: computed once,
    and still there when an executor is lost."""
    path = new_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remainder(key: Column, parts: int) -> Column:
    """A fixed part (0 to parts - 1) for each key; null counts as an empty key."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % parts


def known_labels(labels: DataFrame, label: str, parts: int, held_out: int) -> DataFrame:
    """(doc_id, label) for the values 0 and 1, without the part ``held_out``."""
    return (labels.select("doc_id", F.col(label).cast("int").alias("label"))
            .where(remainder(F.col("doc_id"), parts) != held_out).where("label IN (0, 1) AND doc_id IS NOT NULL")
            .groupBy("doc_id").agg(F.max("label").alias("label")))


def label_share(labels: DataFrame, label: str, parts: int, held_out: int) -> float | None:
    """The share of the value 1 among the labels that may be learned from; null without any."""
    return known_labels(labels, label, parts, held_out).agg(F.avg("label")).first()[0]


def labelled_examples(docs: DataFrame, labels: DataFrame, label: str, parts: int, held_out: int,
                      most: int) -> DataFrame:
    """Texts to learn a label from, as (doc_id, text, label): at most ``most`` documents for each
    of the values 0 and 1, drawn by a hash of their id, and none of the part ``held_out``.  The
    bound makes the drawn ids safe to broadcast."""
    known = known_labels(labels, label, parts, held_out)
    drawn = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for value in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
