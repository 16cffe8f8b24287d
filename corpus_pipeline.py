"""From raw documents to packed training sequences.

``run`` applies the stages to the table ``documents`` of a folder, which also holds ``labels``.  Every
stage reads what the one before kept, from a Parquet table in the shared scratch location, so a lost
executor costs no more than its tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm.line_dedup import remove_repeats
from lakeshelf.llm.mixing import mix_to_targets
from lakeshelf.llm.near_duplicates import one_of_each
from lakeshelf.llm.packing import pack_documents
from lakeshelf.llm.quality_model import keep_good
from lakeshelf.llm.tables import stored


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier rejects go."""
    return keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages that stand in an earlier document go, and documents that held nothing else."""
    kept = remove_repeats(docs, keep_emptied=False)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of every class of near duplicates, and of repeated rows, one document stays."""
    return one_of_each(docs)


def draw_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents are drawn so that sources, languages and topics come near their targets."""
    return mix_to_targets(docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokens of the documents in sequences for training."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", drop_poor),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", keep_one_of_each),
    ("source mixing", draw_mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
