"""A corpus made ready for training, in five stages.

Each stage takes the documents that the one before it kept and returns those
that it keeps itself; the last returns the mixed corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import decontamination, line_dedup, mixing, simhash, toxicity
from larder.session import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that are likelier toxic than not. The model learns from the labelled documents.

    Null and empty texts are not toxic and stay."""
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    field = toxicity.fit_field(docs, labels)
    found = toxicity.score_toxicity(docs.withColumn("text_is_null", F.col("text").isNull()), field).filter("score < 0.5")
    text = F.when(~F.col("doc.text_is_null"), F.col("text"))
    return found.select(*(text.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns))


def drop_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out lines that many documents share. Every document stays, even if nothing of it is left."""
    kept = line_dedup.drop_shared_lines(docs)
    length = F.length("kept_text").cast("long")
    return kept.select(*(F.col("kept_text").alias(c) if c == "text" else length.alias(c) if c == "n_chars" else F.col("doc").getField(c).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the least id. Documents without an id stay, as do different texts that share one."""
    first = simhash.near_duplicates(docs).filter("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)
    return kept.union(docs.filter("doc_id is null"))


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that contain a benchmark item. Null and empty texts contain none and stay."""
    # Found by id and text, since ids may be missing or shared.
    key = F.xxhash64("doc_id", "text")
    leaks = decontamination.find_leaks(docs.select(key.alias("doc_id"), "text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return docs.join(leaks.select(F.col("doc_id").alias("_leak")).distinct(), key == F.col("_leak"), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents of each source up to its target, in shuffled shards. Null and empty texts take up nothing of a target."""
    return mixing.mix_sources(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_leaks),
    ("source_mix", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``. Each stage is written to the shared checkpoint folder and read back."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
