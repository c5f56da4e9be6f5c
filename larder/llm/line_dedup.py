"""Removal of lines that many documents share, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.repeats import identified, staged

#: Characters stripped from both ends of a line before it is compared.
WHITE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """A to Z in lower case, other letters unchanged. Pure ASCII takes the faster function."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _split(text: Column) -> Column:
    return F.split(text, "\n", -1)


def drop_shared_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """Drop each line found in at least ``min_docs`` documents, but keep it in the one with the largest id.

    ``docs`` needs ``doc_id`` and ``text``. Lines are compared stripped of
    white space and with A to Z in lower case; shorter ones than ``min_chars``
    characters always stay. Returns one row per input row: ``doc`` (the other
    input columns), ``kept_text``, ``n_lines`` (before dropping) and ``n_dropped``.

    A null or empty text is one empty line. Rows that repeat an id count as one
    document. Rows without an id do not count, and lose the lines that others share.
    """
    rows = identified(docs)
    # Two independent hashes stand for the line, so that lines of any corpus stay distinct.
    key = lambda x: F.when(F.length(F.btrim(x, F.lit(WHITE))) >= min_chars,
                           F.struct(F.xxhash64(F.btrim(x, F.lit(WHITE))).alias("h"), F.xxhash64(F.lit(1), F.btrim(x, F.lit(WHITE))).alias("g")))
    lines = (rows.select("doc_id", "row_key", F.posexplode(F.transform(_split(ascii_lower(F.col("text"))), key)).alias("line", "key"))
             .filter("key is not null").select("doc_id", "row_key", "line", "key.h", "key.g"))
    # Staged, so that the join has a shuffle of its own, or none, and Spark can split a line that very many documents share.
    shared = staged(lines.groupBy("h", "g").agg(F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("last"))
                    .filter(F.col("docs") >= min_docs).select("h", "g", "last"))
    dropped = (lines.join(shared, ["h", "g"]).filter(~F.col("doc_id").eqNullSafe(F.col("last")))
               .groupBy(F.col("doc_id").alias("_id"), F.col("row_key").alias("_key")).agg(F.collect_set("line").alias("dropped")))
    all_lines = _split(F.col("text"))
    left = F.array_sort(F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("dropped")))
    kept = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get(F.col("lines"), i)), "\n"))
    return (rows.join(dropped, rows["row_key"].eqNullSafe(dropped["_key"]) & rows["doc_id"].eqNullSafe(dropped["_id"]), "left")
            .select("doc", "text", "dropped", all_lines.alias("lines"))
            .select("doc", kept.alias("kept_text"), F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped")))


def line_dedup(spark, root: str) -> DataFrame:
    """What is left of each document without the lines that at least three documents share."""
    return drop_shared_lines(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
