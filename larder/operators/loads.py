"""Load strategies for staged tables stored as Parquet folders.

Plain Parquet has no ``MERGE`` or ``DELETE``, so every strategy is a pure
function from (stored rows, batch) to the next table state plus a writer:

* ``ensure_table``   create the typed table when absent, keep existing rows
* ``recreate``       drop and recreate: schema and rows replaced
* ``full_refresh``   keep the declared schema, replace every row
* ``replace_day``    static overwrite of one date partition; an empty batch
                     clears that day
* ``replace_dates``  dynamic overwrite of the dates present in the batch;
                     an empty batch leaves every date as stored
* ``replace_groups`` replace the stored rows that share a key with the batch,
                     such as one kind of row on a day; all others stay
* ``upsert``         last batch row per key replaces the stored row; only the
                     partitions that hold either are rewritten
* ``insert_absent``  first batch row per unseen key is appended; stored rows
                     always win
* ``insert_earliest`` unseen keys are appended; a stored record gives way to
                     an earlier one, by an explicit order
* ``refresh_family`` parent and child tables from one parse, no orphans

A strategy that must read what it rewrites first writes the next state to a
staging folder under the session's checkpoint folder, then overwrites the
table or its partitions from it, so files are never overwritten while being
read. Retrying any strategy with the same batch gives the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.dedup import first, latest
from larder.session import checkpoint_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether the table folder exists (any Hadoop file system)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast to their types; columns
    absent from ``df`` are added as NULL."""
    have = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def read_staged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored table read with its declared schema; an absent table reads as empty."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return conform(spark.read.schema(schema).parquet(path), schema)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition_by: str | None = None) -> bool:
    """Create the table with its schema when absent. Returns True if created.

    An empty partitioned Parquet folder holds no data file, so readers pass
    the declared schema (see :func:`read_staged`) rather than inferring it."""
    if table_exists(spark, path):
        return False
    writer = spark.createDataFrame([], schema).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return True


def recreate(batch: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Drop and recreate: the batch's schema and rows replace the table."""
    writer = batch.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def full_refresh(batch: DataFrame, path: str, schema: T.StructType, partition_by: str | None = None) -> None:
    """Replace every row, keeping the declared schema."""
    recreate(conform(batch, schema), path, partition_by)


def _partition_value(day) -> str:
    return str(day)


def replace_day(batch: DataFrame, path: str, schema: T.StructType, date_col: str, day) -> None:
    """Replace one date partition with the batch rows of that day (static
    overwrite of that partition folder only). An empty batch leaves the day
    with no rows; other days are untouched."""
    rows = conform(batch, schema).where(F.col(date_col) == F.lit(day).cast(schema[date_col].dataType))
    target = f"{path.rstrip('/')}/{date_col}={_partition_value(day)}"
    rows.drop(date_col).write.mode("overwrite").parquet(target)


def replace_dates(batch: DataFrame, path: str, schema: T.StructType, date_col: str) -> None:
    """Replace only the dates present in the batch (dynamic partition
    overwrite). An empty batch leaves every stored date as it was.

    The batch is not shuffled by date first: each task writes its own slice
    of each date it holds, so a date holding a large share of the rows is
    written by many tasks instead of one."""
    (conform(batch, schema).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(date_col).parquet(path))


def partition_values(df: DataFrame, column: str) -> list:
    """The distinct partition values of ``df``; one for each day of a table at most."""
    return [r[0] for r in df.select(column).distinct().collect()]


def in_partitions(column: str, values: Sequence) -> Column:
    """Whether a row lies in one of the partitions ``values``, NULL included. Prunes the scan."""
    known = F.col(column).isNotNull() & F.col(column).isin([v for v in values if v is not None])
    return known | F.col(column).isNull() if None in values else known


def clear_partitions(batch: DataFrame, path: str, partition_by: str, values: Sequence) -> None:
    """Leave no rows in those of the partitions ``values`` for which ``batch`` has none."""
    filled = partition_values(batch, partition_by)
    for value in (v for v in values if v not in filled):
        folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        batch.limit(0).drop(partition_by).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_by}={folder}")


def replace_partitions(spark: SparkSession, state: DataFrame, path: str, schema: T.StructType, partition_by: str,
                       values: Sequence) -> None:
    """Make ``state`` the whole content of the partitions ``values``; no file of another partition is touched.

    ``state`` may read the table itself. New rows are in place before a
    partition that is left empty is cleared, so a row that moves is never missing."""
    staging = f"{checkpoint_dir(spark).rstrip('/')}/staging-{uuid.uuid4().hex}"
    recreate(state, staging, partition_by)
    staged = read_staged(spark, staging, schema)
    replace_dates(staged, path, schema, partition_by)
    clear_partitions(staged, path, partition_by, values)
    _remove_own(spark, staging)


def replace_groups(spark: SparkSession, batch: DataFrame, path: str, schema: T.StructType, keys: Sequence[str],
                   partition_by: str) -> None:
    """Replace the stored rows that share ``keys`` with a batch row by the batch's rows. ``keys`` include the partition column."""
    ensure_table(spark, path, schema, partition_by)
    rows = conform(batch, schema).persist()
    days = partition_values(rows, partition_by)
    if days:
        stored = read_staged(spark, path, schema).where(in_partitions(partition_by, days)).alias("t")
        same = reduce(Column.__and__, (F.col(f"t.{k}").eqNullSafe(F.col(f"n.{k}")) for k in keys))
        kept = stored.join(rows.select(*keys).distinct().alias("n"), same, "left_anti")
        replace_partitions(spark, kept.unionByName(rows), path, schema, partition_by, days)
    rows.unpersist()


def upsert(spark: SparkSession, batch: DataFrame, path: str, schema: T.StructType, keys: Sequence[str],
           order: Sequence[str], partition_by: str | None = None) -> None:
    """Update every column on a key match, else insert; last batch row per
    key wins. The next state is staged first, then swapped in.

    In a partitioned table only the partitions of the batch are rewritten, and
    those its keys were stored in before, which are found by reading the keys
    alone. A table without partitions is rewritten whole."""
    ensure_table(spark, path, schema, partition_by)
    target = read_staged(spark, path, schema)
    last = conform(latest(batch, list(keys), list(order)), schema)
    if not partition_by:
        staging = f"{checkpoint_dir(spark).rstrip('/')}/staging-{uuid.uuid4().hex}"
        recreate(target.join(last.select(*keys), list(keys), "left_anti").unionByName(last), staging)
        recreate(read_staged(spark, staging, schema), path)
        _remove_own(spark, staging)
        return
    last = last.persist()
    before = target.select(*keys, partition_by).join(last.select(*keys), list(keys), "left_semi")
    touched = partition_values(before.select(partition_by).union(last.select(partition_by)), partition_by)
    if touched:
        kept = target.where(in_partitions(partition_by, touched)).join(last.select(*keys), list(keys), "left_anti")
        replace_partitions(spark, kept.unionByName(last), path, schema, partition_by, touched)
    last.unpersist()


def insert_earliest(spark: SparkSession, batch: DataFrame, path: str, schema: T.StructType, keys: Sequence[str],
                    order: Sequence[str], partition_by: str) -> None:
    """Keep the record of each key that is least by ``order``, in whatever order batches arrive.

    The batch holds one record per key, which may span several rows with the
    same ``order``. Unseen keys are appended. Only where the batch brings an
    earlier record than the stored one is a partition rewritten. Keys are
    looked for in the partitions of the batch alone."""
    ensure_table(spark, path, schema, partition_by)
    keys, rows = list(keys), conform(batch, schema).persist()
    days = partition_values(rows, partition_by)
    target = read_staged(spark, path, schema).where(in_partitions(partition_by, days))
    stored = target.groupBy(partition_by, *keys).agg(F.min(F.struct(*order)).alias("_stored")).withColumnRenamed(partition_by, "_part")
    same = [F.col(f"n.{k}") == F.col(f"s.{k}") for k in keys]
    met = rows.alias("n").join(stored.alias("s"), reduce(Column.__and__, same, F.col(f"n.{partition_by}").eqNullSafe(F.col("s._part"))), "left")
    earlier = met.where(F.struct(*(F.col(f"n.{c}") for c in order)) < F.col("s._stored")).select("n.*")
    new = met.where(F.col("s._stored").isNull()).select("n.*")
    changed = partition_values(earlier, partition_by)
    new.where(~in_partitions(partition_by, changed)).write.mode("append").partitionBy(partition_by).parquet(path)
    if changed:
        kept = target.where(in_partitions(partition_by, changed)).alias("t").join(
            earlier.alias("e"), reduce(Column.__and__, [F.col(f"t.{k}") == F.col(f"e.{k}") for k in keys],
                                       F.col(f"t.{partition_by}").eqNullSafe(F.col(f"e.{partition_by}"))), "left_anti")
        more = new.where(in_partitions(partition_by, changed))
        replace_partitions(spark, kept.unionByName(earlier).unionByName(more), path, schema, partition_by, changed)
    rows.unpersist()


def absent_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first batch row per key whose key is not stored."""
    firsts = first(batch, list(keys), list(order))
    return firsts.join(target.select(*keys), list(keys), "left_anti")


def insert_absent(spark: SparkSession, batch: DataFrame, path: str, schema: T.StructType, keys: Sequence[str],
                  order: Sequence[str], partition_by: str | None = None, key_in_partition: bool = False) -> None:
    """Append the first batch row of every key not yet stored. Stored rows
    are never changed, so running it twice adds nothing.

    With ``key_in_partition`` (a key always lands in the same partition),
    only the stored partitions the batch touches are read for the check."""
    ensure_table(spark, path, schema, partition_by)
    target = read_staged(spark, path, schema)
    if key_in_partition and partition_by:
        target = target.where(in_partitions(partition_by, partition_values(batch, partition_by)))
    new = absent_rows(target, batch, keys, order)
    writer = conform(new, schema).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def refresh_family(spark: SparkSession, parent: DataFrame, child: DataFrame, parent_path: str, child_path: str,
                   parent_key: str, child_key: str, parent_schema: T.StructType, child_schema: T.StructType) -> None:
    """Replace a parent table and its child table together. The parent is
    written first; the child keeps only rows whose key exists in it, so no
    child row is left without its parent."""
    full_refresh(parent, parent_path, parent_schema)
    stored_parent = read_staged(spark, parent_path, parent_schema).select(F.col(parent_key).alias("_pk"))
    checked = child.join(stored_parent, child[child_key] == stored_parent["_pk"], "left_semi")
    full_refresh(checked, child_path, child_schema)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", column_types: str | None = None,
               batchsize: int = 10_000, properties: dict | None = None) -> None:
    """Write typed rows to a relational table in batches. ``overwrite``
    truncates (keeping the declared table) instead of dropping it."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", str(batchsize)).option("truncate", "true").mode(mode))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
