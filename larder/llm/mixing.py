"""Mixing the sources of a corpus to target weights.

Every source is dealt into blocks of documents by hash, of about the same size
for all sources. Its target says how many blocks are drawn, and how often. A
splitting tree hands the drawn blocks to output shards: each node divides its blocks between its two halves by a
multivariate hypergeometric draw, so that every shard gets an exact quota of
each source and all quotas add up. A source's permuted blocks then fill its
quotas one after the other, and each shard is shuffled by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.repeats import staged

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: No source, and no document, is taken more often than this.
MOST = 3.0
#: Least number of shards, and most words of one: larger corpora have more shards.
SHARDS, SHARD_WORDS = 64, 1 << 27
#: Blocks for each shard, about. A block is the unit that a shard receives.
BLOCKS = 16

PLAN = "source string, block int, source_size long, target double, copies int, part double, shards array<int>"


def targets(sizes: np.ndarray, weights: np.ndarray, most: float = MOST) -> np.ndarray:
    """Share the total size by weight; what exceeds ``most`` times a source's size goes to the others by weight."""
    out, open_ = np.zeros(len(sizes)), sizes > 0
    total = float(sizes.sum())
    while open_.any():
        rest = total - out[~open_].sum()
        out[open_] = rest * weights[open_] / weights[open_].sum()
        above = open_ & (out > most * sizes)
        if not above.any():
            break
        out[above] = most * sizes[above]
        open_ &= ~above
    return out


def quotas(blocks: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Divide each source's drawn blocks among the shards: one row per shard."""
    if shards == 1:
        return blocks[None]
    left = shards // 2
    first = rng.multivariate_hypergeometric(blocks, int(blocks.sum()) * left // shards, method="marginals") if blocks.sum() else blocks
    return np.vstack([quotas(first, left, rng), quotas(blocks - first, shards - left, rng)])


def _plan(blocks: pd.DataFrame, weights: tuple[float, ...], shards: int, seed: int) -> pd.DataFrame:
    """Copies of each block and the shards they go to. ``part`` is the size still wanted from a source's last block."""
    rng = np.random.default_rng(seed)
    own = [x for _, x in blocks.sort_values(["source", "block"], na_position="last").groupby("source", dropna=False, sort=False)]
    sizes = np.array([x["size"].sum() for x in own], np.int64)
    wanted = targets(sizes, np.resize(np.array(weights), len(own)))
    plans = []
    for rows, size, target in zip(own, sizes, wanted, strict=True):
        rows = rows.iloc[rng.permutation(len(rows))].reset_index(drop=True)
        whole = int(target // size) if size else 0
        rest, fits = target - whole * size, []
        for n in rows["size"]:
            fits.append(0 < n <= rest)
            rest -= n * fits[-1]
        rows["copies"] = whole + np.array(fits, int)
        over = rows["size"].where(~np.array(fits) & (rows["size"] > 0))
        rows["part"] = 0.0
        if rest > 0 and over.notna().any():
            rows.loc[over.idxmin(), "part"] = rest
        plans.append(rows.assign(source_size=size, target=target))
    draws = [(x["copies"] + (x["part"] > 0)).to_numpy() for x in plans]
    share = quotas(np.array([x.sum() for x in draws], np.int64), shards, rng)
    for k, (rows, n) in enumerate(zip(plans, draws, strict=True)):
        dealt = rng.permuted(np.repeat(np.arange(shards), share[:, k]))
        rows["shards"] = [x.tolist() for x in np.split(dealt, np.cumsum(n)[:-1])]
    return pd.concat(plans)[["source", "block", "source_size", "target", "copies", "part", "shards"]]


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, shards: int | None = None, seed: int = 7) -> DataFrame:
    """Decide how often each document is taken and to which shards it goes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. A document's size is its
    number of words. Sources weigh ``weights`` in code point order (null last),
    repeating, and share the total size; none gets more than three times its
    own. The number of ``shards`` follows from the total size unless given. Returns one row per input row: ``doc`` (the other input columns), ``text``, ``size``,
    ``source_size``, ``target`` and ``shards``, a list with one shard for each
    time the document is taken.

    Null and empty texts have size zero. A source of size zero has target zero.
    Whole documents are taken, so a source misses its target by less than one
    document. Repeated rows share their place and are taken together. One task
    plans with the totals of all blocks: at most one for each source and 16 for each shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    place = F.xxhash64(F.lit(seed), F.col("doc_id"), text)
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("doc"), "text", F.col("source").cast("string").alias("source"), place.alias("place"),
                       F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"))
    sized = staged(rows.select("source", "place", "size"))
    sources = staged(sized.groupBy("source").agg(F.sum("size").alias("words")))
    total = sources.agg(F.sum("words")).first()[0] or 0
    shards = shards or max(SHARDS, -(-total // SHARD_WORDS))
    dealt = sources.select(F.col("source").alias("_source"), F.greatest(F.lit(1), F.ceil(F.col("words") * (shards * BLOCKS / max(1, total)))).alias("_blocks"))
    in_blocks = lambda x: (x.join(dealt, x["source"].eqNullSafe(dealt["_source"]))
                           .withColumn("block", F.pmod(F.xxhash64("place"), F.col("_blocks")).cast("int")).drop("_source", "_blocks"))
    rows, sized = in_blocks(rows), in_blocks(sized)

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks = pd.concat(list(batches) or [pd.DataFrame({"source": [], "block": [], "size": []})])
        if len(blocks):
            yield _plan(blocks, weights, shards, seed)

    blocks = staged(sized.groupBy("source", "block").agg(F.sum("size").alias("size")).coalesce(1).mapInPandas(plan, PLAN))
    same = lambda a, b: a["source"].eqNullSafe(b["source"]) & (a["block"] == b["block"])
    # Of a source's last block, documents are taken in the order of their place up to where they come nearest to the part.
    last = blocks.filter("part > 0").select("source", "block", "part")
    upto = Window.partitionBy(last["source"], last["block"]).orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    taken = (sized.join(last, same(sized, last)).select(last["source"], last["block"], "part", "place", "size", F.sum("size").over(upto).alias("sum"))
             .groupBy("source", "part").agg(F.min_by(F.struct("place", "sum"), F.abs(F.col("sum") - F.col("part"))).alias("end"))
             .filter("end.sum < 2 * part").select(F.col("source").alias("cut_source"), F.col("end.place").alias("upto")))
    cut = blocks["source"].eqNullSafe(taken["cut_source"]) & (blocks["part"] > 0)
    blocks = blocks.join(taken, cut, "left").select("source", "block", "source_size", "target", "copies", "shards", "upto")
    times = F.col("copies") + F.when(F.col("place") <= F.col("upto"), 1).otherwise(0)
    return rows.join(blocks, same(rows, blocks)).select("doc", "text", "size", "source_size", "target", "place", F.slice("shards", 1, times).alias("shards"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, shards: int | None = None, seed: int = 7) -> DataFrame:
    """The mixed corpus: the input columns and ``mix_shard``, shuffled within each shard; see ``plan_mix``."""
    drawn = plan_mix(docs, weights, shards, seed).select("doc", "text", "place", F.posexplode("shards").alias("copy", "mix_shard"))
    return (drawn.repartition("mix_shard").sortWithinPartitions("mix_shard", F.xxhash64("place", "copy"))
            .select(*(F.col("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns if c != "mix_shard"), "mix_shard"))


def source_mix(spark, root: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    found = plan_mix(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source"))
    return found.select("doc.doc_id", "size", "source_size", "target", (F.size("shards") * F.col("size")).alias("taken"))
