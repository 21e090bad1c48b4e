"""Uniform shuffle of documents into shards of exact size.

The counts of rows that go from each input partition to each shard are drawn first, from the
multivariate hypergeometric law that a uniform permutation of all rows would give them. Each
partition then permutes its own rows and deals them out by its counts, and each shard permutes
what it received. Only counts pass through the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hardfit.session import cut_lineage

SHARDS = 24
SEED = 20260219
BLOCK_ROWS = 500_000
"""Rows a shard permutes in one task; a larger shard is permuted in blocks of random rows."""
STRATUM_ROWS = 500_000_000
"""Rows of neighbouring partitions that NumPy deals out; it draws below a billion rows only."""


def shard_sizes(rows: int, shards: int) -> np.ndarray:
    """Sizes that differ by one at most and add up to ``rows``."""
    return (rows + shards - 1 - np.arange(shards)) // shards


def draw_marked(rng: np.random.Generator, marked: int, others: int, drawn: int) -> int:
    """How many marked rows are among ``drawn`` rows of all, for tables of any size.

    The chances around the likeliest number follow from each other by exact ratios. What lies
    further than twelve standard deviations away is rarer than a random double can tell.
    """
    rows = marked + others
    if not rows:
        return 0
    likeliest = (drawn + 1) * (marked + 1) // (rows + 2)
    spread = (drawn * (marked / rows) * (others / rows) * ((rows - drawn) / max(rows - 1, 1))) ** 0.5
    reach = 40 + int(12 * spread)
    first, last = max(0, drawn - others, likeliest - reach), min(marked, drawn, likeliest + reach)
    k = np.arange(first, last, dtype=float)
    steps = np.log((marked - k) * (drawn - k)) - np.log((k + 1) * (others - drawn + k + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(logs - logs.max()))
    return first + int(np.searchsorted(chances, rng.random() * chances[-1], "right"))


def communication_matrix(counts: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows to send from each partition (rows) to each shard (columns), drawn at random.

    Each row adds up to its partition's count, each column to its shard's exact size. Neighbouring
    partitions are drawn together first, then one by one from what they got; the law is the same
    as for single draws.
    """
    rng, drawn = np.random.default_rng(seed), np.zeros((len(counts), shards), np.int64)
    left, first = shard_sizes(sum(counts), shards), 0
    while first < len(counts):
        end, total = first + 1, counts[first]
        while end < len(counts) and total + counts[end] <= STRATUM_ROWS:
            total += counts[end]
            end += 1
        mine = np.zeros(shards, np.int64)
        for shard in range(shards):
            mine[shard] = draw_marked(rng, int(left[shard]), int(left[shard + 1:].sum()), total - int(mine.sum()))
        left = left - mine
        for k in range(first, end - 1):
            drawn[k] = rng.multivariate_hypergeometric(mine, counts[k])
            mine = mine - drawn[k]
        drawn[end - 1], first = mine, end
    return drawn


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard) to every row.

    Shard sizes differ by one row at most; every assignment of rows to places is equally likely.
    Equal rows, repeated ids and nulls in any column are rows like all others. An empty table
    gives an empty result. Columns named ``shard`` or ``slot`` are replaced; the columns
    ``_source``, ``_deal``, ``_order`` and ``_block`` are reserved. The rows are written to the checkpoint
    folder first, with their random keys, so that a lost executor cannot change the deal; keep
    only the columns needed.
    """
    spark = docs.sparkSession
    rows = cut_lineage(
        docs.drop("shard", "slot")
        .withColumn("_source", F.spark_partition_id())
        .withColumn("_deal", F.rand(seed))
        .withColumn("_order", F.rand(seed + 1))
    )
    counts = sorted((r[0], r[1]) for r in rows.groupBy("_source").count().collect())
    matrix = communication_matrix([n for _, n in counts], shards, seed)
    ends = spark.createDataFrame(
        [(source, [int(x) for x in np.cumsum(line)]) for (source, _), line in zip(counts, matrix, strict=True)],
        "_source int, _ends array<long>",
    )
    blocks = max(1, -(-sum(n for _, n in counts) // (shards * BLOCK_ROWS)))
    dealt = (
        rows.withColumn("_nth", F.row_number().over(Window.partitionBy("_source").orderBy("_deal")))
        .join(ends, "_source")
        .withColumn("shard", F.size(F.filter("_ends", lambda end: end < F.col("_nth"))))
        .withColumn("_block", (F.col("_order") * blocks).cast("int"))
        .drop("_source", "_deal", "_nth", "_ends")
    )
    sizes = dealt.groupBy("shard", "_block").count()
    offsets = sizes.select(
        "shard", "_block",
        (F.sum("count").over(Window.partitionBy("shard").orderBy("_block")) - F.col("count")).alias("_before"),
    )
    place = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("_order"))
    return (
        dealt.withColumn("_place", place)
        .join(offsets, ["shard", "_block"])
        .withColumn("slot", F.col("_before") + F.col("_place") - 1)
        .drop("_block", "_order", "_place", "_before")
    )


def shard_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard, slot, size and checksum of every document, for 24 shards of equal row counts."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    slim = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(slim).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
