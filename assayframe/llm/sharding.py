"""A uniform random shuffle of documents into shards of exact sizes.

A hypergeometric communication matrix says how many rows each partition sends
to each shard.  Drawn first, it fixes every shard's size exactly.  Each
partition then deals its rows out in a random order by its own line of the
matrix, and each shard puts what it received into a random order again.  The
result has the same law as one random permutation of the whole table, without
a global sort, and no task ever holds a shard: a shard's order comes from
random buckets that are numbered one after the other.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from assayframe.llm.common import documents, staged

SHARDS = 16


def communication_matrix(rows: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard, as a uniform permutation would.

    Every line sums to that partition's rows and every column to that shard's size.
    """
    rng, left, matrix = np.random.default_rng(seed), list(shards), []
    for n in rows:
        line, total = [], sum(left)
        for size in left:
            total -= size
            k = int(rng.hypergeometric(size, total, n)) if size + total and n else 0
            line.append(k)
            n -= k
        left = [a - b for a, b in zip(left, line)]
        matrix.append(line)
    return matrix


def as_table(spark: SparkSession, column: str, values: list, kind: str) -> DataFrame:
    """A driver-side list as a one-column table."""
    return spark.range(1).select(F.explode(F.from_json(F.lit(json.dumps(values)), f"array<{kind}>")).alias(column))


def shuffled_shards(docs: DataFrame, n_shards: int = SHARDS, seed: int = 17) -> DataFrame:
    """Deal every row of ``docs`` to a shard and a slot in it.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard`` and ``slot``, which is gapless from 0 in each shard.  Shards differ by
    one row at most.  A null text has no bytes.  Rows with equal ids and texts are
    dealt one by one like all others; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = staged(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "shard-rows",
    )
    total = rows.count()
    parts = math.isqrt(total) + 1  # as many partitions as rows in each, so neither outgrows a task or the driver
    draw = lambda salt: F.xxhash64(F.lit(seed), F.lit(salt), "row")
    rows = rows.withColumn("part", F.pmod(draw("partition"), F.lit(parts)).cast("int"))
    counts = {r["part"]: r["count"] for r in rows.groupBy("part").count().collect()}
    sizes = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    matrix = communication_matrix([counts.get(p, 0) for p in range(parts)], sizes, seed)
    lines = as_table(spark, "line", [{"part": p, "ends": np.cumsum(x).tolist()} for p, x in enumerate(matrix)], "struct<part int, ends array<bigint>>")

    order = Window.partitionBy("part").orderBy(draw("local"), "row")
    dealt = rows.withColumn("rank", F.row_number().over(order)).join(lines.select("line.part", "line.ends"), "part")
    dealt = dealt.withColumn("shard", F.size(F.filter("ends", lambda end: end < F.col("rank"))))

    # A slot is the rank by a random number; its leading part names the bucket.
    buckets = parts // n_shards + 1
    dealt = staged(dealt.withColumn("bucket", F.pmod(draw("slot"), F.lit(buckets)).cast("int")).drop("part", "ends", "rank"), "dealt-rows")
    held = Window.partitionBy("shard").orderBy("bucket")
    starts = dealt.groupBy("shard", "bucket").count().select("shard", "bucket", (F.sum("count").over(held) - F.col("count")).alias("first"))
    within = Window.partitionBy("shard", "bucket").orderBy(draw("order"), "row")
    return dealt.withColumn("rank", F.row_number().over(within)).join(starts, ["shard", "bucket"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("rank") - 1).cast("bigint").alias("slot")
    )


def row_shards(spark, sf_dir: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by one at most."""
    return shuffled_shards(documents(spark, sf_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
