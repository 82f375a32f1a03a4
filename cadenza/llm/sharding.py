"""Reproducible shuffle of rows into shards, computed instead of drawn.

Rows get global numbers 0 to N-1.  A keyed Feistel network permutes these
numbers, so shard and slot of any row follow from its number and the seed
alone, in either direction, without a random sort.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cadenza.llm.text import read_table

ROUNDS = 6


def feistel(number: Column, left_size: int, right_size: int, seed: int) -> Column:
    """``number`` moved by a permutation of 0 to ``left_size * right_size`` - 1.

    The number is split into a left and a right digit; each round shifts one
    digit by a keyed hash of the other, which can be undone.
    """
    def step(state: Column, turn: Column) -> Column:
        left, right = state["left"], state["right"]
        shift = F.xxhash64(F.when(turn % 2 == 0, right).otherwise(left), turn, F.lit(seed))
        return F.struct(F.when(turn % 2 == 0, (left + F.pmod(shift, F.lit(left_size))) % left_size).otherwise(left).alias("left"),
                        F.when(turn % 2 == 0, right).otherwise((right + F.pmod(shift, F.lit(right_size))) % right_size).alias("right"))

    digits = F.struct(((number - number % right_size) / right_size).cast("long").alias("left"),
                      (number % right_size).cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), digits, step,
                       lambda state: state["left"] * right_size + state["right"])


def permuted(spark: SparkSession, number: Column, count: int, seed: int) -> Column:
    """``number`` moved by a permutation of 0 to ``count`` - 1.

    The Feistel network works on slightly more numbers than there are rows.  A
    row that lands beyond the last one is moved again until it lands inside
    (cycle walking).  Fewer than ``sqrt(count) + 1`` numbers lie beyond, and
    following just those tells how many moves the longest walk takes.
    """
    left_size = max(1, math.isqrt(max(count - 1, 0)) + 1)
    right_size = max(1, -(-count // left_size))
    beyond = spark.range(count, left_size * right_size).toDF("x")
    left, before, moves = beyond.count(), None, 0
    while left and left != before:  # a number that stays beyond for ever is never reached from inside
        beyond = beyond.select(feistel(F.col("x"), left_size, right_size, seed).alias("x")).where(F.col("x") >= count)
        before, left, moves = left, beyond.count(), moves + 1
    first = feistel(number, left_size, right_size, seed)
    if not moves:
        return first
    return F.aggregate(F.sequence(F.lit(1), F.lit(moves)), first,
                       lambda x, _: F.when(x >= count, feistel(x, left_size, right_size, seed)).otherwise(x))


def numbered(rows: DataFrame, key: list[str], count: int, rows_per_bucket: int = 20_000) -> DataFrame:
    """``rows`` as struct ``row`` with a gapless global ``number`` from 0.

    Rows are numbered inside many small hash buckets of their ``key`` and each
    bucket starts where the one before ends, so no task sees more than a few
    buckets.  Equal keys are numbered in any order: make the key cover all
    columns that matter.
    """
    buckets = max(1, -(-count // rows_per_bucket))
    bucketed = rows.select(F.struct("*").alias("row"), F.pmod(F.xxhash64(*key), F.lit(buckets)).alias("bucket"))
    ends = bucketed.groupBy("bucket").agg(F.count("*").alias("size"))
    starts = ends.select("bucket", (F.sum("size").over(W.orderBy("bucket")) - F.col("size")).alias("start"))
    inside = F.row_number().over(W.partitionBy("bucket").orderBy(*(F.col(f"row.{k}") for k in key)))
    return (bucketed.withColumn("inside", inside).join(starts, "bucket")
            .select("row", (F.col("start") + F.col("inside") - 1).alias("number")))


def shard_rows(rows: DataFrame, shards: int, key: list[str], seed: int = 17) -> DataFrame:
    """Deal all ``rows`` into ``shards`` shards in shuffled order, adding ``shard`` and ``slot``.

    Shard sizes differ by one row at most and slots run from 0 without gaps.
    The same rows, key and seed give the same shards whatever the
    partitioning.  Columns that are already called ``shard`` or ``slot`` are
    replaced.  Null and repeated keys are dealt like any others.
    """
    count = rows.count()
    others = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("shard", "slot")]
    place = permuted(rows.sparkSession, F.col("number"), count, seed)
    return (numbered(rows, key, count).select("row", place.alias("place"))
            .select(*others, (F.col("place") % shards).cast("int").alias("shard"),
                    F.floor(F.col("place") / shards).cast("long").alias("slot")))


def document_shards(spark: SparkSession, path: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document; the row counts of the shards differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, path, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return (shard_rows(docs, shards, ["doc_id", "text_crc32", "size"])
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
