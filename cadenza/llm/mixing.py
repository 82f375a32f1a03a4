"""Mixing sources to target weights by systematic sampling.

Each document is expected in the mix a certain number of times, often not a
whole one.  These expectations are added up along the documents of a source,
starting from one random offset, and a document is taken once for every whole
number that the running sum passes at it.  So each source comes out at its
expected size with a single draw, and a document is never taken more often
than its expectation rounded up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cadenza.llm.text import read_table, stored

#: Expected copies are counted in whole parts of a copy, so running sums are exact.
_BITS = 24
#: Random offsets drawn for each source.
_DRAWS = 32
#: A document of more than this part of its source's target is large.
_LARGE = 0.05


def placed(rows: DataFrame, group: list[str], order: list[Column]) -> DataFrame:
    """``rows`` with ``place``, their position from 0 in ``order`` within their ``group`` columns.

    Rows are dealt out by ranges of group and order, so the tasks share a large
    group between them; each run of a group then starts where the one before ends.
    """
    keys = [F.col(f"row.{c}") for c in group]
    by = [F.col(f"by_{i}") for i in range(len(order))]
    ranged = (rows.select(F.struct("*").alias("row"), *(o.alias(f"by_{i}") for i, o in enumerate(order)))
              .repartitionByRange(*keys, *by).sortWithinPartitions(*keys, *by)
              .select("row", F.struct(*keys, F.lit(0)).alias("group"), F.monotonically_increasing_id().alias("id")))
    ranged = stored(ranged.withColumn("part", F.shiftright("id", 33)), "ranges")
    runs = ranged.groupBy("group", "part").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(W.partitionBy("group").orderBy("part")) - F.col("n")
    runs = runs.select(F.col("group").alias("run_group"), F.col("part").alias("run_part"), (before - F.col("first")).alias("shift"))
    return (ranged.join(runs, F.col("group").eqNullSafe(F.col("run_group")) & (F.col("part") == F.col("run_part")))
            .select("row.*", (F.col("id") + F.col("shift")).alias("place")))


def source_targets(sources: DataFrame, share: float, most_copies: int) -> DataFrame:
    """``sources`` (``source, source_size, weight``) with ``target``, the size each should have in the mix.

    The targets are in proportion to the weights and add up to ``share`` times
    all sizes.  No target exceeds ``most_copies`` times its source; what such a
    source can't fill goes to the others by weight.
    """
    limit, level, full = F.col("source_size") * most_copies, 0.0, -1
    while True:
        capped = limit <= F.col("weight") * level
        row = sources.agg(F.sum("source_size").alias("size"), F.count_if(capped).alias("full"), F.sum(F.when(capped, limit)).alias("filled"),
                          F.sum(F.when(~capped, F.col("weight"))).alias("weight")).first()
        if row.full == full or not row.weight:
            return sources.withColumn("target", F.when(capped, limit).otherwise(F.col("weight") * level).cast("double"))
        full, level = row.full, (share * row.size - (row.filled or 0)) / row.weight


def sampled(rows: DataFrame, targets: DataFrame, key: str, seed: int = 11) -> DataFrame:
    """``rows`` with ``source_size, target`` of their ``source`` and ``copies``, how often the mix takes each.

    Documents of a source are walked through by ``size``, so those of each size
    are taken in like proportion.  Equal sizes come in an order drawn from
    ``key``; the same rows and seed always give the same copies, whatever the
    partitioning.  Two things keep a source of few documents near its target.
    Large documents are rounded to whole copies at random, and the expectation
    of the others makes up for it, if it can without rising above the next
    whole number.  And of several random offsets the source gets the one that
    comes nearest.
    """
    targets = targets.select(F.col("source").alias("of"), "source_size", "target")
    walked = (placed(rows, ["source"], [F.col("size"), F.xxhash64(key, F.lit(seed)), F.col(key)])
              .join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of"))
    drawn = lambda *of: F.pmod(F.xxhash64(*of), F.lit(2 ** _BITS))
    chance = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    large, rounded = F.col("size") > F.col("target") * _LARGE, F.floor(chance + drawn(key, F.lit(-seed)) / 2 ** _BITS)
    large_sum = lambda size: F.coalesce(F.sum(F.when(large, size)), F.lit(0))
    rest = F.try_divide(F.col("target") - large_sum(F.col("size") * rounded), F.col("source_size") - large_sum(F.col("size")))
    shares = (walked.groupBy("source", "source_size", "target").agg(rest.alias("rest"))
              .select(F.col("source").alias("of"), F.coalesce(F.col("rest").between(0, F.ceil(chance)), F.lit(False)).alias("apart"), "rest", chance.alias("chance"))
              .select("of", "apart", F.round(F.when(F.col("apart"), F.col("rest")).otherwise(F.col("chance")) * 2 ** _BITS).cast("long").alias("expected")))
    walked = walked.join(shares, F.col("source").eqNullSafe(F.col("of"))).drop("of")

    def copies(offset: Column) -> Column:
        passed = lambda place: F.shiftright(offset + place * F.col("expected"), _BITS)
        return F.when(F.col("apart") & large, rounded).otherwise(passed(F.col("place") + 1) - passed(F.col("place")))

    offsets = [drawn("source", F.lit(seed + i)) for i in range(_DRAWS)]
    misses = [F.struct(F.abs(F.sum(F.col("size") * copies(offset)) - F.col("target")).alias("miss"), offset.alias("offset")) for offset in offsets]
    nearest = (walked.groupBy("source", "target").agg(F.array_min(F.array(*misses)).alias("nearest"))
               .select(F.col("source").alias("of"), "nearest.offset"))
    return (walked.join(nearest, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("copies", copies(F.col("offset"))).drop("of", "offset", "apart", "expected", "place"))


def mixed(rows: DataFrame, weights: DataFrame, share: float = 1.0, most_copies: int = 2, key: str = "doc_id", seed: int = 11) -> DataFrame:
    """The mix itself: every row of ``rows`` (``source, size`` and any others) as often as it is taken.

    ``weights`` has one row per ``source`` with its ``weight``; rows of other
    sources are left out.  A null source is a source like any other.  ``copy``
    numbers the copies of a row from 1 and replaces a column of that name.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size")).withColumnRenamed("source", "of")
    sources = stored(sizes.join(weights.select("source", "weight"), F.col("of").eqNullSafe(F.col("source"))).drop("of"), "source-weights")
    whole = rows.select(F.struct("*").alias("whole"), "source", "size", key)
    return (sampled(whole, source_targets(sources, share, most_copies), key, seed).where("copies > 0")
            .select("whole.*", F.sequence(F.lit(1), F.col("copies")).alias("taken_copies"))
            .withColumn("copy", F.explode("taken_copies")).drop("taken_copies"))


def document_mix(spark: SparkSession, path: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 5, 2, 1, 5, ... in the order of their names.

    The mix is half as large again as all documents and takes none more than twice.
    """
    docs = read_table(spark, path, "documents")
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")
    docs = stored(docs.select("doc_id", "source", size.alias("size")), "document-sizes")
    sources = placed(docs.groupBy("source").agg(F.sum("size").alias("source_size")), [], [F.col("source").isNull(), F.col("source")])
    sources = stored(sources.withColumn("weight", F.get(F.array(*map(F.lit, (5, 2, 1))), (F.col("place") % 3).cast("int"))), "source-weights")
    return (sampled(docs, source_targets(sources, share=1.5, most_copies=2), "doc_id")
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))
