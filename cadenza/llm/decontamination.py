"""Benchmark decontamination: finding benchmark passages in documents by a prefix-filtered set join.

A passage can only lie where all its words lie, so it is enough to look it up
by one of them.  The join uses each passage's rarest word: few documents hold
it, whatever else the passage is made of.  Where the word stands in the
passage and how long the passage is tell where it would have to start and
end; there the words are compared exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.text import folded_words, read_table, stored

WINDOW = 10
#: Words are told apart by this many bits of their CRC where an exact comparison follows.
SLOT_BITS = 22
_MASK = (1 << SLOT_BITS) - 1


def _slots(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words)) & _MASK


def slot_of(value):
    return F.crc32(value).bitwiseAND(_MASK)


def passages(benchmark: DataFrame) -> DataFrame:
    """All runs of ten words of every item: ``item_id, words``; a shorter item is one run, one without words has none."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch["item_id"], batch["text"]):
                words = [w.decode() for w in folded_words((text.as_py() or "").encode())]
                runs = [words[i:i + WINDOW] for i in range(max(1, len(words) - WINDOW + 1))] if words else []
                yield pa.RecordBatch.from_arrays([pa.array([item.as_py()] * len(runs), batch["item_id"].type), pa.array(runs, pa.list_(pa.string()))],
                                                 names=["item_id", "words"])

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.select("item_id", "text").mapInArrow(cut, f"item_id {kind}, words array<string>").distinct()


def slot_bitmap(slots: DataFrame) -> bytes:
    """The slots in column ``slot`` as a bitmap, whose size is fixed however many slots there are."""
    bits = np.zeros(1 << SLOT_BITS - 6, np.int64)
    filled = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
    for row in filled.collect():
        bits[row.at] = row.bits
    return bits.tobytes()


def _test(bitmap: bytes) -> np.ndarray:
    """One boolean per slot."""
    return np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little").view(bool)


def in_slots(bitmap: bytes):
    """A function that tells for a column of slots whether ``bitmap`` has them; null where the slot is null."""
    @F.arrow_udf("boolean")
    def held(slots: pa.Array) -> pa.Array:
        return pa.array(_test(bitmap)).take(slots)

    return held


def _word_counts(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """How often the words of ``vocabulary`` stand in all documents: ``slot, n``."""
    bitmap = slot_bitmap(vocabulary)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, total = _test(bitmap), np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                slots = _slots(folded_words((text.as_py() or "").encode()))
                np.add.at(total, slots[wanted[slots]], 1)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["slot", "n"])

    return docs.select("text").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))


def _candidates(docs: DataFrame, rare: DataFrame) -> DataFrame:
    """Places in ``docs`` where a word of ``rare`` stands, with the words around it.

    Each row also yields one row that stands for the document itself; its
    ``slot`` is negative and joins with nothing.
    """
    bitmap = slot_bitmap(rare)
    names = ["doc_id", "key", "n_words", "slot", "at", "lead", "around"]

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = _test(bitmap)
        for batch in batches:
            for first in range(0, len(batch), 256):
                part, rows = batch.slice(first, 256), []
                for row, (doc_id, key, text) in enumerate(zip(*(part[c].to_pylist() for c in ("doc_id", "key", "text")))):
                    words = folded_words((text or "").encode())
                    slots = _slots(words)
                    rows.append((doc_id, key, len(words), -1 - first - row, None, None, None))
                    for at in np.flatnonzero(wanted[slots]).tolist():
                        start = max(0, at - WINDOW + 1)
                        rows.append((doc_id, key, None, int(slots[at]), at, at - start, [w.decode() for w in words[start:at + WINDOW]]))
                kinds = [part["doc_id"].type, *[pa.int64()] * 5, pa.list_(pa.string())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("key"), "text").mapInArrow(
        find, f"doc_id {kind}, key bigint, n_words bigint, slot bigint, at bigint, lead bigint, around array<string>")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in every row of ``docs``: ``doc_id, key, n_words, n_hit, item_ids``.

    ``n_hit`` counts the words inside any occurrence of a passage, ``item_ids``
    lists the items with an occurrence, sorted as strings.  One row per input
    row, repeated and null ids included; ``key`` is ``xxhash64`` of the text.
    Null text has no words.  Items with a null id count towards ``n_hit`` only.
    """
    runs = stored(passages(benchmark).withColumn("run", F.xxhash64("words")), "passages")
    tokens = runs.select("run", F.posexplode("words").alias("place", "word")).distinct().withColumn("slot", slot_of("word"))
    counts = _word_counts(docs, tokens.select("slot"))
    # A passage none of whose words any document holds stays out of the join.
    rarest = (tokens.join(counts, "slot").groupBy("run").agg(F.min(F.struct("n", "place", "slot")).alias("rarest"))
              .select("run", F.col("rarest.place").alias("place"), F.col("rarest.slot").alias("slot")))
    rare = stored(runs.join(rarest, "run").select("slot", "place", "words", "item_id"), "rare-words")
    found = _candidates(docs, rare.select("slot")).withColumnRenamed("slot", "held")
    start = F.col("lead") - F.col("place")
    fits = (F.col("held") == F.col("slot")) & (start >= 0) & (start + F.size("words") <= F.size("around"))
    exact = F.slice("around", F.greatest(start, F.lit(0)) + 1, F.size("words")) == F.col("words")
    hits = found.join(rare, fits & exact, "left")
    span = F.when(F.col("words").isNotNull(), F.struct((F.col("at") - F.col("place")).alias("start"), F.size("words").alias("size")))
    inside = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["size"] - 1)))
    return (hits.groupBy("doc_id", "key")
            .agg(F.max("n_words").alias("n_words"), F.collect_set(span).alias("spans"), F.collect_set(F.col("item_id").cast("string")).alias("items"),
                 F.count("n_words").cast("int").alias("rows"))
            .select("doc_id", "key", "n_words", F.size(F.array_distinct(inside)).cast("long").alias("n_hit"),
                    F.sort_array("items").alias("item_ids"), F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("row")).drop("row"))


def document_contamination(spark: SparkSession, path: str) -> DataFrame:
    """Benchmark items found in every document, with a digest of their ids."""
    found = contamination(read_table(spark, path, "documents"), read_table(spark, path, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def without_contaminated(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """``docs`` less those that hold a benchmark passage; rows with a null id are judged by their text."""
    bad = contamination(docs, read_table(spark, path, "benchmark")).where("n_hit > 0").select(F.col("key").alias("bad")).distinct()
    return docs.join(bad, F.xxhash64(docs["text"]) == bad["bad"], "left_anti")
