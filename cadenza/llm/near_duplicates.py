"""Near-duplicate documents: a similarity join on word n-grams.

MinHash signatures are cut into bands; texts that agree in a whole band are
candidates.  Candidates are gathered into clusters, and inside each cluster
every pair of different texts is compared on its full n-gram sets.  A large
cluster is cut into blocks and compared block against block in separate
tasks, and equal texts are compared once, so no group of copies has to meet
in one task and no list of pairs is ever written.
"""

from __future__ import annotations

import functools
import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.decontamination import in_slots, slot_bitmap, slot_of
from cadenza.llm.text import folded_words, read_table, stored
from cadenza.operators.graph import connected_components

WORDS = 5
SIMILARITY = 0.8
#: At most so many texts and bytes of text meet in one block.
BLOCK_TEXTS = 1_000
BLOCK_BYTES = 16 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def ngrams(text: str, words: int = WORDS) -> np.ndarray:
    """Distinct hashes of all runs of ``words`` words; a shorter text is one run, one without words has none."""
    tokens = folded_words(text.encode())
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(zlib.crc32, tokens), np.uint64, len(tokens))
    size = min(words, len(tokens))
    runs = np.zeros(len(tokens) - size + 1, np.uint64)
    for k in range(size):
        runs = (runs ^ hashes[k:k + len(runs)]) * _MIX
        runs ^= runs >> np.uint64(32)
    return np.unique(runs)


def band_shape(similarity: float = SIMILARITY, recall: float = 0.999, most_hashes: int = 160) -> tuple[int, int]:
    """Bands and rows per band that find pairs of ``similarity`` with the chance ``recall``.

    More rows keep dissimilar texts apart but need more bands; the most rows
    that ``most_hashes`` hash functions allow are taken.
    """
    for rows in range(32, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))
        if bands * rows <= most_hashes:
            return bands, rows
    raise ValueError("no band shape reaches this recall")


@functools.cache
def _factors(hashes: int) -> np.ndarray:
    """Odd factors, one per hash function."""
    return np.random.default_rng(7).integers(1, 2 ** 63, hashes, np.uint64) * np.uint64(2) + np.uint64(1)


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band of the MinHash signature of ``grams``."""
    factors = _factors(bands * rows)
    least = np.full(bands * rows, np.iinfo(np.uint64).max)
    for i in range(0, len(grams), 1_024):
        part = grams[i:i + 1_024, None] * factors
        np.minimum(least, part.min(axis=0), out=least)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in (least >> np.uint64(16)).reshape(bands, rows).T:
        keys = (keys ^ column) * _MIX
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def _signed(docs: DataFrame, recall: float) -> DataFrame:
    """``doc_id, key, size, bands`` of every row; equal texts share their ``key``."""
    bands, rows = band_shape(recall=recall)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = []
            for text in batch["text"]:
                grams = ngrams(text.as_py() or "")
                signatures.append(band_hashes(grams, bands, rows) if len(grams) else [])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["key"], batch["size"], pa.array(signatures, pa.list_(pa.int64()))],
                                             names=["doc_id", "key", "size", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", text_key().alias("key"), F.octet_length("text").cast("long").alias("size"), "text")
            .mapInArrow(sign, f"doc_id {kind}, key binary, size bigint, bands array<bigint>"))


def text_key():
    """128-bit fingerprint of ``text``; null for null."""
    return F.unhex(F.md5("text"))


def compare(table: pa.Table) -> pa.Table:
    """Links among the texts of one block, or between the texts of two.

    For every text with a link: its ``key``, the number of ``links`` and the
    ``root``, the first text of those it hangs together with here.
    """
    texts = dict(zip(table["key"].to_pylist(), zip(table["block"].to_pylist(), table["text"].to_pylist())))
    keys = sorted(texts, key=lambda k: (texts[k][0], k))
    blocks = np.array([texts[k][0] for k in keys])
    grams = [ngrams(texts[k][1]) for k in keys]
    sizes = np.array([len(g) for g in grams], float)
    owner = np.repeat(np.arange(len(keys)), sizes.astype(int))
    _, gram, count = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    shared = count > 1
    column = np.cumsum(shared) - 1
    owner, gram = owner[shared[gram]], column[gram[shared[gram]]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    common = np.zeros((len(keys), len(keys)), np.float32)
    for start in range(0, int(shared.sum()), 4_096):
        a, b = np.searchsorted(gram, (start, start + 4_096))
        held = np.zeros((len(keys), 4_096 if shared.sum() > 4_096 else int(shared.sum())), np.float32)
        held[owner[a:b], gram[a:b] - start] = 1
        common += held @ held.T
    linked = common >= SIMILARITY * (sizes[:, None] + sizes - common) - 1e-6
    linked &= common > 0
    np.fill_diagonal(linked, False)
    if table["first"][0].as_py() != table["second"][0].as_py():
        linked &= blocks[:, None] != blocks
    root = np.arange(len(keys))
    while True:
        reached = np.minimum(root, np.where(linked, root, len(keys)).min(axis=1))
        if (reached == root).all():
            break
        root = reached
    links = linked.sum(axis=1)
    found = np.flatnonzero(links)
    return pa.table({"key": pa.array([keys[i] for i in found], pa.binary()), "links": pa.array(links[found], pa.int64()),
                     "root": pa.array([keys[root[i]] for i in found], pa.binary())})


def near_duplicates(docs: DataFrame, recall: float = 0.999) -> DataFrame:
    """Class of every row of ``docs``: ``doc_id, class_id, n_links, n_copies``.

    Two texts are linked when the Jaccard similarity of their five-word runs
    is 0.8 or more.  Texts that hang together by links form a class, named
    after its smallest ``doc_id``.  ``n_links`` counts the other texts that a
    text is linked to, ``n_copies`` the rows with exactly this text.  One row
    per input row, repeated ids included.  Equal texts are one class even
    without words; a null text is a class of its own.  A class without any id
    has the id null.
    """
    signed = stored(_signed(docs, recall), "signatures")
    banded = signed.select("key", F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.min("key").alias("least"), F.max("key").alias("most")).where("least != most")
    edges = banded.join(buckets, "bucket").where("key != least").select(F.col("key").alias("src"), F.col("least").alias("dst")).distinct()
    edges = stored(edges, "candidates")
    ends = edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct()
    texts = signed.where("key is not null").groupBy("key").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies"), F.first("size").alias("size"))
    clusters = stored(connected_components(ends, edges).select(F.col("id").alias("key"), F.col("component").alias("cluster"))
                      .join(texts, "key"), "clusters")
    blocks = clusters.groupBy("cluster").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("size") / BLOCK_BYTES)).cast("int").alias("blocks"))
    members = (clusters.join(blocks, "cluster").select("key", "first_id", "cluster", "blocks",
                                                       F.pmod(F.xxhash64("key"), "blocks").cast("int").alias("block")))
    # Only texts in a candidate's slot set out for the join; the bitmap of the slots has one size however many there are.
    candidate = in_slots(slot_bitmap(clusters.select(slot_of("key").alias("slot"))))
    held = docs.select(F.col("doc_id").alias("first_id"), text_key().alias("key"), "text").where(candidate(slot_of("key")))
    same_row = held["first_id"].eqNullSafe(members["first_id"]) & (held["key"] == members["key"])
    tiles = (held.join(members, same_row).select(members["key"], "text", "cluster", "block", "blocks")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("cluster", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "key", "block", "text"))
    links = stored(tiles.groupBy("cluster", "first", "second").applyInArrow(compare, "key binary, links bigint, root binary"), "links")
    counts = links.groupBy("key").agg(F.sum("links").alias("n_links"))
    components = connected_components(counts.select(F.col("key").alias("id")),
                                      links.select(F.col("key").alias("src"), F.col("root").alias("dst")))
    classes = stored(components.withColumnRenamed("id", "key").join(counts, "key").join(texts, "key"), "classes")
    names = classes.groupBy("component").agg(F.min("first_id").alias("class_id"))
    linked = classes.join(names, "component").select("key", "class_id", "n_links")
    known = texts.join(linked, "key", "left").select(
        "key", F.coalesce("class_id", "first_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies")
    plain = signed.where("key is null").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"),
                                               F.lit(1).cast("long").alias("n_copies"))
    return signed.select("doc_id", "key").join(known, "key").select("doc_id", "class_id", "n_links", "n_copies").unionByName(plain)


def document_classes(spark: SparkSession, path: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates(read_table(spark, path, "documents"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """One row of each near-duplicate class of ``docs``, the one with the smallest id.

    Rows with a null id or text stay.  Rows that repeat an id count as one
    document, which stays or goes as a whole.
    """
    extra = near_duplicates(docs).where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)
