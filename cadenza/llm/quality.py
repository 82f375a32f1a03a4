"""Text quality rules: simple counts and compression bands.

Repetitive text compresses too well and random text hardly at all.  How well
good text compresses depends on its length, so each length has its own band;
fixed-size chunks, which all have one length, show a bad part inside a long
text that looks normal as a whole.  The last chunk ends where the text ends and
overlaps the one before; a text shorter than a chunk is judged as a whole.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.text import read_table, stored

#: From so many bytes of text on: the least and the greatest ratio of plain to compressed size.
Bands = Sequence[tuple[int, float, float]]

#: Limits for texts of any kind.
DOCUMENT_BANDS: Bands = ((0, 0.0, 2.5), (128, 0.9, 2.6), (512, 1.2, 2.7), (2_048, 1.4, 2.9), (8_192, 1.6, 3.3),
                  (32_768, 1.7, 4.0), (262_144, 1.7, 5.0))
CHUNK_BYTES = 2_048
CHUNK_BAND = (1.3, 3.2)
#: A text is rejected when more than this share of its chunks lies outside the band.
BAD_CHUNKS = 0.25

WINDOW = 5
_BLANKS = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
#: UTF-8 continuation bytes; without them each code point counts as one byte.
_CONTINUATION = bytes(range(0x80, 0xC0))
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F],
                dtype=np.uint64)
_RESULT = {"n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint",
           "n_repeat_words": "bigint", "size": "bigint", "ratio": "double", "bad_chunks": "double"}


def repeated_words(words: list[bytes]) -> int:
    """Number of words that lie in a window of five words found at least twice in ``words``."""
    starts = len(words) - WINDOW + 1
    if starts < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers) + 1) for w in words), np.uint64, len(words))
    keys = np.zeros(starts, np.uint64)
    for k in range(WINDOW):
        mixed = (ids[k:k + starts] + _MIX[k]) * _MIX[k - 1]
        keys ^= (mixed ^ (mixed >> np.uint64(29))) * _MIX[k]
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    repeated = np.zeros(starts, bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:starts] += repeated
    edges[WINDOW:] -= repeated
    return int((edges.cumsum() > 0).sum())


def repeated_lines(text: bytes) -> int:
    """Number of lines that hold a word and equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(_BLANKS)]
    return len(lines) - len(set(lines))


def measure(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple:
    """The counts and ratios of one text, in the order of the result columns."""
    words = text.split()
    starts = [*range(0, len(text) - CHUNK_BYTES, CHUNK_BYTES), len(text) - CHUNK_BYTES] if len(text) >= CHUNK_BYTES else []
    chunks = [text[i:i + CHUNK_BYTES] for i in starts]
    ratios = [len(c) / len(compressor.compress(c)) for c in chunks]
    bad = sum(not CHUNK_BAND[0] <= r <= CHUNK_BAND[1] for r in ratios)
    return (len(words), len(text.translate(None, _BLANKS + _CONTINUATION)), len(text) - len(text.translate(None, _SYMBOLS)),
            repeated_lines(text), repeated_words(words), len(text), len(text) / len(compressor.compress(text)),
            bad / len(chunks) if chunks else 0.0)


def _band(size: float, bands: Bands) -> tuple[float, float]:
    return bands[bisect_right(bands, size, key=lambda band: band[0]) - 1][1:]


def _measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    compressor = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        texts = [t.as_py() or b"" for t in batch.cast(pa.binary())]
        rows = [measure(t, compressor) for t in texts]
        columns = [pa.array(c, pa.float64() if kind == "double" else pa.int64())
                   for c, kind in zip(zip(*rows) if rows else [()] * len(_RESULT), _RESULT.values())]
        yield pa.StructArray.from_arrays(columns, names=list(_RESULT))


def measured(docs: DataFrame) -> DataFrame:
    """Counts and compression ratios of every row's whole text, and whether it fails the base rules."""
    base = (F.col("m.n_words") < 10) | (100 * F.col("m.n_repeat_words") > 20 * F.col("m.n_words"))
    measures = F.arrow_udf(_measures, ", ".join(f"{n}: {t}" for n, t in _RESULT.items()))
    return docs.select("doc_id", measures("text").alias("m")).select("doc_id", "m.*", base.alias("base_failed"))


def learned_bands(good: DataFrame, spread: float = 4.0, least_texts: int = 20, bands: Bands = DOCUMENT_BANDS) -> Bands:
    """``bands`` with upper limits as close as the ``good`` texts (``size, ratio``) allow.

    The ratio rises smoothly with the logarithm of the length.  A curve through
    the means of narrow length classes gives the expected ratio, and a text may
    exceed it by ``spread`` standard deviations of the good texts of about its
    length.  Lengths with fewer than ``least_texts`` good texts around them
    keep the limits of ``bands``; no limit gets wider than there.
    """
    step = 4  # classes per doubling of the length
    classes = (good.where("size > 0").groupBy(F.floor(F.log2("size") * step).alias("place"))
               .agg(F.count("*").alias("n"), F.avg("ratio").alias("mean"), F.var_pop("ratio").alias("variance")).orderBy("place").collect())
    if sum(c.n for c in classes) < least_texts or len(classes) < 5:
        return bands
    place, n, mean, variance = np.array([(c.place, c.n, c.mean, c.variance) for c in classes]).T
    curve = np.polynomial.Polynomial.fit(place, mean, 3, w=np.sqrt(n))
    squares = n * (variance + (mean - curve(place)) ** 2)
    found = {start: (low, high) for start, low, high in bands}
    for at in range(int(place[0]), int(place[-1]) + 2):
        start, near = math.ceil(2 ** (at / step)), np.abs(place - at) <= step // 2
        low, high = _band(start, bands)
        if at <= place[-1] and n[near].sum() >= least_texts:
            high = min(high, float(curve(at) + spread * np.sqrt(squares[near].sum() / n[near].sum())))
        found[start] = low, high
    return [(start, *found[start]) for start in sorted(found)]


def judged(measures: DataFrame, bands: Bands) -> DataFrame:
    """The rows of ``measured`` with the verdict ``kept``."""
    inside = F
    for start, low, high in sorted(bands, reverse=True):
        inside = inside.when(F.col("size") >= start, F.col("ratio").between(low, high))
    kept = ~F.col("base_failed") & inside & (F.col("bad_chunks") <= BAD_CHUNKS)
    return measures.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"),
                           F.col("ratio").alias("compression_ratio"), F.col("bad_chunks").alias("bad_chunk_share"))


def quality_rules(docs: DataFrame, bands: Bands = DOCUMENT_BANDS) -> DataFrame:
    """Measure every row's whole text and decide whether to keep it.

    A text fails the base rules with under 10 words or with over a fifth of
    its words in repeated five-word windows; else the compression bands
    decide.  Words are runs of anything but ASCII blanks.  One row per input
    row, repeated and null ids included; null text counts as empty and fails.
    """
    return judged(measured(docs), bands)


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Quality counts and verdict of every document, with limits learned from the documents labelled as good."""
    measures = stored(measured(read_table(spark, path, "documents")), "text-measures")
    labelled = read_table(spark, path, "labels").where("quality = 1").select("doc_id")
    return judged(measures, learned_bands(measures.where("not base_failed").join(labelled, "doc_id", "left_semi")))
