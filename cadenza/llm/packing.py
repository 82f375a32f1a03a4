"""Packing of tokenised examples into training sequences.

Each example asks for room on several counts at once: tokens, one of the
segments that attention masks can keep apart, and loss-bearing tokens.  Each
sequence is filled with the example whose demands point most nearly the way
its remaining room does (the dot-product rule for vector bin packing).
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadenza.llm.text import read_table

END_OF_TEXT = 0
#: Examples that wait at once for a place; each task packs its own.
POOL = 1_024
#: Room of fewer tokens than this is left as padding rather than filled with a scrap of an example.
LEAST_PIECE = 16


class Limits(NamedTuple):
    """What one sequence holds at most."""

    tokens: int = 1_024
    segments: int = 64
    loss_tokens: int = 1_024


class Piece(NamedTuple):
    """Tokens ``start`` to ``end`` of example ``row``; tokens from ``loss_from`` on bear loss."""

    row: int
    start: int
    end: int
    loss_from: int

    def demand(self) -> tuple[int, int, int]:
        return self.end - self.start, 1, max(0, self.end - max(self.start, self.loss_from))

    def cut(self, tokens: int, loss_tokens: int) -> int:
        """Where to cut so that the first part keeps to both limits."""
        return min(self.end, self.start + tokens, max(self.start, self.loss_from) + loss_tokens)


def pack(pieces: list[Piece], limits: Limits) -> Iterator[list[Piece]]:
    """Fill one sequence after the other until every piece has its place.

    When no waiting piece fits into the room left, the largest one is cut.
    """
    waiting = list(pieces)
    demands = [np.array(d, float) for d in zip(*(p.demand() for p in waiting))]
    while waiting:
        left, members = list(limits), []
        while waiting:
            fits, match = True, 0.0
            for demand, room, most in zip(demands, left, limits):
                fits = fits & (demand <= room)
                match = match + demand * (room / most / most)
            best = int(np.where(fits, match, -1.0).argmax())
            if fits[best]:
                piece, waiting[best] = waiting[best], waiting[-1]
                waiting.pop()
                for k, demand in enumerate(demands):
                    demand[best] = demand[-1]
                    demands[k] = demand[:-1]
            else:
                best = int(demands[0].argmax())
                whole = waiting[best]
                at = whole.cut(left[0], left[2])
                if not left[1] or min(at - whole.start, whole.end - at) < min(LEAST_PIECE, limits.tokens // 2):
                    break
                piece, waiting[best] = whole._replace(end=at), whole._replace(start=at)
                for demand, value in zip(demands, waiting[best].demand()):
                    demand[best] = value
            members.append(piece)
            left = [room - d for room, d in zip(left, piece.demand())]
        yield members


#: How byte-level BPE splits text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space in the pattern's sense, and very long runs of it, less the last character where other text follows.
_BLANK = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_RUN = 100_000
_LONG_BLANKS = re.compile(f"((?<!{_BLANK}){_BLANK}{{{LONG_RUN},}}(?:(?={_BLANK})|\\Z))")


class ByteTokenizer:
    """Ids that a byte-level BPE ``tokenizers`` file gives, as little-endian 32-bit numbers."""

    def __init__(self, file: str):
        special = {t.content: i for i, t in Tokenizer.from_file(file).get_added_tokens_decoder().items()}
        with open(file, encoding="utf-8") as source:
            model = json.load(source)["model"]
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the file writes as themselves
        letters = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        tokens = list(dict.fromkeys([*letters, *merged]))
        ranks = {bytes(letters[c] for c in token): rank for rank, token in enumerate(tokens)}
        self.ids = np.array([model["vocab"][t] for t in tokens] + list(special.values()), "<u4")
        self.vocabulary = {"mergeable_ranks": ranks, "special_tokens": {t: len(tokens) + n for n, t in enumerate(special)}}
        self.coder = tiktoken.Encoding("byte level", pat_str=_SPLIT, **self.vocabulary)

    @functools.cached_property
    def blanks(self) -> tiktoken.Encoding:
        """Encodes a run of white space as one piece; the other pattern's look-ahead runs out of stack on very long ones."""
        return tiktoken.Encoding("blanks", pat_str=r"\s+", **self.vocabulary)

    def encode(self, text: str) -> bytes:
        if len(text) <= LONG_RUN:
            return self._ids(self.coder, text)
        parts = _LONG_BLANKS.split(text)  # every second part is a long run
        return b"".join(self._ids(self.blanks if i % 2 else self.coder, part) for i, part in enumerate(parts))

    def _ids(self, coder: tiktoken.Encoding, text: str) -> bytes:
        return self.ids[coder.encode_to_numpy(text, allowed_special="all")].tobytes()


@functools.lru_cache(maxsize=1)
def byte_tokenizer(file: str) -> ByteTokenizer:
    """The tokenizer in ``file``, loaded once per Python worker rather than once per task."""
    return ByteTokenizer(file)


def packed_sequences(docs: DataFrame, tokenizer: str, limits: Limits = Limits(), prompt: str | None = None) -> DataFrame:
    """Pack the whole ``text`` of every row, closed by an end-of-text id, into sequences within ``limits``.

    One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id,
    offset``, where ``ids`` holds little-endian 32-bit ids.  ``prompt`` names
    a column with text that goes before and bears no loss; without it all
    tokens bear loss.  Long examples are cut to the limits and their ends are
    packed with others.  Null text counts as empty; repeated and null ids are
    packed like any others.  Each task packs the rows it reads, so nothing is
    shuffled, and only its last sequence can stay far from full.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence = byte_tokenizer(tokenizer), TaskContext.get().partitionId() << 33
        texts: dict[int, tuple[object, bytes, int, int]] = {}  # id, ids from a place on, that place, number of all ids
        waiting: list[Piece] = []
        row = 0

        def placed(sequences: Iterable[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            rows = []
            for members in sequences:
                offset = 0
                for p in members:
                    doc_id, ids, first, total = texts[p.row]
                    rows.append((doc_id, p.start, p.end - p.start, ids[4 * (p.start - first):4 * (p.end - first)], total, sequence, offset))
                    offset += p.end - p.start
                sequence += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for doc_id, before, text in zip(*(batch[c] for c in ("doc_id", "prompt", "text"))):
                before = encoder.encode(before.as_py() or "")
                ids = before + encoder.encode(text.as_py() or "") + END_OF_TEXT.to_bytes(4, "little")
                texts[row] = doc_id.as_py(), ids, 0, len(ids) // 4
                rest, full = Piece(row, 0, len(ids) // 4, len(before) // 4), []
                while (at := rest.cut(limits.tokens, limits.loss_tokens)) < rest.end:
                    full.append([rest._replace(end=at)])
                    rest = rest._replace(start=at)
                yield from placed(full)
                # Only the end still waits for a place.
                texts[row] = doc_id.as_py(), ids[4 * rest.start:], rest.start, len(ids) // 4
                waiting.append(rest)
                row += 1
                if len(waiting) >= POOL:
                    *done, waiting = pack(waiting, limits)
                    yield from placed(done)
                    texts = {p.row: texts[p.row] for p in waiting}
        yield from placed(pack(waiting, limits))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.string() if id_type == "string" else pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    rows = docs.select("doc_id", "text", (F.col(prompt) if prompt else F.lit("")).alias("prompt"))
    return rows.mapInArrow(run, f"doc_id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, "
                                "sequence_id bigint, offset bigint")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """``docs`` packed with the default limits; the last stage of the corpus pipeline."""
    return packed_sequences(docs, tokenizer_file())


def document_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    return (pack_documents(spark, read_table(spark, path, "documents"), path)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))
